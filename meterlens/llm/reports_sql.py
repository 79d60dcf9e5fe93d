"""Plain SQL versions of the two passage reports, comparing every word n-gram without an index."""


def _words_sql(table: str, id_col: str, text_expr: str, pattern: str) -> str:
    """Build a query that returns one row per word in a table's texts, with its 0-based position."""
    return f"""
        SELECT {id_col}, version, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place
        FROM (SELECT DISTINCT {id_col}, hash(text) AS version,
                     regexp_extract_all({text_expr}, '{pattern}') AS words
              FROM {table})"""


def _ngrams_sql(words_table: str, id_col: str, n: int) -> str:
    """Build a query for the n-gram starting at each position, truncated at the end of the text."""
    return f"""
        SELECT {id_col}, place, list(word) OVER (
            PARTITION BY {id_col}, version ORDER BY place
            ROWS BETWEEN CURRENT ROW AND {n - 1} FOLLOWING
        ) AS ahead
        FROM {words_table}"""


# Count each document's ``marked`` positions and merge consecutive ones into spans.
_SPANS_CTE = """
    runs AS (
        SELECT doc_id, min(place)::INT AS start, max(place)::INT + 1 AS stop
        FROM (SELECT *, place - row_number() OVER (PARTITION BY doc_id ORDER BY place) AS run
              FROM marked)
        GROUP BY doc_id, run),
    spans AS (
        SELECT doc_id, sum(stop - start)::BIGINT AS n_marked,
               list({'start': start, 'end': stop} ORDER BY start) AS spans
        FROM runs GROUP BY doc_id)"""

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_ALPHANUMERIC_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_LOWERCASE_TEXT_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

SUBSTRING_DEDUP = f"""
    WITH words AS ({_words_sql("documents", "doc_id", "text", _WORD_PATTERN)}),
    repeated AS (
        FROM ({_ngrams_sql("words", "doc_id", 50)}) WHERE len(ahead) = 50
        QUALIFY min(doc_id) OVER (PARTITION BY array_to_string(ahead, ' ')) < doc_id),
    marked AS (SELECT DISTINCT doc_id, unnest(range(place, place + 50)) AS place FROM repeated),
    kept AS (
        SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
        FROM words ANTI JOIN marked USING (doc_id, place) GROUP BY doc_id),
    {_SPANS_CTE}
    SELECT doc_id, coalesce(n_kept, 0) + coalesce(n_marked, 0) AS n_words,
           coalesce(n_marked, 0) AS n_removed, sha256(coalesce(kept_text, '')) AS kept_sha256,
           coalesce(spans.spans, []) AS removed_spans
    FROM documents LEFT JOIN kept USING (doc_id) LEFT JOIN spans USING (doc_id)"""

BENCHMARK_CONTAMINATION = f"""
    WITH words AS ({_words_sql("documents", "doc_id", _LOWERCASE_TEXT_SQL, _ALPHANUMERIC_PATTERN)}),
    item_words AS ({_words_sql("benchmark", "item_id", _LOWERCASE_TEXT_SQL, _ALPHANUMERIC_PATTERN)}),
    windows AS (
        SELECT item_id::VARCHAR AS item_id, ahead AS content
        FROM ({_ngrams_sql("item_words", "item_id", 10)}) WHERE len(ahead) = 10 OR place = 0),
    offered AS (
        SELECT doc_id, place, width, ahead[1:width] AS content
        FROM (SELECT *, generate_subscripts(ahead, 1) AS width
              FROM ({_ngrams_sql("words", "doc_id", 10)}))
        WHERE width IN (SELECT len(content) FROM windows)),
    hits AS (FROM offered JOIN windows USING (content)),
    marked AS (SELECT DISTINCT doc_id, unnest(range(place, place + width)) AS place FROM hits),
    items AS (SELECT doc_id, list_sort(list_distinct(list(item_id))) AS ids FROM hits GROUP BY 1),
    sizes AS (SELECT doc_id, count(*) AS n_words FROM words GROUP BY 1),
    {_SPANS_CTE}
    SELECT doc_id, coalesce(n_words, 0) AS n_words, coalesce(n_marked, 0) AS n_hit,
           coalesce(len(ids), 0) AS n_items,
           sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
           n_marked IS NOT NULL AS contaminated, coalesce(spans.spans, []) AS hit_spans
    FROM documents
    LEFT JOIN sizes USING (doc_id) LEFT JOIN items USING (doc_id) LEFT JOIN spans USING (doc_id)"""
