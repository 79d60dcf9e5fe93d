"""Quality filtering based on how far a document's character and word distributions deviate.

Reference distributions are learned per language from the corpus itself, so no word lists are
needed. The distance between two histograms is the square root of their base-2 Jensen-Shannon
divergence, which lies between 0 and 1. Only built-in Spark functions are used, and document text
is never shuffled for scoring.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlens.llm.columns import (
    let,
    index_range,
    row_key,
    text_or_empty,
    total,
    with_struct_fields,
    split_words,
)
from meterlens.llm.staging import materialize
from meterlens.operators.joins import join_lookup, unique_column_name

# Each character belongs to the first class it matches: lowercase and caseless letters, whitespace,
# uppercase letters, digits, or prose punctuation. Anything else falls into a final catch-all class.
CHARACTER_CLASSES = (
    r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]",
    r"[\s\p{Z}]",
    r"[\p{Lu}\p{Lt}]",
    r"\p{N}",
    r"""[.,;:'"()\p{Pd}\p{Pi}\p{Pf}]""",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter."""

    # Base rules: minimum word count, maximum percentage of words in repeated n-grams, n-gram size.
    min_words: int = 10
    max_repeated_pct: int = 20
    repeat_window: int = 5
    # The word histogram has one bin for each of this many common words, plus one for all others.
    n_common_words: int = 16
    # Maximum distances for long texts. Shorter texts get extra tolerance for sampling noise.
    max_char_distance: float = 0.2
    max_word_distance: float = 0.25
    # Skip a distance check if the histogram has fewer items or the reference fewer distinct texts.
    min_judged_chars: int = 300
    min_judged_words: int = 50
    min_reference_texts: int = 10


def quality_report(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return only ``doc_id``, quality metrics and pass/fail flags for each row of ``docs``.

    Words are split on ASCII whitespace. The metrics are ``n_words``, ``word_chars``, ``n_symbols``
    (count of ``#*$%&|<>``), ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and
    ``n_repeat_words``. ``char_distance`` and ``word_distance`` are measured against the reference
    distribution for the document's ``lang``, and are null if a minimum sample size is not met.
    ``base_failed`` flags documents with too few words or too many repeated words; ``kept`` is true
    if the base rules and both distance checks pass.

    Null or empty text has no words and fails. Long texts are never truncated. Thresholds are
    inclusive. Documents with a null ``lang`` share one character reference and have no word
    reference. Duplicate rows and rows with null ids each get a result; empty input returns no rows.
    """
    return _apply_quality_rules(docs, rules).select("row.doc_id", "*").drop("row")


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that :func:`quality_report` marks as ``kept``, unchanged."""
    join_key = unique_column_name("row", docs)
    rejected = (
        _apply_quality_rules(docs, rules)
        .filter(~F.col("kept"))
        .select(F.col("row").alias(join_key))
        .distinct()
    )
    return join_lookup(
        docs.withColumn(join_key, row_key("lang")), rejected, join_key, "left_anti"
    ).drop(join_key)


def common_words(docs: DataFrame, n: int) -> DataFrame:
    """Return ``(lang, common)`` with each language's top ``n`` words by document frequency.

    Ties are broken by word sort order. Each word counts once per document, so repetitive spam
    cannot skew the ranking.
    """
    words = F.explode(F.array_distinct(split_words(text_or_empty()))).alias("word")
    counts = (
        docs.filter("lang IS NOT NULL")
        .select("lang", words)
        .groupBy("lang", "word")
        .count()
    )
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    )
    top_words = counts.withColumn("place", rank).filter(F.col("place") <= n)
    return top_words.groupBy("lang").agg(
        F.sort_array(F.collect_list("word")).alias("common")
    )


def jensen_shannon_distance(counts: Column, reference: Column) -> Column:
    """Compute the distance between a non-empty histogram and a same-length probability array."""

    def half_kl_term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q)) / 2).otherwise(0.0)

    terms = F.zip_with(
        _normalize_counts(counts),
        reference,
        lambda p, q: half_kl_term(p, q) + half_kl_term(q, p),
    )
    return F.sqrt(F.greatest(total(terms, "double"), F.lit(0.0)))


def _apply_quality_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    texts = docs.select(row_key("lang").alias("row"), "lang", "text")
    texts = join_lookup(
        texts, common_words(texts, rules.n_common_words), "lang", "left"
    )
    metrics = with_struct_fields(texts, _compute_metrics(rules)).drop("text", "common")
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeated_pct * F.col(
        "n_words"
    )
    metrics = metrics.withColumns(
        {
            "base_failed": (F.col("n_words") < rules.min_words) | is_repetitive,
            "lang": F.struct("lang"),
        }
    )
    metrics = materialize(metrics, "measures")
    scored = join_lookup(
        metrics, _compute_reference_distributions(metrics, rules), "lang", "left"
    )

    is_kept = ~F.col("base_failed")
    for name, min_count, max_distance in (
        ("char", rules.min_judged_chars, rules.max_char_distance),
        ("word", rules.min_judged_words, rules.max_word_distance),
    ):
        counts = F.col(f"{name}_counts")
        reference = F.col(f"{name}_reference")
        can_score = (total(counts) >= max(min_count, 1)) & reference.isNotNull()
        distance = F.when(
            can_score, F.round(jensen_shannon_distance(counts, reference), 9)
        )
        scored = scored.withColumn(f"{name}_distance", distance)
        # Expected divergence of a same-size sample drawn from the reference distribution.
        noise = F.try_divide(F.size(counts) - 1, 8 * math.log(2) * total(counts))
        is_kept &= F.coalesce(
            F.col(f"{name}_distance") ** 2 <= max_distance**2 + noise, F.lit(True)
        )
    return scored.withColumn("kept", is_kept).drop(
        "lang", "char_counts", "char_reference", "word_counts", "word_reference"
    )


def _compute_reference_distributions(
    metrics: DataFrame, rules: QualityRules
) -> DataFrame:
    """Compute each bin's median proportion per language, over distinct texts passing base rules.

    This keeps junk and heavily duplicated texts from skewing a reference. Proportions are rounded
    to bound the memory used by the exact median.
    """
    histogram_sizes = {
        "char": len(CHARACTER_CLASSES) + 1,
        "word": rules.n_common_words + 1,
    }
    texts = metrics.filter(~F.col("base_failed")).select(
        "lang", "row.version", "char_counts", "word_counts"
    )
    proportions = texts.distinct().select(
        "lang",
        *(
            _normalize_counts(F.col(f"{name}_counts")).alias(name)
            for name in histogram_sizes
        ),
    )

    def quantized_median(proportion: Column) -> Column:
        return F.median(F.rint(2000 * proportion)).cast("bigint")

    medians = [
        F.when(
            F.count(name) >= rules.min_reference_texts,
            F.array(*(quantized_median(F.get(name, i)) for i in range(n_bins))),
        ).alias(name)
        for name, n_bins in histogram_sizes.items()
    ]
    references = (
        _normalize_counts(F.col(name)).alias(f"{name}_reference")
        for name in histogram_sizes
    )
    return proportions.groupBy("lang").agg(*medians).select("lang", *references)


def _normalize_counts(counts: Column) -> Column:
    return let(
        total(counts), lambda n: F.when(n > 0, F.transform(counts, lambda k: k / n))
    )


def _compute_metrics(rules: QualityRules) -> Column:
    text = text_or_empty()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))

    def build_metrics(words: Column, stripped_text: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.length(F.regexp_replace(stripped_text, "[^#*$%&|<>]+", "")),
            "n_dup_lines": let(
                lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
            ),
            "n_repeat_words": _count_repeated_words(words, rules.repeat_window),
        }
        n_letters = F.length(text) - F.length(stripped_text)
        char_counts = F.concat(
            F.array(n_letters),
            _count_char_classes(stripped_text, CHARACTER_CLASSES[1:]),
        )
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items()),
            char_counts.alias("char_counts"),
            _count_common_words(words, F.col("common"), rules.n_common_words).alias(
                "word_counts"
            ),
        )

    # Most characters are in the first class, so stripping it leaves the other regexes less to scan.
    stripped_text = F.regexp_replace(text, CHARACTER_CLASSES[0] + "+", "")
    return let(
        split_words(text),
        lambda words: let(stripped_text, lambda rest: build_metrics(words, rest)),
    )


def _count_char_classes(text: Column, classes: tuple[str, ...]) -> Column:
    if not classes:
        return F.array(F.length(text))

    def build_counts(rest: Column) -> Column:
        return F.concat(
            F.array(F.length(text) - F.length(rest)),
            _count_char_classes(rest, classes[1:]),
        )

    return let(F.regexp_replace(text, classes[0] + "+", ""), build_counts)


def _count_common_words(words: Column, vocab: Column, vocab_size: int) -> Column:
    """Return the out-of-vocabulary word count, followed by the count of each word in ``vocab``."""

    def build_counts(matches: Column) -> Column:
        word_counts = (
            F.size(matches) - F.size(F.array_remove(matches, i + 1))
            for i in range(vocab_size)
        )
        return F.array(F.size(words) - F.size(matches), *word_counts)

    vocab_positions = F.transform(words, lambda word: F.array_position(vocab, word))
    return F.when(
        vocab.isNotNull(), let(F.array_remove(vocab_positions, 0), build_counts)
    )


def _count_repeated_words(words: Column, window: int) -> Column:
    """Count the words covered by repeated n-grams, using hashes to select candidates to compare."""

    def ngram_at(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(window)]

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**31 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *ngram_at(start)).alias("text"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, i: Column) -> Column:
            return F.least(start - F.get(starts, i - 1), F.lit(window))

        return total(F.transform(starts, count_new_words))

    def count_repeats(hashes: Column) -> Column:
        packed = F.transform(
            hashes, lambda digest, start: F.shiftleft(digest, 31) + start
        )
        candidates = _filter_duplicates_by_key(
            packed, lambda item: F.shiftright(item, 31)
        )
        repeated = _filter_duplicates_by_key(
            F.transform(candidates, unpack_ngram), lambda item: item.text
        )
        all_unique = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(all_unique, 0).otherwise(
            let(F.sort_array(repeated.start), count_covered_words)
        )

    starts = index_range(F.lit(0), F.size(words) - window + 1)
    return let(
        F.transform(starts, lambda start: F.xxhash64(*ngram_at(start))), count_repeats
    )


def _filter_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Keep the items whose key occurs more than once. The key must be their primary sort key."""

    def filter_sorted(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            return key(item).isin(
                key(F.get(sorted_items, i - 1)), key(F.get(sorted_items, i + 1))
            )

        return F.filter(sorted_items, is_duplicate)

    return let(F.sort_array(items), filter_sorted)
