"""Detect evaluation benchmark passages in training documents using Wu-Manber search.

Texts are compared word by word, with A-Z lowercased. A word is a run of ASCII letters, digits and
non-ASCII characters. The benchmark is broadcast in size-checked shards, so the search does not
shuffle the documents.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlens.llm.columns import join_results, row_key, spans_of, with_struct_fields
from meterlens.llm.staging import materialize
from meterlens.llm.tasks import broadcast, map_texts
from meterlens.llm.wu_manber import WuManber
from meterlens.operators.joins import union_all

_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
).lower()
_HITS_SCHEMA = "n_words BIGINT, hit_words ARRAY<INT>, item_ids ARRAY<STRING>"


class BenchmarkShard:
    """Index of the distinct word windows in ``(item_id, text)`` pairs, mapped to their item ids."""

    def __init__(self, items: Iterable[tuple[str | None, bytes]], window: int):
        span_by_pattern = {}
        ids_by_span = defaultdict(set)
        normalized_texts = []
        offset = 0
        for item_id, text in items:
            normalized = _normalize_text(text)
            space_offsets = _find_space_offsets(normalized).tolist()
            width = min(window, len(space_offsets) - 1)
            for start, last in zip(
                space_offsets, space_offsets[width:] if width else []
            ):
                pattern = normalized[start : last + 1]
                span = span_by_pattern.setdefault(
                    pattern, (offset + start, offset + last + 1, width)
                )
                ids_by_span[span].add(item_id)
            normalized_texts.append(normalized)
            offset += len(normalized)
        starts, ends, self.widths = (
            np.array(list(ids_by_span), np.int64).reshape(-1, 3).T
        )
        self.search = WuManber(b"".join(normalized_texts), starts, ends)
        interned = {}
        self.items = [
            interned.setdefault(id_set := frozenset(ids), id_set)
            for ids in ids_by_span.values()
        ]

    def hits(self, texts: list[bytes]) -> list[tuple[int, list[int], list[str]]]:
        """Return the word count, matched word positions and matched item ids for each text."""
        normalized_texts = list(map(_normalize_text, texts))
        concatenated = b"".join(normalized_texts)
        space_offsets = _find_space_offsets(concatenated)
        word_offsets = space_offsets.searchsorted(
            np.cumsum([0, *map(len, normalized_texts)])
        )
        positions, pattern_ids = np.fromiter(
            self.search.find(concatenated), (np.int64, 2)
        ).T
        starts = space_offsets.searchsorted(positions)
        text_indices = word_offsets.searchsorted(starts, side="right") - 1
        starts -= word_offsets[text_indices]

        hit_words = defaultdict(set)
        hit_items = defaultdict(set)
        matches = np.stack(
            [text_indices, starts, starts + self.widths[pattern_ids], pattern_ids]
        )
        for text_idx, start, end, pattern_id in matches.T.tolist():
            hit_words[text_idx].update(range(start, end))
            hit_items[text_idx].add(self.items[pattern_id])
        return [
            (
                n_spaces - 1,
                sorted(hit_words[text_idx]),
                sorted(set().union(*hit_items[text_idx]) - {None}),
            )
            for text_idx, n_spaces in enumerate(np.diff(word_offsets))
        ]


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, shard_bytes: int = 4 << 20
) -> DataFrame:
    """Flag document words that match any window of a benchmark of ``(item_id, text)`` rows.

    A window is ``window`` consecutive words of an item, or the entire item if it is shorter. Adds
    ``n_words``, ``n_hit``, ``hit_words`` (zero-based positions), ``hit_spans`` (contiguous runs,
    end exclusive), ``item_ids`` (sorted strings) and ``contaminated``. A null text has no words.
    Items with a null id still match but are omitted from ``item_ids``. Duplicate items count once.

    A benchmark larger than ``shard_bytes`` is sharded, with one pass over the documents per shard.

    Texts are never truncated, and duplicate rows each get a result. Empty input returns no rows,
    and an empty benchmark produces no hits. Other columns pass through unless they have the same
    name as a result column.
    """
    first_shard_hits, *other_shard_hits = (
        _find_hits(docs, BenchmarkShard(items, window))
        for items in _shard_benchmark(benchmark, shard_bytes)
    )
    result_df = with_struct_fields(docs, first_shard_hits)
    if other_shard_hits:
        array_cols = ("hit_words", "item_ids")
        keyed_df = docs.select(row_key().alias("row"), "text")
        extra_hits_df = union_all(
            with_struct_fields(keyed_df, hits).filter("size(hit_words) > 0")
            for hits in other_shard_hits
        )
        hits_agg = F.struct(
            *(F.flatten(F.collect_set(name)).alias(name) for name in array_cols)
        )
        extra_hits_df = materialize(
            extra_hits_df.groupBy("row").agg(hits_agg.alias("hits")), "hits"
        )
        result_df, extra_hits_col = join_results(result_df, extra_hits_df)
        for name in array_cols:
            merged = F.array_union(
                name, F.coalesce(F.col(extra_hits_col)[name], F.array())
            )
            result_df = result_df.withColumn(name, F.sort_array(merged))
        result_df = result_df.drop(extra_hits_col)
    hit_words = F.col("hit_words")
    summary_cols = {
        "n_hit": F.size(hit_words).cast("bigint"),
        "hit_spans": spans_of(hit_words),
        "contaminated": F.size(hit_words) > 0,
    }
    return result_df.withColumns(summary_cols)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination` and return the rest unchanged."""
    wrapped_df = docs.select("doc_id", "text", F.struct("*").alias("original"))
    clean_df = find_contamination(wrapped_df, benchmark, window).filter(
        ~F.col("contaminated")
    )
    return clean_df.select("original.*")


def _find_hits(docs: DataFrame, shard: BenchmarkShard) -> Column:
    broadcast_shard = broadcast(docs.sparkSession, shard)
    return map_texts(lambda texts: broadcast_shard.value.hits(texts), _HITS_SCHEMA)


def _shard_benchmark(benchmark: DataFrame, shard_bytes: int) -> Iterator[list]:
    """Yield the distinct items in shards, split by hash until each fits or has a single item."""
    items = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("binary")
    )
    items = items.filter("text IS NOT NULL").distinct()
    item_bytes = F.octet_length("text") + F.coalesce(
        F.octet_length("item_id"), F.lit(0)
    )
    item_hash = F.xxhash64("item_id", "text")
    pending_buckets = [(1, 0)]
    while pending_buckets:
        modulus, remainder = pending_buckets.pop()
        shard_df = items.filter(F.pmod(item_hash, F.lit(modulus)) == remainder)
        n_items, n_bytes = shard_df.agg(F.count("*"), F.sum(item_bytes)).first()
        if n_items > 1 and n_bytes > shard_bytes:
            pending_buckets += [
                (2 * modulus, remainder),
                (2 * modulus, remainder + modulus),
            ]
        elif n_items or modulus == 1:
            yield [(item_id, bytes(text)) for item_id, text in shard_df.collect()]


def _normalize_text(text: bytes) -> bytes:
    """Lowercase the words and join and pad them with single spaces, so only whole words match."""
    return b" ".join([b"", *text.translate(_NORMALIZATION_TABLE).split(), b""])


def _find_space_offsets(text: bytes) -> np.ndarray:
    return np.flatnonzero(np.frombuffer(text, np.uint8) == 32)
