"""Exact substring deduplication: remove passages that also occur in an earlier document.

Searching every shard's FM-index for every document would take quadratic time, so texts are
partitioned into shards by content. A window's *anchor* is its minimizer, the smallest hash of the
shorter word n-grams inside it, and a *passage* is a run of consecutive windows with the same
anchor. Identical windows have identical anchors and so land in the same shard, and a passage whose
anchor occurs in no other document does not need to be shuffled at all.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from meterlens.llm.columns import (
    covered_positions,
    join_results,
    let,
    index_range,
    row_key,
    spans_of,
    text_or_empty,
    with_struct_fields,
    split_words,
)
from meterlens.llm.fm_index import FMIndex
from meterlens.llm.staging import materialize
from meterlens.llm.tasks import expand_ranges, map_texts, rebatch_by_key
from meterlens.operators.joins import join_lookup, salted_join
from meterlens.sources.scratch import scratch_space

_PASSAGE_KEY = ["anchor", "digest"]
_PASSAGES_SCHEMA = (
    "ARRAY<STRUCT<anchor: BIGINT, digest: BIGINT, start: INT, length: INT>>"
)
_MATCHES_SCHEMA = (
    "anchor BIGINT, digest BIGINT, first BIGINT, end BIGINT, source_id BIGINT"
)

# Base of the rolling hash over words. It is odd, so its powers are invertible modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    shard_passages: int = 4000,
    anchor_passages: int = 1000,
) -> DataFrame:
    """Remove the words of each window that also occurs in a document with a smaller ``doc_id``.

    A window is ``window`` consecutive words, split on ASCII whitespace and matched exactly against
    the original input. Adds ``n_words``, ``n_removed``, ``removed_spans`` (0-based, end-exclusive
    word positions) and ``kept_text`` (the remaining words joined by spaces).

    Each index holds about ``shard_passages`` distinct passages. Skewed anchors, those with more
    than ``anchor_passages`` distinct passages, fall back to a distributed group-by on their
    windows, which gives the same result.

    Null text is treated as empty, and texts shorter than a window lose no words. Repeats within a
    document, or between rows with the same id, are kept. Rows with a null id are excluded from
    matching. Long texts are never truncated, and empty input returns no rows. Other columns pass
    through unchanged, including nulls, unless they share a name with an output column.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    texts = docs.filter("doc_id IS NOT NULL").select(row_key().alias("row"), "text")
    with scratch_space(docs.sparkSession, "passages") as scratch_dir:
        repeated_spans = _find_repeated_spans(
            texts, window, shard_passages, anchor_passages, scratch_dir
        )
        joined, spans_col = join_results(docs, materialize(repeated_spans, "repeats"))
    return with_struct_fields(joined, _remove_spans(F.col(spans_col))).drop(spans_col)


def _find_repeated_spans(
    texts: DataFrame,
    window: int,
    shard_passages: int,
    anchor_passages: int,
    scratch_dir: str,
) -> DataFrame:
    """Return ``(row, spans)`` for the texts that have words to remove. Spans may overlap."""
    occurrences = _find_shared_passages(texts, window, scratch_dir)
    passages = occurrences.groupBy(*_PASSAGE_KEY).agg(
        F.min(F.struct("row", "start", "length")).alias("earliest"),
        F.max("row.doc_id").alias("last_id"),
        F.count("*").alias("n_rows"),
    )
    passages = materialize(
        passages.select("*", "earliest.*").drop("earliest"), "passages", scratch_dir
    )
    skew_flags = passages.groupBy("anchor").agg(
        (F.count("*") > anchor_passages).alias("crowded")
    )
    flagged = join_lookup(passages, skew_flags.filter("crowded"), "anchor", "left")
    with_words = materialize(
        _with_passage_words(flagged, texts), "passage-words", scratch_dir
    )

    shards = (
        with_words.filter("crowded IS NULL")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    search = partial(_search_shards, window=window, shard_passages=shard_passages)
    matches = shards.mapInArrow(search, _MATCHES_SCHEMA)
    matches = matches.unionByName(
        _match_by_grouping_windows(with_words.filter("crowded"), window, scratch_dir)
    )
    matches = matches.groupBy(*_PASSAGE_KEY).agg(
        F.collect_list(F.struct("first", "end", "source_id")).alias("matches")
    )

    start = F.col("start")
    span = F.struct(
        (start + F.col("first")).alias("start"), (start + F.col("end")).alias("end")
    )
    return (
        salted_join(occurrences, matches, _PASSAGE_KEY, counts=passages)
        .select("row", "start", F.inline("matches"))
        .filter("source_id < row.doc_id")
        .groupBy("row")
        .agg(F.collect_set(span).alias("spans"))
    )


def _find_shared_passages(texts: DataFrame, window: int, scratch_dir: str) -> DataFrame:
    """Return the locations of passages whose anchor occurs in more than one document."""
    passages = texts.select(
        "row",
        F.inline(map_texts(partial(_split_passages, window=window), _PASSAGES_SCHEMA)),
    )
    passages = materialize(passages, "cuts", scratch_dir)
    anchors = passages.groupBy("anchor").agg(
        (F.min("row.doc_id") < F.max("row.doc_id")).alias("is_shared"),
        F.count("*").alias("n_rows"),
    )
    shared = materialize(anchors.filter("is_shared"), "anchors", scratch_dir)
    return materialize(
        salted_join(passages, shared, ["anchor"], shared, "left_semi"),
        "copies",
        scratch_dir,
    )


def _split_passages(texts: list[bytes], window: int) -> pa.Array:
    """Split each text into passages, returning their anchor, content hash, start and word count."""
    words = [text.split() for text in texts]
    bounds = np.cumsum([0, *map(len, words)])
    hashes = np.fromiter(
        map(xxh3_64_intdigest, chain.from_iterable(words)), np.uint64, bounds[-1]
    )
    prefix_sums = np.pad(
        np.cumsum(hashes * np.full_like(hashes, _HASH_BASE).cumprod()), (1, 0)
    )
    inverses = np.full_like(hashes, pow(_HASH_BASE, -1, 2**64)).cumprod()

    anchor_words = max(window // 3, 1)
    n_candidates = window - anchor_words + 1
    min_hashes = prefix_sums[anchor_words:] - prefix_sums[:-anchor_words]
    min_hashes *= inverses[: len(min_hashes)]
    covered = 1
    while step := min(covered, n_candidates - covered):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step

    text_idx, starts = expand_ranges(
        bounds[:-1], np.maximum(bounds[1:] - window + 1, bounds[:-1])
    )
    anchors = min_hashes[starts]
    window_idx = np.arange(len(starts))
    is_run_start = (anchors != np.roll(anchors, 1)) | (starts == bounds[text_idx])
    # Repetitive text can keep the same anchor indefinitely, so cap the passage length.
    run_starts = np.flatnonzero(
        (window_idx - np.maximum.accumulate(window_idx * is_run_start)) % n_candidates
        == 0
    )
    lengths = np.diff(run_starts, append=len(starts)) + window - 1
    text_idx = text_idx[run_starts]
    starts = starts[run_starts]
    fields = {
        "anchor": anchors[run_starts].view(np.int64),
        "digest": (
            (prefix_sums[starts + lengths] - prefix_sums[starts]) * inverses[starts]
        ).view(np.int64),
        "start": (starts - bounds[text_idx]).astype(np.int32),
        "length": lengths.astype(np.int32),
    }
    offsets = np.searchsorted(text_idx, np.arange(len(bounds))).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.record_batch(fields).to_struct_array())


def _with_passage_words(passages: DataFrame, texts: DataFrame) -> DataFrame:
    """Fetch each distinct passage's words from the earliest document that contains it."""
    passthrough_cols = [*_PASSAGE_KEY, "last_id", "crowded"]
    passages_by_row = passages.groupBy("row").agg(
        F.collect_list(F.struct(*passthrough_cols, "start", "length")).alias("wanted")
    )

    def extract_passages(words: Column) -> Column:
        def add_words(passage: Column) -> Column:
            return passage.withField(
                "words", _join_words(words, passage.start, passage.length)
            )

        return F.transform("wanted", add_words)

    source_docs = texts.dropDuplicates(["row"]).join(passages_by_row, "row")
    extracted = source_docs.select(
        "row", F.inline(let(split_words(F.col("text")), extract_passages))
    )
    return extracted.select(
        *passthrough_cols, F.col("row.doc_id").alias("first_id"), "words"
    )


def _search_shards(
    batches: Iterator[pa.RecordBatch], window: int, shard_passages: int
) -> Iterator[pa.RecordBatch]:
    """Build an FM-index per shard, query it with the shard's passages and yield runs of matches.

    Each distinct passage is queried once, using the id of the last document that contains it. Each
    run records the earliest document containing its windows, so every occurrence of the passage
    can be checked against that id.
    """
    for shard in rebatch_by_key(batches, "anchor", shard_passages):
        words = pc.split_pattern(shard["words"].combine_chunks(), " ")
        symbols = words.flatten().dictionary_encode().indices.to_numpy() + 1
        lengths = words.value_lengths().to_numpy()
        index = FMIndex(symbols, lengths, shard["first_id"].to_numpy(), window)
        match_lengths, doc_ids = index.matching_statistics(
            symbols, lengths, shard["last_id"].to_numpy()
        )

        bounds = np.cumsum([0, *lengths])
        hits = np.flatnonzero(match_lengths == window)
        passage_idx, source_ids = (
            np.searchsorted(bounds, hits, side="right") - 1,
            doc_ids[hits],
        )
        offsets = hits - bounds[passage_idx]
        is_run_start = (
            (np.diff(hits, prepend=-2) > 1)
            | (offsets == 0)
            | (source_ids != np.roll(source_ids, 1))
        )
        run_starts = np.flatnonzero(is_run_start)
        yield pa.record_batch(
            {
                **{
                    name: shard[name].to_numpy()[passage_idx[run_starts]]
                    for name in _PASSAGE_KEY
                },
                "first": offsets[run_starts],
                "end": offsets[run_starts]
                + np.diff(run_starts, append=len(hits))
                + window
                - 1,
                "source_id": source_ids[run_starts],
            }
        )


def _match_by_grouping_windows(
    passages: DataFrame, window: int, scratch_dir: str
) -> DataFrame:
    """Match the passages of skewed anchors, too many for one index, by grouping on window hash."""

    def hash_windows(words: Column) -> Column:
        starts = index_range(F.lit(0), F.size(words) - window + 1)
        return F.transform(
            starts, lambda i: F.unhex(F.sha2(_join_words(words, i, window), 256))
        )

    window_hashes = F.posexplode(let(F.split("words", " "), hash_windows)).alias(
        "first", "content"
    )
    windows = passages.select(*_PASSAGE_KEY, "first_id", window_hashes)
    earliest = windows.groupBy("content").agg(
        F.min("first_id").alias("source_id"), F.count("*").alias("n_rows")
    )
    earliest = materialize(earliest, "windows", scratch_dir)
    return salted_join(windows, earliest, ["content"], earliest).select(
        *_PASSAGE_KEY, "first", (F.col("first") + window).alias("end"), "source_id"
    )


def _join_words(words: Column, start: Column, length: Column | int) -> Column:
    """Join consecutive words with spaces. Inside a lambda, ``slice`` would copy the whole array."""
    return F.array_join(
        F.transform(index_range(start, start + length), lambda i: words[i]), " "
    )


def _remove_spans(spans: Column) -> Column:
    def remove_words(words: Column, removed_positions: Column) -> Column:
        kept_positions = F.array_except(
            index_range(F.lit(0), F.size(words)), removed_positions
        )
        kept_words = F.when(spans.isNull(), words).otherwise(
            F.transform(kept_positions, lambda i: words[i])
        )
        return F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            F.size(removed_positions).cast("bigint").alias("n_removed"),
            spans_of(removed_positions).alias("removed_spans"),
            F.array_join(kept_words, " ").alias("kept_text"),
        )

    removed_positions = F.coalesce(covered_positions(F.sort_array(spans)), F.array())
    return let(
        split_words(text_or_empty()),
        lambda words: let(removed_positions, partial(remove_words, words)),
    )
