"""Toxicity scoring by the log-likelihood ratio of toxic and non-toxic Kneser-Ney bigram models.

Both are interpolated models (Chen and Goodman, "An Empirical Study of Smoothing Techniques for
Language Modeling", 1998) over all words and bigrams, and they share counts in three ways. Each
backs off to the pooled continuation counts of both classes, so a phrase unseen in one class gets a
small but nonzero probability there. A word too rare to be discriminative is replaced by its stem if
the stem is discriminative. And a bigram whose frequency does not differ significantly between the
classes uses pooled counts, since sampling noise would otherwise outweigh the few real differences.

Counts stay in Spark tables, with words and bigrams keyed by 64-bit hashes. Counting, weighting and
lookups run one hash range at a time, so only that range's shuffle files are on disk.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from meterlens.llm.columns import with_struct_fields
from meterlens.llm.hashed_keys import (
    HashRange,
    TermBatch,
    WeightTable,
    add_weights,
    split_hash_ranges,
    read_block,
    sum_by_hashes,
    materialize_sequentially,
)
from meterlens.llm.staging import materialize
from meterlens.llm.tasks import broadcast, map_texts, chunk_by_size
from meterlens.operators.joins import (
    MAX_HOT_KEYS,
    Lookup,
    full_outer_join_summaries,
    unique_column_name,
)
from meterlens.operators.layout import choose_num_partitions
from meterlens.session import get_broadcast_threshold
from meterlens.sources.scratch import checkpoint, create_scratch_dir, scratch_space

# Start-of-text symbol. It is the hash of the empty string, which never occurs as a word.
START_SYMBOL = xxh64_intdigest(b"") - 2**64

# Per-class occurrence count (n) and document frequency (uses) of each bigram.
_BIGRAM_COUNTS_SCHEMA = (
    "previous BIGINT, symbol BIGINT, n0 BIGINT, n1 BIGINT, uses0 BIGINT, uses1 BIGINT"
)

# Estimated bytes of text per lookup key. Affects task sizing only, never the result.
_BYTES_PER_TERM = 8

# The same estimate per counted bigram, which takes more space than a key.
_BYTES_PER_BIGRAM = 4

# Bytes of text hashed per chunk. Bounded because the per-word arrays are many times larger.
_HASH_CHUNK_BYTES = 1 << 19

# Bytes of text whose word counts are pre-aggregated before Spark sums them.
_COUNT_CHUNK_BYTES = 1 << 22

# Fraction of texts sampled to detect hot keys. Affects their lookup strategy, never the result.
_SAMPLE_FRACTION = 0.01

# Maps non-alphanumeric ASCII characters to spaces and lowercases ASCII letters.
_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
).lower()

# The lowercase form of each code point below U+0800 as two UTF-8 bytes, or 0 if it has no such form.
# Sigma is excluded because its lowercase form depends on its position in the word.
_LOWERCASE_TABLE = [
    b"" if code == ord("Σ") else chr(code).lower().encode() for code in range(0x800)
]
_LOWERCASE_TABLE = np.array(
    [int.from_bytes(lower, "big") * (len(lower) == 2) for lower in _LOWERCASE_TABLE]
)

# A word's stems are its prefixes of these lengths, in characters.
_STEM_LENGTHS = range(4, 9)

_CLASSES = (0, 1)

# Mask n keeps the first n bytes of an eight-byte block.
_PREFIX_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)

# Words up to this many bytes use vectorized hashing, eight bytes per step. Longer ones use xxHash.
_SHORT_SPAN_BYTES = 32

# UTF-8 character length by leading byte. A space maps to 0 so that scans stop at the end of a word.
_CHAR_BYTES = np.array(
    [(b != 32) + (b >= 0xC0) + (b >= 0xE0) + (b >= 0xF0) for b in range(256)]
)


class Stemmer:
    """Stemmer over ``forms``, most discriminative first: stems, or whole words ending in a space."""

    def __init__(self, forms: Sequence[str]):
        self.places = {form: rank for rank, form in enumerate(forms)}
        self.roots = {form[: _STEM_LENGTHS.start] for form in forms}

    def reduce(self, word: bytes) -> bytes:
        """Return the word's top-ranked form, or the word if none matches. Stems end in an ellipsis."""
        full_form = word.decode() + " "
        if full_form[: _STEM_LENGTHS.start] not in self.roots:
            return word
        forms = (full_form, *(full_form[:n] for n in _STEM_LENGTHS))
        best = min(
            filter(self.places.__contains__, forms),
            key=self.places.get,
            default=full_form,
        )
        return word if best == full_form else f"{best}…".encode()


class HashedStemmer:
    """Vectorized equivalent of :class:`Stemmer` that operates on word hashes."""

    def __init__(self, forms: Sequence[str]):
        ranks = Stemmer(forms).places

        def build_rank_table(terms: list[str]) -> WeightTable:
            hashes, idx = np.unique(
                _words_to_symbols([form.encode() for form in terms]), return_index=True
            )
            return WeightTable(
                hashes, np.array([ranks.get(terms[i], len(forms)) for i in idx], int)
            )

        self.words = build_rank_table([form for form in forms if form.endswith(" ")])
        self.beginnings = build_rank_table(
            [*{form[:n].rstrip(" ") for form in forms for n in _STEM_LENGTHS}]
        )
        self.symbols = _words_to_symbols(
            [f"{form}…".removesuffix(" …").encode() for form in forms]
        )
        prefixes = np.array([form.encode().rstrip() for form in forms], "S4").view(
            "<u4"
        )
        self.has_lead = np.zeros(2**18, bool)
        self.has_lead[self._slots(prefixes)] = True

    @staticmethod
    def _slots(prefixes: np.ndarray) -> np.ndarray:
        return prefixes * np.uint32(0x9E3779B1) >> 14

    @cached_property
    def _recent(self) -> np.ndarray:
        """Per-worker direct-mapped cache of stemming results, indexed by a word hash's low bits."""
        return np.zeros(2**17, [("word", np.int64), ("symbol", np.int64)])

    def hash_words(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's span in the concatenated normalized texts and its hash after stemming."""
        buffer, spans, prefixes, symbols = _hash_words(texts)
        candidates = np.flatnonzero(self.has_lead.take(self._slots(prefixes)))
        word_hashes = symbols.take(candidates)
        slots = word_hashes & len(self._recent) - 1
        cached = self._recent.take(slots)
        misses = np.flatnonzero(cached["word"] != word_hashes)
        cached["word"][misses] = word_hashes[misses]
        cached["symbol"][misses] = self._reduce(
            buffer, spans[candidates[misses], 0], word_hashes[misses]
        )
        self._recent.put(slots[misses], cached.take(misses))
        symbols[candidates] = cached["symbol"]
        return spans, symbols

    def _reduce(
        self, buffer: bytes, starts: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        best_rank = np.full(len(symbols), len(self.symbols))
        hits, ranks, _ = self.words.find(symbols)
        best_rank[hits] = ranks

        # Extend each word's prefix one character at a time while it is a prefix of some form.
        active = np.arange(len(best_rank))
        ends = starts
        byte_values = np.frombuffer(buffer, np.uint8)
        for n_chars in range(1, _STEM_LENGTHS.stop):
            ends = ends + _CHAR_BYTES.take(byte_values.take(ends))
            if n_chars in _STEM_LENGTHS:
                _, hashes = _hash_spans(buffer, starts, ends - starts)
                hits, ranks, _ = self.beginnings.find(hashes)
                active = active[hits]
                starts = starts[hits]
                ends = ends[hits]
                best_rank[active] = np.minimum(best_rank[active], ranks)

        matched = np.flatnonzero(best_rank < len(self.symbols))
        symbols[matched] = self.symbols[best_rank[matched]]
        return symbols


@dataclass(frozen=True)
class ToxicityModel:
    """Log-ratio weights of the two language models, and the logistic calibration to a score.

    A text's log-ratio sums ``unseen`` for each word and the ``weights`` of its words and bigrams.
    """

    telling: Lookup
    weights: DataFrame
    unseen: float
    slope: float = 1.0
    intercept: float = 0.0


def train_toxicity(labelled_df: DataFrame, min_ratio: float = 3.0) -> ToxicityModel:
    """Train on all rows with a non-empty ``text`` and ``toxic`` 0 or 1, after deduplication.

    Every word and bigram is counted. A bigram keeps per-class counts if its relative frequency is,
    with confidence, ``min_ratio`` times higher in either class, or if that of its second word or one
    of that word's stems is in the toxic class. If a class has no words, all texts score the smoothed
    fraction of toxic rows.
    """
    spark = labelled_df.sparkSession
    examples = labelled_df.select(F.col("toxic").cast("int"), "text")
    with scratch_space(spark, "toxicity") as scratch_dir:
        # Materialize first, so that any label join's shuffle is released before the next one starts.
        with scratch_space(spark, "labelled") as temp_dir:
            examples = materialize(
                examples.filter("toxic IN (0, 1) AND text <> ''"), "labelled", temp_dir
            )
            examples = materialize(examples.distinct(), "examples", scratch_dir, "zstd")
            forms_lookup = _find_discriminative_forms(examples, min_ratio, temp_dir)
        texts = examples.select(_text_key(F.col("toxic")).alias("row"), "text")
        with scratch_space(spark, "counts") as temp_dir:
            n_bytes = _total_text_bytes(texts)
            models = fit_kneser_ney(
                _count_bigrams(texts, forms_lookup, min_ratio, n_bytes, temp_dir),
                temp_dir,
            )
            model = ToxicityModel(
                forms_lookup, *_compute_weights(*models, split_hash_ranges(n_bytes))
            )

        # Drop weights learned from a single example, so that training texts score much like unseen ones.
        calibration_model = replace(model, weights=model.weights.filter("uses > 1"))
        ratios = _compute_log_ratios(texts, calibration_model, scratch_dir)
        # Rounding leaves some tens of thousands of distinct log-ratios, regardless of corpus size.
        ratio_counts = ratios.groupBy(
            F.round("log_ratio", 3).alias("ratio"), "row.tag"
        ).count()
        histogram = materialize(ratio_counts, "scored", scratch_dir).toArrow()
        slope, intercept = _fit_logistic(
            *(column.to_numpy() for column in histogram.columns)
        )
        return replace(model, slope=slope, intercept=intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``log_ratio``, ``score`` (0 to 1) and ``predicted`` (1 if the score is at least 0.5).

    ``log_ratio`` is the toxic minus the non-toxic log-likelihood per word of the whole text, and
    depends only on the text. It is 0 for a null text or one without words.

    Texts are never truncated. Duplicate rows are each scored, and empty input gives empty output.
    Other columns pass through, including nulls, unless they share a name with a result column.
    """
    text_key = _text_key(F.hash("doc_id"))
    key_col = unique_column_name("row", docs)
    ratio_col = unique_column_name("joined", docs)
    with scratch_space(docs.sparkSession, "toxicity") as scratch_dir:
        ratios = _compute_log_ratios(
            docs.select(text_key.alias("row"), "text"), model, scratch_dir
        )
        ratios = materialize(ratios, "log-ratios")
    joined = docs.withColumn(key_col, text_key).join(
        ratios.toDF(key_col, ratio_col), key_col, "left"
    )
    score = (1 + F.tanh((model.slope * F.col(ratio_col) + model.intercept) / 2)) / 2
    predicted = (score >= 0.5).cast("int").alias("predicted")
    result = F.struct(
        score.alias("score"), predicted, F.col(ratio_col).alias("log_ratio")
    )
    return with_struct_fields(joined, result).drop(key_col, ratio_col)


def fit_kneser_ney(
    bigrams: DataFrame,
    scratch_dir: str,
    vocab_size: int | None = None,
    discount: float = 0.75,
) -> tuple[DataFrame, DataFrame, list[float]]:
    """Fit the non-toxic (0) and toxic (1) models from counts ``(previous, symbol, n0, n1, uses)``.

    Returns the bigrams with probabilities ``p0`` and ``p1``, the symbols with per-class ``backoff``
    and ``continuation``, and the continuation probabilities of an unseen symbol. The probability of
    an unseen bigram is its first symbol's backoff (default 1) times its second's continuation.
    ``vocab_size`` defaults to the number of observed symbols plus one for out-of-vocabulary symbols.
    """

    def smooth(
        count: Column, total: Column, n_types: Column, backoff: Column
    ) -> Column:
        discounted = F.greatest(count - discount, F.lit(0))
        return F.coalesce(
            F.try_divide(discounted + discount * n_types * backoff, total), backoff
        )

    def continuation_probs(*counts: Column) -> list[Column]:
        uniform = F.lit(1 / (vocab_size or sums[5] + 1))
        pooled = smooth(counts[0] + counts[1], F.lit(sums[2]), F.lit(sums[5]), uniform)
        return [
            smooth(counts[c], F.lit(sums[c]), F.lit(sums[3 + c]), pooled)
            for c in _CLASSES
        ]

    def conditional_prob(c: int, count: Column, backoff: Column) -> Column:
        return smooth(count, F.col(f"total{c}"), F.col(f"kinds{c}"), backoff)

    def count_types(prefix: str) -> list[Column]:
        return [F.count_if(F.col(f"n{c}") > 0).alias(f"{prefix}{c}") for c in _CLASSES]

    def join_symbol_stats(df: DataFrame, join_key: str, *columns: str) -> DataFrame:
        stats = symbols.select(F.col("symbol").alias(join_key), *columns)
        n_common = max(get_broadcast_threshold(df.sparkSession) // 512, MAX_HOT_KEYS)
        is_common, _ = _top_k_filter(stats, F.greatest(*columns[:2]), n_common)
        # Broadcast common symbols. Only bigrams of rare symbols are shuffled, which avoids skew.
        common = F.broadcast(stats.filter(is_common))
        rare = df.join(common, join_key, "left_anti").join(stats, join_key)
        return df.join(common, join_key).union(rare)

    totals = [F.sum(f"n{c}").alias(f"total{c}") for c in _CLASSES]
    context_stats = bigrams.groupBy(F.col("previous").alias("symbol")).agg(
        *totals, *count_types("kinds")
    )
    word_stats = bigrams.groupBy("symbol").agg(
        *count_types("seen"), F.sum("uses").alias("uses")
    )
    symbols = materialize(
        full_outer_join_summaries([context_stats, word_stats], ["symbol"]).fillna(0),
        "symbols",
        scratch_dir,
    )
    context_counts = [F.col("seen0"), F.col("seen1"), F.col("seen0") + F.col("seen1")]
    sums = symbols.agg(
        *map(F.sum, context_counts), *(F.count_if(n > 0) for n in context_counts)
    ).first()
    sums = [n or 0 for n in sums]
    unseen_probs = (
        bigrams.sparkSession.range(1)
        .select(*continuation_probs(F.lit(0), F.lit(0)))
        .first()
    )

    continuation_cols = [f"continuation{c}" for c in _CLASSES]
    symbols = symbols.withColumns(
        dict(zip(continuation_cols, continuation_probs(*context_counts)))
    )
    bigrams = join_symbol_stats(
        bigrams, "previous", "kinds0", "kinds1", "total0", "total1"
    )
    bigrams = join_symbol_stats(bigrams, "symbol", "seen0", "seen1", *continuation_cols)
    backoffs = {
        f"backoff{c}": conditional_prob(c, F.lit(0), F.lit(1.0)) for c in _CLASSES
    }
    probs = {
        f"p{c}": conditional_prob(c, F.col(f"n{c}"), F.col(continuation_cols[c]))
        for c in _CLASSES
    }
    return (
        bigrams.withColumns(backoffs | probs),
        symbols.withColumns(backoffs),
        list(unseen_probs),
    )


def _compute_weights(
    bigrams: DataFrame,
    symbols: DataFrame,
    unseen_probs: list[float],
    ranges: list[HashRange],
) -> tuple[DataFrame, float]:
    """Return ``(key, weight, uses)`` for all symbols and bigrams, and an unseen word's log-ratio.

    A symbol's weight assumes that both adjacent bigrams back off, and an observed bigram's weight
    corrects for that. A symbol's bitwise complement cancels the backoff of a text's last word. The
    table stays in the shared directory until the application ends.
    """
    unseen_weight = float(np.log(unseen_probs[1] / unseen_probs[0]))
    ratios = [
        F.col(f"{name}1") / F.col(f"{name}0")
        for name in ("p", "backoff", "continuation")
    ]
    correction, backoff, continuation = map(
        F.log, [ratios[0] / (ratios[1] * ratios[2]), *ratios[1:]]
    )
    frequency = F.when(F.col("symbol") == START_SYMBOL, F.col("total0")).otherwise(
        F.col("uses")
    )
    rotated = F.shiftleft("previous", 1).bitwiseOR(F.shiftrightunsigned("previous", 63))

    def compute_range(hash_range: HashRange) -> DataFrame:
        range_bigrams = bigrams.filter(hash_range.holds(F.col("previous")))
        range_symbols = symbols.filter(hash_range.holds(F.col("symbol")))
        return (
            range_bigrams.select(
                rotated.bitwiseXOR(F.col("symbol")), correction, "uses"
            )
            .union(
                range_symbols.select(
                    "symbol", continuation - unseen_weight + backoff, frequency
                )
            )
            .union(
                range_symbols.filter(backoff != 0).select(
                    F.bitwise_not("symbol"), -backoff, frequency
                )
            )
            .toDF("key", "weight", "uses")
        )

    model_dir = create_scratch_dir(bigrams.sparkSession, "toxicity-model")
    return (
        materialize_sequentially(map(compute_range, ranges), f"{model_dir}/weights"),
        unseen_weight,
    )


def _text_key(tag: Column) -> Column:
    """Build a text's join key from an integer ``tag`` and the hash of the text."""
    return F.struct(tag.alias("tag"), F.xxhash64("text").alias("version"))


def _total_text_bytes(texts: DataFrame) -> int:
    return texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def _compute_log_ratios(
    texts: DataFrame, model: ToxicityModel, scratch_dir: str
) -> DataFrame:
    """Return ``(row, log_ratio)`` for each distinct :func:`_text_key` in ``(row, text)``.

    Weights of keys that are frequent in the model or in these texts are broadcast and summed
    map-side. Other keys are counted per text and joined to their weights in shards, one hash range
    at a time.
    """
    spark, weights = texts.sparkSession, model.weights
    texts, stemmer = _prepare_stemming(texts, model.telling)
    texts = texts.select("row.version", "row.tag", F.col("text").cast("binary"))
    is_frequent, n_rare = _top_k_filter(
        weights, F.col("uses"), get_broadcast_threshold(spark) // 128
    )
    frequent = weights.filter(is_frequent).select("key", "weight").toArrow()
    stemmer_bc = broadcast(spark, stemmer)
    unseen_weight = model.unseen

    def make_term_extractor(
        hash_range: HashRange, known_weights: pa.Table
    ) -> Callable[[pa.RecordBatch], Iterator[TermBatch]]:
        keys, values = (column.to_numpy() for column in known_weights.columns)
        weights_bc = broadcast(
            spark,
            WeightTable(keys[hash_range.holds(keys)], values[hash_range.holds(keys)]),
        )

        def extract_terms(batch: pa.RecordBatch) -> Iterator[TermBatch]:
            for rows, chunk in _chunk_batch(
                _drop_consecutive_duplicates(batch), _HASH_CHUNK_BYTES
            ):
                bigrams = _extract_bigrams(chunk, stemmer_bc.value)
                yield _build_term_batch(
                    rows,
                    bigrams,
                    hash_range,
                    unseen_weight,
                    weights_bc.value,
                    n_rare > 0,
                )

        return extract_terms

    if n_rare:
        hot_keys = _find_hot_keys(
            texts, make_term_extractor(HashRange(), frequent), weights
        )
        frequent = pa.concat_tables([frequent, hot_keys.cast(frequent.schema)])
    n_bytes = _total_text_bytes(texts)
    ranges = split_hash_ranges(n_bytes if n_rare else 0)
    n_entries = (n_rare + n_bytes / _BYTES_PER_TERM) / len(ranges)

    def score_range(hash_range: HashRange) -> DataFrame:
        rare = weights.filter(hash_range.holds(F.col("key")) & ~is_frequent)
        blocks = add_weights(
            texts, make_term_extractor(hash_range, frequent), rare, n_entries
        )
        return blocks.withColumn("part", F.lit(ranges.index(hash_range)))

    return _sum_across_ranges(
        materialize_sequentially(map(score_range, ranges), f"{scratch_dir}/shares"),
        len(ranges),
    )


def _sum_across_ranges(blocks: DataFrame, n_ranges: int) -> DataFrame:
    """Return ``(row, log_ratio)``: each text's weight per word, summed over all ranges' blocks."""
    sum_fields = [(name, i) for name in ("weight", "n_words") for i in range(n_ranges)]

    def unpack_blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for rows, range_idx in zip(
            map(read_block, batch["held"]), batch["part"].to_pylist()
        ):
            pivoted = {
                f"{name}{i}": rows[name].to_numpy() * float(i == range_idx)
                for name, i in sum_fields
            }
            yield pa.record_batch(
                {"version": rows["version"], "tag": rows["tag"], **pivoted}
            )

    n_entries = blocks.agg(F.sum("n_rows")).first()[0] or 0
    n_shards = choose_num_partitions(blocks.sparkSession, n_entries * n_ranges)
    schema = ", ".join(
        ["version BIGINT, tag INT", *(f"{name}{i} DOUBLE" for name, i in sum_fields)]
    )
    totals = sum_by_hashes(blocks, unpack_blocks, schema, ["version", "tag"], n_shards)
    ratio = sum(
        F.col(f"weight{i}") / F.greatest(f"n_words{i}", F.lit(1))
        for i in range(n_ranges)
    )
    return totals.select(
        F.struct("tag", "version").alias("row"), ratio.alias("log_ratio")
    )


def _top_k_filter(
    df: DataFrame, frequency: Column, capacity: int
) -> tuple[Column, int]:
    """Return a predicate for up to ``capacity`` most frequent rows, and the number it excludes."""
    log2_bucket = F.floor(F.log2(F.greatest(frequency, F.lit(1))))
    top_buckets = []
    n_excluded = 0
    for bucket, n_rows in sorted(
        df.groupBy(log2_bucket).count().collect(), reverse=True
    ):
        if (capacity := capacity - n_rows) >= 0:
            top_buckets.append(bucket)
        else:
            n_excluded += n_rows
    return (
        F.greatest(frequency, F.lit(1)) >= 2.0 ** min(top_buckets, default=64),
        n_excluded,
    )


def _find_hot_keys(
    texts: DataFrame, extract_terms: Callable, weights: DataFrame
) -> pa.Table:
    """Return the keys frequent enough to skew a shard, with their weights (0 if unknown)."""

    def extract_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"key": terms.keys})
            for batch in batches
            for terms in extract_terms(batch)
        )

    sampled_keys = texts.sample(_SAMPLE_FRACTION, seed=0).mapInArrow(
        extract_keys, "key BIGINT"
    )
    counts = sampled_keys.groupBy("key").count().filter("count > 2")
    hot_keys = checkpoint(
        counts.orderBy(F.desc("count")).limit(MAX_HOT_KEYS).select("key")
    )
    matched = weights.select("key", "weight").join(
        F.broadcast(hot_keys), "key", "left_semi"
    )
    return matched.union(hot_keys.withColumn("weight", F.lit(0.0))).toArrow()


def _drop_consecutive_duplicates(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Keep the first row of each run of duplicates, so that they cannot skew a shard."""
    versions = batch["version"].to_numpy()
    tags = batch["tag"].to_numpy()
    key_changed = (versions[1:] != versions[:-1]) | (tags[1:] != tags[:-1])
    return batch if key_changed.all() else batch.filter(np.append(True, key_changed))


def _chunk_batch(
    batch: pa.RecordBatch, chunk_bytes: int
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Yield row slices with about ``chunk_bytes`` of text, each with its untruncated texts."""
    for chunk in chunk_by_size(
        (text.as_py() or b"" for text in batch["text"]), limit=chunk_bytes
    ):
        yield batch[: len(chunk)], chunk
        batch = batch[len(chunk) :]


def _normalize_text(text: bytes) -> bytes:
    return (
        text.decode(errors="replace").lower().encode().translate(_NORMALIZATION_TABLE)
    )


def _normalize_texts(texts: list[bytes]) -> list[bytes]:
    """Vectorized :func:`_normalize_text`, using lookup tables for texts of 1- or 2-byte characters."""
    buffer = bytearray(b" ").join([*texts, b""]).translate(_NORMALIZATION_TABLE)
    codes = np.frombuffer(buffer, np.uint8)
    non_ascii = np.flatnonzero(codes > 127)
    first = codes.take(non_ascii).astype(np.int32)
    second = codes.take(non_ascii + 1)
    lower = _LOWERCASE_TABLE.take((first & 31) << 6 | second & 63)
    is_mapped_lead = (first >= 0xC2) & (first < 0xE0) & (second >> 6 == 2) & (lower > 0)
    offsets = non_ascii.compress(is_mapped_lead)
    lower = lower.compress(is_mapped_lead)
    codes[offsets], codes[offsets + 1] = lower >> 8, lower & 255

    bounds = list(accumulate((len(text) + 1 for text in texts), initial=0))
    normalized = [codes[start : end - 1].tobytes() for start, end in pairwise(bounds)]
    unmapped = non_ascii.compress(~(is_mapped_lead | np.roll(is_mapped_lead, 1)))
    for i in np.flatnonzero(np.diff(np.searchsorted(unmapped, bounds))):
        normalized[i] = _normalize_text(texts[i])
    return normalized


def _tokenize(text: bytes) -> list[bytes]:
    return _normalize_text(text).split()


def _class_ratio_lower_bound(
    c: int, totals: Sequence[int | None], prefix: str
) -> Column:
    """Return a lower bound on the frequency ratio of class ``c`` to the other; 0 if one is empty."""
    if not all(totals):
        return F.lit(0.0)
    # A count's square root has a standard error of about 0.5. Shift both by three standard errors.
    lower_bound = F.greatest(F.sqrt(f"{prefix}{c}") - 1.5, F.lit(0)) ** 2 / totals[c]
    upper_bound = (F.sqrt(f"{prefix}{1 - c}") + 1.5) ** 2 / totals[1 - c]
    # Most counts are so small that the bound is 0, so skip the arithmetic for them.
    return F.when(
        F.col(f"{prefix}{c}") > 1.5**2, lower_bound / upper_bound
    ).otherwise(0.0)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each word's per-class document frequency for each chunk of ``(toxic, text)``."""
    chunks = (
        chunk for batch in batches for chunk in _chunk_batch(batch, _COUNT_CHUNK_BYTES)
    )
    for rows, texts in chunks:
        token_lists = pc.ascii_split_whitespace(
            pa.array(_normalize_texts(texts), pa.string())
        )
        words = token_lists.flatten().dictionary_encode()
        text_word_ids = np.sort(
            token_lists.value_parent_indices().to_numpy() << 32
            | words.indices.to_numpy()
        )
        text_word_ids = text_word_ids[np.diff(text_word_ids, prepend=-1) != 0]
        bins = (
            2 * (text_word_ids & 0xFFFFFFFF)
            + rows["toxic"].to_numpy()[text_word_ids >> 32]
        )
        counts = np.bincount(bins, minlength=2 * len(words.dictionary))
        yield pa.record_batch(
            {"word": words.dictionary, "n0": counts[::2], "n1": counts[1::2]}
        )


def _find_discriminative_forms(
    examples: DataFrame, min_ratio: float, scratch_dir: str
) -> Lookup:
    """Return ``(root, forms)``: words and stems that indicate toxicity, keyed by shortest stem."""
    sums = [F.sum(name).alias(name) for name in ("n0", "n1")]
    texts = examples.select("toxic", F.col("text").cast("binary"))
    words = texts.mapInArrow(_count_words, "word STRING, n0 BIGINT, n1 BIGINT").filter(
        "word <> ''"
    )
    words = materialize(words.groupBy("word").agg(*sums), "words", scratch_dir)
    ratio = _class_ratio_lower_bound(1, words.agg(*sums).first(), "n")

    full_form = F.concat("word", F.lit(" "))
    word_forms = F.array_distinct(
        F.array(full_form, *(F.substring(full_form, 1, n) for n in _STEM_LENGTHS))
    )
    forms = words.withColumn("form", F.explode(word_forms)).groupBy("form").agg(*sums)
    root = F.substring("form", 1, _STEM_LENGTHS.start).alias("root")
    form_list = F.collect_list(F.struct((-ratio).alias("order"), "form")).alias("forms")
    discriminative = forms.filter(ratio >= min_ratio).groupBy(root).agg(form_list)
    return Lookup.of(materialize(discriminative, "telling", scratch_dir), "root")


def _prepare_stemming(
    texts: DataFrame, forms_lookup: Lookup
) -> tuple[DataFrame, HashedStemmer]:
    """Return the texts and the stemmer to apply. Forms too large to broadcast are applied by a join."""
    if forms_lookup.n_bytes <= get_broadcast_threshold(texts.sparkSession):
        forms = sorted(forms_lookup.table.select(F.inline("forms")).collect())
        return texts, HashedStemmer([row.form for row in forms])

    def extract_roots(text: bytes) -> list[str]:
        return list(
            {f"{word.decode()} "[: _STEM_LENGTHS.start] for word in _tokenize(text)}
        )

    def stem_texts(raw_texts: pa.Array, forms: pa.Array) -> pa.Array:
        rows = zip(raw_texts.to_pylist(), forms.to_pylist())
        stemmed = (
            map(Stemmer(text_forms or []).reduce, _tokenize(text or b""))
            for text, text_forms in rows
        )
        return pa.array([b" ".join(tokens) for tokens in stemmed], pa.binary())

    roots = map_texts(lambda chunk: list(map(extract_roots, chunk)), "ARRAY<STRING>")
    texts = texts.distinct()
    matched = forms_lookup.join(texts.select("row", F.explode(roots).alias("root")))
    matched = matched.groupBy("row").agg(
        F.sort_array(F.flatten(F.collect_list("forms"))).alias("own")
    )
    text = F.arrow_udf(stem_texts, "binary")(
        F.col("text").cast("binary"), F.col("own.form")
    )
    texts = checkpoint(
        texts.join(matched, "row", "left").select("row", text.alias("text"))
    )
    return texts, HashedStemmer([])


def _count_bigrams(
    texts: DataFrame,
    forms_lookup: Lookup,
    min_ratio: float,
    n_bytes: int,
    scratch_dir: str,
) -> DataFrame:
    """Return ``(previous, symbol, n0, n1, uses)``: per-model bigram counts and document frequency."""
    texts, stemmer = _prepare_stemming(texts, forms_lookup)
    texts = texts.select(F.col("row.tag").alias("toxic"), F.col("text").cast("binary"))
    stemmer_bc = broadcast(texts.sparkSession, stemmer)
    ranges = split_hash_ranges(n_bytes)
    n_shards = choose_num_partitions(
        texts.sparkSession, n_bytes / _BYTES_PER_BIGRAM / len(ranges)
    )

    def count_batch(
        hash_range: HashRange, batch: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        for rows, chunk in _chunk_batch(batch, _HASH_CHUNK_BYTES):
            yield _emit_bigram_counts(
                rows["toxic"].to_numpy(),
                _extract_bigrams(chunk, stemmer_bc.value),
                hash_range,
            )

    def count_range(hash_range: HashRange) -> DataFrame:
        key_cols = ["previous", "symbol"]
        counts = sum_by_hashes(
            texts,
            partial(count_batch, hash_range),
            _BIGRAM_COUNTS_SCHEMA,
            key_cols,
            n_shards,
        )
        return toxic_symbols.join(counts, "left")

    form_text = F.expr("if(endswith(form, ' '), rtrim(form), form || '…')").alias(
        "text"
    )
    forms = forms_lookup.table.select(F.inline("forms")).select(form_text)
    form_hash = map_texts(_words_to_symbols, "BIGINT")
    toxic_symbols = forms.select(
        form_hash.alias("symbol"), F.lit(True).alias("tells")
    ).distinct()
    toxic_symbols = Lookup.of(toxic_symbols, "symbol")

    bigrams = materialize_sequentially(map(count_range, ranges), f"{scratch_dir}/pairs")
    totals = bigrams.agg(F.sum("uses0"), F.sum("uses1")).first()
    is_significant = (
        F.greatest(*(_class_ratio_lower_bound(c, totals, "uses") for c in _CLASSES))
        >= min_ratio
    )
    is_discriminative = F.coalesce("tells", is_significant)
    pooled = F.col("n0") + F.col("n1")
    return bigrams.select(
        "previous",
        "symbol",
        *(
            F.when(is_discriminative, F.col(f"n{c}")).otherwise(pooled).alias(f"n{c}")
            for c in _CLASSES
        ),
        (F.col("uses0") + F.col("uses1")).alias("uses"),
    )


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer in place. It is bijective, so it adds no collisions."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= np.uint64(factor)
    values ^= values >> 31
    return values


def _hash_spans(
    buffer: bytes, starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each span's four-byte prefix and hash. Eight bytes of padding must follow the last span."""
    blocks = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=1)
    first_blocks = blocks[starts] & _PREFIX_MASKS.take(sizes, mode="clip")
    prefixes = first_blocks.astype(np.uint32)
    hashes = _mix_hashes(first_blocks)
    pending = np.flatnonzero(sizes > 8)
    for offset in range(8, _SHORT_SPAN_BYTES, 8):
        if not len(pending):
            break
        remaining = sizes[pending] - offset
        next_blocks = blocks[starts[pending] + offset] & _PREFIX_MASKS.take(
            remaining, mode="clip"
        )
        hashes[pending] = _mix_hashes(hashes[pending] ^ next_blocks)
        pending = pending[remaining > 8]
    long_spans = zip(starts[pending].tolist(), sizes[pending].tolist())
    hashes[pending] = [
        xxh64_intdigest(buffer[start : start + size]) for start, size in long_spans
    ]
    return prefixes, hashes.view(np.int64)


def _hash_words(texts: list[bytes]) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated normalized texts, and each word's span, four-byte prefix and hash."""
    buffer = b" ".join([b"", *texts, b" " * 8])
    is_space = np.frombuffer(buffer, np.uint8) == ord(" ")
    spans = (np.flatnonzero(is_space[1:] != is_space[:-1]) + 1).reshape(-1, 2)
    return buffer, spans, *_hash_spans(buffer, spans[:, 0], spans[:, 1] - spans[:, 0])


def _words_to_symbols(words: list[bytes]) -> np.ndarray:
    return _hash_words(words)[-1]


def _extract_bigrams(
    texts: list[bytes], stemmer: HashedStemmer
) -> tuple[np.ndarray, ...]:
    """Return the text index, previous symbol, symbol and bigram key for every word of every text."""
    texts = _normalize_texts(texts)
    spans, symbols = stemmer.hash_words(texts)
    bounds = (
        np.searchsorted(
            spans.ravel(), np.cumsum([1, *(len(text) + 1 for text in texts)])
        )
        // 2
    )
    n_words = np.diff(bounds)
    previous = np.roll(symbols, 1)
    previous[bounds[:-1][n_words > 0]] = START_SYMBOL
    text_ids = np.repeat(np.arange(len(texts)), n_words)
    return text_ids, previous, symbols, (previous << 1 | (previous < 0)) ^ symbols


def _count_keys_per_text(
    text_ids: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return ascending indices and counts of each text's distinct keys. The keys must be hashes."""
    order = np.argsort(composite_keys := keys + text_ids)
    composite_keys = composite_keys[order]
    run_starts = np.flatnonzero(np.diff(composite_keys, prepend=~composite_keys[:1]))
    counts = np.zeros(len(order), np.int64)
    counts[order[run_starts]] = np.diff(run_starts, append=len(order))
    idx = np.flatnonzero(counts > 0)
    return idx, counts[idx]


def _emit_bigram_counts(
    labels: np.ndarray, words: Sequence[np.ndarray], hash_range: HashRange
) -> pa.RecordBatch:
    """Return per-text class counts for the bigrams whose first symbol is in ``hash_range``."""
    text_ids, previous, symbols, bigram_keys = words
    in_range = np.flatnonzero(hash_range.holds(previous))
    idx, counts = _count_keys_per_text(text_ids[in_range], bigram_keys[in_range])
    idx = in_range[idx]
    uses1 = labels[text_ids[idx]].astype(np.int64)
    uses0 = 1 - uses1
    class_counts = {
        "n0": counts * uses0,
        "n1": counts * uses1,
        "uses0": uses0,
        "uses1": uses1,
    }
    return pa.record_batch(
        {"previous": previous[idx], "symbol": symbols[idx], **class_counts}
    )


def _build_term_batch(
    rows: pa.RecordBatch,
    words: tuple[np.ndarray, ...],
    hash_range: HashRange,
    unseen_weight: float,
    frequent_weights: WeightTable,
    has_rare_keys: bool,
) -> TermBatch:
    """For each text's keys in ``hash_range``, sum those in ``frequent_weights`` and count the rest.

    The remaining keys are emitted only if ``has_rare_keys``, meaning the model has further weights.
    """
    text_ids, _, symbols, bigram_keys = words
    bounds = np.searchsorted(text_ids, np.arange(len(rows) + 1))
    n_words = np.diff(bounds)
    last_word_idx = bounds[1:][n_words > 0] - 1
    key_groups = [
        symbols,
        bigram_keys,
        ~symbols[last_word_idx],
        np.full(len(last_word_idx), START_SYMBOL),
    ]
    in_range = [np.flatnonzero(hash_range.holds(keys)) for keys in key_groups]
    keys = np.concatenate([keys[idx] for keys, idx in zip(key_groups, in_range)])
    text_ids = text_ids[
        np.concatenate([*in_range[:2], *(last_word_idx[idx] for idx in in_range[2:])])
    ]

    # Only the range containing START_SYMBOL adds the per-word base weight, so it is counted once.
    hits, weights, misses = frequent_weights.find(keys)
    sums = unseen_weight * n_words * hash_range.holds(START_SYMBOL) + np.bincount(
        text_ids[hits], weights, len(rows)
    )
    partial_sums = {
        "version": rows["version"],
        "tag": rows["tag"],
        "n_words": n_words,
        "weight": sums,
    }

    misses = misses if has_rare_keys else misses[:0]
    idx, counts = _count_keys_per_text(text_ids[misses], keys[misses])
    return TermBatch(
        pa.record_batch(partial_sums), text_ids[misses[idx]], keys[misses[idx]], counts
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _fit_logistic(
    values: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> list[float]:
    """Fit slope and intercept with damped Newton steps. Weak priors keep both finite on any data."""
    inputs = np.stack([np.append(values, 0.0), np.ones(len(values) + 1)])
    targets = np.append(labels, 0.25)
    counts = np.append(counts, 1)
    ridge = np.diag([1e-4, 1e-9])
    weights = np.zeros(2)
    for _ in range(200):
        scores = _sigmoid(weights @ inputs)
        gradient = inputs @ (counts * (scores - targets)) + ridge @ weights
        hessian = inputs * (counts * scores * (1 - scores)) @ inputs.T + ridge
        weights -= np.linalg.solve(hessian, gradient) / 4
    return weights.tolist()
