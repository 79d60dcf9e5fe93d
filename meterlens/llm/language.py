"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts. A byte is encoded in the longest context in the tree,
escaping to shorter contexts until it is found, using escape method C with full exclusion (Moffat,
"Implementing the PPM Data Compression Scheme", 1990). Counts are frozen after training, and the
predicted language is the one that encodes the text in the fewest bits.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlens.llm.columns import text_or_empty, with_struct_fields
from meterlens.llm.staging import bounded_sample
from meterlens.llm.tasks import (
    CHUNK_BYTES,
    broadcast,
    expand_ranges,
    map_texts,
    chunk_by_size,
)

UNDETERMINED = "und"

# Padding that provides the context for a text's first bytes. This byte never occurs in UTF-8.
_START_MARKER = b"\xff"


@dataclass(frozen=True)
class _ContextLevel:
    """The contexts of one length and their n-grams (a context plus the byte that followed it)."""

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


class ContextTree:
    """The PPM model of one language. N-grams are packed into integers, last byte lowest."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        self.levels, parent_stats = [], None
        for length in range(order + 1):
            level_ngrams, inverse = np.unique(
                _last_bytes(ngrams, length + 1), return_inverse=True
            )
            freqs = np.bincount(inverse, counts)
            contexts, context_idx, n_symbols = np.unique(
                level_ngrams >> 8, return_inverse=True, return_counts=True
            )
            totals = np.bincount(context_idx, freqs) + n_symbols
            # An escape excludes this context's bytes from the shorter context. Counts are frozen,
            # so the resulting renormalization can be precomputed into the escape cost.
            if parent_stats is None:
                remaining_mass = np.maximum(256 - n_symbols, 1) / 256
            else:
                parent, (parent_freqs, parent_totals) = self.levels[-1], parent_stats
                parent_ngram_idx = np.searchsorted(
                    parent.grams, _last_bytes(level_ngrams, length)
                )
                parent_context_idx = np.searchsorted(
                    parent.contexts, _last_bytes(contexts, length - 1)
                )
                remaining_mass = (
                    1
                    - np.bincount(context_idx, parent_freqs[parent_ngram_idx])
                    / parent_totals[parent_context_idx]
                )
            ngram_bits = -np.log2(freqs / totals[context_idx])
            escape_bits = -np.log2(n_symbols / totals / remaining_mass)
            self.levels.append(
                _ContextLevel(level_ngrams, ngram_bits, contexts, escape_bits)
            )
            parent_stats = freqs, totals

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given the preceding bytes."""
        bits = np.zeros(len(ngrams))
        unresolved = np.arange(len(ngrams))
        for length, level in reversed(list(enumerate(self.levels))):
            suffixes = _last_bytes(ngrams[unresolved], length + 1)
            has_ngram, indices = _search_sorted(level.grams, suffixes)
            bits[unresolved[has_ngram]] += level.gram_bits[indices]
            unresolved = unresolved[~has_ngram]
            has_context, indices = _search_sorted(
                level.contexts, suffixes[~has_ngram] >> 8
            )
            bits[unresolved[has_context]] += level.escape_bits[indices]
        bits[unresolved] += 8
        return bits


@dataclass(frozen=True)
class LanguageModels:
    """One context tree per language, sorted by language name."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Return the total code length in bits of each text (row) in each language (column)."""
        lengths = np.zeros((len(texts), len(self.trees)))
        for text_indices, offsets, ngrams in _extract_ngrams(texts, self.order):
            encoded = pa.array(ngrams).dictionary_encode()
            distinct = encoded.dictionary.to_numpy()
            inverse = encoded.indices.to_numpy()
            sort_order = np.argsort(distinct)
            bits = np.empty(len(distinct))
            for lang_idx, tree in enumerate(self.trees.values()):
                bits[sort_order] = tree.bits(distinct[sort_order])
                np.add.at(
                    lengths[:, lang_idx],
                    text_indices,
                    np.add.reduceat(bits.take(inverse), offsets),
                )
        return lengths


def train_language_models(
    docs: DataFrame,
    order: int = 3,
    sample_bytes: int = 8 << 20,
    max_languages: int = 500,
) -> LanguageModels:
    """Train models with contexts of up to ``order`` bytes on documents with a ``lang`` and a text.

    Training reads a sample of at most ``sample_bytes``, split equally across languages. This also
    bounds the model size, since there cannot be more highest-order n-grams than sampled bytes.
    """
    if not 0 <= order <= 6:
        raise ValueError("the order must lie between 0 and 6")
    sample_df = bounded_sample(docs, F.col("lang"), sample_bytes, max_languages)
    counts_df = sample_df.mapInArrow(
        partial(_count_ngrams, order=order), "label STRING, gram BIGINT, n BIGINT"
    )
    counts, trees = counts_df.toArrow(), {}
    for language in sorted(pc.unique(counts["label"]).to_pylist()):
        lang_counts = counts.filter(pc.field("label") == language)
        trees[language] = ContextTree(
            lang_counts["gram"].to_numpy(), lang_counts["n"].to_numpy(), order
        )
    return LanguageModels(order, trees)


def identify_language(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add ``lang_pred``, its posterior probability ``score`` and its code length ``code_bits``.

    Prediction uses only the text, with a uniform prior over languages. Ties go to the language name
    that sorts first. A text that is null or has no letters gets ``und`` with score 0 and null bits,
    as does every text if no languages were trained.

    Texts are never truncated. Duplicate rows are each scored, and empty input gives empty output.
    Other columns pass through, including nulls, unless their name matches an output column.
    """
    broadcast_models = broadcast(docs.sparkSession, models)

    def predict(texts: list[bytes]) -> list[tuple | None]:
        languages = list(broadcast_models.value.trees)
        if not languages:
            return [None] * len(texts)
        lengths = broadcast_models.value.code_lengths(texts)
        best_indices = lengths.argmin(axis=1)
        min_bits = lengths.min(axis=1)
        scores = 1 / np.exp2(min_bits[:, None] - lengths).sum(axis=1)
        return list(zip((languages[i] for i in best_indices), scores, min_bits))

    prediction = map_texts(predict, "lang_pred STRING, score DOUBLE, code_bits DOUBLE")
    fallback = F.struct(
        F.lit(UNDETERMINED).alias("lang_pred"),
        F.lit(0.0).alias("score"),
        F.lit(None).cast("double").alias("code_bits"),
    )
    has_letter = text_or_empty().rlike(r"\p{L}")
    return with_struct_fields(
        docs, F.coalesce(F.when(has_letter, prediction), fallback)
    )


def _count_ngrams(
    batches: Iterable[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for label in pc.unique(batch["label"]):
            texts = (
                batch["text"]
                .filter(pc.equal(batch["label"], label))
                .cast(pa.large_binary())
            )
            ngrams = np.concatenate(
                [ngrams for *_, ngrams in _extract_ngrams(texts.to_pylist(), order)]
            )
            ngrams, counts = np.unique(ngrams, return_counts=True)
            labels = pa.repeat(label, len(ngrams))
            yield pa.record_batch({"label": labels, "gram": ngrams, "n": counts})


def _extract_ngrams(
    texts: list[bytes], order: int
) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
    """Yield the n-gram ending at each byte, in batches of text chunks.

    Each batch holds the text index of each chunk, each chunk's first n-gram offset, and the n-grams.
    """

    def iter_chunks() -> Iterator[tuple[int, bytes]]:
        for text_idx, text in enumerate(texts):
            padded = _START_MARKER * order + text
            for start in range(0, len(text), CHUNK_BYTES):
                yield text_idx, padded[start : start + order + CHUNK_BYTES]

    for batch in chunk_by_size(
        iter_chunks(), lambda chunk: len(chunk[1]), 2 * CHUNK_BYTES
    ):
        text_indices, chunks = zip(*batch)
        data = b"".join([*chunks, bytes(8)])
        bounds = np.cumsum([0, *map(len, chunks)])
        _, starts = expand_ranges(bounds[:-1], bounds[1:] - order)
        byte_windows = np.ndarray(bounds[-1], ">u8", data, strides=1)
        ngrams = (byte_windows[starts] >> (8 * (7 - order))).view(np.int64)
        yield list(text_indices), bounds[:-1] - order * np.arange(len(chunks)), ngrams


def _last_bytes(ngrams: np.ndarray, n: int) -> np.ndarray:
    return ngrams & ((1 << 8 * n) - 1)


def _search_sorted(
    sorted_array: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up values in a non-empty sorted array; return a match mask and the matches' indices."""
    indices = np.searchsorted(sorted_array, values).clip(max=len(sorted_array) - 1)
    is_found = sorted_array[indices] == values
    return is_found, indices[is_found]
