"""Exact token counts for a byte-level BPE tokenizer, without encoding most of the text.

BPE never merges across pre-tokens, so a text's token count is the sum of its pre-tokens' counts.
Counts for frequent pre-tokens come from a broadcast hash table. Each worker encodes the rest once
and stores their counts in a bounded LRU cache. Pre-tokens are never shuffled.

A pre-token ends where a run of letters, digits or symbols ends, so NumPy can find the boundaries
for many texts at once. When a boundary depends on more than two characters (after whitespace or an
apostrophe, or inside a special token), the pre-token is looked up together with the next one.
"""

import json
import sys
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cached_property, lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meterlens.llm.columns import with_struct_fields
from meterlens.llm.staging import bounded_sample
from meterlens.llm.tasks import broadcast, map_texts, chunk_by_size
from meterlens.sources.filesystem import Location

# Character classes, and a representative character for each class that forms runs.
_UNKNOWN, _LETTER, _NUMBER, _SIGN, _SPACE = range(5)
_CLASS_REPRESENTATIVES = {_LETTER: "a", _NUMBER: "1", _SIGN: "!"}

# These limits bound table and cache memory. Longer pre-tokens are too rare to be worth storing.
_MAX_TABLE_KEY_BYTES = 15
_MAX_CACHE_KEY_BYTES = 96


class TokenCountTable:
    """Linear-probing hash table of token counts for short pre-tokens, stored in two flat arrays."""

    def __init__(self, token_counts: Mapping[bytes, int]):
        self.mask = (1 << (2 * len(token_counts)).bit_length()) - 1
        self.keys = np.zeros(self.mask + 1, f"S{_MAX_TABLE_KEY_BYTES + 1}")
        self.lengths = np.zeros(self.mask + 1, np.uint8)
        for piece, n_tokens in token_counts.items():
            slot = crc32(piece) & self.mask
            while self.lengths[slot]:
                slot = (slot + 1) & self.mask
            self.keys[slot], self.lengths[slot] = _make_table_key(piece), n_tokens

    def get(self, pieces: list[bytes]) -> np.ndarray:
        """Return the token count of each pre-token, or 0 if it is not in the table."""
        keys = np.array(list(map(_make_table_key, pieces)), self.keys.dtype)
        slots = np.fromiter(map(crc32, pieces), np.int64, len(pieces)) & self.mask
        pending = np.arange(len(pieces))
        while len(pending):
            probe_slots = slots[pending]
            pending = pending[
                (self.lengths[probe_slots] > 0)
                & (self.keys[probe_slots] != keys[pending])
            ]
            slots[pending] = (slots[pending] + 1) & self.mask
        return self.lengths[slots].astype(np.int64)


class TokenCounter:
    """Token counter that matches the ``tokenizers`` library with ``add_special_tokens=False``."""

    def __init__(self, tokenizer_json: str, table: TokenCountTable, cache_size: int):
        self.definition = tokenizer_json
        self.table = table
        self.cache_size = cache_size
        self.specials = _get_special_tokens(json.loads(tokenizer_json))

    def count(self, texts: list[bytes]) -> np.ndarray:
        pieces, text_offsets = self.pre_tokens(texts)
        dict_encoded = pieces.dictionary_encode()
        unique_pieces = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        token_counts = self.table.get(unique_pieces)
        miss_indices = np.flatnonzero(token_counts == 0).tolist()
        token_counts[miss_indices] = [
            self._through_cache(unique_pieces[i]) for i in miss_indices
        ]
        prefix_sums = np.pad(
            np.cumsum(token_counts[dict_encoded.indices.to_numpy()]), (1, 0)
        )
        return np.diff(prefix_sums[text_offsets])

    def pre_tokens(self, texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
        """Return the independently encodable pieces of all texts and each text's offset in them."""
        decoded = [text.decode(errors="replace") for text in texts]
        joined = "".join(decoded)
        char_offsets = np.cumsum([0, *map(len, decoded)])
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        classes = self._kinds_of(code_points)

        is_boundary = np.zeros(len(code_points) + 1, bool)
        is_boundary[1:-1] = (
            (classes[1:] != classes[:-1])
            & (classes[:-1] != _SPACE)
            & (code_points[:-1] != ord("'"))
        )
        for special_token in self.specials:
            start = -1
            while (start := joined.find(special_token, start + 1)) >= 0:
                is_boundary[start + 1 : start + len(special_token)] = False
        is_boundary[char_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return _split_at(joined, boundaries), boundaries.searchsorted(char_offsets)

    def encoded_length(self, piece: bytes) -> int:
        return len(self._tokenizer.encode(piece.decode(), add_special_tokens=False))

    def _through_cache(self, piece: bytes) -> int:
        return (
            self._cached(piece)
            if len(piece) <= _MAX_CACHE_KEY_BYTES
            else self.encoded_length(piece)
        )

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        """Classify characters via ``tokenizers``, whose Unicode version may not match Python's."""
        classes = self._kinds.take(code_points)
        split = self._tokenizer.pre_tokenizer.pre_tokenize_str
        is_unknown = classes == _UNKNOWN
        for code_point in np.unique(code_points[is_unknown]):
            matches = (
                char_class
                for char_class, char in _CLASS_REPRESENTATIVES.items()
                if len(split(char + chr(code_point))) == 1
            )
            self._kinds[code_point] = next(matches, _SPACE)
        classes[is_unknown] = self._kinds[code_points[is_unknown]]
        return classes

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _cached(self) -> Callable[[bytes], int]:
        return lru_cache(self.cache_size)(self.encoded_length)

    @cached_property
    def _kinds(self) -> np.ndarray:
        return np.full(sys.maxunicode + 1, _UNKNOWN, np.uint8)


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    table_size: int = 100_000,
    sample_bytes: int = 8 << 20,
    cache_size: int = 400_000,
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` for each text. Both are 0 for null or empty text.

    ``tokenizer_file`` must be a byte-level BPE tokenizer in the ``tokenizers`` JSON format; other
    tokenizer types are rejected. A special token that appears in a text counts as a single token.

    The lookup table holds the ``table_size`` most frequent pre-tokens in a sample of
    ``sample_bytes``, and each worker caches up to ``cache_size`` more. These three parameters
    affect performance only, never the counts.

    Texts are never truncated. Duplicate rows are preserved, and empty input gives empty output.
    Other columns, including nulls, pass through unchanged unless named like an output column.
    """
    spark = docs.sparkSession
    tokenizer_json = Location(spark, tokenizer_file).read_bytes().decode()
    base_counter = TokenCounter(tokenizer_json, TokenCountTable({}), cache_size)
    base_counter_bc = broadcast(spark, base_counter)

    def find_frequent_pieces(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        frequencies = Counter()
        for batch in batches:
            for texts in chunk_by_size(
                batch["text"].cast(pa.large_binary()).to_pylist()
            ):
                pieces, _ = base_counter_bc.value.pre_tokens(texts)
                frequencies.update(pieces.to_numpy(zero_copy_only=False))
        short_pieces = [
            piece
            for piece, _ in frequencies.most_common()
            if len(piece) <= _MAX_TABLE_KEY_BYTES
        ]
        yield pa.record_batch(
            {"piece": pa.array(short_pieces[:table_size], pa.binary())}
        )

    sample_df = bounded_sample(docs, F.lit("any"), sample_bytes)
    frequent_pieces = (
        sample_df.mapInArrow(find_frequent_pieces, "piece BINARY")
        .toArrow()["piece"]
        .to_pylist()
    )
    table = TokenCountTable(
        {piece: base_counter.encoded_length(piece) for piece in frequent_pieces}
    )
    counter_bc = broadcast(spark, TokenCounter(tokenizer_json, table, cache_size))

    def count_bytes_and_tokens(texts: list[bytes]) -> list[tuple]:
        return list(zip(map(len, texts), counter_bc.value.count(texts)))

    return with_struct_fields(
        docs, map_texts(count_bytes_and_tokens, "n_bytes BIGINT, n_tokens BIGINT")
    )


def _split_at(text: str, boundaries: np.ndarray) -> pa.Array:
    """Split ``text`` at ascending character offsets and return the pieces as UTF-8 bytes."""
    data = (text + " ").encode()
    byte_offsets = np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)
    buffers = [None, pa.py_buffer(byte_offsets[boundaries]), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)


def _make_table_key(piece: bytes) -> bytes:
    """Append a terminator that UTF-8 never uses, so truncated or padded keys cannot collide."""
    return piece + b"\xff"


def _get_special_tokens(config: dict) -> frozenset[str]:
    """Validate that the config uses standard byte-level splitting and return its added tokens."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens", [])
    is_supported = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not config["model"].get("dropout")
        and not any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        )
    )
    if not is_supported:
        raise ValueError(
            "only plain byte-level tokenizers without a normaliser are supported"
        )
    return frozenset(token["content"] for token in added_tokens)
