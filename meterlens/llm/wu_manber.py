"""Multi-pattern byte string search, vectorized by advancing many cursors through the text at once.

See Wu and Manber, "A Fast Algorithm for Multi-Pattern Searching" (1994).
"""

from collections.abc import Iterator

import numpy as np

from meterlens.llm.tasks import expand_ranges

# The shortest pattern limits the shift, so patterns are split into separate tables at these lengths.
_LENGTH_CLASSES = (8, 24)

_MAX_WINDOW = 64
_BYTES_PER_CURSOR = 512
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WuManber:
    """Matcher for the patterns ``source[start:end]``. Spans may overlap but must not be empty."""

    def __init__(self, source: bytes, starts: np.ndarray, ends: np.ndarray):
        self.source = source
        self.starts = starts
        self.ends = ends
        length_classes = np.digitize(ends - starts, _LENGTH_CLASSES)
        blocks = _to_uint64_blocks(source)
        pattern_groups = (
            np.flatnonzero(length_classes == c) for c in np.unique(length_classes)
        )
        self.tables = [
            _ShiftTables(blocks, ids, starts[ids], ends[ids]) for ids in pattern_groups
        ]

    def find(self, text: bytes) -> Iterator[tuple[int, int]]:
        """Yield the position and pattern index of every match, in no particular order."""
        blocks = _to_uint64_blocks(text)
        for tables in self.tables:
            for positions, pattern_ids in tables.candidates(blocks):
                candidates = np.stack(
                    [
                        positions,
                        pattern_ids,
                        self.starts[pattern_ids],
                        self.ends[pattern_ids],
                    ]
                )
                for position, pattern_id, start, end in candidates.T.tolist():
                    if text.startswith(self.source[start:end], position):
                        yield position, pattern_id


class _ShiftTables:
    """Shift table and hash buckets for the first ``window`` bytes of a group of patterns."""

    def __init__(
        self,
        blocks: np.ndarray,
        pattern_ids: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ):
        self.window = min(int((ends - starts).min()), _MAX_WINDOW)
        self.block = min(self.window, 8, 2 + self.window // 4)
        self.last = self.window - self.block
        self.bits = min((32 * len(pattern_ids) * (self.last + 1)).bit_length(), 24)

        # How far a window ending in a given block can shift without skipping a match.
        self.shifts = np.full(1 << self.bits, self.last + 1, np.uint8)
        for offset in range(self.last + 1):
            self.shifts[self._slot(blocks[starts + offset])] = self.last - offset

        keys = self._bucket_keys(blocks, starts)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.patterns = pattern_ids[order]

    def candidates(self, blocks: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the positions with a zero shift, each paired with the patterns in its bucket."""
        n_positions = len(blocks) - self.window + 1
        cursors = np.arange(0, n_positions, _BYTES_PER_CURSOR)
        limits = np.minimum(cursors + _BYTES_PER_CURSOR, n_positions)
        while len(cursors):
            shifts = self.shifts[self._slot(blocks[cursors + self.last])]
            positions = cursors[shifts == 0]
            keys = self._bucket_keys(blocks, positions)
            position_idx, pattern_idx = expand_ranges(
                *self.keys.searchsorted([keys, keys + 1])
            )
            if len(pattern_idx):
                yield positions[position_idx], self.patterns[pattern_idx]
            cursors += np.maximum(shifts, 1)
            cursors, limits = cursors[cursors < limits], limits[cursors < limits]

    def _slot(self, blocks: np.ndarray) -> np.ndarray:
        masked = (
            blocks << np.uint64(64 - 8 * self.block) >> np.uint64(64 - 8 * self.block)
        )
        return (masked * _HASH_MULTIPLIER >> np.uint64(64 - self.bits)).view(np.int64)

    def _bucket_keys(self, blocks: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Combine the hashes of each window's last block (bucket) and first block (prefix filter)."""
        return self._slot(blocks[starts + self.last]) << self.bits | self._slot(
            blocks[starts]
        )


def _to_uint64_blocks(data: bytes) -> np.ndarray:
    """Return the eight bytes starting at each offset as a little-endian integer."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=1)
