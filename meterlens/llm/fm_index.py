"""An FM-index over sequences of integer symbols, with search vectorised across query sequences.

See Ferragina and Manzini, "Opportunistic Data Structures with Applications" (2000), and Ohlebusch,
Gog and Kügel, "Computing Matching Statistics and Maximal Exact Matches on Compressed Full-Text
Indexes" (2010).
"""

import numpy as np

_LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class WaveletTree:
    """A wavelet tree of non-negative integers, with a packed bit vector and rank counts per level.

    The nodes of each level are stored contiguously, left children first (the wavelet matrix
    layout). Position ranges are ``(2, n)`` arrays, with starts in row 0 and ends in row 1.
    """

    def __init__(self, values: np.ndarray):
        self.levels = []
        for bit in reversed(range(int(values.max(initial=0)).bit_length())):
            is_set = (values & (1 << bit)) != 0
            packed = np.packbits(is_set, bitorder="little")
            words = np.pad(packed, (0, 16 - len(packed) % 8)).view("<u8")
            popcounts = np.bitwise_count(words).astype(np.int64)
            left = np.compress(~is_set, values)
            self.levels.append(
                (bit, words, np.cumsum(popcounts) - popcounts, len(left))
            )
            values = np.concatenate([left, np.compress(is_set, values)])

    def to_leaves(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map each position to its symbol's leaf offset plus the symbol's rank at that position."""
        for bit, words, ones_before, n_left in self.levels:
            ones = _rank(words, ones_before, positions)
            positions = np.where(symbols & (1 << bit), n_left + ones, positions - ones)
        return positions

    def smallest(self, ranges: np.ndarray) -> np.ndarray:
        """Return the minimum value in each range. Ranges must not be empty."""
        min_values = np.zeros(ranges.shape[1], np.int64)
        for _, words, ones_before, n_left in self.levels:
            ones = _rank(words, ones_before, ranges)
            zeros = ranges - ones
            goes_right = zeros[0] == zeros[1]
            min_values = 2 * min_values + goes_right
            ranges = np.where(goes_right, n_left + ones, zeros)
        return min_values


class FMIndex:
    """Finds matches of up to ``depth`` symbols and the smallest owner id containing each match.

    ``symbols`` holds the concatenated sequences and must be positive. ``lengths`` and ``owners``
    have one entry per sequence. The index stores neither the text nor its suffix array.
    """

    def __init__(
        self, symbols: np.ndarray, lengths: np.ndarray, owners: np.ndarray, depth: int
    ):
        text = np.insert(symbols.astype(np.int32), np.cumsum(lengths), 0)
        suffix_array, self.shared = _sort_suffixes(text, depth)
        self.depth, self.size = depth, len(text)
        self.wider_start = _previous_smaller(self.shared)
        self.wider_end = len(text) - _previous_smaller(self.shared[::-1])[::-1]

        self.preceding = WaveletTree(text[suffix_array - 1])
        counts = np.bincount(text)
        leaf_offsets = self.preceding.to_leaves(
            np.arange(len(counts)), np.zeros_like(counts)
        )
        self.leaf_to_row = np.cumsum(counts) - counts - leaf_offsets

        self.owners, owner_ranks = np.unique(owners, return_inverse=True)
        self.row_owners = WaveletTree(
            np.repeat(owner_ranks.astype(np.int32), lengths + 1)[suffix_array]
        )

    def matching_statistics(
        self, symbols: np.ndarray, lengths: np.ndarray, owner_limits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and smallest owner id of the longest match starting at each position.

        Only owner ids below the sequence's entry in ``owner_limits`` are eligible. Sequences are
        scanned right to left. Each step prepends the next symbol to the match; if that fails, the
        match is shortened from the right and the step is retried.
        """
        match_lengths = np.zeros(len(symbols), np.int32)
        match_owners = np.zeros(len(symbols), np.int64)
        cursors = np.cumsum(lengths) - 1
        starts = cursors + 1 - lengths
        intervals = np.tile([[0], [self.size]], len(lengths))
        current_len = np.zeros(len(lengths), np.int64)
        while len(active := np.flatnonzero(cursors >= starts)):
            candidates = self._prepend(symbols[cursors[active]], intervals[:, active])
            non_empty = np.flatnonzero(candidates[0] < candidates[1])
            min_owners = self.owners[self.row_owners.smallest(candidates[:, non_empty])]
            is_eligible = min_owners < owner_limits[active[non_empty]]
            accepted = non_empty[is_eligible]
            extended = active[accepted]
            failed = np.delete(active, accepted)

            intervals[:, extended] = candidates[:, accepted]
            current_len[extended] += 1
            match_lengths[cursors[extended]], match_owners[cursors[extended]] = (
                current_len[extended],
                min_owners[is_eligible],
            )
            cursors[extended] -= 1
            cursors[failed[current_len[failed] == 0]] -= 1
            intervals[:, failed], current_len[failed] = self._parents(
                intervals[:, failed]
            )

            at_max_depth = extended[current_len[extended] == self.depth]
            parent_intervals, parent_len = self._parents(intervals[:, at_max_depth])
            intervals[:, at_max_depth] = np.where(
                parent_len == self.depth - 1,
                parent_intervals,
                intervals[:, at_max_depth],
            )
            current_len[at_max_depth] = self.depth - 1
        return match_lengths, match_owners

    def _prepend(self, symbols: np.ndarray, intervals: np.ndarray) -> np.ndarray:
        """Run one backward search step: return each match's interval after prepending a symbol."""
        is_known = symbols < len(self.leaf_to_row)
        symbols = symbols * is_known
        return (
            self.preceding.to_leaves(symbols, intervals) + self.leaf_to_row[symbols]
        ) * is_known

    def _parents(self, intervals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the parent LCP interval of each match and its prefix length.

        The parent is the longest prefix that occurs more often than the match itself.
        """
        boundary = np.where(
            self.shared[intervals[0]] >= self.shared[intervals[1]],
            intervals[0],
            intervals[1],
        )
        return (
            np.stack([self.wider_start[boundary], self.wider_end[boundary]]),
            self.shared[boundary],
        )


def _rank(
    words: np.ndarray, ones_before: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    word_idx = positions >> 6
    low_bits = words.take(word_idx) & _LOW_BIT_MASKS.take(positions & 63)
    return ones_before.take(word_idx) + np.bitwise_count(low_bits)


def _sort_suffixes(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and longest common prefix (LCP) array, up to ``depth`` symbols."""
    n = len(text)
    ranks = [np.pad(text + 1, (0, 4 * depth))]
    for level in range(depth.bit_length()):
        width = 1 << level
        rank_pairs = ranks[-1][:n].astype(np.int64) << 32 | ranks[-1][width : width + n]
        suffix_array = np.argsort(rank_pairs)
        ranks.append(np.zeros_like(ranks[0]))
        ranks[-1][suffix_array] = np.cumsum(
            np.diff(rank_pairs[suffix_array], prepend=0) != 0
        )
    lcp = np.zeros(n - 1, np.int64)
    for level in reversed(range(depth.bit_length())):
        are_equal = ranks[level].take(suffix_array[:-1] + lcp) == ranks[level].take(
            suffix_array[1:] + lcp
        )
        lcp += are_equal * (1 << level)
    return suffix_array, np.pad(np.minimum(lcp, depth), 1).astype(
        np.min_scalar_type(depth)
    )


def _previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of each element's previous smaller value, or 0 for elements that are zero.

    The first element must be zero.
    """
    prev_idx = (np.arange(len(values), dtype=np.int32) - 1) * (values > 0)
    pending = np.flatnonzero(values)
    while len(pending := pending[values[prev_idx[pending]] >= values[pending]]):
        prev_idx[pending] = prev_idx[prev_idx[pending]]
    return prev_idx
