"""A per-shard FM-index (Ferragina and Manzini, 2000) with vectorized search in NumPy."""

from __future__ import annotations

import numpy as np

SEPARATOR = 0
NO_POSITION = np.iinfo(np.int64).max

_LANE = 128


class BitVector:
    """A bit vector packed into 64-bit words, with cumulative popcounts for rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        self.size = len(bits)
        padded = np.zeros((len(bits) // 64 + 1) * 64, bool)
        padded[: len(bits)] = bits
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        popcounts = np.bitwise_count(self._words)
        self._before = np.cumsum(popcounts, dtype=np.int64) - popcounts

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_indices = positions >> 6
        low_masks = (np.uint64(1) << (positions & 63).view(np.uint64)) - np.uint64(1)
        return self._before[word_indices] + np.bitwise_count(
            self._words[word_indices] & low_masks
        )


class WaveletTree:
    """A Huffman-shaped wavelet tree, which encodes a sequence within one bit per symbol of its entropy.

    Symbols must be numbered in ascending order of frequency. Each level is one bit vector, as in a wavelet matrix.
    Codes end in the last nodes of a level, so the next is simply shorter (Claude, Navarro and Ordóñez, 2015).
    """

    def __init__(self, symbols: np.ndarray) -> None:
        counts = np.bincount(symbols)
        lengths = _huffman_code_lengths(np.maximum(counts, 1))
        self._codes = _codes(lengths)
        self._alphabets = np.array(
            [np.count_nonzero(lengths > level) for level in range(lengths[0])]
        )
        self._levels = []
        codes = self._codes[symbols]
        for level, alphabet_size in enumerate(self._alphabets):
            codes = codes[: counts[:alphabet_size].sum()]
            bits = (codes & (1 << level)) != 0
            zero_codes = codes.compress(~bits)
            self._levels.append((BitVector(bits), len(zero_codes)))
            codes = np.concatenate([zero_codes, codes.compress(bits)])

    @property
    def size(self) -> int:
        """The total number of bits across all levels."""
        return sum(bits.size for bits, _ in self._levels)

    def sorted_rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the LF mapping: the count of all smaller symbols plus each symbol's rank at its position."""
        order = np.argsort(symbols)
        symbols = symbols[order]
        positions = positions.take(order, axis=-1)
        codes = self._codes[symbols]
        for level, num_active in enumerate(
            symbols.searchsorted(self._alphabets).tolist()
        ):
            if not num_active:
                break
            (bits, num_zeros), active_positions = (
                self._levels[level],
                positions[..., :num_active],
            )
            ones_before = bits.rank(active_positions)
            active_positions -= ones_before
            active_positions += ((codes[:num_active] >> level) & 1) * (
                num_zeros + ones_before - active_positions
            )
        ranks = np.empty_like(positions)
        ranks[..., order] = positions
        return ranks


class MinimumTree:
    """A min segment tree for next-smaller-value queries. The last value must be below every queried threshold."""

    def __init__(self, values: np.ndarray) -> None:
        self._leaves = 1 << len(values).bit_length()
        levels = [np.pad(values, (0, self._leaves - len(values)), "edge")]
        while len(levels[-1]) > 1:
            levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))
        self._nodes = np.concatenate([levels[-1], *reversed(levels)])

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at the given positions."""
        return self._nodes[positions + self._leaves]

    def next_below(self, positions: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Return the first index at or after each position whose value is below the corresponding threshold."""
        nodes = positions + self._leaves
        active = np.arange(len(nodes))
        while len(active := active[self._nodes[nodes[active]] >= thresholds[active]]):
            right = nodes[active] + 1
            nodes[active] = right // (right & -right)
        active = np.arange(len(nodes))
        while len(active := active[nodes[active] < self._leaves]):
            left = 2 * nodes[active]
            nodes[active] = left + (self._nodes[left] >= thresholds[active])
        return nodes - self._leaves


class FMIndex:
    """An index for matches of up to ``depth`` symbols. It stores neither the text nor its suffix array.

    ``symbols`` are positive, with a ``SEPARATOR`` after each passage. ``origins`` holds each symbol's source position.
    For every distinct substring of ``depth`` symbols, the index stores the minimum origin at which it starts.
    """

    def __init__(self, symbols: np.ndarray, origins: np.ndarray, depth: int) -> None:
        self._size, self._depth = len(symbols), depth
        self._by_frequency = np.argsort(np.argsort(np.bincount(symbols), kind="stable"))
        symbols = self._by_frequency[symbols]
        suffix_array = _build_suffix_array(symbols, depth + 1)
        self._transform = WaveletTree(symbols[suffix_array - 1])
        lcp = _build_lcp_array(symbols, suffix_array, depth)
        self._rightward = MinimumTree(lcp)
        self._leftward = MinimumTree(lcp[::-1])
        self._run_starts = BitVector(lcp[:-1] < depth)
        self._least_origins = np.minimum.reduceat(
            origins[suffix_array], np.flatnonzero(lcp[:-1] < depth)
        )

    def matching_statistics(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the length of the longest match starting at each query position, capped at the index depth.

        The second array holds the minimum origin of each full-depth match, and ``NO_POSITION`` for shorter ones. The
        query is split into overlapping chunks (lanes), which are all searched backward in lockstep.
        """
        lane_starts = np.arange(0, len(query), _LANE)
        padded = np.full(len(lane_starts) * _LANE + self._depth, SEPARATOR)
        padded[: len(query)] = np.where(
            query < len(self._by_frequency), query, SEPARATOR
        )
        lengths = np.zeros(len(padded), np.int32)
        origins = np.full(len(padded), NO_POSITION)

        intervals = np.repeat([[0], [self._size]], len(lane_starts), axis=1)
        match_lengths = np.zeros(len(lane_starts), np.int64)
        for offset in reversed(range(_LANE + self._depth - 1)):
            self._prepend(padded[lane_starts + offset], intervals, match_lengths)
            if offset < _LANE:
                full_matches = np.flatnonzero(match_lengths == self._depth)
                lengths[lane_starts + offset] = match_lengths
                origins[lane_starts[full_matches] + offset] = self._least_origins[
                    self._run_starts.rank(intervals[0, full_matches])
                ]
        return lengths[: len(query)], origins[: len(query)]

    def _prepend(
        self, symbols: np.ndarray, intervals: np.ndarray, match_lengths: np.ndarray
    ) -> None:
        """Run one backward search step in every lane, truncating each match on the right until it can be extended."""
        is_separator = symbols == SEPARATOR
        (
            intervals[0, is_separator],
            intervals[1, is_separator],
            match_lengths[is_separator],
        ) = (0, self._size, 0)
        symbols = self._by_frequency[symbols]
        active = np.flatnonzero(~is_separator)
        while len(active):
            low, high = self._transform.sorted_rank(
                symbols[active], intervals.take(active, axis=1)
            )
            found = low < high
            extended = active[found]
            active = active[~found & (match_lengths[active] > 0)]
            intervals[0, extended], intervals[1, extended] = low[found], high[found]
            match_lengths[extended] += 1
            match_lengths[active] = self._rightward.at(intervals[:, active]).max(
                axis=0, initial=0
            )
            self._widen(active, intervals, match_lengths)
        too_long = np.flatnonzero(match_lengths > self._depth)
        match_lengths[too_long] = self._depth
        self._widen(too_long, intervals, match_lengths)

    def _widen(
        self, lanes: np.ndarray, intervals: np.ndarray, match_lengths: np.ndarray
    ) -> None:
        """Expand the intervals of the given lanes to cover all suffixes that start with their truncated matches."""
        intervals[0, lanes] = self._size - self._leftward.next_below(
            self._size - intervals[0, lanes], match_lengths[lanes]
        )
        intervals[1, lanes] = self._rightward.next_below(
            intervals[1, lanes], match_lengths[lanes]
        )


def _huffman_code_lengths(counts: np.ndarray) -> np.ndarray:
    """Compute Huffman code lengths for counts sorted in ascending order.

    Each pass pairs up all subtrees whose weight is at most the sum of the two smallest weights.
    """
    weights = counts
    subtree_ids = np.arange(len(counts))
    lengths = np.zeros(len(counts), np.int64)
    while len(weights) > 1:
        num_paired = weights.searchsorted(weights[0] + weights[1], "right") // 2 * 2
        lengths += subtree_ids < num_paired
        merged = np.concatenate(
            [weights[:num_paired:2] + weights[1:num_paired:2], weights[num_paired:]]
        )
        order = np.argsort(merged, kind="stable")
        weights = merged[order]
        subtree_ids = np.argsort(order)[
            np.where(
                subtree_ids < num_paired,
                subtree_ids // 2,
                subtree_ids - num_paired // 2,
            )
        ]
    return np.sort(lengths)[::-1]


def _codes(lengths: np.ndarray) -> np.ndarray:
    """Assign prefix codes for descending code lengths, least significant bit first, with leaves in symbol order."""
    codes = np.zeros(len(lengths), np.int64)
    internal_nodes = np.zeros(1, np.int64)
    for level in range(lengths[0]):
        nodes = np.concatenate([internal_nodes, internal_nodes | (1 << level)])
        leaves = np.flatnonzero(lengths == level + 1)
        internal_nodes, codes[leaves] = np.split(nodes, [len(nodes) - len(leaves)])
    return codes


def _build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Sort rotations by at least their first ``depth`` symbols, packing as many ranks per key as fit in 63 bits."""
    ranks, prefix_length = symbols.astype(np.int64), 1
    while True:
        bits_per_rank = max(int(ranks.max()).bit_length(), 1)
        ranks_per_key = min(63 // bits_per_rank, -(-depth // prefix_length))
        keys = ranks
        for i in range(1, ranks_per_key):
            keys = (keys << bits_per_rank) | np.roll(ranks, -i * prefix_length)
        order = np.argsort(keys)
        prefix_length *= ranks_per_key
        if prefix_length >= depth:
            return order
        ranks[order] = np.cumsum(np.diff(keys[order], prepend=keys[order[0]]) != 0)


def _build_lcp_array(
    symbols: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return longest common prefix lengths of adjacent sorted rotations, capped at ``depth``, with -1 at both ends."""
    cyclic = np.resize(symbols, len(symbols) + depth)
    lcp = np.zeros(len(suffix_array) - 1, np.min_scalar_type(-depth - 1))
    prefix_matches = np.ones(len(lcp), bool)
    for offset in range(depth):
        column = cyclic[offset:].take(suffix_array)
        prefix_matches &= column[1:] == column[:-1]
        lcp += prefix_matches
    return np.pad(lcp, 1, constant_values=-1)
