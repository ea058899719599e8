"""Compressed full-text index (FM-index), built by each task over one shard of passages."""

from __future__ import annotations

import numpy as np

from seqlake.llm.arrays import lengths_to_offsets

_LOW_BITS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class RankBitVector:
    """A packed bit vector with constant-time rank queries (set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        padded = np.pad(bits, (0, 64 - len(bits) % 64))
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        self.before = lengths_to_offsets(np.bitwise_count(self.words)).astype(np.int32)
        self.zeros = len(bits) - int(self.before[-1])

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word = positions >> 6
        return self.before[word] + np.bitwise_count(
            self.words[word] & _LOW_BITS[positions & 63]
        )


class WaveletTree:
    """A symbol sequence with rank queries, stored in less than its entropy plus one bit per symbol.

    Frequent symbols have shorter codes. Each level is one bit vector, and leaves occupy the last
    nodes of their level, so the tree needs no pointers (Claude, Navarro and Ordóñez, 2015).
    Every symbol from zero to the maximum must occur.
    """

    def __init__(self, symbols: np.ndarray):
        counts = np.bincount(symbols)
        self.depth = np.ceil(np.log2(len(symbols) / counts)).clip(1).astype(np.uint8)
        self.code = np.zeros(len(counts), np.uint32)
        nodes = np.zeros(1, np.uint32)
        for level in range(self.depth.max()):
            nodes = np.concatenate([nodes, nodes | 1 << level])
            leaves = np.flatnonzero(self.depth == level + 1)
            nodes, self.code[leaves] = np.split(nodes, [len(nodes) - len(leaves)])

        self.levels, codes = [], self.code[symbols]
        for level in range(self.depth.max()):
            bits = (codes & 1 << level) > 0
            self.levels.append(RankBitVector(bits))
            next_level_size = counts[self.depth > level + 1].sum()
            codes = np.concatenate([codes[~bits], codes[bits]])[:next_level_size]
        starts = self._descend(
            np.arange(len(counts)), np.zeros((1, len(counts)), np.int64)
        )
        self.leaf_start = starts[0].astype(np.int32)

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before each position in its column of ``positions``."""
        return self._descend(symbols, positions) - self.leaf_start[symbols]

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        order = np.argsort(self.depth[symbols], kind="stable")
        depth = self.depth[symbols[order]]
        code = self.code[symbols[order]]
        cursors = positions.take(order, axis=1)
        for level, bits in enumerate(self.levels[: depth[-1]]):
            active = slice(depth.searchsorted(np.uint8(level), "right"), None)
            ones = bits.rank(cursors[:, active])
            is_right = code[active] & 1 << level
            cursors[:, active] = np.where(
                is_right, bits.zeros + ones, cursors[:, active] - ones
            )
        result = np.empty_like(cursors)
        result[:, order] = cursors
        return result


class LcpTree:
    """A range-minimum segment tree over the longest common prefix (LCP) array."""

    def __init__(self, lcp: np.ndarray):
        self.leaves = 1 << (len(lcp) + 1).bit_length()
        self.tree = np.full(
            2 * self.leaves, -1, np.min_scalar_type(-1 - lcp.max(initial=0))
        )
        self.tree[self.leaves + 1 :][: len(lcp)] = lcp
        width = self.leaves
        while width > 1:
            level = self.tree[width : 2 * width]
            width = width // 2
            self.tree[width : 2 * width] = np.minimum(level[::2], level[1::2])

    def widen(self, intervals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the parent LCP interval of each suffix array interval, and its prefix length."""
        depth = self.tree[self.leaves + intervals].max(axis=0)
        bounds = self._next_below(intervals[0], depth, -1), self._next_below(
            intervals[1], depth, 1
        )
        return np.stack(bounds), depth

    def _next_below(
        self, positions: np.ndarray, depth: np.ndarray, step: int
    ) -> np.ndarray:
        node = positions + self.leaves
        near_child = int(step < 0)
        while len(searching := np.flatnonzero(self.tree[node] >= depth)):
            adjacent = node[searching] + step
            node[searching] = adjacent >> (adjacent % 2 == near_child)
        while len(descending := np.flatnonzero(node < self.leaves)):
            child = 2 * node[descending] + near_child
            node[descending] = child + step * (self.tree[child] >= depth[descending])
        return node - self.leaves


class FmIndex:
    """An FM-index of passages (Ferragina and Manzini, 2000). Stores no text or suffix array.

    Passages are given as concatenated word IDs, and every ID from zero to the maximum must occur.
    ``has_duplicates`` flags each passage that represents several identical ones.
    """

    def __init__(
        self, ids: np.ndarray, offsets: np.ndarray, has_duplicates: np.ndarray
    ):
        text = np.insert(ids + 1, offsets[1:], 0)
        suffixes, lcp = _build_suffix_array(text)
        self.first_row = lengths_to_offsets(np.bincount(text)).astype(np.int32)
        self.last_column = WaveletTree(text[suffixes - 1])
        self.copied = RankBitVector(
            np.repeat(has_duplicates, np.diff(offsets) + 1)[suffixes]
        )
        self.depths = LcpTree(lcp)

    def matching_statistics(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the length of the longest match starting at each word that occurs at least twice.

        Backward search runs on all passages in lockstep. A match that cannot be extended is
        truncated from the right until it can (Ohlebusch, Gog and Kügel, 2010).
        """
        match_lengths = np.zeros(len(ids), np.int64)
        starts, cursor = offsets[:-1], offsets[1:] - 1
        length = np.zeros(len(starts), np.int64)
        intervals = np.stack([length, length + self.first_row[-1]])
        while (active := cursor >= starts).any():
            starts = starts[active]
            cursor = cursor[active]
            length = length[active]
            intervals = intervals.compress(active, axis=1)
            symbol = ids[cursor] + 1
            extended = self.first_row[symbol] + self.last_column.rank(symbol, intervals)
            weighted_start, weighted_end = extended + self.copied.rank(extended)
            is_repeated = weighted_end - weighted_start > 1
            intervals = np.where(is_repeated, extended, intervals)
            length = length + is_repeated
            match_lengths[cursor] = length
            truncate = ~is_repeated & (length > 0)
            intervals[:, truncate], length[truncate] = self.depths.widen(
                intervals[:, truncate]
            )
            cursor = cursor - ~truncate
        return match_lengths


def _build_suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and LCP array by prefix doubling.

    Each zero terminates a passage and is treated as a unique symbol, so no match spans passages.
    """
    is_end = text == 0
    ranks = [np.where(is_end, is_end.cumsum(), text + is_end.sum()).astype(np.int32)]
    while True:
        keys = ranks[-1].astype(np.int64) << 32 | np.roll(
            ranks[-1], -(1 << len(ranks) - 1)
        )
        suffixes = np.argsort(keys)
        is_new_key = np.diff(keys[suffixes]) > 0
        if is_new_key.all():
            break
        ranks.append(np.empty(len(text), np.int32))
        ranks[-1][suffixes] = lengths_to_offsets(is_new_key)
    lcp = np.zeros(len(text) - 1, np.int64)
    for level, rank in reversed(list(enumerate(ranks))):
        lcp += (rank[suffixes[:-1] + lcp] == rank[suffixes[1:] + lcp]) * (1 << level)
    return suffixes, lcp
