"""Decision tree traversal and split selection for sparse feature rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

ROW_BATCH_SIZE = 32

_KEYS_AT_ONCE = 1 << 20
_POISSON_CDF = np.cumsum([1 / math.e / math.factorial(k) for k in range(12)])


class Nodes(NamedTuple):
    """The nodes of all trees as parallel arrays, with the roots first.

    A row goes to ``child``, or to ``child + 1`` if its ``feature`` value exceeds ``threshold``.
    A leaf is its own child and has an infinite threshold.
    """

    feature: np.ndarray
    threshold: np.ndarray
    child: np.ndarray

    def with_leaves(self, num_leaves: int) -> Nodes:
        leaf_ids = len(self.child) + np.arange(num_leaves)
        leaves = np.zeros(num_leaves, np.int64), np.full(num_leaves, np.inf), leaf_ids
        return Nodes(*map(np.append, self, leaves))


class RowBatch:
    """A dense count matrix for a small batch of rows. ``place`` maps each feature to its column.

    Trees read only a few features per row, so TF-IDF values are computed on demand.
    """

    def __init__(self, idf: np.ndarray, place: np.ndarray, window: int = 1):
        self._idf, self._window = idf, window
        self._features = np.resize(np.argsort(place), len(place) + window)
        # An extra column collects out-of-vocabulary terms and is never read.
        self._place = np.append(place, len(self._features))

    def load(self, rows: np.ndarray, features: np.ndarray, norms: np.ndarray) -> None:
        """Count the occurrences of each (row, feature) pair. Feature -1 is out of vocabulary."""
        columns = self._place.take(features)
        num_cols = len(self._features) + 1
        count_dtype = np.min_scalar_type(
            np.bincount(columns, minlength=num_cols)[:-1].max()
        )
        self._counts = np.zeros((len(norms), num_cols), count_dtype)
        np.add.at(
            self._counts.reshape(-1), rows * num_cols + columns, count_dtype.type(1)
        )
        self._counts[:, len(self._idf) : -1] = self._counts[:, : self._window]
        self._norms = np.where(norms > 0, norms, 1)

    def descend(self, nodes: Nodes, trees: int) -> np.ndarray:
        """Return the leaf that each row reaches in each tree."""
        num_rows, num_cols = self._counts.shape
        row_offsets = num_cols * np.arange(num_rows)[:, None]
        norms = self._norms[:, None]
        node_ids = np.tile(np.arange(trees), (num_rows, 1))
        while True:
            features = nodes.feature.take(node_ids)
            counts = self._counts.take(row_offsets + self._place.take(features))
            is_above = counts * self._idf.take(features) / norms > nodes.threshold.take(
                node_ids
            )
            child_ids = nodes.child.take(node_ids) + is_above
            if np.array_equal(child_ids, node_ids):
                return node_ids
            node_ids = child_ids

    def within(self, rows: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the nonzero entries in cyclic column windows: (window, offset, feature, value)."""
        windows = np.lib.stride_tricks.sliding_window_view(
            self._counts, self._window, axis=1
        )
        counts = windows[rows, starts].reshape(-1)
        nonzero_idx = np.flatnonzero(counts != 0)
        window_idx = nonzero_idx // self._window
        offsets = nonzero_idx - window_idx * self._window
        features = self._features.take(starts[window_idx] + offsets)
        values = (
            counts[nonzero_idx]
            * self._idf.take(features)
            / self._norms[rows][window_idx]
        )
        return window_idx, offsets, features, values


def bootstrap_counts(seeds: np.ndarray, trees: int) -> np.ndarray:
    """Return Poisson bootstrap counts per row and tree. A row's counts depend only on its seed."""
    increments = np.arange(trees, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    state = seeds.view(np.uint64)[:, None] + increments
    state = (state ^ state >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ state >> 27) * np.uint64(0x94D049BB133111EB)
    return np.searchsorted(_POISSON_CDF, (state >> 11) / 2**53)


def iter_key_counts(
    key_arrays: Iterable[np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of sorted keys and their partial counts, flushing to bound memory use."""
    keys = counts = np.zeros(0, np.int64)
    for chunk in _iter_chunks(key_arrays):
        chunk_keys, chunk_counts = np.unique(chunk, return_counts=True)
        keys = np.append(keys, chunk_keys)
        counts = np.append(counts, chunk_counts)
        order = np.argsort(keys, kind="stable")
        run_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
        keys = keys[order[run_starts]]
        counts = np.add.reduceat(counts[order], run_starts)
        if len(keys) >= _KEYS_AT_ONCE:
            yield keys, counts
            keys = counts = np.zeros(0, np.int64)
    if len(keys):
        yield keys, counts


def find_best_split(
    histogram: np.ndarray, sizes: np.ndarray
) -> tuple[int, int, np.ndarray] | None:
    """Return the candidate, threshold bin and right-child class counts of the best Gini split.

    ``histogram`` counts a node's rows by candidate, bin and class. Bin 0 may be left empty, as it
    is implied by the node's class counts in ``sizes``. Returns ``None`` if no split has any gain.
    """
    nonempty_bins = np.unique(
        np.flatnonzero(histogram[:, 1:] != 0) // histogram.shape[2]
    )
    candidates, bins = np.divmod(nonempty_bins, histogram.shape[1] - 1)
    trimmed = histogram[:, 1 : bins.max(initial=0) + 2]
    right_sizes = trimmed[:, ::-1].cumsum(axis=1)[:, ::-1][candidates, bins]
    gains = (
        _weighted_gini_purity(right_sizes)
        + _weighted_gini_purity(sizes - right_sizes)
        - _weighted_gini_purity(sizes)
    ) / sizes.sum()
    if gains.max(initial=0) < 1e-12:
        return None
    best = gains.argmax()
    return candidates[best], bins[best], right_sizes[best]


def _weighted_gini_purity(sizes: np.ndarray) -> np.ndarray:
    return np.square(sizes, dtype=float).sum(axis=-1) / np.maximum(
        sizes.sum(axis=-1), 1
    )


def _iter_chunks(key_arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, num_keys = [], 0
    for keys in key_arrays:
        buffer.append(keys)
        num_keys += len(keys)
        if num_keys >= _KEYS_AT_ONCE:
            yield np.concatenate(buffer)
            buffer, num_keys = [], 0
    if num_keys:
        yield np.concatenate(buffer)
