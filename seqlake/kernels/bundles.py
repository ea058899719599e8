"""Blocked count matrices that bundle features occurring in the same set of rows.

Related sequences share most k-mers, so matrix products visit each feature once per block instead
of once per row. Results are exact for any input; unrelated rows just get a smaller speedup.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from seqlake.kernels.kmers import KmerCounts

BLOCK_ROWS = 64


class Block(NamedTuple):
    """Feature bundles: concatenated ``features``, bundle ``sizes`` and ``holders`` row bitmasks."""

    features: np.ndarray
    sizes: np.ndarray
    holders: np.ndarray


def bundle(matrix: KmerCounts) -> Block:
    """Build a block from up to `BLOCK_ROWS` rows, encoding counts by repeating features."""
    num_columns = int(matrix.columns.max(initial=0)) + 1
    entries = np.sort(
        (matrix.counts * num_columns + matrix.columns) * BLOCK_ROWS + matrix.rows
    )
    keys = entries // BLOCK_ROWS
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    row_masks = np.bitwise_or.reduceat(1 << (entries - keys * BLOCK_ROWS), starts)
    order = np.argsort(row_masks)
    counts, features = np.divmod(keys[starts[order]], num_columns)
    row_masks, sizes = np.unique(
        np.repeat(row_masks[order], counts), return_counts=True
    )
    return Block(np.repeat(features, counts), sizes, row_masks)


class StackedBlocks:
    """A matrix of vertically stacked blocks with the given ``row_counts``.

    Products are computed one class at a time to keep its coefficients in the CPU cache.
    """

    def __init__(self, blocks: Sequence[Block], row_counts: Sequence[int]):
        self._features = np.concatenate(
            [block.features for block in blocks], dtype=np.intp
        )
        sizes = np.concatenate([block.sizes for block in blocks], dtype=np.intp)
        self._starts = sizes.cumsum() - sizes
        self._bundles = np.arange(len(sizes)).repeat(sizes)
        self._bundle_bounds = np.cumsum([len(block.sizes) for block in blocks])[:-1]
        self._row_bounds = np.cumsum(row_counts)[:-1]
        self._held = [
            np.unpackbits(
                block.holders.view(np.uint8).reshape(-1, 8), 1, num_rows, "little"
            )
            for block, num_rows in zip(blocks, row_counts)
        ]

    def times(self, coefficients: np.ndarray) -> np.ndarray:
        """Return the dot product of coefficients and counts for each class and row."""
        sums = [
            np.add.reduceat(coef.take(self._features), self._starts)
            for coef in coefficients
        ]
        blocks = zip(np.hsplit(np.array(sums), self._bundle_bounds), self._held)
        return np.hstack(
            [block_sums @ mask.astype(float) for block_sums, mask in blocks]
        )

    def add_to(self, totals: np.ndarray, weights: np.ndarray, power: int = 1) -> None:
        """Add ``weights @ counts ** power`` to the per-class ``totals`` in place."""
        blocks = zip(np.hsplit(weights, self._row_bounds), self._held)
        sums = np.hstack(
            [block_weights @ mask.astype(float).T for block_weights, mask in blocks]
        )
        for class_totals, class_sums in zip(totals, sums):
            contributions = class_sums.take(self._bundles)
            if power > 1:
                contributions *= self._counts() ** (power - 1)
            np.add.at(class_totals, self._features, contributions)

    def _counts(self) -> np.ndarray:
        """Return the multiplicity of each feature entry within its bundle."""
        changes = np.diff(self._features, prepend=-1) | np.diff(
            self._bundles, prepend=-1
        )
        run_lengths = np.diff(np.flatnonzero(changes != 0), append=len(changes))
        return run_lengths.repeat(run_lengths)
