"""MinHash LSH keys for k-mer sets, and exact pairwise overlaps between bounded batches of sets."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from seqlake.kernels import kmers

BANDS_PER_PERMUTATION = 4

# A dense matrix product is cheaper for columns shared by more than this fraction of a tile's pairs.
_DENSE_SHARE = 1 / 300
_PAIR_BATCH_SIZE = 1 << 22
_CONSENSUS_SAMPLE_SIZE = 16
# Sequences sampled for the consensus are encoded twice, so cap the sampling rate in small groups.
_SEQUENCES_PER_SAMPLE = 8


def compute_band_keys(
    sequences: pa.Array, k: int, rows_per_band: int, num_permutations: int
) -> np.ndarray:
    """Compute an LSH key per sequence and band, with collision probability >= J ** rows_per_band.

    J is the Jaccard similarity. One-permutation hashing (Li, Owen and Zhang, 2012) computes the
    minima for several bands in a single pass over the windows.
    """
    rows, codes = kmers.windows(sequences, k)
    num_bins = rows_per_band * BANDS_PER_PERMUTATION
    row_offsets = rows.astype(np.intp) * num_bins
    base_hashes = _murmur3_fmix32(codes.view(np.uint32) + 1)
    signatures = np.full(
        (num_permutations, len(sequences) * num_bins), 2**32 - 1, np.uint32
    )
    for min_hashes, multiplier in zip(
        signatures, _generate_odd_multipliers(num_permutations)
    ):
        hashes = base_hashes * multiplier
        np.minimum.at(
            min_hashes, row_offsets + ((hashes >> 16) * num_bins >> 16), hashes
        )
    bands = signatures.reshape(
        num_permutations, len(sequences), BANDS_PER_PERMUTATION, rows_per_band
    )
    keys = bands.astype(np.int64) @ _generate_odd_multipliers(rows_per_band).astype(
        np.int64
    )
    return keys.transpose(1, 0, 2).reshape(len(sequences), -1)


class ConsensusDiffs(NamedTuple):
    """Symmetric differences from a consensus (``rows``, ``codes``), with original set ``sizes``.

    This encoding preserves pairwise distances and needs only a few entries per near-duplicate.
    """

    sizes: np.ndarray
    rows: np.ndarray
    codes: np.ndarray


def compute_consensus(sequences: pa.Array, k: int) -> np.ndarray:
    """Return the majority k-mers of an evenly spaced sample. Any consensus gives exact results."""
    stride = max(1 + len(sequences) // _CONSENSUS_SAMPLE_SIZE, _SEQUENCES_PER_SAMPLE)
    sample = sequences.take(np.arange(0, len(sequences), stride))
    codes, sequence_counts = np.unique(
        kmers.count(sample, k).columns, return_counts=True
    )
    return codes[2 * sequence_counts > len(sample)]


def diff_from_consensus(
    sequences: pa.Array, k: int, consensus: np.ndarray
) -> ConsensusDiffs:
    """Compute the symmetric difference between each sequence's k-mer set and ``consensus``."""
    chunks = [kmers.count(batch, k) for batch in kmers.iter_slices(sequences)]
    row_offsets = np.cumsum([0, *(chunk.height for chunk in chunks)], dtype=np.int32)
    rows = np.concatenate(
        [chunk.rows + offset for chunk, offset in zip(chunks, row_offsets)]
    )
    codes = np.concatenate([chunk.columns for chunk in chunks])
    index_by_code = np.zeros(kmers.num_possible_kmers(k), np.int32)
    index_by_code[consensus] = 1 + np.arange(len(consensus))
    indices = index_by_code.take(codes)
    num_columns = 1 + len(consensus)
    is_missing = np.ones(len(sequences) * num_columns, bool)
    is_missing[rows.astype(np.intp) * num_columns + indices] = is_missing[
        ::num_columns
    ] = False
    missing_rows, missing_indices = np.divmod(np.flatnonzero(is_missing), num_columns)
    extra_entries = np.flatnonzero(indices == 0)
    return ConsensusDiffs(
        np.concatenate([np.diff(chunk.offsets()) for chunk in chunks], dtype=np.int32),
        np.concatenate([rows[extra_entries], missing_rows], dtype=np.int32),
        np.concatenate([codes[extra_entries], consensus[missing_indices - 1]]),
    )


def compute_overlap_sizes(
    left_diffs: ConsensusDiffs, right_diffs: ConsensusDiffs
) -> tuple[np.ndarray, np.ndarray]:
    """Return the intersection and union sizes for every pair of left and right sets."""
    shifted = right_diffs._replace(rows=right_diffs.rows + len(left_diffs.sizes))
    sizes, rows, codes = (
        left_diffs
        if left_diffs is right_diffs
        else map(np.concatenate, zip(left_diffs, shifted))
    )
    left = slice(0, len(left_diffs.sizes))
    right = slice(len(sizes) - len(right_diffs.sizes), len(sizes))
    diff_counts = np.bincount(rows, minlength=len(sizes)).astype(np.int32)
    common_counts = _count_common_columns(
        rows, np.unique(codes, return_inverse=True)[1], left, right
    )
    symmetric_diff_sizes = (
        diff_counts[left, None] + diff_counts[right] - 2 * common_counts
    )
    intersection_sizes = (sizes[left, None] + sizes[right] - symmetric_diff_sizes) >> 1
    return intersection_sizes, intersection_sizes + symmetric_diff_sizes


def mask_top_k_per_row(scores: np.ndarray, limit: int | None) -> np.ndarray:
    """Return a mask of each row's top ``limit`` positive scores, breaking ties by lowest column."""
    mask = scores > 0
    rows_over_limit = np.flatnonzero(mask.sum(axis=1) > limit) if limit else []
    if len(rows_over_limit):
        candidates = scores[rows_over_limit]
        cutoff = np.partition(candidates, -limit)[:, -limit, None]
        above = candidates > cutoff
        tied = candidates == cutoff
        max_ties = limit - above.sum(axis=1, keepdims=True)
        mask[rows_over_limit] = above | tied & (
            tied.cumsum(axis=1, dtype=np.int32) <= max_ties
        )
    return mask


def _count_common_columns(
    rows: np.ndarray, columns: np.ndarray, left: slice, right: slice
) -> np.ndarray:
    """Count the columns shared by each pair of left and right rows."""
    is_left = rows < left.stop
    is_right = rows >= right.start
    count_rows = partial(np.bincount, minlength=columns.max(initial=0) + 1)
    pair_counts = (
        count_rows(columns[is_left])
        * count_rows(columns[is_right])
        * (count_rows(columns) > 1)
    )
    is_dense = pair_counts > _DENSE_SHARE * left.stop * (right.stop - right.start)

    matrix = np.zeros((right.stop, is_dense.sum()), np.float32)
    dense_mask = is_dense[columns]
    matrix[rows[dense_mask], (is_dense.cumsum() - 1)[columns[dense_mask]]] = 1
    common_counts = (matrix[left] @ matrix[right].T).astype(np.int32)

    sparse_mask = ((pair_counts > 0) & ~is_dense)[columns]
    left_mask = sparse_mask & is_left
    right_mask = sparse_mask & is_right
    _add_matches(
        common_counts,
        rows[left_mask],
        columns[left_mask],
        rows[right_mask] - right.start,
        columns[right_mask],
    )
    return common_counts


def _add_matches(
    common_counts: np.ndarray,
    left_rows: np.ndarray,
    left_columns: np.ndarray,
    right_rows: np.ndarray,
    right_columns: np.ndarray,
) -> None:
    """Join entries on column and increment ``common_counts`` per match, in bounded batches."""
    sorted_right_rows = right_rows[np.argsort(right_columns)]
    right_counts = np.bincount(right_columns)
    starts = (right_counts.cumsum() - right_counts)[left_columns]
    fanouts = right_counts[left_columns]
    for batch in np.array_split(
        np.arange(len(fanouts)), 1 + fanouts.sum() // _PAIR_BATCH_SIZE
    ):
        fanout = fanouts[batch]
        indices = np.arange(fanout.sum()) + np.repeat(
            starts[batch] - (fanout.cumsum() - fanout), fanout
        )
        flat_indices = (
            np.repeat(left_rows[batch] * common_counts.shape[1], fanout)
            + sorted_right_rows[indices]
        )
        np.add.at(common_counts.reshape(-1), flat_indices, np.int32(1))


def _murmur3_fmix32(values: np.ndarray) -> np.ndarray:
    """Apply MurmurHash3's 32-bit finalizer."""
    values = (values ^ values >> 16) * np.uint32(0x85EBCA6B)
    values = (values ^ values >> 13) * np.uint32(0xC2B2AE35)
    return values ^ values >> 16


def _generate_odd_multipliers(count: int) -> np.ndarray:
    return _murmur3_fmix32(np.arange(1, count + 1, dtype=np.uint32)) | 1
