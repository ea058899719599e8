"""Binary encoding of sparse k-mer counts, using about one byte per window.

Column indices are delta-encoded, with repeats stored as a delta of 0. Deltas are byte-aligned, so
similar rows share long byte sequences that file compression can deduplicate.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from seqlake.kernels.kmers import KmerCounts, count_entries

# Continuation byte. A delta is the sum of its bytes and ends at the first byte below this value.
_CARRY = 255


def to_bytes(matrix: KmerCounts) -> pa.Array:
    """Encode each matrix row as one binary value."""
    is_row_start = np.diff(matrix.rows, prepend=-1) != 0
    deltas = np.where(is_row_start, matrix.columns, np.diff(matrix.columns, prepend=0))
    carries = deltas // _CARRY
    byte_offsets = np.append(0, np.cumsum(carries + matrix.counts))
    data = np.zeros(byte_offsets[-1], np.uint8)
    window_offsets = matrix.counts.cumsum() - matrix.counts
    data[np.repeat(window_offsets, carries) + np.arange(carries.sum())] = _CARRY
    data[byte_offsets[:-1] + carries] = deltas - _CARRY * carries
    buffers = map(pa.py_buffer, (byte_offsets[matrix.offsets()].astype(np.int32), data))
    return pa.Array.from_buffers(pa.binary(), matrix.height, [None, *buffers])


def from_bytes(encoded: pa.Array) -> KmerCounts:
    """Decode the output of `to_bytes` into a sparse count matrix."""
    values = [np.frombuffer(value, np.uint8) for value in encoded.to_pylist()]
    columns = [value.cumsum(dtype=np.int32)[value < _CARRY] for value in values]
    rows = np.repeat(np.arange(len(encoded)), list(map(len, columns)))
    return count_entries(
        len(encoded), rows, np.concatenate([np.zeros(0, np.int32), *columns])
    )
