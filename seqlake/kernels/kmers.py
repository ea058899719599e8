"""Extract integer-encoded k-mers from batches of sequences with a sliding window.

Each k-mer is encoded as a base-4 number with A < C < G < T, which preserves lexicographic order.
Windows are never materialized as strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa

ALPHABET = b"ACGT"
MAX_WIDTH = 12

_AMBIGUOUS_CODE = len(ALPHABET)
_BASE_CODES = bytes(
    ALPHABET.index(byte) if byte in ALPHABET else _AMBIGUOUS_CODE for byte in range(256)
)
_BASES_PER_SLICE = 1 << 15
_TRIPLES = np.array(list(product(ALPHABET + b"N", repeat=3)), np.uint8)


class KmerCounts(NamedTuple):
    """A sparse matrix of k-mer counts with one row per sequence, sorted by row and column."""

    height: int
    rows: np.ndarray
    columns: np.ndarray
    counts: np.ndarray

    def offsets(self) -> np.ndarray:
        """Return CSR-style offsets: the start of each row, followed by the total entry count."""
        return np.searchsorted(
            self.rows, np.arange(self.height + 1, dtype=self.rows.dtype)
        )


def num_possible_kmers(k: int) -> int:
    """Return the number of possible k-mers, validating that ``k`` is in range for dense arrays."""
    if not 1 <= k <= MAX_WIDTH:
        raise ValueError(f"k must be between 1 and {MAX_WIDTH}, not {k}")
    return len(ALPHABET) ** k


def iter_slices(sequences: pa.Array) -> Iterator[pa.Array]:
    """Split a batch at sequence boundaries so each slice's working arrays fit in the CPU cache."""
    _, starts = np.unique(
        _get_offsets(sequences)[:-1] // _BASES_PER_SLICE, return_index=True
    )
    for start, end in zip(starts, [*starts[1:], len(sequences)]):
        yield sequences.slice(start, end - start)


def windows(sequences: pa.Array, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and code of each k-mer containing only A, C, G and T, in order."""
    offsets = _get_offsets(sequences)
    bases = sequences.buffers()[2][offsets[0] : offsets[-1]].to_pybytes()
    digits = np.frombuffer(bases.translate(_BASE_CODES), np.uint8)
    rows = np.repeat(np.arange(len(sequences), dtype=np.int32), np.diff(offsets))
    num_windows = max(len(digits) - k + 1, 0)
    codes = np.zeros(num_windows, np.int32)
    seen_bits = np.zeros(num_windows, np.uint8)
    for shift in range(k):
        codes <<= 2
        codes |= digits[shift : shift + num_windows]
        seen_bits |= digits[shift : shift + num_windows]
    is_valid = (seen_bits < _AMBIGUOUS_CODE) & (rows[:num_windows] == rows[k - 1 :])
    return rows[:num_windows][is_valid], codes[is_valid]


def count_entries(num_rows: int, rows: np.ndarray, columns: np.ndarray) -> KmerCounts:
    """Aggregate (row, column) pairs into a sparse count matrix."""
    bits = int(columns.max(initial=0)).bit_length()
    keys = (
        rows.astype(np.int32 if num_rows << bits < 2**31 else np.int64) << bits
        | columns
    )
    keys, counts = np.unique(keys, return_counts=True)
    return KmerCounts(
        num_rows, keys >> bits, (keys & (1 << bits) - 1).astype(np.int32), counts
    )


def count(sequences: pa.Array, k: int) -> KmerCounts:
    """Count the occurrences of each k-mer in each sequence."""
    return count_entries(len(sequences), *windows(sequences, k))


def words(codes: np.ndarray, k: int) -> pa.Array:
    """Decode integer codes into k-mer strings."""
    digits = codes[:, None] >> np.arange(2 * k - 2, -1, -2) & 3
    bases = np.frombuffer(ALPHABET, np.uint8)[digits]
    return pa.array(bases.reshape(-1).view(f"S{k}"), pa.binary()).cast(pa.string())


def pack(sequences: pa.Array) -> pa.Array:
    """Pack three bases per character to reduce shuffle size. Lossy, but preserves valid k-mers."""
    packed = []
    for bases in sequences.cast(pa.large_binary()).fill_null(b"").to_pylist():
        digits = np.frombuffer(
            (bases + b"N" * (-len(bases) % 3)).translate(_BASE_CODES), np.uint8
        )
        packed.append((25 * digits[::3] + 5 * digits[1::3] + digits[2::3]).tobytes())
    return pa.array(packed, pa.string())


def unpack(packed: pa.Array) -> pa.Array:
    """Decode the output of `pack` into sequences with the same k-mers as the originals."""
    offsets = _get_offsets(packed).astype(np.int64)
    triples = np.frombuffer(packed.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    buffers = 3 * (offsets - offsets[0]), _TRIPLES.take(triples, axis=0).reshape(-1)
    return pa.LargeStringArray.from_buffers(len(packed), *map(pa.py_buffer, buffers))


def _get_offsets(sequences: pa.Array) -> np.ndarray:
    offset_dtype = np.int64 if pa.types.is_large_string(sequences.type) else np.int32
    end = sequences.offset + len(sequences) + 1
    return np.frombuffer(sequences.buffers()[1], offset_dtype, end)[sequences.offset :]
