"""NumPy and Arrow helpers for the work that tasks do on their own batch of rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 4 << 20
# 2^64 divided by the golden ratio, the usual odd multiplier for spreading bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Slices of whole texts that hold about ``chunk_bytes`` each, to bound a task's memory."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    edges = find_run_offsets(lengths_to_offsets(sizes)[:-1] // chunk_bytes)
    return (slice(start, end) for start, end in pairwise(edges.tolist()))


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, rows: int
) -> Iterator[pa.RecordBatch]:
    """Recut batches that are sorted by ``key`` into about ``rows`` rows, never inside a group."""
    held = None
    for batch in batches:
        held = batch if held is None else pa.concat_batches([held, batch])
        starts = find_run_offsets(held[key].to_numpy())[:-1]
        done = 0
        while (following := np.searchsorted(starts, done + rows)) < len(starts):
            yield held[done : starts[following]]
            done = starts[following]
        held = held[done:]
    if held is not None and len(held):
        yield held


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several lists starts when they are laid end to end, and where the last ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each element of lists laid end to end, the number of its list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The numbers of several ranges, one range after another."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The offsets of the runs of rows that are equal in all ``columns``."""
    is_edge = np.ones(len(columns[0]) + 1, bool)
    is_edge[1:-1] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.flatnonzero(is_edge)


def lists(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Arrow lists over values that are laid end to end."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix(rows: pa.ListArray) -> np.ndarray:
    """Lists of one length as the rows of a matrix."""
    return rows.flatten().to_numpy().reshape(len(rows), -1)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The runs between ASCII white space in all texts, and the offsets of each text among them."""
    trimmed = pc.ascii_trim_whitespace(texts)
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return words.flatten(), lengths_to_offsets(
        words.value_lengths().fill_null(0).to_numpy()
    )


@dataclass(frozen=True)
class EncodedWords:
    """The words of some texts as ``ids`` into their ``vocabulary``, with each text's offsets."""

    ids: np.ndarray
    vocabulary: pa.Array
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedWords:
        words, offsets = split_words(texts)
        encoded = words.dictionary_encode()
        return cls(encoded.indices.to_numpy(), encoded.dictionary, offsets)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string that is the same in every task."""
    raw = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, raw), np.uint64, len(raw))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` consecutive hashes."""
    count = max(len(hashes) - width + 1, 0)
    combined = hashes[:count].copy()
    for shift in range(1, width):
        combined *= HASH_MULTIPLIER
        combined += hashes[shift : shift + count]
    return combined
