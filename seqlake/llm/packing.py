"""Pack documents into fixed-length token sequences using best-fit-decreasing bin packing.

Only documents longer than a sequence are split, and no tokens are dropped (Ding et al., 2024). Each
task packs its own partition in bounded pools, so no shuffle is needed. Each sequence records its
segment boundaries for attention masking and resets its position ids at every boundary.
"""

from __future__ import annotations

import re
import uuid
import zipfile
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8, posexplode, substring

from seqlake.llm import arrays
from seqlake.llm.tokenizer import Tokenizer
from seqlake.sources.folders import Folder
from seqlake.sources.lake import require_shared_storage
from seqlake.sources.named_files import open_store

SEQUENCE_SCHEMA = (
    "sequence_id long, n_tokens int, input_ids binary, position_ids binary, cu_seqlens array<int>,"
    " doc_ids array<long>, doc_rows array<long>, doc_offsets array<long>"
)
MANIFEST_SCHEMA = "file string, sequences long, tokens long"

# BPE merging is quadratic in the length of an unbroken run, so long runs are encoded in chunks.
_MAX_RUN_LENGTH = 4096
_LONG_RUN_PATTERN = re.compile(rf"\S{{{_MAX_RUN_LENGTH}}}|\s{{{_MAX_RUN_LENGTH}}}")

Block = dict[str, np.ndarray]


class CapacityTree:
    """Segment tree of open bins, indexed by remaining capacity for log-time best-fit lookups."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._bins: dict[int, list[int]] = defaultdict(list)

    def put(self, remaining: int, bin_id: int) -> None:
        self._bins[remaining].append(bin_id)
        self._update(remaining)

    def take(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for ``length`` and return its remaining capacity and id, or None."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        remaining = node - self._leaves
        bin_id = self._bins[remaining].pop()
        self._update(remaining)
        return remaining, bin_id

    def _update(self, remaining: int) -> None:
        node = remaining + self._leaves
        largest = self._largest
        largest[node] = remaining if self._bins[remaining] else 0
        while node := node // 2:
            largest[node] = max(largest[2 * node], largest[2 * node + 1])


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Assign a bin id to each length in 1 to ``capacity``. Ties are placed in input order."""
    tree = CapacityTree(capacity)
    bins = np.empty(len(lengths), np.int64)
    n_bins = 0
    order = np.argsort(-lengths, kind="stable")
    for index, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        remaining, bin_id = tree.take(length) or (capacity, n_bins)
        bins[index], n_bins = bin_id, max(n_bins, bin_id + 1)
        if remaining > length:
            tree.put(remaining - length, bin_id)
    return bins


@dataclass(frozen=True)
class SequencePacker:
    """Packs sequences of ``length`` tokens, buffering about ``pool_tokens`` tokens at a time."""

    tokenizer: Tokenizer
    length: int = 2048
    pool_tokens: int = 4_000_000

    def __post_init__(self) -> None:
        if not 0 < self.length <= 1 << 16:
            raise ValueError("a row holds from 1 to 65,536 ids")

    def pack(self, docs: DataFrame) -> DataFrame:
        """Return one `SEQUENCE_SCHEMA` row per packed sequence.

        ``input_ids`` use the tokenizer's id type and are padded with EOS after ``n_tokens``.
        ``position_ids`` are little-endian uint16, and zero on padding. Segment i spans
        ``cu_seqlens[i]`` to ``cu_seqlens[i + 1]`` and starts at token ``doc_offsets[i]`` of its
        document. Every document ends with EOS, which is the only token of a null or empty text.
        ``doc_rows`` numbers the input rows to distinguish duplicate rows and null or duplicate ids.
        Empty input produces no rows. Other columns are ignored.
        """

        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return map(_block_to_record_batch, self._blocks(batches))

        return _select_texts(docs).mapInArrow(pack_partition, SEQUENCE_SCHEMA)

    def write(self, docs: DataFrame, folder: Folder) -> DataFrame:
        """Pack as in `pack`, write one NumPy ``.npz`` file per pool, and return the manifest.

        Each file holds the ``input_ids`` and ``position_ids`` matrices and the concatenated
        ``cu_seqlens`` of its rows, each starting at zero; ``segments`` is the segment count per
        row. Only files listed in the ``manifest`` table (`MANIFEST_SCHEMA`) are read, so orphan
        files from failed tasks are harmless. Fails if the folder already has a manifest or is not
        on storage shared by the executors.
        """
        require_shared_storage(folder)
        folder_uri = folder.make().path
        manifest_path = folder.child("manifest").path

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in self._blocks(batches):
                name = _write_block(block, folder_uri)
                n_tokens = block["n_tokens"]
                entry = {
                    "file": name,
                    "sequences": len(n_tokens),
                    "tokens": int(n_tokens.sum()),
                }
                yield pa.RecordBatch.from_pylist([entry])

        _select_texts(docs).mapInArrow(write_partition, MANIFEST_SCHEMA).write.parquet(
            manifest_path
        )
        return docs.sparkSession.read.schema(MANIFEST_SCHEMA).parquet(manifest_path)

    def unpack(self, sequences: DataFrame) -> DataFrame:
        """Reconstruct each packed document's ``doc_id`` and ``text``. Null texts become empty."""
        width = self.tokenizer.id_type.itemsize
        index = col("at")
        start = col("cu_seqlens")[index]
        end = col("cu_seqlens")[index + 1]
        segments = sequences.select(
            "*", posexplode("doc_rows").alias("at", "row")
        ).select(
            "row",
            col("doc_ids")[index].alias("doc_id"),
            col("doc_offsets")[index].alias("offset"),
            substring("input_ids", start * width + 1, (end - start) * width).alias(
                "ids"
            ),
        )

        def decode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            encoding = self.tokenizer.encoding()
            for batch in arrays.rebatch_by_key(
                batches, "row", 1 + self.pool_tokens // self.length
            ):
                documents = groupby(batch.to_pylist(), itemgetter("row"))
                buffers = (
                    b"".join(segment["ids"] for segment in group)
                    for _, group in documents
                )
                ids = (
                    np.frombuffer(raw, self.tokenizer.id_type)[:-1].tolist()
                    for raw in buffers
                )
                doc_ids = batch["doc_id"].take(
                    arrays.find_run_offsets(batch["row"].to_numpy())[:-1]
                )
                yield pa.record_batch(
                    {"doc_id": doc_ids, "text": list(map(encoding.decode, ids))}
                )

        sorted_segments = segments.repartition("row").sortWithinPartitions(
            "row", "offset"
        )
        return sorted_segments.mapInArrow(decode_partition, "doc_id long, text string")

    def _blocks(self, batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
        sequence_offset = row_offset = TaskContext.get().partitionId() << 32
        for doc_ids, tokens in self._pools(batches):
            block = self._fill(tokens)
            doc_indices = block["doc_rows"]
            yield block | {
                "sequence_id": sequence_offset + np.arange(len(block["n_tokens"])),
                "doc_rows": row_offset + doc_indices,
                "doc_ids": np.array([doc_id or 0 for doc_id in doc_ids], np.int64)[
                    doc_indices
                ],
                "doc_id_is_null": np.array([doc_id is None for doc_id in doc_ids])[
                    doc_indices
                ],
            }
            sequence_offset += len(block["n_tokens"])
            row_offset += len(doc_ids)

    def _pools(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[list, list[np.ndarray]]]:
        encoding = self.tokenizer.encoding()
        eos = np.array([self.tokenizer.end_id], np.uint32)
        doc_ids, tokens, n_buffered = [], [], 0
        for batch in batches:
            for doc_id, text in zip(
                batch["doc_id"].to_pylist(), batch["text"], strict=True
            ):
                chunks = _encode(encoding, text.as_py() or "")
                doc_ids.append(doc_id)
                tokens.append(
                    np.concatenate([*chunks, eos], dtype=self.tokenizer.id_type)
                )
                n_buffered += len(tokens[-1])
                if n_buffered >= self.pool_tokens:
                    yield doc_ids, tokens
                    doc_ids, tokens, n_buffered = [], [], 0
        if tokens:
            yield doc_ids, tokens

    def _fill(self, tokens: list[np.ndarray]) -> Block:
        """Split a pool's documents into segments of at most ``length`` tokens and bin-pack them."""
        doc_lengths = np.array([len(document) for document in tokens])
        segment_counts = -(-doc_lengths // self.length)
        doc_indices = np.repeat(np.arange(len(tokens)), segment_counts)
        offsets = arrays.concat_ranges(0, segment_counts) * self.length
        lengths = np.minimum(doc_lengths[doc_indices] - offsets, self.length)
        bins = best_fit_decreasing(lengths, self.length)
        order = np.lexsort((-lengths, bins))

        shape = bins.max() + 1, self.length
        ids = np.full(shape, self.tokenizer.end_id, self.tokenizer.id_type)
        positions = np.zeros(shape, "<u2")
        position_range = np.arange(self.length, dtype="<u2")
        cu_seqlens = [[0] for _ in ids]
        for row, doc, start, count in np.c_[bins, doc_indices, offsets, lengths][
            order
        ].tolist():
            target = slice(cu_seqlens[row][-1], cu_seqlens[row][-1] + count)
            ids[row, target] = tokens[doc][start : start + count]
            positions[row, target] = position_range[:count]
            cu_seqlens[row].append(target.stop)
        return {
            "input_ids": ids,
            "position_ids": positions,
            "cu_seqlens": np.array(
                [end for bounds in cu_seqlens for end in bounds], np.int32
            ),
            "n_tokens": np.array([bounds[-1] for bounds in cu_seqlens], np.int32),
            "segments": np.bincount(bins),
            "doc_rows": doc_indices[order],
            "doc_offsets": offsets[order],
        }


def read_packed(folder: Folder) -> DataFrame:
    """Read `SEQUENCE_SCHEMA` rows from the files listed in a `SequencePacker.write` manifest."""
    folder_uri = folder.path

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = open_store(folder_uri)
        for name in (name for batch in batches for name in batch["file"].to_pylist()):
            with filesystem.open_input_file(f"{path}/{name}") as file, np.load(
                file
            ) as block:
                yield _block_to_record_batch(dict(block))

    manifest = folder.spark.read.schema(MANIFEST_SCHEMA).parquet(
        folder.child("manifest").path
    )
    n_partitions = max(
        manifest.count() // 16, folder.spark.sparkContext.defaultParallelism
    )
    return manifest.repartition(n_partitions).mapInArrow(
        read_partition, SEQUENCE_SCHEMA
    )


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
    )


def _encode(encoding: tiktoken.Encoding, text: str) -> Iterator[np.ndarray]:
    offsets = range(_MAX_RUN_LENGTH, len(text), _MAX_RUN_LENGTH)
    bounds = [
        0,
        *(
            pos
            for pos in offsets
            if _LONG_RUN_PATTERN.match(text, pos - _MAX_RUN_LENGTH)
        ),
        len(text),
    ]
    for start, end in pairwise(bounds):
        yield encoding.encode_to_numpy(text[start:end], disallowed_special=())


def _write_block(block: Block, folder_uri: str) -> str:
    """Write a block to a new file. Token ids compress poorly, so they are stored uncompressed."""
    (filesystem, path), name = open_store(folder_uri), f"pool-{uuid.uuid4().hex}.npz"
    with filesystem.open_output_stream(f"{path}/{name}", buffer_size=1 << 20) as stream:
        with zipfile.ZipFile(
            stream, "w", zipfile.ZIP_DEFLATED, compresslevel=1
        ) as archive:
            for key, values in block.items():
                entry = (
                    zipfile.ZipInfo(f"{key}.npy")
                    if key == "input_ids"
                    else f"{key}.npy"
                )
                with archive.open(entry, "w", force_zip64=True) as member:
                    np.lib.format.write_array(member, values)
    return name


def _block_to_record_batch(block: Block) -> pa.RecordBatch:
    offsets = arrays.lengths_to_offsets(block["segments"])
    doc_ids = pa.array(block["doc_ids"], mask=block["doc_id_is_null"])
    return pa.record_batch(
        {
            "sequence_id": block["sequence_id"],
            "n_tokens": block["n_tokens"],
            "input_ids": [row.tobytes() for row in block["input_ids"]],
            "position_ids": [row.tobytes() for row in block["position_ids"]],
            "cu_seqlens": arrays.lists(
                offsets + np.arange(len(offsets)), block["cu_seqlens"]
            ),
            "doc_ids": arrays.lists(offsets, doc_ids),
            "doc_rows": arrays.lists(offsets, block["doc_rows"]),
            "doc_offsets": arrays.lists(offsets, block["doc_offsets"]),
        }
    )
