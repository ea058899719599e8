"""Write landing zone files whose names and contents are determined by the data.

Spark's built-in writers choose file names and add separators, so tasks write through PyArrow
file systems instead. Each file is written to a hidden temporary path and then renamed, so a failed
task leaves no visible output and retries are idempotent.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    lit,
    sha2,
    substring_index,
    when,
)

from seqlake.runtime import stage
from seqlake.sources.folders import Folder

# On sequence data, higher levels are several times slower and only reduce size by about 10%.
_GZIP_LEVEL = 3
_READ_BYTES = 1 << 22
_DIGEST = pa.struct({"records": pa.int64(), "sha256": pa.string()})


def safe_file_name(name: Column, suffix: str) -> Column:
    """Return ``name`` if it is safe, non-hidden and ends in ``suffix``, else its hash + suffix."""
    is_safe = name.rlike(r"\A[A-Za-z0-9][A-Za-z0-9._-]{0,199}\z") & name.endswith(
        suffix
    )
    return when(is_safe, name).otherwise(concat(sha2(name, 256), lit(suffix)))


def list_files(folder: Folder) -> DataFrame:
    """Return the ``name`` of every non-hidden file in the folder."""
    files_df = folder.spark.read.load(folder.make().path, "binaryFile")
    return files_df.select(substring_index("path", "/", -1).alias("name"))


def write_files(
    parts_df: DataFrame, folder: Folder, compress: bool = False
) -> DataFrame:
    """Write one file per ``name``, concatenating its ``text`` values in ``position`` order.

    Returns the ``name`` and ``digest`` of each new file, computed during the write. Existing files
    are filtered out before the shuffle. Compression also happens before the shuffle, one gzip
    member per part, so the task writing a very large file only streams and hashes bytes.
    """
    new_parts_df = parts_df.join(list_files(folder), "name", "left_anti")
    content = col("text").cast("binary")
    if compress:
        content = arrow_udf(_gzip_members, "binary")(content)
    folder_uri = folder.path

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = open_store(folder_uri)
        rows = (
            row
            for batch in batches
            for row in zip(batch["name"].to_pylist(), batch["data"])
        )
        for name, file_parts in groupby(rows, itemgetter(0)):
            temp_path = f"{path}/.{uuid.uuid4().hex}.part"
            digest = _Digest()
            with filesystem.open_output_stream(temp_path, compression=None) as stream:
                for _, data in file_parts:
                    stream.write(data.as_buffer())
                    digest.update(
                        gzip.decompress(data.as_py()) if compress else data.as_py()
                    )
            filesystem.move(temp_path, f"{path}/{name}")
            yield pa.record_batch(
                {"name": [name], "digest": pa.array([digest.result()], _DIGEST)}
            )

    return stage(
        new_parts_df.select("name", "position", content.alias("data"))
        .repartition("name")
        .sortWithinPartitions("name", "position")
        .mapInArrow(
            write_partition,
            "name string, digest struct<records: bigint, sha256: string>",
        )
    )


def compute_file_digest(folder: Folder, name: Column) -> Column:
    """Compute the digest of a file written by an earlier run by streaming it from storage."""
    folder_uri = folder.path

    def digest_file(name: str) -> tuple[int, str]:
        (filesystem, path), digest = open_store(folder_uri), _Digest()
        with filesystem.open_input_stream(f"{path}/{name}") as stream:
            while block := stream.read(_READ_BYTES):
                digest.update(block)
        return digest.result()

    def digest_files(names: pa.Array) -> pa.Array:
        return pa.array(map(digest_file, names.to_pylist()), _DIGEST)

    return arrow_udf(digest_files, "records bigint, sha256 string")(name)


class _Digest:
    """Incrementally computes the FASTA record count and SHA-256 checksum of a byte stream."""

    def __init__(self):
        self._checksum = hashlib.sha256()
        self._records = 0
        self._previous = b"\n"

    def update(self, block: bytes) -> None:
        self._checksum.update(block)
        self._records += (self._previous + block).count(b"\n>")
        self._previous = block[-1:] or self._previous

    def result(self) -> tuple[int, str]:
        return self._records, self._checksum.hexdigest()


def _gzip_members(texts: pa.Array) -> pa.Array:
    members = [gzip.compress(text.as_py(), _GZIP_LEVEL, mtime=0) for text in texts]
    return pa.array(members, pa.binary())


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style folder URI to a PyArrow file system and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
