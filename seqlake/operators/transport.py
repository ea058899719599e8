"""Lossless compression of the ``seq`` column to reduce sort and shuffle size.

Spark's shuffle codec has no entropy coding, so it compresses a four-letter alphabet poorly.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

# Raw DEFLATE stream with the smallest window, since Huffman-only coding does no string matching.
_WINDOW_BITS = -9
_BATCH_SIZE = 256


def compress_sequences(df: DataFrame) -> DataFrame:
    """Compress the ``seq`` column, if present, to binary at under a third of its original size."""
    if "seq" not in df.columns:
        return df
    return df.withColumn("seq", _apply_binary_udf(_deflate, col("seq").cast("binary")))


def decompress_sequences(df: DataFrame) -> DataFrame:
    """Decompress the ``seq`` column, if present, reversing `compress_sequences`."""
    if "seq" not in df.columns:
        return df
    return df.withColumn("seq", _apply_binary_udf(_inflate, col("seq")).cast("string"))


def _apply_binary_udf(convert: Callable[[bytes], bytes], column: Column) -> Column:
    # Work in slices: a full batch would be copied several times, and workers rarely release memory.
    def convert_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _BATCH_SIZE):
                values = batch.slice(start, _BATCH_SIZE).to_pylist()
                converted = [
                    None if value is None else convert(value) for value in values
                ]
                yield pa.array(converted, pa.binary())

    return arrow_udf(convert_batches, "binary")(column)


def _deflate(letters: bytes) -> bytes:
    compressor = zlib.compressobj(
        wbits=_WINDOW_BITS, memLevel=6, strategy=zlib.Z_HUFFMAN_ONLY
    )
    return compressor.compress(letters) + compressor.flush()


def _inflate(compressed: bytes) -> bytes:
    return zlib.decompress(compressed, _WINDOW_BITS)
