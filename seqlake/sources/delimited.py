"""Readers and writers for quoted metadata CSV files and tab-separated k-mer counts."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    explode,
    get,
    size,
    transform,
    when,
)

from seqlake.functions.replies import csv_fields, csv_records, csv_value
from seqlake.functions.text import with_columns_evaluated_once, empty_to_null
from seqlake.runtime import stage
from seqlake.schemas import METADATA_FIELDS, METADATA_HEADER

KMER_COUNTS = "kmer string, n bigint"

# Quotes are escaped by doubling; backslashes and whitespace are treated literally.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_ROWS_PER_FILE = 100_000


class MetadataScan(NamedTuple):
    """Parsed and malformed metadata records. Both DataFrames include the source ``file_name``."""

    rows: DataFrame
    malformed: DataFrame


def read_metadata(
    spark: SparkSession, path: str, lone_cr_ends: bool = False
) -> MetadataScan:
    """Parse the CSV files at ``path`` once, separating out records with the wrong field count.

    Fields are matched by header name; missing and empty values become null. Records end in LF or
    CRLF, or also in CR if ``lone_cr_ends`` is set. Blank lines are skipped. Quoted line breaks make
    files unsplittable, so each file (one download or one size-bounded part) is parsed by one task.
    Spark's CSV reader is avoided because it fails on very wide records and drops quoted CRs.
    """
    files_df = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    files_df = files_df.select(col("_metadata.file_name").alias("file_name"), "value")
    files_df = with_columns_evaluated_once(
        files_df, records=csv_records(col("value"), lone_cr_ends)
    )
    files_df = with_columns_evaluated_once(
        files_df, names=transform(csv_fields(get("records", 0)), csv_value)
    )
    data_record = explode(F.slice("records", 2, size("records"))).alias("record")
    records_df = files_df.select("file_name", "names", data_record)
    records_df = with_columns_evaluated_once(
        records_df, fields=csv_fields(col("record"))
    )
    field_indices = (
        array_position("names", name).cast("int") - 1 for name in METADATA_HEADER
    )
    values = (empty_to_null(csv_value(get("fields", index))) for index in field_indices)
    malformed_record = when(size("fields") != size("names"), col("record"))
    parsed_df = records_df.select("file_name", malformed_record, *values)
    parsed_df = stage(parsed_df.toDF("file_name", "record", *METADATA_FIELDS))
    return MetadataScan(
        rows=parsed_df.filter(col("record").isNull()).drop("record"),
        malformed=parsed_df.filter(col("record").isNotNull()).select(
            "file_name", "record"
        ),
    )


def write_metadata(df: DataFrame, path: str) -> None:
    """Write metadata rows to a new folder as quoted CSV files with the source's header."""
    output_df = df.select(*METADATA_FIELDS).toDF(*METADATA_HEADER)
    output_df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE).csv(
        path, quoteAll=True
    )


def read_kmer_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read ``kmer<TAB>count`` lines, as written by command-line counters and MapReduce jobs."""
    return spark.read.csv(path, schema=KMER_COUNTS, sep="\t", mode="FAILFAST")


def write_kmer_counts(counts_df: DataFrame, path: str) -> None:
    """Write counts to a new folder in the format expected by `read_kmer_counts`."""
    counts_df.select("kmer", "n").write.csv(path, sep="\t")
