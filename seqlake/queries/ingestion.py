"""Queries for planning, landing and validating downloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, format_string, lit, substring_index

from seqlake.functions.replies import extract_json_int
from seqlake.operators import downloads, records
from seqlake.plans import landing, layout
from seqlake.plans.ingest import Ingestion
from seqlake.runtime import spread
from seqlake.schemas import METADATA_FIELDS, METADATA_HEADER
from seqlake.sources.delimited import read_metadata
from seqlake.sources.fasta import read_fasta
from seqlake.sources.inputs import read_input
from seqlake.sources.lake import Lake
from seqlake.sources.named_files import write_files

# The default batch size limit, and a lower one for sources that only allow small requests.
BATCH_LIMITS = (landing.MAX_BATCH_RECORDS, 25)


def download_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan download date ranges by year, or by month when a year exceeds the batch limit."""
    metadata = read_input(spark, data_dir, "metadata_rows")
    return landing.plan_downloads(Lake.scratch(spark), metadata, BATCH_LIMITS)


def land_fasta_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate fetched pages into gzip FASTA files and report which files are incomplete."""
    responses = read_input(spark, data_dir, "fasta_pages")
    return landing.land_fasta_pages(Lake.scratch(spark), responses)


def land_metadata_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the first valid download of each metadata file and report files that have none."""
    attempts = read_input(spark, data_dir, "metadata_files")
    return landing.land_metadata_attempts(Lake.scratch(spark), attempts)


def csv_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each metadata download and report the type and location of any error."""
    return downloads.validate_csv(
        read_input(spark, data_dir, "metadata_files").drop("fetched_at")
    )


def fasta_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all error-free pages as FASTA files and read back the valid records."""
    lake = Lake.scratch(spark)
    responses = read_input(spark, data_dir, "fasta_pages")
    pages = spread(responses).filter(~col("body").contains(downloads.ERROR_MARKER))
    landing.import_records(lake, pages.select(col("body").alias("raw_text")))
    raw_records = read_fasta(spark, lake.folder(layout.FASTA_FILES).path)
    return records.get_valid_records(raw_records).select("accession", "header", "seq")


def metadata_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write complete metadata downloads as CSV and read them back, quarantining malformed rows."""
    lake = Lake.scratch(spark)
    attempts = read_input(spark, data_dir, "metadata_files")
    body = col("body")
    folder = lake.folder(layout.METADATA_FILES)
    is_complete = body.rlike(rf"\A{','.join(METADATA_HEADER)}\r?\n") & body.endswith(
        "\n"
    )
    file_name = format_string("%d.csv", "attempt_id")
    files = attempts.filter(is_complete).select(file_name, lit(1), body)
    write_files(files.toDF("name", "position", "text"), folder)
    scan = read_metadata(spark, folder.path)
    attempt_id = substring_index("file_name", ".", 1).cast("bigint").alias("attempt_id")
    lake.table(layout.MALFORMED_METADATA).write(
        scan.malformed.select(attempt_id, "record")
    )
    return scan.rows.select(attempt_id, *METADATA_FIELDS)


def ingestion_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report file and row counts, label fill rates and shared accessions for the landed data."""
    raw_records = read_input(spark, data_dir, "fasta_records")
    metadata = read_input(spark, data_dir, "metadata_rows")
    return landing.write_manifest(Lake.scratch(spark), raw_records, metadata)


def ingest_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest fetched pages and download attempts into the archive and audit each sequence file."""
    ingestion = Ingestion.of_tables(Lake.configured(spark), data_dir)
    ingestion.run()
    return ingestion.account()


def accession_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each accession appears in the FASTA records, the metadata or both."""
    raw_records = read_input(spark, data_dir, "fasta_records")
    metadata = read_input(spark, data_dir, "metadata_rows")
    return landing.reconcile_sources(Lake.scratch(spark), raw_records, metadata)


def segment_search_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap that makes segment-number searches unfit for partitioning downloads."""
    return downloads.digit_search_overcount(
        read_input(spark, data_dir, "metadata_rows")
    )


def tolerant_json_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event type, count all JSON responses and those with an integer ``k``, and sum ``k``."""
    events = read_input(spark, data_dir, "events")
    responses = events.select(
        "event_type", extract_json_int(col("props"), "k").alias("k")
    )
    return responses.groupBy("event_type").agg(
        count("*").alias("replies"),
        count("k").alias("with_count"),
        F.sum("k").alias("count_sum"),
    )
