"""Write downloads to the landing zone and validate the landed data."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, lit, struct, when

from seqlake.errors import ensure
from seqlake.operators import downloads
from seqlake.plans import layout
from seqlake.runtime import checkpoint, run_concurrently, spread, stage
from seqlake.sources.delimited import write_metadata
from seqlake.sources.fasta import write_fasta
from seqlake.sources.folders import Folder
from seqlake.sources.inputs import read_input
from seqlake.sources.lake import Lake, collect_report_rows, generate_unique_name
from seqlake.sources.named_files import compute_file_digest, safe_file_name, write_files

MAX_BATCH_RECORDS = 60_000


def plan_downloads(
    lake: Lake, metadata: DataFrame, limits: Sequence[int] = (MAX_BATCH_RECORDS,)
) -> DataFrame:
    """Export the download batches for each limit, after checking that they cover every record."""
    releases = checkpoint(downloads.count_monthly_releases(metadata))
    batches = checkpoint(downloads.plan_batches(releases, limits))
    record_count = F.sum("records").alias("records")
    yearly_counts = collect_report_rows(releases.groupBy("year").agg(record_count))
    total = sum(row["records"] for row in yearly_counts)
    for limit, planned in batches.groupBy("split_above").agg(record_count).collect():
        ensure(
            planned == total,
            f"the plan for {limit} covers {planned} of {total} records",
        )
    lake.export_csv("download_plan", batches, order=["split_above", "first_day"])
    top_years = sorted(yearly_counts, key=lambda row: (-row["records"], row["year"]))[
        :6
    ]
    lake.write_report("download_plan", records=total, largest_years=top_years)
    return batches


def land_fasta_pages(lake: Lake, responses: DataFrame) -> DataFrame:
    """Land each file whose pages are all downloaded, and record the ``status`` of every file.

    Record counts and checksums are computed on write. A file is only read back if an interrupted
    run wrote it without recording its status.
    """
    pages = checkpoint(downloads.select_page_replies(responses))
    output_name = when(col("is_complete"), safe_file_name(col("file_name"), ".gz"))
    files = stage(
        downloads.summarize_file_progress(pages).withColumn("name", output_name)
    )
    folder = lake.folder(layout.FASTA_FILES)
    written = write_files(
        _build_file_parts(files.dropna(), pages, responses), folder, compress=True
    )

    status_table = lake.table(layout.FASTA_STATUS)
    file_digests = _with_digests(files, folder, written, status_table.read_if_exists())
    status_col = (
        when(col("is_complete"), "landed").otherwise("incomplete").alias("status")
    )
    status = status_table.write(
        file_digests.select("file_name", status_col, "pages", "digest.*")
    )
    lake.write_report(
        "fasta_landing", written=written.count(), files=_count_by(status, "status")
    )
    return status


def land_metadata_attempts(lake: Lake, attempts: DataFrame) -> DataFrame:
    """Land the first valid attempt for each file; record file statuses and rejected attempts."""
    validated_attempts = checkpoint(downloads.validate_csv(attempts))
    files = checkpoint(downloads.select_valid_attempts(validated_attempts))
    invalid_attempts = validated_attempts.filter(col("verdict") != downloads.VERDICT_OK)
    parts = attempts.join(files, "attempt_id", "left_semi").select(
        safe_file_name(col("file_name"), ".csv").alias("name"),
        lit(1).alias("position"),
        col("body").alias("text"),
    )
    written, rejected = run_concurrently(
        lake.spark,
        lambda: write_files(parts, lake.folder(layout.METADATA_FILES)),
        lambda: lake.table(layout.REJECTED_ATTEMPTS).write(invalid_attempts),
    )
    status = lake.table(layout.METADATA_STATUS).write(files)
    counts = {
        "files": _count_by(status, "status"),
        "rejections": _count_by(rejected, "verdict"),
    }
    lake.write_report("metadata_landing", written=written.count(), **counts)
    return status


def import_records(lake: Lake, raw: DataFrame, delivery: str = "imported") -> None:
    """Land a table of ``raw_text`` as FASTA files, once per ``delivery`` name."""
    _write_delivery_once(
        lake.folder(layout.FASTA_FILES), delivery, lambda path: write_fasta(raw, path)
    )


def import_tables(lake: Lake, data_dir: str, delivery: str = "imported") -> None:
    """Land the input tables of raw records and metadata rows, once per ``delivery`` name."""
    raw = spread(read_input(lake.spark, data_dir, "fasta_records"))
    metadata = read_input(lake.spark, data_dir, "metadata_rows")
    folder = lake.folder(layout.METADATA_FILES)
    run_concurrently(
        lake.spark,
        lambda: import_records(lake, raw, delivery),
        lambda: _write_delivery_once(
            folder, delivery, lambda path: write_metadata(metadata, path)
        ),
    )


def write_manifest(lake: Lake, raw: DataFrame, metadata: DataFrame) -> DataFrame:
    """Write a manifest of landing metrics for the FASTA and metadata sources."""
    manifest = lake.table(layout.MANIFEST).write(
        downloads.compute_landing_metrics(raw, metadata)
    )
    lake.write_report("manifest", metrics=collect_report_rows(manifest))
    return manifest


def reconcile_sources(lake: Lake, raw: DataFrame, metadata: DataFrame) -> DataFrame:
    """Record which sources contain each accession and report their overlap."""
    accessions = lake.table(layout.ACCESSIONS).write(
        downloads.reconcile_accessions(raw, metadata)
    )
    lake.write_report("accessions", accessions=_count_by(accessions, "presence"))
    return accessions


def _build_file_parts(
    files: DataFrame, pages: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return selected pages as newline-terminated parts. Files with no pages get one empty part."""
    selected_pages = pages.dropna(subset="reply_id").join(files, "file_name")
    line_end = when(~col("body").endswith("\n"), "\n")
    page_bodies = spread(responses.select("reply_id", "body")).join(
        selected_pages, "reply_id"
    )
    parts = page_bodies.select("name", "page_no", concat_ws("", "body", line_end))
    empty_parts = files.filter(col("pages") == 0).select("name", lit(1), lit(""))
    return parts.union(empty_parts).toDF("name", "position", "text")


def _with_digests(
    files: DataFrame,
    folder: Folder,
    written: DataFrame,
    previous_status: DataFrame | None,
) -> DataFrame:
    """Add each landed file's ``digest`` from ``written`` or ``previous_status``, or recompute it."""
    files = files.join(written, "name", "left")
    if previous_status is not None:
        digests = previous_status.dropna().select(
            "file_name", struct("records", "sha256").alias("known")
        )
        digest = coalesce("digest", when(col("is_complete"), col("known")))
        files = files.join(digests, "file_name", "left").withColumn("digest", digest)
    needs_digest = col("is_complete") & col("digest").isNull()
    files_to_hash = files.filter(needs_digest)
    if files_to_hash.isEmpty():
        return files
    repartitioned = files_to_hash.repartition(
        folder.spark.sparkContext.defaultParallelism
    )
    hashed_files = repartitioned.withColumn(
        "digest", compute_file_digest(folder, col("name"))
    )
    return files.filter(~needs_digest).unionByName(hashed_files)


def _write_delivery_once(
    folder: Folder, delivery: str, write: Callable[[str], None]
) -> None:
    target_dir = folder.child(delivery)
    staging_dir = folder.child(f"_{generate_unique_name()}")
    if not target_dir.exists():
        write(staging_dir.path)
        staging_dir.move_to(target_dir)


def _count_by(df: DataFrame, group_col: str) -> dict[str, int]:
    return dict(sorted(df.groupBy(group_col).count().collect()))
