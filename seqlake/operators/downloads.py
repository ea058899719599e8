"""Plan download batches and validate the responses."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    ceil,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    explode_outer,
    format_string,
    get,
    inline,
    last_day,
    lit,
    make_date,
    nullifzero,
    size,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from seqlake.functions.numbers import percent
from seqlake.functions.replies import csv_header_has, csv_field_counts
from seqlake.functions.sequences import (
    strip_accession_version,
    extract_versioned_accession,
    extract_header,
)
from seqlake.functions.text import with_columns_evaluated_once, extract_int
from seqlake.genome import ALL_SEGMENTS
from seqlake.operators.skew import with_group_aggregates
from seqlake.runtime import checkpoint
from seqlake.schemas import METADATA_HEADER

# Marker that the sequence source writes into an incomplete response.
ERROR_MARKER = "<ERROR>"
RECORDS_PER_REQUEST = 500
FIRST_YEAR = 1900
FIRST_SINGLE_YEAR = 1980
LABEL_FIELDS = (
    "serotype_s",
    "segment_s",
    "host_s",
    "countryfull_s",
    "collectiondate_s",
)

VERDICT_OK = "ok"


def count_monthly_releases(metadata: DataFrame) -> DataFrame:
    """Count ``records`` per release ``year`` and ``month``, ignoring rows with invalid dates."""
    release_dates = metadata.select(
        extract_int("createdate_dt", r"\A([0-9]{4})-").alias("year"),
        extract_int("createdate_dt", r"\A[0-9]{4}-([0-9]{2})").alias("month"),
    )
    valid_dates = release_dates.filter(
        (col("year") >= FIRST_YEAR) & col("month").between(1, 12)
    )
    return valid_dates.groupBy("year", "month").agg(F.count("*").alias("records"))


def plan_batches(releases: DataFrame, limits: Sequence[int]) -> DataFrame:
    """For each limit, build non-overlapping date ranges that cover `count_monthly_releases`.

    The sparse early years form one batch. Each later year is a single batch, or twelve monthly
    batches if its record count exceeds the limit.
    """
    year = col("year")
    is_early = col("year") < FIRST_SINGLE_YEAR
    by_month = (
        F.sum(when(col("month") == month, col("records"))) for month in range(1, 13)
    )
    yearly_totals = releases.groupBy(
        when(is_early, FIRST_YEAR).otherwise(year).alias("year")
    ).agg(F.sum("records").alias("total"), array(*by_month).alias("by_month"))
    plans = yearly_totals.withColumn("split_above", explode(lit(list(limits))))
    should_split = ~is_early & (col("total") > col("split_above"))
    batches = plans.withColumn(
        "month", explode_outer(when(should_split, lit(list(range(1, 13)))))
    )
    month = col("month")
    batch_name = (
        when(is_early, f"pre{FIRST_SINGLE_YEAR}")
        .when(should_split, format_string("%dm%02d", year, month))
        .otherwise(year.cast("string"))
    )
    last_year = when(is_early, FIRST_SINGLE_YEAR - 1).otherwise(year)
    records = when(should_split, zeroifnull(get("by_month", month - 1))).otherwise(
        col("total")
    )
    last_month = make_date(last_year, coalesce(month, lit(12)), lit(1))
    return batches.select(
        "split_above",
        batch_name.alias("batch"),
        make_date(year, coalesce(month, lit(1)), lit(1)).alias("first_day"),
        last_day(last_month).alias("last_day"),
        records.alias("records"),
        ceil(records / RECORDS_PER_REQUEST).alias("requests"),
    )


def select_page_replies(replies: DataFrame) -> DataFrame:
    """Select the earliest valid ``reply_id`` per file and page, with the ``expected`` page count.

    ``reply_id`` is null if there is no valid reply or the page number is out of range.
    """
    is_usable = col("body").rlike(r"\S") & ~col("body").contains(ERROR_MARKER)
    earliest_reply_id = F.min(when(col("usable"), struct("fetched_at", "reply_id")))[
        "reply_id"
    ]
    validated = checkpoint(replies.withColumn("usable", is_usable).drop("body"))
    with_page_count = with_group_aggregates(
        validated, "file_name", ["page_no"], expected=F.max("page_count")
    )
    is_expected = col("page_no").between(1, col("expected"))
    pages = with_page_count.groupBy("file_name", "page_no", "expected")
    return pages.agg(when(is_expected, earliest_reply_id).alias("reply_id"))


def summarize_file_progress(pages: DataFrame) -> DataFrame:
    """Aggregate `select_page_replies` per file into a ``pages`` count and ``is_complete`` flag."""
    num_selected = F.count("reply_id")
    return pages.groupBy("file_name").agg(
        num_selected.alias("pages"),
        (num_selected >= F.max("expected")).alias("is_complete"),
    )


def validate_csv(attempts: DataFrame) -> DataFrame:
    """Replace each CSV ``body`` with its ``verdict``, ``data_rows`` and first ``bad_record``."""
    body = col("body")
    field_counts = col("widths")
    body_error = (
        when(body.isNull() | (body == ""), "empty")
        .when(~(body.endswith("\n") | body.endswith("\r")), "truncated")
        .when(~csv_header_has(body, METADATA_HEADER[0]), "unknown_header")
    )
    parsed = with_columns_evaluated_once(
        attempts, fault=body_error, widths=csv_field_counts(body)
    )
    mismatches = transform(field_counts, lambda count: count != field_counts[0])
    bad_record = when(
        col("fault").isNull(), nullifzero(array_position(mismatches, True))
    )
    validated = with_columns_evaluated_once(parsed, bad_record=bad_record)
    width_error = when(col("bad_record").isNotNull(), "wrong_width")
    num_valid_records = coalesce(col("bad_record") - 1, size(field_counts))
    return validated.select(
        *(name for name in attempts.columns if name != "body"),
        coalesce("fault", width_error, lit(VERDICT_OK)).alias("verdict"),
        when(col("fault").isNull(), num_valid_records - 1)
        .otherwise(0)
        .alias("data_rows"),
        "bad_record",
    )


def select_valid_attempts(validated: DataFrame) -> DataFrame:
    """Summarize `validate_csv` per file: ``status``, attempt counts and earliest valid attempt."""
    is_valid = col("verdict") == VERDICT_OK
    first_valid = F.min(when(is_valid, struct("fetched_at", "attempt_id", "data_rows")))
    status = when(first_valid.isNull(), "failed").when(
        first_valid["data_rows"] == 0, "no_rows"
    )
    return validated.groupBy("file_name").agg(
        status.otherwise("landed").alias("status"),
        F.count("*").alias("attempts"),
        count_if(~is_valid).alias("rejected"),
        first_valid["attempt_id"].alias("attempt_id"),
        first_valid["data_rows"].alias("data_rows"),
    )


def reconcile_accessions(raw: DataFrame, metadata: DataFrame) -> DataFrame:
    """Count FASTA and metadata rows per accession and report which sources contain it."""
    fasta_accession = strip_accession_version(
        extract_versioned_accession(extract_header(col("raw_text")))
    )
    metadata_accession = strip_accession_version(col("accver_s"))

    def tag_source(df: DataFrame, accession: Column, is_fasta: bool) -> DataFrame:
        keyed = with_columns_evaluated_once(df, accession=accession).filter(
            col("accession").isNotNull()
        )
        return keyed.select("accession", lit(is_fasta).alias("is_fasta"))

    combined = tag_source(raw, fasta_accession, True).unionByName(
        tag_source(metadata, metadata_accession, False)
    )
    counts = combined.groupBy("accession").agg(
        count_if("is_fasta").alias("fasta_count"),
        count_if(~col("is_fasta")).alias("metadata_count"),
    )
    presence = (
        when(col("metadata_count") == 0, "fasta_only")
        .when(col("fasta_count") == 0, "metadata_only")
        .otherwise("both")
    )
    return counts.withColumn("presence", presence)


def compute_landing_metrics(raw: DataFrame, metadata: DataFrame) -> DataFrame:
    """Compute file and row counts per source, label fill rates and the shared accession count."""
    row_count = F.count("*")
    file_count = count_distinct("file_name")

    def build_metric(name: str, n: Column, include_pct: bool = False) -> Column:
        pct = percent(n, row_count, 1) if include_pct else lit(None).cast("double")
        return struct(lit(name).alias("metric"), n.alias("n"), pct.alias("pct"))

    def aggregate_metrics(df: DataFrame, *metrics: Column) -> DataFrame:
        return df.agg(array(*metrics).alias("metrics")).select(inline("metrics"))

    fill_rates = (
        build_metric(
            f"filled_{name}", count_if(col(name).rlike(r"\S")), include_pct=True
        )
        for name in LABEL_FIELDS
    )
    shared_accessions = build_metric(
        "shared_accessions", count_if(col("presence") == "both")
    )
    metric_dfs = [
        aggregate_metrics(
            raw,
            build_metric("fasta_files", file_count),
            build_metric("fasta_records", row_count),
        ),
        aggregate_metrics(
            metadata,
            build_metric("metadata_files", file_count),
            build_metric("metadata_rows", row_count),
            *fill_rates,
        ),
        aggregate_metrics(reconcile_accessions(raw, metadata), shared_accessions),
    ]
    return reduce(DataFrame.unionByName, metric_dfs)


def digit_search_overcount(metadata: DataFrame) -> DataFrame:
    """Count the titles matching each segment number and compare the total with the row count."""

    def count_matches(digit: int) -> Column:
        return count_if(col("definition_s").rlike(rf"(?<!\w){digit}(?!\w)"))

    searches = (
        struct(lit(n).alias("digit"), count_matches(n).alias("matches"))
        for n in ALL_SEGMENTS
    )
    totals = metadata.agg(
        array(*searches).alias("searches"),
        F.count("*").alias("total_rows"),
        reduce(add, map(count_matches, ALL_SEGMENTS)).alias("found"),
    )
    return totals.select(
        inline("searches"),
        "total_rows",
        (col("found") - col("total_rows")).alias("excess"),
        F.round(try_divide("found", "total_rows"), 2).alias("factor"),
    )
