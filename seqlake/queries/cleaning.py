"""Queries that parse, label and validate records, and profile the clean archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from seqlake.functions import labels
from seqlake.operators import copies, profile, records
from seqlake.operators.quality import QualityGate
from seqlake.plans import landing, silver
from seqlake.runtime import spread
from seqlake.sources.inputs import read_input
from seqlake.sources.lake import Lake


def record_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the identifiers, length, ambiguity and GC content of each raw record."""
    metrics = ["seq_length", "acgt_count", "ambiguous_pct", "gc_pct"]
    return _records(spark, data_dir).select(
        "record_id", "accession", "accver", "header", *metrics
    )


def metadata_best_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate metadata, keeping the most informative row per accession."""
    return records.deduplicate_metadata(read_input(spark, data_dir, "metadata_rows"))


def segment_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's segment and its source: metadata, or a header's number or gene name."""
    return _labelled(spark, data_dir).select(
        "record_id", "accession", "segment", "segment_source"
    )


def subtype_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's normalized subtype and its source: metadata or the header."""
    return _labelled(spark, data_dir).select(
        "record_id",
        "accession",
        "subtype",
        labels.extract_subtype_number(col("subtype"), "H").alias("h_number"),
        labels.extract_subtype_number(col("subtype"), "N").alias("n_number"),
        "subtype_source",
    )


def label_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count segment and subtype labels by source."""
    return records.label_sources(_labelled(spark, data_dir))


def label_recovery_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return label coverage by release year, from metadata alone and with header fallback."""
    return records.compute_yearly_label_recovery(_labelled(spark, data_dir))


def collection_date_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the collection and release years, date precision and country of each metadata row."""
    derived = records.with_date_and_country(
        read_input(spark, data_dir, "metadata_rows")
    )
    return derived.select(
        "accver_s", "collection_year", "date_precision", "release_year", "country"
    )


def strain_from_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the strain parsed from each title with the strain from metadata."""
    strains = read_input(spark, data_dir, "curated_sequences").select(
        "accession",
        labels.strain_key().alias("strain"),
        labels.extract_strain_name(col("title")).alias("title_strain"),
    )
    return strains.withColumn("agrees", col("title_strain") == col("strain"))


def quality_gate_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dropped and remaining record counts for each quality rule."""
    return QualityGate().ledger(_records(spark, data_dir))


def build_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean, labelled table from landed FASTA and CSV files."""
    lake = Lake.scratch(spark)
    landing.import_tables(lake, data_dir)
    return silver.build_clean_table(lake).select(
        *("accession", "header", "seq_length", "ambiguous_pct", "gc_pct"),
        *("seq_hash", "copies", "is_representative"),
        *("segment", "segment_source", "subtype", "subtype_source"),
        *("host", "country", "region", "isolate"),
        *("collection_year", "date_precision", "release_year"),
    )


def curated_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert newly cleaned records into the archive and refresh the duplicate stats."""
    lake = Lake.scratch(spark)
    silver.initialize_archive(lake, read_input(spark, data_dir, "curated_sequences"))
    valid_records = QualityGate().survivors(_records(spark, data_dir))
    incoming = silver.enrich_records(valid_records, metadata_best_row(spark, data_dir))
    output_cols = (
        "segment",
        "subtype",
        "country",
        "seq_hash",
        "copies",
        "is_representative",
    )
    seq_length = length("seq").alias("seq_length")
    merged = silver.merge_into_archive(
        lake, incoming, "accession", seq_length, *output_cols
    )
    return merged.select("accession", "action", "seq_length", *output_cols)


def mark_duplicate_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and representative of each record's group of identical sequences."""
    return copies.compute_duplicate_stats(
        read_input(spark, data_dir, "curated_sequences")
    )


def duplicate_label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate sequences with conflicting labels or a label their representative lacks."""
    return copies.find_label_problems(read_input(spark, data_dir, "curated_sequences"))


def archive_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness, cardinality and mode of the archive's main columns."""
    return profile.profile_columns(read_input(spark, data_dir, "curated_sequences"))


def length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length distribution and the share of sequences with no ambiguous bases."""
    return profile.summarize_lengths(read_input(spark, data_dir, "curated_sequences"))


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.get_valid_records(
        spread(read_input(spark, data_dir, "fasta_records"))
    )


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    headers = records.parse_headers(
        read_input(spark, data_dir, "fasta_records")
    ).filter("readable")
    return records.with_labels(headers, metadata_best_row(spark, data_dir))
