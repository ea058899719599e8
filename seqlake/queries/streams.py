"""Queries that replay a full table through a streaming job in batches, restarting between them."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from seqlake.operators.classifiers import SEGMENT_TASK
from seqlake.plans import models
from seqlake.runtime import spread
from seqlake.sources.inputs import read_input
from seqlake.sources.lake import Lake
from seqlake.streaming import jobs
from seqlake.streaming.feeds import replay


def stream_land_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw records exactly once and return a checksum of each stored record's text."""
    lake = Lake.scratch(spark)
    raw_df = read_input(spark, data_dir, "fasta_records")
    replay(raw_df, partial(jobs.land_records, lake), ["record_id"])
    return jobs.read_appended(lake, jobs.LANDED_RECORDS).selectExpr(
        "record_id",
        "file_name",
        "length(raw_text) AS characters",
        "sha2(raw_text, 256) AS sha256",
    )


def stream_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate incoming records and return the verdicts from the passed and quarantine tables."""
    lake = Lake.scratch(spark)
    raw_df = read_input(spark, data_dir, "fasta_records")
    replay(spread(raw_df), partial(jobs.gate_records, lake), ["record_id"])
    passed = lake.table(jobs.PASSED_RECORDS)
    quarantined = lake.table(jobs.QUARANTINED_RECORDS)
    combined_df = passed.read().unionByName(quarantined.read())
    return combined_df.select("record_id", "accession", "seq_length", "verdict")


def stream_metadata_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming metadata, keeping the most complete row per accession."""
    lake = Lake.scratch(spark)
    metadata_df = read_input(spark, data_dir, "metadata_rows")
    replay(metadata_df, partial(jobs.upsert_metadata, lake), metadata_df.columns)
    return jobs.read_upserted(lake, jobs.METADATA)


def stream_kmer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the occurrence and record counts of each 8-mer."""
    lake = Lake.scratch(spark)
    sequences_df = read_input(spark, data_dir, "curated_sequences")
    input_df = spread(sequences_df.select("accession", "seq"))
    replay(input_df, partial(jobs.count_kmers, lake), ["accession"])
    return lake.table(jobs.KMER_COUNTS).read()


def stream_lineage_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each lineage's first year per country, accounting for arbitrarily late samples."""
    lake = Lake.scratch(spark)
    members_df = read_input(spark, data_dir, "lineage_members")
    replay(members_df, partial(jobs.track_first_seen, lake), ["accession"])
    return jobs.read_upserted(lake, jobs.FIRST_SEEN)


def stream_segment_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a segment model, then load it and score records as they arrive."""
    lake = Lake.scratch(spark)
    sequences_df = read_input(spark, data_dir, "curated_sequences")
    models.save_classifier(
        lake, SEGMENT_TASK.name, models.train_segment_classifier(sequences_df)
    )
    raw_df = spread(read_input(spark, data_dir, "fasta_records"))
    replay(raw_df, partial(jobs.score_with_saved_model, lake), ["record_id"])
    return jobs.read_appended(lake, jobs.SEGMENT_SCORES)
