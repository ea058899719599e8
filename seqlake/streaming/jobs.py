"""Streaming jobs. Each takes a lake and a streaming DataFrame and returns an unstarted writer.

No job uses a watermark, so late records are never dropped. Checkpoints are stored in the lake.
Tables commit the latest batch ID together with its rows, which makes batch replays idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, struct, when
from pyspark.sql.streaming import DataStreamWriter

from seqlake.errors import ensure
from seqlake.functions.text import with_columns_evaluated_once
from seqlake.operators import evaluation, kmers, records
from seqlake.operators.classifiers import SEGMENT_TASK, Classifier
from seqlake.operators.quality import PASSED, UNREADABLE, QualityGate
from seqlake.plans.models import load_classifier
from seqlake.sources.keyed import KeyedTable
from seqlake.sources.lake import Lake, Table

LANDED_RECORDS = "streams/landed_records"
PASSED_RECORDS = "streams/passed_records"
QUARANTINED_RECORDS = "streams/quarantined_records"
METADATA = "streams/metadata"
KMER_COUNTS = "streams/kmer_counts"
FIRST_SEEN = "streams/lineage_first_seen"
SEGMENT_SCORES = "streams/segment_scores"


def land_records(lake: Lake, raw_df: DataFrame) -> DataStreamWriter:
    """Append raw records unchanged. Spark's file sink commits each batch atomically."""
    return _append_files(lake, LANDED_RECORDS, raw_df)


def gate_records(
    lake: Lake, raw_df: DataFrame, gate: QualityGate = QualityGate()
) -> DataStreamWriter:
    """Route each record to the passed or quarantined table, along with its ``verdict``."""
    verdict = when(col("readable"), gate.verdict()).otherwise(UNREADABLE)
    passed = col("verdict") == PASSED

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            for name, condition in (
                (PASSED_RECORDS, passed),
                (QUARANTINED_RECORDS, ~passed),
            ):
                if _is_new_batch(table := lake.table(name), batch_id):
                    table.append(batch_df.filter(condition), batch_id=batch_id)
        finally:
            batch_df.unpersist()

    checked_df = records.parse_records(raw_df).withColumn("verdict", verdict)
    return _create_stream_writer(lake, PASSED_RECORDS, checked_df).foreachBatch(
        route_batch
    )


def score_segments(
    lake: Lake,
    raw_df: DataFrame,
    classifier: Classifier,
    gate: QualityGate = QualityGate(),
) -> DataStreamWriter:
    """Append a sequence-based segment prediction for each record that passes the quality gate."""
    checked_df = with_columns_evaluated_once(
        records.get_valid_records(raw_df), verdict=gate.verdict()
    )
    passed_df = checked_df.filter(col("verdict") == PASSED).select(
        "record_id", "accession", "seq"
    )
    scores_df = classifier.predict(passed_df).select(
        "record_id",
        "accession",
        col("predicted").cast("int").alias("predicted_segment"),
        "confidence",
        evaluation.is_accepted().alias("accepted"),
    )
    return _append_files(lake, SEGMENT_SCORES, scores_df)


def count_kmers(
    lake: Lake, sequences: DataFrame, k: int = kmers.DEFAULT_K
) -> DataStreamWriter:
    """Maintain k-mer totals in the state store (bounded by 4^k) and write them after each batch."""

    def write_totals(totals_df: DataFrame, batch_id: int) -> None:
        lake.table(KMER_COUNTS).write(totals_df, batch_id=batch_id)

    totals_df = kmers.decode_kmers(kmers.compute_kmer_statistics(sequences, k), k)
    return (
        _create_stream_writer(lake, KMER_COUNTS, totals_df)
        .outputMode("complete")
        .foreachBatch(write_totals)
    )


def upsert_metadata(lake: Lake, rows: DataFrame) -> DataStreamWriter:
    """Upsert the most complete metadata row for each accession, and count the rows seen."""
    return _upsert_stream(lake, METADATA, records.normalize_metadata(rows))


def track_first_seen(lake: Lake, members: DataFrame) -> DataStreamWriter:
    """Track the first year, last year and earliest record for each lineage and country."""
    year = col("collection_year")
    spans = members.filter(col("country").isNotNull() & year.isNotNull()).select(
        "lineage_id",
        "country",
        year.alias("first_year"),
        year.alias("last_year"),
        lit(1).alias("records"),
        col("accession").alias("first_accession"),
    )
    return _upsert_stream(lake, FIRST_SEEN, spans)


def score_with_saved_model(lake: Lake, raw_df: DataFrame) -> DataStreamWriter:
    """Call `score_segments` with the segment model saved in the lake."""
    classifier = load_classifier(lake, SEGMENT_TASK.name)
    ensure(classifier is not None, "the lake has no saved segment model; train first")
    return score_segments(lake, raw_df, classifier)


# Maps each job name to its (input table, job function).
JOBS_BY_NAME = {
    "land": ("fasta_records", land_records),
    "gate": ("fasta_records", gate_records),
    "score": ("fasta_records", score_with_saved_model),
    "kmers": ("curated_sequences", count_kmers),
    "metadata": ("metadata_rows", upsert_metadata),
    "first-seen": ("lineage_members", track_first_seen),
}


def read_appended(lake: Lake, name: str) -> DataFrame:
    """Read the rows committed by `land_records` or `score_segments`."""
    return lake.spark.read.parquet(lake.folder(name).path)


def read_upserted(lake: Lake, name: str) -> DataFrame:
    """Read the current rows of the table maintained by `upsert_metadata` or `track_first_seen`."""
    return _open_keyed_table(lake, name).read()


def _open_keyed_table(lake: Lake, name: str) -> KeyedTable:
    keys, combine = {
        METADATA: (["accession"], records.fullest_metadata),
        FIRST_SEEN: (["lineage_id", "country"], _merge_year_ranges),
    }[name]
    return KeyedTable(lake, name, keys, combine)


def _merge_year_ranges(spans: DataFrame) -> DataFrame:
    sort_key = struct("first_year", "first_accession")
    return spans.groupBy("lineage_id", "country").agg(
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
        F.sum("records").alias("records"),
        min_by("first_accession", sort_key).alias("first_accession"),
    )


def _upsert_stream(lake: Lake, name: str, stream_df: DataFrame) -> DataStreamWriter:
    """Upsert each batch into a keyed table, which holds the state because keys are unbounded."""
    table = _open_keyed_table(lake, name)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if _is_new_batch(table, batch_id):
            table.upsert(table.combine(batch_df), batch_id=batch_id)

    return _create_stream_writer(lake, name, stream_df).foreachBatch(upsert_batch)


def _is_new_batch(table: Table | KeyedTable, batch_id: int) -> bool:
    return batch_id > table.properties().get("batch_id", -1)


def _append_files(lake: Lake, name: str, stream_df: DataFrame) -> DataStreamWriter:
    return (
        _create_stream_writer(lake, name, stream_df)
        .format("parquet")
        .option("path", lake.folder(name).path)
    )


def _create_stream_writer(
    lake: Lake, name: str, stream_df: DataFrame
) -> DataStreamWriter:
    return stream_df.writeStream.option(
        "checkpointLocation", lake.folder(f"{name}_progress").path
    )
