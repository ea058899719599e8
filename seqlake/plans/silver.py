"""Silver layer: build the clean table from landed files and upsert it into the archive."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    length,
    monotonically_increasing_id,
    struct,
    when,
    zeroifnull,
)

from seqlake import schemas
from seqlake.errors import ensure
from seqlake.functions.labels import segment_or_unknown
from seqlake.functions.sequences import extract_title
from seqlake.operators import records
from seqlake.operators.copies import (
    compute_duplicate_stats,
    with_duplicate_stats,
    with_sequence_hash,
)
from seqlake.operators.profile import profile_columns
from seqlake.operators.quality import QualityGate
from seqlake.operators.transport import compress_sequences, decompress_sequences
from seqlake.plans import layout
from seqlake.runtime import run_concurrently, stage
from seqlake.sources.delimited import read_metadata
from seqlake.sources.fasta import read_fasta
from seqlake.sources.lake import Lake, Table, collect_report_rows

# Maps pass-through metadata fields to their column names in the clean table.
_COLUMN_RENAMES = {
    "host_s": "host",
    "region_s": "region",
    "isolate_s": "isolate",
    "countryfull_s": "location",
    "collectiondate_s": "collection_date",
    "completeness_s": "completeness",
}


def enrich_records(kept: DataFrame, metadata: DataFrame) -> DataFrame:
    """Add label and origin columns to records that passed the quality gate.

    Values come from the headers and from ``metadata``, the output of `deduplicate_metadata`.
    """
    # A sort-merge join would sort the sequence data and spill to disk in large tasks.
    metadata = metadata.hint("shuffle_hash")
    labelled = records.with_date_and_country(
        records.with_labels(kept.drop("record_id"), metadata)
    )
    return labelled.withColumnsRenamed(_COLUMN_RENAMES).withColumn(
        "title", extract_title(col("header"))
    )


class LandingData(NamedTuple):
    """Landing zone data: raw FASTA records, successfully parsed records and metadata rows."""

    raw: DataFrame
    parsed: DataFrame
    metadata_rows: DataFrame


def read_landing_data(lake: Lake) -> LandingData:
    """Parse all landed files once, and quarantine the malformed metadata records."""
    raw = read_fasta(lake.spark, lake.folder(layout.FASTA_FILES).make().path)
    parsed = records.get_valid_records(raw).withColumn(
        "record_id", monotonically_increasing_id()
    )
    dfs = run_concurrently(
        lake.spark, lambda: stage(parsed), lambda: _read_landed_metadata(lake)
    )
    return LandingData(raw, *dfs)


def build_clean_table(
    lake: Lake, gate: QualityGate = QualityGate(), landed: LandingData | None = None
) -> DataFrame:
    """Rebuild the clean table from the landing zone and write a data quality report.

    Records are deduplicated and hashed once, and duplicate stats are computed on key columns only.
    """
    _, parsed, metadata_rows = landed or read_landing_data(lake)
    retained, metadata = run_concurrently(
        lake.spark,
        lambda: stage(
            with_sequence_hash(gate.survivors(parsed.drop("file_name", "record_id")))
        ),
        lambda: stage(records.deduplicate_metadata(metadata_rows)),
    )
    clean = enrich_records(with_duplicate_stats(retained), metadata)
    clean = schemas.enforce_schema(_with_partition_column(clean), schemas.SILVER)
    provenance = records.label_sources(records.with_labels(parsed, metadata))
    stored, audit_rows, provenance = run_concurrently(
        lake.spark,
        lambda: lake.table(layout.SEQUENCES, layout.SEGMENT_PARTITION_COLUMN).write(
            clean
        ),
        lambda: collect_report_rows(
            lake.table(layout.QUALITY_GATE_AUDIT).write(gate.ledger(parsed))
        ),
        lambda: collect_report_rows(
            lake.table(layout.LABEL_PROVENANCE).write(provenance)
        ),
    )
    read_count, (retained, unique_count), completeness, precision_counts = (
        run_concurrently(
            lake.spark,
            parsed.count,
            stored.agg(count("*"), count_if("is_representative")).first,
            lambda: collect_report_rows(profile_columns(stored)),
            stored.groupBy("date_precision").count().collect,
        )
    )
    dropped = sum(row["dropped"] for row in audit_rows)
    ensure(
        dropped + retained == read_count,
        f"{read_count} records were read, {dropped} dropped and {retained} kept",
    )
    lake.write_report(
        "quality",
        records_read=read_count,
        records_kept=retained,
        unique_sequences=unique_count,
        ledger=audit_rows,
        label_sources=provenance,
        completeness=completeness,
        date_precision=dict(precision_counts),
    )
    return stored


def read_clean_table(lake: Lake) -> DataFrame:
    """Read the clean table and enforce its schema."""
    return schemas.enforce_schema(lake.table(layout.SEQUENCES).read(), schemas.SILVER)


def initialize_archive(lake: Lake, sequences: DataFrame) -> DataFrame:
    """Write clean sequences as the initial archive that incremental loads are merged into."""
    df = schemas.enforce_schema(sequences, schemas.SEQUENCES)
    duplicate_stats = (
        compute_duplicate_stats(df).drop("representative").hint("shuffle_hash")
    )
    return _store_archive(
        lake, compress_sequences(df).join(duplicate_stats, "accession")
    )


def merge_into_archive(
    lake: Lake, incoming: DataFrame, *columns: Column | str
) -> DataFrame:
    """Upsert by accession, and return the new archive with the ``action`` taken on each row.

    An incoming row replaces an existing one unless its sequence is shorter. Merge actions and
    duplicate stats are computed on key columns only, and only for affected sequences. The merge is
    atomic. Pass ``columns``, including ``accession``, to project the result and avoid shuffling
    the sequence data.
    """
    target = _archive_table(lake).read()
    target_keys = target.select("accession", length("seq"), "seq_hash")
    target_keys = target_keys.toDF("accession", "old_length", "old_hash")
    source = with_sequence_hash(schemas.enforce_schema(incoming, schemas.SEQUENCES))
    joined = source.join(target_keys.hint("shuffle_hash"), "accession", "left")
    accepted = stage(joined.filter(length("seq") >= zeroifnull("old_length")))
    retained = compress_sequences(target).join(
        accepted.hint("shuffle_hash"), "accession", "left_anti"
    )
    upserts = compress_sequences(accepted.select(*source.columns))
    affected_hashes = accepted.select(
        explode(array("seq_hash", "old_hash")).alias("seq_hash")
    )
    stored = _store_archive(
        lake, _refresh_duplicate_flags(retained, upserts, affected_hashes)
    )
    action = (
        when(col("old_hash").isNull(), "inserted").otherwise("replaced").alias("action")
    )
    actions = accepted.select("accession", action)
    projected = stored.select(*columns) if columns else stored
    return projected.join(actions, "accession", "left").fillna({"action": "kept"})


def _refresh_duplicate_flags(
    retained: DataFrame, upserts: DataFrame, hashes: DataFrame
) -> DataFrame:
    """Union retained and upserted rows, recomputing duplicate stats for the given ``hashes``.

    Stats are joined to each input before the union so that sequence data is shuffled only once.
    """
    keys = retained.select("accession", "seq_hash").union(
        upserts.select("accession", "seq_hash")
    )
    keys = stage(keys.join(hashes, "seq_hash", "left_semi"))
    stat_cols = ("copies", "is_representative")
    stats = stage(
        compute_duplicate_stats(keys).select(
            "accession", struct(*stat_cols).alias("fresh")
        )
    )
    stats = stats.hint("shuffle_hash")
    old_df, new_df = (df.join(stats, "accession", "left") for df in (retained, upserts))
    updates = {name: coalesce(col("fresh")[name], name) for name in stat_cols}
    return (
        old_df.unionByName(new_df, allowMissingColumns=True)
        .withColumns(updates)
        .drop("fresh")
    )


def _read_landed_metadata(lake: Lake) -> DataFrame:
    """Read landed metadata and quarantine malformed rows.

    Line endings are handled the same way as in the landing validation.
    """
    folder = lake.folder(layout.METADATA_FILES).make()
    scan = read_metadata(lake.spark, folder.path, lone_cr_ends=True)
    lake.table(layout.MALFORMED_METADATA).write(scan.malformed)
    return scan.rows


def _archive_table(lake: Lake) -> Table:
    """Return the archive table with rebalancing disabled.

    The upstream join on accession distributes rows evenly, so no further shuffle is needed.
    """
    return lake.table(layout.ARCHIVE, layout.SEGMENT_PARTITION_COLUMN, rebalance=False)


def _store_archive(lake: Lake, compressed: DataFrame) -> DataFrame:
    """Write the archive, sorting by the partition column while sequences are still compressed."""
    ordered = _with_partition_column(compressed).sortWithinPartitions(
        layout.SEGMENT_PARTITION_COLUMN
    )
    return _archive_table(lake).write(decompress_sequences(ordered))


def _with_partition_column(sequences: DataFrame) -> DataFrame:
    return sequences.withColumn(layout.SEGMENT_PARTITION_COLUMN, segment_or_unknown())
