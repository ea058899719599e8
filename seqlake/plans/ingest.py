"""Ingest downloaded responses into the persistent archive in resumable stages."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    count_if,
    length,
    lit,
    xxhash64,
    zeroifnull,
)

from seqlake.operators.copies import with_sequence_hash
from seqlake.operators.quality import PASSED, QualityGate
from seqlake.operators.records import normalize_metadata
from seqlake.operators.skew import salted_join
from seqlake.plans import landing, layout, receipts, silver
from seqlake.runtime import run_concurrently, stage
from seqlake.sources.inputs import read_input
from seqlake.sources.lake import Lake
from seqlake.sources.named_files import safe_file_name

STAGES = ("pages", "attempts", "clean", "merge")


@dataclass(frozen=True)
class Ingestion:
    """Ingests FASTA ``pages`` and CSV ``attempts`` into an archive seeded from ``curated``.

    Incomplete files are skipped and recorded in the landing zone's status tables.
    """

    lake: Lake
    pages: DataFrame
    attempts: DataFrame
    curated: DataFrame
    gate: QualityGate = QualityGate()

    @classmethod
    def of_tables(cls, lake: Lake, data_dir: str) -> Ingestion:
        table_names = "fasta_pages", "metadata_files", "curated_sequences"
        return cls(
            lake, *(read_input(lake.spark, data_dir, name) for name in table_names)
        )

    def run(self, only: str | None = None) -> dict[str, str]:
        """Run the `STAGES` whose inputs changed, or force the single stage named by ``only``."""
        lake = self.lake
        stages = {
            "pages": (lambda: _fingerprint_responses(self.pages), self._land_pages),
            "attempts": (
                lambda: _fingerprint_responses(self.attempts),
                self._land_attempts,
            ),
            "clean": (lambda: receipts.fingerprint_landed_files(lake), self._clean),
            "merge": (lake.table(layout.SEQUENCES).version, self._merge),
        }
        status = dict.fromkeys(STAGES, receipts.NOT_RUN)
        try:
            for name in [only] if only else STAGES:
                (get_fingerprint, job), status[name] = stages[name], receipts.FAILED
                status[name] = receipts.run_if_stale(
                    lake, name, get_fingerprint(), job, force=bool(only)
                )
        finally:
            lake.write_report("ingestion", stages=status)
        return status

    def account(self) -> DataFrame:
        """Count the records read, passed, retained, labelled and merged for each sequence file."""
        curated_lengths = self.curated.select(
            "accession", length("seq").alias("old_length")
        )
        clean_records = (
            self.lake.table(layout.RECORD_SOURCES)
            .read()
            .join(curated_lengths, "accession", "left")
        )
        outcome_counts = clean_records.groupBy("file_name").agg(
            count("*").alias("clean"),
            count("has_metadata").alias("with_metadata"),
            count("segment").alias("with_segment"),
            count("subtype").alias("with_subtype"),
            count_if(col("old_length").isNull()).alias("inserted"),
            count_if(col("seq_length") >= col("old_length")).alias("replaced"),
        )
        files = (
            self.lake.table(layout.FASTA_STATUS).read().select("file_name", "status")
        )
        file_stats = files.join(
            self.lake.table(layout.FILE_RECORDS).read(), "file_name", "left"
        )
        return file_stats.join(outcome_counts, "file_name", "left").fillna(0)

    def _land_pages(self) -> None:
        landing.land_fasta_pages(self.lake, self.pages)

    def _land_attempts(self) -> None:
        landing.land_metadata_attempts(self.lake, self.attempts)

    def _clean(self) -> None:
        landing_data = silver.read_landing_data(self.lake)
        clean_records, _ = run_concurrently(
            self.lake.spark,
            lambda: silver.build_clean_table(self.lake, self.gate, landing_data),
            lambda: landing.write_manifest(
                self.lake, landing_data.raw, landing_data.metadata_rows
            ),
        )
        self._trace(landing_data, clean_records)

    def _trace(
        self, landing_data: silver.LandingData, clean_records: DataFrame
    ) -> None:
        """Write per-file record counts and the first source file (by name) of each clean record."""
        key_cols = ["accession", "header", "seq_hash"]
        records = with_sequence_hash(landing_data.parsed).select(
            *key_cols,
            col("file_name").alias("name"),
            (self.gate.verdict() == PASSED).alias("ok"),
        )
        files = self.lake.table(layout.FASTA_STATUS).read()
        files = files.select(
            "file_name", safe_file_name(col("file_name"), ".gz").alias("name")
        )
        records = stage(salted_join(records, files, ["name"], ["header"]))
        counts = count("*").alias("records"), count_if("ok").alias("passed")
        self.lake.table(layout.FILE_RECORDS).write(
            records.groupBy("file_name").agg(*counts)
        )

        source_files = records.groupBy(*key_cols).agg(
            F.min("file_name").alias("file_name")
        )
        grouped_metadata = normalize_metadata(landing_data.metadata_rows).groupBy(
            "accession"
        )
        self.lake.table(layout.RECORD_SOURCES).write(
            clean_records.join(source_files, key_cols)
            .join(
                grouped_metadata.agg(lit(True).alias("has_metadata")),
                "accession",
                "left",
            )
            .select(
                "accession",
                "file_name",
                "has_metadata",
                "segment",
                "subtype",
                "seq_length",
            )
        )

    def _merge(self) -> None:
        if not self.lake.table(layout.ARCHIVE).exists():
            silver.initialize_archive(self.lake, self.curated)
        silver.merge_into_archive(self.lake, silver.read_clean_table(self.lake))


def _fingerprint_responses(responses: DataFrame) -> list[int]:
    """Return the row count and a checksum. Responses are immutable, so bodies are not hashed."""
    checksum = zeroifnull(bit_xor(xxhash64(*responses.drop("body").columns)))
    return list(responses.agg(count("*"), checksum).first())
