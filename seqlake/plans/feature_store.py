"""Feature store holding, for each k, a vocabulary and a TF-IDF vector per unique sequence.

Vectors are stored in a compact lossless encoding and decoded on read using the vocabulary weights.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, unwrap_udt

from seqlake.errors import ensure
from seqlake.kernels.kmers import num_possible_kmers
from seqlake.operators.copies import representatives
from seqlake.operators.features import Vocabulary, sparsity_profile
from seqlake.operators.kmers import COMPARISON_K_VALUES, DEFAULT_K
from seqlake.plans import layout
from seqlake.runtime import run_concurrently, create_local_df
from seqlake.sources.lake import Lake, Table

LABEL_COLUMNS = (
    "segment",
    "subtype",
    "isolate",
    "host",
    "country",
    "region",
    "collection_year",
)

# Vectors rarely repeat, so dictionary encoding doesn't help. Small row groups bound reader memory.
_VECTOR_WRITE_OPTIONS = {
    "parquet.enable.dictionary#features.gaps": "false",
    "parquet.block.row.count.limit": "2000",
}
# Saved as a table property so that stores with a different encoding are rebuilt.
_CODING = "gap_bytes"

_SUMMARY_COLUMN_TYPES = {
    "k": "int",
    "dimensions": "bigint",
    "vocabulary_size": "bigint",
    "vectors": "bigint",
    "covered_windows": "bigint",
    "seconds": "double",
}


def get_unique_sequences(sequences: DataFrame) -> DataFrame:
    """Return the representative sequences with the columns required by the feature store."""
    return representatives(sequences, "seq", "title", *LABEL_COLUMNS).drop(
        "is_representative"
    )


class FeatureStore:
    """Feature tables for one k-mer length. Complete only once the report is marked finished."""

    def __init__(self, lake: Lake, k: int = DEFAULT_K):
        self.k = k
        self._lake = lake
        self._report = f"feature_store/k{k}"
        self._vocabulary = lake.table(layout.VOCABULARY.format(k=k))
        table_kwargs = {"rebalance": False, "options": _VECTOR_WRITE_OPTIONS}
        self._labelled = lake.table(
            layout.VECTORS.format(k=k), "segment", **table_kwargs
        )
        self._unlabelled = lake.table(
            layout.UNLABELLED_VECTORS.format(k=k), **table_kwargs
        )

    def summary(self) -> dict[str, Any] | None:
        """Return build statistics, or ``None`` if the store is missing, incomplete or stale."""
        report = self._lake.read_report(self._report)
        is_finished = report and report["finished"] and self._is_current(self._labelled)
        return (
            {name: report[name] for name in _SUMMARY_COLUMN_TYPES}
            if is_finished
            else None
        )

    def ensure_built(self, sequences: DataFrame) -> None:
        if self.summary() is None:
            self.build(get_unique_sequences(sequences))

    def build(self, unique: DataFrame) -> None:
        """Rebuild the store from the output of `get_unique_sequences`."""
        start = time.perf_counter()
        self.learn_vocabulary(unique)
        vocabulary = self.vocabulary()
        vector_count, _ = run_concurrently(
            self._lake.spark,
            lambda: self._store_labelled(unique, vocabulary).count(),
            lambda: self.store_unlabelled(unique, vocabulary),
        )
        self._lake.write_report(
            self._report,
            finished=True,
            k=self.k,
            dimensions=num_possible_kmers(self.k),
            vocabulary_size=len(vocabulary),
            vectors=vector_count,
            covered_windows=int(vocabulary.occurrences.sum()),
            seconds=time.perf_counter() - start,
        )

    def learn_vocabulary(self, unique: DataFrame) -> DataFrame:
        """Fit the vocabulary on rows with a segment and save it, invalidating existing vectors."""
        self._lake.write_report(self._report, finished=False)
        vocabulary = Vocabulary.fit(unique.filter(col("segment").isNotNull()), self.k)
        return self._vocabulary.write(vocabulary.to_frame())

    def vocabulary(self) -> Vocabulary:
        return Vocabulary.from_frame(self._vocabulary.read(), self.k)

    def store_unlabelled(self, unique: DataFrame, vocabulary: Vocabulary) -> DataFrame:
        """Write vectors for rows without a segment, in the same feature space as labelled rows."""
        unlabelled = unique.filter(col("segment").isNull()).withColumns(
            {
                "seq_length": length("seq"),
                "unknown_windows": vocabulary.unknown_windows(),
                "features": vocabulary.compact_tf_idf(),
            }
        )
        stored = self._write(self._unlabelled, unlabelled.drop("seq", "segment"))
        return stored.withColumn("features", vocabulary.expand("features"))

    def vectors(self) -> DataFrame:
        """Return rows that have a segment, with L2-normalized TF-IDF ``features``."""
        return self._read(self._labelled)

    def unlabelled_vectors(self) -> DataFrame:
        """Return rows that have no segment, with L2-normalized TF-IDF ``features``."""
        return self._read(self._unlabelled)

    def sparsity(self) -> DataFrame:
        """Return the `sparsity_profile` of the stored vectors, unwrapped to indices and values."""
        unwrapped = self.vectors().select(unwrap_udt("features").alias("features"))
        return sparsity_profile(unwrapped, self.k)

    def _store_labelled(self, unique: DataFrame, vocabulary: Vocabulary) -> DataFrame:
        # Sort by segment before vectorizing so the writer doesn't sort the much larger vectors.
        # Sorting by sequence within a segment clusters similar rows, which improves compression.
        labelled = unique.filter(col("segment").isNotNull()).sortWithinPartitions(
            "segment", "seq"
        )
        vectors = labelled.withColumn("features", vocabulary.compact_tf_idf())
        return self._write(self._labelled, vectors.drop("seq", "title"))

    def _write(self, table: Table, rows: DataFrame) -> DataFrame:
        return table.write(rows, vocabulary=self._vocabulary.version(), coding=_CODING)

    def _is_current(self, table: Table) -> bool:
        expected = {"vocabulary": self._vocabulary.version(), "coding": _CODING}
        return table.properties().items() >= expected.items()

    def _read(self, table: Table) -> DataFrame:
        stored = table.read()
        ensure(
            self._is_current(table),
            f"{table.folder.path} is outdated; build the store again",
        )
        return stored.withColumn("features", self.vocabulary().expand("features"))


def build_stores(
    lake: Lake, sequences: DataFrame, widths: Sequence[int] = COMPARISON_K_VALUES
) -> DataFrame:
    """Build any missing, incomplete or stale stores and return a summary row for every store."""
    stores = [FeatureStore(lake, k) for k in widths]
    if pending := [store for store in stores if store.summary() is None]:
        unique = get_unique_sequences(sequences)
        run_concurrently(
            lake.spark, *(partial(store.build, unique) for store in pending)
        )
    summaries = [store.summary() for store in stores]
    lake.write_report("feature_stores", stores=summaries)
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _SUMMARY_COLUMN_TYPES.items()
    )
    return create_local_df(
        lake.spark, (summary.values() for summary in summaries), schema
    )


def summarize_store_sparsity(
    lake: Lake, widths: Sequence[int] = COMPARISON_K_VALUES
) -> DataFrame:
    """Return one `FeatureStore.sparsity` row per k-mer length."""
    return reduce(
        DataFrame.unionByName, (FeatureStore(lake, k).sparsity() for k in widths)
    )
