"""Queries for k-mer counts, vocabularies and feature stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from seqlake.operators import kmers
from seqlake.operators.copies import get_labelled_representatives
from seqlake.operators.features import Vocabulary, weight_summary
from seqlake.plans import counting, feature_store, landing
from seqlake.plans.feature_store import FeatureStore
from seqlake.runtime import spread
from seqlake.sources.inputs import read_input
from seqlake.sources.lake import Lake


def count_kmers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every 8-mer in the raw FASTA files and store the counts."""
    lake = Lake.scratch(spark)
    landing.import_records(lake, spread(read_input(spark, data_dir, "fasta_records")))
    return counting.count_landed_kmers(lake)


def kmer_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each record's valid 8-mers and the windows dropped for ambiguous bases."""
    return kmers.summarize_windows(spread(_read_sequences(spark, data_dir)))


def distinct_kmers_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct k-mers per segment and value of k, for sizing a vocabulary."""
    counts = kmers.distinct_kmers(spread(_read_sequences(spark, data_dir)))
    return counts.withColumnRenamed("distinct_kmers", "distinct_estimate")


def kmer_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store the 8-mer vocabulary with its frequencies and IDF weights."""
    unique_sequences = get_labelled_representatives(
        _read_sequences(spark, data_dir), "seq"
    )
    return FeatureStore(Lake.scratch(spark)).learn_vocabulary(unique_sequences)


def kmer_count_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a sparse k-mer count vector for each unique labelled sequence."""
    unique_sequences = get_labelled_representatives(
        _read_sequences(spark, data_dir), "seq"
    )
    vocabulary = Vocabulary.fit(unique_sequences)
    return unique_sequences.withColumn("vector", vocabulary.counts()).select(
        "accession", lit(len(vocabulary)).alias("vector_size"), "vector.*"
    )


def build_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 8-mer TF-IDF feature store and summarize each stored vector."""
    store = FeatureStore(Lake.scratch(spark))
    store.ensure_built(_read_sequences(spark, data_dir))
    return store.vectors().select("accession", "segment", "copies", *weight_summary())


def unlabeled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectorize sequences with no segment label using the stored vocabulary and IDF weights."""
    store = FeatureStore(Lake.scratch(spark))
    unique_sequences = feature_store.get_unique_sequences(
        _read_sequences(spark, data_dir)
    )
    store.learn_vocabulary(unique_sequences)
    vectors = store.store_unlabelled(unique_sequences, store.vocabulary())
    return vectors.select("accession", *weight_summary(), "unknown_windows")


def feature_store_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build feature stores for several values of k and compare their sizes."""
    return feature_store.build_stores(
        Lake.scratch(spark), _read_sequences(spark, data_dir)
    )


def feature_sparsity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vector density and sparse versus dense storage size for each value of k."""
    lake = Lake.scratch(spark)
    feature_store.build_stores(lake, _read_sequences(spark, data_dir))
    return feature_store.summarize_store_sparsity(lake)


def _read_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "curated_sequences")
