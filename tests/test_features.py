"""Tests for k-mer counting, TF-IDF vectors and the feature store."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import IDF, CountVectorizerModel, Normalizer

from seqlake.errors import IntegrityError
from seqlake.kernels import coding
from seqlake.kernels import kmers as kernel
from seqlake.operators import kmers
from seqlake.operators.features import Vocabulary, weight_summary
from seqlake.plans import counting, feature_store, landing
from seqlake.plans.feature_store import FeatureStore
from seqlake.runtime import create_local_df
from seqlake.sources.delimited import write_kmer_counts
from seqlake.sources.folders import Folder
from seqlake.sources.inputs import read_input
from tests.support import (
    reference_kmer_counts,
    mutate_sequence,
    random_sequence,
    collect_sorted_rows,
)


def letters(spark, *sequences):
    rows = [(f"A{i}", seq) for i, seq in enumerate(sequences)]
    return create_local_df(spark, rows, "accession string, seq string")


@settings(deadline=None)
@given(
    st.lists(st.text("AAACCGTNé", max_size=40), min_size=1),
    st.integers(1, 12),
    st.booleans(),
)
def test_kernel_counts_match_reference(sequences, k, use_large_string):
    batch = pa.array(
        ["GGGGGGGGGGGG", *sequences],
        pa.large_string() if use_large_string else pa.string(),
    )
    counts = kernel.count(batch.slice(1), k)
    actual = [Counter() for _ in sequences]
    decoded_kmers = kernel.words(counts.columns, k).to_pylist()
    for row, kmer, n in zip(counts.rows, decoded_kmers, counts.counts):
        actual[row][kmer] = n
    assert actual == [reference_kmer_counts(seq, k) for seq in sequences]


def test_summarize_windows_handles_short_and_ambiguous_sequences(spark):
    summary_df = kmers.summarize_windows(
        letters(spark, "", "ACG", "NNNNNN", "ACGTNACGTT"), k=4
    )
    assert collect_sorted_rows(summary_df) == [
        ("A0", 0, 0, 0, [], None, 0),
        ("A1", 0, 0, 0, [], None, 0),
        ("A2", 0, 3, 0, [], None, 0),
        ("A3", 3, 4, 2, ["ACGT", "ACGT", "CGTT"], "ACGT", 2),
    ]


def test_kmer_counts_rejects_k_above_limit(spark):
    with pytest.raises(ValueError, match="between 1 and 12"):
        kmers.kmer_counts(letters(spark, "ACGT"), k=13)


def test_capped_vocabulary_keeps_most_frequent_kmers_and_breaks_ties_alphabetically(
    spark,
):
    vocabulary = Vocabulary.fit(
        letters(spark, "TTTNGGNCC", "TTNGGNCCNAAAAAA"), k=2, max_size=2
    )
    entries = collect_sorted_rows(
        vocabulary.to_frame(), "kmer_index", "kmer", "occurrences", "idf"
    )
    assert entries == [(0, "TT", 3, 0.0), (1, "CC", 2, 0.0)]


@pytest.mark.parametrize("sequences", [["ACGTA"], ["ACGTA", "ACGTC"]])
def test_zero_weight_vectors_remain_zero(spark, sequences):
    sequences_df = letters(spark, *sequences)
    vectors_df = sequences_df.select(
        Vocabulary.fit(sequences_df, k=4).tf_idf().alias("features")
    )
    assert set(collect_sorted_rows(vectors_df.select(*weight_summary()))) == {
        (0, 0.0, 0.0)
    }


def test_tf_idf_vectors_match_mllib(spark):
    rng = random.Random(4)
    sequences = [
        random_sequence(rng, 30) + "N" + random_sequence(rng, 9) for _ in range(12)
    ]
    rows = [(seq, list(reference_kmer_counts(seq, 3).elements())) for seq in sequences]
    df = create_local_df(spark, rows, "seq string, words array<string>")
    vocabulary = Vocabulary.from_frame(Vocabulary.fit(df, k=3).to_frame(), k=3)
    terms = kernel.words(vocabulary.codes, 3).to_pylist()
    tf_df = CountVectorizerModel.from_vocabulary(terms, "words", "tf").transform(df)
    tf_idf_df = IDF(inputCol="tf", outputCol="tf_idf").fit(tf_df).transform(tf_df)
    normalized_df = Normalizer(inputCol="tf_idf", outputCol="expected").transform(
        tf_idf_df
    )
    for actual, expected in normalized_df.select(
        vocabulary.tf_idf(), "expected"
    ).collect():
        np.testing.assert_allclose(actual.toArray(), expected.toArray())


def test_tf_idf_splits_large_input_into_small_output_batches(spark, monkeypatch):
    seq = random_sequence(random.Random(13), 1500)
    vocabulary = Vocabulary.fit(letters(spark, seq, seq))
    monkeypatch.setattr("pyspark.sql.functions.arrow_udf", lambda func, _: func)
    batches = list(vocabulary.tf_idf(iter([pa.array([seq] * 1000)])))
    assert sum(map(len, batches)) == 1000
    assert max(batch.nbytes for batch in batches) < 2**20


def test_resumed_run_builds_only_incomplete_stores(spark, lake, awkward_dir):
    sequences_df = read_input(spark, awkward_dir, "curated_sequences")
    first_run_df = feature_store.build_stores(lake, sequences_df, [4, 6])
    complete_store = FeatureStore(lake, 4)
    interrupted_store = FeatureStore(lake, 6)
    files = set(complete_store.vectors().inputFiles())
    interrupted_store.learn_vocabulary(feature_store.get_unique_sequences(sequences_df))
    assert interrupted_store.summary() is None

    second_run_df = feature_store.build_stores(lake, sequences_df, [4, 6])
    complete_store.ensure_built(sequences_df)
    assert collect_sorted_rows(second_run_df.drop("seconds")) == collect_sorted_rows(
        first_run_df.drop("seconds")
    )
    assert set(complete_store.vectors().inputFiles()) == files
    assert len(lake.read_report("feature_stores")["stores"]) == 2


@pytest.fixture
def unique(spark):
    """Return deduplicated synthetic sequences for all eight segments, plus unlabelled ones."""
    rng = random.Random(11)
    rows = [(f"A{i}", i % 9 or None, random_sequence(rng, 1500)) for i in range(600)]
    df = create_local_df(spark, rows, "accession string, segment int, seq string")
    placeholder_columns = dict.fromkeys(
        ["title", *feature_store.LABEL_COLUMNS[1:]], df.accession
    )
    return feature_store.get_unique_sequences(df.withColumns(placeholder_columns))


def test_store_is_lossless_and_uses_under_three_bytes_per_entry(lake, unique):
    store = FeatureStore(lake)
    store.build(unique)
    stored_bytes = sum(
        Folder(lake.spark, path).size() for path in store.vectors().inputFiles()
    )
    assert stored_bytes < 3 * store.sparsity().first().total_entries
    actual_df = store.vectors().unionByName(
        store.unlabelled_vectors(), allowMissingColumns=True
    )
    expected_df = unique.select("accession", store.vocabulary().tf_idf())
    assert dict(actual_df.select("accession", "features").collect()) == dict(
        expected_df.collect()
    )


def test_similar_sequences_compress_to_under_two_bits_per_entry(spark, lake):
    rng = random.Random(15)
    base_sequences = [random_sequence(rng, 1500) for _ in range(20)]
    rows = [
        (f"A{i}", 4, mutate_sequence(rng, base_sequences[i % 20], 3))
        for i in range(600)
    ]
    df = create_local_df(spark, rows, "accession string, segment int, seq string")
    store = FeatureStore(lake, 6)
    store.build(df.withColumn("title", df.accession).coalesce(1))
    stored_bytes = sum(
        Folder(spark, path).size() for path in store.vectors().inputFiles()
    )
    assert stored_bytes < store.sparsity().first().total_entries / 4


@settings(deadline=None)
@given(
    st.lists(
        st.dictionaries(
            st.integers(0, 2**18), st.sampled_from([1, 254, 255, 510, 9999])
        )
    )
)
def test_counts_round_trip_through_byte_encoding(vectors):
    entries = [
        (row, *entry)
        for row, vector in enumerate(vectors)
        for entry in sorted(vector.items())
    ]
    matrix = kernel.KmerCounts(
        len(vectors), *np.array(entries, np.int32).reshape(-1, 3).T
    )
    np.testing.assert_equal(coding.from_bytes(coding.to_bytes(matrix)), matrix)


def test_encoding_change_invalidates_store(lake, unique, monkeypatch):
    store = FeatureStore(lake, 4)
    store.build(unique)
    monkeypatch.setattr(feature_store, "_CODING", "another")
    assert store.summary() is None
    with pytest.raises(IntegrityError, match="outdated"):
        store.vectors()


def test_vocabulary_change_invalidates_stored_vectors(lake, unique):
    store = FeatureStore(lake, 4)
    store.build(unique)
    store.learn_vocabulary(unique.filter("segment = 1"))
    with pytest.raises(IntegrityError, match="outdated"):
        store.vectors()


def test_counting_reports_all_records_and_crosscheck_finds_mismatches(spark, lake):
    texts = [">a x>ACGTACGT\nacg\nta", ">header only", ">b\nACGT\n"]
    landing.import_records(lake, create_local_df(spark, zip(texts), "raw_text string"))
    counts_df = counting.count_landed_kmers(lake, k=4)
    assert collect_sorted_rows(counts_df) == [("ACGT", 2), ("CGTA", 1)]
    assert (
        lake.read_report("kmer_counts").items()
        >= {"records": 3, "distinct_kmers": 2}.items()
    )

    matching_path = lake.folder("same").path
    mismatched_path = lake.folder("other").path
    write_kmer_counts(counts_df, matching_path)
    write_kmer_counts(
        create_local_df(spark, [("ACGT", 3), ("TTTT", 0)], "kmer string, n long"),
        mismatched_path,
    )
    assert counting.crosscheck_counts(lake, counts_df, matching_path).isEmpty()
    assert lake.read_report("kmer_crosscheck")["verdict"] == "identical"
    differences = collect_sorted_rows(
        counting.crosscheck_counts(lake, counts_df, mismatched_path)
    )
    assert differences == [
        ("ACGT", 2, 3, -1),
        ("CGTA", 1, None, 1),
        ("TTTT", None, 0, 0),
    ]
