"""Tests for similarity search, checked against a brute-force all-pairs comparison."""

import random
from itertools import combinations, groupby

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from seqlake.kernels import jaccard, kmers
from seqlake.operators.similarity import SimilaritySearch, prune_edges
from seqlake.plans import graph_zone
from seqlake.runtime import create_local_df
from seqlake.sources.inputs import read_input
from tests.support import (
    sort_rows,
    reference_kmer_counts,
    mutate_sequence,
    random_sequence,
    collect_sorted_rows,
)

SEQUENCES_SCHEMA = "accession string, segment int, seq string"


@pytest.fixture(scope="module")
def archive():
    """Generate mostly near-duplicates, plus a mutation chain and sequences with tiny or empty k-mer sets."""
    rng = random.Random(6)
    base_seq = random_sequence(rng, 900)
    chain = [random_sequence(rng, 600)]
    for _ in range(60):
        chain.append(mutate_sequence(rng, chain[-1], 1))
    rows = [(1, mutate_sequence(rng, base_seq, rng.randint(1, 4))) for _ in range(260)]
    rows += [(1, seq) for seq in chain] + [
        (2, base_seq),
        (2, base_seq[:830]),
        (2, base_seq[:700]),
    ]
    rows += [(3, seq) for seq in ("A" * 20, "A" * 30, "N" * 20, "N" * 30, "", "ACGT")]
    rng.shuffle(rows)
    return [(f"A{i:03d}", segment, seq) for i, (segment, seq) in enumerate(rows)]


@pytest.fixture(scope="module")
def all_similar(archive):
    kmer_sets = [
        (accession, segment, set(reference_kmer_counts(seq)))
        for accession, segment, seq in archive
    ]
    overlaps = (
        (src, dst, src_segment, len(src_kmers & dst_kmers), len(src_kmers | dst_kmers))
        for (src, src_segment, src_kmers), (
            dst,
            dst_segment,
            dst_kmers,
        ) in combinations(kmer_sets, 2)
        if src_segment == dst_segment and src_kmers
    )
    return [pair for pair in overlaps if 10 * pair[3] >= 9 * pair[4]]


@pytest.fixture
def sequences(spark, archive):
    return create_local_df(spark, archive, SEQUENCES_SCHEMA)


@pytest.mark.parametrize("block_size", [25, 1500])
def test_pairs_match_brute_force_without_duplicates(sequences, all_similar, block_size):
    actual = SimilaritySearch(block_size=block_size).pairs(sequences)
    assert collect_sorted_rows(actual.drop("similarity")) == sort_rows(all_similar)


@pytest.mark.parametrize("block_size", [25, 1500])
def test_nearest_returns_top_k_neighbours_per_source(
    sequences, all_similar, block_size
):
    ranked = sorted(
        all_similar, key=lambda pair: (pair[0], -pair[3] / pair[4], pair[1])
    )
    expected = [
        pair[:2]
        for _, group in groupby(ranked, lambda pair: pair[0])
        for pair in [*group][:5]
    ]
    actual = SimilaritySearch(block_size=block_size).nearest(sequences, limit=5)
    assert collect_sorted_rows(actual, "src", "dst") == sort_rows(expected)


def test_shuffle_scales_linearly_with_near_duplicates_up_to_max_block_size(spark):
    rng = random.Random(7)
    search = SimilaritySearch(block_size=50, max_block_size=400)
    base_seq = random_sequence(rng, 1700)

    def count_shuffled_rows(size):
        rows = [(f"A{i}", 1, mutate_sequence(rng, base_seq, 1)) for i in range(size)]
        return search.tiles(create_local_df(spark, rows, SEQUENCES_SCHEMA)).count()

    assert count_shuffled_rows(800) <= 1.1 * 4 * count_shuffled_rows(200)


def test_tiles_compress_sequences_threefold_and_preserve_kmers(sequences, archive):
    seq_by_accession = {accession: seq for accession, _, seq in archive}
    accessions, packed = zip(
        *collect_sorted_rows(SimilaritySearch().tiles(sequences), "accession", "seq")
    )
    assert 3 * sum(map(len, packed)) <= sum(
        len(seq_by_accession[accession]) + 2 for accession in accessions
    )
    originals = ["", "A", "ACGTéACGTNAC", "acgtACGTT", *seq_by_accession.values()]
    restored = kmers.unpack(
        kmers.pack(pa.array(["GG", *originals])).slice(1)
    ).to_pylist()
    assert [reference_kmer_counts(seq, 2) for seq in restored] == [
        reference_kmer_counts(seq, 2) for seq in originals
    ]


def test_closest_returns_nearest_reference_per_query(sequences, all_similar):
    is_query = sequences.accession >= "A200"
    cross_pairs = (pair for pair in all_similar if pair[0] < "A200" <= pair[1])
    ranked = sorted(
        cross_pairs, key=lambda pair: (-pair[3] / pair[4], pair[0]), reverse=True
    )
    search = SimilaritySearch(block_size=25)
    actual = search.closest(sequences.filter(is_query), sequences.filter(~is_query))
    assert collect_sorted_rows(actual, "src", "dst") == sorted(
        {pair[1]: pair[0] for pair in ranked}.items()
    )


@pytest.mark.parametrize("archive_size", [1000, 10**10])
def test_pairs_at_similarity_threshold_share_an_lsh_band(archive_size):
    rng = random.Random(8)
    originals = [random_sequence(rng, 1007) for _ in range(2000)]
    banding = SimilaritySearch(design_size=archive_size).banding()
    original_keys = jaccard.compute_band_keys(pa.array(originals), 8, *banding)
    truncated_keys = jaccard.compute_band_keys(
        pa.array([seq[:907] for seq in originals]), 8, *banding
    )
    assert (original_keys == truncated_keys).any(axis=1).mean() >= 0.997
    assert not (original_keys == np.roll(truncated_keys, 1, axis=0)).any()


def test_rebuilding_segments_leaves_other_segments_unchanged(spark, lake, awkward_dir):
    sequences = read_input(spark, awkward_dir, "curated_sequences")
    before = graph_zone.store_similarity_edges(lake, sequences)
    after = graph_zone.store_similarity_edges(
        lake, sequences.filter("segment = 2"), segments=[2, 6]
    )
    assert not before.filter("segment = 6").isEmpty()
    assert collect_sorted_rows(after) == collect_sorted_rows(
        before.filter("segment <> 6")
    )


def test_prune_edges_keeps_most_similar_within_segment_limit(spark, many_tasks):
    edges = [(f"a{n % 4}", f"b{n:02d}", 1, 1 - n % 5 / 100) for n in range(40)]
    edges.append(("x", "y", 2, 0.9))
    df = create_local_df(
        spark, edges * 2, "src string, dst string, segment int, similarity double"
    )
    pruned = prune_edges(df, limit=4, segment_limit=11)
    ranked = sorted(edges, key=lambda edge: (-edge[3], edge[0], edge[1]))
    assert collect_sorted_rows(pruned.drop("position")) == sort_rows(
        ranked[:11] + edges[-1:]
    )
    assert collect_sorted_rows(
        prune_edges(pruned, limit=4, segment_limit=11)
    ) == collect_sorted_rows(pruned)


def test_buckets_with_identical_members_are_deduplicated(spark):
    rng = random.Random(16)
    search = SimilaritySearch()
    base_seq = random_sequence(rng, 1700)
    pair_df = create_local_df(
        spark,
        [("A", 1, base_seq), ("B", 1, mutate_sequence(rng, base_seq, 1))],
        SEQUENCES_SCHEMA,
    )
    blocks = search._blocks(search._buckets(pair_df), lit(0))
    left_buckets, right_buckets = (row.buckets for row in blocks.collect())
    assert len(left_buckets) == 1 and left_buckets == right_buckets


def test_small_group_is_encoded_once_with_exact_overlaps(monkeypatch):
    rng = random.Random(15)
    original_count = kmers.count
    batch_sizes = []
    base_seq = random_sequence(rng, 300)
    group = [mutate_sequence(rng, base_seq, 2) for _ in range(13)] + [
        "",
        base_seq[:100],
    ]
    monkeypatch.setattr(
        kmers,
        "count",
        lambda batch, k: batch_sizes.append(len(batch)) or original_count(batch, k),
    )
    seqs = pa.array(group)
    kmer_sets = [set(reference_kmer_counts(seq)) for seq in group]
    diffs = jaccard.diff_from_consensus(seqs, 8, jaccard.compute_consensus(seqs, 8))
    intersection, union = jaccard.compute_overlap_sizes(diffs, diffs)
    for (i, left), (j, right) in combinations(enumerate(kmer_sets), 2):
        assert (intersection[i, j], union[i, j]) == (
            len(left & right),
            len(left | right),
        )
    assert sum(batch_sizes) <= len(group) + 2


def test_minor_leaders_do_not_inflate_tile_row_count(spark):
    rng = random.Random(24)
    base_seqs = [random_sequence(rng, 1000) for _ in range(5)]
    rows = [
        (f"A{i}", 1, mutate_sequence(rng, base_seqs[i % 5], 6)) for i in range(1500)
    ]
    tiles = SimilaritySearch().tiles(create_local_df(spark, rows, SEQUENCES_SCHEMA))
    assert tiles.count() < 1.5 * len(rows)
