import numpy as np
import pytest
from pyspark.sql.functions import lit

from seqlake.llm import queries
from seqlake.llm.embedding_dedup import EmbeddingDedup, RecallTooLowError
from seqlake.llm.frames import materialize
from seqlake.llm.vectors import count_links_within_regions
from tests.llm.support import documents, connected_component_ids
from tests.support import read_table, collect_sorted_rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def sample_cluster(rng, centre, noise, count):
    return centre / np.linalg.norm(centre) + rng.normal(0, noise, (count, len(centre)))


def exact_adjacency_matrix(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(unit_vectors), dtype=bool
    )


def create_nodes_df(spark, vectors):
    nodes_df = documents(
        spark, enumerate(vectors.tolist()), "id long, vector array<double>"
    )
    return materialize(nodes_df)


def test_pairs_and_sparse_and_dense_clusters_match_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(500, 32))
    vectors = np.vstack(
        [
            centres,
            *(sample_cluster(rng, centre, 0.07, 1) for centre in centres[:150]),
            sample_cluster(rng, centres[200], 0.01, 400),
            sample_cluster(rng, centres[200] + 0.3 * centres[201], 0.01, 100),
            sample_cluster(rng, centres[202], 0.055, 200),
            sample_cluster(rng, centres[203], 0.02, 30),
            np.tile(centres[0], (300, 1)),
        ]
    )
    embeddings_df = documents(spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA)
    rows = sorted(EmbeddingDedup(block_rows=128).groups(embeddings_df).collect())
    adjacency = exact_adjacency_matrix(vectors)
    link_counts = np.array([row.n_links for row in rows])
    assert (link_counts <= adjacency.sum(axis=1)).all() and np.mean(
        link_counts == adjacency.sum(axis=1)
    ) >= 0.99
    expected_ids = connected_component_ids(len(vectors), lambda i, j: adjacency[i, j])
    assert (
        np.mean(
            [
                row.component_id == expected_id
                for row, expected_id in zip(rows, expected_ids)
            ]
        )
        >= 0.99
    )
    assert all(row.kept == (row.vec_id == row.component_id) for row in rows)
    assert rows[0].audit_recall >= 0.95


def test_neighbour_expansion_finds_links_missed_by_blocking(spark):
    vectors = np.random.default_rng(2).normal(size=(500, 4))
    dedup = EmbeddingDedup(trees=1, block_rows=4, settled_share=0.05, min_recall=0.9)
    graph = dedup.search(create_nodes_df(spark, vectors))
    adjacency = exact_adjacency_matrix(vectors)
    src, dst = np.array(collect_sorted_rows(graph.links)).T
    assert adjacency[src, dst].all() and 2 * len(src) >= 0.9 * adjacency.sum()
    assert np.bincount(np.r_[src, dst]).max() > 2 * dedup.neighbours
    assert graph.recall == pytest.approx(2 * len(src) / adjacency.sum(), abs=0.05)


def test_raises_when_audit_recall_is_too_low(spark):
    nodes_df = create_nodes_df(spark, np.random.default_rng(3).normal(size=(600, 5)))
    with pytest.raises(RecallTooLowError):
        EmbeddingDedup(neighbours=1, trees=1, block_rows=2, max_sweeps=1).search(
            nodes_df
        )


def test_region_link_counts_are_exact_across_tiles(spark):
    rng = np.random.default_rng(4)
    centre = rng.normal(size=16)
    vectors = np.vstack(
        [sample_cluster(rng, centre, noise, 60) for noise in (0.01, 0.1)]
    )
    copies = rng.integers(1, 5, 120)
    rows = [(0, n, int(copies[n]), vector) for n, vector in enumerate(vectors.tolist())]
    members_df = documents(
        spark, rows, "region long, id long, copies long, vector array<double>"
    )
    link_counts = dict(
        count_links_within_regions(members_df, 0.9, 16)
        .groupBy("id")
        .sum("links")
        .collect()
    )
    assert [link_counts.get(n, 0) for n in range(120)] == (
        exact_adjacency_matrix(vectors) @ copies
    ).tolist()


def test_isolates_invalid_vectors_and_handles_null_and_duplicate_ids(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [inf, 1.0]] * 2
    rows = [
        (20, [3.0, 4.0]),
        (20, [3.0, 4.0]),
        (None, [3e200, 4e200]),
        (21, [3e-200, 4e-200]),
    ]
    rows += [(22, [3.0, 4.0, 0.0]), (23, [-3.0, -4.0]), *enumerate(invalid_vectors)]
    conflicting_columns = dict.fromkeys(["id", "vector", "kept"], lit("mine"))
    actual_df = EmbeddingDedup().groups(
        documents(spark, rows, EMBEDDINGS_SCHEMA).withColumns(conflicting_columns)
    )
    expected = [(n, 0, n, True) for n in (*range(12), 22, 23)]
    expected += [*[(20, 3, 20, True)] * 2, (21, 3, 20, False), (None, 3, 20, False)]
    assert sorted(
        collect_sorted_rows(actual_df.drop("audit_recall")), key=str
    ) == sorted(expected, key=str)


def test_empty_input_returns_no_rows(spark):
    assert (
        EmbeddingDedup().groups(documents(spark, [], EMBEDDINGS_SCHEMA)).collect() == []
    )


def test_query_matches_brute_force(spark, small_dir):
    embeddings = sorted(
        (row["vec_id"], row["embedding"]) for row in read_table(small_dir, "embeddings")
    )
    expected_counts = (
        exact_adjacency_matrix(np.array([vector for _, vector in embeddings]))
        .sum(axis=1)
        .tolist()
    )
    rows = sorted(queries.group_near_embeddings(spark, small_dir).collect())
    assert [row[:2] for row in rows] == [
        (row[0], count) for row, count in zip(embeddings, expected_counts)
    ]
