"""Tests for graph algorithms against Python references, with low limits to exercise every code path."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest

from seqlake.genome import SEGMENTS
from seqlake.operators.graph import communities, paths
from seqlake.operators.graph.components import connected_components
from seqlake.queries import networks
from seqlake.runtime import create_local_df
from tests.support import assert_same_rows, collect_sorted_rows


def graph(spark, edges):
    return create_local_df(spark, edges, "src string, dst string")


def searches(edges):
    """Run BFS from each vertex and return {source: {reachable vertex: (distance, shortest path count)}}."""
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    visited = {}
    for source in neighbours:
        visited[source], frontier, distance = {}, Counter([source]), 0
        while frontier:
            visited[source].update(
                (vertex, (distance, count)) for vertex, count in frontier.items()
            )
            next_frontier = Counter()
            for vertex, count in frontier.items():
                next_frontier.update(
                    {n: count for n in neighbours[vertex] if n not in visited[source]}
                )
            frontier, distance = next_frontier, distance + 1
    return visited


def exact_betweenness(edges):
    bfs = searches(edges)
    for vertex, reachable in bfs.items():
        path_fractions = [
            reachable[s][1]
            * reachable[t][1]
            / bfs[s][t][1]
            * (reachable[s][0] + reachable[t][0] == bfs[s][t][0])
            for s, t in combinations(reachable.keys() - {vertex}, 2)
        ]
        yield vertex, len(reachable), sum(path_fractions) / max(len(path_fractions), 1)


def modularity(edges, community):
    internal_edges = sum(community[src] == community[dst] for src, dst in edges)
    volumes = Counter(community[vertex] for edge in edges for vertex in edge)
    return internal_edges / len(edges) - sum(
        (n / (2 * len(edges))) ** 2 for n in volumes.values()
    )


def sequential_louvain(edges):
    """Detect communities with the standard Louvain algorithm, moving one vertex at a time."""
    weights = Counter(arc for src, dst in edges for arc in ((src, dst), (dst, src)))
    total_weight, community = weights.total(), {src: src for src, _ in weights}
    while True:
        adjacency = defaultdict(dict)
        for (src, dst), weight in weights.items():
            adjacency[src][dst] = weight
        strength = {
            vertex: sum(neighbours.values()) for vertex, neighbours in adjacency.items()
        }
        labels, volume, previous_labels = (
            {vertex: vertex for vertex in adjacency},
            dict(strength),
            None,
        )
        while labels != previous_labels:
            previous_labels = dict(labels)
            for vertex, neighbours in adjacency.items():
                community_weights = Counter({labels[vertex]: 0})
                for dst, weight in neighbours.items():
                    community_weights[labels[dst]] += weight * (dst != vertex)
                volume[labels[vertex]] -= strength[vertex]
                gains = {
                    c: w * total_weight - strength[vertex] * volume[c]
                    for c, w in community_weights.items()
                }
                labels[vertex] = max(gains, key=gains.get)
                volume[labels[vertex]] += strength[vertex]
        if len(set(labels.values())) == len(labels):
            return community
        community = {vertex: labels[group] for vertex, group in community.items()}
        weights = Counter((labels[src], labels[dst]) for src, dst in weights.elements())


def make_clustered_graph(groups, size, inside, across):
    rng = random.Random(9)
    community = {f"v{i:04d}": i // size for i in range(groups * size)}
    edge_probability = {True: inside, False: across}
    pairs = combinations(community, 2)
    return [
        (a, b)
        for a, b in pairs
        if rng.random() < edge_probability[community[a] == community[b]]
    ], community


def test_connected_components_handles_long_chain_and_hub(spark, many_tasks):
    chain = [f"c{i:04d}" for i in range(3000)]
    leaves = [f"leaf{i}" for i in range(1500)]
    edges = [
        *pairwise(chain),
        *((leaf, "zz") for leaf in leaves),
        ("y", "x"),
        ("y", "x"),
    ]
    expected = [
        (v, min(component), len(component))
        for component in (chain, [*leaves, "zz"], "xy")
        for v in component
    ]
    assert_same_rows(
        connected_components(graph(spark, edges), edges_at_once=200), expected
    )


def test_louvain_matches_planted_communities(spark):
    edges, planted = make_clustered_graph(groups=10, size=20, inside=0.4, across=0.01)
    edges = [*edges, ("x", "y")]
    planted = {**planted, "x": -1, "y": -1}
    communities_df = communities.louvain_communities(graph(spark, edges))
    labels = dict(collect_sorted_rows(communities_df, "id", "community"))
    assert modularity(edges, labels) >= modularity(edges, planted) - 0.005
    assert [vertex for vertex in labels if labels[vertex] == "x"] == ["x", "y"]


def test_sharding_hub_edges_preserves_communities(spark, monkeypatch):
    edges_df = graph(
        spark, make_clustered_graph(groups=3, size=6, inside=0.9, across=0.03)[0]
    )
    unsharded = collect_sorted_rows(communities.louvain_communities(edges_df))
    monkeypatch.setattr(communities, "_ARCS_PER_SHARD", 2)
    assert collect_sorted_rows(communities.louvain_communities(edges_df)) == unsharded


def test_modularity_is_comparable_to_sequential_louvain_on_weakly_clustered_graph(
    spark,
):
    edges, _ = make_clustered_graph(groups=10, size=40, inside=0.12, across=0.012)
    labels = dict(
        collect_sorted_rows(
            communities.louvain_communities(graph(spark, edges)), "id", "community"
        )
    )
    assert (
        modularity(edges, labels) >= modularity(edges, sequential_louvain(edges)) - 0.02
    )


def test_modularity_is_comparable_to_sequential_louvain_on_largest_lineage_graph(
    spark, large_dir
):
    edges = collect_sorted_rows(
        networks.lineage_cooccurrence(spark, large_dir), "src", "dst"
    )
    labels = dict(
        collect_sorted_rows(
            networks.lineage_communities(spark, large_dir), "lineage_id", "community"
        )
    )
    assert (
        modularity(edges, labels) >= modularity(edges, sequential_louvain(edges)) - 0.02
    )


def test_communities_summary_and_crossings_are_consistent(spark, medium_dir):
    edges = collect_sorted_rows(
        networks.lineage_cooccurrence(spark, medium_dir), "src", "dst"
    )
    communities_df = networks.lineage_communities(spark, medium_dir)
    labels = dict(collect_sorted_rows(communities_df, "lineage_id", "community"))
    members = {
        label: sorted(v for v in labels if labels[v] == label)
        for label in set(labels.values())
    }
    modularity_score = modularity(edges, labels)
    assert modularity_score >= modularity(
        edges, {v: min(reachable) for v, reachable in searches(edges).items()}
    )
    expected_communities = [
        (v, group[0], len(group), modularity_score)
        for group in members.values()
        for v in group
    ]
    assert_same_rows(communities_df, expected_communities)

    reordered_df = communities.louvain_communities(
        graph(spark, edges[::-1]).repartition(5)
    )
    assert dict(collect_sorted_rows(reordered_df, "id", "community")) == labels

    expected_summary = []
    for rank, label in enumerate(
        sorted(members, key=lambda c: (-len(members[c]), c))[:10], 1
    ):
        edge_counts = Counter(
            (labels[src] == label) + (labels[dst] == label) for src, dst in edges
        )
        genes = [
            SEGMENTS[int(vertex.split("_")[1]) - 1].gene
            for vertex in members[label][:8]
        ]
        expected_summary.append(
            (rank, label, len(members[label]), genes, edge_counts[2], edge_counts[1])
        )
    assert_same_rows(networks.community_summary(spark, medium_dir), expected_summary)

    crossings_df = networks.constellation_crossings(spark, medium_dir)
    assert collect_sorted_rows(crossings_df, "src", "dst") == [
        (a, b) for a, b in edges if labels[a] != labels[b]
    ]


def test_lineage_betweenness(spark, awkward_dir):
    edges = collect_sorted_rows(
        networks.lineage_cooccurrence(spark, awkward_dir), "src", "dst"
    )
    assert_same_rows(
        networks.lineage_betweenness(spark, awkward_dir), exact_betweenness(edges)
    )


def test_paths_may_repeat_vertices_but_not_edges(spark):
    path_counts_df = paths.count_short_paths(graph(spark, ["ab", "ba", "bc", "cd"]))
    expected = {"ab": 1, "ac": 1, "ad": 1, "ba": 1, "bc": 2, "bd": 1, "cd": 1}
    assert_same_rows(
        path_counts_df, [(*pair, count) for pair, count in expected.items()]
    )


def test_shortest_routes_have_no_length_limit_and_break_ties_lexicographically(spark):
    routes_df = paths.shortest_routes(
        graph(spark, [*pairwise("abzefghijk"), "ac", "cd", "de"])
    )
    assert collect_sorted_rows(routes_df.filter("src = 'a' AND dst = 'k'")) == [
        ("a", "k", 9, list("abzefghijk"))
    ]


@pytest.mark.parametrize(
    "algorithm",
    [
        connected_components,
        communities.louvain_communities,
        paths.count_short_paths,
        paths.shortest_routes,
    ],
)
def test_empty_graph_returns_no_rows(spark, algorithm):
    assert algorithm(graph(spark, [])).collect() == []
