import random

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from seqlake.llm import frames, queries
from seqlake.llm.simhash import SimHashDedup, filter_viable_chains
from tests.llm.support import (
    documents,
    random_text,
    connected_component_ids,
    split_words,
)
from tests.support import assert_same_rows, read_table, collect_sorted_rows

BAND_MASKS = np.array([0xFFFF << shift for shift in range(0, 64, 16)], np.uint64)


def fingerprint(text):
    words = [word.encode().lower() for word in split_words(text)]
    starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        xxhash.xxh64(b" ".join(words[i : i + 3]), seed=42).intdigest() for i in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_cluster_ids(fingerprints, max_distance=3):
    return connected_component_ids(
        len(fingerprints),
        lambda i, j: (fingerprints[i] ^ fingerprints[j]).bit_count() <= max_distance,
    )


@given(st.sets(st.integers(0, 63), max_size=3))
def test_every_pair_within_hamming_threshold_has_viable_chain(bits):
    difference = np.uint64(sum(1 << bit for bit in bits))
    rotations = np.stack([np.roll(BAND_MASKS, -start) for start in range(4)])
    rotations = rotations[rotations[:, 0] & difference == 0]
    assert len(filter_viable_chains(np.full(len(rotations), difference), rotations, 3))


def test_chain_filter_prunes_distant_pairs_sharing_one_band():
    difference = np.random.default_rng(1).integers(
        0, 1 << 48, 10_000, np.uint64
    ) << np.uint64(16)
    assert (
        len(filter_viable_chains(difference, np.tile(BAND_MASKS, (10_000, 1)), 3)) == 0
    )


@pytest.mark.parametrize(
    "distance, bucket_size", [(3, 512), (3, 60), (5, 150), (0, 512)]
)
def test_connected_components_match_brute_force(
    spark, monkeypatch, distance, bucket_size
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 4)
    rng = random.Random(2)
    fingerprints = {0, (1 << 64) - 1}
    while len(fingerprints) < 900:
        flipped_bits = rng.sample(range(64), rng.randint(1, distance + 2))
        fingerprints.add(
            rng.choice(sorted(fingerprints)) ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints = sorted(fingerprints)
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    df = documents(spark, zip(signed), "fingerprint long")
    edges = set(
        map(frozenset, SimHashDedup(3, distance, bucket_size).links(df).collect())
    )
    actual = connected_component_ids(900, lambda i, j: {signed[i], signed[j]} in edges)
    assert actual == brute_force_cluster_ids(fingerprints, distance)


def test_groups_and_deduplicates_edge_case_rows(spark):
    rng = random.Random(3)
    long_text = random_text(rng, 70_000)
    unique_text = random_text(rng, 30)
    rows = [
        (5, long_text),
        (4, f"{long_text.upper()} more"),
        (None, long_text),
        (7, None),
        (6, " "),
        (None, unique_text),
    ]
    rows += [
        *[(8, "two words")] * 3,
        (8, "É other"),
        (9, "é other"),
        (10, "TWO\nwords"),
    ]
    conflicting_columns = dict.fromkeys(
        ["fingerprint", "position", "row", "key_id"], lit("mine")
    )
    docs = documents(spark, rows).withColumns(conflicting_columns)
    groups = collect_sorted_rows(
        SimHashDedup().groups(docs), "doc_id", "component_id", "fingerprint"
    )
    assert [row[:2] for row in groups] == [
        *[
            (10, 8),
            (4, 4),
            (5, 4),
            (6, 6),
            (7, 6),
            *[(8, 8)] * 4,
            (9, 9),
            (None, 4),
            (None, None),
        ]
    ]
    assert (
        groups[2][2] % (1 << 64) == fingerprint(long_text)
        and groups[3][2] == groups[4][2] == 0
    )
    expected = [(*rows[i], *["mine"] * 4) for i in (1, 4, 5, 6, 9, 10)]
    assert_same_rows(SimHashDedup().keep_one_per_group(docs), expected)


def test_empty_input_returns_no_rows(spark):
    assert SimHashDedup().groups(documents(spark, [])).collect() == []


def test_group_near_copies_matches_brute_force(spark, small_dir):
    docs = sorted(
        (row["doc_id"], row["text"]) for row in read_table(small_dir, "documents")
    )
    fingerprints = [fingerprint(text) for _, text in docs]
    expected = [
        (doc_id, f"{value:016x}", docs[root][0])
        for (doc_id, _), value, root in zip(
            docs, fingerprints, brute_force_cluster_ids(fingerprints)
        )
    ]
    assert_same_rows(queries.group_near_copies(spark, small_dir), expected)
