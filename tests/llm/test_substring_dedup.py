import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from seqlake.llm import queries, queries_sql
from seqlake.llm.arrays import lengths_to_offsets
from seqlake.llm.fm_index import FmIndex, WaveletTree
from seqlake.llm.substring_dedup import SubstringDedup
from tests.llm.support import documents, random_text, split_words
from tests.support import assert_matches_sql, assert_same_rows


def brute_force_dedup(rows, window):
    texts = [split_words(text) for _, text in rows]
    doc_starts = [range(len(words) - window + 1) for words in texts]
    counts = Counter(
        tuple(w[i : i + window]) for w, starts in zip(texts, doc_starts) for i in starts
    )
    for (doc_id, _), words, starts in zip(rows, texts, doc_starts):
        duplicate_starts = [
            i for i in starts if counts[tuple(words[i : i + window])] > 1
        ]
        removed = {i + offset for i in duplicate_starts for offset in range(window)}
        deduped_text = " ".join(
            word for i, word in enumerate(words) if i not in removed
        )
        yield doc_id, len(words), len(removed), deduped_text


def assert_matches_brute_force(spark, rows, dedup):
    result = dedup.apply(documents(spark, rows)).select(
        "doc_id", "n_words", "n_removed", "kept"
    )
    assert_same_rows(result, brute_force_dedup(rows, dedup.window))


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.tuples(st.text("abc", min_size=1, max_size=25), st.booleans()), min_size=1
    )
)
def test_matching_statistics_equal_longest_repeated_substring_lengths(passages):
    texts, duplicate_flags = zip(*passages)
    _, ids = np.unique(list("".join(texts)), return_inverse=True)
    offsets = lengths_to_offsets([len(text) for text in texts])
    counts = Counter()
    for text, is_duplicate in passages:
        for start in range(len(text)):
            for end in range(start + 1, len(text) + 1):
                counts[text[start:end]] += 1 + is_duplicate
    expected = [
        sum(counts[text[start:end]] > 1 for end in range(start + 1, len(text) + 1))
        for text in texts
        for start in range(len(text))
    ]
    index = FmIndex(ids, offsets, np.array(duplicate_flags))
    assert index.matching_statistics(ids, offsets).tolist() == expected


def test_wavelet_tree_ranks_correctly_and_encodes_within_one_bit_of_entropy():
    rng = np.random.default_rng(1)
    _, symbols = np.unique(rng.zipf(1.4, 20_000), return_inverse=True)
    tree = WaveletTree(symbols)
    frequencies = np.bincount(symbols) / len(symbols)
    bits = sum(8 * level.words.nbytes for level in tree.levels)
    assert bits / len(symbols) < 1 - frequencies @ np.log2(frequencies)
    query_symbols = rng.choice(symbols, 300)
    positions = rng.integers(0, len(symbols) + 1, 300)
    expected = [
        (symbols[:pos] == symbol).sum() for symbol, pos in zip(query_symbols, positions)
    ]
    assert tree.rank(query_symbols, positions[None]).tolist() == [expected]


def test_removes_repeats_of_at_least_35_words_including_edge_cases(spark):
    rng = random.Random(2)
    long, exact, short, repeated = (
        random_text(rng, length) for length in (90, 35, 34, 40)
    )
    rows = [
        (
            1,
            f"{random_text(rng, 50)} {long} {random_text(rng, 9)} {exact} {random_text(rng, 3)} {short}",
        ),
        (2, f" {short} ünï\u00a0code\t{long.replace(' ', ' \r\n\x0b')} x {exact}\f"),
        (3, f"{repeated} between {repeated}"),
        (4, long.upper()),
        (5, "again " * 36),
        (6, "once " * 35),
        (7, f"{random_text(rng, 60_000)} {long}"),
        *[(8, random_text(rng, 45))] * 2,
        *[
            (8, random_text(rng, 45)),
            (None, exact),
            (None, None),
            (9, None),
            (10, ""),
            (11, " \n"),
        ],
    ]
    assert_matches_brute_force(spark, rows, SubstringDedup())


@pytest.mark.parametrize("anchor_passages", [1024, 3])
def test_matches_brute_force_with_skewed_anchors_and_small_shards(
    spark, anchor_passages
):
    rng = random.Random(3)
    line = "the same line in most documents"

    def random_filler():
        return " ".join(rng.choices("wxyz", k=rng.randint(0, 25)))

    rows = [
        (
            n,
            (
                f"{random_filler()} {line} {random_filler()}"
                if n % 3
                else f"{line} a b c d e"
            ),
        )
        for n in range(240)
    ]
    dedup = SubstringDedup(
        9, anchor_words=3, anchor_passages=anchor_passages, shard_passages=150
    )
    assert_matches_brute_force(spark, rows, dedup)


def test_preserves_extra_columns_and_overwrites_conflicting_ones(spark):
    docs = documents(spark, [(1, "a b c d a b c e")])
    extra_columns = dict.fromkeys(
        ["row", "key_id", "anchor", "added", "Removed", "kept"], lit("mine")
    )
    row = SubstringDedup(3).apply(docs.withColumns(extra_columns)).first()
    assert (row.row, row.key_id, row.anchor, row.added, row.kept) == (
        *["mine"] * 4,
        "d e",
    )
    assert [tuple(span) for span in row.removed] == [(0, 3), (4, 7)]


def test_empty_input_returns_no_rows(spark):
    assert SubstringDedup().apply(documents(spark, [])).collect() == []


def test_remove_repeated_passages_matches_reference_sql(spark, small_dir):
    result = queries.remove_repeated_passages(spark, small_dir)
    assert_matches_sql(result, small_dir, queries_sql.WORDS_OUTSIDE_REPEATS)
