"""Tests for benchmark decontamination. All questions and names are synthetic."""

import random
import re

import pytest
from pyspark.sql.functions import lit

from seqlake.llm import frames, queries
from seqlake.llm.decontamination import Decontaminator
from tests.llm.support import documents, random_text
from tests.support import read_table, collect_sorted_rows

BENCHMARK_SCHEMA = "item_id long, text string"
QUESTION_TEMPLATE = (
    "{0} walks {4} {6} to meet {1} and then rests. If {2} goes on for {5} {6} with {3}, "
    "how far has {7} walked in all?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Alice", "Bob", "Alice", "Bob", 3, 5, "miles", "she"
)
SHORT_QUESTION = "Which river flows through the capital?"


def test_detects_template_variants_with_consistent_substitutions(spark, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    rng = random.Random(1)
    passages = [
        ORIGINAL_QUESTION,
        ORIGINAL_QUESTION.upper().replace(" ", "!! |\n"),
        QUESTION_TEMPLATE.format(
            "Omar", "Li Na", "Omar", "Li Na", "1,200.5", "forty two", "km", "he"
        ),
        QUESTION_TEMPLATE.format("Omar", "Li", "Sven", "Ada", 4, 6, "km", "he"),
        QUESTION_TEMPLATE.format("Omar", "Omar", "Omar", "Omar", 4, 6, "km", "he"),
        QUESTION_TEMPLATE.format(
            "nobody", "cats", "nobody", "cats", "many", "few", "steps", "it"
        ),
        "Ada walks 9 km to meet Sven and then rests.",
        SHORT_QUESTION.lower(),
        "yes or no 1 2 3 4 5 6 7 8 9",
    ]
    rows = [
        (n, f"{random_text(rng, 30)} {text} {random_text(rng, 30)}")
        for n, text in enumerate(passages)
    ]
    benchmark_df = documents(
        spark,
        [(1, ORIGINAL_QUESTION), (2, SHORT_QUESTION), (3, "Yes or no?")],
        BENCHMARK_SCHEMA,
    )
    leaks_df = Decontaminator().leaks(documents(spark, rows), benchmark_df)
    assert collect_sorted_rows(
        leaks_df, "doc_id", "item_id", "verbatim", "coverage"
    ) == [
        (0, 1, True, 1.0),
        (1, 1, True, 1.0),
        (2, 1, False, 1.0),
        (7, 2, True, 1.0),
    ]


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    prefix = ORIGINAL_QUESTION.split(" If ")[0]
    suffix = " ".join(SHORT_QUESTION.split()[3:])
    rows = [
        (1, None),
        (2, ""),
        *[(3, ORIGINAL_QUESTION)] * 2,
        (3, "clean"),
        (None, SHORT_QUESTION),
    ]
    rows += [(4, f"{prefix} which river flows"), (5, suffix)]
    rows += [(6, f"{random_text(random.Random(2), 150_000)} {ORIGINAL_QUESTION}")]
    items = [
        *[(1, ORIGINAL_QUESTION)] * 2,
        (2, ORIGINAL_QUESTION),
        (None, SHORT_QUESTION),
        (3, None),
        (4, ""),
    ]
    docs_df = documents(spark, rows).withColumns(
        dict.fromkeys(["row", "coverage"], lit("mine"))
    )
    benchmark_df = documents(spark, items, BENCHMARK_SCHEMA)
    marked_df = Decontaminator().mark(docs_df, benchmark_df)
    assert collect_sorted_rows(marked_df, "doc_id", "contaminated", "item_ids") == [
        *[
            (1, False, []),
            (2, False, []),
            (3, False, []),
            (3, True, [1, 2]),
            (3, True, [1, 2]),
        ],
        *[(4, False, []), (5, False, []), (6, True, [1, 2]), (None, True, [])],
    ]
    clean_df = Decontaminator().keep_clean(docs_df, benchmark_df)
    assert collect_sorted_rows(clean_df, "doc_id", "coverage") == [
        (n, "mine") for n in range(1, 6)
    ]


@pytest.mark.parametrize("broadcast_rows", [0, frames.BROADCAST_ROWS])
def test_boilerplate_creates_no_candidate_pairs_but_counts_towards_coverage(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(3)
    boilerplate = "which of the following is the most likely cause of"
    item_words = [
        ["".join(rng.choices("bcdfhjk", k=9)) for _ in range(20)] for _ in range(300)
    ]
    items = [
        (n or None, " ".join([boilerplate, *words]))
        for n, words in enumerate(item_words)
    ]
    rows = [
        (n, f"{random_text(rng, 10)} {boilerplate} {random_text(rng, 10)}")
        for n in range(10, 510)
    ]
    rows += [
        (None, " ".join([boilerplate, *item_words[0][:3]])),
        (1, " ".join([boilerplate, *item_words[1][:2]])),
    ]
    rows += [(2, " ".join([*item_words[2][-8:], "so", boilerplate]))]
    docs_df = documents(spark, rows)
    benchmark_df = documents(spark, items, BENCHMARK_SCHEMA)

    pairs_df = (
        Decontaminator()
        .matches(docs_df, benchmark_df)
        .select("doc_id", "item.id")
        .distinct()
    )
    assert collect_sorted_rows(pairs_df) == [(1, 1), (2, 2), (None, None)]
    leaks_df = Decontaminator().leaks(docs_df, benchmark_df)
    assert collect_sorted_rows(leaks_df, "doc_id", "item_id", "coverage") == [
        (2, 2, 0.6),
        (None, None, 13 / 30),
    ]


def test_empty_tables(spark):
    docs_df = documents(spark, [(1, ORIGINAL_QUESTION)])
    benchmark_df = documents(spark, [(1, SHORT_QUESTION)], BENCHMARK_SCHEMA)
    assert (
        not Decontaminator().mark(docs_df, benchmark_df.limit(0)).first().contaminated
    )
    assert Decontaminator().mark(docs_df.limit(0), benchmark_df).collect() == []
    assert (
        Decontaminator().keep_clean(documents(spark, [(1, None)]), benchmark_df).count()
        == 1
    )


def test_query_matches_brute_force_ngram_overlap(spark, medium_dir):
    def extract_ngrams(text):
        words = re.findall(r"\w+", text.lower())
        return {tuple(words[i : i + 13]) for i in range(len(words) - 12)}

    item_ngrams = {
        row["item_id"]: extract_ngrams(row["text"])
        for row in read_table(medium_dir, "benchmark")
    }
    doc_ngrams = {
        row["doc_id"]: extract_ngrams(row["text"])
        for row in read_table(medium_dir, "documents")
    }
    expected = {
        doc_id: sorted(
            item_id for item_id in item_ngrams if item_ngrams[item_id] & ngrams
        )
        for doc_id, ngrams in doc_ngrams.items()
    }
    actual = queries.mark_benchmark_leaks(spark, medium_dir).collect()
    assert (
        any(expected.values())
        and {row.doc_id: row.item_ids for row in actual} == expected
    )
