import itertools
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from seqlake.llm import queries, recipe
from seqlake.llm.arrays import lengths_to_offsets
from seqlake.llm.language_id import LanguageModel, viterbi_decode
from tests.llm.support import documents, random_text
from tests.support import read_table, collect_sorted_rows

# Synthetic languages: two use overlapping Latin alphabets, and one uses Cyrillic.
ALPHABETS = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "абвгдежз"}
LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (0, random_text(rng, 2000, ALPHABETS[lang]), lang)
        for lang in ("aa", "aa", "bb", "cc")
    ]
    edge_case_rows = [(1, None, "aa"), (2, "zzz", None), (3, "123", "dd")]
    return LanguageModel.fit(documents(spark, rows + edge_case_rows, LABELLED_SCHEMA))


def test_viterbi_decode_finds_optimal_label_sequence():
    rng = np.random.default_rng(2)
    lengths = [5, 0, 1, 7, 3, 7]
    scores = -4 * rng.random((3, 9))
    offsets = lengths_to_offsets(lengths)
    ids = rng.integers(0, 9, offsets[-1])
    labels = viterbi_decode(scores, ids, offsets, 1.5)

    def score_path(path, word_ids):
        return scores[path, word_ids].sum() - 1.5 * np.count_nonzero(np.diff(path))

    for start, end in itertools.pairwise(offsets):
        all_paths = itertools.product(range(3), repeat=end - start)
        best_score = max(
            score_path(np.array(path, int), ids[start:end]) for path in all_paths
        )
        assert score_path(labels[start:end], ids[start:end]) == pytest.approx(
            best_score
        )


def test_splits_mixed_language_text_into_spans_ignoring_single_word_switch(
    spark, model
):
    rng = random.Random(3)
    span_specs = [("aa", 20), ("bb", 1), ("aa", 19), ("cc", 5), ("bb", 100), ("aa", 30)]
    text = " ".join(
        random_text(rng, count, ALPHABETS[lang].strip("efgh"))
        for lang, count in span_specs
    )
    row = model.identify(documents(spark, [(1, text)])).first()
    expected = [("aa", 0, 40), ("cc", 40, 45), ("bb", 45, 145), ("aa", 145, 175)]
    assert [tuple(span) for span in row.spans] == expected
    assert row.lang_pred == "bb" and 0.5 < row.score < 0.65


def test_handles_edge_case_texts(spark, model):
    rng = random.Random(4)
    long_text = f"{random_text(rng, 20_000, ALPHABETS['aa'])} {random_text(rng, 40_000, ALPHABETS['bb'])}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 34 ²"),
        (4, "αβγ δεζ"),
        (5, long_text),
        *[(None, "бег")] * 2,
    ]
    conflicting_columns = dict.fromkeys(["score", "row", "doc"], lit("mine"))
    docs_df = documents(spark, rows).withColumns(conflicting_columns)
    assert collect_sorted_rows(
        model.identify(docs_df), "doc_id", "lang_pred", F.round("score", 1), "row"
    ) == [
        (1, "und", 0.0, "mine"),
        (2, "und", 0.0, "mine"),
        (3, "und", 0.0, "mine"),
        (4, "aa", 0.0, "mine"),
        (5, "bb", 0.7, "mine"),
        *[(None, "cc", 1.0, "mine")] * 2,
    ]
    identified_df = model.keep_identified(docs_df)
    assert collect_sorted_rows(identified_df, "doc_id", "score") == [
        (5, "mine"),
        (None, "mine"),
        (None, "mine"),
    ]
    assert collect_sorted_rows(
        model.identify(documents(spark, [(1, None)])), "lang_pred"
    ) == [("und",)]


def test_model_fit_on_empty_input_predicts_undetermined(spark):
    empty_df = documents(spark, [], LABELLED_SCHEMA)
    model = LanguageModel.fit(empty_df)
    assert model.identify(empty_df).collect() == []
    assert collect_sorted_rows(
        model.identify(documents(spark, [(1, "abc")])), "lang_pred"
    ) == [("und",)]


def test_held_out_labels_are_excluded_from_training(spark):
    rows = [
        (n, "abc", "hidden" if zlib.crc32(b"%d" % n) % 4 == 2 else "seen")
        for n in range(40)
    ]
    assert recipe.fit_languages(documents(spark, rows, LABELLED_SCHEMA)).languages == (
        "seen",
    )


def test_query_identifies_languages_of_held_out_documents(spark, medium_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_table(medium_dir, "documents")
    }
    rows = queries.identify_languages(spark, medium_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.97
    )
