import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from seqlake.llm import queries
from seqlake.llm.lm_scoring import CrossEntropyScorer
from tests.llm.support import documents, split_words
from tests.support import assert_same_rows, read_table, collect_sorted_rows

LABELLED_SCHEMA = "doc_id long, text string, wanted boolean"


def brute_force_scores(rows, order, smoothing):
    """Yield leave-one-out scores, refitting the target and general n-gram models for each row."""
    doc_tokens = [[word.lower() for word in split_words(text)] for _, text, _ in rows]
    target_indices = [row_index for row_index, row in enumerate(rows) if row[2]]
    word_counts = Counter(
        word for row_index in target_indices for word in doc_tokens[row_index]
    )
    vocab_size = sum(count >= 2 for count in word_counts.values()) + 2
    ngrams = []
    for words in doc_tokens:
        padded = (
            [""] * (order - 1)
            + [word if word_counts[word] >= 2 else " " for word in words]
            + [""]
        )
        ngrams.append([tuple(padded[i : i + order]) for i in range(len(words) + 1)])

    def compute_loss(row_index, corpus_indices):
        corpus_sizes = [
            sum(len(ngrams[i]) for i in indices)
            for indices in (target_indices, corpus_indices)
        ]
        train_ngrams = [
            ngram for i in corpus_indices if i != row_index for ngram in ngrams[i]
        ]
        ngram_counts = Counter(
            ngram[skip:] for ngram in train_ngrams for skip in range(order)
        )
        context_counts = Counter(
            ngram[skip:-1] for ngram in train_ngrams for skip in range(order)
        )
        scale, bits = corpus_sizes[0] / corpus_sizes[1], 0
        for ngram in ngrams[row_index]:
            prob, prior = 1 / vocab_size, vocab_size
            for skip in reversed(range(order)):
                prob = scale * ngram_counts[ngram[skip:]] + prior * prob
                prob = prob / (scale * context_counts[ngram[skip:-1]] + prior)
                prior = smoothing
            bits -= math.log2(prob)
        return bits / len(ngrams[row_index])

    for row_index, row in enumerate(rows):
        losses = compute_loss(row_index, target_indices), compute_loss(
            row_index, range(len(rows))
        )
        yield row[0], len(ngrams[row_index]), *losses, losses[0] - losses[1]


@pytest.mark.parametrize("order", [1, 2, 3])
def test_losses_match_brute_force_across_chunks_and_shards(spark, order):
    rng = random.Random(order)
    words = ["A", "a", "b", "É", "é", *map(str, range(60))]
    weights = [1 / rank for rank in range(1, len(words) + 1)]
    texts = [
        " ".join(rng.choices(words, weights, k=rng.randint(1, 40))) for _ in range(50)
    ]
    rows = [(n, text, n % 3 == 0) for n, text in enumerate(texts)]
    rows += [
        rows[0],
        (60, None, True),
        (61, " \n", None),
        (None, "a b", False),
        (1, "b", True),
    ]
    docs_df = documents(spark, rows, LABELLED_SCHEMA).withColumns(
        dict.fromkeys(["chunk", "score"], lit(1))
    )
    scorer = CrossEntropyScorer(order, smoothing=3.0, shard_grams=100, chunk_bytes=300)
    assert_same_rows(
        scorer.score(docs_df, col("wanted")), brute_force_scores(rows, order, 3.0)
    )


def test_word_order_affects_document_and_token_scores(spark):
    rows = [(n, "a b c " * 30, True) for n in range(5)] + [
        (5, "c b a " * 100_000, False)
    ]
    rows += [
        (6, "a b c a b c", False),
        (7, "c b a c b a", False),
        (8, "a b c b a", False),
    ]
    scorer = CrossEntropyScorer(smoothing=1.0)
    docs_df = documents(spark, rows, LABELLED_SCHEMA)
    long_doc, in_domain_doc, out_of_domain_doc, mixed_doc = sorted(
        scorer.score(docs_df, docs_df.wanted, True).collect()
    )[5:]
    assert (
        long_doc.n_tokens == 300_001
        and in_domain_doc.score < 0 < out_of_domain_doc.score
    )
    assert np.sign(mixed_doc.token_scores[1:5]).tolist() == [-1, -1, 1, 1]
    assert np.mean(mixed_doc.token_scores) == pytest.approx(mixed_doc.score, abs=1e-5)


def test_empty_target_scores_zero_and_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [(1, "a b a"), (2, None)])
    assert collect_sorted_rows(
        CrossEntropyScorer().score(docs_df, lit(False)), "score"
    ) == [(0.0,), (0.0,)]
    assert CrossEntropyScorer().score(docs_df.limit(0), lit(True)).collect() == []


def test_query_ranks_low_quality_documents_last(spark, medium_dir):
    scores = dict(
        collect_sorted_rows(
            queries.score_cross_entropy(spark, medium_dir), "doc_id", "score"
        )
    )
    assert len(scores) == len(read_table(medium_dir, "documents"))
    labels = read_table(medium_dir, "labels")
    low_quality_scores, high_quality_scores = (
        [scores[row["doc_id"]] for row in labels if row["quality"] == q] for q in (0, 1)
    )
    assert np.greater.outer(low_quality_scores, high_quality_scores).mean() > 0.8
