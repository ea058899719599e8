import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from seqlake.llm import queries, recipe, tables
from seqlake.llm.mixing import DomainClassifier, SoftMixer
from tests.llm.support import documents
from tests.support import read_table, collect_sorted_rows

LABELLED_SCHEMA = "doc_id long, text string, domain string"
TARGETS = {"law": 0.5, "sea": 0.3, "web": 0.2}


def random_domain_text(rng, domain):
    """Generate text with three independent markers, each 20% likely to be from another domain."""
    weights = [0.8 if name == domain else 0.1 for name in TARGETS]
    markers = [
        name * rng.randint(1, 20) for name in rng.choices(list(TARGETS), weights, k=3)
    ]
    return " ".join(markers + ["word"] * rng.randint(1, 60))


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(1)
    domains = rng.choices(list(TARGETS), [2, 2, 6], k=1500)
    rows = [
        (n, random_domain_text(rng, domain), domain) for n, domain in enumerate(domains)
    ]
    return documents(spark, rows, LABELLED_SCHEMA).cache()


@pytest.fixture(scope="module")
def classifier(corpus):
    return DomainClassifier.fit(corpus, [*TARGETS, "unseen"])


def collect_loads_and_rates(mixture):
    rows = mixture.report().collect()
    loads = np.array(
        [[row.n_tokens * row.posterior[name] for name in TARGETS] for row in rows]
    )
    return loads, np.array([row.rate for row in rows])


def test_expected_token_shares_match_targets_with_soft_posteriors(corpus, classifier):
    mixture = SoftMixer(TARGETS, epochs=0.8).fit(corpus, classifier)
    loads, rates = collect_loads_and_rates(mixture)
    assert np.mean(loads.max(axis=1) < 0.9 * loads.sum(axis=1)) > 0.2
    assert rates.min() >= 0
    assert rates @ loads / (0.8 * loads.sum()) == pytest.approx(
        list(TARGETS.values()), abs=1e-4
    )

    sampled = mixture.sample(corpus).collect()
    tokens = Counter()
    for row in sampled:
        tokens[row.domain] += len(row.text.split())
    assert {name: n / tokens.total() for name, n in tokens.items()} == pytest.approx(
        TARGETS, 0.15
    )
    copies = Counter(dict(collect_sorted_rows(mixture.report(), "doc_id", "copies")))
    assert Counter(row.doc_id for row in sampled) == +copies


def test_infeasible_targets_yield_least_squares_solution(corpus, classifier):
    mixer = SoftMixer({"law": 1, "sea": 0, "web": 0}, max_rate=2, tolerance=1e-2)
    loads, rates = collect_loads_and_rates(mixer.fit(corpus, classifier))
    sizes = loads.sum(axis=0)
    target = np.array([loads.sum(), 0, 0])
    optimum = np.ones(len(loads))
    for _ in range(3000):
        optimum = np.clip(
            optimum - loads @ ((optimum @ loads - target) / sizes) / loads.sum(axis=1),
            0,
            2,
        )
    loss, min_loss = (
        ((x @ loads - target) ** 2 / sizes).sum() for x in (rates, optimum)
    )
    assert (rates.min(), rates.max()) == (0, 2)
    assert loss == pytest.approx(min_loss, rel=2e-3)


def test_edge_case_rows_have_defined_rates(spark, classifier):
    rows = [
        (1, None),
        (2, " "),
        *[(3, "law x")] * 2,
        (None, "sea"),
        (4, "law x"),
        (4, "web " * 9),
    ]
    extra_columns = dict.fromkeys(["rate", "copies", "row", "words"], lit("mine"))
    docs = documents(spark, rows).withColumns(extra_columns)
    mixture = SoftMixer(TARGETS, tolerance=1e-2).fit(docs, classifier)
    actual = collect_sorted_rows(mixture.report(), "doc_id", "n_tokens", "rate")
    expected_sizes = [(1, 0), (2, 0), (3, 2), (3, 2), (4, 2), (4, 9), (None, 1)]
    assert [row[:2] for row in actual] == expected_sizes
    assert actual[0][2] == actual[1][2] == 0 and actual[2][2] == pytest.approx(
        actual[4][2]
    )
    assert {tuple(row)[2:] for row in mixture.sample(docs).collect()} == {("mine",) * 4}


def test_no_reweighting_without_training_examples(spark):
    empty_df = documents(spark, [], LABELLED_SCHEMA)
    untrained = DomainClassifier.fit(empty_df, TARGETS)
    mixture = SoftMixer(TARGETS).fit(
        documents(spark, [(1, "law " * 300_000), (2, "sea")]), untrained
    )
    assert collect_sorted_rows(mixture.report(), "n_tokens", "copies") == [
        (1, 1),
        (300_000, 1),
    ]
    assert SoftMixer(TARGETS).fit(empty_df, untrained).sample(empty_df).collect() == []


def test_mix_domains_matches_weights_and_upsamples_clean_documents(spark, medium_dir):
    result = queries.mix_domains(spark, medium_dir)
    rows = {row.doc_id: row for row in result.collect()}
    total_tokens = sum(row.n_tokens for row in rows.values())
    for name, weight in recipe.DOMAIN_WEIGHTS.items():
        expected = sum(
            row.rate * row.n_tokens * row[f"p_{name}"] for row in rows.values()
        )
        assert expected / total_tokens == pytest.approx(weight, abs=1e-3)
    rates = {True: [], False: []}
    for label in read_table(medium_dir, "labels"):
        rates[label["quality"] == 1 and label["toxic"] == 0].append(
            rows[label["doc_id"]].rate
        )
    assert np.median(rates[True]) > 1 > np.median(rates[False])


def test_classifier_recall_on_held_out_documents(spark, large_dir):
    docs, labels = (
        tables.read_repartitioned(spark, large_dir, name)
        for name in ("documents", "labels")
    )
    labelled = docs.join(recipe.label_domains(labels), "doc_id")
    model = DomainClassifier.fit(
        labelled.where(~recipe.is_held_out()), recipe.DOMAIN_WEIGHTS
    )
    held_out = labelled.where(recipe.is_held_out())
    rows = (
        model.posteriors(held_out)
        .join(held_out.select("doc_id", "domain"), "doc_id")
        .collect()
    )
    for domain, min_recall in {
        "clean": 0.98,
        "low_quality": 0.95,
        "toxic": 0.8,
    }.items():
        predictions = [
            model.domains[np.argmax(row.posterior)]
            for row in rows
            if row.domain == domain
        ]
        assert predictions.count(domain) >= min_recall * len(predictions) > 0


def test_correlated_words_do_not_make_classifier_overconfident(spark):
    passage = " ".join(f"clause{n}" for n in range(40))
    groups = [
        (passage, "law", 80),
        (passage, "web", 20),
        ("", "law", 20),
        ("", "web", 380),
    ]
    texts = [(text, domain) for text, domain, size in groups for _ in range(size)]
    rows = [(n, f"{text} own{n}", domain) for n, (text, domain) in enumerate(texts)]
    model = DomainClassifier.fit(
        documents(spark, rows, LABELLED_SCHEMA), ["law", "web"]
    )
    posteriors_df = model.posteriors(
        documents(spark, [(1, passage), (2, "short"), (3, "x y z")])
    )
    probabilities = {row.doc_id: row.posterior[0] for row in posteriors_df.collect()}
    assert probabilities == pytest.approx({1: 0.8, 2: 0.05, 3: 0.05}, abs=0.005)


def test_single_domain_has_posterior_of_one(spark):
    model = DomainClassifier.fit(
        documents(spark, [(1, "a b", "sea")], LABELLED_SCHEMA), TARGETS
    )
    posteriors_df = model.posteriors(documents(spark, [(1, "a"), (2, None)]))
    assert collect_sorted_rows(posteriors_df, "posterior") == [([1.0],), ([1.0],)]


def test_mix_domains_retains_clean_documents_and_matches_weights_on_true_labels(
    spark, large_dir
):
    domains = recipe.label_domains(tables.read_table(spark, large_dir, "labels"))
    rows = queries.mix_domains(spark, large_dir).join(domains, "doc_id").collect()
    tokens = Counter()
    for row in rows:
        tokens[row.domain] += row.rate * row.n_tokens
    shares = {name: n / tokens.total() for name, n in tokens.items()}
    assert shares == pytest.approx(recipe.DOMAIN_WEIGHTS, abs=0.015)
    assert np.mean([row.copies > 0 for row in rows if row.domain == "clean"]) > 0.995


def test_posteriors_do_not_run_python_on_executors(spark, small_dir, classifier):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    plan = classifier.posteriors(docs)._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan for node in ("Python", "Arrow", "Pandas", "ExistingRDD")
    )
