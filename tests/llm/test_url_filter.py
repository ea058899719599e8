"""Tests for URL filtering. All hosts here are fictitious."""

import itertools
import math
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from seqlake.llm import queries, recipe
from seqlake.llm.url_filter import (
    SEED_WORDS,
    Segmenter,
    UrlFilter,
    label_by_seed_words,
    extract_visible_text,
)
from tests.llm.support import documents
from tests.support import read_table, collect_sorted_rows

PAGES_SCHEMA = "page_id long, url string"
TRAINING_URLS = [
    "http://bestcasinobonus.test/win",
    "http://luckypokerbonus.test/win",
    "http://citygardennews.test/about",
    "http://bestgardentools.test/shop",
    *["http://citylibrary.test/about"] * 50,
]


@pytest.fixture(scope="module")
def segmenter(spark):
    text = (
        "Best bonus, lucky win! City garden news about tools, shop, library and test."
    )
    return Segmenter.fit(documents(spark, [(1, text), (2, None)]), SEED_WORDS)


@pytest.fixture(scope="module")
def labelled(spark, segmenter):
    return label_by_seed_words(
        segmenter.with_words(documents(spark, enumerate(TRAINING_URLS), PAGES_SCHEMA))
    )


@pytest.fixture(scope="module")
def model(labelled, segmenter):
    return UrlFilter.fit(labelled, segmenter)


@given(st.text("abc", min_size=1, max_size=9))
def test_split_returns_minimum_cost_segmentation(name):
    segmenter = Segmenter(
        {"a": 4.0, "ab": 3.0, "bc": 2.5, "cab": 5.0, "abca": 6.5}, 6.0
    )
    positions = range(1, len(name))
    cut_sets = (
        cuts
        for count in range(len(name))
        for cuts in itertools.combinations(positions, count)
    )
    splits = (
        [name[a:b] for a, b in itertools.pairwise([0, *cuts, None])]
        for cuts in cut_sets
    )
    min_cost = min(sum(map(segmenter.cost, words)) for words in splits)
    assert "".join(segmenter.split(name)) == name
    assert sum(map(segmenter.cost, segmenter.split(name))) == pytest.approx(min_cost)


def test_naive_bayes_blocks_unseen_hosts_by_seed_word_cooccurrence(
    spark, labelled, model
):
    urls = ["https://LuckyBonus24.test/win", "https://gardenlibrary.test/news"]
    blocked, allowed = sorted(
        model.judge(documents(spark, enumerate(urls), PAGES_SCHEMA)).collect()
    )
    assert (blocked.host_words, blocked.verdict) == (
        ["lucky", "bonus", "test"],
        "block",
    )
    assert (allowed.host_words, allowed.verdict) == (
        ["garden", "library", "test"],
        "allow",
    )

    entries = {
        (r.host, r.blocked, w)
        for r in labelled.collect()
        for w in r.host_words + r.path_words
    }
    counts = Counter(entry[1:] for entry in entries)
    totals = Counter(entry[1] for entry in entries)
    smoothing = 0.1 * len({entry[2] for entry in entries})
    words = [*blocked.host_words, "win"]
    block_score, allow_score = (
        n_hosts
        * math.prod(
            (counts[label, word] + 0.1) / (totals[label] + smoothing) for word in words
        )
        for label, n_hosts in ((True, 2), (False, 3))
    )
    assert blocked.block_probability == pytest.approx(
        block_score / (block_score + allow_score)
    )


def test_longest_matching_rule_takes_precedence(spark, model):
    cases = [
        (
            "http://A.Example.NET/en/x?y",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        (
            "x://example.com/de/#://org/fr/",
            "example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
        (
            "://casinobonus.org/fr/\nwin",
            "casinobonus.org",
            "/fr/\nwin",
            "org/fr/",
            "allow",
        ),
        ("http://net/", "net", "/", "net/", "block"),
        ("http://example.net?a=/b", "example.net", "", None, "allow"),
        ("http://É.net:80/", "É.net:80", "/", None, "allow"),
        (
            "http://planet/" + "news" * 5000,
            "planet",
            "/" + "news" * 5000,
            None,
            "allow",
        ),
        ("example.net/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        *[(None, "", "", None, "allow")] * 2,
    ]
    pages = documents(spark, [(None, case[0]) for case in cases], PAGES_SCHEMA)
    pages = pages.withColumns(dict.fromkeys(["host", "verdict", "row"], lit(1)))
    result = model.judge(pages, recipe.URL_RULES)
    assert Counter(
        collect_sorted_rows(result, "url", "host", "path", "rule", "verdict")
    ) == Counter(cases)


def test_model_fitted_on_empty_data_allows_all_urls(spark):
    segmenter = Segmenter.fit(documents(spark, []))
    empty_df = documents(spark, [], PAGES_SCHEMA)
    model = UrlFilter.fit(
        label_by_seed_words(segmenter.with_words(empty_df)), segmenter
    )
    assert model.judge(empty_df).collect() == []
    assert (
        model.judge(documents(spark, [(1, TRAINING_URLS[0])], PAGES_SCHEMA))
        .first()
        .verdict
        == "allow"
    )


def test_extract_visible_text_strips_markup(spark):
    html = '<p class="a">one</p><SCRIPT>var t="</p>"</script>two&amp;<style>p{}'
    assert spark.range(1).select(extract_visible_text(lit(html))).first()[
        0
    ].split() == ["one", "two"]


def test_filter_urls_blocks_only_seed_word_hosts_when_no_rule_matches(
    spark, medium_dir
):
    rows = queries.filter_urls(spark, medium_dir).collect()
    assert len(rows) == len(read_table(medium_dir, "pages"))
    unmatched = [row for row in rows if row.rule is None]
    has_seed_word = [
        bool(set(row.host_words.split()) & set(SEED_WORDS)) for row in unmatched
    ]
    assert any(has_seed_word) and has_seed_word == [
        row.verdict == "block" for row in unmatched
    ]
