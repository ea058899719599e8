"""Tests for secret scanning. All keys, tokens and passwords here are fake."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit, size

from seqlake.llm import queries
from seqlake.llm.secret_scan import (
    ALLOW_LIST,
    BASE_KINDS,
    SecretScanner,
    window_entropies,
)
from tests.llm.support import documents
from tests.support import read_table, collect_sorted_rows

RANDOM_TOKEN = "q7Zk2Lw9XbT4nVy8Rc1Hs6Jm3Pd5Gf0U"


def find_base_spans(text):
    assignment = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
    rules = [(assignment, 2, 6), ("AKIA[A-Z0-9]+", 0, 20), ("[0-9a-f]+", 0, 24)]
    matches = [
        (match.start(), kind, match.end())
        for kind, (pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(BASE_KINDS[kind], start, end) for start, kind, end in sorted(matches)]


def scan_secret_spans(spark, texts, scanner=None):
    scanned = (scanner or SecretScanner()).scan(documents(spark, enumerate(texts)))
    return [[tuple(span) for span in row.secrets] for row in sorted(scanned.collect())]


@given(st.text("abcdef", max_size=60), st.integers(1, 12))
def test_incremental_entropies_match_full_recomputation(text, window):
    histograms = (
        Counter(text[i : i + window]).values() for i in range(len(text) - window + 1)
    )
    expected = [
        -sum(n / window * math.log2(n / window) for n in counts)
        for counts in histograms
    ]
    assert list(window_entropies(text, window)) == pytest.approx(expected, abs=1e-9)


def test_base_spans_match_reference_regexes(spark):
    rng = random.Random(1)
    parts = [
        "token",
        "API_Key",
        "paſſword",
        "toKen",
        "=",
        ": ",
        '"',
        " ",
        "😀",
        "AKIA",
        "\n",
        "x",
    ]
    parts += ["0123456789ab", "QWERTYUI", "secret=abc"]
    texts = ["".join(rng.choices(parts, k=30)) for _ in range(400)]
    texts += [None, "", "plain " * 400_000 + "token = 'made-up'"]
    actual = [
        [span for span in spans if span[0] in BASE_KINDS]
        for spans in scan_secret_spans(spark, texts)
    ]
    assert actual == [find_base_spans(text) for text in texts]
    assert {span[0] for spans in actual for span in spans} == set(BASE_KINDS)


def test_entropy_detects_secrets_missed_by_patterns(spark):
    texts = [
        f"é {RANDOM_TOKEN} é",
        "9F3A7C1E5B0D8264C7E1A93F50B6D284",
        "MZXW6YTBOI5DK3LQ7RNCVE2H",
        f"{'a' * 100}{RANDOM_TOKEN}{'z' * 100}",
        "9f3a7c1e5b0d8264c7e1a93f50b6d284",
    ]
    base64, upper_hex, base32, embedded, lower_hex = scan_secret_spans(spark, texts)
    assert base64 == [("entropy_base64", 2, 34)]
    assert upper_hex == [("entropy_hex", 0, 32)]
    assert base32 == [("entropy_base32", 0, 24)]
    assert 90 < embedded[-1][1] <= 100 and 132 <= embedded[-1][2] < 142
    assert lower_hex == [("hex", 0, 32)]


def test_detects_nearly_all_random_keys(spark):
    rng = random.Random(2)
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=40))
        for _ in range(500)
    ]
    assert sum(map(bool, scan_secret_spans(spark, keys))) >= 495


def test_allow_list_suppresses_entropy_spans_but_not_base_spans(spark):
    false_positives = [
        "7b0e5d2c-91af-4368-b5c2-e4d19a7f0386",
        f"sha256-{RANDOM_TOKEN}",
        string.ascii_letters,
        "QuickBrownFoxJumpsOverLazyDog",
        "docs/why-big-jackals-vex-my-dwarf",
    ]
    assert all(scan_secret_spans(spark, false_positives, SecretScanner(allow_list=())))
    assert not any(scan_secret_spans(spark, false_positives))
    scanner = SecretScanner(allow_list=(*ALLOW_LIST, RANDOM_TOKEN))
    assert scan_secret_spans(
        spark, [RANDOM_TOKEN, f"token={RANDOM_TOKEN}"], scanner
    ) == [[], [("assign", 0, 38)]]


def test_redaction_merges_overlapping_spans_and_preserves_all_rows(spark):
    rows = [(1, f"a token={'5e' * 12} b {RANDOM_TOKEN}"), *[(None, None)] * 2, (2, "")]
    docs = documents(spark, rows).withColumn("secrets", lit(7))
    assert collect_sorted_rows(
        SecretScanner().redact(docs), "doc_id", "text", "secrets"
    ) == [
        (1, "a [SECRET] b [SECRET]", 7),
        (2, "", 7),
        *[(None, None, 7)] * 2,
    ]
    assert collect_sorted_rows(SecretScanner().scan(docs), size("secrets")) == [
        (0,),
        (0,),
        (0,),
        (3,),
    ]
    assert scan_secret_spans(spark, []) == []


def test_scan_secrets_reports_base_span_hash_and_counts(spark, medium_dir):
    texts = {row["doc_id"]: row["text"] for row in read_table(medium_dir, "documents")}
    for row in queries.scan_secrets(spark, medium_dir).collect():
        spans = find_base_spans(texts.pop(row.doc_id))
        span_strings = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(span_strings).encode()).hexdigest()
        )
        assert list(row[1:4]) == [
            sum(span[0] == kind for span in spans) for kind in BASE_KINDS
        ]
        assert set(span_strings) <= set(row.spans.split(","))
    assert not texts
