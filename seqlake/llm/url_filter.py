"""URL filtering by explicit rules, falling back to a classifier over host and path words.

Names such as ``bestcasinobonus`` are split into words by the Viterbi algorithm over a unigram model
of the crawl's own text. Multinomial naive Bayes then scores the words. Both models have a bounded
size and are serialized with the tasks, so classification needs no shuffle and avoids host skew.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    concat,
    count_distinct,
    count_if,
    crc32,
    explode,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    translate,
    when,
)

from seqlake.llm.frames import annotate, materialize

ALLOW, BLOCK = "allow", "block"
MAX_WORD_LENGTH = 24
WORD_BUCKETS = 1 << 20

# Words in host names that indicate gambling, drug sales, adult sites, advertising and abuse.
SEED_WORDS = (
    *("bets", "betting", "casino", "jackpot", "lottery", "poker", "roulette"),
    *("cialis", "pills", "viagra"),
    *("adult", "escort", "porn", "xxx"),
    *("ads", "adserver", "popunder"),
    *("malware", "phishing", "spam", "warez"),
)

_KNOWN_WORD_SHARE = 1e-4
_UNKNOWN_LETTER_COST = math.log(26)
_LETTER_RUN = re.compile(r"[^\W\d_]+")


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to a ``path`` prefix."""

    verdict: str
    host: str
    path: str


def extract_host_and_path(url: Column | str) -> dict[str, Column]:
    """Extract the ASCII-lowercased ``host`` and the ``path``; both are empty without ``://``."""
    host, path = (
        coalesce(regexp_extract(url, "://([^/?#]*)([^?#]*)", group), lit(""))
        for group in (1, 2)
    )
    uppercase = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return {"host": translate(host, uppercase, uppercase.lower()), "path": path}


def extract_visible_text(html: Column | str) -> Column:
    """Strip tags, scripts, styles and entities from HTML."""
    return regexp_replace(
        html, r"(?is)<(?:(script|style)\b.*?(?:</\1>|\z)|[^<>]*>)|&\w+;", " "
    )


@dataclass(frozen=True)
class Segmenter:
    """A unigram word segmenter. Costs are negative log probabilities of known and unknown words."""

    costs: Mapping[str, float]
    unknown_cost: float

    @classmethod
    def fit(
        cls, docs: DataFrame, known_words: Iterable[str] = (), min_freq: float = 2e-6
    ) -> Segmenter:
        """Estimate word frequencies from ``text``, applying a frequency floor to ``known_words``.

        Words with a relative frequency below ``min_freq`` are treated as unknown and scored by
        length, so the model keeps at most 1 / ``min_freq`` corpus words at any corpus size.
        """
        tokens = regexp_extract_all("text", lit(r"\p{L}+"), 0)
        words = docs.select(explode(tokens).alias("word")).filter(
            length("word") <= MAX_WORD_LENGTH
        )
        counts = materialize(words.groupBy(lower("word").alias("word")).count())
        total = counts.agg(F.sum("count")).first()[0] or 1
        frequent_words = counts.filter(col("count") >= min_freq * total)
        freqs = dict(frequent_words.select("word", col("count") / total).collect())
        freqs |= {
            word: max(freqs.get(word, 0), _KNOWN_WORD_SHARE) for word in known_words
        }
        return cls(
            {word: -math.log(freq) for word, freq in freqs.items()}, -math.log(min_freq)
        )

    def split(self, name: str) -> list[str]:
        """Return the most probable segmentation of ``name``; ties go to the longer last word."""
        best = [(0.0, 0)]
        for end in range(1, len(name) + 1):
            starts = range(max(end - MAX_WORD_LENGTH, 0), end)
            best.append(
                min(
                    (best[start][0] + self.cost(name[start:end]), start)
                    for start in starts
                )
            )
        words, end = [], len(name)
        while end:
            words.append(name[best[end][1] : end])
            end = best[end][1]
        return words[::-1]

    def cost(self, word: str) -> float:
        return self.costs.get(
            word, self.unknown_cost + len(word) * _UNKNOWN_LETTER_COST
        )

    def words(self, *columns: pa.Array) -> list[pa.ListArray]:
        """Segment each host or path into words, treating digits and punctuation as delimiters."""
        cached_split = cache(self.split)

        def tokenize(url_part: str) -> list[str]:
            runs = _LETTER_RUN.findall(unquote(url_part).lower())
            return [word for run in runs for word in cached_split(run)]

        return [
            pa.array(map(tokenize, column.to_pylist()), pa.list_(pa.string()))
            for column in columns
        ]

    def with_words(self, pages: DataFrame) -> DataFrame:
        """Add the ``host`` and ``path`` of each ``url``, with ``host_words`` and ``path_words``."""
        schema = "path_words array<string>, host_words array<string>"
        return annotate(
            pages.withColumns(extract_host_and_path("url")),
            self.words,
            schema,
            "path",
            "host",
        )


def label_by_seed_words(
    segmented: DataFrame, seed_words: Sequence[str] = SEED_WORDS
) -> DataFrame:
    """Add weak labels to an unlabelled crawl: a URL is ``blocked`` if its host has a seed word."""
    return segmented.withColumn(
        "blocked", arrays_overlap("host_words", lit(list(seed_words)))
    )


@dataclass(frozen=True)
class UrlFilter:
    """A naive Bayes URL classifier. Block log odds are ``prior`` plus a weight per hashed word."""

    segmenter: Segmenter
    prior: float
    weights: Mapping[int, float]

    @classmethod
    def fit(
        cls, segmented: DataFrame, segmenter: Segmenter, smoothing: float = 0.1
    ) -> UrlFilter:
        """Train on all rows from `Segmenter.with_words` that have a non-null ``blocked`` label.

        Each host and each of its words is counted once, so a large site cannot dominate its class.
        Unless both classes have examples, the model allows everything.
        """
        labelled = segmented.filter(col("blocked").isNotNull())
        word = explode(concat("host_words", "path_words")).alias("word")
        bucket = (crc32(col("word").cast("binary")) % WORD_BUCKETS).alias("bucket")
        features = labelled.select("host", "blocked", word).select(
            "host", "blocked", bucket
        )
        features = materialize(features.distinct())
        host_counts = dict(
            features.groupBy("blocked").agg(count_distinct("host")).collect()
        )
        if len(host_counts) < 2:
            return cls(segmenter, 0.0, {})
        count_exprs = count_if("blocked").alias(BLOCK), count_if(~col("blocked")).alias(
            ALLOW
        )
        counts = features.groupBy("bucket").agg(*count_exprs).toArrow()
        block_counts, allow_counts = (
            counts[name].to_numpy() + smoothing for name in (BLOCK, ALLOW)
        )
        log_ratios = np.log(block_counts / block_counts.sum()) - np.log(
            allow_counts / allow_counts.sum()
        )
        weights = dict(
            zip(counts["bucket"].to_pylist(), log_ratios.tolist(), strict=True)
        )
        return cls(segmenter, math.log(host_counts[True] / host_counts[False]), weights)

    def judge(self, pages: DataFrame, rules: Sequence[Rule] = ()) -> DataFrame:
        """Add ``host``, ``path``, ``host_words``, ``block_probability``, ``rule`` and ``verdict``.

        The longest matching rule takes precedence, with ties going to the first. If none matches,
        a URL is blocked when ``block_probability`` exceeds 0.5. A null URL or one without ``://``
        has an empty host and path and is scored by the prior. Every row is evaluated independently
        and in full. Input columns are preserved unless they share a name with an output column.
        """
        parsed = pages.withColumns(extract_host_and_path("url"))
        schema = "host_words array<string>, block_probability double"
        scored = annotate(parsed, self._score, schema, "path", "host")
        sorted_rules = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
        rule_names = (
            when(_matches_rule(rule), rule.host + rule.path) for rule in sorted_rules
        )
        verdicts = (when(_matches_rule(rule), rule.verdict) for rule in sorted_rules)
        prediction = when(col("block_probability") > 0.5, BLOCK).otherwise(ALLOW)
        rule = coalesce(*rule_names, lit(None).cast("string"))
        return scored.withColumns(
            {"rule": rule, "verdict": coalesce(*verdicts, prediction)}
        )

    def _score(self, paths: pa.Array, hosts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        path_words, host_words = self.segmenter.words(paths, hosts)
        log_odds = np.full(len(hosts), self.prior)
        for words in (path_words, host_words):
            hashes = (zlib.crc32(word.encode()) for word in words.flatten().to_pylist())
            weights = [
                self.weights.get(word_hash % WORD_BUCKETS, 0.0) for word_hash in hashes
            ]
            np.add.at(log_odds, words.value_parent_indices().to_numpy(), weights)
        return host_words, np.exp(-np.logaddexp(0, -log_odds))


def _matches_rule(rule: Rule) -> Column:
    host = concat(lit("."), "host")
    return host.endswith(f".{rule.host}") & col("path").startswith(rule.path)
