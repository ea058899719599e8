"""Resamples a corpus to target domain weights when domains are predicted rather than known.

A classifier trained on a labelled table assigns each document a posterior over the domains, so its
tokens count fractionally towards each. Projected gradient descent then fits a nonnegative sampling
rate per document such that the expected token totals match the targets. All row-level work uses
built-in DataFrame functions; each step collects only one total per domain to the driver.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    concat,
    count_if,
    exp,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    log2,
    map_from_arrays,
    pmod,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    sort_array,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from seqlake.llm.frames import ROW_KEY, with_row_key, materialize, row_key

WORD_BUCKETS = 1 << 20

_STEPS_PER_CUT = 10
_BANDS_PER_DOMAIN = 9
# Prose with n tokens has more than n ** p distinct words for each of these p (Herdan's law).
_VARIETY_POWERS = (0.8, 0.7, 0.6)


@dataclass(frozen=True)
class DomainClassifier:
    """Calibrated naive Bayes classifier over a text's distinct hashed words and punctuation runs.

    ``weights`` holds the discriminative words, at most `WORD_BUCKETS` rows. Correlated words make
    naive Bayes overconfident, so it is calibrated by histogram binning (Zadrozny and Elkan, 2001):
    the predicted domain and margin assign a text to one of a few ``bands``, and the posterior is
    the domain distribution of that band's training examples.
    """

    domains: Sequence[str]
    bias: Sequence[float]
    weights: DataFrame
    bands: DataFrame

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        domains: Iterable[str],
        min_contrast: float = 4.0,
        min_support: float = 0.01,
    ) -> DomainClassifier:
        """Train on rows with non-blank ``text`` whose ``domain`` is in ``domains``.

        A word is selected as a feature if its distribution across domains passes the Bayesian
        information criterion and, in some domain, its document frequency is at least
        ``min_support`` and at least ``min_contrast`` times that of the rest. Other words are dropped
        because their noise would outweigh the signal. Domains without examples are excluded. If
        there are no examples at all, every domain is equally likely.
        """
        domains = list(domains)
        train_df = labelled_df.filter(
            col("domain").isin(domains) & col("text").rlike(r"\S")
        )
        train_df = train_df.select("domain", xxhash64("text").alias("example"), "text")
        domain_sizes = dict(
            train_df.groupBy("domain").count().collect()
        ) or dict.fromkeys(domains, 1)
        domains, num_examples = [
            domain for domain in domains if domain in domain_sizes
        ], sum(domain_sizes.values())
        priors = [domain_sizes[domain] / num_examples for domain in domains]

        def sum_by_domain(count: Column) -> Column:
            domain_counts = (
                when(col("domain") == domain, count).otherwise(0) for domain in domains
            )
            return array(*map(F.sum, domain_counts)).alias("seen")

        doc_freqs = [col("seen")[d] for d in range(len(domains))]
        total_freq = _add_columns(doc_freqs)
        freq_prior_pairs = list(zip(doc_freqs, priors))
        g_statistic = 2 * _add_columns(
            _log_likelihood_ratio_term(freq, total_freq * prior)
            for freq, prior in freq_prior_pairs
        )
        is_significant = g_statistic >= (len(domains) - 1) * math.log(num_examples)
        is_discriminative = (
            (freq >= min_support * prior * num_examples)
            & (freq * (1 - prior) >= min_contrast * (total_freq - freq) * prior)
            for freq, prior in freq_prior_pairs
        )
        counts_df = (
            _explode_word_buckets(train_df).groupBy("bucket").agg(sum_by_domain(lit(1)))
        )
        features_df = counts_df.filter(
            is_significant & reduce(operator.or_, is_discriminative)
        )
        log_lifts = array(
            *(
                log((freq / prior + 1) / (total_freq + 1))
                for freq, prior in freq_prior_pairs
            )
        )
        weights_df = materialize(
            features_df.select("bucket", log_lifts.alias("weight"))
        )

        log_priors = list(map(math.log, priors))
        bands_df = (
            _predict_domains(train_df, log_priors, weights_df)
            .groupBy("band")
            .agg(sum_by_domain(col("repeats")))
        )
        return cls(domains, log_priors, weights_df, materialize(bands_df))

    def posteriors(self, docs: DataFrame) -> DataFrame:
        """Return the key, ``doc_id``, ``n_tokens``, ``repeats`` and ``posterior`` per distinct row.

        A row's uncalibrated prediction counts as one extra example in its band, so it serves as the
        fallback when the band is empty.
        """
        predictions_df = _predict_domains(
            docs.select(*row_key(), "doc_id", "text"), self.bias, self.weights
        )
        smoothed_counts = [
            zeroifnull(col("seen")[d]) + col("guess")[d] for d in range(len(self.bias))
        ]
        posterior = array(
            *(count / _add_columns(smoothed_counts) for count in smoothed_counts)
        ).alias("posterior")
        joined_df = predictions_df.join(broadcast(self.bands), "band", "left")
        return joined_df.select(*ROW_KEY, "doc_id", "n_tokens", "repeats", posterior)


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling ``rates`` with the target and expected token totals per domain."""

    rates: DataFrame
    wanted: Mapping[str, float]
    expected: Mapping[str, float]
    steps: int

    def report(self) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, domain ``posterior``, ``rate`` and ``copies`` per row."""
        posterior_map = map_from_arrays(lit(list(self.wanted)), "posterior").alias(
            "posterior"
        )
        expanded_df = _repeat_rows(self.rates, "repeats")
        return expanded_df.select(
            "doc_id", col("n_tokens").cast("long"), posterior_map, "rate", "copies"
        )

    def sample(self, docs: DataFrame) -> DataFrame:
        """Return each row the rates were fitted on, unchanged and repeated ``copies`` times."""
        joined_df = with_row_key(docs).join(
            self.rates.select(*ROW_KEY, "copies"), ROW_KEY
        )
        return _repeat_rows(joined_df, "copies").select("row.*")


@dataclass(frozen=True)
class SoftMixer:
    """Fits sampling rates to the ``targets`` weights for ``epochs`` times the corpus's tokens.

    Each document's rate is capped at ``max_rate``. Fitting stops when every domain is within
    ``tolerance`` of its target share, when the loss stops improving, or after ``max_steps``.
    """

    targets: Mapping[str, float]
    epochs: float = 1.0
    max_rate: float = 4.0
    tolerance: float = 1e-4
    max_steps: int = 300
    seed: int = 42

    def __post_init__(self) -> None:
        if (
            min(self.targets.values(), default=-1) < 0
            or not 0 < self.epochs <= self.max_rate
        ):
            raise ValueError(
                "weights must not be negative, and epochs must be in (0, max_rate]"
            )

    def fit(self, docs: DataFrame, classifier: DomainClassifier) -> Mixture:
        """Fit a sampling rate per row and derive ``copies`` by hash-based stochastic rounding.

        Tokens are whitespace-delimited. Null and blank texts have no tokens and get rate 0.
        Duplicate rows are all counted and share a rate. ``doc_id`` may be null or duplicated, and
        other columns are ignored. The weight of a domain unknown to the classifier is redistributed
        to the others. Infeasible targets yield the closest mixture, measured by squared error
        divided by each domain's size.
        """
        df = materialize(classifier.posteriors(docs))
        domain_sizes = _collect_domain_totals(df, len(classifier.domains), lit(1.0))
        weights = [self.targets.get(domain, 0.0) for domain in classifier.domains]
        target_totals = [
            self.epochs * sum(domain_sizes) * weight / (sum(weights) or 1)
            for weight in weights
        ]
        df, expected_totals, steps = self._descend(df, domain_sizes, target_totals)

        rate = when(col("n_tokens") > 0, col("rate")).otherwise(0.0)
        uniform_draw = (
            shiftrightunsigned(xxhash64(*ROW_KEY, lit(self.seed)), 11) / 2**53
        )
        rates_df = df.withColumns(
            {"rate": rate, "copies": floor(rate + uniform_draw)}
        ).drop("earlier")
        totals_by_domain = (
            dict(zip(classifier.domains, totals))
            for totals in (target_totals, expected_totals)
        )
        # Materialize so that predicate pushdown can't inline each step into all later steps.
        return Mixture(materialize(rates_df), *totals_by_domain, steps)

    def _descend(
        self, df: DataFrame, domain_sizes: list[float], target_totals: list[float]
    ) -> tuple[DataFrame, list[float], int]:
        """Run projected gradient descent with momentum, restarting when the loss stops decreasing.

        The loss is the sum of each domain's squared error divided by its size. Its per-token
        gradient is 1-Lipschitz in the rates, so a step size of 1 is always safe.
        """

        def compute_gradients(totals: list[float]) -> list[float]:
            return [
                (total - target) / size if size else 0.0
                for total, target, size in zip(totals, target_totals, domain_sizes)
            ]

        def compute_loss(totals: list[float]) -> float:
            return sum(
                grad * size * grad
                for grad, size in zip(compute_gradients(totals), domain_sizes)
            )

        df = df.withColumns(dict.fromkeys(["rate", "earlier"], lit(float(self.epochs))))
        totals = prev_totals = [self.epochs * size for size in domain_sizes]
        steps = steps_since_restart = 0
        abs_tolerance = self.tolerance * self.epochs * sum(domain_sizes)
        while steps < self.max_steps and any(
            abs(total - target) > abs_tolerance
            for total, target in zip(totals, target_totals)
        ):
            momentum = steps_since_restart / (steps_since_restart + 3)
            lookahead = [
                curr + momentum * (curr - prev)
                for curr, prev in zip(totals, prev_totals)
            ]
            gradient = _add_columns(
                col("posterior")[d] * grad
                for d, grad in enumerate(compute_gradients(lookahead))
            )
            updated_rate = (
                col("rate") + momentum * (col("rate") - col("earlier")) - gradient
            )
            projected_rate = least(
                greatest(updated_rate, lit(0.0)), lit(float(self.max_rate))
            )
            df = df.withColumns({"rate": projected_rate, "earlier": col("rate")})
            steps = steps + 1
            if steps % _STEPS_PER_CUT == 0:
                df = materialize(df)
            prev_totals, totals = totals, _collect_domain_totals(
                df, len(domain_sizes), col("rate")
            )
            has_improved = compute_loss(totals) < (
                1 - self.tolerance**2
            ) * compute_loss(prev_totals)
            if not has_improved and not steps_since_restart:
                break
            steps_since_restart = steps_since_restart + 1 if has_improved else 0
        return df, totals, steps


def _explode_word_buckets(texts_df: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per distinct word, with ``n_tokens``, ``bucket`` and ``at``.

    ``at`` is the zero-based position, and ``text`` is dropped. Texts with low lexical diversity get
    marker features that count as words. A text with no words yields one row with null ``at`` and
    ``bucket``.
    """
    passthrough_cols = texts_df.drop("text").columns
    text = coalesce("text", lit(""))
    words = array_distinct(
        regexp_extract_all(text, lit(r"[^\s\p{Punct}]+|\p{Punct}+"), 0)
    )
    tokenized_df = texts_df.withColumns(
        {"n_tokens": regexp_count(text, lit(r"\S+")), "words": words}
    )
    low_diversity_flags = (
        F.size("words") < col("n_tokens") ** power for power in _VARIETY_POWERS
    )
    markers = lit([f"variety under {power}" for power in _VARIETY_POWERS])
    features = concat(
        "words",
        F.slice(
            markers, 1, _add_columns(flag.cast("int") for flag in low_diversity_flags)
        ),
    )
    exploded_df = tokenized_df.select(
        *passthrough_cols, "n_tokens", posexplode_outer(features).alias("at", "word")
    )
    bucket = when(col("word").isNotNull(), pmod(F.hash("word"), lit(WORD_BUCKETS)))
    return exploded_df.withColumn("bucket", bucket).drop("word")


def _predict_domains(
    texts_df: DataFrame, log_priors: Sequence[float], weights_df: DataFrame
) -> DataFrame:
    """Return ``n_tokens``, ``repeats``, the naive Bayes ``guess`` and ``band`` per distinct row."""
    group_cols = [*texts_df.drop("text").columns, "n_tokens"]
    is_first_word = zeroifnull("at") == 0
    logits = (
        log_prior + zeroifnull(F.sum(col("weight")[d])) / count_if(is_first_word)
        for d, log_prior in enumerate(log_priors)
    )
    scored_df = (
        _explode_word_buckets(texts_df)
        .join(broadcast(weights_df), "bucket", "left")
        .filter(is_first_word | col("weight").isNotNull())
        .groupBy(*group_cols)
        .agg(count_if(is_first_word).alias("repeats"), array(*logits).alias("logits"))
    )
    top_logit = array_max("logits")
    second_logit = get(sort_array("logits", asc=False), 1)
    exp_logits = [exp(col("logits")[d] - top_logit) for d in range(len(log_priors))]
    probabilities = array(
        *(exp_logit / _add_columns(exp_logits) for exp_logit in exp_logits)
    )
    margin_bin = least(
        floor(2 * log2(top_logit - second_logit + 1)), lit(_BANDS_PER_DOMAIN - 1)
    )
    band = array_position("logits", top_logit) * _BANDS_PER_DOMAIN + margin_bin
    return scored_df.select(
        *group_cols, "repeats", probabilities.alias("guess"), band.alias("band")
    )


def _add_columns(terms: Iterable[Column]) -> Column:
    return reduce(operator.add, terms)


def _log_likelihood_ratio_term(observed: Column, expected: Column) -> Column:
    return zeroifnull(observed * log(try_divide(observed, expected)))


def _collect_totals(df: DataFrame, values: Iterable[Column]) -> list[float]:
    return list(df.agg(*(zeroifnull(F.sum(value)) for value in values)).first())


def _collect_domain_totals(
    df: DataFrame, num_domains: int, rate: Column
) -> list[float]:
    expected_tokens = rate * col("repeats") * col("n_tokens")
    return _collect_totals(
        df, (expected_tokens * col("posterior")[d] for d in range(num_domains))
    )


def _repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    nonzero_df = df.filter(col(count_col) > 0)
    return nonzero_df.withColumn(
        f"{count_col}_number", explode(sequence(lit(1), count_col))
    )
