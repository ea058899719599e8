"""Production configuration of the general-purpose operators for this corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, when, xxhash64

from seqlake.llm.frames import bounded_sample, materialize
from seqlake.llm.language_id import LanguageModel
from seqlake.llm.mixing import DomainClassifier, Mixture, SoftMixer
from seqlake.llm.url_filter import ALLOW, BLOCK, Rule

URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)
# Target fraction of the mixture's tokens for each labelled domain.
DOMAIN_WEIGHTS = {"clean": 0.92, "low_quality": 0.06, "toxic": 0.02}
MAX_DOMAIN_EXAMPLES = 20_000


def is_held_out() -> Column:
    """Flag the deterministic 25% of documents held out from language model training."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def fit_languages(docs: DataFrame) -> LanguageModel:
    """Fit a language identification model on documents that have an id and are not held out."""
    return LanguageModel.fit(docs.filter(col("doc_id").isNotNull() & ~is_held_out()))


def label_domains(labels: DataFrame) -> DataFrame:
    """Assign a ``domain`` to each labelled ``doc_id``, resolving conflicts to the worst label."""
    worst = labels.groupBy("doc_id").agg(
        F.min("quality").alias("ok"), F.max("toxic").alias("bad")
    )
    domain = (
        when(col("bad") == 1, "toxic")
        .when(col("ok") == 0, "low_quality")
        .when((col("ok") == 1) & (col("bad") == 0), "clean")
    )
    return worst.select("doc_id", domain.alias("domain")).dropna()


def fit_mixture(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_DOMAIN_EXAMPLES
) -> Mixture:
    """Fit sampling rates for `DOMAIN_WEIGHTS`, training on at most ``max_examples`` labelled ids.

    Training texts are deduplicated so that frequently copied ones don't bias the domain classifier.
    """
    sample = materialize(
        bounded_sample(label_domains(labels), max_examples, xxhash64("doc_id"))
    )
    labelled = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    deduplicated = materialize(labelled.select("domain", "text").distinct())
    return SoftMixer(DOMAIN_WEIGHTS).fit(
        docs, DomainClassifier.fit(deduplicated, DOMAIN_WEIGHTS)
    )
