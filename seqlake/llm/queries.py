"""Queries that run each corpus operator on its full input table, given ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    concat_ws,
    format_string,
    sha2,
    size,
    transform,
    zeroifnull,
)

from seqlake.llm import recipe, url_filter
from seqlake.llm.decontamination import Decontaminator
from seqlake.llm.embedding_dedup import EmbeddingDedup
from seqlake.llm.frames import BROADCAST_ROWS, materialize
from seqlake.llm.lm_scoring import CrossEntropyScorer
from seqlake.llm.packing import SequencePacker, read_packed
from seqlake.llm.secret_scan import BASE_KINDS, SecretScanner
from seqlake.llm.simhash import SimHashDedup
from seqlake.llm.substring_dedup import SubstringDedup
from seqlake.llm.tables import read_repartitioned, read_table
from seqlake.llm.tokenizer import Tokenizer
from seqlake.runtime import create_scratch_folder


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in duplicate 35-word windows and hash the remaining text."""
    deduplicated = SubstringDedup(window=35).apply(_read_texts(spark, data_dir))
    digest = sha2("kept", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and spans, using a model trained with a 25% holdout."""
    docs = read_repartitioned(spark, data_dir, "documents")
    predictions = recipe.fit_languages(docs).identify(docs.select("doc_id", "text"))
    held_out = recipe.is_held_out().alias("held_out")
    return predictions.select("doc_id", held_out, "lang_pred", "score", "spans")


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's pattern matches, plus all its secret spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def serialize_spans(spans: Column | str) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    scanned = SecretScanner().scan(_read_texts(spark, data_dir))
    return scanned.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(serialize_spans(filter_by_kind(*BASE_KINDS)), 256).alias("base_sha256"),
        serialize_spans("secrets").alias("spans"),
    )


def mix_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's posteriors, sampling rate and copy count in a mostly clean mixture."""
    mixture = recipe.fit_mixture(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "labels")
    )
    posteriors = (
        zeroifnull(col("posterior")[domain]).alias(f"p_{domain}")
        for domain in recipe.DOMAIN_WEIGHTS
    )
    return mixture.report().select("doc_id", "n_tokens", *posteriors, "rate", "copies")


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL by rule, falling back to a model of its host and path words."""
    pages = read_repartitioned(spark, data_dir, "pages")
    texts = pages.select(url_filter.extract_visible_text("html").alias("text"))
    segmenter = url_filter.Segmenter.fit(texts, url_filter.SEED_WORDS)
    urls = pages.select("page_id", "url")
    labelled = url_filter.label_by_seed_words(segmenter.with_words(urls))
    verdicts = url_filter.UrlFilter.fit(labelled, segmenter).judge(
        urls, recipe.URL_RULES
    )
    words = array_join("host_words", " ").alias("host_words")
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability", words
    )


def pack_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences, write them as matrices and read them back."""
    folder = create_scratch_folder(spark)
    SequencePacker(Tokenizer.load()).write(_read_texts(spark, data_dir), folder)
    return read_packed(folder)


def group_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and its component's minimum id at Hamming distance <= 3."""
    groups = SimHashDedup(shingle_words=3, max_distance=3).groups(
        _read_texts(spark, data_dir)
    )
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def group_near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edges at cosine similarity >= 0.9, its component and its keep flag."""
    return EmbeddingDedup(threshold=0.9).groups(
        read_table(spark, data_dir, "embeddings")
    )


def mark_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items in each document, verbatim or with different parameters."""
    benchmark = read_table(spark, data_dir, "benchmark")
    flagged = Decontaminator().mark(_read_texts(spark, data_dir), benchmark)
    return flagged.select("doc_id", "contaminated", "coverage", "item_ids")


def score_cross_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document as its clean-corpus model loss minus its full-corpus model loss."""
    domains = recipe.label_domains(read_table(spark, data_dir, "labels"))
    clean = materialize(domains.filter(col("domain") == "clean"))
    clean = broadcast(clean) if clean.count() <= BROADCAST_ROWS else clean
    docs = _read_texts(spark, data_dir).join(clean, "doc_id", "left")
    return CrossEntropyScorer().score(docs, col("domain").isNotNull())


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_repartitioned(spark, data_dir, "documents").select("doc_id", "text")
