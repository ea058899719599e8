"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last return rows of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seqlake.llm import recipe
from seqlake.llm.decontamination import Decontaminator
from seqlake.llm.frames import materialize
from seqlake.llm.packing import SequencePacker
from seqlake.llm.simhash import SimHashDedup
from seqlake.llm.tables import read_repartitioned, read_table
from seqlake.llm.tokenizer import Tokenizer


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or no confident match to a known language."""
    return recipe.fit_languages(docs).keep_identified(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest id per SimHash cluster."""
    return SimHashDedup(shingle_words=3, max_distance=3).keep_one_per_group(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or with different parameters."""
    return Decontaminator().keep_clean(docs, read_table(spark, sf_dir, "benchmark"))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so that each domain's expected token share matches its weight."""
    return recipe.fit_mixture(docs, read_table(spark, sf_dir, "labels")).sample(docs)


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all documents and pack them into sequences of 2,048 token ids."""
    return SequencePacker(Tokenizer.load()).pack(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("domain_mixing", mix_domains),
    ("token_packing", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_repartitioned(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = materialize(stage_fn(spark, docs, sf_dir))
    return docs
