"""Train/test splits, sampling and class labels.

Splits and samples are derived from a hash of each row's key, so they are deterministic across
runs, partitionings and task retries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    conv,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    md5,
    pmod,
    posexplode,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from seqlake.errors import ensure
from seqlake.functions.labels import strain_key
from seqlake.functions.numbers import percent
from seqlake.operators.copies import get_labelled_representatives, with_sequence_hash
from seqlake.runtime import checkpoint

SEED = 42
TEST_PERCENT = 20
SAMPLE_PERCENTS = (1, 5, 25, 50, 100)
NUM_TOP_SUBTYPES = 20

TRAIN, TEST = "train", "test"
OTHER = "OTHER"


def hash_bucket(key: Column | str) -> Column:
    """Hash a key to a bucket from 0 to 99, using MD5 so that other engines can reproduce it."""
    return (conv(substring(md5(key), 1, 8), 16, 10).cast("bigint") % 100).cast("int")


def split_by_strain(sequences: DataFrame, *columns: str) -> DataFrame:
    """Split the deduplicated, labelled sequences into train and test sets by strain.

    The result includes ``strain``, ``bucket``, ``side`` and the requested ``columns``.
    The segments of one strain share a subtype, so splitting by record would leak test labels.
    """
    representatives = get_labelled_representatives(sequences, "isolate", *columns)
    bucketed = representatives.withColumns(
        {"strain": strain_key(), "bucket": hash_bucket(strain_key())}
    )
    side = when(col("bucket") < TEST_PERCENT, TEST).otherwise(TRAIN)
    return bucketed.drop("isolate").withColumn("side", side)


def ensure_no_strain_leaks(split_df: DataFrame) -> None:
    """Raise if any strain appears in both the train and test sets."""
    is_test = col("side") == TEST
    strains = split_df.groupBy("strain").agg(
        (bool_or(is_test) & bool_or(~is_test)).alias("both")
    )
    ensure(strains.filter("both").isEmpty(), "a strain is on both sides of the split")


def audit_leakage(sequences: DataFrame) -> DataFrame:
    """Count leaked strains and sequences for each split key, before and after deduplication."""
    keyed = with_sequence_hash(sequences).withColumn("strain", strain_key())
    keys = checkpoint(keyed.select("accession", "segment", "seq_hash", "strain"))
    keys = keys.withColumn("sequence", col("seq_hash"))
    scopes = {
        "all": keys.filter(col("segment").isNotNull()),
        "representatives": get_labelled_representatives(keys, "strain", "sequence"),
    }
    all_leaks, representative_leaks = (
        _count_leaks(df, scope) for scope, df in scopes.items()
    )
    return all_leaks.unionByName(representative_leaks)


def _count_leaks(df: DataFrame, scope: str) -> DataFrame:
    schemes = {"by_strain": "strain", "by_accession": "accession"}
    test_flags = (
        (hash_bucket(key) < TEST_PERCENT).alias(name) for name, key in schemes.items()
    )
    unpivoted = df.select("strain", "sequence", *test_flags).unpivot(
        list(schemes), None, "kind", "key"
    )
    key_counts = unpivoted.groupBy("kind", "key").agg(
        count("*").alias("rows"), *(count_if(name).alias(name) for name in schemes)
    )
    is_strain = col("kind") == "strain"

    def audit_scheme(scheme: str) -> Column:
        test_count = col(scheme)
        train_count = col("rows") - col(scheme)
        is_leaked = (test_count > 0) & (train_count > 0)
        return struct(
            lit(scope).alias("scope"),
            lit(scheme).alias("scheme"),
            zeroifnull(F.sum(when(is_strain, train_count))).alias("train_rows"),
            zeroifnull(F.sum(when(is_strain, test_count))).alias("test_rows"),
            count_if(is_leaked & is_strain).alias("shared_strains"),
            count_if(is_leaked & ~is_strain).alias("shared_sequences"),
        )

    return key_counts.agg(array(*map(audit_scheme, schemes)).alias("audits")).select(
        inline("audits")
    )


def in_sample(sample_pct: Column | int, seed: int = SEED) -> Column:
    """Return whether an accession is in the ``sample_pct`` percent sample. Samples are nested."""
    return pmod(xxhash64(lit(seed), "accession"), lit(100)) < sample_pct


def build_nested_samples(
    df: DataFrame, sample_pcts: Sequence[int] = SAMPLE_PERCENTS, seed: int = SEED
) -> DataFrame:
    """Replicate each row once per sample that contains it, tagged with that sample's ``percent``."""
    replicated = df.select(explode(lit(list(sample_pcts))).alias("percent"), "*")
    return replicated.filter(in_sample(col("percent"), seed))


def count_subtypes(df: DataFrame) -> DataFrame:
    """Count ``sequences`` per non-null ``subtype``."""
    labelled = df.filter(col("subtype").isNotNull())
    return labelled.groupBy("subtype").agg(count("*").alias("sequences"))


def get_top_subtypes(counts: DataFrame, limit: int = NUM_TOP_SUBTYPES) -> list[str]:
    """Return the top ``limit`` subtypes from `count_subtypes` output, most frequent first."""
    top_counts = counts.orderBy(desc("sequences"), "subtype").limit(limit)
    return [row.subtype for row in top_counts.collect()]


def subtype_class(top_subtypes: Sequence[str]) -> Column:
    """Map non-null subtypes outside ``top_subtypes`` to ``OTHER``, as they are too rare to learn."""
    subtype = col("subtype")
    return when(subtype.isin(list(top_subtypes)), subtype).when(
        subtype.isNotNull(), OTHER
    )


def build_subtype_class_table(
    df: DataFrame, limit: int = NUM_TOP_SUBTYPES
) -> DataFrame:
    """Map each subtype to its class, with the class size, percentage and index by descending size."""
    counts = checkpoint(count_subtypes(df))
    with_class = counts.withColumn(
        "class_name", subtype_class(get_top_subtypes(counts, limit))
    )
    class_sizes = with_class.groupBy("class_name").agg(F.sum("sequences").alias("size"))
    sorted_classes = class_sizes.agg(
        sort_array(collect_list(struct(-col("size"), "class_name", "size"))).alias(
            "all"
        ),
        F.sum("size").alias("total"),
    )
    classes = sorted_classes.select(
        "total", posexplode("all").alias("class_index", "entry")
    ).select(
        "entry.class_name",
        col("entry.size").alias("class_sequences"),
        percent(col("entry.size"), col("total"), 2).alias("class_pct"),
        "class_index",
    )
    return with_class.join(classes, "class_name").select(
        "subtype", "sequences", *classes.columns
    )
