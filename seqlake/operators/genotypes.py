"""Assemble genotypes (combinations of one lineage per segment) and infer their ancestry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_get,
    bit_or,
    col,
    collect_list,
    count,
    element_at,
    explode,
    expr,
    lit,
    md5,
    min_by,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
    when,
)

from seqlake.genome import ALL_SEGMENTS
from seqlake.operators.skew import salted_join, with_group_aggregates
from seqlake.runtime import stage

_ALL_SEGMENTS_MASK = (1 << len(ALL_SEGMENTS)) - 1


def assemble_genotypes(members: DataFrame) -> DataFrame:
    """Group strains with exactly one lineage per segment into genotypes by ``lineages``.

    Each genotype is named after its lexicographically smallest strain.
    """
    segment_lineages = members.groupBy("strain", "segment").agg(
        F.min("lineage_id").alias("lineage_id"),
        F.max("lineage_id").alias("rival"),
        F.min("collection_year").alias("year"),
    )
    ordered_lineages = sort_array(collect_list(struct("segment", "lineage_id")))[
        "lineage_id"
    ]
    unambiguous = segment_lineages.filter(col("lineage_id") == col("rival")).groupBy(
        "strain"
    )
    strains = unambiguous.agg(
        ordered_lineages.alias("lineages"), F.min("year").alias("year")
    )
    return (
        strains.filter(size("lineages") == len(ALL_SEGMENTS))
        .groupBy("lineages")
        .agg(F.min("strain").alias("genotype"), count("*"), F.min("year"))
        .toDF("lineages", "genotype", "strains", "first_year")
    )


def trace_descent(genotypes: DataFrame) -> DataFrame:
    """Add each genotype's ``parent``, ``changed_segments`` and ``swapped_segments``.

    The parent is the earlier genotype that shares the most lineages, with ties broken by earliest
    year and then smallest name. A changed segment is swapped if an earlier genotype has its lineage.
    """
    genotypes = stage(genotypes)
    dated_genotypes = stage(
        _with_shared_lineage_masks(genotypes.filter(col("first_year").isNotNull()))
    )
    children = stage(
        dated_genotypes.select("genotype", "inherited").join(
            _find_parents(dated_genotypes), "genotype"
        )
    )
    parents = dated_genotypes.select("genotype", "lineages").toDF(
        "parent", "parent_lineages"
    )
    with_parents = genotypes.join(
        salted_join(children, parents, ["parent"], ["genotype"]), "genotype", "left"
    )

    def differs_from_parent(segment: Column) -> Column:
        return element_at("lineages", segment) != element_at("parent_lineages", segment)

    changed = when(
        col("parent").isNotNull(),
        F.filter(lit(list(ALL_SEGMENTS)), differs_from_parent),
    )
    swapped = F.filter(changed, lambda segment: bit_get("inherited", segment - 1) == 1)
    return with_parents.select(
        *("genotype", "lineages", "strains", "first_year", "parent"),
        changed.alias("changed_segments"),
        swapped.alias("swapped_segments"),
    )


def _with_shared_lineage_masks(dated_genotypes: DataFrame) -> DataFrame:
    """Add bitmasks of lineages seen in earlier (``inherited``) and later (``passed_on``) years."""
    year = col("first_year")
    bit = expr("shiftleft(1, place)")
    segment_lineages = dated_genotypes.select(
        "genotype", year, posexplode("lineages").alias("place", "lineage_id")
    )
    year_ranges = with_group_aggregates(
        segment_lineages, "lineage_id", ["genotype"], start=F.min(year), end=F.max(year)
    )
    masks = year_ranges.groupBy("genotype").agg(
        bit_or(when(col("start") < year, bit).otherwise(0)).alias("inherited"),
        bit_or(when(col("end") > year, bit).otherwise(0)).alias("passed_on"),
    )
    return dated_genotypes.join(masks, "genotype")


def _find_parents(dated_genotypes: DataFrame) -> DataFrame:
    """Find parents without a pairwise join, however many genotypes share a lineage.

    Compute the earliest genotype per lineage subset, then match each genotype on its largest
    subset that also occurs in an earlier genotype.
    """
    earliest = F.min(struct("first_year", "genotype")).alias("eldest")
    earliest_by_subset = (
        _explode_subsets(dated_genotypes, "passed_on").groupBy("subset").agg(earliest)
    )
    candidates = salted_join(
        _explode_subsets(dated_genotypes, "inherited"),
        earliest_by_subset,
        ["subset"],
        ["genotype"],
    )
    earlier_candidates = candidates.filter(
        col("eldest.first_year") < col("first_year")
    ).groupBy("genotype")
    best_match = min_by("eldest.genotype", struct(-bit_count("mask"), "eldest"))
    return earlier_candidates.agg(best_match.alias("parent"))


def _explode_subsets(dated_genotypes: DataFrame, mask_col: str) -> DataFrame:
    """Emit a row per nonempty submask of ``mask_col``, with a hash of the selected lineages.

    The all-segments mask is excluded.
    """
    masked = dated_genotypes.withColumn(
        "mask", explode(sequence(lit(1), lit(_ALL_SEGMENTS_MASK - 1)))
    )
    selected_lineages = transform(
        "lineages", lambda lineage, i: when(bit_get("mask", i) == 1, lineage)
    )
    subset_hash = unhex(md5(to_json(selected_lineages))).alias("subset")
    submasks = masked.filter(col("mask").bitwiseAND(col(mask_col)) == col("mask"))
    return submasks.select("genotype", "first_year", "mask", subset_hash)
