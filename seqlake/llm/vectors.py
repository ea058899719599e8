"""Double-precision cosine similarity of embeddings, and exact link counts within dense regions."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrow_udf,
    ceil,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
)

from seqlake.llm import arrays
from seqlake.llm.frames import broadcast_or_salted_join, materialize
from seqlake.operators.skew import salted_join, assign_shard

_ROUNDING_MARGIN = 1e-9


def normalize_rows(vectors: pa.ListArray) -> np.ndarray:
    """L2-normalize vectors without overflow. They must be finite, nonzero and of equal size."""
    rows = arrays.matrix(vectors).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def count_links_within_regions(
    members: DataFrame, threshold: float, tile_rows: int
) -> DataFrame:
    """Return partial ``links`` counts per ``id`` that sum to its linked ``copies`` in ``region``.

    A region's core is the members within half the threshold angle of its centre. By the triangle
    inequality they are all linked, so a large group of near-duplicates needs no pairwise comparison.
    Only the outer (non-core) members are compared with the whole region, in tiles of about
    ``tile_rows`` by ``tile_rows`` that return counts rather than pairs.
    """
    flagged = materialize(_with_core_flag(members, threshold))
    is_core = col("is_core")
    region_sizes = flagged.groupBy("region").agg(
        F.sum(when(is_core, col("copies"))).alias("core_copies"),
        ceil(count_if(~is_core) / tile_rows).alias("rim_blocks"),
        ceil(count_if(is_core) / tile_rows).alias("core_blocks"),
    )
    with_sizes = broadcast_or_salted_join(
        flagged, materialize(region_sizes), ["region"], ["id"]
    )
    other_core_copies = col("core_copies") - col("copies")
    core_links = with_sizes.filter(is_core).select(
        "id", other_core_copies.alias("links")
    )

    outer_blocks = col("rim_blocks")
    core_blocks = col("core_blocks")
    block = when(is_core, outer_blocks + assign_shard("id", core_blocks)).otherwise(
        assign_shard("id", outer_blocks)
    )
    partners = sequence(
        lit(0), when(is_core, outer_blocks).otherwise(outer_blocks + core_blocks) - 1
    )
    replicated = with_sizes.filter(outer_blocks > 0).select(
        *flagged.columns, block.alias("block"), explode(partners).alias("partner")
    )
    tiles = replicated.groupBy(
        "region", least("block", "partner"), greatest("block", "partner")
    )

    def count_links(tile: pa.Table) -> pa.Table:
        return _count_tile_links(tile.combine_chunks().to_batches()[0], threshold)

    return core_links.union(tiles.applyInArrow(count_links, "id long, links long"))


def _with_core_flag(members: DataFrame, threshold: float) -> DataFrame:
    """Flag core members. Any centre gives exact counts; the mean direction makes the core large."""
    max_abs = greatest(array_max("vector"), -array_min("vector"))
    exploded = members.withColumn("peak", max_abs).select(
        "region", "peak", posexplode("vector")
    )
    sums = exploded.groupBy("region", "pos").agg(
        F.sum(col("col") / col("peak")).alias("total")
    )
    centre = sort_array(collect_list(struct("pos", "total")))["total"]
    centres = materialize(sums.groupBy("region").agg(centre.alias("centre")))
    cosine = arrow_udf(_paired_cosines, "double")("vector", "centre")
    is_core = cosine >= math.cos(math.acos(threshold) / 2) + _ROUNDING_MARGIN
    with_centres = salted_join(members, centres, ["region"], ["id"])
    return with_centres.select(
        "region", "id", "copies", "vector", is_core.alias("is_core")
    )


def _paired_cosines(vectors: pa.Array, centres: pa.Array) -> pa.Array:
    with np.errstate(invalid="ignore"):
        return pa.array(
            np.nan_to_num(
                (normalize_rows(vectors) * normalize_rows(centres)).sum(axis=1)
            )
        )


def _count_tile_links(tile: pa.RecordBatch, threshold: float) -> pa.Table:
    block, partner, copies = (
        tile[name].to_numpy() for name in ("block", "partner", "copies")
    )
    unit_vectors = normalize_rows(tile["vector"])
    links = np.zeros(len(tile), np.int64)
    left = np.flatnonzero(block <= partner)
    right = np.flatnonzero(block >= partner)
    adjacency = (unit_vectors[left] @ unit_vectors[right].T >= threshold) & (
        left[:, None] != right
    )
    links[left], links[right] = adjacency @ copies[right], copies[left] @ adjacency
    return pa.table({"id": tile["id"], "links": links}).filter(links > 0)
