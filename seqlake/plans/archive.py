"""Resumable end-to-end pipeline from the landing zone to the data mart."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from seqlake.operators import splits
from seqlake.operators.kmers import DEFAULT_K
from seqlake.plans import graph_zone, layout, mart, models, receipts, silver
from seqlake.plans.feature_store import FeatureStore, get_unique_sequences
from seqlake.runtime import run_concurrently
from seqlake.sources.lake import Lake


def _bind_clean_table(
    job: Callable[[Lake, DataFrame], object],
) -> Callable[[Lake], object]:
    return lambda lake: job(lake, silver.read_clean_table(lake))


def _build_features(lake: Lake, sequences: DataFrame) -> None:
    FeatureStore(lake).build(get_unique_sequences(sequences))


# Maps each stage name to its job and upstream dependencies.
STAGES = {
    "silver": (silver.build_clean_table, ()),
    "candidates": (_bind_clean_table(models.flag_reassortants), ("silver",)),
    "graph": (_bind_clean_table(graph_zone.build_networks), ("silver",)),
    "features": (_bind_clean_table(_build_features), ("silver",)),
    "imputation": (_bind_clean_table(models.impute_missing_segments), ("silver",)),
    "split": (_bind_clean_table(models.store_split), ("silver",)),
    "mart": (_bind_clean_table(mart.build_star_schema), ("silver",)),
    "crosscheck": (graph_zone.check_stored_candidates, ("candidates", "graph")),
}
# These stages use saved models when available, so retraining makes their output stale.
_MODEL_STAGES = ("candidates", "imputation")


def run_stages(lake: Lake, only: str | None = None) -> dict[str, str]:
    """Run all incomplete or stale stages, or force the single stage named by ``only``.

    Stages with the same dependencies run concurrently. Returns the status of each stage. The
    status report is written even if a stage fails.
    """
    if only is not None and only not in STAGES:
        raise ValueError(f"no stage {only!r}; choose from {', '.join(STAGES)}")
    status = dict.fromkeys(STAGES, receipts.NOT_RUN)

    def run_stage(name: str) -> None:
        (job, deps), status[name] = STAGES[name], receipts.FAILED
        inputs = [
            receipts.get_output_version(lake, dep) for dep in deps
        ] or receipts.fingerprint_landed_files(lake)
        inputs += models.get_model_versions(lake) if name in _MODEL_STAGES else []
        status[name] = receipts.run_if_stale(
            lake, name, inputs, partial(job, lake), bool(only)
        )

    stage_groups: dict[tuple[str, ...], list[str]] = {}
    for name in [only] if only else STAGES:
        stage_groups.setdefault(STAGES[name][1], []).append(name)
    try:
        for group in stage_groups.values():
            run_concurrently(lake.spark, *(partial(run_stage, name) for name in group))
    finally:
        lake.write_report("run", stages=status)
    return status


def count_stage_outputs(lake: Lake) -> DataFrame:
    """Return the count ``n`` for each output ``item`` of a full pipeline run."""

    def aggregate_counts(table: str, **metrics: Column) -> DataFrame:
        df = lake.table(table.format(k=DEFAULT_K)).read()
        counts = df.agg(*(expr.alias(name) for name, expr in metrics.items()))
        return counts.unpivot([], None, "item", "n")

    row_count = count("*")
    split_counts = {
        side: count_if(col("side") == side) for side in (splits.TRAIN, splits.TEST)
    }
    count_dfs = [
        aggregate_counts(
            layout.QUALITY_GATE_AUDIT, records=F.max(col("dropped") + col("remaining"))
        ),
        aggregate_counts(
            layout.SEQUENCES,
            clean=row_count,
            representatives=count_if("is_representative"),
        ),
        aggregate_counts(layout.VECTORS, features=row_count),
        aggregate_counts(layout.VOCABULARY, vocabulary=row_count),
        aggregate_counts(layout.SPLIT, **split_counts),
        aggregate_counts(layout.IMPUTED_SEGMENTS, imputed=row_count),
        aggregate_counts(
            layout.MART_TABLE.format(name=mart.FACT_TABLE), fact=row_count
        ),
        aggregate_counts(
            layout.MART_TABLE.format(name="dim_subtype"), dim_subtype=row_count
        ),
        aggregate_counts(
            layout.MART_TABLE.format(name="dim_country"), dim_country=row_count
        ),
    ]
    return reduce(DataFrame.unionByName, count_dfs)
