"""Physical plan tests that catch performance regressions otherwise visible only at scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from seqlake.operators.ranking import rank_top_n_per_group
from seqlake.queries import cleaning, features, ingestion, lineages, mart, networks


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        mart.dim_subtype,
        mart.dashboard_rankings,
        mart.subtype_trend,
        cleaning.archive_profile,
    ],
)
def test_metadata_summaries_prune_seq_column(spark, small_dir, plan, query):
    assert "seq:string" not in plan(query(spark, small_dir))


@pytest.mark.parametrize(
    "query",
    [
        cleaning.quality_gate_ledger,
        cleaning.archive_profile,
        features.distinct_kmers_estimate,
        mart.dashboard_rankings,
    ],
)
def test_reports_scan_input_once(spark, small_dir, plan, query):
    assert plan(query(spark, small_dir)).count("ReadSchema") == 1


@pytest.mark.parametrize(
    "query",
    [
        lineages.similar_pairs,
        networks.lineage_cooccurrence,
        networks.country_path_counts,
    ],
)
def test_pair_queries_use_only_equi_joins(spark, awkward_dir, plan, query):
    assert not re.search(
        "Cartesian|NestedLoop|BatchEvalPython", plan(query(spark, awkward_dir))
    )


def test_top_n_applies_partial_group_limit_before_shuffle(spark, plan):
    df = spark.range(100).selectExpr("id", "id % 2 AS odd")
    assert "Partial" in plan(rank_top_n_per_group(df, ["odd"], 20, ["id"]))


@pytest.fixture
def written(monkeypatch):
    """Capture the physical plan of every Parquet write."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return plans


def test_clean_table_is_deduplicated_and_hashed_once_without_python_udfs(
    spark, small_dir, written
):
    cleaning.build_silver(spark, small_dir)
    all_plans = "\n".join(written)
    assert (
        all_plans.count("partial_max(struct(seq_length")
        == all_plans.count("sha2(")
        == 1
    )
    assert all_plans.count("REBALANCE_PARTITIONS_BY_COL") == 1
    assert not re.search("Python|Arrow|Pandas", all_plans)


def test_duplicates_are_marked_with_one_hash_per_row(spark, small_dir, plan, written):
    final_plan = plan(cleaning.mark_duplicate_sequences(spark, small_dir))
    assert "".join([*written, final_plan]).count("sha2(") == 1


def test_newly_landed_files_are_not_read_back(spark, small_dir, written):
    ingestion.land_fasta_files(spark, small_dir)
    assert "read_all" not in "".join(written)


def test_feature_vectors_are_written_without_a_shuffle(spark, awkward_dir, written):
    features.build_feature_store(spark, awkward_dir)
    vector_plans = [plan for plan in written if "AS features" in plan]
    assert len(vector_plans) == 2 and "Exchange" not in "".join(vector_plans)


def test_upsert_shuffles_stored_sequences_only_for_joins(spark, awkward_dir, written):
    cleaning.curated_upsert(spark, awkward_dir)
    archive_plans = [plan for plan in written if "AS segment_part" in plan]
    assert len(archive_plans) == 2 and "REBALANCE" not in "".join(archive_plans)
    assert "SortMergeJoin" not in archive_plans[1]


def test_lineage_coverage_computes_representatives_once(spark, awkward_dir, written):
    lineages.lineage_coverage(spark, awkward_dir)
    assert "".join(written).count("partial_min(struct(accession") == 1
