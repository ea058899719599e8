"""Run jobs on a data lake, or a single query on a directory of tables."""

from __future__ import annotations

import argparse
import inspect
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from seqlake import queries
from seqlake.plans import (
    archive,
    counting,
    graph_zone,
    ingest,
    landing,
    layout,
    mart,
    models,
    receipts,
    silver,
)
from seqlake.plans.graph_store import GraphStore
from seqlake.schemas import INPUT_TABLES
from seqlake.session import build_session
from seqlake.sources.database import Database
from seqlake.sources.inputs import read_input
from seqlake.sources.lake import Lake, Table
from seqlake.streaming import feeds, jobs

MAX_DISPLAY_ROWS = 40


def available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    names = (module.name for module in pkgutil.iter_modules(queries.__path__))
    modules = [
        import_module(f"{queries.__name__}.{n}")
        for n in names
        if not n.endswith("_sql")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, function in available_queries().items():
            print(f"{name:30}{inspect.getdoc(function).splitlines()[0]}")
        return
    result_df = options.action(build_session(master=options.master), options)
    if result_df is not None:
        result_df.show(MAX_DISPLAY_ROWS, truncate=60)


def _land(spark: SparkSession, options: argparse.Namespace) -> None:
    """write the raw input tables into the landing zone as FASTA and CSV files"""
    landing.import_tables(Lake(spark, options.lake), options.data, options.delivery)


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """run all out-of-date stages, from the landing zone to the mart"""
    _print_statuses(archive.run_stages(Lake(spark, options.lake), options.stage))


def _ingest(spark: SparkSession, options: argparse.Namespace) -> DataFrame | None:
    """land fetched pages and attempts, clean them and merge them into the archive"""
    ingestion = ingest.Ingestion.of_tables(Lake(spark, options.lake), options.data)
    _print_statuses(ingestion.run(options.stage))
    return None if options.stage else ingestion.account()


def _annotate(spark: SparkSession, options: argparse.Namespace) -> None:
    """predict segment and subtype of the clean table's records with the saved models"""
    lake = Lake(spark, options.lake)
    if not all(models.get_model_versions(lake)):
        _train(spark, options)
    job = partial(
        models.annotate,
        lake,
        silver.read_clean_table(lake),
        _get_archive_or_clean_table(lake).read(),
    )
    _run_stage_if_due(
        lake,
        "annotate",
        job,
        _get_table_version(lake, layout.SEQUENCES),
        *models.get_model_versions(lake),
    )


def _place(spark: SparkSession, options: argparse.Namespace) -> None:
    """assign the clean table's records to the lineages of the curated sequences"""
    lake = Lake(spark, options.lake)
    curated_df = read_input(spark, options.data, "curated_sequences")
    records_df = silver.read_clean_table(lake)
    job = partial(
        graph_zone.place_records, lake.within(layout.CURATED), records_df, curated_df
    )
    _run_stage_if_due(lake, "place", job, _get_table_version(lake, layout.SEQUENCES))


def _store_graph(spark: SparkSession, options: argparse.Namespace) -> None:
    """load the stored lineages and their highest-weight edges into keyed vertex and edge tables"""
    lake = Lake(spark, options.lake)
    members = lake.table(layout.LINEAGE_MEMBERS)
    _run_stage_if_due(
        lake, "store", partial(GraphStore(lake).load, members.read()), members.version()
    )


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """run a streaming job on the new Parquet files in a directory"""
    table_name, job = jobs.JOBS_BY_NAME[options.job]
    stream_df = feeds.read_parquet_stream(
        spark, options.inbox, INPUT_TABLES[table_name]
    )
    feeds.run_available_now(job(Lake(spark, options.lake), stream_df))


def _count(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """count the k-mers of all landed records"""
    return counting.count_landed_kmers(Lake(spark, options.lake), options.k)


def _train(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """compare classifiers on the archive, falling back to the clean table, and save the best"""
    lake = Lake(spark, options.lake)
    training_table = _get_archive_or_clean_table(lake)
    job = partial(models.compare_models, lake, training_table.read())
    _run_stage_if_due(
        lake, "train", job, training_table.folder.path, training_table.version()
    )
    return lake.table(layout.MODEL_METRICS).read()


def _publish(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """copy the dashboard's tables to the database named by SEQLAKE_JDBC_URL"""
    database = Database.from_environment(spark)
    return mart.publish(database, mart.get_dashboard_tables(Lake(spark, options.lake)))


def _inventory(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """list the files and bytes of each zone"""
    return Lake(spark, options.lake).inventory()


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame | None:
    """run one query, and show its first rows or write it as Parquet"""
    result_df = available_queries()[options.name](spark, options.data)
    return result_df.write.parquet(options.output) if options.output else result_df


def _get_archive_or_clean_table(lake: Lake) -> Table:
    archive_table = lake.table(layout.ARCHIVE)
    return archive_table if archive_table.exists() else lake.table(layout.SEQUENCES)


def _get_table_version(lake: Lake, table_name: str) -> int:
    return lake.table(table_name).version()


def _run_stage_if_due(
    lake: Lake, name: str, job: Callable[[], object], *inputs: int | str
) -> None:
    _print_statuses({name: receipts.run_if_stale(lake, name, list(inputs), job)})


def _print_statuses(statuses: Mapping[str, str]) -> None:
    for stage, status in statuses.items():
        print(f"{stage:12}{status}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="seqlake", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe the queries")

    def add_command(
        name: str, action: Callable, requires_lake: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=action.__doc__)
        subparser.set_defaults(action=action)
        if requires_lake:
            subparser.add_argument(
                "--lake", required=True, help="root address of the lake"
            )
        return subparser

    land = add_command("land", _land)
    ingestion = add_command("ingest", _ingest)
    place = add_command("place", _place)
    ingestion.add_argument(
        "--stage", choices=ingest.STAGES, help="redo just this stage"
    )
    land.add_argument(
        "--delivery", default="imported", help="a delivery lands only once"
    )
    add_command("run", _run).add_argument(
        "--stage", choices=archive.STAGES, help="redo just this stage"
    )
    add_command("count", _count).add_argument(
        "-k", type=int, default=8, help="word length"
    )
    add_command("train", _train)
    add_command("annotate", _annotate)
    add_command("store-graph", _store_graph)
    stream = add_command("stream", _stream)
    stream.add_argument("job", choices=jobs.JOBS_BY_NAME)
    stream.add_argument(
        "--inbox", required=True, help="folder in which the files arrive"
    )
    add_command("publish", _publish)
    add_command("inventory", _inventory)
    query = add_command("query", _query, requires_lake=False)
    query.add_argument("name", choices=available_queries(), metavar="name")
    query.add_argument("--output", help="a new folder for the result")
    for subparser in (land, ingestion, place, query):
        subparser.add_argument(
            "--data", required=True, help="folder of the input tables"
        )
    return parser
