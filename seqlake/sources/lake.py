"""Data lake storage: a root path under which jobs share tables, models and reports.

Files are never overwritten or deleted. Each write goes to a new folder and is committed with one
small JSON file, so readers still see the last committed version if a job fails at any point.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import datetime, timezone
from itertools import filterfalse
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from seqlake.runtime import (
    COMPRESSION,
    is_single_process,
    create_local_df,
    create_scratch_folder,
    get_shared_folder,
)
from seqlake.sources.folders import Folder

SHARED_DISK_SETTING = "spark.seqlake.sharedDisk"
LAKE_SETTING = "spark.seqlake.lake"

# Number of appended folders in the same size tier that triggers compaction.
_COMPACTION_THRESHOLD = 16


class Journal:
    """An append-only log of consecutively numbered JSON documents. The last one is current."""

    def __init__(self, folder: Folder):
        self._folder = folder

    def count(self) -> int:
        """Return the latest version, using exponential search to avoid listing the full history."""

        def is_missing(version: int) -> bool:
            return not self._folder.has(_document_name(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )

    def latest(self) -> dict[str, Any] | None:
        version = self.count()
        return (
            json.loads(self._folder.read_text(_document_name(version)))
            if version
            else None
        )

    def add(self, document: dict[str, Any]) -> None:
        text = json.dumps(document, indent=2, ensure_ascii=False, default=str)
        self._folder.write_text(_document_name(self.count() + 1), text + "\n")


class Table:
    """A single-writer Parquet table, optionally partitioned by one integer column.

    Each write may set ``properties``, which are committed atomically with its rows. Data files are
    stored in a hidden folder, so a direct Parquet read fails rather than mixing in stale rows.
    If ``rebalance`` is false, writes add no shuffle. ``options`` are passed to the writer.
    """

    def __init__(
        self,
        folder: Folder,
        partition_by: str | None = None,
        rebalance: bool = True,
        options: Mapping[str, str] | None = None,
    ):
        self.folder = folder
        self.partition_by = partition_by
        self._rebalance = rebalance and partition_by is not None
        self._options = {"compression": COMPRESSION, **(options or {})}
        self._commits = Journal(folder.child("_commits"))
        self._snapshots = folder.child("_snapshots")

    def version(self) -> int:
        """Return the number of commits."""
        return self._commits.count()

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.version() > 0

    def properties(self) -> dict[str, Any]:
        return (self._commits.latest() or {}).get("properties", {})

    def folder_sizes(self) -> dict[str, int]:
        """Return the size in bytes of each data folder in the current version."""
        return {
            name: self._snapshots.child(name).size()
            for name in self._current()["folders"]
        }

    def read(self, schema: str | None = None) -> DataFrame:
        """Read the current version, using the committed schema unless ``schema`` is given."""
        commit = self._current()
        struct = (
            StructType.fromDDL(schema)
            if schema
            else StructType.fromJson(commit["schema"])
        )
        return self._scan(commit["folders"], struct)

    def read_if_exists(self) -> DataFrame | None:
        return self.read() if self.exists() else None

    def write(self, rows: DataFrame, **properties: Any) -> DataFrame:
        """Replace all rows and read back the new version."""
        self._commit(rows, lambda _: True, properties)
        return self.read()

    def append(self, rows: DataFrame, **properties: Any) -> None:
        """Append rows, using size-tiered compaction so the folder count grows logarithmically."""
        self._commit(rows, lambda _: False, properties)
        tiers = defaultdict(list)
        for name, size in self.folder_sizes().items():
            tiers[name.partition("/")[2], size.bit_length() // 3].append(name)
        for folder_names in tiers.values():
            if len(folder_names) >= _COMPACTION_THRESHOLD:
                self._commit(
                    self._scan(folder_names, rows.schema), folder_names.__contains__, {}
                )

    def replace_partitions(
        self, rows: DataFrame, partition_values: Collection[int], **properties: Any
    ) -> None:
        """Replace the given partitions with ``rows``, leaving other partitions unchanged."""
        partition_suffixes = tuple(
            f"/{self.partition_by}={value}" for value in partition_values
        )
        self._commit(rows, lambda name: name.endswith(partition_suffixes), properties)

    def _current(self) -> dict[str, Any]:
        commit = self._commits.latest()
        if commit is None:
            raise FileNotFoundError(f"no finished table at {self.folder.path}")
        return commit

    def _scan(self, folder_names: Sequence[str], schema: StructType) -> DataFrame:
        paths = [f"{self._snapshots.path}/{name}" for name in folder_names]
        reader = self.folder.spark.read.schema(schema).option(
            "basePath", self._snapshots.path
        )
        return reader.parquet(*paths).select(*schema.names)

    def _commit(
        self,
        rows: DataFrame,
        should_replace: Callable[[str], bool],
        properties: dict[str, Any],
    ) -> None:
        name = f"snapshot={generate_unique_name()}"
        target = self._snapshots.child(name)
        # Rebalancing avoids one file per task per partition and splits large partitions.
        output_df = (
            rows.hint("rebalance", self.partition_by) if self._rebalance else rows
        )
        output_df.write.options(**self._options).parquet(
            target.path, partitionBy=self.partition_by
        )
        new_folders = (
            [f"{name}/{part}" for part in target.names()]
            if self.partition_by
            else [name]
        )
        previous_commit = self._commits.latest() or {"folders": [], "properties": {}}
        self._commits.add(
            {
                "folders": [
                    *filterfalse(should_replace, previous_commit["folders"]),
                    *new_folders,
                ],
                "properties": {**previous_commit["properties"], **properties},
                "schema": rows.schema.jsonValue(),
            }
        )


class Lake:
    """A data lake organized into zones. Names start with the zone, as in ``silver/sequences``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root)
        self.run_id = generate_unique_name()
        require_shared_storage(self.root)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty lake that is deleted when the application exits."""
        return cls(spark, create_scratch_folder(spark).path)

    @classmethod
    def configured(cls, spark: SparkSession) -> Lake:
        """Return the persistent lake at ``spark.seqlake.lake``, or a `scratch` lake if unset."""
        root = spark.conf.get(LAKE_SETTING, None)
        return cls(spark, root) if root else cls.scratch(spark)

    def within(self, name: str) -> Lake:
        """Return a separate lake rooted at a subfolder of this one."""
        return Lake(self.spark, self.folder(name).path)

    def folder(self, name: str) -> Folder:
        return self.root.child(name)

    def table(
        self, name: str, partition_by: str | None = None, **table_kwargs: Any
    ) -> Table:
        return Table(self.folder(name), partition_by, **table_kwargs)

    def write_report(self, name: str, **content: Any) -> None:
        """Append a JSON report with the run ID and a timestamp. Earlier reports are retained."""
        metadata = {
            "run_id": self.run_id,
            "written_at": datetime.now(timezone.utc).isoformat(),
        }
        Journal(self.folder(f"reports/{name}")).add({**metadata, **content})

    def read_report(self, name: str) -> dict[str, Any] | None:
        return Journal(self.folder(f"reports/{name}")).latest()

    def export_csv(self, name: str, summary_df: DataFrame, order: Sequence[str]) -> str:
        """Write a small summary as a single CSV file and return its folder path."""
        path = self.folder(f"exports/{name}/{generate_unique_name()}").path
        summary_df.coalesce(1).sortWithinPartitions(*order).write.csv(
            path, header=True, escape='"'
        )
        return path

    def inventory(self) -> DataFrame:
        """Return the file system's file and byte counts per zone, including history and commits."""
        zone_stats = (
            (zone, *self.folder(zone).files_and_bytes()) for zone in self.root.names()
        )
        nonempty_zones = (row for row in zone_stats if row[1])
        return create_local_df(
            self.spark, nonempty_zones, "zone string, files bigint, bytes bigint"
        )


def generate_unique_name() -> str:
    """Generate a unique, time-sortable name for a run or write."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def collect_report_rows(summary_df: DataFrame) -> list[dict[str, Any]]:
    """Collect a small summary as a list of dicts for use in a report."""
    return [row.asDict(recursive=True) for row in summary_df.collect()]


def _document_name(version: int) -> str:
    return f"{version:010d}.json"


def require_shared_storage(root: Folder) -> None:
    """Reject an unshared ``file:`` path on a cluster, where each task would write to local disk."""
    spark = root.spark
    if is_single_process(spark) or not root.path.startswith("file:"):
        return
    is_shared_disk = spark.conf.get(SHARED_DISK_SETTING, "false").lower() == "true"
    if not is_shared_disk and not root.path.startswith(
        f"{Folder(spark, get_shared_folder(spark)).path}/"
    ):
        raise ValueError(
            f"{root.path} is local; set {SHARED_DISK_SETTING} if executors share it"
        )
