"""Upserts into a lake table that holds one row per key."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by, struct

from seqlake.sources.lake import Lake

_LAYER = "upsert_layer"
_VERSION = "upsert_version"
_BASE, _DELTA = 0, 1


class KeyedTable:
    """A merge-on-read table with a compacted base layer and a delta layer.

    An upsert writes only the changed rows. Deltas are compacted once they exceed the base in size,
    which bounds write amplification. The latest row for each key is kept, unless ``combine`` is
    given to aggregate rows to one per key. Keys must not be null.
    """

    def __init__(
        self,
        lake: Lake,
        name: str,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self.keys, self.combine = list(keys), combine
        self._table = lake.table(name, _LAYER)

    def read(self) -> DataFrame:
        """Return the current rows, aggregating only the keys that have deltas."""
        stored_df = self._table.read()
        base_df, delta_df = (
            stored_df.filter(col(_LAYER) == layer).drop(_LAYER)
            for layer in (_BASE, _DELTA)
        )
        if not self._bytes(_DELTA):
            return base_df.drop(_VERSION)
        affected_df = base_df.join(delta_df, self.keys, "left_semi").unionByName(
            delta_df
        )
        merged_df = (
            self.combine(affected_df.drop(_VERSION))
            if self.combine
            else self._latest(affected_df)
        )
        unchanged_df = base_df.join(delta_df, self.keys, "left_anti").drop(_VERSION)
        return unchanged_df.unionByName(merged_df).select(
            *base_df.drop(_VERSION).columns
        )

    def properties(self) -> dict[str, Any]:
        return self._table.properties()

    def upsert(
        self, updates_df: DataFrame, clear: bool = False, **properties: Any
    ) -> None:
        """Upsert ``updates_df`` (one row per key). With ``clear``, atomically replace all rows."""
        if clear or not self._table.exists():
            self._table.write(self._layered(updates_df, _BASE), **properties)
            return
        self._table.append(self._layered(updates_df, _DELTA), **properties)
        if self._bytes(_DELTA) > self._bytes(_BASE):
            self.compact()

    def compact(self) -> None:
        """Merge all deltas into a new base layer."""
        self._table.write(self._layered(self.read(), _BASE))

    def _layered(self, df: DataFrame, layer: int) -> DataFrame:
        return df.withColumns(
            {_VERSION: lit(self._table.version()), _LAYER: lit(layer)}
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        latest_row = max_by(struct(*df.drop(_VERSION).columns), _VERSION)
        return df.groupBy(*self.keys).agg(latest_row.alias("row")).select("row.*")

    def _bytes(self, layer: int) -> int:
        sizes = self._table.folder_sizes()
        return sum(
            size for name, size in sizes.items() if name.endswith(f"/{_LAYER}={layer}")
        )
