"""The metric store: one value per account, time and metric, with a lookup of metric names."""

from collections.abc import Sequence
from datetime import date
from typing import Self

from pyspark.sql import DataFrame

from holdfast.functions.dates import Schedule, midnight_literal
from holdfast.functions.sql import map_values
from holdfast.runtime.small import create_small_df
from holdfast.sources.lookup import Lookup
from holdfast.sources.schemas import get_table_ddl
from holdfast.sources.tables import read_lookup, read_table
from holdfast.sources.workspace import Workspace

STORE_COMMITS_PATH = "metric_store/commits"
_LOADS_PATH = "metric_store/loads"
_METRIC_VALUE_KEY = ["account_id", "metric_time", "metric_name_id"]
_LOAD_SCHEMA = f"{get_table_ddl('metric_values')}, loaded_on date"

# Sorting within files lets queries for a single metric or week skip unrelated row groups.
_FILE_SORT_COLUMNS = ("metric_name_id", "metric_time")


class MetricStore:
    """An append-only store of metric values, written in batch loads.

    Each load writes its rows and then commits a small manifest listing the metric names and all loads so far. Readers
    use the manifest, so names and values become visible atomically and partial loads are never read.
    With `fresh`, earlier loads are ignored and the first commit replaces them.

    Candidate rows must have `account_id`, `metric_time`, `metric_name` and `metric_value`, and be unique by key.
    """

    def __init__(
        self,
        workspace: Workspace,
        base_values: DataFrame | None = None,
        base_names: Lookup | None = None,
        fresh: bool = False,
    ):
        self._workspace = workspace
        self._base = base_values
        manifest = (
            workspace.load(STORE_COMMITS_PATH)
            if not fresh and workspace.has(STORE_COMMITS_PATH)
            else {}
        )
        self._ids: dict[str, int] = manifest.get("names", {})
        self._loads: list[str] = manifest.get("loads", [])
        self.load_days = [
            date.fromisoformat(day) for day in manifest.get("load_days", [])
        ]
        if base_names:
            self._ids = base_names.extended(self._ids).ids

    @classmethod
    def copy_of(cls, workspace: Workspace, data_dir: str, fresh: bool = False) -> Self:
        """Create a store as a shallow clone of the `metric_values` and `metric_names` input tables.

        Existing values are read in place and never modified; only new rows are written to the workspace.
        """
        values_df = read_table(workspace.spark, data_dir, "metric_values")
        return cls(
            workspace,
            values_df,
            read_lookup(workspace.spark, data_dir, "metric_names"),
            fresh,
        )

    @property
    def names(self) -> Lookup:
        return Lookup("metric_name_id", "metric_name", self._ids)

    def values(self) -> DataFrame:
        """Return all rows. `inserted` is false for base rows, and `loaded_on` is set only by daily loads."""
        loaded_df = self._read(self._loads).selectExpr("*", "true AS inserted")
        if self._base is None:
            return loaded_df
        return self._base.selectExpr(
            "*", "date(NULL) AS loaded_on", "false AS inserted"
        ).unionByName(loaded_df)

    def named_values(self, names: Sequence[str] | None = None) -> DataFrame:
        return self.names.with_names(self.names.keep(self.values(), names))

    def load(
        self,
        candidates_df: DataFrame,
        names: Sequence[str],
        within: Schedule | None = None,
    ) -> DataFrame:
        """Register `names`, insert the candidates whose key is not already stored, and return the inserted rows.

        If all candidates fall in the schedule `within`, only that date range is scanned for existing keys.
        """
        ids = self._with_new_ids(names)
        new_df = self._absent(
            candidates_df.selectExpr("*", "date(NULL) AS loaded_on"), ids, within
        )
        version = self._workspace.write(
            _LOADS_PATH, new_df.sortWithinPartitions(*_FILE_SORT_COLUMNS)
        )
        self._commit(ids, [version])
        return self.names.with_names(self._read([version]).drop("loaded_on"))

    def load_by_day(
        self, candidates_df: DataFrame, names: Sequence[str], days: Sequence[date]
    ) -> None:
        """Insert like `load`, but partition by `loaded_on` and commit each of `days` separately."""
        ids = self._with_new_ids(names)
        new_df = self._absent(candidates_df, ids).selectExpr("*", "loaded_on AS day")
        version = self._workspace.write(
            _LOADS_PATH,
            new_df.sortWithinPartitions("day", *_FILE_SORT_COLUMNS),
            ["day"],
        )
        partitions = self._workspace.folder.list(version)
        for day in days:
            self._commit(
                ids,
                [f"{version}/day={day}"] if f"day={day}" in partitions else [],
                [day],
            )

    def _with_new_ids(self, names: Sequence[str]) -> dict[str, int]:
        """Return an ID for each name, assigning new IDs that also avoid unregistered IDs in the base values."""
        new_names = [name for name in dict.fromkeys(names) if name not in self._ids]
        used_ids = list(self._ids.values())
        if new_names and self._base is not None:
            used_ids.append(
                self._base.selectExpr("coalesce(max(metric_name_id), -1)").first()[0]
            )
        ids = self._ids | {
            name: metric_id
            for metric_id, name in enumerate(new_names, max(used_ids, default=-1) + 1)
        }
        return {name: ids[name] for name in names}

    def _absent(
        self,
        candidates_df: DataFrame,
        ids: dict[str, int],
        within: Schedule | None = None,
    ) -> DataFrame:
        id_expr = map_values(
            "metric_name",
            ids,
            "raise_error('A candidate has an undeclared metric name')",
        )
        keyed_df = candidates_df.selectExpr(
            "account_id",
            "metric_time",
            f"bigint({id_expr}) AS metric_name_id",
            "metric_value",
            "loaded_on",
        )
        existing_df = self.names.keep(self.values(), ids)
        if within:
            existing_df = existing_df.filter(
                f"metric_time BETWEEN {midnight_literal(within.first)} AND {midnight_literal(within.last)}"
            )
        return keyed_df.join(existing_df, _METRIC_VALUE_KEY, "anti")

    def _commit(
        self, ids: dict[str, int], loads: Sequence[str], days: Sequence[date] = ()
    ) -> None:
        manifest = {
            "names": self._ids | ids,
            "loads": [*self._loads, *loads],
            "load_days": [*self.load_days, *days],
        }
        self._workspace.save(STORE_COMMITS_PATH, manifest)
        self._ids, self._loads, self.load_days = (
            manifest["names"],
            manifest["loads"],
            manifest["load_days"],
        )

    def _read(self, loads: Sequence[str]) -> DataFrame:
        spark = self._workspace.spark
        if not loads:
            return create_small_df(spark, [], _LOAD_SCHEMA)
        return spark.read.schema(_LOAD_SCHEMA).parquet(
            *map(self._workspace.folder.path, loads)
        )
