"""Incrementally maintained streaming result tables that never drop late events.

Events can arrive weeks late, so no watermark is safe, and without one the aggregation state on the executors would
grow without bound. Instead, each micro-batch writes two Parquet parts under the metric's directory:

- `totals`: the mergeable partial aggregates of the batch's events;
- `result`: the changed result rows, with an increasing `revision` and a `withdrawn` tombstone flag on deleted rows.
  Readers take the row with the highest revision for each key and skip it if it is a tombstone.

A manifest in `commits` then lists the active parts. Whenever 16 parts accumulate in the same tier they are compacted
into one, so both read and write amplification grow logarithmically with the number of batches.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from holdfast.functions.sql import named_columns
from holdfast.runtime.small import create_small_df
from holdfast.sources.schemas import get_table_ddl
from holdfast.sources.workspace import Workspace

MERGE_FACTOR = 16

# Maps each active version of a table, oldest first, to its compaction tier (0 for parts not yet compacted).
Parts = dict[str, int]


@dataclass(frozen=True)
class StreamMetric:
    """A per-account metric that can be computed from mergeable partial aggregates of event batches.

    `summarize` aggregates events to one row per `key`. `merge` maps each of its value columns to the aggregate function
    that combines it (`sum`, `max`, etc.). `finish` turns the merged rows into the result, one row per `result_key`.
    If a `schedule` of result keys is given, the result has a row for each of them, even those without events.
    """

    name: str
    summarize: Callable[[DataFrame], DataFrame]
    key: Sequence[str]
    merge: Mapping[str, str]
    finish: Callable[[DataFrame], DataFrame]
    result_key: Sequence[str]
    schedule: DataFrame | None = None


class IncrementalAggregator:
    """Maintains a metric's result table. Each commit records its batch ID, so replayed batches are skipped."""

    def __init__(self, workspace: Workspace, metric: StreamMetric):
        self._out = workspace
        self._metric = metric
        self._commits = f"{metric.name}/commits"

    def writer(self, events: DataFrame) -> DataStreamWriter:
        """Return a stream writer that updates the table from an event stream. It can be started with any trigger."""
        checkpoint_path = self._out.folder.path(f"{self._metric.name}/checkpoint")
        return events.writeStream.foreachBatch(self.add_batch).option(
            "checkpointLocation", checkpoint_path
        )

    def add_batch(self, events: DataFrame, batch_id: int) -> None:
        state = self._state()
        if batch_id > state["batch"]:
            new_part = self._out.write(
                f"{self._metric.name}/totals", self._metric.summarize(events)
            )
            self._commit(
                state | {"batch": batch_id, "totals": state["totals"] | {new_part: 0}},
                self._read([new_part]),
            )

    def follow_schedule(self) -> None:
        """Insert and delete result rows to match the metric's schedule. Call only while no query is running."""
        if (schedule := self._metric.schedule) is not None:
            stored_keys = self.read().select(*schedule.columns)
            changed_keys = (
                schedule.union(stored_keys)
                .groupBy(*schedule.columns)
                .count()
                .filter("count = 1")
            )
            if not changed_keys.isEmpty():
                self._commit(self._state(), changed_keys)

    def read(self) -> DataFrame:
        """Return the stored result as of the last committed batch."""
        if not (parts := self._state()["result"]):
            return self._metric.finish(self._totals({})).limit(0)
        return self._latest(parts).filter("NOT withdrawn").drop("revision", "withdrawn")

    def _state(self) -> dict:
        if self._out.has(self._commits):
            return self._out.load(self._commits)
        return {"batch": -1, "revision": 0, "totals": {}, "result": {}}

    def _commit(self, state: dict, affected_df: DataFrame) -> None:
        """Recompute the result for the accounts in `affected_df` from the state's totals, then commit both tables."""
        df = self._metric.finish(self._totals(state["totals"]))
        revision = state["revision"] + 1
        changes = (
            self._changes(df, affected_df)
            if state["result"]
            else df.withColumn("withdrawn", F.lit(False))
        )
        new_part = self._out.write(
            f"{self._metric.name}/result",
            changes.withColumn("revision", F.lit(revision)),
        )
        totals_parts = self._compacted("totals", state["totals"], self._totals)
        result_parts = self._compacted(
            "result", state["result"] | {new_part: 0}, self._latest
        )
        self._out.save(
            self._commits,
            state
            | {"revision": revision, "totals": totals_parts, "result": result_parts},
        )
        for obsolete_part in {*state["totals"], *state["result"], new_part} - {
            *totals_parts,
            *result_parts,
        }:
            self._out.discard(obsolete_part)

    def _changes(self, result_df: DataFrame, affected_df: DataFrame) -> DataFrame:
        """Return upserts for new or changed rows and tombstones for deleted rows, limited to the affected accounts."""
        key_columns = self._metric.result_key
        combined_df = result_df.selectExpr("*", "true AS is_new").union(
            self.read().selectExpr("*", "false")
        )
        row_sql = f"struct({', '.join(result_df.columns)})"
        paired_df = (
            combined_df.join(affected_df.select("account_id"), "account_id", "semi")
            .groupBy(*key_columns)
            .agg(
                *named_columns(
                    new=f"max(IF(is_new, {row_sql}, NULL))",
                    old=f"max(IF(is_new, NULL, {row_sql}))",
                )
            )
        )
        return paired_df.filter("new IS DISTINCT FROM old").selectExpr(
            "inline(array(coalesce(new, old)))", "new IS NULL AS withdrawn"
        )

    def _compacted(
        self, table: str, parts: Parts, merge_fn: Callable[[Parts], DataFrame]
    ) -> Parts:
        """Compact the lowest tier if it is full, cascading into higher tiers that fill up. Return the active parts."""
        tiers, target_tier = list(parts.values()), 0
        while tiers.count(target_tier) + (target_tier > 0) >= MERGE_FACTOR:
            target_tier += 1
        if not target_tier:
            return parts
        parts_to_merge = {
            version: tier for version, tier in parts.items() if tier < target_tier
        }
        merged_part = self._out.write(
            f"{self._metric.name}/{table}", merge_fn(parts_to_merge)
        )
        return {
            version: tier for version, tier in parts.items() if tier >= target_tier
        } | {merged_part: target_tier}

    def _totals(self, parts: Parts) -> DataFrame:
        if not parts:
            return self._metric.summarize(
                create_small_df(self._out.spark, [], get_table_ddl("account_events"))
            )
        agg_exprs = named_columns(
            **{
                column: f"{agg_func}({column})"
                for column, agg_func in self._metric.merge.items()
            }
        )
        return (
            self._read(parts).groupBy(*self._metric.key).agg(*agg_exprs)
            if len(parts) > 1
            else self._read(parts)
        )

    def _latest(self, parts: Parts) -> DataFrame:
        """Return the latest row per key. Tombstones are retained to supersede older rows in parts not yet expired."""
        if len(parts) == 1:
            return self._read(parts)
        rank = F.expr(
            f"row_number() OVER (PARTITION BY {', '.join(self._metric.result_key)} ORDER BY revision DESC)"
        )
        return self._read(parts).withColumn("age", rank).filter("age = 1").drop("age")

    def _read(self, parts: Sequence[str] | Parts) -> DataFrame:
        return self._out.read_version(*parts)
