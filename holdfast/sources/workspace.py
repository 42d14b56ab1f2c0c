"""Versioned storage for a job's tables, exports, models and reports."""

import json
import logging
import re
import uuid
from collections.abc import Sequence
from datetime import date
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from holdfast.errors import DataError
from holdfast.runtime.scratch import get_scratch_dir
from holdfast.runtime.small import SMALL_ROWS
from holdfast.sources.csv import CSV_WRITE_OPTIONS
from holdfast.sources.files import HadoopDirectory

log = logging.getLogger(__name__)

_VERSION_PATTERN = re.compile(r"v(\d+)(\.json)?")


def _write_with_success_marker(writer: DataFrameWriter, path: str) -> None:
    """Write to a new directory with a `_SUCCESS` marker, regardless of the cluster default."""
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").save(path)


class Workspace:
    """A directory of named, versioned outputs: `<root>/<name>/v000001`, `v000002` and so on.

    A version becomes visible once complete, and the latest supersedes earlier ones. Nothing is overwritten, so a
    failed run leaves the last successful output intact. Each name supports one writer at a time. If `root` is
    omitted, outputs go to a new directory under the cluster's checkpoint directory.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.folder = HadoopDirectory(
            spark, root or f"{get_scratch_dir(spark)}/holdfast-{uuid.uuid4().hex}"
        )
        self.root = self.folder.root
        self._own_versions: set[str] = set()

    def versions(self, name: str) -> list[str]:
        """Return the complete versions of an output, oldest first, as paths relative to the root."""
        return [
            version for version in self._attempts(name) if self._is_complete(version)
        ]

    def has(self, name: str) -> bool:
        return any(map(self._is_complete, reversed(self._attempts(name))))

    def current(self, name: str) -> str:
        """Return the latest complete version of an output, as a path relative to the root."""
        for version in reversed(self._attempts(name)):
            if self._is_complete(version):
                return version
        raise DataError(f"Nothing is saved as {name} in {self.root}")

    def path(self, name: str) -> str:
        """Return the full path of an output's current version."""
        return self.folder.path(self.current(name))

    def next_version(self, name: str) -> str:
        """Return the next unused version name for an output."""
        version_numbers = [
            int(match[1])
            for match in map(_VERSION_PATTERN.fullmatch, self.folder.list(name))
            if match
        ]
        return f"{name}/v{max(version_numbers, default=0) + 1:06d}"

    def write(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> str:
        """Write a new version of a Parquet table and return the version name."""
        version = self.next_version(name)
        _write_with_success_marker(
            rows.write.format("parquet").partitionBy(*partition_by),
            self.folder.path(version),
        )
        self._own_versions.add(version)
        return version

    def discard(self, version: str) -> None:
        """Delete a version if this instance wrote it. Versions from other runs are left for their owner to expire."""
        if version in self._own_versions:
            self._own_versions.remove(version)
            self.folder.delete(version)

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Write a new version of a Parquet table and read it back, which also truncates the lineage."""
        version = self.write(name, rows)
        return self.spark.read.schema(rows.schema).parquet(self.folder.path(version))

    def read(self, name: str) -> DataFrame:
        return self.read_version(self.current(name))

    def read_version(self, *versions: str) -> DataFrame:
        return self.spark.read.parquet(*map(self.folder.path, versions))

    def append(self, name: str, rows: DataFrame, as_of: date, scope: str) -> DataFrame:
        """Append rows to an incremental table and read them back.

        `rows` must be a full snapshot, on date `as_of`, of the rows matching the SQL predicate `scope`. It supersedes
        matching rows from earlier dates, or from an earlier run for the same date, without rewriting any files.
        """
        parts = self.load(f"parts/{name}") if self.has(f"parts/{name}") else []
        parts.append(
            {
                "version": (version := self.write(name, rows)),
                "as_of": as_of.isoformat(),
                "scope": scope,
            }
        )
        latest_by_scope = {}
        for part in sorted(
            parts, key=lambda part: (part["as_of"], part["version"]), reverse=True
        ):
            latest_by_scope.setdefault(part["scope"], part)
        self.save(f"parts/{name}", list(latest_by_scope.values()))
        return self.spark.read.schema(rows.schema).parquet(self.folder.path(version))

    def read_appended(self, name: str) -> DataFrame:
        """Read a table built by `append`, excluding rows superseded by a newer part."""
        newer_scopes, part_dfs = ["false"], []
        for part in self.load(f"parts/{name}"):
            part_dfs.append(
                self.read_version(part["version"]).filter(
                    f"({' OR '.join(newer_scopes)}) IS NOT TRUE"
                )
            )
            newer_scopes.append(part["scope"])
        return reduce(DataFrame.union, part_dfs)

    def export_csv(
        self,
        name: str,
        rows: DataFrame,
        order_by: Sequence[Column | str] = (),
        partition_by: Sequence[str] = (),
    ) -> int:
        """Write a new version of a CSV export, then report and return its row count. File names follow sort order."""
        if order_by:
            # Break ties by partition ID so that even a large group of duplicates is sorted across many tasks.
            salted_df = rows.withColumn("_origin", F.spark_partition_id())
            rows = salted_df.orderBy(*partition_by, *order_by, "_origin").drop(
                "_origin"
            )
        write_metrics = Observation()
        writer = rows.observe(write_metrics, F.count("*").alias("n_rows")).write.format(
            "csv"
        )
        writer = writer.options(**CSV_WRITE_OPTIONS).partitionBy(*partition_by)
        _write_with_success_marker(writer, self.folder.path(self.next_version(name)))
        return self.report(f"{name}_rows", write_metrics.get)["n_rows"]

    def save(self, name: str, document: Any) -> None:
        """Write a new version of a JSON document. Dates and times are serialized as strings."""
        text = json.dumps(document, default=str, ensure_ascii=False)
        self.folder.create_text(f"{self.next_version(name)}.json", text)

    def load(self, name: str) -> Any:
        return self.load_version(self.current(name))

    def load_version(self, version: str) -> Any:
        return json.loads(self.folder.read_text(version))

    def report(
        self, name: str, summary: DataFrame | dict[str, Any] | list[dict[str, Any]]
    ) -> Any:
        """Log a summary, save it as the JSON document `reports/<name>` and return it.

        A DataFrame over `SMALL_ROWS` rows is written to the table `reports/<name>_table`, which the document references.
        """
        if isinstance(summary, DataFrame):
            records = [row.asDict() for row in summary.take(SMALL_ROWS + 1)]
            summary = (
                records
                if len(records) <= SMALL_ROWS
                else {"table": self.write(f"reports/{name}_table", summary)}
            )
        log.info("%s: %s", name, json.dumps(summary, default=str))
        self.save(f"reports/{name}", summary)
        return summary

    def _attempts(self, name: str) -> list[str]:
        return [
            f"{name}/{entry}"
            for entry in self.folder.list(name)
            if _VERSION_PATTERN.fullmatch(entry)
        ]

    def _is_complete(self, version: str) -> bool:
        return version.endswith(".json") or self.folder.exists(f"{version}/_SUCCESS")
