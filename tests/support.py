"""Helpers for building input tables and comparing results."""

import contextlib
import csv
import io
import itertools
import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from holdfast.sources.schemas import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def create_arrow_table(table_name: str, rows: Iterable[Sequence | Mapping]) -> pa.Table:
    """Build an input table from tuples in schema order, or from dicts where missing columns default to null."""
    schema = pa.schema(
        [(column, _ARROW_TYPES[dtype]) for column, dtype in SCHEMAS[table_name].items()]
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def create_table_df(
    spark: SparkSession, table_name: str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    schema = ", ".join(
        f"{column} {dtype}" for column, dtype in SCHEMAS[table_name].items()
    )
    return spark.createDataFrame(create_arrow_table(table_name, rows), schema)


def write_tables(folder: Path, **tables: Iterable[Sequence | Mapping]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(
            create_arrow_table(table_name, rows), folder / f"{table_name}.parquet"
        )
    return str(folder)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against views of the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in statement:
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(path.stem)
        return pa.table(connection.sql(statement))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding error."""
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.schema.names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.schema.names:
        actual_values, expected_values = actual[name], expected[name]
        if name in float_columns:
            matches = np.isclose(
                actual_values.to_numpy(),
                expected_values.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
            )
            matches |= (
                actual_values.is_null().to_numpy()
                & expected_values.is_null().to_numpy()
            )
        else:
            matches = np.array(
                [
                    a == b
                    for a, b in zip(
                        actual_values.to_pylist(), expected_values.to_pylist()
                    )
                ],
                bool,
            )
        if not matches.all():
            first_mismatch = [
                table.slice(int(np.argmin(matches)), 1).to_pylist()
                for table in (actual, expected)
            ]
            raise AssertionError(f"{name} differs: {first_mismatch}")


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def get_physical_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


@dataclass
class ShuffleStats:
    n_rows: int = 0
    n_bytes: int = 0
    most_rows_in_a_task: int = 0


@contextlib.contextmanager
def shuffles_of(spark: SparkSession, folder: Path) -> Iterator[ShuffleStats]:
    """Capture shuffle read metrics for the block. The stats are populated on exit from an event log in `folder`."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark.sparkContext._jvm
    stats = ShuffleStats()
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    context.addSparkListener(listener)
    try:
        yield stats
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (folder / "events").read_text().splitlines()):
        if read_metrics := event.get("Task Metrics", {}).get("Shuffle Read Metrics"):
            stats.n_rows += read_metrics["Total Records Read"]
            stats.n_bytes += (
                read_metrics["Local Bytes Read"] + read_metrics["Remote Bytes Read"]
            )
            stats.most_rows_in_a_task = max(
                stats.most_rows_in_a_task, read_metrics["Total Records Read"]
            )


def describe_trees(model) -> list[str]:
    """Return the splits and leaf values of each tree in a gradient-boosted model."""
    return model.fitted.toDebugString.split("  Tree ")[1:]


def read_export(folder: str | Path) -> list[dict[str, str]]:
    """Read a CSV export as a downstream consumer would, one file at a time in filename order."""
    records = []
    for path in sorted(Path(folder).glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as csv_file:
            records += csv.DictReader(csv_file)
    return records


def reference_roc_auc(labels: Sequence, scores: Sequence[float]) -> float:
    """Compute ROC AUC as the fraction of (churned, retained) pairs ranked correctly, counting ties as half."""
    labels = np.asarray(labels, bool)
    scores = np.asarray(scores)
    return float((np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2)


def reference_average_precision(labels: Sequence, scores: Sequence[float]) -> float:
    labels, scores = np.asarray(labels, bool), np.asarray(scores)
    return float(np.mean([labels[scores >= score].mean() for score in scores[labels]]))


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


def inject_crash(
    target_class: type, method_name: str, name: str | None = None, call: int = 1
) -> contextlib.AbstractContextManager:
    """Patch a method to crash on its nth call. If `name` is given, count only calls with it as the first argument."""
    original = getattr(target_class, method_name)
    call_counter = itertools.count(1)

    def wrapper(self, first_arg, *args, **kwargs):
        if name in (None, first_arg) and next(call_counter) == call:
            raise SimulatedCrash
        return original(self, first_arg, *args, **kwargs)

    return mock.patch.object(target_class, method_name, wrapper)
