"""Helpers for tables that are expected to be small, with size checks before collecting or broadcasting."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.errors import DataError
from holdfast.functions.sql import is_in, quoted, unique_column_name
from holdfast.runtime.scratch import ScratchTable

SMALL_ROWS = 200_000
SMALL_BYTES = 32 << 20
NUM_SALT_BUCKETS = 128

# Keys that exceed this fraction of a join's rows are salted. Milder skew is left to adaptive query execution (AQE).
HOT_KEY_FRACTION = 0.005

# Per-row overhead in a broadcast hash table, excluding the values themselves.
_ROW_OVERHEAD_BYTES = 64


def collect_bounded(
    rows: DataFrame, description: str, max_rows: int = SMALL_ROWS
) -> list[Row]:
    """Collect all rows to the driver, raising `DataError` if there are more than `max_rows`."""
    collected = rows.take(max_rows + 1)
    if len(collected) > max_rows:
        raise DataError(f"Expected at most {max_rows:,} rows of {description}")
    return collected


def create_small_df(
    spark: SparkSession, records: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a DataFrame of fitted parameters or settings, using Arrow to keep Python workers out of the query plan."""
    struct_type = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, record, strict=True)) for record in records],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(arrow_table, struct_type)


def is_small(table: ScratchTable) -> bool:
    return table.n_bytes + _ROW_OVERHEAD_BYTES * table.n_rows <= SMALL_BYTES


def broadcast_if_small(table: ScratchTable) -> DataFrame:
    """Return the table's DataFrame, with a broadcast hint if it is within the size threshold.

    A larger table is shuffled directly from its files, which lets AQE split the join's skewed partitions.
    """
    return F.broadcast(table.rows) if is_small(table) else table.rows


def broadcast_or_salted_join(
    rows: DataFrame, table: ScratchTable, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join potentially skewed `rows` to `table`, broadcasting it if small and salting otherwise."""
    if is_small(table):
        return rows.join(F.broadcast(table.rows), list(keys), how)
    return salted_join(rows, table.rows, keys, how)


def salted_join(
    rows: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner or left join that salts the hot keys of `rows` and replicates only their matches in `right_df`.

    A single pass with 1 / `HOT_KEY_FRACTION` counters finds every key above that fraction of the rows. False
    positives are possible but do not affect the result. The salt is derived from the partition ID, so it
    distributes even identical rows across tasks and is deterministic on task retry.
    """
    common_key_types = (
        rows.select(*map(quoted, keys))
        .union(right_df.select(*map(quoted, keys)))
        .dtypes
    )
    key_hash = "xxhash64({})".format(
        ", ".join(f"CAST({quoted(key)} AS {dtype})" for key, dtype in common_key_types)
    )
    (hot_key_hashes,) = (
        rows.selectExpr(f"{key_hash} AS digest")
        .freqItems(["digest"], HOT_KEY_FRACTION)
        .first()
    )
    n_salts = f"if({is_in(key_hash, hot_key_hashes)}, {NUM_SALT_BUCKETS}, 1)"
    salt_column = unique_column_name(rows.join(right_df, list(keys)), "_salt")
    salted_df = rows.selectExpr(
        "*", f"spark_partition_id() % {n_salts} AS {salt_column}"
    )
    replicated_df = right_df.selectExpr(
        "*", f"explode(sequence(0, {n_salts} - 1)) AS {salt_column}"
    )
    return salted_df.join(replicated_df.hint("merge"), [*keys, salt_column], how).drop(
        salt_column
    )


class MaterializedSummary:
    """Per-key aggregates, materialized once with a known size in bytes, for joining to potentially skewed data."""

    def __init__(self, rows: DataFrame):
        self._table = ScratchTable(rows)
        self.rows, self.n_rows, self.is_small = (
            self._table.rows,
            self._table.n_rows,
            is_small(self._table),
        )

    def attach(
        self, rows: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        return broadcast_or_salted_join(rows, self._table, keys, how)


def join_summary(
    rows: DataFrame, summary_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `summary_df` to `rows` through a single-use `MaterializedSummary`."""
    return MaterializedSummary(summary_df).attach(rows, keys, how)
