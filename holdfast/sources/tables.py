"""Readers for the input tables.

A table is `<name>.parquet` or `<name>.csv` in the data directory, as a single file or a directory of files. It can
also be the output `<name>` of an upstream job, so one job's output directory can be the next job's data directory.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from holdfast.columns import LABELLED_KEY, OBSERVATION_KEY
from holdfast.errors import DataError
from holdfast.functions.sql import named_columns, quoted
from holdfast.operators.quality import with_strict_label
from holdfast.runtime.scratch import ScratchTable
from holdfast.sources.csv import infer_column_types, read_csv_as_strings, cast_to_schema
from holdfast.sources.files import HadoopDirectory
from holdfast.sources.lookup import Lookup
from holdfast.sources.schemas import (
    SCHEMAS,
    get_categorical_columns,
    get_table_ddl,
    get_numeric_columns,
    require_columns,
)
from holdfast.sources.workspace import Workspace

_INTEGER_TYPES = ("bigint", "int", "smallint", "tinyint")
_NUMERIC_TYPES = ("double", "float", "decimal", *_INTEGER_TYPES)

# Source types that can be cast to each declared type.
_COMPATIBLE_TYPES = {
    "bigint": _INTEGER_TYPES,
    "int": _INTEGER_TYPES,
    "double": _NUMERIC_TYPES,
    "timestamp_ntz": ("timestamp",),
    "string": ("boolean", *_NUMERIC_TYPES),
}

# These datasets have an open schema, because analysts add and remove numeric and categorical features.
_WIDE_DATASETS = ("churn_history", "current_customers")
_BASE_DATASET_SCHEMA = {
    "account_id": "bigint",
    "observation_date": "date",
    "is_churn": "string",
}


def read_table(
    spark: SparkSession, data_dir: str, name: str, without: Collection[str] = ()
) -> DataFrame:
    """Read a table's declared columns and validate their types. Columns in `without` are skipped and need not exist.

    Labels may be stored as booleans, numeric 0/1 values or strings. Time zone-aware timestamps are converted to
    UTC. Wide datasets are returned with all the numeric and categorical features they contain.
    """
    if name in _WIDE_DATASETS:
        return read_dataset(spark, data_dir, name)
    schema = {
        column: dtype
        for column, dtype in SCHEMAS[name].items()
        if column not in without
    }
    return _conform_to_schema(
        _read_raw_table(spark, data_dir, name, schema, is_open=False), name, schema
    )


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read any table keyed by account and date, including its label (if any) and all numeric and string columns.

    For CSV, an undeclared column is inferred as numeric if most of its values are; non-numeric values become null.
    """
    declared_schema, required_columns = (
        (SCHEMAS[name], LABELLED_KEY)
        if name in _WIDE_DATASETS
        else (_BASE_DATASET_SCHEMA, OBSERVATION_KEY)
    )
    df = _read_raw_table(spark, data_dir, name, declared_schema, is_open=True)
    schema = {
        column: dtype
        for column, dtype in declared_schema.items()
        if column in (*required_columns, *df.columns)
    }
    extra_features = {*get_numeric_columns(df), *get_categorical_columns(df)} - set(
        schema
    )
    return _conform_to_schema(
        df, name, schema, [column for column in df.columns if column in extra_features]
    )


def read_lookup(spark: SparkSession, data_dir: str, name: str) -> Lookup:
    """Read `event_types` or `metric_names`."""
    id_column, name_column = SCHEMAS[name]
    return Lookup.of(read_table(spark, data_dir, name), id_column, name_column)


def read_events(
    spark: SparkSession, data_dir: str, types: Sequence[str] | None = None
) -> tuple[DataFrame, Lookup]:
    """Return the events of the given `types` (all registered types by default) and the event type lookup."""
    event_types = read_lookup(spark, data_dir, "event_types")
    events_df = read_table(spark, data_dir, "account_events", without=["received_date"])
    return event_types.keep(events_df, types), event_types


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read a Parquet table as a stream of its existing and newly arriving files."""
    directory = HadoopDirectory(spark, data_dir)
    entry = f"{name}.parquet"
    # The file source requires a directory or glob, so a single file is passed as a glob that matches only that file.
    path = directory.path(f"{{{entry}}}" if directory.is_file(entry) else entry)
    return (
        spark.readStream.schema(get_table_ddl(name))
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def _read_raw_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: Mapping[str, str],
    is_open: bool,
) -> DataFrame:
    """Read a table from its storage format. CSV is materialized as Parquet so that it is parsed only once."""
    directory = HadoopDirectory(spark, data_dir)
    if directory.exists(f"{name}.parquet"):
        return spark.read.parquet(directory.path(f"{name}.parquet"))
    if directory.exists(f"{name}.csv"):
        raw_df = ScratchTable(
            read_csv_as_strings(spark, directory.path(f"{name}.csv"))
        ).rows
        column_types = {
            column: dtype
            for column, dtype in schema.items()
            if column in raw_df.columns
        }
        if is_open:
            column_types |= infer_column_types(
                raw_df, [column for column in raw_df.columns if column not in schema]
            )
        return cast_to_schema(
            raw_df,
            column_types,
            [
                column
                for column, dtype in column_types.items()
                if is_open and dtype == "double"
            ],
        )
    if (upstream_workspace := Workspace(spark, data_dir)).has(name):
        return upstream_workspace.read(name)
    raise DataError(f"There is no table {name} in {data_dir}")


def _conform_to_schema(
    df: DataFrame,
    name: str,
    schema: Mapping[str, str],
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Validate the `schema` columns and cast them to their declared types, then append `extra_columns` unchanged."""
    require_columns(df, schema, name)
    source_types = {column: dtype.partition("(")[0] for column, dtype in df.dtypes}
    if schema.get("is_churn") == "boolean" and source_types["is_churn"] in (
        "string",
        *_NUMERIC_TYPES,
    ):
        df, source_types["is_churn"] = with_strict_label(df), "boolean"
    type_mismatches = [
        f"{column} is {source_types[column]}, not {dtype}"
        for column, dtype in schema.items()
        if source_types[column] not in (dtype, *_COMPATIBLE_TYPES.get(dtype, ()))
    ]
    if type_mismatches:
        raise DataError(f"Wrong types in {name}: {'; '.join(type_mismatches)}")
    cast_exprs = {
        column: _cast_expr(column, source_types[column], dtype)
        for column, dtype in schema.items()
    }
    return df.select(*named_columns(**cast_exprs), *map(quoted, extra_columns))


def _cast_expr(column: str, source_type: str, target_type: str) -> str:
    if source_type == "timestamp":
        # A plain cast would depend on the session time zone.
        return f"TIMESTAMP_NTZ'1970-01-01' + unix_micros({column}) * INTERVAL '0.000001' SECOND"
    if target_type == "string" and source_type in _NUMERIC_TYPES:
        return (
            f"CASE {column} WHEN 0 THEN '0' WHEN 1 THEN '1' ELSE string({column}) END"
        )
    return f"CAST({column} AS {target_type})"
