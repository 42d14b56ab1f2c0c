"""Lossless CSV handling: an unquoted empty field is null, and `""` is an empty string."""

import uuid
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.sql import literal, named_columns, quoted
from holdfast.sources.schemas import require_columns

_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
CSV_WRITE_OPTIONS = {
    **_CSV_DIALECT,
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Set to false if no value contains a line break, so large files can be split. Otherwise one task reads each file.
CSV_MULTILINE_KEY = "spark.holdfast.csv.lineBreaksInValues"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: Mapping[str, str],
    lenient: Collection[str] = (),
) -> DataFrame:
    """Read the columns in `schema`, matching them by header name.

    Missing columns, inconsistent headers across files and values that cannot be cast all raise errors. The exception
    is the numeric columns in `lenient`, where any value that is not a finite number becomes null.
    """
    raw_df = read_csv_as_strings(spark, path)
    require_columns(raw_df, schema, path)
    return cast_to_schema(raw_df, schema, lenient)


def read_csv_as_strings(spark: SparkSession, path: str) -> DataFrame:
    """Read every column in the header as a string."""
    multiline = spark.conf.get(CSV_MULTILINE_KEY, "true")
    # Spark reads unquoted empty fields and matches of `nullValue` as null. A random UUID never matches real data.
    return spark.read.options(
        **_CSV_DIALECT,
        multiLine=multiline,
        enforceSchema=False,
        mode="FAILFAST",
        nullValue=uuid.uuid4().hex,
    ).csv(path)


def cast_to_schema(
    raw_df: DataFrame, schema: Mapping[str, str], lenient: Collection[str] = ()
) -> DataFrame:
    return raw_df.select(
        *named_columns(
            **{
                column: _parse_column_expr(column, dtype, column in lenient)
                for column, dtype in schema.items()
            }
        )
    )


def infer_column_types(raw_df: DataFrame, columns: Collection[str]) -> dict[str, str]:
    """Infer double for columns whose non-null values are mostly numeric, and string for the rest."""
    numeric_ratio_template = "try_divide(count(try_cast({0} AS double)), count({0}))"
    ratio_exprs = {
        column: numeric_ratio_template.format(quoted(column)) for column in columns
    }
    numeric_ratios = (
        raw_df.agg(*named_columns(**ratio_exprs)).first().asDict()
        if ratio_exprs
        else {}
    )
    return {
        column: "double" if (ratio or 0) > 0.5 else "string"
        for column, ratio in numeric_ratios.items()
    }


def _parse_column_expr(column: str, dtype: str, lenient: bool) -> str:
    raw_expr = quoted(column)
    if dtype == "string":
        return raw_expr
    cast_expr = f"try_cast({raw_expr} AS {dtype})"
    if lenient:
        return f"IF(abs({cast_expr}) < double('inf'), {cast_expr}, NULL)"
    error_expr = f"raise_error(concat({literal(f'Column {column} holds a value that is no {dtype}: ')}, {raw_expr}))"
    return f"coalesce({cast_expr}, IF({raw_expr} IS NULL, NULL, {error_expr}))"
