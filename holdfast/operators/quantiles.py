"""Exact quantiles for arbitrarily large groups.

Spark's `percentile` holds all distinct values of a group in one task. Counting each value and taking running
totals of the counts gives the same result while distributing the work across the cluster.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from holdfast.functions.sql import array_expr, literal, named_columns, quoted
from holdfast.operators.ordering import with_running_totals


def unpivot_metrics(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `columns` into `metric` and `value` (double), one row per input row and column. Nulls are preserved."""
    if not columns:
        return df.selectExpr(
            *id_cols, "string(NULL) AS metric", "double(NULL) AS value"
        ).filter("false")
    stack_args = ", ".join(
        f"{literal(column)}, double({quoted(column)})" for column in columns
    )
    return df.selectExpr(
        *id_cols, f"stack({len(columns)}, {stack_args}) AS (metric, value)"
    )


def value_counts(
    df: DataFrame, group_cols: Sequence[str], **extra_aggs: str
) -> DataFrame:
    """Compute `n_rows` and any extra aggregates for each group and non-null `value`."""
    return (
        df.filter("value IS NOT NULL")
        .groupBy(*group_cols, "value")
        .agg(*named_columns(n_rows="count(*)", **extra_aggs))
    )


def exact_quantiles(
    counts: DataFrame, group_cols: Sequence[str], steps: Sequence[int], denominator: int
) -> DataFrame:
    """Compute each group's `quantile` at `step / denominator` from its value counts.

    The quantile is linearly interpolated at position (n - 1) * step / denominator of the sorted values, using
    integer arithmetic for the position. `floor_value` is the largest value that does not exceed the quantile, so
    comparing values with `floor_value` is equivalent to comparing them with the quantile in exact arithmetic.
    """
    steps_expr = array_expr(map(str, steps))
    scaled_position = "(n_rows_total - 1) * step"

    def is_neighbor_expr(rows_before: str, rows_through: str) -> str:
        return f"{scaled_position} > ({rows_before} - 1) * {denominator} AND {scaled_position} < {rows_through} * {denominator}"

    has_neighbor_expr = f"exists({steps_expr}, step -> {is_neighbor_expr('n_rows_before', 'n_rows_through')})"
    neighbors = (
        with_running_totals(
            counts.select(*group_cols, "value", "n_rows"),
            group_cols,
            "value",
            ["n_rows"],
            needed=has_neighbor_expr,
        )
        .selectExpr("*", f"explode({steps_expr}) AS step")
        .filter(is_neighbor_expr("n_rows_upto - n_rows", "n_rows_upto"))
    )
    return neighbors.groupBy(*group_cols, "step").agg(
        *named_columns(
            floor_value="min(value)",
            quantile=f"min(value) + (max(value) - min(value)) * max({scaled_position} % {denominator}) / {denominator}",
            is_interpolated="min(value) < max(value)",
        )
    )


def with_bucket_index(
    df: DataFrame, value_col: str, cuts_col: str, max_cuts: int, output_col: str
) -> DataFrame:
    """Add the number of elements in the sorted array `cuts_col` that are less than `value_col`, using binary search."""
    df = df.selectExpr("*", f"0 AS {output_col}")
    other_cols = [quoted(column) for column in df.columns if column != output_col]
    for bit in reversed(range(max_cuts.bit_length())):
        next_index = f"{output_col} + {1 << bit}"
        df = df.selectExpr(
            *other_cols,
            f"IF(get({cuts_col}, {next_index} - 1) < {value_col}, {next_index}, {output_col}) AS {output_col}",
        )
    return df
