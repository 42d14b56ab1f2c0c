"""Churn by category."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, GroupedData

from holdfast.functions.numbers import wilson_interval
from holdfast.functions.sql import literal, named_columns, explode_records, quoted
from holdfast.functions.text import MISSING_CATEGORY, map_category_group
from holdfast.runtime.small import MaterializedSummary

_CHURN_AGGREGATES = {
    "n_observations": "count(*)",
    "n_churn": "sum(int(is_churn))",
    "churn_rate": "avg(int(is_churn))",
}


def group_by_dimensions(df: DataFrame, dimensions: Sequence[str]) -> GroupedData:
    """Group by each column independently in one scan, keyed by `dimension` and the non-null string `category`."""
    explode_expr = explode_records(
        {"dimension": literal(name), "category": f"string({quoted(name)})"}
        for name in dimensions
    )
    return (
        df.selectExpr("*", explode_expr)
        .filter("category IS NOT NULL")
        .groupBy("dimension", "category")
    )


def unpivot_levels(
    df: DataFrame, level_exprs: Mapping[str, str], keep_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `level_exprs` into rows of `keep_columns`, `source_column` (the key) and `own_level` (its value)."""
    entries = ", ".join(
        f"{literal(column)}, {expr}" for column, expr in level_exprs.items()
    )
    return df.selectExpr(
        *keep_columns,
        f"explode(CAST(map({entries}) AS map<string, string>)) AS (source_column, own_level)",
    )


def build_indicator_rows(
    df: DataFrame,
    level_exprs: Mapping[str, str],
    levels: MaterializedSummary,
    keep_columns: Sequence[str],
) -> DataFrame:
    """One-hot encode `df` in long format, with one row per input row and `feature` in `levels`.

    Returns `keep_columns`, `feature`, `source_column` and a `flag` that is 1 where the row's level matches.
    """
    joined_df = levels.attach(
        unpivot_levels(df, level_exprs, keep_columns), ["source_column"]
    )
    return joined_df.selectExpr(
        *keep_columns, "feature", "source_column", "int(level <=> own_level) AS flag"
    )


def with_category_group(
    df: DataFrame, column: str, groups: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add `<column>_group`, which buckets values that are too rare to measure individually."""
    return df.select(
        "*",
        *named_columns(
            **{f"{column}_group": map_category_group(quoted(column), groups)}
        ),
    )


def churn_by_dimension(df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return the observation count, churn count and churn rate for each non-null value of each dimension."""
    return group_by_dimensions(df, dimensions).agg(*named_columns(**_CHURN_AGGREGATES))


def churn_by_date(df: DataFrame) -> DataFrame:
    """Return the observation count, churn count and churn rate for each observation date."""
    return df.groupBy("observation_date").agg(*named_columns(**_CHURN_AGGREGATES))


def churn_confidence_intervals(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Extend `churn_by_dimension` with a category for nulls, 95% confidence intervals and each category's row share.

    Treat two categories as significantly different only if their intervals do not overlap.
    """
    lower, upper = wilson_interval("n_churn", "n_observations")
    category_exprs = {
        column: f"coalesce(string({quoted(column)}), {literal(MISSING_CATEGORY)})"
        for column in columns
    }
    rates = churn_by_dimension(
        df.select("is_churn", *named_columns(**category_exprs)), columns
    )
    return rates.withColumn("all_rows", df.selectExpr("count(*)").scalar()).select(
        *rates.columns,
        *named_columns(
            lo_conf=lower,
            hi_conf=upper,
            lo_int=f"churn_rate - {lower}",
            hi_int=f"{upper} - churn_rate",
            row_share="n_observations / all_rows",
        ),
    )
