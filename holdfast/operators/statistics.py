"""Distributions of numeric columns: summaries, cohorts, class comparisons and histograms."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from holdfast.functions.sql import (
    array_expr,
    literal,
    named_columns,
    explode_records,
    quoted,
)
from holdfast.operators.quantiles import exact_quantiles, unpivot_metrics, value_counts
from holdfast.runtime.scratch import materialize
from holdfast.runtime.small import join_summary, create_small_df

PERCENTILES = (1, 25, 50, 75, 99)

# Quantile sketches have a relative rank error of at most 1 / accuracy.
SKETCH_ACCURACY = 4_000


def sample_skewness_expr(value_col: str) -> str:
    """Build a SQL expression for bias-corrected skewness: null for fewer than three values, and 0 for a constant."""
    n = f"double(count({value_col}))"
    return f"""CASE WHEN {n} < 3 THEN NULL WHEN min({value_col}) = max({value_col}) THEN 0D
                    ELSE skewness({value_col}) * sqrt({n} * ({n} - 1)) / ({n} - 2) END"""


def compute_summary_statistics(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per `metric` with its count, non-zero fraction, moments, min, max and exact percentiles."""
    values = unpivot_metrics(df, columns)
    moments = values.groupBy("metric").agg(
        *named_columns(
            n_values="count(value)",
            nonzero="avg(int(value IS DISTINCT FROM 0))",
            mean="avg(value)",
            std="stddev_samp(value)",
            skew=sample_skewness_expr("value"),
            min_value="min(value)",
            max_value="max(value)",
        )
    )
    percentile_aggs = {
        f"pct_{pct}": f"max(quantile) FILTER (WHERE step = {pct})"
        for pct in PERCENTILES
    }
    quantiles = exact_quantiles(
        value_counts(values, ["metric"]), ["metric"], PERCENTILES, 100
    )
    return (
        _create_metric_names_df(df, columns)
        .join(moments, "metric", "left")
        .join(
            quantiles.groupBy("metric").agg(*named_columns(**percentile_aggs)),
            "metric",
            "left",
        )
        .fillna(0, ["n_values"])
        .select(
            "metric",
            "n_values",
            "nonzero",
            "mean",
            "std",
            "skew",
            "min_value",
            *percentile_aggs,
            "max_value",
        )
    )


def compute_approx_percentiles(
    df: DataFrame, columns: Sequence[str], percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute an `estimate` for each `metric` and `pct` in one scan that shuffles only quantile sketches."""
    fractions_expr = array_expr(literal(pct / 100) for pct in percentiles)
    sketch_expr = f"approx_percentile(value, {fractions_expr}, {SKETCH_ACCURACY})"
    estimates = (
        unpivot_metrics(df, columns)
        .groupBy("metric")
        .agg(*named_columns(n_values="count(value)", estimates=sketch_expr))
    )
    explode_pcts_expr = explode_records(
        {
            "pct": literal(pct),
            "n_values": "coalesce(n_values, 0)",
            "estimate": f"estimates[{index}]",
        }
        for index, pct in enumerate(percentiles)
    )
    return (
        _create_metric_names_df(df, columns)
        .join(estimates, "metric", "left")
        .selectExpr("metric", explode_pcts_expr)
    )


def compute_metric_cohorts(
    df: DataFrame, columns: Sequence[str], n_cohorts: int = 10
) -> DataFrame:
    """Compute the mean value and churn rate of each metric's quantile cohorts, to show how churn varies with it.

    Equal values always fall in the same cohort, so ties produce fewer cohorts and a constant metric produces none.
    """
    counts = materialize(
        value_counts(
            unpivot_metrics(df, columns, ["is_churn"]),
            ["metric"],
            n_churn="sum(int(is_churn))",
        )
    )
    edges = (
        exact_quantiles(counts, ["metric"], range(n_cohorts + 1), n_cohorts)
        .groupBy("metric")
        .agg(
            *named_columns(
                edges="sort_array(collect_set(struct(floor_value, IF(is_interpolated, step, 0), quantile)))"
            )
        )
    )
    cohorts = materialize(
        edges.filter("size(edges) > 1")
        .selectExpr("*", "explode(sequence(1, size(edges) - 1)) AS cohort")
        .selectExpr(
            "metric",
            "cohort",
            "edges[cohort - 1].quantile AS lower_edge",
            "edges[cohort].quantile AS upper_edge",
            "edges[cohort - 1].floor_value AS above",
            "edges[cohort].floor_value AS up_to",
        )
    )
    binned_counts = join_summary(counts, cohorts, ["metric"]).filter(
        "(value > above OR cohort = 1) AND value <= up_to"
    )
    cohort_stats = binned_counts.groupBy("metric", "cohort").agg(
        *named_columns(
            n_observations="sum(n_rows)",
            mean_value="sum(value * n_rows) / sum(n_rows)",
            churn_rate_pct="100 * sum(n_churn) / sum(n_rows)",
        )
    )
    return (
        cohorts.drop("above", "up_to")
        .join(cohort_stats, ["metric", "cohort"], "left")
        .fillna(0, ["n_observations"])
    )


def compare_classes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the exact median and mean of each `feature` for retained (`is_churn` 0) and churned (1) rows."""
    group_cols = ["metric", "is_churn"]
    counts = materialize(
        value_counts(unpivot_metrics(df, columns, ["is_churn"]), group_cols)
    )
    means = counts.groupBy(group_cols).agg(
        *named_columns(mean="sum(value * n_rows) / sum(n_rows)")
    )
    class_stats = (
        exact_quantiles(counts, group_cols, [1], 2)
        .join(means, group_cols)
        .groupBy("metric")
        .agg(
            *named_columns(
                retained_median="max(quantile) FILTER (WHERE is_churn = 0)",
                churned_median="max(quantile) FILTER (WHERE is_churn = 1)",
                retained_mean="max(mean) FILTER (WHERE is_churn = 0)",
                churned_mean="max(mean) FILTER (WHERE is_churn = 1)",
            )
        )
    )
    return (
        _create_metric_names_df(df, columns)
        .join(class_stats, "metric", "left")
        .selectExpr(
            "metric AS feature",
            "retained_median",
            "churned_median",
            "churned_median - retained_median AS difference",
            "retained_mean",
            "churned_mean",
        )
    )


def compute_class_histogram(
    df: DataFrame, column: str, n_bins: int, cap_pct: int
) -> DataFrame:
    """Compute a density histogram of an integer-valued column per class, with equal-width bins over the class's range.

    Values above the `cap_pct` percentile of all rows, labelled or not, are excluded so that a few outliers cannot
    push all other values into the first bin. Bins are assigned using integer arithmetic.
    """
    counts = materialize(
        value_counts(
            df.selectExpr("is_churn", f"bigint({quoted(column)}) AS value"),
            ["is_churn"],
        )
    )
    pooled_counts = counts.groupBy(*named_columns(everyone="true"), "value").agg(
        *named_columns(n_rows="sum(n_rows)")
    )
    cap = (
        exact_quantiles(pooled_counts, ["everyone"], [cap_pct], 100)
        .selectExpr("max(floor_value)")
        .first()[0]
    )
    trimmed_counts = counts.filter(f"is_churn IS NOT NULL AND value <= {literal(cap)}")
    class_ranges = trimmed_counts.groupBy("is_churn").agg(
        *named_columns(
            lowest="min(value)",
            span="max(value) - min(value)",
            class_rows="sum(n_rows)",
        )
    )
    bin_index_expr = f"IF(span = 0, {n_bins // 2}, least((value - lowest) * {n_bins} div span, {n_bins - 1}))"
    bin_counts = (
        join_summary(trimmed_counts, class_ranges, ["is_churn"])
        .groupBy("is_churn", *named_columns(bin_number=f"int({bin_index_expr} + 1)"))
        .agg(*named_columns(n_rows="sum(n_rows)"))
    )
    range_start = "(lowest - IF(span = 0, 0.5D, 0D))"
    range_width = "greatest(span, 1)"
    return (
        class_ranges.selectExpr("*", f"explode(sequence(1, {n_bins})) AS bin_number")
        .join(bin_counts, ["is_churn", "bin_number"], "left")
        .selectExpr(
            "is_churn",
            "bin_number",
            f"{range_start} + (bin_number - 1) * {range_width} / {n_bins} AS lower_edge",
            f"{range_start} + bin_number * {range_width} / {n_bins} AS upper_edge",
            "coalesce(n_rows, 0) AS n_rows",
            f"coalesce(n_rows, 0) / class_rows / ({range_width} / {n_bins}) AS density",
        )
    )


def _create_metric_names_df(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return create_small_df(
        df.sparkSession, [[column] for column in columns], "metric string"
    )
