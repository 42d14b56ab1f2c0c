"""Jobs that profile metric distributions and break down churn by metric and category."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.columns import COUNT_COLUMNS, ENGAGEMENT_FEATURES
from holdfast.defaults import COUNTRY_GROUPS
from holdfast.operators.behavior import weekly_behavior_before_observation
from holdfast.operators.categories import (
    churn_by_dimension,
    churn_confidence_intervals,
    with_category_group,
)
from holdfast.operators.correlation import CorrelationMatrix
from holdfast.operators.statistics import (
    compute_approx_percentiles,
    compute_class_histogram,
    compare_classes,
    compute_metric_cohorts,
    compute_summary_statistics,
)
from holdfast.operators.training_table import (
    clean_training_data,
    get_labelled_rows,
    with_engagement_features,
)
from holdfast.runtime.scratch import materialize
from holdfast.sources.schemas import get_numeric_columns
from holdfast.sources.tables import read_events, read_table
from holdfast.sources.workspace import Workspace


def dataset_summary_stats(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Compute count, non-zero share, moments, min, max and exact percentiles for the wide dataset's numeric columns."""
    history = read_table(spark, data_dir, "churn_history")
    statistics = compute_summary_statistics(
        history, [*get_numeric_columns(history), "is_churn"]
    )
    return Workspace(spark, output_dir).replace("summary_stats", statistics)


def approx_dataset_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles for each numeric column, avoiding the shuffle that exact ones require."""
    history = read_table(spark, data_dir, "churn_history")
    return compute_approx_percentiles(history, get_numeric_columns(history))


def metric_cohort_churn(
    spark: SparkSession, data_dir: str, *, n_cohorts: int = 10
) -> DataFrame:
    """Compute churn by quantile cohort for each numeric column, to identify healthy levels of each behavior."""
    history = read_table(spark, data_dir, "churn_history")
    return compute_metric_cohorts(history, get_numeric_columns(history), n_cohorts)


def metric_correlation_matrix(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Compute pairwise correlations among the numeric columns and the churn label."""
    history = read_table(spark, data_dir, "churn_history")
    correlations = CorrelationMatrix.of(
        history, sorted([*get_numeric_columns(history), "is_churn"])
    )
    Workspace(spark, output_dir).export_csv(
        "correlation_matrix", correlations.table(spark), ["position"]
    )
    return correlations.pairs(spark).drop("position_a", "position_b")


def category_churn_intervals(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    columns: Sequence[str] = ("channel", "country"),
) -> DataFrame:
    """Compute churn with confidence intervals for each of `columns` (acquisition channel and country by default)."""
    intervals = churn_confidence_intervals(
        read_table(spark, data_dir, "churn_history"), columns
    )
    summary = materialize(intervals.withColumnRenamed("dimension", "category_column"))
    sort_order = [F.desc("churn_rate"), "category"]
    Workspace(spark, output_dir).export_csv(
        "category_churn", summary, sort_order, partition_by=["category_column"]
    )
    return summary


def country_group_churn(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    column: str = "country",
    groups: Mapping[str, Sequence[str]] = COUNTRY_GROUPS,
) -> DataFrame:
    """Compute churn by region, or by groups of any other string column. Grouping rare values narrows their intervals."""
    grouped = with_category_group(
        read_table(spark, data_dir, "churn_history"), column, groups
    )
    group_column = f"{column}_group"
    summary = materialize(
        churn_confidence_intervals(grouped, [group_column])
        .drop("dimension")
        .withColumnRenamed("category", group_column)
    )
    Workspace(spark, output_dir).export_csv(
        f"{group_column}_churn", summary, [F.desc("churn_rate"), group_column]
    )
    return summary


def behavior_before_churn(
    spark: SparkSession, data_dir: str, *, n_weeks: int = 5
) -> DataFrame:
    """Compare the weekly behavior of churned and retained customers before their observation date.

    The week in which the classes diverge shows how early a behavior signals churn, and so the lead time to act.
    """
    return weekly_behavior_before_observation(
        read_table(spark, data_dir, "observations"),
        *read_events(spark, data_dir),
        n_weeks,
    )


def class_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare median behavior, engagement, age, tenure and MRR between churned and retained customers."""
    features = with_engagement_features(
        get_labelled_rows(read_table(spark, data_dir, "training_export"))
    )
    return compare_classes(
        features,
        [
            *COUNT_COLUMNS,
            *ENGAGEMENT_FEATURES,
            "customer_age",
            "account_tenure_days",
            "current_mrr",
        ],
    )


def activity_histogram(
    spark: SparkSession, data_dir: str, *, n_bins: int = 40, cap_pct: int = 99
) -> DataFrame:
    """Compute a histogram of total activity by churn class, excluding values above the `cap_pct` percentile."""
    features = with_engagement_features(
        clean_training_data(read_table(spark, data_dir, "training_export"))
    )
    return compute_class_histogram(features, "total_activity", n_bins, cap_pct)


def subscription_churn_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn by plan, by billing period, and by recent upgrade or downsell."""
    labelled_rows = get_labelled_rows(read_table(spark, data_dir, "training_export"))
    return churn_by_dimension(
        labelled_rows,
        ["current_plan", "bill_period_months", "upgrade_last_90d", "downsell_last_90d"],
    )
