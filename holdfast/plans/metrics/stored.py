"""Jobs that read only from the metric store."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from holdfast.defaults import AS_OF, MIN_TENURE, MONTH_DAYS
from holdfast.functions.dates import midnight_literal
from holdfast.operators.stored_metrics import (
    compute_metric_coverage,
    percent_change,
    compute_ratio_metrics,
)
from holdfast.operators.wide_datasets import is_mature
from holdfast.sources.tables import read_lookup, read_table


def adview_per_post_ratio(
    spark: SparkSession,
    data_dir: str,
    *,
    first: date = date(2020, 4, 1),
    last: date = AS_OF,
    numerator: str = "adview_per_month",
    denominator: str = "post_per_month",
) -> DataFrame:
    """Compute ad views per post. The ratio of two correlated counts captures a signal that neither shows alone."""
    values = _filter_time_range(
        read_table(spark, data_dir, "metric_values"), first, last
    )
    metric_lookup = read_lookup(spark, data_dir, "metric_names")
    return compute_ratio_metrics(
        values, metric_lookup, {"ratio": (numerator, denominator)}
    ).drop("metric_name")


def newfriend_percent_change(
    spark: SparkSession,
    data_dir: str,
    *,
    first: date = date(2020, 4, 1),
    last: date = AS_OF,
    metric: str = "newfriend_per_month",
    days: int = MONTH_DAYS,
) -> DataFrame:
    """Compute each account's relative change in new friends over `days` days, for times from `first` through `last`."""
    values = read_lookup(spark, data_dir, "metric_names").keep(
        read_table(spark, data_dir, "metric_values"), [metric]
    )
    lag = timedelta(days)
    return percent_change(
        _filter_time_range(values, first - lag, last - lag),
        _filter_time_range(values, first, last),
        days,
    )


def mature_account_count(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    min_tenure: int = MIN_TENURE,
) -> DataFrame:
    """Count the accounts with enough tenure to be scored on `as_of`, regardless of subscription status."""
    values = _filter_time_range(
        read_table(spark, data_dir, "metric_values"), as_of, as_of
    )
    metric_lookup = read_lookup(spark, data_dir, "metric_names")
    return values.filter(is_mature(metric_lookup, min_tenure)).selectExpr(
        "count(*) AS n_accounts"
    )


def metric_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the metric store by summarizing the row count, timestamps and values of each registered metric."""
    return compute_metric_coverage(
        read_table(spark, data_dir, "metric_values"),
        read_lookup(spark, data_dir, "metric_names"),
    )


def _filter_time_range(values: DataFrame, first: date, last: date) -> DataFrame:
    return values.filter(
        f"metric_time BETWEEN {midnight_literal(first)} AND {midnight_literal(last)}"
    )
