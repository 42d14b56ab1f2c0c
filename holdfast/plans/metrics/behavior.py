"""Jobs that compute behavioral metrics directly from raw events."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from holdfast.defaults import AS_OF, FIRST_METRIC_WEEK, MONTH_DAYS
from holdfast.functions.dates import Schedule
from holdfast.operators.event_metrics import (
    approx_rolling_accounts,
    average_behavior,
    days_since_event,
)
from holdfast.operators.rolling import RollingWindows
from holdfast.sources.tables import read_events, read_table


def average_behavior_per_account(
    spark: SparkSession,
    data_dir: str,
    *,
    first: date = date(2020, 1, 1),
    last: date = date(2020, 12, 31),
) -> DataFrame:
    """Compute average events per account per month by event type, to distinguish common behaviors from rare ones."""
    events, event_types = read_events(spark, data_dir)
    subscriptions = read_table(spark, data_dir, "subscriptions")
    return event_types.with_names(
        average_behavior(events, subscriptions, first, last, MONTH_DAYS)
    )


def rolling_like_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    first: date = date(2020, 1, 29),
    last: date = date(2020, 4, 15),
    event_type: str = "like",
) -> DataFrame:
    """Count each account's likes in the 28 days before each weekly date. Overlapping windows keep the metric fresh."""
    events, _ = read_events(spark, data_dir, [event_type])
    counts = RollingWindows(Schedule(first, last), MONTH_DAYS).counts(events)
    return counts.select(
        "account_id",
        "metric_date",
        counts["n_events"].alias(f"n_{event_type}_per_month"),
    )


def days_since_last_like(
    spark: SparkSession,
    data_dir: str,
    *,
    first: date = date(2020, 5, 3),
    last: date = AS_OF,
    event_type: str = "like",
) -> DataFrame:
    """Compute recency: the days since each account's latest like, as of each weekly date."""
    events, _ = read_events(spark, data_dir, [event_type])
    return days_since_event(events, Schedule(first, last))


def sparse_unfriend_rate(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    days: int = 84,
    event_type: str = "unfriend",
) -> DataFrame:
    """Count a rare event over a long window and scale it to a 28-day rate, so fewer accounts have a zero value."""
    events, _ = read_events(spark, data_dir, [event_type])
    counts = RollingWindows(Schedule(as_of, as_of, days), days, "right").counts(events)
    return counts.selectExpr(
        "account_id",
        "metric_date",
        "n_events AS total_count",
        f"n_events * {MONTH_DAYS} / {days} AS rate_per_28_days",
    )


def approx_active_accounts(
    spark: SparkSession,
    data_dir: str,
    *,
    first: date = FIRST_METRIC_WEEK,
    last: date = AS_OF,
) -> DataFrame:
    """Estimate the number of distinct accounts per event type in the 28 days before each weekly date."""
    events, event_types = read_events(spark, data_dir)
    return event_types.with_names(
        approx_rolling_accounts(
            events, RollingWindows(Schedule(first, last), MONTH_DAYS)
        )
    )
