"""Metrics for the metric store, computed from raw tables or derived from stored metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from holdfast.columns import COUNT_SUFFIX
from holdfast.defaults import MONTH_DAYS
from holdfast.functions.dates import Schedule, midnight_literal
from holdfast.functions.numbers import ratio_or_zero
from holdfast.functions.sql import literal, named_columns, explode_records
from holdfast.operators.event_metrics import preaggregate_events, days_since_event
from holdfast.operators.periods import tenure_in_period
from holdfast.operators.rolling import RollingWindows
from holdfast.runtime.scratch import ScratchTable
from holdfast.runtime.small import create_small_df
from holdfast.sources.lookup import Lookup

METRIC_KEY = ["account_id", "metric_time"]

TENURE_METRIC = "account_tenure"
FRIEND_RECENCY_METRIC = "days_since_newfriend"
FRIEND_TREND_METRIC = "newfriend_pcnt_chng"
UNFRIEND_RATE_METRIC = "unfriend_28day_avg_84day_obs"
UNFRIEND_WINDOW_DAYS = 84

# Maps each ratio metric to the event types whose monthly counts are its numerator and denominator.
RATIO_METRICS = {
    "adview_per_post": ("adview", "post"),
    "reply_per_message": ("reply", "message"),
    "like_per_post": ("like", "post"),
    "post_per_message": ("post", "message"),
    "unfriend_per_newfriend": ("unfriend", "newfriend"),
}
DERIVED_METRICS = (*RATIO_METRICS, FRIEND_TREND_METRIC)


def to_metric_rows(
    rows: DataFrame, name: str, value: str, time_col: str = "metric_date"
) -> DataFrame:
    """Convert a per-account result to the store's long format under a fixed metric name."""
    return _to_long_format(rows, literal(name), value, time_col)


def to_count_metric_rows(
    counts: DataFrame, event_types: Lookup, keep: Sequence[str] = ()
) -> DataFrame:
    """Convert rolling counts to the store's long format, naming each metric `<type>_per_month`."""
    name_expr = f"concat(event_type_name, {literal(COUNT_SUFFIX)})"
    return _to_long_format(
        event_types.with_names(counts), name_expr, "n_events", "metric_date", keep
    )


def get_count_metric_names(event_types: Sequence[str]) -> list[str]:
    return [event_type + COUNT_SUFFIX for event_type in event_types]


def get_base_metric_names(event_types: Lookup) -> list[str]:
    return [
        *get_count_metric_names(list(event_types.ids)),
        TENURE_METRIC,
        FRIEND_RECENCY_METRIC,
        UNFRIEND_RATE_METRIC,
    ]


def compute_base_metrics(
    events: DataFrame, event_types: Lookup, subscriptions: DataFrame, schedule: Schedule
) -> DataFrame:
    """Compute every metric that is based directly on raw data, for all scheduled dates.

    Events are scanned once and pre-aggregated to a few rows per account, type and week, which the metrics reuse.
    """
    filtered_events = event_types.keep(events).filter(
        f"event_time < {midnight_literal(schedule.last)} + INTERVAL 1 DAY"
    )
    preaggregated = ScratchTable(preaggregate_events(filtered_events, schedule)).rows
    recency = days_since_event(event_types.keep(preaggregated, ["newfriend"]), schedule)
    unfriend_windows = RollingWindows(schedule, UNFRIEND_WINDOW_DAYS, "right")
    unfriend_counts = unfriend_windows.counts(
        event_types.keep(preaggregated, ["unfriend"]), "n_events"
    )
    return (
        to_count_metric_rows(
            RollingWindows(schedule, MONTH_DAYS).counts(preaggregated, "n_events"),
            event_types,
        )
        .union(
            to_metric_rows(
                unfriend_counts,
                UNFRIEND_RATE_METRIC,
                f"n_events * {MONTH_DAYS} / {UNFRIEND_WINDOW_DAYS}",
            )
        )
        .union(to_metric_rows(recency, FRIEND_RECENCY_METRIC, "days_since_event"))
        .union(
            to_metric_rows(
                tenure_in_period(subscriptions, schedule),
                TENURE_METRIC,
                "account_tenure",
            )
        )
    )


def compute_derived_metrics(values: DataFrame, names: Lookup) -> DataFrame:
    """Compute the ratio metrics at every stored timestamp, and the new-friend trend up to the latest one."""
    ratios = compute_ratio_metrics(
        values,
        names,
        {name: get_count_metric_names(pair) for name, pair in RATIO_METRICS.items()},
    )
    friend_counts = names.keep(values, get_count_metric_names(["newfriend"]))
    trend = percent_change(friend_counts, friend_counts, MONTH_DAYS)
    observed_trend = trend.filter(
        trend["metric_time"] <= values.selectExpr("max(metric_time)").scalar()
    )
    return ratios.select(*METRIC_KEY, "metric_name", "metric_value").union(
        to_metric_rows(
            observed_trend, FRIEND_TREND_METRIC, "percent_change", "metric_time"
        )
    )


def compute_ratio_metrics(
    values: DataFrame, names: Lookup, ratios: dict[str, Sequence[str]]
) -> DataFrame:
    """Compute any number of ratios, each defined by a numerator and a denominator metric, in one shuffle.

    The store omits zero counts, so a missing numerator is treated as 0 and a missing denominator produces no row.
    """
    input_metrics = list(
        dict.fromkeys(metric for pair in ratios.values() for metric in pair)
    )
    pivot_cols = {metric: f"part_{index}" for index, metric in enumerate(input_metrics)}
    pivoted = (
        names.keep(values, input_metrics)
        .groupBy(METRIC_KEY)
        .agg(
            *named_columns(
                **{
                    pivot_cols[
                        metric
                    ]: f"max(IF({names.is_named(metric)}, metric_value, NULL))"
                    for metric in input_metrics
                }
            )
        )
    )
    explode_ratios_expr = explode_records(
        {
            "metric_name": literal(name),
            "num_value": pivot_cols[numerator],
            "den_value": pivot_cols[denominator],
        }
        for name, (numerator, denominator) in ratios.items()
    )
    return (
        pivoted.selectExpr(*METRIC_KEY, explode_ratios_expr)
        .filter("den_value IS NOT NULL")
        .selectExpr(
            "*",
            f"{ratio_or_zero('coalesce(num_value, 0)', 'den_value')} AS metric_value",
        )
    )


def percent_change(starts: DataFrame, ends: DataFrame, days: int) -> DataFrame:
    """Compute the relative change from each positive start value to the end value exactly `days` later.

    A missing end value means a zero count. `lag` would skip missing rows and compare with an earlier week, so a
    join is used instead.
    """
    start_values = starts.filter("metric_value > 0").selectExpr(
        "account_id",
        f"metric_time + INTERVAL {days} DAYS AS metric_time",
        "metric_value AS start_value",
    )
    end_values = ends.selectExpr(*METRIC_KEY, "metric_value AS end_value")
    return start_values.join(end_values, METRIC_KEY, "left").selectExpr(
        "*", "coalesce(end_value, 0) / start_value - 1 AS percent_change"
    )


def compute_metric_coverage(
    values: DataFrame, names: Lookup, selected_metrics: Sequence[str] | None = None
) -> DataFrame:
    """Compute the row count, time range and value range of each registered metric, including those with no values."""
    registered_ids = create_small_df(
        values.sparkSession,
        [[metric_id] for metric_id in names.ids.values()],
        "metric_name_id bigint",
    )
    coverage = (
        names.keep(
            values.unionByName(registered_ids, allowMissingColumns=True),
            selected_metrics,
        )
        .groupBy("metric_name_id")
        .agg(
            *named_columns(
                n_rows="count(metric_time)",
                first_metric_time="min(metric_time)",
                last_metric_time="max(metric_time)",
                min_value="min(metric_value)",
                max_value="max(metric_value)",
            )
        )
    )
    return names.with_names(
        coverage.selectExpr("metric_name_id AS id", "*")
    ).withColumnRenamed("id", "metric_name_id")


def _to_long_format(
    rows: DataFrame, name: str, value: str, time_col: str, keep: Sequence[str] = ()
) -> DataFrame:
    return rows.selectExpr(
        "account_id",
        f"CAST({time_col} AS timestamp_ntz) AS metric_time",
        f"{name} AS metric_name",
        f"double({value}) AS metric_value",
        *keep,
    )
