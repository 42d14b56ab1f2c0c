"""Behavioral metric definitions for incremental aggregation, built from the same operators as the batch jobs."""

from datetime import date

from pyspark.sql import DataFrame

from holdfast.columns import COUNT_COLUMNS, OBSERVATION_KEY
from holdfast.defaults import MONTH_DAYS
from holdfast.functions.dates import Schedule, ceil_to_day, midnight_literal
from holdfast.functions.sql import literal, named_columns
from holdfast.operators.behavior import daily_behavior
from holdfast.operators.lookback import DAILY_KEY, with_lookback_totals
from holdfast.operators.rolling import BEHAVIOR_KEY, PARTIAL_COUNT_KEY, RollingWindows
from holdfast.sources.lookup import Lookup
from holdfast.streaming.running_totals import StreamMetric


def build_rolling_counts_metric(event_types: Lookup, anchor: date) -> StreamMetric:
    """Build a metric of event counts per account and type over 28-day windows, ending weekly on `anchor`'s weekday."""
    windows = RollingWindows(Schedule(anchor), MONTH_DAYS)
    return StreamMetric(
        name=f"rolling_counts_{anchor:%Y%m%d}",
        summarize=lambda events_df: windows.tally(event_types.keep(events_df)),
        key=PARTIAL_COUNT_KEY,
        merge=dict.fromkeys(windows.counters, "sum"),
        finish=lambda partial_counts_df: event_types.with_names(
            windows.spread(partial_counts_df)
        ),
        result_key=["account_id", "event_type_name", "metric_date"],
    )


def build_event_recency_metric(event_types: Lookup, as_of: date) -> StreamMetric:
    """Build a metric of the latest event per account and type through the end of `as_of`, and the days since it."""

    def get_latest_events(events_df: DataFrame) -> DataFrame:
        filtered_df = event_types.keep(events_df).filter(
            f"event_time < {midnight_literal(as_of)} + INTERVAL 1 DAY"
        )
        return filtered_df.groupBy(*BEHAVIOR_KEY).agg(
            *named_columns(last_event_time="max(event_time)")
        )

    days_since_expr = (
        f"datediff({literal(as_of)}, date(last_event_time)) AS days_since_event"
    )
    return StreamMetric(
        name=f"event_recency_{as_of:%Y%m%d}",
        summarize=get_latest_events,
        key=BEHAVIOR_KEY,
        merge={"last_event_time": "max"},
        finish=lambda df: event_types.with_names(df).selectExpr("*", days_since_expr),
        result_key=["account_id", "event_type_name"],
    )


def build_activity_churn_metric(first: date, last: date) -> StreamMetric:
    """Build a metric that flags accounts active in one calendar month and inactive in the next.

    The inactive month must start between `first` and `last`, inclusive. Flags are derived from the state, which holds
    each account's latest event per month, so a late event in an inactive month automatically retracts the flag.
    """
    month_end_expr = (
        f"add_months(trunc(date_sub({ceil_to_day('event_time')}, 1), 'month'), 1)"
    )

    def get_latest_events_by_month(events_df: DataFrame) -> DataFrame:
        return events_df.groupBy(
            "account_id", *named_columns(month_end=month_end_expr)
        ).agg(*named_columns(last_event_time="max(event_time)"))

    def find_churned_accounts(active_months_df: DataFrame) -> DataFrame:
        return (
            active_months_df.filter(
                f"month_end BETWEEN {literal(first)} AND add_months({literal(last)}, 1)"
            )
            .selectExpr(
                "*",
                "lead(month_end) OVER (PARTITION BY account_id ORDER BY month_end) AS next_active",
            )
            .filter(
                f"month_end <= {literal(last)} AND next_active IS DISTINCT FROM add_months(month_end, 1)"
            )
            .selectExpr("account_id", "month_end AS period_start", "last_event_time")
        )

    return StreamMetric(
        name=f"activity_churn_{first:%Y%m%d}_{last:%Y%m%d}",
        summarize=get_latest_events_by_month,
        key=["account_id", "month_end"],
        merge={"last_event_time": "max"},
        finish=find_churned_accounts,
        result_key=["account_id", "period_start"],
    )


def build_observation_behavior_metric(
    event_types: Lookup, observations_df: DataFrame
) -> StreamMetric:
    """Build a metric of the eight 28-day behavior counts for each account and observation date.

    The state holds daily counts per account, so observations that are scheduled later can be computed without
    reprocessing any events.
    """
    observation_keys_df = observations_df.select(*OBSERVATION_KEY).distinct()
    return StreamMetric(
        name="observation_behavior",
        summarize=lambda events_df: daily_behavior(events_df, event_types),
        key=DAILY_KEY,
        merge=dict.fromkeys(COUNT_COLUMNS, "sum"),
        finish=lambda daily_counts_df: with_lookback_totals(
            observation_keys_df, daily_counts_df, MONTH_DAYS
        ),
        result_key=OBSERVATION_KEY,
        schedule=observation_keys_df,
    )
