"""Event counts and relative engagement for each account in the four weeks before its observation date."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.columns import COUNT_COLUMNS, EVENT_TYPES, OBSERVATION_KEY
from holdfast.defaults import MONTH_DAYS
from holdfast.functions.dates import midnight_literal
from holdfast.functions.engagement import engagement_feature_exprs
from holdfast.functions.numbers import ratio_or_zero
from holdfast.functions.sql import named_columns
from holdfast.operators.lookback import (
    daily_totals,
    with_lookback_totals,
    filter_to_lookback_range,
)
from holdfast.operators.quantiles import unpivot_metrics
from holdfast.runtime.small import join_summary
from holdfast.sources.lookup import Lookup


def behavior_per_observation(
    observations: DataFrame,
    events: DataFrame,
    event_types: Lookup,
    use_hash_join: bool = False,
) -> DataFrame:
    """Return the eight event counts per account and observation date. `is_churn` is null where labels conflict.

    With `use_hash_join`, the observations are the build side of a shuffle hash join, which avoids sorting the daily
    counts. The hash table cannot spill, so the caller must size the partitions to fit the observations in memory.
    """
    labelled = observations.groupBy(*OBSERVATION_KEY).agg(
        *named_columns(
            is_churn="IF(min(is_churn) = max(is_churn), max(is_churn), NULL)"
        )
    )
    daily_counts = daily_behavior(
        filter_to_lookback_range(events, observations, "event_time", MONTH_DAYS),
        event_types,
    )
    return with_lookback_totals(
        labelled.hint("shuffle_hash") if use_hash_join else labelled,
        daily_counts,
        MONTH_DAYS,
    )


def daily_behavior(events: DataFrame, event_types: Lookup) -> DataFrame:
    """Return the eight event counts per account and day."""
    return daily_totals(
        event_types.keep(events, EVENT_TYPES),
        "event_time",
        _event_count_exprs(event_types),
    )


def behavior_as_of(day: date, events: DataFrame, event_types: Lookup) -> DataFrame:
    """Return the eight event counts for the four weeks up to 00:00 on `day`, omitting accounts that have none."""
    in_window = f"event_time > {midnight_literal(day - timedelta(MONTH_DAYS))} AND event_time <= {midnight_literal(day)}"
    return (
        event_types.keep(events, EVENT_TYPES)
        .filter(in_window)
        .groupBy("account_id")
        .agg(*named_columns(**_event_count_exprs(event_types)))
    )


def weekly_behavior_before_observation(
    observations: DataFrame, events: DataFrame, event_types: Lookup, n_weeks: int
) -> DataFrame:
    """Aggregate activity by event type, label and `weeks_before` the observation.

    Week 1 is the seven days up to 00:00 on the observation date.
    """
    weeks = (
        observations.distinct()
        .selectExpr("*", f"explode(sequence(1, {n_weeks})) AS weeks_before")
        .withColumn(
            "observation_date",
            F.expr("date_sub(observation_date, 7 * (weeks_before - 1))"),
        )
    )
    daily_counts = daily_behavior(
        filter_to_lookback_range(events, observations, "event_time", 7 * n_weeks),
        event_types,
    )
    weekly_counts = with_lookback_totals(weeks, daily_counts, 7).withColumnsRenamed(
        dict(zip(COUNT_COLUMNS, EVENT_TYPES))
    )
    return (
        unpivot_metrics(weekly_counts, EVENT_TYPES, ["weeks_before", "is_churn"])
        .groupBy(*named_columns(event_type_name="metric"), "weeks_before", "is_churn")
        .agg(
            *named_columns(
                n_observations="count(*)",
                active_share="avg(int(value > 0))",
                mean_events="avg(value)",
            )
        )
    )


def with_engagement(behavior: DataFrame) -> DataFrame:
    """Add engagement totals and `engagement_percentile`, the percent rank of positive engagement within each date.

    Accounts are skewed toward some dates, so ranks are computed over each date's distinct totals and joined back.
    For N events, there are at most sqrt(2N) distinct integer totals. `behavior` is scanned twice.
    """
    feature_exprs = engagement_feature_exprs()
    totals = behavior.select(
        "*",
        *named_columns(
            positive_engagement=feature_exprs["total_engagement"],
            negative_engagement=feature_exprs["negative_engagement"],
            total_activity=feature_exprs["total_activity"],
            negative_activity_share=feature_exprs["negative_activity_share"],
        ),
    )
    join_keys = ["observation_date", "positive_engagement"]
    count_below = "sum(count) OVER (PARTITION BY observation_date ORDER BY positive_engagement) - count"
    count_others = "sum(count) OVER (PARTITION BY observation_date) - 1"
    percentiles = (
        totals.groupBy(join_keys)
        .count()
        .selectExpr(*join_keys, f"{count_below} AS below", f"{count_others} AS others")
        .selectExpr(
            *join_keys, f"{ratio_or_zero('below', 'others')} AS engagement_percentile"
        )
    )
    return join_summary(totals, percentiles, join_keys).select(
        *totals.columns, "engagement_percentile"
    )


def _event_count_exprs(event_types: Lookup) -> dict[str, str]:
    return {
        column: f"count_if({event_types.is_named(name)})"
        for column, name in zip(COUNT_COLUMNS, EVENT_TYPES)
    }
