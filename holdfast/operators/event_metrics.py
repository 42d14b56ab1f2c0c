"""Behavioral metrics from raw events, other than the plain rolling counts.

Events are by far the largest table, and a single automated account can heavily skew it. Events are therefore
always pre-aggregated per account and week before any shuffle or explode.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from holdfast.functions.dates import Schedule, active_between, midnight_literal
from holdfast.functions.sql import literal, named_columns
from holdfast.operators.rolling import BEHAVIOR_KEY, RollingWindows

# HyperLogLog sketches use 2**14 registers, for a standard error of about 0.8%.
_SKETCH_BITS = 14


def preaggregate_events(events: DataFrame, schedule: Schedule) -> DataFrame:
    """Aggregate events that are equivalent for all scheduled metrics into their latest `event_time` and `n_events`.

    Each schedule step has three buckets: the days before its date, exactly 00:00 on that date, and the rest of
    that date. The result supports both left-closed and right-closed window counts, as well as recency.
    """
    step_date = schedule.ceiling("date(event_time)")
    step_time = f"CAST({step_date} AS timestamp_ntz)"
    bucket = f"3 * unix_date({step_date}) + int(event_time >= {step_time}) + int(event_time > {step_time})"
    return (
        events.groupBy(*BEHAVIOR_KEY, *named_columns(part=bucket))
        .agg(*named_columns(event_time="max(event_time)", n_events="count(*)"))
        .drop("part")
    )


def days_since_event(events: DataFrame, schedule: Schedule) -> DataFrame:
    """Return each account's `last_date` with an event on or before each `metric_date`, and `days_since_event`.

    Equivalent to an as-of join, but forward-fills each step's latest event date until the next step with events.
    """
    latest_df = (
        events.filter(f"event_time < {midnight_literal(schedule.last + timedelta(1))}")
        .groupBy(
            "account_id",
            *named_columns(holds_from=schedule.next_date("date(event_time)")),
        )
        .agg(*named_columns(last_date="max(date(event_time))"))
    )
    return (
        latest_df.selectExpr(
            "*",
            "lead(holds_from) OVER (PARTITION BY account_id ORDER BY holds_from) AS replaced_on",
        )
        .selectExpr(
            "*",
            f"{schedule.each_date_between('holds_from', 'date_sub(replaced_on, 1)')} AS metric_date",
        )
        .selectExpr(
            "account_id",
            "metric_date",
            "last_date",
            "datediff(metric_date, last_date) AS days_since_event",
        )
    )


def rolling_counts_at_first_load(
    events: DataFrame, windows: RollingWindows, first_load: date
) -> DataFrame:
    """Compute each rolling count as of its first load, for scheduled loads from `first_load` onward.

    A load reads the events received before its load date and covers all metric dates up to that date. `loaded_on`
    is the first load with any event for a key, and `n_events` is the count at that load. A single scan therefore
    covers any number of loads.

    Events read by earlier loads are skipped unless a new metric date needs them, so the result is valid only for
    keys that those loads did not store.
    """
    schedule = windows.schedule
    is_newly_received = (
        f"received_date >= {literal(first_load - timedelta(schedule.step_days))}"
    )
    affects_new_date = (
        f"event_time >= {midnight_literal(first_load - timedelta(windows.days))}"
    )
    first_visible = f"greatest({literal(first_load)}, {schedule.ceiling('date_add(received_date, 1)')})"
    arrival_counts_df = (
        windows.narrow(events)
        .filter(
            f"received_date < {literal(schedule.dates[-1])} AND ({is_newly_received} OR {affects_new_date})"
        )
        .groupBy(
            *BEHAVIOR_KEY,
            *named_columns(first_date=windows.first_date, first_visible=first_visible),
        )
        .count()
    )
    return (
        arrival_counts_df.repartition(*BEHAVIOR_KEY)
        .selectExpr("*", f"{windows.each_date_from('first_date')} AS metric_date")
        .groupBy(
            *BEHAVIOR_KEY,
            "metric_date",
            *named_columns(seen_on="greatest(metric_date, first_visible)"),
        )
        .agg(*named_columns(n_events="sum(count)"))
        .groupBy(*BEHAVIOR_KEY, "metric_date")
        .agg(
            *named_columns(
                n_events="min_by(n_events, seen_on)", loaded_on="min(seen_on)"
            )
        )
    )


def approx_rolling_accounts(events: DataFrame, windows: RollingWindows) -> DataFrame:
    """Compute the exact `n_events` and the estimated `approx_accounts` per event type and `metric_date`.

    Each event goes into one weekly HLL sketch, and each window is a union of sketches, so no account id is shuffled.
    """
    weekly_df = (
        windows.narrow(events)
        .groupBy("event_type_id", *named_columns(first_date=windows.first_date))
        .agg(
            *named_columns(
                n_events="count(*)",
                sketch=f"hll_sketch_agg(account_id, {_SKETCH_BITS})",
            )
        )
    )
    per_date_df = (
        weekly_df.selectExpr(
            "*", f"{windows.each_date_from('first_date')} AS metric_date"
        )
        .groupBy("metric_date", "event_type_id")
        .agg(*named_columns(n_events="sum(n_events)", sketch="hll_union_agg(sketch)"))
    )
    # Union the sketch with itself so that the estimate depends only on the set of accounts, not on insertion order.
    estimate = "hll_sketch_estimate(hll_union(sketch, sketch))"
    return per_date_df.selectExpr(
        "metric_date", "event_type_id", "n_events", f"{estimate} AS approx_accounts"
    )


def average_behavior(
    events: DataFrame,
    subscriptions: DataFrame,
    start_date: date,
    end_date: date,
    days_per_month: int,
) -> DataFrame:
    """Average the events of each type per subscribed account and per month, between 00:00 on the two dates."""
    account_count_df = subscriptions.filter(
        active_between(start_date, end_date)
    ).selectExpr("count(DISTINCT account_id)")
    n_months = literal((end_date - start_date).days / days_per_month)
    return (
        events.filter(
            f"event_time BETWEEN {midnight_literal(start_date)} AND {midnight_literal(end_date)}"
        )
        .groupBy("event_type_id")
        .agg(*named_columns(n_event="count(*)"))
        .withColumn("n_account", account_count_df.scalar())
        .selectExpr(
            "*",
            "try_divide(n_event, n_account) AS events_per_account",
            f"{n_months} AS n_months",
            f"try_divide(try_divide(n_event, n_account), {n_months}) AS events_per_account_per_month",
        )
    )
