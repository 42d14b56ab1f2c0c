"""Test window boundaries and non-default schedules."""

from datetime import date, datetime, timedelta

import pytest

from holdfast.functions.dates import Schedule, add_months
from holdfast.operators.event_metrics import days_since_event
from holdfast.operators.rolling import RollingWindows
from tests.support import create_table_df, collect_sorted_rows

ONE_MICROSECOND = timedelta(microseconds=1)


def create_events_at(spark, timestamps):
    """Create one event per timestamp, each with a distinct account ID."""
    return create_table_df(
        spark,
        "account_events",
        [(account_id, ts, 0, ts.date()) for account_id, ts in enumerate(timestamps)],
    )


@pytest.mark.parametrize(
    ("closed", "counted"), [("left", [1, 2, 3]), ("right", [2, 3, 4])]
)
def test_window_is_half_open(spark, closed, counted):
    end = datetime(2020, 3, 8)
    start = end - timedelta(28)
    events_df = create_events_at(
        spark,
        [
            start - ONE_MICROSECOND,
            start,
            start + ONE_MICROSECOND,
            end - ONE_MICROSECOND,
            end,
            end + ONE_MICROSECOND,
        ],
    )
    counts_df = RollingWindows(Schedule(end.date(), end.date()), 28, closed).counts(
        events_df
    )
    assert [row[0] for row in collect_sorted_rows(counts_df)] == counted


@pytest.mark.parametrize(("step_days", "days"), [(1, 6), (3, 6), (1, 40)])
def test_rolling_counts_support_custom_steps_and_pre_epoch_dates(
    spark, step_days, days
):
    timestamps = [
        datetime(1969, 12, 20) + timedelta(hours=8 * step) for step in range(160)
    ]
    schedule = Schedule(date(1969, 12, 27), date(1970, 2, 4), step_days)
    expected = [
        (account_id, 0, metric_date, 1)
        for account_id, ts in enumerate(timestamps)
        for metric_date in schedule.dates
        if metric_date - timedelta(days) <= ts.date() < metric_date
    ]
    assert (
        collect_sorted_rows(
            RollingWindows(schedule, days).counts(create_events_at(spark, timestamps))
        )
        == expected
    )


def test_recency_has_unbounded_lookback_and_includes_same_day_events(spark):
    events_df = create_events_at(
        spark,
        [datetime(2019, 5, 3), datetime(2020, 5, 10, 23, 59), datetime(2020, 5, 11)],
    )
    result_df = days_since_event(
        events_df, Schedule(date(2020, 5, 3), date(2020, 5, 10))
    )
    assert collect_sorted_rows(result_df.select("account_id", "days_since_event")) == [
        (0, 366),
        (0, 373),
        (1, 0),
    ]


def test_rejects_invalid_schedules_and_windows():
    with pytest.raises(ValueError, match="no dates"):
        Schedule(date(2020, 2, 2), date(2020, 2, 1))
    with pytest.raises(ValueError, match="whole steps"):
        RollingWindows(Schedule(date(2020, 2, 2), date(2020, 3, 1)), 30)


def test_add_months_clamps_to_month_end():
    assert add_months(date(2020, 1, 31), 1) == date(2020, 2, 29)
    assert add_months(date(2020, 1, 31), -2) == date(2019, 11, 30)
