"""Test the physical plan properties that the jobs depend on to scale."""

import re
from datetime import date
from unittest import mock

import pytest
from pyspark.sql import DataFrame

from holdfast.functions.dates import Schedule
from holdfast.operators import stored_metrics
from holdfast.operators.behavior import daily_behavior
from holdfast.operators.rolling import RollingWindows
from holdfast.plans.datasets.wide import raw_to_wide_dataset
from holdfast.plans.lifecycle.periods import active_period_summary
from holdfast.plans.lifecycle.rates import account_churn_rate, activity_churn_rate
from holdfast.plans.metrics.behavior import (
    approx_active_accounts,
    average_behavior_per_account,
    days_since_last_like,
    rolling_like_counts,
)
from holdfast.plans.metrics.stored import adview_per_post_ratio
from holdfast.sources.lookup import Lookup
from holdfast.sources.tables import read_events, read_table
from holdfast.sources.workspace import Workspace
from tests.support import get_physical_plan


def get_plan_operators(df: DataFrame) -> list[str]:
    """Return the physical plan's operator names in post-order (children before parents)."""
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


@pytest.mark.parametrize(
    ("job", "filtered"),
    [
        (rolling_like_counts, ["event_type_id", "event_time"]),
        (adview_per_post_ratio, ["metric_name_id", "metric_time"]),
    ],
)
def test_pushes_filters_down_to_single_scan_and_shuffles_once(
    spark, tiny_data, job, filtered
):
    result_df = job(spark, tiny_data)

    (pushed_filters,) = re.findall(r"PushedFilters: (.*)", get_physical_plan(result_df))
    assert all(
        re.search(rf"(In|EqualTo|OrEqual)\({column},", pushed_filters)
        for column in filtered
    )
    assert get_plan_operators(result_df).count("Exchange") == 1


def test_ongoing_and_churned_periods_share_single_scan(spark, tiny_data):
    assert (
        get_plan_operators(active_period_summary(spark, tiny_data)).count("Scan") == 1
    )


def test_backfill_scans_events_once(spark, tiny_data):
    inputs = *read_events(spark, tiny_data), read_table(
        spark, tiny_data, "subscriptions"
    )
    with mock.patch.object(
        stored_metrics, "ScratchTable", wraps=stored_metrics.ScratchTable
    ) as scratch_table_spy:
        metrics_df = stored_metrics.compute_base_metrics(
            *inputs, Schedule(date(2020, 2, 2), date(2020, 5, 10))
        )
    plans = [
        get_physical_plan(df)
        for df in (
            metrics_df,
            *(call.args[0] for call in scratch_table_spy.call_args_list),
        )
    ]
    assert "".join(plans).count("account_events.parquet") == 1


def test_wide_dataset_filters_unobserved_weeks_before_pivoting(spark, tiny_data):
    with mock.patch.object(
        Workspace, "write", autospec=True, side_effect=Workspace.write
    ) as write_spy:
        raw_to_wide_dataset(spark, tiny_data)

    (observed_df,) = (
        call.args[2]
        for call in write_spy.call_args_list
        if call.args[1] == "observed_metrics"
    )
    assert "Join type: LeftSemi" in get_physical_plan(observed_df)
    assert "SortMergeJoin Project HashAggregate HashAggregate" in " ".join(
        get_plan_operators(observed_df)
    )


def test_skewed_account_aggregates_to_at_most_one_row_per_day(spark):
    skewed_df = spark.range(1_000_000).selectExpr(
        "7L AS account_id",
        "0L AS event_type_id",
        "TIMESTAMP_NTZ'2020-03-01' + make_dt_interval(id % 10) AS event_time",
    )
    assert (
        RollingWindows(Schedule(date(2020, 2, 2), date(2020, 5, 10)), 28)
        .tally(skewed_df)
        .count()
        == 1
    )
    assert (
        daily_behavior(
            skewed_df, Lookup("event_type_id", "event_type_name", {"like": 0})
        ).count()
        == 10
    )
