"""Test churn rates, active periods and observations on cases small enough to verify by hand."""

from datetime import date, timedelta

import pytest

from holdfast.functions.dates import Schedule
from holdfast.operators.churn_rates import subscription_churn, with_normalized_churn
from holdfast.operators.observations import sample_observations
from holdfast.operators.periods import (
    churned_periods,
    ongoing_periods,
    tenure_in_period,
)
from holdfast.plans.lifecycle.periods import (
    active_periods_churned,
    active_periods_ongoing,
    observation_sampling,
)
from holdfast.runtime.small import create_small_df
from holdfast.sources.workspace import Workspace
from tests.support import create_table_df, collect_sorted_rows

PERIODS_SCHEMA = "account_id bigint, start_date date, churn_date date"


def day(month: int, day_of_month: int) -> date:
    return date(2020, month, day_of_month)


def test_revenue_churn_counts_losses_per_account(spark):
    subscriptions = [
        (1, day(1, 1), day(4, 1), 10.0),
        (2, day(1, 1), day(3, 10), 20.0),
        (2, day(3, 25), None, 15.0),
        (3, day(3, 1), None, 10.0),
        (3, day(4, 1), None, 30.0),
        (4, day(3, 2), None, 99.0),
    ]
    rates_df = with_normalized_churn(
        subscription_churn(
            create_table_df(spark, "subscriptions", subscriptions),
            [(day(3, 1), day(4, 1))],
        )
    )

    (row,) = rates_df.collect()
    assert (row.n_start, row.n_churn) == (3, 1)
    assert (row.start_mrr, row.churn_mrr, row.downsell_mrr, row.retain_mrr) == (
        40,
        10,
        5,
        55,
    )
    assert (row.mrr_churn_rate, row.net_mrr_retention_rate) == (15 / 40, 55 / 40)
    assert 1 - (1 - row.monthly_churn) ** 12 == pytest.approx(row.annual_churn)


def test_period_without_subscribers_has_zero_counts_and_null_rates(spark):
    (row,) = subscription_churn(
        create_table_df(spark, "subscriptions", []), [(day(3, 1), day(4, 1))]
    ).collect()
    assert (
        row.n_start,
        row.churn_mrr,
        row.start_mrr,
        row.churn_rate,
        row.mrr_churn_rate,
    ) == (0, 0, None, None, None)


def test_merges_subscriptions_with_gap_of_at_most_seven_days(spark):
    subscriptions = [(gap, day(1, 1), day(2, 1), 1.0) for gap in (7, 8)] + [
        (gap, day(2, 1 + gap), None, 1.0) for gap in (7, 8)
    ]
    result_df = ongoing_periods(
        create_table_df(spark, "subscriptions", subscriptions), day(5, 10)
    )
    assert collect_sorted_rows(result_df) == [
        (7, day(1, 1), None),
        (8, day(2, 9), None),
    ]


def test_merges_many_consecutive_subscriptions_into_one_period(spark):
    start_date = day(5, 10) - timedelta(weeks=999)
    subscriptions = [
        (
            1,
            start_date + timedelta(weeks=week),
            start_date + timedelta(weeks=week + 1),
            1.0,
        )
        for week in range(1_000)
    ]
    assert collect_sorted_rows(
        ongoing_periods(
            create_table_df(spark, "subscriptions", subscriptions), day(5, 10)
        )
    ) == [(1, start_date, None)]


def test_renewal_within_fourteen_days_prevents_churn_even_after_range_end(spark):
    subscriptions = [(gap, day(1, 1), day(5, 9), 1.0) for gap in (14, 15)]
    subscriptions += [(gap, day(5, 9 + gap), None, 1.0) for gap in (14, 15)]
    result_df = churned_periods(
        create_table_df(spark, "subscriptions", subscriptions), day(2, 9), day(5, 10)
    )
    assert collect_sorted_rows(result_df) == [(15, day(1, 1), day(5, 9))]


def test_tenure_continues_across_gap_but_omits_dates_within_it(spark):
    subscriptions = [(1, day(1, 1), day(2, 9), 1.0), (1, day(2, 17), None, 1.0)]
    result_df = tenure_in_period(
        create_table_df(spark, "subscriptions", subscriptions),
        Schedule(day(2, 2), day(2, 23)),
    )
    assert collect_sorted_rows(result_df) == [(1, day(2, 2), 32), (1, day(2, 23), 53)]


def test_observation_dates_follow_month_ends_without_drift(spark):
    periods_df = create_small_df(spark, [(1, day(1, 31), day(4, 30))], PERIODS_SCHEMA)
    result_df = sample_observations(periods_df, day(2, 9), day(5, 31))
    assert collect_sorted_rows(result_df) == [
        (1, day(2, 22), False),
        (1, day(3, 24), False),
        (1, day(4, 23), True),
    ]


def test_sampling_schedule_continues_into_next_period_only_if_no_date_falls_in_gap(
    spark,
):
    periods = [
        (1, day(1, 20), day(3, 20)),
        (1, day(4, 10), None),
        (2, day(1, 20), day(3, 20)),
        (2, day(4, 14), None),
    ]
    observations = collect_sorted_rows(
        sample_observations(
            create_small_df(spark, periods, PERIODS_SCHEMA), day(2, 9), day(5, 20)
        )
    )
    assert (1, day(5, 13), False) in observations
    assert [row[1] for row in observations if row[0] == 2] == [
        day(2, 13),
        day(3, 13),
        day(5, 7),
    ]


def test_quarterly_sampling_with_custom_lead_time(spark):
    periods_df = create_small_df(spark, [(1, day(1, 15), day(10, 15))], PERIODS_SCHEMA)
    result_df = sample_observations(
        periods_df, day(1, 1), day(12, 31), interval_months=3, lead_days=14
    )
    assert collect_sorted_rows(result_df) == [
        (1, day(4, 1), False),
        (1, day(7, 1), False),
        (1, day(10, 1), True),
    ]


def test_ongoing_and_churned_periods_share_table_and_reruns_are_idempotent(
    spark, tiny_data, tmp_path
):
    workspace = Workspace(spark, str(tmp_path))
    ongoing_df = active_periods_ongoing(spark, tiny_data, output_dir=workspace.root)
    churned_df = active_periods_churned(spark, tiny_data, output_dir=workspace.root)
    active_periods_ongoing(spark, tiny_data, output_dir=workspace.root)

    assert collect_sorted_rows(
        workspace.read_appended("active_period")
    ) == collect_sorted_rows(ongoing_df.union(churned_df))
    reported_counts = {
        row["period_status"]: row["n_periods"]
        for row in workspace.load("reports/active_period")
    }
    assert reported_counts == {
        "Ongoing": ongoing_df.count(),
        "Churned": churned_df.count(),
    }


def test_sampled_observations_are_stored_and_reported(spark, tiny_data, tmp_path):
    workspace = Workspace(spark, str(tmp_path))
    observations = collect_sorted_rows(
        observation_sampling(spark, tiny_data, output_dir=workspace.root)
    )

    assert collect_sorted_rows(workspace.read_appended("observation")) == observations
    assert sum(
        row["n_observations"] for row in workspace.load("reports/observation")
    ) == 2 * len(observations)


def test_latest_as_of_date_takes_precedence_regardless_of_run_order(
    spark, tiny_data, tmp_path
):
    workspace = Workspace(spark, str(tmp_path))
    jobs = (active_periods_ongoing, active_periods_churned, observation_sampling)
    runs = [
        [
            job(spark, tiny_data, output_dir=workspace.root, as_of=day(month, 10))
            for job in jobs
        ]
        for month in (4, 5, 3)
    ]

    ongoing_df, churned_df, observations_df = runs[1]
    assert collect_sorted_rows(
        workspace.read_appended("active_period")
    ) == collect_sorted_rows(ongoing_df.union(churned_df))
    assert collect_sorted_rows(
        workspace.read_appended("observation")
    ) == collect_sorted_rows(observations_df)
