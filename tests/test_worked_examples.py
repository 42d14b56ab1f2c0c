"""Tests that run jobs on small synthetic boundary cases and compare the output with hand-computed results."""

from datetime import date, datetime, timedelta

import pytest

from holdfast.columns import COUNT_COLUMNS, METRIC_COLUMNS
from holdfast.plans.datasets.wide import historical_dataset_export
from holdfast.plans.exploration.audits import event_log_audit, population_drift_report
from holdfast.plans.exploration.profiles import (
    activity_histogram,
    category_churn_intervals,
    metric_cohort_churn,
)
from holdfast.plans.lifecycle.periods import tenure_survival
from holdfast.plans.lifecycle.rates import normalized_churn_rate
from holdfast.plans.lifecycle.revenue import (
    mrr_movement_ledger,
    signup_cohort_retention,
)
from holdfast.plans.metrics.loads import weekly_metric_backfill
from holdfast.plans.targeting.quality import risk_calibration
from holdfast.sources.workspace import Workspace
from tests.support import collect_sorted_rows, write_tables

LIKE, DISLIKE, NEWFRIEND, UNFRIEND = range(4)
EVENT_TYPES = [
    (LIKE, "like"),
    (DISLIKE, "dislike"),
    (NEWFRIEND, "newfriend"),
    (UNFRIEND, "unfriend"),
]
ONE_MICROSECOND = timedelta(microseconds=1)


def day(month: int, day_of_month: int) -> date:
    return date(2020, month, day_of_month)


def midnight(month: int, day_of_month: int) -> datetime:
    return datetime(2020, month, day_of_month)


def make_history_rows(**columns: list) -> list[dict]:
    """Build wide dataset rows from the given column values. All other metrics default to 0."""
    defaults = {
        "observation_date": day(3, 1),
        "is_churn": False,
        **dict.fromkeys(METRIC_COLUMNS, 0.0),
    }
    return [
        {**defaults, "account_id": i, **dict(zip(columns, row))}
        for i, row in enumerate(zip(*columns.values()))
    ]


def test_wilson_intervals(spark, tmp_path):
    rows = make_history_rows(
        channel=["web"] * 10 + [None] * 4 + ["shop"],
        is_churn=[True] * 2 + [False] * 12 + [True],
    )
    intervals_df = category_churn_intervals(
        spark, write_tables(tmp_path, churn_history=rows), columns=["channel"]
    )
    assert {
        row.category: (row.churn_rate, row.lo_conf, row.hi_conf, row.row_share)
        for row in intervals_df.collect()
    } == {
        "web": pytest.approx((0.2, 0.056682, 0.509838, 10 / 15), abs=1e-6),
        "-na-": pytest.approx((0, 0, 0.489891, 4 / 15), abs=1e-6),
        "shop": pytest.approx((1, 0.206549, 1, 1 / 15), abs=1e-6),
    }


def test_cohorts_include_upper_bound_and_merge_on_tied_quantiles(spark, tmp_path):
    rows = make_history_rows(
        like_per_month=[0, 0, 0, 2, 4, 6, 10],
        is_churn=[True, False, False, True, False, False, True],
    )
    cohorts_df = metric_cohort_churn(
        spark, write_tables(tmp_path, churn_history=rows), n_cohorts=4
    )
    assert collect_sorted_rows(cohorts_df) == [
        ("like_per_month", 1, 0, 2, 4, 0.5, 50),
        ("like_per_month", 2, 2, 5, 1, 4, 0),
        ("like_per_month", 3, 5, 10, 2, 8, 50),
    ]


def test_histogram_bins_include_lower_bound_and_last_bin_includes_upper_bound(
    spark, tmp_path
):
    activity = [("f", 0), ("f", 1), ("f", 2), ("f", 4), ("t", 3), ("t", 1000)]
    rows = [
        {**dict.fromkeys(COUNT_COLUMNS, 0), "is_churn": label, "like_per_month": likes}
        for label, likes in activity
    ]
    histogram_df = activity_histogram(
        spark, write_tables(tmp_path, training_export=rows), n_bins=2
    )
    retained_bins = [(0, 1, 0, 2, 2, 0.25), (0, 2, 2, 4, 2, 0.25)]
    churned_bins = [(1, 1, 2.5, 3, 0, 0), (1, 2, 3, 3.5, 1, 2)]
    assert collect_sorted_rows(histogram_df) == retained_bins + churned_bins


def test_export_sums_metrics_over_week_ending_at_midnight_of_observation_date(
    spark, tmp_path
):
    timestamps = [
        midnight(3, 1),
        midnight(3, 1) + ONE_MICROSECOND,
        midnight(3, 8),
        midnight(3, 8) + ONE_MICROSECOND,
    ]
    data_dir = write_tables(
        tmp_path,
        accounts=[
            (1, "web", None, day(3, 8) - timedelta(730)),
            (2, "web", "US", None),
            (3, "web", "US", None),
        ],
        observations=[
            (1, day(3, 8), True),
            (2, day(2, 9), False),
            (3, day(3, 8), False),
            (4, day(3, 8), False),
        ],
        metric_names=[(0, "like_per_month")],
        metric_values=[(1, ts, 0, 10.0**power) for power, ts in enumerate(timestamps)]
        + [
            (2, midnight(2, 9) - ONE_MICROSECOND, 0, 1.0),
            (3, midnight(3, 8), 99, 1.0),
            (4, midnight(3, 8), 0, 1.0),
        ],
    )
    assert collect_sorted_rows(historical_dataset_export(spark, data_dir)) == [
        (1, day(3, 8), True, "web", None, 2, 110, *[0] * 16)
    ]


def test_backfill_applies_per_metric_window_boundaries(spark, tmp_path):
    as_of = midnight(5, 10)
    likes = [
        as_of - timedelta(28) - ONE_MICROSECOND,
        as_of - timedelta(28),
        as_of - ONE_MICROSECOND,
        as_of - ONE_MICROSECOND,
        as_of,
    ]
    unfriends = [
        as_of - timedelta(84),
        as_of - timedelta(84) + ONE_MICROSECOND,
        as_of,
        as_of,
        as_of + ONE_MICROSECOND,
    ]
    timestamps_by_type = {
        LIKE: likes,
        UNFRIEND: unfriends,
        NEWFRIEND: [as_of + timedelta(1) - ONE_MICROSECOND],
    }
    events = [
        (1, ts, event_type, day(6, 1))
        for event_type, timestamps in timestamps_by_type.items()
        for ts in timestamps
    ]
    events += [
        (2, ts, NEWFRIEND, day(6, 1))
        for ts in (as_of - timedelta(200), as_of + timedelta(1))
    ]
    subscriptions = [(account_id, day(1, 1), day(2, 1), 10.0) for account_id in (1, 2)]
    subscriptions += [(1, day(3, 3), None, 10.0), (2, day(3, 4), None, 10.0)]
    data_dir = write_tables(
        tmp_path,
        event_types=EVENT_TYPES,
        account_events=events,
        subscriptions=subscriptions,
    )

    metrics_df = weekly_metric_backfill(spark, data_dir, first=day(5, 10))

    assert collect_sorted_rows(metrics_df.drop("metric_time")) == [
        (1, "account_tenure", 130),
        (1, "days_since_newfriend", 0),
        (1, "like_per_month", 3),
        (1, "unfriend_28day_avg_84day_obs", 1),
        (2, "account_tenure", 67),
        (2, "days_since_newfriend", 200),
    ]


def test_31_day_churn_is_normalized_to_monthly_and_annual_rates(spark, tmp_path):
    subscriptions = [
        (account_id, day(3, 1), day(4, 1 if account_id < 338 else 2), 10.0)
        for account_id in range(10_384)
    ]
    rates = normalized_churn_rate(
        spark, write_tables(tmp_path, subscriptions=subscriptions)
    ).first()
    assert sorted(
        value for value in rates if isinstance(value, float) and value < 0.5
    ) == pytest.approx([0.031947466429, 0.032550077042, 0.322690587338], abs=1e-11)


def test_survival_curve_right_censors_recent_customers(spark, tmp_path):
    periods = [
        (1, day(1, 1), day(1, 11)),
        (1, day(1, 26), None),
        (2, day(4, 25), None),
        (3, day(1, 1), day(1, 11)),
    ]
    periods += [(3, day(1, 25), day(1, 31)), (4, day(3, 31), day(5, 11))]
    data_dir = write_tables(
        tmp_path, subscriptions=[(*period, 10.0) for period in periods], accounts=[]
    )
    survival_df = tenure_survival(spark, data_dir).selectExpr(
        "tenure_days", "n_at_risk", "round(survival, 9)"
    )
    assert collect_sorted_rows(survival_df) == [
        (10, 4, 0.75),
        (15, 3, 0.75),
        (30, 2, 0.375),
        (40, 1, 0.375),
    ]


def test_mrr_ledger_bridge_and_cohort_retention_cover_all_movement_types(
    spark, tmp_path
):
    subscriptions = [
        (1, day(1, 10), day(2, 10), 10.005),
        (1, day(2, 10), day(3, 31), 10.01),
        (1, day(2, 1), day(2, 29), 5.0),
    ]
    subscriptions += [
        (1, day(4, 30), None, None),
        (1, day(1, 5), day(1, 5), 7.0),
        (2, day(1, 2), day(1, 3), 0.0),
    ]
    data_dir = write_tables(tmp_path, subscriptions=subscriptions)
    ws = Workspace(spark, str(tmp_path / "out"))

    assert collect_sorted_rows(
        mrr_movement_ledger(
            spark, data_dir, output_dir=ws.root, closing_date=day(4, 30)
        )
    ) == [
        (1, day(1, 10), "new", 0, 10.01, 10.01),
        (1, day(2, 1), "upgrade", 10.01, 15.01, 5),
        (1, day(2, 29), "downsell", 15.01, 10.01, -5),
        (1, day(3, 31), "churn", 10.01, 0, -10.01),
        (1, day(4, 30), "reactivation", 0, 0, 0),
        (2, day(1, 2), "new", 0, 0, 0),
        (2, day(1, 3), "churn", 0, 0, 0),
    ]
    assert [
        list(map(float, row[2:])) for row in collect_sorted_rows(ws.read("mrr_bridge"))
    ] == [
        [0, 10.01, 0, 0, 0, 0, 10.01, 10.01],
        [10.01, 0, 0, 5, -5, 0, 10.01, 10.01],
        [10.01, 0, 0, 0, 0, -10.01, 0, 0],
        [0] * 8,
    ]
    assert collect_sorted_rows(
        signup_cohort_retention(spark, data_dir, last_month=day(4, 1))
    ) == [
        (day(1, 1), 0, day(1, 31), 2, 1, 0.5, 10.005, 1),
        (day(1, 1), 1, day(2, 29), 2, 1, 0.5, 10.01, 10.01 / 10.005),
        (day(1, 1), 2, day(3, 31), 2, 0, 0, 0, 0),
        (day(1, 1), 3, day(4, 30), 2, 1, 0.5, 0, 0),
    ]


def test_event_audit_reports_each_issue_type_and_days_without_events(spark, tmp_path):
    events = [
        (1, midnight(3, 1), event_type, day(3, received_day))
        for event_type, received_day in [(None, 2), (None, 1), (9, 1)]
    ]
    events += [
        (2, midnight(3, 2) - ONE_MICROSECOND, 9, day(2, 29)),
        (1, midnight(3, 3), 9, day(3, 3)),
    ]
    lookup_tables = {
        "accounts": [(1, None, None, None)],
        "subscriptions": [(1, day(3, 1), day(3, 3), 1.0)] * 2,
    }
    assert collect_sorted_rows(
        event_log_audit(
            spark,
            write_tables(
                tmp_path, event_types=[], account_events=events, **lookup_tables
            ),
        )
    ) == [
        (day(3, 1), "-na-", 4, 2, 3, 1, 1, 1, 1, 1),
        (day(3, 2), "-na-", 0, 0, 0, 0, 0, 0, 0, 0),
        (day(3, 3), "-na-", 1, 1, 1, 0, 0, 0, 0, 1),
    ]


def test_drift_report_covers_numeric_and_categorical_features(spark, tmp_path):
    baseline_rows = make_history_rows(
        like_per_month=[1, 1, 2, 2], channel=["a", "a", "a", None]
    )
    current_rows = make_history_rows(
        like_per_month=[0, 1.5, 2, 2], channel=["a", "a", "a", "A"]
    )
    report_df = population_drift_report(
        spark,
        write_tables(
            tmp_path, churn_history=baseline_rows, current_customers=current_rows
        ),
    )
    drift_by_feature = {row.feature: row[1:] for row in report_df.collect()}
    assert drift_by_feature["like_per_month"] == (
        pytest.approx(0.274653, abs=1e-6),
        0.25,
        1,
        0,
        0,
    )
    assert drift_by_feature["channel"] == (
        pytest.approx(3.910458, abs=1e-6),
        None,
        1,
        1,
        0,
    )
    assert drift_by_feature["customer_age"] == (0, None, 0, 4, 4)


def test_risk_deciles_break_ties_by_account_id(spark, tmp_path):
    scores = [(2, 0, None, 0.5), (1, 1, 10.0, 0.5), (3, 1, 20.0, 0.25)]
    rows = [
        (account_id, day(5, 1), label, None, mrr, 0, 0, "m", risk)
        for account_id, label, mrr, risk in scores
    ]
    deciles_df = risk_calibration(spark, write_tables(tmp_path, risk_scores=rows))
    actual_df = deciles_df.select(
        "risk_decile",
        "n_churn",
        "brier_score",
        "expected_revenue_loss",
        "actual_revenue_loss",
    )
    assert collect_sorted_rows(actual_df) == [
        (1, 1, 0.25, 5, 10),
        (4, 0, 0.25, 0, 0),
        (7, 1, 0.5625, 5, 20),
    ]
