"""Test that approximations stay within their error bounds, including for tightly clustered and tied values."""

from datetime import date

import numpy as np
import pyarrow as pa
import pytest

from holdfast.columns import NUMERIC_COLUMNS
from holdfast.functions.dates import Schedule
from holdfast.operators.event_metrics import approx_rolling_accounts
from holdfast.operators.ranking_quality import approx_quality, ranking_quality
from holdfast.operators.rolling import RollingWindows
from holdfast.operators.targeting import compute_approx_thresholds
from holdfast.plans.exploration.profiles import approx_dataset_quantiles
from holdfast.plans.metrics.behavior import approx_active_accounts
from holdfast.plans.targeting.quality import approx_ranking_quality
from holdfast.plans.targeting.retention import approx_risk_threshold
from holdfast.sql_definitions import load_sql
from tests.support import collect_sorted_rows, run_sql


def rank_error(values: np.ndarray, estimate: float, target_rank: float) -> float:
    """Return the distance from the target rank to the nearest rank of the estimate in the sorted values."""
    assert estimate in values
    min_rank = (values < estimate).sum() + 1
    max_rank = (values <= estimate).sum()
    return max(min_rank - target_rank, target_rank - max_rank, 0)


def assert_close_quality(estimates: list[dict], exact: list[dict]) -> None:
    exact_by_model = {row["model_name"]: row for row in exact}
    assert len(estimates) == len(exact)
    for row in estimates:
        expected = exact_by_model[row["model_name"]]
        assert (row["n_rows"], row["n_churn"]) == (
            expected["n_rows"],
            expected["n_churn"],
        )
        assert row["roc_auc"] == pytest.approx(expected["roc_auc"], abs=0.001)
        assert row["pr_auc"] == pytest.approx(expected["pr_auc"], abs=0.006)


def assert_valid_thresholds(thresholds: list, predictions: pa.Table) -> None:
    by_model = predictions.to_pandas().groupby("model_name")
    assert len(thresholds) == by_model.ngroups
    for row in thresholds:
        model_pdf = by_model.get_group(row.model_name)
        selected_pdf = model_pdf[model_pdf.churn_probability >= row.threshold]
        assert (row.n_rows, row.target_rows) == (
            len(model_pdf),
            -(-len(model_pdf) // 10),
        )
        assert (
            rank_error(
                -model_pdf.churn_probability.to_numpy(), -row.threshold, row.target_rows
            )
            <= 0.001 * len(model_pdf) + 1
        )
        assert (row.selected_rows, row.selected_churners) == (
            len(selected_pdf),
            selected_pdf.is_churn.sum(),
        )
        assert row.selected_revenue_at_risk == pytest.approx(
            (selected_pdf.churn_probability * selected_pdf.current_mrr).sum()
        )


@pytest.fixture(scope="module")
def bunched_predictions(spark):
    distributions_expr = """stack(4, 'even', risk, 'bunched', 0.5 + risk * 1e-11, 'tiny', pow(risk, 40),
                         'plateau', IF(risk BETWEEN 0.3 AND 0.95, 0.5, risk)) AS (model_name, churn_probability)"""
    random_df = spark.range(80_000, numPartitions=8).selectExpr(
        "rand(1) AS risk", "rand(20) AS luck"
    )
    return random_df.selectExpr(
        distributions_expr,
        "int(luck < risk * risk / 2 AND risk < 0.99) AS is_churn",
        "10D AS current_mrr",
    )


def test_approx_quality_is_within_tolerance_for_clustered_probabilities(
    bunched_predictions,
):
    approx_df, exact_df = (
        quality_fn(bunched_predictions, ["model_name"])
        for quality_fn in (approx_quality, ranking_quality)
    )
    assert_close_quality(
        approx_df.toArrow().to_pylist(), exact_df.toArrow().to_pylist()
    )


def test_risk_thresholds_approximate_top_decile(
    spark, awkward_data, bunched_predictions
):
    risk_scores = run_sql(awkward_data, "FROM risk_scores")
    assert_valid_thresholds(
        approx_risk_threshold(spark, awkward_data).collect(), risk_scores
    )
    assert_valid_thresholds(
        compute_approx_thresholds(bunched_predictions).collect(),
        bunched_predictions.toArrow(),
    )


def test_approx_quantiles_are_within_rank_error_bound(spark, sample_data):
    history = run_sql(sample_data, "FROM churn_history")
    quantiles = approx_dataset_quantiles(spark, sample_data).collect()
    assert len(quantiles) == 5 * len(NUMERIC_COLUMNS)
    for row in quantiles:
        values = history[row.metric].drop_null().to_numpy()
        assert row.n_values == len(values)
        assert (
            rank_error(values, row.estimate, len(values) * row.pct / 100)
            <= 0.001 * len(values) + 1
        )


def test_approx_active_accounts_are_within_five_percent(spark, sample_data):
    exact = run_sql(
        sample_data,
        f"""SELECT metric_date, event_type_name, count(*), count(DISTINCT account_id)
            FROM ({load_sql("events_by_metric_week")}) GROUP BY ALL ORDER BY ALL""",
    )
    for actual, expected in zip(
        collect_sorted_rows(approx_active_accounts(spark, sample_data)),
        exact.to_pylist(),
        strict=True,
    ):
        *key_and_count, n_accounts = expected.values()
        assert actual == (*key_and_count, pytest.approx(n_accounts, rel=0.05, abs=2))


def test_distinct_count_estimate_is_invariant_to_duplicates_and_row_order(spark):
    cardinalities = [300, 1_400, 2_500, 9_000, 70_000]
    events_df = (
        spark.range(max(cardinalities), numPartitions=1)
        .selectExpr(
            "id AS account_id",
            f"explode(array({', '.join(map(str, cardinalities))})) AS event_type_id",
        )
        .where("account_id < event_type_id")
        .selectExpr(
            "*",
            "TIMESTAMP_NTZ'2020-02-01' + make_dt_interval(account_id % 9) AS event_time",
        )
    )
    windows = RollingWindows(Schedule(date(2020, 2, 2), date(2020, 2, 16)), 28)

    baseline = collect_sorted_rows(approx_rolling_accounts(events_df, windows))
    with_duplicates = collect_sorted_rows(
        approx_rolling_accounts(events_df.union(events_df).repartition(7), windows)
    )

    assert with_duplicates == [
        (metric_date, event_type, 2 * n_events, estimate)
        for metric_date, event_type, n_events, estimate in baseline
    ]
    assert [estimate for *_, estimate in baseline] == pytest.approx(
        [n_events for *_, n_events, _ in baseline], rel=0.03
    )
