"""Tests that logistic regression converges to the optimum and that its jobs report correct evaluation metrics."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from holdfast.errors import DataError
from holdfast.models.classifier import fit_ridge_logistic
from holdfast.models.encoding import FeatureEncoding
from holdfast.models.logistic import LogisticSpec, expit, fit_logistic
from holdfast.models.registry import load_model, with_churn_probability
from holdfast.plans.modeling.regression import (
    current_churn_forecast,
    customer_risk_reasons,
    regression_strength_sweep,
    retention_predictions,
    retention_regression,
    saved_model_evaluation,
    store_to_churn_forecast,
)
from holdfast.runtime.small import create_small_df
from holdfast.sources.workspace import Workspace
from holdfast.sql_definitions import load_sql
from tests.support import (
    assert_same_rows,
    reference_roc_auc,
    collect_sorted_rows,
    run_sql,
    write_tables,
)


def fit_reference_l1_model(
    features: pd.DataFrame, labels: pd.Series, c_value: float
) -> np.ndarray:
    """Fit the intercept and weights by proximal gradient descent, which is slow but independent of the library's solver."""
    design_matrix = np.column_stack([np.ones(len(features)), features])
    labels = np.asarray(labels, float)
    step_size = 4 / np.linalg.norm(design_matrix, 2) ** 2
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(3_000):
        weights -= (
            step_size * design_matrix.T @ (expit(design_matrix @ weights) - labels)
        )
        weights[1:] -= np.clip(weights[1:], -step_size / c_value, step_size / c_value)
    return weights


def compute_log_odds(weights: np.ndarray, features: pd.DataFrame) -> pd.Series:
    return weights[0] + features @ weights[1:]


@pytest.fixture(scope="module")
def history(sample_data) -> pd.DataFrame:
    scores = run_sql(sample_data, load_sql("grouped_scores_prepare")).to_pandas()
    key_columns = ["account_id", "observation_date", "is_churn"]
    return (
        scores.pivot(index=key_columns, columns="group_name", values="group_score")
        .dropna()
        .reset_index()
    )


def test_retention_model_matches_reference_before_and_after_reload(
    spark, sample_data, history, tmp_path
):
    ws = Workspace(spark, str(tmp_path))
    features = history.filter(like="group_")
    ref_weights = fit_reference_l1_model(features, ~history.is_churn, 1.0)

    summary = (
        retention_regression(spark, sample_data, output_dir=ws.root)
        .toPandas()
        .set_index("term")
    )
    assert list(summary.weight[["offset", *features]]) == pytest.approx(
        ref_weights, abs=1e-5
    )
    expected_impacts = [
        expit(ref_weights[0]),
        *(expit(ref_weights[0] + ref_weights[1:]) - expit(ref_weights[0])),
    ]
    assert list(summary.retain_impact[["offset", *features]]) == pytest.approx(
        expected_impacts, abs=1e-5
    )
    assert ws.load("reports/regression_rows")["used"] == len(history)

    predictions = (
        ws.read("retention_predictions")
        .toPandas()
        .sort_values("churn_prob", ascending=False)
    )
    assert np.allclose(predictions.churn_prob + predictions.retain_prob, 1)
    evaluation = saved_model_evaluation(spark, sample_data, model_dir=ws.root).first()
    top_decile = predictions.head(-(-len(history) // 10))
    assert evaluation.roc_auc == pytest.approx(
        reference_roc_auc(predictions.is_churn, predictions.churn_prob), abs=1e-12
    )
    assert (evaluation.top_n, evaluation.top_churners) == (
        len(top_decile),
        top_decile.is_churn.sum(),
    )
    assert evaluation.threshold == top_decile.churn_prob.min()
    assert evaluation.lift == pytest.approx(
        top_decile.is_churn.mean() / history.is_churn.mean()
    )

    segments = run_sql(sample_data, load_sql("current_segment_table")).to_pandas()
    current = segments.pivot(
        index="account_id", columns="group_name", values="group_score"
    )
    forecast = (
        current_churn_forecast(spark, sample_data, model_dir=ws.root)
        .toPandas()
        .sort_values("account_id")
    )
    assert list(forecast.account_id) == list(current.index)
    assert list(forecast.retain_prob) == pytest.approx(
        list(expit(compute_log_odds(ref_weights, current))), abs=1e-5
    )

    reasons = customer_risk_reasons(spark, sample_data, model_dir=ws.root).toPandas()
    reasons = reasons.assign(number=reasons.group_name.str[6:].astype(int)).sort_values(
        ["account_id", "number"]
    )
    for name, group_rows in reasons.groupby("group_name"):
        churn_delta = expit(
            compute_log_odds(ref_weights, current.assign(**{name: 0}))
        ) - expit(compute_log_odds(ref_weights, current))
        assert list(group_rows.churn_impact) == pytest.approx(
            list(churn_delta), abs=1e-5
        )
        assert list(group_rows.group_score) == pytest.approx(list(current[name]))
        assert list(group_rows.churn_prob) == list(forecast.churn_prob)
        assert set(group_rows.group_metrics) == {summary.group_metrics[name]}
        assert summary.weight[name] or not group_rows.churn_impact.any()
    assert list(reasons.reason_rank) == list(
        reasons.groupby("account_id").churn_impact.rank("first", ascending=False)
    )
    with pytest.raises(DataError, match="group_1"):
        with_churn_probability(spark.range(1), load_model(ws, "retention"))


def test_saved_model_reproduces_historical_predictions(spark, tiny_data, tmp_path):
    ws = Workspace(spark, str(tmp_path))
    retention_regression(spark, tiny_data, output_dir=ws.root)
    rescored_df = retention_predictions(spark, tiny_data, model_dir=ws.root)
    scored_df = rescored_df.where("rejected_for IS NULL").drop("rejected_for")
    assert collect_sorted_rows(scored_df) == collect_sorted_rows(
        ws.read("retention_predictions")
    )
    null_age_sql = "SELECT account_id, observation_date, is_churn FROM churn_history WHERE customer_age IS NULL ORDER BY ALL"
    expected_rejected = [
        (*key.values(), None, None, "customer_age")
        for key in run_sql(tiny_data, null_age_sql).to_pylist()
    ]
    assert (
        expected_rejected
        and collect_sorted_rows(rescored_df.where("rejected_for IS NOT NULL"))
        == expected_rejected
    )


def test_metric_store_forecast_includes_all_customers_and_derived_metrics(
    spark, sample_data, tmp_path
):
    derived_sql = f"SELECT *, 1000 + dense_rank() OVER (ORDER BY metric_name) AS id FROM ({load_sql('derived_metric_load')})"
    with_ids_sql = f"""
        SELECT account_id, metric_time, metric_value, metric_name, coalesce(n.metric_name_id, id) AS metric_name_id
        FROM ({derived_sql}) LEFT JOIN metric_names n USING (metric_name)"""
    queries = {
        name: f"FROM {name}" for name in ("accounts", "subscriptions", "observations")
    } | {
        "metric_values": f"FROM metric_values UNION ALL BY NAME {with_ids_sql}",
        "metric_names": f"FROM metric_names UNION SELECT metric_name_id, metric_name FROM ({with_ids_sql})",
    }
    inputs = {
        name: run_sql(sample_data, query).to_pylist() for name, query in queries.items()
    }
    store_dir = write_tables(tmp_path / "store", **inputs)
    export_jobs = {
        "churn_history": "historical_dataset_export",
        "current_customers": "current_demographic_export",
    }
    tables = {
        name: run_sql(store_dir, load_sql(job)).to_pylist()
        for name, job in export_jobs.items()
    }
    expected = current_churn_forecast(
        spark, write_tables(tmp_path / "exported", **tables)
    ).toArrow()

    forecast_df = store_to_churn_forecast(spark, sample_data)

    assert (
        0 < expected.num_rows < forecast_df.count() == len(tables["current_customers"])
    )
    assert_same_rows(
        forecast_df.where("rejected_for IS NULL").drop("rejected_for").toArrow(),
        expected,
    )


def test_stronger_l1_regularization_sets_weights_to_exactly_zero(
    spark, sample_data, history, tmp_path
):
    ws = Workspace(spark, str(tmp_path))
    features = history.filter(like="group_")

    sweep = regression_strength_sweep(spark, sample_data, output_dir=ws.root).toPandas()

    for (c_index, c_value, n_weights), terms in sweep.groupby(
        ["c_index", "c_value", "n_weights"]
    ):
        ref_weights = fit_reference_l1_model(features, ~history.is_churn, c_value)
        weights = terms.set_index("term").weight
        assert list(weights[["offset", *features]]) == pytest.approx(
            ref_weights, abs=1e-5
        )
        assert (
            n_weights
            == np.count_nonzero(ref_weights[1:])
            == load_model(ws, f"retention_{c_index}").n_weights
        )
    assert ws.read("sweep_predictions").count() == 9 * len(history)


def compute_fold_metrics(history: pd.DataFrame, c_value: float) -> pd.DataFrame:
    fold_metrics = []
    for test_dates in np.array_split(sorted(set(history.observation_date))[1:], 5):
        train = history[history.observation_date < test_dates[0]]
        test = history[history.observation_date.isin(test_dates)]
        auc = lift = np.nan
        if train.is_churn.nunique() == 2:
            ref_weights = fit_reference_l1_model(
                train.filter(like="group_"), train.is_churn, c_value
            )
            log_odds = compute_log_odds(ref_weights, test.filter(like="group_"))
            auc = reference_roc_auc(test.is_churn, log_odds)
            lift = (
                test.is_churn[log_odds.nlargest(-(-len(test) // 10)).index].mean()
                / test.is_churn.mean()
            )
        fold_metrics.append(
            (
                len(train),
                train.is_churn.sum(),
                len(test),
                test.is_churn.sum(),
                auc,
                lift,
            )
        )
    return pd.DataFrame(
        fold_metrics,
        columns=[
            "train_rows",
            "train_churns",
            "test_rows",
            "test_churns",
            "roc_auc",
            "lift",
        ],
    )


@pytest.mark.parametrize("penalty", ["l1", "l2"])
def test_fit_converges_with_separable_classes_duplicate_features_and_outliers(
    spark, penalty
):
    values = [-900.0, -2.0, -1.0, 1.0, 2.0, 3.0]
    df = create_small_df(
        spark,
        [(1, date(2020, 1, 1), value > 0, value, value, 0.0) for value in values],
        "account_id long, observation_date date, is_churn boolean, a double, twin double, flat double",
    )
    if penalty == "l1":
        (model,) = fit_logistic(df, ["a", "twin", "flat"], [LogisticSpec(100.0)])
        assert model.weights["flat"] == 0
    else:
        model = fit_ridge_logistic(
            df, FeatureEncoding.unchanged(["a", "twin", "flat"]), 100.0
        )
        assert model.fitted.coefficients[2] == 0
    probabilities = [
        row.churn_probability for row in with_churn_probability(df, model).collect()
    ]
    assert probabilities == pytest.approx([0, 0, 0, 1, 1, 1], abs=0.05)
