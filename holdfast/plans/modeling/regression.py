"""Sparse logistic regression of retention on metric groups, used to both explain and forecast churn.

The target is retention rather than churn, so a positive weight indicates a desirable behavior.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.columns import LABELLED_KEY, OBSERVATION_KEY
from holdfast.defaults import AS_OF, C_VALUES, FIRST_OBSERVATION, TARGET_PCT
from holdfast.errors import DataError
from holdfast.functions.sql import named_columns
from holdfast.models.grouping import MetricGroups
from holdfast.models.logistic import LogisticModel, LogisticSpec, fit_logistic
from holdfast.models.registry import predict_with_models, with_churn_probability
from holdfast.operators.ranking_quality import ranking_quality
from holdfast.operators.stored_metrics import DERIVED_METRICS, compute_derived_metrics
from holdfast.plans.datasets.wide import (
    build_customers_from_metrics,
    build_history_from_metrics,
)
from holdfast.plans.modeling.forecaster import Forecaster
from holdfast.plans.preparation.current import get_scorable_customers
from holdfast.plans.preparation.history import GroupedHistory
from holdfast.runtime.small import create_small_df
from holdfast.sources.metric_store import STORE_COMMITS_PATH, MetricStore
from holdfast.sources.resumable import ResumableRun
from holdfast.sources.tables import read_table
from holdfast.sources.workspace import Workspace

RETENTION_MODEL_NAME = "retention"

_SUMMARY_SCHEMA = (
    "term string, weight double, retain_impact double, group_metrics string"
)
_PROBABILITY_EXPRS = (
    "churn_probability AS churn_prob",
    "1 - churn_probability AS retain_prob",
)


def retention_regression(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    c_value: float = 1.0,
) -> DataFrame:
    """Return each metric group's weight and the change in retention probability for a one standard deviation increase.

    Saves the scaler, groups and model, and writes the summary and per-observation probabilities.
    """
    workspace = Workspace(spark, output_dir)
    history, models = _fit_and_save(
        workspace,
        read_table(spark, data_dir, "churn_history"),
        {RETENTION_MODEL_NAME: c_value},
    )
    scored_df = with_churn_probability(history.model_rows, models[RETENTION_MODEL_NAME])
    workspace.replace(
        "retention_predictions",
        scored_df.selectExpr(*LABELLED_KEY, *_PROBABILITY_EXPRS),
    )
    summary = create_small_df(
        spark,
        _build_summary_rows(models[RETENTION_MODEL_NAME], history.groups),
        _SUMMARY_SCHEMA,
    )
    workspace.export_csv("retention_summary", summary, [F.desc("weight"), "term"])
    return summary


def retention_predictions(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Return churn and retention probabilities alongside the actual label for each historical observation.

    Observations that cannot be scored get null probabilities, with the invalid metric named in `rejected_for`.
    """
    forecaster = _load_or_fit_forecaster(spark, data_dir, model_dir)
    scored_df = forecaster.score(
        read_table(spark, data_dir, "churn_history"), LABELLED_KEY
    )
    return scored_df.selectExpr(*LABELLED_KEY, *_PROBABILITY_EXPRS, "rejected_for")


def regression_strength_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    c_values: Sequence[float] = C_VALUES,
) -> DataFrame:
    """Return the weights at each regularization strength, to identify the most important groups.

    Saves one model per C value as `retention_<c_index>`, and writes their summaries and predictions.
    """
    workspace = Workspace(spark, output_dir)
    c_by_model = {
        f"{RETENTION_MODEL_NAME}_{index}": float(c_value)
        for index, c_value in enumerate(c_values, start=1)
    }
    history, models = _fit_and_save(
        workspace, read_table(spark, data_dir, "churn_history"), c_by_model
    )
    predictions = predict_with_models(history.model_rows, models, LABELLED_KEY)
    workspace.replace(
        "sweep_predictions",
        predictions.selectExpr(*LABELLED_KEY, *_PROBABILITY_EXPRS, "model_name"),
    )
    records = [
        (index, c_by_model[name], *term, model.n_weights)
        for index, (name, model) in enumerate(models.items(), start=1)
        for term in _build_summary_rows(model, history.groups)
    ]
    summaries = create_small_df(
        spark, records, f"c_index int, c_value double, {_SUMMARY_SCHEMA}, n_weights int"
    )
    workspace.export_csv(
        "sweep_summaries", summaries, ["c_index", F.desc("weight"), "term"]
    )
    return summaries.drop("retain_impact", "group_metrics")


def saved_model_evaluation(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    top_pct: int = TARGET_PCT,
) -> DataFrame:
    """Compute ROC AUC and lift at `top_pct` for the retention model in `model_dir`, fitting a new one if unset."""
    history = read_table(spark, data_dir, "churn_history")
    scored_df = (
        _load_or_fit_forecaster(spark, data_dir, model_dir)
        .score(history, ["is_churn"])
        .filter("churn_probability IS NOT NULL")
    )
    _require_both_classes(scored_df)
    predictions = scored_df.withColumn("model_name", F.lit(RETENTION_MODEL_NAME))
    return ranking_quality(predictions, ["model_name"], top_pct).selectExpr(
        "n_rows AS n_observations",
        "n_churn",
        "n_churn / n_rows AS overall_churn_rate",
        "roc_auc",
        "top_n",
        "top_churners",
        "top_churners / top_n AS top_churn_rate",
        "threshold",
        "lift",
    )


def current_churn_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    model_dir: str | None = None,
    model_name: str = RETENTION_MODEL_NAME,
    strict: bool = False,
) -> DataFrame:
    """Predict each current customer's churn probability with the model in `model_dir`, fitting a new one if unset.

    `model_name` can also refer to a model from the regularization sweep, or to `tuned_boosted` from the grid search.
    """
    workspace = Workspace(spark, output_dir)
    forecaster = _load_or_fit_forecaster(spark, data_dir, model_dir, model_name)
    scored_df = forecaster.score(
        get_scorable_customers(workspace, data_dir, forecaster.scaler, strict),
        OBSERVATION_KEY,
    )
    return workspace.replace(
        "current_forecast", scored_df.selectExpr(*OBSERVATION_KEY, *_PROBABILITY_EXPRS)
    )


def customer_risk_reasons(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    model_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Compute each metric group's contribution to each current customer's churn probability.

    A group's impact is the customer's churn probability minus the probability with only that group set to its
    mean. Uses the regression model in `model_dir`, fitting a new one if unset.
    """
    workspace = Workspace(spark, output_dir)
    forecaster = _load_or_fit_forecaster(spark, data_dir, model_dir)
    return forecaster.reasons(
        get_scorable_customers(workspace, data_dir, forecaster.scaler, strict),
        ["account_id"],
    )


def store_to_churn_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    first: date = FIRST_OBSERVATION,
    as_of: date = AS_OF,
    c_value: float = 1.0,
) -> DataFrame:
    """Run the end-to-end pipeline from the metric store and stored labels to a churn forecast per current customer.

    Adds ratio and trend metrics to a copy of the store, builds the labelled and current datasets, fits the retention
    regression on the former and scores the latter. Customers that cannot be scored get null probabilities, with the
    invalid metric named in `rejected_for`. An interrupted run resumes after its last completed step.
    """
    workspace = Workspace(spark, output_dir)
    run = ResumableRun(
        workspace,
        "store_to_churn_forecast",
        data_dir=data_dir,
        first=first,
        as_of=as_of,
        c_value=c_value,
    )

    def derive_metrics() -> None:
        store_copy = MetricStore.copy_of(workspace, data_dir, fresh=True)
        store_copy.load(
            compute_derived_metrics(store_copy.values(), store_copy.names),
            DERIVED_METRICS,
        )

    run.step("metrics", [STORE_COMMITS_PATH], derive_metrics)
    store = MetricStore.copy_of(workspace, data_dir)
    history = run.table(
        "churn_history",
        lambda: build_history_from_metrics(
            store.values(), store.names, data_dir, first, as_of
        ),
    )
    customers = run.table(
        "current_customers",
        lambda: build_customers_from_metrics(store.values(), store.names, data_dir),
    )
    run.step(
        "model",
        [f"models/{RETENTION_MODEL_NAME}"],
        lambda: _fit_and_save(workspace, history, {RETENTION_MODEL_NAME: c_value}),
    )
    scored_df = Forecaster.load(workspace, RETENTION_MODEL_NAME).score(
        customers, OBSERVATION_KEY
    )
    forecast = workspace.replace(
        "current_forecast",
        scored_df.selectExpr(*OBSERVATION_KEY, *_PROBABILITY_EXPRS, "rejected_for"),
    )
    run.finish()
    return forecast


def _fit_and_save(
    workspace: Workspace, dataset: DataFrame, c_by_model: dict[str, float]
) -> tuple[GroupedHistory, dict[str, LogisticModel]]:
    history = GroupedHistory.fit(dataset)
    specs = [LogisticSpec(c_value) for c_value in c_by_model.values()]
    train_df = history.model_rows
    n_rows = _require_both_classes(train_df)
    workspace.report(
        "regression_rows",
        {"used": n_rows, "left_out_for_missing_values": history.rows.count() - n_rows},
    )
    models = dict(
        zip(
            c_by_model, fit_logistic(train_df, history.groups.names, specs, "retention")
        )
    )
    history.save(workspace)
    for name, model in models.items():
        Forecaster(history.scaler, history.groups, model).save(
            workspace, name, c_value=c_by_model[name]
        )
    return history, models


def _load_or_fit_forecaster(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None,
    name: str = RETENTION_MODEL_NAME,
) -> Forecaster:
    model_workspace = Workspace(spark, model_dir)
    if model_dir is None:
        _fit_and_save(
            model_workspace,
            read_table(spark, data_dir, "churn_history"),
            {RETENTION_MODEL_NAME: 1.0},
        )
    return Forecaster.load(model_workspace, name)


def _require_both_classes(df: DataFrame) -> int:
    """Return the row count, or raise `DataError` unless both classes are present."""
    n_rows, n_churn = df.agg(
        *named_columns(n_rows="count(*)", n_churn="count_if(is_churn)")
    ).first()
    if not 0 < n_churn < n_rows:
        raise DataError(
            f"Both classes must occur, but {n_churn} of {n_rows} rows are churned"
        )
    return n_rows


def _build_summary_rows(
    model: LogisticModel, groups: MetricGroups
) -> list[tuple[str, float, float, str]]:
    baseline, impacts = model.impacts()
    terms = [
        (name, weight, impacts[name], groups.members[name])
        for name, weight in model.weights.items()
    ]
    return [*terms, ("offset", model.intercept, baseline, "(baseline)")]
