"""Batch scoring of all active accounts, with features computed directly from the source tables."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.defaults import AS_OF, TEST_START
from holdfast.functions.dates import active_on
from holdfast.functions.sql import first_failed_rule, named_columns
from holdfast.functions.text import UNKNOWN_COUNTRY
from holdfast.models.boosting import BoostingSpec
from holdfast.models.registry import (
    Model,
    load_model_with_notes,
    save_model,
    with_churn_probability,
)
from holdfast.operators.quality import require_equal_counts
from holdfast.operators.requests import risk_columns
from holdfast.operators.targeting import HIGH_PRIORITY, compute_priority_threshold
from holdfast.operators.training_table import (
    build_subscriber_features,
    with_engagement_features,
)
from holdfast.plans.datasets.training import (
    modeling_dataset_build,
    training_dataset_build,
)
from holdfast.plans.modeling.experiment import BOOSTING, Experiment
from holdfast.sources.tables import read_events, read_table
from holdfast.sources.workspace import Workspace

ACCOUNT_MODEL_NAME = "active_customers"

_REQUIRED_VALUE_CHECKS = {
    "missing_channel": "channel IS NOT NULL",
    "missing_age": "customer_age IS NOT NULL",
}


def active_customer_scoring(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    model_dir: str | None = None,
    as_of: date = AS_OF,
    test_start: date = TEST_START,
    n_trees: int = BOOSTING.n_trees,
    max_bins: int = BOOSTING.max_bins,
) -> DataFrame:
    """Compute churn probability, revenue at risk and priority for every account active on `as_of`.

    Loads the model this job saved in `model_dir`, which defaults to the output directory. If `model_dir` is unset
    and no model exists, first trains the boosted model without plan features on the stored observations. Writes
    the table `active_scores/<date>` and the export `active_priority/<date>`, so a rerun overwrites only its own date.
    Accounts with a missing channel or age get a null probability.
    """
    workspace = Workspace(spark, output_dir)
    if model_dir is None and not workspace.has(f"models/{ACCOUNT_MODEL_NAME}"):
        _train_and_save_model(
            workspace,
            data_dir,
            test_start,
            replace(BOOSTING, n_trees=n_trees, max_bins=max_bins),
        )
    model, metadata = load_model_with_notes(
        Workspace(spark, model_dir or workspace.root), ACCOUNT_MODEL_NAME
    )

    subscriptions = read_table(spark, data_dir, "subscriptions")
    accounts = read_table(spark, data_dir, "accounts")
    features = build_subscriber_features(
        subscriptions, accounts, *read_events(spark, data_dir), as_of
    )
    scores = workspace.replace(
        f"active_scores/{as_of}", _scored(features, model, metadata["threshold"])
    )

    outcome_columns = named_columns(
        outcome=f"coalesce({first_failed_rule(_REQUIRED_VALUE_CHECKS)}, 'scored')"
    )
    outcome_counts = dict(scores.groupBy(*outcome_columns).count().collect())
    (n_active,) = (
        subscriptions.filter(active_on(as_of))
        .selectExpr("count(DISTINCT account_id)")
        .first()
    )
    workspace.report(
        f"active_scores/{as_of}",
        require_equal_counts(active=n_active, rows=sum(outcome_counts.values()))
        | outcome_counts,
    )
    high_priority_df = scores.filter(F.col("risk_level") == HIGH_PRIORITY)
    workspace.export_csv(
        f"active_priority/{as_of}",
        high_priority_df,
        [F.desc("revenue_at_risk"), "account_id"],
    )
    return scores


def _train_and_save_model(
    workspace: Workspace, data_dir: str, test_start: date, boosting_spec: BoostingSpec
) -> None:
    training_dataset_build(workspace.spark, data_dir, output_dir=workspace.root)
    experiment = Experiment(
        workspace,
        modeling_dataset_build(
            workspace.spark, workspace.root, output_dir=workspace.root
        ),
        test_start,
    )
    models = experiment.fit(["boosted_core"], boosting_spec)
    threshold = compute_priority_threshold(
        experiment.evaluate(models).predictions("boosted_core")
    )
    save_model(
        workspace, ACCOUNT_MODEL_NAME, models["boosted_core"], threshold=threshold
    )


def _scored(features: DataFrame, model: Model, threshold: float) -> DataFrame:
    """Score accounts, filling nulls because the model rejects them, then null out predictions for incomplete rows."""
    flagged_df = features.selectExpr(
        "struct(*) AS given",
        "*",
        f"{' AND '.join(_REQUIRED_VALUE_CHECKS.values())} AS is_complete",
    )
    input_df = with_engagement_features(
        flagged_df.fillna({"country": UNKNOWN_COUNTRY, "customer_age": 0})
    )
    scored_df = with_churn_probability(input_df, model)
    masked_df = scored_df.selectExpr(
        "given.*", "IF(is_complete, churn_probability, NULL) AS churn_probability"
    )
    return masked_df.select("*", *risk_columns(threshold))
