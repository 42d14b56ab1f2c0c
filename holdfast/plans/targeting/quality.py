"""Evaluation of each model's stored test predictions. Churn is rare, so most metrics measure ranking quality."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from holdfast.defaults import BUDGETS
from holdfast.operators.ranking_quality import (
    approx_quality,
    curve_points,
    ranking_quality,
    with_best_flag,
)
from holdfast.operators.targeting import (
    MODEL_KEY,
    compute_budget_lift,
    compute_calibration,
)
from holdfast.runtime.scratch import materialize
from holdfast.sources.tables import read_table
from holdfast.sources.workspace import Workspace


def model_comparison(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Compute exact ROC AUC and average precision per model, and flag the best model by average precision."""
    quality_df = ranking_quality(read_table(spark, data_dir, "risk_scores"), MODEL_KEY)
    metrics_df = materialize(
        quality_df.select("model_name", "n_rows", "n_churn", "roc_auc", "pr_auc")
    )
    comparison_df = with_best_flag(metrics_df, "pr_auc", MODEL_KEY, "is_best")
    return Workspace(spark, output_dir).replace("model_comparison", comparison_df)


def roc_pr_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all points on each model's ROC and precision-recall curves, for choosing an operating point."""
    return curve_points(read_table(spark, data_dir, "risk_scores"), MODEL_KEY)


def top_fraction_lift(
    spark: SparkSession, data_dir: str, *, percents: Sequence[int] = BUDGETS
) -> DataFrame:
    """Compute each model's precision, recall and lift for the top `percents` by risk (default 5%, 10% and 20%)."""
    return compute_budget_lift(read_table(spark, data_dir, "risk_scores"), percents)


def risk_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check calibration by comparing predicted probabilities and revenue at risk with actual outcomes per decile."""
    return compute_calibration(read_table(spark, data_dir, "risk_scores"))


def approx_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ROC AUC and average precision without a sort, for monitoring predictions at scale."""
    return approx_quality(read_table(spark, data_dir, "risk_scores"), MODEL_KEY)
