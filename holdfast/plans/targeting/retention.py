"""Rankings, contact lists and KPIs for the retention team, built from each model's stored predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.columns import LABELLED_KEY
from holdfast.defaults import TARGET_PCT
from holdfast.operators.targeting import (
    MODEL_KEY,
    RANKING_INPUT_COLUMNS,
    compute_approx_thresholds,
    build_priority_list,
    summarize_by_priority,
    rank_by_risk,
    retention_kpis,
    select_top_risk,
)
from holdfast.runtime.scratch import materialize
from holdfast.sources.tables import read_table
from holdfast.sources.workspace import Workspace


def risk_ranking(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Rank all scored customers by churn risk, with risk percentile and expected monthly revenue at risk.

    The `risk_ranking` table is sorted by model and rank.
    """
    ranked_df = rank_by_risk(
        read_table(spark, data_dir, "risk_scores").select(*RANKING_INPUT_COLUMNS)
    ).select(
        "model_name",
        "risk_rank",
        *LABELLED_KEY,
        "current_mrr",
        "churn_probability",
        "risk_percentile",
        "monthly_revenue_at_risk",
    )
    return Workspace(spark, output_dir).replace("risk_ranking", ranked_df)


def retention_priority_list(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    top_pct: int = TARGET_PCT
) -> DataFrame:
    """Build each model's contact list from the top `top_pct` percent by risk, exported by descending revenue at risk."""
    workspace = Workspace(spark, output_dir)
    top_risk_df = select_top_risk(read_table(spark, data_dir, "risk_scores"), top_pct)
    priority_df = build_priority_list(top_risk_df)
    sort_order = [F.desc("expected_monthly_revenue_at_risk"), "risk_rank"]
    workspace.export_csv(
        "retention_lists", priority_df, sort_order, partition_by=MODEL_KEY
    )
    workspace.report("priorities", summarize_by_priority(top_risk_df))
    return priority_df


def retention_priority_summary(
    spark: SparkSession, data_dir: str, *, top_pct: int = TARGET_PCT
) -> DataFrame:
    """Return row count, churner count and churn rate on and off each model's priority list, to show missed churn."""
    predictions = read_table(spark, data_dir, "risk_scores").select(
        *RANKING_INPUT_COLUMNS
    )
    return summarize_by_priority(select_top_risk(predictions, top_pct))


def retention_kpi_report(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    top_pct: int = TARGET_PCT
) -> DataFrame:
    """Report the churners and expected revenue captured by each model's top `top_pct` percent by risk."""
    predictions = read_table(spark, data_dir, "risk_scores").select(
        *RANKING_INPUT_COLUMNS
    )
    kpis = materialize(retention_kpis(select_top_risk(predictions, top_pct)))
    Workspace(spark, output_dir).report("retention_kpis", kpis)
    return kpis


def approx_risk_threshold(
    spark: SparkSession, data_dir: str, *, top_pct: int = TARGET_PCT
) -> DataFrame:
    """Estimate each model's `top_pct` probability threshold without ranking, and summarize the rows it selects."""
    return compute_approx_thresholds(
        read_table(spark, data_dir, "risk_scores"), top_pct
    )
