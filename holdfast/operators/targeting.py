"""Select customers for retention outreach by churn probability and estimate their revenue at risk.

Predictions from multiple models are processed together, grouped by `model_name`. Ties are broken by account and
date, so results do not depend on input order. Revenue at risk is probability times monthly revenue: an expected
value for prioritization, not a forecast of losses.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from holdfast.columns import OBSERVATION_KEY
from holdfast.defaults import TARGET_PCT
from holdfast.errors import DataError
from holdfast.functions.numbers import ceil_percent_of, wilson_interval
from holdfast.functions.sql import literal, named_columns, explode_records
from holdfast.operators.ordering import with_ranks
from holdfast.operators.statistics import SKETCH_ACCURACY
from holdfast.runtime.small import join_summary

MODEL_KEY = ["model_name"]
RANKING_INPUT_COLUMNS = (
    "model_name",
    *OBSERVATION_KEY,
    "is_churn",
    "current_mrr",
    "churn_probability",
)
HIGH_PRIORITY = "High Priority"
STANDARD_PRIORITY = "Standard"

_REVENUE_AT_RISK_EXPR = "churn_probability * current_mrr"


def rank_by_risk(predictions: DataFrame, top_pct: int = TARGET_PCT) -> DataFrame:
    """Return all rows in rank order, with `risk_rank`, `risk_percentile`, revenue at risk and `retention_priority`."""
    is_targeted_expr = f"position <= {_budget_rows_expr('group_rows', top_pct)}"
    return with_ranks(
        predictions, MODEL_KEY, "churn_probability", OBSERVATION_KEY
    ).select(
        *predictions.columns,
        *named_columns(
            risk_rank="position",
            risk_percentile="(group_rows + 1 - mean_position) / group_rows",
            monthly_revenue_at_risk=_REVENUE_AT_RISK_EXPR,
            retention_priority=f"IF({is_targeted_expr}, {literal(HIGH_PRIORITY)}, {literal(STANDARD_PRIORITY)})",
        ),
    )


def select_top_risk(predictions: DataFrame, top_pct: int = TARGET_PCT) -> DataFrame:
    """Select exactly the top `top_pct` percent of each model's rows, rounded up, with `risk_rank` and model totals.

    To avoid a full sort, rows are prefiltered by an approximate quantile below the exact cutoff, with a safety
    margin of several times the sketch's maximum error.
    """
    budget_expr = _budget_rows_expr("model_rows", top_pct)
    total_aggs = {
        "model_rows": "count(*)",
        "model_churners": "sum(is_churn)",
        "model_revenue": f"coalesce(sum({_REVENUE_AT_RISK_EXPR}), 0)",
    }
    prefilter_cutoff_expr = _approx_cutoff_expr(
        min(top_pct / 100 + 4 / SKETCH_ACCURACY, 1.0)
    )
    model_stats = predictions.groupBy(MODEL_KEY).agg(
        *named_columns(**total_aggs, beyond_cut=prefilter_cutoff_expr)
    )
    candidates = join_summary(predictions, model_stats, MODEL_KEY).filter(
        "churn_probability >= beyond_cut"
    )
    return (
        with_ranks(
            candidates.drop("beyond_cut"),
            MODEL_KEY,
            "churn_probability",
            OBSERVATION_KEY,
        )
        .filter(
            f"IF(group_rows >= {budget_expr}, position <= {budget_expr}, raise_error('The sketch fell short of the cut'))"
        )
        .selectExpr(*predictions.columns, "position AS risk_rank", *total_aggs)
    )


def compute_priority_threshold(
    predictions: DataFrame, top_pct: int = TARGET_PCT
) -> float:
    """Return the lowest probability among the `select_top_risk` rows of a single model."""
    (threshold,) = (
        select_top_risk(predictions, top_pct)
        .selectExpr("min(churn_probability)")
        .first()
    )
    if threshold is None:
        raise DataError("The model has no test predictions to take a threshold from")
    return threshold


def build_priority_list(top_risk: DataFrame) -> DataFrame:
    """Format the `select_top_risk` rows as an outreach list. `threshold` is each model's lowest selected probability."""
    thresholds = top_risk.groupBy(MODEL_KEY).agg(
        *named_columns(threshold="min(churn_probability)")
    )
    return join_summary(top_risk, thresholds, MODEL_KEY).selectExpr(
        "model_name",
        "risk_rank",
        *OBSERVATION_KEY,
        "is_churn",
        "current_plan",
        "current_mrr",
        "upgrade_last_90d",
        "downsell_last_90d",
        "churn_probability",
        f"{_REVENUE_AT_RISK_EXPR} AS expected_monthly_revenue_at_risk",
        f"{literal(HIGH_PRIORITY)} AS retention_priority",
        "threshold",
    )


def retention_kpis(top_risk: DataFrame) -> DataFrame:
    """Summarize the churners and revenue at risk in each model's `select_top_risk` rows. Division by zero yields 0."""
    targeted_revenue_expr = f"coalesce(sum({_REVENUE_AT_RISK_EXPR}), 0)"
    return top_risk.groupBy(MODEL_KEY).agg(
        *named_columns(
            test_observations="max(model_rows)",
            targeted_observations="count(*)",
            threshold="min(churn_probability)",
            actual_churners="max(model_churners)",
            captured_churners="sum(is_churn)",
            overall_churn_rate="max(model_churners / model_rows)",
            target_churn_rate="avg(is_churn)",
            capture_rate="coalesce(try_divide(sum(is_churn), max(model_churners)), 0)",
            lift="coalesce(try_divide(avg(is_churn), max(model_churners / model_rows)), 0)",
            total_revenue_at_risk="max(model_revenue)",
            high_priority_revenue_at_risk=targeted_revenue_expr,
            high_priority_revenue_share=f"coalesce(try_divide({targeted_revenue_expr}, max(model_revenue)), 0)",
        )
    )


def summarize_by_priority(top_risk: DataFrame) -> DataFrame:
    """Compute the row count, churner count and churn rate of each model's high-priority and standard rows."""
    count_exprs_by_priority = {
        HIGH_PRIORITY: ("targeted_observations", "captured_churners"),
        STANDARD_PRIORITY: (
            "test_observations - targeted_observations",
            "actual_churners - captured_churners",
        ),
    }
    explode_priorities_expr = explode_records(
        {
            "retention_priority": literal(priority),
            "n_observations": n_rows,
            "n_churn": n_churn,
        }
        for priority, (n_rows, n_churn) in count_exprs_by_priority.items()
    )
    return (
        retention_kpis(top_risk)
        .selectExpr("model_name", explode_priorities_expr)
        .filter("n_observations > 0")
        .selectExpr("*", "n_churn / n_observations AS churn_rate")
    )


def compute_budget_lift(
    predictions: DataFrame, budget_pcts: Sequence[int]
) -> DataFrame:
    """Compute each model's precision, recall and lift at each budget, given as the percentage of rows targeted."""
    explode_budgets_expr = explode_records(
        {"top_pct": str(pct), "budget": _budget_rows_expr("model_rows", pct)}
        for pct in sorted({*budget_pcts})
    )
    return (
        select_top_risk(predictions.select(*RANKING_INPUT_COLUMNS), max(budget_pcts))
        .selectExpr("*", explode_budgets_expr)
        .filter("risk_rank <= budget")
        .groupBy(*MODEL_KEY, "top_pct")
        .agg(
            *named_columns(
                customers_targeted="count(*)",
                churners_found="sum(is_churn)",
                precision_rate="avg(is_churn)",
                recall="try_divide(sum(is_churn), max(model_churners))",
                lift="try_divide(avg(is_churn), max(model_churners / model_rows))",
            )
        )
    )


def compute_calibration(predictions: DataFrame) -> DataFrame:
    """Compare predicted and actual churn and revenue loss per model and `risk_decile`. Decile 1 is the highest risk."""
    ci_lower, ci_upper = wilson_interval("sum(is_churn)", "count(*)")
    return (
        with_ranks(
            predictions.select(*RANKING_INPUT_COLUMNS),
            MODEL_KEY,
            "churn_probability",
            OBSERVATION_KEY,
        )
        .groupBy(
            *MODEL_KEY,
            *named_columns(risk_decile="int(10 * (position - 1) div group_rows + 1)"),
        )
        .agg(
            *named_columns(
                n_rows="count(*)",
                n_churn="sum(is_churn)",
                churn_rate="avg(is_churn)",
                lo_conf=ci_lower,
                hi_conf=ci_upper,
                mean_probability="avg(churn_probability)",
                brier_score="avg(pow(churn_probability - is_churn, 2))",
                expected_revenue_loss=f"coalesce(sum({_REVENUE_AT_RISK_EXPR}), 0)",
                actual_revenue_loss="coalesce(sum(is_churn * current_mrr), 0)",
            )
        )
    )


def compute_approx_thresholds(
    predictions: DataFrame, top_pct: int = TARGET_PCT
) -> DataFrame:
    """Compute each model's approximate cutoff for the top `top_pct` percent, with exact totals for the rows it selects."""
    target_rows_expr = _budget_rows_expr("count(*)", top_pct)
    selected_filter = "FILTER (WHERE churn_probability >= threshold)"
    thresholds = predictions.groupBy(MODEL_KEY).agg(
        *named_columns(threshold=_approx_cutoff_expr(top_pct / 100))
    )
    return (
        join_summary(predictions, thresholds, MODEL_KEY)
        .groupBy(MODEL_KEY)
        .agg(
            *named_columns(
                n_rows="count(*)",
                target_rows=target_rows_expr,
                threshold="max(threshold)",
                selected_rows=f"count(*) {selected_filter}",
                selected_churners=f"sum(is_churn) {selected_filter}",
                selected_revenue_at_risk=f"coalesce(sum({_REVENUE_AT_RISK_EXPR}) {selected_filter}, 0)",
            )
        )
    )


def _approx_cutoff_expr(top_fraction: float) -> str:
    # Negate the probabilities so that ranks are counted from the highest-risk row.
    return f"0 - approx_percentile(0 - churn_probability, {literal(top_fraction)}, {SKETCH_ACCURACY})"


def _budget_rows_expr(n_rows_expr: str, percent: int) -> str:
    if not 0 < percent <= 100:
        raise ValueError(f"A budget must be from 1 to 100 percent, not {percent}")
    return ceil_percent_of(n_rows_expr, percent)
