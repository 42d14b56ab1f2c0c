"""Survival analysis of customer lifetimes, treating customers who have not churned as right-censored."""

from datetime import date

from pyspark.sql import DataFrame

from holdfast.functions.sql import literal, named_columns
from holdfast.operators.periods import churned_periods, first_start_dates


def compute_first_lifetimes(
    subscriptions: DataFrame, as_of: date, gap_days: int
) -> DataFrame:
    """Compute each account's `tenure_days` from its first start date to its first churn, or to `as_of` if not `churned`."""
    nonempty_subscriptions = subscriptions.filter(
        "end_date IS NULL OR end_date > start_date"
    )
    churns = churned_periods(nonempty_subscriptions, date.min, as_of, gap_days)
    tenure_expr = f"datediff(coalesce(end, {literal(as_of)}), first_start)"
    return (
        first_start_dates(
            nonempty_subscriptions.filter(f"start_date <= {literal(as_of)}")
        )
        .join(
            churns.groupBy("account_id").agg(*named_columns(end="min(churn_date)")),
            "account_id",
            "left",
        )
        .select(
            "account_id",
            *named_columns(tenure_days=tenure_expr, churned="end IS NOT NULL"),
        )
    )


def compute_survival_curves(lifetimes: DataFrame, group_col: str) -> DataFrame:
    """Compute each group's Kaplan-Meier estimate of the probability of surviving beyond each observed `tenure_days`.

    Lifetimes are aggregated by group and tenure first, so a window partition has at most one row per day.
    """
    tenure_window = f"PARTITION BY {group_col} ORDER BY tenure_days"
    cumulative_product_expr = (
        f"exp(sum(ln(1 - n_churned / n_at_risk)) OVER ({tenure_window}))"
    )
    return (
        lifetimes.groupBy(group_col, "tenure_days")
        .agg(
            *named_columns(
                n_churned="count_if(churned)", n_ongoing="count_if(NOT churned)"
            )
        )
        .selectExpr(
            "*", f"sum(n_churned + n_ongoing) OVER ({tenure_window} DESC) AS n_at_risk"
        )
        .selectExpr(
            "*", f"IF(n_churned = n_at_risk, 0D, {cumulative_product_expr}) AS survival"
        )
    )
