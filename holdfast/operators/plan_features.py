"""Synthetic subscription features: a plan, a billing period and occasional plan changes for every observation.

The source data has a single flat price. This module deterministically assigns plans by account id and derives
upgrades and downsells from behavior. The plan changes are predictive features, not causal evidence.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from holdfast.columns import OBSERVATION_KEY, PLAN_COLUMNS
from holdfast.functions.numbers import divide_hundredths
from holdfast.functions.pricing import BILLING_DISCOUNTS, PLAN_PRICES, plan_economics
from holdfast.functions.sql import array_expr, literal, named_columns
from holdfast.operators.behavior import with_engagement
from holdfast.operators.categories import group_by_dimensions

SUBSCRIPTION_FEATURE_COLUMNS = (*OBSERVATION_KEY, "previous_plan", *PLAN_COLUMNS)

# The last digit of (account id * multiplier) selects the tier, giving a 60% / 30% / 10% split.
PLAN_MULTIPLIER = 37
BILLING_MULTIPLIER = 53
TIER_BY_DIGIT = (0, 0, 0, 0, 0, 0, 1, 1, 1, 2)

# Eligibility for plan changes. Each change can occur on only one weekday, derived from the epoch and account id.
UPGRADE_CONDITION = "engagement_percentile >= 0.90D AND negative_activity_share < 0.05D"
DOWNSELL_CONDITION = (
    "engagement_percentile <= 0.10D OR negative_activity_share >= 0.10D"
)
MOVEMENT_EPOCH = date(2020, 1, 1)
MOVEMENT_LOOKBACK_DAYS = 90


def with_plan_features(behavior_df: DataFrame) -> DataFrame:
    """Add `previous_plan` and the nine plan columns to behavior counts with one row per account and date."""
    plans = array_expr(map(literal, PLAN_PRICES))
    billing_periods = array_expr(map(literal, BILLING_DISCOUNTS))
    weekday = f"abs(CAST(account_id AS decimal(20)) + datediff(observation_date, {literal(MOVEMENT_EPOCH)})) % 7"
    over_lookback = f"""OVER (PARTITION BY account_id ORDER BY unix_date(observation_date)
                         RANGE BETWEEN {MOVEMENT_LOOKBACK_DAYS} PRECEDING AND CURRENT ROW)"""
    plan_changes_df = (
        with_engagement(behavior_df)
        .selectExpr(
            "*", f"{_tier_expr(PLAN_MULTIPLIER)} AS tier", f"{weekday} AS weekday"
        )
        .selectExpr(
            "*",
            f"int(weekday = 0 AND tier < {len(PLAN_PRICES) - 1} AND ({UPGRADE_CONDITION})) AS upgrade_flag",
            f"int(weekday = 1 AND tier > 0 AND ({DOWNSELL_CONDITION})) AS downsell_flag",
        )
    )
    plans_df = plan_changes_df.selectExpr(
        "*",
        f"{plans}[tier] AS previous_plan",
        f"{plans}[tier + upgrade_flag - downsell_flag] AS current_plan",
        f"{billing_periods}[{_tier_expr(BILLING_MULTIPLIER)}] AS bill_period_months",
        f"max(upgrade_flag) {over_lookback} AS upgrade_last_90d",
        f"max(downsell_flag) {over_lookback} AS downsell_last_90d",
    )
    return plans_df.select("*", *named_columns(**plan_economics())).select(
        *behavior_df.columns, "previous_plan", *PLAN_COLUMNS
    )


def plan_mix(features_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Summarize observations, accounts, average MRR and plan changes for each value of each dimension."""
    return group_by_dimensions(features_df, dimensions).agg(
        *named_columns(
            n_observations="count(*)",
            n_accounts="count(DISTINCT account_id)",
            avg_mrr=divide_hundredths(
                "sum(bigint(round(current_mrr * 100)))", "count(*)"
            ),
            n_upgrades="sum(upgrade_flag)",
            n_downsells="sum(downsell_flag)",
        )
    )


def _tier_expr(multiplier: int) -> str:
    # Multiply only the id's last digit, so that large ids cannot overflow.
    return f"{array_expr(map(literal, TIER_BY_DIGIT))}[int(abs(account_id % 10) * {multiplier} % 10)]"
