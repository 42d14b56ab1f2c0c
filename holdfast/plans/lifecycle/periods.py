"""Jobs that compute active periods and sample labelled observations from them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from holdfast.defaults import AS_OF, FIRST_OBSERVATION
from holdfast.functions.sql import literal
from holdfast.functions.text import MISSING_CATEGORY
from holdfast.operators.observations import sample_observations, summarize_observations
from holdfast.operators.periods import (
    active_periods,
    churned_periods,
    ongoing_periods,
    summarize_periods,
)
from holdfast.operators.survival import compute_first_lifetimes, compute_survival_curves
from holdfast.sources.tables import read_table
from holdfast.sources.workspace import Workspace


def active_periods_ongoing(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    gap_days: int = 7,
) -> DataFrame:
    """Find the start of each current customer's ongoing period, allowing subscription gaps of up to `gap_days`.

    The periods are appended to the `active_period` table, superseding ongoing periods from earlier dates.
    """
    periods = ongoing_periods(
        read_table(spark, data_dir, "subscriptions"), as_of, gap_days
    )
    return _save_periods(
        Workspace(spark, output_dir), periods, as_of, "churn_date IS NULL"
    )


def active_periods_churned(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    first: date = FIRST_OBSERVATION,
    as_of: date = AS_OF,
    gap_days: int = 14,
) -> DataFrame:
    """Find the continuous periods that ended from `first` through `as_of` with no renewal within `gap_days`.

    The periods are appended to the `active_period` table alongside the ongoing ones, superseding earlier runs'
    results for that date range.
    """
    periods = churned_periods(
        read_table(spark, data_dir, "subscriptions"), first, as_of, gap_days
    )
    return _save_periods(
        Workspace(spark, output_dir),
        periods,
        as_of,
        _between_expr("churn_date", first, as_of),
    )


def active_period_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    first: date = FIRST_OBSERVATION,
    as_of: date = AS_OF,
) -> DataFrame:
    """Report period counts, account counts and date ranges for ongoing and churned periods, as a pre-sampling check."""
    return summarize_periods(
        active_periods(read_table(spark, data_dir, "subscriptions"), first, as_of)
    )


def tenure_survival(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF, gap_days: int = 14
) -> DataFrame:
    """Compute a survival curve per channel: the share of customers retained, by days since first subscription.

    Unlike a churn rate, the curve shows at what tenure customers churn, and recent signups do not bias it upward.
    """
    lifetimes = compute_first_lifetimes(
        read_table(spark, data_dir, "subscriptions"), as_of, gap_days
    )
    channels = read_table(spark, data_dir, "accounts").selectExpr(
        "id AS account_id", "channel"
    )
    return compute_survival_curves(
        lifetimes.join(channels, "account_id", "left").fillna(MISSING_CATEGORY),
        "channel",
    )


def observation_sampling(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    first: date = FIRST_OBSERVATION,
    as_of: date = AS_OF,
    interval_months: int = 1,
    lead_days: int = 7,
) -> DataFrame:
    """Sample each customer `lead_days` before every renewal, labelled by whether they churn before the next sample.

    The rows are appended to the `observation` table, superseding earlier runs' samples for that date range.
    """
    workspace = Workspace(spark, output_dir)
    periods = active_periods(read_table(spark, data_dir, "subscriptions"), first, as_of)
    sampled = sample_observations(periods, first, as_of, interval_months, lead_days)
    observations = workspace.append(
        "observation", sampled, as_of, _between_expr("observation_date", first, as_of)
    )
    workspace.report(
        "observation", summarize_observations(workspace.read_appended("observation"))
    )
    return observations


def observation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and churn rate of stored observations, overall and by date, to detect gaps and spikes."""
    return summarize_observations(read_table(spark, data_dir, "observations"))


def _save_periods(
    workspace: Workspace, periods: DataFrame, as_of: date, replace_where: str
) -> DataFrame:
    saved_periods = workspace.append("active_period", periods, as_of, replace_where)
    workspace.report(
        "active_period", summarize_periods(workspace.read_appended("active_period"))
    )
    return saved_periods


def _between_expr(column: str, first: date, last: date) -> str:
    return f"{column} BETWEEN {literal(first)} AND {literal(last)}"
