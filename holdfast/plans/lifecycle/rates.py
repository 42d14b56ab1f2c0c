"""Jobs that compute churn and retention rates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from holdfast.defaults import PERIOD_END, PERIOD_START
from holdfast.functions.dates import add_months
from holdfast.operators.churn_rates import (
    PERIOD_COLUMNS,
    activity_churn,
    subscription_churn,
    with_normalized_churn,
)
from holdfast.sources.tables import read_table


def account_churn_rate(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = PERIOD_START,
    end: date = PERIOD_END
) -> DataFrame:
    """Compute the share of accounts subscribed on `start` that are no longer subscribed on `end`."""
    rates = subscription_churn(
        read_table(spark, data_dir, "subscriptions"), [(start, end)]
    )
    return rates.select("churn_rate", "retention_rate", "n_start", "n_churn")


def mrr_churn_rate(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = PERIOD_START,
    end: date = PERIOD_END
) -> DataFrame:
    """Compute the share of MRR lost to cancellations and downsells between `start` and `end`."""
    rates = subscription_churn(
        read_table(spark, data_dir, "subscriptions"), [(start, end)]
    )
    return rates.select("mrr_churn_rate", "start_mrr", "churn_mrr", "downsell_mrr")


def net_mrr_retention(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = PERIOD_START,
    end: date = PERIOD_END
) -> DataFrame:
    """Compute net MRR retention on `end` for accounts subscribed on `start`. Upsells can raise it above 1."""
    rates = subscription_churn(
        read_table(spark, data_dir, "subscriptions"), [(start, end)]
    )
    return rates.select(
        "net_mrr_retention_rate", "net_mrr_churn_rate", "start_mrr", "retain_mrr"
    )


def normalized_churn_rate(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = PERIOD_START,
    end: date = PERIOD_END
) -> DataFrame:
    """Compute account churn over a period of any length and normalize it to monthly and annual rates."""
    rates = with_normalized_churn(
        subscription_churn(read_table(spark, data_dir, "subscriptions"), [(start, end)])
    )
    return rates.selectExpr(
        "n_start",
        "n_churn",
        "churn_rate AS measured_churn",
        "period_days",
        "annual_churn",
        "monthly_churn",
    )


def activity_churn_rate(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
    silence_months: int = 1
) -> DataFrame:
    """Compute the share of accounts with events in the window ending on `start` but none in the one ending on `end`.

    Each window is `silence_months` months long.
    """
    rates = activity_churn(
        _read_all_events(spark, data_dir), [(start, end)], silence_months
    )
    return rates.select("churn_rate", "retention_rate", "n_start", "n_churn")


def monthly_churn_series(
    spark: SparkSession,
    data_dir: str,
    *,
    first_month: date = date(2020, 1, 1),
    months: int = 5
) -> DataFrame:
    """Compute a monthly time series of account churn, MRR churn, net retention and activity churn."""
    periods = [
        (add_months(first_month, offset), add_months(first_month, offset + 1))
        for offset in range(months)
    ]
    subscription_rates = with_normalized_churn(
        subscription_churn(read_table(spark, data_dir, "subscriptions"), periods)
    )
    activity_rates = activity_churn(_read_all_events(spark, data_dir), periods)
    return subscription_rates.select(
        *PERIOD_COLUMNS,
        "n_start",
        "n_churn",
        "churn_rate",
        "annual_churn",
        "mrr_churn_rate",
        "net_mrr_retention_rate"
    ).join(
        activity_rates.selectExpr(*PERIOD_COLUMNS, "churn_rate AS activity_churn_rate"),
        PERIOD_COLUMNS,
    )


def _read_all_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read events without filtering by type, since events of unknown types also count as activity."""
    return read_table(
        spark, data_dir, "account_events", without=["event_type_id", "received_date"]
    )
