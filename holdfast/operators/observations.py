"""Labelled observations for churn models."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from holdfast.functions.dates import add_months
from holdfast.functions.numbers import divide_hundredths
from holdfast.functions.sql import literal, named_columns

_MIN_MONTH_DAYS = 28

_LABEL_AGGREGATES = {
    "n_observations": "count(*)",
    "n_accounts": "count(DISTINCT account_id)",
    "n_churn": "count_if(is_churn)",
    "n_non_churn": "count_if(NOT is_churn)",
    "churn_rate_pct": divide_hundredths("10000 * count_if(is_churn)", "count(*)"),
    "first_date": "min(observation_date)",
    "last_date": "max(observation_date)",
}


def sample_observations(
    periods: DataFrame,
    first_date: date,
    last_date: date,
    interval_months: int = 1,
    lead_days: int = 7,
) -> DataFrame:
    """Sample each active period `lead_days` before every renewal, from `first_date` through `last_date`.

    The lead time leaves room to intervene and captures behavior before the customer has decided. Renewal dates are
    computed from the period's start, so a short month does not shift later ones. A period's first observation date
    is always valid. Later dates are valid until the first one that none of the account's periods covers. `is_churn`
    is true if a covering period ends before the next date, so overlapping periods can give a date both labels.

    An account has at most one period per churn date, so its array of periods is bounded by the number of days.
    """

    def observation_date_expr(step: str) -> str:
        return f"date_sub(add_months(start_date, ({step}) * {interval_months}), {lead_days})"

    def is_churn_expr(churn_date: str) -> str:
        return f"coalesce({churn_date} >= observation_date AND {churn_date} < next_date, false)"

    churn_cutoff = literal(
        add_months(first_date, interval_months) - timedelta(lead_days)
    )
    max_steps = f"int((datediff({literal(last_date)}, start_date) + {lead_days}) / {_MIN_MONTH_DAYS * interval_months})"
    is_active = "p.start_date <= observation_date AND (p.churn_date IS NULL OR p.churn_date > observation_date)"
    period_window = "PARTITION BY account_id, start_date, churn_date ORDER BY step"

    candidates_df = (
        periods.selectExpr(
            "*",
            "collect_set(struct(start_date, churn_date)) OVER (PARTITION BY account_id) AS periods",
        )
        .filter(
            f"(churn_date IS NULL OR churn_date > {churn_cutoff}) AND {max_steps} >= 1"
        )
        .selectExpr("*", f"explode(sequence(1, {max_steps})) AS step")
        .selectExpr(
            "*",
            f"{observation_date_expr('step')} AS observation_date",
            f"{observation_date_expr('step + 1')} AS next_date",
        )
        .filter(f"observation_date <= {literal(last_date)}")
    )
    labels = f"""IF(step = 1, array({is_churn_expr("churn_date")}),
                    transform(filter(periods, p -> {is_active}), p -> {is_churn_expr("p.churn_date")}))"""
    return (
        candidates_df.selectExpr("*", f"{labels} AS labels")
        .selectExpr(
            "*", f"bool_and(size(labels) > 0) OVER ({period_window}) AS unbroken"
        )
        .filter(f"unbroken AND observation_date >= {literal(first_date)}")
        .selectExpr("account_id", "observation_date", "explode(labels) AS is_churn")
        .distinct()
    )


def summarize_labels(observations: DataFrame) -> DataFrame:
    """Return a single row with the counts, churn percentage and date range."""
    return observations.agg(*named_columns(**_LABEL_AGGREGATES))


def summarize_observations(observations: DataFrame) -> DataFrame:
    """Return the `summarize_labels` metrics for each date, plus an overall row with `date_scope` "total"."""
    by_date_df = observations.groupBy("observation_date").agg(
        *named_columns(**_LABEL_AGGREGATES)
    )
    return by_date_df.selectExpr(
        "string(observation_date) AS date_scope", *_LABEL_AGGREGATES
    ).unionByName(
        summarize_labels(observations).selectExpr("'total' AS date_scope", "*")
    )
