"""Churn and retention rates over any number of measurement periods, computed in one scan.

Each account is first aggregated to one row holding its state on every period boundary date. This allows partial
aggregation before the shuffle and avoids a self-join between the start and end of a period.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from holdfast.functions.dates import active_on, add_months, midnight_literal
from holdfast.functions.sql import literal, named_columns, explode_records
from holdfast.runtime.small import create_small_df

Period = tuple[date, date]
PERIOD_COLUMNS = ["period_start", "period_end"]

_ACCOUNT_COUNT_AGGREGATES = {
    "n_start": "count_if(active_before)",
    "n_churn": "count_if(active_before AND NOT active_after)",
}
_ACCOUNT_RATE_EXPRS = {
    "churn_rate": "try_divide(n_churn, n_start)",
    "retention_rate": "1 - try_divide(n_churn, n_start)",
}


def subscription_churn(
    subscriptions: DataFrame, periods: Sequence[Period]
) -> DataFrame:
    """Return one row per period with account churn, revenue churn and net revenue retention.

    Only the start and end dates are compared: a lapse in between is not churn, and new accounts are excluded.
    Revenue is compared per account, so one account's expansion never offsets another's downsell.
    """
    state_exprs = {
        "active": lambda day: f"bool_or({active_on(day)})",
        "mrr": lambda day: f"sum(mrr) FILTER (WHERE {active_on(day)})",
    }
    boundary_dates = _boundary_dates(periods)
    active_subscriptions = subscriptions.filter(
        " OR ".join(map(active_on, boundary_dates))
    )
    totals = _aggregate_by_period(
        active_subscriptions,
        periods,
        state_exprs,
        start_mrr="sum(mrr_before)",
        churn_mrr="coalesce(sum(mrr_before) FILTER (WHERE NOT active_after), 0)",
        downsell_mrr="coalesce(sum(mrr_before - mrr_after) FILTER (WHERE mrr_after < mrr_before), 0)",
        retain_mrr="sum(mrr_after) FILTER (WHERE active_before)",
    )
    return totals.select(
        "*",
        *named_columns(
            mrr_churn_rate="try_divide(churn_mrr + downsell_mrr, start_mrr)",
            net_mrr_retention_rate="try_divide(retain_mrr, start_mrr)",
            net_mrr_churn_rate="1 - try_divide(retain_mrr, start_mrr)",
        ),
    )


def activity_churn(
    events: DataFrame, periods: Sequence[Period], inactivity_months: int = 1
) -> DataFrame:
    """Return one row per period with activity-based account churn.

    An account is active on a date if it has an event in the `inactivity_months` up to 00:00 on that date.
    """

    def in_activity_window(start: date, end: date) -> str:
        return f"event_time > {midnight_literal(add_months(start, -inactivity_months))} AND event_time <= {midnight_literal(end)}"

    boundary_dates = _boundary_dates(periods)
    window_events = events.filter(
        in_activity_window(boundary_dates[0], boundary_dates[-1])
    )
    return _aggregate_by_period(
        window_events,
        periods,
        {"active": lambda day: f"bool_or({in_activity_window(day, day)})"},
    )


def with_normalized_churn(rates: DataFrame) -> DataFrame:
    """Add compounded annual and monthly churn rates, so that periods of different lengths are comparable."""
    days_expr = "datediff(period_end, period_start)"
    return rates.select(
        "*",
        *named_columns(
            period_days=days_expr,
            annual_churn=f"1 - pow(retention_rate, 365D / {days_expr})",
            monthly_churn=f"1 - pow(retention_rate, 365D / 12 / {days_expr})",
        ),
    )


def _boundary_dates(periods: Sequence[Period]) -> list[date]:
    if not periods or any(end <= start for start, end in periods):
        raise ValueError("Give at least one period, and let each end after it starts")
    return sorted({day for period in periods for day in period})


def _aggregate_by_period(
    df: DataFrame,
    periods: Sequence[Period],
    state_exprs: dict[str, Callable[[date], str]],
    **agg_exprs: str,
) -> DataFrame:
    """Evaluate `state_exprs` per account on every boundary date, then aggregate by period.

    `agg_exprs` can reference each state as `<name>_before` (period start) and `<name>_after` (period end).
    """
    per_account = df.groupBy("account_id").agg(
        *named_columns(
            **{
                f"{name}_{day:%Y%m%d}": build_expr(day)
                for name, build_expr in state_exprs.items()
                for day in _boundary_dates(periods)
            }
        )
    )
    explode_expr = explode_records(
        {
            "period_start": literal(start),
            "period_end": literal(end),
            **{f"{name}_before": f"{name}_{start:%Y%m%d}" for name in state_exprs},
            **{f"{name}_after": f"{name}_{end:%Y%m%d}" for name in state_exprs},
        }
        for start, end in dict.fromkeys(periods)
    )
    period_spine = create_small_df(
        df.sparkSession, periods, "period_start date, period_end date"
    )
    return (
        per_account.selectExpr(explode_expr)
        .unionByName(period_spine, allowMissingColumns=True)
        .groupBy(PERIOD_COLUMNS)
        .agg(*named_columns(**_ACCOUNT_COUNT_AGGREGATES, **agg_exprs))
        .select("*", *named_columns(**_ACCOUNT_RATE_EXPRS))
    )
