"""Build wide datasets, with one column per stored metric, for the labelled history and for current customers."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.columns import DEMOGRAPHIC_COLUMNS, LABELLED_KEY
from holdfast.functions.dates import active_on, midnight_literal
from holdfast.functions.sql import literal, named_columns
from holdfast.operators.lookback import daily_totals, with_lookback_totals
from holdfast.operators.stored_metrics import METRIC_KEY, TENURE_METRIC
from holdfast.sources.lookup import Lookup

_METRIC_WEEK_DAYS = 7


def observed_metrics(
    observations: DataFrame,
    values: DataFrame,
    metric_lookup: Lookup,
    metrics: Sequence[str],
    first: date,
    last: date,
) -> DataFrame:
    """Add the metrics from each observation's 7-day lookback window, using values from `first` through `last`.

    `n_values` counts the matching values across all registered metrics.
    """
    values_in_range = metric_lookup.keep(values).filter(
        f"metric_time BETWEEN {midnight_literal(first)} AND {midnight_literal(last)}"
    )
    daily_metrics = daily_totals(
        values_in_range,
        "metric_time",
        {"n_values": "count(*)", **_build_pivot_exprs(metric_lookup, metrics)},
    )
    return with_lookback_totals(
        observations.select(*LABELLED_KEY).distinct(), daily_metrics, _METRIC_WEEK_DAYS
    )


def filter_to_observed_weeks(values: DataFrame, observations: DataFrame) -> DataFrame:
    """Keep only the values `observed_metrics` needs: those in the lookback window of an observation of their account.

    The result is partitioned by account, so pivoting it needs no additional shuffle.
    """
    lookback_windows = observations.selectExpr(
        "account_id AS observed_account",
        f"CAST(date_sub(observation_date, {_METRIC_WEEK_DAYS}) AS timestamp_ntz) AS week_start",
        "CAST(observation_date AS timestamp_ntz) AS week_end",
    )
    join_condition = "account_id = observed_account AND metric_time > week_start AND metric_time <= week_end"
    # Force a sort-merge join: observations compress so well that, based on file size, Spark would broadcast millions of rows.
    return values.join(lookback_windows.hint("merge"), F.expr(join_condition), "semi")


def build_historical_dataset(
    observation_metrics: DataFrame, accounts: DataFrame, metrics: Sequence[str]
) -> DataFrame:
    """Add demographics to the `observed_metrics` output, dropping rows with no metrics or no matching account."""
    return with_demographics(
        observation_metrics.filter("n_values > 0"), accounts
    ).select(*LABELLED_KEY, *DEMOGRAPHIC_COLUMNS, *metrics)


def build_current_dataset(
    values: DataFrame,
    metric_lookup: Lookup,
    subscriptions: DataFrame,
    metrics: Sequence[str],
    min_tenure: int,
) -> DataFrame:
    """Pivot the latest metric snapshot for accounts subscribed at that time with at least `min_tenure` days of tenure."""
    latest_time = values.selectExpr("max(metric_time)").first()[0] or datetime.min
    snapshot = (
        metric_lookup.keep(values, [*metrics, TENURE_METRIC])
        .filter(f"metric_time = {literal(latest_time)}")
        .groupBy(METRIC_KEY)
        .agg(
            *named_columns(
                is_mature=f"bool_or({is_mature(metric_lookup, min_tenure)})",
                **_build_pivot_exprs(metric_lookup, metrics),
            )
        )
    )
    active_accounts = (
        subscriptions.filter(active_on(latest_time.date()))
        .select("account_id")
        .distinct()
    )
    return (
        snapshot.filter("is_mature")
        .join(active_accounts, "account_id", "semi")
        .select(*METRIC_KEY, *metrics)
    )


def is_mature(metric_lookup: Lookup, min_tenure: int) -> str:
    """Return a SQL predicate matching tenure metric rows of at least `min_tenure` days."""
    return f"{metric_lookup.is_named(TENURE_METRIC)} AND metric_value >= {min_tenure}"


def with_demographics(
    df: DataFrame, accounts: DataFrame, whole_years: bool = False, how: str = "inner"
) -> DataFrame:
    """Add channel, country and `customer_age` as of the observation date. A left join keeps unmatched rows."""
    age_days_expr = "datediff(observation_date, date_of_birth)"
    age_expr = (
        f"int(floor({age_days_expr} / 365.25D))"
        if whole_years
        else f"{age_days_expr} / 365D"
    )
    joined = df.join(accounts.withColumnRenamed("id", "account_id"), "account_id", how)
    return joined.selectExpr("*", f"{age_expr} AS customer_age").drop("date_of_birth")


def count_excluded_rows(
    observation_metrics: DataFrame, accounts: DataFrame, **reasons: str
) -> dict[str, int]:
    """Count the rows excluded from a dataset, by reason.

    `reasons` maps names to mutually exclusive SQL predicates. Rows that satisfy none of them and have no
    matching account are counted under `unknown_account`.
    """
    flagged = observation_metrics.join(
        accounts.selectExpr("id AS account_id", "true AS is_known"),
        "account_id",
        "left",
    )
    count_exprs = {
        reason: f"count_if({condition})" for reason, condition in reasons.items()
    }
    unknown_account_expr = " AND ".join(
        ["is_known IS NULL", *(f"NOT ({condition})" for condition in reasons.values())]
    )
    return (
        flagged.agg(
            *named_columns(
                **count_exprs, unknown_account=f"count_if({unknown_account_expr})"
            )
        )
        .first()
        .asDict()
    )


def _build_pivot_exprs(metric_lookup: Lookup, metrics: Sequence[str]) -> dict[str, str]:
    return {
        metric: f"sum(IF({metric_lookup.is_named(metric)}, metric_value, 0))"
        for metric in metrics
    }
