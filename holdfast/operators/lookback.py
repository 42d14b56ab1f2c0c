"""Lookback window totals for each observation, using a range join rewritten as an equi-join on time buckets."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.dates import ceil_to_day, midnight_literal
from holdfast.functions.sql import named_columns

DAILY_KEY = ("account_id", "day")


def daily_totals(
    facts: DataFrame, time_col: str, aggregates: Mapping[str, str]
) -> DataFrame:
    """Compute additive aggregates per account and `day`, over the 24 hours up to and including that day's 00:00."""
    return facts.groupBy("account_id", *named_columns(day=ceil_to_day(time_col))).agg(
        *named_columns(**aggregates)
    )


def with_lookback_totals(
    observations: DataFrame, daily_df: DataFrame, days: int
) -> DataFrame:
    """Add the sums of the account's `daily_totals` in (observation_date - days, observation_date], defaulting to 0.

    The rows of `observations` must be distinct. Buckets are as long as the lookback window, so a window overlaps
    at most two. Each observation therefore joins to at most 2 * `days` rows, regardless of the account's event
    volume or history length.
    """

    def bucket_expr(date_expr: str) -> str:
        return f"floor(unix_date({date_expr}) / {days})"

    window_start = f"date_sub(observation_date, {days - 1})"
    total_cols = [column for column in daily_df.columns if column not in DAILY_KEY]
    facts_df = daily_df.selectExpr(
        "account_id AS fact_account",
        f"{bucket_expr('day')} AS fact_bucket",
        "day",
        *total_cols,
    )
    window_buckets = (
        f"sequence({bucket_expr(window_start)}, {bucket_expr('observation_date')})"
    )
    exploded_df = observations.selectExpr("*", f"explode({window_buckets}) AS bucket")
    join_condition = f"account_id = fact_account AND bucket = fact_bucket AND day BETWEEN {window_start} AND observation_date"
    return (
        exploded_df.join(facts_df, F.expr(join_condition), "left")
        .groupBy(observations.columns)
        .agg(
            *named_columns(**{name: f"coalesce(sum({name}), 0)" for name in total_cols})
        )
    )


def filter_to_lookback_range(
    facts: DataFrame, observations: DataFrame, time_col: str, days: int
) -> DataFrame:
    """Limit the fact scan to the time range spanned by the observations' lookback windows."""
    min_date, max_date = observations.selectExpr(
        "min(observation_date)", "max(observation_date)"
    ).first()
    if min_date is None:
        return facts.filter("false")
    return facts.filter(
        f"{time_col} > {midnight_literal(min_date)} - INTERVAL {days} DAYS AND {time_col} <= {midnight_literal(max_date)}"
    )
