"""Sessionize subscription terms into continuous periods, allowing short gaps between terms (gaps and islands).

A period begins at the latest start date that does not connect to an earlier term, so a running maximum replaces
recursion for any number of consecutive terms. Terms are first aggregated per account and start date, so a window
partition holds at most one row per calendar day, regardless of how many rows the account has.
"""

from datetime import date

from pyspark.sql import DataFrame

from holdfast.functions.dates import Schedule
from holdfast.functions.sql import literal, named_columns

_MAX_DATE = literal(date.max)
_START_DATE_WINDOW = "PARTITION BY account_id ORDER BY start_date"
_OVER_PRECEDING_STARTS = (
    f"OVER ({_START_DATE_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
)

# The maximum gap allowed within an ongoing period, and the grace period for renewing one that has ended.
ONGOING_GAP_DAYS = 7
RENEWAL_DAYS = 14


def ongoing_periods(
    subscriptions: DataFrame, as_of: date, gap_days: int = ONGOING_GAP_DAYS
) -> DataFrame:
    """Return the current period of every account that is subscribed on `as_of`, with a null `churn_date`."""
    return (
        _sessionize_subscriptions(
            subscriptions.filter(f"start_date <= {literal(as_of)}"), gap_days
        )
        .filter(_is_earliest_active_on(as_of))
        .selectExpr(
            "account_id", "period_start AS start_date", "date(NULL) AS churn_date"
        )
    )


def churned_periods(
    subscriptions: DataFrame,
    first_date: date,
    last_date: date,
    gap_days: int = RENEWAL_DAYS,
) -> DataFrame:
    """Return the periods that ended from `first_date` through `last_date` and were not renewed within `gap_days`."""
    return _build_periods(
        subscriptions, first_date, last_date, gap_days, is_ongoing="false"
    )


def active_periods(
    subscriptions: DataFrame, first_date: date, as_of: date
) -> DataFrame:
    """Return the periods ongoing on `as_of` and those that churned since `first_date`, in a single scan."""
    return _build_periods(
        subscriptions,
        first_date,
        as_of,
        RENEWAL_DAYS,
        is_ongoing=_is_earliest_active_on(as_of),
    )


def summarize_periods(periods: DataFrame) -> DataFrame:
    """Return period counts, account counts and date ranges for ongoing and churned periods."""
    return periods.groupBy(
        *named_columns(period_status="IF(churn_date IS NULL, 'Ongoing', 'Churned')")
    ).agg(
        *named_columns(
            n_periods="count(*)",
            n_accounts="count(DISTINCT account_id)",
            earliest_start="min(start_date)",
            latest_start="max(start_date)",
            earliest_churn="min(churn_date)",
            latest_churn="max(churn_date)",
        )
    )


def tenure_in_period(
    subscriptions: DataFrame, schedule: Schedule, gap_days: int = 31
) -> DataFrame:
    """Compute `account_tenure`, the days since the period began, on each `metric_date` the account is subscribed."""
    metric_dates = schedule.each_date_between(
        "oldest_from", "date_sub(covered_until, 1)"
    )
    return (
        _sessionize_subscriptions(
            subscriptions.filter(f"start_date <= {literal(schedule.last)}"), gap_days
        )
        .selectExpr("account_id", "period_start", f"{metric_dates} AS metric_date")
        .selectExpr(
            "account_id",
            "metric_date",
            "datediff(metric_date, period_start) AS account_tenure",
        )
    )


def tenure_since_signup(subscriptions: DataFrame, schedule: Schedule) -> DataFrame:
    """Compute `account_tenure`, the days since the first subscription, on each `metric_date` from signup onward."""
    return (
        first_start_dates(subscriptions)
        .selectExpr(
            "*", f"{schedule.each_date_between('first_start', 'NULL')} AS metric_date"
        )
        .selectExpr(
            "account_id",
            "metric_date",
            "datediff(metric_date, first_start) AS account_tenure",
        )
    )


def first_start_dates(subscriptions: DataFrame) -> DataFrame:
    return subscriptions.groupBy("account_id").agg(
        *named_columns(first_start="min(start_date)")
    )


def merge_subscription_spans(subscriptions: DataFrame) -> DataFrame:
    """Return each account's `spans`: disjoint [`start_date`, `end_date`) ranges of exactly its subscribed days."""
    disjoint_spans_df = _sessionize_subscriptions(subscriptions, 0).filter(
        "oldest_from < covered_until"
    )
    spans = "collect_list(struct(oldest_from AS start_date, covered_until AS end_date))"
    return disjoint_spans_df.groupBy("account_id").agg(*named_columns(spans=spans))


def _build_periods(
    subscriptions: DataFrame,
    first_date: date,
    last_date: date,
    gap_days: int,
    is_ongoing: str,
) -> DataFrame:
    """Build the churned periods, plus an ongoing period for each start that matches the SQL predicate `is_ongoing`.

    Each candidate end date is placed on the account's timeline at its renewal deadline. It counts as churn if no
    term that has started by that deadline extends past the end date.
    """
    ends_in_range = f"end_date BETWEEN {literal(first_date)} AND {literal(last_date)}"
    starts_df = _sessionize_subscriptions(
        subscriptions,
        gap_days,
        ends=f"collect_set(end_date) FILTER (WHERE {ends_in_range})",
    )
    timeline_df = (
        starts_df.selectExpr(
            "*",
            f"IF({is_ongoing}, {_period_start(ONGOING_GAP_DAYS)}, NULL) AS ongoing_since",
        )
        .selectExpr("*", "explode(array_append(ends, date(NULL))) AS churn_date")
        .selectExpr(
            "account_id",
            "IF(churn_date IS NULL, ongoing_since, period_start) AS since",
            "churn_date",
            f"coalesce(date_add(churn_date, {gap_days}), start_date) AS day",
            "IF(churn_date IS NULL, covered_until, NULL) AS covered_until",
        )
    )
    return (
        timeline_df.selectExpr(
            "*",
            "max(covered_until) OVER (PARTITION BY account_id ORDER BY day) AS renewed_until",
        )
        .filter("since IS NOT NULL AND (churn_date < renewed_until) IS NOT TRUE")
        .groupBy("account_id", "churn_date")
        .agg(*named_columns(start_date="min(since)"))
        .select("account_id", "start_date", "churn_date")
    )


def _is_earliest_active_on(as_of: date) -> str:
    return f"oldest_from <= {literal(as_of)} AND covered_until > {literal(as_of)}"


def _period_start(gap_days: int) -> str:
    return f"max(IF(gap <= {gap_days}, NULL, start_date)) OVER ({_START_DATE_WINDOW})"


def _sessionize_subscriptions(
    subscriptions: DataFrame, gap_days: int, **aggregates: str
) -> DataFrame:
    """Return one row per account and start date, with the `period_start` of the period it belongs to.

    From `oldest_from` until `covered_until`, the row's start date is the earliest among the account's active terms.
    Only terms with an end date connect to later ones.
    """
    starts_df = subscriptions.groupBy("account_id", "start_date").agg(
        *named_columns(
            last_end="max(end_date)",
            covered_until=f"max(coalesce(end_date, {_MAX_DATE}))",
            **aggregates,
        )
    )
    return starts_df.selectExpr(
        "*",
        f"datediff(start_date, max(last_end) {_OVER_PRECEDING_STARTS}) AS gap",
        f"greatest(start_date, max(covered_until) {_OVER_PRECEDING_STARTS}) AS oldest_from",
    ).selectExpr("*", f"{_period_start(gap_days)} AS period_start")
