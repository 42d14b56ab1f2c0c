"""Daily data quality audit of the event log.

Most accounts have so few events per day that map-side aggregation saves nothing. Their events are shuffled once, by
account, and that partitioning is reused for the daily totals and the joins with accounts and subscriptions. To avoid
skew, the events of a hot-key account are spread across all tasks, and only its daily totals go to a single task.
"""

from pyspark.sql import DataFrame

from holdfast.functions.sql import array_expr, is_in, literal, map_values, named_columns
from holdfast.functions.text import MISSING_CATEGORY
from holdfast.operators.periods import merge_subscription_spans
from holdfast.runtime.scratch import materialize
from holdfast.runtime.small import HOT_KEY_FRACTION
from holdfast.sources.lookup import Lookup

_AUDIT_KEY = ["event_date", "event_type_name"]

# The minimum support that `freqItems` accepts.
_MIN_SHARE = 1e-4


def audit_events(
    events: DataFrame,
    event_types: Lookup,
    accounts: DataFrame,
    subscriptions: DataFrame,
) -> DataFrame:
    """Count events and data quality issues for every event type and every day from the first event to the last."""
    names_by_id = {type_id: name for name, type_id in event_types.ids.items()}
    type_name_expr = map_values("event_type_id", names_by_id, literal(MISSING_CATEGORY))
    is_hot_key = _is_dominant(events)
    regular_df = _aggregate_single_shuffle(
        events.filter(f"NOT {is_hot_key}"), type_name_expr
    )
    hot_key_df = _aggregate_two_stage(events.filter(is_hot_key), type_name_expr)
    # Join before the union, which would lose the partitioning by account.
    regular_df, hot_key_df = (
        _with_account_status(totals, accounts, subscriptions)
        for totals in (regular_df, hot_key_df)
    )
    audit_aggs = named_columns(
        n_events="sum(n_events)",
        n_accounts="count(*)",
        top_account_events="max(n_events)",
        n_repeats="sum(n_repeats)",
        n_late="sum(n_late)",
        n_future="sum(n_future)",
        n_unknown_account="sum(IF(is_known, 0, n_events))",
        n_unsubscribed="sum(IF(is_subscribed, 0, n_events))",
    )
    audit_df = materialize(
        regular_df.unionByName(hot_key_df).groupBy(_AUDIT_KEY).agg(*audit_aggs)
    )
    all_type_names = array_expr(
        map(literal, sorted({*event_types.ids, MISSING_CATEGORY}))
    )
    return (
        audit_df.selectExpr(
            "explode(sequence(unix_date(min(event_date)), unix_date(max(event_date)))) AS day"
        )
        .selectExpr(
            "date_from_unix_date(day) AS event_date",
            f"explode({all_type_names}) AS event_type_name",
        )
        .join(audit_df, _AUDIT_KEY, "left")
        .fillna(0)
    )


def _is_dominant(events: DataFrame) -> str:
    """Return a SQL predicate for events whose account is null or a hot key that may fill half a shuffle partition.

    `freqItems` can return false positives, so some small accounts match as well.
    """
    n_partitions = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    support = max(min(HOT_KEY_FRACTION, 0.5 / n_partitions), _MIN_SHARE)
    (hot_keys,) = (
        events.filter("account_id IS NOT NULL")
        .freqItems(["account_id"], support)
        .first()
    )
    return f"(account_id IS NULL OR {is_in('account_id', hot_keys)})"


def _aggregate_single_shuffle(events: DataFrame, type_name_expr: str) -> DataFrame:
    """Compute totals per account, day and event type name in one shuffle.

    Keeps the last row of each group's running totals, which takes one sort and no hash table.
    """
    window_spec = "PARTITION BY account_id, event_date, event_type_name ORDER BY event_time, event_type_id"
    over_cumulative = f"OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
    running_totals = named_columns(
        n_events=f"row_number() {over_cumulative}",
        n_late=f"count_if(delay > 0) {over_cumulative}",
        n_future=f"count_if(delay < 0) {over_cumulative}",
        n_repeats=f"row_number() {over_cumulative} - dense_rank() {over_cumulative}",
        is_last=f"lead(false, 1, true) OVER ({window_spec})",
    )
    delay = "datediff(received_date, date(event_time))"
    return (
        events.select(
            "account_id", "event_time", "event_type_id", *named_columns(delay=delay)
        )
        .repartition("account_id")
        .select(
            "*",
            *named_columns(
                event_date="date(event_time)", event_type_name=type_name_expr
            ),
        )
        .select("account_id", *_AUDIT_KEY, *running_totals)
        .filter("is_last")
        .drop("is_last")
    )


def _aggregate_two_stage(events: DataFrame, type_name_expr: str) -> DataFrame:
    """Compute the same totals in two shuffles, combining duplicates map-side and distributing the rest by time."""
    partial_aggs = named_columns(
        n_events="count(*)",
        n_late="count_if(received_date > date(event_time))",
        n_future="count_if(received_date < date(event_time))",
    )
    final_aggs = {name: f"sum({name})" for name in ("n_events", "n_late", "n_future")}
    return (
        events.groupBy("account_id", "event_time", "event_type_id")
        .agg(*partial_aggs)
        .groupBy(
            "account_id",
            *named_columns(
                event_date="date(event_time)", event_type_name=type_name_expr
            ),
        )
        .agg(*named_columns(**final_aggs, n_repeats="sum(n_events - 1)"))
    )


def _with_account_status(
    totals: DataFrame, accounts: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Add the account's `is_known` flag and its `is_subscribed` flag for the event date. Null means false."""
    is_subscribed = "exists(spans, span -> event_date >= span.start_date AND event_date < span.end_date)"
    return (
        totals.join(
            accounts.selectExpr("id AS account_id", "true AS is_known"),
            "account_id",
            "left",
        )
        .join(merge_subscription_spans(subscriptions), "account_id", "left")
        .select(
            *totals.columns, "is_known", *named_columns(is_subscribed=is_subscribed)
        )
    )
