"""Test the event audit's shuffle volume, skew handling, and consistency between skewed and non-skewed accounts."""

from datetime import date, datetime

import pytest

from holdfast.operators import event_audit
from holdfast.operators.event_audit import audit_events
from holdfast.sources.lookup import Lookup
from tests.support import create_table_df, collect_sorted_rows, shuffles_of

EVENT_TYPE_LOOKUP = Lookup("event_type_id", "event_type_name", {"like": 0})
N_EVENTS = 40_000


def audit_generated_events(spark, account_expr: str, seconds_expr: str = "id * 97"):
    """Audit synthetic "like" events that have no matching account or subscription."""
    events_df = spark.range(N_EVENTS).selectExpr(
        f"{account_expr} AS account_id",
        f"TIMESTAMP_NTZ'2020-03-01' + make_dt_interval(0, 0, 0, {seconds_expr}) AS event_time",
        "0L AS event_type_id",
        "DATE'2020-03-01' AS received_date",
    )
    subscriptions_df = create_table_df(
        spark, "subscriptions", [(-1, date(2020, 1, 1), None, 1.0)]
    )
    return audit_events(
        events_df,
        EVENT_TYPE_LOOKUP,
        create_table_df(spark, "accounts", [{"id": -1}]),
        subscriptions_df,
    ).collect()


def test_non_skewed_events_are_shuffled_once(spark, tmp_path, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    with shuffles_of(spark, tmp_path) as shuffle_stats:
        audit_rows = audit_generated_events(spark, "id % 10000")
    assert sum(row.n_events for row in audit_rows) == N_EVENTS
    assert N_EVENTS <= shuffle_stats.n_rows < 1.2 * N_EVENTS


@pytest.mark.parametrize(
    ("account", "second"), [("7", "id"), ("7", "0"), ("NULL", "id")]
)
def test_single_day_hot_key_is_distributed_across_tasks(
    spark, tmp_path, configure, many_partitions, account, second
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    with shuffles_of(spark, tmp_path) as shuffle_stats:
        (audit_row,) = (
            row
            for row in audit_generated_events(
                spark, f"IF(id % 2 = 1, {account}, id)", second
            )
            if row.n_events
        )
    assert audit_row.top_account_events == N_EVENTS / 2
    assert shuffle_stats.most_rows_in_a_task < N_EVENTS / 5


@pytest.mark.parametrize("is_dominant", [None, "true", "false"])
def test_counts_null_keys_duplicates_and_unknown_types_regardless_of_skew(
    spark, monkeypatch, is_dominant
):
    if is_dominant:
        monkeypatch.setattr(event_audit, "_is_dominant", lambda events_df: is_dominant)
    feb_29 = date(2020, 2, 29)
    mar_1 = date(2020, 3, 1)
    mar_2 = date(2020, 3, 2)
    noon = datetime(2020, 3, 1, 12)
    next_midnight = datetime(2020, 3, 2)
    events = [
        (1, noon, 0, received_date) for received_date in (feb_29, mar_1, mar_2, None)
    ]
    events += [(1, noon, event_type_id, mar_1) for event_type_id in (None, None, 8, 9)]
    events += [(None, noon, 0, mar_1), (None, noon, 0, mar_1), (1, None, 0, mar_1)]
    events += [(account_id, next_midnight, 0, mar_2) for account_id in (1, 2, 3)]
    accounts_df = create_table_df(
        spark, "accounts", [{"id": 1}, {"id": 2}, {"id": 2}, {"id": None}]
    )
    subscriptions_df = create_table_df(
        spark,
        "subscriptions",
        [(1, mar_1, mar_2, 1.0)] * 2 + [(None, mar_1, None, 1.0)],
    )

    assert collect_sorted_rows(
        audit_events(
            create_table_df(spark, "account_events", events),
            EVENT_TYPE_LOOKUP,
            accounts_df,
            subscriptions_df,
        )
    ) == [
        (mar_1, "-na-", 4, 1, 4, 1, 0, 0, 0, 0),
        (mar_1, "like", 6, 2, 4, 4, 1, 1, 2, 2),
        (mar_2, "-na-", 0, 0, 0, 0, 0, 0, 0, 0),
        (mar_2, "like", 4, 4, 1, 0, 0, 0, 1, 4),
    ]
