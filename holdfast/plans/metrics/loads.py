"""Jobs that load the metric store. Existing values are never overwritten, so every load is idempotent."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from holdfast.defaults import AS_OF, FIRST_METRIC_WEEK, MONTH_DAYS
from holdfast.errors import DataError
from holdfast.functions.dates import Schedule
from holdfast.operators.event_metrics import rolling_counts_at_first_load
from holdfast.operators.periods import tenure_in_period, tenure_since_signup
from holdfast.operators.rolling import RollingWindows
from holdfast.operators.stored_metrics import (
    DERIVED_METRICS,
    TENURE_METRIC,
    to_count_metric_rows,
    to_metric_rows,
    get_base_metric_names,
    compute_base_metrics,
    get_count_metric_names,
    compute_metric_coverage,
    compute_derived_metrics,
)
from holdfast.runtime.scratch import materialize
from holdfast.runtime.sizing import tasks_sized_for
from holdfast.sources.metric_store import MetricStore
from holdfast.sources.tables import read_events, read_lookup, read_table
from holdfast.sources.workspace import Workspace


def count_metric_load(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    first: date = FIRST_METRIC_WEEK,
    last: date = AS_OF,
    types: Sequence[str] = ("post", "adview", "newfriend"),
) -> DataFrame:
    """Backfill a copy of the metric store with weekly 28-day rolling counts of the given event types.

    Returns all rows for those metrics; `inserted` flags the new ones.
    """
    events, event_types = read_events(spark, data_dir, types)
    schedule = Schedule(first, last)
    counts = to_count_metric_rows(
        RollingWindows(schedule, MONTH_DAYS).counts(events), event_types
    )
    with tasks_sized_for(events):
        return _backfill_metrics(
            Workspace(spark, output_dir),
            data_dir,
            counts,
            get_count_metric_names(types),
            schedule,
        )


def tenure_metric_load(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    first: date = FIRST_METRIC_WEEK,
    last: date = AS_OF,
) -> DataFrame:
    """Backfill a copy of the metric store with weekly tenure, in days since each account's first subscription.

    Returns all tenure rows; `inserted` flags the new ones.
    """
    subscriptions = read_table(spark, data_dir, "subscriptions")
    schedule = Schedule(first, last)
    tenure = to_metric_rows(
        tenure_since_signup(subscriptions, schedule), TENURE_METRIC, "account_tenure"
    )
    return _backfill_metrics(
        Workspace(spark, output_dir), data_dir, tenure, [TENURE_METRIC], schedule
    )


def connected_tenure(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    first: date = FIRST_METRIC_WEEK,
    last: date = AS_OF,
    gap_days: int = 31,
) -> DataFrame:
    """Compute each subscribed account's weekly tenure, resetting it after a gap longer than `gap_days`.

    The values are also loaded into the job's own metric store.
    """
    subscriptions = read_table(spark, data_dir, "subscriptions")
    schedule = Schedule(first, last)
    tenure = materialize(tenure_in_period(subscriptions, schedule, gap_days))
    store = MetricStore(Workspace(spark, output_dir))
    store.load(
        to_metric_rows(tenure, TENURE_METRIC, "account_tenure"),
        [TENURE_METRIC],
        within=schedule,
    )
    return tenure


def derived_metric_load(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Add the ratio and trend metrics of the wide datasets to a copy of the metric store, returning the new rows."""
    store = MetricStore.copy_of(Workspace(spark, output_dir), data_dir)
    return store.load(
        compute_derived_metrics(store.values(), store.names), DERIVED_METRICS
    )


def weekly_metric_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    first: date = FIRST_METRIC_WEEK,
    last: date = AS_OF,
) -> DataFrame:
    """Build a new metric store from raw data: weekly counts, tenure, recency and the smoothed unfriend rate."""
    workspace = Workspace(spark, output_dir)
    event_types = read_lookup(spark, data_dir, "event_types")
    events = read_table(spark, data_dir, "account_events", without=["received_date"])
    store = MetricStore(workspace, fresh=True)
    with tasks_sized_for(events):
        metrics = compute_base_metrics(
            events,
            event_types,
            read_table(spark, data_dir, "subscriptions"),
            Schedule(first, last),
        )
        inserted_rows = store.load(metrics, get_base_metric_names(event_types))
    workspace.report(
        "metric_coverage", compute_metric_coverage(store.values(), store.names)
    )
    return inserted_rows


def weekly_metric_catchup(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    first: date = FIRST_METRIC_WEEK,
    last: date = AS_OF,
) -> DataFrame:
    """Run all pending weekly count loads through `last`, and return the store's rows with `loaded_on`.

    Each load uses only events received before its load date. Late-arriving events can insert values for earlier
    weeks but never update existing ones, so datasets built from the store stay reproducible. The store tracks
    its last completed week. All pending weeks are computed in a single scan, then committed one at a time.
    """
    store = MetricStore(Workspace(spark, output_dir))
    schedule = Schedule(first, last)
    if any(
        load_date != scheduled_date
        for load_date, scheduled_date in zip(store.load_days, schedule.dates)
    ):
        raise DataError(
            f"The store has been loaded weekly since {store.load_days[0]}, not since {first}"
        )
    if pending_dates := schedule.dates[len(store.load_days) :]:
        event_types = read_lookup(spark, data_dir, "event_types")
        events = read_table(spark, data_dir, "account_events")
        counts = rolling_counts_at_first_load(
            event_types.keep(events),
            RollingWindows(schedule, MONTH_DAYS),
            pending_dates[0],
        )
        candidates = to_count_metric_rows(counts, event_types, keep=["loaded_on"])
        with tasks_sized_for(events):
            store.load_by_day(
                candidates, get_count_metric_names(list(event_types.ids)), pending_dates
            )
    return store.named_values().drop("inserted")


def _backfill_metrics(
    workspace: Workspace,
    data_dir: str,
    candidates: DataFrame,
    metric_names: Sequence[str],
    schedule: Schedule,
) -> DataFrame:
    store = MetricStore.copy_of(workspace, data_dir)
    store.load(candidates, metric_names, within=schedule)
    workspace.report(
        "metric_coverage",
        compute_metric_coverage(store.values(), store.names, metric_names),
    )
    return store.named_values(metric_names).drop("loaded_on")
