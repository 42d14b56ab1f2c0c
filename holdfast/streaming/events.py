"""Behavioral metrics updated incrementally as event files arrive. Late events are never dropped."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from holdfast.defaults import FILES_PER_BATCH, FIRST_METRIC_WEEK
from holdfast.sources.tables import read_lookup, read_table, stream_table
from holdfast.sources.workspace import Workspace
from holdfast.streaming.metrics import (
    build_event_recency_metric,
    build_rolling_counts_metric,
    build_observation_behavior_metric,
    build_activity_churn_metric,
)
from holdfast.streaming.running_totals import IncrementalAggregator, StreamMetric


def stream_rolling_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Count events per account and type in the 28 days before each Sunday, including windows that are still open."""
    metric = build_rolling_counts_metric(
        read_lookup(spark, data_dir, "event_types"), FIRST_METRIC_WEEK
    )
    return _process_available_events(
        Workspace(spark, output_dir), metric, data_dir, files_per_batch
    )


def stream_event_recency(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = date(2020, 5, 31),
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Return the latest event time per account and type through the end of `as_of`, and the days since that event."""
    metric = build_event_recency_metric(
        read_lookup(spark, data_dir, "event_types"), as_of
    )
    return _process_available_events(
        Workspace(spark, output_dir), metric, data_dir, files_per_batch
    )


def stream_activity_churn(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    first: date = date(2020, 2, 1),
    last: date = date(2020, 5, 1),
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Flag accounts that become inactive for the month beginning at `period_start`. A late event retracts the flag."""
    return _process_available_events(
        Workspace(spark, output_dir),
        build_activity_churn_metric(first, last),
        data_dir,
        files_per_batch,
    )


def stream_observation_behavior(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Compute the eight 28-day behavior counts for each scheduled observation. Counts are zero until events arrive."""
    observations_df = read_table(spark, data_dir, "observations")
    metric = build_observation_behavior_metric(
        read_lookup(spark, data_dir, "event_types"), observations_df
    )
    return _process_available_events(
        Workspace(spark, output_dir), metric, data_dir, files_per_batch
    )


def _process_available_events(
    workspace: Workspace, metric: StreamMetric, data_dir: str, files_per_batch: int
) -> DataFrame:
    aggregator = IncrementalAggregator(workspace, metric)
    events_df = stream_table(
        workspace.spark, data_dir, "account_events", files_per_batch
    )
    aggregator.writer(events_df).trigger(availableNow=True).start().awaitTermination()
    aggregator.follow_schedule()
    return aggregator.read()
