"""Tests that jobs grouping by high-cardinality keys scale task count, rather than task size, with their input."""

import uuid
from collections.abc import Callable
from datetime import date

import pytest

from holdfast.operators.quality import audit_duplicate_keys
from holdfast.plans.datasets import wide
from holdfast.plans.metrics import loads
from holdfast.runtime import sizing
from holdfast.sources.tables import read_table
from holdfast.sources.workspace import Workspace
from tests.support import write_tables


@pytest.fixture
def n_tasks(spark) -> int:
    """Return a task count above the session's default parallelism and shuffle partition count."""
    return 2 * max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def count_tasks_by_stage(
    spark, action: Callable[[], object]
) -> tuple[object, list[int]]:
    """Run `action` and return its result with the number of completed tasks in each stage."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return result, [
        stage.numCompletedTasks
        for stage in map(tracker.getStageInfo, stage_ids)
        if stage
    ]


def assert_parallelized_with_same_rows(
    spark, job, data_dir, monkeypatch, n_tasks
) -> None:
    expected = sorted(job(spark, data_dir).collect())
    monkeypatch.setattr(
        sizing,
        "ROWS_PER_TASK",
        read_table(spark, data_dir, "account_events").count() // n_tasks,
    )
    result_df, task_counts = count_tasks_by_stage(spark, lambda: job(spark, data_dir))
    assert sorted(result_df.collect()) == expected
    assert sum(count >= n_tasks for count in task_counts) >= 2


def test_partition_config_increases_only_for_large_inputs_and_is_restored_on_error(
    spark, monkeypatch, n_tasks
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 10)
    original_conf = spark.conf.getAll
    with sizing.tasks_sized_for(spark.range(10)):
        assert spark.conf.getAll == original_conf
    with pytest.raises(KeyError), sizing.tasks_sized_for(spark.range(10 * n_tasks)):
        assert spark.conf.get("spark.sql.files.minPartitionNum") == str(n_tasks)
        raise KeyError
    assert spark.conf.getAll == original_conf


def test_catchup_parallelism_scales_with_event_count(
    spark, tiny_data, monkeypatch, n_tasks
):
    assert_parallelized_with_same_rows(
        spark, loads.weekly_metric_catchup, tiny_data, monkeypatch, n_tasks
    )


def test_backfill_parallelism_scales_with_event_count(
    spark, tiny_data, monkeypatch, n_tasks
):
    assert_parallelized_with_same_rows(
        spark, loads.weekly_metric_backfill, tiny_data, monkeypatch, n_tasks
    )


def test_wide_dataset_parallelism_scales_with_subscriptions_and_metric_store(
    spark, tmp_path, monkeypatch, n_tasks
):
    data_dir = write_tables(
        tmp_path,
        accounts=[{"id": account_id} for account_id in range(10 * n_tasks)],
        subscriptions=[
            (account_id, date(2020, 1, 17), None, 1.0)
            for account_id in range(10 * n_tasks)
        ],
        account_events=[],
        event_types=[(0, "post")],
    )
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 10)
    original_write = Workspace.write
    shuffle_partitions = {}

    def spy_write(ws, name, df):
        shuffle_partitions[name] = int(spark.conf.get("spark.sql.shuffle.partitions"))
        return original_write(ws, name, df)

    monkeypatch.setattr(Workspace, "write", spy_write)
    wide_df = wide.raw_to_wide_dataset(spark, data_dir, first_week=date(2020, 5, 10))

    assert wide_df.count() == 10 * n_tasks
    table_names = [
        "sampled_periods",
        "sampled_observations",
        "metric_store/loads",
        "observed_metrics",
    ]
    assert [shuffle_partitions[name] for name in table_names] == [n_tasks] * len(
        table_names
    )


def test_key_audit_parallelism_scales_with_row_count(spark, monkeypatch, n_tasks):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 1_000 // n_tasks)
    df = spark.range(1_000).selectExpr("id % 900 AS id", "id >= 990 AS flag")
    audit, task_counts = count_tasks_by_stage(
        spark, lambda: audit_duplicate_keys(df, ["id"]).first()
    )
    assert tuple(audit) == (1_000, 900, 100, 100, 10, False)
    assert max(task_counts) >= n_tasks
