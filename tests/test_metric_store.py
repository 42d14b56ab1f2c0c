"""Test that metric loads are idempotent and commit names and values atomically."""

from datetime import date, datetime

import pytest

from holdfast.errors import DataError
from holdfast.plans.metrics.loads import (
    connected_tenure,
    count_metric_load,
    derived_metric_load,
    weekly_metric_catchup,
)
from holdfast.runtime.small import create_small_df
from holdfast.sources.metric_store import MetricStore
from holdfast.sources.workspace import Workspace
from holdfast.sql_definitions import load_sql
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    inject_crash,
    write_tables,
)

SUNDAY = datetime(2020, 2, 2)
CANDIDATES_SCHEMA = "account_id bigint, metric_time timestamp_ntz, metric_name string, metric_value double"


@pytest.fixture
def open_store(spark, tmp_path):
    """Return a factory for a store seeded with one registered metric value and one under the unregistered ID 9."""
    data_dir = write_tables(
        tmp_path / "in",
        metric_names=[(4, "old")],
        metric_values=[(1, SUNDAY, 4, 1.0), (1, SUNDAY, 9, 99.0)],
    )
    return lambda: MetricStore.copy_of(
        Workspace(spark, str(tmp_path / "out")), data_dir
    )


def test_load_preserves_existing_values_and_assigns_unused_ids_to_new_names(
    spark, open_store
):
    records = [
        (1, SUNDAY, "old", 2.0),
        (2, SUNDAY, "old", 3.0),
        (1, SUNDAY, "new", 4.0),
    ]
    candidates_df = create_small_df(spark, records, CANDIDATES_SCHEMA)

    inserted_df = open_store().load(candidates_df, ["old", "new"])

    assert collect_sorted_rows(inserted_df) == [
        (1, SUNDAY, "new", 4.0),
        (2, SUNDAY, "old", 3.0),
    ]
    assert open_store().names.ids == {"old": 4, "new": 10}
    assert open_store().load(candidates_df, ["old", "new"]).isEmpty()
    assert collect_sorted_rows(open_store().named_values().select("metric_value")) == [
        (1.0,),
        (3.0,),
        (4.0,),
    ]


def test_crash_before_commit_leaves_store_unchanged(spark, open_store):
    candidates_df = create_small_df(spark, [(1, SUNDAY, "new", 4.0)], CANDIDATES_SCHEMA)
    with inject_crash(Workspace, "save"), pytest.raises(SimulatedCrash):
        open_store().load(candidates_df, ["new"])

    assert open_store().names.ids == {"old": 4}
    assert open_store().values().count() == 2
    assert open_store().load(candidates_df, ["new"]).count() == 1


def test_copy_rejects_store_with_conflicting_metric_ids(spark, open_store, tmp_path):
    MetricStore(Workspace(spark, str(tmp_path / "out"))).load(
        create_small_df(spark, [], CANDIDATES_SCHEMA), ["old"]
    )
    with pytest.raises(DataError, match="registries disagree"):
        open_store()


def test_count_metric_load_is_idempotent(spark, tiny_data, tmp_path):
    first_run, second_run = (
        collect_sorted_rows(
            count_metric_load(spark, tiny_data, output_dir=str(tmp_path))
        )
        for _ in range(2)
    )
    assert first_run == second_run
    report = Workspace(spark, str(tmp_path)).load("reports/metric_coverage")
    assert len(report) == 3 and sum(row["n_rows"] for row in report) == len(first_run)


def test_derived_metric_load_is_idempotent(spark, tiny_data, tmp_path):
    assert not derived_metric_load(spark, tiny_data, output_dir=str(tmp_path)).isEmpty()
    assert derived_metric_load(spark, tiny_data, output_dir=str(tmp_path)).isEmpty()


def test_connected_tenure_is_written_to_metric_store(spark, tiny_data, tmp_path):
    tenure_df = connected_tenure(spark, tiny_data, output_dir=str(tmp_path))
    stored_df = MetricStore(Workspace(spark, str(tmp_path))).named_values(
        ["account_tenure"]
    )
    assert collect_sorted_rows(
        stored_df.selectExpr("account_id", "date(metric_time)", "int(metric_value)")
    ) == collect_sorted_rows(tenure_df)


def test_weekly_catchup_resumes_after_interruption_with_same_result(
    spark, awkward_data, tmp_path
):
    workspace = Workspace(spark, str(tmp_path))
    weekly_metric_catchup(
        spark, awkward_data, output_dir=workspace.root, last=date(2020, 3, 4)
    )
    with inject_crash(Workspace, "save", call=3), pytest.raises(SimulatedCrash):
        weekly_metric_catchup(spark, awkward_data, output_dir=workspace.root)
    assert MetricStore(workspace).load_days[-1] == date(2020, 3, 15)
    with pytest.raises(DataError, match="weekly since 2020-02-02"):
        weekly_metric_catchup(
            spark, awkward_data, output_dir=workspace.root, first=date(2020, 1, 5)
        )

    expected = run_sql(awkward_data, load_sql("weekly_metric_catchup"))
    for _ in range(2):
        assert_same_rows(
            weekly_metric_catchup(
                spark, awkward_data, output_dir=workspace.root
            ).toArrow(),
            expected,
        )
