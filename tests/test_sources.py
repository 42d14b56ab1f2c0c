"""Tests for table readers, CSV round trips and the write guarantees of a job's workspace."""

import json
import shutil
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from holdfast.errors import DataError
from holdfast.functions.sql import literal
from holdfast.runtime.scratch import ScratchTable, discard, get_scratch_dir
from holdfast.runtime.small import create_small_df
from holdfast.sources import workspace
from holdfast.sources.csv import CSV_MULTILINE_KEY, read_csv
from holdfast.sources.resumable import ResumableRun
from holdfast.sources.tables import read_table, stream_table
from holdfast.sources.workspace import Workspace
from tests.support import read_export, collect_sorted_rows

# Synthetic strings that CSV writers and SQL parsers often mishandle.
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "\t",
    "a,b",
    '"',
    '""',
    "a\nb",
    "a\r\nb",
    "\r",
    "\\",
    '\\"',
    "\\N",
    "#x",
    "NA",
    "null",
]
EDGE_CASE_STRINGS += ["'", "${env:HOME}", "\0", "Côte d'Ivoire", "日本", "x" * 10_000]


def test_csv_round_trip_preserves_values(spark, tmp_path):
    schema = {"text": "string", "id": "bigint", "amount": "double", "day": "date"}
    records = [
        (
            text,
            2**63 - 1 - index,
            [0.1 + 0.2, 1e-300, None][index % 3],
            [date(1, 1, 1), None][index % 2],
        )
        for index, text in enumerate(EDGE_CASE_STRINGS)
    ]
    df = create_small_df(spark, records, ", ".join(map(" ".join, schema.items())))
    ws = Workspace(spark, str(tmp_path))

    assert ws.export_csv("export", df, ["id"]) == len(records)
    assert collect_sorted_rows(
        read_csv(spark, ws.path("export"), schema)
    ) == collect_sorted_rows(df)


def test_sql_literal_escapes_edge_case_strings(spark):
    assert (
        list(spark.range(1).selectExpr(*map(literal, EDGE_CASE_STRINGS)).first())
        == EDGE_CASE_STRINGS
    )


def test_read_csv_resolves_columns_by_name_and_validates_them(spark, tmp_path):
    path = tmp_path / "rows.csv"
    path.write_text("extra,amount,flag\nx,1.5,t\ny,n/a,f\nz,inf,\n")

    lenient_df = read_csv(
        spark, str(path), {"flag": "boolean", "amount": "double"}, lenient=["amount"]
    )
    assert collect_sorted_rows(lenient_df) == [(None, None), (False, None), (True, 1.5)]
    with pytest.raises(
        Exception, match="Column amount holds a value that is no double: n/a"
    ):
        read_csv(spark, str(path), {"amount": "double"}).collect()
    with pytest.raises(DataError, match="id, day"):
        read_csv(spark, str(path), {"id": "bigint", "amount": "double", "day": "date"})


def test_read_csv_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "one.csv").write_text("a,b\n1,2\n")
    (tmp_path / "two.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_csv(spark, str(tmp_path), {"a": "int", "b": "int"}).collect()


@pytest.mark.parametrize("name", ["training_export", "churn_history"])
def test_read_table_supports_csv_input(spark, awkward_data, tmp_path, name):
    ws = Workspace(spark, str(tmp_path / "out"))
    df = read_table(spark, awkward_data, name)
    ws.export_csv(name, df)
    shutil.copytree(ws.path(name), tmp_path / "in" / f"{name}.csv")
    assert collect_sorted_rows(
        read_table(spark, str(tmp_path / "in"), name)
    ) == collect_sorted_rows(df)


def test_read_table_validates_schema(spark, tmp_path):
    spark.sql("SELECT 1 AS account_id").write.parquet(
        str(tmp_path / "observations.parquet")
    )
    event_types_df = spark.sql(
        "SELECT 'one' AS event_type_id, 'like' AS event_type_name"
    )
    event_types_df.write.parquet(str(tmp_path / "event_types.parquet"))
    with pytest.raises(
        DataError, match="absent from observations: observation_date, is_churn"
    ):
        read_table(spark, str(tmp_path), "observations")
    with pytest.raises(DataError, match="event_type_id is string, not bigint"):
        read_table(spark, str(tmp_path), "event_types")


def test_csv_is_splittable_when_multiline_is_disabled(spark, tmp_path):
    session = spark.newSession()
    path = tmp_path / "rows.csv"
    session.conf.set(CSV_MULTILINE_KEY, "false")
    session.conf.set("spark.sql.files.maxPartitionBytes", 1_000)
    path.write_text("\n".join(["id", *map(str, range(1_000))]))
    df = read_csv(session, str(path), {"id": "int"})
    assert df.rdd.getNumPartitions() > 1 and collect_sorted_rows(df) == list(
        zip(range(1_000))
    )


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo"])
def test_timestamps_are_normalized_to_utc_regardless_of_session_timezone(
    spark, configure, tmp_path, zone
):
    configure("spark.sql.session.timeZone", zone)
    event_sql = (
        "SELECT 1L, TIMESTAMP'2020-03-01 23:30:00.000001+02:00', 2L, DATE'2020-03-01'"
    )
    events_df = spark.sql(event_sql).toDF(
        "account_id", "event_time", "event_type_id", "received_date"
    )
    events_df.write.parquet(str(tmp_path / "account_events.parquet"))
    rows = read_table(spark, str(tmp_path), "account_events").collect()
    writer = stream_table(
        spark, str(tmp_path), "account_events", 9
    ).writeStream.trigger(availableNow=True)
    writer.foreachBatch(
        lambda batch_df, _: rows.extend(batch_df.collect())
    ).start().awaitTermination()
    assert [row.event_time for row in rows] == [datetime(2020, 3, 1, 21, 30, 0, 1)] * 2


def test_report_over_row_limit_is_written_as_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(workspace, "SMALL_ROWS", 3)
    ws = Workspace(spark, str(tmp_path))
    assert ws.report("short", spark.range(3)) == [{"id": 0}, {"id": 1}, {"id": 2}]
    ws.report("long", spark.range(4))
    assert ws.read_version(ws.load("reports/long")["table"]).count() == 4


def test_workspace_discards_only_its_own_versions(spark, tmp_path):
    previous_ws = Workspace(spark, str(tmp_path))
    ws = Workspace(spark, str(tmp_path))
    versions = [owner.write("table", spark.range(1)) for owner in (previous_ws, ws)]
    for version in versions:
        ws.discard(version)
    assert ws.versions("table") == versions[:1]


def test_partitioned_export_is_sorted_across_files(spark, many_partitions, tmp_path):
    ws = Workspace(spark, str(tmp_path))
    df = spark.range(999).selectExpr("hash(id) AS value", "string(id % 2) AS part")
    ws.export_csv("export", df, ["value"], partition_by=["part"])

    partition_dir = Path(ws.path("export"), "part=1")
    values = [int(record["value"]) for record in read_export(partition_dir)]
    assert len(list(partition_dir.glob("*.csv"))) > 1
    assert len(values) == 499 and values == sorted(values)


def test_sorted_export_distributes_duplicate_rows_across_files(
    spark, many_partitions, tmp_path
):
    ws = Workspace(spark, str(tmp_path))
    assert (
        ws.export_csv(
            "export",
            spark.range(800, numPartitions=8).selectExpr("id div 799 AS key"),
            ["key"],
        )
        == 800
    )
    assert (
        max(
            len(path.read_text().splitlines())
            for path in Path(ws.path("export")).glob("*.csv")
        )
        < 300
    )


def test_failed_replace_preserves_previous_table(spark, tmp_path):
    ws = Workspace(spark, str(tmp_path))
    ws.replace("table", spark.range(3))
    with pytest.raises(Exception, match="disk on fire"):
        ws.replace(
            "table",
            spark.range(99).filter("IF(id = 98, raise_error('disk on fire'), true)"),
        )
    assert ws.read("table").count() == 3

    ws.replace("table", spark.range(5))
    assert ws.read("table").count() == 5


def test_save_overwrites_document_and_load_reports_missing_name(spark, tmp_path):
    ws = Workspace(spark, str(tmp_path))
    ws.save("settings", {"country": "Côte d'Ivoire"})
    ws.save("settings", {"country": "日本", "day": date(2020, 5, 10)})

    assert ws.load("settings") == {"country": "日本", "day": "2020-05-10"}
    assert json.loads(Path(ws.path("settings")).read_text(encoding="utf-8")) == ws.load(
        "settings"
    )
    with pytest.raises(DataError, match="Nothing is saved as model"):
        ws.load("model")


def test_run_resumes_only_if_unfinished_and_settings_match(spark, tmp_path):
    ws, executed = Workspace(spark, str(tmp_path)), []

    def run_job(label: str, as_of: date, finish: bool) -> None:
        run = ResumableRun(ws, "job", as_of=as_of)
        run.step("stage", [], lambda: executed.append(label))
        if finish:
            run.finish()

    run_job("first", date(2020, 5, 3), finish=False)
    run_job("other settings", date(2020, 5, 10), finish=False)
    run_job("resumed", date(2020, 5, 10), finish=True)
    run_job("after finishing", date(2020, 5, 10), finish=True)
    assert executed == ["first", "other settings", "after finishing"]


def test_workspace_defaults_to_checkpoint_dir(spark):
    assert Workspace(spark).root.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_scratch_table_reports_uncompressed_in_memory_size(spark):
    table = ScratchTable(
        spark.range(100).selectExpr(
            "array(struct(array_repeat(repeat('x', 992), 10))) AS nested"
        )
    )
    assert table.n_rows == 100 and table.n_bytes == pytest.approx(1_000_000, rel=0.01)
    discard(table)
    assert not Path(table.folder.root).exists()


def test_scratch_dir_falls_back_to_temp_dir_only_in_local_mode():
    checkpoint_dirs = []

    def make_fake_session(master: str) -> SimpleNamespace:
        context = SimpleNamespace(
            master=master,
            getCheckpointDir=lambda: None,
            setCheckpointDir=checkpoint_dirs.append,
        )
        return SimpleNamespace(conf={}, sparkContext=context)

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(make_fake_session("yarn"))
    assert [get_scratch_dir(make_fake_session("local[2]"))] == checkpoint_dirs
    assert Path(checkpoint_dirs[0]).is_dir()
