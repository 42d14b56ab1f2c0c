from datetime import date
from pathlib import Path

import pytest

from holdfast.catalog import discover_jobs
from holdfast.cli import build_parser, main
from holdfast.plans.lifecycle.rates import account_churn_rate


def test_help_lists_all_jobs():
    assert set(discover_jobs()) <= set(build_parser().format_help().split())


def test_docs_list_all_jobs():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in discover_jobs() if f"| `{name}` |" not in jobs_doc] == []


def test_runs_job_with_options_and_saves_output(spark, tiny_data, tmp_path, capsys):
    main(
        [
            "account_churn_rate",
            tiny_data,
            "--start",
            "2020-02-01",
            "--save-to",
            str(tmp_path / "rate"),
        ]
    )

    assert "retention_rate" in capsys.readouterr().out
    expected_df = account_churn_rate(spark, tiny_data, start=date(2020, 2, 1))
    assert spark.read.parquet(str(tmp_path / "rate")).collect() == expected_df.collect()


def test_exits_with_message_on_data_error(spark, tmp_path):
    with pytest.raises(
        SystemExit, match="top_fraction_lift: There is no table risk_scores"
    ):
        main(["top_fraction_lift", str(tmp_path)])
