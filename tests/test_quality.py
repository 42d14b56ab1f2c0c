"""Tests for data quality checks that must fail a job and cleaning steps that must not."""

import pytest

from holdfast.errors import DataError
from holdfast.operators import quality
from holdfast.operators.quality import (
    audit_duplicate_keys,
    build_bound_rules,
    count_removed_by_rule,
    require_equal_counts,
    require_same_keys,
    require_unique,
    with_strict_label,
)
from holdfast.plans.exploration.audits import label_audit
from holdfast.runtime.small import create_small_df
from holdfast.sources.tables import read_table
from tests.support import collect_sorted_rows, shuffles_of


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        ("string", [" Yes\t", "NO"]),
        ("boolean", [True, False]),
        ("int", [1, 0]),
        ("double", [1.0, 0.0]),
    ],
)
def test_strict_label_accepts_string_boolean_and_numeric_types(spark, kind, values):
    df = create_small_df(spark, [[value] for value in values], f"is_churn {kind}")
    assert [row.is_churn for row in with_strict_label(df).collect()] == [1, 0]


@pytest.mark.parametrize(
    ("kind", "values", "listed"),
    [
        (
            "string",
            ["t", "maybe", "maybe", None],
            r"\[{'value': 'maybe', 'count': 2}, {'value': None, 'count': 1}\]",
        ),
        ("double", [1.0, 0.5], r"\[{'value': '0.5', 'count': 1}\]"),
    ],
)
def test_strict_label_error_lists_invalid_values(spark, kind, values, listed):
    with pytest.raises(DataError, match=listed):
        with_strict_label(
            create_small_df(spark, [[value] for value in values], f"is_churn {kind}")
        )


def test_removed_row_is_counted_under_first_violated_rule(spark, caplog):
    df = create_small_df(
        spark,
        [(0, 5), (10, None), (11, 0), (-1, 9), (None, 0), (11, 9)],
        "a int, b int",
    )

    rules = build_bound_rules(df, {"a": 0, "ghost": 1}, {"b": 5, "a": 10})

    assert count_removed_by_rule(df, rules) == {
        "a >= 0": 2,
        "b <= 5": 2,
        "a <= 10": 1,
        "total": 5,
    }
    assert "ghost" in caplog.text


def test_key_audit_detects_conflicts_with_null_safe_equality(spark):
    records = [
        (1, None),
        (1, None),
        (2, None),
        (2, "a"),
        (3, "a"),
        (3, "A"),
        (3, "a"),
        (4, "a"),
    ]
    audit_df = audit_duplicate_keys(
        create_small_df(spark, records, "id int, text string"), ["id"]
    )
    assert tuple(audit_df.first()) == (8, 4, 4, 3, 2, False)


@pytest.mark.parametrize("one_bucket", [False, True])
def test_key_audit_handles_null_keys_nan_signed_zero_and_bucket_collisions(
    spark, monkeypatch, one_bucket
):
    if one_bucket:
        monkeypatch.setattr(quality, "_KEY_BUCKETS", 1)
    duplicate_rows = [(None, None, float("nan"))] * 2 + [(1, 1, 0.0), (1, 1, -0.0)]
    conflicting_rows = [
        (1, None, 1.0),
        (1, None, 2.0),
        (2, 2, float("nan")),
        (2, 2, None),
    ]
    unique_rows = [(None, 1, 3.0), (3, 3, None)]
    df = create_small_df(
        spark,
        duplicate_rows + conflicting_rows + unique_rows,
        "a int, b int, value double",
    )

    assert tuple(audit_duplicate_keys(df, ["a", "b"]).first()) == (
        10,
        6,
        4,
        4,
        2,
        False,
    )
    assert tuple(audit_duplicate_keys(df.drop("value"), ["a", "b"]).first()) == (
        10,
        6,
        4,
        4,
        0,
        False,
    )
    assert tuple(audit_duplicate_keys(df.limit(0), ["a", "b"]).first()) == (
        0,
        0,
        0,
        0,
        0,
        True,
    )


def test_key_audit_shuffle_size_stays_close_to_key_size(spark, tmp_path):
    df = spark.range(20_000).selectExpr(
        "id % 19990 AS id", "sha2(string(id), 512) AS text"
    )
    with shuffles_of(spark, tmp_path) as shuffle_metrics:
        audit = audit_duplicate_keys(df, ["id"]).first()
    assert tuple(audit) == (20_000, 19_990, 10, 10, 10, False)
    assert 0 < shuffle_metrics.n_bytes < 32 * 20_000


@pytest.mark.parametrize(("value", "n_conflicting"), [("0", 0), ("id", 1)])
def test_key_audit_avoids_task_skew_on_hot_key(
    spark, tmp_path, many_partitions, value, n_conflicting
):
    df = spark.range(20_000).selectExpr(
        "IF(id % 2 = 1, 1, id) AS key", f"{value} AS value"
    )
    with shuffles_of(spark, tmp_path) as shuffle_metrics:
        audit = audit_duplicate_keys(df, ["key"]).first()
    assert tuple(audit) == (20_000, 10_001, 9_999, 1, n_conflicting, False)
    assert 0 < shuffle_metrics.most_rows_in_a_task < 2_000


def test_key_and_count_checks_report_violations(spark):
    unique_df = spark.range(3)
    duplicated_df = spark.range(3).union(spark.range(2, 3))
    require_unique(unique_df, ["id"], "numbers")
    require_same_keys(unique_df, unique_df, ["id"], "numbers")
    with pytest.raises(DataError, match="'id': 2"):
        require_unique(duplicated_df, ["id"], "numbers")
    for mismatched_df in (duplicated_df, spark.range(2)):
        with pytest.raises(DataError, match="'id': 2"):
            require_same_keys(unique_df, mismatched_df, ["id"], "numbers")
    with pytest.raises(DataError, match="'read': 2"):
        require_equal_counts(written=3, read=2)


def test_failed_check_reports_path_to_full_violations_table(spark):
    with pytest.raises(DataError) as exc_info:
        require_unique(spark.range(100).selectExpr("id % 50 AS id"), ["id"], "numbers")
    assert collect_sorted_rows(spark.read.parquet(str(exc_info.value).split()[-1])) == [
        (key, 2) for key in range(50)
    ]


@pytest.mark.parametrize(
    "kind",
    ["boolean", "tinyint", "smallint", "int", "double", "decimal(3, 1)", "string"],
)
def test_jobs_read_labels_of_any_stored_type(spark, tiny_data, tmp_path, kind):
    history_df, training_df = (
        read_table(spark, tiny_data, name)
        for name in ("churn_history", "training_export")
    )
    history_df.withColumn("is_churn", history_df.is_churn.cast(kind)).write.parquet(
        f"{tmp_path}/churn_history.parquet"
    )
    relabelled_df = training_df.withColumn(
        "is_churn", (training_df.account_id % 2).cast(kind)
    )
    relabelled_df.write.parquet(f"{tmp_path}/training_export.parquet")

    audit_df = label_audit(spark, str(tmp_path), strict=True)

    assert collect_sorted_rows(
        audit_df.select("lenient_label", "strict_label", "rejected")
    ) == [(0, 0, False), (1, 1, False)]
    assert collect_sorted_rows(
        read_table(spark, str(tmp_path), "churn_history")
    ) == collect_sorted_rows(history_df)
