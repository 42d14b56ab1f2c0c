"""Tests for correlations, scaling, metric grouping and one-hot encoding, and their reuse on current customers."""

import shutil

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from holdfast.errors import DataError
from holdfast.models.grouping import MetricGroups
from holdfast.models.indicators import IndicatorEncoder
from holdfast.models.scaling import MetricScaler
from holdfast.operators.correlation import CorrelationMatrix
from holdfast.plans.exploration.profiles import country_group_churn
from holdfast.plans.preparation.any_dataset import any_dataset_prepare
from holdfast.plans.preparation.current import (
    current_metric_scores,
    rescore_current_customers,
)
from holdfast.plans.preparation.history import category_dummies, grouped_scores_prepare
from holdfast.runtime.small import create_small_df
from holdfast.sources.tables import read_table
from holdfast.sources.workspace import Workspace
from holdfast.sql_definitions import load_sql
from tests.support import collect_sorted_rows, run_sql


def test_correlation_excludes_nulls_pairwise_across_partitions(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=400)
    pdf = pd.DataFrame(
        {
            "base": base,
            "offset": 1e9 + base + rng.normal(size=400),
            "gappy": np.where(base > 0, rng.normal(size=400), np.nan),
            "flat_beside_gappy": np.where(base > 0, 0.1, base),
            "flat": 0.1,
            "lone": [1.0] + [np.nan] * 399,
        }
    )
    df = spark.createDataFrame(pa.Table.from_pandas(pdf)).repartition(40)

    correlations = CorrelationMatrix.of(df, list(pdf))

    assert correlations.matrix == pytest.approx(
        pdf.corr().to_numpy(), abs=1e-6, nan_ok=True
    )
    assert (correlations.n_pairs == pdf.notna().astype(int).T @ pdf.notna()).all(
        axis=None
    )


def test_metrics_are_grouped_transitively_by_positive_correlation():
    matrix = np.eye(5)
    for i, j, value in [(1, 3, 0.5), (3, 4, 0.9), (0, 1, -0.9), (0, 2, np.nan)]:
        matrix[i, j] = matrix[j, i] = value
    correlations = CorrelationMatrix(list("edcba"), np.ones((5, 5)), matrix)

    groups = MetricGroups.fit(correlations, 0.5)

    assert groups.members == {"group_1": "d, b, a", "group_2": "e", "group_3": "c"}
    assert groups.metric_order == list("abdec")
    with pytest.raises(DataError, match="ghost"):
        correlations.ordered(["a", "ghost"])


def test_scaler_rejects_zero_std_and_missing_columns(spark):
    params = {"skew_score": True, "fattail_score": False, "mean": 1.0, "std": 2.0}
    with pytest.raises(DataError, match="not positive for likes"):
        MetricScaler.from_document({"likes": {**params, "std": 0.0}})
    with pytest.raises(DataError, match="absent from the rows to score: likes"):
        MetricScaler.from_document({"likes": params}).transform(spark.range(1), ["id"])


def test_encoder_rejects_country_in_multiple_groups(spark):
    df = create_small_df(spark, [("web", "TR")], "channel string, country string")
    with pytest.raises(ValueError, match="'TR' is in two groups"):
        IndicatorEncoder.fit(df, {"country": {"Europe": ["TR"], "Asia": ["JP", "TR"]}})


def test_category_dummies_encodes_every_level_of_high_cardinality_column(
    spark, tmp_path
):
    history_df = spark.range(5_000).selectExpr(
        "id AS account_id",
        "current_date() AS observation_date",
        "false AS is_churn",
        "string(id) AS channel",
    )
    history_df.selectExpr("*", "'US' AS country").write.parquet(
        str(tmp_path / "churn_history.parquet")
    )
    ws = Workspace(spark, str(tmp_path / "out"))

    flags_df = category_dummies(spark, str(tmp_path), output_dir=ws.root)

    expected_flag_expr = (
        "indicator_name IN ('channel_' || account_id, 'country_group_North America')"
    )
    assert flags_df.selectExpr(
        "count(*)", f"count_if(flag != int({expected_flag_expr}))"
    ).first() == (5_000 * 5_003, 0)
    assert ws.read("indicators").count() == 5_003
    assert ws.read("history_indicators").where("account_id = 7").first().indicators == [
        "channel_7",
        "country_group_North America",
    ]


def test_schema_changes_propagate_from_history_to_current_customers(
    spark, tiny_data, tmp_path
):
    data_dir = str(tmp_path)
    ws = Workspace(spark, str(tmp_path / "saved"))
    added_columns = [
        "int(customer_age * 2) AS `own score`",
        "IF(account_id % 2 = 0, 'phone', 'tablet') AS device",
    ]
    for name in ("churn_history", "current_customers"):
        modified_df = (
            read_table(spark, tiny_data, name)
            .drop("dislike_pcnt")
            .selectExpr("*", *added_columns)
        )
        modified_df.write.parquet(f"{data_dir}/{name}.parquet")

    grouped_scores_prepare(spark, data_dir, output_dir=ws.root, skew_limit=1e9)
    category_dummies(spark, data_dir, output_dir=ws.root)
    rescored_df = rescore_current_customers(spark, data_dir, model_dir=ws.root)

    profiled_metrics = {row.metric for row in ws.read("summary_stats").collect()}
    assert "own score" in profiled_metrics and "dislike_pcnt" not in profiled_metrics
    assert "customer_age, own score" in ws.load("group_members").values()
    assert not any(params["skew_score"] for params in ws.load("score_params").values())
    phone_rows = rescored_df.where("feature = 'device_phone'").collect()
    assert phone_rows and all(
        row.feature_value == (row.account_id % 2 == 0) for row in phone_rows
    )
    grouped_df = country_group_churn(
        spark, data_dir, column="device", groups={"mobile": ["phone", "tablet"]}
    )
    assert collect_sorted_rows(grouped_df.select("device_group", "row_share")) == [
        ("mobile", 1)
    ]


def test_any_dataset_prepare_infers_features_from_schema_and_supports_rescoring(
    spark, tmp_path
):
    # Synthetic data: visits and clicks are positively correlated, and the last row duplicates the first.
    (tmp_path / "shop.csv").write_text(
        "account_id,observation_date,tier,spend,visits,is_churn,clicks\n"
        "1,2020-01-01,gold,5,1,Yes,10\n2,2020-01-01,silver,2,2,f,20\n3,2020-01-01,,5,3,0,30\n"
        "4,2020-01-01,tin,99,99,maybe,0\n1,2020-01-01,gold,5,1,Yes,10\n"
    )
    (tmp_path / "new.csv").write_text(
        "account_id,observation_date,tier,spend,visits,clicks\n9,2020-02-01,tin,4,4,40\n"
    )
    data_dir = str(tmp_path)
    ws = Workspace(spark, str(tmp_path / "out"))
    options = {
        "table": "shop",
        "threshold": 0.25,
        "groupings": {"tier": {"top": ["gold"]}},
    }

    prepared_pdf = any_dataset_prepare(
        spark, data_dir, output_dir=ws.root, **options
    ).toPandas()

    assert dict(zip(prepared_pdf.account_id, prepared_pdf.is_churn)) == {
        1: 1,
        2: 0,
        3: 0,
    }
    values = prepared_pdf.pivot(
        index=["feature", "source_columns"],
        columns="account_id",
        values="feature_value",
    )
    assert {key: list(row) for key, row in values.iterrows()} == {
        ("group_1", "visits, clicks"): pytest.approx([-2, 0, 2]),
        ("group_2", "spend"): pytest.approx(np.array([1, -2, 1]) / 3**0.5),
        ("tier_group_top", "tier"): [1, 0, 0],
        ("tier_group_silver", "tier"): [0, 1, 0],
        ("tier_group_-na-", "tier"): [0, 0, 1],
        ("tier_group_nan", "tier"): [0, 0, 0],
    }
    assert ws.read("model_inputs").columns[3:] == sorted(set(prepared_pdf.feature))
    assert [row.is_churn for row in ws.read("label_quarantine").collect()] == ["maybe"]
    assert collect_sorted_rows(ws.read("summary_stats").select("metric", "mean")) == [
        ("clicks", 20),
        ("spend", 4),
        ("visits", 2),
    ]
    assert collect_sorted_rows(ws.read("category_churn")["category", "n_churn"]) == [
        ("-na-", 0),
        ("silver", 0),
        ("top", 1),
    ]
    rescored_df = rescore_current_customers(
        spark, data_dir, model_dir=ws.root, table="new"
    )
    assert collect_sorted_rows(
        rescored_df.where("feature_value != 0").select("feature", "feature_value")
    ) == [("group_1", 4)]
    with pytest.raises(DataError, match="maybe"):
        any_dataset_prepare(spark, data_dir, strict=True, **options)


def test_string_columns_are_one_hot_encoded_for_each_labelled_training_row(
    spark, awkward_data
):
    prepared_df = any_dataset_prepare(spark, awkward_data)
    valid_labels_sql = (
        f"SELECT raw_label FROM ({load_sql('label_audit')}) WHERE NOT rejected"
    )
    n_rows = run_sql(
        awkward_data,
        f"SELECT DISTINCT * FROM training_export WHERE is_churn IN ({valid_labels_sql})",
    ).num_rows
    flag_sums_df = (
        prepared_df.where("NOT startswith(feature, 'group_')")
        .groupBy("source_columns")
        .sum("feature_value")
    )
    assert dict(flag_sums_df.collect()) == dict.fromkeys(
        ["channel", "country", "current_plan"], n_rows
    )
    feature_counts = dict(prepared_df.groupBy("feature").count().collect())
    assert set(feature_counts.values()) == {n_rows} and {
        "channel_group_appstore",
        "current_plan_nan",
    } <= set(feature_counts)


def test_strict_rescoring_raises_on_unscorable_customers(spark, awkward_data):
    with pytest.raises(DataError, match="customer_age"):
        current_metric_scores(spark, awkward_data, strict=True)
