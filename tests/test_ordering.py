"""Test ranks, running totals and quantiles against reference results, with groups that span many partitions."""

import numpy as np
import pandas as pd
import pytest

from holdfast.errors import DataError
from holdfast.operators.ordering import with_ranks, with_running_totals
from holdfast.operators.quantiles import (
    exact_quantiles,
    value_counts,
    with_bucket_index,
)
from holdfast.runtime import small
from holdfast.runtime.small import collect_bounded, join_summary, create_small_df
from tests.support import get_physical_plan, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.mark.parametrize("broadcast_bytes", [100_000, 1])
def test_ranks_match_pandas_when_ties_span_partitions(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(small, "SMALL_BYTES", broadcast_bytes)
    rng = np.random.default_rng(1)
    scores = np.where(rng.random(3_000) < 0.4, 0.5, rng.random(3_000).round(2))
    input_pdf = pd.DataFrame(
        {
            "model": rng.choice(["a", "a", "a", "b"], 3_000),
            "score": scores,
            "id": range(3_000),
        }
    )
    input_pdf.loc[0, "model"] = "lone"

    ranked_pdf = with_ranks(
        spark.createDataFrame(input_pdf), ["model"], "score", ["id"]
    ).toPandas()

    assert ranked_pdf.equals(ranked_pdf.sort_values(["model", "position"]))
    ranked_pdf = ranked_pdf.sort_values("id")
    by_model = input_pdf.groupby("model")["score"]
    assert list(ranked_pdf["position"]) == list(
        by_model.rank(method="first", ascending=False)
    )
    assert list(ranked_pdf["mean_position"]) == list(
        by_model.rank(method="average", ascending=False)
    )
    assert list(ranked_pdf["group_rows"]) == list(by_model.transform("size"))


def test_duplicate_rows_are_distributed_across_partitions_and_ranked_consecutively(
    spark,
):
    duplicates_df = spark.range(8_000, numPartitions=16).selectExpr(
        "'a' AS model", "0.5D AS score", "1 AS id"
    )

    ranked_pdf = (
        with_ranks(duplicates_df, ["model"], "score", ["id"])
        .selectExpr("*", "spark_partition_id() AS task")
        .toPandas()
    )

    assert sorted(ranked_pdf["position"]) == list(range(1, 8_001))
    assert set(ranked_pdf["mean_position"]) == {4_000.5}
    assert ranked_pdf["task"].value_counts().max() <= 2_000


@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_match_cumulative_sums(spark, descending):
    df = spark.range(1_000).selectExpr(
        "IF(id % 10 = 0, 'rare', 'common') AS kind", "id AS value", "id % 7 AS n"
    )

    totals_pdf = with_running_totals(
        df, ["kind"], "value", ["n"], descending
    ).toPandas()

    totals_pdf = totals_pdf.sort_values("value", ascending=not descending)
    assert list(totals_pdf["n_upto"]) == list(totals_pdf.groupby("kind")["n"].cumsum())
    assert list(totals_pdf["n_total"]) == list(
        totals_pdf.groupby("kind")["n"].transform("sum")
    )


def test_quantiles_match_numpy(spark):
    rng = np.random.default_rng(2)
    samples = {
        "smooth": rng.normal(size=997),
        "tied": rng.poisson(1, 500),
        "one": [3.5],
        "two": [-1, 1],
    }
    records = [
        (name, float(value)) for name, values in samples.items() for value in values
    ]
    values_df = create_small_df(
        spark, [*records, ("one", None), ("empty", None)], "metric string, value double"
    )

    quantiles = exact_quantiles(
        value_counts(values_df, ["metric"]), ["metric"], range(101), 100
    ).collect()

    assert len(quantiles) == 101 * len(samples)
    for row in quantiles:
        sorted_values = np.sort(samples[row.metric])
        assert row.quantile == pytest.approx(
            np.percentile(sorted_values, row.step), abs=1e-9
        )
        assert (
            row.floor_value == sorted_values[(len(sorted_values) - 1) * row.step // 100]
        )


def test_bucket_index_matches_numpy_searchsorted(spark):
    boundaries = [1.0, 2.0, 2.0, 2.0, 5.0]
    values = [0.0, 1.0, 1.5, 2.0, 3.0, 5.0, 9.0]
    df = create_small_df(
        spark,
        [(value, boundaries) for value in values],
        "value double, cuts array<double>",
    )

    result_df = with_bucket_index(df, "value", "cuts", len(boundaries), "below").select(
        "value", "below"
    )

    assert collect_sorted_rows(result_df) == list(
        zip(values, np.searchsorted(boundaries, values))
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_summary_uses_salted_join_above_broadcast_threshold(
    spark, monkeypatch, how
):
    skewed_df = spark.range(4_000, numPartitions=16).selectExpr(
        "id", "IF(id % 3 = 0, 0, id % 50) AS key"
    )
    summary_df = spark.range(40).selectExpr("id AS key", "id * 2 AS figure")

    broadcast_df = join_summary(skewed_df, summary_df, ["key"], how)
    monkeypatch.setattr(small, "SMALL_BYTES", 500)
    salted_df = join_summary(skewed_df, summary_df, ["key"], how)

    assert "BroadcastHashJoin" in get_physical_plan(broadcast_df)
    assert "Broadcast" not in get_physical_plan(salted_df)
    assert (
        collect_sorted_rows(salted_df)
        == collect_sorted_rows(broadcast_df)
        == collect_sorted_rows(skewed_df.join(summary_df, "key", how))
    )
    assert (
        salted_df.where("key = 0").selectExpr("spark_partition_id()").distinct().count()
        > 3
    )


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(5), "numbers", 5)) == 5
    with pytest.raises(DataError, match="at most 4 rows of numbers"):
        collect_bounded(spark.range(5), "numbers", 4)
