"""Feature distribution drift between two tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from holdfast.functions.sql import literal, named_columns, quoted
from holdfast.operators.categories import unpivot_levels
from holdfast.operators.ordering import with_running_totals
from holdfast.operators.quantiles import unpivot_metrics
from holdfast.runtime.scratch import ScratchTable
from holdfast.runtime.small import create_small_df

# Lower bound on a bin's share, so that a bin that is empty on one side adds a large but finite amount to the PSI.
MIN_SHARE = 0.0001

_COUNT_AGGREGATES = {"old": "count_if(NOT _is_new)", "new": "count_if(_is_new)"}


def feature_drift(
    history_df: DataFrame,
    current_df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    n_bins: int = 10,
) -> DataFrame:
    """Compute the population stability index `psi`, exact `ks_distance`, and unseen and null counts per `feature`.

    Numeric features are binned at the historical quantiles. Each categorical value gets its own bin, as does null.
    Both tables are aggregated to counts per distinct value, and a single running total over those counts yields
    the bins, the KS distance and the value range.
    """
    feature_cols = [quoted(column) for column in (*numeric_cols, *categorical_cols)]
    combined_df = history_df.selectExpr(*feature_cols, "false AS _is_new").union(
        current_df.selectExpr(*feature_cols, "true")
    )
    value_counts_df = ScratchTable(
        unpivot_metrics(combined_df, numeric_cols, ["_is_new"])
        .groupBy("metric", "value")
        .agg(*named_columns(**_COUNT_AGGREGATES))
    ).rows
    levels_df = unpivot_levels(
        combined_df,
        {column: quoted(column) for column in categorical_cols},
        ["_is_new"],
    )
    discrete_bins_df = (
        levels_df.groupBy("source_column", "own_level")
        .agg(*named_columns(**_COUNT_AGGREGATES))
        .selectExpr(
            "source_column AS feature", "own_level IS NULL AS is_null", "old", "new"
        )
        .union(
            value_counts_df.filter("value IS NULL").selectExpr(
                "metric", "true", "old", "new"
            )
        )
        .selectExpr(
            "*", "IF(old = 0 AND NOT is_null, new, 0) AS unseen", "double(NULL) AS gap"
        )
    )
    bins_df = discrete_bins_df.unionByName(
        _quantile_bins(value_counts_df.filter("value IS NOT NULL"), n_bins)
    )
    row_counts = {"old": history_df.count(), "new": current_df.count()}
    old_share, new_share = (
        f"greatest({side} / {n_rows}, {literal(MIN_SHARE)})"
        for side, n_rows in row_counts.items()
    )
    drift_df = bins_df.groupBy("feature").agg(
        *named_columns(
            psi=(
                f"sum(({new_share} - {old_share}) * ln({new_share} / {old_share}))"
                if all(row_counts.values())
                else "double(NULL)"
            ),
            ks_distance="max(gap)",
            n_unseen="sum(unseen)",
            history_nulls="sum(IF(is_null, old, 0))",
            current_nulls="sum(IF(is_null, new, 0))",
        )
    )
    all_features_df = create_small_df(
        history_df.sparkSession,
        zip([*numeric_cols, *categorical_cols]),
        "feature string",
    )
    return all_features_df.join(drift_df, "feature", "left").fillna(
        0, ["n_unseen", "history_nulls", "current_nulls"]
    )


def _quantile_bins(value_counts_df: DataFrame, n_bins: int) -> DataFrame:
    """Aggregate value counts into bins at the historical quantiles.

    A value is above the k-th cut point if and only if at least k / n_bins of the historical values are below it.
    """
    count_below = "(old_upto - old)"
    bin_index = (
        f"least({n_bins} * {count_below} div greatest(old_total, 1), {n_bins - 1})"
    )
    return (
        with_running_totals(
            value_counts_df, ["metric"], "value", list(_COUNT_AGGREGATES)
        )
        .groupBy(*named_columns(feature="metric", bin=bin_index))
        .agg(
            *named_columns(
                is_null="false",
                old="sum(old)",
                new="sum(new)",
                unseen=f"sum(IF(old_upto = 0 OR {count_below} = old_total, new, 0))",
                gap="max(abs(try_divide(old_upto, old_total) - try_divide(new_upto, new_total)))",
            )
        )
        .drop("bin")
    )
