"""Ranking metrics for churn predictions.

Predictions have `churn_probability` and a 0/1 `is_churn` label. All metrics are computed from row counts per
distinct probability, so ties are handled together at no extra cost, and any number of models can be evaluated in
one query plan.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.defaults import TARGET_PCT
from holdfast.functions.numbers import ceil_percent_of
from holdfast.functions.sql import named_columns
from holdfast.operators.ordering import with_running_totals
from holdfast.operators.quantiles import with_bucket_index
from holdfast.operators.statistics import SKETCH_ACCURACY
from holdfast.runtime.small import join_summary

# Round metrics to this precision so that floating-point summation order cannot break ties between models.
METRIC_DECIMALS = 12

_MAX_CUTS = 1023

_COUNT_AGGREGATES = {"n_rows": "count(*)", "n_churn": "sum(int(is_churn))"}
_SUM_AGGREGATES = {"n_rows": "sum(n_rows)", "n_churn": "sum(n_churn)"}
_ROC_AUC = """try_divide(sum((n_rows - n_churn) * (n_churn_upto - n_churn / 2)),
                         double(sum(n_churn)) * sum(n_rows - n_churn))"""


def ranking_quality(
    predictions: DataFrame, group: Sequence[str], top_pct: int = TARGET_PCT
) -> DataFrame:
    """Compute exact `roc_auc`, average precision (`pr_auc`) and `lift` at the top `top_pct` percent, per group.

    If the cutoff falls within tied scores, their churners are counted proportionally, rounded to whole rows.
    """
    return ranking_quality_from_counts(
        count_by_score(predictions, group), group, top_pct
    )


def count_by_score(predictions: DataFrame, group: Sequence[str]) -> DataFrame:
    """Count `n_rows` and `n_churn` per group and distinct probability. The metrics need only these counts."""
    return predictions.groupBy(*group, "churn_probability").agg(
        *named_columns(**_COUNT_AGGREGATES)
    )


def ranking_quality_from_counts(
    counts: DataFrame, group: Sequence[str], top_pct: int = TARGET_PCT
) -> DataFrame:
    """Compute the `ranking_quality` metrics from the output of `count_by_score`."""
    top_n_expr = ceil_percent_of("n_rows_total", top_pct)
    cumulative_counts = _with_cumulative_counts(counts, group).selectExpr(
        "*", f"greatest(0, least(n_rows, {top_n_expr} - n_rows_upto + n_rows)) AS n_top"
    )
    metrics = cumulative_counts.groupBy(*group).agg(
        *named_columns(
            **_SUM_AGGREGATES,
            roc_auc=_ROC_AUC,
            pr_auc=_average_precision_expr("n_churn_upto / n_rows_upto"),
            top_n="sum(n_top)",
            top_churners="sum(floor(n_churn * (n_top / n_rows) + 0.5D))",
            threshold="min(churn_probability) FILTER (WHERE n_top > 0)",
        )
    )
    return metrics.selectExpr(
        "*", "try_divide(top_churners / top_n, n_churn / n_rows) AS lift"
    )


def curve_points(predictions: DataFrame, group: Sequence[str]) -> DataFrame:
    """Compute ROC and precision-recall curve points, using each distinct probability as a threshold, highest first."""
    false_positives_expr = "(n_rows_upto - n_churn_upto)"
    points = count_by_score(predictions, group).selectExpr("*", "1L AS n_points")
    return _with_cumulative_counts(points, group, "n_points").select(
        *group,
        *named_columns(
            point_number="n_points_upto",
            threshold="churn_probability",
            true_positives="n_churn_upto",
            false_positives=false_positives_expr,
            true_positive_rate="try_divide(n_churn_upto, n_churn_total)",
            false_positive_rate=f"try_divide({false_positives_expr}, n_rows_total - n_churn_total)",
            precision_rate="n_churn_upto / n_rows_upto",
        ),
    )


def approx_quality(predictions: DataFrame, group: Sequence[str]) -> DataFrame:
    """Approximate `roc_auc` and `pr_auc` in two scans that shuffle only quantile sketches and a histogram.

    The cut points are about a thousand quantiles of the churners' probabilities, and each cut point also gets its
    own bin. Large ties therefore stay exact, and ordering is lost only within bins of about 0.15% of the churners,
    however skewed the probabilities are. This keeps the errors below about 0.001 and 0.006, respectively.
    """
    fractions_expr = (
        f"array({', '.join(f'{step / (_MAX_CUTS - 1)}D' for step in range(_MAX_CUTS))})"
    )
    cuts = (
        predictions.filter("int(is_churn) = 1")
        .groupBy(*group)
        .agg(
            *named_columns(
                cuts=f"approx_percentile(churn_probability, {fractions_expr}, {SKETCH_ACCURACY})"
            )
        )
    )
    scores = predictions.select(*group, "churn_probability", "is_churn")
    scores_with_cuts = join_summary(scores, cuts, group, "left")
    bins = (
        with_bucket_index(
            scores_with_cuts, "churn_probability", "cuts", _MAX_CUTS, "cut"
        )
        .groupBy(
            *group, "cut", *named_columns(on_cut="get(cuts, cut) <=> churn_probability")
        )
        .agg(*named_columns(**_COUNT_AGGREGATES))
    )
    descending_window = (
        f"OVER (PARTITION BY {', '.join(group)} ORDER BY cut DESC, on_cut DESC)"
    )
    # For bins between two cut points, assume each churner is ranked in the middle of the bin.
    precision_expr = """IF(on_cut, n_churn_upto / n_rows_upto,
                      (n_churn_upto - (n_churn - 1) / 2) / (n_rows_upto - (n_rows - 1) / 2))"""
    return (
        bins.selectExpr(
            "*",
            *(
                f"sum({count_col}) {descending_window} AS {count_col}_upto"
                for count_col in _COUNT_AGGREGATES
            ),
        )
        .groupBy(*group)
        .agg(
            *named_columns(
                **_SUM_AGGREGATES,
                roc_auc=_ROC_AUC,
                pr_auc=_average_precision_expr(precision_expr),
            )
        )
    )


def with_best_flag(
    results: DataFrame, metric_col: str, tie_break_cols: Sequence[str], flag_col: str
) -> DataFrame:
    """Flag the row with the highest non-null `metric_col`, breaking ties by `tie_break_cols` in ascending order."""
    key_expr = f"struct({', '.join(tie_break_cols)})"
    best_key = results.filter(f"{metric_col} IS NOT NULL").selectExpr(
        f"min_by({key_expr}, struct(-{metric_col}, {key_expr}))"
    )
    return results.withColumn(flag_col, F.expr(key_expr).eqNullSafe(best_key.scalar()))


def _with_cumulative_counts(
    counts: DataFrame, group: Sequence[str], *extra_cols: str
) -> DataFrame:
    return with_running_totals(
        counts,
        group,
        "churn_probability",
        [*_COUNT_AGGREGATES, *extra_cols],
        descending=True,
    )


def _average_precision_expr(precision_expr: str) -> str:
    return f"round(try_divide(sum(n_churn * ({precision_expr})), sum(n_churn)), {METRIC_DECIMALS})"
