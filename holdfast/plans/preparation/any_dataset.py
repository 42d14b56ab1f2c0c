"""End-to-end feature preparation for a labelled dataset with an arbitrary schema."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.columns import LABELLED_KEY
from holdfast.defaults import CATEGORY_GROUPS
from holdfast.functions.sql import map_values
from holdfast.models.indicators import Grouping, IndicatorEncoder
from holdfast.models.scaling import SKEW_THRESHOLD
from holdfast.operators.categories import churn_confidence_intervals
from holdfast.operators.quality import require_valid_labels, strict_label
from holdfast.operators.quantiles import unpivot_metrics
from holdfast.operators.statistics import compute_summary_statistics
from holdfast.plans.preparation.history import REGRESSION_THRESHOLD, GroupedHistory
from holdfast.runtime.scratch import ScratchTable
from holdfast.sources.schemas import get_numeric_columns, require_columns
from holdfast.sources.tables import read_dataset
from holdfast.sources.workspace import Workspace


def any_dataset_prepare(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    table: str = "training_export",
    skew_limit: float = SKEW_THRESHOLD,
    threshold: float = REGRESSION_THRESHOLD,
    groupings: Mapping[str, Grouping] = CATEGORY_GROUPS,
    strict: bool = False,
) -> DataFrame:
    """Compute group scores for the numeric columns and one-hot encode the string columns of any labelled dataset.

    `table` only requires `account_id`, `observation_date` and `is_churn`. Exact duplicates are dropped. Rows with an
    invalid label are written to `label_quarantine`, and fail the job if `strict` is set. Writes `summary_stats`,
    `category_churn` and `model_inputs`, and saves the fitted transforms so that `rescore_current_customers` can
    apply them to an unlabelled table by using this output directory as its `model_dir`.
    """
    workspace = Workspace(spark, output_dir)
    dataset = read_dataset(spark, data_dir, table)
    require_columns(dataset, LABELLED_KEY, table)
    deduplicated_df = ScratchTable(dataset.distinct()).rows
    label = F.expr(strict_label(dataset))
    quarantined_df = workspace.replace(
        "label_quarantine", deduplicated_df.filter(label.isNull())
    )
    if strict:
        require_valid_labels(quarantined_df)
    valid_df = deduplicated_df.withColumn("is_churn", label).filter(
        "is_churn IS NOT NULL"
    )

    workspace.replace(
        "summary_stats",
        compute_summary_statistics(valid_df, get_numeric_columns(valid_df)),
    )
    fitted = GroupedHistory.fit(valid_df, threshold, skew_limit=skew_limit)
    encoder = IndicatorEncoder.fit(valid_df, groupings)
    fitted.save(workspace)
    encoder.save(workspace)
    if category_columns := list(encoder.groupings):
        intervals = churn_confidence_intervals(
            encoder.pooled(valid_df, ["is_churn"]), category_columns
        )
        workspace.replace(
            "category_churn",
            intervals.withColumnRenamed("dimension", "category_column"),
        )

    groups = fitted.groups
    scores = fitted.group_scores(keep=category_columns)
    workspace.replace(
        "model_inputs", encoder.wide(scores, [*LABELLED_KEY, *groups.names])
    )
    members_expr = map_values("metric", groups.members, "string(NULL)")
    return (
        unpivot_metrics(scores, groups.names, LABELLED_KEY)
        .selectExpr(
            *LABELLED_KEY,
            "metric AS feature",
            f"{members_expr} AS source_columns",
            "value AS feature_value",
        )
        .union(encoder.long(valid_df, LABELLED_KEY))
    )
