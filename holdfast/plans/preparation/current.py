"""Jobs that apply the transforms fitted on historical data to current customers.

Nothing is refitted on current data, because model inputs must be scaled as they were in training. If `model_dir`
is set, the jobs load the transforms saved there by `grouped_scores_prepare` and `category_dummies`, or by
`any_dataset_prepare`. Otherwise they first fit them on the history.
"""

from pyspark.sql import DataFrame, SparkSession

from holdfast.columns import DEMOGRAPHIC_COLUMNS, OBSERVATION_KEY
from holdfast.defaults import COUNTRY_GROUPS
from holdfast.errors import DataError
from holdfast.functions.sql import map_values
from holdfast.models.grouping import MetricGroups
from holdfast.models.indicators import IndicatorEncoder
from holdfast.models.scaling import MetricScaler
from holdfast.operators.quality import require_same_keys
from holdfast.operators.quantiles import unpivot_metrics
from holdfast.plans.preparation.history import (
    LOADING_MATRIX,
    SCORE_PARAMS,
    GroupedHistory,
)
from holdfast.sources.schemas import get_numeric_columns
from holdfast.sources.tables import read_dataset, read_table
from holdfast.sources.workspace import Workspace


def current_metric_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    model_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Standardize current customers' metrics with the scaler fitted on the history."""
    workspace = Workspace(spark, output_dir)
    if model_dir is None:
        history = read_table(spark, data_dir, "churn_history")
        workspace.save(
            SCORE_PARAMS,
            MetricScaler.fit(history, get_numeric_columns(history)).to_document(),
        )
    scaler = MetricScaler.from_document(
        Workspace(spark, model_dir or workspace.root).load(SCORE_PARAMS)
    )
    customers = get_scorable_customers(workspace, data_dir, scaler, strict)
    scores = scaler.transform(customers, OBSERVATION_KEY)
    return unpivot_metrics(scores, scaler.metrics, OBSERVATION_KEY).withColumnRenamed(
        "value", "score"
    )


def current_segment_table(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    model_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Return current customers' group scores with their raw channel, country and age, for segmentation."""
    workspace = Workspace(spark, output_dir)
    if model_dir is None:
        GroupedHistory.fit(read_table(spark, data_dir, "churn_history")).save(workspace)
    scaler, groups = _load_grouping(Workspace(spark, model_dir or workspace.root))
    customers = get_scorable_customers(workspace, data_dir, scaler, strict)
    segments = workspace.replace(
        "current_segments", _build_segments(customers, scaler, groups)
    )
    group_sizes = {name: len(weights) for name, weights in groups.loadings.items()}
    return unpivot_metrics(
        segments, groups.names, [*OBSERVATION_KEY, *DEMOGRAPHIC_COLUMNS]
    ).selectExpr(
        *OBSERVATION_KEY,
        "metric AS group_name",
        f"int({map_values('metric', group_sizes)}) AS group_size",
        "value AS group_score",
        *DEMOGRAPHIC_COLUMNS,
    )


def current_category_dummies(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """One-hot encode current customers' categorical columns using exactly the indicators fitted on the history."""
    if model_dir is None:
        encoder = IndicatorEncoder.fit(
            read_table(spark, data_dir, "churn_history"), {"country": COUNTRY_GROUPS}
        )
    else:
        encoder = IndicatorEncoder.load(Workspace(spark, model_dir))
    indicators_df = encoder.long(
        read_table(spark, data_dir, "current_customers"), OBSERVATION_KEY
    )
    return indicators_df.selectExpr(
        *OBSERVATION_KEY, "feature AS indicator_name", "flag"
    )


def rescore_current_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    model_dir: str | None = None,
    table: str = "current_customers",
    strict: bool = False,
) -> DataFrame:
    """Build model inputs for current customers, with the same group scores, indicators and column order as training.

    `table` can be any dataset keyed by account and date that contains the fitted metric and categorical columns.
    """
    workspace = Workspace(spark, output_dir)
    if model_dir is None:
        history = read_table(spark, data_dir, "churn_history")
        GroupedHistory.fit(history).save(workspace)
        IndicatorEncoder.fit(history, {"country": COUNTRY_GROUPS}).save(workspace)
    model_workspace = Workspace(spark, model_dir or workspace.root)
    scaler, groups = _load_grouping(model_workspace)
    encoder = IndicatorEncoder.load(model_workspace)

    customers = get_scorable_customers(workspace, data_dir, scaler, strict, table)
    workspace.replace("current_scores", scaler.transform(customers, OBSERVATION_KEY))
    segments = workspace.replace(
        "current_segments", _build_segments(customers, scaler, groups)
    )
    encoded_df = encoder.wide(customers, OBSERVATION_KEY)
    require_same_keys(
        segments, encoded_df, OBSERVATION_KEY, "group scores and indicators"
    )
    group_scores = segments.select(*OBSERVATION_KEY, *groups.names)
    workspace.replace(
        "current_model_inputs", group_scores.join(encoded_df, list(OBSERVATION_KEY))
    )
    indicators_df = encoder.long(customers, OBSERVATION_KEY).drop("source_column")
    features = unpivot_metrics(group_scores, groups.names, OBSERVATION_KEY).union(
        indicators_df
    )
    return features.toDF(*OBSERVATION_KEY, "feature", "feature_value")


def _load_grouping(workspace: Workspace) -> tuple[MetricScaler, MetricGroups]:
    return MetricScaler.from_document(workspace.load(SCORE_PARAMS)), MetricGroups(
        workspace.load(LOADING_MATRIX)
    )


def get_scorable_customers(
    workspace: Workspace,
    data_dir: str,
    scaler: MetricScaler,
    strict: bool,
    table: str = "current_customers",
) -> DataFrame:
    """Return customers with valid metrics. Write the rest to `current_quarantine`, failing on any if `strict`."""
    validated_df = scaler.with_rejection(read_dataset(workspace.spark, data_dir, table))
    quarantined_df = workspace.replace(
        "current_quarantine", validated_df.filter("rejected_for IS NOT NULL")
    )
    rejection_counts = workspace.report(
        "current_quarantine", quarantined_df.groupBy("rejected_for").count()
    )
    if strict and rejection_counts:
        raise DataError(
            f"Some current customers have missing or negative measures: {rejection_counts}"
        )
    return validated_df.filter("rejected_for IS NULL").drop("rejected_for")


def _build_segments(
    customers: DataFrame, scaler: MetricScaler, groups: MetricGroups
) -> DataFrame:
    # Age is both scaled and returned as is, so pass the raw demographics through in a struct.
    passthrough_columns = [*OBSERVATION_KEY, "raw"]
    demographic_columns = [
        column for column in DEMOGRAPHIC_COLUMNS if column in customers.columns
    ]
    with_raw_df = customers.selectExpr(
        "*", f"struct({', '.join(demographic_columns)}) AS raw"
    )
    return groups.transform(
        scaler.transform(with_raw_df, passthrough_columns), passthrough_columns
    ).select(*OBSERVATION_KEY, *groups.names, "raw.*")
