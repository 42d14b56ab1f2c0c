"""Jobs that fit metric scaling, metric groups and one-hot encoding on the labelled history."""

from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from holdfast.columns import LABELLED_KEY
from holdfast.defaults import COUNTRY_GROUPS
from holdfast.functions.sql import is_in, map_values, quoted
from holdfast.models.grouping import MetricGroups
from holdfast.models.indicators import IndicatorEncoder
from holdfast.models.scaling import SKEW_THRESHOLD, MetricScaler
from holdfast.operators.correlation import CorrelationMatrix
from holdfast.operators.quantiles import unpivot_metrics
from holdfast.plans.exploration.profiles import dataset_summary_stats
from holdfast.runtime.scratch import materialize
from holdfast.runtime.small import create_small_df
from holdfast.sources.schemas import get_numeric_columns
from holdfast.sources.tables import read_table
from holdfast.sources.workspace import Workspace

# Minimum correlation for grouping two metrics, in exploration and in regression respectively.
EXPLORATION_THRESHOLD = 0.5
REGRESSION_THRESHOLD = 0.55

# Names of the saved artifacts that are loaded when scoring current customers.
SCORE_PARAMS = "score_params"
LOADING_MATRIX = "loading_matrix"


@dataclass(frozen=True)
class GroupedHistory:
    """The historical dataset with its fitted scaler, correlation matrix and metric groups."""

    rows: DataFrame
    scaler: MetricScaler
    correlations: CorrelationMatrix
    groups: MetricGroups

    @classmethod
    def fit(
        cls,
        history: DataFrame,
        threshold: float = REGRESSION_THRESHOLD,
        fat_tails: bool = True,
        skew_limit: float = SKEW_THRESHOLD,
    ) -> Self:
        """Fit the scaler and metric groups on all numeric columns except the key and label."""
        scaler = MetricScaler.fit(
            history, get_numeric_columns(history), fat_tails, skew_limit
        )
        correlations = CorrelationMatrix.of(
            scaler.transform(history, []), scaler.metrics
        )
        return cls(
            history, scaler, correlations, MetricGroups.fit(correlations, threshold)
        )

    def metric_scores(self) -> DataFrame:
        return self.scaler.transform(self.rows, LABELLED_KEY)

    def group_scores(self, keep: Sequence[str] = ()) -> DataFrame:
        passthrough_columns = [*LABELLED_KEY, *map(quoted, keep)]
        return self.groups.transform(
            self.scaler.transform(self.rows, passthrough_columns), passthrough_columns
        )

    @cached_property
    def model_rows(self) -> DataFrame:
        """Group scores for rows with no missing metrics, materialized once for training and evaluation."""
        complete_df = self.rows.dropna(subset=self.scaler.metrics)
        return materialize(
            self.groups.transform(
                self.scaler.transform(complete_df, LABELLED_KEY), LABELLED_KEY
            )
        )

    def save(self, workspace: Workspace) -> None:
        workspace.save(SCORE_PARAMS, self.scaler.to_document())
        workspace.save(LOADING_MATRIX, self.groups.loadings)
        workspace.save("group_members", self.groups.members)


def skew_metric_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    skew_limit: float = SKEW_THRESHOLD,
) -> DataFrame:
    """Standardize all metrics, log-transforming the highly skewed ones first."""
    history = read_table(spark, data_dir, "churn_history")
    scaler = MetricScaler.fit(
        history, get_numeric_columns(history), fat_tails=False, skew_limit=skew_limit
    )
    scores = Workspace(spark, output_dir).replace(
        "skew_scores", scaler.transform(history, LABELLED_KEY)
    )
    return _unpivot_scores_with_flags(scores, scaler, ["skew_score"])


def fat_tail_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    skew_limit: float = SKEW_THRESHOLD,
) -> DataFrame:
    """Standardize metrics, transforming skewed counts and fat-tailed signed metrics, and save the parameters."""
    workspace = Workspace(spark, output_dir)
    history = read_table(spark, data_dir, "churn_history")
    scaler = MetricScaler.fit(
        history, get_numeric_columns(history), skew_limit=skew_limit
    )
    scores = workspace.replace("metric_scores", scaler.transform(history, LABELLED_KEY))
    workspace.save(SCORE_PARAMS, scaler.to_document())
    return _unpivot_scores_with_flags(scores, scaler, ["skew_score", "fattail_score"])


def score_parameters(
    spark: SparkSession, data_dir: str, *, skew_limit: float = SKEW_THRESHOLD
) -> DataFrame:
    """Return each metric's transform, mean and standard deviation, for converting scores back to raw values."""
    history = read_table(spark, data_dir, "churn_history")
    scaler = MetricScaler.fit(
        history, get_numeric_columns(history), skew_limit=skew_limit
    )
    return create_small_df(
        spark,
        [(metric, *astuple(scale)) for metric, scale in scaler.scales.items()],
        "metric string, skew_score boolean, fattail_score boolean, mean double, std double",
    )


def metric_groups(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    threshold: float = EXPLORATION_THRESHOLD,
) -> DataFrame:
    """Group correlated metrics and return each metric's weight in its group score."""
    workspace = Workspace(spark, output_dir)
    fitted = GroupedHistory.fit(
        read_table(spark, data_dir, "churn_history"), threshold, fat_tails=False
    )
    # Name single-metric groups after their metric for readability.
    groups = MetricGroups(
        {
            (
                f"metric_{name}" if len(weights) > 1 else fitted.groups.members[name]
            ): weights
            for name, weights in fitted.groups.loadings.items()
        }
    )
    workspace.save("explored_loading_matrix", groups.loadings)
    workspace.save("explored_group_members", groups.members)
    records = [
        (metric, group_number, name, len(weights), weight)
        for group_number, (name, weights) in enumerate(groups.loadings.items(), start=1)
        for metric, weight in weights.items()
    ]
    schema = "metric string, group_number int, group_name string, group_size int, weight double"
    return create_small_df(spark, records, schema)


def ordered_correlation_matrix(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    threshold: float = EXPLORATION_THRESHOLD,
) -> DataFrame:
    """Return the score correlations ordered by group, so that related metrics appear as blocks."""
    fitted = GroupedHistory.fit(
        read_table(spark, data_dir, "churn_history"), threshold, fat_tails=False
    )
    ordered_matrix = fitted.correlations.ordered(fitted.groups.metric_order)
    Workspace(spark, output_dir).export_csv(
        "explored_correlations", ordered_matrix.table(spark), ["position"]
    )
    return ordered_matrix.pairs(spark).drop("n_pairs")


def grouped_scores_prepare(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    threshold: float = REGRESSION_THRESHOLD,
    skew_limit: float = SKEW_THRESHOLD,
) -> DataFrame:
    """Prepare regression inputs: summary statistics, metric scores, groups, and one score per observation and group."""
    workspace = Workspace(spark, output_dir)
    dataset_summary_stats(spark, data_dir, output_dir=workspace.root)
    fitted = GroupedHistory.fit(
        read_table(spark, data_dir, "churn_history"), threshold, skew_limit=skew_limit
    )
    fitted.save(workspace)
    workspace.replace("metric_scores", fitted.metric_scores())
    ordered_matrix = fitted.correlations.ordered(fitted.groups.metric_order)
    workspace.export_csv(
        "score_correlations", ordered_matrix.table(spark), ["position"]
    )
    group_scores = workspace.replace("group_scores", fitted.group_scores())
    return unpivot_metrics(group_scores, fitted.groups.names, LABELLED_KEY).selectExpr(
        *LABELLED_KEY,
        "metric AS group_name",
        f"{map_values('metric', fitted.groups.members, 'string(NULL)')} AS group_metrics",
        "value AS group_score",
    )


def category_dummies(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    country_groups: Mapping[str, Sequence[str]] = COUNTRY_GROUPS,
) -> DataFrame:
    """One-hot encode all string columns, with countries grouped, and save the encoder for use on new data."""
    workspace = Workspace(spark, output_dir)
    history = read_table(spark, data_dir, "churn_history")
    encoder = IndicatorEncoder.fit(history, {"country": country_groups})
    workspace.replace(
        "history_with_indicators",
        encoder.wide(history, [*LABELLED_KEY, *get_numeric_columns(history)]),
    )
    workspace.replace("history_indicators", encoder.wide(history, LABELLED_KEY))
    workspace.replace("history_without_categories", history.drop(*encoder.groupings))
    encoder.save(workspace)
    return encoder.long(history, LABELLED_KEY).selectExpr(
        *LABELLED_KEY, "feature AS indicator_name", "flag"
    )


def _unpivot_scores_with_flags(
    scores: DataFrame, scaler: MetricScaler, flags: Sequence[str]
) -> DataFrame:
    metrics_by_flag = {
        flag: [
            metric for metric, scale in scaler.scales.items() if getattr(scale, flag)
        ]
        for flag in flags
    }
    return unpivot_metrics(scores, scaler.metrics, LABELLED_KEY).selectExpr(
        *LABELLED_KEY,
        "metric",
        *(
            f"{is_in('metric', metrics)} AS {flag}"
            for flag, metrics in metrics_by_flag.items()
        ),
        "value AS score",
    )
