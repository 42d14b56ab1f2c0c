"""Jobs that build wide datasets, with one column per stored metric."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from holdfast.columns import (
    CURRENT_METRIC_COLUMNS,
    DEMOGRAPHIC_COLUMNS,
    EXPORT_ORDER,
    METRIC_COLUMNS,
    OBSERVATION_KEY,
)
from holdfast.defaults import AS_OF, FIRST_METRIC_WEEK, FIRST_OBSERVATION, MIN_TENURE
from holdfast.operators.observations import sample_observations
from holdfast.operators.periods import active_periods
from holdfast.operators.quality import require_equal_counts
from holdfast.operators.stored_metrics import (
    DERIVED_METRICS,
    TENURE_METRIC,
    compute_derived_metrics,
)
from holdfast.operators.wide_datasets import (
    count_excluded_rows,
    build_current_dataset,
    build_historical_dataset,
    filter_to_observed_weeks,
    observed_metrics,
    with_demographics,
)
from holdfast.plans.metrics.loads import weekly_metric_backfill
from holdfast.runtime.sizing import tasks_sized_for
from holdfast.sources.lookup import Lookup
from holdfast.sources.metric_store import STORE_COMMITS_PATH, MetricStore
from holdfast.sources.resumable import ResumableRun
from holdfast.sources.tables import read_lookup, read_table
from holdfast.sources.workspace import Workspace


def historical_dataset_export(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    first: date = FIRST_OBSERVATION,
    as_of: date = AS_OF,
) -> DataFrame:
    """Export the wide labelled dataset: each observation with demographics and metrics from its 7-day lookback window."""
    workspace = Workspace(spark, output_dir)
    dataset = workspace.replace(
        "churn_history",
        build_history_from_metrics(
            *_read_stored_metrics(spark, data_dir), data_dir, first, as_of
        ),
    )
    workspace.export_csv("churn_history_csv", dataset, EXPORT_ORDER)
    return dataset


def current_dataset_export(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    min_tenure: int = MIN_TENURE,
    with_tenure: bool = True,
) -> DataFrame:
    """Export the scoring dataset: the latest metrics of active subscribers with at least `min_tenure` days of tenure."""
    workspace = Workspace(spark, output_dir)
    current_metrics = _build_current_metrics(
        *_read_stored_metrics(spark, data_dir), data_dir, min_tenure
    )
    dataset = workspace.replace(
        "current_metrics",
        current_metrics if with_tenure else current_metrics.drop(TENURE_METRIC),
    )
    workspace.export_csv("current_metrics_csv", dataset, ["account_id"])
    return dataset


def current_demographic_export(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    min_tenure: int = MIN_TENURE,
) -> DataFrame:
    """Export current customers' latest metrics with channel, country and age, in the labelled dataset's layout."""
    workspace = Workspace(spark, output_dir)
    dataset = workspace.replace(
        "current_customers",
        build_customers_from_metrics(
            *_read_stored_metrics(spark, data_dir), data_dir, min_tenure
        ),
    )
    workspace.export_csv("current_customers_csv", dataset, ["account_id"])
    return dataset


def raw_to_wide_dataset(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    first_week: date = FIRST_METRIC_WEEK,
    first: date = FIRST_OBSERVATION,
    as_of: date = AS_OF,
) -> DataFrame:
    """Build the wide labelled dataset from raw subscriptions and events, using a new metric store.

    The stages are: build periods, sample observations, load base and derived metrics, and export. An interrupted
    run resumes after its last completed stage.
    """
    workspace = Workspace(spark, output_dir)
    run = ResumableRun(
        workspace,
        "raw_to_wide_dataset",
        data_dir=data_dir,
        first_week=first_week,
        first=first,
        as_of=as_of,
    )
    subscriptions = read_table(spark, data_dir, "subscriptions")
    accounts = read_table(spark, data_dir, "accounts")

    with tasks_sized_for(subscriptions):
        periods = run.table(
            "sampled_periods", lambda: active_periods(subscriptions, first, as_of)
        )
        observations = run.table(
            "sampled_observations", lambda: sample_observations(periods, first, as_of)
        )

    def build_store() -> None:
        weekly_metric_backfill(
            spark, data_dir, output_dir=workspace.root, first=first_week, last=as_of
        )
        new_store = MetricStore(workspace)
        base_values = new_store.values()
        with tasks_sized_for(base_values):
            new_store.load(
                compute_derived_metrics(base_values, new_store.names), DERIVED_METRICS
            )

    run.step("metrics", [STORE_COMMITS_PATH], build_store)
    store = MetricStore(workspace)
    values = store.values()
    lookback_values = filter_to_observed_weeks(values, observations)
    with tasks_sized_for(values):
        observation_metrics = run.table(
            "observed_metrics",
            lambda: observed_metrics(
                observations, lookback_values, store.names, METRIC_COLUMNS, first, as_of
            ),
        )
    dataset = run.table(
        "churn_history",
        lambda: build_historical_dataset(observation_metrics, accounts, METRIC_COLUMNS),
    )

    n_exported = workspace.export_csv("churn_history_csv", dataset, EXPORT_ORDER)
    excluded_counts = count_excluded_rows(
        observation_metrics, accounts, without_metrics="n_values = 0"
    )
    n_accounted_for = n_exported + sum(excluded_counts.values())
    counts = require_equal_counts(
        sampled=run.n_rows("sampled_observations"), accounted_for=n_accounted_for
    )
    workspace.report(
        "reconciliation", {**counts, "exported": n_exported, **excluded_counts}
    )
    run.finish()
    return dataset


def build_history_from_metrics(
    values: DataFrame, metric_lookup: Lookup, data_dir: str, first: date, as_of: date
) -> DataFrame:
    """Build the wide labelled dataset from the given metric values and the observations and accounts in `data_dir`."""
    observations, accounts = (
        read_table(values.sparkSession, data_dir, name)
        for name in ("observations", "accounts")
    )
    return build_historical_dataset(
        observed_metrics(
            observations, values, metric_lookup, METRIC_COLUMNS, first, as_of
        ),
        accounts,
        METRIC_COLUMNS,
    )


def build_customers_from_metrics(
    values: DataFrame,
    metric_lookup: Lookup,
    data_dir: str,
    min_tenure: int = MIN_TENURE,
) -> DataFrame:
    """Return the current customers in `data_dir` with demographics and the latest of the given metric values."""
    current_metrics = _build_current_metrics(
        values, metric_lookup, data_dir, min_tenure
    )
    accounts = read_table(values.sparkSession, data_dir, "accounts")
    customers = with_demographics(
        current_metrics.selectExpr("*", "date(metric_time) AS observation_date"),
        accounts,
    )
    return customers.select(
        *OBSERVATION_KEY, *DEMOGRAPHIC_COLUMNS, *CURRENT_METRIC_COLUMNS
    )


def _read_stored_metrics(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Lookup]:
    return read_table(spark, data_dir, "metric_values"), read_lookup(
        spark, data_dir, "metric_names"
    )


def _build_current_metrics(
    values: DataFrame, metric_lookup: Lookup, data_dir: str, min_tenure: int
) -> DataFrame:
    subscriptions = read_table(values.sparkSession, data_dir, "subscriptions")
    return build_current_dataset(
        values, metric_lookup, subscriptions, CURRENT_METRIC_COLUMNS, min_tenure
    )
