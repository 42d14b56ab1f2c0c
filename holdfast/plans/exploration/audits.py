"""Data quality checks to run before using a dataset."""

from collections.abc import Mapping
from functools import reduce
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession

from holdfast.columns import OBSERVATION_KEY
from holdfast.functions.sql import literal
from holdfast.operators.drift import feature_drift
from holdfast.operators.event_audit import audit_events
from holdfast.operators.quality import (
    audit_duplicate_keys,
    audit_labels,
    build_bound_rules,
    count_missing_values,
    count_removed_by_rule,
    require_valid_labels,
)
from holdfast.operators.training_table import clean_training_data, validate_training
from holdfast.sources.schemas import (
    get_categorical_columns,
    get_numeric_columns,
    require_columns,
)
from holdfast.sources.tables import read_lookup, read_table
from holdfast.sources.workspace import Workspace

# Expected unique key of each table.
TABLE_KEYS = {
    "observations": OBSERVATION_KEY,
    "training_export": OBSERVATION_KEY,
    "churn_history": OBSERVATION_KEY,
    "risk_scores": (*OBSERVATION_KEY, "model_name"),
    "metric_values": ("account_id", "metric_time", "metric_name_id"),
}

# Valid value range for each bounded metric.
DEFAULT_LOWER_BOUNDS = MappingProxyType({"account_tenure": 0})
DEFAULT_UPPER_BOUNDS = MappingProxyType({"account_tenure": 1000})


def training_data_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the training export's size, date range, duplicate keys, invalid labels, missing values and class balance."""
    return validate_training(read_table(spark, data_dir, "training_export"))


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check key uniqueness for each table in `TABLE_KEYS`, counting duplicate and conflicting keys."""
    audits = (
        audit_duplicate_keys(read_table(spark, data_dir, table), key).selectExpr(
            f"{literal(table)} AS table_name", "*"
        )
        for table, key in TABLE_KEYS.items()
    )
    return reduce(DataFrame.unionByName, audits)


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the training export columns that still have missing values after parsing labels and filling countries."""
    return count_missing_values(
        clean_training_data(read_table(spark, data_dir, "training_export"))
    )


def label_audit(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """List each distinct raw churn label with its lenient and strict parse results.

    With `strict`, the job fails if strict parsing rejects any labels, and the error lists them.
    """
    training = read_table(spark, data_dir, "training_export")
    if strict:
        require_valid_labels(training)
    return audit_labels(training)


def event_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report outages, duplicates, late arrivals, clock skew, dominant accounts and non-subscriber events by day.

    Every day and event type has a row, so an outage appears as zeros. Null and unknown types are grouped as `-na-`.
    """
    events = read_table(spark, data_dir, "account_events")
    event_types = read_lookup(spark, data_dir, "event_types")
    accounts = read_table(spark, data_dir, "accounts")
    subscriptions = read_table(spark, data_dir, "subscriptions")
    return audit_events(events, event_types, accounts, subscriptions)


def population_drift_report(
    spark: SparkSession, data_dir: str, *, n_bins: int = 10
) -> DataFrame:
    """Measure per-feature drift between current customers and the historical training data.

    As a rule of thumb, a `psi` below 0.1 is stable, and one above 0.25 calls for retraining.
    """
    history = read_table(spark, data_dir, "churn_history")
    current = read_table(spark, data_dir, "current_customers")
    numeric_columns = get_numeric_columns(history)
    categorical_columns = get_categorical_columns(history)
    require_columns(
        current, [*numeric_columns, *categorical_columns], "current_customers"
    )
    return feature_drift(history, current, numeric_columns, categorical_columns, n_bins)


def remove_invalid_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    minimums: Mapping[str, float] = DEFAULT_LOWER_BOUNDS,
    maximums: Mapping[str, float] = DEFAULT_UPPER_BOUNDS,
) -> DataFrame:
    """Drop observations with out-of-bounds metrics from the wide dataset and write it to `churn_history_cleaned`."""
    workspace = Workspace(spark, output_dir)
    history = read_table(spark, data_dir, "churn_history")
    rules = build_bound_rules(history, minimums, maximums)
    workspace.report("removed_rows", count_removed_by_rule(history, rules))
    return workspace.replace(
        "churn_history_cleaned", history.filter(" AND ".join(["true", *rules.values()]))
    )
