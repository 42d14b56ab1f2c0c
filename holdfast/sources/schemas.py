"""Schemas of the input tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StringType

from holdfast.columns import (
    COUNT_COLUMNS,
    CURRENT_METRIC_COLUMNS,
    LABELLED_KEY,
    METRIC_COLUMNS,
)
from holdfast.errors import DataError

_OBSERVATION_KEY_FIELDS = {"account_id": "bigint", "observation_date": "date"}
_CATEGORY_FIELDS = {"channel": "string", "country": "string"}
_PROFILE_FIELDS = {
    **_CATEGORY_FIELDS,
    "customer_age": "int",
    "account_tenure_days": "int",
    **dict.fromkeys(COUNT_COLUMNS, "int"),
}

SCHEMAS: dict[str, dict[str, str]] = {
    "accounts": {"id": "bigint", **_CATEGORY_FIELDS, "date_of_birth": "date"},
    "subscriptions": {
        "account_id": "bigint",
        "start_date": "date",
        "end_date": "date",
        "mrr": "double",
    },
    "account_events": {
        "account_id": "bigint",
        "event_time": "timestamp_ntz",
        "event_type_id": "bigint",
        "received_date": "date",
    },
    "event_types": {"event_type_id": "bigint", "event_type_name": "string"},
    "metric_names": {"metric_name_id": "bigint", "metric_name": "string"},
    "metric_values": {
        "account_id": "bigint",
        "metric_time": "timestamp_ntz",
        "metric_name_id": "bigint",
        "metric_value": "double",
    },
    "observations": {**_OBSERVATION_KEY_FIELDS, "is_churn": "boolean"},
    "training_export": {
        **_OBSERVATION_KEY_FIELDS,
        "is_churn": "string",
        **_PROFILE_FIELDS,
        "current_plan": "string",
        "current_mrr": "double",
        "bill_period_months": "int",
        "discount": "double",
        "mrr_change": "double",
        "upgrade_flag": "int",
        "downsell_flag": "int",
        "upgrade_last_90d": "int",
        "downsell_last_90d": "int",
    },
    "churn_history": {
        **_OBSERVATION_KEY_FIELDS,
        "is_churn": "boolean",
        **_CATEGORY_FIELDS,
        "customer_age": "double",
        **dict.fromkeys(METRIC_COLUMNS, "double"),
    },
    "current_customers": {
        **_OBSERVATION_KEY_FIELDS,
        **_CATEGORY_FIELDS,
        "customer_age": "double",
        **dict.fromkeys(CURRENT_METRIC_COLUMNS, "double"),
    },
    "risk_scores": {
        **_OBSERVATION_KEY_FIELDS,
        "is_churn": "int",
        "current_plan": "string",
        "current_mrr": "double",
        "upgrade_last_90d": "int",
        "downsell_last_90d": "int",
        "model_name": "string",
        "churn_probability": "double",
    },
    "score_requests": {
        "request_id": "bigint",
        **_PROFILE_FIELDS,
        "current_plan": "string",
        "previous_plan": "string",
        "bill_period_months": "int",
        "recent_upgrade": "boolean",
        "recent_downsell": "boolean",
    },
}


def get_table_ddl(table: str) -> str:
    return ", ".join(f"{column} {dtype}" for column, dtype in SCHEMAS[table].items())


def require_columns(df: DataFrame, columns: Iterable[str], source_name: str) -> None:
    """Raise `DataError` listing any of `columns` that are missing from `df`."""
    existing_columns = set(df.columns)
    missing_columns = [column for column in columns if column not in existing_columns]
    if missing_columns:
        raise DataError(
            f"Columns absent from {source_name}: {', '.join(missing_columns)}"
        )


def get_numeric_columns(df: DataFrame) -> list[str]:
    """Return the numeric column names, excluding the key and label."""
    return _get_features_by_type(df, NumericType)


def get_categorical_columns(df: DataFrame) -> list[str]:
    """Return the string column names, excluding the key and label."""
    return _get_features_by_type(df, StringType)


def _get_features_by_type(df: DataFrame, data_type: type) -> list[str]:
    fields = (field for field in df.schema if field.name not in LABELLED_KEY)
    return [field.name for field in fields if isinstance(field.dataType, data_type)]
