"""Build the training table, matching the database version, and the modeling table derived from it."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.columns import (
    COUNT_COLUMNS,
    DEMOGRAPHIC_COLUMNS,
    ENGAGEMENT_FEATURES,
    OBSERVATION_KEY,
)
from holdfast.functions.dates import active_on
from holdfast.functions.engagement import engagement_feature_exprs
from holdfast.functions.sql import literal, named_columns
from holdfast.functions.text import UNKNOWN_COUNTRY, parse_churn_label
from holdfast.operators.behavior import behavior_as_of
from holdfast.operators.periods import first_start_dates
from holdfast.operators.wide_datasets import with_demographics
from holdfast.sources.lookup import Lookup
from holdfast.sources.schemas import SCHEMAS

TRAINING_COLUMNS = tuple(SCHEMAS["training_export"])


def build_training_table(
    features: DataFrame, accounts: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Join demographics and tenure onto the labelled behavior and plan features.

    Rows with no unambiguous label, no matching account or no subscription are dropped.
    """
    return (
        with_demographics(
            features.filter("is_churn IS NOT NULL"), accounts, whole_years=True
        )
        .join(first_start_dates(subscriptions), "account_id")
        .selectExpr(
            "*",
            "greatest(0, datediff(observation_date, first_start)) AS account_tenure_days",
        )
        .selectExpr(
            *(
                f"int({column}) AS {column}" if column in COUNT_COLUMNS else column
                for column in TRAINING_COLUMNS
            )
        )
    )


def build_subscriber_features(
    subscriptions: DataFrame,
    accounts: DataFrame,
    events: DataFrame,
    event_types: Lookup,
    as_of: date,
) -> DataFrame:
    """Return the training table's demographic, tenure and count features, plus MRR, for accounts active on `as_of`."""
    subscription_status = subscriptions.groupBy("account_id").agg(
        *named_columns(
            observation_date=literal(as_of),
            account_tenure_days=f"datediff({literal(as_of)}, min(start_date))",
            current_mrr=f"sum(mrr) FILTER (WHERE {active_on(as_of)})",
            is_active=f"bool_or({active_on(as_of)})",
        )
    )
    subscribers = with_demographics(
        subscription_status.filter("is_active"), accounts, whole_years=True, how="left"
    )
    count_exprs = (
        f"int(coalesce({column}, 0)) AS {column}" for column in COUNT_COLUMNS
    )
    return subscribers.join(
        behavior_as_of(as_of, events, event_types), "account_id", "left"
    ).selectExpr(
        *OBSERVATION_KEY,
        *DEMOGRAPHIC_COLUMNS,
        "account_tenure_days",
        *count_exprs,
        "current_mrr",
    )


def clean_training_data(training: DataFrame) -> DataFrame:
    """Parse the churn label to 1, 0 or null, and replace null countries with `UNKNOWN_COUNTRY`."""
    return training.withColumns(
        {
            "is_churn": F.expr(parse_churn_label("is_churn")),
            "country": F.expr(f"coalesce(country, {literal(UNKNOWN_COUNTRY)})"),
        }
    )


def get_labelled_rows(training: DataFrame) -> DataFrame:
    """Return the cleaned rows that have a parseable churn label."""
    return clean_training_data(training).filter("is_churn IS NOT NULL")


def with_engagement_features(df: DataFrame) -> DataFrame:
    return df.select("*", *named_columns(**engagement_feature_exprs()))


def build_modeling_table(training: DataFrame) -> DataFrame:
    """Drop invalid rows, clean the rest and add the engagement features."""
    valid_rows = clean_training_data(training.filter(is_valid_row_expr()))
    return with_engagement_features(valid_rows).select(
        *TRAINING_COLUMNS, *ENGAGEMENT_FEATURES
    )


def get_invalid_rows(training: DataFrame) -> DataFrame:
    """Return the raw rows that `build_modeling_table` drops."""
    return training.filter(f"NOT ({is_valid_row_expr()})")


def is_valid_row_expr() -> str:
    """Return a SQL predicate for raw training rows with a parseable label and no nulls other than `country`."""
    required_columns = [
        column for column in TRAINING_COLUMNS if column not in ("is_churn", "country")
    ]
    return " AND ".join(
        f"{expr} IS NOT NULL"
        for expr in [*required_columns, parse_churn_label("is_churn")]
    )


def validate_training(training: DataFrame) -> DataFrame:
    """Summarize a raw training table in one row: size, date range, duplicate keys, labels and missing values."""
    counts_by_key = (
        training.selectExpr(
            "*",
            f"{parse_churn_label('is_churn')} AS label",
            f"{is_valid_row_expr()} AS usable",
        )
        .groupBy("account_id", "observation_date")
        .agg(
            *named_columns(
                copies="count(*)",
                churned="count_if(label = 1)",
                retained="count_if(label = 0)",
                incomplete="count_if(NOT usable)",
            )
        )
    )
    return counts_by_key.agg(
        *named_columns(
            n_rows="coalesce(sum(copies), 0)",
            n_accounts="count(DISTINCT account_id)",
            first_date="min(observation_date)",
            last_date="max(observation_date)",
            duplicate_rows="coalesce(sum(copies - 1), 0)",
            n_churn="coalesce(sum(churned), 0)",
            n_retained="coalesce(sum(retained), 0)",
            unmapped_labels="coalesce(sum(copies - churned - retained), 0)",
            churn_rate="try_divide(sum(churned), sum(churned + retained))",
            incomplete_rows="coalesce(sum(incomplete), 0)",
        )
    )
