"""Data quality audits that report issues, and validation checks that fail the job."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from holdfast.errors import DataError
from holdfast.functions.sql import (
    first_failed_rule,
    literal,
    named_columns,
    explode_records,
    quoted,
)
from holdfast.functions.text import (
    LABEL_MAPPING,
    STRICT_LABEL_MAPPING,
    parse_churn_label,
)
from holdfast.runtime.scratch import materialize
from holdfast.runtime.sizing import tasks_sized_for
from holdfast.sources.workspace import Workspace

log = logging.getLogger(__name__)

# Maximum number of invalid rows shown in an error message. The table that the message points to has all of them.
_MAX_EXAMPLES = 20

# Duplicate keys are broadcast as at most this many hash bucket ids, regardless of table size.
_KEY_BUCKETS = 400_000


def audit_duplicate_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return a single row that counts the duplicate keys and how many of them have conflicting rows.

    Counting shuffles only the key columns. Full rows are compared only in hash buckets that contain a duplicate key.
    A unique row that collides with such a bucket is shuffled unnecessarily, but does not affect the counts.
    """
    bucket = f"pmod(xxhash64({', '.join(map(quoted, key))}), {_KEY_BUCKETS})"
    per_bucket_df = (
        rows.groupBy(*key)
        .agg(*named_columns(copies="count(*)"))
        .groupBy(*named_columns(repeat_bucket=f"IF(copies > 1, {bucket}, -1)"))
        .agg(*named_columns(n_rows="sum(copies)", n_keys="count(*)"))
    )
    with tasks_sized_for(rows):
        counts_df = materialize(per_bucket_df)
        duplicate_buckets_df = counts_df.filter("repeat_bucket >= 0").select(
            "repeat_bucket"
        )
        candidates_df = rows.join(
            F.broadcast(duplicate_buckets_df),
            F.expr(bucket) == duplicate_buckets_df["repeat_bucket"],
            "semi",
        )
        n_conflicting = (
            candidates_df.distinct().groupBy(*key).count().filter("count > 1").count()
        )
    return counts_df.agg(
        *named_columns(
            n_rows="coalesce(sum(n_rows), 0)",
            n_keys="coalesce(sum(n_keys), 0)",
            duplicate_rows="coalesce(sum(n_rows - n_keys), 0)",
            repeated_keys="coalesce(sum(n_keys) FILTER (WHERE repeat_bucket >= 0), 0)",
            conflicting_keys=f"bigint({n_conflicting})",
            is_unique="count_if(repeat_bucket >= 0) = 0",
        )
    )


def require_empty(invalid_df: DataFrame, message: str) -> None:
    """Raise `DataError` if `invalid_df` has any rows, after writing them all to a table in the shared folder."""
    if examples := [row.asDict() for row in invalid_df.take(_MAX_EXAMPLES)]:
        workspace = Workspace(invalid_df.sparkSession)
        workspace.write("offenders", invalid_df)
        raise DataError(
            f"{message}, such as {examples}. All are listed in {workspace.path('offenders')}"
        )


def require_unique(rows: DataFrame, key: Sequence[str], description: str) -> None:
    """Raise `DataError` listing the duplicate keys, if there are any."""
    require_empty(
        rows.groupBy(*key).count().filter("count > 1"), f"Keys repeat in {description}"
    )


def require_same_keys(
    left: DataFrame, right: DataFrame, key: Sequence[str], description: str
) -> None:
    """Raise `DataError` unless the two tables match one-to-one on `key`."""
    combined_df = left.selectExpr(*key, "true AS is_left").union(
        right.selectExpr(*key, "false AS is_left")
    )
    key_counts_df = combined_df.groupBy(*key).agg(
        *named_columns(n_left="count_if(is_left)", n_right="count_if(NOT is_left)")
    )
    require_empty(
        key_counts_df.filter("n_left != 1 OR n_right != 1"),
        f"No one-to-one match of {description}",
    )


def require_equal_counts(**counts: int) -> dict[str, int]:
    """Return the row counts for reporting, or raise `DataError` if they differ."""
    if len(set(counts.values())) > 1:
        raise DataError(f"Row counts do not reconcile: {counts}")
    return counts


def count_missing_values(rows: DataFrame) -> DataFrame:
    """Return the null count, `missing_rows`, for each `column_name` that has nulls."""
    null_counts_df = rows.agg(
        *named_columns(
            **{column: f"count_if({quoted(column)} IS NULL)" for column in rows.columns}
        )
    )
    unpivot_expr = explode_records(
        {"column_name": literal(name), "missing_rows": quoted(name)}
        for name in rows.columns
    )
    return null_counts_df.selectExpr(unpivot_expr).filter("missing_rows > 0")


def audit_labels(rows: DataFrame, column: str = "is_churn") -> DataFrame:
    """List each value of a text, boolean or numeric label with its frequency and its lenient and strict parses."""
    counts_df = rows.groupBy(F.col(column).alias("raw")).agg(
        *named_columns(n_rows="count(*)")
    )
    strict_expr = _parse_label_column(counts_df, "raw", STRICT_LABEL_MAPPING)
    return counts_df.withColumn(
        "all_rows", counts_df.selectExpr("sum(n_rows)").scalar()
    ).select(
        *named_columns(
            raw_label="string(raw)",
            n_rows="n_rows",
            row_share="n_rows / all_rows",
            lenient_label=_parse_label_column(counts_df, "raw", LABEL_MAPPING),
            strict_label=strict_expr,
            rejected=f"{strict_expr} IS NULL",
        )
    )


def require_valid_labels(rows: DataFrame, column: str = "is_churn") -> None:
    """Raise `DataError` listing the label values that fail strict parsing, if there are any."""
    rejected_by_value = rows.filter(f"{strict_label(rows, column)} IS NULL").groupBy(
        *named_columns(value=f"string({column})")
    )
    require_empty(
        rejected_by_value.count().orderBy(F.desc("count"), "value"),
        f"Unreadable values of {column}",
    )


def strict_label(rows: DataFrame, column: str = "is_churn") -> str:
    """Return a SQL expression that parses a text, boolean or numeric label to 1 or 0, or null if it is invalid."""
    return _parse_label_column(rows, column, STRICT_LABEL_MAPPING)


def with_strict_label(rows: DataFrame, column: str = "is_churn") -> DataFrame:
    """Convert the label column to 1 or 0, or raise `DataError` if any value is invalid."""
    require_valid_labels(rows, column)
    return rows.withColumn(column, F.expr(strict_label(rows, column)))


def build_bound_rules(
    rows: DataFrame, minimums: Mapping[str, float], maximums: Mapping[str, float]
) -> dict[str, str]:
    """Build named SQL predicates for inclusive bounds, minimums first. A null violates the bounds on its column.

    The same bounds are shared by several datasets, so a bound on a missing column only logs a warning.
    """
    rules = {}
    for op, bounds in ((">=", minimums), ("<=", maximums)):
        for metric, bound in bounds.items():
            if metric in rows.columns:
                rules[f"{metric} {op} {bound}"] = (
                    f"{quoted(metric)} {op} {literal(bound)}"
                )
            else:
                log.warning(
                    "Ignoring the bound %s %s %s: there is no such metric",
                    metric,
                    op,
                    bound,
                )
    return rules


def count_removed_by_rule(rows: DataFrame, rules: Mapping[str, str]) -> dict[str, int]:
    """Count rows by the first rule they fail, and add the `total`."""
    failure_counts = dict(
        rows.groupBy(*named_columns(rule=first_failed_rule(rules))).count().collect()
    )
    removed_counts = {rule: failure_counts.get(rule, 0) for rule in rules}
    return {**removed_counts, "total": sum(removed_counts.values())}


def _parse_label_column(
    rows: DataFrame, column: str, label_mapping: Mapping[str, int]
) -> str:
    if isinstance(rows.schema[column].dataType, NumericType):
        return f"CASE {quoted(column)} WHEN 1 THEN 1 WHEN 0 THEN 0 END"
    return parse_churn_label(quoted(column), label_mapping)
