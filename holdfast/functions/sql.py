"""Helpers for building SQL expression strings.

Datasets here apply the same transformation to dozens of columns. A SQL string takes one JVM call per column,
whereas the `Column` API takes many calls per operator, and both produce the same query plan.
"""

import re
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PLAIN_TEXT = re.compile(r"[A-Za-z0-9_ .:,()-]*")


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def literal(value: object) -> str:
    """Render a value as a typed SQL literal. Strings with special characters are hex-encoded to avoid escaping."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            f"'{value}'"
            if _PLAIN_TEXT.fullmatch(value)
            else f"string(X'{value.encode().hex()}')"
        )
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ'{value.isoformat(' ')}'"
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, float):
        return f"double('{float(value)!r}')"
    if isinstance(value, int):
        return str(value)
    raise TypeError(f"No SQL literal for {value!r}")


def named_columns(**expressions: str) -> list[Column]:
    """Return one aliased column per keyword argument, for `select` and `agg`."""
    return [
        F.expr(f"{expression} AS {quoted(name)}")
        for name, expression in expressions.items()
    ]


def is_in(expression: str, values: Iterable[object]) -> str:
    in_list = ", ".join(map(literal, values))
    return f"{expression} IN ({in_list})" if in_list else "false"


def map_values(
    expression: str, mapping: Mapping[object, object], otherwise: str = "NULL"
) -> str:
    """Look up the expression's value in a small mapping, falling back to `otherwise`."""
    if not mapping:
        return otherwise
    if all(isinstance(key, str) for key in mapping):
        # Unlike CASE, a map lookup evaluates the string expression only once.
        entries = ", ".join(
            f"{literal(key)}, {literal(value)}" for key, value in mapping.items()
        )
        return f"coalesce(map({entries})[{expression}], {otherwise})"
    branches = " ".join(
        f"WHEN {literal(key)} THEN {literal(value)}" for key, value in mapping.items()
    )
    return f"CASE {expression} {branches} ELSE {otherwise} END"


def first_failed_rule(rules: Mapping[str, str]) -> str:
    """Return the name of the first rule that is false or null for the row, or null if all rules pass."""
    branches = " ".join(
        f"WHEN ({rule}) IS NOT TRUE THEN {literal(name)}"
        for name, rule in rules.items()
    )
    return f"CASE {branches} END" if branches else "string(NULL)"


def array_expr(expressions: Iterable[str]) -> str:
    return f"array({', '.join(expressions)})"


def explode_records(records: Iterable[Mapping[str, str]]) -> str:
    """Explode each input row into one row per record, where a record maps column names to expressions."""
    fields = (
        ", ".join(f"{value} AS {quoted(name)}" for name, value in record.items())
        for record in records
    )
    return f"inline({array_expr(f'struct({record})' for record in fields)})"


def total(terms: Sequence[str]) -> str:
    """Sum the terms as a balanced binary tree to limit expression depth."""
    if len(terms) <= 1:
        return terms[0] if terms else "0"
    middle = len(terms) // 2
    return f"({total(terms[:middle])} + {total(terms[middle:])})"
