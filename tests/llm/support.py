"""Helpers for building small test corpora. All texts are synthetic."""

from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from holdfast.runtime.small import create_small_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t\r\x0b\x0c",
    "one",
    "Two WORDS",
    "1234 5678 !!!",
    "ÉCOLE école İstanbul ſ K Straße",
    "no\u00a0break\u2003spaces\x85and\x1cseparators\u2028here",
    "\ufeff日本語のテキスト 😀👍🏽 \x00 \ufffd \u2581marked\u2581",
    "  leading and   trailing  \r\n",
]

# Names that the operators use for intermediate columns.
INTERNAL_COLUMN_NAMES = (
    "doc _key _found _record line lines key words tokens fingerprint odd.name".split()
)


def documents(
    spark: SparkSession, rows: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    """Create a `(doc_id, text)` DataFrame with extra `INTERNAL_COLUMN_NAMES` columns, each holding its own name."""
    extra_ddl = "".join(f", `{name}` string" for name in INTERNAL_COLUMN_NAMES)
    df = create_small_df(
        spark,
        [(*row, *INTERNAL_COLUMN_NAMES) for row in rows],
        f"doc_id long, text string{extra_ddl}",
    )
    return df.repartition(num_partitions)


def preserves_extra_columns(rows: Iterable) -> bool:
    """Return whether the extra columns added by `documents` are unchanged."""
    return all(row[name] == name for row in rows for name in INTERNAL_COLUMN_NAMES)


def read_stored_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def sort_null_safe(rows: Iterable[Sequence]) -> list[tuple]:
    """Return the rows as tuples, sorted by `repr` so that nulls can be compared."""
    return sorted(map(tuple, rows), key=repr)
