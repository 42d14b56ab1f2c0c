"""Shared utilities for document tables: the document key and helpers for attaching results to rows."""

from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.sql import unique_column_name
from holdfast.runtime.scratch import ScratchTable
from holdfast.runtime.small import is_small, broadcast_if_small, salted_join

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Identifies and orders documents even when ids are null or duplicated.
DOCUMENT_KEY = "struct(doc_id IS NULL AS unnamed, doc_id, xxhash64(text) AS digest)"

# Selects the 25% of documents held out from training for model evaluation.
IS_HELD_OUT = "crc32(string(doc_id)) % 4 <=> 2"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same names.

    The struct goes through `explode`, so it is evaluated only once even if downstream filters reference its fields.
    """
    temp_col = unique_column_name(df, "_record")
    with_struct = df.select("*", F.explode(F.array(struct_col)).alias(temp_col))
    fields = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def with_lookup(
    df: DataFrame, key_expr: str, lookup: ScratchTable, skewed: bool = False
) -> tuple[DataFrame, str]:
    """Left join `lookup` to `df`, matching its first column against the SQL expression `key_expr`.

    Returns the joined DataFrame and the name of a struct column holding the lookup row, which is null if unmatched.
    Set `skewed` if many rows may share a join key. If the lookup table is too large to broadcast, the join is then
    salted, at the cost of an extra pass over the keys.
    """
    key_col = unique_column_name(df, "_key")
    result_col = unique_column_name(df, "_found")
    lookup_df = broadcast_if_small(lookup).selectExpr(
        f"{lookup.rows.columns[0]} AS {key_col}", f"struct(*) AS {result_col}"
    )
    keyed_df = df.withColumn(key_col, F.expr(key_expr))
    if skewed and not is_small(lookup):
        return (
            salted_join(keyed_df, lookup_df, [key_col], "left").drop(key_col),
            result_col,
        )
    return keyed_df.join(lookup_df, key_col, "left").drop(key_col), result_col


def filter_by_document_keys(
    docs: DataFrame, keys: ScratchTable, how: Literal["semi", "anti"]
) -> DataFrame:
    """Filter `docs` with a semi or anti join of `DOCUMENT_KEY` against the `doc` column of `keys`."""
    key_col = unique_column_name(docs, "_key")
    keys_df = broadcast_if_small(keys).select(F.col("doc").alias(key_col))
    return (
        docs.withColumn(key_col, F.expr(DOCUMENT_KEY))
        .join(keys_df, key_col, how)
        .drop(key_col)
    )
