"""Ranks and running totals within groups of any size.

A window function processes each group in a single task, which fails for a group such as "all predictions of a
model". Here rows are range-partitioned instead. Each partition (`_slice`) is numbered independently, and an offset
table with one row per group and partition holds the totals of the preceding partitions. The partitioned data is
checkpointed, because the range boundaries come from a sample and must not change between the two steps.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.sql import named_columns
from holdfast.runtime.scratch import materialize
from holdfast.runtime.small import MaterializedSummary, join_summary


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    amount_cols: Sequence[str],
    descending: bool = False,
    needed: str | None = None,
) -> DataFrame:
    """Add `<amount>_upto`, the group's inclusive running total ordered by `order_col`, and `<amount>_total`.

    The input must be aggregated to one row per group and `order_col` value. Callers that only need certain totals
    can prune partitions with `needed`, a SQL predicate on `<amount>_before`, `<amount>_through` and `<amount>_total`.
    """
    sort_order = F.desc(order_col) if descending else F.asc(order_col)
    partitioned_df = materialize(_range_partition(df, [*group_cols, sort_order]))
    partition_key = [*group_cols, "_slice"]
    group_window = f"PARTITION BY {', '.join(group_cols)}"
    partition_window = f"{group_window}, _slice ORDER BY {order_col} {'DESC' if descending else 'ASC'} ROWS UNBOUNDED PRECEDING"
    offset_exprs, running_total_exprs = {}, {}
    for amount in amount_cols:
        offset_exprs[f"{amount}_through"] = (
            f"sum({amount}) OVER ({group_window} ORDER BY _slice)"
        )
        offset_exprs[f"{amount}_before"] = (
            f"sum({amount}) OVER ({group_window} ORDER BY _slice) - {amount}"
        )
        offset_exprs[f"{amount}_total"] = f"sum({amount}) OVER ({group_window})"
        running_total_exprs[f"{amount}_upto"] = (
            f"{amount}_before + sum({amount}) OVER ({partition_window})"
        )
    offsets_df = (
        partitioned_df.groupBy(partition_key)
        .agg(*named_columns(**{amount: f"sum({amount})" for amount in amount_cols}))
        .select(*partition_key, *named_columns(**offset_exprs))
        .filter(needed or "true")
    )
    return (
        join_summary(partitioned_df, offsets_df, partition_key)
        .repartitionById(max(partitioned_df.rdd.getNumPartitions(), 1), "_slice")
        .select(
            *df.columns,
            *named_columns(**running_total_exprs),
            *(f"{amount}_total" for amount in amount_cols),
        )
    )


def with_ranks(
    df: DataFrame,
    group_cols: Sequence[str],
    score_col: str,
    tie_break_cols: Sequence[str],
) -> DataFrame:
    """Rank each group by descending score, in one shuffle. The result is sorted by group and position.

    Adds `position` (1 to n without gaps), `mean_position` (the average rank of all rows with that score) and
    `group_rows` (n). Ties, and even identical rows, can span any number of partitions.
    """
    sort_cols = [*group_cols, F.desc(score_col)]
    salted_df = df.withColumn("_origin", F.spark_partition_id())
    # Index each partition twice, with ties in opposite orders. The mean of a row's two indexes is then the midpoint
    # of its tie group, which avoids a window function and its shuffle.
    partitioned_df = materialize(
        _range_partition(salted_df, [*sort_cols, *tie_break_cols, "_origin"])
        .sortWithinPartitions(*sort_cols, *map(F.desc, tie_break_cols))
        .withColumn("_mirrored", F.monotonically_increasing_id())
        .sortWithinPartitions(*sort_cols, F.desc("_mirrored"))
        .withColumn("_index", F.monotonically_increasing_id())
    )
    offsets = MaterializedSummary(
        _compute_partition_offsets(partitioned_df, group_cols, score_col)
    )
    joined_df = offsets.attach(partitioned_df, [*group_cols, "_slice"])
    return (joined_df if offsets.is_small else joined_df.orderBy("_index")).select(
        *df.columns,
        *named_columns(
            position="_index + _shift",
            mean_position=f"""CASE {score_col} WHEN _top THEN _top_mean WHEN _bottom THEN _bottom_mean
                              ELSE (_index + _mirrored + 2 * _shift) / 2 END""",
            group_rows="_group_rows",
        ),
    )


def _range_partition(df: DataFrame, sort_cols: Sequence[Column | str]) -> DataFrame:
    return df.repartitionByRange(*sort_cols).withColumn(
        "_slice", F.spark_partition_id()
    )


def _compute_partition_offsets(
    partitioned_df: DataFrame, group_cols: Sequence[str], score_col: str
) -> DataFrame:
    """Compute, per group and partition, the index-to-position offset and the average ranks of the boundary scores.

    Only a partition's highest and lowest scores can tie with rows in other partitions.
    """
    group_window = f"PARTITION BY {', '.join(group_cols)}"
    partition_stats_df = partitioned_df.groupBy(*group_cols, "_slice").agg(
        *named_columns(
            n_rows="count(*)",
            first_index="min(_index)",
            last_index="max(_index)",
            top=f"max({score_col})",
            bottom=f"min({score_col})",
            top_ends="min_by(_mirrored, _index)",
            bottom_begins="max_by(_mirrored, _index)",
        )
    )
    boundary_ties_df = partition_stats_df.selectExpr(
        "*",
        f"sum(n_rows) OVER ({group_window} ORDER BY _slice) - last_index AS _shift",
        f"sum(n_rows) OVER ({group_window}) AS _group_rows",
    ).selectExpr(
        *group_cols,
        "_slice",
        "_shift",
        "_group_rows",
        "stack(2, top, first_index, top_ends, bottom, bottom_begins, last_index) AS (tie, begins, ends)",
    )
    over_tie = f"OVER ({group_window}, tie)"
    return (
        boundary_ties_df.selectExpr(
            "*",
            f"(min(begins + _shift) {over_tie} + max(ends + _shift) {over_tie}) / 2 AS middle",
        )
        .groupBy(*group_cols, "_slice", "_shift", "_group_rows")
        .agg(
            *named_columns(
                _top="max(tie)",
                _top_mean="min(middle)",
                _bottom="min(tie)",
                _bottom_mean="max(middle)",
            )
        )
    )
