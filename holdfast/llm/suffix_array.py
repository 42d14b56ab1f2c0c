"""Suffix array and longest common prefix (LCP) construction for a table of sequences, using only DataFrame operations.

Sorting uses prefix doubling (Manber and Myers, 1993). LCP computation follows Kaerkkaeinen, Manzini and Puglisi,
"Permuted longest-common-prefix array" (2009). No step collects more than one sequence or one sorted partition.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.sql import named_columns
from holdfast.runtime.scratch import ScratchTable, discard
from holdfast.runtime.small import broadcast_or_salted_join

# Rank of positions past the end of a sequence. Sorts before all symbols and ranks.
_END_SENTINEL = -1

# `monotonically_increasing_id` stores the row number in this many low bits and the partition id above them.
_ROW_BITS = 33


def assign_ordered_ids(rows: DataFrame, id_col: str, *order_cols: str) -> ScratchTable:
    """Add an id column that increases in `order_cols` order, which must have no ties. The ids are not consecutive."""
    return ScratchTable(
        rows.orderBy(*order_cols).withColumn(id_col, F.monotonically_increasing_id())
    )


def with_preceding_max(rows: DataFrame, **expressions: str) -> DataFrame:
    """Add the maximum of each expression over all rows with a smaller `index`, which must come from `assign_ordered_ids`.

    Each sorted partition is scanned independently. One summary row per partition propagates the maximum across them.
    """
    with_block = rows.select(
        "*", *named_columns(block=f"shiftright(index, {_ROW_BITS})", **expressions)
    )
    preceding_blocks = Window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_rows = (
        Window.partitionBy("block")
        .orderBy("index")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_maxima = with_block.groupBy("block").agg(
        *(F.max(name).alias(name) for name in expressions)
    )
    carry_in = block_maxima.select(
        "block",
        *(
            F.max(name).over(preceding_blocks).alias(f"{name}_in")
            for name in expressions
        ),
    )
    max_cols = [
        F.greatest(F.max(name).over(preceding_rows), f"{name}_in").alias(name)
        for name in expressions
    ]
    return with_block.join(F.broadcast(carry_in), "block").select(
        *rows.columns, *max_cols
    )


def build_suffix_array(sequences: DataFrame) -> ScratchTable:
    """Return one row per suffix of `sequences (sequence, symbols)`, given unique ids and arrays of non-negative longs.

    Each suffix starts at the zero-based `offset` of `sequence`. `index` increases in lexicographic order, with equal
    suffixes adjacent. `lcp` is the length of the prefix shared with the preceding suffix in that order, which belongs
    to `previous_sequence`.
    """
    levels = _rank_by_prefix_doubling(sequences)
    ranked = reduce(DataFrame.union, (level.rows.filter("settled") for level in levels))
    sorted_suffixes = assign_ordered_ids(
        ranked.drop("remaining", "head", "tail", "settled"),
        "index",
        "ranks",
        "sequence",
        "offset",
    )
    discard(*levels)
    suffixes = ScratchTable(_with_lcp(sorted_suffixes.rows, sequences))
    discard(sorted_suffixes)
    return suffixes


def _rank_by_prefix_doubling(sequences: DataFrame) -> list[ScratchTable]:
    """Rank suffixes by their first 1, 2, 4, ... symbols until sorting by `ranks` yields lexicographic order.

    A prefix is ranked by the ranks of its two halves, `head` and `tail`. Only distinct pairs are sorted, so frequent
    prefixes do not skew the range partitions. A sequence is marked `settled` and excluded from later iterations once
    each of its suffixes is unique or fully ranked.
    """
    initial_ranks = sequences.selectExpr(
        "sequence",
        f"""inline(transform(symbols, (symbol, at) -> struct(
            at AS offset, size(symbols) - at AS remaining, get(symbols, at - 1) AS before, array(symbol) AS ranks,
            symbol AS head, coalesce(get(symbols, at + 1), {_END_SENTINEL}) AS tail, size(symbols) = 1 AS settled)))""",
    )
    levels = [ScratchTable(initial_ranks, unsettled="count_if(NOT settled)")]
    while levels[-1].aggregates["unsettled"]:
        prefix_length = 2 ** len(levels)
        pending = levels[-1].rows.filter("NOT settled")
        pair_ranks = assign_ordered_ids(
            pending.groupBy("head", "tail").agg(F.count("*").alias("n_equal")),
            "rank",
            "head",
            "tail",
        )
        next_level = broadcast_or_salted_join(
            pending, pair_ranks, ["head", "tail"]
        ).selectExpr(
            "sequence",
            "offset",
            "remaining",
            "before",
            "array_append(ranks, rank) AS ranks",
            "rank AS head",
            f"lead(rank, {prefix_length}, {_END_SENTINEL}) OVER (PARTITION BY sequence ORDER BY offset) AS tail",
            f"bool_and(n_equal = 1 OR remaining <= {prefix_length}) OVER (PARTITION BY sequence) AS settled",
        )
        levels.append(ScratchTable(next_level, unsettled="count_if(NOT settled)"))
        discard(pair_ranks)
    return levels


def _with_lcp(sorted_suffixes: DataFrame, sequences: DataFrame) -> DataFrame:
    """Compute the LCP length of each suffix and its predecessor.

    Adjacent suffixes with k equal ranks share fewer than 2^k symbols, so only that many are fetched and compared. If
    both are preceded by the same symbol, the comparison is skipped: their LCP is one less than that of the suffixes
    starting at that symbol.
    """
    neighbors = with_preceding_max(
        sorted_suffixes, previous="struct(index, sequence, offset, before, ranks)"
    ).selectExpr(
        "*",
        "previous.sequence AS previous_sequence",
        f"coalesce({_common_prefix_length('ranks', 'previous.ranks')}, 0) AS equal_ranks",
    )
    suffix_cols = ("index", "sequence", "offset", "previous_sequence")
    needs_comparison = F.expr(
        "equal_ranks > 1 AND (before = previous.before) IS NOT TRUE"
    )
    lookups = neighbors.filter(needs_comparison).selectExpr(
        *suffix_cols,
        "equal_ranks",
        "stack(2, sequence, offset, previous.sequence, previous.offset) AS (source, start)",
    )
    prefixes = lookups.join(
        sequences.selectExpr("sequence AS source", "symbols"), "source"
    ).selectExpr(
        *suffix_cols, "slice(symbols, start + 1, shiftleft(1, equal_ranks)) AS opening"
    )
    prefix_pairs = prefixes.groupBy(*suffix_cols).agg(
        F.collect_list("opening").alias("both")
    )
    lower_bounds = prefix_pairs.selectExpr(
        *suffix_cols, f"{_common_prefix_length('both[0]', 'both[1]')} AS shared"
    ).union(
        neighbors.filter(~needs_comparison).selectExpr(
            *suffix_cols, "least(equal_ranks, 1)"
        )
    )
    return lower_bounds.selectExpr(
        *suffix_cols,
        "max(offset + shared) OVER (PARTITION BY sequence ORDER BY offset) - offset AS lcp",
    )


def _common_prefix_length(left: str, right: str) -> str:
    """Return a SQL expression for the length of the common prefix of two arrays."""
    return f"int(array_position(array_append(zip_with({left}, {right}, (x, y) -> x <=> y), false), false) - 1)"
