"""Deduplicate runs of lines across a corpus using a suffix array over line ids.

Uses DataFrame operations only. Texts are read twice and shuffled at most once; all other steps operate on ids.

1. A unique line cannot be part of a repeat, so unique lines only split a document into blocks of repeated lines.
2. Identical blocks are deduplicated into one sequence of line ids, so each is sorted once however often it occurs.
3. In the suffix array of the sequences, suffixes that start with the same run form an interval whose longest common
   prefix (LCP) is at least the run length. All but the earliest occurrence in an interval are duplicates.
4. Overlapping duplicates are merged into maximal runs, which are removed from the texts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.sql import array_expr, named_columns
from holdfast.llm.documents import DOCUMENT_KEY, with_lookup
from holdfast.llm.suffix_array import (
    assign_ordered_ids,
    build_suffix_array,
    with_preceding_max,
)
from holdfast.runtime.scratch import ScratchTable, discard
from holdfast.runtime.small import broadcast_or_salted_join

# Shorter runs, such as a lone "Yes." or closing brace, repeat by chance.
MIN_LINES = 3
MIN_CHARS = 20


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = MIN_LINES, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Remove from `text` every duplicate run of at least `min_lines` lines or `min_chars` characters.

    A run is a duplicate if the same lines start earlier in the document or occur in a document with a smaller
    `doc_id`, so the first occurrence of every line is kept. Lines are split on line feeds and compared without
    leading and trailing spaces, tabs and carriage returns. Blank lines are ignored in comparisons and removed only
    when they fall inside a removed run.

    Adds `removed_runs`, the removed lines as zero-based, half-open ranges `(start, end)`, and `longest_repeat`, the
    length in lines of the document's longest run that also occurs elsewhere, whether earlier or later.

    All rows are returned: a null text stays null and a fully duplicated text becomes empty. Rows with the same id
    and text count as one document rather than as duplicates of each other. Other id ties are broken by the hash of
    the text, and null ids sort last.
    """
    if min_lines < 1:
        raise ValueError("A run has one line at least")
    blocks = _find_repeated_blocks(docs)
    unique_blocks = blocks.rows.groupBy("symbols", "chars").agg(
        *named_columns(first="min(place)", n_copies="count(*)")
    )
    sequences = assign_ordered_ids(unique_blocks, "sequence", "first")
    suffixes = build_suffix_array(sequences.rows)
    repeats = _find_earlier_matches(suffixes.rows, min_lines).join(
        _find_longest_repeats(suffixes.rows), "sequence"
    )
    sequence_runs = ScratchTable(
        _with_duplicate_runs(
            sequences.rows.join(repeats, "sequence"), min_lines, min_chars
        )
    )
    removals = ScratchTable(
        _removals_by_document(blocks.rows, sequence_runs, min_lines, min_chars)
    )
    discard(blocks, sequences, suffixes, sequence_runs)
    joined, removal_col = with_lookup(docs, DOCUMENT_KEY, removals)
    column_exprs = {
        "text": _remove_runs(f"{removal_col}.runs"),
        "removed_runs": f"coalesce({removal_col}.runs, array())",
        "longest_repeat": f"coalesce({removal_col}.longest_repeat, 0)",
    }
    return joined.withColumns(
        {name: F.expr(expr) for name, expr in column_exprs.items()}
    ).drop(removal_col)


def _find_repeated_blocks(docs: DataFrame) -> ScratchTable:
    """Return each maximal block of repeated lines with its location (`place`), line ids, lengths and line numbers."""
    non_blank_lines = r"""filter(
        transform(split(text, '\n'), (line, number) -> struct(number, btrim(line, ' \t\r') AS content)),
        line -> line.content != '')"""
    hashed_lines = f"""transform({non_blank_lines}, (line, step) ->
        struct(step, line.number, unhex(md5(line.content)) AS digest, length(line.content) AS chars))"""
    lines = ScratchTable(
        docs.selectExpr(f"{DOCUMENT_KEY} AS doc", "text").selectExpr(
            "doc", f"inline({hashed_lines})"
        )
    )
    repeated_digests = lines.rows.groupBy("digest").count().filter("count > 1")
    line_ids = ScratchTable(
        repeated_digests.select(
            "digest", F.monotonically_increasing_id().alias("symbol")
        )
    )
    repeated_lines = broadcast_or_salted_join(
        lines.rows, line_ids, ["digest"]
    ).selectExpr(
        "doc",
        "struct(number, symbol, chars) AS line",
        "step - dense_rank() OVER (PARTITION BY doc ORDER BY step) AS stretch",
    )
    lines_by_block = repeated_lines.groupBy("doc", "stretch").agg(
        F.sort_array(F.collect_set("line")).alias("lines")
    )
    columns = named_columns(
        place="struct(doc, stretch)",
        symbols="lines.symbol",
        chars="lines.chars",
        numbers="lines.number",
    )
    blocks = ScratchTable(lines_by_block.select(*columns))
    discard(lines, line_ids)
    return blocks


def _find_earlier_matches(suffixes: DataFrame, min_lines: int) -> DataFrame:
    """Return the array `seen` per sequence: for each offset, the length of the longest match that starts earlier.

    Lengths are in lines and capped at `min_lines`, because a longer duplicate is exactly the union of its sub-runs
    of that length.
    """
    depths = range(1, min_lines + 1)
    with_interval_starts = with_preceding_max(
        suffixes,
        **{f"open_{depth}": f"if(lcp < {depth}, index, NULL)" for depth in depths},
    )
    interval_ids = array_expr(
        f"if(lcp < {depth}, index, open_{depth})" for depth in depths
    )
    members = with_interval_starts.selectExpr(
        "struct(sequence, offset) AS start",
        f"posexplode({interval_ids}) AS (seen, interval_id)",
    )
    # The earliest suffix in an interval of depth d matches at most d - 1 lines of any earlier suffix.
    earliest = (
        members.groupBy("seen", "interval_id")
        .agg(F.min("start").alias("start"))
        .select("start.*", "seen")
    )
    upper_bounds = earliest.union(
        suffixes.select("sequence", "offset", F.lit(min_lines))
    ).repartition("sequence")
    by_offset = upper_bounds.groupBy("sequence", "offset").agg(
        F.min("seen").alias("seen")
    )
    return by_offset.groupBy("sequence").agg(
        *named_columns(seen="sort_array(collect_list(struct(offset, seen))).seen")
    )


def _find_longest_repeats(suffixes: DataFrame) -> DataFrame:
    """Return, for each sequence, the maximum depth of any LCP interval containing one of its suffixes."""
    neighbor_lcps = suffixes.selectExpr(
        "explode(array(sequence, previous_sequence)) AS sequence", "lcp"
    )
    return neighbor_lcps.groupBy("sequence").agg(F.max("lcp").alias("longest_repeat"))


def _with_duplicate_runs(
    sequences: DataFrame, min_lines: int, min_chars: int
) -> DataFrame:
    """Merge the duplicates in each sequence into maximal runs, given as the offsets of their first and last lines."""
    is_duplicate = _is_long_enough("slice(chars, at + 1, lines)", min_lines, min_chars)
    is_covered = f"exists(sequence(0, {min_lines - 1}), back -> get(copied, at - back) > back) IS TRUE"
    column_exprs = {
        "copied": f"transform(seen, (lines, at) -> if({is_duplicate}, lines, 0))",
        "gone": f"transform(copied, (lines, at) -> {is_covered})",
        "firsts": "filter(sequence(0, size(gone) - 1), at -> gone[at] AND get(gone, at - 1) IS NOT TRUE)",
        "lasts": "filter(sequence(0, size(gone) - 1), at -> gone[at] AND get(gone, at + 1) IS NOT TRUE)",
    }
    for name, expr in column_exprs.items():
        sequences = sequences.withColumn(name, F.expr(expr))
    return sequences.select(
        "symbols", "first", "n_copies", "firsts", "lasts", "longest_repeat"
    )


def _removals_by_document(
    blocks: DataFrame, sequences: ScratchTable, min_lines: int, min_chars: int
) -> DataFrame:
    """Collect the line ranges to remove from each document.

    Only the duplicate runs are removed from a sequence's first block. Later blocks are full duplicates and are
    removed entirely if they meet the length threshold.
    """
    runs_expr = f"""CASE
        WHEN place = first THEN zip_with(firsts, lasts, (a, b) -> struct(numbers[a] AS start, numbers[b] + 1 AS end))
        WHEN {_is_long_enough("chars", min_lines, min_chars)}
            THEN array(struct(numbers[0] AS start, element_at(numbers, -1) + 1 AS end))
        END"""
    return (
        broadcast_or_salted_join(blocks, sequences, ["symbols"])
        .groupBy("place.doc")
        .agg(
            *named_columns(
                runs=f"sort_array(flatten(collect_list({runs_expr})))",
                longest_repeat="max(if(n_copies > 1, size(symbols), longest_repeat))",
            )
        )
    )


def _is_long_enough(line_lengths: str, min_lines: int, min_chars: int) -> str:
    """Build a SQL predicate that checks a run's array of line lengths against `min_lines` or `min_chars`."""
    return f"size({line_lengths}) >= {min_lines} OR aggregate({line_lengths}, 0L, (total, more) -> total + more) >= {min_chars}"


def _remove_runs(runs: str) -> str:
    """Build a SQL expression that removes the sorted line ranges `runs` from `text`.

    The outer `transform` binds the split lines to a lambda variable, so the text is split only once.
    """
    retained_slices = f"""zip_with(concat(array(0), {runs}.end), concat({runs}.start, array(size(lines))),
        (a, b) -> slice(lines, a + 1, b - a))"""
    deduplicated_text = rf"transform(array(split(text, '\n')), lines -> array_join(flatten({retained_slices}), '\n'))[0]"
    return f"if(size({runs}) > 0, {deduplicated_text}, text)"
