import random
from collections import defaultdict
from itertools import groupby
from os.path import commonprefix

import pytest

from holdfast.llm.line_dedup import remove_repeated_lines
from holdfast.llm.suffix_array import build_suffix_array
from holdfast.runtime.small import create_small_df
from tests.llm.support import EDGE_CASE_TEXTS, documents, preserves_extra_columns
from tests.support import get_physical_plan


def brute_force_deduplicate(texts: dict, min_lines: int, min_chars: int) -> dict:
    """Compute the expected deduplication by comparing every pair of positions that start with the same line."""
    trimmed = {
        doc_id: [line.strip(" \t\r") for line in (text or "").split("\n")]
        for doc_id, text in texts.items()
    }
    nonblank = {
        doc_id: [(i, line) for i, line in enumerate(lines) if line]
        for doc_id, lines in trimmed.items()
    }
    suffixes = defaultdict(list)
    removed = defaultdict(set)
    longest = defaultdict(int)
    for doc_id, lines in nonblank.items():
        for start in range(len(lines)):
            suffix = [line for _, line in lines[start:]]
            for other_id, other_suffix in suffixes[suffix[0]]:
                run = commonprefix([suffix, other_suffix])
                longest[doc_id], longest[other_id] = max(
                    longest[doc_id], len(run)
                ), max(longest[other_id], len(run))
                if len(run) >= min_lines or sum(map(len, run)) >= min_chars:
                    removed[doc_id].update(range(start, start + len(run)))
            suffixes[suffix[0]].append((doc_id, suffix))
    results = {}
    for doc_id, text in texts.items():
        index_runs = [
            list(group)
            for is_removed, group in groupby(
                range(len(nonblank[doc_id])), removed[doc_id].__contains__
            )
            if is_removed
        ]
        runs = [
            (nonblank[doc_id][run[0]][0], nonblank[doc_id][run[-1]][0] + 1)
            for run in index_runs
        ]
        retained = (
            line
            for i, line in enumerate((text or "").split("\n"))
            if not any(a <= i < b for a, b in runs)
        )
        results[doc_id] = ("\n".join(retained) if runs else text, runs, longest[doc_id])
    return results


def test_suffix_array_and_lcp_match_naive_sort(spark, many_partitions):
    rng = random.Random(3)
    sequences = [
        rng.choices(range(rng.choice([1, 2, 4])), k=rng.randint(1, 8))
        for _ in range(80)
    ]
    sequences += [[0] * 19, [0, 1] * 9, [0, 1] * 9, [7], []]
    sequences_df = create_small_df(
        spark, enumerate(sequences), "sequence long, symbols array<long>"
    )
    actual = build_suffix_array(sequences_df).rows.orderBy("index").collect()
    suffixes = [sequences[row.sequence][row.offset :] for row in actual]
    assert suffixes == sorted(
        sequence[start:] for sequence in sequences for start in range(len(sequence))
    )
    assert [row.lcp for row in actual] == [
        len(commonprefix(pair)) for pair in zip([[], *suffixes], suffixes)
    ]


def test_random_and_edge_case_documents_match_brute_force(spark, no_broadcasts):
    rng = random.Random(5)
    lines = [
        "a",
        "b",
        " b\r",
        "c",
        "",
        " \t",
        "middle one",
        "middle two",
        "a line that is long enough by itself",
    ]
    texts = [
        "\n".join(
            rng.choice([*lines, f"unique {doc_id} {i}"])
            for i in range(rng.randint(1, 9))
        )
        for doc_id in range(150)
    ]
    texts_by_id = dict(
        enumerate(
            [*texts, *rng.choices(texts, k=20), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
        )
    )
    texts_by_id[None] = texts[0]
    rows = [*texts_by_id.items(), (3, texts_by_id[3]), (151, texts_by_id[151])]
    result_df = remove_repeated_lines(documents(spark, rows))
    actual = result_df.collect()
    expected = brute_force_deduplicate(texts_by_id, min_lines=3, min_chars=20)
    assert len(actual) == len(rows) and preserves_extra_columns(actual)
    assert all(
        (row.text, row.removed_runs, row.longest_repeat) == expected[row.doc_id]
        for row in actual
    )
    assert "Python" not in get_physical_plan(result_df)


def test_keeps_first_occurrence_and_removes_later_duplicates(spark):
    notice = "Made-up notice on every page."
    long_line = "word " * 200_000
    numbered_text = "\n".join(f"line number {i} of a long text" for i in range(20_000))
    rows = [(1, f"x\ny\nz\n{notice}"), (2, "own\nx\n\ny\nz\n\nend"), (3, "x\ny\nother")]
    rows += [(4, f"{numbered_text}\n{long_line}"), (5, f"{long_line}\nlast")]
    rows += [
        (6, "tied ids share this line\nleft"),
        (6, "tied ids share this line\nright"),
    ]
    rows += [(doc_id, notice) for doc_id in range(10, 3000)]
    actual = remove_repeated_lines(
        documents(spark, rows).withColumnRenamed("key", "removed_runs")
    ).collect()
    texts = {row.doc_id: row.text for row in actual}
    assert [texts[doc_id] for doc_id in range(1, 6)] == [
        rows[0][1],
        "own\n\nend",
        rows[2][1],
        rows[3][1],
        "last",
    ]
    assert sum("tied" in row.text for row in actual) == 1
    assert {texts[doc_id] for doc_id in range(10, 3000)} == {""}


def test_line_repeated_throughout_long_document_is_kept_once(spark):
    (row,) = remove_repeated_lines(
        documents(spark, [(1, "again\n" * 4_000 + "end")])
    ).collect()
    assert (row.text, row.removed_runs, row.longest_repeat) == (
        "again\nend",
        [(1, 4_000)],
        3_999,
    )


def test_empty_input_returns_no_rows_and_zero_min_lines_raises(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="one line"):
        remove_repeated_lines(documents(spark, []), min_lines=0)
