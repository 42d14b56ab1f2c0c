import math
import random
import re

import pytest

from holdfast.llm import decontamination
from holdfast.llm.decontamination import drop_contaminated, find_contamination
from holdfast.llm.queries import contamination_report
from holdfast.runtime.small import create_small_df
from holdfast.sql_definitions import load_sql
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_extra_columns,
    sort_null_safe,
)
from tests.support import assert_same_rows, run_sql


def benchmark(spark, rows):
    return create_small_df(spark, rows, "item_id long, text string")


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def brute_force_contamination(text, items, window_words, containment) -> tuple:
    """Compute the expected contamination by comparing every benchmark window with every position in the text."""
    words = tokenize_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize_words(item_text)
        window_size = min(window_words or len(item_words), len(item_words))
        ngram_size = min(3, window_size)
        offsets = range(window_size - ngram_size + 1)
        for item_start in range(len(item_words) - window_size + 1 if item_words else 0):
            for doc_start in range(len(words) - window_size + 1):
                n_matches = sum(
                    words[doc_start + i :][:ngram_size]
                    == item_words[item_start + i :][:ngram_size]
                    for i in offsets
                )
                if n_matches >= math.ceil(containment * len(offsets)):
                    hit_positions.update(range(doc_start, doc_start + window_size))
                    matched_ids.add(item_id)
    return (
        len(words),
        sorted(hit_positions),
        len(hit_positions),
        sorted(matched_ids - {None}),
    )


@pytest.mark.parametrize(
    ("window_words", "containment", "is_large"), [(10, 1.0, False), (None, 0.5, True)]
)
def test_contamination_matches_brute_force(
    spark, request, monkeypatch, window_words, containment, is_large
):
    if is_large:
        # Simulate a benchmark that saturates the Bloom filter and is too large to broadcast.
        monkeypatch.setattr(decontamination, "_MAX_CELL_BITS", 0)
        request.getfixturevalue("no_broadcasts")
    rng = random.Random(11)
    passages = [
        rng.choices("a B c é 5".split(), k=length) for length in (4, 9, 10, 11, 16, 25)
    ]
    items = [
        *enumerate(map(" ".join, passages)),
        (10, "two, words"),
        (11, "ÉCOLE"),
        (12, None),
        (13, " ?! "),
    ]
    items += [(14, items[4][1]), items[4], (None, "one"), (15, "z " * 12)]
    texts = [*EDGE_CASE_TEXTS, "z " * 150, "z " * 9]
    for _ in range(40):
        noise = [
            rng.choices("a b c É 5 x".split(), k=rng.choice([0, 1, 60]))
            for _ in range(2)
        ]
        excerpt = [
            word if rng.random() < 0.95 else "x"
            for word in rng.choice(passages)[rng.randint(0, 1) :]
        ]
        texts.append(
            "".join(
                word + rng.choice([" ", ", ", "\n", "_"])
                for word in noise[0] + excerpt + noise[1]
            )
        )
    rows = [*enumerate(texts), (20, texts[20]), (20, texts[21]), (None, texts[22])]
    result_df = find_contamination(
        documents(spark, rows), benchmark(spark, items), window_words, containment
    )
    actual = [
        (
            row.doc_id,
            row.n_words,
            [pos for span in row.spans for pos in range(*span)],
            row.n_hit,
            row.item_ids,
        )
        for row in result_df.collect()
    ]
    expected = [
        (doc_id, *brute_force_contamination(text, items, window_words, containment))
        for doc_id, text in rows
    ]
    assert sort_null_safe(actual) == sort_null_safe(expected)


def test_report_matches_reference_sql(spark, tiny_data):
    expected = run_sql(tiny_data, load_sql("contamination_report"))
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(contamination_report(spark, tiny_data).toArrow(), expected)


def test_contamination_at_end_of_very_long_text_drops_only_that_document(spark):
    item_text = "what is the capital of the made up land of nowhere"
    rows = [
        (1, "filler " * 300_000 + item_text),
        (2, "what is the capital of the made up land"),
        (3, None),
        (1, "same id"),
    ]
    actual = drop_contaminated(
        documents(spark, rows), benchmark(spark, [(1, item_text)])
    ).collect()
    assert sort_null_safe(row[:2] for row in actual) == sort_null_safe(
        rows[1:]
    ) and preserves_extra_columns(actual)


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, "an item")]), ([(1, "two words")], [])]
)
def test_empty_inputs_produce_no_matches(spark, rows, items):
    actual = find_contamination(
        documents(spark, rows), benchmark(spark, items)
    ).collect()
    assert sort_null_safe(actual) == [(1, 2, [], 0, [])] * len(rows)
