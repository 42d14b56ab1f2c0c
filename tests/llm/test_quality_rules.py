import random
import re
from collections import Counter

import numpy as np
import pytest

from holdfast.llm.quality_rules import QualityRules, apply_quality_rules
from holdfast.llm.queries import quality_rule_report
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_extra_columns,
    read_stored_rows,
)
from tests.support import get_physical_plan

PROSE = " ".join(f"word{i}" for i in range(60)) + "."


def compute_expected_counts(text: str | None) -> dict:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = (text or "").split("\n")
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    nonblank_lines = [line for line in lines if re.search(r"[^\x20\x09-\x0D]", line)]
    n_repeat_words = len(
        {
            i + j
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for j in range(3)
        }
    )
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(nonblank_lines) - len(set(nonblank_lines)),
        "n_repeat_words": n_repeat_words,
        "base_failed": len(words) < 50 or 100 * n_repeat_words > 50 * len(words),
    }


def test_counts_match_reference_for_random_edge_case_and_long_texts(spark):
    rng = random.Random(6)
    texts = [
        "".join(rng.choices(["a ", "b ", "é#\n", "a\t", "\n", "\x0b", "<|>"], k=length))
        for length in range(150)
    ]
    texts += [*EDGE_CASE_TEXTS, " ".join(map(str, rng.choices(range(90), k=500_000)))]
    rows = [*enumerate(texts), (None, PROSE), (9, texts[9])]
    actual = apply_quality_rules(
        documents(spark, rows).selectExpr("*", "'x' AS kept", "'x' AS N_WORDS")
    ).collect()
    assert len(actual) == len(rows) and preserves_extra_columns(actual)
    for row in actual:
        assert compute_expected_counts(row.text).items() <= row.asDict().items()
        assert 0 <= row.lost_share <= 1 and row.kept == (row.text == PROSE)


def test_removes_failing_lines_and_rejects_documents_above_removal_threshold(spark):
    # Synthetic web page boilerplate and spam.
    bad_lines = {
        "navigation": ["Home | News | Shop | Help", "  Log in"],
        "boilerplate": ["© 2020 Nobody. All Rights Reserved."],
        "punctuation": ["a heading", "BUY!! NOW!! CHEAP$$$ ONES!!"],
    }
    good_lines = [
        PROSE,
        "",
        '"Is it so?"\r',
        f"{PROSE[200:]} It also names the privacy policy and goes on",
    ]
    texts = [
        "\n".join(
            [
                *bad_lines["navigation"],
                *good_lines,
                *bad_lines["boilerplate"],
                *bad_lines["punctuation"],
            ]
        )
    ]
    texts += [f"{'a' * 69}.\n{'b' * removed_chars}" for removed_chars in (30, 31)]
    rules = QualityRules(min_words=2, max_repeat_percent=100)
    mixed, at_limit, over_limit = (
        apply_quality_rules(documents(spark, enumerate(texts)), rules)
        .orderBy("doc_id")
        .collect()
    )
    assert mixed.clean_text == "\n".join(good_lines) and mixed.kept
    assert mixed.removed_lines == {
        name: len(lines) for name, lines in bad_lines.items()
    }
    assert at_limit.lost_share == pytest.approx(0.3) and at_limit.kept
    assert not over_limit.kept and not over_limit.base_failed


def test_keeps_high_quality_and_rejects_most_low_quality_sample_documents(
    spark, sample_data
):
    report_df = quality_rule_report(spark, sample_data)
    texts = dict(read_stored_rows(sample_data, "documents", "doc_id", "text"))
    labels = dict(read_stored_rows(sample_data, "labels", "doc_id", "quality"))
    actual = report_df.collect()
    assert all(
        compute_expected_counts(texts[row.doc_id]).items() <= row.asDict().items()
        for row in actual
    )
    assert (
        np.mean(
            [
                row.kept
                for row in actual
                if labels.get(row.doc_id) == 1 and not row.base_failed
            ]
        )
        > 0.98
    )
    assert np.mean([row.kept for row in actual if labels.get(row.doc_id) == 0]) < 0.35
    assert "Exchange" not in get_physical_plan(report_df)


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(documents(spark, [])).collect() == []
