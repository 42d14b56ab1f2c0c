"""All credentials in this file are made up for the tests."""

import random
import re
from functools import cache

import pytest

from holdfast.llm.guess_cost import GuessCostEstimator

GUESSER = GuessCostEstimator(["horse", "battery"])


@pytest.mark.parametrize(
    ("value", "parts"),
    [
        ("P@ssw0rd1987", [("word", "P@ssw0rd"), ("date", "1987")]),
        ("horseyrettab", [("word", "horse"), ("word", "yrettab")]),
        (
            "qwertyui#24.12.1999",
            [("walk", "qwertyui"), ("brute", "#"), ("date", "24.12.1999")],
        ),
        ("1qaz2wsx", [("walk", "1qaz"), ("walk", "2wsx")]),
        ("x7Qx7Qx7Qx7Qdragon", [("repeat", "x7Qx7Qx7Qx7Q"), ("word", "dragon")]),
        ("k9Zé4İm", [("brute", "k9Zé4İm")]),
        ("", []),
    ],
)
def test_segments_values_by_pattern(value, parts):
    assert [
        (segment.kind, value[segment.start : segment.end])
        for segment in GUESSER.segments(value)
    ] == parts


def test_segmentation_minimizes_guess_cost():
    rng = random.Random(2)
    for _ in range(100):
        value = "".join(
            rng.choices(
                ["pass", "word", "asdf", "19", "1984", "0101", "aa", "Horse", "#"], k=4
            )
        )
        candidates = list(GUESSER.candidates(value))

        @cache
        def enumerate_costs(start):
            costs = {
                segment.bits + suffix_cost
                for segment in candidates
                if segment.start == start
                for suffix_cost in enumerate_costs(segment.end)
            }
            return {round(cost, 9) for cost in costs} or {0}

        assert GUESSER.bits(value) == pytest.approx(min(enumerate_costs(0)))
