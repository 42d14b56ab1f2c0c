"""Estimate password strength as the minimum-cost segmentation into common password patterns.

Costs are in bits (log2 of the number of guesses), so they are additive across consecutive segments. Based on
Wheeler, "Low-budget password strength estimation" (2016).
"""

import re
from collections.abc import Iterator, Sequence
from functools import cached_property
from math import comb, log2
from typing import NamedTuple

# Passwords and password fragments that attackers try first, roughly ordered by popularity.
COMMON_PASSWORDS = """
    password admin welcome login letmein iloveyou abc test secret pass root guest master hello love dragon monkey
    football baseball soccer princess sunshine shadow superman batman starwars freedom whatever trustno computer
    internet default access user summer winter spring autumn angel flower cookie cheese hunter ranger tiger
    michael jennifer jordan charlie thomas daniel jessica ashley
""".split()

# US keyboard rows, unshifted and shifted. Each row is offset half a key to the right of the one above.
_KEYBOARD_ROWS = (
    ("`1234567890-=", "~!@#$%^&*()_+"),
    (" qwertyuiop[]\\", " QWERTYUIOP{}|"),
    (" asdfghjkl;'", ' ASDFGHJKL:"'),
    (" zxcvbnm,./", " ZXCVBNM<>?"),
)
_KEY_POSITIONS = {
    key: (row, column, shifted)
    for row, layers in enumerate(_KEYBOARD_ROWS)
    for shifted, keys in enumerate(layers)
    for column, key in enumerate(keys)
    if key != " "
}
_ADJACENT_KEY_OFFSETS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}

# Maps leetspeak digits and symbols back to letters.
_LEET_TRANSLATION = str.maketrans("4@31!05$7", "aaeiiosst")

_DAY = "(?:0[1-9]|[12][0-9]|3[01])"
_MONTH = "(?:0[1-9]|1[0-2])"
_YEAR = "(?:19|20)?[0-9]{2}"
_DATE_PATTERN = re.compile(
    rf"{_DAY}([-./_]?){_MONTH}\1{_YEAR}|{_MONTH}([-./_]?){_DAY}\2{_YEAR}|{_YEAR}([-./_]?){_MONTH}\3{_DAY}"
)
_FULL_YEAR_PATTERN = re.compile("(?:19|20)[0-9]{2}")

# Maximum length of a word or keyboard walk segment. Longer walks are split into several segments.
_MAX_SEGMENT_LENGTH = 32
_MAX_REPEAT_UNIT_LENGTH = 16

# Cost of choosing among the four pattern types, added to every pattern match.
_PATTERN_BITS = 2.0


class Segment(NamedTuple):
    kind: str
    start: int
    end: int
    bits: float


class GuessCostEstimator:
    """Estimates guess cost from a ranked dictionary: `COMMON_PASSWORDS`, then lowercase `words`, most likely first."""

    def __init__(self, words: Sequence[str] = ()):
        self._ranks = {
            word: rank
            for rank, word in enumerate(dict.fromkeys([*COMMON_PASSWORDS, *words]), 1)
        }

    def bits(self, value: str) -> float:
        return sum(segment.bits for segment in self.segments(value))

    def segments(self, value: str) -> list[Segment]:
        """Return the minimum-cost segmentation into words, dates, repeats, keyboard walks and brute-force spans."""
        min_cost = [0.0] + [float("inf")] * len(value)
        best_by_end: dict[int, Segment] = {}
        for segment in self.candidates(value):
            if min_cost[segment.start] + segment.bits < min_cost[segment.end]:
                min_cost[segment.end], best_by_end[segment.end] = (
                    min_cost[segment.start] + segment.bits,
                    segment,
                )
        path, end = [], len(value)
        while end:
            segment = best_by_end[end]
            if path and path[-1].kind == segment.kind == "brute":
                next_segment = path.pop()
                segment = Segment(
                    "brute",
                    segment.start,
                    next_segment.end,
                    segment.bits + next_segment.bits,
                )
            path.append(segment)
            end = segment.start
        return path[::-1]

    def candidates(self, value: str) -> Iterator[Segment]:
        """Yield all candidate segments, ordered by start position. The number per position is bounded."""
        match_repeats = _RepeatMatcher(value, self)
        for start, character in enumerate(value):
            yield Segment("brute", start, start + 1, log2(_alphabet_size(character)))
            lookahead = value[start : start + _MAX_SEGMENT_LENGTH]
            matches_by_kind = {
                "word": self._words(lookahead),
                "date": _match_dates(lookahead),
                "walk": _match_keyboard_walks(lookahead),
                "repeat": match_repeats(start),
            }
            for kind, matches in matches_by_kind.items():
                for length, bits in matches:
                    yield Segment(kind, start, start + length, bits + _PATTERN_BITS)

    @cached_property
    def _openings(self) -> set[str]:
        """All prefixes of three or more characters of the dictionary words and their reversals."""
        variants = (variant for word in self._ranks for variant in (word, word[::-1]))
        return {
            variant[:length]
            for variant in variants
            for length in range(3, len(variant) + 1)
        }

    def _words(self, text: str) -> Iterator[tuple[int, float]]:
        """Yield `(length, bits)` for each dictionary word at the start of `text`.

        The cost covers the word's rank and capitalization, plus one bit per leet substitution and one if reversed.
        """
        for length in range(3, len(text) + 1):
            prefix = text[:length].lower()
            if not (
                variants := self._openings
                & {prefix, prefix.translate(_LEET_TRANSLATION)}
            ):
                return
            for variant in sorted(variants):
                for is_reversed, word in enumerate([variant, variant[::-1]]):
                    if word in self._ranks:
                        n_substitutions = sum(
                            a != b for a, b in zip(prefix, variant, strict=True)
                        )
                        yield length, log2(self._ranks[word]) + _capitalization_bits(
                            text[:length]
                        ) + n_substitutions + is_reversed


class _RepeatMatcher:
    """Greedily matches repeated substrings starting at a position. Positions must be queried in increasing order."""

    def __init__(self, value: str, estimator: GuessCostEstimator):
        self._value, self._guesser = value, estimator
        self._periodic_until: dict[int, int] = {}
        self._unit_bits: dict[str, float] = {}

    def __call__(self, start: int) -> Iterator[tuple[int, float]]:
        value = self._value
        for period in range(
            1, min(_MAX_REPEAT_UNIT_LENGTH, (len(value) - start) // 2) + 1
        ):
            end = max(self._periodic_until.get(period, 0), start + period)
            while end < len(value) and value[end] == value[end - period]:
                end += 1
            self._periodic_until[period] = end
            if (n_repeats := (end - start) // period) > 1:
                unit = value[start : start + period]
                if unit not in self._unit_bits:
                    self._unit_bits[unit] = self._guesser.bits(unit)
                yield n_repeats * period, self._unit_bits[unit] + log2(n_repeats)


def _match_dates(text: str) -> Iterator[tuple[int, float]]:
    if _FULL_YEAR_PATTERN.match(text):
        yield 4, log2(200)
    for length in (6, 8, 10):
        if length <= len(text) and _DATE_PATTERN.fullmatch(text, 0, length):
            yield length, log2(366 * 100 * (1 if text[:length].isdigit() else 4))


def _match_keyboard_walks(text: str) -> Iterator[tuple[int, float]]:
    """Yield `(length, bits)` for each keyboard walk at the start of `text`.

    The cost covers the starting key, the length, and every change of direction or shift state.
    """
    bits = log2(len(_KEY_POSITIONS))
    prev_direction = None
    for length in range(2, len(text) + 1):
        prev_key = _KEY_POSITIONS.get(text[length - 2])
        key = _KEY_POSITIONS.get(text[length - 1])
        if (
            not prev_key
            or not key
            or (direction := (key[0] - prev_key[0], key[1] - prev_key[1]))
            not in _ADJACENT_KEY_OFFSETS
        ):
            return
        bits += (direction != prev_direction) * log2(len(_ADJACENT_KEY_OFFSETS)) + (
            key[2] != prev_key[2]
        )
        prev_direction = direction
        if length >= 3:
            yield length, bits + log2(length)


def _capitalization_bits(word: str) -> float:
    n_upper = sum(map(str.isupper, word))
    n_lower = sum(map(str.islower, word))
    if not n_upper:
        return 0.0
    return (
        1.0
        if not n_lower or (n_upper == 1 and word[0].isupper())
        else 1 + log2(comb(n_upper + n_lower, n_upper))
    )


def _alphabet_size(character: str) -> int:
    if not character.isascii():
        return 100
    return (
        10
        if character.isdigit()
        else 26 if character.islower() else 52 if character.isupper() else 33
    )
