"""Rule-based quality filtering: remove lines that fail validation, then reject documents that lose too much text."""

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.sql import array_expr, first_failed_rule, literal
from holdfast.llm.batches import VALID_TEXT, Words, map_slices
from holdfast.llm.documents import with_struct_fields

SYMBOLS = "#*$%&|<>"

# Phrases typical of legal notices, consent banners and other page boilerplate.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "privacy policy",
    "cookie policy",
    "uses? cookies",
    "accept cookies",
    "terms of (use|service)",
    "terms and conditions",
    "enable javascript",
    "javascript is (disabled|required)",
    "lorem ipsum",
    "subscribe to our newsletter",
    "(licensed|released) under",
    "powered by",
)

# Menu and button labels.
NAVIGATION_LABELS = (
    "home",
    "menu",
    "search",
    "log ?(in|out)",
    "sign (in|up|out)",
    "next( page)?",
    "previous( page)?",
    "read more",
    "click here",
    "back to top",
    "skip to (main )?content",
    "share( on \\w+)?",
    "(about|contact) us",
    "page \\d+ of \\d+",
)

_SENTENCE_END = "[.!?…。！？؟।]"


def _matches(pattern: str) -> str:
    return f"line RLIKE {literal(pattern)}"


def _is_rare(pattern: str) -> str:
    """Return a SQL predicate for lines that match the pattern at most once, or less than once per 30 characters."""
    return f"regexp_count(line, {literal(pattern)}) < greatest(2, length(line) / 30)"


_ENDS_SENTENCE = "right(line, 8) RLIKE " + literal(f"({_SENTENCE_END}|:)[\"'”’»)\\]]*$")
_IS_NAVIGATION_LABEL = _matches(f"(?i)^\\W*({'|'.join(NAVIGATION_LABELS)})\\W*$")
_HAS_FEW_SEPARATORS = _is_rare(" [|•·»›>] ")
_HAS_FEW_SYMBOL_RUNS = _is_rare(f"[!?{SYMBOLS}]{{2,}}")
_HAS_BOILERPLATE = _matches(f"(?i)©|\\b({'|'.join(BOILERPLATE_PHRASES)})\\b")

# SQL predicates that each trimmed `line` must satisfy. A removed line is attributed to the first rule it fails.
LINE_RULES = {
    # Reject standalone button labels and lists of short entries (under 30 characters) split by pipes, bullets or arrows.
    "navigation": f"NOT (length(line) <= 40 AND {_IS_NAVIGATION_LABEL}) AND {_HAS_FEW_SEPARATORS}",
    # Only short lines are rejected, since a long paragraph may legitimately contain a boilerplate phrase.
    "boilerplate": f"NOT (length(line) <= 200 AND {_HAS_BOILERPLATE})",
    # Require terminal punctuation (anywhere in the line for paragraphs) and few runs of consecutive symbols.
    "punctuation": f"({_ENDS_SENTENCE} OR length(line) >= 80 AND {_matches(_SENTENCE_END)}) AND {_HAS_FEW_SYMBOL_RUNS}",
}


@dataclass(frozen=True)
class QualityRules:
    """`line_rules` maps rule names to SQL predicates on `line`. The other fields are document-level thresholds."""

    line_rules: Mapping[str, str] = field(default_factory=LINE_RULES.copy)
    max_lost_share: float = 0.3
    min_words: int = 50
    max_repeat_percent: int = 50


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Clean the full `text` of each document line by line and flag the documents to keep. Requires no shuffle.

    Words are split on ASCII whitespace and lines on line feeds. These metrics are computed on the original text:

    - `n_words`, `word_chars` (code points in words) and `n_symbols` (characters in `SYMBOLS`)
    - `n_dup_lines`: non-blank lines that duplicate an earlier line
    - `n_repeat_words`: words covered by a repeated trigram, including its first occurrence
    - `base_failed`: the text has fewer than `min_words` words, or over `max_repeat_percent` of them are repeated

    Cleaning adds `clean_text` (passing and blank lines), `removed_lines` (a count per rule) and `lost_share` (the
    fraction of characters removed, excluding line feeds). `kept` is true unless the base rules fail or `lost_share`
    exceeds `max_lost_share`. Null text is treated as empty: all its counts are 0 and it is not kept.
    """
    schema = "n_words long, word_chars long, n_repeat_words long, n_symbols long, n_dup_lines long"
    with_counts = with_struct_fields(
        docs, map_slices(VALID_TEXT, schema, _compute_base_counts)
    )
    base_failed = f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    return with_struct_fields(
        with_counts, F.expr(_line_cleaning_expr(rules.line_rules))
    ).withColumns(
        {
            "base_failed": F.expr(base_failed),
            "kept": F.expr(
                f"NOT ({base_failed}) AND lost_share <= {rules.max_lost_share}"
            ),
        }
    )


def _line_cleaning_expr(line_rules: Mapping[str, str]) -> str:
    """Build the SQL struct of cleaning results. `transform(array(x), name -> ...)[0]` binds `x` to evaluate it once."""
    failed_rule = rf"transform(array(btrim(raw, ' \t\r')), line -> if(line = '', NULL, {first_failed_rule(line_rules)}))[0]"
    validated_lines = rf"transform(split(coalesce(text, ''), '\n'), raw -> struct(raw, {failed_rule} AS failure))"
    removed_counts = array_expr(
        f"size(filter(lines, each -> each.failure = {literal(name)}))"
        for name in line_rules
    )
    removed_chars = "aggregate(lines, 0L, (total, each) -> total + if(each.failure IS NULL, 0, length(each.raw)))"
    return rf"""transform(array({validated_lines}), lines -> struct(
        array_join(filter(lines, each -> each.failure IS NULL).raw, '\n') AS clean_text,
        map_from_arrays({array_expr(map(literal, line_rules))}, {removed_counts}) AS removed_lines,
        {removed_chars} / greatest(length(text) - size(lines) + 1, 1) AS lost_share))[0]"""


def _compute_base_counts(texts: pa.Array) -> list:
    words = Words.of(texts)
    word_weights = (None, words.lengths, _in_repeated_trigram(words))
    strings = texts.to_pylist()
    return [
        *(
            np.bincount(words.owners, weights, len(texts)).astype(np.int64)
            for weights in word_weights
        ),
        [sum(map(text.count, SYMBOLS)) for text in strings],
        [_count_duplicate_lines(text) for text in strings],
    ]


def _in_repeated_trigram(words: Words) -> np.ndarray:
    """Return a mask of the words in the batch that belong to a trigram repeated within the same text."""
    starts = np.flatnonzero(words.owners[:-2] == words.owners[2:])
    groups = words.owners[starts]
    # Refine the groups of matching trigrams one word at a time, pruning singleton groups after each step.
    for offset in range(3):
        keys = groups * words.n_ids + words.ids[starts + offset]
        _, groups, sizes = np.unique(keys, return_inverse=True, return_counts=True)
        starts = starts[sizes[groups] > 1]
        groups = groups[sizes[groups] > 1]
    is_repeated = np.zeros(len(words.ids), bool)
    is_repeated[starts[:, None] + np.arange(3)] = True
    return is_repeated


def _count_duplicate_lines(text: str) -> int:
    return sum(
        count - 1
        for line, count in Counter(text.split("\n")).items()
        if line.strip(" \t\v\f\r")
    )
