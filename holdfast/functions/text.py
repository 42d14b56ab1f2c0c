"""Cleaning of churn labels and categories."""

from collections.abc import Mapping, Sequence

from holdfast.functions.sql import literal, map_values

_SPACE = r"\p{IsWhite_Space}"

# Spellings of the churn label. The strict conversion knows two more, and refuses everything else.
LABEL_MAPPING = {"t": 1, "true": 1, "1": 1, "f": 0, "false": 0, "0": 0}
STRICT_LABEL_MAPPING = {**LABEL_MAPPING, "yes": 1, "no": 0}

# What stands for a missing category in model inputs and in churn profiles.
UNKNOWN_COUNTRY = "Unknown"
MISSING_CATEGORY = "-na-"


def trim_whitespace(expression: str) -> str:
    """The text without surrounding Unicode white space. `trim` removes only plain spaces."""
    padding = rf"\A{_SPACE}+|(?<!{_SPACE}){_SPACE}++\z"
    return f"regexp_replace({expression}, {literal(padding)}, '')"


def parse_churn_label(expression: str, words: Mapping[str, int] = LABEL_MAPPING) -> str:
    """1 or 0 for a known spelling, ignoring case and surrounding white space, and null for any other."""

    def means(label: int) -> str:
        spellings = "|".join(
            word for word, meaning in words.items() if meaning == label
        )
        pattern = rf"(?i)\A{_SPACE}*+({spellings}){_SPACE}*+\z"
        return f"string({expression}) RLIKE {literal(pattern)}"

    return f"CASE WHEN {means(0)} THEN 0 WHEN {means(1)} THEN 1 END"


def normalize_country_code(expression: str) -> str:
    """A typed-in country, trimmed and in upper case."""
    return f"coalesce(nullif(upper({trim_whitespace(expression)}), ''), {literal(UNKNOWN_COUNTRY)})"


def map_category_group(expression: str, groups: Mapping[str, Sequence[str]]) -> str:
    """The name of the group that lists the value. Other values stand for themselves."""
    group_of: dict[str, str] = {}
    for group, values in groups.items():
        for value in values:
            if group_of.setdefault(value, group) != group:
                raise ValueError(
                    f"{value!r} is in two groups: {group_of[value]!r} and {group!r}"
                )
    category = f"coalesce({expression}, {literal(MISSING_CATEGORY)})"
    return map_values(category, group_of, otherwise=category)
