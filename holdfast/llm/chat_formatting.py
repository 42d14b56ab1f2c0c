r"""Format conversations as training text with a loss mask, and parse them back, using only built-in SQL functions.

Each turn is rendered as `<|role|>\ntext</s>\n`. Roles and texts are escaped by inserting a backslash after every
backslash and after the first character of every control string, so `</s>` becomes `<\/s>`. This prevents content
from ending its turn or injecting another, and unescaping restores the original text exactly.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.sql import is_in, literal, named_columns
from holdfast.llm.chat_layouts import LAYOUTS, ChatLayout, normalize_turns

# This template's delimiters, plus special tokens used by common tokenizers and other chat templates.
CONTROL_STRINGS = (
    "<|",
    "|>",
    "</s>",
    "<s>",
    "<unk>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "<</SYS>>",
)

_ROLE_START = "<|"
_ROLE_END = "|>\n"
_TURN_END = "</s>\n"
_ESCAPE_PATTERN = "(?={}).".format("|".join(map(re.escape, ("\\", *CONTROL_STRINGS))))
_TURN_PATTERN = f"(?s){re.escape(_ROLE_START)}(.*?){re.escape(_ROLE_END)}(.*?){re.escape(_TURN_END)}"


def format_chats(
    records_df: DataFrame,
    layouts: Sequence[ChatLayout] = LAYOUTS,
    trained_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Build one training text per conversation from `records_df (conv_id, position, record)`, where `record` is JSON.

    A record may contain a full or partial conversation in any of the layouts. Parts are ordered by `position`,
    nulls last, with ties broken by role and text. Duplicate records produce duplicate turns, null ids are grouped
    into one conversation, and null roles and texts are treated as empty.

    Returns `conv_id`, `formatted`, `loss_spans` and `n_unmapped`. Spans are zero-based, half-open `(start, end)`
    code point offsets that cover exactly the texts of `trained_roles`. Records with no matching layout add no turns
    and are counted in `n_unmapped`. Turns are shuffled once; like any row, a conversation must fit in task memory.
    """
    parts_df = normalize_turns(records_df, layouts).selectExpr(
        "conv_id",
        "turns",
        "row_number() OVER (PARTITION BY conv_id ORDER BY position NULLS LAST, turns) AS part",
    )
    turns_df = parts_df.selectExpr(
        "conv_id",
        "part",
        "turns IS NULL AS unmapped",
        "posexplode_outer(turns) AS (step, turn)",
    )
    rendered_df = turns_df.select(
        "conv_id",
        "part",
        "step",
        "unmapped",
        *named_columns(
            trained=is_in("turn.role", trained_roles),
            head=f"concat({literal(_ROLE_START)}, {_escape('turn.role')}, {literal(_ROLE_END)})",
            body=_escape("turn.text"),
        ),
    )
    cumulative_length = f"sum(length(head) + length(body) + {len(_TURN_END)}) OVER (PARTITION BY conv_id ORDER BY part, step)"
    offsets_df = rendered_df.withColumn(
        "end", F.expr(f"{cumulative_length} - {len(_TURN_END)}")
    )
    collected_turns = (
        f"collect_list(struct(end, concat(head, body, {literal(_TURN_END)}) AS piece))"
    )
    return offsets_df.groupBy("conv_id").agg(
        *named_columns(
            formatted=f"array_join(sort_array({collected_turns}).piece, '')",
            loss_spans="sort_array(collect_list(if(trained, struct(end - length(body) AS start, end), NULL)))",
            n_unmapped="count_if(unmapped)",
        )
    )


def parse_formatted_turns() -> Column:
    """Parse the `formatted` column back into an array of `(role, text)` structs."""
    roles, texts = (
        f"regexp_extract_all(formatted, {literal(_TURN_PATTERN)}, {group})"
        for group in (1, 2)
    )
    turn = f"struct({_unescape('role')} AS role, {_unescape('text')} AS text)"
    return F.expr(f"zip_with({roles}, {texts}, (role, text) -> {turn})")


def extract_loss_text() -> Column:
    """Return the substrings of `formatted` covered by `loss_spans`, unescaped and joined without a separator."""
    # UTF-32 is fixed-width, so a span can be sliced without scanning the preceding text. Include the line feed before
    # each span when decoding, so that a leading U+FEFF is not interpreted as a byte order mark.
    span_bytes = "substring(codes, int(span.start - 1) * 4 + 1, int(span.end - span.start + 1) * 4)"
    texts = (
        f"transform(loss_spans, span -> substring(decode({span_bytes}, 'UTF-32'), 2))"
    )
    return F.expr(
        _unescape(
            f"array_join(transform(array(encode(formatted, 'UTF-32')), codes -> {texts})[0], '')"
        )
    )


def _escape(text: str) -> str:
    return rf"regexp_replace({text}, {literal(_ESCAPE_PATTERN)}, r'$0\\')"


def _unescape(text: str) -> str:
    return rf"regexp_replace({text}, r'(?s)\\(.)', '$1')"
