"""Normalize JSON records with mixed layouts into canonical chat turns, using only built-in SQL functions.

A record's schema fingerprint is the hash of its nested field paths, such as `messages[].role`. Each distinct
fingerprint is matched to a layout once, and the layout defines how fields map to turns.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.sql import array_expr, literal, map_values
from holdfast.llm.documents import with_struct_fields
from holdfast.runtime.scratch import ScratchTable
from holdfast.runtime.small import broadcast_or_salted_join


@dataclass(frozen=True)
class TurnMapping:
    """Field mapping that extracts one turn per record, or one per element of the array at path `each`.

    The turn's text is the non-empty `text` fields joined by a blank line. A field may be a list of content parts
    that each have a `text`. The role is either constant, or read from `role_field` and mapped through
    `role_names`. An `optional` turn is omitted if its text is empty.
    """

    text: tuple[str, ...]
    role: str = ""
    role_field: str | None = None
    role_names: Mapping[str, str] = field(default_factory=dict)
    each: str | None = None
    optional: bool = False


@dataclass(frozen=True)
class ChatLayout:
    """A chat format that matches records containing all `required` paths. Extra fields are allowed."""

    name: str
    required: tuple[str, ...]
    turns: tuple[TurnMapping, ...]


_SYSTEM_TURN = TurnMapping(("system", "system_prompt"), "system", optional=True)
_ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}


def _prompt_response_layout(
    prompt_fields: tuple[str, ...], response_field: str
) -> ChatLayout:
    return ChatLayout(
        f"{prompt_fields[0]}_{response_field}",
        (prompt_fields[0], response_field),
        (
            _SYSTEM_TURN,
            TurnMapping(prompt_fields, "user"),
            TurnMapping((response_field,), "assistant"),
        ),
    )


# Common chat and instruction dataset layouts, in priority order. The first match is used.
LAYOUTS = (
    ChatLayout(
        "messages",
        ("messages[].role",),
        (_SYSTEM_TURN, TurnMapping(("content",), role_field="role", each="messages")),
    ),
    ChatLayout(
        "speakers",
        ("conversations[].from",),
        (
            _SYSTEM_TURN,
            TurnMapping(
                ("value",),
                role_field="from",
                role_names=_ROLE_ALIASES,
                each="conversations",
            ),
        ),
    ),
    _prompt_response_layout(("instruction", "input"), "output"),
    _prompt_response_layout(("instruction", "context"), "response"),
    _prompt_response_layout(("prompt",), "completion"),
    _prompt_response_layout(("prompt",), "response"),
    _prompt_response_layout(("question",), "answer"),
    ChatLayout(
        "turn", ("role",), (TurnMapping(("text", "content"), role_field="role"),)
    ),
)


def profile_schemas(
    records_df: DataFrame, layouts: Sequence[ChatLayout] = LAYOUTS
) -> DataFrame:
    """Return `fingerprint`, `paths`, `n_records` and `layout` for each distinct schema in the JSON column `record`.

    `layout` is null if none matches, which shows the mappings that a new source still needs. A field with a null
    value counts as present. A null or malformed record has no paths.
    """
    branches = " ".join(
        f"WHEN size(array_except({array_expr(map(literal, layout.required))}, paths)) = 0 THEN {literal(layout.name)}"
        for layout in layouts
    )
    schemas_df = (
        _with_schema_fingerprint(records_df.select("record"), layouts)
        .groupBy("fingerprint", "paths")
        .count()
    )
    return schemas_df.selectExpr(
        "fingerprint", "paths", "count AS n_records", f"CASE {branches} END AS layout"
    )


def normalize_turns(
    records_df: DataFrame, layouts: Sequence[ChatLayout] = LAYOUTS
) -> DataFrame:
    """Return `conv_id`, `position`, `layout` and `turns` for each row of `records_df (conv_id, position, record)`.

    Turns are structs of `role` and `text`, with null and missing values as empty strings. `layout` and `turns` are
    null if the record is null, is invalid JSON or matches no layout.
    """
    layout_lookup = ScratchTable(
        profile_schemas(records_df, layouts).select("fingerprint", "layout")
    )
    fingerprinted_df = _with_schema_fingerprint(
        records_df.select("conv_id", "position", "record"), layouts
    )
    branches = " ".join(
        f"WHEN {literal(layout.name)} THEN concat({', '.join(map(_read_turns, layout.turns))})"
        for layout in layouts
    )
    return broadcast_or_salted_join(
        fingerprinted_df, layout_lookup, ["fingerprint"]
    ).selectExpr(
        "conv_id", "position", "layout", f"CASE layout {branches} END AS turns"
    )


def _with_schema_fingerprint(
    records_df: DataFrame, layouts: Sequence[ChatLayout]
) -> DataFrame:
    """Add the `parsed` record, its sorted `paths` up to the maximum depth any layout requires, and their hash."""
    max_depth = max(
        1 + path.count(".") + path.count("[]")
        for layout in layouts
        for path in layout.required
    )
    nodes = "array(struct(string(NULL) AS path, parsed AS value))"
    for _ in range(max_depth):
        nodes = f"""flatten(transform({nodes}, node -> coalesce(
            transform(map_entries(try_cast(node.value AS map<string, variant>)),
                entry -> struct(concat_ws('.', node.path, entry.key) AS path, entry.value AS value)),
            transform(try_cast(node.value AS array<variant>),
                element -> struct(concat_ws('', node.path, '[]') AS path, element AS value)),
            array(node))))"""
    parsed_df = with_struct_fields(
        records_df, F.expr("struct(try_parse_json(record) AS parsed)")
    )
    paths_df = with_struct_fields(
        parsed_df,
        F.expr(
            f"struct(sort_array(array_distinct(array_compact({nodes}.path))) AS paths)"
        ),
    )
    return paths_df.withColumn("fingerprint", F.md5(F.to_json("paths")))


def _read_turns(turns: TurnMapping) -> str:
    """Return an expression for the array of turns that the mapping extracts from `parsed`."""
    text_values = ", ".join(f"nullif({_extract_text(name)}, '')" for name in turns.text)
    role = literal(turns.role)
    if turns.role_field:
        raw_role = f"coalesce({_value('source', turns.role_field, 'string')}, '')"
        role = map_values(raw_role, turns.role_names, otherwise=raw_role)
    sources = (
        f"coalesce({_value('parsed', turns.each, 'array<variant>')}, array())"
        if turns.each
        else "array(parsed)"
    )
    turns_expr = rf"transform({sources}, source -> struct({role} AS role, concat_ws('\n\n', {text_values}) AS text))"
    return (
        f"filter({turns_expr}, turn -> turn.text != '')"
        if turns.optional
        else turns_expr
    )


def _extract_text(path: str) -> str:
    parts = f"transform({_value('source', path, 'array<variant>')}, part -> {_value('part', 'text', 'string')})"
    return f"coalesce(array_join({parts}, ''), {_value('source', path, 'string')})"


def _value(variant: str, path: str, data_type: str) -> str:
    return f"try_variant_get({variant}, {literal('$.' + path)}, '{data_type}')"
