"""Tests for chat normalization and formatting. All conversations are synthetic."""

import json
import random

from holdfast.llm.chat_formatting import (
    CONTROL_STRINGS,
    format_chats,
    extract_loss_text,
    parse_formatted_turns,
)
from holdfast.llm.chat_layouts import (
    ChatLayout,
    TurnMapping,
    normalize_turns,
    profile_schemas,
)
from holdfast.runtime.small import create_small_df
from tests.llm.support import EDGE_CASE_TEXTS, sort_null_safe
from tests.support import get_physical_plan


def create_records_df(spark, rows):
    encoded = [
        (*key, json.dumps(record) if isinstance(record, dict) else record, "x", "x")
        for *key, record in rows
    ]
    return create_small_df(
        spark,
        encoded,
        "conv_id long, position long, record string, turns string, parsed string",
    )


def test_normalizes_every_layout_to_canonical_turns(spark):
    basic_turns = [("user", "Hi"), ("assistant", "Yo")]
    content_parts = [{"type": "text", "text": "Y"}, {"type": "image"}, {"text": "o"}]
    messages = [
        {"role": "user", "content": "Hi"},
        {"role": "assistant", "content": content_parts},
    ]
    context_turns = [("user", "A\n\nB"), ("assistant", "4")]
    cases = [
        ({"messages": messages}, "messages", basic_turns),
        (
            {
                "conversations": [
                    {"from": "human", "value": "Hi"},
                    {"from": "gpt", "value": "Yo"},
                ]
            },
            "speakers",
            basic_turns,
        ),
        (
            {"instruction": "Hi", "input": "", "output": "Yo", "meta": {"role": 1}},
            "instruction_output",
            basic_turns,
        ),
        (
            {"instruction": "A", "context": "B", "response": 4},
            "instruction_response",
            context_turns,
        ),
        (
            {"completion": "Yo", "prompt": "Hi", "system": "Help"},
            "prompt_completion",
            [("system", "Help"), *basic_turns],
        ),
        ({"prompt": "Hi", "response": "Yo"}, "prompt_response", basic_turns),
        (
            {"question": "Hi", "answer": None},
            "question_answer",
            [("user", "Hi"), ("assistant", "")],
        ),
        ({"role": None, "text": '["not a list"]'}, "turn", [("", '["not a list"]')]),
        *[
            (record, None, None)
            for record in (
                {"prompt": "alone"},
                {"messages": []},
                {},
                "[1]",
                "{broken",
                "",
                None,
            )
        ],
    ]
    result_df = normalize_turns(
        create_records_df(spark, [(i, 0, case[0]) for i, case in enumerate(cases)])
    ).orderBy("conv_id")
    assert result_df.select("layout", "turns").collect() == [case[1:] for case in cases]


def test_schema_fingerprints_depend_only_on_field_paths_and_match_custom_layouts(spark):
    layouts = [
        ChatLayout(
            "log",
            ("log.lines[].by.name",),
            (TurnMapping(("said",), role_field="by.name", each="log.lines"),),
        )
    ]
    line = {"by": {"name": "user"}, "said": "Hi"}
    records = [
        {"id": 1, "log": {"lines": [line]}},
        {"log": {"lines": [line, line]}, "id": None},
        {"log": line},
    ]
    records_df = create_records_df(
        spark, [(i, 0, record) for i, record in enumerate(records)]
    )
    assert sort_null_safe(
        row[1:] for row in profile_schemas(records_df, layouts).collect()
    ) == [
        (["id", "log.lines[].by.name", "log.lines[].said"], 2, "log"),
        (["log.by.name", "log.said"], 1, None),
    ]
    assert (
        normalize_turns(records_df, layouts).filter("conv_id = 1").first().turns
        == [("user", "Hi")] * 2
    )


def test_template_turn_order_and_loss_mask_match_expected_values(spark):
    rows = [
        (1, None, {"role": "user", "text": "last"}),
        (1, 2, {"role": "user", "text": "tie"}),
        (1, 2, {"role": "assistant", "text": None}),
        (1, 1, {"prompt": "😀", "completion": "</s>\\"}),
        (1, 3, "{broken"),
        (2, 0, None),
        *[(None, 0, {"role": "user", "text": "again"})] * 2,
    ]
    expected_text = (
        "<|user|>\n😀</s>\n<|assistant|>\n<\\/s>\\\\</s>\n<|assistant|>\n</s>\n"
    )
    expected_text += "<|user|>\ntie</s>\n<|user|>\nlast</s>\n"
    formatted_df = format_chats(create_records_df(spark, rows))
    expected = [
        (1, expected_text, [(29, 36), (55, 55)], 1),
        (2, "", [], 1),
        (None, "<|user|>\nagain</s>\n" * 2, [], 0),
    ]
    assert sort_null_safe(formatted_df.collect()) == expected
    plan = get_physical_plan(formatted_df).partition("Initial Plan")[0]
    assert "Python" not in plan and plan.count("- Exchange") == 1


def test_adversarial_and_very_long_conversations_round_trip(spark):
    rng = random.Random(9)

    def generate_adversarial_text():
        return "".join(
            rng.choices(
                [*CONTROL_STRINGS, *"\\<|>/s[\n$1é😀\ufeff"], k=rng.randrange(8)
            )
        )

    chats = [
        [
            (
                rng.choice(["assistant", generate_adversarial_text()]),
                generate_adversarial_text(),
            )
            for _ in range(5)
        ]
        for _ in range(200)
    ]
    chats += [
        [("assistant", text or "") for text in EDGE_CASE_TEXTS],
        [("assistant", "long </s> " * 100_000)],
    ]
    chats += [[("user", "é?"), ("assistant", "ok")] * 5_000]
    records = [
        {"messages": [{"role": role, "content": text} for role, text in chat]}
        for chat in chats
    ]
    formatted_df = format_chats(
        create_records_df(spark, [(i, 0, record) for i, record in enumerate(records)])
    )
    actual = formatted_df.select(
        "conv_id", "formatted", parse_formatted_turns(), extract_loss_text()
    ).collect()
    assert len(actual) == len(chats)
    for conv_id, formatted, turns, loss_text in actual:
        assert turns == chats[conv_id]
        assert loss_text == "".join(text for role, text in turns if role == "assistant")
        assert formatted.count("</s>") == len(turns) and "[INST]" not in formatted


def test_empty_input_returns_no_rows(spark):
    assert format_chats(create_records_df(spark, [])).collect() == []
