import os
import random
from hashlib import sha256
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from holdfast.llm.queries import token_digests
from holdfast.llm.tokenizing import DEFAULT_MODEL, PieceCodec, decode_ids, encode_texts
from holdfast.runtime.small import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_extra_columns,
    sort_null_safe,
    read_stored_rows,
)


@pytest.fixture(scope="module")
def model() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()


@pytest.fixture(scope="module")
def library(model) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model)


@pytest.fixture(scope="module")
def codec(model) -> PieceCodec:
    return PieceCodec(model)


@settings(max_examples=200, deadline=None, database=None)
@given(texts=st.lists(st.text() | st.text(" \n\r▁aeht=-*."), min_size=1, max_size=5))
def test_encode_matches_sentencepiece_for_arbitrary_text(codec, library, texts):
    assert codec.encode(texts, add_end=False).to_pylist() == library.encode(texts)


def test_encode_matches_sentencepiece_for_concatenated_pieces_and_tied_merges(
    codec, library
):
    rng = random.Random(1)
    pieces = [library.id_to_piece(index) for index in range(len(library))]
    texts = [*pieces, *("".join(rng.choices(pieces[:3000], k=6)) for _ in range(3000))]
    runs = [char * length for char in " -=a*" for length in range(70)]
    texts += [
        prefix + run + suffix
        for run in runs
        for prefix in ("", "x")
        for suffix in ("", "the")
    ]
    assert codec.encode(texts, add_end=False).to_pylist() == library.encode(texts)


@pytest.mark.parametrize("cache_bytes", [0, 20_000, 1 << 30])
def test_token_ids_are_independent_of_cache_state(
    model, library, tiny_data, cache_bytes
):
    codec = PieceCodec(model, cache_bytes)
    texts = [
        text for (text,) in read_stored_rows(tiny_data, "documents", "text")
    ] + EDGE_CASE_TEXTS[1:] * 3
    for text in random.Random(2).choices(texts, k=150):
        assert codec.encode([text, ""], add_end=False).to_pylist() == [
            library.encode(text),
            [],
        ]


def test_round_trips_edge_case_and_long_texts(spark, library):
    texts = [
        *EDGE_CASE_TEXTS,
        "<s>text</s><unk><0x41>",
        "unbroken" * 20_000,
        "many words. " * 120_000,
    ]
    rows = [*enumerate(texts), (None, "no id"), (4, texts[4])]
    actual = decode_ids(
        encode_texts(documents(spark, rows).selectExpr("*", "1 AS token_ids"))
    ).collect()
    assert len(actual) == len(rows) and preserves_extra_columns(actual)
    for row in actual:
        assert row.token_ids == library.encode(row.text or "", add_eos=True)
        assert (
            row.decoded
            == library.decode(row.token_ids)
            == (row.text or "").replace("▁", " ")
        )


def test_decode_handles_null_ids_and_empty_input(spark, library):
    token_ids_df = create_small_df(
        spark,
        [(None,), ([],), ([1, None, *library.encode("hi")],)],
        "token_ids array<int>",
    )
    assert sorted(row.decoded for row in decode_ids(token_ids_df).collect()) == [
        "",
        "",
        "hi",
    ]
    assert decode_ids(encode_texts(documents(spark, []))).collect() == []


def test_token_digests_match_sentencepiece(spark, tiny_data, library):
    expected = []
    for doc_id, text in read_stored_rows(tiny_data, "documents", "doc_id", "text"):
        ids = library.encode(text, add_eos=True)
        digests = (
            sha256(payload.encode()).hexdigest()
            for payload in (" ".join(map(str, ids)), library.decode(ids))
        )
        expected.append((doc_id, len(ids), *digests))
    assert sort_null_safe(token_digests(spark, tiny_data).collect()) == sort_null_safe(
        expected
    )
