"""Backtracking encoder and decoder for SentencePiece BPE models.

A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair is compatible, meaning that
re-encoding the pair's characters yields the same two pieces. The encoder therefore avoids merging the full text: it
greedily takes the longest piece compatible with the previous one and backtracks if there is none. Only one valid
sequence can end at a given position, so failed positions are recorded in a bitfield and never retried, which keeps
the running time linear in the text length.
"""

import os
from collections.abc import Callable
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from holdfast.errors import DataError
from holdfast.llm.batches import VALID_TEXT, map_slices
from holdfast.llm.documents import with_struct_fields
from holdfast.runtime.blocks import broadcast_with_code

DEFAULT_MODEL = "piece_bpe_32k.model"

# Per-worker memory budget for caching the token ids of words.
WORD_CACHE_BYTES = 12 << 20

# Represents a space in normalized text and pieces. The encoder converts it back to a single-byte space.
_SPACE_MARK = "\u2581"

_NO_MERGE = float("-inf")


def encode_texts(
    docs: DataFrame, model_path: str | None = None, add_end: bool = True
) -> DataFrame:
    """Add `token_ids`, matching the sentencepiece library's encoding of the full `text` without sampling.

    If `add_end` is set, the EOS id is appended, so null or empty text encodes to just that id. Strings such as `</s>`
    are treated as plain text. The model file is read on the driver and defaults to `DEFAULT_MODEL` in the directory
    given by the TOKENIZER_DIR environment variable. It must be a BPE model with byte fallback.
    """
    codec = _broadcast_codec(docs, model_path)
    encoded = map_slices(
        VALID_TEXT,
        "token_ids array<int>",
        lambda texts: [codec.value.encode(texts.to_pylist(), add_end)],
    )
    return with_struct_fields(docs, encoded)


def decode_ids(df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Add `decoded`, the text of `token_ids`. Control ids and null ids are skipped; a null list is treated as empty."""
    codec = _broadcast_codec(df, model_path)
    return with_struct_fields(
        df,
        map_slices(
            "token_ids",
            "decoded string",
            lambda id_lists: [codec.value.decode(id_lists)],
        ),
    )


def encode_and_decode(
    docs: DataFrame, model_path: str | None = None, add_end: bool = True
) -> DataFrame:
    """Apply the equivalent of `encode_texts` then `decode_ids`, using one Python worker per task instead of two."""
    codec = _broadcast_codec(docs, model_path)

    def round_trip(texts: pa.Array) -> tuple[pa.ListArray, list[str]]:
        ids = codec.value.encode(texts.to_pylist(), add_end)
        return ids, codec.value.decode(ids)

    return with_struct_fields(
        docs, map_slices(VALID_TEXT, "token_ids array<int>, decoded string", round_trip)
    )


def _broadcast_codec(df: DataFrame, model_path: str | None) -> Broadcast:
    model = Path(
        model_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    ).read_bytes()
    PieceCodec(model).check_model()
    return broadcast_with_code(df.sparkSession.sparkContext, PieceCodec(model))


class _BoundedCache(dict):
    """Memoizes a function for short keys. The cache is cleared when full to bound memory use."""

    def __init__(self, compute, max_entries: int = 170_000, max_key_length: int = 48):
        self._compute = compute
        self._max_entries = max_entries
        self._max_key_length = max_key_length

    def __missing__(self, key):
        value = self._compute(key)
        if len(key) <= self._max_key_length:
            if len(self) >= self._max_entries:
                self.clear()
            self[key] = value
        return value


class _WordCache:
    """Caches token ids per word in Arrow arrays, which use far less memory than Python objects."""

    def __init__(self, encode_word: Callable[[str], list[int]], max_bytes: int):
        self._encode_word = encode_word
        self._max_bytes = max_bytes
        self._parts: list[tuple[pa.Array, pa.ListArray]] = []

    def ids_of(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of `words`, which must be distinct. On overflow, all other cached words are evicted."""
        hit_indices = []
        hit_ids = []
        is_miss = np.ones(len(words), bool)
        for cached_words, ids in self._parts:
            indices = pc.index_in(cached_words, value_set=words)
            hit_indices.append(indices.drop_null().to_numpy())
            hit_ids.append(ids.filter(indices.is_valid()))
            is_miss[hit_indices[-1]] = False
        new_words = words.filter(is_miss)
        new_ids = pa.array(
            map(self._encode_word, new_words.to_pylist()), pa.list_(pa.int32())
        )
        order = np.argsort(np.concatenate([*hit_indices, np.flatnonzero(is_miss)]))
        result = pa.concat_arrays([*hit_ids, new_ids]).take(order)
        self._add(new_words, new_ids)
        if (
            sum(cached_words.nbytes + ids.nbytes for cached_words, ids in self._parts)
            > self._max_bytes
        ):
            self._parts = [(words, result)]
        return result

    def _add(self, words: pa.Array, ids: pa.ListArray) -> None:
        """Append a part, merging parts of similar size to keep their number low without frequent copying."""
        while self._parts and len(self._parts[-1][0]) <= 2 * len(words):
            words, ids = map(
                pa.concat_arrays, zip(self._parts.pop(), (words, ids), strict=True)
            )
        self._parts.append((words, ids))


class PieceCodec:
    """Codec for a serialized model. Lookup tables are built lazily, so only the model bytes are sent to executors."""

    def __init__(self, model: bytes, cache_bytes: int = WORD_CACHE_BYTES):
        self._model = model
        self._cache_bytes = cache_bytes

    def check_model(self) -> None:
        """Raise `DataError` unless the model is BPE with byte fallback, which backtracking requires to be exact."""
        pieces = list(self._scores)
        sample = [
            "".join(pieces[start :: max(len(pieces) // 40, 1)]) for start in range(40)
        ]
        if not self._library.is_byte(self._library.piece_to_id("<0x00>")):
            raise DataError("The tokenizer model has no byte fallback")
        if self.encode(sample, add_end=False).to_pylist() != self._library.encode(
            sample, num_threads=1
        ):
            raise DataError("The tokenizer model does not encode by merging pairs")

    def encode(self, texts: list[str], add_end: bool) -> pa.ListArray:
        """Return each text's token ids, splitting at boundaries no piece spans and encoding each distinct word once."""
        normalized = [
            self._library.normalize(text).replace(_SPACE_MARK, " ").encode()
            for text in texts
        ]
        words, first_word_indices = _split_words(normalized, self._is_boundary)
        dict_array = words.dictionary_encode()
        ids_per_word = self._word_cache.ids_of(dict_array.dictionary).take(
            dict_array.indices
        )
        ids = ids_per_word.values.to_numpy()
        offsets = ids_per_word.offsets.to_numpy()[first_word_indices]
        if add_end:
            ids = np.insert(ids, offsets[1:], self._library.eos_id())
            offsets = offsets + np.arange(len(offsets))
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        non_null_ids = (
            ids.values.drop_null().to_numpy().tolist() if ids.is_valid else []
            for ids in id_lists
        )
        return [self._library.decode(ids) if ids else "" for ids in non_null_ids]

    @cached_property
    def _library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def _vocabulary(self) -> dict[str, int]:
        """Mapping from piece to id, excluding unknown, control, byte and unused pieces."""
        processor = self._library
        special_checks = (
            processor.is_unknown,
            processor.is_control,
            processor.is_byte,
            processor.is_unused,
        )
        regular_ids = (
            token_id
            for token_id in range(len(processor))
            if not any(check(token_id) for check in special_checks)
        )
        return {
            processor.id_to_piece(token_id).replace(_SPACE_MARK, " "): token_id
            for token_id in regular_ids
        }

    @cached_property
    def _scores(self) -> dict[str, float]:
        return {
            piece: self._library.get_score(token_id)
            for piece, token_id in self._vocabulary.items()
        }

    @cached_property
    def _is_boundary(self) -> np.ndarray:
        """Byte-pair lookup table, true where the second byte starts a character and no piece contains the pair."""
        table = np.ones((256, 256), bool)
        table[:, 0x80:0xC0] = False
        for pair in {
            pair for piece in self._vocabulary for pair in pairwise(piece.encode())
        }:
            table[pair] = False
        return table

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        """Aho-Corasick automaton of multi-character pieces. Single characters are always encodable via byte fallback."""
        automaton = ahocorasick.Automaton()
        for piece in self._vocabulary:
            if len(piece) > 1:
                automaton.add_word(piece, (len(piece) - 1, piece))
        automaton.make_automaton()
        return automaton

    @cached_property
    def _word_cache(self) -> _WordCache:
        return _WordCache(self._encode_word, self._cache_bytes)

    @cached_property
    def _compatible(self) -> _BoundedCache:
        """Cache of whether one piece can follow another. The empty string represents the start of a word."""
        return _BoundedCache(
            lambda pair: self._merge("".join(pair))
            == [piece for piece in pair if piece]
        )

    @cached_property
    def _shorter(self) -> _BoundedCache:
        """Cache of each piece's longest proper prefix that is also a piece; the empty string for a single character."""

        def find_longest_prefix(piece: str) -> str:
            return next(
                piece[:end]
                for end in reversed(range(len(piece)))
                if end <= 1 or piece[:end] in self._scores
            )

        return _BoundedCache(find_longest_prefix)

    @cached_property
    def _piece_ids(self) -> _BoundedCache:
        def lookup_ids(piece: str) -> list[int]:
            if piece in self._vocabulary:
                return [self._vocabulary[piece]]
            return [
                self._library.piece_to_id(f"<0x{byte:02X}>") for byte in piece.encode()
            ]

        return _BoundedCache(lookup_ids)

    def _merge(self, text: str) -> list[str]:
        """Apply standard BPE: repeatedly merge the highest-scoring pair, choosing the leftmost on ties."""
        pieces, get_score = list(text), self._scores.get
        while scores := [
            get_score(left + right, _NO_MERGE) for left, right in pairwise(pieces)
        ]:
            best_score = max(scores)
            if best_score == _NO_MERGE:
                break
            best_index = scores.index(best_score)
            pieces[best_index] += pieces.pop(best_index + 1)
        return pieces

    def _encode_word(self, word: str) -> list[int]:
        compatible = self._compatible
        longest_prefix = self._shorter
        piece_ids = self._piece_ids
        longest_match = [*word, ""]
        for end, (end_offset, piece) in self._automaton.iter(word):
            longest_match[end - end_offset] = piece
        failed_bits = bytearray(len(word) // 8 + 1)
        stack, position, piece = [""], 0, longest_match[0]
        while position < len(word):
            end = position + len(piece)
            if not piece:
                failed_bits[position >> 3] |= 1 << (position & 7)
                position -= len(stack[-1])
                piece = longest_prefix[stack.pop()]
            elif (
                not failed_bits[end >> 3] >> (end & 7) & 1
                and compatible[stack[-1], piece]
            ):
                stack.append(piece)
                position, piece = end, longest_match[end]
            else:
                piece = longest_prefix[piece]
        return [token_id for piece in stack for token_id in piece_ids[piece]]


def _split_words(
    texts: list[bytes], is_boundary: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of the words in all texts, and each text's offset into that array."""
    joined = b"".join(texts)
    text_offsets = np.cumsum([0, *map(len, texts)])
    byte_values = np.frombuffer(joined, np.uint8)
    boundary_mask = np.zeros(len(joined) + 1, bool)
    boundary_mask[1:-1] = is_boundary[byte_values[:-1], byte_values[1:]]
    boundary_mask[text_offsets] = True
    word_offsets = np.flatnonzero(boundary_mask)
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(joined)
    )
    return words, np.searchsorted(word_offsets, text_offsets)
