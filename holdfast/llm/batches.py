"""Arrow UDF helpers that process text in slices, so working memory is independent of the Arrow batch size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Sanitize text for Python: null becomes an empty string and invalid UTF-8 becomes U+FFFD.
VALID_TEXT = "make_valid_utf8(coalesce(text, ''))"

SLICE_SIZE = 1 << 20

# Fixed cost added to each row's length, so slices of empty rows are also bounded.
_ROW_OVERHEAD = 256


def slice_bounds(values: pa.Array) -> list[tuple[int, int]]:
    """Return contiguous ranges of strings or lists of about `SLICE_SIZE` bytes or elements. Rows are never split."""
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    lengths = pc.list_value_length(values) if is_list else pc.binary_length(values)
    cumulative_sizes = np.cumsum(
        lengths.fill_null(0).to_numpy().astype(np.int64) + _ROW_OVERHEAD
    )
    starts = np.flatnonzero(np.diff(cumulative_sizes // SLICE_SIZE, prepend=-1))
    return list(pairwise([*starts.tolist(), len(values)]))


def map_slices(
    input_expr: str, schema: str, func: Callable[[pa.Array], Iterable[Sequence]]
) -> Column:
    """Build a struct column by applying `func` to each slice of `input_expr`. `func` returns one sequence per field."""
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start, end in slice_bounds(batch):
                columns = zip(func(batch[start:end]), fields, strict=True)
                arrays = [pa.array(column, field.type) for column, field in columns]
                yield pa.StructArray.from_arrays(arrays, fields=fields)
                # Python workers are reused, and Arrow's memory pool would otherwise retain its peak allocation.
                pa.default_memory_pool().release_unused()

    return F.arrow_udf(run, return_type)(F.expr(input_expr))


def map_texts(schema: str, func: Callable[[str], tuple]) -> Column:
    """Build a struct column by applying `func` to each text. `func` returns a tuple of field values."""
    return map_slices(
        VALID_TEXT, schema, lambda texts: zip(*map(func, texts.to_pylist()))
    )


class Words(NamedTuple):
    """Flattened words of a batch of texts: each word's text index, dictionary id (below `n_ids`) and length."""

    owners: np.ndarray
    ids: np.ndarray
    lengths: np.ndarray
    n_ids: int

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split the texts on ASCII whitespace and dictionary-encode the words."""
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = word_lists.flatten().dictionary_encode()
        ids = encoded.indices.to_numpy().astype(np.int64)
        lengths = pc.utf8_length(encoded.dictionary).to_numpy()[ids]
        text_indices = pc.list_parent_indices(word_lists).to_numpy()
        non_empty = lengths > 0
        return cls(
            text_indices[non_empty],
            ids[non_empty],
            lengths[non_empty],
            len(encoded.dictionary),
        )


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def classify_code_points(
    code_points: np.ndarray, classify_char: Callable[[str], int]
) -> np.ndarray:
    """Return the class of each code point, calling `classify_char` only once per distinct character."""
    lookup_table = np.zeros(max(int(code_points.max(initial=0)) + 1, 128), np.uint8)
    distinct_codes = [*range(128), *np.unique(code_points[code_points >= 128]).tolist()]
    lookup_table[distinct_codes] = [classify_char(chr(code)) for code in distinct_codes]
    return lookup_table[code_points]
