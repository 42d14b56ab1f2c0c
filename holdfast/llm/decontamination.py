"""Detect benchmark contamination in documents with a prefix-filtered set similarity join.

Each window of a benchmark item is a set of word shingles with their offsets. A passage that must match k of a
window's n shingles has to match at least one of the n - k + 1 rarest, the window's prefix (Xiao, Wang, Lin and Yu,
"Efficient similarity joins for near duplicate detection", 2008), so only prefix shingles are joined. Length and
positional filters prune candidates where the window does not fit, and the rest are verified by comparing words.

The corpus is scanned twice: once to count the benchmark's shingles and once to find the prefixes. The full text is
never shuffled, because a Bloom filter limits the scan output to the context around likely matches. The filter's size
is capped, so a very large benchmark only raises its false positive rate.
"""

from dataclasses import dataclass
from itertools import groupby

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.sql import named_columns
from holdfast.llm.batches import map_texts
from holdfast.llm.documents import (
    DOCUMENT_KEY,
    filter_by_document_keys,
    with_struct_fields,
)
from holdfast.runtime.blocks import broadcast_with_code
from holdfast.runtime.scratch import ScratchTable, discard
from holdfast.runtime.small import broadcast_or_salted_join

WINDOW_WORDS = 10
SHINGLE_WORDS = 3

# Translation table that lowercases A-Z and maps non-alphanumeric ASCII bytes to spaces.
_WORD_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# The Bloom filter has at most 2^22 cells of 8 bytes.
_MAX_CELL_BITS = 22

# Matches within a block of this many words share one copy of the surrounding context.
_PASSAGE_WORDS = 64


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    window_words: int | None = WINDOW_WORDS,
    containment: float = 1.0,
) -> DataFrame:
    """Find windows of `items (item_id, text)` in `docs (doc_id, text)`, returning one row per row of `docs`.

    A window is `window_words` consecutive words of an item, or the whole item if it is shorter or `window_words` is
    None. It matches a passage of the same length that contains at least the fraction `containment` of its shingles at
    the same offsets, so the default requires an exact match. Words are runs of ASCII letters, digits and non-ASCII
    characters, with A-Z lowercased.

    Returns `doc_id`, `n_words`, `spans` (merged matches as zero-based, half-open word ranges `(start, end)`), `n_hit`
    (the number of words in those spans) and the sorted, distinct `item_ids`. Null and empty texts have no words and
    no windows. An item with a null id still produces matches, but is omitted from `item_ids`.
    """
    word_counts, hits, windows = _find_occurrences(
        docs, items, window_words, containment
    )
    matched_items = broadcast_or_salted_join(
        hits.select("doc", "words").distinct(), windows, ["words"]
    )
    item_ids = matched_items.groupBy("doc").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    return (
        word_counts.join(_merge_spans(hits), "doc", "left")
        .join(item_ids, "doc", "left")
        .selectExpr(
            "doc.doc_id",
            "n_words",
            "coalesce(spans, array()) AS spans",
            "coalesce(n_hit, 0) AS n_hit",
            "coalesce(item_ids, array()) AS item_ids",
        )
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    window_words: int | None = WINDOW_WORDS,
    containment: float = 1.0,
) -> DataFrame:
    """Return the rows of `docs` for which `find_contamination` finds no match, preserving all columns."""
    _, hits, _ = _find_occurrences(docs, items, window_words, containment)
    return filter_by_document_keys(
        docs, ScratchTable(hits.select("doc").distinct()), "anti"
    )


def _words(text: str) -> list[bytes]:
    return text.encode().translate(_WORD_BYTES).split()


def _hash_shingles(words: list[bytes]) -> dict[int, np.ndarray]:
    """Return the hashes of all shingles of 1 to `SHINGLE_WORDS` words, keyed by shingle size."""
    tokens = {
        1: np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    }
    for size in range(1, SHINGLE_WORDS):
        tokens[size + 1] = tokens[size][:-1] * _HASH_MULTIPLIER + tokens[1][size:]
    return {size: hashes.view(np.int64) for size, hashes in tokens.items()}


@dataclass(frozen=True)
class _Sieve:
    """A blocked Bloom filter of shingles. A token's low bits select a cell, and its high bits select two bits in it."""

    cells: np.ndarray
    sizes: list[int]

    @classmethod
    def of(cls, shingles: ScratchTable) -> "_Sieve":
        n_cells = 1 << min((8 * shingles.n_rows).bit_length(), _MAX_CELL_BITS)
        mask_expr = "shiftleft(1L, int((token >> 58) & 63)) | shiftleft(1L, int((token >> 52) & 63))"
        by_cell = shingles.rows.groupBy(*named_columns(cell=f"token & {n_cells - 1}"))
        cell_masks = by_cell.agg(*named_columns(bits=f"bit_or({mask_expr})")).toArrow()
        cells = np.zeros(n_cells, np.int64)
        cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
        return cls(
            cells,
            [
                size
                for size in range(1, SHINGLE_WORDS + 1)
                if shingles.aggregates[f"size_{size}"]
            ],
        )

    def sift(self, words: list[bytes]) -> list[tuple[int, int]]:
        """Return `(position, token)` for every shingle that may be in the filter, sorted by position."""
        matches = []
        tokens_by_size = _hash_shingles(words)
        for tokens in map(tokens_by_size.get, self.sizes):
            cells = self.cells[tokens & (len(self.cells) - 1)]
            positions = np.flatnonzero(
                cells >> (tokens >> 58 & 63) & cells >> (tokens >> 52 & 63) & 1
            )
            matches += zip(positions.tolist(), tokens[positions].tolist())
        return sorted(matches)


def _find_occurrences(
    docs: DataFrame, items: DataFrame, window_words: int | None, containment: float
) -> tuple[DataFrame, DataFrame, ScratchTable]:
    """Return the word counts `(doc, n_words)`, the matches `(doc, start, end, words)` and the item windows."""
    if not 0 < containment <= 1 or (window_words is not None and window_words < 1):
        raise ValueError(
            "Containment is a share above 0, and a window has one word at least"
        )
    windows = ScratchTable(
        _build_windows(items, window_words), longest="coalesce(max(size(words)), 1)"
    )
    unique_windows = windows.rows.select("words", "shingle_words", "tokens").distinct()
    shingles = _materialize_shingles(
        unique_windows.selectExpr(
            "words", "shingle_words", "posexplode(tokens) AS (offset, token)"
        )
    )
    prefixes = _materialize_shingles(
        _select_prefix_shingles(
            shingles.rows,
            _count_corpus_shingles(docs, _Sieve.of(shingles)),
            containment,
        )
    )
    context_radius = windows.aggregates["longest"]
    scanned = ScratchTable(
        _scan_documents(docs, _Sieve.of(prefixes), context_radius)
    ).rows
    hits = ScratchTable(
        _verify_candidates(
            broadcast_or_salted_join(
                _build_probes(scanned, context_radius), prefixes, ["token"]
            )
        )
    ).rows
    discard(shingles, prefixes)
    return scanned.select("doc", "n_words"), hits, windows


def _build_windows(items: DataFrame, window_words: int | None) -> DataFrame:
    def extract_windows(text: str) -> tuple[list]:
        words = _words(text)
        if not words:
            return ([],)
        length = min(window_words or len(words), len(words))
        shingle_size = min(SHINGLE_WORDS, length)
        tokens = _hash_shingles(words)[shingle_size]
        starts = range(len(words) - length + 1)
        return (
            [
                (
                    words[i : i + length],
                    shingle_size,
                    tokens[i : i + length - shingle_size + 1],
                )
                for i in starts
            ],
        )

    schema = "windows array<struct<words: array<string>, shingle_words: int, tokens: array<long>>>"
    return items.select(
        "item_id", F.inline(map_texts(schema, extract_windows)["windows"])
    )


def _materialize_shingles(shingles: DataFrame) -> ScratchTable:
    sizes = range(1, SHINGLE_WORDS + 1)
    return ScratchTable(
        shingles,
        **{f"size_{size}": f"count_if(shingle_words = {size})" for size in sizes},
    )


def _count_corpus_shingles(docs: DataFrame, bloom_filter: _Sieve) -> DataFrame:
    broadcast_filter = broadcast_with_code(docs.sparkSession.sparkContext, bloom_filter)
    matches = map_texts(
        "tokens array<long>",
        lambda text: (
            [token for _, token in broadcast_filter.value.sift(_words(text))],
        ),
    )
    return (
        docs.select(F.explode(matches["tokens"]).alias("token"))
        .groupBy("token")
        .agg(F.count("*").alias("frequency"))
    )


def _select_prefix_shingles(
    shingles: DataFrame, frequencies: DataFrame, containment: float
) -> DataFrame:
    """Select each window's rarest shingles, just enough that every occurrence must match at least one."""
    ranked = shingles.join(frequencies, "token", "left").selectExpr(
        "*",
        "size(words) - shingle_words + 1 AS n_shingles",
        f"int(ceil(n_shingles * {containment:.9f})) AS required",
        "row_number() OVER (PARTITION BY words ORDER BY frequency NULLS FIRST, token, offset) AS rarity",
    )
    return ranked.filter("rarity <= n_shingles - required + 1").drop(
        "frequency", "rarity"
    )


def _scan_documents(
    docs: DataFrame, bloom_filter: _Sieve, context_radius: int
) -> DataFrame:
    """Return each document's word count and the passages within `context_radius` words of possible prefix shingles."""
    broadcast_filter = broadcast_with_code(docs.sparkSession.sparkContext, bloom_filter)

    def scan(text: str) -> tuple[int, list]:
        words, passages = _words(text), []
        for _, block in groupby(
            broadcast_filter.value.sift(words), lambda match: match[0] // _PASSAGE_WORDS
        ):
            matches = list(block)
            passage_start = max(matches[0][0] - context_radius, 0)
            passages.append(
                (
                    passage_start,
                    words[passage_start : matches[-1][0] + context_radius],
                    matches,
                )
            )
        return len(words), passages

    schema = """n_words long, passages array<struct<
        origin: int, passage: array<string>, matches: array<struct<position: int, token: long>>>>"""
    return with_struct_fields(
        docs.selectExpr(f"{DOCUMENT_KEY} AS doc", "text"), map_texts(schema, scan)
    ).drop("text")


def _build_probes(scanned: DataFrame, context_radius: int) -> DataFrame:
    """Return one row per match, with the surrounding words in `context`, starting at word position `origin`."""
    matches = scanned.selectExpr("doc", "n_words", "inline(passages)").selectExpr(
        "*", "inline(matches)"
    )
    offset_expr = f"greatest(position - {context_radius} - origin, 0)"
    context_cols = named_columns(
        context=f"slice(passage, {offset_expr} + 1, {2 * context_radius})",
        origin=f"origin + {offset_expr}",
    )
    return matches.select("doc", "n_words", "position", "token", *context_cols)


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    match_count = """size(filter(sequence(1, n_shingles),
        at -> slice(context, start - origin + at, shingle_words) = slice(words, at, shingle_words)))"""
    length_filter = "size(words) <= n_words"
    positional_filter = "start >= 0 AND start + size(words) <= n_words"
    return (
        candidates.withColumn("start", F.expr("position - offset"))
        .filter(
            f"CASE WHEN {length_filter} AND {positional_filter} THEN {match_count} END >= required"
        )
        .selectExpr("doc", "start", "start + size(words) AS end", "words")
    )


def _merge_spans(hits: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent matches into spans and count the words they cover."""
    doc_window = Window.partitionBy("doc").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_span_starts = hits.withColumn(
        "opens", F.when(prev_max_end >= F.col("start"), None).otherwise(F.col("start"))
    )
    return (
        with_span_starts.withColumn("start", F.max("opens").over(doc_window))
        .groupBy("doc", "start")
        .agg(*named_columns(end="max(end)"))
        .groupBy("doc")
        .agg(
            *named_columns(
                spans="sort_array(collect_list(struct(start, end)))",
                n_hit="sum(end - start)",
            )
        )
    )
