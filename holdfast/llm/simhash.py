"""Near-duplicate detection using SimHash fingerprints and multi-index hashing.

The search follows Norouzi, Punjani and Fleet, "Fast exact search in Hamming space with multi-index hashing" (2014).
"""

from collections.abc import Iterable
from itertools import combinations, islice, pairwise, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.llm.batches import map_texts
from holdfast.llm.components import connected_components
from holdfast.llm.documents import DOCUMENT_KEY, filter_by_document_keys
from holdfast.runtime.scratch import ScratchTable, discard
from holdfast.runtime.small import broadcast_or_salted_join, salted_join

FINGERPRINT_BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 2

# Fingerprints in larger buckets are linked by enumerating their Hamming balls, at a cost independent of bucket size.
BUCKET_SIZE = 64

# Number of shingle hashes unpacked at a time, which bounds their memory use regardless of text length.
_SHINGLES_PER_BLOCK = 1 << 16


def simhash(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a signed 64-bit SimHash, setting each bit that is set in over half of the word shingle hashes."""
    words = text.encode().lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))
    votes = np.zeros(FINGERPRINT_BITS, np.int64)
    while block := b"".join(islice(hashes, _SHINGLES_PER_BLOCK)):
        bits = np.unpackbits(np.frombuffer(block, np.uint8)).reshape(
            -1, FINGERPRINT_BITS
        )
        votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(bits)
    return int.from_bytes(np.packbits(votes > 0).tobytes(), signed=True)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` (the group's smallest id) per row of `docs (doc_id, text)`.

    Documents are linked if their fingerprints differ in at most `max_distance` bits, and groups are the resulting
    connected components. Words are split on ASCII whitespace, with only A-Z lowercased. A text shorter than a
    shingle forms a single shingle; null or blank text has fingerprint zero and is linked like any other. Duplicate
    input rows each produce an output row. `component_id` is null only if every id in the group is null.
    """
    grouped = _with_group_representative(docs, shingle_words, max_distance)
    return grouped.selectExpr(
        "doc.doc_id", "fingerprint", "first.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each `find_near_duplicates` group, preserving all columns.

    Ties on id are broken by the smaller text hash. Among rows with the same id and text, an arbitrary one is kept.
    """
    doc_counts = (
        _with_group_representative(docs, shingle_words, max_distance)
        .groupBy("doc", "first")
        .count()
    )
    duplicates = doc_counts.filter("doc != first OR count > 1").selectExpr(
        "doc", "doc = first AS stays"
    )
    duplicate_keys = ScratchTable(duplicates, n_staying="count_if(stays)")
    unique_docs = filter_by_document_keys(docs, duplicate_keys, "anti")
    if not duplicate_keys.aggregates["n_staying"]:
        return unique_docs
    exact_duplicates = filter_by_document_keys(
        docs, ScratchTable(duplicate_keys.rows.filter("stays")), "semi"
    )
    return unique_docs.union(exact_duplicates.dropDuplicates(["doc_id", "text"]))


def find_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> ScratchTable:
    """Return edges `(a, b)` between distinct `fingerprint` values within `max_distance` bits, connecting all such pairs.

    Each bit segment is the key of a hash table. A fingerprint probes every key in a small Hamming ball around each
    of its segments, and candidates are verified against the full distance. Fingerprints in oversized buckets are
    excluded from the tables, so no probe returns more than `bucket_size` rows. They still probe the tables, and are
    linked to each other by `_link_oversized_buckets`.
    """
    segments = _split_segments(max_distance)
    entries = _explode_bucket_keys(fingerprints, ((bits, 0) for bits, _ in segments))
    oversized_buckets = ScratchTable(
        entries.groupBy("segment", "key").count().filter(F.col("count") > bucket_size)
    )
    flagged_entries = broadcast_or_salted_join(
        entries, oversized_buckets, ["segment", "key"], "left"
    )
    nodes = ScratchTable(
        flagged_entries.groupBy("fingerprint").agg(
            (F.count("count") > 0).alias("crowded")
        )
    )

    hash_tables = _explode_bucket_keys(
        nodes.rows.filter("NOT crowded"), ((bits, 0) for bits, _ in segments)
    )
    # When both fingerprints of a pair are indexed, only the one with the greater key needs to probe.
    probes = _explode_bucket_keys(nodes.rows, segments).filter(
        "crowded OR key <= (fingerprint & segment)"
    )
    candidates = probes.join(
        hash_tables.selectExpr("segment", "key", "fingerprint AS other"),
        ["segment", "key"],
    )
    verified = candidates.filter(
        f"bit_count(fingerprint ^ other) BETWEEN 1 AND {max_distance}"
    )
    pairs = verified.selectExpr("fingerprint AS a", "other AS b")
    edges = ScratchTable(
        pairs.union(_link_oversized_buckets(nodes.rows.filter("crowded"), max_distance))
    )
    discard(oversized_buckets, nodes)
    return edges


def _with_group_representative(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return `(doc, fingerprint, first)` per row. Fingerprints are deduplicated first, so copies add no search cost."""
    if shingle_words < 1 or not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(
            f"Shingles need a word at least, and the distance must be from 0 to {FINGERPRINT_BITS - 1}"
        )
    fingerprint = map_texts("value long", lambda text: (simhash(text, shingle_words),))[
        "value"
    ]
    doc_fingerprints = ScratchTable(
        docs.select(F.expr(f"{DOCUMENT_KEY} AS doc"), fingerprint.alias("fingerprint"))
    ).rows
    distinct = ScratchTable(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("doc").alias("first_copy"))
    )
    edges = find_hamming_edges(distinct.rows.select("fingerprint"), max_distance)
    components = connected_components(edges.rows)
    members = components.rows.withColumnRenamed("node", "fingerprint")
    by_component = members.join(distinct.rows, "fingerprint").groupBy("component")
    representatives = ScratchTable(
        by_component.agg(F.min("first_copy").alias("first_linked"))
    )
    assignments = distinct.rows.join(
        broadcast_or_salted_join(members, representatives, ["component"]),
        "fingerprint",
        "left",
    )
    groups = ScratchTable(
        assignments.selectExpr(
            "fingerprint", "coalesce(first_linked, first_copy) AS first"
        )
    )
    discard(distinct, edges, components, representatives)
    return salted_join(doc_fingerprints, groups.rows, ["fingerprint"])


def _split_segments(max_distance: int) -> list[tuple[range, int]]:
    """Return the bit range and search radius of each segment.

    A pair missed by every table exceeds the radius in every segment, so it differs in more than `max_distance` bits.
    """
    n_segments = max_distance // 2 + 1
    boundaries = [
        FINGERPRINT_BITS * index // n_segments for index in range(n_segments + 1)
    ]
    radii = [1] * (n_segments - 1) + [max_distance % 2]
    return [
        (range(low, high), radius)
        for (low, high), radius in zip(pairwise(boundaries), radii, strict=True)
    ]


def _explode_bucket_keys(
    fingerprints: DataFrame, segments: Iterable[tuple[range, int]]
) -> DataFrame:
    """Emit one row per `key` within the Hamming radius of each fingerprint segment. `segment` holds its bitmask."""
    mask_structs = ", ".join(
        f"struct({_bitmask_literal(bits)} AS segment, {_bitmask_literal(flipped)} AS flipped)"
        for bits, radius in segments
        for n_flips in range(radius + 1)
        for flipped in combinations(bits, n_flips)
    )
    exploded = fingerprints.selectExpr("*", f"inline(array({mask_structs}))")
    return exploded.withColumn("key", F.expr("(fingerprint ^ flipped) & segment"))


def _bitmask_literal(bits: Iterable[int]) -> str:
    unsigned = sum(1 << bit for bit in bits)
    return f"{int.from_bytes(unsigned.to_bytes(8), signed=True)}L"


def _link_oversized_buckets(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Link fingerprints whose Hamming balls of half the distance intersect, avoiding pairwise comparison.

    All fingerprints that share a key are linked to a hub within `max_distance // 2` bits of that key. The number of
    fingerprints per key is bounded by the size of a Hamming ball.
    """
    ball_keys = _explode_bucket_keys(
        fingerprints, [(range(FINGERPRINT_BITS), (max_distance + 1) // 2)]
    )
    hub_candidate = F.when(
        F.bit_count("flipped") <= max_distance // 2, F.col("fingerprint")
    )
    hub = F.min(hub_candidate).over(Window.partitionBy("key"))
    return ball_keys.select(F.col("fingerprint").alias("a"), hub.alias("b")).filter(
        "a != b"
    )
