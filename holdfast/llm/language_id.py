"""Language identification using multinomial naive Bayes over hashed character n-grams."""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.batches import (
    VALID_TEXT,
    classify_code_points,
    to_code_points,
    map_slices,
    slice_bounds,
)
from holdfast.llm.documents import with_struct_fields
from holdfast.runtime.blocks import broadcast_with_code
from holdfast.runtime.small import collect_bounded

UNDETERMINED = "und"
MAX_NGRAM_SIZE = 3
BUCKET_BITS = 18

# The model has at most 2^23 log-probabilities (32 MB). With over 32 languages, each gets fewer buckets.
_MODEL_BITS = 23

# Number of characters processed per chunk, which bounds n-gram memory usage regardless of text length.
_WINDOW = 1 << 16

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """A naive Bayes language classifier. `log_likelihood` has one row per language and one column per hash bucket."""

    languages: list[str]
    log_prior: np.ndarray
    log_likelihood: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, smoothing: float = 0.5) -> "LanguageModel":
        """Train on the n-gram counts of the full texts in `docs (text, lang)`, ignoring rows with a null `lang`.

        Counts are pre-aggregated per task, so shuffle size does not grow with text volume, and a dominant language
        is spread across all buckets, which avoids skew. Duplicate rows are counted each time.
        """
        labelled = docs.filter("lang IS NOT NULL").selectExpr(
            "string(lang) AS lang", f"{VALID_TEXT} AS text"
        )
        doc_counts = dict(
            sorted(collect_bounded(labelled.groupBy("lang").count(), "languages"))
        )
        bits = min(BUCKET_BITS, _MODEL_BITS - (len(doc_counts) - 1).bit_length())
        ngram_counts = _count_corpus_ngrams(labelled, list(doc_counts), bits)
        # N-grams unseen in training carry no information, so their log-probability is 0 for every language.
        is_seen = ngram_counts.any(axis=0)
        log_likelihood = np.zeros(ngram_counts.shape, np.float32)
        smoothed = ngram_counts[:, is_seen] + smoothing
        log_likelihood[:, is_seen] = np.log(
            smoothed / smoothed.sum(axis=1, keepdims=True)
        )
        n_docs = np.array(list(doc_counts.values()))
        return cls(list(doc_counts), np.log(n_docs / n_docs.sum()), log_likelihood)

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add `lang_pred`, the most likely language of the full `text`, and `score`, its posterior probability.

        Ties are broken alphabetically by language. Texts that are null or contain no letters get `und` with a score
        of 0, as does every text if the model has no languages.
        """
        broadcast_model = broadcast_with_code(docs.sparkSession.sparkContext, self)
        schema = "lang_pred string, score double"
        return with_struct_fields(
            docs,
            map_slices(
                VALID_TEXT,
                schema,
                lambda texts: broadcast_model.value.judge(texts.to_pylist()),
            ),
        )

    def judge(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Predict languages and scores for a batch by multiplying its sparse count matrix by the log-probabilities."""
        labels = np.array([*self.languages, UNDETERMINED], object)
        if not self.languages:
            return labels.repeat(len(texts)), np.zeros(len(texts))
        log_joint = np.tile(self.log_prior[:, None], len(texts))
        for rows, buckets, counts in count_ngrams(
            texts, self.log_likelihood.shape[1].bit_length() - 1
        ):
            row_starts = np.flatnonzero(np.diff(rows, prepend=-1))
            for scores, weights in zip(log_joint, self.log_likelihood, strict=True):
                scores[rows[row_starts]] += np.add.reduceat(
                    weights[buckets] * counts, row_starts
                )
        has_letter = np.array([any(map(str.isalpha, text)) for text in texts])
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)
        return (
            labels[np.where(has_letter, log_joint.argmax(axis=0), -1)],
            posterior * has_letter,
        )


def count_ngrams(
    texts: list[str], bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield sparse matrices `(rows, buckets, counts)`, sorted by row, that sum to the n-gram counts of the texts.

    N-grams are extracted from each lowercased word (a run of Unicode letters and marks), padded with a space on
    either side.
    """
    padded = [f" {text.lower()} " for text in texts]
    code_points = to_code_points("".join(padded) + " " * MAX_NGRAM_SIZE)
    in_word = classify_code_points(
        code_points, lambda character: unicodedata.category(character)[0] in "LM"
    ).view(bool)
    code_points = np.where(in_word, code_points, np.uint32(ord(" ")))
    key_dtype = np.promote_types(np.min_scalar_type(len(texts) << bits), np.uint32)
    row_keys = np.repeat(
        np.arange(len(texts), dtype=key_dtype) << bits, [len(text) for text in padded]
    )
    for start in range(0, len(row_keys), _WINDOW):
        end = min(start + _WINDOW, len(row_keys))
        hashes, keys = np.uint32(0), []
        for offset in range(MAX_NGRAM_SIZE):
            hashes = (
                (hashes ^ hashes >> 15) + code_points[start + offset : end + offset]
            ) * _HASH_MULTIPLIER
            keys.append(
                (row_keys[start:end] | hashes >> (32 - bits))[
                    _is_within_word(in_word, start, end, offset + 1)
                ]
            )
        unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        unique_keys = unique_keys.astype(np.int64)
        yield unique_keys >> bits, unique_keys & ((1 << bits) - 1), counts


def _is_within_word(in_word: np.ndarray, start: int, end: int, size: int) -> np.ndarray:
    """Return a mask of the n-grams starting in `[start, end)` that overlap a word and have no interior separator."""
    shifted = [in_word[start + offset : end + offset] for offset in range(size)]
    return (
        np.logical_or.reduce(shifted)
        if size <= 2
        else np.logical_and.reduce(shifted[1:-1])
    )


def _count_corpus_ngrams(
    labelled: DataFrame, languages: list[str], bits: int
) -> np.ndarray:
    language_offsets = {
        language: index << bits for index, language in enumerate(languages)
    }

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(languages) << bits, np.int64)
        for batch in batches:
            for start, end in slice_bounds(batch["text"]):
                row_offsets = np.array(
                    [
                        language_offsets[language]
                        for language in batch["lang"][start:end].to_pylist()
                    ]
                )
                for rows, buckets, counts in count_ngrams(
                    batch["text"][start:end].to_pylist(), bits
                ):
                    np.add.at(totals, row_offsets[rows] + buckets, counts)
        nonzero_cells = np.flatnonzero(totals)
        yield pa.record_batch({"cell": nonzero_cells, "n": totals[nonzero_cells]})

    cell_counts = (
        labelled.mapInArrow(count_partition, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros((len(languages), 1 << bits))
    counts.flat[cell_counts["cell"].to_numpy()] = cell_counts["n"].to_numpy()
    return counts
