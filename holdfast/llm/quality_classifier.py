"""Document quality classifier using gradient-boosted trees over full-text statistics."""

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.batches import (
    VALID_TEXT,
    Words,
    classify_code_points,
    to_code_points,
    map_slices,
)
from holdfast.llm.documents import with_struct_fields
from holdfast.llm.flat_forest import FlatForest, ForestSettings

THRESHOLD = 0.7
MAX_TRAINING_ROWS = 20_000

# Order matters: each character is assigned to the first matching class.
_CHARACTER_CLASSES = {
    "upper_share": str.isupper,
    "other_letter_share": str.isalpha,
    "digit_share": str.isdigit,
    "space_share": str.isspace,
    "full_stop_share": ".。".__contains__,
    "exclamation_share": "!?！？".__contains__,
    "punctuation_share": ",;:'\"()-，、‘’“”–—".__contains__,
    "symbol_share": bool,
}

_WORD_STATISTICS = (
    "n_words",
    "word_length",
    "short_word_share",
    "distinct_word_share",
    "distinct_pair_share",
)
_LINE_STATISTICS = (
    "n_lines",
    "line_length",
    "repeated_line_share",
    "sentence_end_share",
)
STATISTIC_NAMES = ("n_chars", *_CHARACTER_CLASSES, *_WORD_STATISTICS, *_LINE_STATISTICS)


@dataclass(frozen=True)
class QualityClassifier:
    """Scores texts using only the features in `STATISTIC_NAMES`. Null text is treated as empty, with all features 0."""

    forest: FlatForest

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_training_rows: int = MAX_TRAINING_ROWS,
        settings: ForestSettings = ForestSettings(),
    ) -> "QualityClassifier":
        """Train on the `docs (doc_id, text)` that `labels (doc_id, quality)` marks as good (1) or bad (0).

        At most `max_training_rows` labelled documents are used, sampled deterministically by a hash of their ids.
        Null or other label values, null ids and labels without a matching document are ignored. Duplicate labels
        count once, while conflicting labels both count. With no labels there are no negative examples, and all
        scores are close to 1.
        """
        valid_labels = (
            labels.filter("quality IN (0, 1)").select("doc_id", "quality").distinct()
        )
        sort_keys = [F.xxhash64("doc_id"), "quality"]
        sampled_labels = (
            valid_labels.join(docs.select("doc_id"), "doc_id", "semi")
            .orderBy(*sort_keys)
            .limit(max_training_rows)
        )
        statistics_col = map_slices(
            VALID_TEXT,
            "statistics array<double>",
            lambda texts: [list(compute_text_statistics(texts))],
        )
        training_df = with_struct_fields(
            docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id"),
            statistics_col,
        ).drop("text")
        table = (
            training_df.orderBy(*sort_keys, "statistics")
            .limit(max_training_rows)
            .toArrow()
        )
        features = (
            pc.list_flatten(table["statistics"])
            .to_numpy()
            .reshape(-1, len(STATISTIC_NAMES))
        )
        return cls(
            FlatForest.fit(
                features, table["quality"].to_numpy().astype(float), settings
            )
        )

    def score(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add `score`, the probability that the text is good, and `predicted`: 1 if `score >= threshold`, else 0."""
        return with_struct_fields(docs, self._scored()).withColumn(
            "predicted", (F.col("score") >= threshold).cast("int")
        )

    def accepted(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score at least `threshold`, without adding columns."""
        return docs.filter(self._scored()["score"] >= threshold)

    def _scored(self) -> Column:
        return map_slices(
            VALID_TEXT,
            "score double",
            lambda texts: [self.forest.probability(compute_text_statistics(texts))],
        )


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text and columns in `STATISTIC_NAMES` order."""
    strings = texts.to_pylist()
    line_stats = np.array([_line_statistics(text) for text in strings], float)
    return np.column_stack(
        [_character_statistics(strings), _word_statistics(texts), line_stats]
    )


def _character_statistics(texts: list[str]) -> np.ndarray:
    predicates = list(_CHARACTER_CLASSES.values())
    classes = classify_code_points(
        to_code_points("".join(texts)),
        lambda character: [predicate(character) for predicate in predicates].index(
            True
        ),
    )
    lengths = np.array([len(text) for text in texts])
    counts = np.array(
        [
            np.bincount(text_classes, minlength=len(predicates))
            for text_classes in np.split(classes, lengths.cumsum()[:-1])
        ]
    )
    return np.column_stack([lengths, counts / np.maximum(lengths, 1)[:, None]])


def _word_statistics(texts: pa.Array) -> np.ndarray:
    (text_ids, word_ids, lengths, vocab_size), n_texts = Words.of(texts), len(texts)

    def count_distinct(keys: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
        sorted_keys = np.sort(keys * n_texts + group_ids)
        return np.bincount(
            sorted_keys[np.diff(sorted_keys, prepend=-1) != 0] % n_texts,
            minlength=n_texts,
        )

    n_words = np.bincount(text_ids, minlength=n_texts)
    in_same_text = text_ids[1:] == text_ids[:-1]
    totals = [
        np.bincount(text_ids, lengths, n_texts),
        np.bincount(text_ids, lengths <= 3, n_texts),
        count_distinct(word_ids, text_ids),
    ]
    n_distinct_bigrams = count_distinct(
        (word_ids[:-1] * vocab_size + word_ids[1:])[in_same_text],
        text_ids[1:][in_same_text],
    )
    return np.column_stack(
        [
            n_words,
            *(totals / np.maximum(n_words, 1)),
            n_distinct_bigrams / np.maximum(n_words - 1, 1),
        ]
    )


def _line_statistics(text: str) -> tuple[float, ...]:
    line_counts = Counter(filter(None, map(str.strip, text.split("\n"))))
    n_lines = line_counts.total()
    n_sentence_ends = sum(
        count for line, count in line_counts.items() if line[-1] in '.!?"。！？”'
    )
    return n_lines, *(
        total / max(n_lines, 1)
        for total in (len(text), n_lines - len(line_counts), n_sentence_ends)
    )
