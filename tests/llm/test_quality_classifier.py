import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from holdfast.llm.flat_forest import FlatForest, ForestSettings
from holdfast.llm.quality_classifier import (
    STATISTIC_NAMES,
    QualityClassifier,
    compute_text_statistics,
)
from holdfast.llm.queries import quality_scores
from holdfast.runtime.small import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_extra_columns,
    sort_null_safe,
    read_stored_rows,
)
from tests.support import reference_roc_auc


def create_labels_df(spark, rows):
    return create_small_df(spark, rows, "doc_id long, quality int")


def test_boosting_splits_maximize_gain_and_predictions_match_tree_traversal():
    rng = np.random.default_rng(0)
    settings = ForestSettings(n_trees=4, depth=3, learning_rate=0.5, min_gain=1)
    rows = rng.integers(0, 6, (400, 3)).astype(float)
    labels = ((rows[:, 0] > 2) ^ (rows[:, 1] > 3) | (rng.random(400) < 0.1)).astype(
        float
    )
    forest = FlatForest.fit(rows, labels, settings)
    margins = np.full(400, forest.bias)
    for features, thresholds, leaf_values in zip(
        forest.feature, forest.threshold, forest.leaf_value
    ):
        probs = 1 / (1 + np.exp(-margins))

        def score_nodes(*masks):
            return sum(
                (labels - probs)[m].sum() ** 2 / ((probs * (1 - probs))[m].sum() + 2)
                for m in masks
            )

        node_masks = [np.ones(400, bool)]
        for mask, feature, threshold in zip(node_masks, features, thresholds):
            best = max(
                score_nodes(mask & (column <= cut), mask & (column > cut))
                for column in rows.T
                for cut in range(6)
            )
            node_masks += [
                mask & (rows[:, feature] <= threshold),
                mask & (rows[:, feature] > threshold),
            ]
            assert score_nodes(*node_masks[-2:]) == pytest.approx(
                best if best - score_nodes(mask) > 1 else score_nodes(mask)
            )
        margins += leaf_values @ np.array(node_masks[-8:])
    assert forest.probability(rows) == pytest.approx(1 / (1 + np.exp(-margins)))


def test_text_statistics_match_expected_values():
    stats = compute_text_statistics(
        pa.array(["skipped", "", " Go go!\n\n1 # to be to be.\n Go go!"])[1:]
    )
    char_counts = [2, 14, 1, 12, 1, 2, 0, 1]
    assert not stats[0].any() and len(stats[1]) == len(STATISTIC_NAMES)
    assert stats[1] == pytest.approx(
        [33, *(n / 33 for n in char_counts), 10, 2.1, 1, 0.7, 8 / 9, 3, 11, 1 / 3, 1]
    )


def test_held_out_documents_are_scored_accurately_without_label_leakage(
    spark, sample_data, tmp_path
):
    scored = quality_scores(spark, sample_data).collect()
    labels = dict(read_stored_rows(sample_data, "labels", "doc_id", "quality"))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in scored
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in scored
    )
    holdout = [row for row in scored if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted == labels[row.doc_id] for row in holdout]) > 0.9
    assert (
        reference_roc_auc(
            [labels[row.doc_id] for row in holdout], [row.score for row in holdout]
        )
        > 0.8
    )
    labels |= {row.doc_id: 1 - labels[row.doc_id] for row in holdout}
    pq.write_table(
        pa.table({"doc_id": list(labels), "quality": list(labels.values())}),
        tmp_path / "labels.parquet",
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_data}/documents.parquet")
    assert sort_null_safe(
        quality_scores(spark, str(tmp_path)).collect()
    ) == sort_null_safe(scored)


def test_handles_edge_case_rows_and_labels(spark):
    # The low-quality texts are synthetic junk.
    rows = [
        (i, f"Plain sentence number {i} of some prose." if i % 2 else "$$$ ### " * i)
        for i in range(1, 80)
    ]
    labels = [(i, i % 2) for i in range(1, 80)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (3, 7),
        (9999, 0),
    ]
    rows += [
        *enumerate(EDGE_CASE_TEXTS, 100),
        (None, "No id."),
        rows[0],
        (200, "$$$ ### " * 200_000),
    ]
    docs_df = documents(spark, rows).selectExpr(
        "*", "'old' AS score", "'own' AS quality"
    )
    classifier = QualityClassifier.fit(
        docs_df, create_labels_df(spark, labels), max_training_rows=60
    )
    scored = classifier.score(docs_df).collect()
    scores = {row.doc_id: row.score for row in scored}
    assert (
        len(scored) == len(rows)
        and preserves_extra_columns(scored)
        and all(0 <= row.score <= 1 for row in scored)
    )
    assert scores[100] == scores[101] and scores[200] < 0.3 and scores[41] > 0.7
    accepted = classifier.accepted(docs_df).collect()
    assert sort_null_safe(row[:2] for row in accepted) == sort_null_safe(
        row[:2] for row in scored if row.predicted
    )
    assert {row.score for row in accepted} == {"old"}


def test_accepts_all_documents_when_trained_without_labels(spark):
    classifier = QualityClassifier.fit(
        documents(spark, []), create_labels_df(spark, [])
    )
    assert classifier.accepted(
        documents(spark, enumerate(EDGE_CASE_TEXTS))
    ).count() == len(EDGE_CASE_TEXTS)
    assert classifier.score(documents(spark, [])).collect() == []
