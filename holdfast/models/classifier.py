"""A Spark ML churn classifier bundled with its feature encoding."""

import math
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    GBTClassificationModel,
    LogisticRegression,
    LogisticRegressionModel,
    ProbabilisticClassificationModel,
    ProbabilisticClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseVector, Vector
from pyspark.sql import DataFrame

from holdfast.columns import LABELLED_KEY
from holdfast.errors import DataError
from holdfast.functions.sql import quoted
from holdfast.models.encoding import FEATURE_VECTOR_COLUMN, FeatureEncoding
from holdfast.models.logistic import ridge_newton_step
from holdfast.runtime.scratch import materialize
from holdfast.sources.workspace import Workspace

# Training runs hundreds of short iterations, so the partition count is based on row count rather than core count.
ROWS_PER_TASK = 100_000

# Trees look up a feature at every node, which requires a search in a sparse vector. Use dense vectors up to this size.
MAX_DENSE_INPUTS = 1_000

_PROBABILITY_COLUMN = "_probability"
_MAX_ITERATIONS = 5_000

# L-BFGS stops at a gradient of 1e-8 per row. Up to this many weights, a final Newton step improves the precision.
_MAX_NEWTON_WEIGHTS = 200


@dataclass(frozen=True)
class Classifier:
    """A fitted pipeline that assembles the encoded inputs into a vector and scores it, entirely in the JVM."""

    encoding: FeatureEncoding
    pipeline: PipelineModel
    min_level_rows: int

    @property
    def columns(self) -> list[str]:
        return self.encoding.columns

    @property
    def fitted(self) -> ProbabilisticClassificationModel:
        return self.pipeline.stages[-1]

    def with_probability(self, rows: DataFrame, name: str) -> DataFrame:
        vectors = PipelineModel(self.pipeline.stages[:-1]).transform(
            self.encoding.with_inputs(rows)
        )
        if (
            isinstance(self.fitted, GBTClassificationModel)
            and self.fitted.numFeatures <= MAX_DENSE_INPUTS
        ):
            vectors = vectors.withColumn(
                FEATURE_VECTOR_COLUMN,
                array_to_vector(vector_to_array(FEATURE_VECTOR_COLUMN)),
            )
        scored = self.fitted.transform(vectors)
        return scored.select(
            *map(quoted, rows.columns),
            vector_to_array(_PROBABILITY_COLUMN)[1].alias(name),
        )

    def by_feature(self, values: Vector) -> DataFrame:
        """Return the fitted model's weights or importances as `feature`, `source_column` and `value` columns."""
        return self.encoding.by_feature(values.toArray(), self.min_level_rows)

    def save(self, workspace: Workspace, name: str) -> dict:
        """Write the pipeline and the levels table under `name`, and return the metadata document for `load`."""
        pipeline_path = workspace.next_version(f"{name}/pipeline")
        self.pipeline.save(workspace.folder.path(pipeline_path))
        encoding_document = self.encoding.save(workspace, f"{name}/levels")
        return {
            "encoding": encoding_document,
            "pipeline": pipeline_path,
            "min_level_rows": self.min_level_rows,
        }

    @classmethod
    def load(cls, workspace: Workspace, document: dict) -> Self:
        pipeline = PipelineModel.load(workspace.folder.path(document["pipeline"]))
        return cls(
            FeatureEncoding.load(workspace, document["encoding"]),
            pipeline,
            document["min_level_rows"],
        )


class TrainingSet:
    """Labelled feature vectors built from rows with `account_id`, `observation_date`, `is_churn` and the inputs.

    Rows are partitioned and sorted by key before checkpointing, so sampling is deterministic regardless of the
    input layout or task retries. Levels with fewer than `min_level_rows` rows get no indicator.
    """

    def __init__(
        self, rows: DataFrame, encoding: FeatureEncoding, min_level_rows: int = 1
    ):
        self.n_rows = rows.count()
        if not self.n_rows:
            raise DataError("There are no training rows")
        self._encoding = encoding
        self._min_level_rows = min_level_rows
        self._vectorizer = encoding.vectorizer(min_level_rows)
        partitioned = encoding.with_inputs(rows).repartition(
            math.ceil(self.n_rows / ROWS_PER_TASK), *LABELLED_KEY
        )
        vectors = self._vectorizer.transform(
            partitioned.sortWithinPartitions(*LABELLED_KEY)
        )
        self.vectors = materialize(
            vectors.selectExpr("double(is_churn) AS label", FEATURE_VECTOR_COLUMN)
        )

    def fit(self, estimator: ProbabilisticClassifier) -> Classifier:
        estimator.setFeaturesCol(FEATURE_VECTOR_COLUMN).setProbabilityCol(
            _PROBABILITY_COLUMN
        )
        pipeline = PipelineModel(
            [*self._vectorizer.stages, estimator.fit(self.vectors)]
        )
        return Classifier(self._encoding, pipeline, self._min_level_rows)


def fit_ridge_logistic(
    rows: DataFrame, encoding: FeatureEncoding, c_value: float = 1.0
) -> Classifier:
    """Fit an L2-regularized logistic regression.

    Minimizes `sum(log_loss) + sum(weights ** 2) / (2 * c_value)`. The intercept is not penalized.
    """
    training_set = TrainingSet(rows, encoding)
    estimator = LogisticRegression(
        family="binomial", standardization=False, maxIter=_MAX_ITERATIONS, tol=1e-15
    )
    model = training_set.fit(estimator.setRegParam(1 / (c_value * training_set.n_rows)))
    if model.fitted.summary.totalIterations >= _MAX_ITERATIONS:
        raise DataError(f"The regression did not converge in {_MAX_ITERATIONS} passes")
    weights = np.append(model.fitted.intercept, model.fitted.coefficients.toArray())
    if len(weights) <= _MAX_NEWTON_WEIGHTS and np.isfinite(weights).all():
        dense_df = training_set.vectors.select(
            "label", vector_to_array(FEATURE_VECTOR_COLUMN).alias("inputs")
        )
        weights = ridge_newton_step(dense_df, weights, c_value)
    return replace(
        model,
        pipeline=PipelineModel(
            [*model.pipeline.stages[:-1], _with_weights(model.fitted, weights)]
        ),
    )


def _with_weights(
    fitted: LogisticRegressionModel, weights: np.ndarray
) -> LogisticRegressionModel:
    """Build a new model with the given weights, using the JVM constructor because PySpark does not expose one.

    The new model has no training summary, which references the SparkSession and cannot be serialized to executors.
    """
    java_class = "org.apache.spark.ml.classification.LogisticRegressionModel"
    model = LogisticRegressionModel(
        fitted._new_java_obj(
            java_class, fitted.uid, DenseVector(weights[1:]), float(weights[0])
        )
    )
    return model.setFeaturesCol(FEATURE_VECTOR_COLUMN).setProbabilityCol(
        _PROBABILITY_COLUMN
    )
