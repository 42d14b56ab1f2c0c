"""Encoding of numeric and categorical columns as model features.

Categories are raw strings whose cardinality grows with the data. Their levels are therefore joined from a lookup
table rather than inlined in the query plan, and models receive sparse vectors.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.errors import DataError
from holdfast.functions.sql import is_in, literal, named_columns, quoted
from holdfast.operators.categories import group_by_dimensions, build_indicator_rows
from holdfast.operators.ordering import with_ranks
from holdfast.operators.quantiles import unpivot_metrics
from holdfast.runtime.small import MaterializedSummary, collect_bounded, create_small_df
from holdfast.sources.workspace import Workspace

FEATURE_VECTOR_COLUMN = "_features"


@dataclass(frozen=True)
class FeatureEncoding:
    """The training mean and standard deviation of each numeric column, and the levels of each categorical one.

    `levels` has the columns `source_column`, `level`, `feature` (the feature name), `n_rows` (the training row
    count) and `place` (the level's zero-based index within its column, by descending frequency).
    """

    scales: dict[str, Sequence[float]]
    categorical: Sequence[str] = ()
    levels: MaterializedSummary | None = None

    @classmethod
    def fit(
        cls, train_df: DataFrame, numeric: Sequence[str], categorical: Sequence[str]
    ) -> Self:
        moments = (
            unpivot_metrics(train_df, numeric)
            .groupBy("metric")
            .agg(
                *named_columns(
                    mean="avg(value)",
                    deviation="IF(min(value) < max(value), stddev_pop(value), 1D)",
                )
            )
        )
        scales = {
            row.metric: [row.mean, row.deviation]
            for row in collect_bounded(moments, "features", len(numeric))
        }
        if not scales:
            raise DataError("There are no training rows")
        counts = (
            group_by_dimensions(train_df, categorical)
            .count()
            .toDF("source_column", "level", "n_rows")
        )
        levels = with_ranks(counts, ["source_column"], "n_rows", ["level"]).selectExpr(
            *counts.columns,
            "source_column || '_' || level AS feature",
            "position - 1 AS place",
        )
        return cls(
            {column: scales[column] for column in numeric},
            categorical,
            MaterializedSummary(levels),
        )

    @classmethod
    def unchanged(cls, numeric: Sequence[str]) -> Self:
        """Return an identity encoding for columns that are already standardized."""
        return cls(dict.fromkeys(numeric, (0.0, 1.0)))

    @property
    def columns(self) -> list[str]:
        return [*self.scales, *self.categorical]

    def without(self, columns: Collection[str]) -> Self:
        scales = {
            column: scale
            for column, scale in self.scales.items()
            if column not in columns
        }
        return replace(
            self,
            scales=scales,
            categorical=[name for name in self.categorical if name not in columns],
        )

    def encode(self, df: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
        """Return one row per input row and `feature`, holding its standardized value or one-hot indicator.

        For an unseen level, all of the column's indicators are 0.
        """
        numeric_df = df.select(
            *keep_columns,
            *named_columns(
                **{column: self._standardized(column) for column in self.scales}
            ),
        )
        indicator_df = build_indicator_rows(
            df,
            {column: quoted(column) for column in self.categorical},
            self.levels,
            keep_columns,
        )
        encoded = unpivot_metrics(numeric_df, list(self.scales), keep_columns).union(
            indicator_df.select(*keep_columns, "feature", "flag")
        )
        return encoded.toDF(*keep_columns, "feature", "feature_value")

    def with_inputs(self, df: DataFrame) -> DataFrame:
        """Add the `vectorizer` input columns: standardized numeric values and level indices (-1 if unseen)."""
        for column in self.categorical:
            keyed_df = df.selectExpr(
                "*", f"{literal(column)} AS source_column", f"{quoted(column)} AS level"
            )
            level_index = named_columns(
                **{_input_column_name(column): "coalesce(place, -1)"}
            )
            df = self.levels.attach(
                keyed_df, ["source_column", "level"], "left"
            ).select(*df.columns, *level_index)
        return df.select(
            "*",
            *named_columns(
                **{
                    _input_column_name(column): self._standardized(column)
                    for column in self.scales
                }
            ),
        )

    def vectorizer(self, min_level_rows: int = 1) -> PipelineModel:
        """Build a pipeline that assembles the numeric inputs and one-hot indicators into `FEATURE_VECTOR_COLUMN`.

        Only levels with at least `min_level_rows` training rows get an indicator.
        """
        stages = []
        input_columns = list(map(_input_column_name, self.scales))
        if widths := self._widths(min_level_rows):
            index_columns = list(map(_input_column_name, widths))
            one_hot_columns = [f"_flags_{column}" for column in widths]
            max_indices = named_columns(
                **{
                    _input_column_name(column): literal(width - 1)
                    for column, width in widths.items()
                }
            )
            encoder = OneHotEncoder(
                inputCols=index_columns,
                outputCols=one_hot_columns,
                handleInvalid="keep",
            )
            stages.append(
                encoder.fit(
                    self.levels.rows.sparkSession.range(1, numPartitions=1).select(
                        *max_indices
                    )
                )
            )
            input_columns += one_hot_columns
        return PipelineModel(
            [
                *stages,
                VectorAssembler(
                    inputCols=input_columns, outputCol=FEATURE_VECTOR_COLUMN
                ),
            ]
        )

    def by_feature(self, vector: np.ndarray, min_level_rows: int = 1) -> DataFrame:
        """Map a vector in the `vectorizer` layout to one row per `feature`, with its `source_column` and `value`."""
        spark = self.levels.rows.sparkSession
        widths = self._widths(min_level_rows)
        numeric_values, *blocks = np.split(
            vector, np.cumsum([len(self.scales), *widths.values()])
        )
        nonzero = [
            (column, int(i), block[i])
            for column, block in zip(widths, blocks)
            for i in np.flatnonzero(block)
        ]
        values = create_small_df(
            spark, nonzero, "source_column string, place long, value double"
        )
        levels = self.levels.rows.filter(is_in("source_column", self.categorical))
        indicator_df = levels.join(values, ["source_column", "place"], "left").fillna(
            0, ["value"]
        )
        schema = "feature string, source_column string, value double"
        return create_small_df(
            spark, zip(self.scales, self.scales, numeric_values), schema
        ).union(indicator_df.select("feature", "source_column", "value"))

    def save(self, workspace: Workspace, name: str) -> dict:
        """Write the levels in feature order to the table `name`, and return the metadata document for `load`."""
        levels = self.levels and workspace.write(
            name, self.levels.rows.orderBy("source_column", "place")
        )
        return {
            "scales": self.scales,
            "categorical": self.categorical,
            "levels": levels,
        }

    @classmethod
    def load(cls, workspace: Workspace, document: dict) -> Self:
        levels = document["levels"] and MaterializedSummary(
            workspace.read_version(document["levels"])
        )
        return cls(document["scales"], document["categorical"], levels)

    def _widths(self, min_level_rows: int) -> dict[str, int]:
        """Count each column's levels with at least `min_level_rows` rows. These levels have the lowest indices."""
        if not self.categorical:
            return {}
        level_counts = (
            self.levels.rows.filter(F.col("n_rows") >= min_level_rows)
            .groupBy("source_column")
            .count()
        )
        widths = dict(collect_bounded(level_counts, "categorical columns"))
        return {
            column: widths[column] for column in self.categorical if column in widths
        }

    def _standardized(self, column: str) -> str:
        mean, std = self.scales[column]
        return f"({quoted(column)} - {literal(mean)}) / {literal(std)}"


def _input_column_name(column: str) -> str:
    return f"_input_{column}"
