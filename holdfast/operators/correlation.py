"""Pearson correlations between columns, using pairwise-complete rows.

Spark ML's correlation matrix does not support pairwise null deletion, and a `corr` aggregate for each of about two
hundred pairs is too large to compile well. Instead, each task computes the moments of all pairs with a few matrix
products, and Spark merges the partial results.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from holdfast.errors import DataError
from holdfast.functions.sql import quoted
from holdfast.runtime.blocks import map_blocks, tree_merge
from holdfast.runtime.small import create_small_df

# Six matrices whose cell [a, b] covers the rows where both columns are non-null: the row count, then a's mean, sum
# of squared deviations, sum of cross products with b's deviations, minimum and maximum.
Moments = tuple[np.ndarray, ...]


@dataclass(frozen=True)
class CorrelationMatrix:
    """A correlation matrix. A cell is NaN if the pair has under two complete rows or a column is constant on them."""

    columns: list[str]
    n_pairs: np.ndarray
    matrix: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        moments = _compute_moments(np.empty((len(columns), 0)))
        if columns:
            moments = tree_merge(
                map_blocks(df, list(map(quoted, columns)), _compute_moments),
                moments,
                _merge_moments,
            )
        n, _, sum_squares, cross_products, mins, maxs = moments
        norms = np.sqrt(
            np.where((mins < maxs) & (sum_squares > 0), sum_squares, np.nan)
        )
        matrix = np.clip(
            (cross_products + cross_products.T) / 2 / (norms * norms.T), -1, 1
        )
        np.fill_diagonal(matrix, np.round(matrix.diagonal()))
        return cls(list(columns), n.astype(int), matrix)

    def ordered(self, columns: Sequence[str]) -> Self:
        """Return the submatrix for the given columns, in the given order."""
        if missing := [column for column in columns if column not in self.columns]:
            raise DataError(f"No correlations for {', '.join(missing)}")
        positions = [self.columns.index(column) for column in columns]
        indexer = np.ix_(positions, positions)
        return type(self)(list(columns), self.n_pairs[indexer], self.matrix[indexer])

    def pairs(self, spark: SparkSession) -> DataFrame:
        """Return one row per ordered pair of columns, with their 1-based positions."""
        return create_small_df(
            spark,
            [
                (
                    self.columns[a],
                    self.columns[b],
                    a + 1,
                    b + 1,
                    int(self.n_pairs[a, b]),
                    _nan_to_none(value),
                )
                for (a, b), value in np.ndenumerate(self.matrix)
            ],
            "metric_a string, metric_b string, position_a int, position_b int, n_pairs bigint, correlation double",
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the matrix in wide format, with one row and one column per metric."""
        return create_small_df(
            spark,
            [
                (i + 1, column, *map(_nan_to_none, self.matrix[i]))
                for i, column in enumerate(self.columns)
            ],
            ", ".join(
                [
                    "position int",
                    "metric string",
                    *(f"{quoted(column)} double" for column in self.columns),
                ]
            ),
        )


def _compute_moments(values: np.ndarray) -> Moments:
    not_null = ~np.isnan(values)
    weights = not_null.astype(float)
    n = weights @ weights.T
    # Center on the median to keep the sums of squares numerically stable with both large offsets and outliers.
    center = np.array(
        [
            np.median(row[mask]) if mask.any() else 0
            for row, mask in zip(values, not_null)
        ]
    )[:, None]
    centered = np.where(not_null, values - center, 0)
    mean = centered @ weights.T / np.maximum(n, 1)
    mins, maxs = np.empty_like(n), np.empty_like(n)
    is_complete = not_null.all(axis=1)
    for paired_cols, mask in [
        (is_complete, slice(None)),
        *(([b], not_null[b]) for b in np.flatnonzero(~is_complete)),
    ]:
        mins[:, paired_cols] = np.fmin.reduce(
            values[:, mask], axis=1, initial=np.inf, keepdims=True
        )
        maxs[:, paired_cols] = np.fmax.reduce(
            values[:, mask], axis=1, initial=-np.inf, keepdims=True
        )
    sum_squares = centered**2 @ weights.T - n * mean**2
    cross_products = centered @ centered.T - n * mean * mean.T
    return n, center + mean, sum_squares, cross_products, mins, maxs


def _merge_moments(left: Moments, right: Moments) -> Moments:
    (n_left, n_right), means, sum_squares, cross_products, mins, maxs = zip(left, right)
    n = n_left + n_right
    right_weight = n_right / np.maximum(n, 1)
    delta = means[1] - means[0]
    return (
        n,
        means[0] + delta * right_weight,
        sum(sum_squares) + delta**2 * n_left * right_weight,
        sum(cross_products) + delta * delta.T * n_left * right_weight,
        np.minimum(*mins),
        np.maximum(*maxs),
    )


def _nan_to_none(value: float) -> float | None:
    return None if np.isnan(value) else float(value)
