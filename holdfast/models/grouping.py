"""Behavior groups: correlated metrics averaged into one score to keep regression weights interpretable."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame

from holdfast.functions.sql import literal, named_columns, quoted, total
from holdfast.operators.correlation import CorrelationMatrix
from holdfast.sources.schemas import require_columns


@dataclass(frozen=True)
class MetricGroups:
    """The loading matrix, which maps each group (largest first) to the weights of its metrics."""

    loadings: dict[str, dict[str, float]]

    @classmethod
    def fit(cls, correlations: CorrelationMatrix, threshold: float) -> Self:
        """Group metrics into connected components, linking pairs whose correlation is at least `threshold`.

        The mean of correlated scores has lower variance than a single score; dividing by sqrt(threshold) restores
        roughly unit variance.
        """
        if not 0 < threshold <= 1:
            raise ValueError(
                f"The correlation threshold must lie in (0, 1], not {threshold}"
            )
        metrics = correlations.columns
        adjacency = (correlations.matrix >= threshold) | np.eye(
            len(metrics), dtype=bool
        )
        reachability = np.linalg.matrix_power(adjacency, len(metrics))
        groups = sorted(
            {tuple(np.flatnonzero(row)) for row in reachability},
            key=lambda group: (-len(group), group),
        )
        loadings = {}
        for group_number, group in enumerate(groups, start=1):
            weight = 1 / (math.sqrt(threshold) * len(group)) if len(group) > 1 else 1.0
            loadings[f"group_{group_number}"] = {
                metrics[index]: weight for index in group
            }
        return cls(loadings)

    @property
    def names(self) -> list[str]:
        return list(self.loadings)

    @property
    def members(self) -> dict[str, str]:
        """Each group's metric names as a comma-separated string."""
        return {name: ", ".join(weights) for name, weights in self.loadings.items()}

    @property
    def metric_order(self) -> list[str]:
        """The metrics sorted by group and name, so that groups appear as blocks in a correlation matrix."""
        return [
            metric for weights in self.loadings.values() for metric in sorted(weights)
        ]

    def transform(self, scores: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
        """Return `keep_columns` and one score per group, which is null if any member's score is null."""
        require_columns(scores, self.metric_order, "the metric scores")
        group_scores = {
            name: total(
                [
                    f"{quoted(metric)} * {literal(weight)}"
                    for metric, weight in weights.items()
                ]
            )
            for name, weights in self.loadings.items()
        }
        return scores.select(*keep_columns, *named_columns(**group_scores))
