"""Standardization of metrics into scores, with log or asinh transforms for skewed distributions."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import DataFrame

from holdfast.errors import DataError
from holdfast.functions.sql import first_failed_rule, literal, named_columns, quoted
from holdfast.operators.quantiles import unpivot_metrics
from holdfast.operators.statistics import sample_skewness_expr
from holdfast.runtime.small import collect_bounded
from holdfast.sources.schemas import require_columns

SKEW_THRESHOLD = 4.0

_TRANSFORMS = {
    "plain": "{0}",
    "skew": "log1p({0})",
    "fattail": "signum({0}) * asinh(abs({0}))",
}


@dataclass(frozen=True)
class MetricScale:
    """One metric's scaling: apply ln(1 + x), asinh(x) or neither, then subtract `mean` and divide by `std`."""

    skew_score: bool
    fattail_score: bool
    mean: float
    std: float

    def score(self, value_expr: str) -> str:
        transformed = _TRANSFORMS[
            _transform_name(self.skew_score, self.fattail_score)
        ].format(value_expr)
        return f"({transformed} - {literal(self.mean)}) / {literal(self.std)}"


@dataclass(frozen=True)
class MetricScaler:
    """The fitted scales of all non-constant metrics. Without scaling, a few heavy users would dominate any model."""

    scales: dict[str, MetricScale]

    def __post_init__(self) -> None:
        if invalid_metrics := [
            metric for metric, scale in self.scales.items() if not scale.std > 0
        ]:
            raise DataError(
                f"The stored deviation is not positive for {', '.join(invalid_metrics)}"
            )

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        metrics: Sequence[str],
        fat_tails: bool = True,
        skew_limit: float = SKEW_THRESHOLD,
    ) -> Self:
        """Fit the scales, using log1p for skewed metrics and, with `fat_tails`, asinh for those with negative values.

        The moments under all three transforms are aggregated together, so only one scan is needed.
        """
        agg_exprs = {
            "skew": sample_skewness_expr("value"),
            "lowest": "min(value)",
            "highest": "max(value)",
        }
        for name, transform in _TRANSFORMS.items():
            agg_exprs[f"{name}_mean"] = f"avg({transform.format('value')})"
            agg_exprs[f"{name}_std"] = f"stddev_samp({transform.format('value')})"
        stats_df = (
            unpivot_metrics(df, metrics)
            .groupBy("metric")
            .agg(*named_columns(**agg_exprs))
            .filter("lowest < highest")
        )
        scales = {}
        for stats in sorted(
            collect_bounded(stats_df, "metrics", len(metrics)),
            key=lambda row: metrics.index(row.metric),
        ):
            skew = stats.skew or 0.0
            flags = (
                skew > skew_limit and stats.lowest >= 0,
                fat_tails and abs(skew) > skew_limit and stats.lowest < 0,
            )
            name = _transform_name(*flags)
            scales[stats.metric] = MetricScale(
                *flags, stats[f"{name}_mean"], stats[f"{name}_std"]
            )
        return cls(scales)

    @property
    def metrics(self) -> list[str]:
        return list(self.scales)

    def transform(self, df: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
        """Return `keep_columns` and the metric columns, with each value replaced by its score."""
        require_columns(df, self.scales, "the rows to score")
        scores = {
            metric: scale.score(quoted(metric)) for metric, scale in self.scales.items()
        }
        return df.select(*keep_columns, *named_columns(**scores))

    def with_rejection(self, df: DataFrame) -> DataFrame:
        """Add `rejected_for`, naming the first metric that is null, or is log-transformed and negative."""
        require_columns(df, self.scales, "the rows to score")
        rules = {
            metric: (
                f"{quoted(metric)} >= 0"
                if scale.skew_score
                else f"{quoted(metric)} IS NOT NULL"
            )
            for metric, scale in self.scales.items()
        }
        return df.selectExpr("*", f"{first_failed_rule(rules)} AS rejected_for")

    def to_document(self) -> dict:
        return {metric: asdict(scale) for metric, scale in self.scales.items()}

    @classmethod
    def from_document(cls, document: dict) -> Self:
        return cls({metric: MetricScale(**scale) for metric, scale in document.items()})


def _transform_name(skew_score: bool, fattail_score: bool) -> str:
    return "skew" if skew_score else "fattail" if fattail_score else "plain"
