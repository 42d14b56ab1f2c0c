"""One-hot encoding of a dataset's categorical columns."""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from holdfast.functions.sql import (
    array_expr,
    literal,
    map_values,
    named_columns,
    quoted,
)
from holdfast.functions.text import map_category_group
from holdfast.operators.categories import build_indicator_rows, unpivot_levels
from holdfast.runtime.small import MaterializedSummary, create_small_df
from holdfast.sources.schemas import get_categorical_columns, require_columns
from holdfast.sources.workspace import Workspace

# Maps each group name to the category values it contains.
Grouping = Mapping[str, Sequence[str]]

INDICATOR_LIST = "indicator_list"

# The level assigned to nulls. Its indicator always exists, so nulls in new data do not change the schema.
NULL_LEVEL = "nan"

# Tables with more indicators than this store them in a single sparse column.
MAX_DENSE_INDICATORS = 1_000


@dataclass(frozen=True)
class IndicatorEncoder:
    """A one-hot encoder fitted on historical data. New data gets the same indicators, all 0 for an unseen level.

    `groupings` maps each encoded column to its grouping, or to None if it is ungrouped. `levels` is a table of
    `source_column`, `level` and `feature`: `<column>_<level>` or `<column>_group_<level>`, with the level verbatim.
    """

    groupings: dict[str, Grouping | None]
    levels: MaterializedSummary

    @classmethod
    def fit(cls, df: DataFrame, groupings: Mapping[str, Grouping]) -> Self:
        """Learn the levels of every string column except the label, after applying any groupings."""
        column_groupings = {
            column: groupings.get(column) for column in get_categorical_columns(df)
        }
        prefixes = {
            column: f"{column}_group_" if column in groupings else f"{column}_"
            for column in column_groupings
        }
        null_levels = [(column, NULL_LEVEL) for column in column_groupings]
        levels = (
            create_small_df(
                df.sparkSession, null_levels, "source_column string, level string"
            )
            .union(unpivot_levels(df, _level_expressions(column_groupings)))
            .distinct()
            .selectExpr(
                "*", f"{map_values('source_column', prefixes)} || level AS feature"
            )
        )
        return cls(column_groupings, MaterializedSummary(levels))

    def pooled(self, df: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
        """Return `keep_columns` and the encoded columns, with each value replaced by its level."""
        return df.select(
            *keep_columns, *named_columns(**_level_expressions(self.groupings))
        )

    def long(self, df: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
        """Return one row per input row and `feature`, with `keep_columns`, `source_column` and a 0/1 `flag`."""
        require_columns(df, self.groupings, "the rows to encode")
        return build_indicator_rows(
            df, _level_expressions(self.groupings), self.levels, keep_columns
        )

    def wide(self, df: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
        """Return `keep_columns` and one 0/1 column per indicator, sorted by name.

        Spark column names are case-insensitive, so names that differ only in case are prefixed with `2_`, `3_` and
        so on. Above `MAX_DENSE_INDICATORS`, a single `indicators` array lists the names of those that are 1 instead.
        """
        require_columns(df, self.groupings, "the rows to encode")
        if self.levels.n_rows > MAX_DENSE_INDICATORS:
            return self._sparse(df, keep_columns)
        level_exprs = _level_expressions(self.groupings)
        name_counts = Counter()
        indicator_exprs = {}
        for column, level, name in sorted(
            self.levels.rows.collect(), key=lambda row: row.feature
        ):
            name_counts[name.casefold()] += 1
            unique_name = (
                name
                if name_counts[name.casefold()] == 1
                else f"{name_counts[name.casefold()]}_{name}"
            )
            indicator_exprs[unique_name] = (
                f"int({level_exprs[column]} = {literal(level)})"
            )
        return df.selectExpr(
            *map(quoted, keep_columns), *indicator_exprs.values()
        ).toDF(*keep_columns, *indicator_exprs)

    def save(self, workspace: Workspace) -> None:
        """Write the sorted `indicators` table and the `indicator_list` document that references it."""
        table = workspace.write("indicators", self.levels.rows.orderBy("feature"))
        workspace.save(INDICATOR_LIST, {"groupings": self.groupings, "table": table})

    @classmethod
    def load(cls, workspace: Workspace) -> Self:
        document = workspace.load(INDICATOR_LIST)
        return cls(
            document["groupings"],
            MaterializedSummary(workspace.read_version(document["table"])),
        )

    def _sparse(self, df: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
        feature_columns = []
        for column, level_expr in _level_expressions(self.groupings).items():
            feature_columns.append(f"_feature_{len(feature_columns)}")
            keyed_df = df.selectExpr(
                "*", f"{literal(column)} AS source_column", f"{level_expr} AS level"
            )
            joined_df = self.levels.attach(keyed_df, ["source_column", "level"], "left")
            df = joined_df.drop("source_column", "level").withColumnRenamed(
                "feature", feature_columns[-1]
            )
        return df.selectExpr(
            *map(quoted, keep_columns),
            f"array_compact({array_expr(feature_columns)}) AS indicators",
        )


def _level_expressions(groupings: Mapping[str, Grouping | None]) -> dict[str, str]:
    def level_expr(value_expr: str, grouping: Grouping | None) -> str:
        return (
            f"coalesce({value_expr}, '{NULL_LEVEL}')"
            if grouping is None
            else map_category_group(value_expr, grouping)
        )

    return {
        column: level_expr(quoted(column), grouping)
        for column, grouping in groupings.items()
    }
