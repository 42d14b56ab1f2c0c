"""Lookup tables that map the IDs in a large table to names."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from holdfast.errors import DataError
from holdfast.functions.sql import is_in, map_values


@dataclass(frozen=True)
class Lookup:
    """A name-to-ID mapping. Filtering by name becomes an ID predicate that is pushed down and needs no join."""

    id_column: str
    name_column: str
    ids: dict[str, int]

    @classmethod
    def of(cls, lookup_df: DataFrame, id_column: str, name_column: str) -> Self:
        """Collect a lookup table to the driver. It is small: one row per event type or metric, not per customer."""
        return cls(
            id_column,
            name_column,
            dict(sorted(lookup_df.select(name_column, id_column).collect())),
        )

    def extended(self, ids: Mapping[str, int]) -> Self:
        """Return a copy with additional entries, raising `DataError` if any names or IDs conflict."""
        entries = {*self.ids.items(), *ids.items()}
        if (
            not len(entries)
            == len({name for name, _ in entries})
            == len({entry_id for _, entry_id in entries})
        ):
            raise DataError(
                f"Two registries disagree on {self.id_column}: {self.ids} and {ids}"
            )
        return type(self)(self.id_column, self.name_column, {**self.ids, **ids})

    def is_named(self, *names: str) -> str:
        """Return a SQL predicate matching the IDs of `names`. Unregistered names match nothing."""
        return is_in(
            self.id_column, [self.ids[name] for name in names if name in self.ids]
        )

    def keep(self, df: DataFrame, names: Iterable[str] | None = None) -> DataFrame:
        """Filter to rows whose ID maps to one of `names`, which defaults to all registered names."""
        return df.filter(self.is_named(*(self.ids if names is None else names)))

    def with_names(self, df: DataFrame) -> DataFrame:
        """Replace the ID column with the name column. Apply this last, since IDs are cheaper to shuffle."""
        name_expr = map_values(
            self.id_column,
            {entry_id: name for name, entry_id in self.ids.items()},
            "string(NULL)",
        )
        return df.selectExpr(
            *(
                (
                    f"{name_expr} AS {self.name_column}"
                    if column == self.id_column
                    else column
                )
                for column in df.columns
            )
        )
