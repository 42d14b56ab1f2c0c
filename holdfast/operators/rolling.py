"""Event counts over overlapping windows, in a single shuffle.

Exploding each event into all of its windows would multiply the largest table before aggregation. Instead, each
account and event type gets one row with a counter column per date, so events are aggregated map-side, even for
heavily skewed accounts. Long schedules are split into blocks of dates to keep the rows narrow.
"""

from dataclasses import dataclass
from datetime import timedelta
from typing import Literal

from pyspark.sql import DataFrame

from holdfast.functions.dates import Schedule, ceil_to_day, midnight_literal
from holdfast.functions.sql import array_expr, literal, named_columns

BEHAVIOR_KEY = ("account_id", "event_type_id")
PARTIAL_COUNT_KEY = (*BEHAVIOR_KEY, "block")

_DATES_PER_BLOCK = 16


@dataclass(frozen=True)
class RollingWindows:
    """Windows of `days` days ending at 00:00 on each scheduled date: [start, end) if closed left, else (start, end]."""

    schedule: Schedule
    days: int
    closed: Literal["left", "right"] = "left"

    def __post_init__(self) -> None:
        if self.days < 1 or self.days % self.schedule.step_days:
            raise ValueError(
                f"A window must span whole steps of {self.schedule.step_days} days, not {self.days}"
            )

    @property
    def first_date(self) -> str:
        """SQL expression for the first schedule-aligned date whose window contains the event."""
        first_day_exprs = {
            "left": "date_add(date(event_time), 1)",
            "right": ceil_to_day("event_time"),
        }
        return self.schedule.ceiling(first_day_exprs[self.closed])

    def each_date_from(self, first_date: str) -> str:
        """Build a SQL generator of all scheduled dates whose window contains an event with the given `first_date`."""
        return self.schedule.each_date_between(
            first_date, f"date_add({first_date}, {self.days - 1})"
        )

    def narrow(self, events: DataFrame) -> DataFrame:
        """Filter events to the time range covered by the windows, to limit the scan."""
        if self.schedule.last is None:
            return events
        start_date = self.schedule.first - timedelta(self.days)
        return events.filter(
            f"event_time BETWEEN {midnight_literal(start_date)} AND {midnight_literal(self.schedule.last)}"
        )

    def counts(self, events: DataFrame, weight_expr: str = "1") -> DataFrame:
        """Count `n_events` per account, event type and `metric_date`. Zero counts are omitted."""
        return self.spread(self.tally(events, weight_expr))

    @property
    def counters(self) -> list[str]:
        n_dates = len(self.schedule.dates) if self.schedule.last else _DATES_PER_BLOCK
        return [f"n_{index}" for index in range(min(n_dates, _DATES_PER_BLOCK))]

    def tally(self, events: DataFrame, weight_expr: str = "1") -> DataFrame:
        """Compute partial counts per `PARTIAL_COUNT_KEY`, with one counter per block date. Additive across batches."""
        schedule = self.schedule
        block_size = len(self.counters)
        extra_steps = self.days // schedule.step_days - 1
        explode_blocks_expr = f"explode(sequence(floor(step / {block_size}), floor((step + {extra_steps}) / {block_size})))"
        block_expr = (
            "0L"
            if schedule.last and len(schedule.dates) == block_size
            else explode_blocks_expr
        )
        step_expr = f"datediff({self.first_date}, {literal(schedule.first)}) div {schedule.step_days}"
        counter_aggs = {
            counter: f"sum(IF(place >= {index - extra_steps} AND place <= {index}, {weight_expr}, 0))"
            for index, counter in enumerate(self.counters)
        }
        return (
            self.narrow(events)
            .selectExpr("*", f"{step_expr} AS step")
            .selectExpr("*", f"{block_expr} AS block")
            .selectExpr("*", f"step - block * {block_size} AS place")
            .groupBy(*PARTIAL_COUNT_KEY)
            .agg(*named_columns(**counter_aggs))
        )

    def spread(self, partial_counts: DataFrame) -> DataFrame:
        """Unpivot the partial counts from `tally` into the long format returned by `counts`."""
        first_date_expr = literal(self.schedule.first)
        last_date_expr = literal(self.schedule.last)
        metric_date_expr = f"date_add({first_date_expr}, int((block * {len(self.counters)} + place) * {self.schedule.step_days}))"
        counts = (
            partial_counts.selectExpr(
                *PARTIAL_COUNT_KEY,
                f"posexplode({array_expr(self.counters)}) AS (place, n_events)",
            )
            .filter("n_events > 0")
            .selectExpr(*BEHAVIOR_KEY, f"{metric_date_expr} AS metric_date", "n_events")
        )
        return (
            counts.filter(f"metric_date BETWEEN {first_date_expr} AND {last_date_expr}")
            if self.schedule.last
            else counts
        )
