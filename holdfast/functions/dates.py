"""Calendar arithmetic. Timestamps carry no zone, so nothing here depends on the session's time zone."""

import calendar
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from holdfast.functions.sql import literal


def add_months(day: date, months: int) -> date:
    """The same day of another month, or that month's last day if it is shorter."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


def to_epoch_day(day: date) -> int:
    """The number that `unix_date` gives the day."""
    return (day - date(1970, 1, 1)).days


def midnight_literal(day: date) -> str:
    return literal(datetime.combine(day, time.min))


def ceil_to_day(timestamp: str) -> str:
    """The first day whose 00:00 is not before the timestamp."""
    return f"date_add(date({timestamp} - INTERVAL '0.000001' SECOND), 1)"


def active_on(day: date) -> str:
    """Whether a subscription covers the day. Its `end_date` is the first day not covered, null while open."""
    return f"(start_date <= {literal(day)} AND (end_date IS NULL OR end_date > {literal(day)}))"


def active_between(first: date, last: date) -> str:
    """Whether a subscription touches the range, counting the day on which it ends."""
    return f"(start_date <= {literal(last)} AND (end_date IS NULL OR end_date >= {literal(first)}))"


@dataclass(frozen=True)
class Schedule:
    """Measurement dates `step_days` apart, from `first` through `last`.

    Without `last`, the schedule passes through `first` and is endless in both directions. Rows find their
    dates by arithmetic, which replaces a range join with a table of dates.
    """

    first: date
    last: date | None = None
    step_days: int = 7

    def __post_init__(self) -> None:
        if self.step_days < 1 or (self.last and self.last < self.first):
            raise ValueError(f"{self} has no dates")

    @property
    def dates(self) -> list[date]:
        if self.last is None:
            raise ValueError("An endless schedule cannot list its dates")
        offsets = range(0, (self.last - self.first).days + 1, self.step_days)
        return [self.first + timedelta(days) for days in offsets]

    def ceiling(self, day: str) -> str:
        """The first date in the schedule's rhythm on or after the day, ignoring the schedule's ends."""
        return f"date_add({day}, pmod(datediff({literal(self.first)}, {day}), {self.step_days}))"

    def next_date(self, day: str) -> str:
        """Like `ceiling`, but never before the schedule begins."""
        return (
            f"greatest({literal(self.first)}, {self.ceiling(day)})"
            if self.last
            else self.ceiling(day)
        )

    def each_date_between(self, low: str, high: str) -> str:
        """A generator of the scheduled dates from `low` through `high`; a null `high` means to the end."""
        low = self.next_date(low)
        high = f"least({literal(self.last)}, {high})"
        return f"explode(IF({low} <= {high}, sequence({low}, {high}, INTERVAL {self.step_days} DAYS), NULL))"
