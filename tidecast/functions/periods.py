"""Date ranges derived from a job's as-of date.

Jobs use these Python classes so that the bounds are pushed down to scans as literals. ``operators.splits`` derives
the same dates as columns, for tables in which every row has its own as-of date.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from tidecast.functions.sql import literal

ONE_DAY = timedelta(days=1)
MONTHS_PER_UNIT = {"year": 12, "month": 1}
MAX_SPLIT_MONTHS = 120
# The longest lag is twelve months, and its percent change needs the month before that.
WARMUP_MONTHS = 13


def first_of_month(day: date, month_offset: int = 0) -> date:
    """Return the first day of the month that is ``month_offset`` months after the month of ``day``."""
    year, month = divmod(12 * day.year + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)


def length_in_months(value: int, unit: str) -> int:
    if unit not in MONTHS_PER_UNIT:
        raise ValueError(f"unit must be one of {sorted(MONTHS_PER_UNIT)}, not {unit!r}")
    if not 1 <= value <= MAX_SPLIT_MONTHS:
        raise ValueError(
            f"a split lasts from 1 to {MAX_SPLIT_MONTHS} {unit}s, not {value}"
        )
    return value * MONTHS_PER_UNIT[unit]


@dataclass(frozen=True)
class DateRange:
    """A date range from ``start`` to ``end``, inclusive."""

    start: date
    end: date

    def covers(self, column: str = "trade_date") -> str:
        return f"{column} BETWEEN {literal(self.start)} AND {literal(self.end)}"

    def without_last_day(self) -> DateRange:
        return DateRange(self.start, self.end - ONE_DAY)

    @property
    def months(self) -> int:
        return (
            12 * (self.end.year - self.start.year)
            + self.end.month
            - self.start.month
            + 1
        )


@dataclass(frozen=True)
class SplitCalendar:
    """Month-aligned train and test ranges, and the wider scan range needed to compute their lags and labels."""

    train: DateRange
    test: DateRange
    scan: DateRange

    @classmethod
    def as_of(
        cls,
        day: date,
        train: tuple[int, str] = (3, "year"),
        test: tuple[int, str] = (4, "month"),
        delay_one_month: bool = True,
        warmup_months: int = WARMUP_MONTHS,
    ) -> SplitCalendar:
        """Build the split calendar for an as-of date.

        ``delay_one_month`` excludes the last complete month from the test range, as its label is not known yet.
        """
        test_end_exclusive = first_of_month(day, -1 if delay_one_month else 0)
        test_start = first_of_month(test_end_exclusive, -length_in_months(*test))
        train_start = first_of_month(test_start, -length_in_months(*train))
        return cls(
            train=DateRange(train_start, test_start - ONE_DAY),
            test=DateRange(test_start, test_end_exclusive - ONE_DAY),
            scan=DateRange(
                first_of_month(train_start, -warmup_months),
                first_of_month(test_end_exclusive, 1) - ONE_DAY,
            ),
        )

    @property
    def train_and_test(self) -> DateRange:
        return DateRange(self.train.start, self.test.end)


def get_refresh_range(
    as_of: date, start: date | None = None, end: date | None = None
) -> DateRange:
    """Return the date range to reload: the first of last month through yesterday, unless both bounds are given."""
    if start is None or end is None:
        return DateRange(first_of_month(as_of, -1), as_of - ONE_DAY)
    if start > end:
        raise ValueError(f"the refresh range starts on {start}, after its end {end}")
    return DateRange(start, end)
