"""Calendar month utilities and date predicates that push down to Parquet and JDBC scans."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_format, lit, trunc

PERIOD_FORMAT = "yyyyMM"
PERIOD_PATTERN = "(?!0000)[0-9]{4}(0[1-9]|1[0-2])"


@dataclass(frozen=True, order=True)
class Month:
    """A calendar month. Its string form is the ``yyyyMM`` period, such as ``202105``."""

    year: int
    number: int

    @classmethod
    def of(cls, value: Month | date | str) -> Month:
        """Convert a date or a ``yyyyMM`` period string to a month."""
        if isinstance(value, Month):
            return value
        if isinstance(value, date):
            return cls(value.year, value.month)
        if not isinstance(value, str) or not re.fullmatch(PERIOD_PATTERN, value):
            raise ValueError(
                f"a month must be written as {PERIOD_FORMAT}, not {value!r}"
            )
        return cls(int(value[:4]), int(value[4:]))

    def __str__(self) -> str:
        return f"{self.year:04d}{self.number:02d}"

    def shift(self, months: int) -> Month:
        year, month_index = divmod(self.year * 12 + self.number - 1 + months, 12)
        return Month(year, month_index + 1)

    @property
    def start(self) -> date:
        return date(self.year, self.number, 1)

    @property
    def end(self) -> date:
        """The exclusive end date, which is the first day of the next month."""
        return self.shift(1).start


def month_range(start: Month | date | str, end: Month | date | str) -> list[Month]:
    """Return the months from the ``start`` month (inclusive) to the ``end`` month (exclusive)."""
    start_month = Month.of(start)
    end_month = Month.of(end)
    n_months = (
        (end_month.year - start_month.year) * 12 + end_month.number - start_month.number
    )
    return [start_month.shift(offset) for offset in range(n_months)]


def months_in_year(year: int) -> list[Month]:
    return [Month(year, number) for number in range(1, 13)]


def distinct_months(months: Iterable[Month | date | str]) -> list[Month]:
    """Return the given months, deduplicated and sorted."""
    return sorted({Month.of(month) for month in months})


def to_period(date_col: Column | str) -> Column:
    return date_format(date_col, PERIOD_FORMAT)


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first of its month, a cheaper grouping key than the period string."""
    return trunc(date_col, "month")


def find_months_with_data(df: DataFrame, column: str, min_days: int = 1) -> list[Month]:
    """Return the sorted months that have rows on at least ``min_days`` distinct dates.

    Dates in the year 9999 are sentinel values for "never" and are ignored.
    """
    dates_df = df.select(column).where(F.year(column).between(1, 9998)).distinct()
    months_df = dates_df.groupBy(month_start(column).alias("month")).count()
    return distinct_months(
        row.month for row in months_df.where(col("count") >= min_days).collect()
    )


def in_range(column: str, start: date, end: date) -> Column:
    """Build a predicate for dates from ``start`` (inclusive) to ``end`` (exclusive)."""
    date_col = col(column)
    return (date_col >= start) & (date_col < end)


def in_year(column: str, year: int) -> Column:
    return in_range(column, date(year, 1, 1), date(year + 1, 1, 1))


def in_months(column: str, months: Iterable[Month | date | str]) -> Column:
    """Build a predicate for dates in the given months, merging consecutive months into ranges."""
    date_ranges: list[list[date]] = []
    for month in distinct_months(months):
        if date_ranges and date_ranges[-1][1] == month.start:
            date_ranges[-1][1] = month.end
        else:
            date_ranges.append([month.start, month.end])
    condition = lit(False)
    for start, end in date_ranges:
        condition = condition | in_range(column, start, end)
    return condition
