"""Partitioning strategies that route a table's rows to named partitions."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace
from datetime import date
from itertools import pairwise

from tillhouse.functions.periods import PERIOD_FORMAT, Month
from tillhouse.runtime.literals import sql_name, sql_value
from tillhouse.warehouse.names import PART_ID, validate_partition_names

DEFAULT_PARTITION = "default"

Bound = date | int


@dataclass(frozen=True)
class Range:
    """A partition for values from ``start`` (inclusive) to ``end`` (exclusive)."""

    name: str
    start: Bound
    end: Bound

    def __post_init__(self):
        if self.start >= self.end:
            raise ValueError(f"the range of partition {self.name} is empty")

    @classmethod
    def of_month(cls, month: Month | date | str) -> Range:
        month = Month.of(month)
        return cls(str(month), month.start, month.end)

    def holds_sql(self, column: str) -> str:
        column_sql = sql_name(column)
        return f"{column_sql} >= {sql_value(self.start)} AND {column_sql} < {sql_value(self.end)}"


@dataclass(frozen=True)
class ValueList:
    """A partition for an explicit list of values."""

    name: str
    values: tuple[date | int | str, ...]

    def holds_sql(self, column: str) -> str:
        return f"{sql_name(column)} IN ({', '.join(map(sql_value, self.values))})"


@dataclass(frozen=True)
class DeclaredPartitioning:
    """A fixed set of partitions. Unmatched values and nulls go to ``default``, or are rejected."""

    column: str
    partitions: tuple[Range, ...] | tuple[ValueList, ...]
    default: str | None = DEFAULT_PARTITION

    def __post_init__(self):
        if not self.partitions:
            raise ValueError("declare at least one partition")
        validate_partition_names(self.names)

    @property
    def names(self) -> list[str]:
        declared_names = [partition.name for partition in self.partitions]
        return [*declared_names, self.default] if self.default else declared_names

    def route_sql(self) -> str:
        """Return a SQL expression for a row's partition name, which is null if none matches."""
        cases = " ".join(
            f"WHEN {partition.holds_sql(self.column)} THEN {sql_value(partition.name)}"
            for partition in self.partitions
        )
        return f"CASE {cases} ELSE {sql_value(self.default) if self.default else 'NULL'} END"


class ListPartitioning(DeclaredPartitioning):
    """Partitioning by explicit lists of values."""

    def __post_init__(self):
        super().__post_init__()
        values = [value for partition in self.partitions for value in partition.values]
        if len(set(values)) < len(values):
            raise ValueError("a value is listed more than once")


class RangePartitioning(DeclaredPartitioning):
    """Partitioning by non-overlapping date or integer ranges."""

    def __post_init__(self):
        super().__post_init__()
        for lower, upper in pairwise(self._in_order()):
            if upper.start < lower.end:
                raise ValueError(
                    f"partition {upper.name} overlaps partition {lower.name}"
                )

    @classmethod
    def monthly(
        cls,
        column: str,
        months: Iterable[Month],
        default: str | None = DEFAULT_PARTITION,
    ) -> RangePartitioning:
        """Create one partition per month, named by its period."""
        return cls(column, tuple(map(Range.of_month, months)), default)

    @classmethod
    def stepped(
        cls,
        column: str,
        start: int,
        end: int,
        step: int,
        default: str | None = DEFAULT_PARTITION,
    ) -> RangePartitioning:
        """Create equal-width integer ranges, each named by its lower bound."""
        lower_bounds = range(start, end, step)
        ranges = tuple(
            Range(str(lower), lower, min(lower + step, end)) for lower in lower_bounds
        )
        return cls(column, ranges, default)

    @property
    def is_by_date(self) -> bool:
        return isinstance(self.partitions[0].start, date)

    def with_ranges(self, new_ranges: Iterable[Range]) -> RangePartitioning:
        return replace(self, partitions=(*self.partitions, *new_ranges))

    def names_covering(self, start: Bound, end: Bound) -> list[str]:
        """Return the names of the partitions that can contain a value in ``[start, end)``."""
        names, covered_to = [], start
        for partition in self._in_order():
            if partition.start < end and start < partition.end:
                names.append(partition.name)
                if partition.start <= covered_to:
                    covered_to = partition.end
        return [*names, self.default] if covered_to < end and self.default else names

    def covering_sql(self, first: str, last: str) -> str:
        """Return :meth:`names_covering` as a predicate on ``part_id``, for inclusive SQL bounds.

        Any undeclared partition name is treated as the default, so the predicate stays correct
        after more ranges are split out of the default partition.
        """
        cases, merged_ranges = "", []
        for partition in self._in_order():
            start, end = sql_value(partition.start), sql_value(partition.end)
            cases += f" WHEN {sql_value(partition.name)} THEN {first} < {end} AND {last} >= {start}"
            merged_ranges.append(
                (
                    (
                        merged_ranges.pop()[0]
                        if merged_ranges and merged_ranges[-1][1] == start
                        else start
                    ),
                    end,
                )
            )
        fully_covered = " OR ".join(
            f"{first} >= {start} AND {last} < {end}" for start, end in merged_ranges
        )
        return f"CASE {PART_ID}{cases} ELSE NOT ({fully_covered}) END"

    def _in_order(self) -> list[Range]:
        return sorted(self.partitions, key=lambda partition: partition.start)


@dataclass(frozen=True)
class CalendarPartitioning:
    """Dynamic partitioning by month or day, for tables without a known date range."""

    column: str
    pattern: str = PERIOD_FORMAT
    default: str = DEFAULT_PARTITION

    def route_sql(self) -> str:
        formatted_date = f"date_format(CAST({sql_name(self.column)} AS DATE), {sql_value(self.pattern)})"
        return f"coalesce({formatted_date}, {sql_value(self.default)})"


Partitioning = RangePartitioning | ListPartitioning | CalendarPartitioning
