"""Table specifications: schema, constraints and storage layout."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
)

from tillhouse.runtime.literals import sql_name
from tillhouse.warehouse.names import PART_ID, SEGMENT
from tillhouse.warehouse.partitioning import Partitioning


@dataclass(frozen=True)
class Field:
    """A column definition.

    ``data_type`` is a Spark type such as ``bigint``, ``width`` is the maximum string length in
    characters, and ``default`` is a SQL expression used when a load omits the column.
    """

    name: str
    data_type: str
    required: bool = False
    width: int | None = None
    default: str | None = None


@dataclass(frozen=True)
class Distribution:
    """Distributes rows across segments by a hash of ``key``, or round-robin if there is no key.

    A segment is a separately readable folder that any number of tasks can write to, so
    distributing rows needs no shuffle and a hot key causes no task skew.
    """

    segments: int
    key: tuple[str, ...] = ()

    def __post_init__(self):
        if self.segments < 1:
            raise ValueError("a distribution needs at least one segment")

    def segment(self) -> Column:
        """Return an expression for each row's segment number."""
        if self.key:
            return pmod(F.hash(*map(sql_name, self.key)), lit(self.segments))
        # Round-robin within each task, offset by partition ID to stagger the starting segments.
        row_in_task = monotonically_increasing_id().bitwiseAND(2**33 - 1)
        return pmod(row_in_task + spark_partition_id(), lit(self.segments)).cast("int")


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, constraints and storage layout.

    ``checks`` are SQL predicates that must not evaluate to false for any row. ``sort_key`` sets
    the sort order of the data files, ascending with nulls last.

    ``buckets`` is the number of Spark buckets, hashed on the primary key. When the table is read
    through the catalog, joins and aggregations on that key do not shuffle it. Each task reads a
    whole bucket, so bucketing is limited to a unique key to avoid skew from hot keys.
    """

    fields: tuple[Field, ...]
    partitioning: Partitioning | None = None
    distribution: Distribution | None = None
    sort_key: tuple[str, ...] = ()
    primary_key: tuple[str, ...] = ()
    checks: tuple[str, ...] = ()
    compression: str = "zstd"
    buckets: int | None = None

    def __post_init__(self):
        columns = [*self.names, *self.placement_columns]
        if len(set(columns)) < len(columns):
            raise ValueError(f"a column name is used twice in {', '.join(columns)}")
        if self.buckets and (
            not self.primary_key or self.sort_key or self.distribution
        ):
            raise ValueError(
                "buckets need a primary key, and no sort key or distribution"
            )
        referenced_columns = {*self.sort_key, *self.primary_key}
        if self.partitioning:
            referenced_columns.add(self.partitioning.column)
        if self.distribution:
            referenced_columns.update(self.distribution.key)
        if unknown_columns := referenced_columns.difference(self.names):
            raise ValueError(
                f"undeclared columns: {', '.join(sorted(unknown_columns))}"
            )

    @classmethod
    def of(cls, **data_types: str) -> TableSpec:
        """Create a spec of nullable columns, such as ``TableSpec.of(region="string")``."""
        return cls(
            tuple(Field(name, data_type) for name, data_type in data_types.items())
        )

    def having(self, **changes) -> TableSpec:
        """Return a copy with the given attributes replaced."""
        return replace(self, **changes)

    def columns(self, *names: str) -> TableSpec:
        """Return a spec of the given columns, in order, without table constraints or layout."""
        fields = {field.name: field for field in self.fields}
        return TableSpec(tuple(fields[name] for name in names))

    def with_fields(self, *new_fields: Field) -> TableSpec:
        return replace(self, fields=(*self.fields, *new_fields))

    def with_widths(self, **widths: int) -> TableSpec:
        updated_fields = (
            replace(f, width=widths.get(f.name, f.width)) for f in self.fields
        )
        return replace(self, fields=tuple(updated_fields))

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def required_names(self) -> list[str]:
        return [f.name for f in self.fields if f.required or f.name in self.primary_key]

    @property
    def placement_columns(self) -> dict[str, str]:
        """Names and types of the partition and segment columns in the storage layout."""
        columns = {}
        if self.partitioning:
            columns[PART_ID] = "string"
        if self.distribution:
            columns[SEGMENT] = "int"
        return columns

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{sql_name(field.name)} {field.data_type}" for field in self.fields
        )

    @property
    def stored_ddl(self) -> str:
        column_defs = (
            f"{name} {data_type}" for name, data_type in self.placement_columns.items()
        )
        return ", ".join([self.ddl, *column_defs])
