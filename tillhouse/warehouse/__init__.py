"""Parquet tables with declared schemas, whose loads are validated before they are published."""

from tillhouse.warehouse.errors import ConcurrentChange, LoadRefused
from tillhouse.warehouse.names import PART_ID, SEGMENT
from tillhouse.warehouse.partitioning import (
    DEFAULT_PARTITION,
    CalendarPartitioning,
    ListPartitioning,
    Range,
    RangePartitioning,
    ValueList,
)
from tillhouse.warehouse.spec import Distribution, Field, TableSpec
from tillhouse.warehouse.table import BatchId, StagedLoad, Table
from tillhouse.warehouse.warehouse import Warehouse

__all__ = [
    "DEFAULT_PARTITION",
    "PART_ID",
    "SEGMENT",
    "BatchId",
    "CalendarPartitioning",
    "ConcurrentChange",
    "Distribution",
    "Field",
    "ListPartitioning",
    "LoadRefused",
    "Range",
    "RangePartitioning",
    "StagedLoad",
    "Table",
    "TableSpec",
    "ValueList",
    "Warehouse",
]
