"""A retail data warehouse on Spark: validated loads, partitioned tables, marts and an audit log."""

from tillhouse.functions.periods import Month
from tillhouse.runtime.session import build_session
from tillhouse.warehouse import (
    ConcurrentChange,
    LoadRefused,
    Table,
    TableSpec,
    Warehouse,
)

__all__ = [
    "ConcurrentChange",
    "LoadRefused",
    "Month",
    "Table",
    "TableSpec",
    "Warehouse",
    "build_session",
]
