"""Serving tables: copies of a monthly mart optimized for dashboards."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillhouse import retail
from tillhouse.functions.numbers import parse_integer_expr
from tillhouse.functions.periods import Month
from tillhouse.marts.labels import MART_LABELS
from tillhouse.marts.plan_fact import PLAN_FACT
from tillhouse.marts.stored import get_mart_name
from tillhouse.marts.view import (
    LABELLED_VIEW_NAME,
    build_labelled_sql,
    build_report_sql,
)
from tillhouse.sources.federation import build_view_sql, cast_to_schema
from tillhouse.sources.remote import RemoteTable
from tillhouse.warehouse import SEGMENT, Distribution, Table, TableSpec, Warehouse

SERVING_TABLE = "serving_plan_fact"

SERVING_TYPES = TableSpec.of(
    region="string",
    matdirec="string",
    distr_chan="string",
    plan_qty="int",
    fact_qty="int",
    pct="int",
    bestseller="string",
)

SERVING = TableSpec.of(
    **{MART_LABELS[field.name]: field.data_type for field in SERVING_TYPES.fields}
).having(sort_key=(MART_LABELS["region"],))


def write_serving_table(mart: Table, name: str = SERVING_TABLE) -> Table:
    """Overwrite the serving table with a mart, sorted by region and with Russian column labels.

    Numeric columns are cast to 32-bit integers. The percentage is truncated, and values that
    overflow become null.
    """
    return mart.warehouse.store(
        name, SERVING, cast_to_schema(mart.read(), SERVING_TYPES)
    )


def publish_remote_mart(
    warehouse: Warehouse,
    get_remote_table: Callable[[str], RemoteTable],
    month: Month | str,
) -> int:
    """Publish a remote warehouse's mart for dashboards and return the number of rows copied.

    ``get_remote_table`` resolves remote tables by name. The month's mart and the dimensions become
    views of the same names in ``warehouse``. The mart is also copied as in
    :func:`write_serving_table`, and the labelled reporting view joins that copy to the live
    dimensions on each read.
    """
    mart_name = get_mart_name(month)
    for name, spec in {mart_name: SERVING_TYPES, **retail.DASHBOARD_DIMENSIONS}.items():
        warehouse.replace_view(
            name, build_view_sql(warehouse.spark, get_remote_table(name), spec)
        )

    staged_write = warehouse.create_table(SERVING_TABLE, SERVING).stage_overwrite(
        warehouse.read_view(mart_name)
    )
    if staged_write.row_count != (
        expected_count := warehouse.read_view(mart_name).count()
    ):
        raise RuntimeError(
            f"{staged_write.row_count} rows were copied but {mart_name} holds {expected_count}"
        )
    staged_write.publish()

    aliased_relation = f"{{{SERVING_TABLE}}} AS plain({', '.join(SERVING_TYPES.names)})"
    report_sql = build_report_sql(
        aliased_relation, channel=parse_integer_expr("mart.distr_chan", "int")
    )
    warehouse.replace_view(LABELLED_VIEW_NAME, build_labelled_sql(f"({report_sql})"))
    return staged_write.row_count


def read_serving_table(table: Table) -> DataFrame:
    """Read a serving table with its labels mapped back to the internal column names."""
    return table.read().toDF(*SERVING_TYPES.names)


def write_sharded_table(
    mart: Table, shards: int = 4, name: str = "sharded_plan_fact"
) -> Table:
    """Overwrite the sharded table with a mart and verify that the row counts match.

    Rows are sharded by a hash of their key, so placement is deterministic across runs and retries.
    """
    spec = PLAN_FACT.having(
        distribution=Distribution(shards, ("region", "matdirec", "distr_chan"))
    )
    mart_df = mart.read()
    sharded_table = mart.warehouse.create_table(name, spec)
    sharded_table.overwrite(mart_df, spec=spec)
    actual_count = sharded_table.count()
    expected_count = mart_df.count()
    if actual_count != expected_count:
        raise RuntimeError(
            f"{name} holds {actual_count} rows but {mart.name} holds {expected_count}"
        )
    return sharded_table


def read_shards(table: Table) -> DataFrame:
    """Read all shards as one table. Filtering on ``shard`` prunes the scan to that directory."""
    return table.read_placed().withColumnRenamed(SEGMENT, "shard")
