"""Table schemas for the retail warehouse and its source feeds.

A ``material`` is a product number, ``matdirec`` a product direction (product line), ``distr_chan``
a sales channel and a "check" a receipt. Column order matters because loads map columns by position.
"""

from __future__ import annotations

from collections.abc import Iterable

from tillhouse.functions.periods import Month, months_in_year
from tillhouse.warehouse import (
    Field,
    ListPartitioning,
    RangePartitioning,
    TableSpec,
    ValueList,
)

# Default year for the fact tables' monthly partitions. A warehouse can declare other months.
YEAR = 2021

RECEIPT_KEY = ("check_nm", "check_pos")

RECEIPTS = TableSpec(
    (
        Field("sale_date", "date"),
        Field("region", "string"),
        Field("material", "string"),
        Field("distr_chan", "string"),
        Field("quantity", "int"),
        Field("check_nm", "string", required=True),
        Field("check_pos", "string", required=True),
    ),
    RangePartitioning.monthly("sale_date", months_in_year(YEAR)),
)

PLAN = TableSpec.of(
    plan_date="date",
    region="string",
    matdirec="string",
    quantity="int",
    distr_chan="string",
).having(partitioning=RangePartitioning.monthly("plan_date", months_in_year(YEAR)))

PRODUCTS = TableSpec.of(
    material="bigint",
    asgrp="int",
    brand="int",
    matcateg="string",
    matdirec="int",
    txt="string",
)

PRICES = TableSpec(
    (
        Field("material", "bigint", required=True),
        Field("region", "string", required=True),
        Field("distr_chan", "string", required=True),
        Field("price", "int"),
    ),
    # These four regions each have a dedicated partition of the price list.
    ListPartitioning(
        "region",
        (
            ValueList("m", ("R001",)),
            ValueList("sp", ("R002",)),
            ValueList("s", ("R003",)),
            ValueList("k", ("R004",)),
        ),
        default="other",
    ),
)

REGIONS = TableSpec.of(region="string", txt="string")

CHANNELS = TableSpec.of(distr_chan="string", txtsh="string")

FACTS = {"receipt_lines": RECEIPTS, "plan_lines": PLAN}

DIMENSIONS = {
    "sales_regions": REGIONS,
    "channels": CHANNELS,
    "prices": PRICES,
    "products": PRODUCTS,
}

TABLES = FACTS | DIMENSIONS

# Dashboards use the stored dimension schemas, except that channel codes are integers.
DASHBOARD_DIMENSIONS = DIMENSIONS | {
    "channels": TableSpec.of(distr_chan="int", txtsh="string")
}

# Stored strings have no length limit, but codes in supplier files must fit these widths.
DELIVERED_PRODUCTS = PRODUCTS.with_widths(matcateg=4)
DELIVERED_PRICES = PRICES.with_widths(region=4, distr_chan=1)

# Change feed of new and corrected receipt lines. A higher change_id is more recent.
RECEIPT_CHANGES = TableSpec.of(
    change_id="bigint",
    arrived_at="timestamp_ntz",
    **{field.name: field.data_type for field in RECEIPTS.fields},
)

# Delivered files, one row per line. Line 1 of a file is its header.
DELIVERED_LINES = TableSpec.of(
    file_name="string", delivered_on="date", line_no="int", raw_line="string"
)

AUDIT_LOG = TableSpec(
    (
        Field("log_id", "bigint", required=True),
        Field(
            "log_timestamp", "timestamp_ntz", required=True, default="localtimestamp()"
        ),
        Field("log_type", "string", required=True),
        Field("log_msg", "string", required=True),
        Field("log_location", "string", required=True),
        Field("is_error", "boolean"),
        Field("log_user", "string", default="current_user()"),
    )
)

# Calls to the log writer that have not been validated yet.
LOG_CALLS = TableSpec.of(
    call_id="bigint",
    called_at="timestamp_ntz",
    log_type="string",
    log_msg="string",
    log_location="string",
    caller="string",
)


def build_table_specs(months: Iterable[Month]) -> dict[str, TableSpec]:
    """Return all table specs, with facts partitioned by ``months`` plus a default partition."""
    months = list(months)
    return DIMENSIONS | {
        name: spec.having(
            partitioning=RangePartitioning.monthly(spec.partitioning.column, months)
        )
        for name, spec in FACTS.items()
    }
