"""A synthetic retail dataset small enough to verify marts by hand, plus row-building helpers."""

from __future__ import annotations

from datetime import date, datetime

from tillhouse import retail
from tillhouse.runtime.literals import create_local_df


def day(iso_date):
    return iso_date and date.fromisoformat(iso_date)


def line(
    sale_date,
    receipt_id="c",
    position="1",
    quantity=1,
    material="100",
    region="R001",
    channel="1",
):
    return (day(sale_date), region, material, channel, quantity, receipt_id, position)


def create_df(spark, rows, spec=retail.RECEIPTS):
    return create_local_df(spark, rows, spec.ddl)


SALES = [
    line("2021-05-01", "c1", "1", 13),
    line("2021-05-01", "c1", "2", 10, "200"),
    line("2021-05-20", "c2", "1", 4, "300", channel="2"),
    line("2021-05-21", "c3", "1", 99, "999"),
    line("2021-05-10", "c4", "1", 5, "200", "R002"),
    line("2021-05-10", "c4", "2", 5, "300", "R002"),
    line("2020-05-15", "c5", "1", 17, "200"),
    line("2021-02-01", "c6", "1", 2),
    line("2021-02-01", "c6", "2", 3),
    line("2021-01-31", "c7", "1", 7),
    line(None, "c8", "1", 1),
]

PLAN = [
    (day("2021-05-01"), "R001", "01", 50, "1"),
    (day("2021-05-15"), "R001", "01", 30, "1"),
    (day("2021-05-01"), "R001", "02", 10, "1"),
    (day("2021-05-01"), "R002", "01", 4, "1"),
    (day("2021-05-01"), "R003", "01", 9, "1"),
]

PRODUCTS = [
    (100, 1, 11, "A", 1, "Tea"),
    (200, 1, 22, "A", 1, "Coffee"),
    (300, 2, 33, "B", 2, "Mug"),
]

TABLES = {
    "receipt_lines": SALES,
    "plan_lines": PLAN,
    "products": PRODUCTS,
    "prices": [
        (100, "R001", "1", 50),
        (100, "R001", "2", 55),
        (200, "R001", "1", 70),
        (200, "R002", "1", 72),
    ],
    "sales_regions": [("R001", "North"), ("R002", "South"), ("R003", "East")],
    "channels": [("1", "Retail"), ("2", "Online")],
}

ROW_COUNTS = {name: len(rows) for name, rows in TABLES.items()}

MOVE_TO_MARCH_CHANGE = (1, datetime(2021, 6, 1), *line("2021-03-03", "c1"))


def create_mart_inputs(spark, sales=SALES, plan=PLAN, products=PRODUCTS):
    return (
        create_df(spark, sales),
        create_df(spark, plan, retail.PLAN),
        create_df(spark, products, retail.PRODUCTS),
    )


def populate_warehouse(warehouse, *table_names):
    """Load the named sample tables into the warehouse, or all of them if none are named."""
    for name in table_names or TABLES:
        spec = retail.TABLES[name]
        warehouse.store(
            name, spec, create_df(warehouse.spark, TABLES[name], spec).coalesce(1)
        )
    return warehouse


def write_csv(path, rows):
    """Write rows to a CSV file with a header line. Values must not require quoting."""
    records = (";".join(map(str, row)) for row in rows)
    path.write_text("\n".join(["header", *records]) + "\n", encoding="utf-8")
    return str(path)
