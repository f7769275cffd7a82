"""The reporting view: a monthly mart with dimension names and bestseller brand, name and price."""

from __future__ import annotations

from tillhouse.functions.numbers import parse_integer_expr
from tillhouse.functions.periods import Month
from tillhouse.marts.labels import VIEW_LABELS
from tillhouse.marts.stored import get_mart_name
from tillhouse.runtime.literals import sql_name
from tillhouse.warehouse import Warehouse

VIEW_NAME = "v_plan_fact"
LABELLED_VIEW_NAME = "v_plan_fact_labelled"


def build_report_sql(
    mart_relation: str, price_by_channel: bool = False, channel: str = "mart.distr_chan"
) -> str:
    """Build the view's SQL over ``mart_relation``, with ``{name}`` placeholders for dimensions.

    ``channel`` is a SQL expression for the mart's channel code, typed to match the channels table.

    All lookups are inner joins, so unmatched mart rows are dropped. Each row appears once per
    channel in which its bestseller has a price, or with ``price_by_channel`` only with the price
    for its own channel.

    Products and prices are first semi-joined to the few bestsellers, so neither table is shuffled.
    """
    channel_condition = (
        "AND price.distr_chan = mart.distr_chan" if price_by_channel else ""
    )
    return f"""
        WITH mart AS (
            SELECT *, {parse_integer_expr("bestseller")} AS material FROM {mart_relation}
        ),
        product AS (SELECT * FROM {{products}} LEFT SEMI JOIN mart USING (material)),
        price AS (SELECT * FROM {{prices}} LEFT SEMI JOIN mart USING (material, region))
        SELECT mart.region, area.txt AS region_name, mart.matdirec, mart.distr_chan,
               channel.txtsh AS channel_name, mart.pct, mart.bestseller, product.brand,
               product.txt AS bestseller_name, price.price
        FROM mart
        JOIN {{sales_regions}} AS area ON area.region = mart.region
        JOIN {{channels}} AS channel ON channel.distr_chan = {channel}
        JOIN product ON product.material = mart.material
        JOIN price ON price.material = mart.material AND price.region = mart.region {channel_condition}
    """


def publish_view(
    warehouse: Warehouse,
    month: Month | str,
    name: str = VIEW_NAME,
    price_by_channel: bool = False,
) -> None:
    """Create or replace the reporting view over a month's mart table.

    The view automatically reflects later reloads of the mart and the dimensions.
    """
    warehouse.replace_view(
        name, build_report_sql(f"{{{get_mart_name(month)}}}", price_by_channel)
    )


def publish_labelled_view(warehouse: Warehouse) -> None:
    """Expose the reporting view, whichever month it points to, with Russian column labels."""
    warehouse.replace_view(LABELLED_VIEW_NAME, build_labelled_sql(f"{{{VIEW_NAME}}}"))


def build_labelled_sql(report_relation: str) -> str:
    columns = ", ".join(
        f"{name} AS {sql_name(label)}" for name, label in VIEW_LABELS.items()
    )
    return f"SELECT {columns} FROM {report_relation}"
