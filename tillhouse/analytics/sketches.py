"""Approximate receipt statistics using bounded-size sketches."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    xxhash64,
)

from tillhouse.functions.numbers import sum_or_zero
from tillhouse.functions.periods import Month, to_period
from tillhouse.marts.trailing import explode_trailing_windows
from tillhouse.warehouse import TableSpec

DAILY_SKETCH_SPEC = TableSpec.of(
    sale_date="date", region="string", line_count="bigint", receipts="binary"
)

# 2**14 HyperLogLog registers take at most 16 KB and give a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_daily_receipt_sketches(sales: DataFrame) -> DataFrame:
    """Return the line count and a mergeable HLL sketch of receipt numbers per day and region."""
    # Hash first, because the sketch would otherwise skip empty receipt numbers.
    receipt_sketch = hll_sketch_agg(xxhash64("check_nm"), HLL_LG_CONFIG_K)
    return (
        sales.dropna(subset="sale_date")
        .groupBy("sale_date", "region")
        .agg(count("*").alias("line_count"), receipt_sketch.alias("receipts"))
    )


def estimate_trailing_receipts(
    sketches: DataFrame, months: Iterable[Month | str]
) -> DataFrame:
    """Count lines and estimate distinct receipts per region in each month's trailing window."""
    return (
        explode_trailing_windows(sketches, months)
        .groupBy(to_period("month").alias("period"), "region")
        .agg(
            F.sum("line_count").alias("line_count"),
            hll_sketch_estimate(hll_union_agg("receipts")).alias("approx_receipts"),
        )
    )


def receipt_size_quantiles(sales: DataFrame) -> DataFrame:
    """Count receipts and estimate quantiles of units per receipt, by region and channel."""
    size_quantiles = percentile_approx(
        "units", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        sales.groupBy("region", "distr_chan", "check_nm")
        .agg(sum_or_zero("quantity").alias("units"))
        .groupBy("region", "distr_chan")
        .agg(count("*").alias("receipt_count"), size_quantiles.alias("sizes"))
        .withColumns(
            {name: get("sizes", index) for index, name in enumerate(QUANTILES)}
        )
        .drop("sizes")
    )
