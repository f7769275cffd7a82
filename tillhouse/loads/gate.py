"""Data quality validation for receipt lines: append valid rows and quarantine the rest."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit, when

from tillhouse import retail
from tillhouse.audit.log import AuditLog, Step
from tillhouse.marts.products import find_unlisted_codes
from tillhouse.operators.joins import with_match_flag
from tillhouse.runtime.scratch import materialize, scratch_scope
from tillhouse.warehouse import BatchId, Field, Table, TableSpec

QUARANTINE = TableSpec(
    (*retail.RECEIPTS.fields, Field("reasons", "string", required=True))
)

PLACEHOLDER_NAME = "(not listed yet)"


class ValidationCounts(NamedTuple):
    appended: int
    quarantined: int


def with_rejection_reasons(
    lines: DataFrame, regions: DataFrame, channels: DataFrame, products: DataFrame
) -> DataFrame:
    """Add a ``reasons`` column: the failed rules, comma-separated, or an empty string if none.

    The product dimension may be large, but few codes are missing from it. Those codes are computed
    first so that they can usually be broadcast, which avoids shuffling the receipt lines.
    """
    unknown_codes = materialize(
        find_unlisted_codes(lines, products).select("material"), "unlisted"
    )
    flagged = with_match_flag(lines, regions.select("region"), "has_region")
    flagged = with_match_flag(flagged, channels.select("distr_chan"), "has_channel")
    flagged = with_match_flag(flagged, unknown_codes, "is_unlisted")
    rules = {
        "no_date": col("sale_date").isNull(),
        "no_quantity": col("quantity").isNull(),
        "unknown_region": ~col("has_region"),
        "unknown_channel": ~col("has_channel"),
        "unknown_product": col("material").isNull() | col("is_unlisted"),
    }
    reasons = concat_ws(
        ",", *(when(is_violated, name) for name, is_violated in rules.items())
    )
    return flagged.select(*lines.columns, reasons.alias("reasons"))


def validate_and_append(
    receipts: Table,
    quarantine: Table,
    lines: DataFrame,
    regions: DataFrame,
    channels: DataFrame,
    products: DataFrame,
    batch: BatchId,
) -> ValidationCounts:
    """Append valid lines to ``receipts`` and invalid lines to ``quarantine``, and log both counts.

    If only one append succeeds, retrying with the same ``batch`` completes the other.
    """
    is_valid = col("reasons") == ""
    append_step = Step("append sound lines", f"{receipts.name} gate")
    quarantine_step = Step("quarantine other lines", f"{quarantine.name} gate")
    with scratch_scope(receipts.spark):
        validated = with_rejection_reasons(lines, regions, channels, products)
        counts = AuditLog(receipts.warehouse).run_steps(
            {
                append_step: lambda: receipts.append_once(
                    validated.where(is_valid).drop("reasons"), batch
                ),
                quarantine_step: lambda: quarantine.append_once(
                    validated.where(~is_valid), batch
                ),
            }
        )
    return ValidationCounts(counts[append_step], counts[quarantine_step])


def append_placeholder_products(products: Table, lines: DataFrame) -> int:
    """Append a placeholder for each sold product missing from the dimension; return the count.

    Lines for these late-arriving products then pass validation and are not dropped by joins. The
    next full product load replaces the placeholders. This operation is idempotent.
    """
    version = products.version
    missing = (
        find_unlisted_codes(lines, products.read())
        .select("product")
        .dropna()
        .distinct()
    )
    placeholders = missing.withColumn("txt", lit(PLACEHOLDER_NAME))
    return products.append(placeholders, ["material", "txt"], based_on=version)
