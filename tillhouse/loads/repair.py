"""Normalize codes in the fact tables to match the format used by their dimensions."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    length,
    lit,
    lpad,
    struct,
    translate,
    trim,
)

from tillhouse.functions.numbers import parse_integer
from tillhouse.operators.joins import join_lookup
from tillhouse.runtime.parallel import run_in_parallel
from tillhouse.runtime.scratch import materialize, scratch_scope
from tillhouse.warehouse import PART_ID, StagedLoad, Warehouse

# Maps each fact table to its numeric code column and the width to zero-pad it to.
CODE_COLUMNS = {"receipt_lines": ("material", 1), "plan_lines": ("matdirec", 2)}


def repair_codes(warehouse: Warehouse) -> dict[str, int]:
    """Normalize codes in both fact tables so variants group together; return changed row counts.

    An unknown region is trimmed and uppercased (ASCII only) if the result is a known region.
    Integer codes are rewritten in canonical decimal form. Only partitions with changes are
    rewritten, and both tables are staged before either is published. This operation is idempotent.
    """
    known_regions = warehouse.table("sales_regions").read().select("region").distinct()

    def stage_repair(name: str) -> tuple[int, StagedLoad]:
        table, (code_col, width) = warehouse.table(name), CODE_COLUMNS[name]
        version = table.version
        fixes = _find_region_fixes(table.read(), known_regions)
        repaired_cols = {
            "region": coalesce("fixed", "region"),
            code_col: _normalize_integer_code(code_col, width),
        }
        is_changed = ~struct(*repaired_cols.values()).eqNullSafe(struct(*repaired_cols))
        codes_df = table.read_placed().select(PART_ID, *repaired_cols)
        changed_df = join_lookup(codes_df, fixes, ["region"], "left").where(is_changed)
        partition_counts = dict(changed_df.groupBy(PART_ID).count().collect())
        repaired_df = join_lookup(
            table.read(partition_counts), fixes, ["region"], "left"
        ).withColumns(repaired_cols)
        load = table.stage_overwrite(
            repaired_df.select(*table.spec.names),
            list(partition_counts),
            based_on=version,
        )
        return sum(partition_counts.values()), load

    with scratch_scope(warehouse.spark):
        staged = run_in_parallel(warehouse.spark, stage_repair, CODE_COLUMNS)
    for _, load in staged.values():
        load.publish()
    return {name: changed_count for name, (changed_count, _) in staged.items()}


def _find_region_fixes(fact_df: DataFrame, known_regions: DataFrame) -> DataFrame:
    """Map each unknown ``region`` to its normalized form, ``fixed``, if that is a known region."""
    normalized = translate(
        trim("region"), string.ascii_lowercase, string.ascii_uppercase
    )
    unmatched = (
        fact_df.select("region").distinct().join(known_regions, "region", "left_anti")
    )
    fixes = unmatched.withColumn("fixed", normalized).join(
        known_regions.toDF("fixed"), "fixed", "left_semi"
    )
    return materialize(fixes, "region_fixes")


def _normalize_integer_code(code_col: str, width: int) -> Column:
    value = parse_integer(code_col).cast("string")
    return coalesce(
        lpad(value, greatest(length(value), lit(width)), "0"), col(code_col)
    )
