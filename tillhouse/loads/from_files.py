"""Load delivered CSV files into warehouse tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from tillhouse.audit.log import AuditLog, Step
from tillhouse.functions.numbers import null_to_zero
from tillhouse.operators.joins import join_lookup
from tillhouse.runtime.parallel import run_in_parallel
from tillhouse.runtime.scratch import materialize, scratch_scope
from tillhouse.runtime.tally import RowCountObserver
from tillhouse.sources.csv_files import CsvFiles, read_lines
from tillhouse.sources.csv_records import (
    get_invalid_records,
    parse_lines,
    list_rejection_reasons,
    filter_valid_records,
)
from tillhouse.warehouse import LoadRefused, StagedLoad, Table, TableSpec

# A file with at least this many invalid lines is rejected.
REJECT_LIMIT = 10

Delivery = TypeVar("Delivery")

logger = logging.getLogger(__name__)


def overwrite_from_csv(
    table: Table, files: CsvFiles, spec: TableSpec | None = None
) -> int:
    """Overwrite a table with the records in CSV files and return the row count.

    Any invalid record fails the whole load with ``LoadRefused``, which reports counts by reason.
    The files are parsed with the table's schema, or with a stricter ``spec`` of the same columns.
    """
    return stage_csv(table, files, spec).publish()


def overwrite_from_deliveries(
    table: Table, deliveries: Mapping[Delivery, CsvFiles], spec: TableSpec | None = None
) -> dict[Delivery, int | LoadRefused]:
    """Apply full-snapshot deliveries in key order, skipping any that are rejected.

    Returns each delivery's row count or rejection error, and records it in the audit log.
    Deliveries are independent, so they are staged in parallel and then published sequentially.
    """
    audit_log = AuditLog(table.warehouse)
    steps = {
        delivery: Step(f"load delivery {delivery}", f"{table.name} reload {delivery}")
        for delivery in sorted(deliveries)
    }

    def stage_delivery(delivery: Delivery) -> StagedLoad | LoadRefused:
        try:
            with audit_log.noting_failure([steps[delivery]]):
                return stage_csv(table, deliveries[delivery], spec)
        except LoadRefused as error:
            logger.info(
                "delivery %s for %s was refused: %s", delivery, table.name, error
            )
            return error

    with audit_log.starting(steps.values()):
        results = run_in_parallel(table.spark, stage_delivery, steps)
    valid_deliveries = [
        delivery for delivery in steps if isinstance(results[delivery], StagedLoad)
    ]
    with audit_log.noting_failure([steps[delivery] for delivery in valid_deliveries]):
        row_counts = {
            delivery: results[delivery].publish() for delivery in valid_deliveries
        }
    audit_log.finished(
        {steps[delivery]: count for delivery, count in row_counts.items()}
    )
    return results | row_counts


def append_conforming_lines(
    table: Table, lines: DataFrame, header: bool = True
) -> DataFrame:
    """Append the lines that match the table's column types and widths, and return the rejects."""
    spec = table.spec
    parsed = materialize(parse_lines(lines, spec, header), "parsed")
    table.append(filter_valid_records(parsed).select(*spec.names))
    return get_invalid_records(parsed)


def append_within_reject_limit(
    table: Table,
    path: str,
    limit: int = REJECT_LIMIT,
    header: bool = True,
    **control_totals: str,
) -> DataFrame:
    """Append the valid lines of every file that has fewer than ``limit`` invalid lines.

    Returns one row per file with ``good_rows``, ``rejected_rows``, ``accepted`` and
    ``loaded_rows``. Each extra keyword argument adds a control total over the loaded rows, such as
    ``loaded_price_sum="price"``.
    """
    spec = table.spec
    # Headers count as neither valid nor invalid, but are kept so header-only files are reported.
    is_record = col("line_no") > (1 if header else 0)
    parsed = read_lines(table.spark, path, spec)
    is_valid = when(is_record, col("reason").isNull())
    is_accepted = col("rejected_rows") < limit
    report = materialize(
        parsed.groupBy("file_name")
        .agg(
            count_if(is_valid).alias("good_rows"),
            count_if(~is_valid).alias("rejected_rows"),
            *(
                F.sum(when(is_valid, col(column))).alias(name)
                for name, column in control_totals.items()
            ),
        )
        .select(
            "file_name",
            "good_rows",
            "rejected_rows",
            is_accepted.alias("accepted"),
            null_to_zero(when(is_accepted, col("good_rows"))).alias("loaded_rows"),
            *(
                null_to_zero(when(is_accepted, col(name))).alias(name)
                for name in control_totals
            ),
        ),
        "file_report",
    )
    rejected_files = report.where("NOT accepted").select("file_name")
    accepted_rows = join_lookup(
        parsed.where(is_valid), rejected_files, ["file_name"], "left_anti"
    )
    table.append(accepted_rows.select(*spec.names))
    return report


def stage_csv(
    table: Table, files: CsvFiles, spec: TableSpec | None = None
) -> StagedLoad:
    """Validate and stage a load like :func:`overwrite_from_csv`, for the caller to publish."""
    spec = spec or table.spec
    observer = RowCountObserver(
        {reason: f"reason = '{reason}'" for reason in list_rejection_reasons(spec)}
    )

    def raise_on_invalid_records() -> None:
        if reject_counts := {
            reason: count for reason, count in observer.counts().items() if count
        }:
            raise LoadRefused(reject_counts)

    with scratch_scope(table.spark):
        parsed = files.parse(table.spark, spec).select(*spec.names, "reason")
        records = filter_valid_records(observer.watch(parsed)).drop("reason")
        return table.stage_overwrite(records, verify=raise_on_invalid_records)
