"""The command line: one warehouse job per call, with its outcome printed as a line of JSON.

A load whose data is refused ends with an exit status of its own, since a retry would not help it.
"""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql.functions import count_if

from tillhouse import retail
from tillhouse.analytics.sampling import sample_receipts
from tillhouse.audit.log import AuditLog, Step
from tillhouse.config import Config
from tillhouse.functions.numbers import sum_or_zero
from tillhouse.functions.periods import Month, months_in_year
from tillhouse.loads.from_files import (
    REJECT_LIMIT,
    append_within_reject_limit,
    overwrite_from_csv,
)
from tillhouse.loads.from_remote import (
    overwrite_changed_months,
    overwrite_from_remote,
    overwrite_months,
)
from tillhouse.loads.gate import QUARANTINE, validate_and_append
from tillhouse.loads.repair import repair_codes
from tillhouse.loads.upsert import merge_changes
from tillhouse.marts.headers import HEADERS_TABLE, write_receipt_headers
from tillhouse.marts.serving import (
    write_serving_table,
    write_sharded_table,
    publish_remote_mart,
)
from tillhouse.marts.stored import get_mart_name
from tillhouse.marts.trailing import TRAILING_TABLE, write_trailing_sales
from tillhouse.marts.view import publish_labelled_view, publish_view
from tillhouse.plans.backfill import backfill
from tillhouse.plans.incremental import rebuild_stale_marts
from tillhouse.plans.refresh import refresh, resume_refresh
from tillhouse.plans.reporting import REPORTS, write_report
from tillhouse.quality.skew import measure_distribution_skew
from tillhouse.runtime.session import build_session
from tillhouse.sources.csv_files import export_csv
from tillhouse.streaming.feed import Feed
from tillhouse.streaming.jobs import STREAMS
from tillhouse.warehouse import (
    PART_ID,
    BatchId,
    LoadRefused,
    Range,
    Warehouse,
    maintenance,
)
from tillhouse.warehouse.archive import archive_before

Args = argparse.Namespace

REJECTED_EXIT_CODE = 3


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    warehouse = args.config.warehouse(build_session())
    try:
        outcome = args.job(warehouse, args)
    except LoadRefused as refusal:
        print(json.dumps({"refused": refusal.problems}))
        raise SystemExit(REJECTED_EXIT_CODE) from refusal
    if args.config.has_database:
        warehouse.register_all()
    print(json.dumps(outcome, default=str))


def _init(warehouse: Warehouse, args: Args) -> dict:
    """Declare the tables that are missing, the facts with a partition for each month of a year."""
    for name, spec in retail.build_table_specs(months_in_year(args.year)).items():
        warehouse.create_table(name, spec)
    return {"tables": warehouse.table_names()}


def _refresh(warehouse: Warehouse, args: Args) -> dict:
    """Reload every table, then build a month's mart and point the view at it."""
    run = resume_refresh if args.resume else refresh
    counts = run(warehouse, args.month, args.config.sources())
    publish_labelled_view(warehouse)
    return counts


def _backfill(warehouse: Warehouse, args: Args) -> dict:
    """Reload the dimensions and some months of the facts, with a mart and a view per month."""
    return backfill(warehouse, args.months, args.config.sources())


def _load(warehouse: Warehouse, args: Args) -> dict:
    """Reload one table in full, or some months of a fact."""
    name, config = args.table, args.config
    table = warehouse.create_table(name, retail.TABLES[name])

    def load() -> int:
        if args.months:
            return overwrite_months(table, config.fact(name), args.months)
        if name in retail.FACTS:
            return overwrite_from_remote(table, config.fact(name))
        return overwrite_from_csv(table, config.dimension(name))

    return {
        name: AuditLog(warehouse).run_step(Step(f"load {name}", f"{name} reload"), load)
    }


def _sync(warehouse: Warehouse, args: Args) -> dict:
    """Compare months of the receipt lines with their source, and reload those that differ."""
    receipts = warehouse.table("receipt_lines")
    source = args.config.fact("receipt_lines")
    return {"replaced": overwrite_changed_months(receipts, source, args.months)}


def _append(warehouse: Warehouse, args: Args) -> dict:
    """Append headed CSV files, skipping bad lines and any file that has too many of them."""
    files = append_within_reject_limit(
        warehouse.table(args.table), args.path, args.reject_limit
    )
    sums = (sum_or_zero(name).alias(name) for name in ("loaded_rows", "rejected_rows"))
    return (
        files.agg(*sums, count_if(~files.accepted).alias("refused_files"))
        .first()
        .asDict()
    )


def _admit(warehouse: Warehouse, args: Args) -> dict:
    """Append a Parquet folder of receipt lines once, sending the doubtful ones to quarantine."""
    counts = validate_and_append(
        warehouse.table("receipt_lines"),
        warehouse.create_table("receipt_quarantine", QUARANTINE),
        warehouse.spark.read.schema(retail.RECEIPTS.ddl).parquet(args.path),
        *(
            warehouse.table(name).read()
            for name in ("sales_regions", "channels", "products")
        ),
        batch=BatchId("admit", args.batch),
    )
    return counts._asdict()


def _merge(warehouse: Warehouse, args: Args) -> dict:
    """Upsert a Parquet folder of changed receipt lines."""
    changes = warehouse.spark.read.schema(retail.RECEIPT_CHANGES.ddl).parquet(args.path)
    return merge_changes(
        warehouse.table("receipt_lines"), changes, retail.RECEIPT_KEY
    )._asdict()


def _marts(warehouse: Warehouse, args: Args) -> dict:
    """Build the months' marts that are missing or stale, and point the view at the latest."""
    rebuilt = rebuild_stale_marts(warehouse, args.months)
    publish_view(warehouse, max(args.months))
    publish_labelled_view(warehouse)
    return {"rebuilt": rebuilt}


def _trailing(warehouse: Warehouse, args: Args) -> dict:
    """Build the mart of the three months before a month."""
    return {TRAILING_TABLE: write_trailing_sales(warehouse, args.month)}


def _headers(warehouse: Warehouse, args: Args) -> dict:
    """Build the table of one row per receipt, in buckets for joins on the receipt number."""
    return {
        HEADERS_TABLE: write_receipt_headers(
            warehouse, warehouse.table("receipt_lines").read()
        )
    }


def _report(warehouse: Warehouse, args: Args) -> dict:
    """Store a report as a table. One that covers a month or a year needs a month to say which."""
    table = write_report(warehouse, args.report, args.month)
    return {table.name: table.count()}


def _stream(warehouse: Warehouse, args: Args) -> dict:
    """Apply the Parquet files that have arrived in a folder, or keep doing so at an interval."""
    query = STREAMS[args.stream](
        Feed(args.path, args.files_per_batch, args.interval), warehouse
    )
    query.awaitTermination()
    return {args.stream: "drained"}


def _serve(warehouse: Warehouse, args: Args) -> dict:
    """Copy a month's mart to the sorted and the sharded table for dashboards."""
    mart = warehouse.table(get_mart_name(args.month))
    return {
        copy.name: copy.count()
        for copy in (write_serving_table(mart), write_sharded_table(mart))
    }


def _federate(warehouse: Warehouse, args: Args) -> dict:
    """Serve dashboards from the remote warehouse: expose it, copy its mart and publish the view."""
    return {"copied": publish_remote_mart(warehouse, args.config.remote, args.month)}


def _repair(warehouse: Warehouse, args: Args) -> dict:
    """Rewrite the facts' region, product and direction codes as the dimensions write them."""
    return repair_codes(warehouse)


def _archive(warehouse: Warehouse, args: Args) -> dict:
    """Move a table's rows from before a month to its archive."""
    return {"moved": archive_before(warehouse.table(args.table), args.month)}


def _export(warehouse: Warehouse, args: Args) -> dict:
    """Write a table to a new folder as CSV."""
    return {args.table: export_csv(warehouse.table(args.table).read(), args.path).path}


def _sample(warehouse: Warehouse, args: Args) -> dict:
    """Fill a new test warehouse with a repeatable share of the receipts and the other tables."""
    copy = Warehouse(warehouse.spark, args.path)
    if copy.table_names():
        raise ValueError(f"{args.path} already holds tables")
    for table in map(warehouse.table, retail.TABLES):
        rows = table.read()
        if table.name == "receipt_lines":
            rows = sample_receipts(rows, args.fraction)
        copy.store(table.name, table.spec, rows)
    return {name: copy.table(name).count() for name in retail.TABLES}


def _partitions(warehouse: Warehouse, args: Args) -> dict:
    """List a table's declared partitions with their bounds and row counts."""
    listed = maintenance.list_partitions(warehouse.table(args.table)).orderBy(PART_ID)
    return {args.table: [partition.asDict() for partition in listed.collect()]}


def _skew(warehouse: Warehouse, args: Args) -> dict:
    """Show how evenly each of some columns would spread a table over segments."""
    judged = measure_distribution_skew(
        warehouse.table(args.table).read(), args.columns, args.segments
    )
    return {args.table: [column.asDict() for column in judged.collect()]}


def _split(warehouse: Warehouse, args: Args) -> dict:
    """Give months partitions of their own, out of a table's default one."""
    table = warehouse.table(args.table)
    maintenance.split_default(table, *map(Range.of_month, args.months))
    return {args.table: table.spec.partitioning.names}


def _roll(warehouse: Warehouse, args: Args) -> dict:
    """Split off every month that has piled up in a table's default partition."""
    return {
        args.table: maintenance.split_months_from_default(
            warehouse.table(args.table), args.min_days
        )
    }


def _compact(warehouse: Warehouse, args: Args) -> dict:
    """Merge the small files that appends have left in a table."""
    table = warehouse.table(args.table)
    partitions = (
        maintenance.find_fragmented_partitions(table)
        if table.spec.partitioning
        else None
    )
    return {args.table: maintenance.compact(table, partitions)}


def _status(warehouse: Warehouse, args: Args) -> dict:
    """Count every table, and list the data folders that none of them shows any more."""
    counts = {name: warehouse.table(name).count() for name in warehouse.table_names()}
    return {"tables": counts, "unpublished_folders": warehouse.unpublished_folders()}


_ARGUMENTS = {
    "month": {"type": Month.of, "help": "a month as yyyyMM"},
    "months": {"type": Month.of, "nargs": "+", "help": "months as yyyyMM"},
    "year": {"type": int, "help": "a year such as 2021"},
    "report": {"choices": REPORTS},
    "stream": {"choices": STREAMS},
    "table": {"help": "a table's name"},
    "path": {"help": "a folder on shared storage"},
    "batch": {
        "type": int,
        "help": "the delivery's number; one that was loaded is skipped",
    },
    "columns": {"nargs": "+", "help": "column names"},
    "--reject-limit": {
        "type": int,
        "default": REJECT_LIMIT,
        "help": "bad lines that fail a file",
    },
    "--fraction": {
        "type": float,
        "default": 0.1,
        "help": "the share of the receipts to keep",
    },
    "--segments": {
        "type": int,
        "default": 8,
        "help": "the number of segments to spread over",
    },
    "--month": {
        "type": Month.of,
        "help": "the month, or any month of the year, to report on",
    },
    "--months": {"type": Month.of, "nargs": "+", "help": "replace only these months"},
    "--resume": {"action": "store_true", "help": "finish the month's latest run"},
    "--min-days": {
        "type": int,
        "default": 2,
        "help": "the days with rows that a month needs",
    },
    "--interval": {
        "help": "keep running and look for new files this often, such as '1 minute'"
    },
    "--files-per-batch": {"type": int, "help": "the most files to apply at once"},
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tillhouse", description="Run a job on a retail warehouse."
    )
    parser.add_argument(
        "config", type=Config, help="TOML file with the warehouse and its sources"
    )
    jobs = parser.add_subparsers(required=True, metavar="job")

    def add(job: Callable[[Warehouse, Args], dict], *arguments: str) -> None:
        command = jobs.add_parser(job.__name__.lstrip("_"), help=job.__doc__)
        command.set_defaults(job=job)
        for name in arguments:
            command.add_argument(name, **_ARGUMENTS[name])

    add(_init, "year")
    add(_refresh, "month", "--resume")
    add(_backfill, "months")
    add(_load, "table", "--months")
    add(_sync, "months")
    add(_append, "table", "path", "--reject-limit")
    add(_admit, "path", "batch")
    add(_merge, "path")
    add(_marts, "months")
    add(_trailing, "month")
    add(_headers)
    add(_report, "report", "--month")
    add(_stream, "stream", "path", "--interval", "--files-per-batch")
    add(_serve, "month")
    add(_federate, "month")
    add(_repair)
    add(_archive, "table", "month")
    add(_export, "table", "path")
    add(_sample, "path", "--fraction")
    add(_partitions, "table")
    add(_skew, "table", "columns", "--segments")
    add(_split, "table", "months")
    add(_roll, "table", "--min-days")
    add(_compact, "table")
    add(_status)
    return parser
