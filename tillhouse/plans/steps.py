"""Load steps shared by the refresh and backfill pipelines."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import partial

from tillhouse import retail
from tillhouse.audit.log import AuditLog, Step
from tillhouse.loads.from_files import overwrite_from_csv, stage_csv
from tillhouse.runtime.parallel import meanwhile
from tillhouse.sources.csv_files import CsvFiles
from tillhouse.sources.remote import RemoteTable
from tillhouse.warehouse import Table, TableSpec


@dataclass(frozen=True)
class TableSources:
    """Source configuration: a remote table for each fact and CSV files for each dimension."""

    facts: Mapping[str, RemoteTable]
    dimensions: Mapping[str, CsvFiles]

    def __post_init__(self):
        missing = (retail.FACTS.keys() - self.facts) | (
            retail.DIMENSIONS.keys() - self.dimensions
        )
        if missing:
            raise ValueError(f"no source is given for {', '.join(sorted(missing))}")

    def reload_dimension(self, table: Table) -> int:
        return overwrite_from_csv(table, self.dimensions[table.name])

    @contextmanager
    def reading_ahead(
        self, dimensions: Iterable[Table]
    ) -> Iterator[Callable[[Table], int]]:
        """Validate and stage dimension CSVs in the background; yield a function to publish each."""
        with ExitStack() as stack:
            futures = {}
            for table in dimensions:
                stage_fn = partial(stage_csv, table, self.dimensions[table.name])
                futures[table.name] = stack.enter_context(
                    meanwhile(table.spark, stage_fn)
                )
            yield lambda table: futures[table.name].result().publish()


def load_tables(
    audit_log: AuditLog,
    run_id: str,
    specs: Mapping[str, TableSpec],
    load_fn: Callable[[Table], int],
) -> dict[str, int]:
    """Create the tables if needed and load them in parallel, each as a logged step of the run."""
    steps = {name: Step(f"load {name}", f"{run_id} {name}") for name in specs}
    tables = {
        name: audit_log.warehouse.create_table(name, spec)
        for name, spec in specs.items()
    }
    row_counts = audit_log.run_steps(
        {steps[name]: partial(load_fn, table) for name, table in tables.items()}
    )
    return {name: row_counts[step] for name, step in steps.items()}
