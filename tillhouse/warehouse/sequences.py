"""Gap-free sequential IDs, assigned one batch at a time."""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillhouse.operators.ordering import SortOrder, with_row_numbers
from tillhouse.warehouse.errors import ConcurrentChange
from tillhouse.warehouse.releases import Release
from tillhouse.warehouse.table import Table

MAX_ATTEMPTS = 50


class IdSequence:
    """Appends to a table whose first column is an ID, continuing from the maximum stored ID.

    Uses optimistic concurrency: if another writer commits the same IDs first, the batch is
    renumbered and retried. IDs therefore stay unique without a central counter, and a failed
    append leaves no gap.
    """

    def __init__(self, table: Table):
        self.table = table
        self.column = table.spec.names[0]
        self._turn = threading.Lock()
        self._last_id_at: dict[int, int] = {}

    def last_id(self) -> int:
        """Return the maximum stored ID, or 0 for an empty table."""
        return self._last_id(self.table.release())

    def append(self, build_batch: Callable[[int], DataFrame]) -> int:
        """Append ``build_batch(next_id)``, matching columns by name, and return the row count."""
        with self._turn:
            for _ in range(MAX_ATTEMPTS):
                release = self.table.release()
                last_id = self._last_id(release)
                df = build_batch(last_id + 1)
                try:
                    row_count = self.table.append(
                        df, df.columns, based_on=release.number
                    )
                except ConcurrentChange:
                    continue
                if row_count:
                    self._last_id_at = {release.number + 1: last_id + row_count}
                return row_count
        raise ConcurrentChange(
            f"other writers kept taking the next ids of {self.table.name}"
        )

    def append_in_order(
        self, df: DataFrame, order: SortOrder, columns: Sequence[str]
    ) -> int:
        """Append the given columns of ``df``, assigning the next IDs in the given sort order."""
        numbered_df = with_row_numbers(df, order, "_offset", first=0)

        def build_batch(next_id: int) -> DataFrame:
            return numbered_df.select(
                (col("_offset") + next_id).alias(self.column), *columns
            )

        return self.append(build_batch)

    def assign(self, df: DataFrame, key: Sequence[str]) -> int:
        """Assign IDs, in key order, to keys not yet in the table and return the number assigned.

        Keys that contain a null or already exist are skipped, so the call is idempotent. Non-key
        columns are stored with each new key, using the minimum value if the key has duplicates.
        """
        min_exprs = [
            F.min(column).alias(column) for column in df.columns if column not in key
        ]
        valid_df = df.dropna(subset=list(key))
        keys_df = (
            valid_df.groupBy(*key).agg(*min_exprs) if min_exprs else valid_df.distinct()
        )

        def build_batch(next_id: int) -> DataFrame:
            new_keys_df = keys_df.join(self.table.read(), list(key), "left_anti")
            return with_row_numbers(new_keys_df, key, self.column, next_id)

        return self.append(build_batch)

    def _last_id(self, release: Release) -> int:
        if release.number in self._last_id_at:
            return self._last_id_at[release.number]
        return (
            self.table.read().agg(F.max(self.column)).first()[0]
            if release.folders
            else 0
        )
