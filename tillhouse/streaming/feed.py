"""Stream files from a folder and apply each micro-batch to a table exactly once."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.periods import month_start, to_period
from tillhouse.runtime.tasks import small_tasks
from tillhouse.warehouse import BatchId, Table, TableSpec, Warehouse


@dataclass(frozen=True)
class Feed:
    """A streaming source over a folder of incoming Parquet files.

    Without a trigger ``interval`` (e.g. ``"1 minute"``), it processes the available files and stops.
    """

    path: str
    files_per_batch: int | None = None
    interval: str | None = None

    def read(self, spark: SparkSession, spec: TableSpec) -> DataFrame:
        reader = spark.readStream.schema(spec.ddl).option("recursiveFileLookup", True)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(self.path)

    def start(
        self,
        stream: DataFrame,
        warehouse: Warehouse,
        name: str,
        process_batch: Callable[[DataFrame, BatchId], object],
    ) -> StreamingQuery:
        """Start a query that calls ``process_batch`` per micro-batch, checkpointing in the warehouse.

        After a failure, Spark replays the last batch with the same ID.
        """

        def on_batch(batch_df: DataFrame, batch_number: int) -> None:
            # The query ID is tied to the checkpoint, so a fresh checkpoint counts as a new source.
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            process_batch(batch_df, BatchId(f"{name} {query_id}", batch_number))

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream.writeStream.outputMode("update")
            .option("checkpointLocation", warehouse.folder / f"_streams/{name}")
            .trigger(**trigger)
            .foreachBatch(on_batch)
            .start()
        )


def merge_into_totals(
    totals: Table,
    batch_df: DataFrame,
    batch_id: BatchId,
    measures: Mapping[str, Callable[[str], Column]],
) -> list[str]:
    """Merge a batch exactly once into month-partitioned totals and return the affected months.

    ``batch_df`` must match the table's columns by position. ``measures`` maps each non-key column to
    its aggregate function. The totals grow with every batch, so the aggregation runs in small tasks.
    """
    release = totals.release()
    columns = release.spec.names
    batch_df = batch_df.toDF(*columns)
    affected_periods = get_distinct_periods(batch_df, release.spec.partitioning.column)
    if not batch_id.is_in(release):
        # Put the stored rows first in the union so one session's config sizes both their scan and
        # the shuffle. The micro-batch DataFrame belongs to a clone of that session.
        merged = (
            totals.read(affected_periods)
            .unionByName(batch_df)
            .groupBy(*(name for name in columns if name not in measures))
            .agg(*(aggregate(name).alias(name) for name, aggregate in measures.items()))
        )
        with small_tasks(merged):
            totals.overwrite(
                merged.select(*columns),
                affected_periods,
                batch=batch_id,
                based_on=release.number,
            )
    return affected_periods


def get_distinct_periods(df: DataFrame, date_col: str) -> list[str]:
    months = df.select(month_start(date_col).alias("month")).distinct()
    return sorted(row[0] for row in months.select(to_period("month")).collect())
