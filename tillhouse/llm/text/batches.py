"""Apply vectorised functions to Arrow batches of text, sliced to bound each task's memory use."""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm.text.arrays import find_run_starts

SLICE_BYTES = 1 << 19

# Added to each row's text size, so that slices of very short texts also stay small.
_ROW_OVERHEAD_BYTES = 256

BatchKernel = Callable[[pa.RecordBatch], Mapping[str, object]]


def slice_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices of whole rows with about ``slice_bytes`` of ``text``, which must not be null."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy() + _ROW_OVERHEAD_BYTES,
            dtype=np.int64,
        )
        for start, stop in pairwise(
            [*find_run_starts(cumulative_bytes // slice_bytes), len(batch)]
        ):
            yield batch.slice(start, stop - start)


def map_slices(
    df: DataFrame, kernel: BatchKernel, ddl: str, slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Apply ``kernel`` to each slice of ``df`` and return a DataFrame with the schema ``ddl``."""
    to_batch = make_batch_builder(ddl)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            to_batch(kernel(batch_slice))
            for batch_slice in slice_batches(batches, slice_bytes)
        )

    return df.mapInArrow(process_partition, ddl)


def make_batch_builder(ddl: str) -> Callable[[Mapping[str, object]], pa.RecordBatch]:
    """Return a picklable function that turns named columns into a batch with the schema ``ddl``."""
    return functools.partial(
        pa.record_batch, schema=to_arrow_schema(StructType.fromDDL(ddl))
    )


def to_utf8_buffer(
    texts: pa.Array, before: str = "", after: str = ""
) -> tuple[np.ndarray, np.ndarray]:
    """Wrap each text in ``before`` and ``after``, and return the concatenated bytes and offsets."""
    before, after, separator = (
        pa.scalar(part, texts.type) for part in (before, after, "")
    )
    joined = pc.binary_join_element_wise(before, texts, after, separator).cast(
        pa.large_binary()
    )
    _, offsets_buffer, data_buffer = joined.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(joined) + 1)
    return np.frombuffer(data_buffer, np.uint8, offsets[-1]), offsets
