"""Run vectorised text functions over the rows of a DataFrame.

Spark hands each task's rows to Python in Arrow batches of bounded size; the
helper here cuts them into slices of some hundred rows and few megabytes, so
that what a worker holds beside the batch depends neither on the length of the
table nor, but for single texts beyond that size, on that of its texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

SLICE_ROWS = 256
SLICE_BYTES = 4 << 20


def slices(batch: pa.RecordBatch, columns: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """Cut ``batch`` where ``columns`` reach SLICE_BYTES, at the latest after SLICE_ROWS; a longer row is a slice."""
    sizes = np.zeros(batch.num_rows + 1, np.int64)
    for column in map(batch.column, columns):
        if pa.types.is_string(column.type) or pa.types.is_binary(column.type):
            sizes[1:] += pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    before = np.cumsum(sizes)
    start = 0
    while start < batch.num_rows:
        fits = int(np.searchsorted(before, before[start] + SLICE_BYTES, "right")) - 1
        stop = max(start + 1, min(start + SLICE_ROWS, fits))
        yield batch.slice(start, stop - start)
        start = stop


def map_columns(
    df: DataFrame,
    columns: Sequence[str],
    added: Sequence[StructField],
    compute: Callable[..., Sequence[pa.Array]],
) -> DataFrame:
    """Replace ``columns`` by the columns that ``compute`` makes of their values.

    ``compute`` gets one list of values per column (None for nulls) and returns
    one Arrow array per field of ``added``, of the same length.  All other
    columns of ``df`` are carried along.
    """
    kept = [f for f in df.schema.fields if f.name not in columns]
    names = [f.name for f in kept]
    out_names = [*names, *(f.name for f in added)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, columns):
                made = compute(*(part.column(c).to_pylist() for c in columns))
                yield pa.RecordBatch.from_arrays([*(part.column(n) for n in names), *made], out_names)

    return df.mapInArrow(run, StructType([*kept, *added]))
