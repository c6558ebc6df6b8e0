"""Compute columns from a text column in Arrow batches, other columns untouched."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructField, StructType

#: Rows whose texts are Python objects at once; keeps a task's memory low.
ROWS = 1000

#: Takes the texts of a batch, returns the new columns in order.
Compute = Callable[[list], list]


def release() -> None:
    """Give freed memory back to the system."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def slices(batches: Iterator[pa.RecordBatch], size: int = ROWS) -> Iterator[pa.RecordBatch]:
    """Cut batches into short ones; freed memory goes back to the system after each batch.

    Python workers are kept between tasks, so what they hold on to would count
    against the executor's memory in every later stage.
    """
    for batch in batches:
        for at in range(0, max(1, batch.num_rows), size):
            yield batch.slice(at, size)
        del batch
        release()


def map_slices(frame: DataFrame, run: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], fields: str) -> DataFrame:
    """Like ``mapInPandas``, but only few rows are pandas objects at once."""
    schema = StructType.fromDDL(fields)
    kinds = to_arrow_schema(schema)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for made in run(part.to_pandas() for part in slices(batches)):
            yield pa.RecordBatch.from_pandas(made, schema=kinds, preserve_index=False)

    return frame.mapInArrow(convert, schema)


def map_texts(docs: DataFrame, text: str, keep: list[str], fields: str, make: Callable[[], Compute]) -> DataFrame:
    """Return the ``keep`` columns of each row and the ``fields`` computed from its text.

    ``make`` runs once in each task and returns the function for its batches.
    A new field replaces a kept column of the same name. Rows are neither
    dropped nor moved, so nothing is shuffled.
    """
    new = StructType.fromDDL(fields)
    keep = [c for c in keep if c not in new.names]
    # Places instead of names, as a kept column may have any name.
    rows = docs.select(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(keep)], F.col(text).alias("body"))
    kept = [StructField(c, f.dataType, f.nullable) for c, f in zip(keep, rows.schema, strict=False)]
    types = [to_arrow_type(f.dataType) for f in new]
    names = [*keep, *new.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in slices(batches):
            made = compute(batch.column(len(keep)).to_pylist())
            columns = [batch.column(i) for i in range(len(keep))]
            columns += [pa.array(values, type=kind) for values, kind in zip(made, types, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return rows.mapInArrow(run, StructType([*kept, *new.fields]))
