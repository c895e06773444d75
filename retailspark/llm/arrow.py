"""Run a plain Python function over batches of rows inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

#: Rows whose texts are held as Python strings at a time when filtering.
TEXT_ROWS = 500


def map_rows(df: DataFrame, make: Callable[[], Callable[..., dict]], schema: str, rows: int | None = None) -> DataFrame:
    """Apply ``make()`` to every batch of ``df``, or to slices of ``rows`` rows where
    the results of a whole batch would take much memory.

    ``make`` runs once per task (the place to load a model) and returns a
    function that takes one Python list per input column and returns one list
    or array per output column, keyed by name.
    """
    struct: StructType = _parse_datatype_string(schema)
    target = to_arrow_schema(struct)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = make()
        for batch in batches:
            for start in range(0, batch.num_rows, rows or max(batch.num_rows, 1)):
                columns = step(*(c.to_pylist() for c in batch.slice(start, rows).columns))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[f.name], type=f.type) for f in target], schema=target)

    return df.mapInArrow(run, struct)


def keep_rows(df: DataFrame, make: Callable[[], Callable[[list], list[bool]]], column: str) -> DataFrame:
    """Rows of ``df``, all columns untouched, for which a function of ``column`` is true."""
    place = df.columns.index(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        test = make()
        for batch in batches:
            for start in range(0, batch.num_rows, TEXT_ROWS):
                part = batch.slice(start, TEXT_ROWS)
                yield part.filter(pa.array(test(part.column(place).to_pylist()), pa.bool_()))

    return df.mapInArrow(run, df.schema)
