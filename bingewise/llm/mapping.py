"""Applying a Python function to the texts of a table, batch by batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

ROWS_AT_ONCE = 256


def _python_values(column: pa.Array) -> list:
    """The values of a column; lists of numbers by way of their flat buffer, which is much faster."""
    if not pa.types.is_list(column.type):
        return column.to_pylist()
    ends = column.offsets.to_pylist()
    flat = column.values.slice(ends[0], ends[-1] - ends[0]).to_numpy(zero_copy_only=False).tolist()
    return [flat[start - ends[0] : end - ends[0]] for start, end in zip(ends, ends[1:], strict=False)]


def map_texts(docs: DataFrame, column: str, spark_type: str, arrow_type: pa.DataType, start: Callable[[], Callable]) -> DataFrame:
    """``docs`` with its column ``text`` replaced by a last column named ``column``.

    ``start`` is called once per task and returns the function that turns a list
    of texts (None for null) into as many values. Only the texts become Python
    objects, a few rows at a time; all other columns pass through unchanged.
    """
    kept = docs.drop("text", column)
    schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in kept.schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = start()
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                values = pa.array(function(_python_values(part.column(part.num_columns - 1))), arrow_type)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], values], [*part.schema.names[:-1], column])

    return docs.select(*kept.columns, "text").mapInArrow(run, ", ".join(filter(None, [schema, f"`{column}` {spark_type}"])))
