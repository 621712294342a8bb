"""Run a function over column batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

# Rows handed to a function at once; bounds what a task holds besides the batch.
ROWS_AT_ONCE = 512


def map_columns(df: DataFrame, function: Callable[..., dict[str, list]], schema: str,
                rows: int = ROWS_AT_ONCE) -> DataFrame:
    """Apply ``function(*columns) -> {name: values}`` to blocks of rows.

    The columns of ``df`` arrive as lists, in order; the result has the
    columns of ``schema`` and may have any number of rows.
    """
    kind = _parse_datatype_string(schema)
    assert isinstance(kind, StructType)
    arrow = to_arrow_schema(kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                out = function(*(column.to_pylist() for column in part.columns))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(out[field.name], type=field.type) for field in arrow], schema=arrow)

    return df.mapInArrow(run, schema)


def column_function(function: Callable[[str | None], object], kind: str) -> Callable[[Column], Column]:
    """``function`` of each value, as a column of type ``kind``."""

    @F.pandas_udf(kind)
    def run(values: pd.Series) -> pd.Series:
        return pd.Series([function(value) for value in values])

    return run
