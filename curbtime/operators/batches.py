"""Apply pandas or Arrow functions to a large DataFrame in batches of bounded size."""

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DEFAULT_BATCH_ROWS = 100_000

# Default pandas integer dtypes are not nullable, so only batches with nulls would become floats.
_NULLABLE_INTEGERS = {
    pa.int8(): pd.Int8Dtype(),
    pa.int16(): pd.Int16Dtype(),
    pa.int32(): pd.Int32Dtype(),
    pa.int64(): pd.Int64Dtype(),
}


def _rebatch(batches: Iterator[pa.RecordBatch], batch_rows: int) -> Iterator[pa.Table]:
    """Regroup record batches into tables of ``batch_rows`` rows. The last one may be smaller."""
    buffer = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        buffer = table if buffer is None else pa.concat_tables([buffer, table])
        while buffer.num_rows >= batch_rows:
            yield buffer.slice(0, batch_rows)
            buffer = buffer.slice(batch_rows)
    if buffer is not None and buffer.num_rows:
        yield buffer


def map_arrow_batches(
    df: DataFrame,
    function: Callable[[pa.Table], pa.Table],
    schema: str | StructType,
    batch_rows: int = DEFAULT_BATCH_ROWS,
) -> DataFrame:
    """Apply ``function`` to Arrow tables of at most ``batch_rows`` rows. Supports streaming."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _rebatch(batches, batch_rows):
            yield from function(table).to_batches()

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame,
    function: Callable[[pd.DataFrame], pd.DataFrame] | None = None,
    schema: str | StructType | None = None,
    batch_rows: int = DEFAULT_BATCH_ROWS,
) -> DataFrame:
    """Apply ``function`` on the executors to pandas batches of at most ``batch_rows`` rows.

    Every row is in exactly one batch. The function may change rows and columns; ``schema`` is its
    output schema and defaults to the input schema. Without a function, return ``df`` unchanged.
    """
    if batch_rows < 1:
        raise ValueError(f"a batch needs at least 1 row, got {batch_rows}")
    if function is None:
        return df
    output_schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema or df.schema
    )
    arrow_schema = to_arrow_schema(output_schema)

    def apply_in_pandas(table: pa.Table) -> pa.Table:
        result_pdf = function(table.to_pandas(types_mapper=_NULLABLE_INTEGERS.get))
        if result_pdf.empty:
            return arrow_schema.empty_table()
        return pa.Table.from_pandas(result_pdf, arrow_schema, preserve_index=False)

    return map_arrow_batches(df, apply_in_pandas, output_schema, batch_rows)
