"""Run NumPy code over a text column in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES = 1 << 20
# Cap the batch size because sending a batch to Python holds several copies of it off-heap.
_ARROW_BATCH_LIMIT_CONF = (
    "spark.sql.execution.arrow.maxBytesPerBatch",
    8 * BATCH_BYTES,
)


def sanitize_text(column: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing nulls with empty strings."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit("")).alias(column)


def unique_column_name() -> str:
    """Generate a column name that will not collide with any input column."""
    return f"_{uuid4().hex}"


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def with_arrow_columns(
    df: DataFrame, func: Callable[..., Sequence], ddl: str, *input_cols: Column
) -> DataFrame:
    """Add or replace the columns declared in `ddl`, without a shuffle.

    `func` takes one Arrow string or list array per input column and returns one array per output
    column. Each call receives about `BATCH_BYTES` of data, and rows are never split.
    """
    _set_arrow_batch_limit(df)
    fields = list(ddl_to_arrow_schema(ddl))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch.flatten()
            for row_slice in runs(sum(map(_lengths, arrays)), BATCH_BYTES):
                results = func(*(array[row_slice] for array in arrays))
                columns = [
                    pa.array(result, field.type)
                    for result, field in zip(results, fields)
                ]
                yield pa.StructArray.from_arrays(columns, fields=fields)

    # Marked nondeterministic only to stop a downstream filter from evaluating the UDF twice.
    udf = arrow_udf(process_batches, ddl).asNondeterministic()
    temp_col = unique_column_name()
    output_cols = {field.name: col(temp_col)[field.name] for field in fields}
    return (
        df.withColumn(temp_col, udf(struct(*input_cols)))
        .withColumns(output_cols)
        .drop(temp_col)
    )


def map_text_batches(
    df: DataFrame, func: Callable[[Iterator], Iterator], ddl: str
) -> DataFrame:
    """Apply `func` with `mapInArrow`, limiting each batch to about `BATCH_BYTES` of `text`."""

    def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in runs(_lengths(batch["text"]), BATCH_BYTES):
                yield batch[row_slice]

    _set_arrow_batch_limit(df)
    return df.mapInArrow(lambda batches: func(split_batches(batches)), ddl)


def runs(sizes: np.ndarray, limit: int) -> list[slice]:
    """Return consecutive slices of `sizes`, each totalling less than `limit` plus its last size."""
    chunk_ids = (np.cumsum(sizes) - sizes) // limit
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return [slice(start, stop) for start, stop in pairwise([*starts, len(sizes)])]


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated texts and their byte offsets, ending with the total length."""
    offsets = sizes_to_offsets(_lengths(texts))
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    start = np.frombuffer(offsets_buffer, np.int64, 1, 8 * texts.offset)[0]
    return (
        data[start : start + offsets[-1]].to_pybytes() if offsets[-1] else b""
    ), offsets


def sizes_to_offsets(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the exact sum of the integers or booleans in each segment, or 0 if it is empty."""
    return np.diff(sizes_to_offsets(values)[offsets])


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting `values` at `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _set_arrow_batch_limit(df: DataFrame) -> None:
    """Set the session's Arrow batch size limit unless it is already configured."""
    conf_key, limit = _ARROW_BATCH_LIMIT_CONF
    if df.sparkSession.conf.get(conf_key, None) is None:
        df.sparkSession.conf.set(conf_key, limit)


def _lengths(array: pa.Array) -> np.ndarray:
    length_func = (
        pc.list_value_length if pa.types.is_list(array.type) else pc.binary_length
    )
    return length_func(array).fill_null(0).to_numpy().astype(np.int64)
