"""Helpers for building small test tables. Columns omitted from a row default to null."""

from __future__ import annotations

from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from holdfast import Run
from holdfast.schema import Table

RUN = Run(date(2026, 6, 30))

_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(5,2)": pa.decimal128(5, 2),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(12,2)": pa.decimal128(12, 2),
}


def uid(number: int) -> str:
    """Return a valid, deterministic UUID that sorts in the same order as `number`."""
    return f"abcdef00-0000-4000-8000-{number:012x}"


def days_ago(days: int) -> date:
    return RUN.as_of - timedelta(days=days)


def create_df(spark: SparkSession, table: Table, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(_to_arrow(table, rows), table.input_ddl)


def write_table(base_dir: Path, table: Table, rows: list[dict]) -> Path:
    """Append the rows to the table under `base_dir` as a new Parquet file and return its path."""
    table_dir = Path(base_dir) / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"{len(list(table_dir.iterdir())):04d}.parquet"
    pq.write_table(_to_arrow(table, rows), path)
    return path


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls last."""
    rows = map(tuple, df.select(*(columns or df.columns)).collect())
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def collect_sorted_values(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_sorted_rows(df, column)]


def _to_arrow(table: Table, rows: list[dict]) -> pa.Table:
    unknown_columns = {name for row in rows for name in row} - set(table.columns)
    assert not unknown_columns, f"{table.name} has no columns {unknown_columns}"
    if table.serial:
        rows = [
            {table.serial: row_number, **row} for row_number, row in enumerate(rows, 1)
        ]
    fields = [
        (field.name, _ARROW_TYPES[field.type])
        for field in table.fields
        if not field.derived
    ]
    return pa.Table.from_pylist(rows, pa.schema(fields))
