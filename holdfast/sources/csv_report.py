"""Write sorted CSV reports of any size and read them back losslessly."""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import length

from holdfast.operators.keys import with_partition_offset
from holdfast.schema import Table

# Nulls are written as empty fields and empty strings as "". Whitespace is preserved.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_report(
    df: DataFrame, table: Table, order_by: Sequence[Column | str], path: str
) -> None:
    """Write the table's columns to the new directory `path`. File names follow the sort order."""
    df.orderBy(*order_by).selectExpr(table.casts).write.options(**_CSV_OPTIONS).csv(
        path
    )


def read_report(spark: SparkSession, table: Table, path: str) -> DataFrame:
    """Read a report, adding each row's position as `row_no`."""
    # Spark also reads a quoted empty field as null, unless nullValue is set to a distinct sentinel.
    options = {
        **_CSV_OPTIONS,
        "nullValue": uuid4().hex,
        "multiLine": "true",
        "mode": "FAILFAST",
    }
    df = spark.read.load(
        path, "csv", table.ddl, enforceSchema="false", **options
    ).selectExpr(
        "*", "_metadata.file_name AS _file", "monotonically_increasing_id() AS _read"
    )
    offset_df = with_partition_offset(
        df, "_file", [length("_file"), "_file"], "_before"
    )
    row_no_expr = (
        "_before + row_number() OVER (PARTITION BY _file ORDER BY _read) AS row_no"
    )
    return offset_df.selectExpr(*table.columns, row_no_expr)
