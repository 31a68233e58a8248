"""Parquet writes that enforce a table's schema and validate its constraints before publishing."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from holdfast.frames import union
from holdfast.schema import Table
from holdfast.sources.extract import with_derived_columns


class ConstraintViolation(ValueError):
    """Raised when rows violate table constraints. `broken` maps each to its violation count."""

    def __init__(self, table: Table, violations: dict[str, int]) -> None:
        details = "; ".join(
            f"{count} rows break '{name}'" for name, count in violations.items()
        )
        super().__init__(f"{table.name} was not published: {details}")
        self.broken = violations


class DuplicateKeyError(ConstraintViolation):
    """Raised when a write would duplicate business keys. `clashing` is the number of such keys."""

    def __init__(self, table: Table, conflict_count: int, row_count: int) -> None:
        super().__init__(table, {f"{table.unique} unique": row_count})
        self.clashing = conflict_count


class WriteResult(NamedTuple):
    rows: int
    last_key: int | None


def write_checked(df: DataFrame, table: Table, path: str) -> WriteResult:
    """Write `df` to the new directory `path` using the table's schema, and validate constraints.

    Violations are raised only after the write, so `path` must not be visible to readers yet.
    """
    observation = Observation()
    metric_exprs = [
        "count(*) AS rows",
        f"max({table.serial or 'NULL'}) AS last_key",
        *(
            f"count_if(NOT ({check.condition})) AS `{check.name}`"
            for check in table.constraints
        ),
    ]
    df = with_derived_columns(df, table)
    if table.partition_by:
        # Rebalance to colocate each partition's rows while splitting oversized partitions.
        df = df.hint("rebalance", table.partition_by)
    # Collect metrics in the write stage, where each row is counted once even if tasks are retried.
    df = df.observe(observation, *map(expr, metric_exprs))
    df.selectExpr(table.casts).write.parquet(path, partitionBy=table.partition_by)

    metrics = dict(observation.get)
    result = WriteResult(metrics.pop("rows"), metrics.pop("last_key"))
    if violations := {name: count for name, count in metrics.items() if count}:
        raise ConstraintViolation(table, violations)
    return result


def find_conflicting_keys(
    key: str, incoming: DataFrame, existing: DataFrame, appended: bool
) -> DataFrame:
    """Find keys for which a write would introduce duplicates or add to existing ones.

    Null keys and existing duplicates that are only carried over are not conflicts. Only `existing`
    rows that match an incoming key matter, so pass a large table through `bloom_prefilter` first.
    """
    incoming_keys = incoming.where(f"{key} IS NOT NULL").selectExpr(
        key, "true AS is_offered"
    )
    counts = (
        union([incoming_keys, existing.selectExpr(key, "false AS is_offered")])
        .groupBy(key)
        .agg(
            expr("count_if(is_offered) AS offered"),
            expr("count_if(NOT is_offered) AS had"),
        )
    )
    return counts.where(f"offered + IF({appended}, had, 0) > greatest(had, 1)")


def check_unique(
    table: Table, incoming: DataFrame, existing: DataFrame, appended: bool
) -> None:
    """Raise `DuplicateKeyError` if `find_conflicting_keys` finds any conflicts for the write."""
    key = table.unique
    if (
        not appended
        and incoming.selectExpr(f"count({key}) = count(DISTINCT {key})").first()[0]
    ):
        return
    conflicts = find_conflicting_keys(key, incoming, existing, appended)
    conflict_count, row_count = conflicts.selectExpr("count(*)", "sum(offered)").first()
    if conflict_count:
        raise DuplicateKeyError(table, conflict_count, row_count)
