"""Helpers for comparing query results against their reference SQL."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from holdfast.queries import sql

# Queries with a column whose exact values are unspecified, such as a surrogate key. Each maps to
# the reference statement for its other columns and the column excluded from that statement.
PARTIAL_REFERENCE_QUERIES = {
    "churn_features": ("feature_values", "feature_id"),
    "revenue_at_risk": ("revenue_values", "risk_id"),
    "generate_interventions": ("new_offers", "intervention_id"),
    "quality_suite": ("quality_findings", "check_name"),
    "load_customers": ("customer_load_outcomes", "customer_sk"),
    "load_transactions": ("payment_load_outcomes", "transaction_sk"),
    "replay_refused_payments": ("replay_outcomes", "transaction_sk"),
    "load_activity": ("session_load_outcomes", "activity_sk"),
    "load_tickets": ("ticket_load_outcomes", "support_sk"),
    "apply_customer_changes": ("stream_customer_changes", "customer_sk"),
    "stream_escalations": ("support_escalations", "intervention_id"),
    "stream_audit": ("audit_entries", "audit_id"),
    "unified_queue": ("queue_from_both_writers", "intervention_id"),
}


def run_sql(query: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the Parquet tables in `data_dir` and return its columns and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        result = connection.sql(query)
        return result.columns, result.fetchall()


def assert_same_rows(actual: list, expected: list) -> None:
    """Assert that the rows match in any order. Only floats are compared with a tolerance."""

    def sort_key(row: tuple) -> list:
        non_float_keys = [
            (value is None, value) for value in row if not isinstance(value, float)
        ]
        return [str(value) for value in non_float_keys] + [str(value) for value in row]

    def values_match(left, right) -> bool:
        if isinstance(left, float) and right is not None:
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return left == right

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def assert_matches_reference_sql(
    query_name: str, result_df: DataFrame, data_dir: str
) -> None:
    """Assert that a result matches its reference SQL and any excluded column has unique values."""
    statement_name, excluded_column = PARTIAL_REFERENCE_QUERIES.get(
        query_name, (query_name, None)
    )
    columns, expected = run_sql(sql.statement(statement_name), data_dir)
    assert [
        column for column in result_df.columns if column != excluded_column
    ] == columns
    rows = result_df.collect()
    assert_same_rows(
        [tuple(row[column] for column in columns) for row in rows], expected
    )
    if excluded_column:
        loaded_keys = [
            row[excluded_column]
            for row in rows
            if row.asDict().get("outcome", "loaded") == "loaded"
        ]
        assert None not in loaded_keys and len(set(loaded_keys)) == len(loaded_keys)
        assert sum(row[excluded_column] is not None for row in rows) == len(loaded_keys)
