"""Tests for strict CSV parsing and exactly-once staging. The malformed lines are synthetic."""

import csv
import io
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from holdfast.feeds import FEEDS, SESSION_FEED
from holdfast.frames import from_records
from holdfast.functions.values import csv_fields, violates_field_type
from holdfast.plans.loading import load_staged
from holdfast.plans.staging import LINE_LEDGER, REJECTED_LINES, stage_files, stage_lines
from holdfast.schema import Field, text, uuid
from holdfast.tables import FEED_LINES, SESSIONS
from tests.builders import (
    RUN,
    create_df,
    collect_sorted_rows,
    uid,
    collect_sorted_values,
)
from tests.comparison import assert_matches_reference_sql


def evaluate_column_function(spark, column_fn, values):
    df = from_records(spark, [{"value": value} for value in values], "value string")
    return [result for (result,) in df.select(column_fn(col("value"))).collect()]


@settings(max_examples=15, deadline=None, database=None)
@given(
    records=st.lists(
        st.lists(st.text("a, \"\\'#é😀\t"), min_size=2, max_size=5), max_size=40
    ),
    quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_csv_writer_output_round_trips(spark, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    expected = [[value or None for value in record] for record in records]
    assert (
        evaluate_column_function(spark, csv_fields, buffer.getvalue().splitlines())
        == expected
    )


def test_malformed_quoting_parses_to_null(spark):
    lines = ['"open,b', 'in"side,b', '"a"b,c', ' "a",b', '"a" ,b', 'a,"""']
    assert evaluate_column_function(spark, csv_fields, lines) == [None] * len(lines)


def test_very_long_lines_do_not_cause_stack_overflow(spark):
    lines = ['"' + 'a""' * 100_000 + '"', '"a",' * 100_000, '"' + 'a""' * 100_000]
    assert evaluate_column_function(spark, csv_fields, lines) == [
        ['a"' * 100_000],
        ["a"] * 100_000 + [None],
        None,
    ]


@pytest.mark.parametrize(
    ("field", "accepted", "refused"),
    [
        (
            Field("n", "int"),
            {"+007": 7, "-2147483648": -(2**31)},
            ["2147483648", " 7", "7\n", "7.0", "1e3", "+", "٣"],
        ),
        (
            Field("amount", "decimal(12,2)"),
            {
                "-1.005": Decimal("-1.01"),
                "9999999999.994": Decimal("9999999999.99"),
                "3": 3,
            },
            ["9999999999.995", "5.", ".5", "1e3", "12,50", "NaN", "9" * 500],
        ),
        (
            Field("day", "date"),
            {"2024-02-29": date(2024, 2, 29)},
            [
                "2026-02-29",
                "2026-6-1",
                "2026-06",
                "2026-06-01T00",
                "0000-01-01",
                "01/06/2026",
            ],
        ),
        (
            uuid("id"),
            {uid(1).upper(): uid(1).upper()},
            [f"{uid(1)}\n", uid(1)[1:], "n/a"],
        ),
        (text("label", 2), {"😀😀": "😀😀"}, ["abc"]),
    ],
    ids=lambda value: value.name if isinstance(value, Field) else "",
)
def test_type_validation_accepts_only_well_formed_values(
    spark, field, accepted, refused
):
    def parse(column):
        return when(~violates_field_type("value", field), column.cast(field.type))

    parsed = evaluate_column_function(spark, parse, [*accepted, *refused])
    assert parsed == [*accepted.values(), *[None] * len(refused)]


def test_incremental_staging_matches_single_run(spark, warehouse, odd_dir, odd_rows):
    lines_df = create_df(spark, FEED_LINES, odd_rows[FEED_LINES])
    stage_lines(warehouse, lines_df.where("line_id < 900"))
    stage_lines(warehouse, lines_df)
    assert stage_lines(warehouse, lines_df).isEmpty()

    ledger = warehouse.read(LINE_LEDGER)
    assert_matches_reference_sql("staging_ingest", ledger.drop("file_name"), odd_dir)
    classified_df = lines_df.join(ledger.drop("feed", "file_name"), "line_id")
    for feed in FEEDS:
        staged_df = classified_df.where(f"feed = '{feed.name}' AND outcome = 'staged'")
        staging_rows = collect_sorted_rows(
            warehouse.read(feed.staging), "line_id", feed.key, feed.date, "created_at"
        )
        assert staging_rows == collect_sorted_rows(
            staged_df, "line_id", "record_id", "record_date", "received_at"
        )
    rejected_df = classified_df.where("outcome NOT IN ('staged', 'skipped')")
    assert collect_sorted_rows(warehouse.read(REJECTED_LINES)) == collect_sorted_rows(
        rejected_df, *REJECTED_LINES.columns
    )


@pytest.mark.usefixtures("as_if_large")
def test_input_files_load_into_warehouse_through_staging(warehouse, tmp_path):
    header = ",".join(field.name for field in SESSION_FEED.delivered)
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()

    def write_and_stage(file_name, *lines):
        (landing_dir / file_name).write_text("\n".join([header, *lines]))
        return collect_sorted_rows(
            stage_files(warehouse, SESSION_FEED, str(landing_dir)), "line_id", "outcome"
        )

    first_outcomes = write_and_stage(
        "a.csv", f"{uid(1)},,2026-06-01,5,1,Reports", f"{uid(1)},,,6,,", "cut off,"
    )
    assert first_outcomes == [
        (1, "skipped"),
        (2, "staged"),
        (3, "duplicate_key"),
        (4, "malformed"),
    ]
    load_staged(warehouse, SESSION_FEED, RUN)
    second_outcomes = write_and_stage(
        "b.csv", f"{uid(1).upper()},,,7,,", f"{uid(2)},,,8,,"
    )
    assert second_outcomes == [(5, "skipped"), (6, "duplicate_key"), (7, "staged")]
    load_staged(warehouse, SESSION_FEED, RUN)

    assert collect_sorted_values(
        warehouse.read(SESSIONS), "session_duration_minutes"
    ) == [5, 8]
    assert warehouse.read(SESSION_FEED.staging).isEmpty()
    assert warehouse.read(SESSION_FEED.quarantine).isEmpty()


def test_supplied_line_ids_do_not_collide_with_file_line_ids(
    spark, warehouse, tmp_path
):
    (tmp_path / "a.csv").write_text("\n".join(f"{uid(n)},,,,," for n in range(3)))
    stage_files(warehouse, SESSION_FEED, str(tmp_path / "a.csv"))
    lines = [
        {
            "line_id": line_id,
            "feed": SESSION_FEED.name,
            "line": f"{uid(10 + line_id)},,,,,",
        }
        for line_id in range(1, 5)
    ]
    outcomes = stage_lines(warehouse, create_df(spark, FEED_LINES, lines))
    assert collect_sorted_values(outcomes, "outcome") == ["staged"] * 4
    assert warehouse.read(SESSION_FEED.staging).count() == 7
