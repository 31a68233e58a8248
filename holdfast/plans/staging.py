"""Ingest raw CSV lines into one typed staging table per feed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from holdfast.feeds import FEEDS, Feed
from holdfast.frames import run_concurrently
from holdfast.operators import lines
from holdfast.operators.keys import with_gapless_keys
from holdfast.operators.skew import join_lookup
from holdfast.schema import Field, Table, audit_timestamp, text, uuid
from holdfast.sources.warehouse import Transaction, Warehouse
from holdfast.sources.workspace import scratch_table
from holdfast.tables import FEED_LINES

# Tracks every processed line so that reruns are idempotent.
LINE_LEDGER = Table(
    "line_ledger",
    (
        Field("line_id", "bigint"),
        text("feed"),
        text("file_name"),
        text("outcome"),
        uuid("record_id"),
        uuid("customer_id"),
        Field("record_date", "date"),
    ),
    serial="line_id",
)
# Deliveries may reuse line numbers and file names, so the ledger also stores the arrival time
# and a line hash to distinguish them.
_FULL_LEDGER = LINE_LEDGER.extended(
    audit_timestamp("received_at"), Field("line_hash", "bigint")
)
_LINE_HASH = "xxhash64(feed, file_name, received_at, line) AS line_hash"
REJECTED_LINES = Table("refused_lines", (*FEED_LINES.fields, text("outcome")))


def stage_lines(warehouse: Warehouse, raw_lines: DataFrame) -> DataFrame:
    """Stage unprocessed lines, quarantine the invalid ones and return each line's outcome.

    A line counts as processed only if its number, feed, file name, arrival time and text all
    match a ledger entry.
    """
    hashed = raw_lines.selectExpr("*", _LINE_HASH)
    with warehouse.change() as txn:
        ledger = txn.read(_FULL_LEDGER)
        return _stage_new_lines(
            txn, hashed.join(ledger, ["line_id", "line_hash"], "left_anti")
        )


def stage_files(warehouse: Warehouse, feed: Feed, path: str) -> DataFrame:
    """Stage new or modified CSV files under `path`, assigning sequential line IDs."""
    raw_lines = warehouse.spark.read.text(path).selectExpr(
        f"'{feed.name}' AS feed",
        "_metadata.file_path AS file_name",
        "value AS line",
        "CAST(_metadata.file_modification_time AS timestamp_ntz) AS received_at",
        "struct(_metadata.file_block_start, monotonically_increasing_id()) AS place",
    )
    with warehouse.change() as txn:
        processed_files = (
            txn.read(_FULL_LEDGER).select("file_name", "received_at").distinct()
        )
        new_lines = with_gapless_keys(
            join_lookup(
                raw_lines, processed_files, processed_files.columns, "left_anti"
            ),
            LINE_LEDGER.serial,
            txn.last_key(LINE_LEDGER),
            ["received_at", "file_name", "place"],
        )
        return _stage_new_lines(txn, new_lines.selectExpr("*", _LINE_HASH))


def _stage_new_lines(txn: Transaction, new_lines: DataFrame) -> DataFrame:
    already_staged = txn.read(LINE_LEDGER).where(f"outcome = '{lines.STAGED}'")
    parsed = lines.parse_lines(new_lines, FEEDS)
    with scratch_table(
        lines.reject_duplicate_keys(parsed, already_staged), "lines"
    ) as classified:
        outputs = {
            _FULL_LEDGER: lines.with_record_metadata(classified, FEEDS),
            REJECTED_LINES: lines.filter_rejected_lines(classified),
            **{feed.staging: lines.to_staging_rows(classified, feed) for feed in FEEDS},
        }
        writes = (partial(txn.append, table, df) for table, df in outputs.items())
        outcomes, *_ = run_concurrently(txn.spark, *writes)
    return outcomes.select(LINE_LEDGER.columns)
