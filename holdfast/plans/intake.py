"""Exactly-once ingestion from a growing input directory, tracked in a persistent file ledger."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull

from holdfast.frames import from_records, union
from holdfast.functions.values import arrived_within
from holdfast.schema import Field, Table, text
from holdfast.sources.extract import Extract
from holdfast.sources.warehouse import LOOSE_PARTS, Transaction, Snapshot

# `taken_until` is a job's exclusive watermark for a file. Null means the file is fully processed.
FILE_LEDGER = Table(
    "file_ledger",
    (text("job"), text("path"), text("version"), Field("taken_until", "timestamp_ntz")),
)


@dataclass(frozen=True)
class PendingBatch:
    """A job's unprocessed rows and the ledger entries that will mark them as processed.

    `name` is derived only from those entries, so a retry writes the same rows.
    """

    name: str
    rows: DataFrame
    entries: DataFrame

    def record(self, txn: Transaction, feed: Table) -> None:
        """Mark the batch as processed. This takes effect only when `txn` commits."""
        txn.append(get_ledger_table(feed), self.entries)
        txn.compact(get_ledger_table(feed), LOOSE_PARTS)


def get_ledger_table(feed: Table) -> Table:
    """Return the feed's ledger table. Each feed has its own so that feeds can load concurrently."""
    return Table(f"{FILE_LEDGER.name}_{feed.name}", FILE_LEDGER.fields)


def read_pending_batch(
    snapshot: Snapshot,
    source: Extract,
    feed: Table,
    job: str,
    until: datetime | None = None,
    also_by: Sequence[str] = (),
    due_from: Callable[[DataFrame, datetime | None], DataFrame] | None = None,
) -> PendingBatch | None:
    """Return rows not yet processed by `job` or any `also_by` job, or None if no file is pending.

    With `until`, rows whose arrival time is null or at or after that cutoff are deferred to a
    later call. A feed with different time semantics can pass `due_from` to select the rows between
    a watermark and `until`. Fully processed files are not opened; a rewritten file counts as new.
    """

    def filter_by_arrival_time(df: DataFrame, since: datetime | None) -> DataFrame:
        *_, arrival_col = (field.name for field in feed.fields if field.stamped)
        return df.where(arrived_within(arrival_col, since, until))

    watermarks = (
        snapshot.read(get_ledger_table(feed))
        .where(col("job").isin(job, *also_by))
        .groupBy("path", "version")
        .agg(
            expr("any(taken_until IS NULL) AS finished"),
            expr("max(taken_until) AS since"),
        )
    )
    pending_files = (
        source.files(feed)
        .join(watermarks, ["path", "version"], "left")
        .where("finished IS NOT TRUE")
    )
    # Collects one row per pending file, comparable to the file listing Spark holds for a scan.
    pending_files = pending_files.where(
        isnull("since") | arrived_within("since", None, until)
    ).collect()
    if not pending_files:
        return None
    paths_by_watermark = defaultdict(list)
    for file in pending_files:
        paths_by_watermark[file.since].append(file.path)
    row_filter = due_from or filter_by_arrival_time
    batch_df = union(
        row_filter(source.read(feed, paths), since)
        for since, paths in paths_by_watermark.items()
    )
    progress = {"job": job, "taken_until": until and until.isoformat()}
    entries = [
        {"path": file.path, "version": file.version, **progress}
        for file in sorted(pending_files)
    ]
    batch_id = sha256(repr(entries).encode()).hexdigest()[:16]
    return PendingBatch(
        batch_id, batch_df, from_records(source.spark, entries, FILE_LEDGER.ddl)
    )
