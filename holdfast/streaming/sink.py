"""Write a stream to the warehouse with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from holdfast.schema import Table
from holdfast.sources.warehouse import Transaction, ConcurrentWriteError, Warehouse

BatchHandler = Callable[[Transaction, DataFrame, int], object]

_MAX_RETRIES = 3


@dataclass(frozen=True)
class Sink:
    """The target warehouse and trigger settings for a stream.

    With an `interval` such as '1 minute', the stream runs indefinitely. Without one, it processes
    the available data and stops. Each micro-batch appends small parts to its tables, which are
    compacted every `compact_every` batches.
    """

    warehouse: Warehouse
    interval: str | None = None
    compact_every: int = 100

    def start(
        self,
        name: str,
        stream_df: DataFrame,
        handler: BatchHandler,
        tables_to_compact: Sequence[Table] = (),
        mode: str = "append",
    ) -> StreamingQuery:
        """Start or resume the stream `name`, passing each micro-batch and its id to `handler`.

        A batch's writes are committed atomically with its id, so a committed batch is skipped if
        Spark replays it after a failure. A batch that conflicts with another job's write is retried
        against the latest snapshot.
        """
        marker_name = f"stream/{name}"
        sc = self.warehouse.spark.sparkContext

        def commit_with_retries(batch_df: DataFrame, batch_id: int) -> None:
            for _ in range(_MAX_RETRIES):
                with suppress(ConcurrentWriteError):
                    return commit_batch(batch_df, batch_id)
            return commit_batch(batch_df, batch_id)

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = sc.getLocalProperty("sql.streaming.queryId")
            with self.warehouse.change() as txn:
                last_commit = txn.mark(marker_name)
                if last_commit and last_commit["query"] != query_id:
                    raise RuntimeError(
                        f"the checkpoint of {name} is not the one it published from"
                    )
                if last_commit and last_commit["batch"] >= batch_id:
                    # A stateful stream saves its state only when the batch is computed.
                    batch_df.write.format("noop").mode("append").save()
                    return
                handler(txn, batch_df, batch_id)
                if (batch_id + 1) % self.compact_every == 0:
                    for table in tables_to_compact:
                        txn.compact(table)
                txn.set_mark(marker_name, {"query": query_id, "batch": batch_id})

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.foreachBatch(commit_with_retries)
            .outputMode(mode)
            .option("checkpointLocation", f"{self.warehouse.root}/_checkpoints/{name}")
            .trigger(**trigger)
            .start()
        )
