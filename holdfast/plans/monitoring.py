"""Record and summarize job stage durations."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from holdfast.frames import from_records
from holdfast.sources.warehouse import Warehouse
from holdfast.tables import STAGE_LOG

_log = logging.getLogger(__name__)


@contextmanager
def stage_timer(
    warehouse: Warehouse,
) -> Iterator[Callable[[str], AbstractContextManager]]:
    """Time named stages and log the completed ones in a single write, even if a later one fails."""
    entries = []

    @contextmanager
    def time_stage(name: str) -> Iterator[None]:
        start_time = time.perf_counter()
        yield
        elapsed_ms = round(1000 * (time.perf_counter() - start_time), 2)
        now = datetime.now(timezone.utc).replace(tzinfo=None).isoformat()
        entries.append(
            {"query_name": name, "execution_time_ms": elapsed_ms, "logged_at": now}
        )
        _log.info("stage %s took %.0f ms", name, elapsed_ms)

    try:
        yield time_stage
    finally:
        if entries:
            with warehouse.change() as txn:
                first_id = txn.last_key(STAGE_LOG) + 1
                records = [
                    {"log_id": log_id, **entry}
                    for log_id, entry in enumerate(entries, first_id)
                ]
                txn.append(
                    STAGE_LOG, from_records(warehouse.spark, records, STAGE_LOG.ddl)
                )


def stage_times(stage_log: DataFrame) -> DataFrame:
    """Return each stage's median, maximum and latest duration, and its latest-to-median ratio."""
    return (
        stage_log.groupBy(expr("query_name AS stage"))
        .agg(
            expr("count(*) AS runs"),
            expr("percentile_approx(execution_time_ms, 0.5) AS median_ms"),
            expr("max(execution_time_ms) AS worst_ms"),
            expr("max_by(execution_time_ms, log_id) AS latest_ms"),
            expr("max_by(logged_at, log_id) AS latest_at"),
        )
        .selectExpr("*", "try_divide(double(latest_ms), median_ms) AS latest_to_median")
    )
