"""Upsert the ticket feed into the tickets table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from holdfast.feeds import TICKET_FEED
from holdfast.frames import run_concurrently, bloom_prefilter
from holdfast.operators import conform
from holdfast.operators.corrections import merge_tickets
from holdfast.operators.keys import with_unique_keys
from holdfast.plans.intake import read_pending_batch
from holdfast.plans.queue import queue_escalations
from holdfast.schema import Field, text
from holdfast.settings import Run
from holdfast.sources.extract import Extract
from holdfast.sources.warehouse import Warehouse
from holdfast.sources.workspace import scratch_table
from holdfast.tables import TICKETS

# The tickets table after a merge, with columns recording the merge result for each row.
MERGED_TICKETS = TICKETS.extended(text("action"), Field("escalated", "boolean"))

_JOB_NAME = "upsert"


def upsert_tickets(warehouse: Warehouse, extract: Extract, run: Run) -> DataFrame:
    """Insert new tickets and update the priority and resolution of existing ones.

    Only tickets inserted as high priority are escalated; raising an existing ticket's priority
    never triggers an escalation. Returns the merged table.
    """
    with warehouse.change() as txn:
        batch = read_pending_batch(txn, extract, TICKET_FEED.raw, _JOB_NAME)
        if batch is None:
            return txn.read(MERGED_TICKETS)
        existing = txn.read(TICKETS)
        validated = conform.validate(batch.rows, TICKET_FEED, run)
        valid = validated.where("outcome IS NULL")
        invalid = validated.where("outcome IS NOT NULL").withColumn(
            "load_id", lit(batch.name)
        )

        candidate_matches = bloom_prefilter(existing, valid, TICKET_FEED.key)
        new = conform.settle_keys(valid, TICKET_FEED, candidate_matches).where(
            conform.IS_LOADED
        )
        keyed = with_unique_keys(
            new, TICKETS.serial, txn.last_key(TICKETS), TICKET_FEED.key
        )
        with scratch_table(keyed.drop("outcome"), "new-tickets") as inserts:
            merged, *_ = run_concurrently(
                warehouse.spark,
                lambda: txn.replace(
                    MERGED_TICKETS, merge_tickets(existing, inserts, valid)
                ),
                lambda: queue_escalations(txn, inserts),
                lambda: txn.append(TICKET_FEED.quarantine, invalid),
                lambda: batch.record(txn, TICKET_FEED.raw),
            )
    return merged
