"""Streaming escalation of high-priority tickets, independent of the nightly run.

No watermark is set, so late tickets are escalated regardless of age.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from holdfast.feeds import TICKET_FEED
from holdfast.frames import run_concurrently
from holdfast.functions.conditions import IS_URGENT
from holdfast.operators.interventions import find_unroutable_tickets
from holdfast.plans.loading import load_rows
from holdfast.plans.queue import queue_escalations
from holdfast.schema import Table
from holdfast.settings import Run
from holdfast.sources.extract import Extract
from holdfast.sources.warehouse import Transaction
from holdfast.streaming.sink import Sink
from holdfast.tables import ESCALATIONS, TICKETS

TICKETS_WITHOUT_CUSTOMER = Table("unaddressed_tickets", TICKETS.fields)


def start_escalations(stored_tickets: DataFrame, sink: Sink) -> StreamingQuery:
    """Escalate urgent tickets stored by another system, quarantining those with no customer."""

    def escalate_batch(txn: Transaction, tickets: DataFrame, _: int) -> None:
        run_concurrently(
            txn.spark,
            lambda: queue_escalations(txn, tickets),
            lambda: txn.append(
                TICKETS_WITHOUT_CUSTOMER, find_unroutable_tickets(tickets)
            ),
        )

    urgent_tickets = stored_tickets.where(IS_URGENT)
    return sink.start(
        "escalations",
        urgent_tickets,
        escalate_batch,
        [ESCALATIONS, TICKETS_WITHOUT_CUSTOMER],
    )


def start_ticket_load(files: Extract, sink: Sink, run: Run) -> StreamingQuery:
    """Load and escalate raw tickets using the same rules as the batch load.

    Tickets are deduplicated against the ticket table, so duplicates are detected however late they
    arrive; each micro-batch reads only the id buckets it touches. Deduplication keeps the earliest
    created record, which may be in any pending file, so each micro-batch processes the whole
    backlog even if `files` is rate-limited.
    """

    def load_batch(txn: Transaction, tickets: DataFrame, batch_id: int) -> None:
        load_rows(txn, TICKET_FEED, tickets, f"stream-{batch_id}", run)

    raw_tickets = replace(files, files_per_batch=None).stream(TICKET_FEED.raw)
    target_tables = [TICKETS, ESCALATIONS, TICKET_FEED.quarantine]
    return sink.start("ticket_load", raw_tickets, load_batch, target_tables)
