"""Registry of named streaming jobs that consume files from an input directory."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql.streaming import StreamingQuery

from holdfast.operators.signals import Facts
from holdfast.settings import Run
from holdfast.sources.extract import Extract
from holdfast.streaming.customers import start_audit, start_dimension_updates
from holdfast.streaming.payments import start_payment_staging, start_retry_alerts
from holdfast.streaming.scores import start_scoring
from holdfast.streaming.sessions import start_daily_engagement, start_dormancy_alerts
from holdfast.streaming.sink import Sink
from holdfast.streaming.tickets import start_escalations, start_ticket_load
from holdfast.tables import (
    CUSTOMER_CHANGES,
    FACT_TABLES,
    FEED_LINES,
    PAYMENTS,
    SESSIONS,
    TICKETS,
)

STREAMS: dict[str, Callable[[Extract, Sink, Run], StreamingQuery]] = {
    "escalations": lambda source, sink, _: start_escalations(
        source.stream(TICKETS), sink
    ),
    "ticket-load": start_ticket_load,
    "audit": lambda source, sink, _: start_audit(source.stream(CUSTOMER_CHANGES), sink),
    "dimension": lambda source, sink, _: start_dimension_updates(
        source.stream(CUSTOMER_CHANGES), sink
    ),
    "payment-files": lambda source, sink, _: start_payment_staging(
        source.stream(FEED_LINES), sink
    ),
    "retry-alerts": lambda source, sink, _: start_retry_alerts(
        source.stream(PAYMENTS), sink
    ),
    "scores": lambda source, sink, run: start_scoring(
        Facts(*map(source.stream, FACT_TABLES)), sink, run
    ),
    "dormancy-alerts": lambda source, sink, _: start_dormancy_alerts(
        source.stream(SESSIONS), sink
    ),
    "engagement": lambda source, sink, _: start_daily_engagement(
        source.stream(SESSIONS), sink
    ),
}
