"""Score customers continuously from streams of sessions, payments and tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from holdfast.frames import union
from holdfast.functions.scoring import WIDE_SCORE
from holdfast.operators.scoring import score_totals
from holdfast.operators.signals import SCORE_SIGNALS, Facts, add_up
from holdfast.schema import Field, Table, text, uuid
from holdfast.settings import Run
from holdfast.sources.partitions import upsert
from holdfast.sources.warehouse import Transaction, Snapshot
from holdfast.streaming.sink import Sink
from holdfast.tables import CUSTOMERS

_STATE_COLUMNS = (
    "customer_id",
    "last_activity_date",
    "failed_payments",
    "support_ticket_count",
)

LIVE_SCORES = Table(
    "live_scores",
    (
        uuid("customer_id"),
        Field("last_activity_date", "date"),
        Field("inactivity_days", "int"),
        Field("failed_payments", "bigint"),
        Field("support_ticket_count", "bigint"),
        Field("churn_risk_score", WIDE_SCORE),
        text("risk_level", 50),
    ),
).bucketed_by("customer_id")


def start_scoring(facts: Facts, sink: Sink, run: Run) -> StreamingQuery:
    """Maintain three aggregates per customer id in the state store and upsert changed scores."""

    def upsert_batch(txn: Transaction, batch_df: DataFrame, _: int) -> None:
        upsert(txn, LIVE_SCORES, batch_df, ["customer_id"])

    totals_df = add_up(union(facts.contributions()).select(*_STATE_COLUMNS))
    return sink.start(
        "scores", score_totals(totals_df, run), upsert_batch, mode="update"
    )


def current_scores(snapshot: Snapshot, run: Run) -> DataFrame:
    """Return every customer's live score as of the run date.

    Inactivity increases even when no events arrive, so scores are recomputed from the stored
    totals. This also covers customers with no fact rows.
    """
    totals_df = snapshot.read(CUSTOMERS).join(
        snapshot.read(LIVE_SCORES), "customer_id", "left"
    )
    columns = ("customer_id", *SCORE_SIGNALS, "churn_risk_score", "risk_level")
    return score_totals(totals_df, run).select(*columns)
