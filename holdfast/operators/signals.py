"""Derive each customer's five churn signals from payments, sessions and tickets.

Each fact row is first mapped to its contribution to a few totals. The aggregations are associative
and commutative, so the full refresh, incremental refresh, history and live scores all share one
definition. Averages are computed only in the final step.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, when

from holdfast.frames import hint_shuffle_if_large, union
from holdfast.functions.conditions import IS_FAILED
from holdfast.functions.money import exact_ratio
from holdfast.functions.scoring import inactivity_days
from holdfast.settings import Run, ScoreModel
from holdfast.sources.extract import TableSource
from holdfast.tables import CUSTOMERS, PAYMENTS, SESSIONS, TICKETS

SCORE_SIGNALS = ("inactivity_days", "failed_payments", "support_ticket_count")
SIGNALS = (*SCORE_SIGNALS, "avg_monthly_spend", "avg_session_duration")

# Maps each total column to the aggregate function that merges its partial values.
_AGGREGATIONS = {
    "last_activity_date": "max",
    "session_minutes": "sum",
    "timed_sessions": "sum",
    "failed_payments": "sum",
    "payment_amount": "sum",
    "priced_payments": "sum",
    "support_ticket_count": "sum",
}


class Facts(NamedTuple):
    """The three fact tables, as batch or streaming DataFrames."""

    payments: DataFrame
    sessions: DataFrame
    tickets: DataFrame

    @classmethod
    def read(cls, tables: TableSource) -> Facts:
        return cls(tables.read(PAYMENTS), tables.read(SESSIONS), tables.read(TICKETS))

    def where(self, condition: Column | str) -> Facts:
        return Facts(*(df.where(condition) for df in self))

    def for_score(self) -> Facts:
        """Return only the facts used for scoring: failed payments, sessions and tickets."""
        return Facts(self.payments.where(IS_FAILED), self.sessions, self.tickets)

    def dated_through(self, cutoff: date) -> Facts:
        """Keep facts dated on or before `cutoff`, regardless of arrival time. Drop null dates."""
        return Facts(
            self.payments.where(f"transaction_date <= DATE '{cutoff}'"),
            self.sessions.where(f"activity_date <= DATE '{cutoff}'"),
            self.tickets.where(f"ticket_date <= DATE '{cutoff}'"),
        )

    def contributions(self) -> list[DataFrame]:
        """Return each row's contribution to customer totals, with `event_date` and arrival time."""
        return [
            _session_contributions(self.sessions),
            _payment_contributions(self.payments),
            _ticket_contributions(self.tickets),
        ]

    def usage_totals(self) -> DataFrame:
        """Return session and ticket totals for every customer id in either table."""
        sessions, _, tickets = self.contributions()
        return add_up(union([add_up(sessions), add_up(tickets)]))

    def with_usage(self, usage: DataFrame) -> AggregatedFacts:
        """Return these facts with precomputed `usage_totals` replacing sessions and tickets."""
        return AggregatedFacts([usage, _payment_contributions(self.payments)])


class AggregatedFacts(NamedTuple):
    """A pre-aggregated substitute for `Facts` that can be reused across summaries.

    Each part holds row-level or aggregated contributions. No two parts share a total column.
    """

    parts: list[DataFrame]

    def contributions(self) -> list[DataFrame]:
        return self.parts


def add_up(totals: DataFrame, *by: str, also: tuple[Column, ...] = ()) -> DataFrame:
    """Aggregate contributions or partial totals, grouped by customer and the `by` columns."""
    agg_exprs = [
        expr(f"{_AGGREGATIONS[name]}({name}) AS {name}")
        for name in _total_columns(totals)
    ]
    valid_totals = totals.where("customer_id IS NOT NULL")
    return valid_totals.groupBy("customer_id", *by).agg(*agg_exprs, *also)


def customer_totals(facts: Facts) -> DataFrame:
    """Return all totals for every customer id in the fact tables."""
    return add_up(union(map(add_up, facts.contributions())))


def running_totals(totals: DataFrame, date_col: str, *by: str) -> DataFrame:
    """Replace each total with its cumulative value over `date_col`, per customer and `by` columns.

    The input must already be aggregated by day, which limits each window to one row per day.
    """
    window = (
        f"OVER (PARTITION BY {', '.join(['customer_id', *by])} ORDER BY {date_col})"
    )
    return totals.withColumns(
        {
            name: expr(f"{_AGGREGATIONS[name]}({name}) {window}")
            for name in _total_columns(totals)
        }
    )


def with_signals(
    totals: DataFrame, as_of: Column | date, model: ScoreModel
) -> DataFrame:
    """Add the five signal columns. The input totals are null for customers without facts."""

    def zero_if_empty(count_col: str, mean: Column) -> Column:
        # Avoid coalesce: with ANSI mode off, it would turn an overflowing mean into zero.
        return when(expr(f"{count_col} > 0"), mean).otherwise(expr("0.00"))

    return totals.withColumns(
        {
            **score_signals(as_of, model),
            "avg_monthly_spend": zero_if_empty("priced_payments", _mean_spend()),
            "avg_session_duration": zero_if_empty("timed_sessions", _mean_minutes()),
        }
    )


def score_signals(as_of: Column | date, model: ScoreModel) -> dict[str, Column]:
    """Return expressions that derive the three scoring signals from the total columns."""
    return {
        "inactivity_days": inactivity_days("last_activity_date", as_of, model),
        "failed_payments": expr("coalesce(failed_payments, 0)"),
        "support_ticket_count": expr("coalesce(support_ticket_count, 0)"),
    }


def risk_summary(
    customers: DataFrame, facts: Facts | AggregatedFacts, run: Run
) -> DataFrame:
    """Return every customer with their five signals. Facts of unknown customers are ignored.

    Each fact table is aggregated to one row per customer before the join. This avoids join
    fan-out as well as skew from customers with many rows.
    """
    return _build_summary(customers, map(add_up, facts.contributions()), run)


def summary_with_followup(
    customers: DataFrame, facts: Facts, run: Run, end_date: date
) -> DataFrame:
    """Compute the summary as of the run date, and `later_sessions` in the same pass.

    `later_sessions` counts sessions after the run date, up to and including `end_date`. It is null
    if the customer has no sessions at all on or before `end_date`.
    """
    is_observed = f"event_date <= DATE '{run.as_of}'"
    sessions = _session_contributions(facts.dated_through(end_date).sessions)
    masked_cols = {
        name: expr(f"IF({is_observed}, {name}, NULL)")
        for name in _total_columns(sessions)
    }
    later_count = expr(f"count_if(NOT {is_observed}) AS later_sessions")
    _, *others = facts.dated_through(run.as_of).contributions()
    rollups = [
        add_up(sessions.withColumns(masked_cols), also=(later_count,)),
        *map(add_up, others),
    ]
    return _build_summary(customers, rollups, run)


def summarize(
    tables: TableSource, run: Run, totals: AggregatedFacts | None = None
) -> DataFrame:
    """Return the `risk_summary` for `tables`, using precomputed `totals` if provided."""
    return risk_summary(tables.read(CUSTOMERS), totals or Facts.read(tables), run)


def session_rollup(sessions: DataFrame) -> DataFrame:
    """Return the latest session date and mean duration per customer, null if all values are null."""
    return add_up(_session_contributions(sessions)).select(
        "customer_id",
        "last_activity_date",
        _mean_minutes().alias("avg_session_duration"),
    )


def payment_rollup(payments: DataFrame) -> DataFrame:
    """Return each customer's failed payment count and mean payment amount, including failures."""
    return add_up(_payment_contributions(payments)).select(
        "customer_id", "failed_payments", _mean_spend().alias("avg_monthly_spend")
    )


def ticket_rollup(tickets: DataFrame) -> DataFrame:
    """Count tickets per customer, regardless of priority, status or age."""
    return add_up(_ticket_contributions(tickets))


def _build_summary(
    customers: DataFrame, rollups: Iterable[DataFrame], run: Run
) -> DataFrame:
    totals = customers
    for rollup in rollups:
        totals = totals.join(hint_shuffle_if_large(rollup), "customer_id", "left")
    return with_signals(totals, run.as_of, run.model)


def _session_contributions(sessions: DataFrame) -> DataFrame:
    return sessions.selectExpr(
        "customer_id",
        "activity_date AS event_date",
        "created_at",
        "activity_date AS last_activity_date",
        "CAST(session_duration_minutes AS bigint) AS session_minutes",
        "IF(session_duration_minutes IS NULL, 0L, 1L) AS timed_sessions",
    )


def _payment_contributions(payments: DataFrame) -> DataFrame:
    return payments.selectExpr(
        "customer_id",
        "transaction_date AS event_date",
        "created_at",
        f"IF({IS_FAILED}, 1L, 0L) AS failed_payments",
        "amount AS payment_amount",
        "IF(amount IS NULL, 0L, 1L) AS priced_payments",
    )


def _ticket_contributions(tickets: DataFrame) -> DataFrame:
    return tickets.selectExpr(
        "customer_id",
        "ticket_date AS event_date",
        "created_at",
        "1L AS support_ticket_count",
    )


def _total_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name in _AGGREGATIONS]


def _mean_spend() -> Column:
    return exact_ratio("payment_amount", "priced_payments", "decimal(12,2)")


def _mean_minutes() -> Column:
    return exact_ratio("session_minutes", "timed_sessions", "decimal(10,2)")
