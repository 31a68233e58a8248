"""Target tables and validation rules for the four input feeds."""

from __future__ import annotations

from dataclasses import dataclass

from holdfast import labels, tables
from holdfast.schema import Field, Table, text


@dataclass(frozen=True)
class Feed:
    """A raw source table and the warehouse table it is loaded into.

    A valid row has a non-null key and `also_required` columns, and does not match the SQL
    predicate `incomplete_when`. `ranges` lists the range checks to apply, in order of precedence.
    """

    raw: Table
    target: Table
    also_required: tuple[str, ...] = ()
    incomplete_when: str = "false"
    ranges: tuple[str, ...] = ()
    needs_known_customer: bool = False

    @property
    def name(self) -> str:
        return self.raw.name

    @property
    def key(self) -> str:
        return self.raw.fields[0].name

    @property
    def date(self) -> str:
        """The name of the event date column."""
        return next(field.name for field in self.raw.fields if field.type == "date")

    @property
    def required(self) -> tuple[str, ...]:
        return (self.key, *self.also_required)

    @property
    def delivered(self) -> tuple[Field, ...]:
        """The source record's fields in order, excluding the timestamp added at ingestion."""
        return tuple(field for field in self.raw.fields if not field.stamped)

    @property
    def staging(self) -> Table:
        """The staging table for parsed, typed input lines."""
        return Table(
            f"staged_{self.name}", (Field("line_id", "bigint"), *self.raw.fields)
        )

    @property
    def quarantine(self) -> Table:
        """The quarantine table for rejected rows, with the rejection reason and load id."""
        return Table(
            f"refused_{self.name}", (*self.raw.fields, text("outcome"), text("load_id"))
        )


CUSTOMER_FEED = Feed(tables.RAW_CUSTOMERS, tables.CUSTOMERS, ranges=("under_age",))
PAYMENT_FEED = Feed(
    tables.RAW_PAYMENTS,
    tables.PAYMENTS,
    also_required=("customer_id", "transaction_date"),
    ranges=("out_of_calendar", "negative_amount"),
    needs_known_customer=True,
)
SESSION_FEED = Feed(tables.RAW_SESSIONS, tables.SESSIONS)
# A high-priority ticket must be written with its escalation, which requires a customer_id.
TICKET_FEED = Feed(
    tables.RAW_TICKETS,
    tables.TICKETS,
    incomplete_when=f"priority_level = '{labels.URGENT_TICKET}' AND customer_id IS NULL",
)

FACT_FEEDS = (PAYMENT_FEED, SESSION_FEED, TICKET_FEED)
FEEDS = (CUSTOMER_FEED, *FACT_FEEDS)
