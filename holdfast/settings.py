"""Run configuration: the as-of date, scoring model and payment calendar.

Operators never read the system clock, so any run can be reproduced or backdated.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from decimal import Decimal


@dataclass(frozen=True)
class ScoreModel:
    """Weights and thresholds of the rule-based churn score."""

    inactivity_weight: Decimal = Decimal("0.35")
    failure_weight: Decimal = Decimal(15)
    ticket_weight: Decimal = Decimal(10)
    cap: int = 100
    medium_from: int = 50
    high_from: int = 80
    never_active_days: int = 999
    retry_from_failures: int = 2
    re_engage_from_days: int = 30
    support_from_tickets: int = 5

    def __post_init__(self) -> None:
        weights = self.weights.values()
        if any(isinstance(weight, float) for weight in weights):
            raise TypeError(
                "give weights as Decimal or int; a float would make scores inexact"
            )
        if min(weights) < 0 or self.decimal_places > 6:
            raise ValueError(
                "weights must not be negative or have more than six decimal places"
            )
        if not self.medium_from <= self.high_from <= self.cap:
            raise ValueError("thresholds must satisfy medium_from <= high_from <= cap")

    @property
    def weights(self) -> dict[str, Decimal]:
        """The points per unit of each signal, keyed by column name."""
        return {
            "inactivity_days": self.inactivity_weight,
            "failed_payments": self.failure_weight,
            "support_ticket_count": self.ticket_weight,
        }

    @property
    def decimal_places(self) -> int:
        """The maximum decimal scale across all weights."""
        return max(
            0,
            *(-Decimal(weight).as_tuple().exponent for weight in self.weights.values()),
        )


@dataclass(frozen=True)
class Period:
    """An inclusive date range from `first` to `last`."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"the period starts on {self.first}, after its end {self.last}"
            )

    @classmethod
    def ending(cls, end_date: date, days: int) -> Period:
        """Return the period of `days` days ending on `end_date`, inclusive."""
        return cls(end_date - timedelta(days=days - 1), end_date)

    @property
    def days(self) -> int:
        return (self.last - self.first).days + 1


@dataclass(frozen=True)
class Run:
    """Configuration for a single run.

    A valid payment date falls within `calendar` or in a month whose first day is in `added_months`.
    """

    as_of: date
    model: ScoreModel = ScoreModel()
    calendar: Period = Period(date(2024, 1, 1), date(2027, 12, 31))
    added_months: tuple[date, ...] = ()

    @property
    def time(self) -> datetime:
        """The audit timestamp for the run's rows: 23:59:59 on the as-of date."""
        return datetime.combine(self.as_of, time(23, 59, 59))

    @property
    def history(self) -> Period:
        """The period from the start of the calendar to the as-of date."""
        return Period(self.calendar.first, self.as_of)
