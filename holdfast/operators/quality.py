"""Ten data quality checks on the warehouse tables and the outputs of a run."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from operator import attrgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, grouping

from holdfast import labels
from holdfast.frames import from_records, union
from holdfast.operators.calendar import build_month_calendar
from holdfast.settings import Period


class QualityCheckError(AssertionError):
    """A quality check failed in strict mode."""

    def __init__(self, check_id: int, check_name: str, violations: int) -> None:
        super().__init__(
            f"check {check_id} failed with {violations} violations: {check_name}"
        )
        self.check_id = check_id


@dataclass(frozen=True)
class QualityInputs:
    """The tables to check. Every month in `period` is expected to have payments."""

    customers: DataFrame
    payments: DataFrame
    features: DataFrame
    revenue: DataFrame
    queue: DataFrame
    trail: DataFrame
    period: Period


@dataclass(frozen=True)
class QualityCheck:
    """A single data quality check.

    `evidence` returns the DataFrame to check, and `violations` returns a per-row count that is
    summed to get the result. Checks with the same `evidence` share one scan. If `needs_evidence`
    is set, the check fails when the DataFrame is empty or all counts are null.
    """

    check_id: int
    name: str
    evidence: Callable[[QualityInputs], DataFrame]
    violations: Callable[[], Column]
    needs_evidence: bool = False


_features, _revenue, _queue = map(attrgetter, ("features", "revenue", "queue"))


def _aggregate_row_counts(subject: QualityInputs) -> DataFrame:
    """Count rows per customer (flagged `by_customer`) and per month, scanning each table once."""
    payments = subject.payments.selectExpr(
        "customer_id",
        "transaction_month AS month_start",
        "1 AS payments",
        "IF(amount < 0, 1, NULL) AS negative_payments",
    )
    combined = union(
        [
            payments,
            subject.customers.selectExpr("customer_id", "1 AS customers"),
            subject.features.selectExpr("customer_id", "1 AS features"),
            subject.trail.selectExpr("1 AS audit_entries"),
            build_month_calendar(payments.sparkSession, subject.period).select(
                "month_start"
            ),
        ]
    )
    count_cols = (
        "payments",
        "negative_payments",
        "customers",
        "features",
        "audit_entries",
    )
    return combined.groupingSets(
        [["customer_id"], ["month_start"]], "customer_id", "month_start"
    ).agg(
        (grouping("customer_id") == 0).alias("by_customer"),
        *(count(name).alias(name) for name in count_cols),
    )


def _customers_without_features() -> Column:
    return _unmatched_count("customers", "features")


def _scores_out_of_range() -> Column:
    return _out_of_range("churn_risk_score", 100)


def _probabilities_out_of_range() -> Column:
    return _out_of_range("predicted_churn_probability", 1)


def _unknown_bands() -> Column:
    return _not_in_domain("risk_level", labels.RISK_LEVELS)


def _unknown_priorities() -> Column:
    return _not_in_domain("intervention_priority", labels.ACTION_PRIORITIES)


def _duplicate_feature_customers() -> Column:
    return expr("int(by_customer AND features > 1)")


def _orphan_payments() -> Column:
    return _unmatched_count("payments", "customers")


def _negative_amounts() -> Column:
    return expr("IF(by_customer, negative_payments, 0)")


def _missing_audit_entries() -> Column:
    return expr("IF(by_customer, customers - audit_entries, 0)")


def _months_without_payments() -> Column:
    return expr("int(month_start IS NOT NULL AND payments = 0)")


def _unmatched_count(left_col: str, right_col: str) -> Column:
    """Return a customer's `left_col` count if `right_col` is 0. As in a join, null ids never match."""
    return expr(
        f"IF(by_customer AND (customer_id IS NULL OR {right_col} = 0), {left_col}, 0)"
    )


def _out_of_range(column: str, upper_bound: int) -> Column:
    return expr(f"int({column} NOT BETWEEN 0 AND {upper_bound})")


def _not_in_domain(column: str, allowed: Iterable[str]) -> Column:
    return (~col(column).isin(*allowed)).cast("int")


CHECKS = (
    QualityCheck(
        1,
        "every customer has features",
        _aggregate_row_counts,
        _customers_without_features,
    ),
    QualityCheck(
        2, "scores lie within 0 to 100", _features, _scores_out_of_range, True
    ),
    QualityCheck(
        3,
        "probabilities lie within 0 to 1",
        _revenue,
        _probabilities_out_of_range,
        True,
    ),
    QualityCheck(4, "risk levels are known bands", _features, _unknown_bands),
    QualityCheck(5, "action priorities are known", _queue, _unknown_priorities),
    QualityCheck(
        6,
        "no customer has two feature rows",
        _aggregate_row_counts,
        _duplicate_feature_customers,
    ),
    QualityCheck(
        7, "every payment has a known customer", _aggregate_row_counts, _orphan_payments
    ),
    QualityCheck(8, "no payment is negative", _aggregate_row_counts, _negative_amounts),
    QualityCheck(
        9,
        "the audit trail is as long as the dimension",
        _aggregate_row_counts,
        _missing_audit_entries,
    ),
    QualityCheck(
        10, "every month has payments", _aggregate_row_counts, _months_without_payments
    ),
)


def quality_report(
    subject: QualityInputs, checks: Iterable[QualityCheck] = CHECKS
) -> DataFrame:
    """Return one row per check with its violation count and whether it passed."""
    checks, exprs_by_source = tuple(checks), defaultdict(list)
    for check in checks:
        exprs_by_source[check.evidence].append(
            check.violations().alias(str(check.check_id))
        )
    violations = union(
        source(subject).select(exprs) for source, exprs in exprs_by_source.items()
    )
    totals = (
        violations.agg(*(F.sum(name).alias(name) for name in violations.columns))
        .unpivot([], violations.columns, "check_id", "total")
        .selectExpr("int(check_id) AS check_id", "total")
    )
    check_metadata = from_records(
        subject.customers.sparkSession,
        [
            {
                "check_id": c.check_id,
                "check_name": c.name,
                "needs_evidence": c.needs_evidence,
            }
            for c in checks
        ],
        "check_id int, check_name string, needs_evidence boolean",
    )
    return check_metadata.join(totals, "check_id", "left").selectExpr(
        "check_id",
        "check_name",
        "greatest(total, 0) AS violations",
        "coalesce(total <= 0, NOT needs_evidence) AS passed",
    )


def first_failure(report: DataFrame) -> QualityCheckError | None:
    """Return an error for the failed check with the lowest id, or None if all passed."""
    failed = report.where("NOT passed").orderBy("check_id").first()
    return failed and QualityCheckError(
        failed.check_id, failed.check_name, failed.violations
    )
