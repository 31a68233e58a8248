"""Run data quality checks on a stored run, or use them as a quality gate for the nightly job."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from holdfast import labels
from holdfast.frames import run_concurrently
from holdfast.operators.quality import (
    QualityCheckError,
    QualityInputs,
    first_failure,
    quality_report,
)
from holdfast.operators.signals import Facts, risk_summary
from holdfast.operators.skew import join_lookup
from holdfast.plans import nightly
from holdfast.plans.queue import read_queue
from holdfast.schema import Field, Table, text
from holdfast.settings import Run
from holdfast.sources.extract import TableSource
from holdfast.sources.warehouse import Transaction, Warehouse
from holdfast.sources.workspace import materialize
from holdfast.tables import (
    ACTIONS,
    AUDIT_LOG,
    CUSTOMERS,
    FEATURES,
    PAYMENTS,
    REVENUE_AT_RISK,
    RISK_SUMMARY,
)

_ATTEMPT_ID = Field("attempt_id", "bigint")

QUALITY_REPORTS = Table(
    "quality_reports",
    (
        _ATTEMPT_ID,
        Field("run_date", "date"),
        Field("check_id", "int"),
        text("check_name"),
        Field("violations", "bigint"),
        Field("passed", "boolean"),
    ),
    serial="attempt_id",
)
QUARANTINED_PAYMENTS = Table("set_aside_transactions", (_ATTEMPT_ID, *PAYMENTS.fields))
QUARANTINED_ACTIONS = Table("set_aside_interventions", (_ATTEMPT_ID, *ACTIONS.fields))


@dataclass(frozen=True)
class GatedRunResult:
    """Result of a gated run. Its report and quarantined rows are stored under `attempt_id`."""

    attempt_id: int
    failure: QualityCheckError | None

    @property
    def published(self) -> bool:
        return self.failure is None


def get_stored_run_inputs(tables: TableSource, run: Run) -> QualityInputs:
    """Return quality check inputs from the warehouse tables and stored outputs."""
    return QualityInputs(
        customers=tables.read(CUSTOMERS),
        payments=tables.read(PAYMENTS),
        features=tables.read(FEATURES),
        revenue=tables.read(REVENUE_AT_RISK),
        queue=read_queue(tables),
        trail=tables.read(AUDIT_LOG),
        period=run.history,
    )


def build_planned_run_inputs(
    tables: TableSource, summary: DataFrame, run: Run
) -> QualityInputs:
    """Build quality check inputs with unvalidated features and revenue derived from `summary`."""
    features = nightly.build_feature_rows(summary, run)
    return replace(
        get_stored_run_inputs(tables, run),
        features=features,
        revenue=nightly.build_revenue_rows(features, run),
    )


def check_stored_run(
    warehouse: Warehouse, run: Run, *, strict: bool = False
) -> DataFrame:
    """Run quality checks on the committed tables, then store and return the report.

    With `strict`, raise the error for the failed check with the lowest ID.
    """
    with warehouse.change() as txn:
        report = _store_report(
            txn, _next_attempt_id(txn), get_stored_run_inputs(txn, run), run
        )
    if strict and (failure := first_failure(report)):
        raise failure
    return report


def run_gated(
    warehouse: Warehouse,
    run: Run,
    *,
    repair: bool = False,
    usage: DataFrame | None = None,
) -> GatedRunResult:
    """Run the nightly job and commit its outputs atomically, only if every quality check passes.

    With `repair`, the run excludes payments with a negative amount or unknown customer, and queue
    rows with an unknown priority. Those queue rows are deleted if the run commits. The report and
    quarantined rows are stored whether or not the checks pass.

    Repair does not modify sessions or tickets, so attempts on the same facts can reuse
    `Facts.usage_totals` by passing it as `usage`.
    """
    with warehouse.change() as output_txn:
        payments, sessions, tickets = Facts.read(output_txn)
        with warehouse.change() as quality_txn:
            attempt_id = _next_attempt_id(quality_txn)
            if repair:
                payments, actions = _quarantine_invalid_rows(
                    output_txn, quality_txn, attempt_id
                )
                output_txn.replace(ACTIONS.unchecked(), actions)
            facts = Facts(payments, sessions, tickets)
            if usage is not None:
                facts = facts.with_usage(usage)
            summary = output_txn.replace(
                RISK_SUMMARY, risk_summary(output_txn.read(CUSTOMERS), facts, run)
            )
            inputs = replace(
                build_planned_run_inputs(output_txn, summary, run), payments=payments
            )
            failure = first_failure(_store_report(quality_txn, attempt_id, inputs, run))
        if failure:
            output_txn.discard()
        else:
            nightly.store_features(output_txn, run)
            run_concurrently(
                warehouse.spark,
                lambda: nightly.store_revenue_at_risk(output_txn, run),
                lambda: nightly.store_offers(output_txn, run),
            )
    return GatedRunResult(attempt_id, failure)


def _next_attempt_id(txn: Transaction) -> int:
    return txn.last_key(QUALITY_REPORTS) + 1


def _store_report(
    txn: Transaction, attempt_id: int, inputs: QualityInputs, run: Run
) -> DataFrame:
    metadata_cols = {"attempt_id": lit(attempt_id), "run_date": lit(run.as_of)}
    return txn.append(
        QUALITY_REPORTS, quality_report(inputs).withColumns(metadata_cols)
    )


def _quarantine_invalid_rows(
    tables: TableSource, quality_txn: Transaction, attempt_id: int
) -> tuple[DataFrame, DataFrame]:
    """Quarantine rows that would fail the gate and return the remaining payments and actions."""
    payments, actions = tables.read(PAYMENTS), tables.read(ACTIONS)
    # The remaining payments are read several times. Materializing the few unknown IDs gives Spark
    # an accurate size estimate, which avoids a shuffle join against the dimension on every read.
    payer_ids = payments.selectExpr("customer_id", "true AS is_stranger").distinct()
    unknown_ids = payer_ids.join(tables.read(CUSTOMERS), "customer_id", "left_anti")
    payments = join_lookup(
        payments, materialize(unknown_ids, "strangers"), ["customer_id"]
    )
    payments = payments.selectExpr("*", "(is_stranger OR amount < 0) IS TRUE AS faulty")
    has_unknown_priority = ~col("intervention_priority").isin(*labels.ACTION_PRIORITIES)
    actions = actions.withColumn("faulty", has_unknown_priority.eqNullSafe(True))

    def quarantine(table: Table, df: DataFrame) -> DataFrame:
        quality_txn.append(
            table, df.where("faulty").withColumn("attempt_id", lit(attempt_id))
        )
        return df.where("NOT faulty")

    valid_payments, valid_actions = run_concurrently(
        quality_txn.spark,
        lambda: quarantine(QUARANTINED_PAYMENTS, payments),
        lambda: quarantine(QUARANTINED_ACTIONS, actions),
    )
    return valid_payments, valid_actions
