"""Shared table definitions. Tables used by a single job are declared alongside that job."""

from holdfast import labels
from holdfast.schema import CheckConstraint, Field, Table, audit_timestamp, text, uuid

CREATED_AT = audit_timestamp("created_at")
CUSTOMER_STATUS = text("customer_status", 50, default=labels.ACTIVE)

CUSTOMER_FIELDS = (
    uuid("customer_id"),
    text("full_name", 255),
    text("gender", 50),
    Field("age", "int"),
    text("country", 100),
    text("city", 100),
    Field("signup_date", "date"),
    text("acquisition_channel", 100),
)
PAYMENT_FIELDS = (
    uuid("transaction_id"),
    uuid("customer_id"),
    Field("transaction_date", "date"),
    Field("amount", "decimal(12,2)"),
    text("payment_status", 50),
    text("subscription_type", 100),
)
SESSION_FIELDS = (
    uuid("activity_id"),
    uuid("customer_id"),
    Field("activity_date", "date"),
    Field("session_duration_minutes", "int"),
    Field("login_count", "int"),
    text("feature_used", 255),
)
TICKET_FIELDS = (
    uuid("ticket_id"),
    uuid("customer_id"),
    Field("ticket_date", "date"),
    text("issue_category", 255),
    text("priority_level", 50),
    text("resolution_status", 50),
    Field("resolution_hours", "int"),
)
ACTION_FIELDS = (
    Field("intervention_id", "bigint"),
    uuid("customer_id"),
    text("intervention_type", 255),
    text("intervention_priority", 50),
    text("intervention_status", 50, default=labels.PENDING),
    text("generated_reason"),
    CREATED_AT,
)
ACTION_COLUMNS = [field.name for field in ACTION_FIELDS]
# The latest status change applied to an action, if any.
LAST_STATUS_CHANGE_FIELDS = (
    Field("last_change_id", "bigint"),
    Field("status_changed_at", "timestamp_ntz"),
)
ACTION_CHECKS = (
    CheckConstraint.one_of("intervention_priority", labels.ACTION_PRIORITIES),
    CheckConstraint.one_of("intervention_status", labels.ACTION_STATUSES),
)
SCORE_IN_RANGE = CheckConstraint.between("churn_risk_score", 0, 100)

# Raw input tables.

FEED_LINES = Table(
    "feed_lines",
    (
        Field("line_id", "bigint"),
        text("feed"),
        text("file_name"),
        text("line"),
        audit_timestamp("received_at"),
    ),
    essential=True,
)
FOLLOWUP_LINES = Table("followup_lines", FEED_LINES.fields, essential=True)
RAW_CUSTOMERS = Table("raw_customers", (*CUSTOMER_FIELDS, CREATED_AT), essential=True)
RAW_PAYMENTS = Table("raw_transactions", (*PAYMENT_FIELDS, CREATED_AT), essential=True)
RAW_SESSIONS = Table(
    "raw_customer_activity", (*SESSION_FIELDS, CREATED_AT), essential=True
)
RAW_TICKETS = Table("raw_support_tickets", (*TICKET_FIELDS, CREATED_AT), essential=True)
CUSTOMER_CHANGES = Table(
    "customer_changes",
    (
        Field("change_seq", "bigint"),
        text("operation_type"),
        uuid("old_customer_id"),
        *CUSTOMER_FIELDS,
        CUSTOMER_STATUS,
        text("changed_by", 255),
        audit_timestamp("changed_at"),
    ),
    essential=True,
)
STATUS_CHANGES = Table(
    "intervention_status_changes",
    (
        Field("change_id", "bigint"),
        Field("intervention_id", "bigint"),
        text("new_status", 50),
        text("changed_by", 255),
        audit_timestamp("changed_at"),
        audit_timestamp("received_at"),
    ),
    essential=True,
)

# Star schema: one dimension table and three fact tables, joined on customer_id.

CUSTOMERS = Table(
    "dim_customers",
    (
        Field("customer_sk", "bigint"),
        *CUSTOMER_FIELDS,
        CUSTOMER_STATUS,
        CREATED_AT,
        Field("last_change_seq", "bigint"),
    ),
    serial="customer_sk",
    unique="customer_id",
    required=("customer_sk", "customer_id"),
    essential=True,
).bucketed_by("customer_id")
PAYMENTS = Table(
    "fact_transactions",
    (
        Field("transaction_sk", "bigint"),
        *PAYMENT_FIELDS,
        CREATED_AT,
        Field("transaction_month", "date", derived="trunc(transaction_date, 'month')"),
    ),
    serial="transaction_sk",
    required=("transaction_sk", "transaction_id", "customer_id", "transaction_date"),
    partition_by="transaction_month",
    essential=True,
)
SESSIONS = Table(
    "fact_customer_activity",
    (Field("activity_sk", "bigint"), *SESSION_FIELDS, CREATED_AT),
    serial="activity_sk",
    unique="activity_id",
    required=("activity_sk",),
    essential=True,
)
TICKETS = Table(
    "fact_support_interactions",
    (Field("support_sk", "bigint"), *TICKET_FIELDS, CREATED_AT),
    serial="support_sk",
    unique="ticket_id",
    required=("support_sk",),
    essential=True,
).bucketed_by("ticket_id")
FACT_TABLES = (PAYMENTS, SESSIONS, TICKETS)

# Nightly job output tables.

RISK_SUMMARY = Table(
    "customer_risk_summary",
    (
        Field("customer_sk", "bigint"),
        uuid("customer_id"),
        Field("inactivity_days", "int"),
        Field("support_ticket_count", "bigint"),
        Field("failed_payments", "bigint"),
        Field("avg_monthly_spend", "decimal(12,2)"),
        Field("avg_session_duration", "decimal(10,2)"),
    ),
    unique="customer_id",
    required=("customer_id", "avg_monthly_spend", "avg_session_duration"),
)
FEATURES = Table(
    "customer_churn_features",
    (
        uuid("customer_id"),
        Field("feature_id", "bigint"),
        Field("inactivity_days", "int"),
        Field("avg_monthly_spend", "decimal(12,2)"),
        Field("failed_payments", "int"),
        Field("support_ticket_count", "int"),
        Field("avg_session_duration", "decimal(10,2)"),
        Field("churn_risk_score", "decimal(5,2)"),
        text("risk_level", 50),
        audit_timestamp("feature_generated_at"),
    ),
    required=("customer_id",),
    checks=(SCORE_IN_RANGE,),
)
# The score is validated here too, although it is not stored: a slightly negative score rounds
# to a probability of 0.00 and would otherwise pass validation.
REVENUE_AT_RISK = Table(
    "revenue_at_risk",
    (
        uuid("customer_id"),
        Field("risk_id", "bigint"),
        Field("predicted_churn_probability", "decimal(5,2)"),
        Field("estimated_monthly_revenue_loss", "decimal(12,2)"),
        audit_timestamp("risk_generated_at"),
    ),
    required=("customer_id",),
    checks=(
        SCORE_IN_RANGE,
        CheckConstraint.between("predicted_churn_probability", 0, 1),
    ),
)

# The retention queue has two writers, each with its own table so that they can run
# concurrently. `holdfast.plans.queue.read_queue` returns the union of both tables.

ACTIONS = Table(
    "retention_interventions",
    (*ACTION_FIELDS, *LAST_STATUS_CHANGE_FIELDS),
    serial="intervention_id",
    required=("intervention_id", "customer_id"),
    checks=ACTION_CHECKS,
)
ESCALATIONS = Table(
    "support_escalations",
    (*ACTION_FIELDS, Field("support_sk", "bigint"), *LAST_STATUS_CHANGE_FIELDS),
    serial="intervention_id",
    required=("intervention_id", "customer_id"),
    checks=ACTION_CHECKS,
)

# Audit and monitoring.

AUDIT_LOG = Table(
    "audit_log",
    (
        Field("audit_id", "bigint"),
        text("table_name", 255),
        text("operation_type", 50),
        text("changed_by", 255),
        audit_timestamp("changed_at"),
        text("record_reference"),
        Field("change_seq", "bigint"),
    ),
    serial="audit_id",
    required=("audit_id",),
)
STAGE_LOG = Table(
    "query_performance_logs",
    (
        Field("log_id", "bigint"),
        text("query_name", 255),
        Field("execution_time_ms", "decimal(12,2)"),
        audit_timestamp("logged_at"),
    ),
    serial="log_id",
)
