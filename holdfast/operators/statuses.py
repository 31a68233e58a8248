"""Process staff status changes to retention actions. Changes may arrive late or be duplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from holdfast import labels
from holdfast.frames import hint_shuffle_if_large, union
from holdfast.functions.conditions import IS_FINISHED, IS_WAITING
from holdfast.operators.skew import join_lookup
from holdfast.settings import Period

UNKNOWN_ACTION = "unknown_action"
UNKNOWN_STATUS = "unknown_status"

_STATUS_ALLOWED = f"(new_status IN {labels.ACTION_STATUSES}) IS NOT FALSE"
_LATEST = "max(struct(changed_at, change_id, new_status)) AS latest"


def validate_status_changes(changes: DataFrame, queue: DataFrame) -> DataFrame:
    """Add `outcome`: the rejection reason for a change, or null if it is accepted."""
    known_actions = queue.selectExpr("intervention_id", "true AS known")
    return join_lookup(changes, known_actions, ["intervention_id"]).selectExpr(
        *changes.columns,
        f"""CASE WHEN known IS NULL THEN '{UNKNOWN_ACTION}'
                 WHEN NOT {_STATUS_ALLOWED} THEN '{UNKNOWN_STATUS}' END AS outcome""",
    )


def latest_changes(valid_changes: DataFrame) -> DataFrame:
    """Return the latest change for each action in the struct column `latest`."""
    return valid_changes.groupBy("intervention_id").agg(expr(_LATEST))


def apply_status_changes(actions: DataFrame, latest: DataFrame) -> DataFrame:
    """Update actions from `latest_changes`, ignoring changes older than the last one applied."""
    is_newer = (
        "latest IS NOT NULL AND (last_change_id IS NULL OR latest.changed_at > status_changed_at"
        " OR latest.changed_at = status_changed_at AND latest.change_id > last_change_id)"
    )
    column_map = {
        "intervention_status": "new_status",
        "status_changed_at": "changed_at",
        "last_change_id": "change_id",
    }
    updates = {
        dst: expr(f"IF({is_newer}, latest.{src}, {dst})")
        for dst, src in column_map.items()
    }
    joined = actions.join(hint_shuffle_if_large(latest), "intervention_id", "left")
    return joined.withColumns(updates).drop("latest")


def status_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each action's old and new status, and whether its customer regained offer eligibility."""
    old_statuses = before.selectExpr(
        "intervention_id",
        "intervention_status AS old_status",
        f"{IS_WAITING} AS waited",
    )
    joined = after.join(old_statuses, "intervention_id")
    eligibility = joined.groupBy("customer_id").agg(
        expr(f"count_if(waited) > 0 AND count_if({IS_WAITING}) = 0 AS customer_freed")
    )
    return join_lookup(joined, eligibility, ["customer_id"], sized_by=after).select(
        "intervention_id",
        "customer_id",
        "old_status",
        "intervention_status",
        "last_change_id",
        "customer_freed",
    )


def backlog_history(queue: DataFrame, changes: DataFrame, period: Period) -> DataFrame:
    """Count waiting, in-progress and newly finished actions per day and priority.

    Status intervals with the same priority and dates are aggregated before being exploded into
    days, so the exploded row count depends on the period length rather than the queue size.
    """
    intervals = _status_intervals(queue, changes, period)
    interval_counts = intervals.groupBy(
        "intervention_priority", "since", "through"
    ).agg(
        expr(f"count_if({IS_WAITING}) AS waiting"),
        expr(f"count_if(intervention_status = '{labels.IN_PROGRESS}') AS in_progress"),
        expr(f"count_if({IS_FINISHED} AND was_finished IS NOT TRUE) AS finished"),
        expr(f"min(created_on) FILTER (WHERE {IS_WAITING}) AS waiting_since"),
    )
    return (
        interval_counts.withColumn("day", expr("explode(sequence(since, through))"))
        .where(f"day >= DATE '{period.first}'")
        .groupBy("day", "intervention_priority")
        .agg(
            expr("sum(waiting) AS waiting"),
            expr("sum(in_progress) AS in_progress"),
            expr("sum(IF(day = since, finished, 0)) AS finished"),
            expr("datediff(day, min(waiting_since)) AS longest_wait_days"),
        )
    )


def _status_intervals(
    queue: DataFrame, changes: DataFrame, period: Period
) -> DataFrame:
    """Return each action's inclusive status intervals, starting the day before the period.

    Changes are first deduplicated to the latest per action and day, which bounds the window size
    for actions with many changes.
    """
    baseline_date = f"date_sub(DATE '{period.first}', 1)"
    end_date = f"DATE '{period.last}'"
    daily_changes = (
        changes.where(f"{_STATUS_ALLOWED} AND date(changed_at) <= {end_date}")
        .groupBy(
            "intervention_id",
            expr(f"greatest(date(changed_at), {baseline_date}) AS changed_on"),
        )
        .agg(expr(_LATEST))
        .selectExpr(
            "intervention_id", "changed_on", "latest.new_status AS intervention_status"
        )
    )
    initial_statuses = queue.selectExpr(
        "intervention_id",
        "intervention_status",
        "struct(intervention_priority, date(created_at) AS created_on) AS action",
    )
    window = "OVER (PARTITION BY intervention_id ORDER BY changed_on NULLS FIRST)"
    return (
        union([initial_statuses, daily_changes])
        .withColumn("action", expr(f"first(action) {window}"))
        .withColumn(
            "since", expr(f"greatest(changed_on, action.created_on, {baseline_date})")
        )
        .where(f"action IS NOT NULL AND since <= {end_date}")
        .withColumn(
            "through", expr(f"coalesce(date_sub(lead(since) {window}, 1), {end_date})")
        )
        .where("since <= through")
        .selectExpr("*", "action.*", f"lag({IS_FINISHED}) {window} AS was_finished")
    )
