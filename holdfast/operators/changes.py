"""Change data capture (CDC) for customer inserts, updates, id changes and deletes.

Each change is first split into per-id events: an upsert, a delete, or one of each. An id's final
state depends only on the event with the highest `change_seq`, so out-of-order, late and duplicate
changes are supported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, expr, max_by, struct

from holdfast.frames import union
from holdfast.labels import DELETE, INSERT, UPDATE
from holdfast.operators.skew import SkewSplit, join_lookup
from holdfast.operators.timelines import SkewAwareWindow
from holdfast.sources.workspace import ScratchSpace, materialize
from holdfast.tables import CUSTOMER_FIELDS, CUSTOMER_STATUS

ATTRIBUTE_COLUMNS = tuple(
    field.name for field in (*CUSTOMER_FIELDS[1:], CUSTOMER_STATUS)
)


def to_cdc_events(changes: DataFrame) -> DataFrame:
    """Return one event per change and affected id, with deletes flagged as `removed`."""
    upserts = changes.where(f"operation_type IN ('{INSERT}', '{UPDATE}')").selectExpr(
        "customer_id",
        *ATTRIBUTE_COLUMNS,
        "change_seq",
        "changed_at",
        "false AS removed",
    )
    is_id_change = (
        f"operation_type = '{UPDATE}' AND old_customer_id IS DISTINCT FROM customer_id"
    )
    deletes = changes.where(
        f"operation_type = '{DELETE}' OR {is_id_change}"
    ).selectExpr(
        "old_customer_id AS customer_id", "change_seq", "changed_at", "true AS removed"
    )
    return union([upserts, deletes]).where("customer_id IS NOT NULL")


def get_latest_cdc_events(events: DataFrame, *tiebreak_cols: str) -> DataFrame:
    """Return the latest event for each customer id, by `change_seq` and then `tiebreak_cols`."""
    value_cols = [name for name in events.columns if name != "customer_id"]
    latest_event = max_by(struct(*value_cols), struct("change_seq", *tiebreak_cols))
    return (
        events.groupBy("customer_id")
        .agg(latest_event.alias("latest"))
        .select("customer_id", "latest.*")
    )


def apply_cdc_events(customers: DataFrame, latest_events: DataFrame) -> DataFrame:
    """Merge the output of `get_latest_cdc_events` into the customer dimension.

    New customers have a null `customer_sk`. Events at or before the customer's `last_change_seq`
    are ignored.
    """
    should_apply = (
        "effect IS NOT NULL AND (effect.change_seq <= last_change_seq) IS NOT TRUE"
    )
    event_structs = latest_events.selectExpr("customer_id", "struct(*) AS effect")
    return (
        customers.join(event_structs, "customer_id", "full")
        .withColumn("applies", expr(should_apply))
        .where("NOT (applies AND effect.removed)")
        .selectExpr(
            "customer_sk",
            "customer_id",
            *(
                f"IF(applies, effect.{name}, {name}) AS {name}"
                for name in ATTRIBUTE_COLUMNS
            ),
            "IF(customer_sk IS NULL, effect.changed_at, created_at) AS created_at",
            "IF(applies, effect.change_seq, last_change_seq) AS last_change_seq",
        )
    )


def build_customer_history(customers: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each customer's location and status.

    Version 0 is the stored row. Each upsert adds a version that is valid until the id's next event.
    """
    tracked_cols = ("customer_id", "country", "city", "customer_status")
    events = to_cdc_events(changes).select(
        *tracked_cols, "change_seq", "changed_at", "removed"
    )
    initial_versions = customers.selectExpr(*tracked_cols, "false AS removed")
    split = SkewSplit.of(
        union([events.distinct(), initial_versions]), "customer_id", sized_by=events
    )
    return (
        SkewAwareWindow.of(split, ["change_seq"])
        .with_earlier_count(
            "earlier_writes", expr("change_seq IS NOT NULL AND NOT removed")
        )
        .with_next("valid_to", col("changed_at"))
        .rows()
        .where("NOT removed")
        .selectExpr(
            "customer_id",
            "IF(change_seq IS NULL, 0, earlier_writes + 1) AS version_no",
            *tracked_cols[1:],
            "changed_at AS valid_from",
            "valid_to",
            "valid_to IS NULL AS is_current",
        )
    )


def resolve_customer_ids(customers: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each stored customer's final id, number of id changes and deletion flag."""
    return customers.join(
        build_final_id_mapping(changes), "customer_id", "left"
    ).selectExpr(
        "customer_id",
        "coalesce(final_id, customer_id) AS final_customer_id",
        "coalesce(id_changes, 0) AS id_changes",
        "coalesce(deleted, false) AS deleted",
    )


def build_final_id_mapping(changes: DataFrame) -> DataFrame:
    """Map each changed or deleted `customer_id` to the final id of the first customer to use it.

    Includes ids that are not in the customer dimension.
    """
    is_id_change = f"operation_type = '{UPDATE}' AND customer_id != old_customer_id"
    is_delete = f"operation_type = '{DELETE}' AND old_customer_id IS NOT NULL"
    transitions = changes.where(f"{is_delete} OR {is_id_change}").selectExpr(
        "change_seq",
        "old_customer_id",
        f"{is_delete} AS deleted",
        f"IF({is_delete}, old_customer_id, customer_id) AS final_id",
    )
    first_transitions = transitions.groupBy(expr("old_customer_id AS customer_id")).agg(
        expr("min(change_seq) AS change_seq")
    )
    return first_transitions.join(
        _resolve_chains(_link_id_changes(transitions)), "change_seq"
    )


def _link_id_changes(transitions: DataFrame) -> DataFrame:
    """Link each id transition, via `next_seq`, to the next transition from its new id.

    Links always point to a later change, so they are acyclic even when ids are reused.
    """
    outgoing = transitions.selectExpr(
        "old_customer_id AS id", "change_seq", "false AS arrives"
    )
    incoming = transitions.selectExpr(
        "final_id AS id", "change_seq", "true AS arrives", "deleted"
    )
    events = union([outgoing, incoming])
    split = SkewSplit.of(events.distinct(), "id", sized_by=events)
    return (
        SkewAwareWindow.of(split, ["change_seq", "arrives"])
        .with_next("next_seq", expr("IF(arrives, NULL, change_seq)"))
        .rows()
        .where("arrives")
        .selectExpr(
            "change_seq",
            "id AS final_id",
            "IF(deleted, 0L, 1L) AS id_changes",
            "deleted",
            "IF(deleted, NULL, next_seq) AS next_seq",
        )
    )


def _resolve_chains(links: DataFrame) -> DataFrame:
    """Resolve every link to the end of its chain using pointer jumping.

    Each iteration joins unresolved links to their successors, doubling the path length covered.
    A chain of a million changes therefore takes twenty iterations.
    """
    with ScratchSpace() as scratch:
        while True:
            observation = Observation()
            observed_links = links.observe(
                observation, expr("count(next_seq) AS unfinished")
            )
            links = scratch.table(observed_links, "id-walk")
            if not observation.get["unfinished"]:
                return materialize(links, "id-walk")
            links = _extend_chains(links)


def _extend_chains(links: DataFrame) -> DataFrame:
    successors = links.selectExpr("change_seq AS next_seq", "struct(*) AS onward")
    extended_links = join_lookup(
        links.where("next_seq IS NOT NULL"), successors, ["next_seq"], "inner"
    )
    return links.where("next_seq IS NULL").unionByName(
        extended_links.selectExpr(
            "change_seq",
            "onward.final_id",
            "id_changes + onward.id_changes AS id_changes",
            "onward.deleted",
            "onward.next_seq",
        )
    )
