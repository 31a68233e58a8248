"""SQL predicates on label columns, shared across jobs."""

from holdfast import labels

IS_FAILED = f"payment_status = '{labels.FAILED}'"
IS_PAID = f"payment_status = '{labels.SUCCESS}'"

# Tickets that require escalation. Null-safe equality returns false for a null priority.
IS_URGENT = f"priority_level <=> '{labels.URGENT_TICKET}'"

# Actions that have not been started. These block new offers to the same customer.
IS_WAITING = f"intervention_status IN ('{labels.PENDING}', '{labels.OPEN}')"
IS_FINISHED = f"intervention_status IN ('{labels.CLOSED}', '{labels.DISMISSED}')"

IS_AT_RISK = f"risk_level != '{labels.LOW_RISK}'"
