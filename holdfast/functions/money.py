"""Exact decimal arithmetic. Results are rounded once, using HALF_UP (ties away from zero)."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

MONEY_TOTAL = "decimal(22,2)"


def exact_ratio(total: str, count: str, result_type: str) -> Column:
    """Return `total` / `count` rounded once to `result_type`, or null if `count` is 0 or null.

    Spark's `avg` is unsuitable: it returns a double for integers, and for decimals it rounds to
    six places first, so double rounding turns 0.0049999 into 0.01.
    """
    return expr(
        f"CAST(CAST({total} AS {MONEY_TOTAL}) / nullif({count}, 0) AS {result_type})"
    )


def money_sum(amount: str, where: str | None = None) -> Column:
    """Sum the SQL expression `amount` over rows matching `where`, returning 0 if none match."""
    filter_clause = f" FILTER (WHERE {where})" if where else ""
    return expr(f"CAST(coalesce(sum({amount}){filter_clause}, 0) AS {MONEY_TOTAL})")


def annualize(monthly_amount: Column) -> Column:
    return (monthly_amount * 12).cast(MONEY_TOTAL)
