"""Generate synthetic customer data of any size for demos and load tests.

Random values are derived from a hash of the seed and the row. Unlike with `rand`, the data is
therefore deterministic regardless of partitioning and task retries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from holdfast import labels
from holdfast.operators.cohorts import sample_systematically

# Sample attribute values. Countries and cities correspond by position.
GENDERS = ("Male", "Female")
COUNTRIES = ("Nigeria", "Ghana", "Kenya", "South Africa")
CITIES = ("Lagos", "Accra", "Nairobi", "Cape Town")
CHANNELS = ("Facebook Ads", "Google Ads", "Referral", "Organic")
PRODUCT_FEATURES = ("Dashboard", "Reports", "Billing", "Settings")
ISSUE_CATEGORIES = ("Billing", "Technical", "Account", "Other")


@dataclass(frozen=True)
class FactSpec:
    """Specification of synthetic fact rows, with a SQL expression per column.

    One in `every` customers gets `per_customer` rows. `age` is the (min, max) number of days
    between a row's date and the run date.
    """

    name: str
    per_customer: int
    age: tuple[int, int]
    columns: dict[str, str]
    every: int = 1


def _random_uniform(salt: str) -> str:
    """Return SQL for a uniform value in [0, 1), independent for each row and salt."""
    return f"(pmod(xxhash64(_row, '{salt}'), {2**32}) / {2**32})"


def _random_int(salt: str, low: int, high: int) -> str:
    return f"int(round({low} + {high - low} * {_random_uniform(salt)}))"


def _cyclic_element(values: Sequence[str], index_expr: str) -> str:
    return f"array({', '.join(map(repr, values))})[int({index_expr} % {len(values)})]"


def _random_choice(salt: str, values: Sequence[str]) -> str:
    return _cyclic_element(values, f"floor({len(values)} * {_random_uniform(salt)})")


_UUID_EXPR = (
    "regexp_replace(md5(_row), '(.{8})(.{4})(.{4})(.{4})(.{12})', '$1-$2-$3-$4-$5')"
)

ROUTINE_PAYMENTS = FactSpec(
    "routine payments",
    per_customer=5,
    age=(0, 180),
    columns={
        "amount": f"{_random_int('cents', 1_000, 21_000)} * 0.01",
        "payment_status": f"IF({_random_uniform('fails')} < 0.12, '{labels.FAILED}', '{labels.SUCCESS}')",
        "subscription_type": _random_choice("plan", labels.SUBSCRIPTIONS),
    },
)
ROUTINE_SESSIONS = FactSpec(
    "routine sessions",
    per_customer=8,
    age=(0, 120),
    columns={
        "session_duration_minutes": _random_int("minutes", 0, 60),
        "login_count": _random_int("logins", 0, 10),
        "feature_used": _random_choice("feature", PRODUCT_FEATURES),
    },
)
ROUTINE_TICKETS = FactSpec(
    "routine tickets",
    per_customer=2,
    age=(0, 90),
    columns={
        "issue_category": _random_choice("issue", ISSUE_CATEGORIES),
        "priority_level": _random_choice("priority", labels.TICKET_PRIORITIES),
        "resolution_status": f"'{labels.RESOLVED}'",
        "resolution_hours": _random_int("hours", 0, 48),
    },
)
FAILED_PAYMENTS = FactSpec(
    "failed payments",
    per_customer=4,
    every=8,
    age=(0, 90),
    columns={
        "amount": "49.99",
        "payment_status": f"'{labels.FAILED}'",
        "subscription_type": "'Basic'",
    },
)
STALE_SESSIONS = FactSpec(
    "stale sessions",
    per_customer=1,
    every=8,
    age=(60, 180),
    columns={
        "session_duration_minutes": _random_int("minutes", 0, 5),
        "login_count": "0",
        "feature_used": "'Login'",
    },
)
HIGH_VOLUME_TICKETS = FactSpec(
    "ticket floods",
    per_customer=6,
    every=11,
    age=(0, 60),
    columns={
        "issue_category": "'Technical'",
        "priority_level": "'MEDIUM'",
        "resolution_status": f"'{labels.RESOLVED}'",
        "resolution_hours": _random_int("hours", 0, 72),
    },
)


def generate_customers(
    spark: SparkSession, count: int, as_of: date, seed: int = 0
) -> DataFrame:
    """Generate customers with surrogate keys 1 to `count` and attributes that cycle by key."""
    ids_df = spark.range(1, count + 1).selectExpr(
        "id", f"concat('{seed}/', id) AS _row"
    )
    return ids_df.selectExpr(
        "id AS customer_sk",
        f"{_UUID_EXPR} AS customer_id",
        "concat('Customer ', id) AS full_name",
        f"{_cyclic_element(GENDERS, 'id')} AS gender",
        "int(18 + id % 50) AS age",
        f"{_cyclic_element(COUNTRIES, 'id')} AS country",
        f"{_cyclic_element(CITIES, 'id')} AS city",
        f"date_sub(DATE '{as_of}', int(id % 730)) AS signup_date",
        f"{_cyclic_element(CHANNELS, 'id')} AS acquisition_channel",
    )


def replicate_rows(df: DataFrame, num_copies: int) -> DataFrame:
    """Repeat each row `num_copies` times without a shuffle, numbered from 1 in `copy`."""
    return df.selectExpr("*", f"explode(sequence(1, {num_copies})) AS copy")


def generate_facts(
    customers_df: DataFrame, spec: FactSpec, id_col: str, date_col: str, as_of: date
) -> DataFrame:
    """Generate customer facts from `spec`, with a new id in `id_col` and a date in `date_col`."""
    df = replicate_rows(
        sample_systematically(customers_df, [spec.every]), spec.per_customer
    )
    return df.selectExpr(
        "*", f"concat(customer_id, '/{spec.name}/', copy) AS _row"
    ).selectExpr(
        f"{_UUID_EXPR} AS {id_col}",
        "customer_id",
        f"date_sub(DATE '{as_of}', {_random_int('age', *spec.age)}) AS {date_col}",
        *(f"{expr} AS {name}" for name, expr in spec.columns.items()),
    )
