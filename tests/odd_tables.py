"""Generate small input tables of edge-case rows.

All data is synthetic, including the deliberately malformed IDs and CSV lines.
The data is skewed: one customer has a third of the fact rows. Nullable columns are often null.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from holdfast import labels, tables
from holdfast.feeds import FEEDS, Feed
from holdfast.schema import Table
from tests.builders import days_ago, uid, write_table

INPUT_TABLES = (
    tables.CUSTOMERS,
    *tables.FACT_TABLES,
    tables.ACTIONS,
    tables.AUDIT_LOG,
    tables.CUSTOMER_CHANGES,
    *(feed.raw for feed in FEEDS),
    tables.FEED_LINES,
    tables.FOLLOWUP_LINES,
    tables.STATUS_CHANGES,
)

_HOT_KEY = uid(1)
_METADATA_COLUMNS = (
    "change_seq",
    "last_change_seq",
    "last_change_id",
    "status_changed_at",
)
_EDGE_CASE_STRINGS = [
    "",
    " ",
    " padded ",
    'say "hi", twice',
    "two\nlines",
    "cr\r\nlf",
    "\\",
    "#",
    "é😀中",
]
_CHOICES_BY_COLUMN = {
    "full_name": ["Ada", "Bo", *_EDGE_CASE_STRINGS],
    "gender": ["Female", "Male", ""],
    "age": [-1, 17, 18, 19, 44, 44, 44, 97],
    "country": ["Veldoria", "Veldoria", "veldoria", "", "é😀中"],
    "city": ["Upton", "Downton"],
    "acquisition_channel": ["Organic", "Referral", "organic"],
    "customer_status": ["ACTIVE", "INACTIVE"],
    "amount": [
        *map(Decimal, "-20.01 -0.01 0 0.01 10.00 20.01 49.99 49.99 86.21 7740".split())
    ],
    "payment_status": [*["SUCCESS"] * 6, "FAILED", "FAILED", "failed", "FAILED ", ""],
    "subscription_type": [*labels.SUBSCRIPTIONS, "basic", ""],
    "session_duration_minutes": [-1, 0, 1, 2, 7, 30, 4320],
    "login_count": [-1, 0, 1, 2**31 - 1],
    "feature_used": ["Reports", "Reports", "reports", ""],
    "issue_category": ["Billing", "Other", ""],
    "priority_level": [*labels.TICKET_PRIORITIES, "HIGH", "high", "URGENT"],
    "resolution_status": ["RESOLVED", "RESOLVED", "OPEN", "resolved"],
    "resolution_hours": [-2, 0, 1, 5, 48],
    "intervention_type": [*labels.OFFERS * 3, labels.ESCALATION, *_EDGE_CASE_STRINGS],
    "intervention_priority": [*labels.ACTION_PRIORITIES * 2, "URGENT", ""],
    "intervention_status": [*labels.ACTION_STATUSES, "CLOSED", "DISMISSED", "pending"],
    "new_status": [*labels.ACTION_STATUSES * 2, "closed", "OPEN "],
    "generated_reason": _EDGE_CASE_STRINGS,
    "table_name": ["dim_customers", "other"],
    "operation_type": ["INSERT", *["UPDATE"] * 5, "DELETE", "update", "MERGE"],
    "changed_by": ["billing", "Billing", "support"],
}
_MALFORMED_FIELDS = [
    *(
        "",
        '""',
        " 5",
        "5 ",
        "+5",
        "-0",
        "1e3",
        "5.",
        ".5",
        "1.005",
        '"12,50"',
        "٣",
        "2147483648",
    ),
    *(
        "9999999999.994",
        "9999999999.995",
        "2026-02-30",
        "2026-6-1",
        "0000-01-01",
        "2024-02-29",
    ),
    *(
        '"open',
        'in"side',
        '"a"b',
        '"a""b"',
        '""""',
        "x" * 51,
        "😀" * 50,
        '"' + 'y""' * 7000 + '"',
    ),
]


class _TestDataGenerator(random.Random):
    def row(self, table: Table, non_null: tuple[str, ...] = (), **overrides) -> dict:
        """Generate a row; optional columns not in `non_null` are null with probability 1/12."""
        source_fields = [
            f for f in table.fields if not f.derived and f.name not in _METADATA_COLUMNS
        ]
        row = {
            field.name: self.value(field.name, field.type) for field in source_fields
        }
        required_columns = (*table.required, *non_null)
        null_columns = [
            name
            for name in row
            if name not in required_columns and self.random() < 1 / 12
        ]
        return row | dict.fromkeys(null_columns) | overrides

    def value(self, name: str, data_type: str):
        if name in _CHOICES_BY_COLUMN:
            return self.choice(_CHOICES_BY_COLUMN[name])
        if name in ("customer_id", "old_customer_id", "record_reference"):
            return _HOT_KEY if self.random() < 1 / 3 else uid(self.randrange(2, 66))
        if data_type == "string":
            return uid(1000 if self.random() < 0.1 else self.randrange(1000, 1600))
        if data_type == "date":
            boundary_days = [
                0,
                1,
                29,
                30,
                31,
                60,
                89,
                90,
                91,
                179,
                180,
                911,
                912,
                940,
                2000,
            ]
            day_offsets = [
                self.choice(boundary_days),
                self.randrange(200),
                self.randrange(912),
            ]
            return days_ago(self.choice(day_offsets))
        timestamp = datetime(2026, 6, 16) + timedelta(
            days=self.choice([0, -15, *range(-200, 20, 9)])
        )
        return timestamp - timedelta(microseconds=self.choice([0, 0, 1]))

    def stored(self, table: Table, count: int, first_key: int) -> list[dict]:
        keys = self.sample(range(first_key, first_key + 2 * count), count)
        return [self.row(table, **{table.serial: key}) for key in keys]

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 5) + rows[:1] * 10
        return self.sample(rows, len(rows))

    def raw_row(self, feed: Feed) -> dict:
        row = self.row(feed.raw)
        field = self.choice(feed.delivered)
        if field.is_uuid and (value := row[field.name]):
            row[field.name] = self.choice(
                [value.upper(), value.upper(), f"{value}\n", "", "n/a"]
            )
        elif field.max_length and self.random() < 0.3:
            row[field.name] = "😀" * (field.max_length + self.randrange(2))
        elif field.type == "date" and self.random() < 0.5:
            row[field.name] = self.choice([date(2027, 12, 31), date(2028, 1, 1)])
            row["customer_id"] = _HOT_KEY
        return row

    def status_change(self, change_id: int, action_ids: list[int]) -> dict:
        action_id = self.choice(
            [*[action_ids[0]] * 4, *self.choices(action_ids, k=6), None, 5]
        )
        changed_at = datetime(2026, 5, 20) + timedelta(hours=12 * self.randrange(90))
        overrides = {
            "change_id": change_id,
            "intervention_id": action_id,
            "changed_at": changed_at,
        }
        return self.row(tables.STATUS_CHANGES, ("received_at",), **overrides)

    def line(self, feed: Feed) -> str:
        row = self.raw_row(feed)
        values = [
            "" if row[f.name] is None else str(row[f.name]) for f in feed.delivered
        ]
        values = [value.replace("\r", "").replace("\n", " ") for value in values]
        quote_all = self.random() < 0.4
        fields = [
            '"' + value.replace('"', '""') + '"' if quote_all else value
            for value in values
        ]
        if self.random() < 0.4:
            fields[self.randrange(len(fields))] = self.choice(_MALFORMED_FIELDS)
        header = [field.name for field in feed.delivered]
        return ",".join(
            self.choice([*[fields] * 20, fields[1:], [*fields, ""], header, [], [" "]])
        )


def generate_input_tables(seed: int) -> dict[Table, list[dict]]:
    """Generate rows for all input tables. Scores are non-negative so the nightly job can run."""
    generator = _TestDataGenerator(seed)
    customers = generator.stored(tables.CUSTOMERS, 60, first_key=-30)
    for customer_number, customer in zip([*range(1, 57), *range(100, 104)], customers):
        customer["customer_id"] = uid(customer_number)
    sessions = generator.stored(tables.SESSIONS, 500, first_key=2**33)
    sessions[0].update(customer_id=_HOT_KEY, activity_date=days_ago(-20))
    audit_columns = ("operation_type", "changed_by", "changed_at")
    changes = [
        generator.row(tables.CUSTOMER_CHANGES, audit_columns, change_seq=seq)
        for seq in range(-50, 550, 3)
    ]
    lines = [
        {
            "line_id": 3 * i,
            "feed": feed.name if generator.random() > 0.03 else feed.name.upper(),
            "file_name": f"{feed.name}.csv",
            "line": generator.line(feed),
            "received_at": datetime(2026, 6, 5),
        }
        for i, feed in enumerate(generator.choices(FEEDS, k=600))
    ]
    rows_by_table = {
        tables.CUSTOMERS: customers,
        tables.PAYMENTS: generator.stored(tables.PAYMENTS, 600, first_key=1),
        tables.SESSIONS: sessions,
        tables.TICKETS: generator.stored(tables.TICKETS, 150, first_key=1),
        tables.ACTIONS: generator.stored(tables.ACTIONS, 150, first_key=2**40),
        tables.AUDIT_LOG: generator.stored(tables.AUDIT_LOG, 200, first_key=1),
        tables.CUSTOMER_CHANGES: generator.with_copies(changes),
        **{
            feed.raw: generator.with_copies(
                [generator.raw_row(feed) for _ in range(150)]
            )
            for feed in FEEDS
        },
        tables.FEED_LINES: generator.sample(lines, len(lines)),
    }
    # The follow-up batch reuses earlier line IDs and file names; a third of its lines are duplicates.
    rows_by_table[tables.FOLLOWUP_LINES] = [
        {**line, "received_at": datetime(2026, 7, 1)}
        | (
            {"feed": feed.name, "line": generator.line(feed)}
            if line["line_id"] % 9
            else {}
        )
        for line, feed in zip(lines, generator.choices(FEEDS, k=300))
    ]
    action_ids = [action["intervention_id"] for action in rows_by_table[tables.ACTIONS]]
    status_changes = [
        generator.status_change(change_id, action_ids) for change_id in range(400)
    ]
    return rows_by_table | {
        tables.STATUS_CHANGES: generator.with_copies(status_changes)
    }


def with_extreme_values(
    rows_by_table: dict[Table, list[dict]],
) -> dict[Table, list[dict]]:
    """Return a copy of the tables with some dates, timestamps and amounts set to boundary values."""
    boundary_values = {
        date: [date.min, date(1582, 10, 10), date(1969, 12, 31), date.max],
        datetime: [
            datetime.min,
            datetime(1969, 12, 31, 23, 59, 59, 999_999),
            datetime.max,
        ],
        Decimal: [Decimal("-9999999999.99"), Decimal("9999999999.99")],
    }

    def inject_boundary_values(row: dict) -> dict:
        rng = random.Random(repr(row))
        overrides = {
            name: rng.choice(boundary_values[type(value)])
            for name, value in row.items()
            if type(value) in boundary_values and rng.random() < 0.05
        }
        if overrides.get("activity_date") == date.max:
            del overrides["activity_date"]
        return row | overrides

    return {
        table: [inject_boundary_values(row) for row in rows]
        for table, rows in rows_by_table.items()
    }


def write_input_tables(output_dir: Path, rows_by_table: dict[Table, list[dict]]) -> str:
    """Write all input tables to `output_dir`; tables missing from `rows_by_table` are empty."""
    for table in INPUT_TABLES:
        write_table(output_dir, table, rows_by_table.get(table, []))
    return str(output_dir)
