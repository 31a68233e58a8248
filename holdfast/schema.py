"""Types for declaring table schemas and their column and row constraints."""

from __future__ import annotations

from dataclasses import dataclass, replace

# Tables updated by key are hash-partitioned on that key. This is part of the storage layout.
ID_BUCKET, ID_BUCKETS = "id_bucket", 32


@dataclass(frozen=True)
class Field:
    """A column definition.

    If a writer omits the column, it is filled with `default`, or with the run timestamp if
    `stamped` is set. `derived` is an SQL expression that computes it from the other columns.
    """

    name: str
    type: str
    max_length: int | None = None
    is_uuid: bool = False
    default: str | None = None
    stamped: bool = False
    derived: str | None = None


def uuid(name: str) -> Field:
    return Field(name, "string", is_uuid=True)


def text(name: str, max_length: int | None = None, default: str | None = None) -> Field:
    return Field(name, "string", max_length=max_length, default=default)


def audit_timestamp(name: str) -> Field:
    return Field(name, "timestamp_ntz", stamped=True)


@dataclass(frozen=True)
class CheckConstraint:
    """An SQL condition that every written row must satisfy. A null result passes."""

    name: str
    condition: str

    @classmethod
    def between(cls, column: str, low: int, high: int) -> CheckConstraint:
        return cls(
            f"{column} within {low} to {high}", f"{column} BETWEEN {low} AND {high}"
        )

    @classmethod
    def one_of(cls, column: str, allowed: tuple[str, ...]) -> CheckConstraint:
        return cls(
            f"{column} on its list", f"{column} IN ({', '.join(map(repr, allowed))})"
        )

    @classmethod
    def not_null(cls, column: str) -> CheckConstraint:
        return cls(f"{column} present", f"{column} IS NOT NULL")


@dataclass(frozen=True)
class Table:
    """A table definition.

    `serial` names its integer surrogate key, and `unique` a business key whose uniqueness is
    enforced on write. An `essential` table must exist in an input directory, because reading it
    as empty would give plausible but wrong results. Other tables default to empty.
    """

    name: str
    fields: tuple[Field, ...]
    serial: str | None = None
    unique: str | None = None
    required: tuple[str, ...] = ()
    checks: tuple[CheckConstraint, ...] = ()
    partition_by: str | None = None
    essential: bool = False

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def input_ddl(self) -> str:
        """The DDL schema without derived columns, which input files may omit."""
        return ", ".join(
            f"{field.name} {field.type}" for field in self.fields if not field.derived
        )

    @property
    def casts(self) -> list[str]:
        """SQL expressions that reorder and cast a DataFrame's columns to match this schema."""
        return [
            f"CAST({field.name} AS {field.type}) AS {field.name}"
            for field in self.fields
        ]

    @property
    def constraints(self) -> tuple[CheckConstraint, ...]:
        return (*map(CheckConstraint.not_null, self.required), *self.checks)

    def extended(self, *fields: Field) -> Table:
        """Return a copy with additional columns, which readers of the base schema do not see."""
        return replace(self, fields=(*self.fields, *fields))

    def bucketed_by(self, key: str) -> Table:
        """Return a copy hash-partitioned on `key`, so each key maps to one known bucket."""
        bucket = Field(
            ID_BUCKET, "int", derived=f"int(pmod(xxhash64({key}), {ID_BUCKETS}))"
        )
        return replace(self.extended(bucket), partition_by=ID_BUCKET)

    def checking(self, *checks: CheckConstraint) -> Table:
        """Return a copy with additional check constraints."""
        return replace(self, checks=(*self.checks, *checks))

    def unchecked(self) -> Table:
        """Return a copy without constraints, for rewriting existing rows."""
        return replace(self, unique=None, required=(), checks=())
