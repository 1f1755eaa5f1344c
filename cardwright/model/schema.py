"""Classes and helpers for declaring table schemas and constraints."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from enum import Enum
from typing import Any

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(12, 2)
TOTAL = DecimalType(22, 2)


class Default(Enum):
    """Column defaults that are computed at insert time."""

    NOW = "the time at which the row is inserted"


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints.

    ``codes`` names the code list of allowed values and ``parent`` the table that a foreign key references.
    ``widens_to`` is the wider warehouse storage type for columns whose computed values can overflow ``dtype``.
    """

    name: str
    dtype: DataType
    required: bool = False
    default: Any = None
    max_length: int | None = None
    codes: str | None = None
    parent: str | None = None
    holds_json: bool = False
    widens_to: DataType | None = None


@dataclass(frozen=True)
class Table:
    """A table definition whose first column is the primary key.

    ``checks`` maps the column that a violation is reported on to a SQL check constraint; a null result passes.
    ``unique`` defines additional unique keys. In the warehouse, the table is partitioned by the date of
    ``dated_by`` or by hash buckets of ``clustered_by``.
    """

    name: str
    fields: tuple[Field, ...]
    checks: Mapping[str, str] = field(default_factory=dict)
    unique: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    dated_by: str | None = None
    clustered_by: str | None = None

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def has_generated_key(self) -> bool:
        return self.fields[0].dtype == LongType()

    @property
    def given_fields(self) -> tuple[Field, ...]:
        """The fields supplied on insert, excluding any generated key."""
        return self.fields[1:] if self.has_generated_key else self.fields

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType([StructField(f.name, f.dtype) for f in self.fields])

    def without(self, *columns: str) -> Table:
        """Return a copy without the given columns or any unique keys that include them."""
        return replace(
            self,
            fields=tuple(f for f in self.fields if f.name not in columns),
            unique={
                name: key
                for name, key in self.unique.items()
                if set(key).isdisjoint(columns)
            },
        )


def identifier(name: str, **options: Any) -> Field:
    return Field(name, LongType(), **options)


def text(name: str, max_length: int | None = None, **options: Any) -> Field:
    return Field(name, StringType(), max_length=max_length, **options)


def code(name: str, code_list: str | None = None, **options: Any) -> Field:
    """Define a three-letter code column. ``code_list`` defaults to the column name."""
    return text(name, 3, codes=code_list or name, **options)


def money(name: str, **options: Any) -> Field:
    return Field(name, MONEY, **options)


def flag(name: str, **options: Any) -> Field:
    return Field(name, BooleanType(), **options)


def day(name: str, **options: Any) -> Field:
    return Field(name, DateType(), **options)


def moment(name: str, **options: Any) -> Field:
    return Field(name, TimestampNTZType(), **options)
