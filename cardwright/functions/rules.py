"""Helpers for evaluating named rule conditions. Null conditions are treated as false."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    create_map,
    explode,
    lit,
    try_element_at,
    when,
)

from cardwright.model.codes import ACTIVE, DEBIT_TYPES


def is_true(condition: Column) -> Column:
    """Evaluate a condition, treating null as false."""
    return coalesce(condition, lit(False))


def any_true(conditions: Iterable[Column]) -> Column:
    return is_true(reduce(or_, conditions, lit(False)))


def first_matching_rule(otherwise: str | None = None, **conditions: Column) -> Column:
    """Return the name of the first matching condition, or ``otherwise`` if none match."""
    (name, condition), *remaining = conditions.items()
    outcome = when(condition, name)
    for name, condition in remaining:
        outcome = outcome.when(condition, name)
    return outcome.otherwise(otherwise)


def explode_matching_rules(**conditions: Column) -> Column:
    """Explode the names of all matching conditions into one row each."""
    return explode(
        array_compact(
            array(*(when(condition, name) for name, condition in conditions.items()))
        )
    )


def look_up(table: Mapping[str, str], key: Column) -> Column:
    """Look up a key in a small literal map, returning null if it is missing."""
    return try_element_at(
        create_map(*(lit(item) for pair in table.items() for item in pair)), key
    )


def is_active(status_col: str = "status") -> Column:
    return col(status_col) == ACTIVE


def is_type(*transaction_types: str) -> Column:
    return col("transaction_type").isin(*transaction_types)


def is_debit() -> Column:
    """Check whether a row is a purchase or a withdrawal."""
    return is_type(*DEBIT_TYPES)
