"""Apply a table's declared defaults and row-level constraints to typed rows."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    length,
    lit,
    struct,
)

from cardwright.functions.payloads import is_malformed
from cardwright.functions.rules import any_true, first_matching_rule
from cardwright.model.codes import CODE_LISTS
from cardwright.model.schema import Default, Field, Table


def default_value(field: Field, now: Column) -> Column:
    return (now if field.default is Default.NOW else lit(field.default)).cast(
        field.dtype
    )


def with_defaults(df: DataFrame, table: Table, now: Column) -> DataFrame:
    """Select the table's columns, filling missing columns with their defaults. Existing nulls are preserved."""
    input_columns = set(df.columns)
    return df.select(
        *(
            f.name if f.name in input_columns else default_value(f, now).alias(f.name)
            for f in table.fields
        )
    )


def is_invalid_text(field: Field, value: Column) -> Column:
    """Check whether a string exceeds the field's maximum length or, for JSON fields, is malformed."""
    if field.holds_json:
        return is_malformed(value)
    return length(value) > field.max_length if field.max_length else lit(False)


def is_unknown_code(field: Field) -> Column:
    """Check whether a code column's value is missing from its code list."""
    return ~col(field.name).isin(*CODE_LISTS[field.codes])


def violation(
    table: Table, field: Field, has_type_error: Column | None = None
) -> Column:
    """Return the first constraint a column violates (TYPE, REQUIRED or CHECK), or null if it is valid."""
    value = col(field.name)
    rules = {
        "TYPE": (
            is_invalid_text(field, value) if has_type_error is None else has_type_error
        )
    }
    if field.required:
        rules["REQUIRED"] = value.isNull()
    if field.name in table.checks:
        rules["CHECK"] = ~expr(table.checks[field.name])
    return first_matching_rule(**rules)


def violates_constraints(table: Table, columns: Collection[str]) -> Column:
    """Check whether any of the given columns violates a constraint. Foreign keys to parent tables aren't checked."""
    fields = [f for f in table.fields if f.name in columns]
    return any_true(
        [
            *(violation(table, f).isNotNull() for f in fields),
            *(is_unknown_code(f) for f in fields if f.codes),
        ]
    )


def count_violations(df: DataFrame, table: Table) -> DataFrame:
    """Count the checked rows and violations for each constrained column in a single pass."""
    input_columns = set(df.columns)
    constrained_fields = [
        f
        for f in table.fields
        if f.name in input_columns and (f.required or f.max_length or f.holds_json)
    ]
    counters = {
        "missing_rows": "REQUIRED",
        "unfit_rows": "TYPE",
        "failed_check_rows": "CHECK",
    }
    column_metrics = (
        struct(
            lit(f.name).alias("column_name"),
            count("*").alias("checked_rows"),
            *(
                count_if(col(f.name) == violation_type).alias(name)
                for name, violation_type in counters.items()
            ),
        )
        for f in constrained_fields
    )
    violations = df.select(
        *(violation(table, f).alias(f.name) for f in constrained_fields)
    )
    counts = violations.agg(array(*column_metrics).alias("scores"))
    return counts.select(lit(table.name).alias("table_name"), inline("scores"))
