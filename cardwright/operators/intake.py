"""Parse and validate raw intake records: JSON objects with string values, to be inserted into a target table.

All targets are validated in a single pass over the lines. Each line gets a typed column for every column
declared by any target; columns that its own target doesn't declare are null.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    coalesce,
    col,
    count,
    is_variant_null,
    lit,
    split,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    StringType,
    TimestampNTZType,
)

from cardwright.functions.payloads import object_fields, string_value
from cardwright.functions.rules import any_true, first_matching_rule, is_true
from cardwright.model.schema import Field, Table
from cardwright.model.tables import TABLES_BY_NAME
from cardwright.operators.constraints import (
    default_value,
    is_invalid_text,
    is_unknown_code,
    violation,
)
from cardwright.plans.basics import (
    flag_matches,
    join_skewed,
    materialize_with_metrics,
    union_all,
)
from cardwright.plans.prefilters import build_prefilter

LOADED = "LOADED"
UNREADABLE = "UNREADABLE"

# The only accepted input formats. Spark's casts alone are more lenient.
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TYPE_PATTERNS = {
    DecimalType: r"-?[0-9]+(\.[0-9]+)?",
    DateType: _DATE_PATTERN,
    TimestampNTZType: _DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?",
    BooleanType: "true|false",
}

Targets = Mapping[str, Table]
ReadTable = Callable[[Table], DataFrame]


def parse_records(lines: DataFrame, targets: Targets) -> DataFrame:
    """Parse deduplicated lines into ``line_id``, ``target_table``, the raw ``line``, typed columns and ``violations``.

    ``violations`` is a struct with one field per column, holding the violated row-level rule or null.
    """
    targets_by_field: dict[Field, list[str]] = defaultdict(list)
    for target, table in targets.items():
        for field in table.given_fields:
            targets_by_field[field].append(target)

    value_exprs = defaultdict(list)
    violation_exprs = defaultdict(
        list, record_json=[when(col("record").isNull(), UNREADABLE)]
    )
    for field, target_names in targets_by_field.items():
        applies = col("record").isNotNull() & col("target_table").isin(target_names)
        value_exprs[field.name].append(when(applies, _field_value(field)))
        violation_exprs[field.name].append(
            when(
                applies,
                violation(targets[target_names[0]], field, _has_type_error(field)),
            )
        )
    violations = struct(
        *(coalesce(*exprs).alias(name) for name, exprs in violation_exprs.items())
    )

    json_fields = dict.fromkeys(
        field.name for field in targets_by_field if not field.parent
    )
    record = when(
        col("target_table").isin(*targets),
        object_fields(col("record_json"), json_fields),
    )
    return (
        lines.dropDuplicates(["line_id"])
        .select(
            "line_id",
            "target_table",
            struct(*lines.columns).alias("line"),
            record.alias("record"),
        )
        .withColumns(
            {
                f"_text_{name}": string_value(col(f"record.{name}"))
                for name in json_fields
            }
        )
        .withColumns({name: coalesce(*exprs) for name, exprs in value_exprs.items()})
        .select(
            "line_id",
            "target_table",
            "line",
            *value_exprs,
            violations.alias("violations"),
        )
    )


def check_intake_values(lines: DataFrame, targets: Targets) -> DataFrame:
    """Return all row-level violations per line, not just the first, so that a sender can fix them all at once."""
    id_cols = ["line_id", "target_table"]
    violations_by_column = parse_records(lines, targets).select(
        *id_cols, "violations.*"
    )
    return violations_by_column.unpivot(
        id_cols, None, "column_name", "violation"
    ).dropna()


def validate_lines(
    lines: DataFrame, targets: Targets, read_table: ReadTable
) -> DataFrame:
    """Return parsed lines with an ``outcome`` column: LOADED, or the first type of constraint violated."""
    precedence = (UNREADABLE, "TYPE", "REQUIRED", "CHECK")
    first_violation = first_matching_rule(
        **{kind: array_contains(array("violations.*"), kind) for kind in precedence}
    )
    parsed = (
        parse_records(lines, targets)
        .withColumn("outcome", first_violation)
        .drop("violations")
    )

    fields = {
        f.name: f for table in targets.values() for f in table.given_fields
    }.values()
    checked = parsed
    fk_violations = [is_unknown_code(f) for f in fields if f.codes]
    for field in (f for f in fields if f.parent):
        parent_keys = (
            read_table(TABLES_BY_NAME[field.parent])
            .select(field.name)
            .transform(build_prefilter(lines.select(field.name)))
        )
        checked = flag_matches(checked, parent_keys, f"_has_{field.name}")
        fk_violations.append(col(field.name).isNotNull() & ~col(f"_has_{field.name}"))
    outcome = coalesce(
        "outcome", first_matching_rule(LOADED, FOREIGN_KEY=any_true(fk_violations))
    )
    return _enforce_unique_keys(
        checked.withColumn("outcome", outcome).select(*parsed.columns),
        targets,
        read_table,
    )


def _field_value(field: Field) -> Column:
    """Read a foreign key from the line, or any other field from the JSON record, using its default if omitted."""
    if field.parent:
        return col(f"line.{field.name}")
    if field.default is None:
        return _parse_field(field)
    is_omitted = col(f"record.{field.name}").isNull()
    return when(is_omitted, default_value(field, col("line.received_at"))).otherwise(
        _parse_field(field)
    )


def _has_type_error(field: Field) -> Column:
    """Check whether the record has a non-null value for the field that failed to parse."""
    if field.parent:
        return lit(False)
    raw_value = col(f"record.{field.name}")
    return (
        col(field.name).isNull() & raw_value.isNotNull() & ~is_variant_null(raw_value)
    )


def _parse_field(field: Field) -> Column:
    """Parse a field's text as its declared type, returning null if it is malformed or doesn't fit the type."""
    text = col(f"_text_{field.name}")
    if isinstance(field.dtype, StringType):
        return when(~is_invalid_text(field, text), text)
    if isinstance(field.dtype, ArrayType):
        return split(text, ",")
    return when(
        text.rlike(rf"\A(?:{TYPE_PATTERNS[type(field.dtype)]})\z"),
        text.try_cast(field.dtype),
    )


def _enforce_unique_keys(
    validated: DataFrame, targets: Targets, read_table: ReadTable
) -> DataFrame:
    """Reject lines whose unique key already exists in the target table or in a valid line with a lower id."""
    unique_keys = {
        target: key
        for target, table in targets.items()
        for key in table.unique.values()
    }
    if not unique_keys:
        return validated

    def serialize_key(target: str) -> Column:
        return to_json(struct(lit(target), *unique_keys[target]))

    line_key = coalesce(
        *(
            when(col("target_table") == target, serialize_key(target))
            for target in unique_keys
        )
    )
    validated, n_lines = materialize_with_metrics(validated, count("*"))
    keyed = validated.withColumn("_key", when(col("outcome") == LOADED, line_key))
    candidates = keyed.where(col("_key").isNotNull())
    stored_keys = union_all(
        read_table(targets[target]).select(serialize_key(target).alias("_key"))
        for target in unique_keys
    )
    key_prefilter = build_prefilter(candidates.select("_key"), (n_lines, None, None))
    new_keys = (
        union_all(
            [candidates.select("_key", "line_id"), stored_keys.transform(key_prefilter)]
        )
        .groupBy("_key")
        .agg(
            F.min("line_id").alias("_first_line"),
            bool_or(col("line_id").isNull()).alias("_is_stored"),
        )
        .where(~col("_is_stored"))
    )
    resolved = join_skewed(candidates, new_keys, "_key", "left").withColumn(
        "outcome",
        when(is_true(col("line_id") == col("_first_line")), LOADED).otherwise("UNIQUE"),
    )
    return union_all([resolved, keyed.where(col("_key").isNull())]).select(
        *validated.columns
    )
