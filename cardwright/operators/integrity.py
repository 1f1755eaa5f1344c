"""Cross-row and cross-table integrity checks: unique keys, foreign keys, and deletes that would orphan rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)

from cardwright.functions.payloads import raw_field_text, object_fields
from cardwright.functions.rules import first_matching_rule
from cardwright.model.entities import ENTITIES, TRANSACTION, Entity
from cardwright.model.schema import Field, Table
from cardwright.model.tables import TABLES_BY_NAME, INTAKE_TARGETS, LEDGER
from cardwright.operators.constraints import is_unknown_code, violation
from cardwright.operators.feeds import get_events_by_type
from cardwright.plans.basics import flag_matches, join_skewed, materialize, union_all
from cardwright.plans.prefilters import Prefilter, keep_all, build_prefilter

ReadTable = Callable[[Table], DataFrame]
# Returns all rows of a table that match the given keys, and possibly others.
LookUp = Callable[[Table, DataFrame], DataFrame]


def check_unique_keys(read_table: ReadTable, lines: DataFrame) -> DataFrame:
    """Find duplicate unique key values across stored rows and pending intake lines."""
    stored_keys = (
        read_table(table).select(
            _composite_key(name, map(col, columns)).alias("key"),
            lit(True).alias("is_stored"),
        )
        for table in TABLES_BY_NAME.values()
        for name, columns in table.unique.items()
    )
    key_cols = {
        column
        for table in INTAKE_TARGETS.values()
        for key in table.unique.values()
        for column in key
    }
    json_fields = sorted(key_cols.difference(lines.columns))

    def get_key_part(column: str) -> Column:
        return (
            raw_field_text(col("record_json"), col("record"), column)
            if column in json_fields
            else col(column)
        )

    keys_by_target = {
        target: _composite_key(name, map(get_key_part, columns))
        for target, table in INTAKE_TARGETS.items()
        for name, columns in table.unique.items()
    }
    line_key = coalesce(
        *(
            when(col("target_table") == target, key)
            for target, key in keys_by_target.items()
        )
    )
    intake_keys = (
        lines.where(col("target_table").isin(*keys_by_target))
        .dropDuplicates(["line_id"])
        .withColumn("record", object_fields(col("record_json"), json_fields))
        .select(line_key.alias("key"), lit(False).alias("is_stored"))
    )
    return (
        union_all([*stored_keys, intake_keys])
        .where(col("key.key_value").isNotNull())
        .groupBy("key.key_name", "key.key_value")
        .agg(
            count_if("is_stored").alias("stored_rows"),
            count_if(~col("is_stored")).alias("intake_rows"),
        )
        .where(col("stored_rows") + col("intake_rows") > 1)
    )


def check_foreign_keys(
    child_tables: Iterable[tuple[Table, DataFrame]], read_table: ReadTable
) -> DataFrame:
    """Return ``(table_name, row_key, column_name, missing_value)`` for each orphaned foreign key and unknown code.

    Each table is scanned twice: once for the distinct values with no parent, then for the few rows containing them.
    """
    child_tables = list(child_tables)
    references = union_all(
        _extract_references(table, rows) for table, rows in child_tables
    )
    parent_names = sorted(
        {f.parent for table, _ in child_tables for f in table.fields if f.parent}
    )
    missing_keys = references.select("target").distinct()
    if parent_names:
        parent_keys = union_all(
            read_table(TABLES_BY_NAME[name]).select(
                _qualified_key(name, TABLES_BY_NAME[name].key)
            )
            for name in parent_names
        )
        # Avoid an anti-join, which Spark would push down into every branch of the union.
        missing_keys = (
            flag_matches(missing_keys, parent_keys, "exists")
            .where(~col("exists"))
            .select("target")
        )
    missing_keys = materialize(missing_keys)
    violations = join_skewed(
        build_prefilter(missing_keys)(references), missing_keys, "target"
    )
    # Violations are rare, so it is cheaper to deduplicate redelivered feed rows here than before the joins.
    return violations.drop("target").distinct()


def _extract_references(table: Table, rows: DataFrame) -> DataFrame:
    """Return one row per non-null foreign key and per unknown code. An unknown code's ``target`` matches no parent."""

    def make_reference(field: Field) -> Column:
        value = col(field.name).cast("string").alias("missing_value")
        target = when(
            is_unknown_code(field) if field.codes else lit(True),
            _qualified_key(field.parent or "", field.name),
        )
        return struct(
            lit(field.name).alias("column_name"), value, target.alias("target")
        )

    id_cols = lit(table.name).alias("table_name"), col(table.key).cast("string").alias(
        "row_key"
    )
    references = array(
        *(
            make_reference(field)
            for field in table.fields
            if field.parent or field.codes
        )
    )
    return rows.select(*id_cols, inline(references)).dropna(subset="target")


def _qualified_key(parent: str, column: str) -> Column:
    """Prefix a key with its table name so that a single join covers all parent tables."""
    return concat(lit(f"{parent}/"), col(column).cast("string")).alias("target")


def check_insert(rows: DataFrame, table: Table, lookup: LookUp) -> DataFrame:
    """Return ``(row_key, rule)`` for each declared constraint that inserting complete, typed rows would violate.

    Stored rows are looked up only by the keys in the new rows, so the cost scales with the size of the insert.
    """
    row_key = col(table.key).cast("string").alias("row_key")

    def read_referenced_parents(parent: Table) -> DataFrame:
        fk_cols = (f.name for f in table.fields if f.parent == parent.name)
        return lookup(parent, rows.select(explode(array(*fk_cols)).alias(parent.key)))

    field_violations = (
        concat(violation(table, f), lit(f" {f.name}")) for f in table.fields
    )
    fk_violations = check_foreign_keys([(table, rows)], read_referenced_parents)
    violations = [
        rows.select(row_key, explode(array(*field_violations)).alias("rule")).dropna(
            subset="rule"
        ),
        fk_violations.selectExpr("row_key", "'FOREIGN_KEY ' || column_name AS rule"),
    ]
    for key_cols in map(list, [(table.key,), *table.unique.values()]):
        incoming_keys = rows.select(*key_cols).dropna()
        duplicate_keys = (
            lookup(table, incoming_keys)
            .select(*key_cols)
            .union(incoming_keys)
            .groupBy(*key_cols)
            .count()
            .where("count > 1")
        )
        rule = lit(f"UNIQUE {', '.join(key_cols)}").alias("rule")
        violations.append(
            join_skewed(rows, duplicate_keys, key_cols, "left_semi").select(
                row_key, rule
            )
        )
    return union_all(violations)


def count_references(
    entity: Entity, read_table: ReadTable, prefilter: Prefilter = keep_all
) -> DataFrame:
    """Return ``(key, reference_count)`` for each entity key referenced by other rows.

    A reversal and its original transaction count as referencing each other.
    """
    references = [
        read_table(table).select(col(column).alias(entity.key))
        for table, column in entity.referrers
    ]
    if entity == TRANSACTION:
        references.append(
            read_table(LEDGER)
            .where(col("original_transaction_id").isNotNull())
            .select(entity.key)
        )
    return (
        prefilter(union_all(references))
        .dropna()
        .groupBy(entity.key)
        .agg(count("*").alias("reference_count"))
    )


def check_deletes(events: DataFrame, read_table: ReadTable) -> DataFrame:
    """Classify each requested delete as ALLOWED, REFUSED or NOT_FOUND. Deletes never cascade."""

    def check_entity_deletes(entity: Entity) -> DataFrame:
        deletes = get_events_by_type(events, f"{entity.name}_DELETE").select(
            "event_id", "event_type", entity.key
        )
        ref_count = when(col("exists"), coalesce("reference_count", lit(0)))
        return (
            flag_matches(deletes, read_table(entity.table).select(entity.key), "exists")
            .transform(
                join_skewed, count_references(entity, read_table), entity.key, "left"
            )
            .select(
                "event_id",
                "event_type",
                col(entity.key).alias("entity_id"),
                first_matching_rule(
                    "ALLOWED", NOT_FOUND=ref_count.isNull(), REFUSED=ref_count > 0
                ).alias("outcome"),
                ref_count.alias("reference_count"),
            )
        )

    return union_all(map(check_entity_deletes, ENTITIES))


def _composite_key(name: str, parts: Iterable[Column]) -> Column:
    """Build a struct of the key name and its pipe-delimited value. The value is null if any part is null."""
    delimited_parts = [
        expr for part in parts for expr in (lit("|"), part.cast("string"))
    ][1:]
    return struct(
        lit(name).alias("key_name"), concat(*delimited_parts).alias("key_value")
    )
