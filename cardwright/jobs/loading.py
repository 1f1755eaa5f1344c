"""Warehouse ingestion jobs: the initial load of an extract, typed row inserts and raw intake records."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, when

from cardwright.errors import ConfigurationError, ConstraintViolation
from cardwright.functions.times import timestamp_ntz_literal
from cardwright.jobs.upkeep import summarize_unclosed_days, unclosed_days
from cardwright.model.codes import CODE_LISTS
from cardwright.model.schema import TOTAL, Table
from cardwright.model.tables import (
    ACCOUNTS,
    CARD_BINS,
    CARD_ISSUERS,
    INTAKE_LINES,
    INTAKE_TARGETS,
    LEDGER,
    LEDGER_TARGET,
    PERSON_LISTS,
    REGISTERS,
    REGISTRY_RECORDS,
    REGISTRY_TARGETS,
    STATEMENTS,
    STORED_TABLES,
)
from cardwright.operators import intake, integrity
from cardwright.operators.constraints import with_defaults
from cardwright.operators.intake import LOADED, Targets
from cardwright.plans.basics import (
    create_lookup_table,
    materialize,
    run_concurrently,
    union_all,
)
from cardwright.plans.numbering import assign_ids
from cardwright.sources.extract import verify_schema
from cardwright.sources.tables import Tables, conform_to_schema, get_table_name
from cardwright.sources.warehouse import Batch, Warehouse

RECEIPTS = "intake_receipts"
QUARANTINE = "intake_quarantine"
VIOLATIONS = "intake_violations"

WAREHOUSE_TABLES = (*STORED_TABLES, *PERSON_LISTS.values())
CONTROL_AMOUNTS = {
    LEDGER.name: "amount",
    STATEMENTS.name: "closing_balance",
    ACCOUNTS.name: "credit_limit",
}


class Intake(NamedTuple):
    """Configuration for a raw feed: its receipt and quarantine tables, and an extra column to include in receipts."""

    feed: Table
    receipts: str
    quarantine: str
    noted: str


LINE_INTAKE = Intake(INTAKE_LINES, RECEIPTS, QUARANTINE, "line.account_id")
REGISTRY_INTAKE = Intake(
    REGISTRY_RECORDS, "registry_receipts", "registry_quarantine", "bin"
)


def initial_load(warehouse: Warehouse, input_dir: str) -> None:
    """Load an extract's stored tables and any registers it contains, writing each person list to its own table.

    The ledger is by far the largest table and is committed separately, so a restart does not have to copy it again.
    """
    spark = warehouse.spark
    registers = list(filter(Tables(spark, input_dir).in_extract, REGISTERS))
    run_concurrently(
        spark, partial(verify_schema, spark, input_dir), [*STORED_TABLES, *registers]
    )
    for stage in (
        [LEDGER],
        [table for table in (*WAREHOUSE_TABLES, *registers) if table != LEDGER],
    ):
        missing = [
            table for table in stage if not warehouse.tables().holds_whole(table)
        ]
        if missing:
            with warehouse.batch("initial_load") as batch:
                # Include rows that other jobs have already committed on top of the extract.
                source = replace(batch.tables, extract_dir=input_dir)
                for table in missing:
                    batch.replace(table, source.read(table))
                if LEDGER not in missing:
                    # Record the max ID now to avoid a ledger scan in the first payment batch.
                    batch.last_id(LEDGER)
    if unclosed_days(warehouse.tables()) is None:
        summarize_unclosed_days(warehouse)


def compute_control_totals(tables: Tables) -> DataFrame:
    """Return each table's row count, distinct key count and total amount for reconciliation with the source system."""

    def compute_table_totals(table: Table) -> DataFrame:
        amount_col = CONTROL_AMOUNTS.get(table.name)
        return tables.read(table).select(
            lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
            count_distinct(table.key).alias("key_count"),
            (F.sum(amount_col) if amount_col else lit(None))
            .cast(TOTAL)
            .alias("money_total"),
        )

    return union_all(map(compute_table_totals, WAREHOUSE_TABLES))


def insert_rows(
    warehouse: Warehouse, table: Table, rows: DataFrame, run_time: datetime, label: str
) -> None:
    """Atomically insert typed rows into a stored table or register. Any constraint violation fails the job.

    Missing columns get their defaults. Numeric keys are always generated, following the order of any supplied keys.
    ``label`` is an idempotency key: each label is inserted only once, so the job is safe to rerun.
    """
    if table not in (*WAREHOUSE_TABLES, *REGISTERS):
        raise ConfigurationError(f"{get_table_name(table)} is not a stored table.")
    progress_key = f"inserted {table.name} {label}"
    if progress_key in warehouse.tables().progress:
        return
    with warehouse.batch("insert_rows") as batch:
        conformed = conform_to_schema(
            with_defaults(rows, table, now=timestamp_ntz_literal(run_time)), table
        )
        if table.has_generated_key:
            conformed = batch.number(table, conformed, order=table.columns)
        violation = integrity.check_insert(
            conformed, table, batch.tables.look_up
        ).first()
        if violation:
            raise ConstraintViolation(
                f"Row {violation.row_key} of {table.name} is refused: {violation.rule}."
            )
        batch.append(table, conformed)
        batch.progress[progress_key] = batch.version


def build_code_list(spark: SparkSession, name: str) -> DataFrame:
    """Return a code list as a DataFrame with ``code``, ``description`` and ``active`` columns."""
    return create_lookup_table(
        spark, CODE_LISTS[name], "code", "description"
    ).withColumn("active", lit(True))


def publish_code_lists(warehouse: Warehouse) -> None:
    """Write each code list as a lookup table for use in joins."""
    with warehouse.batch("publish_code_lists") as batch:
        for name in CODE_LISTS:
            batch.replace(name, build_code_list(warehouse.spark, name))


def report_intake_violations(
    warehouse: Warehouse, lines: DataFrame, strict: bool = False
) -> None:
    """Publish all violations without loading any lines. With ``strict``, fail afterwards if any were found."""
    with warehouse.batch("report_intake_violations") as batch:
        batch.replace(VIOLATIONS, intake.check_intake_values(lines, INTAKE_TARGETS))
    if strict and not warehouse.read(VIOLATIONS).isEmpty():
        raise ConstraintViolation(
            f"Intake lines break their rules; see the table {VIOLATIONS}."
        )


def load_ledger_lines(
    warehouse: Warehouse, lines: DataFrame, strict: bool = False
) -> None:
    """Append valid clearing records to the ledger and quarantine invalid ones.

    With ``strict``, any rejected line fails the job and nothing is written.
    """
    with warehouse.batch("load_ledger_lines") as batch:
        load_clearing_lines(batch, lines, strict)


def load_master_data(
    warehouse: Warehouse, lines: DataFrame, strict: bool = False
) -> None:
    """Append valid non-ledger records to their target tables and quarantine invalid ones."""
    targets = {
        name: table for name, table in INTAKE_TARGETS.items() if name != LEDGER_TARGET
    }
    with warehouse.batch("load_master_data") as batch:
        load_lines(
            batch, lines.where(col("target_table") != LEDGER_TARGET), targets, strict
        )


def load_registry_records(
    warehouse: Warehouse, records: DataFrame, strict: bool = False
) -> None:
    """Append raw phone, address and card BIN records to their target tables and quarantine invalid ones."""
    with warehouse.batch("load_registry_records") as batch:
        load_lines(batch, records, REGISTRY_TARGETS, strict, REGISTRY_INTAKE)


def load_clearing_lines(batch: Batch, lines: DataFrame, strict: bool = False) -> None:
    clearing_lines = lines.where(col("target_table") == LEDGER_TARGET)
    load_lines(
        batch, clearing_lines, {LEDGER_TARGET: INTAKE_TARGETS[LEDGER_TARGET]}, strict
    )


def load_lines(
    batch: Batch,
    lines: DataFrame,
    targets: Targets,
    strict: bool = False,
    source: Intake = LINE_INTAKE,
) -> None:
    """Load or quarantine each line that has no receipt yet, and add its receipt to the same batch."""
    key = source.feed.key
    is_loaded = col("outcome") == LOADED
    pending = batch.tables.unseen(lines, key, source.receipts).withColumnRenamed(
        key, "line_id"
    )
    validated = materialize(intake.validate_lines(pending, targets, batch.tables.read))
    rejected = validated.where(~is_loaded)
    if strict and not rejected.isEmpty():
        first_rejected = (
            rejected.orderBy("target_table", "line_id")
            .select("line_id", "outcome")
            .first()
        )
        raise ConstraintViolation(
            f"Intake line {first_rejected.line_id} is refused as {first_rejected.outcome}; nothing was loaded."
        )

    # Sort and number only the narrow receipt rows, so each record is parsed once and its raw text is not shuffled.
    receipts = validated.select(
        "line_id", "line.file_name", "target_table", source.noted, "outcome"
    )
    needs_id = col("target_table").isin(
        [target for target, table in targets.items() if table.has_generated_key]
    )
    ranked = assign_ids(
        receipts, "rank", 0, ["target_table", "line_id"], is_loaded & needs_id
    ).rows
    receipts_with_ids, targets_with_ids = _assign_new_ids(batch, ranked, targets)
    for target, table in targets.items():
        target_filter = is_loaded & (col("target_table") == target)
        if target in targets_with_ids:
            rows = validated.where(target_filter).join(
                receipts_with_ids.where(target_filter).select("line_id", "new_id"),
                "line_id",
            )
            batch.append(
                table, rows.select(col("new_id").alias(table.key), *table.columns[1:])
            )
        elif table.name == CARD_BINS.name:
            bins = validated.where(target_filter).select(*table.columns)
            batch.append(table, bins.join(batch.tables.read(CARD_ISSUERS), "issuer_id"))
    batch.append(
        source.quarantine,
        rejected.select("line.*", "outcome").withColumnRenamed("line_id", key),
    )
    batch.append(
        source.receipts,
        receipts_with_ids.drop("rank").withColumnRenamed("line_id", key),
    )


def _assign_new_ids(
    batch: Batch, ranked: DataFrame, targets: Targets
) -> tuple[DataFrame, list[str]]:
    """Map ranks to each target table's next available IDs, and return the rows and the targets that received IDs."""
    rank_ranges = (
        ranked.dropna(subset="rank")
        .groupBy("target_table")
        .agg(F.min("rank"), F.count("*"))
        .collect()
    )
    targets_with_ids = [row.target_table for row in rank_ranges]
    run_concurrently(
        ranked.sparkSession,
        batch.last_id,
        [targets[target] for target in targets_with_ids],
    )
    new_id = lit(None).cast("long")
    for target, first_rank, count in rank_ranges:
        offset = batch.reserve_ids(targets[target], count) - first_rank
        new_id = when(col("target_table") == target, col("rank") + offset).otherwise(
            new_id
        )
    return ranked.withColumn("new_id", new_id), targets_with_ids
