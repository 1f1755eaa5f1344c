"""Nightly batch jobs for statements, the balance snapshot and the risk report."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc

from cardwright.functions.times import calendar_day, timestamp_ntz_literal
from cardwright.jobs.loading import RECEIPTS, load_ledger_lines
from cardwright.jobs.upkeep import tidy_up, unclosed_days
from cardwright.model.tables import ACCOUNTS, CARDS, LEDGER, LEDGER_TARGET, STATEMENTS
from cardwright.operators import balances, risk, statements
from cardwright.operators.constraints import with_defaults
from cardwright.operators.intake import LOADED
from cardwright.plans.prefilters import Prefilter, keep_all
from cardwright.sources.tables import Tables
from cardwright.sources.warehouse import Warehouse

SNAPSHOT = "balance_snapshot"
RISK_REPORT = "credit_risk_report"
CLOSED_CYCLES = "closed_cycles"
RESTATED_STATEMENTS = "restated_statements"


def ledger_by_day(tables: Tables) -> balances.DailyLedgerReader:
    """Return a daily ledger reader that uses the summary of unclosed days when available."""
    return balances.DailyLedgerReader(
        partial(tables.read, LEDGER), unclosed_days(tables)
    )


def live_balances(tables: Tables, account_filter: Prefilter = keep_all) -> DataFrame:
    """Return accounts with their balance checkpoint and current balance."""
    accounts, closed_statements = (
        account_filter(tables.read(table)) for table in (ACCOUNTS, STATEMENTS)
    )
    return balances.realtime_balance(
        accounts, closed_statements, ledger_by_day(tables).only(account_filter)
    )


def close_statements(warehouse: Warehouse, run_time: datetime) -> None:
    """Append the statements due on the date of ``run_time``, closing each account's cycle at most once per day."""
    with warehouse.batch("close_statements") as batch:
        tables = batch.tables
        accounts = tables.read(ACCOUNTS)
        if tables.has(CLOSED_CYCLES):
            accounts = accounts.join(
                _read_closed_cycles(tables, run_time), "account_id", "left_anti"
            )
        due_statements = statements.close_statements(
            accounts, tables.read(STATEMENTS), ledger_by_day(tables), run_time.date()
        )
        statements_with_ids = batch.number(
            STATEMENTS, due_statements, ["account_id", "cutoff_date"]
        )
        batch.append(
            STATEMENTS,
            with_defaults(
                statements_with_ids, STATEMENTS, now=timestamp_ntz_literal(run_time)
            ),
        )
        run_date = calendar_day(run_time.date()).alias("run_date")
        batch.append(
            CLOSED_CYCLES,
            statements_with_ids.select(run_date, "account_id", "statement_id"),
        )


def restate_statements(warehouse: Warehouse, output_dir: str) -> None:
    """Recompute all statements from the current ledger into a separate directory, leaving the originals unchanged."""
    tables = warehouse.tables()
    with Warehouse(warehouse.spark, output_dir).batch("restate_statements") as batch:
        batch.replace(
            RESTATED_STATEMENTS,
            statements.restate_statements(tables.read(STATEMENTS), tables.read(LEDGER)),
        )


def refresh_snapshot(warehouse: Warehouse, run_time: datetime) -> None:
    """Replace the balance snapshot. Readers see the previous version until the new one is complete and validated."""
    with warehouse.batch("refresh_snapshot") as batch:
        snapshot = balances.balance_snapshot(live_balances(batch.tables), run_time)
        # Sort each file so the risk report can skip Parquet pages of low-utilization accounts.
        batch.replace(
            SNAPSHOT,
            snapshot.sortWithinPartitions(desc("usage_percent")),
            unique="account_id",
        )


def publish_risk_report(warehouse: Warehouse) -> None:
    """Rebuild the collections team's risk report from the published snapshot, without reading the ledger."""
    with warehouse.batch("publish_risk_report") as batch:
        batch.replace(
            RISK_REPORT,
            risk.credit_risk_snapshot(
                batch.tables.read(SNAPSHOT), batch.tables.read(CARDS)
            ),
        )


def nightly_close(warehouse: Warehouse, lines: DataFrame, run_time: datetime) -> None:
    """Load clearing records, close statements, refresh the snapshot, publish the risk report and run maintenance.

    Each stage is published before the next starts and skips completed work, so the job is safe to rerun.
    """
    load_ledger_lines(warehouse, lines)
    close_statements(warehouse, run_time)
    refresh_snapshot(warehouse, run_time)
    publish_risk_report(warehouse)
    tidy_up(warehouse)


def build_nightly_summary(
    tables: Tables, lines: DataFrame, run_time: datetime
) -> DataFrame:
    """Summarize the nightly run that loaded ``lines`` for each account in the snapshot."""
    loaded_counts = (
        tables.read(RECEIPTS)
        .where((col("target_table") == LEDGER_TARGET) & (col("outcome") == LOADED))
        .join(lines.select("line_id").distinct(), "line_id", "left_semi")
        .groupBy("account_id")
        .agg(count("*").alias("loaded_rows"))
    )
    statement_counts = (
        _read_closed_cycles(tables, run_time)
        .groupBy("account_id")
        .agg(count("*").alias("new_statements"))
    )
    return (
        balances.with_latest_statement(tables.read(SNAPSHOT), tables.read(STATEMENTS))
        .join(loaded_counts, "account_id", "left")
        .join(statement_counts, "account_id", "left")
        .fillna(0, ["loaded_rows", "new_statements"])
        .select(
            "account_id",
            "loaded_rows",
            "new_statements",
            "cutoff_date",
            "closing_balance",
            "current_balance",
            "usage_percent",
            risk.risk_band(col("usage_percent")).alias("risk_level"),
        )
    )


def _read_closed_cycles(tables: Tables, run_time: datetime) -> DataFrame:
    return tables.read(CLOSED_CYCLES).where(
        col("run_date") == calendar_day(run_time.date())
    )
