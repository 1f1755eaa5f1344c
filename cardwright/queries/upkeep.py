"""Ledger maintenance queries: the change feed, rewritten day partitions and incrementally maintained tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from cardwright.functions.money import balance_effect
from cardwright.functions.times import truncate_to_day, collect_days_with_margin
from cardwright.jobs import back_office, duplicates, loading, upkeep
from cardwright.model.entities import TRANSACTION
from cardwright.model.schema import TOTAL
from cardwright.model.tables import INTAKE_LINES, LEDGER, OFFICE_EVENTS
from cardwright.plans.basics import latest_per_key
from cardwright.queries.common import RUN_TIME, SIGNED_AMOUNT_SQL
from cardwright.queries.disputes import DUPLICATE_LOG_SQL
from cardwright.queries.history import entity_states_sql
from cardwright.queries.loading import LEDGER_INTAKE_LOAD_SQL
from cardwright.sources.tables import DELETED, VERSION
from cardwright.sources.warehouse import Warehouse, create_scratch_warehouse

# The latest corrected state of each stored row, unioned with the loaded clearing records.
_CHANGED_LEDGER_SQL = f"""
{entity_states_sql(TRANSACTION)}, corrected AS (
    SELECT * EXCLUDE (step), transaction_id IN (SELECT transaction_id FROM applied) AS changed,
           transaction_id IN (SELECT transaction_id FROM applied WHERE operation = 'D') AS deleted
    FROM states QUALIFY step = max(step) OVER (PARTITION BY transaction_id)
), grown AS (
    FROM corrected UNION ALL BY NAME
    SELECT i.* EXCLUDE (line_id, outcome), l.authorization_code, true AS changed, false AS deleted
    FROM ({LEDGER_INTAKE_LOAD_SQL}) i JOIN (
        SELECT DISTINCT line_id, TRY_CAST(record_json AS JSON) ->> '$.authorization_code' AS authorization_code
        FROM intake_lines) l USING (line_id)
    WHERE outcome = 'LOADED'
)"""


def unclosed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's days with active rows on or after its last cutoff date. Balances read only these days."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    upkeep.summarize_unclosed_days(warehouse)
    return warehouse.read(upkeep.UNCLOSED_DAYS)


UNCLOSED_DAYS_SQL = """
SELECT DISTINCT account_id, created_at::DATE AS day FROM card_transactions t
WHERE status = 'ACT' AND created_at::DATE >= (
    SELECT coalesce(max(cutoff_date), DATE '1900-01-01') FROM account_statements s WHERE s.account_id = t.account_id)"""


def corrected_ledger_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return control totals for the day partitions rewritten by merging pending corrections into the ledger."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    start_version = warehouse.tables().version
    _apply_corrections(warehouse)
    tables = warehouse.tables()
    rewritten = tables.read(
        LEDGER,
        tables.changes(LEDGER, start_version)
        .agg(collect_days_with_margin("created_at"))
        .first()[0],
    )
    totals = count("*").alias("row_count"), F.sum(balance_effect()).cast(TOTAL).alias(
        "signed_total"
    )
    return rewritten.groupBy(truncate_to_day("created_at").alias("day")).agg(*totals)


CORRECTED_LEDGER_DAYS_SQL = f"""
WITH {_CHANGED_LEDGER_SQL}
SELECT created_at::DATE AS day, count(*) AS row_count, sum({SIGNED_AMOUNT_SQL})::DECIMAL(22,2) AS signed_total
FROM corrected WHERE NOT deleted AND created_at::DATE IN (SELECT created_at::DATE FROM corrected WHERE changed)
GROUP BY 1"""


def ledger_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the upserts and deletes that sync a ledger replica with pending corrections and clearing records."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    start_version = warehouse.tables().version
    _apply_corrections_and_load(warehouse)
    output_columns = [
        "transaction_id",
        "account_id",
        "created_at",
        "amount",
        "status",
        "merchant_name",
    ]
    change_feed = (
        warehouse.tables()
        .changes(LEDGER, start_version)
        .select(*output_columns, col(DELETED).alias("deleted"), VERSION)
    )
    return latest_per_key(change_feed, "transaction_id", [VERSION]).drop(VERSION)


LEDGER_CHANGE_FEED_SQL = f"""
WITH {_CHANGED_LEDGER_SQL}
SELECT transaction_id, account_id, created_at, amount, status, merchant_name, deleted FROM grown WHERE changed"""


def new_duplicates(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Use the change feed to find duplicate postings introduced by pending corrections and clearing records."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    duplicates.log_duplicates(warehouse, run_time)
    _apply_corrections_and_load(warehouse)
    previous_snapshot = warehouse.tables()
    duplicates.log_duplicates(warehouse, run_time)
    return (
        warehouse.tables()
        .appended(duplicates.DUPLICATE_LOG, since=previous_snapshot)
        .select("transaction_id", "duplicate_of")
    )


NEW_DUPLICATES_SQL = f"""
WITH {_CHANGED_LEDGER_SQL}, afterwards AS MATERIALIZED (FROM grown WHERE NOT deleted)
SELECT transaction_id, duplicate_of FROM (WITH card_transactions AS (FROM afterwards) {DUPLICATE_LOG_SQL})
EXCEPT SELECT transaction_id, duplicate_of FROM ({DUPLICATE_LOG_SQL})"""


def _apply_corrections(warehouse: Warehouse) -> None:
    back_office.apply_changes(warehouse, warehouse.read(OFFICE_EVENTS), [TRANSACTION])
    upkeep.fold_corrections(warehouse)


def _apply_corrections_and_load(warehouse: Warehouse) -> None:
    _apply_corrections(warehouse)
    loading.load_ledger_lines(warehouse, warehouse.read(INTAKE_LINES))
