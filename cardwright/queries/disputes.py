"""Queries for reversals, duplicate transactions and processor payloads."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cardwright.jobs import duplicates, payments
from cardwright.model.tables import DUPLICATE_REVIEWS, LEDGER, OFFICE_EVENTS
from cardwright.operators import disputes, reversals
from cardwright.plans.basics import union_all
from cardwright.queries.common import (
    EVENTS_SQL,
    JSON_TYPE_NAMES_SQL,
    RUN_TIME,
    TERMINAL_SQL,
    json_string_sql,
)
from cardwright.sources.warehouse import read_tables, create_scratch_warehouse


def link_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each reversal request, with the posted reversal if it was accepted."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    snapshot_before = warehouse.tables()
    payments.post_reversals(warehouse, snapshot_before.read(OFFICE_EVENTS))
    ledger, links, rejected = (
        warehouse.tables().appended(table, since=snapshot_before)
        for table in (LEDGER, payments.REVERSAL_LINKS, payments.REFUSED_REVERSALS)
    )
    reversal_id_col = "reversal_transaction_id"
    posted = ledger.select(
        col(LEDGER.key).alias(reversal_id_col),
        "card_id",
        "account_id",
        "amount",
        "currency",
    )
    accepted = links.join(posted, reversal_id_col).withColumn(
        "outcome", lit(reversals.REVERSED)
    )
    return union_all([accepted, rejected]).select(
        "event_id", reversals.ORIGINAL_ID_COLUMN, "outcome", *posted.columns
    )


LINK_REVERSALS_SQL = f"""
WITH judged AS (
    SELECT event_id, occurred_at, e.transaction_id AS original_transaction_id, CASE
        WHEN t.transaction_id IS NULL THEN 'NOT_FOUND' WHEN reason IS NULL OR actor IS NULL THEN 'BAD_INPUT'
        WHEN transaction_type NOT IN ('PUR', 'WIT') OR status <> 'ACT' THEN 'NOT_REVERSIBLE'
        WHEN e.transaction_id IN (SELECT original_transaction_id FROM card_transactions)
          OR count(reason || actor) OVER (PARTITION BY e.transaction_id ORDER BY occurred_at, event_id) > 1
        THEN 'ALREADY_REVERSED' ELSE 'REVERSED' END AS outcome
    FROM {EVENTS_SQL} e LEFT JOIN card_transactions t ON t.transaction_id = e.transaction_id
    WHERE event_type = 'TRANSACTION_REVERSE'
)
SELECT event_id, j.original_transaction_id, outcome,
       if(outcome = 'REVERSED', row_number() OVER (PARTITION BY outcome ORDER BY occurred_at, event_id)
          + (SELECT greatest(max(transaction_id), 0) FROM card_transactions), NULL) AS reversal_transaction_id,
       card_id, account_id, amount, currency
FROM judged j LEFT JOIN card_transactions ON transaction_id = j.original_transaction_id AND outcome = 'REVERSED'"""


def reversal_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored reversals that have no original transaction or are inconsistent with it."""
    return reversals.audit_reversal_integrity(*read_tables(spark, data_dir, LEDGER))


REVERSAL_INTEGRITY_AUDIT_SQL = """
WITH reversals AS (
    SELECT *, row_number() OVER (PARTITION BY original_transaction_id ORDER BY created_at, transaction_id) AS turn
    FROM card_transactions WHERE transaction_type = 'REV' AND status = 'ACT'
), findings AS (
    SELECT r.transaction_id, unnest(CASE
        WHEN r.original_transaction_id IS NULL THEN ['UNLINKED'] WHEN o.transaction_id IS NULL THEN ['ORIGINAL_MISSING']
        ELSE [if(o.transaction_type IN ('PUR', 'WIT') AND o.status = 'ACT', NULL, 'NOT_REVERSIBLE'),
              if(r.amount = o.amount AND r.currency = o.currency, NULL, 'AMOUNT_DIFFERS'),
              if(r.card_id = o.card_id AND r.account_id = o.account_id, NULL, 'OWNER_DIFFERS'),
              if(r.created_at < o.created_at, 'BEFORE_ORIGINAL', NULL), if(turn > 1, 'REPEATED', NULL)] END) AS finding,
        r.original_transaction_id, r.amount
    FROM reversals r LEFT JOIN card_transactions o ON o.transaction_id = r.original_transaction_id
)
FROM findings WHERE finding IS NOT NULL"""


def duplicate_log(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the log of duplicate transactions, each linked to its closest preceding match."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    duplicates.log_duplicates(warehouse, run_time)
    return warehouse.read(duplicates.DUPLICATE_LOG).select(
        "transaction_id", "duplicate_of", "detected_at", "resolved"
    )


TWIN_PAIRS_SQL = """
SELECT later.transaction_id, earlier.transaction_id AS duplicate_of, card_id, amount, earlier.created_at AS earlier_at
FROM card_transactions later JOIN card_transactions earlier USING (card_id, amount, merchant_name, authorization_code)
WHERE (earlier.created_at, earlier.transaction_id) < (later.created_at, later.transaction_id)
  AND later.created_at < earlier.created_at + INTERVAL 5 MINUTE"""

DUPLICATE_LOG_SQL = f"""
SELECT transaction_id, last(duplicate_of ORDER BY earlier_at, duplicate_of) AS duplicate_of,
       TIMESTAMP '{RUN_TIME}' AS detected_at, false AS resolved
FROM ({TWIN_PAIRS_SQL}) GROUP BY transaction_id"""


def resolve_duplicates(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the duplicate log after resolving reversed duplicates, including who resolved each and when."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    duplicates.log_duplicates(warehouse, run_time)
    duplicates.resolve_duplicates(warehouse)
    return warehouse.read(duplicates.DUPLICATE_LOG).drop("review_count", "decision")


RESOLVE_DUPLICATES_SQL = f"""
SELECT d.transaction_id, duplicate_of, detected_at, r.transaction_id IS NOT NULL AS resolved,
       created_by AS resolved_by, created_at AS resolved_at
FROM ({DUPLICATE_LOG_SQL}) d LEFT JOIN card_transactions r
  ON original_transaction_id = d.transaction_id AND transaction_type = 'REV' AND status = 'ACT'
QUALIFY row_number() OVER (PARTITION BY d.transaction_id ORDER BY created_at, r.transaction_id) = 1"""


def apply_duplicate_reviews(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the duplicate log with resolution details after applying manual reviews (confirm, dismiss, reopen)."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    duplicates.log_duplicates(warehouse, run_time)
    duplicates.apply_duplicate_reviews(warehouse, warehouse.read(DUPLICATE_REVIEWS))
    return warehouse.read(duplicates.DUPLICATE_LOG).select(
        "transaction_id",
        "duplicate_of",
        "review_count",
        "decision",
        "resolved",
        "resolved_by",
        "resolved_at",
    )


APPLY_DUPLICATE_REVIEWS_SQL = f"""
WITH last_reviews AS (
    SELECT *, count(*) OVER (PARTITION BY transaction_id) AS n FROM (SELECT DISTINCT * FROM duplicate_reviews)
    WHERE actor IS NOT NULL AND decision IN ('CONFIRM', 'DISMISS', 'REOPEN')
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY reviewed_at DESC, review_id DESC) = 1
)
SELECT transaction_id, duplicate_of, coalesce(n, 0) AS review_count, decision,
       coalesce(decision <> 'REOPEN', false) AS resolved, if(decision <> 'REOPEN', actor, NULL) AS resolved_by,
       if(decision <> 'REOPEN', reviewed_at, NULL) AS resolved_at
FROM ({DUPLICATE_LOG_SQL}) LEFT JOIN last_reviews USING (transaction_id)"""


def dispute_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's processor identifiers and the transaction referenced by its ``original_rrn``."""
    return disputes.build_dispute_lookup(*read_tables(spark, data_dir, LEDGER))


DISPUTE_LOOKUP_SQL = f"""
WITH parsed AS MATERIALIZED (
    SELECT transaction_id, created_at, {json_string_sql("raw_payload", "rrn")} AS rrn,
           {json_string_sql("raw_payload", "original_rrn")} AS original_rrn, {TERMINAL_SQL} AS terminal,
           {json_string_sql("raw_payload", "ip")} AS ip
    FROM card_transactions
)
SELECT p.transaction_id, p.rrn, p.original_rrn, p.terminal, p.ip,
       if(p.original_rrn IS NULL, NULL, count(m.transaction_id)) AS match_count,
       first(m.transaction_id ORDER BY m.created_at, m.transaction_id) AS matched_transaction_id
FROM parsed p LEFT JOIN parsed m ON m.rrn = p.original_rrn AND m.transaction_id <> p.transaction_id
GROUP BY 1, 2, 3, 4, 5"""


def payload_format_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload keys and value types by month to detect schema drift."""
    return disputes.payload_schema_drift(*read_tables(spark, data_dir, LEDGER))


PAYLOAD_FORMAT_DRIFT_SQL = f"""
WITH objects AS (
    SELECT date_trunc('month', created_at)::DATE AS month_start, origin, created_at, transaction_id,
           TRY_CAST(raw_payload AS JSON) AS payload, count(*) OVER (PARTITION BY month_start, origin) AS payload_count
    FROM card_transactions WHERE json_type(payload) = 'OBJECT'
), fields AS (
    SELECT month_start, origin, created_at, transaction_id, payload_count, e.key AS payload_key,
           {JSON_TYPE_NAMES_SQL}[last(e.type ORDER BY e.id)] AS value_type
    FROM objects, json_each(payload) e GROUP BY 1, 2, 3, 4, 5, 6
)
SELECT month_start, origin, payload_key, value_type, count(*) AS row_count, payload_count,
       min(created_at) AS first_seen_at
FROM fields GROUP BY ALL"""
