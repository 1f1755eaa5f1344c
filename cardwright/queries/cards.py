"""Card queries: issuance, renewal and blocking."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cardwright.jobs import cards as card_jobs
from cardwright.model.tables import (
    ACCOUNTS,
    CARD_BINS,
    CARD_BLOCKS,
    CARD_ISSUERS,
    CARD_REQUESTS,
    CARDS,
    OFFICE_EVENTS,
)
from cardwright.operators import cards, issuance
from cardwright.plans.basics import union_all
from cardwright.queries.common import EVENTS_SQL, RUN_DATE, RUN_TIME
from cardwright.sources.warehouse import read_tables, create_scratch_warehouse

CARD_REVIEWS_SQL = rf"""
SELECT event_id, occurred_at, card_request_id, actor, reason, pan,
       nullif(regexp_extract(replace(replace(pan, ' ', ''), '-', ''), '^\d{{16}}$'), '') AS digits,
       digits[:6] AS bin, digits[:4] || '-****-****-' || digits[13:] AS card_number
FROM {EVENTS_SQL} WHERE event_type = 'CARD_REVIEW'"""


def resolve_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the issuer and card type for each reviewed card number. Card numbers are masked in the output."""
    events, bins = read_tables(spark, data_dir, OFFICE_EVENTS, CARD_BINS)
    return cards.resolve_bin(cards.extract_card_reviews(events), bins)


RESOLVE_BIN_SQL = f"""
SELECT event_id, CASE WHEN digits IS NULL THEN 'MALFORMED' WHEN active IS NULL THEN 'UNKNOWN_BIN' ELSE 'RESOLVED' END
       AS outcome, bin, card_number, issuer_name, card_type, active AS bin_active
FROM ({CARD_REVIEWS_SQL}) LEFT JOIN card_bins USING (bin) WHERE pan IS NOT NULL"""


def issue_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card request with its review, its outcome and, if approved, the issued card."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    card_jobs.issue_cards(warehouse, warehouse.read(OFFICE_EVENTS))
    request_columns = [
        "card_request_id",
        "account_id",
        "card_type",
        "is_additional",
        "reviewed_by",
        "reviewed_at",
    ]
    return warehouse.read(card_jobs.REQUEST_OUTCOMES).select(
        *request_columns, "outcome", "card_id", "bin", "card_number"
    )


ISSUE_CARDS_SQL = f"""
WITH requests AS (
    SELECT card_request_id, account_id, card_type, coalesce(is_additional, false) AS is_additional
    FROM office_events WHERE event_type = 'CARD_REQUEST' AND card_request_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY card_request_id ORDER BY occurred_at, event_id) = 1
), reviews AS (
    FROM ({CARD_REVIEWS_SQL})
    QUALIFY row_number() OVER (PARTITION BY card_request_id ORDER BY occurred_at DESC, event_id DESC) = 1
), judged AS (
    SELECT q.*, actor AS reviewed_by, occurred_at AS reviewed_at, CASE
        WHEN card_request_id IN (SELECT card_request_id FROM cards) THEN 'ALREADY_ISSUED'
        WHEN event_id IS NULL THEN 'PENDING' WHEN reason IS NOT NULL THEN 'REJECTED'
        WHEN account_id IN (SELECT account_id FROM accounts)
         AND EXISTS (FROM card_bins b WHERE b.bin = v.bin AND b.card_type = q.card_type) THEN 'ISSUED'
        ELSE 'INVALID' END AS outcome, bin, card_number
    FROM requests q LEFT JOIN reviews v USING (card_request_id)
)
SELECT * EXCLUDE (bin, card_number),
       if(outcome = 'ISSUED', row_number() OVER (PARTITION BY outcome ORDER BY card_request_id)
          + (SELECT greatest(max(card_id), 0) FROM cards), NULL) AS card_id,
       if(outcome = 'ISSUED', bin, NULL) AS bin, if(outcome = 'ISSUED', card_number, NULL) AS card_number
FROM judged"""


def renew_expiring_cards(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return each active card that is expiring or expired, with its renewal request or hold reason."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    card_jobs.renew_expiring_cards(warehouse, run_time)
    return union_all(
        map(warehouse.read, (card_jobs.RENEWALS, card_jobs.HELD_RENEWALS))
    ).selectExpr(
        "card_id",
        "account_id",
        "is_additional",
        "expires_on",
        "outcome",
        "card_type",
        "card_request_id new_request_id",
    )


RENEW_EXPIRING_CARDS_SQL = rf"""
WITH due AS (
    SELECT *, if(regexp_full_match(expiry_month, '0[1-9]|1[0-2]') AND regexp_full_match(expiry_year, '\d{{4}}')
                 AND expiry_year <> '0000',
                 last_day(TRY_CAST(expiry_year || '-' || expiry_month || '-01' AS DATE)), NULL) AS expires_on
    FROM cards WHERE status = 'ACT' AND coalesce(expires_on <= last_day(DATE '{RUN_DATE}'), true)
), judged AS (
    SELECT card_id, account_id, is_additional, expires_on, CASE
        WHEN expires_on IS NULL THEN 'EXPIRY_UNREADABLE'
        WHEN account_id NOT IN (SELECT account_id FROM accounts JOIN persons USING (person_id, status)
                                WHERE status = 'ACT') THEN 'OWNER_INACTIVE'
        WHEN active IS NOT TRUE THEN 'BIN_INACTIVE'
        WHEN card_id IN (SELECT card_id FROM card_blocks b WHERE b.active) THEN 'BLOCKED'
        ELSE 'REQUESTED' END AS outcome, card_type
    FROM due LEFT JOIN card_bins USING (bin)
)
SELECT * REPLACE (if(outcome = 'REQUESTED', card_type, NULL) AS card_type),
       if(outcome = 'REQUESTED', row_number() OVER (PARTITION BY outcome ORDER BY card_id) + greatest(
          (SELECT max(card_request_id) FROM cards), (SELECT max(card_request_id) FROM card_requests),
          {card_jobs.RENEWAL_IDS_ABOVE}), NULL) AS new_request_id
FROM judged"""


def card_issuance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find integrity violations between cards and their approved requests, and between BINs and their issuers."""
    source_tables = (CARDS, CARD_REQUESTS, CARD_BINS, CARD_ISSUERS, ACCOUNTS)
    return issuance.audit_card_issuance(*read_tables(spark, data_dir, *source_tables))


CARD_ISSUANCE_AUDIT_SQL = """
WITH findings (table_name, row_key, finding) AS (
    SELECT 'cards', card_id::TEXT, unnest(if(r.card_request_id IS NULL, ['REQUEST_MISSING'], [
        if(reviewed_at IS NULL OR rejection_reason IS NOT NULL, 'NOT_APPROVED', NULL),
        if(created_at < reviewed_at, 'ISSUED_BEFORE_REVIEW', NULL),
        if(c.account_id <> r.account_id, 'ACCOUNT_DIFFERS', NULL),
        if(b.card_type <> r.card_type, 'TYPE_DIFFERS', NULL)]))
    FROM cards c LEFT JOIN card_requests r ON r.card_request_id = c.card_request_id LEFT JOIN card_bins b USING (bin)
    UNION ALL SELECT 'card_requests', card_request_id::TEXT, 'ACCOUNT_MISSING'
    FROM card_requests ANTI JOIN accounts USING (account_id)
    UNION ALL SELECT 'card_requests', card_request_id::TEXT, 'BAD_CODE' FROM card_requests
    WHERE card_type NOT IN ('CRD', 'DEB') OR status NOT IN ('ACT', 'INA', 'BLO', 'CAN', 'DEC')
    UNION ALL SELECT 'card_bins', bin, 'ISSUER_MISSING' FROM card_bins ANTI JOIN card_issuers USING (issuer_id)
)
FROM findings WHERE finding IS NOT NULL"""


def card_request_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly counts of pending, rejected, approved and issued card requests, with review wait times."""
    return issuance.card_request_funnel(
        *read_tables(spark, data_dir, CARD_REQUESTS, CARDS)
    )


CARD_REQUEST_FUNNEL_SQL = """
WITH staged AS (
    SELECT *, CASE WHEN rejection_reason IS NOT NULL THEN 'rejected' WHEN reviewed_at IS NULL THEN 'pending'
                   ELSE 'approved' END AS stage, card_request_id IN (SELECT card_request_id FROM cards) AS has_card,
           if(reviewed_at >= requested_at, (epoch_us(reviewed_at) - epoch_us(requested_at)) // 1000000, NULL) AS wait
    FROM card_requests
)
SELECT date_trunc('month', requested_at)::DATE AS month, card_type, count(*) AS request_count,
       count(*) FILTER (stage = 'pending') AS pending_count, count(*) FILTER (stage = 'rejected') AS rejected_count,
       count(*) FILTER (stage = 'approved') AS approved_count,
       count(*) FILTER (stage = 'approved' AND has_card) AS issued_count,
       count(*) FILTER (stage = 'approved' AND reviewed_by = requested_by) AS self_approved_count,
       quantile_disc(wait, 0.5) AS median_wait_seconds, max(wait) AS max_wait_seconds
FROM staged GROUP BY 1, 2"""


def apply_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply pending block and unblock events and return all card blocks."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    card_jobs.apply_blocks(warehouse, warehouse.read(OFFICE_EVENTS))
    return warehouse.read(CARD_BLOCKS)


APPLY_BLOCKS_SQL = f"""
WITH events AS (SELECT *, row_number() OVER (ORDER BY occurred_at, event_id) AS turn FROM {EVENTS_SQL}),
blocks AS (
    SELECT *, 0 AS turn FROM card_blocks
    UNION ALL (
        SELECT block_id, card_id, reason, actor, occurred_at, NULL, NULL, NULL, true, turn FROM events
        WHERE event_type = 'BLOCK_OPEN' AND block_id IS NOT NULL AND block_id NOT IN (SELECT block_id FROM card_blocks)
          AND card_id IN (SELECT card_id FROM cards) AND reason IS NOT NULL AND actor IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY block_id ORDER BY turn) = 1)
)
SELECT b.block_id, b.card_id, block_reason, blocked_by, blocked_at,
       if(event_id IS NULL, unblocked_by, actor) AS unblocked_by, coalesce(occurred_at, unblocked_at) AS unblocked_at,
       if(event_id IS NULL, unblock_reason, reason) AS unblock_reason, active AND event_id IS NULL AS active
FROM blocks b LEFT JOIN events e ON e.block_id = b.block_id AND event_type = 'BLOCK_LIFT' AND active AND e.turn > b.turn
QUALIFY row_number() OVER (PARTITION BY b.block_id ORDER BY e.turn) = 1"""
