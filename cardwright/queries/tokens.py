"""Queries for the idempotent payment protocol: individual steps, the end-to-end flow and audit reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwright.jobs import payments
from cardwright.model.tables import LEDGER, TERMINAL_REQUESTS, TOKENS
from cardwright.operators import payment_review, tokens
from cardwright.operators.feeds import get_payment_requests
from cardwright.queries.common import PAYMENT_REQUESTS_SQL, TERMINAL_SQL
from cardwright.sources.warehouse import (
    open_tables,
    read_tables,
    create_scratch_warehouse,
)


def issue_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response to each token request, issuing a ten-minute token if the card is active."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    payments.issue_tokens(warehouse, warehouse.read(TERMINAL_REQUESTS))
    return warehouse.read(payments.TOKEN_REQUESTS).drop("refusal")


def validate_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each payment request's token as rejected, a replay of its stored result, or unused."""
    tables = open_tables(spark, data_dir)
    requests = tables.read(TERMINAL_REQUESTS)
    stored_tokens = tables.look_up(TOKENS, requests.select("token"))
    return tokens.validate_tokens(get_payment_requests(requests), stored_tokens)


VALIDATE_TOKENS_SQL = f"""
WITH checked AS (
    SELECT request_id, t.token, CASE
        WHEN t.token IS NULL THEN 'INVALID_TOKEN' WHEN t.card_id <> r.card_id THEN 'TOKEN_MISMATCH'
        WHEN NOT used AND r.requested_at > expires_at THEN 'TOKEN_EXPIRED'
        WHEN amount <> expected_amount THEN 'AMOUNT_MISMATCH' END AS error_code
    FROM {PAYMENT_REQUESTS_SQL} r LEFT JOIN transaction_tokens t ON t.token = r.token
)
SELECT request_id, error_code, if(error_code IS NULL, t.token IS NOT NULL, NULL) AS is_replay, COLUMNS('^result_')
FROM checked c LEFT JOIN transaction_tokens t ON t.token = c.token AND used AND error_code IS NULL"""


def mark_tokens_used(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge externally reported payment results into the token table and return the updated table."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    payments.mark_tokens(warehouse, warehouse.read(TERMINAL_REQUESTS))
    return warehouse.read(TOKENS).drop("requested_at")


MARK_TOKENS_USED_SQL = """
WITH marks AS (
    SELECT token, true AS used, requested_at AS used_at, COLUMNS('^result_')
    FROM terminal_requests WHERE call_type = 'MARK'
    QUALIFY row_number() OVER (PARTITION BY token ORDER BY requested_at DESC, request_id DESC) = 1
)
SELECT token, card_id, expected_amount, expires_at, m.* EXCLUDE (token)
FROM transaction_tokens JOIN marks m USING (token)
UNION ALL SELECT * EXCLUDE (requested_at) FROM transaction_tokens ANTI JOIN marks USING (token)"""


def process_idempotent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response to each payment attempt: an error, a new decision (one per token) or a replay of it."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    payments.process_payments(warehouse, warehouse.read(TERMINAL_REQUESTS))
    return warehouse.read(payments.RESPONSES).drop("requested_at", "reason")


def token_ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return used tokens that violate the guarantee of exactly one matching ledger charge."""
    return payment_review.reconcile_tokens_with_ledger(
        *read_tables(spark, data_dir, TOKENS, LEDGER)
    )


TOKEN_LEDGER_RECONCILIATION_SQL = """
WITH used AS (
    SELECT *, count(*) OVER (PARTITION BY result_transaction_id) AS claimants FROM transaction_tokens WHERE used
), findings AS (
    SELECT token, unnest([
        if(result_approved AND transaction_id IS NULL, 'NO_POSTING', NULL),
        if(result_approved IS NOT TRUE AND transaction_id IS NOT NULL, 'POSTED_NOT_APPROVED', NULL),
        if(t.card_id <> u.card_id, 'CARD_DIFFERS', NULL),
        if(amount <> expected_amount, 'AMOUNT_DIFFERS', NULL),
        if(claimants > 1 AND transaction_id IS NOT NULL, 'SHARED_POSTING', NULL)]) AS finding,
        u.card_id, result_transaction_id
    FROM used u LEFT JOIN card_transactions t ON transaction_id = result_transaction_id
)
FROM findings WHERE finding IS NOT NULL"""


def terminal_retry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each terminal's retry counts, longest retry delay and retries that changed the card or amount."""
    return payment_review.terminal_retry_report(
        get_payment_requests(open_tables(spark, data_dir).read(TERMINAL_REQUESTS))
    )


TERMINAL_RETRY_REPORT_SQL = f"""
WITH attempts AS (
    SELECT token, row_number() OVER w > 1 AS is_retry, first(coalesce({TERMINAL_SQL}, 'UNKNOWN')) OVER w AS terminal,
           card_id IS DISTINCT FROM first(card_id) OVER w OR amount IS DISTINCT FROM first(amount) OVER w AS changed,
           (epoch_us(requested_at) - epoch_us(first(requested_at) OVER w)) // 1000000 AS seconds
    FROM {PAYMENT_REQUESTS_SQL} WHERE token IS NOT NULL
    WINDOW w AS (PARTITION BY token ORDER BY requested_at, request_id)
)
SELECT terminal, count(DISTINCT token) AS payment_count, count(DISTINCT token) FILTER (is_retry) AS retried_count,
       count(*) FILTER (is_retry) AS retry_count, count(*) FILTER (changed) AS changed_count,
       max(seconds) FILTER (is_retry) AS longest_retry_seconds
FROM attempts GROUP BY terminal"""
