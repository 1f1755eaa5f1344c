"""Authorization queries: individual checks, full decisions and decision reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwright.jobs import payments
from cardwright.model.tables import (
    ACCOUNTS,
    CARD_BINS,
    CARD_BLOCKS,
    CARDS,
    LEDGER,
    PERSONS,
    TERMINAL_REQUESTS,
)
from cardwright.operators import authorization, duplicates, payment_review
from cardwright.operators.feeds import get_payment_requests
from cardwright.queries.balances import REALTIME_BALANCE_SQL
from cardwright.queries.common import PAYMENT_REQUESTS_SQL
from cardwright.sources.tables import Tables
from cardwright.sources.warehouse import (
    open_tables,
    read_tables,
    create_scratch_warehouse,
)

CHECKED_REQUESTS_SQL = f"""
WITH standing AS (
    SELECT card_id, account_id, c.status AS card_status, card_type, b.active AS bin_active, expiry_month, expiry_year,
           a.status AS account_status, person_id, credit_limit, current_balance
    FROM cards c JOIN card_bins b USING (bin) JOIN accounts a USING (account_id)
    JOIN ({REALTIME_BALANCE_SQL}) USING (account_id)
)
SELECT *,
    CASE WHEN account_id IS NULL THEN 'CARD_NF' WHEN card_status <> 'ACT' THEN 'CARD_INACT'
         WHEN card_id IN (SELECT card_id FROM card_blocks WHERE active) THEN 'CARD_BLK' END AS card_refusal,
    (card_type = 'CRD' AND transaction_type = 'PUR' AND amount > credit_limit - current_balance) IS TRUE AS over_limit,
    request_id IN (
        SELECT request_id FROM {PAYMENT_REQUESTS_SQL}
        JOIN card_transactions USING (card_id, amount, merchant_name, authorization_code)
        WHERE epoch_us(requested_at) - epoch_us(created_at) BETWEEN 0 AND 299999999) AS is_duplicate,
    (amount > 0 AND transaction_type IN ('PUR', 'WIT', 'REV', 'PAY', 'ADJ')
        AND origin IN ('POS', 'ATM', 'BRN', 'WEB', 'APP')) IS NOT TRUE
    OR (length(merchant_name) > 200 OR length(authorization_code) > 20
        OR NOT json_valid(raw_payload)) IS TRUE AS bad_input
FROM {PAYMENT_REQUESTS_SQL} LEFT JOIN standing USING (card_id)"""


def card_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the card decline reason for each payment request, or null if the card is eligible."""
    source_tables = (TERMINAL_REQUESTS, CARDS, CARD_BINS, CARD_BLOCKS, ACCOUNTS)
    requests, cards, bins, blocks, accounts = read_tables(
        spark, data_dir, *source_tables
    )
    card_context = authorization.build_card_context(
        cards, bins, blocks, accounts.select("account_id")
    )
    checked = authorization.check_card_eligibility(
        get_payment_requests(requests), card_context
    )
    return checked.select("request_id", "card_id", "card_refusal")


CARD_ELIGIBILITY_SQL = (
    f"SELECT request_id, card_id, card_refusal FROM ({CHECKED_REQUESTS_SQL})"
)


def credit_limit_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each payment request against the credit limit, independently of other requests."""
    tables = open_tables(spark, data_dir)
    requests = get_payment_requests(tables.read(TERMINAL_REQUESTS))
    checked = authorization.check_credit_limit(
        authorization.check_card_eligibility(
            requests, payments.get_cards_with_credit_terms(tables)
        )
    )
    return checked.select(
        "request_id",
        "account_id",
        "amount",
        "credit_limit",
        "current_balance",
        "over_limit",
    )


CREDIT_LIMIT_CHECK_SQL = f"""
SELECT request_id, account_id, amount, credit_limit, current_balance, over_limit FROM ({CHECKED_REQUESTS_SQL})"""


def duplicate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag payment requests that duplicate a ledger row from the preceding five minutes."""
    tables = open_tables(spark, data_dir)
    requests = tables.read(TERMINAL_REQUESTS)
    checked = duplicates.flag_duplicates(
        get_payment_requests(requests),
        payments.read_ledger_for_duplicate_check(tables, requests),
    )
    return checked.select("request_id", "is_duplicate")


DUPLICATE_CHECK_SQL = f"SELECT request_id, is_duplicate FROM ({CHECKED_REQUESTS_SQL})"


def authorize_independent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the authorization decision for each payment request, evaluated independently of other requests."""
    decisions = authorization.authorize_independent(
        *_read_authorization_inputs(open_tables(spark, data_dir))
    )
    return decisions.select("request_id", "approved", "code")


INDEPENDENT_DECISIONS_SQL = f"""
SELECT *, coalesce(card_refusal, CASE WHEN over_limit THEN 'INSUF_LIM' WHEN is_duplicate THEN 'DUPLICATE'
                                      WHEN bad_input THEN 'BAD_INPUT' ELSE 'APPROVED' END) AS code
FROM ({CHECKED_REQUESTS_SQL})"""

AUTHORIZE_INDEPENDENT_SQL = f"SELECT request_id, code = 'APPROVED' AS approved, code FROM ({INDEPENDENT_DECISIONS_SQL})"


def authorize_sequential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authorize payments in request order. Each approval consumes credit and starts a duplicate detection window."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    payments.authorize_payments(warehouse, warehouse.read(TERMINAL_REQUESTS))
    return warehouse.read(payments.DECISIONS).drop("requested_at")


def post_approved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post approved requests to the ledger and read back the appended rows."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    before = warehouse.tables()
    payments.authorize_payments(warehouse, before.read(TERMINAL_REQUESTS))
    after = warehouse.tables()
    posted = after.appended(LEDGER, since=before).drop(
        "merchant_city",
        "merchant_category",
        "latitude",
        "longitude",
        "original_transaction_id",
        "reversal_reason",
    )
    return posted.join(after.read(payments.DECISIONS), LEDGER.key).select(
        "request_id", *posted.columns
    )


def decline_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily approvals and declines by channel and reason."""
    return payment_review.decline_rates(
        authorization.authorize_sequential(
            *_read_authorization_inputs(open_tables(spark, data_dir))
        )
    )


def authorization_control_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find approved payments that would have failed an expiry, account, holder, BIN or cash limit check."""
    tables = open_tables(spark, data_dir)
    decisions = authorization.authorize_independent(*_read_authorization_inputs(tables))
    return payment_review.find_authorization_control_gaps(
        decisions, *map(tables.read, (CARDS, ACCOUNTS, PERSONS))
    )


AUTHORIZATION_CONTROL_GAPS_SQL = rf"""
WITH approved AS (
    SELECT *, regexp_full_match(expiry_month, '0[1-9]|1[012]') AND regexp_full_match(expiry_year, '\d{{4}}') AS readable
    FROM ({INDEPENDENT_DECISIONS_SQL}) WHERE code = 'APPROVED'
), gaps AS (
    SELECT request_id, unnest([
        if(readable AND strftime(requested_at, '%Y%m') > expiry_year || expiry_month, 'CARD_EXPIRED', NULL),
        if(readable, NULL, 'EXPIRY_UNREADABLE'),
        if(account_status = 'ACT', NULL, 'ACCOUNT_INACTIVE'),
        if(persons.status = 'ACT', NULL, 'HOLDER_INACTIVE'),
        if(bin_active, NULL, 'BIN_INACTIVE'),
        if(transaction_type = 'WIT' AND card_type = 'CRD' AND amount > credit_limit - current_balance,
           'CASH_OVER_LIMIT', NULL)]) AS gap, card_id, amount
    FROM approved LEFT JOIN persons USING (person_id)
)
FROM gaps WHERE gap IS NOT NULL"""


def _read_authorization_inputs(
    tables: Tables,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read the deduplicated payment requests, the card context and the ledger rows for the duplicate check."""
    requests = tables.read(TERMINAL_REQUESTS)
    return (
        get_payment_requests(requests),
        payments.get_cards_with_credit_terms(tables),
        payments.read_ledger_for_duplicate_check(tables, requests),
    )
