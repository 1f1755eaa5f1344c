"""Exact and approximate spending queries by card, issuer and merchant."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwright.model.tables import CARD_BINS, CARDS, LEDGER
from cardwright.operators import estimates, spending
from cardwright.queries.common import MERCHANT_LEDGER_SQL
from cardwright.sources.warehouse import read_tables


def transaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's transaction count, debit and payment totals, and latest transaction time."""
    return spending.transaction_summary(*read_tables(spark, data_dir, CARDS, LEDGER))


TRANSACTION_SUMMARY_SQL = """
SELECT card_id, card_number, cardholder_name, count(*) AS txn_count,
       (sum(amount) FILTER (transaction_type IN ('PUR', 'WIT')))::DECIMAL(22,2) AS debit_total,
       (sum(amount) FILTER (transaction_type = 'PAY'))::DECIMAL(22,2) AS payment_total, max(t.created_at) AS last_txn_at
FROM card_transactions t JOIN cards USING (card_id) GROUP BY ALL"""


def issuer_volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly volumes and active card counts by issuer and card type, with subtotals."""
    return spending.issuer_volume_rollup(
        *read_tables(spark, data_dir, LEDGER, CARDS, CARD_BINS)
    )


ISSUER_VOLUME_ROLLUP_SQL = """
SELECT date_trunc('month', t.created_at)::DATE AS month_start, currency,
       CASE grouping(issuer_name, card_type) WHEN 0 THEN 'TYPE' WHEN 1 THEN 'ISSUER' ELSE 'TOTAL' END AS grain,
       issuer_name, card_type, count(*) AS txn_count, count(DISTINCT card_id) AS card_count,
       sum(if(transaction_type IN ('PUR', 'WIT'), amount, 0))::DECIMAL(22,2) AS debit_total,
       sum(if(transaction_type IN ('PAY', 'REV'), amount, 0))::DECIMAL(22,2) AS credit_total,
       (debit_total - credit_total)::DECIMAL(22,2) AS net_total
FROM card_transactions t LEFT JOIN cards USING (card_id) LEFT JOIN card_bins USING (bin)
WHERE t.status = 'ACT' GROUP BY month_start, currency, ROLLUP (issuer_name, card_type)"""


def top_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten merchants by net spend for each category and currency."""
    return spending.top_merchants(*read_tables(spark, data_dir, LEDGER))


TOP_MERCHANTS_SQL = f"""
WITH merchants AS (
    SELECT merchant_category, currency, merchant,
           sum(if(transaction_type = 'PUR', amount, -amount))::DECIMAL(22,2) AS net_spend,
           count(*) FILTER (transaction_type = 'PUR') AS purchase_count,
           count(DISTINCT card_id) FILTER (transaction_type = 'PUR') AS card_count
    FROM {MERCHANT_LEDGER_SQL}
    WHERE status = 'ACT' AND transaction_type IN ('PUR', 'REV') AND merchant_category IS NOT NULL
    GROUP BY ALL HAVING purchase_count > 0
)
SELECT merchant_category, currency,
       row_number() OVER (PARTITION BY merchant_category, currency ORDER BY net_spend DESC, merchant) AS rank_no,
       merchant, net_spend, purchase_count, card_count
FROM merchants QUALIFY rank_no <= 10"""


def approx_active_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing 30-day distinct card counts per origin."""
    return estimates.approx_active_cards(*read_tables(spark, data_dir, LEDGER))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate purchase amount quantiles per category, for setting review thresholds."""
    return estimates.approx_amount_quantiles(*read_tables(spark, data_dir, LEDGER))


def heavy_hitter_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return merchants that account for at least 0.5% of all purchases, with estimated counts."""
    return estimates.heavy_hitter_merchants(*read_tables(spark, data_dir, LEDGER))


def audit_sample(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """Return a reproducible stratified random sample of 50 ledger rows per month and transaction type."""
    return estimates.audit_sample(*read_tables(spark, data_dir, LEDGER), seed)
