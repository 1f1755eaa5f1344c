"""Credit risk queries by card, account and customer."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from cardwright.jobs.closing import SNAPSHOT, live_balances, refresh_snapshot
from cardwright.model.tables import (
    ACCOUNTS,
    CARD_BLOCKS,
    CARDS,
    LEDGER,
    PERSONS,
    STATEMENTS,
)
from cardwright.operators import risk
from cardwright.queries.balances import (
    BALANCE_SNAPSHOT_REFRESH_SQL,
    LIMIT_USAGE_SQL,
    REALTIME_BALANCE_SQL,
)
from cardwright.queries.common import RUN_DATE, RUN_TIME, rounded_quotient_sql
from cardwright.sources.warehouse import (
    open_tables,
    read_tables,
    create_scratch_warehouse,
)


def credit_risk_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cards whose account's current credit utilization is at least 70%."""
    tables = open_tables(spark, data_dir)
    return risk.credit_risk_live(live_balances(tables), tables.read(CARDS))


CREDIT_RISK_LIVE_SQL = f"""
SELECT card_id, cardholder_name, account_number, credit_limit, current_balance, available_credit, usage_percent,
       if(usage_percent > 90, 'HIGH', 'MEDIUM') AS risk
FROM cards JOIN ({LIMIT_USAGE_SQL}) USING (account_id) WHERE usage_percent >= 70"""


def credit_risk_snapshot(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Refresh the balance snapshot and return active cards with at least 70% utilization, highest first."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    refresh_snapshot(warehouse, run_time)
    return risk.credit_risk_snapshot(warehouse.read(SNAPSHOT), warehouse.read(CARDS))


CREDIT_RISK_SNAPSHOT_SQL = f"""
SELECT card_id, cardholder_name, account_number, credit_limit, current_balance, available_credit, usage_percent,
       if(usage_percent >= 90, 'HIGH', 'MEDIUM') AS risk_level, computed_at
FROM cards JOIN ({BALANCE_SNAPSHOT_REFRESH_SQL}) USING (account_id)
WHERE status = 'ACT' AND usage_percent >= 70 ORDER BY usage_percent DESC, card_id"""


def balance_aging(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Split each credit account's debt into aging buckets, applying payments to the oldest debits first (FIFO)."""
    tables = open_tables(spark, data_dir)
    return risk.balance_aging(live_balances(tables), tables.read(LEDGER), run_date)


BALANCE_AGING_SQL = f"""
WITH unpaid AS (
    SELECT b.account_id, current_balance, DATE '{RUN_DATE}' - t.created_at::DATE AS age,
           least(amount, greatest(0, current_balance + amount - sum(amount)
               OVER (PARTITION BY b.account_id ORDER BY t.created_at DESC, transaction_id))) AS taken
    FROM ({REALTIME_BALANCE_SQL}) b JOIN accounts a USING (account_id)
    LEFT JOIN card_transactions t
      ON t.account_id = b.account_id AND t.status = 'ACT' AND transaction_type IN ('PUR', 'WIT') AND amount > 0
    WHERE account_type = 'CRD' AND current_balance > 0
)
SELECT account_id, current_balance,
       coalesce(sum(taken) FILTER (age <= 30), 0)::DECIMAL(22,2) AS days_0_30,
       coalesce(sum(taken) FILTER (age BETWEEN 31 AND 60), 0)::DECIMAL(22,2) AS days_31_60,
       coalesce(sum(taken) FILTER (age BETWEEN 61 AND 90), 0)::DECIMAL(22,2) AS days_61_90,
       (current_balance - days_0_30 - days_31_60 - days_61_90)::DECIMAL(22,2) AS days_over_90
FROM unpaid GROUP BY 1, 2"""


def risk_band_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize credit account transitions between utilization bands across consecutive statements."""
    return risk.risk_band_migration(*read_tables(spark, data_dir, ACCOUNTS, STATEMENTS))


RISK_BAND_MIGRATION_SQL = f"""
WITH banded AS (
    SELECT s.*, {rounded_quotient_sql("closing_balance::DECIMAL(22,2) * 100", "credit_limit")} AS usage,
           CASE WHEN usage < 70 THEN 'LOW' WHEN usage < 90 THEN 'MEDIUM' ELSE 'HIGH' END AS to_band
    FROM account_statements s JOIN accounts USING (account_id) WHERE account_type = 'CRD' AND credit_limit > 0
), moves AS (
    SELECT *, date_trunc('month', cutoff_date)::DATE AS month_start,
           lag(to_band) OVER (PARTITION BY account_id ORDER BY cutoff_date, statement_id) AS from_band
    FROM banded
)
SELECT month_start, from_band, to_band, count(*) AS move_count, sum(closing_balance)::DECIMAL(22,2) AS closing_total,
       count(*) / sum(count(*)) OVER (PARTITION BY month_start, from_band) AS move_share
FROM moves WHERE from_band IS NOT NULL GROUP BY 1, 2, 3"""


def customer_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate limits, debt and usable card counts across credit accounts by customer and currency."""
    tables = open_tables(spark, data_dir)
    persons, cards, blocks = map(tables.read, (PERSONS, CARDS, CARD_BLOCKS))
    return risk.customer_exposure(persons, live_balances(tables), cards, blocks)


CUSTOMER_EXPOSURE_SQL = f"""
WITH credit AS (
    SELECT a.*, current_balance, (SELECT count(*) FROM cards c WHERE c.account_id = a.account_id AND c.status = 'ACT'
        AND card_id NOT IN (SELECT card_id FROM card_blocks WHERE active)) AS usable
    FROM accounts a JOIN ({REALTIME_BALANCE_SQL}) USING (account_id) WHERE account_type = 'CRD'
)
SELECT person_id, currency, p.status AS person_status, count(*) AS account_count,
       sum(coalesce(credit_limit, 0))::DECIMAL(22,2) AS total_limit,
       sum(greatest(current_balance, 0))::DECIMAL(22,2) AS total_debt,
       CASE WHEN total_limit > 0 THEN {rounded_quotient_sql("total_debt * 100", "total_limit")} END AS usage_percent,
       sum(usable)::BIGINT AS usable_cards
FROM credit JOIN persons p USING (person_id) GROUP BY 1, 2, 3"""


def dormant_accounts(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return active accounts with no activity in the last 90 days as candidates for deactivation."""
    tables = open_tables(spark, data_dir)
    return risk.find_dormant_accounts(
        live_balances(tables), tables.read(LEDGER), run_date
    )


DORMANT_ACCOUNTS_SQL = f"""
SELECT a.account_id, person_id, max(t.created_at) AS last_activity_at, current_balance
FROM accounts a JOIN ({REALTIME_BALANCE_SQL}) USING (account_id)
LEFT JOIN card_transactions t ON t.account_id = a.account_id AND t.status = 'ACT'
WHERE a.status = 'ACT' AND a.created_at < DATE '{RUN_DATE}' - 90
GROUP BY ALL HAVING count(*) FILTER (t.created_at >= DATE '{RUN_DATE}' - 90) = 0"""
