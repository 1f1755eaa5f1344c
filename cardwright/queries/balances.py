"""Balance queries: current balances, daily balances and the published balance snapshot."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from cardwright.jobs import closing
from cardwright.model.tables import ACCOUNTS, LEDGER, STATEMENTS
from cardwright.operators import balances, daily_balances
from cardwright.queries.common import (
    FINAL_DAY,
    FIRST_DAY,
    RUN_TIME,
    SIGNED_LEDGER_SQL,
    rounded_quotient_sql,
)
from cardwright.sources.warehouse import (
    open_tables,
    read_tables,
    create_scratch_warehouse,
)


def latest_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's latest statement, the starting point for its current balance."""
    accounts, statements = read_tables(spark, data_dir, ACCOUNTS, STATEMENTS)
    return balances.with_latest_statement(accounts.select("account_id"), statements)


LATEST_STATEMENT_SQL = """
SELECT account_id, coalesce(cutoff_date, DATE '1900-01-01') AS cutoff_date,
       coalesce(closing_balance, 0)::DECIMAL(12,2) AS closing_balance
FROM accounts LEFT JOIN account_statements s USING (account_id)
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY s.cutoff_date DESC, statement_id DESC) = 1"""


def activity_since_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and signed total since the latest statement cutoff, for accounts with such activity."""
    tables = open_tables(spark, data_dir)
    ledger = closing.ledger_by_day(tables)
    # Take account ids from the ledger or its summary so that unknown accounts are included.
    account_source = (
        tables.read(LEDGER) if ledger.unclosed_days is None else ledger.unclosed_days
    )
    checkpoints = balances.with_latest_statement(
        account_source.select("account_id").distinct(), tables.read(STATEMENTS)
    )
    return balances.aggregate_activity_since_cutoff(
        balances.materialize_checkpoints(checkpoints), ledger
    )


ACTIVITY_SINCE_CUTOFF_SQL = f"""
SELECT account_id, count(*) AS row_count, sum(signed)::DECIMAL(22,2) AS activity
FROM {SIGNED_LEDGER_SQL} t
WHERE status = 'ACT' AND created_at > (
    SELECT coalesce(max(cutoff_date), DATE '1900-01-01') FROM account_statements s WHERE s.account_id = t.account_id)
GROUP BY ALL"""


def realtime_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's current balance as its latest statement balance plus subsequent activity."""
    output_columns = [
        "account_id",
        "cutoff_date",
        "closing_balance",
        "activity",
        "current_balance",
    ]
    return closing.live_balances(open_tables(spark, data_dir)).select(*output_columns)


REALTIME_BALANCE_SQL = f"""
SELECT c.account_id, c.cutoff_date, c.closing_balance, coalesce(sum(t.signed), 0)::DECIMAL(22,2) AS activity,
       (c.closing_balance + activity)::DECIMAL(22,2) AS current_balance
FROM ({LATEST_STATEMENT_SQL}) c
LEFT JOIN {SIGNED_LEDGER_SQL} t ON t.account_id = c.account_id AND t.created_at > c.cutoff_date
GROUP BY 1, 2, 3"""

LIMIT_USAGE_SQL = f"""
SELECT *, {rounded_quotient_sql("current_balance * 100", "credit_limit")} AS usage_percent,
       (credit_limit - current_balance)::DECIMAL(22,2) AS available_credit
FROM accounts JOIN ({REALTIME_BALANCE_SQL}) USING (account_id) WHERE credit_limit > 0"""


def balance_snapshot_refresh(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Refresh the snapshot of credit balances and utilization, then read it back."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    closing.refresh_snapshot(warehouse, run_time)
    return warehouse.read(closing.SNAPSHOT)


BALANCE_SNAPSHOT_REFRESH_SQL = f"""
SELECT account_id, account_number, credit_limit, current_balance, usage_percent, available_credit,
       TIMESTAMP '{RUN_TIME}' AS computed_at
FROM ({LIMIT_USAGE_SQL}) WHERE account_type = 'CRD' AND status = 'ACT'"""


def average_daily_balance(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    final_day: date = FINAL_DAY,
) -> DataFrame:
    """Compute the average, peak and final end-of-day balance per account and month."""
    tables = read_tables(spark, data_dir, ACCOUNTS, STATEMENTS, LEDGER)
    return daily_balances.average_daily_balance(
        daily_balances.build_balance_intervals(*tables, first_day, final_day)
    )


END_OF_DAY_BALANCE_SQL = f"""
WITH days AS (
    SELECT account_id, credit_limit, unnest(generate_series(
        greatest(created_at::DATE, DATE '{FIRST_DAY}'), DATE '{FINAL_DAY}', INTERVAL 1 DAY))::DATE AS day
    FROM accounts
), checkpoints AS (
    SELECT d.*, coalesce(cutoff_date, DATE '1900-01-01') AS cutoff, coalesce(closing_balance, 0) AS closing
    FROM days d LEFT JOIN account_statements s ON s.account_id = d.account_id AND cutoff_date <= day
    QUALIFY row_number() OVER (PARTITION BY d.account_id, day ORDER BY cutoff_date DESC, statement_id DESC) = 1
)
SELECT c.account_id, credit_limit, day, (closing + coalesce(sum(signed), 0))::DECIMAL(22,2) AS balance
FROM checkpoints c
LEFT JOIN {SIGNED_LEDGER_SQL} t ON t.account_id = c.account_id AND created_at > cutoff AND created_at::DATE <= day
GROUP BY 1, 2, 3, closing"""

AVERAGE_DAILY_BALANCE_SQL = f"""
SELECT account_id, date_trunc('month', day)::DATE AS month_start, count(*) AS day_count,
       {rounded_quotient_sql("sum(balance)", "count(*)")} AS average_balance,
       max(balance) AS peak_balance, last(balance ORDER BY day) AS ending_balance
FROM ({END_OF_DAY_BALANCE_SQL}) GROUP BY 1, 2"""


def over_limit_episodes(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    final_day: date = FINAL_DAY,
) -> DataFrame:
    """Find runs of consecutive days on which an account's end-of-day balance exceeded its credit limit."""
    tables = read_tables(spark, data_dir, ACCOUNTS, STATEMENTS, LEDGER)
    intervals = daily_balances.build_balance_intervals(*tables, first_day, final_day)
    return daily_balances.over_limit_episodes(intervals, final_day)


OVER_LIMIT_EPISODES_SQL = f"""
SELECT account_id, min(day) AS first_day, max(day) AS final_day, count(*) AS day_count,
       max(balance - credit_limit)::DECIMAL(22,2) AS peak_excess, max(day) = DATE '{FINAL_DAY}' AS ongoing
FROM (SELECT *, day - (row_number() OVER (PARTITION BY account_id ORDER BY day))::INT AS run
      FROM ({END_OF_DAY_BALANCE_SQL}) WHERE credit_limit > 0 AND balance > credit_limit)
GROUP BY account_id, run"""
