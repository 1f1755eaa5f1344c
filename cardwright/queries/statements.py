"""Queries for statement closing, itemization and reconciliation, and the end-to-end nightly batch."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from cardwright.jobs import back_office, closing
from cardwright.model.entities import TRANSACTION
from cardwright.model.tables import INTAKE_LINES, LEDGER, OFFICE_EVENTS, STATEMENTS
from cardwright.operators import statements
from cardwright.queries.common import (
    RUN_DATE,
    RUN_TIME,
    SIGNED_AMOUNT_SQL,
    SIGNED_LEDGER_SQL,
    rounded_quotient_sql,
)
from cardwright.queries.history import entity_states_sql
from cardwright.queries.loading import LEDGER_INTAKE_LOAD_SQL
from cardwright.session import new_scratch_dir
from cardwright.sources.warehouse import (
    open_tables,
    read_tables,
    create_scratch_warehouse,
)


def close_statements(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the cutoff batch, backfilling missed billing cycles, and return the new statements."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    before = warehouse.tables()
    closing.close_statements(warehouse, run_time)
    return (
        warehouse.tables()
        .appended(STATEMENTS, since=before)
        .drop("statement_id", "generated_by", "generated_at")
    )


def _due_statements_sql(signed_ledger: str) -> str:
    return f"""
WITH anchors AS (
    SELECT account_id, coalesce(cutoff_date, created_at::DATE) AS anchor,
           coalesce(cutoff_date, DATE '1900-01-01') AS closed_until, coalesce(closing_balance, 0) AS carried
    FROM accounts LEFT JOIN account_statements USING (account_id)
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY cutoff_date DESC, statement_id DESC) = 1
), cycles AS (
    SELECT *, unnest(generate_series(1, date_diff('month', anchor, DATE '{RUN_DATE}'))) AS cycle FROM anchors
), cutoffs AS (
    SELECT *, (anchor + to_months(cycle::INT))::DATE AS cutoff_date FROM cycles WHERE cutoff_date <= DATE '{RUN_DATE}'
), closed AS (
    SELECT c.account_id, cutoff_date, carried, (carried + coalesce(sum(signed), 0))::DECIMAL(22,2) AS closing_balance
    FROM cutoffs c LEFT JOIN {signed_ledger} t
      ON t.account_id = c.account_id AND t.created_at > closed_until AND t.created_at <= cutoff_date
    GROUP BY 1, 2, 3
)
SELECT account_id, cutoff_date,
       coalesce(lag(closing_balance) OVER (PARTITION BY account_id ORDER BY cutoff_date), carried) AS opening_balance,
       closing_balance, greatest(round(closing_balance * 0.1, 2), 0)::DECIMAL(22,2) AS minimum_payment,
       cutoff_date + 15 AS payment_due_date
FROM closed"""


CLOSE_STATEMENTS_SQL = _due_statements_sql(SIGNED_LEDGER_SQL)


def nightly_close(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the nightly batch and summarize rows loaded, statements closed, balance and risk per credit account."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    intake_lines = warehouse.read(INTAKE_LINES)
    closing.nightly_close(warehouse, intake_lines, run_time)
    return closing.build_nightly_summary(warehouse.tables(), intake_lines, run_time)


NIGHTLY_CLOSE_SQL = f"""
WITH loaded AS MATERIALIZED (
    SELECT account_id, created_at, {SIGNED_AMOUNT_SQL} AS signed
    FROM ({LEDGER_INTAKE_LOAD_SQL}) WHERE outcome = 'LOADED'
), ledger AS (
    SELECT account_id, created_at, signed FROM {SIGNED_LEDGER_SQL} UNION ALL FROM loaded
), due AS MATERIALIZED ({_due_statements_sql("ledger")}
), checkpoints AS (
    SELECT account_id, credit_limit, coalesce(cutoff_date, DATE '1900-01-01') AS cutoff_date,
           coalesce(closing_balance, 0)::DECIMAL(22,2) AS closing_balance
    FROM accounts LEFT JOIN (FROM account_statements UNION ALL BY NAME FROM due) s USING (account_id)
    WHERE account_type = 'CRD' AND status = 'ACT' AND credit_limit > 0
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY s.cutoff_date DESC, statement_id DESC) = 1
), balances AS (
    SELECT *, (closing_balance + (SELECT coalesce(sum(signed), 0) FROM ledger t
        WHERE t.account_id = c.account_id AND created_at > cutoff_date))::DECIMAL(22,2) AS current_balance
    FROM checkpoints c
)
SELECT account_id, (SELECT count(*) FROM loaded l WHERE l.account_id = b.account_id) AS loaded_rows,
       (SELECT count(*) FROM due d WHERE d.account_id = b.account_id) AS new_statements,
       cutoff_date, closing_balance, current_balance,
       {rounded_quotient_sql("current_balance * 100", "credit_limit")} AS usage_percent,
       CASE WHEN usage_percent >= 90 THEN 'HIGH' WHEN usage_percent >= 70 THEN 'MEDIUM' END AS risk_level
FROM balances b"""


def statement_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each statement's transactions, numbered chronologically, with a running balance."""
    return statements.statement_lines(*read_tables(spark, data_dir, STATEMENTS, LEDGER))


STATEMENT_LINES_SQL = f"""
WITH lines AS (
    SELECT t.*, statement_id, opening_balance
    FROM {SIGNED_LEDGER_SQL} t JOIN account_statements s ON s.account_id = t.account_id AND cutoff_date >= created_at
    WHERE status = 'ACT'
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY cutoff_date, statement_id) = 1
)
SELECT transaction_id, statement_id, account_id, row_number() OVER w AS line_no, created_at, merchant_name,
       signed AS signed_amount, (opening_balance + sum(signed) OVER w)::DECIMAL(22,2) AS running_balance
FROM lines WINDOW w AS (PARTITION BY statement_id ORDER BY created_at, transaction_id)"""


def statement_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each statement against the previous closing balance and the ledger."""
    return statements.statement_reconciliation(
        *read_tables(spark, data_dir, STATEMENTS, LEDGER)
    )


STATEMENT_RECONCILIATION_SQL = f"""
WITH chained AS (
    SELECT *, lag(cutoff_date) OVER w AS previous_cutoff, lag(closing_balance) OVER w AS previous_closing
    FROM account_statements WINDOW w AS (PARTITION BY account_id ORDER BY cutoff_date, statement_id)
), summed AS (
    SELECT *, (SELECT coalesce(sum(signed), 0)::DECIMAL(22,2) FROM {SIGNED_LEDGER_SQL} t
        WHERE t.account_id = c.account_id AND created_at > previous_cutoff AND created_at <= cutoff_date) AS activity
    FROM chained c WHERE previous_cutoff IS NOT NULL
)
SELECT statement_id, account_id, cutoff_date, activity,
       (opening_balance - previous_closing)::DECIMAL(22,2) AS carry_difference,
       (closing_balance - opening_balance - activity)::DECIMAL(22,2) AS ledger_difference,
       carry_difference = 0 AND ledger_difference = 0 AS reconciled
FROM summed"""


def restate_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute every statement to include all late postings and pending ledger corrections."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    output_dir = new_scratch_dir(spark, "restated")
    back_office.apply_changes(warehouse, warehouse.read(OFFICE_EVENTS), [TRANSACTION])
    closing.restate_statements(warehouse, output_dir)
    restated = open_tables(spark, output_dir).read(closing.RESTATED_STATEMENTS)
    return restated.drop(
        "minimum_payment", "payment_due_date", "generated_by", "generated_at"
    )


RESTATE_STATEMENTS_SQL = f"""
WITH {entity_states_sql(TRANSACTION)}, corrected AS (
    SELECT account_id, created_at, {SIGNED_AMOUNT_SQL} AS signed
    FROM states s WHERE step = (SELECT count(*) FROM applied a WHERE a.transaction_id = s.transaction_id)
), chained AS (
    SELECT *, lag(cutoff_date) OVER (PARTITION BY account_id ORDER BY cutoff_date, statement_id) AS previous_cutoff
    FROM account_statements
), moved AS (
    SELECT *, (SELECT coalesce(sum(signed), 0) FROM corrected t
        WHERE t.account_id = c.account_id AND created_at > previous_cutoff AND created_at <= cutoff_date) AS activity
    FROM chained c
), restated AS (
    SELECT *, (first(closing_balance) OVER w + sum(activity) OVER w)::DECIMAL(22,2) AS closing,
           if(previous_cutoff IS NULL, opening_balance, closing - activity)::DECIMAL(22,2) AS opening
    FROM moved WINDOW w AS (PARTITION BY account_id ORDER BY cutoff_date, statement_id)
)
SELECT statement_id, account_id, cutoff_date, opening AS opening_balance, closing AS closing_balance,
       (closing - r.closing_balance)::DECIMAL(22,2) AS closing_difference,
       opening <> r.opening_balance OR closing <> r.closing_balance AS changed
FROM restated r"""


def minimum_payment_delinquency(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Report whether each minimum payment was made on time and count consecutive missed payments."""
    return statements.minimum_payment_delinquency(
        *read_tables(spark, data_dir, STATEMENTS, LEDGER), run_date
    )


MINIMUM_PAYMENT_DELINQUENCY_SQL = f"""
WITH due AS (
    SELECT *, (SELECT coalesce(sum(amount), 0)::DECIMAL(22,2) FROM card_transactions t
        WHERE t.account_id = s.account_id AND transaction_type = 'PAY' AND status = 'ACT'
          AND created_at > cutoff_date AND created_at::DATE <= payment_due_date) AS paid
    FROM account_statements s WHERE minimum_payment > 0 AND payment_due_date < DATE '{RUN_DATE}'
), runs AS (
    SELECT *, paid < minimum_payment AS missed, count(*) FILTER (paid >= minimum_payment)
        OVER (PARTITION BY account_id ORDER BY cutoff_date, statement_id) AS run
    FROM due
)
SELECT statement_id, account_id, payment_due_date, minimum_payment, paid,
       greatest(minimum_payment - paid, 0)::DECIMAL(22,2) AS shortfall, missed,
       count(*) FILTER (missed) OVER w AS missed_in_a_row
FROM runs WINDOW w AS (PARTITION BY account_id, run ORDER BY cutoff_date, statement_id)"""
