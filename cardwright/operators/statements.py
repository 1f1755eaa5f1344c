"""Monthly statements: closing, line items, reconciliation and minimum payment tracking.

A statement covers transactions after 00:00 on the previous cutoff date, up to and including 00:00 on its own.
Live balances resume from that same instant, so closing a statement never changes a balance.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    date_add,
    desc,
    explode,
    greatest,
    lag,
    last,
    lit,
    min_by,
    months_between,
    sequence,
    struct,
    when,
)

from cardwright.functions.money import amount_or_zero, signed_amount
from cardwright.functions.rules import is_active, is_type
from cardwright.functions.times import (
    calendar_day,
    ceil_to_day_boundary,
    truncate_to_day,
    end_of_day,
    start_of_day,
    truncate_to_month,
)
from cardwright.model.codes import PAYMENT
from cardwright.model.schema import TOTAL
from cardwright.operators.balances import (
    DailyLedgerReader,
    compute_daily_totals,
    with_latest_statement,
    materialize_checkpoints,
    with_cumulative_totals,
    read_unclosed_rows,
)
from cardwright.plans.basics import (
    earliest_per_key,
    flag_matches,
    join_skewed,
    materialize,
    union_all,
)
from cardwright.plans.ordered import with_running_aggregates, last_before, running_sum
from cardwright.plans.prefilters import build_prefilter

MINIMUM_PAYMENT_RATE = Decimal("0.10")
DAYS_TO_PAY = 15
STATEMENT_ORDER = ("cutoff_date", "statement_id")


def close_statements(
    accounts: DataFrame,
    statements: DataFrame,
    ledger: DailyLedgerReader,
    run_date: date,
) -> DataFrame:
    """Generate a statement for every monthly billing cycle due by ``run_date``, backfilling missed cycles.

    Cycles start from the account's latest cutoff date, or from its opening date if it has no statements.
    """
    checkpoints = with_latest_statement(
        accounts.select("account_id", "created_at"), statements
    )
    anchor_date = col("anchor")
    as_of_date = calendar_day(run_date)
    due_accounts = materialize_checkpoints(
        flag_matches(
            checkpoints, statements.select("account_id").distinct(), "has_statement"
        )
        .select(
            "account_id",
            when(col("has_statement"), col("cutoff_date"))
            .otherwise(truncate_to_day("created_at"))
            .alias("anchor"),
            "cutoff_date",
            col("closing_balance").alias("carried"),
        )
        .where(add_months(anchor_date, 1) <= as_of_date)
    )
    months_elapsed = months_between(
        truncate_to_month(as_of_date), truncate_to_month(anchor_date)
    ).cast("int")
    cutoffs = (
        due_accounts.rows.withColumn("cycle", explode(sequence(lit(1), months_elapsed)))
        .select(
            "account_id",
            "carried",
            add_months(anchor_date, "cycle").alias("cutoff_date"),
        )
        .where(col("cutoff_date") <= as_of_date)
        .withColumn("edge", start_of_day("cutoff_date"))
    )
    # Prefilter the ledger, since only a small fraction of accounts is due in any nightly run.
    due_filter = build_prefilter(
        due_accounts.rows.select("account_id"), (due_accounts.n_accounts, None, None)
    )
    unclosed_totals = compute_daily_totals(
        read_unclosed_rows(due_accounts, ledger.only(due_filter))
    ).drop("row_count")

    account_window = Window.partitionBy("account_id").orderBy("edge")
    closing_balance = col("closing_balance")
    return (
        union_all([cutoffs, unclosed_totals])
        .withColumn(
            "closing_balance",
            (
                col("carried") + amount_or_zero(F.sum("amount").over(account_window))
            ).cast(TOTAL),
        )
        .where(col("cutoff_date").isNotNull())
        .select(
            "account_id",
            "cutoff_date",
            coalesce(lag(closing_balance).over(account_window), "carried").alias(
                "opening_balance"
            ),
            closing_balance,
            greatest(F.round(closing_balance * MINIMUM_PAYMENT_RATE, 2), lit(0))
            .cast(TOTAL)
            .alias("minimum_payment"),
            date_add("cutoff_date", DAYS_TO_PAY).alias("payment_due_date"),
        )
    )


def statement_lines(statements: DataFrame, ledger: DataFrame) -> DataFrame:
    """Assign each active transaction to its statement, with a line number and a running balance."""
    first_statement_aggs = F.min("statement_id").alias("statement_id"), min_by(
        "opening_balance", "statement_id"
    ).alias("opening")
    cutoffs = statements.groupBy(
        "account_id", start_of_day("cutoff_date").alias("edge")
    ).agg(*first_statement_aggs)
    active_txns = ledger.where(is_active()).withColumn(
        "edge", ceil_to_day_boundary("created_at")
    )
    # Backward-fill the statement onto each account-day, so transactions can use a many-to-one join.
    descending_window = Window.partitionBy("account_id").orderBy(desc("edge"))
    statement_days = (
        union_all(
            [
                active_txns.select(
                    "account_id", "edge", lit(True).alias("has_rows")
                ).distinct(),
                cutoffs,
            ]
        )
        .withColumns(
            {
                name: last(name, ignorenulls=True).over(descending_window)
                for name in ("statement_id", "opening")
            }
        )
        .where(col("has_rows") & col("statement_id").isNotNull())
    )
    line_cols = [
        "transaction_id",
        "account_id",
        "statement_id",
        "created_at",
        "merchant_name",
        "opening",
    ]
    lines = join_skewed(active_txns, statement_days, ["account_id", "edge"]).select(
        *line_cols, signed_amount().alias("signed_amount")
    )
    return with_running_aggregates(
        lines,
        ["account_id", "statement_id"],
        ["created_at", "transaction_id"],
        sizes_from=ledger.select("account_id"),
        line_no=running_sum(lit(1)),
        so_far=running_sum(col("signed_amount")),
    ).select(
        "transaction_id",
        "statement_id",
        "account_id",
        "line_no",
        "created_at",
        "merchant_name",
        "signed_amount",
        (col("opening") + col("so_far")).cast(TOTAL).alias("running_balance"),
    )


def statement_reconciliation(statements: DataFrame, ledger: DataFrame) -> DataFrame:
    """Reconcile each statement against the previous closing balance and the ledger activity in between."""
    with_previous = with_running_aggregates(
        with_cumulative_totals(
            statements, compute_daily_totals(ledger), posted=start_of_day("cutoff_date")
        ),
        ["account_id"],
        STATEMENT_ORDER,
        sizes_from=statements.select("account_id"),
        previous=last_before(struct("closing_balance", "posted")),
    )
    activity = col("posted") - col("previous.posted")
    carry_difference = col("opening_balance") - col("previous.closing_balance")
    ledger_difference = col("closing_balance") - col("opening_balance") - activity
    return with_previous.where(col("previous").isNotNull()).select(
        "statement_id",
        "account_id",
        "cutoff_date",
        activity.cast(TOTAL).alias("activity"),
        carry_difference.cast(TOTAL).alias("carry_difference"),
        ledger_difference.cast(TOTAL).alias("ledger_difference"),
        ((carry_difference == 0) & (ledger_difference == 0)).alias("reconciled"),
    )


def restate_statements(statements: DataFrame, ledger: DataFrame) -> DataFrame:
    """Recompute statement balances from each account's first statement and subsequent ledger activity.

    ``closing_difference`` is the new closing balance minus the old, and ``changed`` is true if the opening or
    closing balance changed.
    """
    with_totals = materialize(
        with_cumulative_totals(
            statements, compute_daily_totals(ledger), posted=start_of_day("cutoff_date")
        )
    )
    # Any difference between the first statement and the ledger carries forward to every later balance.
    base_balances = with_totals.select(
        "account_id",
        *STATEMENT_ORDER,
        (col("closing_balance") - col("posted")).alias("base"),
    )
    with_previous = with_running_aggregates(
        with_totals,
        ["account_id"],
        STATEMENT_ORDER,
        posted_before=last_before(col("posted")),
    )
    with_previous = join_skewed(
        with_previous,
        earliest_per_key(base_balances, "account_id", STATEMENT_ORDER).drop(
            *STATEMENT_ORDER
        ),
        "account_id",
    )
    opening_balance = coalesce(
        col("base") + col("posted_before"), "opening_balance"
    ).cast(TOTAL)
    closing_balance = (col("base") + col("posted")).cast(TOTAL)
    restated_cols = {
        "opening_balance": opening_balance,
        "closing_balance": closing_balance,
        "closing_difference": (closing_balance - col("closing_balance")).cast(TOTAL),
        "changed": (opening_balance != col("opening_balance"))
        | (closing_balance != col("closing_balance")),
    }
    return with_previous.withColumns(restated_cols).select(
        *statements.columns, "closing_difference", "changed"
    )


def evaluate_minimum_payments(
    statements: DataFrame, ledger: DataFrame, run_date: date
) -> DataFrame:
    """Return statements with a minimum payment due before ``run_date``, adding ``paid``, ``shortfall`` and ``missed``.

    Payments count if made after the cutoff and by the end of the due date.
    """
    due_statements = statements.where(
        (col("minimum_payment") > 0)
        & (col("payment_due_date") < calendar_day(run_date))
    )
    payments = compute_daily_totals(ledger.where(is_type(PAYMENT)), col("amount"))
    period_start = start_of_day("cutoff_date")
    return (
        with_cumulative_totals(
            due_statements,
            payments,
            by_cutoff=period_start,
            by_due_day=greatest(period_start, end_of_day("payment_due_date")),
        )
        .withColumn("paid", (col("by_due_day") - col("by_cutoff")).cast(TOTAL))
        .withColumn(
            "shortfall",
            greatest(col("minimum_payment") - col("paid"), lit(0)).cast(TOTAL),
        )
        .withColumn("missed", col("shortfall") > 0)
        .drop("by_cutoff", "by_due_day")
    )


def minimum_payment_delinquency(
    statements: DataFrame, ledger: DataFrame, run_date: date
) -> DataFrame:
    """Flag missed minimum payments and count consecutive misses up to and including each statement."""
    output_cols = [
        "statement_id",
        "account_id",
        "payment_due_date",
        "minimum_payment",
        "paid",
        "shortfall",
        "missed",
    ]
    evaluated = materialize(
        evaluate_minimum_payments(statements, ledger, run_date).select(
            *output_cols, "cutoff_date"
        )
    )
    is_missed = col("missed")
    account_ids = evaluated.select("account_id")
    streaks = with_running_aggregates(
        evaluated,
        ["account_id"],
        STATEMENT_ORDER,
        last_met=last_before(when(~is_missed, col("statement_id"))),
    )
    streak_counts = with_running_aggregates(
        streaks,
        ["account_id", "last_met"],
        STATEMENT_ORDER,
        account_ids,
        run=running_sum(lit(1)),
    )
    return streak_counts.select(
        *output_cols, when(is_missed, col("run")).otherwise(0).alias("missed_in_a_row")
    )
