"""End-of-day balances, represented as date intervals with a constant balance instead of one row per day."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count_if,
    date_sub,
    datediff,
    explode,
    greatest,
    last,
    last_day,
    lead,
    least,
    lit,
    max_by,
    months_between,
    sequence,
    when,
)

from cardwright.functions.money import amount_or_zero, rounded_quotient
from cardwright.functions.times import (
    calendar_day,
    truncate_to_day,
    start_of_day,
    truncate_to_month,
)
from cardwright.model.schema import TOTAL
from cardwright.operators.balances import NO_CUTOFF, compute_daily_totals
from cardwright.plans.basics import union_all


def build_balance_intervals(
    accounts: DataFrame,
    statements: DataFrame,
    ledger: DataFrame,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Build ``(account_id, credit_limit, first_day, final_day, balance)`` intervals for the given date range.

    Each day since the account opened is covered exactly once. A day's balance is the closing balance of the
    latest statement as of that day, plus the activity from its cutoff to the end of the day.
    """
    account_starts = accounts.select(
        "account_id",
        "credit_limit",
        greatest(truncate_to_day("created_at"), calendar_day(start_date)).alias(
            "opens"
        ),
    )
    checkpoints = statements.groupBy(
        "account_id", start_of_day("cutoff_date").alias("edge")
    ).agg(max_by("closing_balance", "statement_id").alias("closing_balance"))
    start_boundaries = account_starts.select(
        "account_id", start_of_day("opens").alias("edge")
    )
    timeline = union_all([start_boundaries, checkpoints, compute_daily_totals(ledger)])

    account_window = Window.partitionBy("account_id").orderBy("edge")
    running_total = amount_or_zero(F.sum("amount").over(account_window))
    balance_without_statement = amount_or_zero(
        F.sum(
            when(col("edge") > start_of_day(calendar_day(NO_CUTOFF)), col("amount"))
        ).over(account_window)
    )
    # Each statement resets the balance, which is equivalent to a new offset from the running total of all rows.
    offset = last(col("closing_balance") - col("posted"), ignorenulls=True).over(
        account_window
    )
    interval_end = date_sub(truncate_to_day(lead("edge").over(account_window)), 1)
    return (
        timeline.join(account_starts, "account_id")
        .withColumn("posted", running_total)
        .select(
            "account_id",
            "credit_limit",
            greatest(truncate_to_day("edge"), "opens").alias("first_day"),
            least(interval_end, calendar_day(end_date)).alias("final_day"),
            coalesce(offset + col("posted"), balance_without_statement)
            .cast(TOTAL)
            .alias("balance"),
        )
        .where(col("first_day") <= col("final_day"))
    )


def average_daily_balance(intervals: DataFrame) -> DataFrame:
    """Compute the average, peak and final end-of-day balance per account and calendar month."""
    month_span = months_between(
        truncate_to_month("final_day"), truncate_to_month("first_day")
    ).cast("int")
    overlap_days = (
        datediff(
            least("final_day", last_day("month_start")),
            greatest("first_day", "month_start"),
        )
        + 1
    )
    weighted_balance_sum = F.sum(col("balance") * overlap_days).cast("decimal(24,2)")
    return (
        intervals.withColumn("month", explode(sequence(lit(0), month_span)))
        .withColumn("month_start", add_months(truncate_to_month("first_day"), "month"))
        .groupBy("account_id", "month_start")
        .agg(
            F.sum(overlap_days).alias("day_count"),
            rounded_quotient(weighted_balance_sum, F.sum(overlap_days)).alias(
                "average_balance"
            ),
            F.max("balance").alias("peak_balance"),
            max_by("balance", "first_day").alias("ending_balance"),
        )
    )


def over_limit_episodes(intervals: DataFrame, end_date: date) -> DataFrame:
    """Find runs of consecutive days with an end-of-day balance over the limit, for accounts with a positive limit."""
    excess = col("balance") - col("credit_limit")
    account_window = Window.partitionBy("account_id").orderBy("first_day")
    return (
        intervals.where(col("credit_limit") > 0)
        .withColumn("episode", count_if(excess <= 0).over(account_window))
        .where(excess > 0)
        .groupBy("account_id", "episode")
        .agg(
            F.min("first_day").alias("first_day"),
            F.max("final_day").alias("final_day"),
            F.max(excess).cast(TOTAL).alias("peak_excess"),
        )
        .select(
            "account_id",
            "first_day",
            "final_day",
            (datediff("final_day", "first_day") + 1).cast("long").alias("day_count"),
            "peak_excess",
            (col("final_day") == calendar_day(end_date)).alias("ongoing"),
        )
    )
