"""Account balances, always derived from the latest statement plus subsequent signed activity rather than stored.

A positive balance is an amount owed or spent, even on savings accounts. Currencies are never converted.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    nullif,
    percentile_approx,
    struct,
    unix_date,
    when,
)

from cardwright.functions.money import amount_or_zero, signed_amount, usage_percent
from cardwright.functions.rules import is_active
from cardwright.functions.times import (
    DAY_MICROS,
    Days,
    calendar_day,
    date_from_epoch_micros,
    ceil_to_day_boundary,
    collect_days_with_margin,
    timestamp_ntz_literal,
    start_of_day,
)
from cardwright.model.codes import CREDIT
from cardwright.model.schema import TOTAL
from cardwright.plans.basics import join_skewed, materialize_with_metrics, union_all
from cardwright.plans.prefilters import Prefilter, build_prefilter

# Sentinel cutoff date for accounts that have no statement yet.
NO_CUTOFF = date(1900, 1, 1)
# Fraction of accounts (oldest cutoffs first) whose older rows are read separately. Affects the query plan, not the result.
LAGGING_ACCOUNT_FRACTION = 0.05


class DailyLedgerReader(NamedTuple):
    """Reads the ledger by day. The optional ``unclosed_days`` lists the ``(account_id, day)`` of every unclosed row."""

    read: Callable[[Days], DataFrame]
    unclosed_days: DataFrame | None = None

    def only(self, account_filter: Prefilter) -> DailyLedgerReader:
        unclosed_days = (
            None if self.unclosed_days is None else account_filter(self.unclosed_days)
        )
        return DailyLedgerReader(
            lambda days: account_filter(self.read(days)), unclosed_days
        )


class Checkpoints(NamedTuple):
    """Materialized accounts with their count, the oldest ``cutoff_date`` and a cutoff that nearly all have reached."""

    rows: DataFrame
    n_accounts: int
    oldest: date
    recent: date


def with_latest_statement(accounts: DataFrame, statements: DataFrame) -> DataFrame:
    """Add each account's checkpoint: the ``cutoff_date`` and ``closing_balance`` of its latest statement.

    Future-dated statements are included, and the highest id breaks ties. Accounts without a statement start at 0.
    """
    latest_statements = statements.groupBy("account_id").agg(
        F.max(struct("cutoff_date", "statement_id", "closing_balance")).alias("_newest")
    )
    return accounts.join(latest_statements, "account_id", "left").select(
        *accounts.columns,
        coalesce("_newest.cutoff_date", calendar_day(NO_CUTOFF)).alias("cutoff_date"),
        coalesce("_newest.closing_balance", lit(0)).alias("closing_balance"),
    )


def compute_daily_totals(ledger: DataFrame, amount: Column | None = None) -> DataFrame:
    """Aggregate active rows by day boundary (start or end of day) into ``(account_id, edge, amount, row_count)``.

    Sums the signed amount unless another expression is given. The result has at most two rows per account
    per day, which avoids hot keys in downstream joins and windows.
    """
    return (
        ledger.where(is_active())
        .groupBy("account_id", ceil_to_day_boundary("created_at").alias("edge"))
        .agg(
            F.sum(signed_amount() if amount is None else amount).alias("amount"),
            count("*").alias("row_count"),
        )
    )


def with_cumulative_totals(
    df: DataFrame, daily_totals: DataFrame, **boundaries: Column
) -> DataFrame:
    """Add a column per named day boundary with the account's running total up to and including that boundary."""
    lookup_keys = df.select(
        "account_id",
        explode(array(*boundaries.values())).alias("edge"),
        lit(True).alias("asked"),
    )
    account_window = Window.partitionBy("account_id").orderBy("edge")
    running_totals = union_all([lookup_keys.distinct(), daily_totals]).withColumn(
        "total", amount_or_zero(F.sum("amount").over(account_window))
    )
    for name, boundary in boundaries.items():
        boundary_totals = running_totals.where("asked").select(
            "account_id", "edge", col("total").alias(name)
        )
        df = (
            df.withColumn("edge", boundary)
            .transform(join_skewed, boundary_totals, ["account_id", "edge"])
            .drop("edge")
        )
    return df


def get_unclosed_days(account_days: DataFrame, statements: DataFrame) -> DataFrame:
    """Return the distinct ``(account_id, day)`` pairs not fully covered by the account's latest statement."""
    cutoffs = statements.groupBy("account_id").agg(
        F.max("cutoff_date").alias("cutoff_date")
    )
    with_cutoff = account_days.distinct().join(cutoffs, "account_id", "left")
    return with_cutoff.where(
        col("day") >= coalesce("cutoff_date", calendar_day(NO_CUTOFF))
    ).drop("cutoff_date")


def materialize_checkpoints(accounts: DataFrame) -> Checkpoints:
    cutoff = col("cutoff_date")
    cutoff_percentile = percentile_approx(
        unix_date(nullif(cutoff, calendar_day(NO_CUTOFF))), LAGGING_ACCOUNT_FRACTION
    )
    materialized, n_accounts, *epoch_days = materialize_with_metrics(
        accounts, count("*"), F.min(unix_date(cutoff)), cutoff_percentile
    )
    # If no account has a statement, all accounts are treated as lagging.
    return Checkpoints(
        materialized,
        n_accounts,
        *(
            date.max if day is None else date_from_epoch_micros(day * DAY_MICROS)
            for day in epoch_days
        ),
    )


def read_unclosed_rows(
    checkpoints: Checkpoints, ledger: DailyLedgerReader
) -> DataFrame:
    """Read the active ledger rows created after 00:00 on their account's ``cutoff_date``.

    Days from ``checkpoints.recent`` onward are read in full. Older days are read only for lagging accounts, and
    other accounts' rows are filtered out at the scan. If ``ledger.unclosed_days`` is available, days with no
    unclosed rows for the relevant accounts are pruned.
    """
    accounts, n_accounts, oldest_cutoff, recent_cutoff = checkpoints
    cutoff = col("cutoff_date")
    is_old = col("day") < calendar_day(recent_cutoff)
    filter_lagging = build_prefilter(
        accounts.where(cutoff < calendar_day(recent_cutoff)).select("account_id"),
        (n_accounts, None, None),
    )
    recent_days = (recent_cutoff, None)
    old_days = (
        (oldest_cutoff, recent_cutoff - timedelta(days=1))
        if oldest_cutoff < recent_cutoff
        else []
    )
    if ledger.unclosed_days is not None:
        days_to_read = ledger.unclosed_days.where(~is_old)
        if old_days:
            old_unclosed_days = ledger.unclosed_days.where(
                col("day").between(*map(calendar_day, old_days))
            )
            days_to_read = days_to_read.union(filter_lagging(old_unclosed_days))
        recent_days, old_days = days_to_read.agg(
            *(
                collect_days_with_margin(when(condition, col("day")))
                for condition in (~is_old, is_old)
            )
        ).first()

    ledger_rows = ledger.read(recent_days)
    if old_days:
        ledger_rows = ledger_rows.unionByName(filter_lagging(ledger.read(old_days)))
    with_cutoff = join_skewed(
        ledger_rows.where(is_active()),
        accounts.select("account_id", "cutoff_date"),
        "account_id",
    )
    return with_cutoff.where(col("created_at") > start_of_day(cutoff))


def aggregate_activity_since_cutoff(
    checkpoints: Checkpoints, ledger: DailyLedgerReader
) -> DataFrame:
    """Return ``(account_id, row_count, activity)`` for accounts with ledger rows not yet covered by a statement."""
    aggregates = count("*").alias("row_count"), F.sum(signed_amount()).cast(
        TOTAL
    ).alias("activity")
    return (
        read_unclosed_rows(checkpoints, ledger).groupBy("account_id").agg(*aggregates)
    )


def realtime_balance(
    accounts: DataFrame, statements: DataFrame, ledger: DailyLedgerReader
) -> DataFrame:
    """Add the checkpoint, the subsequent ``activity`` and the ``current_balance`` to every account."""
    checkpoints = materialize_checkpoints(with_latest_statement(accounts, statements))
    return (
        checkpoints.rows.join(
            aggregate_activity_since_cutoff(checkpoints, ledger).drop("row_count"),
            "account_id",
            "left",
        )
        .withColumn("activity", amount_or_zero("activity"))
        .withColumn(
            "current_balance", (col("closing_balance") + col("activity")).cast(TOTAL)
        )
    )


def apply_postings(balances: DataFrame, postings: DataFrame) -> DataFrame:
    """Return accounts with active postings after their cutoff, with the updated balance and posting count ``new_rows``."""
    return (
        balances.join(
            compute_daily_totals(postings).withColumnRenamed("row_count", "new_rows"),
            "account_id",
        )
        .where(col("edge") > start_of_day("cutoff_date"))
        .groupBy(*balances.columns)
        .agg(F.sum("new_rows").alias("new_rows"), F.sum("amount").alias("amount"))
        .withColumn(
            "current_balance", (col("current_balance") + col("amount")).cast(TOTAL)
        )
        .drop("amount")
    )


def limit_usage(balances: DataFrame) -> DataFrame:
    """Filter to accounts with a positive credit limit and add ``usage_percent`` and ``available_credit``."""
    balance = col("current_balance")
    limit = col("credit_limit")
    return balances.where(limit > 0).withColumns(
        {
            "usage_percent": usage_percent(balance, limit),
            "available_credit": (limit - balance).cast(TOTAL),
        }
    )


def balance_snapshot(balances: DataFrame, computed_at: datetime) -> DataFrame:
    """Return the credit limit usage of active credit accounts, with the run timestamp."""
    return limit_usage(
        balances.where((col("account_type") == CREDIT) & is_active())
    ).select(
        "account_id",
        "account_number",
        "credit_limit",
        "current_balance",
        "usage_percent",
        "available_credit",
        timestamp_ntz_literal(computed_at).alias("computed_at"),
    )
