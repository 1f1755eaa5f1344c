"""Streams that load or consume the ledger. Rows may arrive out of order, and late data is never dropped."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery

from cardwright.functions.times import collect_days_with_margin
from cardwright.jobs.loading import QUARANTINE, RECEIPTS, load_clearing_lines
from cardwright.model.schema import TOTAL
from cardwright.model.tables import (
    ACCOUNTS,
    LEDGER,
    LEDGER_TARGET,
    STATEMENTS,
    TRAVEL_REPORTS,
)
from cardwright.operators.balances import apply_postings, with_latest_statement
from cardwright.operators.duplicates import (
    DUPLICATE_WINDOW,
    filter_duplicate_candidates,
    find_new_duplicate_pairs,
)
from cardwright.operators.travel import find_unreported_foreign_spending
from cardwright.plans.basics import union_all
from cardwright.plans.prefilters import Prefilter, keep_all, build_prefilter
from cardwright.sources.tables import Tables
from cardwright.sources.warehouse import Batch, Warehouse
from cardwright.streaming.carried import IncrementalTable, ChangedAccounts
from cardwright.streaming.runner import start_stream

DUPLICATE_ALERTS = "duplicate_alerts"
TRAVEL_ALERTS = "travel_alerts"
WATCHED_POSTINGS = "watched_postings"


def _derive_balances(tables: Tables, by_account: Prefilter = keep_all) -> DataFrame:
    """Return each account's streamed balance, initializing untracked accounts from their latest statement."""
    accounts = by_account(tables.read(ACCOUNTS)).select("account_id")
    existing_balances = []
    if tables.has(STREAMED_BALANCES.name):
        streamed_balances = by_account(tables.read(STREAMED_BALANCES.name))
        existing_balances.append(
            streamed_balances.join(accounts, "account_id", "left_semi")
        )
        accounts = accounts.join(streamed_balances, "account_id", "left_anti")
    initial_balances = with_latest_statement(
        accounts, by_account(tables.read(STATEMENTS))
    ).select(
        "account_id",
        "cutoff_date",
        lit(0).cast("long").alias("row_count"),
        col("closing_balance").cast(TOTAL).alias("current_balance"),
    )
    return union_all([initial_balances, *existing_balances])


def _refresh_balances(tables: Tables, since: int) -> DataFrame:
    return ChangedAccounts.of(tables.changes(ACCOUNTS, since)).derived_by(
        partial(_derive_balances, tables)
    )


STREAMED_BALANCES = IncrementalTable(
    "streamed_balances", ["account_id"], [ACCOUNTS], _derive_balances, _refresh_balances
)


def stream_ledger_intake(
    warehouse: Warehouse, lines: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Load clearing records into the ledger as their files land, and quarantine invalid records."""
    return start_stream(
        "stream_ledger_intake", warehouse, lines, load_clearing_lines, every
    )


def file_control_totals(tables: Tables) -> DataFrame:
    """Compute line counts and amount totals per clearing file and outcome, directly from the ledger and quarantine."""
    is_clearing = col("target_table") == LEDGER_TARGET
    receipts = (
        tables.read(RECEIPTS).where(is_clearing).withColumnRenamed("new_id", LEDGER.key)
    )
    loaded_lines = receipts.join(tables.read(LEDGER), LEDGER.key).select(
        "file_name", "outcome", "amount"
    )
    rejected_lines = (
        tables.read(QUARANTINE).where(is_clearing).select("file_name", "outcome")
    )
    return (
        union_all([loaded_lines, rejected_lines])
        .groupBy("file_name", "outcome")
        .agg(count("*").alias("line_count"), F.sum("amount").alias("amount_total"))
    )


def stream_balance(
    warehouse: Warehouse, postings: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain each account's balance, starting from its latest statement when the stream first sees the account.

    The feed must deliver every ledger row after those statements exactly once. Accounts opened later are added, and
    deleted accounts are removed. Only changed balances are written.
    """

    def process_batch(batch: Batch, batch_df: DataFrame) -> None:
        balances = batch.tables.read(STREAMED_BALANCES.name).transform(
            build_prefilter(batch_df.select("account_id"))
        )
        updated_balances = apply_postings(balances, batch_df).withColumn(
            "row_count", col("row_count") + col("new_rows")
        )
        batch.merge(
            STREAMED_BALANCES.name,
            updated_balances.drop("new_rows"),
            STREAMED_BALANCES.key,
        )

    return start_stream(
        "stream_balance", warehouse, postings, process_batch, every, STREAMED_BALANCES
    )


def stream_duplicate_alerts(
    warehouse: Warehouse, postings: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Emit one alert per pair of duplicate postings, when the second one arrives.

    Each batch reads only the date partitions around its own rows, so a late row doesn't force a scan of the days
    in between.
    """

    def process_batch(batch: Batch, batch_df: DataFrame) -> None:
        batch_df = filter_duplicate_candidates(batch_df)
        previous_postings = None
        if batch.tables.has(WATCHED_POSTINGS):
            days = batch_df.agg(
                collect_days_with_margin("created_at", DUPLICATE_WINDOW)
            ).first()[0]
            previous_postings = batch.tables.read(WATCHED_POSTINGS, days).transform(
                build_prefilter(batch_df.select("card_id"))
            )
        batch.append(
            DUPLICATE_ALERTS, find_new_duplicate_pairs(batch_df, previous_postings)
        )
        batch.append(WATCHED_POSTINGS, batch_df, dated_by="created_at")

    return start_stream(
        "stream_duplicate_alerts", warehouse, postings, process_batch, every
    )


def stream_travel_alerts(
    warehouse: Warehouse, postings: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Emit an alert for each foreign debit that isn't covered by a previously filed travel report."""

    def process_batch(batch: Batch, batch_df: DataFrame) -> None:
        card_filter = build_prefilter(
            batch_df.where("is_international").select("card_id")
        )
        batch.append(
            TRAVEL_ALERTS,
            find_unreported_foreign_spending(
                batch_df, card_filter(batch.tables.read(TRAVEL_REPORTS))
            ),
        )

    return start_stream(
        "stream_travel_alerts", warehouse, postings, process_batch, every
    )
