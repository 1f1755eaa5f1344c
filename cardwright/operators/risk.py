"""Credit risk reports for collections and portfolio review."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, datediff, least, lit

from cardwright.functions.money import (
    amount_or_zero,
    sum_positive,
    sum_where,
    usage_percent,
)
from cardwright.functions.rules import first_matching_rule, is_active, is_debit
from cardwright.functions.times import (
    calendar_day,
    truncate_to_day,
    start_of_day,
    truncate_to_month,
)
from cardwright.model.codes import CREDIT
from cardwright.model.schema import TOTAL
from cardwright.operators.balances import limit_usage
from cardwright.operators.statements import STATEMENT_ORDER
from cardwright.plans.basics import join_skewed
from cardwright.plans.ordered import with_running_aggregates, last_before

# Lower bounds of the risk bands, as credit utilization in percent.
MEDIUM_USAGE_PERCENT = 70
HIGH_USAGE_PERCENT = 90

# Maximum age in days (inclusive) of each aging bucket. Older debt falls into OLDEST_AGING_BUCKET.
AGING_BUCKETS = {"days_0_30": 30, "days_31_60": 60, "days_61_90": 90}
OLDEST_AGING_BUCKET = "days_over_90"

DORMANCY_PERIOD = timedelta(days=90)

_CARD_RISK_COLUMNS = [
    "account_number",
    "credit_limit",
    "current_balance",
    "available_credit",
    "usage_percent",
]


def risk_band(usage: Column, otherwise: str | None = None) -> Column:
    return first_matching_rule(
        otherwise,
        HIGH=usage >= HIGH_USAGE_PERCENT,
        MEDIUM=usage >= MEDIUM_USAGE_PERCENT,
    )


def credit_risk_live(balances: DataFrame, cards: DataFrame) -> DataFrame:
    """Return cards on accounts with medium or high credit utilization, regardless of card or account type and status.

    Utilization of exactly 90% is still MEDIUM here, unlike in the snapshot report.
    """
    usage = col("usage_percent")
    at_risk = limit_usage(balances).where(usage >= MEDIUM_USAGE_PERCENT)
    risk = first_matching_rule("MEDIUM", HIGH=usage > HIGH_USAGE_PERCENT).alias("risk")
    return join_skewed(cards, at_risk, "account_id").select(
        "card_id", "cardholder_name", *_CARD_RISK_COLUMNS, risk
    )


def credit_risk_snapshot(snapshot: DataFrame, cards: DataFrame) -> DataFrame:
    """Return the active cards at risk according to a balance snapshot, ordered by descending utilization."""
    usage = col("usage_percent")
    return (
        cards.where(is_active())
        .join(snapshot.where(usage >= MEDIUM_USAGE_PERCENT), "account_id")
        .select(
            "card_id",
            "cardholder_name",
            *_CARD_RISK_COLUMNS,
            risk_band(usage).alias("risk_level"),
            "computed_at",
        )
        .orderBy(usage.desc(), "card_id")
    )


def balance_aging(balances: DataFrame, ledger: DataFrame, run_date: date) -> DataFrame:
    """Split each credit account's debt into aging buckets, applying payments to the oldest charges first (FIFO)."""
    age = datediff(calendar_day(run_date), truncate_to_day("created_at"))
    recent_spend = (
        ledger.where(
            is_active()
            & is_debit()
            & (col("amount") > 0)
            & (age <= max(AGING_BUCKETS.values()))
        )
        .groupBy("account_id")
        .agg(
            *(
                sum_where(age <= max_age).alias(f"within_{max_age}")
                for max_age in AGING_BUCKETS.values()
            )
        )
    )
    debt = col("current_balance")
    cumulative_debt = [
        lit(0),
        *(
            least(debt, amount_or_zero(f"within_{max_age}"))
            for max_age in AGING_BUCKETS.values()
        ),
        debt,
    ]
    bucket_amounts = (
        (upper - lower).cast(TOTAL).alias(name)
        for name, lower, upper in zip(
            [*AGING_BUCKETS, OLDEST_AGING_BUCKET], cumulative_debt, cumulative_debt[1:]
        )
    )
    outstanding = balances.where((col("account_type") == CREDIT) & (debt > 0))
    return outstanding.join(recent_spend, "account_id", "left").select(
        "account_id", debt, *bucket_amounts
    )


def risk_band_migration(accounts: DataFrame, statements: DataFrame) -> DataFrame:
    """Count risk band transitions between consecutive statements of credit accounts, by month."""
    credit_accounts = accounts.where(
        (col("account_type") == CREDIT) & (col("credit_limit") > 0)
    )
    band = risk_band(
        usage_percent(col("closing_balance"), col("credit_limit")), otherwise="LOW"
    )
    statement_bands = statements.join(credit_accounts, "account_id").select(
        "account_id", *STATEMENT_ORDER, "closing_balance", band.alias("to_band")
    )
    transitions = with_running_aggregates(
        statement_bands,
        ["account_id"],
        STATEMENT_ORDER,
        sizes_from=statements.select("account_id"),
        from_band=last_before(col("to_band")),
    )
    from_band_window = Window.partitionBy("month_start", "from_band")
    return (
        transitions.where(col("from_band").isNotNull())
        .groupBy(
            truncate_to_month("cutoff_date").alias("month_start"),
            "from_band",
            "to_band",
        )
        .agg(
            count("*").alias("move_count"),
            F.sum("closing_balance").cast(TOTAL).alias("closing_total"),
        )
        .withColumn(
            "move_share", col("move_count") / F.sum("move_count").over(from_band_window)
        )
    )


def customer_exposure(
    persons: DataFrame, balances: DataFrame, cards: DataFrame, blocks: DataFrame
) -> DataFrame:
    """Sum limits, debt and usable cards per customer and currency, without netting credit balances across accounts."""
    usable_card_counts = (
        cards.where(is_active())
        .join(
            blocks.where("active").select("card_id").distinct(), "card_id", "left_anti"
        )
        .groupBy("account_id")
        .agg(count("*").alias("usable_cards"))
    )
    totals = (
        balances.where(col("account_type") == CREDIT)
        .join(usable_card_counts, "account_id", "left")
        .groupBy("person_id", "currency")
        .agg(
            count("*").alias("account_count"),
            amount_or_zero(F.sum("credit_limit")).alias("total_limit"),
            sum_positive("current_balance").alias("total_debt"),
            coalesce(F.sum("usable_cards"), lit(0)).alias("usable_cards"),
        )
    )
    return totals.join(persons, "person_id").select(
        "person_id",
        "currency",
        col("status").alias("person_status"),
        "account_count",
        "total_limit",
        "total_debt",
        usage_percent(col("total_debt"), col("total_limit")).alias("usage_percent"),
        "usable_cards",
    )


def find_dormant_accounts(
    balances: DataFrame, ledger: DataFrame, run_date: date
) -> DataFrame:
    """Return active accounts that were created before the dormancy period and have no active ledger rows in it."""
    dormancy_cutoff = start_of_day(calendar_day(run_date - DORMANCY_PERIOD))
    last_activity = (
        ledger.where(is_active())
        .groupBy("account_id")
        .agg(F.max("created_at").alias("last_activity_at"))
    )
    return (
        balances.where(is_active() & (col("created_at") < dormancy_cutoff))
        .join(last_activity, "account_id", "left")
        .where(
            col("last_activity_at").isNull()
            | (col("last_activity_at") < dormancy_cutoff)
        )
        .select("account_id", "person_id", "last_activity_at", "current_balance")
    )
