"""Reports on ledger activity by card, issuer and merchant."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, grouping, row_number, when

from cardwright.functions.money import signed_amount, sum_where
from cardwright.functions.rules import (
    first_matching_rule,
    is_active,
    is_debit,
    is_type,
    look_up,
)
from cardwright.functions.text import merchant_key
from cardwright.functions.times import truncate_to_month
from cardwright.model.codes import CODE_LISTS, CREDIT_TYPES, PAYMENT, PURCHASE, REVERSAL
from cardwright.model.schema import TOTAL, Table


def with_code_descriptions(
    rows: DataFrame, table: Table, **descriptions: str
) -> DataFrame:
    """Add a description column for each ``output_name=code_column`` argument. Unknown codes map to null."""
    code_lists = {f.name: CODE_LISTS[f.codes] for f in table.fields if f.codes}
    return rows.withColumns(
        {
            name: look_up(code_lists[column], col(column))
            for name, column in descriptions.items()
        }
    )


def transaction_summary(cards: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the transaction count, debit and payment totals, and latest transaction time per card.

    Transactions of every status are included, and cards without transactions are omitted.
    A total is null, not 0, if the card has no transactions of that type.
    """
    amount = col("amount")
    activity = ledger.groupBy("card_id").agg(
        count("*").alias("txn_count"),
        F.sum(when(is_debit(), amount)).alias("debit_total"),
        F.sum(when(is_type(PAYMENT), amount)).alias("payment_total"),
        F.max("created_at").alias("last_txn_at"),
    )
    return cards.select("card_id", "card_number", "cardholder_name").join(
        activity, "card_id"
    )


def issuer_volume_rollup(
    ledger: DataFrame, cards: DataFrame, bins: DataFrame
) -> DataFrame:
    """Roll up monthly volumes and active cards per currency: by issuer and card type, by issuer and in total.

    Each card has one issuer and type, so pre-aggregating by card replaces distinct counts with plain counts.
    """
    per_card = (
        ledger.where(is_active())
        .groupBy(
            truncate_to_month("created_at").alias("month_start"), "currency", "card_id"
        )
        .agg(
            count("*").alias("rows"),
            sum_where(is_debit()).alias("debits"),
            sum_where(is_type(*CREDIT_TYPES)).alias("credits"),
        )
    )
    card_products = cards.join(bins, "bin").select(
        "card_id", "issuer_name", "card_type"
    )
    group_cols = ["month_start", "currency", "issuer_name", "card_type"]
    grain = first_matching_rule(
        "TYPE", TOTAL=grouping("issuer_name") == 1, ISSUER=grouping("card_type") == 1
    )
    measures = {
        "txn_count": F.sum("rows"),
        "card_count": count("*"),
        "debit_total": F.sum("debits").cast(TOTAL),
        "credit_total": F.sum("credits").cast(TOTAL),
        "net_total": (F.sum("debits") - F.sum("credits")).cast(TOTAL),
    }
    return (
        per_card.join(card_products, "card_id", "left")
        .groupingSets([group_cols, group_cols[:3], group_cols[:2]], *group_cols)
        .agg(
            grain.alias("grain"),
            *(measure.alias(name) for name, measure in measures.items()),
        )
        .select(
            "month_start", "currency", "grain", "issuer_name", "card_type", *measures
        )
    )


def top_merchants(ledger: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` merchants by spend, net of reversals, in each category and currency."""
    group_cols = ["merchant_category", "currency", "merchant"]
    per_card = (
        ledger.where(is_active() & is_type(PURCHASE, REVERSAL))
        .withColumn("merchant", merchant_key())
        .dropna(subset=group_cols)
        .groupBy(*group_cols, "card_id")
        .agg(
            F.sum(signed_amount()).alias("net"),
            count_if(is_type(PURCHASE)).alias("purchases"),
        )
    )
    rank_window = Window.partitionBy("merchant_category", "currency").orderBy(
        desc("net_spend"), "merchant"
    )
    return (
        per_card.groupBy(*group_cols)
        .agg(
            F.sum("net").cast(TOTAL).alias("net_spend"),
            F.sum("purchases").alias("purchase_count"),
            count_if(col("purchases") > 0).alias("card_count"),
        )
        .where(col("purchase_count") > 0)
        .withColumn("rank_no", row_number().over(rank_window))
        .where(col("rank_no") <= top_n)
        .withColumn("rank_no", col("rank_no").cast("long"))
        .select(
            "merchant_category",
            "currency",
            "rank_no",
            "merchant",
            "net_spend",
            "purchase_count",
            "card_count",
        )
    )
