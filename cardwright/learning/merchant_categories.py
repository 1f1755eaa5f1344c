"""Predict a merchant's category from its name with a decision list (Yarowsky, 1994).

Each feature (the full name or one of its words) maps to the category it most often occurs with.
A name is assigned the category of its most reliable feature. The model is a table that grows with the
number of merchants, so it is trained by aggregation and applied with a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    inline,
    lit,
    lower,
    regexp_extract_all,
    struct,
    transform,
    trim,
    upper,
    when,
)

from cardwright.functions.rules import is_type
from cardwright.model.codes import PURCHASE
from cardwright.plans.basics import join_skewed

# Pseudo-counts added to a feature's total votes when computing its reliability.
SMOOTHING = {"name": 0.5, "word": 1.0}


def get_purchases_with_merchant(ledger: DataFrame) -> DataFrame:
    """Return purchases that have a merchant name, adding the trimmed, case-normalized name as ``merchant``."""
    purchases = ledger.where(is_type(PURCHASE) & col("merchant_name").isNotNull())
    return purchases.withColumn("merchant", upper(lower(trim("merchant_name"))))


def train(purchases: DataFrame) -> DataFrame:
    """Train on the categorized purchases and return ``(kind, clue, category, reliability)`` rules.

    Full-name features get one vote per purchase. Other features get a total of one vote per merchant name,
    so that a large chain doesn't dominate the words it shares with other merchants.
    """
    counts = (
        purchases.groupBy("merchant", col("merchant_category").alias("category"))
        .count()
        .dropna()
    )
    totals = counts.groupBy("merchant").agg(F.sum("count").alias("total"))
    vote = when(col("kind") == "name", col("count")).otherwise(
        col("count") / col("total")
    )
    smoothing = coalesce(
        *(
            when(col("kind") == kind, pseudo_count)
            for kind, pseudo_count in SMOOTHING.items()
        )
    )
    return (
        counts.join(totals, "merchant")
        .select("category", "count", "total", _explode_features())
        .groupBy("kind", "clue", "category")
        # Decimal sums don't depend on row order, which keeps tie-breaking deterministic.
        .agg(F.sum(vote.cast("decimal(24,6)")).alias("votes"))
        .groupBy("kind", "clue")
        .agg(
            F.max(struct("votes", "category"))["category"].alias("category"),
            coalesce(F.max("votes") / (F.sum("votes") + smoothing), lit(0.0)).alias(
                "reliability"
            ),
        )
    )


def predict(purchases: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_category``. Each distinct name is classified once."""
    predictions = (
        purchases.select("merchant")
        .distinct()
        .select("merchant", _explode_features())
        .join(model, ["kind", "clue"])
        .groupBy("merchant")
        .agg(
            F.max(struct("reliability", "category"))["category"].alias(
                "predicted_category"
            )
        )
    )
    return join_skewed(purchases, predictions, "merchant", "left")


def _explode_features() -> Column:
    """Explode ``merchant`` into ``(kind, clue)`` rows. Every name gets the "any" feature as a fallback."""

    def make_feature(kind: str, text: Column) -> Column:
        return struct(lit(kind).alias("kind"), text.alias("clue"))

    words = array_distinct(regexp_extract_all("merchant", lit(r"[\p{L}\p{M}]+"), 0))
    base_features = array(
        make_feature("any", lit("")), make_feature("name", col("merchant"))
    )
    return inline(
        concat(base_features, transform(words, lambda word: make_feature("word", word)))
    )
