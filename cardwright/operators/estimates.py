"""Approximate ledger aggregations (bounded error, single pass, minimal shuffle) and audit sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    row_number,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from cardwright.functions.money import cents
from cardwright.functions.rules import is_active, is_type
from cardwright.functions.text import merchant_key
from cardwright.functions.times import truncate_to_day, truncate_to_month
from cardwright.model.codes import PURCHASE
from cardwright.model.schema import MONEY

# 2**14 registers give distinct counts a standard error of 0.8%.
HLL_LOG_REGISTERS = 14
TRAILING_DAYS = 30

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Tracking this many merchants bounds the error of each count to 0.03% of the total.
TRACKED_MERCHANTS = 10_000
SKETCH_MERGE_GROUPS = 256


def approx_active_cards(ledger: DataFrame) -> DataFrame:
    """Estimate distinct cards per origin for each day and its trailing window by merging daily HLL sketches."""
    daily_sketches = (
        ledger.where(is_active())
        .groupBy("origin", truncate_to_day("created_at").alias("day"))
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg("card_id", HLL_LOG_REGISTERS).alias("cards"),
        )
    )
    is_current_day = col("age") == 0
    return (
        daily_sketches.withColumn(
            "age", explode(sequence(lit(0), lit(TRAILING_DAYS - 1)))
        )
        .groupBy("origin", date_add("day", "age").alias("activity_date"))
        .agg(
            F.max(when(is_current_day, col("rows"))).alias("txn_count"),
            F.max(when(is_current_day, hll_sketch_estimate("cards"))).alias("cards_1d"),
            hll_sketch_estimate(hll_union_agg("cards")).alias(
                f"cards_{TRAILING_DAYS}d"
            ),
        )
        .where(col("txn_count").isNotNull())
    )


def approx_amount_quantiles(ledger: DataFrame) -> DataFrame:
    """Estimate purchase amount quantiles per category and currency. Values are observed amounts, not interpolated."""
    quantiles = percentile_approx(
        cents(col("amount")), list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    amounts = (
        (quantiles[i].cast("decimal(14,0)") / 100).cast(MONEY).alias(name)
        for i, name in enumerate(QUANTILES)
    )
    return (
        ledger.where(is_active() & is_type(PURCHASE))
        .groupBy(
            coalesce("merchant_category", lit("UNKNOWN")).alias("category"), "currency"
        )
        .agg(
            count("*").alias("txn_count"), *amounts, F.max("amount").alias("max_amount")
        )
    )


def heavy_hitter_merchants(ledger: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find merchants with at least ``min_share`` of all purchases, using frequent-item sketches.

    The threshold is 10% below ``min_share`` so that sketch error can't drop a true heavy hitter.
    """
    threshold = 0.9 * min_share
    max_tracked = max(TRACKED_MERCHANTS, int(50 / min_share))
    sketches = (
        ledger.where(is_type(PURCHASE))
        .select(merchant_key().alias("merchant"))
        .dropna()
        .groupBy((spark_partition_id() % SKETCH_MERGE_GROUPS).alias("merger"))
        .agg(
            expr(f"approx_top_k_accumulate(merchant, {max_tracked})").alias("sketch"),
            count("*").alias("rows"),
        )
    )
    # At most 1 / threshold merchants can exceed the threshold.
    top_k = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {int(2 / threshold)})"
    )
    return (
        sketches.groupBy(lit(True).alias("everything"))
        .agg(top_k.alias("top"), F.sum("rows").alias("total_count"))
        .select(inline("top"), "total_count")
        .where(col("count") >= threshold * col("total_count"))
        .select(
            col("item").alias("merchant"),
            col("count").alias("estimated_count"),
            "total_count",
        )
    )


def audit_sample(ledger: DataFrame, seed: int, sample_size: int = 50) -> DataFrame:
    """Return a stratified sample of up to ``sample_size`` rows per month and transaction type, with sampling weights.

    Rows with the lowest hash of ``seed`` and id are selected, so the sample is reproducible regardless of
    file order. Each task keeps only its local top-N rows before the shuffle.
    """
    stratum_keys = ["month_start", "transaction_type"]
    txns = ledger.select(
        "transaction_id",
        truncate_to_month("created_at").alias("month_start"),
        "transaction_type",
        "amount",
    )
    window = Window.partitionBy(*stratum_keys).orderBy(
        xxhash64(lit(seed), "transaction_id"), "transaction_id"
    )
    sampled = txns.withColumn("place", row_number().over(window)).where(
        col("place") <= sample_size
    )
    weight = col("stratum_rows") / least("stratum_rows", lit(sample_size))
    stratum_sizes = txns.groupBy(*stratum_keys).agg(count("*").alias("stratum_rows"))
    return sampled.join(stratum_sizes, stratum_keys).select(
        *txns.columns, "stratum_rows", weight.alias("weight")
    )
