"""Fraud detection on the ledger: impossible travel, blocked card activity and compromised merchants."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
    try_divide,
    when,
)

from cardwright.functions.geo import distance_km, has_valid_coordinates
from cardwright.functions.rules import is_active, is_debit, is_type
from cardwright.functions.text import merchant_key
from cardwright.functions.times import (
    MICROSECOND,
    epoch_micros,
    interval,
    micros_between,
)
from cardwright.model.codes import FRAUD_DESK, IN_PERSON_ORIGINS, PURCHASE
from cardwright.plans.basics import (
    flag_matches,
    join_skewed,
    materialize,
    materialize_with_metrics,
    union_all,
)
from cardwright.plans.neighbours import make_neighbour_averager
from cardwright.plans.ordered import (
    with_running_aggregates,
    last_before,
    max_before,
    running_sum,
)

# Travel is flagged as impossible only if it is both long-distance and faster than an airliner.
MIN_HOP_KM = 500
MAX_SPEED_KMH = 900

EXPOSURE_PERIOD = timedelta(days=30)
MIN_EXPOSED_CARDS = 2

PROPAGATION_STEPS = 10
RESTART_WEIGHT = 0.15

_STEPS_PER_CHECKPOINT = 4
_HOUR_MICROS = timedelta(hours=1) // MICROSECOND
_NEVER_MICROS = 2**63 - 1


def filter_fraud_blocks(blocks: DataFrame) -> DataFrame:
    """Return the blocks placed by the fraud desk, including those since lifted."""
    return blocks.where(col("blocked_by") == FRAUD_DESK)


def blocked_card_activity(ledger: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return active debits posted while their card was blocked, with the block count and the oldest block in effect.

    Blocks are converted to boundary events on each card's timeline, avoiding a many-to-many range join with debits.
    """
    block_end = coalesce(
        epoch_micros("unblocked_at"), when(col("active"), _NEVER_MICROS)
    )
    intervals = blocks.select(
        "card_id",
        "block_id",
        "blocked_by",
        epoch_micros("blocked_at").alias("starts"),
        block_end.alias("ends"),
    ).where("starts < ends")
    # A block becomes the oldest in effect once all older blocks have ended, unless it has also ended by then.
    oldest_from = greatest("starts", "older_end")
    oldest_block = when(oldest_from < col("ends"), struct("block_id", "blocked_by"))

    def make_event(
        event_time: Column, delta: int, oldest_block: Column | None = None
    ) -> Column:
        return struct(
            event_time.alias("at"),
            lit(delta).alias("change"),
            lit(oldest_block).alias("leader"),
        )

    with_older_end = with_running_aggregates(
        intervals,
        ["card_id"],
        ["starts", "block_id"],
        older_end=max_before(col("ends")),
    )
    event_array = array(
        make_event(col("starts"), 1),
        make_event(col("ends"), -1),
        make_event(oldest_from, 0, oldest_block),
    )
    block_events = with_older_end.select("card_id", inline(event_array))
    output_cols = ["transaction_id", "card_id", "amount", "created_at"]
    debits = (
        ledger.where(is_active() & is_debit())
        .transform(
            join_skewed, intervals.select("card_id").distinct(), "card_id", "left_semi"
        )
        .select(*output_cols, epoch_micros("created_at").alias("at"))
    )
    # Block events have a null transaction id, so they sort before debits with the same timestamp.
    timeline = with_running_aggregates(
        union_all([debits, block_events]),
        ["card_id"],
        ["at", "transaction_id"],
        sizes_from=ledger.select("card_id").union(blocks.select("card_id")),
        block_count=running_sum(col("change")),
        oldest=last_before(col("leader")),
    )
    return timeline.where("transaction_id IS NOT NULL AND block_count > 0").select(
        *output_cols, "block_count", "oldest.*"
    )


def impossible_travel(ledger: DataFrame) -> DataFrame:
    """Find consecutive in-person debits on a card that are too far apart for the elapsed time."""
    order_cols = ["created_at", "transaction_id"]
    in_person_debits = ledger.where(
        is_debit()
        & col("origin").isin(IN_PERSON_ORIGINS)
        & has_valid_coordinates(col("latitude"), col("longitude"))
    ).select("card_id", *order_cols, "latitude", "longitude")
    current = struct(*order_cols, "latitude", "longitude")
    previous = col("previous")
    return (
        with_running_aggregates(
            in_person_debits, ["card_id"], order_cols, previous=last_before(current)
        )
        .select(
            "transaction_id",
            previous["transaction_id"].alias("previous_transaction_id"),
            "card_id",
            distance_km(previous, current).alias("distance_km"),
            (micros_between(previous["created_at"], "created_at") / _HOUR_MICROS).alias(
                "elapsed_hours"
            ),
        )
        .where(
            col("distance_km")
            > greatest(lit(MIN_HOP_KM), MAX_SPEED_KMH * col("elapsed_hours"))
        )
    )


def find_common_points_of_purchase(ledger: DataFrame, blocks: DataFrame) -> DataFrame:
    """Find merchants where multiple cards were used shortly before their first fraud block.

    ``lift`` is the merchant's exposed-card rate divided by the rate across all cards.
    """
    first_fraud_times = (
        filter_fraud_blocks(blocks)
        .groupBy("card_id")
        .agg(F.min("blocked_at").alias("fraud_at"))
    )
    purchased_at = col("created_at")
    fraud_at = col("fraud_at")
    merchant_cards = materialize(
        _get_merchant_purchases(ledger)
        .transform(join_skewed, first_fraud_times, "card_id", "left")
        .groupBy("merchant", "card_id")
        .agg(
            bool_or(
                (purchased_at < fraud_at)
                & (purchased_at >= fraud_at - interval(EXPOSURE_PERIOD))
            ).alias("exposed")
        )
    )
    card_exposure = merchant_cards.groupBy("card_id").agg(
        bool_or("exposed").alias("exposed")
    )
    overall_rate = card_exposure.select(
        try_divide(count_if("exposed"), count("*"))
    ).scalar()
    return (
        merchant_cards.groupBy("merchant")
        .agg(count_if("exposed").alias("exposed_cards"), count("*").alias("card_count"))
        .where(col("exposed_cards") >= MIN_EXPOSED_CARDS)
        .withColumn("lift", col("exposed_cards") / col("card_count") / overall_rate)
    )


def propagate_fraud_risk(
    ledger: DataFrame, blocks: DataFrame, steps: int = PROPAGATION_STEPS
) -> DataFrame:
    """Propagate risk scores from cards blocked for fraud to cards that share merchants with them.

    In each step, a merchant gets the mean score of its cards. Each card then gets a weighted average of
    its initial score and the mean score of its merchants.
    """
    edges, n_edges = materialize_with_metrics(
        _build_card_merchant_edges(ledger), count("*")
    )
    avg_by_merchant = make_neighbour_averager(edges, "card_id", "merchant_id", n_edges)
    avg_by_card = make_neighbour_averager(edges, "merchant_id", "card_id", n_edges)
    degrees = edges.groupBy("card_id").agg(count("*").alias("degree"))
    cards = materialize(
        flag_matches(
            degrees, filter_fraud_blocks(blocks).select("card_id").distinct(), "flagged"
        )
    )
    initial_score = col("flagged").cast("double")
    updated_score = RESTART_WEIGHT * initial_score + (1 - RESTART_WEIGHT) * col("score")

    scores = cards.withColumn("score", initial_score)
    for step in range(1, steps + 1):
        scores = (
            avg_by_card(avg_by_merchant(scores))
            .join(cards.drop("degree"), "card_id")
            .withColumn("score", updated_score)
        )
        # Steps within one plan reuse the adjacency list shuffles, so only truncate the lineage periodically.
        if step % _STEPS_PER_CHECKPOINT == 0:
            scores = materialize(scores)
    return scores.selectExpr(
        "card_id", "flagged", "degree AS merchant_count", "score AS risk_score"
    )


def _build_card_merchant_edges(ledger: DataFrame) -> DataFrame:
    """Return distinct card-merchant pairs with an active purchase, replacing merchant names with surrogate ids."""
    purchases = _get_merchant_purchases(ledger.where(is_active()))
    merchant_names = purchases.select("merchant").distinct()
    merchants = materialize(
        merchant_names.withColumn("merchant_id", monotonically_increasing_id())
    )
    return (
        join_skewed(purchases, merchants, "merchant")
        .select("card_id", "merchant_id")
        .distinct()
    )


def _get_merchant_purchases(ledger: DataFrame) -> DataFrame:
    return (
        ledger.where(is_type(PURCHASE))
        .select("card_id", "created_at", merchant_key().alias("merchant"))
        .dropna()
    )
