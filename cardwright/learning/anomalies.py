"""Unsupervised anomaly detection that ranks debits by deviation from their card's usual behaviour.

Surprisal is measured in nats, separately for amount, velocity and each categorical feature. Each debit is
compared with the card's *other* debits (leave-one-out), so it cannot bias its own baseline. Cards with
little history are smoothed towards the population prior.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expm1,
    floor,
    greatest,
    hour,
    lit,
    log,
    log1p,
    struct,
    when,
)

from cardwright.functions.rules import is_debit
from cardwright.functions.times import micros_between
from cardwright.operators.travel import travel_coverage
from cardwright.plans.basics import flag_matches, join_skewed, materialize
from cardwright.plans.numbering import assign_ids
from cardwright.plans.ordered import with_running_aggregates, last_before

CATEGORICAL_FEATURES = ["channel", "category", "country", "time_of_day"]

# Weight of the population prior, as a pseudo-count of debits.
PRIOR_DEBITS = 5

# Log amounts are modelled with a t-distribution, whose heavy tails tolerate occasional large purchases.
DEGREES_OF_FREEDOM = 8
MIN_VARIANCE = 0.01


def compute_anomaly_scores(
    ledger: DataFrame, cards: DataFrame, travel_reports: DataFrame
) -> DataFrame:
    """Return every debit with its ``anomaly_score``, ``main_reason`` and 1-based ``anomaly_rank``.

    A score near 0 is typical for the card. Country surprisal is zero for debits covered by a travel report.
    """
    debits = materialize(_extract_debit_features(ledger))
    covered_ids = (
        travel_coverage(ledger, travel_reports)
        .where("coverage = 'COVERED'")
        .select("transaction_id")
    )
    profiles = _build_card_profiles(debits).join(
        cards.select("card_id", "card_number"), "card_id", "left"
    )
    surprisals = {"amount": _amount_surprisal(), "pace": _velocity_surprisal()}
    surprisals |= {
        feature: col(f"{feature}_surprise") for feature in CATEGORICAL_FEATURES
    }
    surprisals["country"] = when(col("announced"), 0.0).otherwise(surprisals["country"])
    reasons = (
        struct(surprisal.alias("surprise"), lit(name.upper()).alias("name"))
        for name, surprisal in surprisals.items()
    )
    scored = flag_matches(
        join_skewed(debits, profiles, ["card_id", *CATEGORICAL_FEATURES]),
        covered_ids,
        "announced",
    ).select(
        "transaction_id",
        "card_id",
        "card_number",
        "created_at",
        "amount",
        "merchant_name",
        F.round(sum(surprisals.values()), 6).alias("anomaly_score"),
        greatest(*reasons)["name"].alias("main_reason"),
    )
    return assign_ids(
        scored, "anomaly_rank", 0, [desc("anomaly_score"), "transaction_id"]
    ).rows


def _extract_debit_features(ledger: DataFrame) -> DataFrame:
    """Return debits with their features, including the ``gap`` in minutes since the card's previous debit."""
    debits = ledger.where(is_debit()).select(
        "transaction_id",
        "card_id",
        "created_at",
        "amount",
        "merchant_name",
        log1p(F.abs("amount")).alias("size"),
        col("origin").alias("channel"),
        coalesce("merchant_category", lit("")).alias("category"),
        coalesce("merchant_country", lit("")).alias("country"),
        floor(hour("created_at") / 4).alias("time_of_day"),
    )
    with_previous = with_running_aggregates(
        debits,
        ["card_id"],
        ["created_at", "transaction_id"],
        last=last_before(col("created_at")),
    )
    return with_previous.withColumn(
        "gap", micros_between("last", "created_at") / 60e6
    ).drop("last")


def _build_card_profiles(debits: DataFrame) -> DataFrame:
    """Return one row per card and feature combination, with surprisals and the card's amount and gap statistics."""
    log_amount, count = col("size"), col("count")
    combinations = materialize(
        debits.groupBy("card_id", *CATEGORICAL_FEATURES).agg(
            F.count("*").alias("count"),
            F.sum(log_amount).alias("sizes"),
            F.sum(log_amount * log_amount).alias("squares"),
            F.sum("gap").alias("gaps"),
        )
    )
    total_count, mean, mean_square = combinations.agg(
        F.sum(count), F.sum("sizes") / F.sum(count), F.sum("squares") / F.sum(count)
    ).first()

    card_window = Window.partitionBy("card_id")
    profiles = combinations
    for feature in CATEGORICAL_FEATURES:
        prior_rates = combinations.groupBy(feature).agg(
            (F.sum(count) / total_count).alias(f"{feature}_rate")
        )
        profiles = join_skewed(profiles, prior_rates, feature)
    profiles = profiles.withColumns(
        {
            "others": F.sum(count).over(card_window) - 1 + PRIOR_DEBITS,
            "usual_gap": F.sum("gaps").over(card_window)
            / F.sum(count).over(card_window),
            "sizes": F.sum("sizes").over(card_window) + PRIOR_DEBITS * lit(mean),
            "squares": F.sum("squares").over(card_window)
            + PRIOR_DEBITS * lit(mean_square),
        }
    )

    def compute_surprisal(feature: str) -> Column:
        smoothed_count = (
            F.sum(count).over(Window.partitionBy("card_id", feature))
            - 1
            + PRIOR_DEBITS * col(f"{feature}_rate")
        )
        return -log(smoothed_count / col("others"))

    def subtract_card_mean(name: str) -> Column:
        """Subtract the card's mean so that cards with varied behaviour do not always rank high."""
        return col(name) - F.sum(col(name) * count).over(card_window) / F.sum(
            count
        ).over(card_window)

    surprisals = {
        f"{feature}_surprise": compute_surprisal(feature)
        for feature in CATEGORICAL_FEATURES
    }
    return profiles.withColumns(surprisals).withColumns(
        {name: subtract_card_mean(name) for name in surprisals}
    )


def _amount_surprisal() -> Column:
    log_amount = col("size")
    effective_count = col("others")
    mean = (col("sizes") - log_amount) / effective_count
    variance = greatest(
        (col("squares") - log_amount * log_amount) / effective_count - mean * mean,
        lit(MIN_VARIANCE),
    )
    return (DEGREES_OF_FREEDOM + 1) / 2 * log1p(
        F.pow(log_amount - mean, 2) / variance / DEGREES_OF_FREEDOM
    ) - 0.5


def _velocity_surprisal() -> Column:
    """Return the surprisal of a gap this short, modelling card usage as a Poisson process. Long gaps score 0."""
    probability = -expm1(-(col("gap") + 1) / (col("usual_gap") + 1))
    return greatest(-log(probability) - 1, lit(0.0))
