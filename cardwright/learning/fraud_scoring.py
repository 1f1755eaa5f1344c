"""Fraud scoring for debits, using debits made shortly before a fraud block as positive examples.

Stolen cards are typically tested with tiny amounts and then used for a burst of large purchases, at unusual
hours and in new locations. The features compare each debit with the card's own history and never use future data.
"""

from __future__ import annotations

import math
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    cos,
    exp,
    explode,
    greatest,
    hour,
    lit,
    log,
    log1p,
    sin,
    when,
)

from cardwright.functions.rules import is_true, is_debit
from cardwright.functions.times import (
    MICROSECOND,
    epoch_micros,
    timestamp_ntz_literal,
    interval,
    time_bucket,
)
from cardwright.learning.logistic import (
    to_feature_struct,
    fit_scorecard,
    predict_probability,
)
from cardwright.model.codes import IN_PERSON_ORIGINS
from cardwright.operators.fraud import filter_fraud_blocks
from cardwright.plans.basics import join_skewed
from cardwright.plans.ordered import (
    with_running_aggregates,
    last_before,
    max_before,
    running_sum,
)

# A debit is labelled as fraud if its card is blocked for fraud within this interval.
LABEL_DELAY = timedelta(hours=48)
CARD_TESTING_AMOUNT = 3
REG_PARAM = 0.003

_MINUTE_MICROS = timedelta(minutes=1) // MICROSECOND


def train(ledger: DataFrame, blocks: DataFrame, as_of: datetime) -> DataFrame:
    """Train a scorecard on debits that are old enough for their labels to be final at ``as_of``."""
    mature_rows = ledger.where(
        col("created_at") < timestamp_ntz_literal(as_of - LABEL_DELAY)
    )
    return fit_scorecard(
        with_fraud_label(build_debit_features(mature_rows), blocks),
        "is_fraud",
        REG_PARAM,
    )


def score(ledger: DataFrame, scorecard: DataFrame, since: datetime) -> DataFrame:
    """Compute ``fraud_score`` for debits created at or after ``since``. Earlier rows provide the card history."""
    recent_debits = build_debit_features(ledger).where(
        col("created_at") >= timestamp_ntz_literal(since)
    )
    return recent_debits.select(
        "transaction_id",
        "card_id",
        "created_at",
        predict_probability(scorecard).alias("fraud_score"),
    )


def with_fraud_label(debits: DataFrame, blocks: DataFrame) -> DataFrame:
    """Add the ``is_fraud`` label column.

    With time buckets of length ``LABEL_DELAY``, only the last block in a debit's own bucket and the first
    block in the next can determine the label, which keeps the join many-to-one.
    """
    blocked_at = col("blocked_at")
    created_at = col("created_at")
    bucket_offset = col("ahead")
    blocks_by_bucket = (
        filter_fraud_blocks(blocks)
        .withColumn("ahead", explode(lit([0, 1])))
        .groupBy(
            "card_id",
            (time_bucket(blocked_at, LABEL_DELAY) - bucket_offset).alias("slot"),
        )
        .agg(
            F.max(when(bucket_offset == 0, blocked_at)).alias("last"),
            F.min(when(bucket_offset == 1, blocked_at)).alias("next"),
        )
    )
    is_fraud = is_true(
        (col("last") >= created_at)
        | (col("next") <= created_at + interval(LABEL_DELAY))
    )
    return (
        debits.withColumn("slot", time_bucket(created_at, LABEL_DELAY))
        .transform(join_skewed, blocks_by_bucket, ["card_id", "slot"], "left")
        .select(*debits.columns, is_fraud.alias("is_fraud"))
    )


def build_debit_features(ledger: DataFrame) -> DataFrame:
    """Build ``(transaction_id, card_id, created_at, features)`` for every debit in one ordered pass per card."""
    debits = ledger.where(is_debit()).select(
        "transaction_id",
        "card_id",
        "created_at",
        "merchant_country",
        "is_international",
        epoch_micros("created_at").alias("at"),
        # Store the log amount as integer thousandths so that sums do not depend on row order.
        F.round(log1p(F.abs("amount")) * 1000).cast("long").alias("size"),
        (col("amount") < CARD_TESTING_AMOUNT).alias("is_probe"),
        col("origin").isin(IN_PERSON_ORIGINS).alias("in_person"),
    )
    event_micros, log_amount, is_international, in_person = map(
        col, ("at", "size", "is_international", "in_person")
    )
    with_history = with_running_aggregates(
        debits,
        ["card_id"],
        ["at", "transaction_id"],
        count=running_sum(lit(1)),
        sizes=running_sum(log_amount),
        times_abroad=running_sum(is_international.cast("int")),
        minus_first_at=max_before(-event_micros),
        last_at=last_before(event_micros),
        last_probe_at=last_before(when(col("is_probe"), event_micros)),
        last_country=last_before(col("merchant_country")),
    )

    def exponential_decay(time_col: str, decay_minutes: int) -> Column:
        return exp((col(time_col) - event_micros) / (decay_minutes * _MINUTE_MICROS))

    count = col("count")
    mean_gap = (event_micros + col("minus_first_at")) / count
    log_velocity_ratio = log(
        (mean_gap + _MINUTE_MICROS) / (event_micros - col("last_at") + _MINUTE_MICROS)
    )
    # Down-weight frequently used cards, where a short gap or a recent card-testing amount is a weak signal.
    low_activity_weight = 1 - coalesce(
        exp(-(mean_gap + 1440 * _MINUTE_MICROS / count) / (240 * _MINUTE_MICROS)),
        lit(0.0),
    )
    amount_deviation = (log_amount - col("sizes") / count) / 1000
    country_changed = (col("merchant_country") != col("last_country")).cast("int")
    hour_angle = hour("created_at") * (2 * math.pi / 24)
    features = {
        "amount": log_amount / 1000,
        "probe_amount": col("is_probe"),
        "above_usual_amount": greatest(amount_deviation, lit(0)),
        "below_usual_amount": greatest(-amount_deviation, lit(0)),
        "remote": ~in_person,
        "abroad": is_international,
        "abroad_in_person": is_international & in_person,
        "rarely_abroad": when(is_international, log(count / col("times_abroad"))),
        "clock_sine": sin(hour_angle),
        "clock_cosine": cos(hour_angle),
        "calm_card": low_activity_weight,
        "haste": greatest(log_velocity_ratio, lit(0)),
        "just_used": low_activity_weight * exponential_decay("last_at", 30),
        "just_probed": low_activity_weight * exponential_decay("last_probe_at", 120),
        "just_moved": low_activity_weight
        * exponential_decay("last_at", 120)
        * country_changed,
    }
    return with_history.select(
        "transaction_id", "card_id", "created_at", to_feature_struct(features)
    )
