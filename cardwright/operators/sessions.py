"""Sessionization of card requests: consecutive requests less than ``SESSION_GAP`` apart share a session.

Requests are pre-aggregated into time buckets as wide as the gap. A card's requests in one bucket always share a
session, so sessions are built from at most one row per card and bucket, regardless of request volume.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    sequence,
)

from cardwright.functions.money import sum_positive
from cardwright.functions.times import interval, time_bucket
from cardwright.plans.basics import union_all

SESSION_GAP = timedelta(minutes=5)
SESSION_KEY = ["card_id", "first_at"]


def extend_sessions(requests: DataFrame, sessions: DataFrame | None) -> DataFrame:
    """Merge new requests into existing sessions and return the changes as ``(card_id, first_at, last_at, absorbed)``.

    Each row is either a new or extended session, or an existing session merged into one that starts earlier.
    """
    intervals = (
        requests.groupBy("card_id", time_bucket("requested_at", SESSION_GAP))
        .agg(
            F.min("requested_at").alias("first_at"),
            F.max("requested_at").alias("last_at"),
        )
        .select(*SESSION_KEY, "last_at", lit(True).alias("is_new"))
    )
    if sessions is not None:
        cutoffs = requests.groupBy("card_id").agg(
            (F.min("requested_at") - interval(SESSION_GAP)).alias("reach")
        )
        merge_candidates = (
            sessions.join(cutoffs, "card_id")
            .where(col("last_at") > col("reach"))
            .drop("reach")
        )
        intervals = union_all(
            [intervals, merge_candidates.withColumn("is_new", lit(False))]
        )

    card_window = Window.partitionBy("card_id").orderBy("first_at", "is_new")
    prev_end = F.max("last_at").over(
        card_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_window = Window.partitionBy("card_id", "session")
    return (
        intervals.withColumn(
            "leads",
            prev_end.isNull() | (col("first_at") - prev_end >= interval(SESSION_GAP)),
        )
        .withColumn("session", count_if("leads").over(card_window))
        .withColumns(
            {
                "last_at": F.max("last_at").over(session_window),
                "changed": bool_or("is_new").over(session_window),
            }
        )
        .where("changed AND (leads OR NOT is_new)")
        .select(*SESSION_KEY, "last_at", (~col("leads")).alias("absorbed"))
    )


def compute_session_metrics(sessions: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the request count, distinct token count and total amount for each session."""
    buckets = sequence(
        time_bucket("first_at", SESSION_GAP), time_bucket("last_at", SESSION_GAP)
    )
    return (
        requests.withColumn("slot", time_bucket("requested_at", SESSION_GAP))
        .join(sessions.withColumn("slot", explode(buckets)), ["card_id", "slot"])
        .groupBy(*SESSION_KEY, "last_at")
        .agg(
            count("*").alias("request_count"),
            count_distinct("token").alias("token_count"),
            sum_positive().alias("amount_total"),
        )
    )
