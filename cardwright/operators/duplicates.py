"""Duplicate charge detection: same card, amount, merchant and authorization code within five minutes."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
)

from cardwright.functions.rules import first_matching_rule, is_true, is_active, is_type
from cardwright.functions.times import timestamp_ntz_literal, interval, time_bucket
from cardwright.model.codes import REVERSAL
from cardwright.plans.basics import (
    earliest_per_key,
    flag_matches,
    join_many_to_many,
    join_skewed,
)
from cardwright.plans.ordered import with_running_aggregates, last_before

TWIN_KEY = ["card_id", "amount", "merchant_name", "authorization_code"]
DUPLICATE_WINDOW = timedelta(minutes=5)

# Review decisions for a duplicate log entry. CONFIRM and DISMISS resolve it.
RESOLVING = ("CONFIRM", "DISMISS")
REOPEN = "REOPEN"
NOT_LOGGED = "NOT_LOGGED"

# Wide enough that most duplicate windows fall within a single time bucket.
_PAIRING_SLOT = 6 * DUPLICATE_WINDOW


def filter_duplicate_candidates(ledger: DataFrame) -> DataFrame:
    """Return ledger rows of any type or status with no nulls in the match key, since nulls never match."""
    return ledger.select("transaction_id", "created_at", *TWIN_KEY).dropna(
        subset=TWIN_KEY
    )


def flag_duplicates(requests: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add ``is_duplicate``: whether a match was posted at the request time or less than ``DUPLICATE_WINDOW`` before.

    Postings are grouped into time buckets one window wide. Only the earliest match in the request's bucket and
    the latest in the previous bucket matter, so the join stays many-to-one regardless of the number of duplicates.
    """
    posted_at = col("created_at")
    bucket_offset = col("shift")
    bucket_bounds = (
        filter_duplicate_candidates(ledger)
        .withColumn("shift", explode(lit([0, 1])))
        .groupBy(*TWIN_KEY, (_slot(posted_at) + bucket_offset).alias("_slot"))
        .agg(
            F.min(when(bucket_offset == 0, posted_at)).alias("_first"),
            F.max(when(bucket_offset == 1, posted_at)).alias("_last_before"),
        )
    )
    requested_at = col("requested_at")
    has_match = (col("_first") <= requested_at) | (
        col("_last_before") > requested_at - interval(DUPLICATE_WINDOW)
    )
    return (
        requests.withColumn("_slot", _slot(requested_at))
        .transform(join_skewed, bucket_bounds, [*TWIN_KEY, "_slot"], "left")
        .select(*requests.columns, is_true(has_match).alias("is_duplicate"))
    )


def duplicate_log(ledger: DataFrame, detected_at: datetime) -> DataFrame:
    """Build an unresolved log entry for each duplicate posting, linked to its closest preceding match."""
    order_by = ["created_at", "transaction_id"]
    with_previous = with_running_aggregates(
        filter_duplicate_candidates(ledger),
        TWIN_KEY,
        order_by,
        previous=last_before(struct(*order_by)),
    )
    return with_previous.where(
        col("created_at") - col("previous.created_at") < interval(DUPLICATE_WINDOW)
    ).select(
        "transaction_id",
        col("previous.transaction_id").alias("duplicate_of"),
        timestamp_ntz_literal(detected_at).alias("detected_at"),
        lit(False).alias("resolved"),
        lit(None).cast("string").alias("resolved_by"),
        lit(None).cast("timestamp_ntz").alias("resolved_at"),
        lit(0).cast("long").alias("review_count"),
        lit(None).cast("string").alias("decision"),
    )


def validate_reviews(reviews: DataFrame, log: DataFrame) -> DataFrame:
    """Add a ``refusal`` reason to each manual review (null if valid). Decisions must match an allowed value exactly."""
    rejection_reason = first_matching_rule(
        MISSING_VALUE=col("transaction_id").isNull() | col("actor").isNull(),
        BAD_DECISION=~is_true(col("decision").isin(*RESOLVING, REOPEN)),
        **{NOT_LOGGED: ~col("is_logged")},
    )
    flagged = flag_matches(
        reviews, log.select("transaction_id").distinct(), "is_logged"
    )
    return flagged.select(*reviews.columns, rejection_reason.alias("refusal"))


def apply_reviews(log: DataFrame, reviews: DataFrame) -> DataFrame:
    """Update log entries from all their valid, deduplicated reviews. The latest review alone determines the decision."""
    latest_review = F.max(
        struct("reviewed_at", "review_id", "decision", "actor")
    ).alias("last")
    review_summary = reviews.groupBy("transaction_id").agg(
        count("*").alias("n_reviews"), latest_review
    )
    is_resolved = is_true(col("last.decision").isin(*RESOLVING))
    updates = {
        "resolved": is_resolved,
        "resolved_by": when(is_resolved, col("last.actor")),
        "resolved_at": when(is_resolved, col("last.reviewed_at")),
        "review_count": coalesce("n_reviews", lit(0)),
        "decision": col("last.decision"),
    }
    return (
        log.join(review_summary, "transaction_id", "left")
        .withColumns(updates)
        .select(*log.columns)
    )


def resolve_duplicates(log: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the open log entries whose duplicate posting has been reversed, marked resolved by the earliest reversal."""
    reversals = ledger.where(is_active() & is_type(REVERSAL)).select(
        col("original_transaction_id").alias("transaction_id"),
        col("transaction_id").alias("reversal_id"),
        col("created_by").alias("resolved_by"),
        col("created_at").alias("resolved_at"),
    )
    return (
        log.where(~col("resolved"))
        .drop("resolved_by", "resolved_at")
        .join(
            earliest_per_key(
                reversals, "transaction_id", ["resolved_at", "reversal_id"]
            ),
            "transaction_id",
        )
        .withColumn("resolved", lit(True))
        .select(*log.columns)
    )


def find_new_duplicate_pairs(
    new_rows: DataFrame, existing_rows: DataFrame | None
) -> DataFrame:
    """Return each duplicate pair that includes at least one new row, exactly once.

    Both inputs must hold duplicate candidates. Each row is joined only within the time buckets its window overlaps,
    so the cost scales with the number of alerts rather than quadratically with a recurring charge's history.
    """
    posting = struct("created_at", "transaction_id")
    candidates = new_rows.withColumn("is_new", lit(True))
    if existing_rows is not None:
        candidates = candidates.unionByName(
            existing_rows.withColumn("is_new", lit(False))
        )
    posted_at = col("created_at")
    window_size = interval(DUPLICATE_WINDOW)
    first_bucket, bucket, last_bucket = (
        time_bucket(timestamp, _PAIRING_SLOT)
        for timestamp in (posted_at - window_size, posted_at, posted_at + window_size)
    )
    new_posting = col("own")
    candidate_posting = col("other")
    bucketed_new_rows = new_rows.select(
        *TWIN_KEY,
        posting.alias("own"),
        explode(sequence(first_bucket, last_bucket)).alias("slot"),
    )
    candidates = candidates.select(
        *TWIN_KEY, posting.alias("other"), bucket.alias("slot"), "is_new"
    )
    return (
        join_many_to_many(
            bucketed_new_rows, candidates, [*TWIN_KEY, "slot"], salt="own"
        )
        .where(
            F.abs(new_posting["created_at"] - candidate_posting["created_at"])
            < window_size
        )
        .where(~col("is_new") | (candidate_posting < new_posting))
        .select(
            greatest(new_posting, candidate_posting)["transaction_id"].alias(
                "transaction_id"
            ),
            least(new_posting, candidate_posting)["transaction_id"].alias(
                "duplicate_of"
            ),
            "card_id",
            "amount",
        )
    )


def _slot(timestamp: Column) -> Column:
    return time_bucket(timestamp, DUPLICATE_WINDOW)
