"""Card lifecycle: BIN resolution, request review, issuance, blocking and unblocking."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    coalesce,
    col,
    format_string,
    lit,
    month,
    struct,
    when,
    year,
)

from cardwright.functions.rules import first_matching_rule, is_true
from cardwright.functions.text import (
    extract_bin,
    card_digits,
    full_name,
    mask_card_number,
)
from cardwright.functions.times import truncate_to_day
from cardwright.model.codes import SYSTEM
from cardwright.model.tables import CARD_BLOCKS, CARD_REQUESTS, CARDS
from cardwright.operators.constraints import with_defaults
from cardwright.operators.feeds import EVENT_ORDER, get_events_by_type
from cardwright.plans.basics import (
    earliest_per_key,
    flag_matches,
    join_skewed,
    latest_per_key,
    materialize,
    union_all,
)

ISSUED = "ISSUED"
CARD_VALIDITY_MONTHS = 48

_OPEN, _LIFT = "BLOCK_OPEN", "BLOCK_LIFT"
_BLOCK_EVENT = [
    "event_id",
    "occurred_at",
    "event_type",
    "block_id",
    "card_id",
    "actor",
    "reason",
]


def extract_card_reviews(events: DataFrame) -> DataFrame:
    """Return deduplicated card reviews, with the PAN replaced by its ``bin`` and a masked ``card_number``.

    Masking happens before the first shuffle, so the full PAN is never written to temporary files.
    """
    digits = card_digits(col("pan"))
    reviews = events.select(
        *EVENT_ORDER,
        "event_type",
        "card_request_id",
        "actor",
        "reason",
        col("pan").isNotNull().alias("has_number"),
        extract_bin(digits).alias("bin"),
        mask_card_number(digits).alias("card_number"),
    )
    return get_events_by_type(reviews, "CARD_REVIEW").drop("event_type")


def card_requests(events: DataFrame) -> DataFrame:
    """Return deduplicated card request events."""
    requests = get_events_by_type(events, "CARD_REQUEST").where(
        col("card_request_id").isNotNull()
    )
    return requests.select(
        *EVENT_ORDER,
        "card_request_id",
        "actor",
        "account_id",
        "card_type",
        "is_additional",
    )


def to_request_events(requests: DataFrame) -> DataFrame:
    """Convert job-generated requests to the ``card_requests`` schema so they go through the same review."""
    event_exprs = (
        "CAST(NULL AS bigint) AS event_id",
        "requested_at AS occurred_at",
        "requested_by AS actor",
    )
    return requests.selectExpr(
        *event_exprs, "card_request_id", "account_id", "card_type", "is_additional"
    )


def resolve_bin(reviews: DataFrame, bins: DataFrame) -> DataFrame:
    """Look up the issuer and card type of each reviewed card number. Inactive BINs also resolve."""
    outcome = first_matching_rule(
        "RESOLVED", MALFORMED=col("bin").isNull(), UNKNOWN_BIN=col("active").isNull()
    )
    return (
        reviews.where("has_number")
        .join(bins, "bin", "left")
        .select(
            "event_id",
            outcome.alias("outcome"),
            "bin",
            "card_number",
            "issuer_name",
            "card_type",
            col("active").alias("bin_active"),
        )
    )


def review_card_requests(
    requests: DataFrame,
    reviews: DataFrame,
    cards: DataFrame,
    accounts: DataFrame,
    bins: DataFrame,
) -> DataFrame:
    """Return one row per card request, with its earliest submission, latest review and ``outcome``."""
    earliest_requests = earliest_per_key(
        requests, "card_request_id", EVENT_ORDER
    ).select(
        "card_request_id",
        "account_id",
        "card_type",
        is_true(col("is_additional")).alias("is_additional"),
        col("actor").alias("requested_by"),
        col("occurred_at").alias("requested_at"),
    )
    latest_reviews = latest_per_key(reviews, "card_request_id", EVENT_ORDER).select(
        "card_request_id",
        col("actor").alias("reviewed_by"),
        col("occurred_at").alias("reviewed_at"),
        col("reason").alias("rejection_reason"),
        "bin",
        "card_number",
    )
    flagged = (
        earliest_requests.join(latest_reviews, "card_request_id", "left")
        .transform(flag_matches, cards.select("card_request_id").distinct(), "has_card")
        .transform(flag_matches, accounts.select("account_id"), "has_account")
        .transform(flag_matches, bins.select("bin", "card_type"), "has_bin")
    )
    outcome = first_matching_rule(
        ISSUED,
        ALREADY_ISSUED=col("has_card"),
        PENDING=col("reviewed_at").isNull(),
        REJECTED=col("rejection_reason").isNotNull(),
        INVALID=~col("has_account") | ~col("has_bin"),
    )
    return (
        flagged.withColumn("outcome", outcome)
        .withColumns(
            {
                name: when(col("outcome") == ISSUED, col(name))
                for name in ("bin", "card_number")
            }
        )
        .drop("has_card", "has_account", "has_bin")
    )


def build_card_request_rows(reviewed_requests: DataFrame) -> DataFrame:
    """Build ``CARD_REQUESTS`` rows, skipping requests that were already issued or lack an account or card type."""
    complete_requests = reviewed_requests.where(
        col("outcome") != "ALREADY_ISSUED"
    ).dropna(subset=["account_id", "card_type"])
    return with_defaults(
        complete_requests.fillna(SYSTEM, ["requested_by"]),
        CARD_REQUESTS,
        now=col("requested_at"),
    )


def issued_cards(
    requests: DataFrame, accounts: DataFrame, persons: DataFrame
) -> DataFrame:
    """Build ``CARDS`` rows for issued requests, which must already have a ``card_id``.

    The cardholder name is the account holder's name, falling back to the account number if the holder is unknown.
    """
    names = persons.select(
        "person_id", full_name("first_name", "first_surname").alias("holder")
    )
    holders = accounts.join(names, "person_id", "left").select(
        "account_id", coalesce("holder", "account_number").alias("cardholder_name")
    )
    expiry = add_months(truncate_to_day("reviewed_at"), CARD_VALIDITY_MONTHS)
    issued = (
        requests.where(col("outcome") == ISSUED)
        .transform(join_skewed, holders, "account_id")
        .withColumns(
            {
                "expiry_month": format_string("%02d", month(expiry)),
                "expiry_year": format_string("%04d", year(expiry)),
                "created_by": coalesce("reviewed_by", lit(SYSTEM)),
            }
        )
    )
    return with_defaults(issued, CARDS, now=col("reviewed_at"))


class BlockChanges(NamedTuple):
    """The blocks that were opened or lifted, and every event with its ``refusal`` reason (null if applied)."""

    blocks: DataFrame
    events: DataFrame


def block_events(events: DataFrame) -> DataFrame:
    """Return deduplicated block and unblock events."""
    return get_events_by_type(events.select(*_BLOCK_EVENT), _OPEN, _LIFT)


def roll_back_blocks(blocks: DataFrame, validated_events: DataFrame) -> DataFrame:
    """Roll back applied events: remove the blocks they opened and reactivate the blocks they lifted.

    Additional events can only move the effective block or unblock earlier, so a full replay loses neither.
    """
    applied_by_block = validated_events.where(col("refusal").isNull()).groupBy(
        "block_id"
    )
    flagged = blocks.join(
        applied_by_block.agg(bool_or(col("event_type") == _OPEN).alias("was_opened")),
        "block_id",
        "left",
    )
    was_active = col("active") | col("was_opened").isNotNull()
    return (
        flagged.where(~is_true(col("was_opened")))
        .withColumn("active", was_active)
        .drop("was_opened")
    )


def apply_blocks(
    blocks: DataFrame, cards: DataFrame, events: DataFrame
) -> BlockChanges:
    """Apply deduplicated ``block_events`` to the blocks in event order.

    A block is opened once and lifted at most once, so only its first valid block event and the first unblock
    event while it is active matter. Both are found with a min aggregation instead of sequential processing.
    """
    validated_block_events = _validate_block_events(
        events.where(col("event_type") == _OPEN), blocks, cards
    )
    new_blocks = validated_block_events.where(col("refusal").isNull()).select(
        "block_id",
        "card_id",
        col("reason").alias("block_reason"),
        col("actor").alias("blocked_by"),
        col("occurred_at").alias("blocked_at"),
        lit(True).alias("active"),
        struct(*EVENT_ORDER).alias("opened"),
    )
    all_blocks = union_all([blocks, new_blocks])

    validated_unblock_events = _validate_unblock_events(
        events.where(col("event_type") == _LIFT), all_blocks
    )
    lifted_blocks = validated_unblock_events.where(col("refusal").isNull()).select(
        "block_id",
        col("actor").alias("unblocked_by"),
        col("occurred_at").alias("unblocked_at"),
        col("reason").alias("unblock_reason"),
    )
    changed_blocks = (
        all_blocks.drop("unblocked_by", "unblocked_at", "unblock_reason")
        .join(lifted_blocks, "block_id", "left")
        .withColumn("active", col("unblocked_at").isNull())
        .where(col("opened").isNotNull() | ~col("active"))
    )
    validated_events = union_all(
        [validated_block_events, validated_unblock_events]
    ).select(*_BLOCK_EVENT, "refusal")
    return BlockChanges(changed_blocks.select(*CARD_BLOCKS.columns), validated_events)


def _validate_block_events(
    events: DataFrame, blocks: DataFrame, cards: DataFrame
) -> DataFrame:
    rejection_reason = first_matching_rule(
        MISSING_VALUE=col("block_id").isNull()
        | col("reason").isNull()
        | col("actor").isNull(),
        UNKNOWN_CARD=~col("has_card"),
        BLOCK_EXISTS=col("is_stored"),
    )
    flagged = flag_matches(events, cards.select("card_id"), "has_card")
    flagged = flag_matches(flagged, blocks.select("block_id"), "is_stored")
    return _reject_duplicate_events(
        flagged.withColumn("refusal", rejection_reason), "BLOCK_EXISTS"
    )


def _validate_unblock_events(events: DataFrame, blocks: DataFrame) -> DataFrame:
    precedes_block = struct(*EVENT_ORDER) < col("opened")
    rejection_reason = first_matching_rule(
        UNKNOWN_BLOCK=col("active").isNull() | precedes_block, NOT_ACTIVE=~col("active")
    )
    with_block_state = join_skewed(
        events, blocks.select("block_id", "active", "opened"), "block_id", "left"
    )
    return _reject_duplicate_events(
        with_block_state.withColumn("refusal", rejection_reason), "NOT_ACTIVE"
    )


def _reject_duplicate_events(
    validated_events: DataFrame, rejection_reason: str
) -> DataFrame:
    """Accept the first valid event per block and mark later valid events with ``rejection_reason``."""
    sort_key = struct(*EVENT_ORDER)
    first_valid_events = (
        validated_events.where(col("refusal").isNull())
        .groupBy("block_id")
        .agg(F.min(sort_key).alias("first"))
    )
    final_reason = coalesce("refusal", when(sort_key != col("first"), rejection_reason))
    return materialize(
        join_skewed(
            validated_events, first_valid_events, "block_id", "left"
        ).withColumn("refusal", final_reason)
    )
