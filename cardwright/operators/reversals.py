"""Transaction reversals. A charge is reversed by a linked REV row for the same amount, never updated in place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from cardwright.functions.rules import (
    explode_matching_rules,
    first_matching_rule,
    is_active,
    is_debit,
    is_type,
)
from cardwright.model.codes import REVERSAL
from cardwright.model.tables import LEDGER
from cardwright.operators.constraints import with_defaults
from cardwright.operators.feeds import EVENT_ORDER, get_events_by_type
from cardwright.plans.basics import flag_matches, join_skewed, materialize
from cardwright.plans.prefilters import build_prefilter

REVERSED = "REVERSED"
ORIGINAL_ID_COLUMN = "original_transaction_id"

# Columns copied from the original transaction to its reversal, so that the two net to zero in reports.
_INHERITED_COLUMNS = [
    "card_id",
    "account_id",
    "origin",
    "amount",
    "currency",
    "merchant_name",
    "merchant_category",
]


def get_reversal_requests(events: DataFrame) -> DataFrame:
    """Return the deduplicated reversal request events."""
    return get_events_by_type(events, "TRANSACTION_REVERSE").select(
        *EVENT_ORDER, "actor", "reason", "transaction_id"
    )


def validate_reversals(requests: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return each request with its ``outcome`` and, if REVERSED, the columns inherited from the original transaction."""
    prefilter = build_prefilter(requests.select("transaction_id"))
    originals = prefilter(ledger).select(
        "transaction_id",
        *_INHERITED_COLUMNS,
        (is_debit() & is_active()).alias("reversible"),
    )
    reversed_ids = prefilter(
        ledger.select(col(ORIGINAL_ID_COLUMN).alias("transaction_id"))
    ).distinct()
    is_incomplete = col("reason").isNull() | col("actor").isNull()
    sort_key = struct(*EVENT_ORDER)
    first_requests = (
        requests.where(~is_incomplete)
        .groupBy("transaction_id")
        .agg(F.min(sort_key).alias("first"))
    )
    outcome = first_matching_rule(
        REVERSED,
        NOT_FOUND=col("reversible").isNull(),
        BAD_INPUT=is_incomplete,
        NOT_REVERSIBLE=~col("reversible"),
        ALREADY_REVERSED=col("is_linked") | (sort_key > col("first")),
    )
    return (
        join_skewed(requests, originals, "transaction_id", "left")
        .transform(join_skewed, first_requests, "transaction_id", "left")
        .transform(flag_matches, reversed_ids, "is_linked")
        .withColumnRenamed("transaction_id", ORIGINAL_ID_COLUMN)
        .withColumn("outcome", outcome)
        .withColumns(
            {name: when(is_granted(), col(name)) for name in _INHERITED_COLUMNS}
        )
        .drop("reversible", "first", "is_linked")
    )


def is_granted() -> Column:
    return col("outcome") == REVERSED


def build_reversal_rows(decisions: DataFrame) -> DataFrame:
    """Build ledger rows for the granted requests, which must already have their new ``transaction_id``."""
    granted = decisions.where(is_granted()).withColumns(
        {
            "transaction_type": lit(REVERSAL),
            "created_by": col("actor"),
            "reversal_reason": col("reason"),
        }
    )
    return with_defaults(granted, LEDGER, now=col("occurred_at"))


def build_reversal_links(decisions: DataFrame) -> DataFrame:
    """Link each granted request's original transaction to its reversal, with the actor, timestamp and reason."""
    return decisions.where(is_granted()).select(
        "event_id",
        ORIGINAL_ID_COLUMN,
        col("transaction_id").alias("reversal_transaction_id"),
        "reason",
        col("actor").alias("reversed_by"),
        col("occurred_at").alias("reversed_at"),
    )


def get_rejected_reversals(decisions: DataFrame) -> DataFrame:
    return decisions.where(~is_granted()).select(
        "event_id", "occurred_at", "actor", ORIGINAL_ID_COLUMN, "reason", "outcome"
    )


def audit_reversal_integrity(ledger: DataFrame) -> DataFrame:
    """Check that each active reversal has a consistent original transaction, returning one row per violation."""
    compared_columns = ["card_id", "account_id", "amount", "currency", "created_at"]
    reversals = materialize(
        ledger.where(is_type(REVERSAL) & is_active()).select(
            "transaction_id", ORIGINAL_ID_COLUMN, *compared_columns
        )
    )
    originals = ledger.transform(
        build_prefilter(
            reversals.select(col(ORIGINAL_ID_COLUMN).alias("transaction_id"))
        )
    ).select(
        col("transaction_id").alias(ORIGINAL_ID_COLUMN),
        struct(*compared_columns, (is_debit() & is_active()).alias("reversible")).alias(
            "original"
        ),
    )
    sort_key = struct("created_at", "transaction_id")
    original = col("original")
    first_reversals = reversals.groupBy(ORIGINAL_ID_COLUMN).agg(
        F.min(sort_key).alias("first")
    )

    def either_differs(col_a: str, col_b: str) -> Column:
        return (col(col_a) != original[col_a]) | (col(col_b) != original[col_b])

    finding = explode_matching_rules(
        UNLINKED=col(ORIGINAL_ID_COLUMN).isNull(),
        ORIGINAL_MISSING=col(ORIGINAL_ID_COLUMN).isNotNull() & original.isNull(),
        NOT_REVERSIBLE=~original["reversible"],
        AMOUNT_DIFFERS=either_differs("amount", "currency"),
        OWNER_DIFFERS=either_differs("card_id", "account_id"),
        BEFORE_ORIGINAL=col("created_at") < original["created_at"],
        REPEATED=sort_key > col("first"),
    )
    return join_skewed(
        reversals,
        originals.join(first_reversals, ORIGINAL_ID_COLUMN),
        ORIGINAL_ID_COLUMN,
        "left",
    ).select("transaction_id", finding.alias("finding"), ORIGINAL_ID_COLUMN, "amount")
