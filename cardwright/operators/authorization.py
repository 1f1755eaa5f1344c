"""Approve or decline payment requests and build ledger rows for the approvals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from cardwright.functions.money import cents, signed_amount
from cardwright.functions.rules import (
    any_true,
    first_matching_rule,
    is_true,
    is_active,
    is_type,
    look_up,
)
from cardwright.functions.times import epoch_micros, start_of_day
from cardwright.model.codes import CREDIT, PURCHASE
from cardwright.model.schema import TOTAL
from cardwright.model.tables import LEDGER
from cardwright.operators.constraints import violates_constraints, with_defaults
from cardwright.operators.duplicates import TWIN_KEY, flag_duplicates
from cardwright.operators.sequencing import decide_in_order
from cardwright.plans.basics import flag_matches, join_skewed, materialize_with_metrics

APPROVED = "APPROVED"

# Maps each decision code to the reason shown on the terminal. The card's status is appended for CARD_INACT.
REASONS = {
    "CARD_NF": "Card not found",
    "CARD_INACT": "Card is not active: ",
    "CARD_BLK": "Card is currently blocked",
    "INSUF_LIM": "Insufficient credit limit",
    "DUPLICATE": "Duplicate transaction detected",
    "BAD_INPUT": "Invalid input",
    APPROVED: "Transaction authorized successfully",
}

# Request columns copied to the ledger row, in addition to the card id and timestamp.
POSTED_COLUMNS = [
    "transaction_type",
    "origin",
    "amount",
    "merchant_name",
    "authorization_code",
    "raw_payload",
]


def build_card_context(
    cards: DataFrame, bins: DataFrame, blocks: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return one row per card with a matching BIN and account, including all columns of ``accounts``.

    Pre-joining the small tables means the requests, which are skewed by card, need only one join.
    The card type (credit or debit) comes from the BIN, not from the account.
    """
    enriched_cards = (
        cards.select("card_id", "account_id", "bin", col("status").alias("card_status"))
        .join(bins.select("bin", "card_type", col("active").alias("bin_active")), "bin")
        .transform(join_skewed, accounts, "account_id")
    )
    return flag_matches(
        enriched_cards.drop("bin"),
        blocks.where("active").select("card_id").distinct(),
        "blocked",
    )


def select_credit_terms(balances: DataFrame) -> DataFrame:
    """Select the account columns needed for authorization."""
    return balances.select(
        "account_id", "currency", "credit_limit", "cutoff_date", "current_balance"
    )


def check_card_eligibility(requests: DataFrame, card_context: DataFrame) -> DataFrame:
    """Join the card context and add a ``card_refusal`` decline code for unknown, inactive or blocked cards."""
    decline_code = first_matching_rule(
        CARD_NF=col("account_id").isNull(),
        CARD_INACT=~is_active("card_status"),
        CARD_BLK=col("blocked"),
    )
    return join_skewed(requests, card_context, "card_id", "left").withColumn(
        "card_refusal", decline_code
    )


def exceeds_limit() -> Column:
    """Check whether the amount would take the balance above the credit limit. Reaching it exactly is allowed."""
    return col("current_balance") + col("amount") > col("credit_limit")


def check_credit_limit(requests: DataFrame) -> DataFrame:
    """Add ``over_limit`` to requests that are already joined to their card context."""
    return requests.withColumn(
        "over_limit", is_true(_is_subject_to_limit() & exceeds_limit())
    )


def authorize_independent(
    requests: DataFrame, card_context: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Add ``approved``, ``code`` and ``reason``, evaluating each request independently against an unchanged ledger."""
    return _add_decision_columns(
        check_credit_limit(_run_independent_checks(requests, card_context, ledger))
    )


def authorize_sequential(
    requests: DataFrame, card_context: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Add ``approved``, ``code`` and ``reason`` as if the requests had been processed sequentially.

    Each approval consumes credit and opens a duplicate detection window for later requests. Declines have no effect.
    """
    prechecked, n_requests = materialize_with_metrics(
        _run_independent_checks(requests, card_context, ledger), count("*")
    )
    has_dedup_key = ~any_true(col(name).isNull() for name in TWIN_KEY)
    remaining_credit = col("credit_limit") - col("current_balance") - col("amount")
    eligible_requests = prechecked.where(col("card_refusal").isNull()).select(
        "account_id",
        "request_id",
        epoch_micros("requested_at").alias("at"),
        when(_is_subject_to_limit(), cents(remaining_credit)).alias("ceiling"),
        coalesce(when(_is_after_cutoff(), cents(signed_amount())), lit(0)).alias(
            "spends"
        ),
        when(has_dedup_key, unhex(sha2(to_json(struct(*TWIN_KEY)), 256))).alias("twin"),
        (col("is_duplicate") | col("bad_input")).alias("vetoed"),
    )
    checked = prechecked.join(
        decide_in_order(eligible_requests, n_requests), "request_id", "left"
    )
    return _add_decision_columns(
        checked.withColumn("is_duplicate", col("is_duplicate") | col("repeats"))
    )


def post_approved(decisions: DataFrame) -> DataFrame:
    """Build ledger rows for the approved decisions, which must already have a ``transaction_id``."""
    approved = decisions.where("approved").select(
        "transaction_id",
        "card_id",
        "account_id",
        "currency",
        *POSTED_COLUMNS,
        "requested_at",
    )
    return with_defaults(approved, LEDGER, now=col("requested_at"))


def get_updated_credit_terms(decisions: DataFrame) -> DataFrame:
    """Return updated credit terms for the accounts whose balances are affected by the decisions."""
    return select_credit_terms(
        decisions.where(col("approved") & _is_after_cutoff())
        .groupBy(*select_credit_terms(decisions).columns)
        .agg(F.sum(signed_amount()).alias("spent"))
        .withColumn(
            "current_balance", (col("current_balance") + col("spent")).cast(TOTAL)
        )
    )


def _is_after_cutoff() -> Column:
    """Check whether a request is after the statement cutoff. Postings in a closed period don't affect the balance."""
    return col("requested_at") > start_of_day("cutoff_date")


def _is_subject_to_limit() -> Column:
    """Check whether the credit limit applies. It covers only credit card purchases, not cash withdrawals."""
    return (col("card_type") == CREDIT) & is_type(PURCHASE)


def _run_independent_checks(
    requests: DataFrame, card_context: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Run the checks that don't depend on other requests."""
    checked = requests.withColumn(
        "bad_input", violates_constraints(LEDGER, POSTED_COLUMNS)
    )
    return flag_duplicates(check_card_eligibility(checked, card_context), ledger)


def _add_decision_columns(checked: DataFrame) -> DataFrame:
    request_check_code = first_matching_rule(
        APPROVED,
        INSUF_LIM=col("over_limit"),
        DUPLICATE=col("is_duplicate"),
        BAD_INPUT=col("bad_input"),
    )
    code = col("code")
    reason_suffix = when(code == "CARD_INACT", col("card_status")).otherwise("")
    return checked.withColumn(
        "code", coalesce("card_refusal", request_check_code)
    ).withColumns(
        {
            "approved": code == APPROVED,
            "reason": concat(look_up(REASONS, code), reason_suffix),
        }
    )
