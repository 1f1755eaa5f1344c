"""Payment processing reports: decline rates, retries, authorization control gaps and token reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    min_by,
    struct,
    when,
)

from cardwright.functions.money import sum_positive
from cardwright.functions.payloads import (
    TERMINAL_FIELDS,
    object_fields,
    extract_terminal_id,
)
from cardwright.functions.rules import (
    explode_matching_rules,
    is_true,
    is_active,
    is_type,
)
from cardwright.model.codes import CREDIT, WITHDRAWAL
from cardwright.operators.authorization import exceeds_limit
from cardwright.operators.feeds import REQUEST_ORDER, channel
from cardwright.plans.basics import join_skewed
from cardwright.plans.prefilters import build_prefilter


def decline_rates(decisions: DataFrame) -> DataFrame:
    """Return the request count, total amount and share of each decision code, per day and channel."""
    day_channel_window = Window.partitionBy("request_date", "channel")
    return (
        decisions.groupBy(
            col("requested_at").cast("date").alias("request_date"),
            channel().alias("channel"),
            "code",
        )
        .agg(count("*").alias("request_count"), sum_positive().alias("amount_total"))
        .withColumn(
            "code_share",
            col("request_count") / F.sum("request_count").over(day_channel_window),
        )
    )


def find_authorization_control_gaps(
    decisions: DataFrame, cards: DataFrame, accounts: DataFrame, persons: DataFrame
) -> DataFrame:
    """Check approved payments against rules that authorization doesn't enforce, returning one row per violation."""
    holders = accounts.select(
        "account_id", "person_id", col("status").alias("account_status")
    ).join(
        persons.select("person_id", col("status").alias("holder_status")),
        "person_id",
        "left",
    )
    card_details = cards.select(
        "card_id", "account_id", "expiry_month", "expiry_year"
    ).join(holders, "account_id")
    month = col("expiry_month")
    year = col("expiry_year")
    is_valid_expiry = month.rlike(r"\A(0[1-9]|1[0-2])\z") & year.rlike(r"\A[0-9]{4}\z")
    months_past_expiry = (
        (F.year("requested_at") - year.try_cast("int")) * 12
        + F.month("requested_at")
        - month.try_cast("int")
    )
    gap = explode_matching_rules(
        CARD_EXPIRED=when(is_valid_expiry, months_past_expiry > 0),
        EXPIRY_UNREADABLE=~is_valid_expiry,
        ACCOUNT_INACTIVE=~is_active("account_status"),
        HOLDER_INACTIVE=~is_true(is_active("holder_status")),
        BIN_INACTIVE=~col("bin_active"),
        CASH_OVER_LIMIT=is_type(WITHDRAWAL)
        & (col("card_type") == CREDIT)
        & exceeds_limit(),
    )
    approved = decisions.where("approved").transform(
        join_skewed, card_details.drop("account_id"), "card_id"
    )
    return approved.select("request_id", gap.alias("gap"), "card_id", "amount")


def terminal_retry_report(requests: DataFrame) -> DataFrame:
    """Return the counts of payments, retries and changed retries, and the longest retry span, per terminal.

    A token's first request is the original payment and determines the terminal. Grouping by token, card and amount
    avoids a join: every group except the first request's contains retries with a changed card or amount.
    """
    sort_key = struct(*REQUEST_ORDER)
    variants = (
        requests.where(col("token").isNotNull())
        .groupBy("token", "card_id", "amount")
        .agg(
            count("*").alias("attempts"),
            F.min(sort_key).alias("first"),
            min_by("raw_payload", sort_key).alias("raw_payload"),
            F.max("requested_at").alias("last_at"),
        )
    )
    payments = variants.groupBy("token").agg(
        min_by("raw_payload", "first").alias("raw_payload"),
        (F.sum("attempts") - 1).alias("retries"),
        (F.sum("attempts") - min_by("attempts", "first")).alias("changed"),
        (F.max("last_at") - F.min("first.requested_at")).cast("long").alias("seconds"),
    )
    has_retries = col("retries") > 0
    return (
        payments.withColumn(
            "fields", object_fields(col("raw_payload"), TERMINAL_FIELDS)
        )
        .groupBy(
            coalesce(extract_terminal_id(col("fields")), lit("UNKNOWN")).alias(
                "terminal"
            )
        )
        .agg(
            count("*").alias("payment_count"),
            count_if(has_retries).alias("retried_count"),
            F.sum("retries").alias("retry_count"),
            F.sum("changed").alias("changed_count"),
            F.max(when(has_retries, col("seconds"))).alias("longest_retry_seconds"),
        )
    )


def reconcile_tokens_with_ledger(tokens: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return one row per discrepancy between a used token and its ledger posting."""
    join_key = "result_transaction_id"
    used_tokens = tokens.where("used")
    postings = (
        ledger.transform(
            build_prefilter(used_tokens.select(col(join_key).alias("transaction_id")))
        )
        .select(
            col("transaction_id").alias(join_key),
            struct("card_id", "amount").alias("posting"),
        )
        .join(
            used_tokens.groupBy(join_key).agg(count("*").alias("claimants")), join_key
        )
    )
    is_approved = is_true(col("result_approved"))
    is_posted = col("posting").isNotNull()
    finding = explode_matching_rules(
        NO_POSTING=is_approved & ~is_posted,
        POSTED_NOT_APPROVED=is_posted & ~is_approved,
        CARD_DIFFERS=col("posting.card_id") != col("card_id"),
        AMOUNT_DIFFERS=col("posting.amount") != col("expected_amount"),
        SHARED_POSTING=col("claimants") > 1,
    )
    return join_skewed(used_tokens, postings, join_key, "left").select(
        "token", finding.alias("finding"), "card_id", join_key
    )
