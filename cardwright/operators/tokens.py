"""Idempotency tokens that let a terminal retry a payment without charging the customer twice."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    regexp_replace,
    sha2,
    struct,
    when,
)

from cardwright.functions.rules import first_matching_rule, is_true, is_active
from cardwright.functions.times import interval
from cardwright.operators.feeds import REQUEST_ORDER
from cardwright.plans.basics import join_skewed, latest_per_key
from cardwright.session import secret_literal

TOKEN_LIFETIME = timedelta(minutes=10)
RESULT_COLUMNS = [
    "result_approved",
    "result_code",
    "result_reason",
    "result_transaction_id",
]

# Maps each decision column to the name it is stored under in RESULT_COLUMNS.
_ANSWER = dict(zip(["approved", "code", "reason", "transaction_id"], RESULT_COLUMNS))

ERROR = "ERROR"
REPLAY = "REPLAY"
DECIDED = "DECIDED"


def issue_tokens(requests: DataFrame, cards: DataFrame, secret: str) -> DataFrame:
    """Issue a token for each request on an active card, bound to the request's amount if it has one.

    The token is a hash of ``secret`` and the request id, so it is deterministic across task retries
    but cannot be derived without the secret. Rejected requests get a ``refusal`` code.
    """
    digest = sha2(
        concat_ws(":", secret_literal(requests.sparkSession, secret), "request_id"), 256
    )
    token_uuid = regexp_replace(
        digest, "(.{8})(.{4})(.{3})(.{3})(.{12}).*", "$1-$2-4$3-a$4-$5"
    )
    refusal_code = first_matching_rule(
        UNKNOWN_CARD=col("status").isNull(), CARD_NOT_ACTIVE=~is_active()
    )
    is_issued = refusal_code.isNull()
    return requests.join(cards.select("card_id", "status"), "card_id", "left").select(
        "request_id",
        "card_id",
        "requested_at",
        is_issued.alias("issued"),
        when(is_issued, token_uuid).alias("token"),
        when(is_issued, col("amount")).alias("expected_amount"),
        when(is_issued, col("requested_at") + interval(TOKEN_LIFETIME)).alias(
            "expires_at"
        ),
        refusal_code.alias("refusal"),
    )


def validate_tokens(requests: DataFrame, tokens: DataFrame) -> DataFrame:
    """Validate each request's token independently, returning any ``error_code`` or stored result to replay."""
    is_valid = col("error_code").isNull()
    used = col("stored.used")
    return (
        _with_stored_token(requests, tokens)
        .withColumn("error_code", _token_error(used))
        .select(
            "request_id",
            "error_code",
            when(is_valid, used).alias("is_replay"),
            *(
                when(is_valid & used, col("stored")[name]).alias(name)
                for name in RESULT_COLUMNS
            ),
        )
    )


def mark_tokens_used(tokens: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the updated tokens, marked as used with their latest result. Unknown tokens are ignored."""
    results = latest_per_key(
        updates.select("token", *REQUEST_ORDER, *RESULT_COLUMNS), "token", REQUEST_ORDER
    ).select(
        "token",
        lit(True).alias("used"),
        col("requested_at").alias("used_at"),
        *RESULT_COLUMNS,
    )
    return tokens.drop("used", "used_at", *RESULT_COLUMNS).join(results, "token")


def claim_tokens(requests: DataFrame, tokens: DataFrame) -> DataFrame:
    """Add each request's ``outcome`` (ERROR, REPLAY or DECIDED), its ``error_code`` and its ``stored`` token.

    The first valid attempt claims an unused token, regardless of the authorization decision. Claims can
    therefore be resolved before authorization, and later attempts are validated as if the token were used.
    """
    attempts = _with_stored_token(requests, tokens)
    sort_key = struct(*REQUEST_ORDER)
    claims = (
        attempts.where(~col("stored.used") & _token_error(lit(False)).isNull())
        .groupBy("token")
        .agg(F.min(sort_key).alias("claim"))
    )
    used = col("stored.used") | is_true(sort_key > col("claim"))
    return (
        join_skewed(attempts, claims, "token", "left")
        .withColumn("error_code", _token_error(used))
        .withColumn(
            "outcome",
            when(col("error_code").isNotNull(), ERROR)
            .when(used, REPLAY)
            .otherwise(DECIDED),
        )
        .drop("claim")
    )


def build_used_token_rows(decisions: DataFrame) -> DataFrame:
    """Build the updated rows for tokens claimed by decided requests."""
    return decisions.select(
        "token",
        *(
            f"stored.{name}"
            for name in ("card_id", "expected_amount", "requested_at", "expires_at")
        ),
        lit(True).alias("used"),
        col("requested_at").alias("used_at"),
        *(col(name).alias(result_col) for name, result_col in _ANSWER.items()),
    )


def build_responses(attempts: DataFrame, decisions: DataFrame) -> DataFrame:
    """Build each attempt's response from its error, its token's decision in this batch, or the stored result."""
    batch_results = decisions.select("token", struct(*_ANSWER).alias("decided"))
    stored_result = struct(
        *(col("stored")[result_col].alias(name) for name, result_col in _ANSWER.items())
    )
    return (
        attempts.join(batch_results, "token", "left")
        .withColumn(
            "answer", when(col("outcome") != ERROR, coalesce("decided", stored_result))
        )
        .select(
            "request_id",
            "requested_at",
            "token",
            "outcome",
            "answer.approved",
            coalesce("error_code", "answer.code").alias("code"),
            "answer.reason",
            "answer.transaction_id",
        )
    )


def _with_stored_token(requests: DataFrame, tokens: DataFrame) -> DataFrame:
    stored_tokens = tokens.select(
        "token", struct(*tokens.drop("token").columns).alias("stored")
    )
    return join_skewed(requests, stored_tokens, "token", "left")


def _token_error(used: Column) -> Column:
    """Return the error code, or null if valid. A null card or amount passes its check, and used tokens never expire."""
    return first_matching_rule(
        INVALID_TOKEN=col("stored").isNull(),
        TOKEN_MISMATCH=col("stored.card_id") != col("card_id"),
        TOKEN_EXPIRED=~used & (col("stored.expires_at") < col("requested_at")),
        AMOUNT_MISMATCH=col("stored.expected_amount") != col("amount"),
    )
