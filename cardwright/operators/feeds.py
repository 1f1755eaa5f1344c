"""Filter request and event feeds by type and deduplicate redelivered rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from cardwright.model.codes import ORIGINS

AUTH_CALL = "AUTH"
TOKEN_CALL = "TOKEN"
MARK_CALL = "MARK"

# The order in which requests and back-office events take effect.
REQUEST_ORDER = ("requested_at", "request_id")
EVENT_ORDER = ("occurred_at", "event_id")


def get_requests_by_call_type(requests: DataFrame, call_type: str) -> DataFrame:
    """Return deduplicated terminal requests of the given call type."""
    return requests.where(col("call_type") == call_type).dropDuplicates(["request_id"])


def get_payment_requests(requests: DataFrame) -> DataFrame:
    """Return deduplicated payment authorization requests, with only the columns that an AUTH call populates."""
    payment_cols = [
        "amount",
        "transaction_type",
        "origin",
        "merchant_name",
        "authorization_code",
        "raw_payload",
    ]
    return get_requests_by_call_type(requests, AUTH_CALL).select(
        "request_id", "requested_at", "token", "card_id", *payment_cols
    )


def get_events_by_type(events: DataFrame, *event_types: str) -> DataFrame:
    """Return deduplicated back-office events of the given types."""
    return events.where(col("event_type").isin(*event_types)).dropDuplicates(
        ["event_id"]
    )


def channel() -> Column:
    """Return the request's origin, mapping null and unknown values to OTHER."""
    return when(col("origin").isin(ORIGINS), col("origin")).otherwise("OTHER")
