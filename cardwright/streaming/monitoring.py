"""Terminal monitoring streams: request volume, per-card bursts and abandoned tokens."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date, timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lit,
    timestamp_micros,
    unix_micros,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from cardwright.functions.money import sum_positive
from cardwright.functions.times import (
    MICROSECOND,
    date_from_epoch_micros,
    epoch_micros,
    from_epoch_micros,
)
from cardwright.operators.feeds import AUTH_CALL, channel, get_payment_requests
from cardwright.operators.sessions import (
    SESSION_KEY,
    extend_sessions,
    compute_session_metrics,
)
from cardwright.plans.basics import join_skewed, materialize, union_all
from cardwright.plans.prefilters import build_prefilter
from cardwright.sources.partitions import get_day_range
from cardwright.sources.warehouse import Batch, Warehouse
from cardwright.streaming.runner import start_stream

REQUEST_WINDOWS = "request_windows"
WINDOW_LENGTH = "10 minutes"
WINDOW_SLIDE = "5 minutes"

SESSION_REQUESTS = "session_requests"
CARD_SESSIONS = "card_sessions"
CARD_BURSTS = "card_bursts"
MIN_BURST_REQUESTS = 5

ABANDONED_TOKENS = "abandoned_tokens"
WITHDRAWN_REPORTS = "withdrawn_token_reports"
WATCHED_TOKENS = "watched_tokens"
TOKEN_ATTEMPTS = "token_attempts"
DEFAULT_WATERMARK_DELAY = timedelta(days=2)

# Progress key for the watermark, in epoch microseconds. Tokens that expired before it have been evaluated.
_EVALUATED_UNTIL_KEY = "abandoned_tokens.judged_until"
_BEFORE_ALL_TIME = -(2**63)
_AFTER_ALL_TIME = 2**63 - 1


def stream_request_windows(
    warehouse: Warehouse, requests: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Count distinct payment requests per channel in sliding windows, and upsert the windows that change.

    There is no watermark, so late requests are never dropped and Spark's state store retains every id.
    """
    # Windows need a timezone-aware timestamp. Converting via the epoch avoids depending on the session time zone.
    payments = requests.where(col("call_type") == AUTH_CALL).select(
        "request_id",
        "origin",
        "token",
        "amount",
        timestamp_micros(epoch_micros("requested_at")).alias("event_time"),
    )
    metrics = {
        "request_count": count("*"),
        "tokenless_count": count_if(col("token").isNull()),
        "amount_total": sum_positive(),
    }
    windows = (
        deduplicate_within_arrow_batches(payments, "request_id")
        .dropDuplicates(["request_id", "event_time"])
        .groupBy(
            window("event_time", WINDOW_LENGTH, WINDOW_SLIDE),
            channel().alias("channel"),
        )
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .select(
            from_epoch_micros(unix_micros("window.start")).alias("window_start"),
            "channel",
            *metrics,
        )
    )

    def process_batch(batch: Batch, batch_df: DataFrame) -> None:
        batch.merge(REQUEST_WINDOWS, batch_df, key=["window_start", "channel"])

    return start_stream(
        "stream_request_windows",
        warehouse,
        windows,
        process_batch,
        every,
        output_mode="update",
    )


def deduplicate_within_arrow_batches(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per ``key`` within each Arrow batch, without a shuffle.

    Streaming ``dropDuplicates`` has no partial aggregation, so it would send all copies of a redelivered row to one task.
    """

    # A nested function is pickled by value, so executors don't need this package installed.
    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoded_keys = (
                batch[key].dictionary_encode(null_encoding="encode").indices.to_numpy()
            )
            yield batch.take(np.unique(encoded_keys, return_index=True)[1])

    return df.mapInArrow(deduplicate, df.schema)


def stream_card_bursts(
    warehouse: Warehouse, requests: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain a table of sessions with many requests on one card, a sign of card testing or a retry storm.

    A burst is reported as soon as it reaches the threshold, and a late request can still merge two sessions. Spark's
    session windows only emit once a watermark has closed them, so session state is stored in a table instead.
    """

    def process_batch(batch: Batch, batch_df: DataFrame) -> None:
        tables = batch.tables
        attempts = get_payment_requests(batch_df).select(
            "request_id", "requested_at", "card_id", "token", "amount"
        )
        new_requests = materialize(
            tables.unseen(
                attempts.dropna(subset="card_id"), "request_id", SESSION_REQUESTS
            )
        )
        card_filter = build_prefilter(new_requests.select("card_id"))
        existing_sessions = (
            card_filter(tables.read(CARD_SESSIONS))
            if tables.has(CARD_SESSIONS)
            else None
        )
        session_changes = materialize(extend_sessions(new_requests, existing_sessions))
        updated_sessions = session_changes.where(~col("absorbed"))
        session_requests = new_requests
        if tables.has(SESSION_REQUESTS):
            time_bounds = updated_sessions.select(
                explode(array("first_at", "last_at")).alias("end")
            )
            session_requests = new_requests.unionByName(
                card_filter(
                    tables.read(SESSION_REQUESTS, get_day_range(time_bounds, "end"))
                )
            )
        bursts = compute_session_metrics(updated_sessions, session_requests).where(
            col("request_count") >= MIN_BURST_REQUESTS
        )

        batch.append(SESSION_REQUESTS, new_requests, dated_by="requested_at")
        batch.merge(CARD_SESSIONS, session_changes, SESSION_KEY, deleted="absorbed")
        burst_changes = union_all(
            [
                bursts.withColumn("absorbed", lit(False)),
                session_changes.where("absorbed"),
            ]
        )
        batch.merge(CARD_BURSTS, burst_changes, SESSION_KEY, deleted="absorbed")

    return start_stream("stream_card_bursts", warehouse, requests, process_batch, every)


def stream_abandoned_tokens(
    warehouse: Warehouse,
    tokens: DataFrame,
    requests: DataFrame,
    every: str | None = None,
    delay: timedelta = DEFAULT_WATERMARK_DELAY,
) -> StreamingQuery:
    """Report unused tokens that expired without a payment attempt.

    Either feed may lag the other. A token is evaluated once the request feed is ``delay`` past its expiry. All attempts
    are retained, and a late-arriving one retracts the report and logs the retraction in ``withdrawn_token_reports``.
    ``delay`` therefore trades reporting latency against retractions, and never changes the final result.
    """
    unused_tokens = tokens.where(~col("used")).select(
        "token", "card_id", "expected_amount", "requested_at", "expires_at"
    )
    calls = requests.select(
        "token", "call_type", col("requested_at").alias("called_at")
    )

    def process_batch(batch: Batch, batch_df: DataFrame) -> None:
        new_tokens = batch_df.dropna(subset="expires_at").select(*unused_tokens.columns)
        attempts = (
            batch_df.where(col("call_type") == AUTH_CALL)
            .select("token", "called_at")
            .dropna()
        )
        first_call_at, last_call_at = batch_df.agg(
            F.min(epoch_micros("called_at")), F.max(epoch_micros("called_at"))
        ).first()
        watermark = batch.progress.get(_EVALUATED_UNTIL_KEY, _BEFORE_ALL_TIME)
        if first_call_at is not None:
            if first_call_at < watermark:
                _withdraw_reports(
                    batch, attempts, date_from_epoch_micros(first_call_at)
                )
            watermark = max(watermark, last_call_at - delay // MICROSECOND)
        _report_abandoned_tokens(batch, watermark, new_tokens, attempts)
        batch.append(
            WATCHED_TOKENS,
            new_tokens.where(epoch_micros("expires_at") >= watermark),
            dated_by="expires_at",
        )
        batch.append(TOKEN_ATTEMPTS, attempts, dated_by="called_at")

    return start_stream(
        "stream_abandoned_tokens",
        warehouse,
        union_all([unused_tokens, calls]),
        process_batch,
        every,
    )


def expire_waiting_tokens(warehouse: Warehouse) -> None:
    """Evaluate all pending tokens. Call this only after both feeds have ended permanently."""
    with warehouse.batch("expire_waiting_tokens") as batch:
        empty_dfs = (
            batch.tables.read(name).limit(0)
            for name in (WATCHED_TOKENS, TOKEN_ATTEMPTS)
        )
        _report_abandoned_tokens(batch, _AFTER_ALL_TIME, *empty_dfs)


def _report_abandoned_tokens(
    batch: Batch, watermark: int, new_tokens: DataFrame, new_attempts: DataFrame
) -> None:
    """Report pending tokens that expired before ``watermark`` with no attempt, reading only their date partitions."""
    tables = batch.tables
    expiry = epoch_micros("expires_at")
    prev_watermark = batch.progress.get(_EVALUATED_UNTIL_KEY, _BEFORE_ALL_TIME)
    expired = new_tokens.where(expiry < watermark)
    attempts = new_attempts
    if tables.has(WATCHED_TOKENS):
        pending = tables.read(
            WATCHED_TOKENS,
            (date_from_epoch_micros(prev_watermark), date_from_epoch_micros(watermark)),
        )
        expired = materialize(
            expired.unionByName(
                pending.where((expiry >= prev_watermark) & (expiry < watermark))
            )
        )
        time_bounds = expired.select(
            explode(array("requested_at", "expires_at")).alias("end")
        )
        previous_attempts = tables.read(
            TOKEN_ATTEMPTS, get_day_range(time_bounds, "end")
        ).transform(build_prefilter(expired.select("token")))
        attempts = attempts.unionByName(previous_attempts)
    batch.append(
        ABANDONED_TOKENS,
        expired.join(_find_presented_tokens(expired, attempts), "token", "left_anti"),
        dated_by="expires_at",
    )
    batch.progress[_EVALUATED_UNTIL_KEY] = watermark


def _withdraw_reports(batch: Batch, attempts: DataFrame, start_date: date) -> None:
    reports = batch.tables.read(ABANDONED_TOKENS, (start_date, None)).transform(
        build_prefilter(attempts.select("token"))
    )
    false_positives = materialize(
        reports.join(_find_presented_tokens(reports, attempts), "token")
    )
    if not false_positives.isEmpty():
        batch.merge(
            ABANDONED_TOKENS,
            false_positives.select(*reports.columns, lit(True).alias("gone")),
            ["token"],
            "gone",
        )
        batch.append(WITHDRAWN_REPORTS, false_positives)


def _find_presented_tokens(tokens: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return ``(token, presented_at)`` for each token's first attempt within its validity period."""
    is_token_valid = col("called_at").between(col("requested_at"), col("expires_at"))
    matched_attempts = join_skewed(attempts, tokens, "token").where(is_token_valid)
    return matched_attempts.groupBy("token").agg(
        F.min("called_at").alias("presented_at")
    )
