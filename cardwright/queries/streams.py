"""Queries that replay stored feeds through each streaming job in micro-batches and return its output."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from cardwright.functions.times import epoch_micros
from cardwright.jobs.payments import DECISIONS, RESPONSES
from cardwright.model.entities import ENTITIES, Entity
from cardwright.model.schema import Table
from cardwright.model.tables import (
    INTAKE_LINES,
    LEDGER,
    OFFICE_EVENTS,
    TERMINAL_REQUESTS,
    TOKENS,
)
from cardwright.plans.basics import union_all
from cardwright.queries.balances import ACTIVITY_SINCE_CUTOFF_SQL, REALTIME_BALANCE_SQL
from cardwright.queries.common import CHANNEL_SQL, SUMMARY_COLUMNS, PAYMENT_REQUESTS_SQL
from cardwright.queries.disputes import TWIN_PAIRS_SQL
from cardwright.queries.history import before_images_sql
from cardwright.queries.loading import JUDGED_LINES_SQL
from cardwright.sources.warehouse import Warehouse, create_scratch_warehouse
from cardwright.streaming import history, ledger, monitoring, payments
from cardwright.streaming.replay import ReplaySource, replay


def stream_authorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return authorization decisions for streamed payment requests, maintaining balances across micro-batches."""
    warehouse = _replay_stream(
        spark,
        data_dir,
        payments.stream_authorize,
        (TERMINAL_REQUESTS, epoch_micros("requested_at")),
    )
    return warehouse.read(DECISIONS).select("request_id", "approved", "code")


def stream_idempotent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the idempotent payment protocol's responses to streamed requests."""
    warehouse = _replay_stream(
        spark,
        data_dir,
        payments.stream_idempotent,
        (TERMINAL_REQUESTS, epoch_micros("requested_at")),
    )
    return warehouse.read(RESPONSES).drop("requested_at", "reason")


def stream_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's balance, updated incrementally as the ledger is streamed in posting order."""
    warehouse = _replay_stream(
        spark, data_dir, ledger.stream_balance, (LEDGER, col(LEDGER.key))
    )
    return warehouse.read(ledger.STREAMED_BALANCES.name).drop("cutoff_date")


STREAM_BALANCE_SQL = f"""
SELECT account_id, coalesce(row_count, 0) AS row_count, current_balance
FROM ({REALTIME_BALANCE_SQL}) LEFT JOIN ({ACTIVITY_SINCE_CUTOFF_SQL}) USING (account_id)"""


def stream_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per before-image logged from the change event stream."""
    tables = _replay_stream(
        spark,
        data_dir,
        history.stream_history,
        (OFFICE_EVENTS, epoch_micros("occurred_at")),
    ).tables()
    return union_all(
        tables.read(entity.history).selectExpr(*_before_image_exprs(entity))
        for entity in ENTITIES
    )


def _before_image_exprs(entity: Entity) -> list[str]:
    name_expr, amount_expr = SUMMARY_COLUMNS[entity.name]
    return [
        "event_id",
        f"'{entity.name}' AS entity",
        f"{entity.key} AS entity_id",
        "operation",
        "recorded_at",
        "status AS old_status",
        f"{name_expr} AS old_name",
        f"CAST({amount_expr} AS DECIMAL(12,2)) AS old_amount",
    ]


STREAM_HISTORY_SQL = " UNION ALL ".join(
    f"SELECT {', '.join(_before_image_exprs(entity))} FROM ({before_images_sql(entity)})"
    for entity in ENTITIES
)


def stream_ledger_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load clearing files as they arrive and return the control totals per file."""
    warehouse = _replay_stream(
        spark,
        data_dir,
        ledger.stream_ledger_intake,
        (INTAKE_LINES, col(INTAKE_LINES.key)),
    )
    return ledger.file_control_totals(warehouse.tables())


STREAM_LEDGER_INTAKE_SQL = f"""
SELECT file_name, outcome, count(*) AS line_count,
       sum(if(outcome = 'LOADED', v['amount'], NULL)::DECIMAL(12,2))::DECIMAL(22,2) AS amount_total
FROM ({JUDGED_LINES_SQL}) WHERE target_table = 'card_transaction' GROUP BY ALL"""


def stream_duplicate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for pairs of postings that are suspected duplicate charges."""
    warehouse = _replay_stream(
        spark, data_dir, ledger.stream_duplicate_alerts, (LEDGER, col(LEDGER.key))
    )
    return warehouse.read(ledger.DUPLICATE_ALERTS)


STREAM_DUPLICATE_ALERTS_SQL = f"SELECT * EXCLUDE (earlier_at) FROM ({TWIN_PAIRS_SQL})"


def stream_travel_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for international debits not covered by a previously filed travel report."""
    warehouse = _replay_stream(
        spark, data_dir, ledger.stream_travel_alerts, (LEDGER, col(LEDGER.key))
    )
    return warehouse.read(ledger.TRAVEL_ALERTS)


STREAM_TRAVEL_ALERTS_SQL = """
SELECT transaction_id, card_id, created_at, amount, merchant_country FROM card_transactions t
WHERE is_international AND status = 'ACT' AND transaction_type IN ('PUR', 'WIT') AND NOT EXISTS (
    FROM travel_reports r WHERE r.card_id = t.card_id AND r.status = 'ACT' AND reported_at <= created_at
    AND created_at::DATE BETWEEN departure_date AND return_date AND list_contains(countries, merchant_country))"""


def stream_request_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment request volume per channel over ten-minute sliding windows."""
    warehouse = _replay_stream(
        spark,
        data_dir,
        monitoring.stream_request_windows,
        (TERMINAL_REQUESTS, col("request_id")),
    )
    return warehouse.read(monitoring.REQUEST_WINDOWS)


STREAM_REQUEST_WINDOWS_SQL = f"""
SELECT window_start, {CHANNEL_SQL} AS channel, count(*) AS request_count, count(*) - count(token) AS tokenless_count,
       sum(greatest(amount, 0))::DECIMAL(22,2) AS amount_total
FROM (SELECT *, time_bucket(INTERVAL 5 MINUTE, requested_at) - to_minutes(unnest([0, 5])) AS window_start
      FROM {PAYMENT_REQUESTS_SQL})
GROUP BY ALL"""


def stream_card_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of payment requests on the same card."""
    warehouse = _replay_stream(
        spark,
        data_dir,
        monitoring.stream_card_bursts,
        (TERMINAL_REQUESTS, col("request_id")),
    )
    return warehouse.read(monitoring.CARD_BURSTS)


STREAM_CARD_BURSTS_SQL = f"""
WITH gaps AS (
    SELECT *, requested_at - lag(requested_at) OVER (PARTITION BY card_id ORDER BY requested_at) AS gap
    FROM {PAYMENT_REQUESTS_SQL} WHERE card_id IS NOT NULL
), sessions AS (
    SELECT *, count(*) FILTER (gap >= INTERVAL 5 MINUTE) OVER (PARTITION BY card_id ORDER BY requested_at) AS session
    FROM gaps
)
SELECT card_id, min(requested_at) AS first_at, max(requested_at) AS last_at, count(*) AS request_count,
       count(DISTINCT token) AS token_count, sum(greatest(amount, 0))::DECIMAL(22,2) AS amount_total
FROM sessions GROUP BY card_id, session HAVING count(*) >= 5"""


def stream_abandoned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the token and request streams and return tokens that expired without a payment attempt."""
    feeds = (
        (table, epoch_micros("requested_at")) for table in (TOKENS, TERMINAL_REQUESTS)
    )
    warehouse = _replay_stream(
        spark, data_dir, monitoring.stream_abandoned_tokens, *feeds
    )
    monitoring.expire_waiting_tokens(warehouse)
    return warehouse.read(monitoring.ABANDONED_TOKENS).drop("requested_at")


STREAM_ABANDONED_TOKENS_SQL = f"""
SELECT token, card_id, expected_amount, expires_at FROM transaction_tokens t
WHERE NOT used AND NOT EXISTS (
    FROM {PAYMENT_REQUESTS_SQL} r WHERE r.token = t.token AND r.requested_at BETWEEN t.requested_at AND t.expires_at)"""


def _replay_stream(
    spark: SparkSession,
    data_dir: str,
    start_stream: Callable[..., StreamingQuery],
    *feeds: tuple[Table, Column],
) -> Warehouse:
    """Replay full tables through a stream, each ordered by a numeric column, and return the scratch warehouse."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    replay(
        start_stream,
        warehouse,
        *(
            ReplaySource(table, warehouse.read(table), order_by)
            for table, order_by in feeds
        ),
    )
    return warehouse
