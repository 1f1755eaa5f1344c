"""Streaming authorization of payment requests.

Balances are persisted between micro-batches in a state table. Duplicate detection and token checks don't need one,
because each batch's postings and used tokens are committed before the next batch starts.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from cardwright.functions.times import collect_days_with_margin, epoch_micros
from cardwright.jobs.closing import live_balances
from cardwright.jobs.payments import (
    DECISIONS,
    PendingRequests,
    respond_to_attempts,
    decide_and_post,
    get_unanswered_requests,
)
from cardwright.model.tables import ACCOUNTS, LEDGER, STATEMENTS
from cardwright.operators.authorization import (
    select_credit_terms,
    get_updated_credit_terms,
)
from cardwright.operators.balances import apply_postings
from cardwright.operators.duplicates import DUPLICATE_WINDOW
from cardwright.plans.basics import materialize_with_metrics
from cardwright.plans.prefilters import Prefilter, id_stats_agg, keep_all
from cardwright.sources.tables import DELETED, Tables
from cardwright.sources.warehouse import Batch, Warehouse
from cardwright.streaming.carried import IncrementalTable, ChangedAccounts
from cardwright.streaming.runner import start_stream

LATE_REQUESTS = "late_requests"

# Progress keys for the timestamp (epoch microseconds) and id of the last decided request, committed with each batch.
_LAST_DECIDED_KEYS = ("stream_authorize.decided_at", "stream_authorize.decided_id")
_MIN_POSITION = -(2**63)


def _derive_credit_terms(tables: Tables, by_account: Prefilter = keep_all) -> DataFrame:
    return select_credit_terms(live_balances(tables, by_account))


def _refresh_credit_terms(tables: Tables, since: int) -> DataFrame:
    """Add new postings to the stored balances. Only accounts with other changes are recomputed from history."""
    changed_accounts = ChangedAccounts.of(
        tables.changes(ACCOUNTS, since),
        tables.changes(STATEMENTS, since),
        tables.corrections(LEDGER, since),
    )
    postings = tables.changes(LEDGER, since)
    balances = tables.look_up(RUNNING_BALANCES.name, postings.select("account_id"))
    updated_terms = select_credit_terms(
        apply_postings(
            balances.join(changed_accounts.ids, "account_id", "left_anti"), postings
        )
    )
    return changed_accounts.derived_by(
        partial(_derive_credit_terms, tables)
    ).unionByName(updated_terms.withColumn(DELETED, lit(False)))


RUNNING_BALANCES = IncrementalTable(
    "running_balances",
    ["account_id"],
    (ACCOUNTS, STATEMENTS, LEDGER),
    _derive_credit_terms,
    _refresh_credit_terms,
)


def stream_authorize(
    warehouse: Warehouse, requests: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Authorize and post requests in event-time order.

    Decisions are final, so a new request that arrives after later ones were decided is routed to ``late_requests``.
    Late and redelivered requests don't trigger any reads of cards, balances or ledger partitions.
    """

    def process_batch(batch: Batch, batch_df: DataFrame) -> None:
        tables = batch.tables
        last_decided = tuple(
            tables.progress.get(name, _MIN_POSITION) for name in _LAST_DECIDED_KEYS
        )
        new_requests = _Arrivals.of(
            get_unanswered_requests(tables, batch_df, LATE_REQUESTS), last_decided
        )
        # The first batch creates both tables even if they are empty, so that they can always be read.
        if new_requests.last or not tables.has(DECISIONS):
            _upsert_running_balances(
                batch,
                decide_and_post(
                    batch, new_requests.in_time, tables.read(RUNNING_BALANCES.name)
                ),
            )
        if new_requests.n_late or not tables.has(LATE_REQUESTS):
            batch.append(LATE_REQUESTS, new_requests.late)
        batch.progress.update(
            zip(_LAST_DECIDED_KEYS, new_requests.last or last_decided)
        )

    return start_stream(
        "stream_authorize", warehouse, requests, process_batch, every, RUNNING_BALANCES
    )


def stream_idempotent(
    warehouse: Warehouse, requests: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Process requests idempotently. A retry gets the stored response for its token, no matter how late it arrives."""

    def process_batch(batch: Batch, batch_df: DataFrame) -> None:
        _upsert_running_balances(
            batch,
            respond_to_attempts(
                batch, batch_df, batch.tables.read(RUNNING_BALANCES.name)
            ),
        )

    return start_stream(
        "stream_idempotent", warehouse, requests, process_batch, every, RUNNING_BALANCES
    )


class _Arrivals(NamedTuple):
    """New requests, split in one pass into ``in_time`` and ``late``. ``last`` is the latest on-time position."""

    in_time: PendingRequests
    last: tuple[int, int] | None
    late: DataFrame
    n_late: int

    @classmethod
    def of(cls, requests: DataFrame, last_decided: tuple[int, int]) -> _Arrivals:
        position = _position(epoch_micros("requested_at"), col("request_id"))
        is_late = position < _position(*map(lit, last_decided))
        df, card_stats, days, last_position, n_late = materialize_with_metrics(
            requests,
            id_stats_agg(when(~is_late, col("card_id"))),
            collect_days_with_margin(
                when(~is_late, col("requested_at")), DUPLICATE_WINDOW
            ),
            F.max(when(~is_late, position)),
            count(when(is_late, True)),
        )
        return cls(
            PendingRequests(df.where(~is_late), card_stats, days),
            last_position,
            df.where(is_late),
            n_late,
        )


def _position(micros: Column, request_id: Column) -> Column:
    return struct(
        micros.cast("long").alias("at"), request_id.cast("long").alias("request_id")
    )


def _upsert_running_balances(batch: Batch, decisions: DataFrame) -> None:
    batch.merge(
        RUNNING_BALANCES.name, get_updated_credit_terms(decisions), key=["account_id"]
    )
