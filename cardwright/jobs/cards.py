"""Card lifecycle jobs: issuance after review, renewal, blocking and unblocking."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cardwright.functions.times import timestamp_ntz_literal
from cardwright.model.codes import SYSTEM
from cardwright.model.tables import (
    ACCOUNTS,
    CARD_BINS,
    CARD_BLOCKS,
    CARD_REQUESTS,
    CARDS,
    PERSONS,
)
from cardwright.operators import cards, issuance
from cardwright.operators.constraints import with_defaults
from cardwright.plans.basics import (
    join_skewed,
    materialize,
    materialize_with_metrics,
    union_all,
)
from cardwright.plans.prefilters import Prefilter, id_stats_agg, build_prefilter
from cardwright.sources.tables import Tables
from cardwright.sources.warehouse import Warehouse

BLOCK_EVENTS = "block_events"
REQUEST_OUTCOMES = "card_request_outcomes"
CARD_REQUEST_EVENTS = "card_request_events"
CARD_REVIEW_EVENTS = "card_review_events"
RENEWALS = "card_renewals"
HELD_RENEWALS = "held_card_renewals"

# Renewal IDs start above this value to avoid collisions with back-office request IDs, including those still in flight.
RENEWAL_IDS_ABOVE = 10**12


def apply_blocks(warehouse: Warehouse, events: DataFrame) -> None:
    """Apply card block and unblock events, logging each one with its rejection reason, if any.

    A block that receives a new event is re-evaluated from its full event history, so arrival order does not matter.
    """
    with warehouse.batch("apply_blocks") as batch:
        tables = batch.tables
        new_events = tables.unseen(cards.block_events(events), "event_id", BLOCK_EVENTS)
        new_events, block_id_stats = materialize_with_metrics(
            new_events, id_stats_agg("block_id")
        )
        block_filter = build_prefilter(new_events.select("block_id"), block_id_stats)
        blocks, all_events = block_filter(tables.read(CARD_BLOCKS)), new_events
        prior_events = (
            materialize(block_filter(tables.read(BLOCK_EVENTS)))
            if tables.has(BLOCK_EVENTS)
            else None
        )
        if prior_events is not None:
            blocks, all_events = cards.roll_back_blocks(
                blocks, prior_events
            ), union_all([new_events, prior_events.drop("refusal")])
        result = cards.apply_blocks(
            blocks, tables.look_up(CARDS, all_events.select("card_id")), all_events
        )
        batch.merge(CARD_BLOCKS, result.blocks)
        batch.append(
            BLOCK_EVENTS, result.events.join(new_events, "event_id", "left_semi")
        )
        if prior_events is not None:
            revised_events = result.events.join(
                new_events, "event_id", "left_anti"
            ).subtract(prior_events)
            batch.merge(BLOCK_EVENTS, revised_events, key=["event_id"])


def issue_cards(warehouse: Warehouse, events: DataFrame) -> None:
    """Apply reviews to card requests, upsert the requests, and issue a card for each approved one.

    Requests and masked reviews are persisted, so they can arrive in different runs and in either order, and a review
    can apply to a renewal. Once a card is issued, later events no longer affect its request. Stored tables are
    prefiltered so that only rows relevant to the events are shuffled.
    """
    with warehouse.batch("issue_cards") as batch:
        tables = batch.tables
        new_events = {
            CARD_REQUEST_EVENTS: cards.card_requests(events),
            CARD_REVIEW_EVENTS: cards.extract_card_reviews(events),
        }
        new_events = {
            event_log: tables.unseen(df, "event_id", event_log)
            for event_log, df in new_events.items()
        }
        affected_ids = union_all(
            df.select("card_request_id") for df in new_events.values()
        ).distinct()
        affected_ids, request_id_stats = materialize_with_metrics(
            affected_ids, id_stats_agg("card_request_id")
        )
        request_filter = build_prefilter(affected_ids, request_id_stats)
        requests, reviews = _with_event_history(
            tables, new_events, affected_ids, request_filter
        )

        requests, account_id_stats = materialize_with_metrics(
            requests, id_stats_agg("account_id")
        )
        accounts = tables.look_up(
            ACCOUNTS, requests.select("account_id"), account_id_stats
        )
        accounts, person_id_stats = materialize_with_metrics(
            accounts, id_stats_agg("person_id")
        )
        account_holders = tables.look_up(
            PERSONS, accounts.select("person_id"), person_id_stats
        )
        existing_cards = request_filter(tables.read(CARDS))
        reviewed = cards.review_card_requests(
            requests, reviews, existing_cards, accounts, tables.read(CARD_BINS)
        )
        outcomes = batch.number(
            CARDS, reviewed, ["card_request_id"], where=col("outcome") == cards.ISSUED
        )
        batch.append(CARDS, cards.issued_cards(outcomes, accounts, account_holders))
        batch.merge(REQUEST_OUTCOMES, outcomes, key=["card_request_id"])
        batch.merge(CARD_REQUESTS, cards.build_card_request_rows(outcomes))
        for event_log, df in new_events.items():
            batch.append(event_log, df)


def _with_event_history(
    tables: Tables,
    new_events: dict[str, DataFrame],
    affected_ids: DataFrame,
    request_filter: Prefilter,
) -> list[DataFrame]:
    """Return each log's new and prior events for the requests in ``affected_ids`` that have no card issued yet."""
    if not tables.has(CARD_REQUEST_EVENTS):
        return list(new_events.values())
    if tables.has(REQUEST_OUTCOMES):
        issued_requests = request_filter(tables.read(REQUEST_OUTCOMES)).where(
            col("outcome") == cards.ISSUED
        )
        affected_ids = affected_ids.join(
            issued_requests, "card_request_id", "left_anti"
        )
    all_events = (
        (
            df.unionByName(request_filter(tables.read(event_log)))
            if tables.has(event_log)
            else df
        )
        for event_log, df in new_events.items()
    )
    return [
        join_skewed(df, affected_ids, "card_request_id", "left_semi")
        for df in all_events
    ]


def renew_expiring_cards(warehouse: Warehouse, run_time: datetime) -> None:
    """Create a renewal request for each active card expiring by month end, or record why it is on hold.

    Each card is renewed at most once. Renewals on hold are re-evaluated on the next run.
    """
    with warehouse.batch("renew_expiring_cards") as batch:
        tables = batch.tables
        now = timestamp_ntz_literal(run_time)
        is_requested = col("outcome") == issuance.REQUESTED
        all_cards = candidates = tables.read(CARDS)
        if tables.has(RENEWALS):
            candidates = candidates.join(tables.read(RENEWALS), "card_id", "left_anti")
        lookup_tables = map(tables.read, (ACCOUNTS, PERSONS, CARD_BINS, CARD_BLOCKS))
        evaluated = issuance.evaluate_renewals(
            candidates, *lookup_tables, run_time.date()
        )

        # A card may reference a request ID that is missing from the requests table, so reserve those IDs too.
        max_reserved_id = max(
            all_cards.agg(F.max("card_request_id")).first()[0] or 0, RENEWAL_IDS_ABOVE
        )
        batch.reserve_ids(
            CARD_REQUESTS, max(max_reserved_id - batch.last_id(CARD_REQUESTS), 0)
        )
        outcomes = batch.number(
            CARD_REQUESTS, evaluated, ["card_id"], where=is_requested
        )
        new_requests = outcomes.where(is_requested).withColumns(
            {"requested_by": lit(SYSTEM), "requested_at": now}
        )
        batch.append(CARD_REQUESTS, with_defaults(new_requests, CARD_REQUESTS, now))
        batch.append(CARD_REQUEST_EVENTS, cards.to_request_events(new_requests))
        batch.append(RENEWALS, new_requests.drop("requested_by"))
        batch.replace(
            HELD_RENEWALS,
            outcomes.where(~is_requested).drop("card_type", "card_request_id"),
        )
