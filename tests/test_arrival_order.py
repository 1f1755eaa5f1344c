"""Test that batched, out-of-order and redelivered feeds produce the same tables as a single run."""

import random

import pytest

from cardwright.jobs import cards, duplicates, payments, upkeep
from cardwright.model.tables import (
    CARD_BLOCKS,
    DUPLICATE_REVIEWS,
    OFFICE_EVENTS,
    TERMINAL_REQUESTS,
    TOKENS,
)
from cardwright.sources.warehouse import create_scratch_warehouse
from tests.builders import (
    NOON,
    to_multiset,
    collect_by_key,
    event,
    create_df,
    single_card_tables,
    request,
    collect_rows,
    stored_rows,
    token,
)


def test_block_is_lifted_when_open_event_arrives_late(warehouse_with):
    events = [
        event(1, "BLOCK_OPEN", block_id=5, card_id=1, reason="lost"),
        event(2, "BLOCK_LIFT", block_id=5),
    ]
    warehouse = warehouse_with(**single_card_tables(), office_events=events)
    cards.apply_blocks(warehouse, warehouse.read(OFFICE_EVENTS).where("event_id = 2"))
    assert collect_by_key(
        warehouse.read(cards.BLOCK_EVENTS), "event_id", "refusal"
    ) == {2: "UNKNOWN_BLOCK"}
    cards.apply_blocks(warehouse, warehouse.read(OFFICE_EVENTS).where("event_id = 1"))
    assert collect_by_key(
        warehouse.read(cards.BLOCK_EVENTS), "event_id", "refusal"
    ) == {1: None, 2: None}
    assert collect_by_key(warehouse.read(CARD_BLOCKS), "block_id", "active") == {
        5: False
    }


def test_late_arriving_mark_does_not_overwrite_newer_result(warehouse_with):
    mark_requests = [
        request(n, call_type="MARK", token="t", result_code=code)
        for n, code in ((1, "OLD"), (2, "NEW"))
    ]
    warehouse = warehouse_with(
        transaction_tokens=[token("t")], terminal_requests=mark_requests
    )
    payments.mark_tokens(
        warehouse, warehouse.read(TERMINAL_REQUESTS).where("request_id = 2")
    )
    payments.mark_tokens(warehouse, warehouse.read(TERMINAL_REQUESTS))
    assert collect_by_key(warehouse.read(TOKENS), "token", "result_code") == {
        "t": "NEW"
    }


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize(
    ("job", "feed", "tables"),
    [
        (cards.apply_blocks, OFFICE_EVENTS, [CARD_BLOCKS, cards.BLOCK_EVENTS]),
        (payments.mark_tokens, TERMINAL_REQUESTS, [TOKENS, payments.TOKEN_MARKS]),
        (
            duplicates.apply_duplicate_reviews,
            DUPLICATE_REVIEWS,
            [
                duplicates.DUPLICATE_LOG,
                duplicates.REVIEW_TRAIL,
                duplicates.REFUSED_REVIEWS,
            ],
        ),
    ],
    ids=["blocks", "marks", "reviews"],
)
def test_random_incremental_batches_match_single_run(
    spark, awkward_dir, job, feed, tables, seed
):
    base_warehouse = create_scratch_warehouse(spark, awkward_dir)
    duplicates.log_duplicates(base_warehouse, NOON)
    single_run_warehouse, incremental_warehouse = (
        create_scratch_warehouse(spark, base_warehouse.root) for _ in range(2)
    )
    job(single_run_warehouse, single_run_warehouse.read(feed))

    rng = random.Random(seed)
    rows = stored_rows(awkward_dir, feed.name)
    rng.shuffle(rows)
    for batch_index in range(3):
        job(
            incremental_warehouse,
            create_df(spark, feed, rows[batch_index::3] + rng.sample(rows, 20)),
        )
        if batch_index == seed - 1:
            upkeep.cluster_recent_rows(incremental_warehouse)
    for table in tables:
        assert (
            to_multiset(collect_rows(incremental_warehouse.read(table)))
            == to_multiset(collect_rows(single_run_warehouse.read(table)))
            != {}
        )
