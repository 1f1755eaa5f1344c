"""Test audited changes, card blocks, card issuance and reversals across multiple runs."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq

from cardwright.jobs import back_office, cards, closing, duplicates, payments
from cardwright.model.entities import ACCOUNT, CARD, TRANSACTION
from cardwright.model.tables import ACCOUNTS, CARD_BLOCKS, CARDS, LEDGER, OFFICE_EVENTS
from cardwright.queries import disputes, history
from cardwright.sources.warehouse import create_scratch_warehouse
from tests.builders import (
    account,
    at,
    to_multiset,
    collect_by_key,
    card,
    event,
    limit_update_event,
    single_card_tables,
    posting,
    collect_rows,
)


def test_logs_applied_changes_and_rejection_reasons(warehouse_with):
    warehouse = warehouse_with(
        accounts=[account(1, 100), account(2, 100)],
        cards=[card(1, account_id=2)],
        office_events=[
            limit_update_event(1, 1, 200),
            limit_update_event(2, 1, 200),
            event(3, "ACCOUNT_DELETE", account_id=1),
            limit_update_event(4, 1, 300),
            event(5, "ACCOUNT_DELETE", account_id=2),
            limit_update_event(6, 2, 400),
            limit_update_event(7, 2, 500, status=None),
            limit_update_event(8, 9, 600),
        ],
    )
    back_office.apply_changes(warehouse, warehouse.read(OFFICE_EVENTS), [ACCOUNT])

    before_images = collect_by_key(
        warehouse.read(ACCOUNT.history),
        "event_id",
        "operation",
        "credit_limit",
        "updated_at",
    )
    assert before_images == {
        1: ("U", 100, None),
        2: ("U", 200, at(1)),
        3: ("D", 200, at(2)),
        6: ("U", 100, None),
    }
    assert collect_by_key(warehouse.read(ACCOUNTS), "account_id", "credit_limit") == {
        2: 400
    }
    rejections = collect_by_key(
        warehouse.read(back_office.REFUSED_CHANGES), "event_id", "refusal"
    )
    assert rejections == {
        4: "ALREADY_DELETED",
        5: "IN_USE",
        7: "MISSING_VALUE",
        8: "NOT_FOUND",
    }


def test_late_events_are_rejected_and_version_order_is_preserved(warehouse_with):
    events = [
        limit_update_event(1, 1, 2000),
        limit_update_event(5, 1, 3000),
        event(2, "ACCOUNT_DELETE", account_id=1),
        limit_update_event(4, 1, 3500, occurred_at=at(5)),
        limit_update_event(6, 1, 4000, occurred_at=at(5)),
    ]
    warehouse = warehouse_with(accounts=[account(1, 1000)], office_events=events)
    for event_filter in ("event_id = 5", "true"):
        back_office.apply_changes(
            warehouse, warehouse.read(OFFICE_EVENTS).where(event_filter), [ACCOUNT]
        )
    back_office.publish_versions(warehouse, ACCOUNT)

    assert collect_by_key(warehouse.read(ACCOUNTS), "account_id", "credit_limit") == {
        1: 4000
    }
    rejections = collect_by_key(
        warehouse.read(back_office.REFUSED_CHANGES), "event_id", "refusal"
    )
    assert rejections == dict.fromkeys([1, 2, 4], "LATE")
    assert collect_by_key(
        warehouse.read(ACCOUNT.versions), "version_no", "credit_limit"
    ) == {1: 1000, 2: 3000, 3: 4000}


def test_earlier_update_does_not_reopen_closed_account(warehouse_with):
    events = [
        limit_update_event(1, 1, 2000),
        event(2, "ACCOUNT_CLOSE", account_id=1, new_status="CAN"),
    ]
    separate_runs, single_run = (
        warehouse_with(accounts=[account(1, 1000)], office_events=events)
        for _ in range(2)
    )
    back_office.deactivate(separate_runs, separate_runs.read(OFFICE_EVENTS))
    back_office.apply_changes(
        separate_runs, separate_runs.read(OFFICE_EVENTS), [ACCOUNT]
    )
    back_office.apply_office_changes(
        single_run, single_run.read(OFFICE_EVENTS), [ACCOUNT]
    )

    assert collect_by_key(
        separate_runs.read(ACCOUNTS), "account_id", "status", "credit_limit"
    ) == {1: ("CAN", 1000)}
    assert collect_by_key(
        separate_runs.read(back_office.REFUSED_CHANGES), "event_id", "refusal"
    ) == {1: "LATE"}
    assert collect_by_key(
        single_run.read(ACCOUNTS), "account_id", "status", "credit_limit"
    ) == {1: ("CAN", 2000)}


def test_account_can_be_deleted_in_run_after_last_card_is_deleted(warehouse_with):
    deletes = [
        event(1, "CARD_DELETE", card_id=1),
        event(2, "ACCOUNT_DELETE", account_id=1),
    ]
    warehouse = warehouse_with(**single_card_tables(), office_events=deletes)
    for entity in (CARD, ACCOUNT):
        back_office.apply_changes(warehouse, warehouse.read(OFFICE_EVENTS), [entity])
    assert warehouse.read(CARDS).isEmpty() and warehouse.read(ACCOUNTS).isEmpty()


def test_applied_changes_match_predicted_audit_trail_and_balances(spark, awkward_dir):
    warehouse = create_scratch_warehouse(spark, awkward_dir)
    back_office.apply_changes(warehouse, warehouse.read(OFFICE_EVENTS))

    predicted, logged = (
        to_multiset(collect_rows(history.audit_trail(spark, path)))
        for path in (awkward_dir, warehouse.root)
    )
    assert logged == predicted
    predicted_balances = collect_by_key(
        history.correction_impact(spark, awkward_dir), "account_id", "balance_after"
    )
    balances = collect_by_key(
        closing.live_balances(warehouse.tables()), "account_id", "current_balance"
    )
    assert predicted_balances == {
        account_id: balances[account_id] for account_id in predicted_balances
    }
    assert not warehouse.read(TRANSACTION.history).isEmpty()


def test_block_is_lifted_once_and_only_after_opening(warehouse_with):
    def make_block_event(event_id, action, **overrides):
        return event(
            event_id,
            f"BLOCK_{action}",
            **{"block_id": 5, "card_id": 1, "reason": f"why {event_id}", **overrides},
        )

    events = [
        make_block_event(1, "LIFT"),
        make_block_event(2, "OPEN", card_id=9),
        *map(make_block_event, (3, 4, 5, 6), ("OPEN", "LIFT") * 2),
    ]
    warehouse = warehouse_with(**single_card_tables(), office_events=events)
    cards.apply_blocks(warehouse, warehouse.read(OFFICE_EVENTS))

    blocks = collect_by_key(
        warehouse.read(CARD_BLOCKS),
        "block_id",
        "block_reason",
        "unblock_reason",
        "active",
    )
    assert blocks == {5: ("why 3", "why 4", False)}
    rejections = collect_by_key(
        warehouse.read(cards.BLOCK_EVENTS).dropna(), "event_id", "refusal"
    )
    assert rejections == {
        1: "UNKNOWN_BLOCK",
        2: "UNKNOWN_CARD",
        5: "BLOCK_EXISTS",
        6: "NOT_ACTIVE",
    }


def test_card_request_is_pending_until_reviewed_and_full_pan_is_not_written(
    warehouse_with,
):
    # The card number is synthetic test data.
    warehouse = warehouse_with(
        **single_card_tables(),
        office_events=[
            event(1, "CARD_REQUEST", card_request_id=50, account_id=1, card_type="CRD"),
            event(2, "CARD_REVIEW", card_request_id=50, pan="9900 0177 7777 4321"),
            event(3, "CARD_REVIEW", card_request_id=50, reason="second thoughts"),
        ],
    )
    outcomes = []
    for max_event_id in (1, 2, 3):
        cards.issue_cards(
            warehouse,
            warehouse.read(OFFICE_EVENTS).where(f"event_id <= {max_event_id}"),
        )
        outcomes.append(
            collect_by_key(
                warehouse.read(cards.REQUEST_OUTCOMES), "card_request_id", "outcome"
            )[50]
        )

    assert outcomes == ["PENDING", "ISSUED", "ISSUED"]
    new_cards_df = warehouse.tables().appended(CARDS)
    issued = collect_by_key(
        new_cards_df,
        "card_id",
        "card_number",
        "cardholder_name",
        "expiry_year",
        "status",
    )
    assert issued == {2: ("9900-****-****-4321", "Ana Ruiz", "2028", "ACT")}
    files = list(Path(urlparse(warehouse.root).path).rglob("*.parquet"))
    assert files and not any(
        "7777" in str(pq.ParquetFile(path).read().to_pylist()) for path in files
    )


def test_reversing_duplicate_charge_restores_balance_and_resolves_log_entry(
    spark, warehouse_with
):
    warehouse = warehouse_with(
        **single_card_tables(),
        card_transactions=[
            posting(1, 30, authorization_code="C"),
            posting(2, 30, authorization_code="C"),
        ],
        office_events=[
            event(event_id, "TRANSACTION_REVERSE", transaction_id=2, reason="twice")
            for event_id in (1, 2)
        ],
    )
    duplicates.log_duplicates(warehouse, at(0))
    for event_id in (1, 2):
        payments.post_reversals(
            warehouse, warehouse.read(OFFICE_EVENTS).where(f"event_id = {event_id}")
        )
    duplicates.resolve_duplicates(warehouse)

    assert collect_by_key(
        closing.live_balances(warehouse.tables()), "account_id", "current_balance"
    ) == {1: 30}
    assert collect_by_key(
        warehouse.read(LEDGER), "transaction_id", "original_transaction_id"
    ) == {1: None, 2: None, 3: 2}
    assert collect_by_key(
        warehouse.read(payments.REFUSED_REVERSALS), "event_id", "outcome"
    ) == {2: "ALREADY_REVERSED"}
    assert collect_by_key(
        warehouse.read(duplicates.DUPLICATE_LOG), "transaction_id", "resolved_at"
    ) == {2: at(1)}
    assert disputes.reversal_integrity_audit(spark, warehouse.root).isEmpty()
