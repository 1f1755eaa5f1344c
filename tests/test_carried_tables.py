"""Test that streaming state tables pick up other jobs' writes from the change feed and match a full recompute."""

from datetime import date, datetime
from functools import partial

from pyspark.sql.functions import col

from cardwright.jobs import back_office, cards, closing, payments, upkeep
from cardwright.model.tables import (
    ACCOUNTS,
    CARDS,
    INTAKE_LINES,
    LEDGER,
    OFFICE_EVENTS,
    STATEMENTS,
)
from cardwright.sources.tables import DELETED
from cardwright.sources.warehouse import create_scratch_warehouse
from cardwright.streaming.history import KEYS_IN_USE
from cardwright.streaming.payments import RUNNING_BALANCES
from tests.builders import (
    account,
    at,
    collect_by_key,
    card,
    merge_changes,
    list_data_files,
    create_df,
    single_card_tables,
    only_days_readable,
    posting,
    statement,
    collect_tuples,
    unreadable,
)


def refresh_and_get_changes(warehouse, state_table):
    """Refresh a state table and return each written key with its deletion flag."""
    previous_version = warehouse.tables().version
    state_table.refresh(warehouse)
    return collect_tuples(
        warehouse.tables().changes(state_table.name, previous_version),
        *state_table.key,
        DELETED
    )


def assert_matches_full_recompute(warehouse, state_table):
    assert collect_tuples(warehouse.read(state_table.name)) == collect_tuples(
        state_table.derive(warehouse.tables())
    )


def post(warehouse, *rows):
    with warehouse.batch("post") as batch:
        batch.append(LEDGER, create_df(warehouse.spark, LEDGER, rows))


def test_incremental_refresh_after_daily_jobs_matches_full_recompute(
    spark, awkward_dir
):
    warehouse = create_scratch_warehouse(spark, awkward_dir)
    state_tables = (RUNNING_BALANCES, KEYS_IN_USE)
    events_df = warehouse.read(OFFICE_EVENTS)
    for state_table in state_tables:
        state_table.refresh(warehouse)

    for job in (
        back_office.apply_office_changes,
        payments.post_reversals,
        cards.issue_cards,
        cards.apply_blocks,
    ):
        job(warehouse, events_df)
    closing.nightly_close(warehouse, warehouse.read(INTAKE_LINES), datetime(2024, 7, 1))
    for state_table in state_tables:
        assert refresh_and_get_changes(warehouse, state_table)
        assert_matches_full_recompute(warehouse, state_table)


def test_recomputes_balances_only_for_changed_accounts(warehouse_with):
    rows = [posting(i, account_id=i, created_at=at(days=-i)) for i in range(1, 8)]
    closed_statement = statement(1, date(2024, 6, 14), 500, account_id=4)
    warehouse = warehouse_with(
        accounts=list(map(account, range(1, 9))),
        card_transactions=rows,
        account_statements=[closed_statement],
    )
    upkeep.compact(warehouse, LEDGER)
    RUNNING_BALANCES.refresh(warehouse)

    post(warehouse, posting(20, 5), posting(21, account_id=99))
    merge_changes(warehouse, LEDGER, [{**rows[1], "amount": 70}], deleted=[rows[2]])
    merge_changes(
        warehouse, ACCOUNTS, [account(4, 2000), account(9)], deleted=[account(8)]
    )
    upkeep.fold_corrections(warehouse)
    with only_days_readable(warehouse, LEDGER, 0, -2):
        changed_keys = refresh_and_get_changes(warehouse, RUNNING_BALANCES)
    assert changed_keys == {
        (8, True),
        *((account_id, False) for account_id in (1, 2, 3, 4, 9)),
    }
    balances = collect_by_key(
        warehouse.read(RUNNING_BALANCES.name), "account_id", "current_balance"
    )
    assert balances == {1: 15, 2: 70, 3: 0, 4: 500, 5: 10, 6: 10, 7: 10, 9: 0}

    merge_changes(warehouse, STATEMENTS, deleted=[closed_statement])
    assert refresh_and_get_changes(warehouse, RUNNING_BALANCES) == {(4, False)}
    assert_matches_full_recompute(warehouse, RUNNING_BALANCES)


def test_new_postings_are_applied_once_without_reading_older_files(warehouse_with):
    warehouse = warehouse_with(
        accounts=[account(1), account(2)],
        card_transactions=[posting(1), posting(2, account_id=2)],
        account_statements=[statement(1, date(2024, 6, 14), 500)],
    )
    upkeep.compact(warehouse, LEDGER)
    RUNNING_BALANCES.refresh(warehouse)

    cutoff_posting = posting(3, created_at=datetime(2024, 6, 14))
    cancelled_posting = posting(4, account_id=2, status="CAN")
    with unreadable(list_data_files(warehouse, LEDGER)):
        post(
            warehouse,
            cutoff_posting,
            cancelled_posting,
            posting(5, 7),
            posting(6, 100, "PAY"),
        )
        assert refresh_and_get_changes(warehouse, RUNNING_BALANCES) == {(1, False)}
    assert collect_by_key(
        warehouse.read(RUNNING_BALANCES.name), "account_id", "current_balance"
    ) == {1: 417, 2: 10}

    # Table maintenance rewrites old and new rows into the same files, and one new row is corrected before the refresh.
    for txn_id, maintenance_job in (
        (10, upkeep.fold_corrections),
        (20, partial(upkeep.compact, table=LEDGER)),
    ):
        post(warehouse, posting(txn_id, 1), posting(txn_id + 1, 2, account_id=2))
        merge_changes(warehouse, LEDGER, [posting(txn_id + 1, 3, account_id=2)])
        maintenance_job(warehouse)
        RUNNING_BALANCES.refresh(warehouse)
    assert collect_by_key(
        warehouse.read(RUNNING_BALANCES.name), "account_id", "current_balance"
    ) == {1: 419, 2: 16}


def test_keys_are_added_without_scan_and_removed_only_with_last_reference(
    warehouse_with,
):
    rows = [posting(1), posting(2), posting(3, card_id=2)]
    warehouse = warehouse_with(
        **{**single_card_tables(), "cards": list(map(card, (1, 2, 3)))},
        card_transactions=rows
    )
    for table in (LEDGER, CARDS):
        upkeep.compact(warehouse, table)
    KEYS_IN_USE.refresh(warehouse)

    reversal = posting(4, kind="REV", card_id=3, original_transaction_id=1)
    referenced_keys = {
        ("ACCOUNT", 1),
        ("CARD", 3),
        ("TRANSACTION", 1),
        ("TRANSACTION", 4),
    }
    with unreadable(
        list_data_files(warehouse, LEDGER) | list_data_files(warehouse, CARDS)
    ):
        post(warehouse, reversal)
        assert refresh_and_get_changes(warehouse, KEYS_IN_USE) == {
            (*key, False) for key in referenced_keys
        }

    transient_posting = posting(5, card_id=4)
    post(warehouse, transient_posting)
    merge_changes(warehouse, LEDGER, deleted=[*rows[1:], reversal, transient_posting])
    removed_keys = {
        (entity, entity_id)
        for entity, entity_id, is_deleted in refresh_and_get_changes(
            warehouse, KEYS_IN_USE
        )
        if is_deleted
    }
    assert removed_keys == {
        ("CARD", 2),
        ("CARD", 3),
        ("CARD", 4),
        ("TRANSACTION", 1),
        ("TRANSACTION", 4),
    }
    assert_matches_full_recompute(warehouse, KEYS_IN_USE)


def test_refresh_is_noop_without_changes_and_recomputes_after_source_overwrite(
    warehouse_with,
):
    warehouse = warehouse_with(
        **single_card_tables(), card_transactions=[posting(1), posting(2, card_id=2)]
    )
    for state_table in (RUNNING_BALANCES, KEYS_IN_USE):
        state_table.refresh(warehouse)
        version = warehouse.tables().version
        state_table.refresh(warehouse)
        assert warehouse.tables().version == version
        post(warehouse)
        assert refresh_and_get_changes(warehouse, state_table) == set()

    with warehouse.batch("reload") as batch:
        batch.replace(
            LEDGER, batch.tables.read(LEDGER).where(col("transaction_id") == 1)
        )
    for state_table in (RUNNING_BALANCES, KEYS_IN_USE):
        state_table.refresh(warehouse)
        assert warehouse.tables().changes(state_table.name, batch.version) is None
        assert_matches_full_recompute(warehouse, state_table)
