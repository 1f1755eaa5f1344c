"""Test table maintenance and file pruning. Files that must be skipped are deliberately corrupted, so reading one fails."""

import random
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, input_file_name

from cardwright.jobs import back_office, closing, loading, payments, upkeep
from cardwright.model.entities import TRANSACTION
from cardwright.model.tables import (
    INTAKE_LINES,
    LEDGER,
    OFFICE_EVENTS,
    STATEMENTS,
    TERMINAL_REQUESTS,
    TOKENS,
)
from cardwright.queries import balances, tokens
from cardwright.sources import warehouse as warehouse_module
from cardwright.sources.tables import DELETED, VERSION
from cardwright.sources.warehouse import Warehouse, create_scratch_warehouse
from cardwright.streaming.runner import read_feed, start_stream
from tests.builders import (
    account,
    at,
    to_multiset,
    collect_by_key,
    card,
    merge_changes,
    list_data_files,
    create_df,
    single_card_tables,
    only_days_readable,
    physical_plan,
    posting,
    request,
    collect_rows,
    statement,
    token,
    collect_tuples,
    unreadable,
    write_rows,
)


def get_current_balances(warehouse):
    return collect_by_key(
        closing.live_balances(warehouse.tables()), "account_id", "current_balance"
    )


@pytest.fixture
def bank(spark, extract, tmp_path):
    """Return a warehouse as of 15 June: account 1 is new, 2 had its last cutoff in February, the other 38 on 10 June."""
    posting_ages = {1: [0, 20], 2: [0, 60, 200]} | {
        n: [0, 31 + 50 * (n % 3)] for n in range(3, 41)
    }
    cutoffs = {2: date(2024, 2, 10)} | dict.fromkeys(range(3, 41), date(2024, 6, 10))
    tables = {
        **single_card_tables(),
        "accounts": [account(account_id) for account_id in posting_ages],
        "cards": [card(account_id, account_id) for account_id in posting_ages],
        "account_statements": [
            statement(account_id, day, 500, account_id=account_id)
            for account_id, day in cutoffs.items()
        ],
        "card_transactions": [
            posting(
                1000 * account_id + age,
                10**exponent,
                account_id=account_id,
                card_id=account_id,
                created_at=at(days=-age),
            )
            for account_id, ages in posting_ages.items()
            for exponent, age in enumerate(ages)
        ],
    }
    warehouse = Warehouse(spark, str(tmp_path))
    loading.initial_load(warehouse, extract(**tables))
    return warehouse


EXPECTED_BALANCES = {1: 11, 2: 511} | dict.fromkeys(range(3, 41), 501)


def test_balances_scan_only_partitions_with_unclosed_rows(spark, bank):
    with only_days_readable(bank, LEDGER, 0, -20, -60):
        assert get_current_balances(bank) == EXPECTED_BALANCES
        assert balances.activity_since_cutoff(spark, bank.root).count() == 40
    with only_days_readable(bank, LEDGER, 0, -20), pytest.raises(
        Exception, match="FAILED_READ_FILE"
    ):
        get_current_balances(bank)

    # A batch for only the new account must not scan the lagging account's partitions or every partition since 1900.
    with only_days_readable(bank, LEDGER, 0, -20):
        payments.authorize_payments(
            bank,
            create_df(spark, TERMINAL_REQUESTS, [request(1, 990), request(2, 989)]),
        )
    assert collect_by_key(bank.read(payments.DECISIONS), "request_id", "code") == {
        1: "INSUF_LIM",
        2: "APPROVED",
    }

    with only_days_readable(bank, LEDGER, 0, -20, -60):
        closing.nightly_close(
            bank, create_df(spark, INTAKE_LINES, []), datetime(2024, 6, 11)
        )
    with only_days_readable(bank, LEDGER, 0):
        assert get_current_balances(bank) == EXPECTED_BALANCES | {1: 1000}


def test_unclosed_days_summary_tracks_late_changes_and_is_invalidated_by_statement_delete(
    spark, bank
):
    cancelled_posting = posting(1, 7, created_at=at(days=-300), status="CAN")
    with bank.batch("late") as batch:
        batch.append(
            LEDGER,
            create_df(
                spark,
                LEDGER,
                [
                    cancelled_posting,
                    posting(2, 5, account_id=2, created_at=at(days=-41)),
                ],
            ),
        )
    assert get_current_balances(bank) == EXPECTED_BALANCES | {2: 516}

    upkeep.summarize_unclosed_days(bank)
    merge_changes(bank, LEDGER, [{**cancelled_posting, "status": "ACT"}])
    upkeep.fold_corrections(bank)
    with only_days_readable(bank, LEDGER, 0, -20, -41, -60, -300):
        assert get_current_balances(bank) == EXPECTED_BALANCES | {1: 18, 2: 516}

    merge_changes(
        bank, STATEMENTS, deleted=[statement(3, date(2024, 6, 10), 500, account_id=3)]
    )
    assert upkeep.unclosed_days(bank.tables()) is None
    upkeep.tidy_up(bank)
    with only_days_readable(bank, LEDGER, 0, -20, -31, -41, -60, -300):
        assert get_current_balances(bank) == EXPECTED_BALANCES | {1: 18, 2: 516, 3: 11}


def test_maintenance_preserves_rows_and_balances_on_edge_case_data(spark, awkward_dir):
    warehouse = create_scratch_warehouse(spark, awkward_dir)
    back_office.apply_changes(warehouse, warehouse.read(OFFICE_EVENTS), [TRANSACTION])
    payments.mark_tokens(warehouse, warehouse.read(TERMINAL_REQUESTS))

    def collect_state():
        tables = (LEDGER, TOKENS, payments.TOKEN_MARKS)
        return get_current_balances(warehouse), [
            to_multiset(collect_rows(warehouse.read(table))) for table in tables
        ]

    state_before = collect_state()
    upkeep.tidy_up(warehouse)
    assert collect_state() == state_before
    assert not any(
        warehouse.tables().layouts[table.name].patches for table in (LEDGER, TOKENS)
    )


@pytest.mark.parametrize("is_copied", [False, True])
def test_compacting_corrections_rewrites_only_affected_partitions_and_removes_join(
    warehouse_with, is_copied
):
    rows = [posting(txn_id, created_at=at(days=txn_id // 2)) for txn_id in range(8)]
    warehouse = warehouse_with(card_transactions=rows)
    if is_copied:
        upkeep.compact(warehouse, LEDGER)
    expected = dict.fromkeys(range(6), 10)
    for amount in (20, 30):
        merge_changes(
            warehouse, LEDGER, [{**rows[2], "amount": amount}], deleted=rows[6:]
        )
        assert "Join" in physical_plan(warehouse.read(LEDGER))
        files_before = list_data_files(warehouse, LEDGER)
        upkeep.fold_corrections(warehouse)

        assert "Join" not in physical_plan(warehouse.read(LEDGER))
        assert collect_by_key(
            warehouse.read(LEDGER), "transaction_id", "amount"
        ) == expected | {2: amount}
        assert {
            path.parent.name
            for path in list_data_files(warehouse, LEDGER) - files_before
        } == {"dated_on=2024-06-16"}
    with unreadable(
        path for path in files_before if path.parent.name[-2:] not in ("15", "17")
    ):
        assert collect_tuples(
            warehouse.tables().read(LEDGER, (date(2024, 6, 16), None)),
            "transaction_id",
            "amount",
        ) == {
            (2, 30),
            *((txn_id, 10) for txn_id in (3, 4, 5)),
        }
    assert warehouse.tables().last_id(LEDGER) == 7


def test_change_feed_is_preserved_by_incremental_and_full_compaction(
    spark, warehouse_with, monkeypatch
):
    for limit_name in ("MAX_PATCHES", "MAX_SMALL_PARTS"):
        monkeypatch.setattr(warehouse_module, limit_name, 2)
    rng = random.Random(4)
    rows = {
        txn_id: posting(txn_id, created_at=at(days=txn_id % 3)) for txn_id in range(6)
    }
    warehouse, last_change = warehouse_with(card_transactions=list(rows.values())), {}
    for maintenance_fn in (
        None,
        None,
        Warehouse.fold_small_parts,
        upkeep.fold_corrections,
        Warehouse.fold_small_parts,
        None,
    ):
        new_id, (updated_id, deleted_id) = max(*rows, *last_change) + 1, rng.sample(
            sorted(rows), 2
        )
        rows[new_id] = posting(new_id, created_at=at(days=new_id % 3))
        with warehouse.batch("post") as batch:
            batch.append(LEDGER, create_df(spark, LEDGER, [rows[new_id]]))
        merge_changes(
            warehouse, LEDGER, [rows[updated_id]], deleted=[rows.pop(deleted_id)]
        )
        last_change[new_id] = batch.version, False
        last_change |= {
            updated_id: (batch.version + 1, False),
            deleted_id: (batch.version + 1, True),
        }
        if maintenance_fn:
            maintenance_fn(warehouse)

    for since_version, should_compact in (
        (0, False),
        (5, False),
        (5, True),
        (batch.version + 1, False),
    ):
        if should_compact:
            upkeep.compact(warehouse, LEDGER)
        feed = sorted(
            warehouse.tables()
            .changes(LEDGER, since_version)
            .select("transaction_id", VERSION, DELETED)
            .collect()
        )
        assert {row[0]: row[1:] for row in feed} == {
            key: change
            for key, change in last_change.items()
            if change[0] > since_version
        }
        assert collect_tuples(warehouse.read(LEDGER), "transaction_id") == {
            (txn_id,) for txn_id in rows
        }


def test_change_feed_returns_none_beyond_retained_history(warehouse_with, monkeypatch):
    monkeypatch.setattr(warehouse_module, "MAX_FOLDED_PATCHES", 1)
    warehouse = warehouse_with(card_transactions=[posting(1), posting(2)])
    for txn_id in (1, 2):
        merge_changes(warehouse, LEDGER, deleted=[posting(txn_id)])
    upkeep.fold_corrections(warehouse)
    assert (
        warehouse.tables().changes(LEDGER, 0) is None
        and warehouse.read(LEDGER).isEmpty()
    )
    assert collect_tuples(
        warehouse.tables().changes(LEDGER, 1), "transaction_id", DELETED
    ) == {(2, True)}
    with warehouse.batch("start over") as batch:
        batch.replace(LEDGER, batch.tables.read(LEDGER))
    assert warehouse.tables().changes(LEDGER, 3) is None


def test_small_batch_prunes_token_buckets_and_still_replays_old_tokens(
    spark, warehouse_with
):
    approved_fields = {"used": True, "result_approved": True, "result_code": "APPROVED"}
    warehouse = warehouse_with(
        **single_card_tables(),
        transaction_tokens=[
            token(f"t{n}", **approved_fields, result_transaction_id=n)
            for n in range(5000)
        ],
    )
    upkeep.compact(warehouse, TOKENS)
    bucket_files = list_data_files(warehouse, TOKENS)
    file_by_token = collect_by_key(
        warehouse.read(TOKENS).select("token", input_file_name().alias("file")),
        "token",
        "file",
    )
    payments.issue_tokens(
        warehouse, create_df(spark, TERMINAL_REQUESTS, [request(1, call_type="TOKEN")])
    )
    new_token = warehouse.read(payments.TOKEN_REQUESTS).first().token

    attempts = [
        request(2, token=new_token),
        request(3, token=new_token),
        request(4, token="t7", requested_at=at(days=900)),
    ]
    mark_request = request(5, call_type="MARK", token="t8", result_code="CARD_BLK")
    pruned_files = [
        path
        for path in bucket_files
        if not any(
            f"/{path.parent.name}/" in file_by_token[value] for value in ("t7", "t8")
        )
    ]
    assert len(bucket_files) == 32 and len(pruned_files) >= 30
    with unreadable(pruned_files):
        payments.process_payments(
            warehouse, create_df(spark, TERMINAL_REQUESTS, attempts)
        )
        payments.mark_tokens(
            warehouse, create_df(spark, TERMINAL_REQUESTS, [mark_request])
        )
    responses = collect_by_key(
        warehouse.read(payments.RESPONSES), "request_id", "outcome", "transaction_id"
    )
    assert responses == {2: ("DECIDED", 1), 3: ("REPLAY", 1), 4: ("REPLAY", 7)}

    with unreadable(bucket_files):
        upkeep.cluster_recent_rows(warehouse)
    assert sorted(warehouse.tables().layouts[TOKENS.name].buckets.values()) == [1, 32]
    validation_requests = [
        request(i, token=value)
        for i, value in enumerate([new_token, "t8", "t9", "unknown", None])
    ]
    with warehouse.batch("ask") as batch:
        batch.append(
            TERMINAL_REQUESTS, create_df(spark, TERMINAL_REQUESTS, validation_requests)
        )
    codes = collect_by_key(
        tokens.validate_tokens(spark, warehouse.root), "request_id", "result_code"
    )
    assert codes == {0: "APPROVED", 1: "CARD_BLK", 2: "APPROVED", 3: None, 4: None}
    assert warehouse.read(TOKENS).count() == 5001


def test_token_table_is_rewritten_when_many_old_rows_change(warehouse_with):
    warehouse = warehouse_with(transaction_tokens=[token(f"t{i}") for i in range(300)])
    upkeep.compact(warehouse, TOKENS)
    for n_used, n_patches in ((3, 1), (40, 0)):
        merge_changes(
            warehouse, TOKENS, [token(f"t{i}", used=True) for i in range(n_used)]
        )
        upkeep.cluster_recent_rows(warehouse)
        layout = warehouse.tables().layouts[TOKENS.name]
        assert (len(layout.parts), len(layout.patches)) == (1, n_patches)
        assert collect_tuples(warehouse.read(TOKENS).groupBy("used").count()) == {
            (True, n_used),
            (False, 300 - n_used),
        }


def test_stream_compacts_and_clusters_its_changes_at_patch_thresholds(
    spark, warehouse_with, tmp_path, monkeypatch
):
    monkeypatch.setattr(upkeep, "MAX_PATCHES", 3)
    monkeypatch.setattr(upkeep, "MAX_PATCH_BYTES", 1)
    warehouse = warehouse_with(
        card_transactions=list(map(posting, range(4))), transaction_tokens=[token("t")]
    )
    for txn_id in range(4):
        write_rows(tmp_path / f"{txn_id}.parquet", LEDGER, [posting(txn_id, 99)])

    def apply_corrections(batch, batch_df):
        batch.merge(LEDGER, batch_df)
        batch.merge(
            TOKENS, batch.tables.read(TOKENS).withColumn("card_id", col("card_id") + 1)
        )

    start_stream(
        "correct",
        warehouse,
        read_feed(spark, str(tmp_path), LEDGER, 1),
        apply_corrections,
    ).awaitTermination()
    assert [
        len(warehouse.tables().layouts[table.name].patches)
        for table in (LEDGER, TOKENS)
    ] == [1, 1]
    assert collect_by_key(
        warehouse.read(LEDGER), "transaction_id", "amount"
    ) == dict.fromkeys(range(4), 99)
    assert collect_by_key(warehouse.read(TOKENS), "token", "card_id") == {"t": 5}
