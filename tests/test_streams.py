"""Test streams across micro-batches: redelivered and late rows, restarts, and interleaved writes by other jobs."""

from datetime import timedelta
from itertools import count
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException

from cardwright.jobs import back_office, loading, upkeep
from cardwright.jobs.payments import DECISIONS, RESPONSES
from cardwright.model.entities import ACCOUNT, CARD
from cardwright.model.tables import (
    ACCOUNTS,
    INTAKE_LINES,
    LEDGER,
    OFFICE_EVENTS,
    TERMINAL_REQUESTS,
    TOKENS,
)
from cardwright.queries import streams
from cardwright.sources.files import Folder
from cardwright.sources.warehouse import MAX_SMALL_PARTS
from cardwright.streaming import history, ledger, monitoring, payments
from cardwright.streaming.runner import read_feed, start_stream
from tests.builders import (
    account,
    at,
    collect_by_key,
    card,
    merge_changes,
    clearing_line,
    event,
    limit_update_event,
    single_card_tables,
    only_days_readable,
    posting,
    request,
    collect_rows,
    token,
    collect_tuples,
    unreadable,
    write_rows,
)
from tests.one_by_one import Bank


@pytest.fixture
def feeder(spark, tmp_path):
    """Return a factory for callables that write one file per feed and run the stream until it has caught up."""
    file_ids = count()

    def make_feeder(stream_fn, warehouse, *tables, **options):
        def run_batch(*rows_per_feed):
            for table, rows in zip(tables, rows_per_feed):
                write_rows(
                    tmp_path / table.name / f"{next(file_ids)}.parquet", table, rows
                )
            feeds = (
                read_feed(spark, str(tmp_path / table.name), table) for table in tables
            )
            stream_fn(warehouse, *feeds, **options).awaitTermination()

        return run_batch

    return make_feeder


def crash_before_checkpoint_commit(monkeypatch, run_batch, rows):
    """Fail the stream after the batch is published but before Spark commits it to the checkpoint."""
    original_create_text = Folder.create_text

    def publish_and_crash(*args):
        original_create_text(*args)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Folder, "create_text", publish_and_crash)
        run_batch(rows)


def test_streaming_authorization_matches_sequential_reference(spark, awkward_dir):
    bank = Bank(awkward_dir)
    expected = {row["request_id"]: bank.authorize(row)[0] for row in bank.requests}
    assert (
        collect_by_key(
            streams.stream_authorize(spark, awkward_dir), "request_id", "code"
        )
        == expected
    )


def test_idempotent_stream_matches_sequential_reference(spark, awkward_dir):
    bank = Bank(awkward_dir)
    expected = {row["request_id"]: bank.attempt(row) for row in bank.requests}
    responses = streams.stream_idempotent(spark, awkward_dir)
    assert (
        collect_by_key(
            responses, "request_id", "outcome", "approved", "code", "transaction_id"
        )
        == expected
    )


def test_authorization_quarantines_late_requests_and_sees_postings_from_other_jobs(
    warehouse_with, feeder
):
    warehouse = warehouse_with(
        **single_card_tables(100),
        intake_lines=[clearing_line(1, transaction_type="PAY", amount="50")],
    )
    run_batch = feeder(payments.stream_authorize, warehouse, TERMINAL_REQUESTS)
    run_batch([request(2, 80)])
    loading.load_ledger_lines(warehouse, warehouse.read(INTAKE_LINES))
    run_batch([request(2, 80), request(1, 5), request(3, 70), request(4, 1)])

    assert collect_by_key(warehouse.read(DECISIONS), "request_id", "code") == {
        2: "APPROVED",
        3: "APPROVED",
        4: "INSUF_LIM",
    }
    assert collect_by_key(
        warehouse.read(payments.LATE_REQUESTS), "request_id", "amount"
    ) == {1: 5}
    assert collect_by_key(warehouse.read(LEDGER), "transaction_id", "amount") == {
        1: 80,
        2: 50,
        3: 70,
    }


def test_late_and_redelivered_requests_scan_no_ledger_partitions(
    warehouse_with, feeder
):
    warehouse = warehouse_with(
        **single_card_tables(100),
        card_transactions=[posting(1, 10, created_at=at(days=-2))],
    )
    upkeep.compact(warehouse, LEDGER)
    run_batch = feeder(payments.stream_authorize, warehouse, TERMINAL_REQUESTS)
    late_request, first_request, next_request = (
        request(request_id, 45, requested_at=at()) for request_id in (4, 5, 6)
    )
    run_batch([first_request])
    with only_days_readable(warehouse, LEDGER):
        run_batch([first_request, late_request])
    with only_days_readable(warehouse, LEDGER, 0):
        run_batch(
            [
                late_request,
                next_request,
                request(3, 1, requested_at=at()),
                request(7, requested_at=at(days=-2)),
                request(8, 1),
            ]
        )

    assert collect_by_key(warehouse.read(DECISIONS), "request_id", "code") == {
        5: "APPROVED",
        6: "APPROVED",
        8: "INSUF_LIM",
    }
    assert collect_by_key(
        warehouse.read(payments.LATE_REQUESTS), "request_id", "amount"
    ) == {3: 1, 4: 45, 7: 10}


def test_first_batch_without_payments_publishes_empty_tables(warehouse_with, feeder):
    warehouse = warehouse_with(**single_card_tables())
    feeder(payments.stream_authorize, warehouse, TERMINAL_REQUESTS)(
        [request(1, call_type="TOKEN")]
    )
    assert (
        warehouse.read(DECISIONS).isEmpty()
        and warehouse.read(payments.LATE_REQUESTS).isEmpty()
    )


def test_restart_after_crash_does_not_double_charge(
    warehouse_with, feeder, monkeypatch
):
    warehouse = warehouse_with(
        **single_card_tables(100), transaction_tokens=list(map(token, "abc"))
    )
    run_batch = feeder(payments.stream_idempotent, warehouse, TERMINAL_REQUESTS)
    run_batch([request(1, 30, token="a")])
    crash_before_checkpoint_commit(monkeypatch, run_batch, [request(2, 30, token="b")])
    run_batch(
        [
            request(2, 30, token="b"),
            request(3, 40, token="c"),
            request(4, 30, token="b", requested_at=at(days=9)),
        ]
    )

    assert collect_by_key(
        warehouse.read(RESPONSES), "request_id", "outcome", "transaction_id"
    ) == {
        1: ("DECIDED", 1),
        2: ("DECIDED", 2),
        3: ("DECIDED", 3),
        4: ("REPLAY", 2),
    }
    assert warehouse.read(LEDGER).count() == 3


def test_restart_after_crash_does_not_double_count_postings(
    warehouse_with, feeder, monkeypatch
):
    warehouse = warehouse_with(**single_card_tables())
    run_batch = feeder(ledger.stream_balance, warehouse, LEDGER)
    run_batch([posting(1, 1)])
    crash_before_checkpoint_commit(monkeypatch, run_batch, [posting(2, 10)])
    run_batch([posting(3, 100, created_at=at(days=-300))])
    balances = warehouse.read(ledger.STREAMED_BALANCES.name)
    assert collect_by_key(balances, "account_id", "row_count", "current_balance") == {
        1: (3, 111)
    }


def test_streamed_balances_track_account_inserts_and_deletes_and_preserve_totals(
    warehouse_with, feeder
):
    warehouse = warehouse_with(accounts=[account(1), account(2)])
    run_batch = feeder(ledger.stream_balance, warehouse, LEDGER)

    def get_balances():
        return collect_by_key(
            warehouse.read(ledger.STREAMED_BALANCES.name),
            "account_id",
            "row_count",
            "current_balance",
        )

    run_batch([posting(1, 1)])
    merge_changes(
        warehouse, ACCOUNTS, [account(1, 50), account(3)], deleted=[account(2)]
    )
    run_batch([posting(2, 10), posting(3, 7, account_id=3)])
    assert get_balances() == {1: (2, 11), 3: (1, 7)}

    with warehouse.batch("reload") as batch:
        batch.replace(ACCOUNTS, batch.tables.read(ACCOUNTS))
    run_batch([posting(4, 100)])
    assert get_balances() == {1: (3, 111), 3: (1, 7)}


def test_request_windows_recover_from_crash_and_count_late_but_not_redelivered_requests(
    warehouse_with, feeder, monkeypatch
):
    warehouse = warehouse_with()
    run_batch = feeder(monitoring.stream_request_windows, warehouse, TERMINAL_REQUESTS)
    run_batch([request(1), request(9, requested_at=at(5))])
    crash_before_checkpoint_commit(monkeypatch, run_batch, [request(2)])
    run_batch([request(1), request(2), request(3)])
    counts = collect_by_key(
        warehouse.read(monitoring.REQUEST_WINDOWS), "window_start", "request_count"
    )
    assert counts == {at(-5): 3, at(0): 4, at(5): 1}


def test_request_windows_count_arbitrarily_late_requests(warehouse_with, feeder):
    warehouse = warehouse_with()
    run_batch = feeder(monitoring.stream_request_windows, warehouse, TERMINAL_REQUESTS)
    run_batch([request(1, requested_at=at(5))])
    run_batch([request(2), request(3, requested_at=at(days=-400))])
    counts = collect_by_key(
        warehouse.read(monitoring.REQUEST_WINDOWS), "window_start", "request_count"
    )
    assert counts == {
        at(-5, days=-400): 1,
        at(days=-400): 1,
        at(-5): 1,
        at(0): 2,
        at(5): 1,
    }


def test_hot_request_id_is_deduplicated_before_shuffle_and_counted_once(
    spark, warehouse_with, feeder
):
    skewed_df = spark.range(30_000, numPartitions=3).selectExpr(
        "if(id % 1000 = 1, id, 0) AS request_id"
    )
    counts_df = (
        monitoring.deduplicate_within_arrow_batches(skewed_df, "request_id")
        .groupBy("request_id")
        .count()
    )
    assert collect_by_key(counts_df, "request_id", "count") == {0: 3} | dict.fromkeys(
        range(1, 30_000, 1000), 1
    )

    warehouse = warehouse_with()
    feeder(monitoring.stream_request_windows, warehouse, TERMINAL_REQUESTS)(
        [request(1)] * 12_000 + [request(2)]
    )
    assert collect_by_key(
        warehouse.read(monitoring.REQUEST_WINDOWS), "window_start", "request_count"
    ) == {at(-5): 2, at(0): 2}


def test_late_request_merges_two_bursts(warehouse_with, feeder):
    def make_requests(*minutes):
        return [
            request(minute, requested_at=at(minute), token=f"t{minute % 2}")
            for minute in minutes
        ]

    def get_bursts():
        return collect_by_key(
            warehouse.read(monitoring.CARD_BURSTS),
            "first_at",
            "last_at",
            "request_count",
            "token_count",
        )

    warehouse = warehouse_with()
    run_batch = feeder(monitoring.stream_card_bursts, warehouse, TERMINAL_REQUESTS)
    run_batch(make_requests(1, 2, 3, 4, 5, 10, 11, 12, 13, 14, 30))
    assert get_bursts() == {at(1): (at(5), 5, 2), at(10): (at(14), 5, 2)}
    run_batch(make_requests(0, 7, 11))
    assert get_bursts() == {at(0): (at(14), 12, 2)}


def test_duplicates_are_matched_across_batches_and_midnight_in_any_arrival_order(
    warehouse_with, feeder
):
    def make_duplicate(transaction_id, minute):
        return posting(
            transaction_id, authorization_code="SAME", created_at=at(minute, hours=12)
        )

    warehouse = warehouse_with()
    run_batch = feeder(ledger.stream_duplicate_alerts, warehouse, LEDGER)
    run_batch([make_duplicate(1, 2)])
    upkeep.compact(warehouse, ledger.WATCHED_POSTINGS)
    run_batch([make_duplicate(2, -2), make_duplicate(3, -1)])
    run_batch([make_duplicate(4, -7)])
    alerts = collect_rows(warehouse.read(ledger.DUPLICATE_ALERTS))
    assert sorted((row["transaction_id"], row["duplicate_of"]) for row in alerts) == [
        (1, 2),
        (1, 3),
        (3, 2),
    ]


def test_late_duplicate_is_matched_without_scanning_intervening_partitions(
    warehouse_with, feeder
):
    def make_duplicate(transaction_id, age_days):
        return posting(
            transaction_id,
            authorization_code="SAME",
            created_at=at(seconds=transaction_id, days=-age_days),
        )

    warehouse = warehouse_with()
    run_batch = feeder(ledger.stream_duplicate_alerts, warehouse, LEDGER)
    run_batch([make_duplicate(1, 12), make_duplicate(2, 6), make_duplicate(3, 0)])
    watched_postings_dir = Path(urlparse(warehouse.root).path, ledger.WATCHED_POSTINGS)
    with unreadable(
        watched_postings_dir.rglob(f"dated_on={at(days=-6).date()}/*.parquet")
    ):
        run_batch([make_duplicate(4, 12), make_duplicate(5, 0)])
    assert collect_tuples(
        warehouse.read(ledger.DUPLICATE_ALERTS), "transaction_id", "duplicate_of"
    ) == {(4, 1), (5, 3)}


def test_running_stream_processes_one_new_file_per_batch(
    spark, warehouse_with, tmp_path
):
    def write_input_file(transaction_id):
        write_rows(
            tmp_path / ".draft",
            LEDGER,
            [posting(transaction_id, is_international=True)],
        )
        (tmp_path / ".draft").rename(tmp_path / f"{transaction_id}.parquet")

    write_input_file(1)
    warehouse = warehouse_with()
    feed = read_feed(spark, str(tmp_path), LEDGER, files_per_batch=1)
    query = ledger.stream_travel_alerts(warehouse, feed, every="200 milliseconds")
    try:
        write_input_file(2)
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert collect_by_key(
        warehouse.read(ledger.TRAVEL_ALERTS), "transaction_id", "card_id"
    ) == {1: 1, 2: 1}
    assert warehouse.tables().version == 2


def test_part_count_stays_bounded_over_fifty_batches(spark, warehouse_with, tmp_path):
    for i in range(50):
        write_rows(
            tmp_path / f"{i}.parquet", LEDGER, [posting(i, created_at=at(days=i % 3))]
        )
    warehouse, part_counts = warehouse_with(), []

    def append_postings(batch, batch_df):
        part_counts.extend(
            len(layout.parts) for layout in batch.tables.layouts.values()
        )
        batch.append(LEDGER, batch_df)

    feed = read_feed(spark, str(tmp_path), LEDGER, files_per_batch=1)
    start_stream("append", warehouse, feed, append_postings).awaitTermination()
    assert len(part_counts) == 49 and max(part_counts) < MAX_SMALL_PARTS
    assert collect_by_key(warehouse.read(LEDGER), "transaction_id", "created_at") == {
        n: at(days=n % 3) for n in range(50)
    }


def test_redelivered_line_is_not_loaded_again(warehouse_with, feeder):
    warehouse = warehouse_with(**single_card_tables())
    run_batch = feeder(ledger.stream_ledger_intake, warehouse, INTAKE_LINES)
    initial_lines = [clearing_line(5), clearing_line(6, amount="0")]
    run_batch(initial_lines)
    run_batch([*initial_lines, clearing_line(1)])
    totals = collect_by_key(
        ledger.file_control_totals(warehouse.tables()),
        "outcome",
        "line_count",
        "amount_total",
    )
    assert totals == {"LOADED": (2, 20), "CHECK": (1, None)}


def test_streamed_delete_is_logged_once_and_does_not_unblock_parent_delete(
    warehouse_with, feeder
):
    warehouse = warehouse_with(**single_card_tables())
    run_batch = feeder(history.stream_history, warehouse, OFFICE_EVENTS)
    card_delete = event(1, "CARD_DELETE", card_id=1)
    run_batch([card_delete])
    run_batch(
        [
            card_delete,
            event(2, "ACCOUNT_DELETE", account_id=1),
            event(3, "CARD_DELETE", card_id=1),
        ]
    )
    assert collect_by_key(warehouse.read(CARD.history), "event_id", "operation") == {
        1: "D"
    }
    assert warehouse.read(ACCOUNT.history).isEmpty()


def test_write_by_another_job_refreshes_references_that_block_parent_deletes(
    warehouse_with, feeder
):
    warehouse = warehouse_with(
        **{**single_card_tables(), "accounts": [account(1), account(2)]}
    )
    run_batch = feeder(history.stream_history, warehouse, OFFICE_EVENTS)
    run_batch([event(1, "CARD_DELETE", card_id=1)])
    merge_changes(warehouse, CARD.table, [card(2, account_id=2)])
    run_batch(
        [
            event(1 + account_id, "ACCOUNT_DELETE", account_id=account_id)
            for account_id in (1, 2)
        ]
    )
    assert collect_tuples(warehouse.read(ACCOUNTS), "account_id") == {(2,)}


def test_out_of_order_event_is_rejected_as_late(warehouse_with, feeder):
    warehouse = warehouse_with(**single_card_tables(1000))
    run_batch = feeder(history.stream_history, warehouse, OFFICE_EVENTS)
    run_batch([limit_update_event(2, 1, 3000)])
    run_batch([limit_update_event(1, 1, 2000)])
    back_office.publish_versions(warehouse, ACCOUNT)
    assert collect_by_key(
        warehouse.read(ACCOUNT.versions), "version_no", "credit_limit"
    ) == {1: 1000, 2: 3000}
    assert collect_by_key(
        warehouse.read(back_office.REFUSED_CHANGES), "event_id", "refusal"
    ) == {1: "LATE"}


def test_abandoned_tokens_are_reported_once_request_event_time_passes_expiry(
    warehouse_with, feeder
):
    def make_token(value, minute):
        return token(value, requested_at=at(minute), expires_at=at(minute + 10))

    def get_abandoned_tokens():
        return sorted(
            row["token"]
            for row in collect_rows(warehouse.read(monitoring.ABANDONED_TOKENS))
        )

    warehouse = warehouse_with()
    run_batch = feeder(
        monitoring.stream_abandoned_tokens,
        warehouse,
        TOKENS,
        TERMINAL_REQUESTS,
        delay=timedelta(0),
    )
    run_batch(
        [make_token("in time", 0), make_token("too late", 0)],
        [request(1, requested_at=at(10))],
    )
    assert get_abandoned_tokens() == []
    attempt_minutes = {"in time": 10, "too late": 11, "ahead of its token": 25}
    run_batch(
        [],
        [
            request(minute, token=value, requested_at=at(minute))
            for value, minute in attempt_minutes.items()
        ],
    )
    assert get_abandoned_tokens() == ["too late"]
    run_batch([make_token("ahead of its token", 20), make_token("last", 30)], [])
    assert get_abandoned_tokens() == ["too late"]
    monitoring.expire_waiting_tokens(warehouse)
    monitoring.expire_waiting_tokens(warehouse)
    assert get_abandoned_tokens() == ["last", "too late"]


def test_rows_three_days_late_leave_no_false_abandoned_token_reports(
    warehouse_with, feeder
):
    warehouse = warehouse_with()
    run_batch = feeder(
        monitoring.stream_abandoned_tokens, warehouse, TOKENS, TERMINAL_REQUESTS
    )
    later_token = token("later", requested_at=at(days=3), expires_at=at(10, days=3))
    run_batch(
        [token("used"), token("unused"), later_token],
        [request(1, token="slow"), request(2, requested_at=at(days=3))],
    )
    assert set(
        collect_by_key(warehouse.read(monitoring.ABANDONED_TOKENS), "token", "card_id")
    ) == {"used", "unused"}

    late_attempts = [
        request(3, token="used", requested_at=at(10)),
        request(4, token="unused", requested_at=at(11)),
    ]
    run_batch([token("slow")], late_attempts)
    run_batch([], late_attempts)
    assert set(
        collect_by_key(warehouse.read(monitoring.ABANDONED_TOKENS), "token", "card_id")
    ) == {"unused"}
    assert collect_by_key(
        warehouse.read(monitoring.WITHDRAWN_REPORTS), "token", "presented_at"
    ) == {"used": at(10)}
