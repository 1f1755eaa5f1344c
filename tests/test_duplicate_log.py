"""Test incremental updates to the duplicate log as the ledger changes, and the review of its entries."""

from datetime import datetime

from cardwright.jobs import back_office, duplicates, payments, upkeep
from cardwright.jobs.duplicates import DUPLICATE_LOG, REFUSED_REVIEWS, REVIEW_TRAIL
from cardwright.model.entities import TRANSACTION
from cardwright.model.tables import (
    DUPLICATE_REVIEWS,
    LEDGER,
    OFFICE_EVENTS,
    TERMINAL_REQUESTS,
)
from cardwright.operators.duplicates import duplicate_log
from cardwright.sources.warehouse import create_scratch_warehouse
from tests.builders import (
    NOON,
    at,
    collect_by_key,
    merge_changes,
    create_df,
    only_days_readable,
    posting,
    review,
    collect_tuples,
)

PAIR_COLUMNS = ("transaction_id", "duplicate_of")


def twin(transaction_id, created_at, **overrides):
    return posting(
        transaction_id, authorization_code="SAME", created_at=created_at, **overrides
    )


def test_incremental_run_reads_only_days_around_changed_rows(spark, warehouse_with):
    unique_postings = [posting(100 + day, created_at=at(days=day)) for day in range(12)]
    duplicate_chain = [twin(txn_id, at(txn_id, days=2)) for txn_id in (1, 2, 3)]
    amount_mismatch_pair = [twin(4, at(days=5)), twin(5, at(1, days=5), amount=11)]
    warehouse = warehouse_with(
        card_transactions=[
            *unique_postings,
            *duplicate_chain,
            *amount_mismatch_pair,
            twin(6, datetime(2024, 6, 24, 0, 1)),
        ]
    )
    upkeep.compact(warehouse, LEDGER)
    duplicates.log_duplicates(warehouse, at(days=20))

    with warehouse.batch("post late") as batch:
        batch.append(
            LEDGER, create_df(spark, LEDGER, [twin(7, datetime(2024, 6, 23, 23, 58))])
        )
    merge_changes(
        warehouse,
        LEDGER,
        [{**amount_mismatch_pair[1], "amount": 10}],
        deleted=[duplicate_chain[1]],
    )
    upkeep.fold_corrections(warehouse)
    with only_days_readable(warehouse, LEDGER, 2, 5, 8, 9):
        duplicates.log_duplicates(warehouse, at(days=21))
    with only_days_readable(warehouse, LEDGER):
        duplicates.log_duplicates(warehouse, at(days=22))

    first_run_pairs = [(2, 1), (3, 2)]
    second_run_pairs = [(3, 1), (5, 4), (6, 7)]
    expected = {
        (*pair, at(days=day))
        for day, pairs in ((20, first_run_pairs), (21, second_run_pairs))
        for pair in pairs
    }
    assert (
        collect_tuples(warehouse.read(DUPLICATE_LOG), *PAIR_COLUMNS, "detected_at")
        == expected
    )


def test_incremental_detection_matches_full_scans(spark, awkward_dir):
    warehouse = create_scratch_warehouse(spark, awkward_dir)
    expected = set()
    for update_ledger in (
        lambda: payments.authorize_payments(
            warehouse, warehouse.read(TERMINAL_REQUESTS).where("request_id < 100")
        ),
        lambda: back_office.apply_changes(
            warehouse, warehouse.read(OFFICE_EVENTS), [TRANSACTION]
        ),
        lambda: payments.authorize_payments(
            warehouse, warehouse.read(TERMINAL_REQUESTS)
        ),
    ):
        update_ledger()
        duplicates.log_duplicates(warehouse, NOON)
        full_scan_pairs = collect_tuples(
            duplicate_log(warehouse.read(LEDGER), NOON), *PAIR_COLUMNS
        )
        assert full_scan_pairs - expected
        expected |= full_scan_pairs
        assert collect_tuples(warehouse.read(DUPLICATE_LOG), *PAIR_COLUMNS) == expected


def test_latest_valid_review_sets_decision_and_persists_across_runs(
    spark, warehouse_with
):
    reviews = [
        *[review(1, 2, "CONFIRM")] * 2,
        review(2, 2, "DISMISS", actor="auditor", reviewed_at=at(1)),
        *[review(3, 3, "CONFIRM"), review(4, 3, "REOPEN"), review(5, 3, "confirm")],
        *[
            review(6, 3, "DISMISS", actor=None),
            review(7, 1, "CONFIRM"),
            review(8, 5, "CONFIRM"),
        ],
    ]
    duplicate_postings = [twin(txn_id, at(txn_id)) for txn_id in range(1, 6)]
    warehouse = warehouse_with(
        card_transactions=duplicate_postings[:4], duplicate_reviews=reviews
    )

    def run_jobs():
        duplicates.log_duplicates(warehouse, NOON)
        duplicates.apply_duplicate_reviews(warehouse, warehouse.read(DUPLICATE_REVIEWS))
        log_entries = collect_tuples(
            warehouse.read(DUPLICATE_LOG),
            *PAIR_COLUMNS,
            "review_count",
            "decision",
            "resolved",
            "resolved_by"
        )
        return log_entries, collect_by_key(
            warehouse.read(REFUSED_REVIEWS), "review_id", "refusal"
        )

    expected_entries = {
        (2, 1, 2, "DISMISS", True, "auditor"),
        (3, 2, 2, "REOPEN", False, None),
        (4, 3, 0, None, False, None),
    }
    expected_rejections = {5: "BAD_DECISION", 6: "MISSING_VALUE", 7: "NOT_LOGGED"}
    assert run_jobs() == (expected_entries, expected_rejections | {8: "NOT_LOGGED"})

    # The posting referenced by review 8 arrives late, and deleting posting 2 changes posting 3's nearest duplicate.
    with warehouse.batch("post late") as batch:
        batch.append(LEDGER, create_df(spark, LEDGER, duplicate_postings[4:]))
    merge_changes(warehouse, LEDGER, deleted=[duplicate_postings[1]])
    assert run_jobs() == (
        expected_entries
        | {(5, 4, 1, "CONFIRM", True, "clerk"), (3, 1, 2, "REOPEN", False, None)},
        expected_rejections,
    )
    assert sorted(
        collect_by_key(warehouse.read(REVIEW_TRAIL), "review_id", "decision")
    ) == [1, 2, 3, 4, 8]
