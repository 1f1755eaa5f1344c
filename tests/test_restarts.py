"""Test that a job that crashes just before committing changes nothing, and that reruns are idempotent."""

from datetime import datetime

import pytest

from cardwright.jobs import back_office, cards, closing, duplicates, loading, payments
from cardwright.model.tables import (
    INTAKE_LINES,
    OFFICE_EVENTS,
    REGISTRY_RECORDS,
    TERMINAL_REQUESTS,
)
from cardwright.plans.basics import run_concurrently
from cardwright.queries import statements
from cardwright.sources.files import Folder
from cardwright.sources.warehouse import create_scratch_warehouse
from tests.builders import to_multiset, collect_rows

NIGHTLY_RUN_TIME = datetime(2024, 7, 1)


class SimulatedCrash(Exception):
    pass


def snapshot_tables(warehouse):
    tables = warehouse.tables()
    names = sorted(warehouse.tables().layouts)
    return dict(
        zip(
            names,
            run_concurrently(
                tables.spark,
                lambda name: to_multiset(collect_rows(tables.read(name))),
                names,
            ),
        )
    )


def inject_crash(monkeypatch, after_publications):
    commit = Folder.create_text
    allowed_commits = iter(range(after_publications))

    def commit_or_crash(*args):
        if next(allowed_commits, None) is None:
            raise SimulatedCrash
        return commit(*args)

    monkeypatch.setattr(Folder, "create_text", commit_or_crash)


@pytest.mark.parametrize(
    ("job", "feeds"),
    [
        (payments.authorize_payments, [TERMINAL_REQUESTS]),
        (payments.process_payments, [TERMINAL_REQUESTS]),
        (payments.issue_tokens, [TERMINAL_REQUESTS]),
        (payments.mark_tokens, [TERMINAL_REQUESTS]),
        (payments.post_reversals, [OFFICE_EVENTS]),
        (duplicates.log_duplicates, []),
        (back_office.apply_office_changes, [OFFICE_EVENTS]),
        (back_office.deactivate, [OFFICE_EVENTS]),
        (back_office.merge_accounts, [OFFICE_EVENTS, INTAKE_LINES]),
        (cards.apply_blocks, [OFFICE_EVENTS]),
        (cards.issue_cards, [OFFICE_EVENTS]),
        (cards.renew_expiring_cards, []),
        (loading.load_registry_records, [REGISTRY_RECORDS]),
    ],
    ids=lambda value: getattr(value, "__name__", "feeds"),
)
def test_job_rerun_is_idempotent(spark, awkward_dir, job, feeds):
    warehouse = create_scratch_warehouse(spark, awkward_dir)
    job_args = [warehouse.read(feed) for feed in feeds] or [NIGHTLY_RUN_TIME]
    job(warehouse, *job_args)
    first_run_snapshot = snapshot_tables(warehouse)
    job(warehouse, *job_args)
    assert all(first_run_snapshot.values())
    assert snapshot_tables(warehouse) == first_run_snapshot


def test_nightly_close_resumes_after_crash_in_any_stage(
    spark, awkward_dir, monkeypatch
):
    warehouse = create_scratch_warehouse(spark, awkward_dir)
    intake_df = warehouse.read(INTAKE_LINES)
    stage_tables = [
        closing.RECEIPTS,
        closing.CLOSED_CYCLES,
        closing.SNAPSHOT,
        closing.RISK_REPORT,
    ]
    for num_completed in range(len(stage_tables)):
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            inject_crash(patch, after_publications=num_completed)
            closing.nightly_close(warehouse, intake_df, NIGHTLY_RUN_TIME)
        assert [
            name for name in stage_tables if warehouse.tables().has(name)
        ] == stage_tables[:num_completed]
    closing.nightly_close(warehouse, intake_df, NIGHTLY_RUN_TIME)

    resumed_summary_df = closing.build_nightly_summary(
        warehouse.tables(), intake_df, NIGHTLY_RUN_TIME
    )
    assert to_multiset(collect_rows(resumed_summary_df)) == to_multiset(
        collect_rows(statements.nightly_close(spark, awkward_dir))
    )
    assert not warehouse.read(closing.RISK_REPORT).isEmpty()
