"""Test renewals, the issuance audit, the request funnel and registry intake against hand-computed results."""

from datetime import date, datetime

from cardwright.jobs import cards as card_jobs
from cardwright.jobs import loading
from cardwright.model.tables import (
    CARD_BINS,
    CARD_REQUESTS,
    CARDS,
    OFFICE_EVENTS,
    PERSON_PHONES,
    REGISTRY_RECORDS,
)
from cardwright.queries import cards
from cardwright.sources.warehouse import Warehouse
from cardwright.views import register_views
from tests.builders import (
    BINS,
    CREDIT_BIN,
    DEBIT_BIN,
    LONG_AGO,
    NOON,
    account,
    at,
    block,
    collect_by_key,
    card,
    card_bin,
    card_request,
    event,
    create_df,
    issuer,
    single_card_tables,
    person,
    registry_record,
    collect_tuples,
    write_extract,
)

FIRST_RENEWAL_ID = card_jobs.RENEWAL_IDS_ABOVE + 1


def make_expiring_card(card_id, month="07", year="2024", **overrides):
    return card(card_id, expiry_month=month, expiry_year=year, **overrides)


def test_renewal_hold_reasons_apply_in_priority_order(spark, extract):
    extract_dir = extract(
        persons=[person(1), person(2, status="DEC")],
        accounts=[account(1), account(2, person_id=2)],
        card_bins=[*BINS, card_bin("990003", "CRD", active=False)],
        card_blocks=[block(1, 1, active=False), block(2, 7), block(3, 8), block(4, 8)],
        cards=[
            *[
                make_expiring_card(1),
                make_expiring_card(2, "02", bin=DEBIT_BIN),
                make_expiring_card(3, "08"),
                make_expiring_card(4, status="CAN"),
            ],
            *[
                make_expiring_card(5, "7", account_id=2),
                make_expiring_card(6, account_id=2, bin="990003"),
                make_expiring_card(7, bin="990003"),
            ],
            *[
                make_expiring_card(8),
                make_expiring_card(9, year="0000"),
                make_expiring_card(10, "07\n", card_request_id=FIRST_RENEWAL_ID + 5),
            ],
        ],
    )
    july_end = date(2024, 7, 31)
    unreadable_result = (None, "EXPIRY_UNREADABLE", None, None)
    result_df = cards.renew_expiring_cards(spark, extract_dir)
    assert collect_by_key(
        result_df, "card_id", "expires_on", "outcome", "card_type", "new_request_id"
    ) == {
        1: (july_end, "REQUESTED", "CRD", FIRST_RENEWAL_ID + 6),
        2: (date(2024, 2, 29), "REQUESTED", "DEB", FIRST_RENEWAL_ID + 7),
        6: (july_end, "OWNER_INACTIVE", None, None),
        7: (july_end, "BIN_INACTIVE", None, None),
        8: (july_end, "BLOCKED", None, None),
    } | dict.fromkeys(
        (5, 9, 10), unreadable_result
    )


def test_card_is_renewed_once_and_approved_replacement_passes_audit(
    spark, warehouse_with
):
    seed_tables = {
        **single_card_tables(),
        "cards": [
            make_expiring_card(1),
            make_expiring_card(2),
            make_expiring_card(3, "08"),
        ],
        "card_blocks": [block(1, 2)],
    }
    warehouse = warehouse_with(
        **seed_tables,
        card_issuers=[issuer(1)],
        card_requests=[card_request(n) for n in (1, 2, 3)],
    )
    july = datetime(2024, 7, 1)
    august = datetime(2024, 8, 1)
    card_jobs.renew_expiring_cards(warehouse, july)
    assert collect_by_key(
        warehouse.read(card_jobs.HELD_RENEWALS), "card_id", "outcome"
    ) == {2: "BLOCKED"}

    # The card number is synthetic test data.
    approval = event(
        2, "CARD_REVIEW", card_request_id=FIRST_RENEWAL_ID, pan="9900017777774321"
    )
    events_df = create_df(
        spark, OFFICE_EVENTS, [event(1, "BLOCK_LIFT", block_id=1), approval]
    )
    card_jobs.apply_blocks(warehouse, events_df)
    card_jobs.issue_cards(warehouse, events_df)
    card_jobs.renew_expiring_cards(warehouse, august)

    renewals = collect_by_key(
        warehouse.read(card_jobs.RENEWALS), "card_id", "card_request_id"
    )
    assert renewals == {
        1: FIRST_RENEWAL_ID,
        2: FIRST_RENEWAL_ID + 1,
        3: FIRST_RENEWAL_ID + 2,
    }
    renewal_requests_df = warehouse.read(CARD_REQUESTS).where(
        "requested_by = 'SYSTEM' AND status = 'ACT'"
    )
    assert collect_by_key(
        renewal_requests_df, "card_request_id", "requested_at", "reviewed_by"
    ) == {
        FIRST_RENEWAL_ID: (july, "clerk"),
        FIRST_RENEWAL_ID + 1: (august, None),
        FIRST_RENEWAL_ID + 2: (august, None),
    }
    assert collect_by_key(
        warehouse.tables().appended(CARDS), "card_id", "card_request_id"
    ) == {4: FIRST_RENEWAL_ID}
    assert warehouse.read(card_jobs.HELD_RENEWALS).isEmpty()
    assert cards.card_issuance_audit(spark, warehouse.root).isEmpty()


def test_issuance_audit_reports_all_violations_without_false_positives(spark, extract):
    extract_dir = extract(
        accounts=[account(1)],
        card_issuers=[issuer(1, status="INA")],
        card_bins=[*BINS, card_bin("990003", "CRD", issuer_id=2)],
        cards=[
            card(1),
            card(2),
            card(3, bin="000000"),
            card(4),
            card(5, bin=DEBIT_BIN, card_request_id=1),
        ],
        card_requests=[
            card_request(1),
            card_request(2, reviewed_at=NOON, rejection_reason=""),
            card_request(3, account_id=9, card_type="crd", reviewed_at=None),
        ],
    )
    findings_by_card = {
        2: "NOT_APPROVED ISSUED_BEFORE_REVIEW",
        3: "NOT_APPROVED ACCOUNT_DIFFERS",
    }
    findings_by_card |= {4: "REQUEST_MISSING", 5: "TYPE_DIFFERS"}
    assert collect_tuples(cards.card_issuance_audit(spark, extract_dir)) == {
        *(
            ("cards", str(card_id), finding)
            for card_id, findings in findings_by_card.items()
            for finding in findings.split()
        ),
        ("card_requests", "3", "ACCOUNT_MISSING"),
        ("card_requests", "3", "BAD_CODE"),
        ("card_bins", "990003", "ISSUER_MISSING"),
    }


def test_funnel_uses_lower_median_wait_and_counts_each_request_once(spark, extract):
    wait_seconds = {1: 0.9, 2: 7, 3: 30, 4: 30, 5: -0.5}
    requests = [
        card_request(request_id, requested_at=NOON, reviewed_at=at(seconds=wait))
        for request_id, wait in wait_seconds.items()
    ]
    requests[1]["reviewed_by"], requests[2]["rejection_reason"] = "teller", ""
    requests.append(card_request(6, reviewed_at=None))
    extract_dir = extract(
        cards=[card(1), card(9, card_request_id=1), card(3)], card_requests=requests
    )
    assert collect_tuples(cards.card_request_funnel(spark, extract_dir)) == {
        (date(2024, 6, 1), "CRD", 5, 0, 1, 4, 1, 1, 7, 30),
        (LONG_AGO.date().replace(day=1), "CRD", 1, 1, 0, 0, 0, 0, None, None),
    }


def test_registry_load_is_idempotent_with_stable_ids_and_issuer_lookup(warehouse_with):
    phone = {"phone_number": "5551", "created_by": "clerk"}
    records = [
        registry_record(1, "person_phone", phone),
        registry_record(
            2, "card_bin", {"bin": "990007", "card_type": "CRD"}, issuer_id=2
        ),
        registry_record(3, "card_bin", {"bin": "990007", "card_type": "DEB"}),
        registry_record(4, "card_bin", {"bin": "990007", "card_type": "CRD"}),
        registry_record(5, "card_bin", {"bin": CREDIT_BIN, "card_type": "CRD"}),
        registry_record(6, "person_phone", phone),
        registry_record(7, "person_phone", {**phone, "country_code": None}),
        registry_record(8, "person", phone),
    ]
    seed_tables = {**single_card_tables(), "persons": [person(1, phones=[{"id": 40}])]}
    warehouse = warehouse_with(
        **seed_tables, card_issuers=[issuer(1)], registry_records=records
    )
    for max_id in (3, 8):
        loading.load_registry_records(
            warehouse, warehouse.read(REGISTRY_RECORDS).where(f"record_id <= {max_id}")
        )

    tables = warehouse.tables()
    assert collect_by_key(tables.appended(PERSON_PHONES), "id", "country_code") == {
        41: "+503",
        42: "+503",
    }
    assert collect_by_key(
        tables.appended(CARD_BINS), "bin", "card_type", "issuer_name"
    ) == {"990007": ("DEB", "Testcard")}
    quarantined = collect_by_key(
        tables.read(loading.REGISTRY_INTAKE.quarantine),
        "record_id",
        "outcome",
        "record_json",
    )
    expected_outcomes = {
        2: "FOREIGN_KEY",
        4: "UNIQUE",
        5: "UNIQUE",
        7: "REQUIRED",
        8: "UNREADABLE",
    }
    assert quarantined == {
        n: (outcome, records[n - 1]["record_json"])
        for n, outcome in expected_outcomes.items()
    }


def test_card_issuance_and_sql_views_work_without_issuer_and_request_tables(
    spark, tmp_path
):
    request_event = event(
        1, "CARD_REQUEST", card_request_id=50, account_id=1, card_type="CRD"
    )
    extract_dir = write_extract(
        tmp_path / "in",
        **single_card_tables(),
        office_events=[request_event],
        card_issuers=None,
        card_requests=None,
    )
    warehouse = Warehouse(spark.newSession(), str(tmp_path / "bank"), extract_dir)
    card_jobs.issue_cards(warehouse, warehouse.read(OFFICE_EVENTS))
    register_views(warehouse.tables())
    assert collect_tuples(
        warehouse.spark.table("card_requests"), "card_request_id", "status"
    ) == {(50, "ACT")}
