"""Edge case tests for integrity checks and master data. All people and numbers are synthetic."""

from datetime import date
from decimal import Decimal

from cardwright.queries import (
    back_office,
    cards,
    customers,
    history,
    integrity,
    loading,
)
from tests.builders import (
    account,
    at,
    block,
    collect_by_key,
    card,
    card_bin,
    clearing_line,
    event,
    line,
    limit_update_event,
    single_card_tables,
    person,
    posting,
    statement,
    token,
    collect_tuples,
)


def make_person_update_event(event_id, person_id, surname, status="ACT"):
    new_values = {
        "first_name": "Ana",
        "first_surname": surname,
        "birth_date": date(1980, 5, 17),
        "gender": "F",
    }
    return event(
        event_id,
        "PERSON_UPDATE",
        person_id=person_id,
        new_person={**new_values, "status": status},
    )


def make_close_event(event_id, entity, status="CAN", **values):
    return event(
        event_id,
        f"{entity}_CLOSE",
        new_status=status,
        **{f"{entity.lower()}_id": 1, **values},
    )


def test_intake_violations_are_reported_per_column(spark, extract):
    trip = {
        "departure_date": "2024-02-30",
        "return_date": "2024-01-01",
        "countries": "",
        "reported_by": "clerk",
    }
    lines = [
        clearing_line(1, amount="0.005", merchant_country="😀😀😀"),
        *[clearing_line(2, amount="0.004", currency=None, is_international="True")] * 2,
        clearing_line(3, amount="9999999999.995", origin=7),
        line(4, "card_travel_report", trip, card_id=None),
        line(5, "card_transaction", "[]"),
        line(6, "nonsense", {}),
    ]
    result_df = loading.check_intake_values(spark, extract(intake_lines=lines))
    assert collect_tuples(result_df, "line_id", "column_name", "violation") == {
        *[
            (2, "amount", "CHECK"),
            (2, "currency", "REQUIRED"),
            (2, "is_international", "TYPE"),
        ],
        *[
            (3, "amount", "TYPE"),
            (3, "origin", "TYPE"),
            (4, "card_id", "REQUIRED"),
            (4, "departure_date", "TYPE"),
        ],
        *[(5, "record_json", "UNREADABLE"), (6, "record_json", "UNREADABLE")],
    }


def test_code_lookup_requires_exact_match_in_corresponding_code_list(spark, extract):
    ledger = [
        posting(1, kind="WIT", origin="ATM", status="DEC"),
        posting(2, kind="pur", origin="ACT", status="ACT "),
    ]
    assert collect_tuples(
        loading.decode_codes(spark, extract(card_transactions=ledger))
    ) == {
        (1, "WIT", "Withdrawal", "ATM", "ATM Withdrawal", "DEC", "Deceased"),
        (2, "pur", None, "ACT", None, "ACT ", None),
    }


def test_unique_key_check_combines_stored_rows_and_deduplicated_lines(spark, extract):
    emails = [{"email": "a@x"}, {"email": "A@x"}, {}, {}]
    data_dir = extract(
        persons=[person(1, emails=emails, documents=[{"document_type": "PAS"}] * 2)],
        accounts=[account(1), account(2)],
        account_statements=[statement(1, date(2024, 6, 1), 0)],
        card_transactions=[
            posting(1),
            posting(2),
            *(posting(n, original_transaction_id=1) for n in (3, 4)),
        ],
        intake_lines=[
            *[line(1, "account", {"account_number": "A1"})] * 2,
            line(2, "account", '{"account_number": "A2"'),
            line(3, "account_statement", {"cutoff_date": "2024-06-01"}),
            line(4, "person_document", {"document_type": "PAS"}, person_id=None),
        ],
    )
    assert collect_tuples(integrity.check_unique_keys(spark, data_dir)) == {
        ("account_number", "A1", 1, 1),
        ("account_cutoff", "1|2024-06-01", 1, 1),
        ("person_document", "1|PAS", 2, 0),
        ("reversal", "1", 2, 0),
    }


def test_delete_is_rejected_for_every_reference_type(spark, extract):
    targets = [
        ("PERSON", 1),
        ("PERSON", 2),
        ("ACCOUNT", 1),
        ("CARD", 1),
        ("CARD", 9),
        ("CARD", None),
    ]
    targets += [("TRANSACTION", txn_id) for txn_id in (1, 2, 3)]
    data_dir = extract(
        **single_card_tables()
        | {"persons": [person(1, phones=[{}, None]), person(2, emails=[None])]},
        card_blocks=[block(1, active=False)],
        card_transactions=[
            posting(1),
            posting(2, original_transaction_id=1),
            posting(3, status="CAN"),
        ],
        transaction_tokens=[token("t", result_transaction_id=1)],
        office_events=[
            event(event_id, f"{entity}_DELETE", **{f"{entity.lower()}_id": key})
            for event_id, (entity, key) in enumerate(targets)
        ],
    )
    actual = collect_by_key(
        integrity.check_deletes(spark, data_dir),
        "event_id",
        "outcome",
        "reference_count",
    )
    assert [actual[event_id] for event_id in range(len(targets))] == [
        *[
            ("REFUSED", 2),
            ("ALLOWED", 0),
            ("REFUSED", 4),
            ("REFUSED", 5),
            ("NOT_FOUND", None),
            ("NOT_FOUND", None),
        ],
        *[("REFUSED", 2), ("REFUSED", 1), ("ALLOWED", 0)],
    ]


def test_person_list_violations_are_reported_by_position(spark, extract):
    primary = {"is_primary": True, "status": "ACT"}
    lists = {
        "emails": [
            None,
            primary,
            {"id": 7, **primary},
            {"id": 7, **primary},
            {"id": 1, **primary, "status": "INA"},
        ],
        "documents": [{"id": 2, "document_type": "pas"}],
        "addresses": [
            {"id": n, "address_type": "WRK", "is_mailing": True, "status": "ACT"}
            for n in (4, 3)
        ],
        "beneficiaries": [{"id": 5, "status": "ACT "}],
    }
    assert collect_tuples(
        integrity.check_person_lists(
            spark, extract(persons=[person(1, **lists), person(2, phones=[])])
        )
    ) == {
        (1, "emails", 2, "EXTRA_PRIMARY", None, None),
        (1, "emails", 4, "EXTRA_PRIMARY", 7, None),
        (1, "documents", 1, "BAD_TYPE", 2, "pas"),
        (1, "documents", 1, "BAD_STATUS", 2, None),
        (1, "addresses", 1, "EXTRA_MAILING", 4, None),
        (1, "beneficiaries", 1, "BAD_STATUS", 5, "ACT "),
    }


def test_person_history_records_before_image_of_each_change(spark, extract):
    data_dir = extract(
        persons=[person(1, middle_name="Sol"), person(2, phones=[{}])],
        office_events=[
            *[
                make_person_update_event(3, 1, "Paz"),
                make_person_update_event(1, 1, "Mora"),
                make_person_update_event(1, 1, "Mora"),
                make_person_update_event(2, 1, None),
            ],
            *[
                event(4, "PERSON_DELETE", person_id=1),
                make_person_update_event(5, 1, "Gone"),
                event(6, "PERSON_DELETE", person_id=2),
            ],
        ],
    )
    columns = [
        "first_surname",
        "middle_name",
        "updated_by",
        "updated_at",
        "recorded_at",
        "recorded_by",
        "operation",
    ]
    assert collect_by_key(
        history.person_history(spark, data_dir), "event_id", *columns
    ) == {
        1: ("Ruiz", "Sol", None, None, at(1), "SYSTEM", "U"),
        3: ("Mora", None, "clerk", at(1), at(3), "SYSTEM", "U"),
        4: ("Paz", None, "clerk", at(3), at(4), "SYSTEM", "D"),
    }


def test_account_merge_validates_inserts_against_existing_accounts(spark, extract):
    def make_account_line(line_id, account_number):
        return line(
            line_id,
            "account",
            {
                "account_number": account_number,
                "account_type": "SAV",
                "created_by": "clerk",
            },
        )

    data_dir = extract(
        persons=[person(1)],
        accounts=list(map(account, (1, 2, 3))),
        office_events=[
            limit_update_event(1, 1, 1000),
            event(2, "ACCOUNT_DELETE", account_id=2),
            limit_update_event(3, 4, 5),
        ],
        intake_lines=[make_account_line(1, "NEW"), make_account_line(2, "A2")],
    )
    assert collect_tuples(history.account_merge(spark, data_dir)) == {
        ("UPDATED", 1, "A1", 1, "CRD", "USD", 1000, "ACT", "clerk", at(1)),
        ("UNCHANGED", 3, "A3", 1, "CRD", "USD", 1000, "ACT", None, None),
        ("INSERTED", 1, "NEW", 1, "SAV", "USD", None, "ACT", None, None),
    }


def test_soft_deactivate_applies_latest_closure_without_cascading(spark, extract):
    events = [
        make_close_event(1, "PERSON", reason="moved"),
        make_close_event(2, "PERSON", "INA", actor=None),
        make_close_event(3, "PERSON", "ACT"),
    ]
    events += [
        make_close_event(4, "CARD", reason="lost"),
        make_close_event(5, "ACCOUNT", "can"),
        make_close_event(6, "ACCOUNT", account_id=9),
    ]
    assert collect_tuples(
        history.soft_deactivate(
            spark, extract(**single_card_tables(), office_events=events)
        )
    ) == {
        ("PERSON", 1, "ACT", "INA", None, at(2), None, at(2), None, 2),
        ("CARD", 1, "ACT", "CAN", "clerk", at(4), None, None, None, 1),
    }


def test_account_change_takes_effect_at_event_timestamp(spark, extract):
    timestamps = [at(-1), at(0), at(5, microseconds=-1), at(5), at(9)]
    data_dir = extract(
        accounts=[account(1, 100, created_at=at(0))],
        card_transactions=[
            *(posting(n, created_at=ts) for n, ts in enumerate(timestamps)),
            posting(9, account_id=9),
        ],
        office_events=[
            limit_update_event(5, 1, 200),
            limit_update_event(6, 1, 300, occurred_at=at(5)),
            limit_update_event(9, 1, None, "BLO"),
        ],
    )
    result_df = history.account_state_as_of(spark, data_dir)
    assert collect_by_key(
        result_df, "transaction_id", "existed", "credit_limit", "account_status"
    ) == {
        **dict.fromkeys([0, 9], (False, None, None)),
        **dict.fromkeys([1, 2], (True, 100, "ACT")),
        3: (True, 300, "ACT"),
        4: (True, None, "BLO"),
    }


MIXED_CHANGES = {
    "accounts": [
        account(1, 100),
        account(2, 100),
        account(3, 100),
        account(4, created_at=at(3)),
    ],
    "office_events": [
        *[
            limit_update_event(1, 1, 200),
            make_close_event(2, "ACCOUNT", reason="debt"),
            limit_update_event(3, 1, 300),
            make_close_event(4, "ACCOUNT", "BLO"),
        ],
        *[
            event(5, "ACCOUNT_DELETE", account_id=2),
            make_close_event(6, "ACCOUNT", account_id=2),
            limit_update_event(7, 9, 1),
        ],
        event(8, "ACCOUNT_DELETE", account_id=3, occurred_at=at(2)),
    ],
}


def test_update_after_closure_preserves_closure_audit_fields(spark, extract):
    assert collect_tuples(
        back_office.apply_office_changes(spark, extract(**MIXED_CHANGES))
    ) == {
        (
            "ACCOUNT",
            1,
            3,
            1,
            False,
            "ACT",
            "A1",
            300,
            "clerk",
            at(3),
            "clerk",
            at(2),
            "debt",
        ),
        ("ACCOUNT", 2, 1, 1, True, *[None] * 8),
        ("ACCOUNT", 3, 1, 0, True, *[None] * 8),
    }


def test_point_in_time_extract_includes_rows_deleted_later(spark, extract):
    assert collect_tuples(
        back_office.point_in_time_extract(spark, extract(**MIXED_CHANGES), as_of=at(2))
    ) == {
        ("ACCOUNT", 1, "CAN", "A1", 200, 1),
        ("ACCOUNT", 2, "ACT", "A2", 100, 1),
    }


def test_card_and_owner_status_as_of_transaction_time(spark, extract):
    data_dir = extract(
        persons=[person(1, created_at=at(1))],
        accounts=[account(1)],
        cards=[card(1, created_at=at(0))],
        card_blocks=[block(1)],
        card_transactions=[
            posting(minute, account_id=9, created_at=at(minute))
            for minute in range(-1, 5)
        ],
        office_events=[
            make_close_event(2, "PERSON", "INA"),
            make_close_event(3, "CARD"),
            make_person_update_event(4, 1, "Mora", "DEC"),
        ],
    )
    result_df = back_office.card_state_as_of(spark, data_dir)
    assert collect_by_key(
        result_df, "transaction_id", "existed", "card_status", "owner_status"
    ) == {
        -1: (False, None, None),
        0: (True, "ACT", None),
        1: (True, "ACT", "ACT"),
        2: (True, "ACT", "INA"),
        3: (True, "CAN", "INA"),
        4: (True, "CAN", "DEC"),
    }


def test_resolve_bin_ignores_spaces_and_hyphens(spark, extract):
    pans = [
        "99 00-0177 7777 4321 ",
        "1234567777774321",
        "990001777777432",
        "9900.0177.7777.4321",
        None,
    ]
    reviews = [
        event(event_id, "CARD_REVIEW", pan=pan) for event_id, pan in enumerate(pans)
    ]
    data_dir = extract(
        card_bins=[card_bin("990001", "DEB", active=False)], office_events=reviews
    )
    assert collect_tuples(cards.resolve_bin(spark, data_dir)) == {
        (0, "RESOLVED", "990001", "9900-****-****-4321", "Testcard", "DEB", False),
        (1, "UNKNOWN_BIN", "123456", "1234-****-****-4321", None, None, None),
        *((event_id, "MALFORMED", *[None] * 5) for event_id in (2, 3)),
    }


def test_active_beneficiary_shares_must_sum_to_100(spark, extract):
    def make_shares(*percentages, status="ACT"):
        return [
            {"percentage": value and Decimal(value), "status": status}
            for value in percentages
        ]

    share_lists = [
        make_shares(*["33.33"] * 3),
        make_shares("150", "-50", None) + make_shares("1", status="CAN"),
        make_shares("9", status="INA"),
    ]
    data_dir = extract(
        persons=[
            person(person_id, beneficiaries=shares)
            for person_id, shares in enumerate([*share_lists, [None], None])
        ]
    )
    assert collect_tuples(customers.beneficiary_shares(spark, data_dir)) == {
        (0, 3, Decimal("99.99"), False),
        (1, 3, 100, True),
    }


def test_document_is_valid_through_expiry_date(spark, extract):
    def make_documents(*expiries, status="ACT"):
        return [{"expiry_date": expiry, "status": status} for expiry in expiries]

    june, july = date(2024, 6, 30), date(2024, 7, 1)
    document_lists = [
        make_documents(july),
        make_documents(june, None),
        make_documents(date(2020, 1, 1), june),
        make_documents(july, status="CAN"),
        None,
        None,
    ]
    data_dir = extract(
        persons=[
            person(person_id, documents=documents)
            for person_id, documents in enumerate(document_lists)
        ],
        accounts=[
            *(account(n, person_id=min(n, 4)) for n in range(6)),
            account(9, person_id=5, status="INA"),
        ],
    )
    expected = {
        (2, "EXPIRED", june, 1),
        (3, "MISSING", None, 1),
        (4, "MISSING", None, 2),
    }
    assert (
        collect_tuples(customers.identity_document_review(spark, data_dir)) == expected
    )
