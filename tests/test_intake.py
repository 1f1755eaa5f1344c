"""Test raw record ingestion. The invalid records are synthetic."""

from decimal import Decimal

import pytest

from cardwright.errors import ConstraintViolation
from cardwright.jobs import loading
from cardwright.model.tables import (
    TABLES_BY_NAME,
    INTAKE_LINES,
    LEDGER,
    PERSON_EMAILS,
    PERSON_LISTS,
    TRAVEL_REPORTS,
)
from cardwright.queries import customers, integrity
from cardwright.sources.warehouse import Warehouse
from tests.builders import (
    NOON,
    collect_by_key,
    clearing_line,
    line,
    single_card_tables,
    person,
    posting,
    collect_rows,
    stored_rows,
)
from tests.one_by_one import is_valid_json


def test_ledger_load_validates_boundary_values(warehouse_with):
    cases = [
        ({"amount": "0.005"}, "LOADED"),
        ({"amount": "0.004" + "9" * 60}, "CHECK"),
        ({"amount": "0" * 60 + "9999999999.994"}, "LOADED"),
        ({"amount": "9999999999.995"}, "TYPE"),
        ({"amount": "10\n"}, "TYPE"),
        ({"amount": "١٠"}, "TYPE"),
        ({"amount": 10}, "TYPE"),
        ({"amount": None}, "REQUIRED"),
        ({"currency": None}, "REQUIRED"),
        ({"currency": ""}, "LOADED"),
        ({"currency": "USD "}, "TYPE"),
        ({"merchant_name": "😀" * 200}, "LOADED"),
        ({"created_at": "2024-06-30 23:59:60"}, "TYPE"),
        ({"created_at": "2024-06-30 00:00:00.1234567"}, "TYPE"),
        ({"created_at": "0000-01-01 00:00:00"}, "TYPE"),
        ({"created_at": "0001-01-01 00:00:00"}, "LOADED"),
        ({"created_at": "9999-12-31 23:59:59.999999"}, "LOADED"),
        ({"raw_payload": '{"a": 1, "a": 2}'}, "LOADED"),
        ({"raw_payload": "[1,]"}, "TYPE"),
        ({"raw_payload": {"a": 1}}, "TYPE"),
        ({"origin": "pos", "amount": "0"}, "CHECK"),
        ({"origin": "pos"}, "FOREIGN_KEY"),
    ]
    lines = [
        clearing_line(line_id, **fields) for line_id, (fields, _) in enumerate(cases)
    ]
    duplicate_key_json = (
        '{"transaction_type": "PUR", "origin": "POS", "amount": "x", "amount": "1"}'
    )
    warehouse = warehouse_with(
        **single_card_tables(),
        intake_lines=[*lines, line(99, "card_transaction", duplicate_key_json)],
    )
    loading.load_ledger_lines(warehouse, warehouse.read(INTAKE_LINES))

    expected = {line_id: outcome for line_id, (_, outcome) in enumerate(cases)} | {
        99: "LOADED"
    }
    assert (
        collect_by_key(warehouse.read(loading.RECEIPTS), "line_id", "outcome")
        == expected
    )
    assert warehouse.read(LEDGER).count() == list(expected.values()).count("LOADED")


def test_load_applies_defaults_and_quarantines_rejected_lines(spark, extract, tmp_path):
    lines = [
        clearing_line(1, latitude="13.7000005", merchant_city="Sol"),
        line(2, "card_transaction", '{"amo'),
    ]
    data_dir = extract(
        **single_card_tables(),
        card_transactions=[posting(41)],
        intake_lines=lines + lines,
    )
    warehouse = Warehouse(
        spark,
        f"{tmp_path}/main",
        data_dir,
        locations={loading.QUARANTINE: f"{tmp_path}/aside"},
    )
    loading.load_ledger_lines(warehouse, warehouse.read(INTAKE_LINES))

    (loaded_row,) = collect_rows(warehouse.tables().appended(LEDGER))
    assert {name: value for name, value in loaded_row.items() if value is not None} == {
        "transaction_id": 42,
        "card_id": 1,
        "account_id": 1,
        "transaction_type": "PUR",
        "origin": "POS",
        "amount": 10,
        "currency": "USD",
        "status": "ACT",
        "merchant_city": "Sol",
        "latitude": Decimal("13.700001"),
        "is_international": False,
        "created_by": "SYSTEM",
        "created_at": NOON,
    }
    assert collect_rows(warehouse.read(loading.QUARANTINE)) == [
        {**lines[1], "outcome": "UNREADABLE"}
    ]
    assert list((tmp_path / "aside").rglob("*.parquet"))


def test_strict_mode_fails_on_single_invalid_line(spark, extract, tmp_path):
    data_dir = extract(
        **single_card_tables(),
        intake_lines=[clearing_line(1), clearing_line(2, amount="0")],
    )
    warehouse = Warehouse(spark, str(tmp_path), data_dir)
    lines_df = warehouse.read(INTAKE_LINES)

    with pytest.raises(ConstraintViolation, match="line 2 is refused as CHECK"):
        loading.load_ledger_lines(warehouse, lines_df, strict=True)
    assert not list(tmp_path.iterdir())
    with pytest.raises(ConstraintViolation):
        loading.report_intake_violations(warehouse, lines_df, strict=True)
    loading.load_ledger_lines(warehouse, lines_df.where("line_id = 1"), strict=True)
    assert warehouse.read(LEDGER).count() == 1


def test_master_data_load_appends_rows_and_enforces_uniqueness_across_loads(
    spark, warehouse_with
):
    def make_email_line(line_id, address, **fields):
        return line(
            line_id,
            "person_email",
            {"email": address, "created_by": "clerk", "is_primary": "true", **fields},
        )

    trip = {
        "departure_date": "2024-07-01",
        "return_date": "2024-07-09",
        "countries": "USA,MEX",
        "reported_by": "clerk",
    }
    warehouse = warehouse_with(
        **single_card_tables()
        | {
            "persons": [
                person(
                    1, emails=[{"id": 30, "email": "old@mail.example", "status": "CAN"}]
                )
            ]
        },
        intake_lines=[
            make_email_line(1, "old@mail.example"),
            make_email_line(2, "new@mail.example", status="XXX"),
            make_email_line(3, "new@mail.example"),
            line(4, "card_travel_report", trip),
            make_email_line(5, "new@mail.example"),
        ],
    )
    lines_df = warehouse.read(INTAKE_LINES)
    loading.load_master_data(warehouse, lines_df.where("line_id < 5"))
    loading.load_master_data(warehouse, lines_df)

    outcomes = collect_by_key(warehouse.read(loading.RECEIPTS), "line_id", "outcome")
    assert outcomes == {
        1: "UNIQUE",
        2: "FOREIGN_KEY",
        3: "LOADED",
        4: "LOADED",
        5: "UNIQUE",
    }
    assert collect_by_key(warehouse.read(PERSON_EMAILS), "id", "email") == {
        30: "old@mail.example",
        31: "new@mail.example",
    }
    assert collect_by_key(warehouse.read(TRAVEL_REPORTS), "report_id", "countries") == {
        1: ["USA", "MEX"]
    }
    assert collect_by_key(
        customers.party_profile(spark, warehouse.root), "person_id", "email"
    ) == {1: "new@mail.example"}


def test_stored_value_scorecard_matches_row_by_row_counts(spark, awkward_dir):
    persons = stored_rows(awkward_dir, "persons")
    child_rows = {
        child.name: [
            {"person_id": row["person_id"], **item}
            for row in persons
            for item in row[name] or []
            if item
        ]
        for name, child in PERSON_LISTS.items()
    }
    checks = {
        "gender": lambda row: row["gender"] in ("M", "F", "O"),
        "amount": lambda row: row["amount"] > 0,
        "percentage": lambda row: 0 < row["percentage"] <= 100,
        "return_date": lambda row: row["return_date"] > row["departure_date"],
    }
    scores = collect_rows(integrity.check_stored_values(spark, awkward_dir))

    for score in scores:
        table, column, *counts = score.values()
        (field,) = (f for f in TABLES_BY_NAME[table].fields if f.name == column)
        rows = child_rows.get(table) or stored_rows(awkward_dir, table)
        non_null = [row for row in rows if row[column] is not None]
        type_errors = [
            row
            for row in non_null
            if field.max_length and len(row[column]) > field.max_length
        ]
        type_errors += [
            row
            for row in non_null
            if field.holds_json and not is_valid_json(row[column])
        ]
        check_errors = [
            row for row in non_null if column in checks and not checks[column](row)
        ]
        assert counts == [
            len(rows),
            (len(rows) - len(non_null)) * field.required,
            len(type_errors),
            len(check_errors),
        ], score
    assert all(
        any(score[metric] for score in scores)
        for metric in ("missing_rows", "unfit_rows", "failed_check_rows")
    )
