"""Test populating an empty warehouse with typed inserts. The customer and card data are synthetic."""

from datetime import date
from decimal import Decimal

import pyarrow as pa
import pytest

from cardwright.errors import ConstraintViolation
from cardwright.jobs import closing
from cardwright.jobs.loading import insert_rows
from cardwright.model.tables import (
    ACCOUNTS,
    CARD_BINS,
    CARD_ISSUERS,
    CARD_REQUESTS,
    CARDS,
    LEDGER,
    PERSON_PHONES,
    PERSONS,
)
from cardwright.sources.warehouse import Warehouse
from tests.builders import CREDIT_BIN, NOON, collect_by_key, card, card_bin

ACCOUNT_VALUES = {
    "person_id": 1,
    "account_number": "A1",
    "account_type": "CRD",
    "credit_limit": 200,
    "created_by": "clerk",
}
PURCHASE_VALUES = {
    "card_id": 1,
    "account_id": 1,
    "transaction_type": "PUR",
    "origin": "POS",
    "amount": "2.01",
}


def insert(warehouse, table, row, label):
    insert_rows(
        warehouse,
        table,
        warehouse.spark.createDataFrame(pa.Table.from_pylist([row])),
        NOON,
        label,
    )


@pytest.fixture(scope="module")
def bank(spark, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("bank")))
    person_values = {
        "first_name": "Ana",
        "first_surname": "Ruiz",
        "birth_date": date(1980, 5, 17),
        "gender": "F",
    }
    card_values = {"card_number": "9900-****-****-0001", "cardholder_name": "ANA RUIZ"}
    expiry_values = {"expiry_month": "12", "expiry_year": "2030"}
    for table, row in [
        (PERSONS, person_values),
        (PERSON_PHONES, {"person_id": 1, "phone_number": "5551"}),
        (ACCOUNTS, ACCOUNT_VALUES),
        (CARD_ISSUERS, {"issuer_name": "Testcard"}),
        (CARD_BINS, card_bin(CREDIT_BIN, "CRD")),
        (
            CARD_REQUESTS,
            {"account_id": 1, "card_type": "CRD", "requested_by": "teller"},
        ),
        (
            CARDS,
            {
                "account_id": 1,
                "card_request_id": 1,
                "bin": CREDIT_BIN,
                **card_values,
                **expiry_values,
            },
        ),
        (LEDGER, PURCHASE_VALUES),
        (LEDGER, PURCHASE_VALUES),
    ]:
        insert(warehouse, table, {**row, "created_by": "clerk"}, "opening day")
    return warehouse


def test_insert_assigns_ids_and_defaults_and_is_idempotent(bank):
    closing.refresh_snapshot(bank, NOON)
    assert collect_by_key(
        bank.read(PERSON_PHONES), "id", "country_code", "status", "created_at"
    ) == {1: ("+503", "ACT", NOON)}
    snapshot = collect_by_key(
        bank.read(closing.SNAPSHOT), "account_id", "current_balance", "usage_percent"
    )
    assert snapshot == {1: (Decimal("2.01"), Decimal("1.01"))}


@pytest.mark.parametrize(
    ("table", "row", "rule"),
    [
        (
            PERSON_PHONES,
            {"person_id": 1, "created_by": "clerk"},
            "REQUIRED phone_number",
        ),
        (LEDGER, {**PURCHASE_VALUES, "currency": "EURO"}, "TYPE currency"),
        (LEDGER, {**PURCHASE_VALUES, "amount": "0"}, "CHECK amount"),
        (LEDGER, {**PURCHASE_VALUES, "card_id": 9}, "FOREIGN_KEY card_id"),
        (LEDGER, {**PURCHASE_VALUES, "origin": "FAX"}, "FOREIGN_KEY origin"),
        (ACCOUNTS, ACCOUNT_VALUES, "UNIQUE account_number"),
        (CARD_BINS, card_bin(CREDIT_BIN, "DEB"), "UNIQUE bin"),
        (CARD_BINS, card_bin("990003", "DEB", issuer_id=2), "FOREIGN_KEY issuer_id"),
        (CARDS, card(2), "FOREIGN_KEY card_request_id"),
    ],
)
def test_constraint_violation_aborts_insert(bank, table, row, rule):
    version = bank.tables().version
    with pytest.raises(ConstraintViolation, match=rule):
        insert(bank, table, row, "later")
    assert bank.tables().version == version
