"""Test that valid JSON is accepted regardless of nesting depth or size. The oversized payloads are synthetic."""

import pytest

from cardwright.queries import authorization, disputes, integrity, loading, tokens
from tests.builders import (
    collect_by_key,
    clearing_line,
    line,
    single_card_tables,
    posting,
    request,
    collect_rows,
    write_extract,
)

LONG_KEY = "k" * 60_000
OVERSIZED_FIELDS = [
    f'"deep":{"[" * 1100}{"]" * 1100}',
    f'"deep":{"[" * 30_000}{"]" * 30_000}',
    f'"number":{"7" * 1100}',
    f'"ip":{"7" * 5000}.5',
    f'"{LONG_KEY}":null',
]
VALID_PAYLOADS = [
    f'{{{field},"rrn":"007","atm_id":"caf\\u00e9"}}' for field in OVERSIZED_FIELDS
]
MALFORMED_PAYLOADS = [
    VALID_PAYLOADS[0][:-1],
    f"{VALID_PAYLOADS[1]} x",
    VALID_PAYLOADS[2].replace('"007"', "NaN"),
    "[" * 50_000,
]
PAYLOADS = dict(enumerate(VALID_PAYLOADS + MALFORMED_PAYLOADS))


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    valid_fields = (
        '"transaction_type":"PUR","origin":"POS","amount":"10","merchant_name":null'
    )
    records = [f"{{{field},{valid_fields}}}" for field in OVERSIZED_FIELDS] + [
        f'{{{valid_fields},"amount":{"7" * 1100}}}'
    ]
    return write_extract(
        tmp_path_factory.mktemp("extract"),
        **single_card_tables(),
        terminal_requests=[
            request(n, raw_payload=text, token=f"t{n}") for n, text in PAYLOADS.items()
        ],
        card_transactions=[
            posting(n, raw_payload=text) for n, text in PAYLOADS.items()
        ],
        intake_lines=[
            *(clearing_line(n, raw_payload=text) for n, text in PAYLOADS.items()),
            *(
                line(n, "card_transaction", record)
                for n, record in enumerate(records, 20)
            ),
        ],
    )


def expected_by_validity(if_valid, if_malformed):
    return {
        payload_id: if_valid if text in VALID_PAYLOADS else if_malformed
        for payload_id, text in PAYLOADS.items()
    }


def test_large_payloads_are_accepted(spark, folder):
    validation_results = collect_by_key(
        loading.capture_payload(spark, folder), "request_id", "accepted", "payload_type"
    )
    assert validation_results == expected_by_validity((True, "object"), (False, None))
    codes = collect_by_key(
        authorization.authorize_independent(spark, folder), "request_id", "code"
    )
    assert codes == expected_by_validity("APPROVED", "BAD_INPUT")
    outcomes = collect_by_key(
        loading.ledger_intake_load(spark, folder), "line_id", "outcome"
    )
    assert outcomes == expected_by_validity("LOADED", "TYPE") | dict.fromkeys(
        range(20, 25), "LOADED"
    ) | {25: "TYPE"}


def test_extracts_fields_from_large_payloads(spark, folder):
    actual = collect_by_key(
        disputes.dispute_lookup(spark, folder),
        "transaction_id",
        "rrn",
        "terminal",
        "ip",
    )
    assert actual == expected_by_validity(("007", "café", None), (None, None, None))
    assert collect_by_key(
        tokens.terminal_retry_report(spark, folder), "terminal", "payment_count"
    ) == {"café": 5, "UNKNOWN": 4}
    assert collect_by_key(
        disputes.payload_format_drift(spark, folder),
        "payload_key",
        "value_type",
        "row_count",
    ) == {
        "deep": ("array", 2),
        "number": ("number", 1),
        "ip": ("number", 1),
        LONG_KEY: ("null", 1),
        "rrn": ("string", 5),
        "atm_id": ("string", 5),
    }


def test_unique_key_check_compares_numbers_as_raw_text(spark, extract):
    json_literals = ["1e3", "1e3", "1000.0", "1.50", '"1.50"', "1.5", "null", "null"]
    lines = [
        line(line_id, "account", f'{{"account_number":{text}}}')
        for line_id, text in enumerate(json_literals)
    ]
    actual = collect_rows(
        integrity.check_unique_keys(spark, extract(intake_lines=lines))
    )
    assert sorted((row["key_value"], row["intake_rows"]) for row in actual) == [
        ("1.50", 2),
        ("1e3", 2),
    ]
