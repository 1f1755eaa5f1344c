"""Generator for a small edge-case dataset. All data, including card numbers and malformed text, is synthetic.

Values are drawn from short lists so that ties, duplicates and boundary values are common. Every nullable column
contains nulls, every foreign key has some orphans, and keys are skewed: over a third of all references are to id 1.
"""

import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal

from cardwright.model.tables import INTAKE_TARGETS, REGISTRY_TARGETS
from tests import builders as make

PERSONS = 40
ACCOUNTS = 24
CARDS = 30
POSTINGS = 700
TOKENS = 120

DAYS = [
    date(2023, 12, 31),
    date(2024, 1, 1),
    date(2024, 1, 31),
    date(2024, 2, 29),
    date(2024, 3, 10),
    date(2024, 4, 1),
    date(2024, 4, 2),
    date(2024, 5, 2),
    date(2024, 5, 31),
    date(2024, 6, 1),
    date(2024, 6, 29),
    date(2024, 6, 30),
    date(2024, 7, 1),
]
# 02:30 doesn't exist in New York on 10 March 2024 (DST gap).
TIMES = [
    time(0),
    time(0, 0, 0, 1),
    time(0, 4),
    time(0, 5),
    time(0, 8),
    time(1),
    time(2, 30),
    time(23, 57),
    time.max,
]
AMOUNTS = [Decimal(a) for a in "20 20 20 20 50 80 0.01 69.99 19.03 0 -5".split()]
LIMITS = [None, *map(Decimal, "0 -10 0.01 100 200 200 400 1000 9999999999.99".split())]
MERCHANTS = [
    *["Café Sol"] * 3,
    " CAFÉ SOL ",
    "Straße 9",
    "STRASSE 9",
    "𝒜 shop",
    "ｚ shop",
    "",
    " ",
    None,
]
NAMES = [
    "María",
    "MARIA ",
    "María",
    "Marta",
    "Mario",
    "Ana",
    "Anna",
    "An",
    "",
    "Ñandú",
    "😀na",
]
COUNTRIES = ["USA", "USA", "MEX", "usa", "USA ", None]
PLACES = [
    (13.7, -89.2),
    (13.8, -89.2),
    (40.4, -3.7),
    (-17, 179.9),
    (-17, -179.9),
    (0, 0),
    (0, 9),
    (91, 5),
    (None, 5),
]
PAYLOADS = [
    '{"terminal_id": "T1", "rrn": "001"}',
    '{"atm_id": "A1", "rrn": "000", "original_rrn": "000"}',
    '{"terminal_id": 7, "device_id": "D\\u00e9", "rrn": 1, "original_rrn": "001", "ip": null}',
    '{"rrn": "002", "original_rrn": "404", "chip": {"pin": true}, "lot": [1], "ok": false, "ip": "192.0.2.1"}',
    " {} ",
    "[1]",
    "null",
    None,
]
CARD_NUMBERS = [
    "9900 0177-7777 1234",
    "9900037777771234",
    "1234567777771234",
    "99000177",
    "９" * 16,
]
BROKEN_JSON = ['{"rrn": "001"', '{"rrn": "001"} x', "{rrn: 1}", ""]

# Maps each intake column name or data type to (valid values, invalid values).
RECORD_VALUES = {
    "transaction_type": (["PUR", "PAY"], ["XXX", "PURC"]),
    "origin": (["POS"], ["pos"]),
    "status": (["ACT", "ACT", "CAN"], ["ZZZ", ""]),
    "account_type": (["CRD"], ["DEB"]),
    "document_type": (["DUI", "PAS"], ["XYZ"]),
    "address_type": (["RES", "WRK"], ["res", "HOME"]),
    "card_type": (["CRD", "DEB"], ["SAV"]),
    "bin": (
        [make.CREDIT_BIN, "", "a|b", *(f"99001{digit}" for digit in range(8))],
        ["9900101"],
    ),
    "gender": (["F", "O"], ["f", "FF", ""]),
    "email": (
        ["a@mail.example", "A@mail.example", "new@mail.example", "next@mail.example"],
        ["x" * 101],
    ),
    "account_number": (["A1", "N1", "N2", "N3", "N4"], ["9" * 21]),
    "raw_payload": (PAYLOADS[:-1], BROKEN_JSON),
    "string": (["abc", "é😀ñ", ""], ["x" * 201]),
    "array": (["USA,MEX", ""], [["USA"]]),
    "decimal": (
        ["12", "0.005", "99.995", "007.50"],
        ["0.004", "-1", "100.005", "9999999999.995", "1e3", ".5", "5 "],
    ),
    "date": (
        ["2024-02-29", "2024-01-31", "2024-06-01"],
        ["2023-02-29", "2024-1-1", "2024-01-01 "],
    ),
    "timestamp_ntz": (
        ["2024-03-10 02:30:00", "2024-06-30 00:00:00.5"],
        ["2024-06-30T00:00:00", "2024-06-30 24:00:00"],
    ),
    "boolean": (["true", "false"], ["TRUE", "1", True]),
}


class RandomDataGenerator(random.Random):
    def pick(self, *options):
        return self.choice(options)

    def mostly(self, default, *alternatives, chance=0.15):
        return self.choice(alternatives) if self.random() < chance else default

    def pointer(self, row_count):
        """Return a skewed foreign key. The last three rows are never referenced, so they can be deleted."""
        return (
            1
            if self.random() < 0.4
            else self.mostly(self.randint(1, row_count - 3), row_count + 1, chance=0.04)
        )

    def target(self, row_count):
        return self.mostly(
            self.pointer(row_count),
            None,
            row_count,
            row_count - 1,
            row_count - 2,
            chance=0.3,
        )

    def moment(self, days=DAYS):
        return datetime.combine(self.choice(days), self.choice(TIMES))

    def status(self):
        return self.mostly("ACT", "CAN", "BLO", "act", "ACT ")

    def kind(self):
        return self.pick(
            "PUR",
            "PUR",
            "PUR",
            "PUR",
            "WIT",
            "PAY",
            "PAY",
            "REV",
            self.pick("ADJ", "pur"),
        )

    def origin(self):
        return self.mostly(self.pick("POS", "ATM", "WEB"), "BRN", "APP", "FAX")

    def amount(self):
        return self.choice(AMOUNTS)

    def holes(self, chance=0.06, **values):
        return {
            name: self.mostly(value, None, chance=chance)
            for name, value in values.items()
        }

    def elements(self, make_fields):
        def make_element():
            return self.mostly(
                self.holes(
                    id=self.randint(1, 9), status=self.status(), **make_fields()
                ),
                None,
            )

        return self.mostly([make_element() for _ in range(self.randint(0, 3))], None)

    def redelivered(self, rows):
        return self.sample(rows, len(rows)) + self.choices(rows, k=len(rows) // 10)


def generate_edge_case_tables(seed):
    """Generate rows for every table, keyed by table name."""
    dice = RandomDataGenerator(seed)

    def build_rows(make_row, row_count):
        return [make_row(dice, number) for number in range(1, row_count + 1)]

    return {
        "persons": build_rows(_person, PERSONS),
        "accounts": build_rows(_account, ACCOUNTS),
        "cards": build_rows(_card, CARDS),
        "card_bins": [
            *make.BINS,
            make.card_bin("990003", "CRD", issuer_name="Oldcard", active=False),
        ],
        "card_blocks": build_rows(_block, 70),
        "travel_reports": build_rows(_trip, 40),
        "account_statements": build_rows(_statement, 130),
        "card_transactions": build_rows(_posting, POSTINGS),
        "transaction_tokens": build_rows(_token, TOKENS),
        "terminal_requests": dice.redelivered(build_rows(_request, 450)),
        "office_events": dice.redelivered(build_rows(_event, 1100)),
        "intake_lines": dice.redelivered(build_rows(_line, 500)),
        "card_issuers": [make.issuer(2), make.issuer(3, status="INA")],
        "card_requests": [
            row for row in build_rows(_card_request, 400) if row["card_request_id"] % 9
        ],
        "duplicate_reviews": dice.redelivered(build_rows(_review, 900)),
        "registry_records": dice.redelivered(build_rows(_registry_record, 300)),
    }


def _personal_details(dice):
    return {
        "first_name": dice.choice(NAMES),
        "middle_name": dice.pick(None, "", " Luz "),
        "first_surname": dice.pick("Ruiz", "RUÍZ", "Ruis", "Paz"),
        "second_surname": dice.pick(None, "Mora"),
        "married_surname": dice.pick(None, "de Paz"),
        "birth_date": dice.mostly(
            date(1980, 5, 17), date(1900, 1, 1), date(1975, 1, 2), chance=0.3
        ),
        "gender": dice.mostly("F", "M", "X"),
        "status": dice.status(),
    }


def _person(dice, number):
    def with_primary_flag(**values):
        return {"is_primary": dice.mostly(True, False), **values}

    def digits():
        return dice.mostly(f"{dice.randint(1, 60):03d}", "000", "", "-")

    factories = {
        "documents": lambda: with_primary_flag(
            document_type=dice.pick("DUI", "PAS"),
            document_number=digits() + dice.pick("", "-x", "X"),
            issuing_country=dice.mostly("SLV", ""),
            expiry_date=dice.choice(DAYS),
        ),
        "emails": lambda: with_primary_flag(
            email=dice.mostly(
                f"{digits()}@mail.example", "a@mail.example", " A@MAIL.example", ""
            )
        ),
        "phones": lambda: with_primary_flag(
            country_code=dice.mostly("+503", "+1"),
            phone_number=dice.pick("", "(") + digits(),
        ),
        "addresses": lambda: dict(
            is_mailing=dice.mostly(True, False),
            line1=digits(),
            city="Sol",
            country="SLV",
        ),
        "beneficiaries": lambda: {
            "percentage": Decimal(dice.pick("50", "100", "33.33", "-1"))
        },
    }
    children = {
        name: dice.elements(factory) if number < PERSONS - 1 else [None]
        for name, factory in factories.items()
    }
    return make.person(number, **_personal_details(dice), **children)


def _account_terms(dice):
    account_type = dice.mostly("CRD", "SAV", "XXX")
    currency = dice.mostly("USD", "EUR")
    return {
        "account_type": account_type,
        "currency": currency,
        "credit_limit": dice.choice(LIMITS),
        "status": dice.status(),
    }


def _account(dice, number):
    if number == 1:
        return make.account(1, credit_limit=400)
    created_at = dice.pick(make.LONG_AGO, dice.moment())
    identifiers = {
        "person_id": dice.pointer(PERSONS),
        "account_number": f"A{number % 20}",
    }
    return make.account(
        number, created_at=created_at, **identifiers, **_account_terms(dice)
    )


def _card_details(dice):
    return {
        "cardholder_name": dice.choice(NAMES),
        "expiry_month": dice.pick("05", "06", "12", "00", "13", "6"),
        "expiry_year": dice.pick("2024", "2024", "2030", "24"),
        "is_additional": dice.pick(True, False),
        "status": dice.status(),
    }


def _card(dice, number):
    if number == 1:
        return make.card(1)
    bin_number = dice.mostly(
        make.CREDIT_BIN, make.DEBIT_BIN, "990003", "000000", chance=0.4
    )
    masked_pan = f"9900-****-****-{number % 25:04d}"
    return make.card(
        number,
        dice.pointer(ACCOUNTS),
        bin=bin_number,
        card_number=masked_pan,
        **_card_details(dice),
    )


def _block(dice, number):
    card_id = dice.pointer(CARDS)
    return make.block(
        number,
        card_id,
        blocked_by=dice.pick("FRAUD_DESK", f"clerk{number}"),
        blocked_at=dice.moment(),
        unblocked_at=dice.mostly(dice.moment(), None, chance=0.4),
        active=card_id != 1 and dice.mostly(False, True),
    )


def _trip(dice, number):
    return make.trip(
        number,
        dice.choice(DAYS),
        dice.mostly(dice.choice(DAYS), date.max),
        card_id=dice.pointer(CARDS),
        countries=dice.choices(COUNTRIES, k=dice.randint(0, 3)),
        reported_at=dice.moment(),
        status=dice.status(),
    )


def _statement(dice, number):
    account_id = dice.pointer(ACCOUNTS - 6)
    return make.statement(
        number,
        dice.mostly(
            dice.choice(DAYS[: 2 + (10 * account_id) % len(DAYS)]),
            date(1899, 6, 1),
            chance=0.03,
        ),
        dice.pick(0, 20, -20, "139.99", 140, 180, "180.02", "0.05"),
        account_id=account_id,
        opening_balance=dice.pick(0, 20, 140),
        **dice.holes(minimum_payment=dice.amount(), payment_due_date=dice.choice(DAYS)),
    )


def _payment_details(dice):
    return {
        "card_id": dice.pointer(CARDS),
        "amount": dice.amount(),
        "kind": dice.kind(),
        "origin": dice.origin(),
        "merchant_name": dice.mostly(MERCHANTS[0], *MERCHANTS, chance=0.5),
        "authorization_code": dice.mostly("C1", "C2", None),
        "raw_payload": dice.mostly(dice.choice(PAYLOADS), *BROKEN_JSON, chance=0.05),
    }


def _posting(dice, number):
    details = _payment_details(dice)
    account_id = dice.pointer(ACCOUNTS)
    if account_id == 2:
        details["amount"] = "9999999999.99"
    active_days = DAYS[:6] if account_id % 5 == 0 else DAYS
    link_probability = 0.8 if details["kind"] == "REV" else 0.03
    return make.posting(
        number,
        **details,
        **dict(zip(("latitude", "longitude"), dice.choice(PLACES))),
        account_id=account_id,
        currency=dice.mostly("USD", "EUR"),
        status=dice.status(),
        merchant_country=dice.choice(COUNTRIES),
        merchant_category=dice.pick("5411", "5812", "UNKNOWN", None),
        is_international=dice.pick(True, False),
        created_at=dice.mostly(
            dice.moment(active_days), datetime(1900, 1, 1), chance=0.02
        ),
        original_transaction_id=dice.mostly(
            None, dice.pointer(POSTINGS), chance=link_probability
        ),
    )


def _result(dice):
    return dice.holes(
        0.2,
        result_approved=dice.pick(True, False),
        result_code=dice.pick("APPROVED", "CARD_BLK"),
        result_reason="as reported",
        result_transaction_id=dice.pointer(POSTINGS),
    )


def _token(dice, number):
    requested_at = dice.moment(DAYS[-3:])
    return make.token(
        f"t{number}",
        card_id=1 + number % 2 * dice.randint(0, 2),
        expected_amount=dice.pick(None, None, dice.amount()),
        requested_at=requested_at,
        expires_at=requested_at
        + dice.pick(timedelta(minutes=5), timedelta(days=1), timedelta(days=3)),
        used=dice.mostly(False, True, chance=0.3),
        **_result(dice),
    )


def _request(dice, number):
    details = dice.holes(
        0.03,
        **_payment_details(dice),
        token=f"t{dice.mostly(dice.randint(1, TOKENS + 5), 2)}",
    )
    details["merchant_name"] = dice.mostly(
        details["merchant_name"], "é" * 200, "é" * 201, chance=0.03
    )
    call_type = dice.mostly("AUTH", "TOKEN", "MARK", "auth", chance=0.25)
    return make.request(
        number,
        requested_at=dice.moment(DAYS[-3:]),
        call_type=call_type,
        **details,
        **_result(dice),
    )


def _event(dice, number):
    entity = dice.pick("PERSON", "ACCOUNT", "CARD", "TRANSACTION")
    change_type = (
        f"{entity}_{dice.pick('UPDATE', 'UPDATE', 'UPDATE', 'DELETE', 'CLOSE')}"
    )
    workflow_type = dice.pick(
        "TRANSACTION_REVERSE", "BLOCK_OPEN", "BLOCK_LIFT", "CARD_REQUEST", "CARD_REVIEW"
    )
    correction = {
        "amount": dice.amount(),
        "status": dice.status(),
        "merchant_name": dice.choice(MERCHANTS),
    }
    optional_fields = dice.holes(
        actor=dice.pick("clerk", "auditor"),
        block_id=dice.randint(55, 85),
        card_request_id=dice.randint(CARDS - 3, CARDS + 40),
        new_status=dice.pick("CAN", "INA", "ACT", "can"),
        card_type=dice.mostly("CRD", "DEB", "XXX"),
        is_additional=dice.pick(True, False),
        pan=dice.mostly(*CARD_NUMBERS, chance=0.4),
        new_person=dice.holes(0.02, **_personal_details(dice)),
        new_account=dice.holes(0.02, **_account_terms(dice)),
        new_card=dice.holes(0.02, **_card_details(dice)),
        new_transaction=dice.holes(
            0.02, **correction, merchant_category="5411", is_international=False
        ),
    )
    return make.event(
        number,
        dice.mostly(change_type, workflow_type, chance=0.35),
        occurred_at=dice.moment(),
        person_id=dice.target(PERSONS),
        account_id=dice.target(ACCOUNTS),
        card_id=dice.target(CARDS),
        transaction_id=dice.target(POSTINGS),
        reason=dice.pick(None, "asked for", ""),
        **optional_fields,
    )


def _record(dice, table):
    record = {"undeclared": 1, "card_id": "x"}
    for field in (f for f in table.given_fields if not f.parent):
        valid, invalid = (
            RECORD_VALUES.get(field.name) or RECORD_VALUES[field.dtype.typeName()]
        )
        if dice.random() > (0.02 if field.required and field.default is None else 0.4):
            record[field.name] = dice.mostly(
                dice.choice(valid), *invalid, *invalid, None, 7, chance=0.07
            )
    return record


def _line(dice, number):
    target = dice.pick("card_transaction", "card_transaction", *INTAKE_TARGETS)
    record = _record(dice, INTAKE_TARGETS[target])
    parent_ids = dice.holes(
        person_id=dice.pointer(PERSONS),
        account_id=dice.pointer(ACCOUNTS),
        card_id=dice.pointer(CARDS),
    )
    payload = dice.mostly(record, *BROKEN_JSON, "[]", None, chance=0.04)
    return make.line(
        number,
        dice.mostly(target, "cards", chance=0.02),
        payload,
        file_name=f"file-{number % 4}",
        **parent_ids,
    )


def _card_request(dice, number):
    reviewed_at = dice.mostly(dice.moment(), make.LONG_AGO)
    return make.card_request(
        number,
        account_id=dice.pointer(ACCOUNTS),
        card_type=dice.mostly("CRD", "DEB", "crd"),
        status=dice.status(),
        requested_at=dice.moment(),
        rejection_reason=dice.mostly(None, "", "no income"),
        **dice.holes(
            0.15, reviewed_by=dice.pick("teller", "clerk"), reviewed_at=reviewed_at
        ),
    )


def _review(dice, number):
    decision = dice.mostly(
        dice.pick("CONFIRM", "DISMISS", "REOPEN"), "confirm", "DISMISS ", None
    )
    audit = {
        "actor": dice.mostly(dice.pick("clerk", "auditor"), None),
        "reviewed_at": dice.moment(DAYS[-1:]),
    }
    return make.review(
        number, dice.mostly(dice.randint(1, POSTINGS), 1, None), decision, **audit
    )


def _registry_record(dice, number):
    target = dice.pick(*REGISTRY_TARGETS)
    payload = dice.mostly(
        _record(dice, REGISTRY_TARGETS[target]), *BROKEN_JSON, "[]", None, chance=0.04
    )
    parent_ids = dice.holes(
        person_id=dice.pointer(PERSONS), issuer_id=dice.pick(1, 2, 2, 3)
    )
    return make.registry_record(
        number, dice.mostly(target, "person", chance=0.02), payload, **parent_ids
    )
