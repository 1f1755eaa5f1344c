"""Schemas for all stored tables and feeds, including types, defaults, check constraints and keys."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql.types import ArrayType, DecimalType, StringType, StructType

from cardwright.model.codes import ACTIVE, SYSTEM
from cardwright.model.schema import (
    TOTAL,
    Default,
    Field,
    Table,
    code,
    day,
    flag,
    identifier,
    moment,
    money,
    text,
)

HOME_COUNTRY = "SLV"
HOME_CURRENCY = "USD"

_STATUS = code("status", required=True, default=ACTIVE)
_CURRENCY = text("currency", 3, required=True, default=HOME_CURRENCY)
_IS_PRIMARY = flag("is_primary", required=True, default=False)
_PERSON_ID = identifier("person_id", required=True, parent="persons")
_ACCOUNT_ID = identifier("account_id", required=True, parent="accounts")
_CARD_ID = identifier("card_id", required=True, parent="cards")
_NAME_FIELDS = (
    text("first_name", 50, required=True),
    text("middle_name", 50),
    text("first_surname", 50, required=True),
    text("second_surname", 50),
)
_CREATED_FIELDS = (
    text("created_by", 50, required=True),
    moment("created_at", required=True, default=Default.NOW),
)
_UPDATED_FIELDS = (text("updated_by", 50), moment("updated_at"))
_DEACTIVATED_FIELDS = (
    text("deactivated_by", 50),
    moment("deactivated_at"),
    text("deactivation_reason"),
)
_ISSUER_FIELDS = (
    text("issuer_name", 100, required=True),
    text("issuer_country", 3, required=True, default=HOME_COUNTRY),
)
_RESULT_FIELDS = (
    flag("result_approved"),
    text("result_code", 10),
    text("result_reason"),
    identifier("result_transaction_id", parent="card_transactions"),
)
_OPTIONAL_FOREIGN_KEYS = (
    identifier("person_id", parent="persons"),
    identifier("account_id", parent="accounts"),
    identifier("card_id", parent="cards"),
)

PERSON_DOCUMENTS = Table(
    "person_documents",
    (
        identifier("id", required=True),
        _PERSON_ID,
        code("document_type", required=True),
        text("document_number", 30, required=True),
        day("issue_date"),
        day("expiry_date"),
        text("issuing_country", 3, required=True, default=HOME_COUNTRY),
        _IS_PRIMARY,
        _STATUS,
        *_CREATED_FIELDS,
    ),
    unique={"person_document": ("person_id", "document_type")},
)

PERSON_EMAILS = Table(
    "person_emails",
    (
        identifier("id", required=True),
        _PERSON_ID,
        text("email", 100, required=True),
        _IS_PRIMARY,
        _STATUS,
        *_CREATED_FIELDS,
    ),
    unique={"email": ("email",)},
)

PERSON_PHONES = Table(
    "person_phones",
    (
        identifier("id", required=True),
        _PERSON_ID,
        text("country_code", 5, required=True, default="+503"),
        text("phone_number", 15, required=True),
        _IS_PRIMARY,
        _STATUS,
        *_CREATED_FIELDS,
    ),
)

PERSON_ADDRESSES = Table(
    "person_addresses",
    (
        identifier("id", required=True),
        _PERSON_ID,
        code("address_type", required=True),
        text("line1", 200, required=True),
        text("line2", 200),
        text("city", 100),
        text("state_province", 100),
        text("country", 3, required=True, default=HOME_COUNTRY),
        text("postal_code", 10),
        flag("is_mailing", required=True, default=False),
        _STATUS,
        *_CREATED_FIELDS,
        *_UPDATED_FIELDS,
    ),
)

PERSON_BENEFICIARIES = Table(
    "person_beneficiaries",
    (
        identifier("id", required=True),
        _PERSON_ID,
        *_NAME_FIELDS,
        text("relationship", 50, required=True),
        Field("percentage", DecimalType(5, 2), required=True),
        _STATUS,
        *_CREATED_FIELDS,
    ),
    checks={"percentage": "percentage > 0 AND percentage <= 100"},
)

# In an extract, these child tables are nested in persons as array columns.
PERSON_LISTS = {
    "documents": PERSON_DOCUMENTS,
    "emails": PERSON_EMAILS,
    "phones": PERSON_PHONES,
    "addresses": PERSON_ADDRESSES,
    "beneficiaries": PERSON_BENEFICIARIES,
}
_LIST_EXCLUDED_COLUMNS = (
    "person_id",
    "middle_name",
    "second_surname",
    "created_by",
    "created_at",
    "updated_by",
    "updated_at",
)

PERSONS = Table(
    "persons",
    (
        identifier("person_id", required=True),
        *_NAME_FIELDS,
        text("married_surname", 50),
        day("birth_date", required=True),
        text("gender", 1, required=True),
        _STATUS,
        *_CREATED_FIELDS,
        *_UPDATED_FIELDS,
        *_DEACTIVATED_FIELDS,
        *(
            Field(name, ArrayType(child.without(*_LIST_EXCLUDED_COLUMNS).schema))
            for name, child in PERSON_LISTS.items()
        ),
    ),
    checks={"gender": "gender IN ('M', 'F', 'O')"},
)

ACCOUNTS = Table(
    "accounts",
    (
        identifier("account_id", required=True),
        text("account_number", 20, required=True),
        _PERSON_ID,
        code("account_type", required=True),
        _CURRENCY,
        money("credit_limit"),
        _STATUS,
        *_CREATED_FIELDS,
        *_UPDATED_FIELDS,
        *_DEACTIVATED_FIELDS,
    ),
    unique={"account_number": ("account_number",)},
)

CARDS = Table(
    "cards",
    (
        identifier("card_id", required=True),
        _ACCOUNT_ID,
        identifier("card_request_id", required=True, parent="card_requests"),
        text("bin", 6, required=True, parent="card_bins"),
        text("card_number", 19, required=True),
        text("cardholder_name", 100, required=True),
        text("expiry_month", 2, required=True),
        text("expiry_year", 4, required=True),
        flag("is_additional", required=True, default=False),
        _STATUS,
        *_CREATED_FIELDS,
        *_UPDATED_FIELDS,
    ),
    unique={"card_number": ("card_number",)},
)

CARD_BINS = Table(
    "card_bins",
    (
        text("bin", 6, required=True),
        identifier("issuer_id", required=True, parent="card_issuers"),
        *_ISSUER_FIELDS,
        code("card_type", required=True),
        text("description", 100),
        flag("active", required=True, default=True),
    ),
)

CARD_BLOCKS = Table(
    "card_blocks",
    (
        identifier("block_id", required=True),
        _CARD_ID,
        text("block_reason", required=True),
        text("blocked_by", 50, required=True),
        moment("blocked_at", required=True, default=Default.NOW),
        text("unblocked_by", 50),
        moment("unblocked_at"),
        text("unblock_reason"),
        flag("active", required=True, default=True),
    ),
)

TRAVEL_REPORTS = Table(
    "travel_reports",
    (
        identifier("report_id", required=True),
        _CARD_ID,
        day("departure_date", required=True),
        day("return_date", required=True),
        Field("countries", ArrayType(StringType()), required=True),
        text("reported_by", 50, required=True),
        moment("reported_at", required=True, default=Default.NOW),
        _STATUS,
    ),
    checks={"return_date": "return_date > departure_date"},
)

STATEMENTS = Table(
    "account_statements",
    (
        identifier("statement_id", required=True),
        _ACCOUNT_ID,
        day("cutoff_date", required=True),
        money("opening_balance", required=True, default=0, widens_to=TOTAL),
        money("closing_balance", required=True, default=0, widens_to=TOTAL),
        money("minimum_payment", widens_to=TOTAL),
        day("payment_due_date"),
        text("generated_by", 50, required=True, default=SYSTEM),
        moment("generated_at", required=True, default=Default.NOW),
    ),
    unique={"account_cutoff": ("account_id", "cutoff_date")},
)

LEDGER = Table(
    "card_transactions",
    (
        identifier("transaction_id", required=True),
        _CARD_ID,
        _ACCOUNT_ID,
        code("transaction_type", required=True),
        code("origin", "transaction_origin", required=True),
        money("amount", required=True),
        _CURRENCY,
        _STATUS,
        text("merchant_name", 200),
        text("merchant_city", 100),
        text("merchant_country", 3),
        text("merchant_category", 10),
        Field("latitude", DecimalType(9, 6)),
        Field("longitude", DecimalType(9, 6)),
        text("authorization_code", 20),
        flag("is_international", required=True, default=False),
        text("raw_payload", holds_json=True),
        text("created_by", 50, required=True, default=SYSTEM),
        moment("created_at", required=True, default=Default.NOW),
        identifier("original_transaction_id", parent="card_transactions"),
        text("reversal_reason"),
    ),
    checks={"amount": "amount > 0"},
    unique={"reversal": ("original_transaction_id",)},
    dated_by="created_at",
)

TOKENS = Table(
    "transaction_tokens",
    (
        text("token", required=True),
        _CARD_ID,
        money("expected_amount"),
        moment("requested_at", required=True, default=Default.NOW),
        moment("expires_at", required=True),
        flag("used", required=True, default=False),
        moment("used_at"),
        *_RESULT_FIELDS,
    ),
    clustered_by="token",
)

# Reference tables. An extract needs them only for the jobs and reports that read them.

CARD_ISSUERS = Table(
    "card_issuers",
    (
        identifier("issuer_id", required=True),
        *_ISSUER_FIELDS,
        _STATUS,
        *_CREATED_FIELDS,
    ),
)

CARD_REQUESTS = Table(
    "card_requests",
    (
        identifier("card_request_id", required=True),
        _ACCOUNT_ID,
        code("card_type", required=True),
        flag("is_additional", required=True, default=False),
        text("requested_by", 50, required=True),
        moment("requested_at", required=True, default=Default.NOW),
        text("reviewed_by", 50),
        moment("reviewed_at"),
        _STATUS,
        text("rejection_reason"),
    ),
)

# Feeds. Delivery is at-least-once; rows with the same key are exact duplicates.

TERMINAL_REQUESTS = Table(
    "terminal_requests",
    (
        identifier("request_id", required=True),
        moment("requested_at", required=True),
        text("call_type", required=True),
        text("token"),
        identifier("card_id", parent="cards"),
        money("amount"),
        code("transaction_type"),
        code("origin", "transaction_origin"),
        text("merchant_name"),
        text("authorization_code"),
        text("raw_payload"),
        *_RESULT_FIELDS,
    ),
)


def _update_struct_field(name: str, table: Table, columns: str) -> Field:
    """Build a struct field from the columns of ``table`` that an update overwrites."""
    return Field(name, StructType([table.schema[column] for column in columns.split()]))


OFFICE_EVENTS = Table(
    "office_events",
    (
        identifier("event_id", required=True),
        moment("occurred_at", required=True),
        text("event_type", required=True),
        text("actor"),
        *_OPTIONAL_FOREIGN_KEYS,
        identifier("transaction_id", parent="card_transactions"),
        identifier("block_id"),
        identifier("card_request_id"),
        text("reason"),
        code("new_status", "status"),
        code("card_type"),
        flag("is_additional"),
        text("pan"),
        _update_struct_field(
            "new_person",
            PERSONS,
            "first_name middle_name first_surname second_surname married_surname birth_date gender status",
        ),
        _update_struct_field(
            "new_account", ACCOUNTS, "account_type currency credit_limit status"
        ),
        _update_struct_field(
            "new_card",
            CARDS,
            "cardholder_name expiry_month expiry_year is_additional status",
        ),
        _update_struct_field(
            "new_transaction",
            LEDGER,
            "amount status merchant_name merchant_category is_international",
        ),
    ),
)

INTAKE_LINES = Table(
    "intake_lines",
    (
        identifier("line_id", required=True),
        text("file_name", required=True),
        moment("received_at", required=True),
        text("target_table", required=True),
        *_OPTIONAL_FOREIGN_KEYS,
        text("record_json"),
    ),
)

DUPLICATE_REVIEWS = Table(
    "duplicate_reviews",
    (
        identifier("review_id", required=True),
        moment("reviewed_at", required=True),
        identifier("transaction_id", parent="card_transactions"),
        text("decision"),
        text("actor"),
        text("note"),
    ),
)

REGISTRY_RECORDS = Table(
    "registry_records",
    (
        identifier("record_id", required=True),
        text("file_name", required=True),
        moment("received_at", required=True),
        text("target_table", required=True),
        identifier("person_id", parent="persons"),
        identifier("issuer_id", parent="card_issuers"),
        text("record_json"),
    ),
)

STORED_TABLES = (
    PERSONS,
    ACCOUNTS,
    CARDS,
    CARD_BINS,
    CARD_BLOCKS,
    TRAVEL_REPORTS,
    STATEMENTS,
    LEDGER,
    TOKENS,
)
FEEDS = (TERMINAL_REQUESTS, OFFICE_EVENTS, INTAKE_LINES)
REGISTERS = (CARD_ISSUERS, CARD_REQUESTS)
SIDE_TABLES = (*REGISTERS, DUPLICATE_REVIEWS, REGISTRY_RECORDS)
TABLES_BY_NAME = {
    table.name: table
    for table in (*STORED_TABLES, *PERSON_LISTS.values(), *FEEDS, *SIDE_TABLES)
}

_LIFECYCLE_COLUMNS = [f.name for f in (*_UPDATED_FIELDS, *_DEACTIVATED_FIELDS)]

# Maps each intake target_table value to its table, limited to the key and the columns a record may populate.
LEDGER_TARGET = "card_transaction"
INTAKE_TARGETS = {
    LEDGER_TARGET: LEDGER.without("original_transaction_id", "reversal_reason"),
    "person": PERSONS.without(*_LIFECYCLE_COLUMNS, *PERSON_LISTS),
    "person_document": PERSON_DOCUMENTS,
    "person_email": PERSON_EMAILS,
    "person_beneficiary": PERSON_BENEFICIARIES.without("middle_name", "second_surname"),
    "account": ACCOUNTS.without(*_LIFECYCLE_COLUMNS),
    "account_statement": STATEMENTS,
    "card_travel_report": TRAVEL_REPORTS,
}

# The same mapping for registry records. A BIN has a natural key; its issuer name and country come from card_issuers.
REGISTRY_TARGETS = {
    "person_phone": PERSON_PHONES,
    "person_address": PERSON_ADDRESSES.without(*_LIFECYCLE_COLUMNS),
    "card_bin": replace(
        CARD_BINS.without(*(f.name for f in _ISSUER_FIELDS)), unique={"bin": ("bin",)}
    ),
}
