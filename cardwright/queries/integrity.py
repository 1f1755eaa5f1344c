"""Data integrity checks for the declared constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwright.model.tables import (
    FEEDS,
    INTAKE_LINES,
    OFFICE_EVENTS,
    PERSON_LISTS,
    PERSONS,
    REGISTERS,
    STORED_TABLES,
)
from cardwright.operators import constraints, integrity, party
from cardwright.plans.basics import union_all
from cardwright.queries.common import EVENTS_SQL, list_elements_sql
from cardwright.sources.warehouse import open_tables


def check_stored_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count not-null, size and check constraint violations for each constrained column in the stored tables."""
    tables = open_tables(spark, data_dir)
    stored_tables = (*STORED_TABLES, *PERSON_LISTS.values())
    return union_all(
        constraints.count_violations(tables.read(table), table)
        for table in stored_tables
    )


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unique key violations across stored rows and pending intake records."""
    tables = open_tables(spark, data_dir)
    return integrity.check_unique_keys(tables.read, tables.read(INTAKE_LINES))


CHECK_UNIQUE_KEYS_SQL = f"""
WITH lines AS (SELECT DISTINCT *, TRY_CAST(record_json AS JSON) AS r FROM intake_lines),
held (key_name, key_value, is_stored) AS (
    SELECT 'account_number', account_number, true FROM accounts
    UNION ALL SELECT 'card_number', card_number, true FROM cards
    UNION ALL SELECT 'email', email, true FROM {list_elements_sql("emails")}
    UNION ALL SELECT 'person_document', person_id || '|' || document_type, true FROM {list_elements_sql("documents")}
    UNION ALL SELECT 'account_cutoff', account_id || '|' || cutoff_date, true FROM account_statements
    UNION ALL SELECT 'reversal', original_transaction_id::TEXT, true FROM card_transactions
    UNION ALL SELECT 'account_number', r ->> '$.account_number', false FROM lines WHERE target_table = 'account'
    UNION ALL SELECT 'email', r ->> '$.email', false FROM lines WHERE target_table = 'person_email'
    UNION ALL SELECT 'person_document', person_id || '|' || (r ->> '$.document_type'), false
              FROM lines WHERE target_table = 'person_document'
    UNION ALL SELECT 'account_cutoff', account_id || '|' || (r ->> '$.cutoff_date'), false
              FROM lines WHERE target_table = 'account_statement'
)
SELECT key_name, key_value, count(*) FILTER (is_stored) AS stored_rows, count(*) FILTER (NOT is_stored) AS intake_rows
FROM held WHERE key_value IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orphaned foreign keys and unknown codes in stored tables and feeds.

    Foreign keys to the two register tables, which an extract may omit, are checked by ``card_issuance_audit``.
    """
    read_table = open_tables(spark, data_dir).read
    register_keys = [register.key for register in REGISTERS]
    child_tables = [
        (table.without(*register_keys), read_table(table))
        for table in (*STORED_TABLES, *FEEDS)
    ]
    return integrity.check_foreign_keys(child_tables, read_table)


# Used to build the SQL: allowed values per foreign key column, and each table's primary key followed by its foreign keys.
_STATUSES = "'ACT', 'INA', 'BLO', 'CAN', 'DEC'"
_TRANSACTION_IDS_SQL = "SELECT transaction_id FROM card_transactions"
_ALLOWED_VALUES = {
    "person_id": "SELECT person_id FROM persons",
    "account_id": "SELECT account_id FROM accounts",
    "card_id": "SELECT card_id FROM cards",
    "bin": "SELECT bin FROM card_bins",
    "transaction_id": _TRANSACTION_IDS_SQL,
    "original_transaction_id": _TRANSACTION_IDS_SQL,
    "result_transaction_id": _TRANSACTION_IDS_SQL,
    "status": _STATUSES,
    "new_status": _STATUSES,
    "account_type": "'SAV', 'CHK', 'CRD'",
    "card_type": "'CRD', 'DEB'",
    "transaction_type": "'PUR', 'WIT', 'REV', 'PAY', 'ADJ'",
    "origin": "'POS', 'ATM', 'BRN', 'WEB', 'APP'",
}
_FOREIGN_KEY_COLUMNS = {
    "persons": "person_id status",
    "accounts": "account_id person_id account_type status",
    "cards": "card_id account_id bin status",
    "card_bins": "bin card_type",
    "card_blocks": "block_id card_id",
    "travel_reports": "report_id card_id status",
    "account_statements": "statement_id account_id",
    "card_transactions": "transaction_id card_id account_id transaction_type origin status original_transaction_id",
    "transaction_tokens": "token card_id result_transaction_id",
    "terminal_requests": "request_id card_id transaction_type origin result_transaction_id",
    "office_events": "event_id person_id account_id card_id transaction_id new_status card_type",
    "intake_lines": "line_id person_id account_id card_id",
}

CHECK_FOREIGN_KEYS_SQL = " UNION ".join(
    f"""SELECT '{table}' AS table_name, {columns.split()[0]}::TEXT AS row_key, '{column}' AS column_name,
               {column}::TEXT AS missing_value
        FROM {table} WHERE {column} IS NOT NULL AND {column} NOT IN ({_ALLOWED_VALUES[column]})"""
    for table, columns in _FOREIGN_KEY_COLUMNS.items()
    for column in columns.split()[1:]
)


def check_person_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid codes and duplicate primary or mailing flags in documents, contacts, addresses and beneficiaries."""
    return party.check_person_lists(open_tables(spark, data_dir).read(PERSONS))


# Used to build the SQL: each list's primary or mailing flag, type code column and allowed type codes.
_LIST_RULES = {
    "documents": ("e.is_primary", "e.document_type", "'DUI', 'PAS', 'RES', 'MIN'"),
    "emails": ("e.is_primary", "''", "''"),
    "phones": ("e.is_primary", "''", "''"),
    "addresses": ("e.is_mailing", "e.address_type", "'RES', 'WRK', 'MAI'"),
    "beneficiaries": ("false", "''", "''"),
}

CHECK_PERSON_LISTS_SQL = " UNION ALL ".join(
    f"""(
WITH elements AS (
    SELECT *, e.status = 'ACT' AND {flag_expr} AS flagged,
           row_number() OVER (PARTITION BY person_id, flagged ORDER BY e.id NULLS LAST, place) AS turn
    FROM (SELECT person_id, unnest({name}) AS e, generate_subscripts({name}, 1)::INT AS place FROM persons)
    WHERE e IS NOT NULL
)
SELECT person_id, '{name}' AS list_name, place AS list_position, finding, e.id AS element_id, bad_value
FROM elements, (VALUES
    ('BAD_STATUS', e.status IS NULL OR e.status NOT IN ({_STATUSES}), e.status),
    ('BAD_TYPE', {type_expr} IS NULL OR {type_expr} NOT IN ({allowed_types}), {type_expr}),
    ('EXTRA_{"MAILING" if name == "addresses" else "PRIMARY"}', flagged AND turn > 1, NULL)
) f (finding, applies, bad_value) WHERE applies)"""
    for name, (flag_expr, type_expr, allowed_types) in _LIST_RULES.items()
)


def check_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which delete requests must be rejected because other rows still reference the target row."""
    tables = open_tables(spark, data_dir)
    return integrity.check_deletes(tables.read(OFFICE_EVENTS), tables.read)


REFERENCE_COUNTS_SQL = """
SELECT 'PERSON' AS entity, person_id AS entity_id, (SELECT count(*) FROM accounts WHERE person_id = p.person_id)
       + list_sum([0, list_count(documents), list_count(emails), list_count(phones), list_count(addresses),
                   list_count(beneficiaries)])::BIGINT AS reference_count
FROM persons p
UNION ALL SELECT 'ACCOUNT', account_id, (SELECT count(*) FROM cards WHERE account_id = a.account_id)
       + (SELECT count(*) FROM account_statements WHERE account_id = a.account_id)
       + (SELECT count(*) FROM card_transactions WHERE account_id = a.account_id)
FROM accounts a
UNION ALL SELECT 'CARD', card_id, (SELECT count(*) FROM card_blocks WHERE card_id = c.card_id)
       + (SELECT count(*) FROM travel_reports WHERE card_id = c.card_id)
       + (SELECT count(*) FROM card_transactions WHERE card_id = c.card_id)
       + (SELECT count(*) FROM transaction_tokens WHERE card_id = c.card_id)
FROM cards c
UNION ALL SELECT 'TRANSACTION', transaction_id, (original_transaction_id IS NOT NULL)::BIGINT
       + (SELECT count(*) FROM card_transactions r WHERE r.original_transaction_id = t.transaction_id)
       + (SELECT count(*) FROM transaction_tokens WHERE result_transaction_id = t.transaction_id)
FROM card_transactions t"""

CHECK_DELETES_SQL = f"""
WITH deletes AS (
    SELECT event_id, event_type, event_type[:-8] AS entity, CASE entity WHEN 'PERSON' THEN person_id
        WHEN 'ACCOUNT' THEN account_id WHEN 'CARD' THEN card_id ELSE transaction_id END AS entity_id
    FROM {EVENTS_SQL} WHERE event_type IN ('PERSON_DELETE', 'ACCOUNT_DELETE', 'CARD_DELETE', 'TRANSACTION_DELETE')
)
SELECT event_id, event_type, entity_id,
       CASE sign(reference_count) WHEN 1 THEN 'REFUSED' WHEN 0 THEN 'ALLOWED' ELSE 'NOT_FOUND' END AS outcome,
       reference_count
FROM deletes LEFT JOIN ({REFERENCE_COUNTS_SQL}) USING (entity, entity_id)"""
