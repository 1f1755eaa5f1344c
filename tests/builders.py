"""Helpers for building small test tables and collecting results. All names and numbers are synthetic."""

import io
import json
import uuid
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType

from cardwright.model.tables import FEEDS, SIDE_TABLES, STORED_TABLES

NOON = datetime(2024, 6, 15, 12)
LONG_AGO = datetime(2023, 1, 10)
CREDIT_BIN, DEBIT_BIN = "990001", "990002"

_AUDIT_DEFAULTS = {"status": "ACT", "created_by": "clerk", "created_at": LONG_AGO}


def at(minutes=0, **timedelta_kwargs):
    """Return the timestamp at the given offset from NOON."""
    return NOON + timedelta(minutes=minutes, **timedelta_kwargs)


def person(person_id, first_name="Ana", first_surname="Ruiz", **values):
    names = {"first_name": first_name, "first_surname": first_surname}
    return {
        "person_id": person_id,
        **names,
        "birth_date": date(1980, 5, 17),
        "gender": "F",
        **_AUDIT_DEFAULTS,
        **values,
    }


def account(account_id, credit_limit=1000, **values):
    terms = {"account_type": "CRD", "currency": "USD", "credit_limit": credit_limit}
    return {
        "account_id": account_id,
        "account_number": f"A{account_id}",
        "person_id": 1,
        **terms,
        **_AUDIT_DEFAULTS,
        **values,
    }


def card(card_id, account_id=1, **values):
    return {
        "card_id": card_id,
        "account_id": account_id,
        "card_request_id": card_id,
        "bin": CREDIT_BIN,
        "card_number": f"9900-****-****-{card_id:04d}",
        "cardholder_name": "ANA RUIZ",
        "expiry_month": "12",
        "expiry_year": "2030",
        "is_additional": False,
        **_AUDIT_DEFAULTS,
        **values,
    }


def card_bin(bin_number, card_type, **values):
    issuer_fields = {"issuer_id": 1, "issuer_name": "Testcard", "issuer_country": "SLV"}
    return {
        "bin": bin_number,
        **issuer_fields,
        "card_type": card_type,
        "active": True,
        **values,
    }


BINS = [card_bin(CREDIT_BIN, "CRD"), card_bin(DEBIT_BIN, "DEB")]


def issuer(issuer_id, **values):
    return {
        "issuer_id": issuer_id,
        "issuer_name": "Testcard",
        "issuer_country": "SLV",
        **_AUDIT_DEFAULTS,
        **values,
    }


def card_request(card_request_id, **values):
    terms = {
        "account_id": 1,
        "card_type": "CRD",
        "is_additional": False,
        "status": "ACT",
    }
    audit = {
        "requested_by": "teller",
        "requested_at": LONG_AGO,
        "reviewed_by": "clerk",
        "reviewed_at": LONG_AGO,
    }
    return {"card_request_id": card_request_id, **terms, **audit, **values}


def review(review_id, transaction_id, decision, **values):
    metadata = {"review_id": review_id, "reviewed_at": at(review_id), "actor": "clerk"}
    return {
        **metadata,
        "transaction_id": transaction_id,
        "decision": decision,
        **values,
    }


def block(block_id, card_id=1, **values):
    audit = {"block_reason": "lost", "blocked_by": "clerk", "blocked_at": LONG_AGO}
    return {"block_id": block_id, "card_id": card_id, **audit, "active": True, **values}


def trip(report_id, departure_date, return_date, **values):
    dates = {"departure_date": departure_date, "return_date": return_date}
    audit = {"reported_by": "clerk", "reported_at": LONG_AGO, "status": "ACT"}
    return {
        "report_id": report_id,
        "card_id": 1,
        **dates,
        "countries": ["USA"],
        **audit,
        **values,
    }


def statement(statement_id, cutoff_date, closing_balance, **values):
    balance_fields = {
        "cutoff_date": cutoff_date,
        "opening_balance": 0,
        "closing_balance": closing_balance,
    }
    audit = {"generated_by": "SYSTEM", "generated_at": LONG_AGO}
    return {
        "statement_id": statement_id,
        "account_id": 1,
        **balance_fields,
        **audit,
        **values,
    }


def _payment(auth_code_suffix, amount, kind):
    merchant = {
        "merchant_name": "CORNER SHOP",
        "authorization_code": f"C{auth_code_suffix}",
    }
    return {
        "card_id": 1,
        "transaction_type": kind,
        "origin": "POS",
        "amount": amount,
        **merchant,
    }


def posting(transaction_id, amount=10, kind="PUR", **values):
    defaults = {
        "account_id": 1,
        "currency": "USD",
        "is_international": False,
        **_AUDIT_DEFAULTS,
        "created_at": NOON,
    }
    return {
        "transaction_id": transaction_id,
        **_payment(transaction_id, amount, kind),
        **defaults,
        **values,
    }


def request(request_id, amount=10, kind="PUR", **values):
    metadata = {
        "request_id": request_id,
        "requested_at": at(seconds=request_id),
        "call_type": "AUTH",
    }
    return {**metadata, **_payment(f"R{request_id}", amount, kind), **values}


def token(text, **values):
    return {
        "token": text,
        "card_id": 1,
        "requested_at": NOON,
        "expires_at": at(10),
        "used": False,
        **values,
    }


def event(event_id, event_type, **values):
    return {
        "event_id": event_id,
        "occurred_at": at(event_id),
        "event_type": event_type,
        "actor": "clerk",
        **values,
    }


def limit_update_event(event_id, account_id, limit, status="ACT", **values):
    terms = {
        "account_type": "CRD",
        "currency": "USD",
        "credit_limit": limit and Decimal(limit),
        "status": status,
    }
    return event(
        event_id, "ACCOUNT_UPDATE", account_id=account_id, new_account=terms, **values
    )


def line(line_id, target_table, record, **values):
    """Build an intake line. ``record`` is either a dict of fields or the raw record text."""
    metadata = {
        "line_id": line_id,
        "file_name": "file-1",
        "received_at": NOON,
        "target_table": target_table,
    }
    record_json = json.dumps(record) if isinstance(record, dict) else record
    return {
        **metadata,
        "person_id": 1,
        "account_id": 1,
        "card_id": 1,
        "record_json": record_json,
        **values,
    }


def registry_record(record_id, target_table, record, **values):
    return {
        "record_id": record_id,
        "issuer_id": 1,
        **line(record_id, target_table, record, **values),
    }


def clearing_line(line_id, **fields):
    return line(
        line_id,
        "card_transaction",
        {"transaction_type": "PUR", "origin": "POS", "amount": "10", **fields},
    )


def single_card_tables(credit_limit=1000):
    """Return minimal tables with one customer, one credit account and one card."""
    return {
        "persons": [person(1)],
        "accounts": [account(1, credit_limit)],
        "cards": [card(1)],
        "card_bins": BINS,
    }


def _to_arrow_table(table, rows):
    decimal_cols = {f.name for f in table.fields if isinstance(f.dtype, DecimalType)}
    typed_rows = [
        {
            k: Decimal(str(v)) if k in decimal_cols and v is not None else v
            for k, v in row.items()
        }
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, to_arrow_schema(table.schema))


def create_df(spark, table, rows):
    return spark.createDataFrame(_to_arrow_table(table, rows), table.schema)


def write_rows(path, table, rows):
    """Write rows to a single Parquet file using the table's schema. Decimal values may be numbers or strings."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table, rows), path, row_group_size=250)


def write_extract(extract_dir, **tables):
    """Write all declared tables. Omitted tables are written empty, and tables passed as None are skipped."""
    for table in (*STORED_TABLES, *FEEDS, *SIDE_TABLES):
        if (rows := tables.pop(table.name, [])) is not None:
            write_rows(Path(extract_dir) / f"{table.name}.parquet", table, rows)
    assert not tables, f"undeclared tables: {list(tables)}"
    return str(extract_dir)


def merge_changes(warehouse, table, updated=(), deleted=()):
    upserts_df, deletes_df = (
        create_df(warehouse.spark, table, rows) for rows in (updated, deleted)
    )
    with warehouse.batch("change") as batch:
        batch.merge(
            table,
            upserts_df.withColumn("gone", lit(False)).union(
                deletes_df.select("*", lit(True))
            ),
            deleted="gone",
        )


def list_data_files(warehouse, table):
    return set(Path(urlparse(warehouse.root).path, table.name).rglob("*.parquet"))


@contextmanager
def unreadable(paths):
    """Temporarily corrupt the given files so that any query reading them fails."""
    original_contents = {path: path.read_bytes() for path in paths}
    assert original_contents, "there is no file to skip"
    try:
        for path, content in original_contents.items():
            path.write_bytes(bytes(len(content)))
        yield
    finally:
        for path, content in original_contents.items():
            path.write_bytes(content)


def only_days_readable(warehouse, table, *day_offsets):
    readable_prefixes = (
        "patch=",
        *(f"dated_on={at(days=offset).date()}" for offset in day_offsets),
    )
    return unreadable(
        path
        for path in list_data_files(warehouse, table)
        if not path.parent.name.startswith(readable_prefixes)
    )


@contextmanager
def jobs_started(spark):
    """Yield a list that is populated on exit with the ids of the Spark jobs started inside the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids.extend(sc.statusTracker().getJobIdsForGroup(job_group))


def stored_rows(extract_dir, table_name):
    return pq.read_table(Path(extract_dir) / f"{table_name}.parquet").to_pylist()


def collect_rows(df):
    return df.toArrow().to_pylist()


def collect_by_key(df, key, *columns):
    """Collect a DataFrame as ``{key: value}``, or ``{key: (values)}`` for multiple columns. Keys must be unique."""
    rows = collect_rows(df)
    result = {
        row[key]: (
            row[columns[0]] if len(columns) == 1 else tuple(row[c] for c in columns)
        )
        for row in rows
    }
    assert len(result) == len(rows), f"{key} repeats"
    return result


def collect_tuples(df, *columns):
    """Collect the given columns (all by default) as a set of tuples. Fails on duplicate rows."""
    rows = [tuple(row.values()) for row in collect_rows(df.select(*columns or "*"))]
    assert len(set(rows)) == len(rows), "a row repeats"
    return set(rows)


def to_multiset(rows):
    """Convert rows to a multiset for order-independent comparison, rounding floats to nine significant digits."""
    return Counter(
        tuple(f"{v:.9g}" if isinstance(v, float) else repr(v) for v in row.values())
        for row in rows
    )


def physical_plan(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()
