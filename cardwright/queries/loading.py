"""Queries for the initial warehouse load and raw intake record ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, lit, when

from cardwright.jobs import loading
from cardwright.model.tables import (
    INTAKE_LINES,
    LEDGER,
    REGISTRY_RECORDS,
    REGISTRY_TARGETS,
    TERMINAL_REQUESTS,
)
from cardwright.operators import disputes, spending
from cardwright.operators.feeds import get_payment_requests
from cardwright.operators.intake import LOADED
from cardwright.plans.basics import join_skewed, union_all
from cardwright.queries.common import (
    JSON_TYPE_NAMES_SQL,
    PAYMENT_REQUESTS_SQL,
    list_elements_sql,
)
from cardwright.session import new_scratch_dir
from cardwright.sources.warehouse import (
    Warehouse,
    open_tables,
    create_scratch_warehouse,
)


def warehouse_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the extract into a new warehouse and return its control totals."""
    warehouse = Warehouse(spark, new_scratch_dir(spark, "trial"))
    loading.initial_load(warehouse, data_dir)
    return loading.compute_control_totals(warehouse.tables())


WAREHOUSE_INITIAL_LOAD_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, count(*) AS row_count, count(DISTINCT {key}) AS key_count,
               sum({amount})::DECIMAL(22,2) AS money_total FROM {source or name}"""
    for name, key, amount, source in [
        ("persons", "person_id", "NULL", None),
        ("accounts", "account_id", "credit_limit", None),
        ("cards", "card_id", "NULL", None),
        ("card_bins", "bin", "NULL", None),
        ("card_blocks", "block_id", "NULL", None),
        ("travel_reports", "report_id", "NULL", None),
        ("account_statements", "statement_id", "closing_balance", None),
        ("card_transactions", "transaction_id", "amount", None),
        ("transaction_tokens", "token", "NULL", None),
        *(
            (f"person_{name}", "id", "NULL", list_elements_sql(name))
            for name in ("documents", "emails", "phones", "addresses", "beneficiaries")
        ),
    ]
)

# Intake validation rules, duplicated for the SQL queries. Format: column:type, * if required, =default.
_COMMON_RULES = "status:3*=ACT created_by:50* created_at:ts*=NOW"
_INTAKE_RULES = {
    "card_transaction": """card_id:id* account_id:id* transaction_type:3* origin:3* amount:money* currency:3*=USD
        status:3*=ACT merchant_name:200 merchant_city:100 merchant_country:3 merchant_category:10 latitude:degrees
        longitude:degrees authorization_code:20 is_international:flag*=false raw_payload:json created_by:50*=SYSTEM
        created_at:ts*=NOW""",
    "person": f"""first_name:50* middle_name:50 first_surname:50* second_surname:50 married_surname:50
        birth_date:date* gender:1* {_COMMON_RULES}""",
    "person_document": f"""person_id:id* document_type:3* document_number:30* issue_date:date expiry_date:date
        issuing_country:3*=SLV is_primary:flag*=false {_COMMON_RULES}""",
    "person_email": f"person_id:id* email:100* is_primary:flag*=false {_COMMON_RULES}",
    "person_beneficiary": f"""person_id:id* first_name:50* first_surname:50* relationship:50* percentage:share*
        {_COMMON_RULES}""",
    "account": f"account_number:20* person_id:id* account_type:3* currency:3*=USD credit_limit:money {_COMMON_RULES}",
    "account_statement": """account_id:id* cutoff_date:date* opening_balance:money*=0 closing_balance:money*=0
        minimum_payment:money payment_due_date:date generated_by:50*=SYSTEM generated_at:ts*=NOW""",
    "card_travel_report": """card_id:id* departure_date:date* return_date:date* countries:any* reported_by:50*
        reported_at:ts*=NOW status:3*=ACT""",
}
_REGISTRY_RULES = {
    "person_phone": f"person_id:id* country_code:5*=+503 phone_number:15* is_primary:flag*=false {_COMMON_RULES}",
    "person_address": f"""person_id:id* address_type:3* line1:200* line2:200 city:100 state_province:100 country:3*=SLV
        postal_code:10 is_mailing:flag*=false {_COMMON_RULES}""",
    "card_bin": "bin:6* issuer_id:id* card_type:3* description:100 active:flag*=true",
}


def _parsed_values_sql(
    feed: str, rules_by_target: dict[str, str], parent_keys: tuple[str, ...]
) -> str:
    """Build CTEs for a feed's deduplicated ``lines``, parsed ``records`` (values in ``v``) and ``violations``."""
    return rf"""
lines AS (
    SELECT DISTINCT *, CASE WHEN json_type(TRY_CAST(record_json AS JSON)) = 'OBJECT'
        AND target_table IN {tuple(rules_by_target)} THEN record_json::JSON END AS record
    FROM {feed}
), rules AS (
    SELECT target_table, unnest(regexp_extract(rule, '(\w+):(\w+)(\*?)=?(\S*)', ['name', 'kind', 'star', 'fallback']))
    FROM (SELECT col0 AS target_table, unnest(regexp_split_to_array(col1, '\s+')) AS rule
          FROM (VALUES {", ".join(f"('{target}', '{rules}')" for target, rules in rules_by_target.items())}))
), texts AS (
    SELECT line_id, target_table, name, kind, star,
           CASE WHEN kind <> 'id' THEN json_type(record, '$.' || name) END AS given,
           CASE {" ".join(f"WHEN name = '{key}' THEN {key}::TEXT" for key in parent_keys)}
                WHEN given IS NOT NULL THEN json_extract_string(record, '$.' || name)
                WHEN fallback = 'NOW' THEN received_at::TEXT
                ELSE nullif(fallback, '') END AS text
    FROM lines JOIN rules USING (target_table) WHERE record IS NOT NULL
), cells AS (
    SELECT *, CASE
        WHEN given <> 'VARCHAR' THEN NULL
        WHEN kind IN ('id', 'any') THEN text
        WHEN kind = 'json' THEN if(json_valid(text), text, NULL)
        WHEN kind = 'flag' THEN if(text IN ('true', 'false'), text, NULL)
        WHEN kind IN ('date', 'ts') THEN if(TRY_CAST(text[:10] AS DATE) >= DATE '0001-01-01' AND regexp_full_match(text,
            '\d{{4}}-\d\d-\d\d' || if(kind = 'ts', ' ([01]\d|2[0-3])(:[0-5]\d){{2}}(\.\d{{1,6}})?', '')), text, NULL)
        WHEN TRY_CAST(kind AS INT) IS NOT NULL THEN if(length(text) <= TRY_CAST(kind AS INT), text, NULL)
        WHEN NOT regexp_full_match(text, '-?\d+(\.\d+)?') THEN NULL
        WHEN kind = 'money' THEN TRY_CAST(text AS DECIMAL(12,2))::TEXT
        WHEN kind = 'share' THEN TRY_CAST(text AS DECIMAL(5,2))::TEXT
        WHEN kind = 'degrees' THEN TRY_CAST(text AS DECIMAL(9,6))::TEXT END AS value
    FROM texts
), records AS (
    SELECT line_id, map(list(name ORDER BY name), list(value ORDER BY name)) AS v FROM cells GROUP BY line_id
), violations AS (
    SELECT line_id, target_table, name AS column_name, CASE
        WHEN text IS NOT NULL AND value IS NULL THEN 'TYPE'
        WHEN text IS NULL AND star = '*' THEN 'REQUIRED'
        WHEN name = 'amount' AND TRY_CAST(value AS DECIMAL(12,2)) <= 0
          OR name = 'gender' AND value NOT IN ('M', 'F', 'O')
          OR name = 'percentage' AND TRY_CAST(value AS DECIMAL(5,2)) NOT BETWEEN 0.01 AND 100
          OR name = 'return_date' AND value <= v['departure_date'] THEN 'CHECK' END AS violation
    FROM cells JOIN records USING (line_id) WHERE violation IS NOT NULL
    UNION ALL SELECT line_id, target_table, 'record_json', 'UNREADABLE' FROM lines WHERE record IS NULL
)"""


INTAKE_VALUES_SQL = _parsed_values_sql(
    "intake_lines", _INTAKE_RULES, ("person_id", "account_id", "card_id")
)

JUDGED_LINES_SQL = f"""
WITH {INTAKE_VALUES_SQL}
SELECT line_id, file_name, target_table, v, CASE
    WHEN 'UNREADABLE' IN found THEN 'UNREADABLE' WHEN 'TYPE' IN found THEN 'TYPE'
    WHEN 'REQUIRED' IN found THEN 'REQUIRED' WHEN 'CHECK' IN found THEN 'CHECK'
    WHEN v['person_id'] IS NOT NULL AND lines.person_id NOT IN (SELECT person_id FROM persons)
      OR v['account_id'] IS NOT NULL AND lines.account_id NOT IN (SELECT account_id FROM accounts)
      OR v['card_id'] IS NOT NULL AND lines.card_id NOT IN (SELECT card_id FROM cards)
      OR v['status'] NOT IN ('ACT', 'INA', 'BLO', 'CAN', 'DEC')
      OR v['account_type'] NOT IN ('SAV', 'CHK', 'CRD')
      OR v['document_type'] NOT IN ('DUI', 'PAS', 'RES', 'MIN')
      OR v['origin'] NOT IN ('POS', 'ATM', 'BRN', 'WEB', 'APP')
      OR v['transaction_type'] NOT IN ('PUR', 'WIT', 'REV', 'PAY', 'ADJ') THEN 'FOREIGN_KEY'
    ELSE 'LOADED' END AS outcome
FROM lines LEFT JOIN records USING (line_id)
LEFT JOIN (SELECT line_id, list(violation) AS found FROM violations GROUP BY line_id) USING (line_id)"""


def check_intake_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all missing values, type errors and check constraint violations in the intake records."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    loading.report_intake_violations(warehouse, warehouse.read(INTAKE_LINES))
    return warehouse.read(loading.VIOLATIONS)


CHECK_INTAKE_VALUES_SQL = f"WITH {INTAKE_VALUES_SQL} FROM violations"


def ledger_intake_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load clearing records and return each record's outcome and, if loaded, its ledger row."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    before = warehouse.tables()
    loading.load_ledger_lines(warehouse, before.read(INTAKE_LINES))
    after = warehouse.tables()
    receipts = after.appended(loading.RECEIPTS, since=before).select(
        "line_id", "outcome", "new_id"
    )
    loaded_rows = after.appended(LEDGER, since=before)
    return receipts.join(
        loaded_rows, receipts["new_id"] == loaded_rows[LEDGER.key], "left"
    ).select(
        "line_id",
        "outcome",
        "transaction_id",
        "card_id",
        "account_id",
        "transaction_type",
        "origin",
        "amount",
        "currency",
        "status",
        "merchant_name",
        "is_international",
        "created_by",
        "created_at",
    )


LEDGER_INTAKE_LOAD_SQL = f"""
WITH judged AS (
    SELECT line_id, outcome, CASE WHEN outcome = 'LOADED' THEN v END AS v
    FROM ({JUDGED_LINES_SQL}) WHERE target_table = 'card_transaction'
)
SELECT line_id, outcome,
       CASE WHEN outcome = 'LOADED' THEN row_number() OVER (PARTITION BY outcome ORDER BY line_id)
           + (SELECT greatest(max(transaction_id), 0) FROM card_transactions) END AS transaction_id,
       v['card_id']::BIGINT AS card_id, v['account_id']::BIGINT AS account_id,
       v['transaction_type'] AS transaction_type, v['origin'] AS origin, v['amount']::DECIMAL(12,2) AS amount,
       v['currency'] AS currency, v['status'] AS status, v['merchant_name'] AS merchant_name,
       v['is_international']::BOOLEAN AS is_international, v['created_by'] AS created_by,
       v['created_at']::TIMESTAMP AS created_at
FROM judged"""


def master_data_intake_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load onboarding records and return each record's outcome and, if loaded, its new ID."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    before = warehouse.tables()
    loading.load_master_data(warehouse, before.read(INTAKE_LINES))
    receipts = warehouse.tables().appended(loading.RECEIPTS, since=before)
    return receipts.select("line_id", "target_table", "outcome", "new_id")


ONBOARDED_LINES_SQL = f"""
WITH held (target_table, id, key) AS (
    SELECT 'person', person_id, NULL FROM persons
    UNION ALL SELECT 'person_document', id, person_id || '|' || document_type FROM {list_elements_sql("documents")}
    UNION ALL SELECT 'person_email', id, email FROM {list_elements_sql("emails")}
    UNION ALL SELECT 'person_beneficiary', id, NULL FROM {list_elements_sql("beneficiaries")}
    UNION ALL SELECT 'account', account_id, account_number FROM accounts
    UNION ALL SELECT 'account_statement', statement_id, account_id || '|' || cutoff_date FROM account_statements
    UNION ALL SELECT 'card_travel_report', report_id, NULL FROM travel_reports
), keyed AS (
    SELECT *, CASE WHEN outcome = 'LOADED' THEN coalesce(v['email'], v['account_number'],
        v['person_id'] || '|' || v['document_type'], v['account_id'] || '|' || v['cutoff_date']) END AS key
    FROM ({JUDGED_LINES_SQL}) WHERE target_table <> 'card_transaction'
), settled AS (
    SELECT line_id, target_table, v, CASE
        WHEN EXISTS (FROM held h WHERE h.target_table = k.target_table AND h.key = k.key)
          OR EXISTS (FROM keyed e WHERE e.target_table = k.target_table AND e.key = k.key AND e.line_id < k.line_id)
        THEN 'UNIQUE' ELSE outcome END AS outcome
    FROM keyed k
)
SELECT *, CASE WHEN outcome = 'LOADED' THEN row_number() OVER (PARTITION BY target_table, outcome ORDER BY line_id)
    + (SELECT greatest(max(id), 0) FROM held h WHERE h.target_table = settled.target_table) END AS new_id
FROM settled"""

MASTER_DATA_INTAKE_LOAD_SQL = (
    f"SELECT line_id, target_table, outcome, new_id FROM ({ONBOARDED_LINES_SQL})"
)


# Columns reported for each registry target so that senders can identify their loaded records.
_REPORTED_COLUMNS = {
    "person_phone": ("country_code", "phone_number", "is_primary"),
    "person_address": ("address_type", "line1", "country", "is_mailing"),
    "card_bin": ("bin", "card_type", "active"),
}


def registry_intake_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw phone, address and BIN records and return each outcome, with the stored values and new ID if loaded."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    before = warehouse.tables()
    loading.load_registry_records(warehouse, before.read(REGISTRY_RECORDS))
    after = warehouse.tables()
    loaded_rows = union_all(
        after.appended(table, since=before).select(
            lit(target).alias("target_table"),
            col(table.key).cast("string").alias("row_key"),
            concat_ws("|", *_REPORTED_COLUMNS[target]).alias("loaded_value"),
        )
        for target, table in REGISTRY_TARGETS.items()
    )
    row_key = when(
        col("outcome") == LOADED, coalesce("bin", col("new_id").cast("string"))
    )
    receipts = after.appended(
        loading.REGISTRY_INTAKE.receipts, since=before
    ).withColumn("row_key", row_key)
    output_columns = ["record_id", "target_table", "outcome", "loaded_value", "new_id"]
    return join_skewed(
        receipts, loaded_rows, ["target_table", "row_key"], "left"
    ).select(*output_columns)


_RECORDS_AS_LINES_SQL = "(SELECT *, record_id AS line_id FROM registry_records)"

REGISTRY_INTAKE_LOAD_SQL = f"""
WITH {_parsed_values_sql(_RECORDS_AS_LINES_SQL, _REGISTRY_RULES, ("person_id", "issuer_id"))},
judged AS (
    SELECT record_id, target_table, v, CASE
        WHEN 'UNREADABLE' IN found THEN 'UNREADABLE' WHEN 'TYPE' IN found THEN 'TYPE'
        WHEN 'REQUIRED' IN found THEN 'REQUIRED'
        WHEN v['person_id'] IS NOT NULL AND person_id NOT IN (SELECT person_id FROM persons)
          OR v['issuer_id'] IS NOT NULL AND issuer_id NOT IN (SELECT issuer_id FROM card_issuers)
          OR v['status'] NOT IN ('ACT', 'INA', 'BLO', 'CAN', 'DEC') OR v['card_type'] NOT IN ('CRD', 'DEB')
          OR v['address_type'] NOT IN ('RES', 'WRK', 'MAI') THEN 'FOREIGN_KEY'
        ELSE 'LOADED' END AS verdict
    FROM lines LEFT JOIN records USING (line_id)
    LEFT JOIN (SELECT line_id, list(violation) AS found FROM violations GROUP BY line_id) USING (line_id)
), settled AS (
    SELECT *, if(verdict = 'LOADED' AND target_table = 'card_bin' AND (v['bin'] IN (SELECT bin FROM card_bins)
        OR row_number() OVER (PARTITION BY verdict, v['bin'] ORDER BY record_id) > 1), 'UNIQUE', verdict) AS outcome
    FROM judged
)
SELECT record_id, target_table, outcome,
       if(outcome = 'LOADED', concat_ws('|', v['country_code'], v['phone_number'], v['is_primary'], v['address_type'],
          v['line1'], v['country'], v['is_mailing'], v['bin'], v['card_type'], v['active']), NULL) AS loaded_value,
       if(outcome = 'LOADED', row_number() OVER (PARTITION BY target_table, outcome ORDER BY record_id), NULL)
       + CASE target_table WHEN 'person_phone' THEN (SELECT greatest(max(id), 0) FROM {list_elements_sql("phones")})
           WHEN 'person_address' THEN (SELECT greatest(max(id), 0) FROM {list_elements_sql("addresses")}) END AS new_id
FROM settled"""


def decode_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the code lists and return the ledger's type, origin and status codes with their descriptions."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    loading.publish_code_lists(warehouse)
    code_columns = {
        "type_description": "transaction_type",
        "origin_description": "origin",
        "status_description": "status",
    }
    output_columns = (
        name
        for description, code in code_columns.items()
        for name in (code, description)
    )
    return spending.with_code_descriptions(
        warehouse.read(LEDGER), LEDGER, **code_columns
    ).select("transaction_id", *output_columns)


DECODE_CODES_SQL = """
SELECT transaction_id, transaction_type,
       MAP {'PUR': 'Purchase', 'WIT': 'Withdrawal', 'REV': 'Reversal', 'PAY': 'Payment',
            'ADJ': 'Adjustment'}[transaction_type] AS type_description,
       origin,
       MAP {'POS': 'Point of Sale', 'ATM': 'ATM Withdrawal', 'BRN': 'Bank Branch', 'WEB': 'Online Purchase',
            'APP': 'Mobile Application'}[origin] AS origin_description,
       status,
       MAP {'ACT': 'Active', 'INA': 'Inactive', 'BLO': 'Blocked', 'CAN': 'Cancelled',
            'DEC': 'Deceased'}[status] AS status_description
FROM card_transactions"""


def capture_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each payment request's payload and return whether it is accepted, along with its JSON type."""
    requests = get_payment_requests(
        open_tables(spark, data_dir).read(TERMINAL_REQUESTS)
    )
    return disputes.validate_payload(requests).select(
        "request_id", "accepted", "payload_type"
    )


CAPTURE_PAYLOAD_SQL = f"""
SELECT request_id, coalesce(json_valid(raw_payload), true) AS accepted,
       {JSON_TYPE_NAMES_SQL}[json_type(TRY_CAST(raw_payload AS JSON))] AS payload_type
FROM {PAYMENT_REQUESTS_SQL}"""
