"""Default reporting period and SQL fragments shared by the reference queries."""

from datetime import date, datetime

RUN_TIME = datetime(2024, 7, 1)
RUN_DATE = RUN_TIME.date()
FIRST_DAY = date(2024, 1, 1)
FINAL_DAY = date(2024, 6, 30)

# The display name and amount columns used to summarize a row of each entity.
SUMMARY_COLUMNS = {
    "PERSON": ("first_surname", "NULL"),
    "ACCOUNT": ("account_number", "credit_limit"),
    "CARD": ("cardholder_name", "NULL"),
    "TRANSACTION": ("merchant_name", "amount"),
}

SIGNED_AMOUNT_SQL = """
if(status = 'ACT', amount, 0) * coalesce(MAP {'PUR': 1, 'WIT': 1, 'PAY': -1, 'REV': -1}[transaction_type], 0)"""

SIGNED_LEDGER_SQL = (
    f"(SELECT *, ({SIGNED_AMOUNT_SQL})::DECIMAL(12,2) AS signed FROM card_transactions)"
)

PAYMENT_REQUESTS_SQL = (
    "(SELECT DISTINCT * FROM terminal_requests WHERE call_type = 'AUTH')"
)

EVENTS_SQL = "(SELECT DISTINCT * FROM office_events)"

CHANNEL_SQL = "CASE WHEN origin IN ('POS', 'ATM', 'BRN', 'WEB', 'APP') THEN origin ELSE 'OTHER' END"

# DuckDB's case mapping is one-to-one per character, so expand the sharp s to "ss" first.
MERCHANT_LEDGER_SQL = """(
    SELECT *, upper(replace(trim(merchant_name, ' '), 'ß', 'ss')) AS merchant
    FROM card_transactions WHERE merchant <> '')"""

JSON_TYPE_NAMES_SQL = """MAP {'VARCHAR': 'string', 'BIGINT': 'number', 'UBIGINT': 'number', 'DOUBLE': 'number',
    'BOOLEAN': 'boolean', 'NULL': 'null', 'OBJECT': 'object', 'ARRAY': 'array'}"""


def rounded_quotient_sql(dividend: str, divisor: str) -> str:
    """Build SQL for exact division rounded to two decimal places. DuckDB would otherwise divide decimals as doubles."""
    numerator = f"(({dividend})::DECIMAL(30,2) * 100)::HUGEINT"
    denominator = f"(({divisor})::DECIMAL(30,2) * 100)::HUGEINT"
    return f"((sign({numerator}) * ((abs({numerator}) * 200 + {denominator}) // (2 * {denominator})))::DECIMAL(22,0) * 0.01)::DECIMAL(22,2)"


def list_elements_sql(array_col: str) -> str:
    """Build SQL that unnests an array column of ``persons`` into its non-null elements, with their ``person_id``."""
    return f"(SELECT person_id, e.* FROM (SELECT person_id, unnest({array_col}) AS e FROM persons) WHERE e IS NOT NULL)"


def json_string_sql(json_expr: str, key: str) -> str:
    """Build SQL that extracts a top-level JSON field, or null if the field is not a string."""
    value = f"(TRY_CAST({json_expr} AS JSON) -> '$.{key}')"
    return f"CASE WHEN json_type({value}) = 'VARCHAR' THEN {value} ->> '$' END"


TERMINAL_SQL = "coalesce({})".format(
    ", ".join(
        json_string_sql("raw_payload", key)
        for key in ("terminal_id", "atm_id", "teller_id", "device_id")
    )
)
