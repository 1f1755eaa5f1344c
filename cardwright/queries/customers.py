"""Customer queries: profiles, duplicate detection and record linkage."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardwright.jobs import customers
from cardwright.model.tables import (
    ACCOUNTS,
    PERSON_BENEFICIARIES,
    PERSON_DOCUMENTS,
    PERSONS,
)
from cardwright.operators import identity, party
from cardwright.queries.common import RUN_DATE, list_elements_sql
from cardwright.sources.warehouse import (
    open_tables,
    read_tables,
    create_scratch_warehouse,
)


def party_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one contact profile per person: primary document, email and phone, plus mailing address."""
    return customers.read_contact_profiles(open_tables(spark, data_dir))


def _preferred_element_sql(array_col: str, flag_field: str) -> str:
    return f"""(
    SELECT person_id, e.* EXCLUDE (status)
    FROM (SELECT person_id, unnest({array_col}) AS e, generate_subscripts({array_col}, 1) AS place FROM persons)
    WHERE e.status = 'ACT' AND e.{flag_field}
    QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY e.id NULLS LAST, place) = 1)"""


PARTY_PROFILE_SQL = f"""
SELECT person_id, concat_ws(' ', nullif(trim(first_name, ' '), ''), nullif(trim(middle_name, ' '), ''),
           nullif(trim(first_surname, ' '), ''), nullif(trim(second_surname, ' '), '')) AS full_name,
       status, document_type, document_number, email, country_code, phone_number, line1, city, country
FROM persons
LEFT JOIN {_preferred_element_sql("documents", "is_primary")} USING (person_id)
LEFT JOIN {_preferred_element_sql("emails", "is_primary")} USING (person_id)
LEFT JOIN {_preferred_element_sql("phones", "is_primary")} USING (person_id)
LEFT JOIN {_preferred_element_sql("addresses", "is_mailing")} USING (person_id)"""


def beneficiary_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each person's active beneficiary shares and check whether they total 100%."""
    return party.check_beneficiary_shares(
        *read_tables(spark, data_dir, PERSON_BENEFICIARIES)
    )


BENEFICIARY_SHARES_SQL = f"""
SELECT person_id, count(*) AS beneficiary_count, sum(coalesce(percentage, 0))::DECIMAL(22,2) AS total_percentage,
       total_percentage = 100 AS is_complete
FROM {list_elements_sql("beneficiaries")} WHERE status = 'ACT' GROUP BY person_id"""


def identity_document_review(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Find holders of active accounts who have no valid identity document on file."""
    return party.check_identity_documents(
        *read_tables(spark, data_dir, PERSONS, PERSON_DOCUMENTS, ACCOUNTS), run_date
    )


IDENTITY_DOCUMENT_REVIEW_SQL = f"""
WITH papers AS (SELECT person_id, [d.expiry_date FOR d IN documents IF d.status = 'ACT'] AS expiries FROM persons)
SELECT person_id, if(len(expiries) > 0, 'EXPIRED', 'MISSING') AS finding, list_max(expiries) AS last_expiry_date,
       count(*) AS active_accounts
FROM papers JOIN accounts USING (person_id)
WHERE status = 'ACT' AND coalesce(len([e FOR e IN expiries IF e IS NULL OR e >= DATE '{RUN_DATE}']), 0) = 0
GROUP BY ALL"""


def duplicate_person_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate customer pairs using fuzzy matching that tolerates typos, case and accents."""
    return identity.find_duplicate_person_candidates(
        *read_tables(spark, data_dir, PERSONS)
    )


def linked_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of customers linked by shared documents, phones or emails."""
    tables = open_tables(spark, data_dir)
    return identity.find_linked_customer_groups(
        tables.read(PERSONS), customers.read_identifiers(tables)
    )


def golden_customer_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one golden record per customer by merging records matched on names, documents and contact details."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    customers.publish_golden_records(warehouse)
    return warehouse.read(customers.GOLDEN_RECORDS)
