"""Build and publish customer golden records."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cardwright.model.tables import (
    ACCOUNTS,
    PERSON_DOCUMENTS,
    PERSON_EMAILS,
    PERSON_LISTS,
    PERSON_PHONES,
    PERSONS,
)
from cardwright.operators import golden_records, identity, party
from cardwright.sources.tables import Tables
from cardwright.sources.warehouse import Warehouse

GOLDEN_RECORDS = "golden_customers"
GOLDEN_IDS = "golden_customer_ids"


def read_contact_profiles(tables: Tables) -> DataFrame:
    """Read each person's contact profile, including documents and contacts that were onboarded later."""
    child_tables = {name: PERSON_LISTS[name] for name in party.PROFILE_LISTS}
    appended_rows = {
        name: tables.appended(table)
        for name, table in child_tables.items()
        if tables.has(table)
    }
    return party.build_party_profile(tables.read(PERSONS), appended_rows)


def read_identifiers(tables: Tables) -> DataFrame:
    """Read and normalize the documents, phone numbers and emails of all persons."""
    return identity.normalize_identifiers(
        *map(tables.read, (PERSON_DOCUMENTS, PERSON_PHONES, PERSON_EMAILS))
    )


def publish_golden_records(warehouse: Warehouse) -> None:
    """Publish one golden record per customer and the table mapping each person to their golden record."""
    with warehouse.batch("publish_golden_records") as batch:
        tables = batch.tables
        persons = batch.tables.read(PERSONS)
        matches = golden_records.match_customers(persons, read_identifiers(tables))
        merged = golden_records.build_golden_records(
            matches, persons, read_contact_profiles(tables), tables.read(ACCOUNTS)
        )
        batch.replace(GOLDEN_IDS, matches)
        batch.replace(GOLDEN_RECORDS, merged)
