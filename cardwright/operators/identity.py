"""Identity resolution: link related customer records and find likely duplicates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    greatest,
    least,
    lit,
    lower,
    regexp_replace,
    to_json,
    trim,
    upper,
    when,
)

from cardwright.functions.rules import any_true
from cardwright.functions.text import blank_to_null, normalize_name
from cardwright.functions.times import calendar_day
from cardwright.plans.basics import (
    join_many_to_many,
    join_skewed,
    materialize,
    union_all,
)
from cardwright.plans.components import connected_components
from cardwright.plans.similarity import find_similar_text_pairs

# Sentinel value entered when the real birth date is unknown.
PLACEHOLDER_BIRTH_DATE = date(1900, 1, 1)


def normalize_identifiers(
    documents: DataFrame, phones: DataFrame, emails: DataFrame
) -> DataFrame:
    """Return normalized ``(person_id, kind, identifier)`` rows, dropping incomplete and all-zero identifiers."""

    def normalize_number(column: str, strip_pattern: str) -> Column:
        cleaned = upper(regexp_replace(column, strip_pattern, ""))
        return when(cleaned.rlike("[^0]"), cleaned)

    def extract_identifiers(df: DataFrame, kind: str, *parts: Column) -> DataFrame:
        complete_rows = df.where(
            ~any_true(blank_to_null(part).isNull() for part in parts)
        )
        return complete_rows.select(
            "person_id",
            lit(kind).alias("kind"),
            to_json(array(*parts)).alias("identifier"),
        )

    document_parts = (
        col("document_type"),
        col("issuing_country"),
        normalize_number("document_number", "[^A-Za-z0-9]"),
    )
    return union_all(
        [
            extract_identifiers(documents, "document", *document_parts),
            extract_identifiers(
                phones,
                "phone",
                col("country_code"),
                normalize_number("phone_number", "[^0-9]"),
            ),
            extract_identifiers(emails, "email", lower(trim("email"))),
        ]
    )


def link_by_shared_values(df: DataFrame, *key_cols: str) -> DataFrame:
    """Link each person to the lowest person id with the same ``key_cols``, giving one link per person, not per pair."""
    hubs = (
        df.groupBy(*key_cols)
        .agg(F.min("person_id").alias("hub"), count("*").alias("size"))
        .where("size > 1")
    )
    return join_skewed(df, hubs, list(key_cols)).select("person_id", "hub")


def assign_group_ids(persons: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``(person_id, group_id)`` for every person, using the lowest id in their connected component."""
    components = connected_components(links).withColumnRenamed("node", "person_id")
    group_id = coalesce("component", "person_id").alias("group_id")
    return (
        persons.select("person_id")
        .join(components, "person_id", "left")
        .select("person_id", group_id)
    )


def find_linked_customer_groups(
    persons: DataFrame, identifiers: DataFrame
) -> DataFrame:
    """Return each person's group id and group size, where groups are connected through shared identifiers."""
    groups = assign_group_ids(
        persons, link_by_shared_values(identifiers, "kind", "identifier")
    )
    group_sizes = groups.groupBy("group_id").agg(count("*").alias("group_size"))
    return join_skewed(groups, group_sizes, "group_id").select(
        "person_id", "group_id", "group_size"
    )


def name_key() -> Column:
    """Build a match key from first name and first surname, ignoring case, accents and surrounding spaces."""
    return normalize_name(concat(trim("first_name"), lit(" "), trim("first_surname")))


def find_duplicate_person_candidates(persons: DataFrame) -> DataFrame:
    """Find all pairs of persons with the same birth date and names within an edit distance of two.

    Distinct names are matched first, and persons are then joined only on matching names. This avoids
    generating person pairs that don't match.
    """
    with_birth_date = persons.where(
        col("birth_date") != calendar_day(PLACEHOLDER_BIRTH_DATE)
    )
    person_keys = materialize(
        with_birth_date.select("person_id", "birth_date", name_key().alias("name"))
    )
    exact_matches = (
        person_keys.groupBy("birth_date", "name")
        .count()
        .where("count > 1")
        .select(
            "birth_date", "name", col("name").alias("other"), lit(0).alias("distance")
        )
    )
    right_persons = person_keys.select(
        col("person_id").alias("other_id"), "birth_date", col("name").alias("other")
    )
    matching_names = find_similar_text_pairs(
        person_keys, "birth_date", "name"
    ).unionByName(exact_matches)
    left_persons = materialize(
        join_skewed(person_keys, matching_names, ["birth_date", "name"])
    )
    return (
        join_many_to_many(
            left_persons, right_persons, ["birth_date", "other"], salt="person_id"
        )
        .where((col("distance") > 0) | (col("person_id") < col("other_id")))
        .select(
            least("person_id", "other_id").alias("person_id"),
            greatest("person_id", "other_id").alias("other_person_id"),
            "birth_date",
            col("distance").alias("edit_distance"),
        )
    )
