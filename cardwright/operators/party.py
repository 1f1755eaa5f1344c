"""Customer master data: contact profiles, beneficiaries and identity documents."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    bool_and,
    coalesce,
    col,
    concat,
    count,
    flatten,
    inline,
    lit,
    min_by,
    struct,
    transform,
    when,
)

from cardwright.functions.money import amount_or_zero
from cardwright.functions.rules import is_true, is_active
from cardwright.functions.text import full_name
from cardwright.functions.times import calendar_day
from cardwright.model.codes import ACTIVE, CODE_LISTS
from cardwright.model.tables import PERSON_LISTS

# Maps each array column to the flag that marks its preferred element and the fields included in the profile.
PROFILE_LISTS = {
    "documents": ("is_primary", ("document_type", "document_number")),
    "emails": ("is_primary", ("email",)),
    "phones": ("is_primary", ("country_code", "phone_number")),
    "addresses": ("is_mailing", ("line1", "city", "country")),
}

_FINDING_SCHEMA = "struct<list_name: string, list_position: int, finding: string, element_id: bigint, bad_value: string>"


def build_party_profile(
    persons: DataFrame, child_tables: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Return one row per person with the active primary document, email and phone, and the mailing address.

    ``child_tables`` maps list names to child rows stored outside the nested arrays. These rows have higher IDs,
    so they are only used as a fallback. Without them, building the profile requires no shuffle.
    """
    profiles = persons.withColumns(
        {name: _preferred_element(name)["values"] for name in PROFILE_LISTS}
    )
    for name, child_df in (child_tables or {}).items():
        flag, profile_fields = PROFILE_LISTS[name]
        preferred = child_df.where(is_active() & col(flag))
        fallback = preferred.groupBy("person_id").agg(
            min_by(struct(*profile_fields), "id").alias("later")
        )
        profiles = (
            profiles.join(fallback, "person_id", "left")
            .withColumn(name, coalesce(name, "later"))
            .drop("later")
        )
    return profiles.select(
        "person_id",
        full_name("first_name", "middle_name", "first_surname", "second_surname").alias(
            "full_name"
        ),
        "status",
        *(f"{name}.*" for name in PROFILE_LISTS),
    )


def check_beneficiary_shares(beneficiaries: DataFrame) -> DataFrame:
    """Check whether each person's active beneficiary shares total exactly 100%, which no constraint enforces."""
    return (
        beneficiaries.where(is_active())
        .groupBy("person_id")
        .agg(
            count("*").alias("beneficiary_count"),
            amount_or_zero(F.sum("percentage")).alias("total_percentage"),
        )
        .withColumn("is_complete", col("total_percentage") == 100)
    )


def check_identity_documents(
    persons: DataFrame, documents: DataFrame, accounts: DataFrame, as_of: date
) -> DataFrame:
    """Return holders of active accounts whose active documents are MISSING or all EXPIRED as of the given date."""
    holders = (
        accounts.where(is_active())
        .groupBy("person_id")
        .agg(count("*").alias("active_accounts"))
    )
    is_expired = is_true(col("expiry_date") < calendar_day(as_of))
    document_summary = (
        documents.where(is_active())
        .groupBy("person_id")
        .agg(
            bool_and(is_expired).alias("all_expired"),
            F.max("expiry_date").alias("last_expiry_date"),
        )
    )
    finding = when(col("all_expired").isNull(), "MISSING").when(
        col("all_expired"), "EXPIRED"
    )
    return (
        holders.join(persons, "person_id", "left_semi")
        .join(document_summary, "person_id", "left")
        .select(
            "person_id", finding.alias("finding"), "last_expiry_date", "active_accounts"
        )
        .where(col("finding").isNotNull())
    )


def check_person_lists(persons: DataFrame) -> DataFrame:
    """Report array elements with a null or unknown code, or with a duplicate primary or mailing flag.

    Every check uses only the person's own row, so this takes a single scan and no shuffle.
    """

    def validate_list(list_name: str) -> Column:
        code_fields = [field for field in PERSON_LISTS[list_name].fields if field.codes]

        def validate_element(element: Column, position: Column) -> Column:
            def build_finding(name: str, condition: Column, value: Column) -> Column:
                entry = struct(
                    lit(list_name),
                    position + 1,
                    lit(name),
                    element["id"],
                    value.cast("string"),
                )
                return when(
                    element.isNotNull() & condition, entry.cast(_FINDING_SCHEMA)
                )

            findings = [
                build_finding(
                    "BAD_STATUS" if field.name == "status" else "BAD_TYPE",
                    ~is_true(element[field.name].isin(*CODE_LISTS[field.codes])),
                    element[field.name],
                )
                for field in code_fields
            ]
            if list_name in PROFILE_LISTS:
                name = (
                    f"EXTRA_{PROFILE_LISTS[list_name][0].removeprefix('is_').upper()}"
                )
                is_extra = _is_active_and_flagged(list_name, element) & (
                    position != col(f"{list_name}_shown")
                )
                findings.append(build_finding(name, is_extra, lit(None)))
            return array_compact(array(*findings))

        return coalesce(flatten(transform(list_name, validate_element)), array())

    with_positions = persons.withColumns(
        {
            f"{name}_shown": _preferred_element(name)["rank"]["position"]
            for name in PROFILE_LISTS
        }
    )
    return with_positions.select(
        "person_id", inline(concat(*map(validate_list, PERSON_LISTS)))
    )


def _is_active_and_flagged(list_name: str, element: Column) -> Column:
    return (element["status"] == ACTIVE) & element[PROFILE_LISTS[list_name][0]]


def _preferred_element(list_name: str) -> Column:
    """Return the ``rank`` and profile ``values`` of the active, flagged element with the lowest ID.

    Null IDs sort last, and array position breaks ties.
    """
    _, profile_fields = PROFILE_LISTS[list_name]

    def rank_element(element: Column, position: Column) -> Column:
        rank = struct(
            element["id"].isNull().alias("no_id"),
            element["id"].alias("id"),
            position.alias("position"),
        )
        values = struct(*(element[name].alias(name) for name in profile_fields))
        return when(
            _is_active_and_flagged(list_name, element),
            struct(rank.alias("rank"), values.alias("values")),
        )

    return array_min(transform(list_name, rank_element))
