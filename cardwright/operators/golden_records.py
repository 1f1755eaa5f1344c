"""Match duplicate customer records and merge them into one golden record per customer."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    flatten,
    get,
    lit,
    max_by,
    nullif,
    struct,
    transform,
    trim,
    when,
)

from cardwright.functions.rules import is_active
from cardwright.functions.text import blank_to_null, normalize_name
from cardwright.functions.times import calendar_day
from cardwright.operators.identity import (
    PLACEHOLDER_BIRTH_DATE,
    assign_group_ids,
    link_by_shared_values,
    name_key,
)
from cardwright.operators.party import PROFILE_LISTS
from cardwright.plans.basics import join_skewed, materialize, union_all
from cardwright.plans.similarity import find_similar_text_pairs

# The weight of each matching attribute, and the total at which two records count as the same customer.
# Name and birth date alone stay below the threshold, as different people can share both. So do twins sharing a phone.
WEIGHTS = {"document": 6, "birth_date": 4, "email": 4, "phone": 2, "other_names": 2}
NAME_WEIGHT_BY_EDIT_DISTANCE = [5, 4, 4]
MATCH_THRESHOLD = 10


def match_customers(persons: DataFrame, identifiers: DataFrame) -> DataFrame:
    """Return ``(person_id, golden_id)``, where ``golden_id`` is the lowest id among transitively matched records.

    Records are blocked on each combination of values with sufficient weight. Within a block only the names
    remain to be scored, which is done with a similarity join to avoid all-pairs comparison.
    """
    candidates = _build_candidate_blocks(persons, identifiers)
    block_weight = col("block.weight")
    distinct_names = candidates.groupBy("block", "name").agg(
        F.min("person_id").alias("person_id")
    )
    fuzzy_matches = (
        find_similar_text_pairs(
            distinct_names.where(block_weight < MATCH_THRESHOLD), "block", "name"
        )
        .where(
            block_weight + get(lit(NAME_WEIGHT_BY_EDIT_DISTANCE), "distance")
            >= MATCH_THRESHOLD
        )
        .join(distinct_names, ["block", "name"])
        .join(distinct_names.toDF("block", "other", "hub"), ["block", "other"])
    )
    links = union_all(
        [
            link_by_shared_values(
                candidates.where(block_weight >= MATCH_THRESHOLD), "block"
            ),
            link_by_shared_values(candidates, "block", "name"),
            fuzzy_matches.select("person_id", "hub"),
        ]
    )
    return assign_group_ids(persons, links).withColumnRenamed("group_id", "golden_id")


def build_golden_records(
    matches: DataFrame, persons: DataFrame, profiles: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Build one row per customer, taking each field group as a unit from the most trusted record that has it.

    Survivorship prefers active records, then more active accounts, then the latest update. For the name,
    proper casing takes precedence over all of these.
    """
    account_counts = accounts.groupBy("person_id").agg(
        count("*").alias("accounts"), count_if(is_active()).alias("active")
    )
    person_details = persons.select(
        "person_id",
        "gender",
        _birth_date_or_null().alias("birth_date"),
        "created_at",
        coalesce("updated_at", "created_at").alias("touched_at"),
        (_is_proper_case("first_name") & _is_proper_case("first_surname")).alias(
            "well_spelled"
        ),
    )
    records = (
        matches.join(person_details, "person_id")
        .join(profiles, "person_id")
        .join(account_counts, "person_id", "left")
        .fillna(0, ["accounts", "active"])
        .withColumn("trust", struct(is_active(), "active", "touched_at", "person_id"))
    )

    def pick_most_trusted(value: Column, required_col: Column | None = None) -> Column:
        return max_by(
            value,
            when(
                (value if required_col is None else required_col).isNotNull(),
                col("trust"),
            ),
        )

    contact_aggs = (
        pick_most_trusted(struct(*cols), coalesce(*cols)).alias(name)
        for name, (_, cols) in PROFILE_LISTS.items()
    )
    merged = records.groupBy("golden_id").agg(
        count("*").alias("record_count"),
        pick_most_trusted(col("person_id")).alias("best_person_id"),
        max_by("full_name", struct("well_spelled", "trust")).alias("full_name"),
        *(
            pick_most_trusted(col(name)).alias(name)
            for name in ("birth_date", "gender", "status")
        ),
        F.min("created_at").alias("customer_since"),
        F.sum("accounts").alias("account_count"),
        F.sum("active").alias("active_accounts"),
        *contact_aggs,
    )
    return merged.select("*", *(f"{name}.*" for name in PROFILE_LISTS)).drop(
        *PROFILE_LISTS
    )


def get_minimal_match_rules() -> list[tuple[str, ...]]:
    """Return the minimal attribute sets that reach the match threshold, with or without a name match."""

    def is_minimal_match(kinds: tuple[str, ...]) -> bool:
        weights = [WEIGHTS[kind] for kind in kinds]
        return any(
            0 <= sum(weights) + name_weight - MATCH_THRESHOLD < min(weights)
            for name_weight in (0, *NAME_WEIGHT_BY_EDIT_DISTANCE)
        )

    subsets = (
        kinds
        for size in range(1, len(WEIGHTS) + 1)
        for kinds in combinations(WEIGHTS, size)
    )
    return list(filter(is_minimal_match, subsets))


def _build_candidate_blocks(persons: DataFrame, identifiers: DataFrame) -> DataFrame:
    """Return ``(person_id, name, block)``, where a block holds a match rule's values shared by multiple records."""
    middle_name, second_surname = (
        blank_to_null(trim(name)) for name in ("middle_name", "second_surname")
    )
    other_names = normalize_name(concat(middle_name, lit(" "), second_surname))
    attributes = {
        "birth_date": _birth_date_or_null().cast("string"),
        "other_names": other_names,
    }
    person_attributes = persons.withColumns(attributes).unpivot(
        "person_id", list(attributes), "kind", "identifier"
    )
    shared_values = _filter_non_unique(
        identifiers.unionByName(person_attributes.dropna()).distinct(),
        "kind",
        "identifier",
    )
    values_by_kind = (
        collect_list(when(col("kind") == kind, col("identifier"))).alias(kind)
        for kind in WEIGHTS
    )

    def extend_blocks(blocks: Column, kind: str) -> Column:
        def append_value(block: Column, value: Column) -> Column:
            blocking_key = concat(block["agreed"], array(lit(kind), value))
            return struct(
                blocking_key.alias("agreed"),
                (block["weight"] + WEIGHTS[kind]).alias("weight"),
            )

        return flatten(
            transform(
                blocks,
                lambda block: transform(kind, lambda value: append_value(block, value)),
            )
        )

    initial_blocks = array(
        struct(array().cast("array<string>").alias("agreed"), lit(0).alias("weight"))
    )
    blocks = concat(
        *(
            reduce(extend_blocks, kinds, initial_blocks)
            for kinds in get_minimal_match_rules()
        )
    )
    names = persons.select("person_id", name_key().alias("name"))
    person_values = (
        shared_values.groupBy("person_id").agg(*values_by_kind).join(names, "person_id")
    )
    return materialize(
        _filter_non_unique(
            person_values.select("person_id", "name", explode(blocks).alias("block")),
            "block",
        )
    )


def _filter_non_unique(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows whose combination of values in the given columns occurs more than once."""
    df = materialize(df)
    return join_skewed(
        df, df.groupBy(*columns).count().where("count > 1"), columns, "left_semi"
    )


def _birth_date_or_null() -> Column:
    return nullif(col("birth_date"), calendar_day(PLACEHOLDER_BIRTH_DATE))


def _is_proper_case(column: str) -> Column:
    return col(column).rlike(r"\A\p{Lu}.*[\p{Ll}\p{M}]\z")
