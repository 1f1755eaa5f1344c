"""Validate and analyze raw processor payloads, retained because they may be the only evidence in a later dispute."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    map_entries,
    max_by,
    min_by,
    nullif,
    row_number,
)

from cardwright.functions.payloads import (
    TERMINAL_FIELDS,
    field_types,
    json_type,
    object_fields,
    string_value,
    extract_terminal_id,
)
from cardwright.functions.times import truncate_to_month
from cardwright.plans.basics import join_skewed, materialize, union_all


def validate_payload(df: DataFrame) -> DataFrame:
    """Add ``payload_type`` and ``accepted``. A payload is accepted if it is null or valid JSON."""
    with_payload_type = df.withColumn("payload_type", json_type(col("raw_payload")))
    return with_payload_type.withColumn(
        "accepted", col("raw_payload").isNull() | col("payload_type").isNotNull()
    )


def build_dispute_lookup(ledger: DataFrame) -> DataFrame:
    """Extract each row's processor identifiers and match its ``original_rrn`` against the ``rrn`` of other rows."""
    fields = col("fields")
    field_names = ["rrn", "original_rrn", "ip"]
    parsed = materialize(
        ledger.select("transaction_id", "created_at", "raw_payload")
        .withColumn(
            "fields",
            object_fields(col("raw_payload"), [*field_names, *TERMINAL_FIELDS]),
        )
        .withColumns(
            {
                "terminal": extract_terminal_id(fields),
                **{name: string_value(fields[name]) for name in field_names},
            }
        )
        .drop("raw_payload", "fields")
    )
    referencing_rows = parsed.where(col("original_rrn").isNotNull())
    rrn_lookup = parsed.select(
        col("rrn").alias("original_rrn"), "created_at", "transaction_id"
    )
    referenced_rows = join_skewed(
        rrn_lookup,
        referencing_rows.select("original_rrn").distinct(),
        "original_rrn",
        "left_semi",
    )
    # Keep two rows per RRN because self-matches are excluded. Spark applies the top-two limit before the shuffle.
    rank = row_number().over(
        Window.partitionBy("original_rrn").orderBy("created_at", "transaction_id")
    )
    first_two = (
        referenced_rows.withColumn("rank", rank)
        .where(col("rank") <= 2)
        .groupBy("original_rrn")
        .agg(
            min_by("transaction_id", "rank").alias("first"),
            max_by("transaction_id", "rank").alias("second"),
        )
    )
    transaction_id = col("transaction_id")
    self_match_count = col("rrn").eqNullSafe(col("original_rrn")).cast("long")
    matches = first_two.join(
        referenced_rows.groupBy("original_rrn").count(), "original_rrn"
    )
    with_matches = (
        join_skewed(referencing_rows, matches, "original_rrn", "left")
        .withColumn("match_count", coalesce("count", lit(0)) - self_match_count)
        .withColumn(
            "matched_transaction_id",
            coalesce(nullif("first", transaction_id), nullif("second", transaction_id)),
        )
    )
    return union_all([with_matches, parsed.where(col("original_rrn").isNull())]).select(
        "transaction_id",
        "rrn",
        "original_rrn",
        "terminal",
        "ip",
        "match_count",
        "matched_transaction_id",
    )


def payload_schema_drift(ledger: DataFrame) -> DataFrame:
    """Report the count and first-seen time of each top-level payload key and value type, per month and origin."""
    field_entries = map_entries(field_types(col("raw_payload")))
    # Append a null entry to each JSON object so the same pass also counts the payloads.
    entries = concat(field_entries, array(lit(None)))
    counts = materialize(
        ledger.select("origin", "created_at", explode(entries).alias("entry"))
        .withColumns(
            {"payload_key": col("entry.key"), "value_type": col("entry.value")}
        )
        .groupBy(
            truncate_to_month("created_at").alias("month_start"),
            "origin",
            "payload_key",
            "value_type",
        )
        .agg(count("*").alias("row_count"), F.min("created_at").alias("first_seen_at"))
    )
    is_total = col("payload_key").isNull()
    payload_counts = counts.where(is_total).select(
        "month_start", "origin", col("row_count").alias("payload_count")
    )
    return (
        counts.where(~is_total)
        .join(payload_counts, ["month_start", "origin"])
        .select(
            "month_start",
            "origin",
            "payload_key",
            "value_type",
            "row_count",
            "payload_count",
            "first_seen_at",
        )
    )
