"""Jobs that incrementally detect duplicate ledger postings and resolve duplicate log entries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from cardwright.functions.times import collect_days_with_margin
from cardwright.model.tables import DUPLICATE_REVIEWS, LEDGER
from cardwright.operators import duplicates
from cardwright.operators.duplicates import DUPLICATE_WINDOW
from cardwright.operators.reversals import ORIGINAL_ID_COLUMN
from cardwright.plans.basics import materialize, materialize_with_metrics, union_all
from cardwright.plans.prefilters import id_stats_agg, build_prefilter
from cardwright.sources.tables import Tables
from cardwright.sources.warehouse import Batch, Warehouse

DUPLICATE_LOG = "duplicate_log"
REVIEW_TRAIL = "duplicate_review_trail"
REFUSED_REVIEWS = "refused_duplicate_reviews"

_ENTRY_KEY = ["transaction_id", "duplicate_of"]
# Progress key for the last version at which the log was matched against ledger reversals.
_MATCH_WATERMARK = "duplicate_log.matched_until"


def log_duplicates(warehouse: Warehouse, run_time: datetime) -> None:
    """Append newly detected duplicate postings to the log. Existing entries keep their timestamp and resolution.

    The first run scans the full ledger. Later runs use its change feed to scan only the cards and days with inserted,
    updated or deleted rows. If a correction pairs a reviewed posting with a different original, the new entry
    inherits the existing reviews.
    """
    with warehouse.batch("log_duplicates") as batch:
        tables = batch.tables
        new_entries = duplicates.duplicate_log(
            _get_candidate_ledger_rows(tables), run_time
        )
        if tables.has(DUPLICATE_LOG):
            new_entries, id_stats = materialize_with_metrics(
                new_entries, id_stats_agg("transaction_id")
            )
            prefilter = build_prefilter(new_entries.select("transaction_id"), id_stats)
            new_entries = new_entries.join(
                prefilter(tables.read(DUPLICATE_LOG)), _ENTRY_KEY, "left_anti"
            )
            if tables.has(REVIEW_TRAIL):
                new_entries = duplicates.apply_reviews(
                    new_entries, prefilter(tables.read(REVIEW_TRAIL))
                )
        batch.append(DUPLICATE_LOG, new_entries)
        batch.progress[DUPLICATE_LOG] = batch.version


def _get_candidate_ledger_rows(tables: Tables) -> DataFrame:
    """Return the ledger rows that may have formed a duplicate pair since the last run.

    A change can only affect the nearest match of the changed row and of rows up to one window after it, and a match
    is at most one window earlier. Cards and days are read in full, so a row is only paired with its nearest match.
    """
    changes = tables.changes(LEDGER, tables.progress.get(DUPLICATE_LOG))
    if changes is None:
        return tables.read(LEDGER)
    metrics = id_stats_agg("card_id"), collect_days_with_margin(
        "created_at", DUPLICATE_WINDOW
    )
    changes, card_stats, days = materialize_with_metrics(
        changes.select("card_id", "created_at"), *metrics
    )
    return tables.read(LEDGER, days).transform(
        build_prefilter(changes.select("card_id"), card_stats)
    )


def resolve_duplicates(warehouse: Warehouse) -> None:
    """Resolve the log entries whose duplicate charge has been reversed.

    The first run matches the full log. Later runs use the change feeds of the log and the ledger, so unaffected open
    entries are not reprocessed.
    """
    with warehouse.batch("resolve_duplicates") as batch:
        batch.merge(
            DUPLICATE_LOG,
            duplicates.resolve_duplicates(
                *_get_changed_entries_and_reversals(batch.tables)
            ),
            _ENTRY_KEY,
        )
        batch.progress[_MATCH_WATERMARK] = batch.version


def _get_changed_entries_and_reversals(tables: Tables) -> tuple[DataFrame, DataFrame]:
    """Return all log entries and reversals for charges where either was added or changed since the watermark."""
    log = tables.read(DUPLICATE_LOG)
    ledger = tables.read(LEDGER)
    watermark = tables.progress.get(_MATCH_WATERMARK)
    log_changes = tables.changes(DUPLICATE_LOG, watermark)
    ledger_changes = tables.changes(LEDGER, watermark)
    if log_changes is None or ledger_changes is None:
        return log, ledger
    charge_ids = log_changes.select("transaction_id").union(
        ledger_changes.select(ORIGINAL_ID_COLUMN).dropna()
    )
    charge_ids, id_stats = materialize_with_metrics(
        charge_ids, id_stats_agg("transaction_id")
    )
    return log.transform(build_prefilter(charge_ids, id_stats)), ledger.transform(
        build_prefilter(charge_ids.toDF(ORIGINAL_ID_COLUMN), id_stats)
    )


def apply_duplicate_reviews(warehouse: Warehouse, reviews: DataFrame) -> None:
    """Confirm, dismiss or reopen duplicate log entries based on manual reviews.

    Valid reviews are appended to an audit trail, and each entry reflects its latest review, so the job is idempotent
    and independent of run order. A review that arrives before its entry is applied once the entry exists.
    """
    with warehouse.batch("apply_duplicate_reviews") as batch:
        tables = batch.tables
        pending, id_stats = materialize_with_metrics(
            _get_pending_reviews(tables, reviews), id_stats_agg("transaction_id")
        )
        prefilter = build_prefilter(pending.select("transaction_id"), id_stats)
        entries = prefilter(tables.read(DUPLICATE_LOG))
        valid_reviews = _record_reviews(
            batch, materialize(duplicates.validate_reviews(pending, entries))
        )
        audit_trail = (
            union_all([valid_reviews, prefilter(tables.read(REVIEW_TRAIL))])
            if tables.has(REVIEW_TRAIL)
            else valid_reviews
        )
        affected_entries = entries.join(
            valid_reviews.select("transaction_id").distinct(),
            "transaction_id",
            "left_semi",
        )
        batch.merge(
            DUPLICATE_LOG,
            duplicates.apply_reviews(affected_entries, audit_trail),
            _ENTRY_KEY,
        )


def _get_pending_reviews(tables: Tables, reviews: DataFrame) -> DataFrame:
    new_reviews = tables.unseen(
        reviews, "review_id", REVIEW_TRAIL, REFUSED_REVIEWS
    ).dropDuplicates(["review_id"])
    new_reviews = new_reviews.select(
        *DUPLICATE_REVIEWS.columns, lit(True).alias("is_new")
    )
    if not tables.has(REFUSED_REVIEWS):
        return new_reviews
    unmatched_reviews = tables.read(REFUSED_REVIEWS).where(
        col("refusal") == duplicates.NOT_LOGGED
    )
    return new_reviews.union(
        unmatched_reviews.select(*DUPLICATE_REVIEWS.columns, lit(False))
    )


def _record_reviews(batch: Batch, validated: DataFrame) -> DataFrame:
    """Record reviews as accepted or rejected, delete obsolete rejections, and return the valid reviews."""
    validated = validated.withColumn("is_valid", col("refusal").isNull())
    valid_reviews = validated.where("is_valid").select(*DUPLICATE_REVIEWS.columns)
    batch.append(REVIEW_TRAIL, valid_reviews)
    rejection_changes = validated.where(col("is_new") != col("is_valid")).select(
        *valid_reviews.columns, "refusal", "is_valid"
    )
    batch.merge(REFUSED_REVIEWS, rejection_changes, ["review_id"], deleted="is_valid")
    return valid_reviews
