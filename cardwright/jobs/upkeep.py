"""Table maintenance jobs that limit read amplification without changing any rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from cardwright.functions.rules import is_active
from cardwright.functions.times import truncate_to_day, collect_days_with_margin
from cardwright.model.schema import Table
from cardwright.model.tables import TABLES_BY_NAME, LEDGER, STATEMENTS
from cardwright.operators import balances
from cardwright.plans.basics import materialize_with_metrics
from cardwright.sources.files import Folder
from cardwright.sources.tables import DELETED, TableLayout, Tables, get_table_name
from cardwright.sources.warehouse import MAX_PATCHES, Batch, Warehouse

UNCLOSED_DAYS = "unclosed_days"

# A lookup opens a bucket in every clustered part, so a table with this many parts is compacted into one.
MAX_CLUSTERED_PARTS = 32
# Larger patches approach Spark's broadcast threshold, above which every read would shuffle the table.
MAX_PATCH_BYTES = 8 << 20


def tidy_up(warehouse: Warehouse) -> None:
    """Merge corrections into the ledger, cluster recent tokens and marks, and refresh the unclosed days summary.

    Also compact any other table with large patches, and merge small parts if many have accumulated.
    """
    fold_corrections(warehouse)
    cluster_recent_rows(warehouse)
    for name, layout in warehouse.tables().layouts.items():
        if _has_large_patches(warehouse, layout):
            compact(warehouse, name)
    summarize_unclosed_days(warehouse)
    warehouse.fold_small_parts()


def run_incremental_maintenance(warehouse: Warehouse) -> None:
    """Run maintenance only where a stream's small commits have reached the compaction thresholds.

    This includes streaming state tables. Their patches would otherwise grow to contain every key ever updated, and
    each micro-batch would shuffle all of them.
    """
    layouts = warehouse.tables().layouts
    at_patch_limit = (
        name for name, layout in layouts.items() if len(layout.patches) >= MAX_PATCHES
    )
    tables_to_compact = [
        name for name in at_patch_limit if _has_large_patches(warehouse, layouts[name])
    ]
    if LEDGER.name in tables_to_compact:
        fold_corrections(warehouse)
    if any(layouts[name].clustered_by for name in tables_to_compact):
        cluster_recent_rows(warehouse)
    for name in tables_to_compact:
        if name != LEDGER.name and not layouts[name].clustered_by:
            compact(warehouse, name)
    warehouse.fold_small_parts()


def _has_large_patches(warehouse: Warehouse, layout: TableLayout) -> bool:
    return (
        sum(Folder(warehouse.spark, patch).size() for patch in layout.patches)
        >= MAX_PATCH_BYTES
    )


def fold_corrections(warehouse: Warehouse) -> None:
    """Rewrite the ledger days that have corrections, so reads no longer need to join the patches.

    Files for all other days are left unchanged.
    """
    tables = warehouse.tables()
    if tables.has(LEDGER) and tables.layouts[LEDGER.name].patches:
        with warehouse.batch("fold_corrections") as batch:
            # Record the max ID before deleted rows are purged, so their IDs are not reused.
            batch.last_id(LEDGER)
            batch.rewrite_days(
                LEDGER,
                batch.tables.patches(LEDGER)
                .agg(collect_days_with_margin(LEDGER.dated_by))
                .first()[0],
            )


def cluster_recent_rows(warehouse: Warehouse) -> None:
    """Bucket the tokens and marks added since the last run.

    Existing bucket files are left unchanged until they span too many parts or several percent of their rows have
    changed, at which point the whole table is rewritten.
    """
    tables_to_cluster = [
        name
        for name, layout in warehouse.tables().layouts.items()
        if layout.clustered_by
        and (len(layout.parts) > len(layout.buckets) or layout.patches)
    ]
    if tables_to_cluster:
        with warehouse.batch("cluster_recent_rows") as batch:
            for name in tables_to_cluster:
                _cluster_table(batch, name)


def _cluster_table(batch: Batch, name: str) -> None:
    layout = batch.tables.layouts[name]
    unclustered = batch.tables.unpatched(name, buckets=())
    remaining_patches, remaining_count = None, 0
    if layout.patches:
        key_cols = list(layout.key)
        patches = batch.tables.patches(name)
        remaining_patches, remaining_count = materialize_with_metrics(
            patches.join(unclustered, key_cols, "left_anti"), count("*")
        )
        updated_rows = (
            patches.where(~col(DELETED))
            .drop(DELETED)
            .join(unclustered, key_cols, "left_semi")
        )
        unclustered = (
            unclustered.join(patches, key_cols, "left_anti")
            .unionByName(updated_rows)
            .select(*unclustered.columns)
        )
    # A part with n buckets contains about 4 * n * n rows.
    if len(layout.buckets) >= MAX_CLUSTERED_PARTS or 4 * remaining_count > sum(
        n * n for n in layout.buckets.values()
    ):
        batch.rewrite(name)
    else:
        batch.cluster(name, unclustered, remaining_patches if remaining_count else None)


def compact(warehouse: Warehouse, table: Table | str) -> None:
    """Rewrite a table as a single part to keep reads fast after many small batches."""
    with warehouse.batch("compact") as batch:
        table_def = TABLES_BY_NAME.get(get_table_name(table))
        if table_def and table_def.has_generated_key:
            batch.last_id(table_def)
        batch.rewrite(table)
    if table_def == LEDGER:
        summarize_unclosed_days(warehouse)


def summarize_unclosed_days(warehouse: Warehouse) -> None:
    """Publish each account's days with rows not yet on a statement, so balance queries can skip other past days.

    Only the first run scans the ledger. Later runs use the previous summary and the change feed.
    """
    with warehouse.batch("summarize_unclosed_days") as batch:
        tables = batch.tables
        known_days = unclosed_days(batch.tables)
        candidates = (
            _get_active_account_days(tables.read(LEDGER))
            if known_days is None
            else known_days
        )
        # Sort by day so that queries for old days can skip the many recent ones.
        summary = balances.get_unclosed_days(
            candidates, tables.read(STATEMENTS)
        ).sortWithinPartitions("day")
        batch.replace(UNCLOSED_DAYS, summary)
        batch.progress[UNCLOSED_DAYS] = batch.version


def unclosed_days(tables: Tables) -> DataFrame | None:
    """Return ``(account_id, day)`` rows covering every unclosed ledger row, or None if there is no valid summary.

    Later postings and corrections are added from the change feed, so the result is never stale. The summary is only
    invalidated if the ledger was replaced or a statement was changed, which might reopen a day.
    """
    watermark = tables.progress.get(UNCLOSED_DAYS)
    ledger_changes = tables.changes(LEDGER, watermark)
    if ledger_changes is None or not tables.only_grew(STATEMENTS, watermark):
        return None
    return tables.read(UNCLOSED_DAYS).unionByName(
        _get_active_account_days(ledger_changes)
    )


def _get_active_account_days(ledger: DataFrame) -> DataFrame:
    return ledger.where(is_active()).select(
        "account_id", truncate_to_day("created_at").alias("day")
    )
