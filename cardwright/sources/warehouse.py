"""Atomic commits across Parquet tables.

Spark writes each output of a batch to its own directory. A small manifest then lists the directories
that make up each table, and creating it commits the batch. A job that fails before that point has no
effect on readers, and files are never overwritten or deleted.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from cardwright.errors import ConcurrentPublish, ConstraintViolation
from cardwright.functions.times import truncate_to_day
from cardwright.model.schema import Table
from cardwright.model.tables import TABLES_BY_NAME
from cardwright.plans.basics import run_concurrently
from cardwright.plans.numbering import assign_ids
from cardwright.session import configure_session, new_scratch_dir
from cardwright.sources.files import Folder
from cardwright.sources.partitions import BUCKET, DAY, bucket_count, bucket_id
from cardwright.sources.tables import (
    DELETED,
    VERSION,
    TableLayout,
    Tables,
    conform_to_schema,
    get_table_name,
    get_latest_per_key,
    version_of,
)

# Once a table has this many patches, the next merge compacts them into one to keep reads cheap.
MAX_PATCHES = 16
# Parts smaller than SMALL_PART_BYTES are also compacted once a stream has appended this many.
MAX_SMALL_PARTS = 16
SMALL_PART_BYTES = 128 << 20
# Number of compacted patches retained for the change feed. A reader that lags further needs a full refresh.
MAX_FOLDED_PATCHES = 256


class Warehouse:
    """A directory of versioned tables that supports one writer at a time and any number of readers.

    A new warehouse is initialized with the tables of ``start_from`` (an extract or another warehouse), which
    it reads in place and never modifies. ``locations`` maps individual tables to paths outside ``root``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        start_from: str | None = None,
        locations: Mapping[str, str] | None = None,
    ):
        self.spark = configure_session(spark)
        self.root = Folder(spark, root).uri
        self._start_from = start_from
        self._locations = {
            name: Folder(spark, path).uri for name, path in (locations or {}).items()
        }

    def tables(self) -> Tables:
        """Return the latest committed snapshot."""
        snapshot = _read_manifest(self.spark, self.root)
        if snapshot:
            return snapshot
        base = (
            open_tables(self.spark, self._start_from)
            if self._start_from
            else Tables(self.spark, None)
        )
        return replace(base, base_version=base.version)

    def read(self, table: Table | str) -> DataFrame:
        return self.tables().read(table)

    @contextmanager
    def batch(self, job: str) -> Iterator[Batch]:
        """Stage changes to any number of tables and commit them atomically on success."""
        batch = Batch(
            self.tables(), lambda name: self._locations.get(name, f"{self.root}/{name}")
        )
        yield batch
        _write_manifest(self.root, job, batch.write())

    def fold_small_parts(self) -> None:
        """Compact the small parts of each table that has too many. Row data and large parts are unchanged."""
        layouts = self.tables().layouts
        if to_compact := [
            name
            for name, layout in layouts.items()
            if len(layout.parts) - layout.large_parts >= MAX_SMALL_PARTS
        ]:
            with self.batch("fold_small_parts") as batch:
                for name in to_compact:
                    batch.fold(name)


class Batch:
    """The staged changes of one commit, based on the snapshot ``tables`` and committed as ``version``."""

    def __init__(self, tables: Tables, resolve_path: Callable[[str], str]):
        self.tables = tables
        self._locate = resolve_path
        self.version = tables.version + 1
        self.progress = dict(tables.progress)
        self._layouts = dict(tables.layouts)
        self._last_ids: dict[str, int] = {}
        self._writes: list[Callable[[], None]] = []

    def last_id(self, table: Table) -> int:
        if table.name not in self._last_ids:
            self._last_ids[table.name] = self.tables.last_id(table)
        return self._last_ids[table.name]

    def number(
        self,
        table: Table,
        rows: DataFrame,
        order: Sequence[str],
        where: Column | None = None,
    ) -> DataFrame:
        """Assign the table's next surrogate keys and materialize the rows. ``where`` limits which rows get a key."""
        assigned = assign_ids(rows, table.key, self.last_id(table), order, where)
        self._last_ids[table.name] = assigned.last_id
        return assigned.rows

    def reserve_ids(self, table: Table, count: int) -> int:
        """Reserve the next ``count`` keys of a table and return the first."""
        self._last_ids[table.name] = self.last_id(table) + count
        return self._last_ids[table.name] - count + 1

    def append(
        self,
        table: Table | str,
        rows: DataFrame,
        dated_by: str | None = None,
        clustered_by: str | None = None,
    ) -> None:
        """Append rows. For an undeclared table, the caller can specify a date partition or clustering column."""
        name = get_table_name(table)
        rows = self._stamp(conform_to_schema(rows, table))
        layout = self._layout(name, rows, dated_by, clustered_by)
        parts = (*layout.parts, self._write_part(name, rows, layout))
        self._layouts[name] = replace(layout, parts=parts, changed_in=self.version)

    def replace(
        self, table: Table | str, rows: DataFrame, unique: str | None = None
    ) -> None:
        """Overwrite the table. If the column ``unique`` contains duplicates, nothing is committed."""
        name = get_table_name(table)
        layout = self._as_one_part(
            name, self._stamp(conform_to_schema(rows, table)), unique
        )
        self._layouts[name] = replace(
            layout, folded_patches=(), changed_in=self.version, feed_from=self.version
        )

    def merge(
        self,
        table: Table | str,
        rows: DataFrame,
        key: Sequence[str] = (),
        deleted: str | None = None,
    ) -> None:
        """Upsert rows by key, or delete those whose column ``deleted`` is true. Other rows aren't rewritten.

        In a date-partitioned table, both updates and deletes must keep the row's original partition date.
        """
        name = get_table_name(table)
        key = key or [TABLES_BY_NAME[name].key]
        rows = (
            rows.withColumnRenamed(deleted, DELETED)
            if deleted
            else rows.withColumn(DELETED, lit(False))
        )
        rows = self._stamp(conform_to_schema(rows, table, DELETED))
        layout = self._layout(name, rows)
        existing_patches = layout.patches
        if len(existing_patches) >= MAX_PATCHES:
            rows = get_latest_per_key(self.tables.patches(name).unionByName(rows), key)
            existing_patches = ()
        patches = (*existing_patches, self._write_patch(name, rows))
        self._layouts[name] = replace(
            layout, key=tuple(key), patches=patches, changed_in=self.version
        )

    def fold(self, name: str) -> None:
        """Compact a table's small parts into one. Like the next three methods, this leaves row data unchanged."""
        layout = self._layouts[name]
        candidate_parts = layout.parts[layout.large_parts :]
        small_parts = [
            part
            for part in candidate_parts
            if Folder(self.tables.spark, part).size() < SMALL_PART_BYTES
        ]
        large_parts = [part for part in layout.parts if part not in small_parts]
        compacted = (
            [self._write_part(name, self.tables.scan_parts(name, small_parts), layout)]
            if len(small_parts) > 1
            else small_parts
        )
        self._layouts[name] = replace(
            layout, parts=(*large_parts, *compacted), large_parts=len(large_parts)
        )

    def rewrite(self, table: Table | str) -> None:
        """Compact the entire table into a single part."""
        name = get_table_name(table)
        self._layouts[name] = self._as_one_part(
            name, conform_to_schema(self.tables.stamped(name), name, VERSION)
        )

    def rewrite_days(self, table: Table | str, days: list[int]) -> None:
        """Compact all patches and the date partitions in ``days`` into one part. ``days`` must cover all patched rows."""
        name = get_table_name(table)
        layout = _mark_patches_compacted(self._layouts[name])
        part = self._write_part(name, self.tables.stamped(name, days), layout)
        rewritten_in = {
            **layout.rewritten_in,
            **dict.fromkeys(map(str, days), self.version),
        }
        self._layouts[name] = replace(
            layout, parts=(*layout.parts, part), rewritten_in=rewritten_in
        )

    def cluster(
        self, name: str, recent_df: DataFrame, remaining_patches: DataFrame | None
    ) -> None:
        """Replace all unclustered data with a bucketed part built from the versioned rows in ``recent_df``.

        ``remaining_patches`` holds the patches that apply to older buckets, if any.
        """
        layout = self._with_buckets(
            name, recent_df, _mark_patches_compacted(self._layouts[name])
        )
        patches = (
            ()
            if remaining_patches is None
            else (self._write_patch(name, remaining_patches),)
        )
        self._layouts[name] = replace(layout, patches=patches)

    def write(self) -> Tables:
        """Run all staged writes and return the snapshot to commit."""
        run_concurrently(self.tables.spark, lambda write: write(), self._writes)
        layouts = {
            name: replace(layout, last_id=self._last_ids.get(name, layout.last_id))
            for name, layout in self._layouts.items()
        }
        return replace(
            self.tables, version=self.version, layouts=layouts, progress=self.progress
        )

    def _stamp(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(VERSION, lit(self.version))

    def _layout(
        self,
        name: str,
        rows: DataFrame,
        dated_by: str | None = None,
        clustered_by: str | None = None,
    ) -> TableLayout:
        schema = ", ".join(
            f"{column} {dtype}"
            for column, dtype in rows.dtypes
            if column not in (VERSION, DELETED)
        )
        if table_def := TABLES_BY_NAME.get(name):
            dated_by = table_def.dated_by
            clustered_by = table_def.clustered_by
        layout = self._layouts.get(name) or TableLayout(
            schema, bool(table_def) and self.tables.in_extract(table_def), dated_by
        )
        return replace(
            layout, schema=schema, clustered_by=layout.clustered_by or clustered_by
        )

    def _as_one_part(
        self, name: str, rows: DataFrame, unique: str | None = None
    ) -> TableLayout:
        layout = replace(
            _mark_patches_compacted(self._layout(name, rows)),
            over_extract=False,
            rewritten_in={},
            buckets={},
        )
        if layout.clustered_by:
            return self._with_buckets(name, rows, layout, unique)
        return replace(
            layout, parts=(self._write_part(name, rows, layout, unique),), large_parts=0
        )

    def _with_buckets(
        self, name: str, rows: DataFrame, layout: TableLayout, unique: str | None = None
    ) -> TableLayout:
        buckets = dict(layout.buckets)
        if n_rows := rows.count():
            n_buckets = bucket_count(n_rows)
            buckets[self._write_part(name, rows, layout, unique, n_buckets)] = n_buckets
        return replace(
            layout,
            over_extract=False,
            parts=tuple(buckets),
            large_parts=len(buckets),
            buckets=buckets,
        )

    def _new_path(self, name: str, kind: str) -> str:
        return f"{self._locate(name)}/{kind}=v{self.version}-{uuid.uuid4().hex[:12]}"

    def _write_patch(self, name: str, rows: DataFrame) -> str:
        path = self._new_path(name, "patch")
        self._writes.append(lambda: rows.write.parquet(path))
        return path

    def _write_part(
        self,
        name: str,
        rows: DataFrame,
        layout: TableLayout,
        unique: str | None = None,
        n_buckets: int | None = None,
    ) -> str:
        path = self._new_path(name, "part")

        def write() -> None:
            # Rebalance to avoid small files and to split skewed partitions.
            if layout.dated_by:
                partitioned_df = rows.withColumn(
                    DAY, truncate_to_day(layout.dated_by)
                ).hint("rebalance", DAY)
                partitioned_df.write.partitionBy(DAY).parquet(path)
            elif n_buckets:
                bucketed_df = rows.withColumn(
                    BUCKET, bucket_id(layout.clustered_by, n_buckets)
                ).hint("rebalance", BUCKET)
                bucketed_df.sortWithinPartitions(
                    BUCKET, layout.clustered_by
                ).write.partitionBy(BUCKET).parquet(path)
            else:
                rows.write.parquet(path)
            if unique:
                written_df = self.tables.spark.read.schema(rows.schema).parquet(path)
                if not written_df.groupBy(unique).count().where("count > 1").isEmpty():
                    raise ConstraintViolation(
                        f"{name} would repeat a value of {unique}."
                    )

        self._writes.append(write)
        return path


def _mark_patches_compacted(layout: TableLayout) -> TableLayout:
    """Return the layout with its patches marked as compacted, so that only the change feed still reads them."""
    compacted = (*layout.folded_patches, *layout.patches)
    feed_from = max(
        [layout.feed_from, *map(version_of, compacted[:-MAX_FOLDED_PATCHES])]
    )
    return replace(
        layout,
        patches=(),
        folded_patches=compacted[-MAX_FOLDED_PATCHES:],
        feed_from=feed_from,
    )


def open_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Open the tables in a directory, which can be a warehouse or a plain extract."""
    return _read_manifest(configure_session(spark), data_dir) or Tables(
        spark, Folder(spark, data_dir).uri
    )


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read several tables from the same snapshot of a directory."""
    return list(map(open_tables(spark, data_dir).read, tables))


def create_scratch_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse in the shared scratch directory, to run a job without modifying ``data_dir``."""
    return Warehouse(spark, new_scratch_dir(spark, "trial"), start_from=data_dir)


def _manifest_folder(spark: SparkSession, root: str) -> Folder:
    return Folder(spark, f"{root.rstrip('/')}/_manifests")


def _manifest_name(number: int) -> str:
    return f"{number:010d}.json"


def _read_manifest(spark: SparkSession, root: str) -> Tables | None:
    """Load the latest snapshot. Manifest numbers have no gaps, so a binary search avoids listing the directory."""
    folder = _manifest_folder(spark, root)
    upper_bound = 1
    while folder.has(_manifest_name(upper_bound)):
        upper_bound *= 2
    latest = bisect_left(
        range(1, upper_bound),
        True,
        key=lambda number: not folder.has(_manifest_name(number)),
    )
    if not latest:
        return None
    state = json.loads(folder.read_text(_manifest_name(latest)))["state"]
    layouts = {
        name: TableLayout(**layout) for name, layout in state.pop("layouts").items()
    }
    return Tables(spark, layouts=layouts, **state)


def _write_manifest(root: str, job: str, tables: Tables) -> None:
    state = {name: value for name, value in vars(tables).items() if name != "spark"}
    manifest = json.dumps({"job": job, "state": state}, default=asdict, indent=1)
    if not _manifest_folder(tables.spark, root).create_text(
        _manifest_name(tables.version - tables.base_version), manifest
    ):
        raise ConcurrentPublish(
            f"Version {tables.version} of {root} was published while {job} ran."
        )
