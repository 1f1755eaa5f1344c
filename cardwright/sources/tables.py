"""A consistent, read-only snapshot of all tables, combining an extract with the data published by a warehouse."""

from __future__ import annotations

import posixpath
import re
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, regexp_extract, row_number

from cardwright.errors import ConfigurationError
from cardwright.functions.times import Days
from cardwright.model.schema import Table
from cardwright.model.tables import TABLES_BY_NAME, REGISTERS
from cardwright.plans.basics import union_all
from cardwright.plans.prefilters import IdStats, id_stats_agg, build_prefilter
from cardwright.sources.extract import read_with_schema
from cardwright.sources.files import Folder
from cardwright.sources.partitions import (
    BUCKET,
    DAY,
    get_buckets_for_keys,
    filter_by_buckets,
    exclude_rewritten_days,
    filter_by_days,
    build_partition_glob,
)

# Metadata columns in warehouse files: the version that wrote a row, and its tombstone flag.
VERSION = "_version"
DELETED = "_deleted"

# Up to this many unrelated ids within a batch's id range are cheaper to shuffle than to filter out.
MAX_OUTLIER_IDS = 100_000

_VERSION_PATTERN = r"v([0-9]+)-[0-9a-f]+$"


@dataclass(frozen=True)
class TableLayout:
    """The storage layout of a published table.

    ``parts`` are directories of appended rows. ``patches`` are directories of upserts and deletes, which
    override earlier rows with the same ``key``. If ``over_extract`` is set, the table also includes the extract's rows.
    The first ``large_parts`` parts are known to be too large to benefit from compaction.

    If ``dated_by`` is set, parts are partitioned by that column's day. ``rewritten_in`` maps each rewritten day to
    its earliest valid version. ``buckets`` maps each part bucketed by ``clustered_by`` to its bucket count.

    ``folded_patches`` are already merged into the parts and are retained only for the change feed, which is complete
    from version ``feed_from`` onward.
    """

    schema: str
    over_extract: bool = False
    dated_by: str | None = None
    parts: Sequence[str] = ()
    patches: Sequence[str] = ()
    key: Sequence[str] = ()
    last_id: int | None = None
    changed_in: int = 0
    large_parts: int = 0
    rewritten_in: Mapping[str, int] = field(default_factory=dict)
    clustered_by: str | None = None
    buckets: Mapping[str, int] = field(default_factory=dict)
    folded_patches: Sequence[str] = ()
    feed_from: int = 0


def get_table_name(table: Table | str) -> str:
    return table if isinstance(table, str) else table.name


def version_of(path: str) -> int:
    """Return the version that wrote a part or patch, which is an upper bound on its row versions."""
    return int(re.search(_VERSION_PATTERN, path)[1])


def conform_to_schema(
    df: DataFrame, table: Table | str, *extra_exprs: str
) -> DataFrame:
    """Cast to a table's storage schema, filling missing columns with nulls. Undeclared tables pass through."""
    if get_table_name(table) not in TABLES_BY_NAME:
        return df
    input_columns = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({f.name if f.name in input_columns else 'NULL'} AS {(f.widens_to or f.dtype).simpleString()}) AS {f.name}"
            for f in TABLES_BY_NAME[get_table_name(table)].fields
        ),
        *extra_exprs,
    )


def get_latest_per_key(patches: DataFrame, key: Sequence[str]) -> DataFrame:
    version_window = Window.partitionBy(*key).orderBy(desc(VERSION))
    return (
        patches.withColumn("_rank", row_number().over(version_window))
        .where("_rank = 1")
        .drop("_rank")
    )


@dataclass(frozen=True)
class Tables:
    """A snapshot of all tables at one version, isolated from later commits.

    ``progress`` holds the counters that jobs committed with their data, such as a stream's last batch id.
    A warehouse branched from another continues numbering from the source warehouse's version, ``base_version``.
    """

    spark: SparkSession
    extract_dir: str | None
    version: int = 0
    layouts: Mapping[str, TableLayout] = field(default_factory=dict)
    progress: Mapping[str, int] = field(default_factory=dict)
    base_version: int = 0

    def read(self, table: Table | str, days: Days | None = None) -> DataFrame:
        """Read a table's current rows. ``days`` limits a date-partitioned table to those partitions."""
        return self.stamped(table, days).drop(VERSION)

    def look_up(
        self, table: Table | str, keys: DataFrame, id_stats: IdStats | None = None
    ) -> DataFrame:
        """Return the current rows matching ``keys``, possibly with false positives (see ``build_prefilter``).

        If the table is clustered by the lookup column, only matching buckets are read. Primary key lookups check
        the recent, unclustered rows first and skip the bucket scan for any key found there.
        """
        name = get_table_name(table)
        prefilter = build_prefilter(keys, id_stats)
        layout = self.layouts.get(name)
        if (
            layout is None
            or not layout.buckets
            or keys.columns != [layout.clustered_by]
        ):
            return prefilter(self.read(table))
        if name in TABLES_BY_NAME and TABLES_BY_NAME[name].key == layout.clustered_by:
            keys = keys.join(
                prefilter(self.stamped(table, buckets=())), keys.columns, "left_anti"
            )
        return prefilter(
            self.stamped(
                table, buckets=get_buckets_for_keys(keys, layout.buckets.values())
            )
        ).drop(VERSION)

    def changes(self, table: Table | str, since: int | None) -> DataFrame | None:
        """Return the change feed of rows appended, updated or deleted after version ``since``.

        Each change includes its ``VERSION`` and ``DELETED`` flag. A row's latest change is always included; earlier
        ones may be. Merging patches, clustering and compaction neither add nor lose changes. Return None if the feed
        doesn't cover ``since``, e.g. after a table overwrite; the consumer must then do a full refresh.
        """
        name = get_table_name(table)
        if since is None or self.has(name) and since < self.layouts[name].feed_from:
            return None
        if self.changed_in(name) <= since:
            empty_df = (
                self.scan_parts(name, ())
                if self.has(name)
                else self.stamped(name).limit(0)
            )
            return empty_df.withColumn(DELETED, lit(False))
        layout = self.layouts[name]
        df = self.scan_parts(
            name, _paths_after_version(layout.parts, since)
        ).withColumn(DELETED, lit(False))
        if patch_paths := _paths_after_version(
            [*layout.folded_patches, *layout.patches], since
        ):
            df = df.unionByName(self._scan_patches(name, patch_paths))
        return df.where(col(VERSION) > since)

    def corrections(self, table: Table | str, since: int) -> DataFrame:
        """Return the change feed's upserts and deletes, excluding appends. The feed must cover ``since``."""
        layout = self.layouts.get(get_table_name(table), TableLayout(""))
        if patch_paths := _paths_after_version(
            [*layout.folded_patches, *layout.patches], since
        ):
            return self._scan_patches(get_table_name(table), patch_paths).where(
                col(VERSION) > since
            )
        return self.changes(table, since).limit(0)

    def only_grew(self, table: Table | str, since: int) -> bool:
        """Return whether a table has been append-only after version ``since``."""
        layout = self.layouts.get(get_table_name(table), TableLayout(""))
        return layout.feed_from <= since and not _paths_after_version(
            [*layout.folded_patches, *layout.patches], since
        )

    def has(self, table: Table | str) -> bool:
        """Return whether the warehouse has published anything to a table."""
        return get_table_name(table) in self.layouts

    def in_extract(self, table: Table) -> bool:
        """Return whether a declared table can be read from an extract. Register tables are optional in extracts."""
        if self.extract_dir is None:
            return False
        return table not in REGISTERS or Folder(self.spark, self.extract_dir).has(
            f"{table.name}.parquet"
        )

    def holds_whole(self, table: Table | str) -> bool:
        """Return whether a table is fully materialized in the warehouse, with no dependency on the extract."""
        return self.has(table) and not self.layouts[get_table_name(table)].over_extract

    def appended(self, table: Table | str, since: Tables | None = None) -> DataFrame:
        """Return rows appended by the warehouse, as written, optionally only those after the snapshot ``since``."""
        name = get_table_name(table)
        if not self.has(name):
            return self.read(table).limit(0)
        df = self.scan_parts(
            name,
            _paths_after_version(
                self.layouts[name].parts, since.version if since else 0
            ),
        )
        return (df.where(col(VERSION) > since.version) if since else df).drop(VERSION)

    def last_id(self, table: Table) -> int:
        """Return the high-water mark of a table's key, including deleted rows so that ids are never reused."""
        if self.has(table) and self.layouts[table.name].last_id is not None:
            return self.layouts[table.name].last_id
        max_id = self.unpatched(table).agg(F.max(table.key)).first()[0]
        return max(max_id or 0, 0)

    def changed_in(self, table: Table | str) -> int:
        """Return the version that last modified a table, or 0 if it was never published."""
        return self.layouts[get_table_name(table)].changed_in if self.has(table) else 0

    def unseen(self, df: DataFrame, key: str, *log_tables: Table | str) -> DataFrame:
        """Return rows whose id is not in any of ``log_tables``. This anti-join makes jobs idempotent.

        Logs are scanned only within the batch's id range, which skips most of their files. A single redelivered old
        row widens that range to all subsequent history, so sparse ranges are also prefiltered by id.
        """
        log_dfs = [
            self.read(log_table).select(key)
            for log_table in log_tables
            if self.has(log_table)
        ]
        if not log_dfs:
            return df
        count, min_id, max_id = id_stats = df.agg(id_stats_agg(key)).first()[0]
        processed_ids = union_all(log_dfs).where(col(key).between(min_id, max_id))
        if count and max_id - min_id > count + MAX_OUTLIER_IDS:
            processed_ids = processed_ids.transform(
                build_prefilter(df.select(key), id_stats)
            )
        return df.join(processed_ids, key, "left_anti").select(*df.columns)

    def stamped(
        self,
        table: Table | str,
        days: Days | None = None,
        buckets: Collection[int] | None = None,
    ) -> DataFrame:
        """Read the current rows with their last-modified ``VERSION``, optionally pruned by days or buckets."""
        df = self.unpatched(table, days, buckets)
        layout = self.layouts.get(get_table_name(table))
        if layout is None or not layout.patches:
            return df
        latest_changes = self.patches(table, days)
        upserts = latest_changes.where(~col(DELETED)).drop(DELETED)
        return (
            df.join(latest_changes, list(layout.key), "left_anti")
            .unionByName(upserts)
            .select(*df.columns)
        )

    def patches(self, table: Table | str, days: Days | None = None) -> DataFrame:
        """Return the latest patch record for each key, with its version and tombstone flag."""
        layout = self.layouts[get_table_name(table)]
        df = filter_by_days(
            self._scan_patches(get_table_name(table), layout.patches),
            layout.dated_by,
            days,
        )
        return df if len(layout.patches) == 1 else get_latest_per_key(df, layout.key)

    def unpatched(
        self,
        table: Table | str,
        days: Days | None = None,
        buckets: Collection[int] | None = None,
    ) -> DataFrame:
        """Read the extract and all parts with ``VERSION``, ignoring patches. ``buckets`` prunes only clustered parts."""
        name = get_table_name(table)
        if self.holds_whole(name):
            return self.scan_parts(name, self.layouts[name].parts, days, buckets)
        if name not in TABLES_BY_NAME:
            raise ConfigurationError(f"No job has published the table {name} yet.")
        table_def = TABLES_BY_NAME[name]
        if self.extract_dir is None:
            return conform_to_schema(self.spark.range(0), table_def, f"0 AS {VERSION}")
        extract_df = filter_by_days(
            read_with_schema(self.spark, self.extract_dir, table_def),
            table_def.dated_by,
            days,
        )
        if not self.has(name):
            return extract_df.withColumn(VERSION, lit(0))
        layout = self.layouts[name]
        extract_df = exclude_rewritten_days(
            extract_df, table_def.dated_by, lit(0), layout.rewritten_in
        )
        published_df = self.scan_parts(name, layout.parts, days, buckets)
        return conform_to_schema(extract_df, table_def, f"0 AS {VERSION}").unionByName(
            published_df
        )

    def scan_parts(
        self,
        name: str,
        parts: Sequence[str],
        days: Days | None = None,
        buckets: Collection[int] | None = None,
    ) -> DataFrame:
        """Read the given parts of a table with ``VERSION``, excluding day partitions superseded by a later rewrite."""
        layout = self.layouts[name]
        schema = f"{layout.schema}, {VERSION} int"
        globs = {
            part: build_partition_glob(
                days, buckets if part in layout.buckets else None
            )
            for part in parts
        }
        parts = [
            part
            for part, glob in globs.items()
            if glob is None or Folder(self.spark, part).has_match(glob)
        ]
        if not parts:
            return self.spark.createDataFrame([], schema).limit(0)

        def scan_group(base_path: str, part_group: Iterable[str]) -> DataFrame:
            paths = (posixpath.join(part, globs[part] or "") for part in part_group)
            df = (
                self.spark.read.schema(schema)
                .option("basePath", base_path)
                .parquet(*paths)
            )
            # Empty parts have no partition directories to infer partition columns from.
            if layout.dated_by and DAY in df.columns:
                write_version = regexp_extract("part", _VERSION_PATTERN, 1).cast("int")
                df = filter_by_days(
                    exclude_rewritten_days(df, DAY, write_version, layout.rewritten_in),
                    DAY,
                    days,
                ).drop(DAY)
            elif layout.buckets and BUCKET in df.columns:
                df = filter_by_buckets(df, buckets).drop(BUCKET)
            return df.drop("part")

        part_groups = groupby(
            parts, lambda part: (posixpath.dirname(part), part in layout.buckets)
        )
        return union_all(
            scan_group(base_path, part_group)
            for (base_path, _), part_group in part_groups
        )

    def _scan_patches(self, name: str, paths: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(
            f"{self.layouts[name].schema}, {DELETED} boolean, {VERSION} int"
        ).parquet(*paths)


def _paths_after_version(paths: Iterable[str], version: int) -> list[str]:
    return [path for path in paths if version_of(path) > version]
