"""Date partitioning, hash bucketing and the filters used for partition pruning.

A date-partitioned table has one directory per day. A clustered table has one directory per hash bucket of a column.
Each clustered part has ``n`` buckets, where ``n`` is a power of two chosen from the part's size. Bucket ids start at
``n``, so a single list of ids can prune parts with different bucket counts.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    date_from_unix_date,
    expr,
    greatest,
    least,
    lit,
    map_from_arrays,
    pmod,
    try_element_at,
    unix_date,
    xxhash64,
)

from cardwright.functions.times import (
    DAY_MICROS,
    DayRange,
    Days,
    calendar_day,
    date_from_epoch_micros,
    truncate_to_day,
    interval,
)

DAY = "dated_on"
BUCKET = "bucket"
# Maximum number of partitions to select with an explicit glob, which avoids listing files in the other partitions.
MAX_GLOB_PARTITIONS = 1000


def get_day_range(
    df: DataFrame, time_column: str, margin: timedelta = timedelta(0)
) -> DayRange:
    """Return the date range of ``time_column``, padded by ``margin`` on both sides. Empty input gives an empty range."""
    start_day = greatest(
        truncate_to_day(col(time_column) - interval(margin)), calendar_day(date.min)
    )
    end_day = least(
        truncate_to_day(col(time_column) + interval(margin)), calendar_day(date.max)
    )
    bounds = df.agg(F.min(start_day), F.max(end_day)).first()
    return bounds[0] or date.max, bounds[1] or date.min


def filter_by_days(
    df: DataFrame, time_column: str | None, days: Days | None
) -> DataFrame:
    """Keep rows whose timestamp or date falls within ``days``, or all rows if ``days`` is None."""
    if isinstance(days, list):
        # The range predicate enables data skipping via Parquet statistics when the data isn't partitioned by day.
        bounds = (
            date_from_unix_date(lit(bound_fn(days, default=0)))
            for bound_fn in (min, max)
        )
        return df.where(
            truncate_to_day(time_column).between(*bounds)
            & _is_in(f"unix_date(CAST({time_column} AS date))", days)
        )
    start_day, end_day = days or (None, None)
    df = (
        df.where(truncate_to_day(time_column) >= calendar_day(start_day))
        if start_day
        else df
    )
    return (
        df.where(truncate_to_day(time_column) <= calendar_day(end_day))
        if end_day
        else df
    )


def exclude_rewritten_days(
    df: DataFrame,
    time_column: str,
    write_version: Column,
    rewrite_versions: Mapping[str, int],
) -> DataFrame:
    """Drop rows whose day was rewritten by a later version. ``rewrite_versions`` is keyed by epoch day as a string."""
    if not rewrite_versions:
        return df
    days, versions = (
        lit(np.array(values).astype(np.int32))
        for values in zip(*rewrite_versions.items())
    )
    last_rewrite_version = try_element_at(
        map_from_arrays(days, versions), unix_date(truncate_to_day(time_column))
    )
    return df.where(write_version >= coalesce(last_rewrite_version, lit(0)))


def bucket_count(n_rows: int) -> int:
    """Return a power of two near ``sqrt(n_rows) / 2``, so file count and file size both grow sublinearly."""
    return 1 << max(n_rows.bit_length() // 2 - 1, 0)


def bucket_id(column: str, n_buckets: int) -> Column:
    return (n_buckets + pmod(xxhash64(column), lit(n_buckets))).cast("int")


def get_buckets_for_keys(keys: DataFrame, bucket_counts: Collection[int]) -> set[int]:
    """Return the keys' bucket ids for each bucket count. At most one id per bucket is collected to the driver."""
    finest_buckets = (
        keys.dropna()
        .agg(collect_set(bucket_id(keys.columns[0], max(bucket_counts))))
        .first()[0]
    )
    return {
        n_buckets + bucket % n_buckets
        for n_buckets in set(bucket_counts)
        for bucket in finest_buckets
    }


def filter_by_buckets(df: DataFrame, buckets: Collection[int] | None) -> DataFrame:
    return df if buckets is None else df.where(_is_in(BUCKET, buckets))


def build_partition_glob(
    days: Days | None, buckets: Collection[int] | None
) -> str | None:
    """Build a glob for a small set of day or bucket partitions. Return None if a full listing is required."""
    if isinstance(days, list):
        column = DAY
        values = {date_from_epoch_micros(epoch_day * DAY_MICROS) for epoch_day in days}
    else:
        column, values = BUCKET, buckets
    # Out-of-range days are clamped to date.min or date.max, so those values don't identify a single partition.
    if (
        values is None
        or len(values) > MAX_GLOB_PARTITIONS
        or not {date.min, date.max}.isdisjoint(values)
    ):
        return None
    return f"{column}={{{','.join(map(str, sorted(values)))}}}"


def _is_in(sql_expr: str, values: Iterable[int]) -> Column:
    # A SQL string sends thousands of values to the JVM in one Py4J call instead of one call per value.
    in_list = ", ".join(map(str, sorted(values)))
    return expr(f"{sql_expr} IN ({in_list})") if in_list else lit(False)
