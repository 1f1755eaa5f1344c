"""Skew-tolerant running aggregates and previous-value lookups per key.

A window sorts all rows of a key in one task. That works for a cardholder with fifty transactions, but
not for a fleet account with a third of the ledger. Ordinary keys therefore use a plain window, while
hot keys are range-partitioned into slices. Each slice is windowed separately and then merged with the
partial aggregates of the preceding slices.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    last,
    max_by,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from cardwright.plans.basics import MAX_BROADCAST_IDS, materialize

SLICE = "_slice"
SLICE_ROWS_SETTING = "spark.cardwright.sliceRows"
DEFAULT_SLICE_ROWS = 200_000
MAX_SLICES = 20_000

# Key sizes are estimated from about this many sampled rows per slice. The estimate affects the plan, never the result.
_SAMPLES_PER_SLICE = 200


class Split(NamedTuple):
    """Ordinary-key rows, hot-key rows (None if no key is hot), and the number of slices for the hot rows."""

    ordinary: DataFrame
    hot: DataFrame | None
    slices: int

    def sliced(self, *order: str) -> DataFrame:
        """Return the hot rows with a ``SLICE`` id that is non-decreasing in ``order``, which must start with the keys."""
        # Range partition boundaries are nondeterministic, so materialize to keep the slice ids stable.
        return materialize(
            self.hot.repartitionByRange(self.slices, *order).withColumn(
                SLICE, spark_partition_id()
            )
        )


def split_hot_keys(
    rows: DataFrame, keys: DataFrame, max_rows: int | None = None
) -> Split:
    """Split rows into ordinary and hot keys. A key is hot if its estimated count in ``keys`` exceeds one slice.

    ``keys`` contains only the key columns and may come from a cheaper DataFrame with similar counts.
    ``max_rows`` is a known upper bound on the row count. If it fits in one slice, hot key detection is skipped.
    """
    rows_per_slice = int(
        rows.sparkSession.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS))
    )
    if max_rows is not None and max_rows <= rows_per_slice:
        return Split(rows, None, 0)
    sample_fraction = min(1.0, _SAMPLES_PER_SLICE / rows_per_slice)
    key_hash = xxhash64(*keys.columns)
    hot_keys = (
        keys.sample(sample_fraction, seed=0)
        .groupBy(key_hash.alias("_key_hash"))
        .agg((count("*") / sample_fraction).alias("size"))
        .where(col("size") > rows_per_slice)
    )
    key_count, row_count = hot_keys.agg(count("*"), F.sum("size")).first()
    if not key_count:
        return Split(rows, None, 0)

    hot_keys = materialize(hot_keys.select("_key_hash"))
    if key_count <= MAX_BROADCAST_IDS:
        hot_keys = broadcast(hot_keys)
    ordinary_rows, hot_rows = (
        rows.join(hot_keys, key_hash == col("_key_hash"), how)
        for how in ("left_anti", "left_semi")
    )
    return Split(
        ordinary_rows, hot_rows, min(math.ceil(row_count / rows_per_slice), MAX_SLICES)
    )


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate over the ordered rows of a key.

    ``fold`` is the window aggregate function, ``summarize`` computes a slice's partial aggregate from each row's
    value and sort key, and ``merge`` combines the aggregate of preceding slices with the current slice's value.
    """

    value: Column
    includes_current: bool
    fold: Callable[[Column], Column]
    summarize: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    """Return an aggregate for the sum up to and including the current row, ignoring nulls."""
    return RunningAggregate(
        value, True, F.sum, lambda v, _: F.sum(v), lambda a, b: coalesce(a + b, a, b)
    )


def max_before(value: Column) -> RunningAggregate:
    """Return an aggregate for the maximum value in the preceding rows."""
    return RunningAggregate(value, False, F.max, lambda v, _: F.max(v), greatest)


def last_before(value: Column) -> RunningAggregate:
    """Return an aggregate for the last non-null value in the preceding rows."""
    return RunningAggregate(
        value,
        False,
        lambda v: last(v, ignorenulls=True),
        lambda v, sort_key: max_by(v, when(v.isNotNull(), sort_key)),
        lambda previous, current: coalesce(current, previous),
    )


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sizes_from: DataFrame | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per key in ascending ``order``. Ties are ordered nondeterministically.

    If ``rows`` is expensive to compute, pass a cheaper DataFrame as ``sizes_from`` for hot key detection. It
    should contain some or all of the key columns, with similar row counts per key.
    """
    split = split_hot_keys(
        rows, rows.select(*keys) if sizes_from is None else sizes_from
    )
    ordinary_result = _aggregate_in_single_window(
        split.ordinary, keys, order, aggregates
    )
    if split.hot is None:
        return ordinary_result

    hot_rows = split.sliced(*keys, *order).withColumn("_key", struct(*keys))
    sort_key = struct(*order)
    preceding_slices = (
        Window.partitionBy("_key")
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggregates = (
        hot_rows.groupBy("_key", SLICE)
        .agg(
            *(
                agg.summarize(agg.value, sort_key).alias(name)
                for name, agg in aggregates.items()
            )
        )
        .select(
            "_key",
            SLICE,
            *(
                agg.fold(col(name)).over(preceding_slices).alias(f"_carried_{name}")
                for name, agg in aggregates.items()
            ),
        )
    )
    hot_result = (
        _aggregate_in_single_window(hot_rows, ["_key", SLICE], order, aggregates)
        .join(prefix_aggregates, ["_key", SLICE])
        .withColumns(
            {
                name: agg.merge(col(f"_carried_{name}"), col(name))
                for name, agg in aggregates.items()
            }
        )
    )
    # Merging partial sums widens decimal precision, so cast back to match the ordinary keys' schema.
    cast_cols = (
        col(name).cast(ordinary_result.schema[name].dataType.simpleString())
        for name in aggregates
    )
    return ordinary_result.unionByName(hot_result.select(*rows.columns, *cast_cols))


def _aggregate_in_single_window(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)

    def build_window_expr(agg: RunningAggregate) -> Column:
        frame_end = Window.currentRow if agg.includes_current else -1
        return agg.fold(agg.value).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    return rows.withColumns(
        {name: build_window_expr(agg) for name, agg in aggregates.items()}
    )
