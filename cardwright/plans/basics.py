"""DataFrame helpers for checkpointing, unions, and large or skewed joins."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import TypeVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnull,
    least,
    lit,
    map_from_arrays,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.util import inheritable_thread_target

from cardwright.session import get_shared_dir

# Two million 64-bit ids make a hash table of well under 100 MB.
MAX_BROADCAST_IDS = 2_000_000
MAX_CONCURRENT_ACTIONS = 8
# A join key that produces more row pairs than this is salted across several tasks.
PAIRS_PER_TILE = 1_000_000

Item = TypeVar("Item")
Result = TypeVar("Result")


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory, so that it survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(rows: DataFrame, *aggregates: Column) -> tuple:
    """Materialize a DataFrame and return ``(df, *metrics)``, observing the aggregates in the same pass."""
    observation = Observation()
    names = [f"figure_{i}" for i in range(len(aggregates))]
    materialized = materialize(
        rows.observe(observation, *map(Column.alias, aggregates, names))
    )
    metrics = observation.get
    return materialized, *(metrics[name] for name in names)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_lookup_table(
    spark: SparkSession, mapping: Mapping[str, object], key_col: str, value_col: str
) -> DataFrame:
    """Create a two-column DataFrame from a small, non-empty mapping without starting a Python worker."""
    entries = map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))
    return spark.range(1, numPartitions=1).select(
        explode(entries).alias(key_col, value_col)
    )


def join_skewed(
    rows: DataFrame, other: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution (AQE) can split hot keys across tasks.

    AQE only splits a skewed join that reads two shuffles directly. If ``other`` was just grouped or
    joined on the same key, Spark would reuse that partitioning and leave a hot key in one task. Adding
    the key's hash to the join keys forces a shuffle on both sides.
    """
    keys = [on] if isinstance(on, str) else list(on)
    dtypes = dict(rows.dtypes)
    key_hash = xxhash64(*(col(key).try_cast(dtypes[key]) for key in keys))
    left, right = (side.withColumn("_join_hash", key_hash) for side in (rows, other))
    return left.join(right, [*keys, "_join_hash"], how).drop("_join_hash")


def join_many_to_many(
    rows: DataFrame, other: DataFrame, on: Sequence[str], salt: str
) -> DataFrame:
    """Perform a salted inner equi-join for keys with high fan-out, keeping every matching pair.

    AQE detects skew by input size, so it would leave a few thousand rows that produce millions of pairs in one
    task. For such keys, ``rows`` is hashed into buckets by ``salt`` and ``other`` is replicated to every bucket.
    """
    tagged_keys = union_all(
        [rows.select(*on, lit(True).alias("_own")), other.select(*on)]
    )
    n_left = count("_own")
    n_right = count_if(isnull("_own"))
    required_buckets = least(ceil(n_left / PAIRS_PER_TILE * n_right), n_left).alias(
        "_tiles"
    )
    hot_keys = tagged_keys.groupBy(*on).agg(required_buckets).where("_tiles > 1")
    n_buckets = coalesce("_tiles", lit(1))
    salted = join_skewed(rows, hot_keys, on, "left").withColumn(
        "_tile", pmod(xxhash64(salt), n_buckets)
    )
    replicated = join_skewed(other, hot_keys, on, "left").withColumn(
        "_tile", explode(sequence(lit(0), n_buckets - 1))
    )
    # An explicit partition count prevents AQE from coalescing the small partitions.
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left, right = (
        side.drop("_tiles").repartition(n_partitions, *on, "_tile")
        for side in (salted, replicated)
    )
    return left.join(right, [*on, "_tile"]).drop("_tile")


def flag_matches(rows: DataFrame, keys: DataFrame, name: str) -> DataFrame:
    """Add a boolean column indicating whether each row has a match in ``keys``, which must have no duplicates."""
    joined = join_skewed(rows, keys.withColumn(name, lit(True)), keys.columns, "left")
    return joined.withColumn(name, col(name).isNotNull())


def earliest_per_key(rows: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Return the first row per key by ``order``. Partial aggregation reduces hot keys before the shuffle."""
    return _select_row_per_key(
        rows, key, min_by(struct(*rows.drop(key).columns), struct(*order))
    )


def latest_per_key(rows: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Return the last row per key by ``order``."""
    return _select_row_per_key(
        rows, key, max_by(struct(*rows.drop(key).columns), struct(*order))
    )


def _select_row_per_key(rows: DataFrame, key: str, row_agg: Column) -> DataFrame:
    return rows.groupBy(key).agg(row_agg.alias("_row")).select(key, "_row.*")


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Run a Spark action for each item concurrently, so that small jobs don't leave the cluster idle."""
    if len(items) <= 1:
        return [action(item) for item in items]
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
