"""Compute digests of id sets that may be too large to fit in memory."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, collect_list, expr, lit, sort_array
from pyspark.sql.pandas.types import to_arrow_schema

from cardwright.llm.batches import limit_arrow_batch_size
from cardwright.plans.numbering import assign_ids

RUN_IDS = 4096
_DIGEST_BATCH_SIZE = 10_000


def digest_members(
    df: DataFrame, group_col: str, member_col: str, run_ids: int = RUN_IDS
) -> DataFrame:
    """Return ``(group_col, sha256)``: the lowercase SHA-256 of each group's sorted, comma-joined non-null members.

    Members are globally sorted in ascending order and serialized in runs of at most ``run_ids``. Only the hashing is
    inherently sequential, and it streams one run at a time.
    """
    members = df.select(col(group_col).alias("group"), col(member_col).alias("id"))
    ranked = assign_ids(members, "rank", -1, ["group", "id"])
    serialized_ids = array_join(
        sort_array(collect_list("id")).cast("array<string>"), ","
    ).cast("binary")
    runs = ranked.rows.groupBy("group", expr(f"rank div {run_ids}").alias("run")).agg(
        serialized_ids.alias("ids")
    )
    schema = df.select(group_col, lit("").alias("sha256")).schema

    def hash_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sorted_runs = (
            run
            for batch in batches
            for run in zip(batch["group"].to_pylist(), batch["ids"].to_pylist())
        )
        digests = (
            (key, _joined_sha256(ids for _, ids in group))
            for key, group in groupby(sorted_runs, itemgetter(0))
        )
        for chunk in batched(digests, _DIGEST_BATCH_SIZE):
            yield pa.record_batch(
                list(map(list, zip(*chunk))), schema=to_arrow_schema(schema)
            )

    return (
        limit_arrow_batch_size(runs)
        .repartition("group")
        .sortWithinPartitions("group", "run")
        .mapInArrow(hash_groups, schema)
    )


def _joined_sha256(runs: Iterator[bytes]) -> str:
    hasher = hashlib.sha256()
    for index, run in enumerate(filter(None, runs)):
        hasher.update(b"," + run if index else run)
    return hasher.hexdigest()
