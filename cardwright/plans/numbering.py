"""Consecutive id assignment for new rows, without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
    when,
)

from cardwright.plans.basics import materialize

# monotonically_increasing_id stores a row's offset within its partition in the low 33 bits.
_PARTITION_OFFSET_BITS = 33


class NumberedRows(NamedTuple):
    """Materialized rows with their new ids, and the highest id now in use."""

    rows: DataFrame
    last_id: int


def assign_ids(
    rows: DataFrame,
    id_col: str,
    last_id: int,
    order: Sequence[Column | str],
    where: Column | None = None,
) -> NumberedRows:
    """Assign ids ``last_id + 1``, ``last_id + 2``, ... by ``order``, which must be a unique sort key.

    If ``where`` is given, only matching rows get an id and the others get null. The rows are sorted
    globally and each partition's ids continue from the previous partition's, so only one count per
    partition is collected to the driver.
    """
    needs_id = lit(True) if where is None else coalesce(where, lit(False))
    sorted_rows = materialize(
        rows.withColumn("_wanted", needs_id)
        .orderBy(desc("_wanted"), *order)
        .withColumn("_place", monotonically_increasing_id())
    )
    partition_id = shiftright("_place", _PARTITION_OFFSET_BITS).cast("int")
    partition_sizes = dict(
        sorted_rows.where("_wanted").groupBy(partition_id).count().collect()
    )
    start_ids = (
        last_id
        + 1
        + np.cumsum(
            [
                0,
                *(
                    partition_sizes.get(p, 0)
                    for p in range(max(partition_sizes, default=0))
                ),
            ],
            dtype=np.int64,
        )
    )
    new_id = get(lit(start_ids), partition_id) + col("_place").bitwiseAND(
        (1 << _PARTITION_OFFSET_BITS) - 1
    )
    numbered = sorted_rows.withColumn(id_col, when(col("_wanted"), new_id)).drop(
        "_wanted", "_place"
    )
    return NumberedRows(numbered, last_id + sum(partition_sizes.values()))
