"""Count hashed features per class across a corpus."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, struct

from cardwright.errors import ConfigurationError
from cardwright.llm.batches import limit_arrow_batch_size, slices

# The multipliers of the SplitMix64 finalizer.
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

# Maps a record batch to a (class name, per-bucket counts) pair for each class in it.
BucketCounter = Callable[[pa.RecordBatch], Iterable[tuple[str, np.ndarray]]]


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit hashes so that the high bits depend on every input bit."""
    for multiplier in _MIX_MULTIPLIERS:
        hashes = (hashes ^ (hashes >> 29)) * multiplier
    return hashes


def hash_to_bucket(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> (64 - bits)).view(np.int64)


def count_buckets(
    df: DataFrame, counter: BucketCounter, bits: int, max_classes: int
) -> dict[str, np.ndarray]:
    """Return per-class totals for each of ``2 ** bits`` buckets. ``df`` must have a ``text`` column.

    Counts are pre-aggregated per partition and then summed by class and bucket, so a frequent class causes no skew.
    The collected result is bounded in size: more than ``max_classes`` classes raises ``ConfigurationError`` rather
    than truncating.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(1 << bits, np.int64))
        for batch in batches:
            offset = 0
            for texts in slices(batch["text"]):
                for class_name, counts in counter(batch.slice(offset, len(texts))):
                    totals[class_name] += counts.astype(np.int64)
                    _check_class_count(len(totals), max_classes)
                offset += len(texts)
        for class_name, counts in totals.items():
            nonzero_buckets = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "name": pa.repeat(class_name, len(nonzero_buckets)),
                    "bucket": nonzero_buckets,
                    "n": counts[nonzero_buckets],
                }
            )

    partial_counts_df = limit_arrow_batch_size(df).mapInArrow(
        count_partition, "name string, bucket long, n long"
    )
    bucket_counts_df = partial_counts_df.groupBy("name", "bucket").agg(
        F.sum("n").alias("n")
    )
    class_counts_df = bucket_counts_df.groupBy("name").agg(
        collect_list(struct("bucket", "n")).alias("counts")
    )
    table = (
        class_counts_df.select("name", "counts.bucket", "counts.n")
        .limit(max_classes + 1)
        .toArrow()
    )
    _check_class_count(len(table), max_classes)
    totals = {
        class_name.as_py(): np.bincount(buckets.values, counts.values, 1 << bits)
        for class_name, buckets, counts in zip(*table.columns, strict=True)
    }
    return dict(sorted(totals.items()))


def _check_class_count(n_classes: int, max_classes: int) -> None:
    if n_classes > max_classes:
        raise ConfigurationError(f"The labels name more than {max_classes} classes.")
