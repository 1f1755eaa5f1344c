"""Replay stored rows through a stream, for backfills and dry runs."""

from __future__ import annotations

from collections.abc import Callable
from itertools import zip_longest
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import format_string, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from cardwright.model.schema import Table
from cardwright.sources.files import Folder
from cardwright.sources.warehouse import Warehouse
from cardwright.streaming.runner import read_feed

DEFAULT_DELIVERIES = 3


class ReplaySource(NamedTuple):
    """A table's stored rows and the numeric column that defines their arrival order."""

    table: Table
    rows: DataFrame
    arrival: Column


def replay(
    start_query: Callable[..., StreamingQuery],
    warehouse: Warehouse,
    *sources: ReplaySource,
    deliveries: int = DEFAULT_DELIVERIES,
) -> None:
    """Replay all source rows through a stream, split into deliveries of roughly equal size.

    For each delivery, the stream restarts from its checkpoint and runs until it has processed all available data.
    """
    spark = warehouse.spark
    with Folder.temporary(spark, "replay") as scratch_dir:
        staging_dirs = [
            _stage_deliveries(
                source, f"{scratch_dir.uri}/staged/{source.table.name}", deliveries
            )
            for source in sources
        ]
        landing_dirs = [
            Folder(spark, f"{scratch_dir.uri}/inbox/{source.table.name}")
            for source in sources
        ]
        for names in zip_longest(
            *(staging_dir.names() for staging_dir in staging_dirs)
        ):
            for staging_dir, landing_dir, name in zip(
                staging_dirs, landing_dirs, names
            ):
                if name:
                    staging_dir.hand_over(name, landing_dir)
            feeds = (
                read_feed(spark, landing_dir.uri, source.table)
                for landing_dir, source in zip(landing_dirs, sources)
            )
            start_query(warehouse, *feeds).awaitTermination()


def _stage_deliveries(source: ReplaySource, path: str, deliveries: int) -> Folder:
    """Write the rows once, partitioned by delivery. Full card numbers are dropped because no stream needs them."""
    df = source.rows.drop("pan")
    arrival_order = source.arrival
    lower_bounds = df.agg(
        percentile_approx(
            arrival_order, [i / deliveries for i in range(deliveries)], 100
        )
    ).first()[0]
    if lower_bounds:
        delivery_id = sum(
            (arrival_order >= bound).cast("int") for bound in lower_bounds
        )
        df.withColumn("delivery", format_string("%05d", delivery_id)).write.partitionBy(
            "delivery"
        ).parquet(path)
    else:
        df.write.parquet(f"{path}/empty")
    return Folder(df.sparkSession, path)
