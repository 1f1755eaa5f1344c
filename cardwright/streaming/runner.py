"""Write a stream to a warehouse, with one commit per micro-batch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cardwright.jobs.upkeep import run_incremental_maintenance
from cardwright.model.schema import Table
from cardwright.sources.warehouse import Batch, Warehouse
from cardwright.streaming.carried import IncrementalTable


def read_feed(
    spark: SparkSession, path: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a directory and its subdirectories, using the table's declared schema."""
    reader = spark.readStream.schema(table.schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def start_stream(
    name: str,
    warehouse: Warehouse,
    stream_df: DataFrame,
    process_batch: Callable[[Batch, DataFrame], None],
    trigger_interval: str | None = None,
    state_table: IncrementalTable | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch and commit its output exactly once.

    The batch id is committed with the data. If the stream stops after the commit but before Spark has
    checkpointed, Spark replays the batch and it is skipped. With a ``trigger_interval``, such as "30 seconds",
    the stream keeps running; otherwise it stops once it has processed all available data.
    """
    checkpoint_path = f"{warehouse.root}/_checkpoints/{name}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if warehouse.tables().progress.get(checkpoint_path) == batch_id:
            if output_mode != "append":
                # Spark only commits a stateful query's state if the batch is fully consumed.
                batch_df.write.format("noop").mode("append").save()
            return
        run_incremental_maintenance(warehouse)
        if state_table:
            state_table.refresh(warehouse)
        with warehouse.batch(name) as batch:
            process_batch(batch, batch_df)
            batch.progress[checkpoint_path] = batch_id
            if state_table:
                batch.progress[state_table.name] = batch.version

    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_path)
        .trigger(
            **(
                {"processingTime": trigger_interval}
                if trigger_interval
                else {"availableNow": True}
            )
        )
        .foreachBatch(commit_batch)
        .start()
    )
