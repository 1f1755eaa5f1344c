"""Apply a stream of back-office change events and record a before-image for each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from cardwright.jobs.back_office import record_changes, replay_edits
from cardwright.model.entities import ENTITIES, Entity
from cardwright.operators.integrity import ReadTable, count_references
from cardwright.plans.basics import flag_matches, materialize_with_metrics, union_all
from cardwright.plans.prefilters import (
    Prefilter,
    id_stats_agg,
    keep_all,
    build_prefilter,
)
from cardwright.sources.tables import DELETED, Tables
from cardwright.sources.warehouse import Batch, Warehouse
from cardwright.streaming.carried import IncrementalTable
from cardwright.streaming.runner import start_stream

_KEY = ["entity", "id"]


def _get_referenced_keys(
    entity: Entity, read_table: ReadTable, prefilter: Prefilter = keep_all
) -> DataFrame:
    return (
        count_references(entity, read_table, prefilter)
        .select(lit(entity.name), entity.key)
        .toDF(*_KEY)
    )


def _derive_keys_in_use(tables: Tables) -> DataFrame:
    return union_all(_get_referenced_keys(entity, tables.read) for entity in ENTITIES)


def _refresh_keys_in_use(tables: Tables, since: int) -> DataFrame:
    """Return the keys referenced by changed rows, flagging those no longer in use as ``DELETED``.

    No job updates a foreign key, so only a delete can remove a reference. Stored rows are therefore scanned only for
    keys that deleted rows referenced, and not at all if there are no deletes.
    """

    def make_change_reader(deleted: bool) -> ReadTable:
        return lambda table: tables.changes(table, since).where(col(DELETED) == deleted)

    referenced_keys = union_all(
        _get_referenced_keys(entity, make_change_reader(deleted=False))
        for entity in ENTITIES
    )
    keys_to_check, *entity_stats = materialize_with_metrics(
        union_all(
            _get_referenced_keys(entity, make_change_reader(deleted=True))
            for entity in ENTITIES
        ),
        *(
            id_stats_agg(when(col("entity") == entity.name, col("id")))
            for entity in ENTITIES
        ),
    )
    still_referenced = union_all(
        _get_referenced_keys(
            entity,
            tables.read,
            build_prefilter(_select_entity_ids(entity, keys_to_check), id_stats),
        )
        for entity, id_stats in zip(ENTITIES, entity_stats)
    )
    checked_keys = flag_matches(keys_to_check, still_referenced, "held").select(
        *_KEY, (~col("held")).alias(DELETED)
    )
    return (
        referenced_keys.join(keys_to_check, _KEY, "left_anti")
        .withColumn(DELETED, lit(False))
        .unionByName(checked_keys)
    )


def _select_entity_ids(entity: Entity, keys: DataFrame) -> DataFrame:
    return keys.where(col("entity") == entity.name).select(col("id").alias(entity.key))


# The stream's own deletes don't release keys until another job has committed. Otherwise, whether a parent row can be
# deleted would depend on micro-batch boundaries.
KEYS_IN_USE = IncrementalTable(
    "keys_in_use",
    _KEY,
    [table for entity in ENTITIES for table, _ in entity.referrers],
    _derive_keys_in_use,
    _refresh_keys_in_use,
)


def stream_history(
    warehouse: Warehouse, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Apply updates and deletes to persons, accounts, cards and the ledger as their events arrive.

    An event that arrives after a newer one was applied to the same row is rejected as LATE.
    """

    def process_batch(batch: Batch, batch_df: DataFrame) -> None:
        def replay_entity(entity: Entity) -> DataFrame:
            return replay_edits(
                batch.tables,
                entity,
                batch_df,
                _select_entity_ids(entity, batch.tables.read(KEYS_IN_USE.name)),
            )

        record_changes(batch, ENTITIES, replay_entity)

    return start_stream(
        "stream_history", warehouse, events, process_batch, every, KEYS_IN_USE
    )
