"""Jobs that apply audited changes and closures from back-office events and publish entity history."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from cardwright.jobs.loading import load_lines
from cardwright.model.entities import ACCOUNT, CLOSABLE_ENTITIES, ENTITIES, Entity
from cardwright.model.tables import INTAKE_TARGETS
from cardwright.operators import changes, history
from cardwright.operators.integrity import count_references
from cardwright.plans.basics import materialize, run_concurrently, union_all
from cardwright.plans.prefilters import build_prefilter
from cardwright.sources.tables import Tables
from cardwright.sources.warehouse import Batch, Warehouse

REFUSED_CHANGES = "refused_changes"


def replay_edits(
    tables: Tables,
    entity: Entity,
    events: DataFrame,
    in_use: DataFrame | None = None,
    kinds: Sequence[str] = changes.EDIT_KINDS,
) -> DataFrame:
    """Replay an entity's events of the given kinds, skipping those already applied or rejected.

    Pass ``in_use`` to skip the lookup of referenced keys when they are already known.
    """
    pending = tables.unseen(
        changes.extract_changes(events, entity, kinds),
        "event_id",
        entity.history,
        REFUSED_CHANGES,
    )
    if in_use is None:
        delete_events = events.where(
            (col("event_type") == f"{entity.name}_DELETE") & lit("DELETE" in kinds)
        )
        in_use = count_references(
            entity, tables.read, build_prefilter(delete_events.select(entity.key))
        )
    before_images = tables.read(entity.history) if tables.has(entity.history) else None
    return changes.replay(
        entity, tables.read(entity.table), pending, in_use, before_images
    )


def apply_office_changes(
    warehouse: Warehouse, events: DataFrame, entities: Sequence[Entity] = ENTITIES
) -> None:
    """Apply updates, deletes and closures together in time order, rejecting events superseded by newer ones.

    The new state, before-images and rejected events are published atomically.
    """
    _apply_events(
        warehouse,
        "apply_office_changes",
        events,
        entities,
        changes.EDIT_KINDS + changes.CLOSURE_KINDS,
    )


def apply_changes(
    warehouse: Warehouse, events: DataFrame, entities: Sequence[Entity] = ENTITIES
) -> None:
    """Apply only update and delete events."""
    _apply_events(warehouse, "apply_changes", events, entities, changes.EDIT_KINDS)


def deactivate(warehouse: Warehouse, events: DataFrame) -> None:
    """Apply only closure events for persons, accounts and cards. Closures do not delete rows or cascade."""
    _apply_events(
        warehouse, "deactivate", events, CLOSABLE_ENTITIES, changes.CLOSURE_KINDS
    )


def _apply_events(
    warehouse: Warehouse,
    job_name: str,
    events: DataFrame,
    entities: Sequence[Entity],
    kinds: Sequence[str],
) -> None:
    with warehouse.batch(job_name) as batch:
        record_changes(
            batch,
            entities,
            partial(replay_edits, batch.tables, events=events, kinds=kinds),
        )


def merge_accounts(warehouse: Warehouse, events: DataFrame, lines: DataFrame) -> None:
    """Apply account updates, deletes and inserts atomically. Inserts are not recorded in the history table."""
    with warehouse.batch("merge_accounts") as batch:
        record_changes(
            batch, [ACCOUNT], partial(replay_edits, batch.tables, events=events)
        )
        load_lines(
            batch,
            lines.where(col("target_table") == "account"),
            {"account": INTAKE_TARGETS["account"]},
        )


def record_changes(
    batch: Batch, entities: Sequence[Entity], replay_fn: Callable[[Entity], DataFrame]
) -> None:
    """Add the replayed changes of each entity to a batch."""
    replay_results = run_concurrently(
        batch.tables.spark, lambda entity: materialize(replay_fn(entity)), entities
    )
    for entity, replayed in zip(entities, replay_results):
        batch.merge(
            entity.table, changes.get_final_rows(entity, replayed), deleted="deleted"
        )
        batch.append(entity.history, changes.build_before_images(entity, replayed))
    batch.append(
        REFUSED_CHANGES, union_all(map(changes.refused, entities, replay_results))
    )


def publish_versions(warehouse: Warehouse, entity: Entity) -> None:
    """Rebuild an entity's version history table, used for point-in-time reporting."""
    with warehouse.batch("publish_versions") as batch:
        current = batch.tables.read(entity.table)
        before_images = batch.tables.read(entity.history)
        batch.replace(entity.versions, history.versions(entity, current, before_images))


def extract_as_of(warehouse: Warehouse, as_of: datetime, output_dir: str) -> None:
    """Publish a point-in-time snapshot of persons, accounts, cards and the ledger to a separate directory.

    The four tables are published atomically, and a rerun overwrites them. The source warehouse is not modified.
    """
    tables = warehouse.tables()
    with Warehouse(warehouse.spark, output_dir).batch("extract_as_of") as batch:
        for entity in ENTITIES:
            before_images = (
                tables.read(entity.history) if tables.has(entity.history) else None
            )
            batch.replace(
                entity.past,
                history.table_as_of(
                    entity, tables.read(entity.table), before_images, as_of
                ),
            )
