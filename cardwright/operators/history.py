"""Point-in-time queries, row versions and audit trails built from a current table and its before-images."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    bitwise_not,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    min_by,
    struct,
    when,
)

from cardwright.functions.rules import is_true
from cardwright.functions.times import epoch_micros, timestamp_ntz_literal
from cardwright.model.codes import SYSTEM
from cardwright.model.entities import Entity
from cardwright.operators.changes import DELETE, UPDATE
from cardwright.plans.basics import union_all
from cardwright.plans.ordered import with_running_aggregates, last_before, running_sum
from cardwright.plans.prefilters import build_prefilter

HISTORY_ORDER = ("recorded_at", "event_id")


def with_state_as_of(
    entity: Entity,
    current: DataFrame,
    history: DataFrame,
    probes: DataFrame,
    time_col: str,
    columns: Sequence[str],
) -> DataFrame:
    """Add a ``state`` struct with the entity's columns as of each probe row's timestamp, or null if it didn't exist.

    The state is the first before-image recorded after the timestamp, falling back to the current row.
    In reverse chronological order this is the last state seen, so the cost per key is
    O(changes + probes) rather than O(changes * probes).
    """
    state = struct(*dict.fromkeys([*columns, "created_at"])).alias("_state")
    timeline = union_all(
        [
            probes.withColumns(
                {"_ago": -epoch_micros(time_col), "_is_probe": lit(True)}
            ),
            history.select(
                entity.key,
                state,
                (-epoch_micros("recorded_at")).alias("_ago"),
                bitwise_not("event_id").alias("_tie"),
            ),
            current.select(entity.key, state),
        ]
    )
    # Nulls sort first, so the current row comes first and a probe precedes before-images with the same timestamp.
    with_state = with_running_aggregates(
        timeline, [entity.key], ["_ago", "_tie"], state=last_before(col("_state"))
    )
    existed = is_true(col("state.created_at") <= col(time_col))
    return with_state.where("_is_probe").select(
        *probes.columns, when(existed, col("state")).alias("state")
    )


def table_as_of(
    entity: Entity, current: DataFrame, history: DataFrame | None, as_of: datetime
) -> DataFrame:
    """Return a snapshot of the history-tracked columns at ``as_of``, with a ``later_changes`` count per row.

    Rows updated or deleted since then come from their first subsequent before-image, the rest from ``current``.
    """
    snapshot = current.select(
        *entity.image_columns, lit(0).cast("long").alias("later_changes")
    )
    if history is not None:
        first_image = min_by(struct(*entity.image_columns), struct(*HISTORY_ORDER))
        later_images = history.where(col("recorded_at") > timestamp_ntz_literal(as_of))
        changed = later_images.groupBy(entity.key).agg(
            first_image.alias("image"), count("*").alias("later_changes")
        )
        snapshot = snapshot.join(later_images, entity.key, "left_anti").unionByName(
            changed.select("image.*", "later_changes")
        )
    return snapshot.where(col("created_at") <= timestamp_ntz_literal(as_of))


def versions(entity: Entity, current: DataFrame, history: DataFrame) -> DataFrame:
    """Return each row's SCD Type 2 versions, numbered from 1, with contiguous ``valid_from``/``valid_to`` ranges."""
    versioned = with_running_aggregates(
        _union_history_and_current(entity, current, history, "created_at"),
        [entity.key],
        ["is_current", *HISTORY_ORDER],
        sizes_from=history.select(entity.key),
        version_no=running_sum(lit(1)),
        changed_at=last_before(col("recorded_at")),
    )
    return versioned.select(
        entity.key,
        "version_no",
        coalesce("changed_at", "created_at").alias("valid_from"),
        col("recorded_at").alias("valid_to"),
        "is_current",
        *entity.editable,
    )


def build_audit_trail(
    entity: Entity, current: DataFrame, history: DataFrame
) -> DataFrame:
    """Derive field-level changes from a history table by comparing each before-image with the next version."""
    change = struct(
        "event_id",
        col("recorded_at").alias("occurred_at"),
        col("changed_by").alias("actor"),
        "operation",
        *entity.editable,
    )
    changed_keys = history.select(entity.key)
    with_previous = with_running_aggregates(
        _union_history_and_current(
            entity, current.transform(build_prefilter(changed_keys)), history
        ),
        [entity.key],
        ["is_current", *HISTORY_ORDER],
        sizes_from=changed_keys,
        previous=last_before(change),
    )
    # An update's new values come from the next version. A delete has none, so it is emitted from its own row.
    change_array = array(
        when(col("previous.operation") == UPDATE, col("previous")),
        when(col("operation") == DELETE, change),
    )
    changes = with_previous.select(
        entity.key,
        struct(*entity.editable).alias("new"),
        inline(array_compact(change_array)),
    )
    return extract_field_changes(entity, changes)


def extract_field_changes(entity: Entity, changes: DataFrame) -> DataFrame:
    """Return one row per field changed by an applied update, and one row with column name ``*`` per delete."""

    def make_entry(name: str, old: Column, new: Column) -> Column:
        values = old.cast("string").alias("old_value"), new.cast("string").alias(
            "new_value"
        )
        return struct(lit(name).alias("column_name"), *values)

    def diff_field(name: str) -> Column:
        old, new = col(name), col("new")[name]
        return when(~old.eqNullSafe(new), make_entry(name, old, new))

    delete_entries = array(make_entry("*", lit(None), lit(None)))
    update_entries = array_compact(array(*map(diff_field, entity.editable)))
    entries = when(col("operation") == DELETE, delete_entries).otherwise(update_entries)
    return changes.withColumn("entry", explode(entries)).select(
        "event_id",
        "entry.column_name",
        lit(entity.name).alias("entity"),
        col(entity.key).alias("entity_id"),
        "entry.old_value",
        "entry.new_value",
        col("occurred_at").alias("changed_at"),
        coalesce("actor", lit(SYSTEM)).alias("changed_by"),
    )


def _union_history_and_current(
    entity: Entity, current: DataFrame, history: DataFrame, *extra_cols: str
) -> DataFrame:
    """Union historical and current rows, adding an ``is_current`` flag so that the current row sorts last."""
    columns = [entity.key, *entity.editable, *extra_cols]
    return union_all(
        [
            history.select(
                *columns,
                *HISTORY_ORDER,
                "operation",
                "changed_by",
                lit(False).alias("is_current"),
            ),
            current.select(*columns, lit(True).alias("is_current")),
        ]
    )
