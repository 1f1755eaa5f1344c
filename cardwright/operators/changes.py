"""Apply back-office changes to an entity and capture the before-image of each change.

A *change* has ``event_id``, ``occurred_at``, ``actor``, the entity's key, an ``operation`` (U or D) and a
``flaw``, a validation error that rejects it regardless of the row's state. Updates store their values in the
``new`` struct and closures in ``closing``. All updates overwrite the same columns, as do all closures. A row's
state at any point is therefore the stored row overlaid with at most one update and one closure, so the whole
batch can be replayed in a single ordered pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from cardwright.functions.money import balance_effect, sum_where
from cardwright.functions.rules import any_true, first_matching_rule, is_true
from cardwright.functions.times import start_of_day
from cardwright.model.codes import CLOSED_STATUSES, SYSTEM
from cardwright.model.entities import CLOSABLE_ENTITIES, Entity
from cardwright.model.schema import TOTAL
from cardwright.operators.feeds import EVENT_ORDER, get_events_by_type
from cardwright.plans.basics import flag_matches, join_skewed, latest_per_key
from cardwright.plans.ordered import with_running_aggregates, last_before, max_before
from cardwright.plans.prefilters import build_prefilter

UPDATE = "U"
DELETE = "D"

# Event type suffixes: a change event's type is "<entity name>_<kind>".
EDIT_KINDS = ("UPDATE", "DELETE")
CLOSURE_KINDS = ("CLOSE",)


def extract_changes(
    events: DataFrame, entity: Entity, kinds: Sequence[str] = EDIT_KINDS
) -> DataFrame:
    """Convert an entity's events of the given kinds to changes. A closure sets the status and deactivation columns."""
    is_update, is_delete, is_closure = (
        col("event_type") == f"{entity.name}_{kind}"
        for kind in EDIT_KINDS + CLOSURE_KINDS
    )
    new_values = col(entity.new_values)
    required_columns = (
        f.name for f in entity.table.fields if f.required and f.name in entity.editable
    )
    validation_error = first_matching_rule(
        MISSING_VALUE=is_update
        & any_true(new_values[name].isNull() for name in required_columns),
        BAD_STATUS=is_closure & ~is_true(col("new_status").isin(CLOSED_STATUSES)),
    )
    closure_values = _build_update_struct(
        entity,
        status=col("new_status"),
        deactivated_by=col("actor"),
        deactivated_at=col("occurred_at"),
        deactivation_reason=col("reason"),
    )
    event_types = (
        f"{entity.name}_{kind}"
        for kind in kinds
        if kind in EDIT_KINDS or entity in CLOSABLE_ENTITIES
    )
    return get_events_by_type(events, *event_types).select(
        *EVENT_ORDER,
        "actor",
        entity.key,
        when(is_delete, DELETE).otherwise(UPDATE).alias("operation"),
        when(
            is_update,
            _build_update_struct(
                entity, **{name: new_values[name] for name in entity.editable}
            ),
        ).alias("new"),
        when(is_closure, closure_values).alias("closing"),
        validation_error.alias("flaw"),
    )


def replay(
    entity: Entity,
    current_rows: DataFrame,
    changes: DataFrame,
    referenced_keys: DataFrame,
    history: DataFrame | None = None,
) -> DataFrame:
    """Return each change with its ``refusal`` reason (null if applied) and the row's before-image.

    ``referenced_keys`` holds the keys that other rows refer to, which can't be deleted. A change that precedes its row's
    latest ``history`` entry is rejected as LATE: it would overwrite newer values and put the history out of order.
    """
    keys = changes.select(entity.key)
    filter_changed_keys = build_prefilter(keys)
    is_delete = col("operation") == DELETE
    if history is None:
        changes = changes.withColumn("late", lit(False))
    else:
        last_applied = F.max(
            struct(col("recorded_at").alias("occurred_at"), "event_id")
        ).alias("last_applied")
        changes = join_skewed(
            changes,
            filter_changed_keys(history).groupBy(entity.key).agg(last_applied),
            entity.key,
            "left",
        )
        changes = changes.withColumn(
            "late", is_true(struct(*EVENT_ORDER) < col("last_applied"))
        )

    is_valid = ~col("late") & col("flaw").isNull()
    with_prior_changes = with_running_aggregates(
        changes,
        [entity.key],
        EVENT_ORDER,
        sizes_from=keys,
        last_new=last_before(when(is_valid, col("new"))),
        last_closing=last_before(when(is_valid, col("closing"))),
        closed_since=last_before(
            when(is_valid & ~is_delete, col("closing").isNotNull())
        ),
        follows_delete=max_before(is_valid & is_delete),
    )
    joined = join_skewed(
        with_prior_changes,
        filter_changed_keys(current_rows).withColumn("exists", lit(True)),
        entity.key,
        "left",
    )
    joined = flag_matches(
        joined, filter_changed_keys(referenced_keys).select(entity.key), "in_use"
    )
    before_images = _overwrite_from_struct(
        _overwrite_from_struct(
            _overwrite_from_struct(joined, "last_closing"), "last_new"
        ),
        "last_closing",
        col("closed_since"),
    )

    rejection_reason = coalesce(
        first_matching_rule(
            LATE=col("late"),
            NOT_FOUND=col("exists").isNull(),
            ALREADY_DELETED=col("follows_delete") & ~col("in_use"),
            IN_USE=is_delete & col("in_use"),
        ),
        "flaw",
    )
    event_columns = [
        *EVENT_ORDER,
        "actor",
        "operation",
        "new",
        "closing",
        rejection_reason.alias("refusal"),
    ]
    return before_images.select(*event_columns, *entity.table.columns)


def filter_applied_changes(replayed: DataFrame) -> DataFrame:
    return replayed.where(col("refusal").isNull())


def refused(entity: Entity, replayed: DataFrame) -> DataFrame:
    """Return the rejected changes with their rejection reason."""
    return replayed.where(col("refusal").isNotNull()).select(
        "event_id",
        "occurred_at",
        "actor",
        lit(entity.name).alias("entity"),
        col(entity.key).alias("entity_id"),
        "operation",
        "refusal",
    )


def build_before_images(entity: Entity, replayed: DataFrame) -> DataFrame:
    """Build one history row per applied change, including no-op updates."""
    return filter_applied_changes(replayed).select(
        "event_id",
        *entity.image_columns,
        col("occurred_at").alias("recorded_at"),
        lit(SYSTEM).alias("recorded_by"),
        "operation",
        col("actor").alias("changed_by"),
    )


def get_final_rows(entity: Entity, replayed: DataFrame) -> DataFrame:
    """Return the final state of each changed row, with a ``deleted`` flag."""
    latest_changes = latest_per_key(
        filter_applied_changes(replayed), entity.key, EVENT_ORDER
    )
    is_deleted = (col("operation") == DELETE).alias("deleted")
    return _overwrite_from_struct(
        _overwrite_from_struct(latest_changes, "new"), "closing"
    ).select(*entity.table.columns, is_deleted)


def compute_correction_impact(replayed: DataFrame, balances: DataFrame) -> DataFrame:
    """Compute the impact of replayed ledger corrections on each account's balance and closed statement periods.

    The deltas of a row's corrections sum to its net effect, so the row's final state isn't needed.
    """
    deltas = (
        filter_applied_changes(replayed)
        .withColumn("before", balance_effect())
        .withColumns({"amount": col("new.amount"), "status": col("new.status")})
        .withColumn(
            "step",
            when(col("operation") == UPDATE, balance_effect()).otherwise(0)
            - col("before"),
        )
    )
    net_effects = deltas.groupBy("transaction_id", "account_id", "created_at").agg(
        F.sum("step").alias("effect")
    )
    in_open_period = col("created_at") > start_of_day("cutoff_date")
    return (
        join_skewed(
            net_effects,
            balances.select("account_id", "cutoff_date", "current_balance"),
            "account_id",
        )
        .groupBy("account_id", "current_balance")
        .agg(
            count("*").alias("corrected_rows"),
            sum_where(in_open_period, "effect").alias("open_period_effect"),
            sum_where(~in_open_period, "effect").alias("closed_period_effect"),
        )
        .select(
            "account_id",
            "corrected_rows",
            col("current_balance").alias("balance_before"),
            (col("current_balance") + col("open_period_effect"))
            .cast(TOTAL)
            .alias("balance_after"),
            "closed_period_effect",
        )
    )


def _build_update_struct(entity: Entity, **values: Column) -> Column:
    """Build a struct of the given values plus audit columns, omitting any column the table doesn't have."""
    values_with_audit = {
        **values,
        "updated_by": col("actor"),
        "updated_at": col("occurred_at"),
    }
    return struct(
        *(
            value.alias(name)
            for name, value in values_with_audit.items()
            if name in entity.table.columns
        )
    )


def _overwrite_from_struct(
    df: DataFrame, struct_name: str, condition: Column | None = None
) -> DataFrame:
    """Overwrite columns with same-named struct fields where ``condition`` holds (default: the struct is not null)."""
    values = col(struct_name)
    field_names = df.schema[struct_name].dataType.names
    condition = values.isNotNull() if condition is None else condition
    return df.withColumns(
        {
            name: when(condition, values[name]).otherwise(col(name))
            for name in field_names
        }
    )
