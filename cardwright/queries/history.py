"""Change history and audit queries for persons, accounts, cards and the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, min_by, struct, when

from cardwright.jobs import back_office
from cardwright.jobs.closing import live_balances
from cardwright.jobs.loading import RECEIPTS
from cardwright.model.entities import (
    ACCOUNT,
    CARD,
    CLOSABLE_ENTITIES,
    ENTITIES,
    PERSON,
    TRANSACTION,
    Entity,
)
from cardwright.model.tables import ACCOUNTS, INTAKE_LINES, LEDGER, OFFICE_EVENTS
from cardwright.operators import changes, history
from cardwright.plans.basics import flag_matches, run_concurrently, union_all
from cardwright.queries.balances import REALTIME_BALANCE_SQL
from cardwright.queries.common import EVENTS_SQL, SIGNED_AMOUNT_SQL, SIGNED_LEDGER_SQL
from cardwright.queries.integrity import REFERENCE_COUNTS_SQL
from cardwright.queries.loading import ONBOARDED_LINES_SQL
from cardwright.sources.warehouse import (
    Warehouse,
    open_tables,
    create_scratch_warehouse,
)


def person_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the before-image of every update and delete applied to persons."""
    return (
        _warehouse_with_changes(spark, data_dir, PERSON)
        .read(PERSON.history)
        .drop("changed_by")
    )


def account_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the before-image of every update and delete applied to accounts."""
    return (
        _warehouse_with_changes(spark, data_dir, ACCOUNT)
        .read(ACCOUNT.history)
        .drop("changed_by")
    )


def card_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the before-image of every update and delete applied to cards."""
    return (
        _warehouse_with_changes(spark, data_dir, CARD)
        .read(CARD.history)
        .drop("changed_by")
    )


def transaction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the before-image of every correction and delete applied to the ledger."""
    return (
        _warehouse_with_changes(spark, data_dir, TRANSACTION)
        .read(TRANSACTION.history)
        .drop("changed_by")
    )


# Fields that must be non-null in each entity's update events. Used to build the SQL.
REQUIRED_UPDATE_FIELDS = {
    "PERSON": "first_name first_surname birth_date gender status",
    "ACCOUNT": "account_type currency status",
    "CARD": "cardholder_name expiry_month expiry_year is_additional status",
    "TRANSACTION": "amount status is_international",
}


def entity_states_sql(entity: Entity) -> str:
    """Build CTEs for the ``applied`` events, numbered per key, and the row ``states`` after each event."""
    name = entity.name
    key = entity.key
    new_values_col = entity.new_values
    required_not_null = " AND ".join(
        f"{new_values_col}.{column} IS NOT NULL"
        for column in REQUIRED_UPDATE_FIELDS[name].split()
    )
    update_exprs = [f"e.given.{column} AS {column}" for column in entity.editable]
    if entity != TRANSACTION:
        update_exprs += ["e.actor AS updated_by", "e.occurred_at AS updated_at"]
    return f"""
sound AS (
    SELECT event_id, occurred_at, actor, {key}, {new_values_col} AS given, if(event_type = '{name}_DELETE', 'D', 'U') AS operation,
           row_number() OVER (PARTITION BY {key} ORDER BY occurred_at, event_id) AS step
    FROM {EVENTS_SQL} JOIN ({REFERENCE_COUNTS_SQL}) ON entity = '{name}' AND entity_id = {key}
    WHERE event_type = '{name}_UPDATE' AND {required_not_null} OR event_type = '{name}_DELETE' AND reference_count = 0
), applied AS (
    FROM sound s WHERE NOT EXISTS (FROM sound d WHERE d.{key} = s.{key} AND d.operation = 'D' AND d.step < s.step)
), states AS (
    SELECT *, 0 AS step FROM {entity.table.name}
    UNION ALL SELECT t.* REPLACE ({", ".join(update_exprs)}), step
    FROM {entity.table.name} t JOIN applied e USING ({key}) WHERE operation = 'U'
)"""


def before_images_sql(entity: Entity) -> str:
    return f"""
WITH {entity_states_sql(entity)}
SELECT event_id, {", ".join(entity.image_columns)}, occurred_at AS recorded_at, 'SYSTEM' AS recorded_by, operation
FROM applied JOIN (SELECT * REPLACE (step + 1 AS step) FROM states) USING ({entity.key}, step)"""


PERSON_HISTORY_SQL = before_images_sql(PERSON)
ACCOUNT_HISTORY_SQL = before_images_sql(ACCOUNT)
CARD_HISTORY_SQL = before_images_sql(CARD)
TRANSACTION_HISTORY_SQL = before_images_sql(TRANSACTION)


def account_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts after merging one batch of inserts, updates and deletes, with each row's merge action."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    snapshot_before = warehouse.tables()
    back_office.merge_accounts(
        warehouse,
        snapshot_before.read(OFFICE_EVENTS),
        snapshot_before.read(INTAKE_LINES),
    )
    snapshot_after = warehouse.tables()
    updated = (
        snapshot_after.appended(ACCOUNT.history, since=snapshot_before)
        .select("account_id")
        .distinct()
    )
    inserted = snapshot_after.appended(RECEIPTS, since=snapshot_before).select(
        col("new_id").alias("account_id"), "line_id"
    )
    action = (
        when(col("line_id").isNotNull(), "INSERTED")
        .when(col("updated"), "UPDATED")
        .otherwise("UNCHANGED")
    )
    return (
        flag_matches(snapshot_after.read(ACCOUNTS), updated, "updated")
        .join(inserted, "account_id", "left")
        .select(
            action.alias("merge_action"),
            coalesce("line_id", "account_id").alias("source_id"),
            "account_number",
            "person_id",
            *ACCOUNT.editable,
            "updated_by",
            "updated_at",
        )
    )


ACCOUNT_MERGE_SQL = f"""
WITH {entity_states_sql(ACCOUNT)}
SELECT if(step = 0, 'UNCHANGED', 'UPDATED') AS merge_action, account_id AS source_id, account_number, person_id,
       account_type, currency, credit_limit, status, updated_by, updated_at
FROM states s WHERE step = (SELECT count(*) FROM applied a WHERE a.account_id = s.account_id)
UNION ALL SELECT 'INSERTED', line_id, v['account_number'], v['person_id']::BIGINT, v['account_type'], v['currency'],
       v['credit_limit']::DECIMAL(12,2), v['status'], NULL, NULL
FROM ({ONBOARDED_LINES_SQL}) WHERE target_table = 'account' AND outcome = 'LOADED'"""


def soft_deactivate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return soft-deleted persons, accounts and cards with the actor, timestamp, reason and previous status."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    snapshot_before = warehouse.tables()
    back_office.deactivate(warehouse, snapshot_before.read(OFFICE_EVENTS))
    snapshot_after = warehouse.tables()
    audit_cols = [
        "status",
        "updated_by",
        "updated_at",
        "deactivated_by",
        "deactivated_at",
        "deactivation_reason",
    ]

    def get_deactivated_rows(entity: Entity) -> DataFrame:
        return (
            snapshot_after.appended(entity.history, since=snapshot_before)
            .groupBy(entity.key)
            .agg(
                min_by("status", struct(*history.HISTORY_ORDER)).alias(
                    "previous_status"
                ),
                count("*").alias("history_rows"),
            )
            .join(snapshot_after.read(entity.table), entity.key)
            .withColumns({"entity": lit(entity.name), "entity_id": col(entity.key)})
        )

    return union_all(map(get_deactivated_rows, CLOSABLE_ENTITIES)).select(
        "entity", "entity_id", "previous_status", *audit_cols, "history_rows"
    )


SOFT_DEACTIVATE_SQL = " UNION ALL ".join(
    f"""(SELECT '{entity.name}' AS entity, {entity.key} AS entity_id, status AS previous_status, new_status AS status,
            actor AS updated_by, occurred_at AS updated_at, if({entity != CARD}, actor, NULL) AS deactivated_by,
            if({entity != CARD}, occurred_at, NULL) AS deactivated_at,
            if({entity != CARD}, reason, NULL) AS deactivation_reason,
            count(*) OVER (PARTITION BY {entity.key}) AS history_rows
        FROM {EVENTS_SQL} JOIN {entity.table.name} USING ({entity.key})
        WHERE event_type = '{entity.name}_CLOSE' AND new_status IN ('CAN', 'INA')
        QUALIFY row_number() OVER (PARTITION BY {entity.key} ORDER BY occurred_at DESC, event_id DESC) = 1)"""
    for entity in CLOSABLE_ENTITIES
)


def account_state_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account state as of each transaction's timestamp (a point-in-time join)."""
    tables = _warehouse_with_changes(spark, data_dir, ACCOUNT).tables()
    transactions = tables.read(LEDGER).select(
        "transaction_id", "account_id", "created_at"
    )
    current = tables.read(ACCOUNTS)
    before_images = tables.read(ACCOUNT.history)
    return history.with_state_as_of(
        ACCOUNT, current, before_images, transactions, "created_at", ACCOUNT.editable
    ).select(
        "transaction_id",
        "account_id",
        col("state").isNotNull().alias("existed"),
        "state.account_type",
        "state.currency",
        "state.credit_limit",
        col("state.status").alias("account_status"),
    )


ACCOUNT_STATE_AS_OF_SQL = f"""
WITH {entity_states_sql(ACCOUNT)}, probes AS (
    SELECT *, (SELECT count(*) FROM applied a WHERE a.account_id = t.account_id AND occurred_at <= created_at) AS step
    FROM card_transactions t
)
SELECT transaction_id, p.account_id, s.step IS NOT NULL AS existed, account_type, s.currency, credit_limit,
       s.status AS account_status
FROM probes p LEFT JOIN states s ON s.account_id = p.account_id AND s.step = p.step AND s.created_at <= p.created_at"""


def account_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each account with its validity interval (SCD Type 2)."""
    warehouse = _warehouse_with_changes(spark, data_dir, ACCOUNT)
    back_office.publish_versions(warehouse, ACCOUNT)
    return warehouse.read(ACCOUNT.versions)


ACCOUNT_VERSIONS_SQL = f"""
WITH {entity_states_sql(ACCOUNT)}
SELECT s.account_id, s.step + 1 AS version_no, if(s.step = 0, created_at, updated_at) AS valid_from,
       occurred_at AS valid_to, occurred_at IS NULL AS is_current, account_type, currency, credit_limit, status
FROM states s LEFT JOIN applied a ON a.account_id = s.account_id AND a.step = s.step + 1"""


def audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return field-level changes with the old value, new value, timestamp and actor.

    Includes both recorded history and pending events.
    """
    tables = open_tables(spark, data_dir)

    def build_entity_audit_trail(entity: Entity) -> DataFrame:
        replayed = back_office.replay_edits(tables, entity, tables.read(OFFICE_EVENTS))
        pending_changes = history.extract_field_changes(
            entity, changes.filter_applied_changes(replayed)
        )
        if not tables.has(entity.history):
            return pending_changes
        return history.build_audit_trail(
            entity, tables.read(entity.table), tables.read(entity.history)
        ).unionByName(pending_changes)

    return union_all(run_concurrently(spark, build_entity_audit_trail, ENTITIES))


def _field_changes_sql(entity: Entity) -> str:
    fields = ", ".join(
        f"['{column}', s.{column}::TEXT, a.given.{column}::TEXT]"
        for column in entity.editable
    )
    return f"""(
WITH {entity_states_sql(entity)}, fields AS (
    SELECT a.*, unnest(if(operation = 'D', [['*', NULL, NULL]], [{fields}])) AS field
    FROM applied a JOIN states s ON s.{entity.key} = a.{entity.key} AND s.step = a.step - 1
)
SELECT event_id, field[1] AS column_name, '{entity.name}' AS entity, {entity.key} AS entity_id, field[2] AS old_value,
       field[3] AS new_value, occurred_at AS changed_at, coalesce(actor, 'SYSTEM') AS changed_by
FROM fields WHERE operation = 'D' OR field[2] IS DISTINCT FROM field[3])"""


AUDIT_TRAIL_SQL = " UNION ALL ".join(map(_field_changes_sql, ENTITIES))


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the effect of pending ledger corrections on each account's balance and closed statement periods."""
    tables = open_tables(spark, data_dir)
    replayed = back_office.replay_edits(tables, TRANSACTION, tables.read(OFFICE_EVENTS))
    return changes.compute_correction_impact(replayed, live_balances(tables))


CORRECTION_IMPACT_SQL = f"""
WITH {entity_states_sql(TRANSACTION)}, effects AS (
    SELECT account_id, created_at, coalesce(corrected, 0) - signed AS effect
    FROM (SELECT transaction_id, max(step) AS step FROM applied GROUP BY 1)
    JOIN {SIGNED_LEDGER_SQL} USING (transaction_id)
    LEFT JOIN (SELECT transaction_id, step, {SIGNED_AMOUNT_SQL} AS corrected FROM states) USING (transaction_id, step)
)
SELECT account_id, count(*) AS corrected_rows, current_balance AS balance_before,
       (current_balance + sum(if(created_at > cutoff_date, effect, 0)))::DECIMAL(22,2) AS balance_after,
       sum(if(created_at > cutoff_date, 0, effect))::DECIMAL(22,2) AS closed_period_effect
FROM effects JOIN ({REALTIME_BALANCE_SQL}) USING (account_id) GROUP BY account_id, current_balance"""


def _warehouse_with_changes(
    spark: SparkSession, data_dir: str, entity: Entity
) -> Warehouse:
    """Create a scratch warehouse and apply the entity's pending events to it."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    back_office.apply_changes(warehouse, warehouse.read(OFFICE_EVENTS), [entity])
    return warehouse
