"""Back-office queries: updates, deletes and closures in event-time order, and point-in-time state from history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, lit

from cardwright.jobs import back_office
from cardwright.model.entities import CARD, CLOSABLE_ENTITIES, ENTITIES, PERSON, Entity
from cardwright.model.tables import ACCOUNTS, LEDGER, OFFICE_EVENTS
from cardwright.operators import history
from cardwright.plans.basics import join_skewed, materialize, union_all
from cardwright.queries.common import EVENTS_SQL, SUMMARY_COLUMNS
from cardwright.queries.history import REQUIRED_UPDATE_FIELDS
from cardwright.queries.integrity import REFERENCE_COUNTS_SQL
from cardwright.session import new_scratch_dir
from cardwright.sources.warehouse import (
    Warehouse,
    open_tables,
    create_scratch_warehouse,
)

EXTRACT_TIME = datetime(2024, 5, 15)

_AUDIT_COLUMNS = [
    "updated_by",
    "updated_at",
    "deactivated_by",
    "deactivated_at",
    "deactivation_reason",
]


def apply_office_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the back-office batch and return applied and rejected event counts and final values per target row."""
    before = open_tables(spark, data_dir)
    after = _warehouse_with_changes(spark, data_dir).tables()
    rejected_changes = after.appended(back_office.REFUSED_CHANGES, since=before)

    def summarize_changes(entity: Entity) -> DataFrame:
        applied = after.appended(entity.history, since=before).select(
            col(entity.key).alias("entity_id")
        )
        rejected = rejected_changes.where(col("entity") == entity.name).select(
            "entity_id", "refusal"
        )
        audit_columns = (
            name for name in _AUDIT_COLUMNS if name in entity.table.columns
        )
        return (
            union_all([applied, rejected])
            .groupBy("entity_id")
            .agg(
                count_if(isnull("refusal")).alias("history_rows"),
                count("refusal").alias("refused_events"),
            )
            .join(
                after.read(entity.table).selectExpr(
                    *_summary_exprs(entity), *audit_columns
                ),
                "entity_id",
                "left",
            )
            .withColumns(
                {"deleted": col("entity").isNull(), "entity": lit(entity.name)}
            )
            .where(~col("deleted") | (col("history_rows") > 0))
        )

    change_columns = [
        "entity",
        "entity_id",
        "history_rows",
        "refused_events",
        "deleted",
    ]
    return union_all(map(summarize_changes, ENTITIES)).select(
        *change_columns, "status", "name", "amount", *_AUDIT_COLUMNS
    )


def _summary_exprs(entity: Entity) -> list[str]:
    name, amount = SUMMARY_COLUMNS[entity.name]
    key_exprs = [f"'{entity.name}' AS entity", f"{entity.key} AS entity_id"]
    return [
        *key_exprs,
        "status",
        f"{name} AS name",
        f"CAST({amount} AS DECIMAL(12,2)) AS amount",
    ]


def _timeline_sql(entity: Entity) -> str:
    """Build CTEs for ``targeted`` events, ``applied`` events (numbered per key) and the resulting ``states``.

    In each state, a column's value comes from the latest event up to that step that sets it. Step 0 is the stored row.
    """
    name = entity.name
    key = entity.key
    new_values = entity.new_values
    has_required_fields = " AND ".join(
        f"{new_values}.{column} IS NOT NULL"
        for column in REQUIRED_UPDATE_FIELDS[name].split()
    )
    assignments = {
        column: ("kind = 'UPDATE'", f"{new_values}.{column}")
        for column in entity.editable
    }
    assignments["status"] = (
        "true",
        f"if(kind = 'CLOSE', new_status, {new_values}.status)",
    )
    assignments |= {
        "updated_by": ("true", "actor"),
        "updated_at": ("true", "occurred_at"),
    }
    assignments |= {
        c: ("kind = 'CLOSE'", v)
        for c, v in zip(
            _AUDIT_COLUMNS[2:], ("actor", "occurred_at", "reason"), strict=True
        )
    }
    replace_exprs = ", ".join(
        f"""coalesce((SELECT arg_max([{value}], e.step) FROM applied e
            WHERE e.{key} = t.{key} AND e.step <= a.step AND {condition}), [t.{column}])[1] AS {column}"""
        for column, (condition, value) in assignments.items()
        if column in entity.table.columns
    )
    return f"""
targeted AS (
    SELECT *, event_type[{len(name) + 2}:] AS kind
    FROM {EVENTS_SQL} JOIN ({REFERENCE_COUNTS_SQL}) ON entity = '{name}' AND entity_id = {key}
    WHERE event_type IN ('{name}_UPDATE', '{name}_DELETE') OR event_type = '{name}_CLOSE' AND {entity in CLOSABLE_ENTITIES}
), sound AS (
    SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY occurred_at, event_id) AS step FROM targeted
    WHERE CASE kind WHEN 'UPDATE' THEN {has_required_fields} WHEN 'DELETE' THEN reference_count = 0
          ELSE new_status IN ('CAN', 'INA') END
), applied AS MATERIALIZED (
    FROM sound s WHERE NOT EXISTS (FROM sound d WHERE d.{key} = s.{key} AND d.kind = 'DELETE' AND d.step < s.step)
), states AS (
    SELECT *, 0 AS step FROM {entity.table.name}
    UNION ALL SELECT t.* REPLACE ({replace_exprs}), step
    FROM {entity.table.name} t JOIN (SELECT {key}, step FROM applied WHERE kind <> 'DELETE') a USING ({key})
)"""


APPLY_OFFICE_CHANGES_SQL = " UNION ALL BY NAME ".join(f"""(
WITH {_timeline_sql(entity)}, counts AS (
    SELECT {entity.key}, count(*) AS events,
           (SELECT count(*) FROM applied a WHERE a.{entity.key} = t.{entity.key}) AS step
    FROM targeted t GROUP BY {entity.key}
)
SELECT {", ".join(_summary_exprs(entity)[:2])}, step AS history_rows, events - step AS refused_events,
       created_at IS NULL AS deleted,
       {", ".join(_summary_exprs(entity)[2:] + [c for c in _AUDIT_COLUMNS if c in entity.table.columns])}
FROM counts LEFT JOIN states USING ({entity.key}, step))""" for entity in ENTITIES)


def point_in_time_extract(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return one summary row per person, account, card and transaction in the extract at ``as_of``."""
    extract_dir = new_scratch_dir(spark, "extract")
    back_office.extract_as_of(
        _warehouse_with_changes(spark, data_dir), as_of, extract_dir
    )
    snapshot = open_tables(spark, extract_dir)
    return union_all(
        snapshot.read(entity.past).selectExpr(*_summary_exprs(entity), "later_changes")
        for entity in ENTITIES
    )


POINT_IN_TIME_EXTRACT_SQL = " UNION ALL ".join(f"""(
WITH {_timeline_sql(entity)}
SELECT {", ".join(_summary_exprs(entity))},
       (SELECT count(*) FROM applied a WHERE a.{entity.key} = s.{entity.key}) - step AS later_changes
FROM states s WHERE created_at <= TIMESTAMP '{EXTRACT_TIME}' AND step = (
    SELECT count(*) FROM applied a WHERE a.{entity.key} = s.{entity.key}
    AND occurred_at <= TIMESTAMP '{EXTRACT_TIME}'))""" for entity in ENTITIES)


def card_state_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the card state and account owner status for each ledger row as of its transaction time."""
    tables = _warehouse_with_changes(spark, data_dir, [PERSON, CARD]).tables()

    def with_state(entity: Entity, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        current_df = tables.read(entity.table)
        history_df = tables.read(entity.history)
        return history.with_state_as_of(
            entity, current_df, history_df, df, "created_at", columns
        )

    card_columns = ["cardholder_name", "expiry_month", "expiry_year"]
    transactions = tables.read(LEDGER).select("transaction_id", "card_id", "created_at")
    cards = with_state(
        CARD, transactions, ["account_id", "status", *card_columns]
    ).withColumnRenamed("state", "card")
    owners = tables.read(ACCOUNTS).select("account_id", "person_id")
    cards_with_owner = materialize(
        join_skewed(cards.select("*", "card.account_id"), owners, "account_id", "left")
    )
    return with_state(PERSON, cards_with_owner, ["status"]).select(
        "transaction_id",
        "card_id",
        col("card").isNotNull().alias("existed"),
        *(f"card.{name}" for name in card_columns),
        col("card.status").alias("card_status"),
        col("state.status").alias("owner_status"),
    )


def _state_intervals_sql(entity: Entity) -> str:
    """Build SQL for every state of an entity with its validity interval ``[since, until)``."""
    return f"""(
WITH {_timeline_sql(entity)}
SELECT s.*, greatest(s.created_at, a.occurred_at) AS since, coalesce(b.occurred_at, 'infinity') AS until
FROM states s LEFT JOIN applied a ON a.{entity.key} = s.{entity.key} AND a.step = s.step
LEFT JOIN applied b ON b.{entity.key} = s.{entity.key} AND b.step = s.step + 1)"""


CARD_STATE_AS_OF_SQL = f"""
SELECT transaction_id, t.card_id, c.card_id IS NOT NULL AS existed, cardholder_name, expiry_month, expiry_year,
       c.status AS card_status, p.status AS owner_status
FROM card_transactions t
LEFT JOIN {_state_intervals_sql(CARD)} c ON c.card_id = t.card_id AND c.since <= t.created_at AND t.created_at < c.until
LEFT JOIN accounts a ON a.account_id = c.account_id
LEFT JOIN {_state_intervals_sql(PERSON)} p ON p.person_id = a.person_id AND p.since <= t.created_at AND t.created_at < p.until"""


def _warehouse_with_changes(
    spark: SparkSession, data_dir: str, entities: Sequence[Entity] = ENTITIES
) -> Warehouse:
    """Create a scratch warehouse with all pending updates, deletes and closures applied."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    back_office.apply_office_changes(warehouse, warehouse.read(OFFICE_EVENTS), entities)
    return warehouse
