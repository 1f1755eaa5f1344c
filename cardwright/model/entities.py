"""The four audited entities, and the foreign keys that restrict deletion of their rows."""

from __future__ import annotations

from dataclasses import dataclass

from cardwright.model.schema import Table
from cardwright.model.tables import (
    ACCOUNTS,
    CARDS,
    LEDGER,
    OFFICE_EVENTS,
    PERSON_LISTS,
    PERSONS,
    STORED_TABLES,
)


@dataclass(frozen=True)
class Entity:
    """An audited table. ``name`` prefixes its event types; ``not_in_history`` lists columns omitted from row images."""

    name: str
    table: Table
    not_in_history: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        return self.table.key

    @property
    def history(self) -> str:
        """The name of the history table, which stores before-images."""
        return f"{self.name.lower()}_history"

    @property
    def versions(self) -> str:
        """The name of the SCD Type 2 table, which stores row versions with validity intervals."""
        return f"{self.name.lower()}_versions"

    @property
    def past(self) -> str:
        """The name of the point-in-time snapshot table."""
        return f"{self.table.name}_as_of"

    @property
    def new_values(self) -> str:
        """The event column that holds the values of an update."""
        return f"new_{self.name.lower()}"

    @property
    def editable(self) -> list[str]:
        return OFFICE_EVENTS.schema[self.new_values].dataType.names

    @property
    def image_columns(self) -> list[str]:
        return self.table.without(*self.not_in_history).columns

    @property
    def referrers(self) -> list[tuple[Table, str]]:
        """Every stored table and column with a foreign key to the entity."""
        tables = (*STORED_TABLES, *PERSON_LISTS.values())
        return [
            (table, f.name)
            for table in tables
            for f in table.fields
            if f.parent == self.table.name
        ]


PERSON = Entity("PERSON", PERSONS, tuple(PERSON_LISTS))
ACCOUNT = Entity("ACCOUNT", ACCOUNTS)
CARD = Entity("CARD", CARDS, ("card_request_id", "bin"))
TRANSACTION = Entity(
    "TRANSACTION",
    LEDGER,
    ("latitude", "longitude", "original_transaction_id", "reversal_reason"),
)

ENTITIES = (PERSON, ACCOUNT, CARD, TRANSACTION)
CLOSABLE_ENTITIES = (PERSON, ACCOUNT, CARD)
