"""Derived tables that a stream builds once and then maintains incrementally, so that no batch rescans the ledger.

Other jobs commit between micro-batches, e.g. to load clearing records, change limits or close statements. The change
feed identifies the affected rows of an incremental table, and only those are recomputed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from cardwright.model.schema import Table
from cardwright.plans.basics import materialize_with_metrics, union_all
from cardwright.plans.prefilters import (
    IdStats,
    Prefilter,
    id_stats_agg,
    build_prefilter,
)
from cardwright.sources.tables import DELETED, Tables
from cardwright.sources.warehouse import Warehouse


@dataclass(frozen=True)
class IncrementalTable:
    """An incrementally maintained table and the functions that compute it from its ``sources``.

    ``derive`` computes the full table. ``revise`` also receives the version that last wrote the table, and returns
    the rows that may have changed since then, one per ``key``, each with a ``DELETED`` flag.
    """

    name: str
    key: Sequence[str]
    sources: Sequence[Table]
    derive: Callable[[Tables], DataFrame]
    revise: Callable[[Tables, int], DataFrame]

    def refresh(self, warehouse: Warehouse) -> None:
        """Apply other jobs' changes. Rebuild in full only on the first run or if change feed history is missing."""
        tables = warehouse.tables()
        refreshed_version = tables.progress.get(self.name)
        if refreshed_version is not None and all(
            tables.changed_in(source) <= refreshed_version for source in self.sources
        ):
            return
        with warehouse.batch(f"refresh {self.name}") as batch:
            since = (
                None
                if refreshed_version is None
                else batch.tables.changed_in(self.name)
            )
            if any(
                batch.tables.changes(source, since) is None for source in self.sources
            ):
                batch.replace(self.name, self.derive(batch.tables))
            else:
                batch.merge(
                    self.name,
                    self.revise(batch.tables, since),
                    self.key,
                    deleted=DELETED,
                )
            batch.progress[self.name] = batch.version


class ChangedAccounts(NamedTuple):
    """The materialized, distinct account ids referenced by changed rows.

    No job moves a posting or a statement to another account, so a changed row only affects the account it references.
    """

    ids: DataFrame
    extent: IdStats

    @classmethod
    def of(cls, *changes: DataFrame) -> ChangedAccounts:
        account_ids = union_all(df.select("account_id") for df in changes)
        return cls(
            *materialize_with_metrics(
                account_ids.distinct(), id_stats_agg("account_id")
            )
        )

    def derived_by(self, derive: Callable[[Prefilter], DataFrame]) -> DataFrame:
        """Recompute each account's row with ``derive``, and flag accounts with no result as ``DELETED``."""
        current_df = derive(build_prefilter(self.ids, self.extent)).withColumn(
            DELETED, lit(False)
        )
        return self.ids.join(current_df, "account_id", "left").fillna({DELETED: True})
