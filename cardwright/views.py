"""Temporary views for ad hoc Spark SQL queries."""

from __future__ import annotations

from cardwright.jobs.closing import live_balances
from cardwright.jobs.loading import WAREHOUSE_TABLES, build_code_list
from cardwright.model.codes import CODE_LISTS
from cardwright.model.tables import REGISTERS
from cardwright.sources.tables import Tables


def register_views(tables: Tables) -> None:
    """Register every warehouse table, committed table and code list as a temporary view of the same name.

    Also creates views for any ``REGISTERS`` tables in the extract, the view ``account_balances``, and the SQL
    function ``realtime_balance(account_id)``, which returns 0 for an unknown account. Spark plans per-row calls
    to the function as a single join.
    """
    spark = tables.spark
    views = {name: build_code_list(spark, name) for name in CODE_LISTS}
    views |= {
        name: tables.read(name)
        for name in {*(table.name for table in WAREHOUSE_TABLES), *tables.layouts}
    }
    views["account_balances"] = live_balances(tables)
    views |= {
        table.name: tables.read(table)
        for table in REGISTERS
        if tables.in_extract(table)
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    spark.sql(
        """CREATE OR REPLACE TEMPORARY FUNCTION realtime_balance(wanted BIGINT) RETURNS DECIMAL(22,2)
           RETURN coalesce((SELECT max(current_balance) FROM account_balances WHERE account_id = wanted), 0)"""
    )
