"""Test that tables are published atomically and earlier versions remain intact."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error

from cardwright.errors import (
    ConcurrentPublish,
    ConfigurationError,
    ConstraintViolation,
    SchemaMismatch,
)
from cardwright.jobs import loading, upkeep
from cardwright.model.tables import ACCOUNTS, LEDGER, REGISTERS, STORED_TABLES
from cardwright.session import get_shared_dir
from cardwright.sources import warehouse as warehouse_module
from cardwright.sources.warehouse import (
    Warehouse,
    open_tables,
    create_scratch_warehouse,
)
from tests.builders import (
    account,
    at,
    to_multiset,
    collect_by_key,
    physical_plan,
    posting,
    collect_rows,
    stored_rows,
)


def ids(df):
    return sorted(row[df.columns[0]] for row in collect_rows(df))


def test_failed_write_aborts_entire_batch(spark, warehouse_with):
    warehouse = warehouse_with()
    with warehouse.batch("first") as batch:
        batch.replace("numbers", spark.range(2))
    with pytest.raises(PySparkException), warehouse.batch("second") as batch:
        batch.replace("numbers", spark.range(5))
        batch.append("other", spark.range(1).where(raise_error("disk full").isNull()))

    assert ids(warehouse.read("numbers")) == [0, 1]
    assert not warehouse.tables().has("other")


def test_reader_snapshot_is_isolated_from_later_versions(spark, warehouse_with):
    warehouse = warehouse_with()
    with warehouse.batch("first") as batch:
        batch.replace("numbers", spark.range(2))
    snapshot = open_tables(spark, warehouse.root)
    with warehouse.batch("second") as batch:
        batch.replace("numbers", spark.range(7, 9))
    assert (ids(snapshot.read("numbers")), ids(warehouse.read("numbers"))) == (
        [0, 1],
        [7, 8],
    )


def test_duplicate_key_aborts_publish(spark, warehouse_with):
    warehouse = warehouse_with()
    with pytest.raises(ConstraintViolation), warehouse.batch("refresh") as batch:
        batch.replace("numbers", spark.range(2).union(spark.range(1)), unique="id")
    assert warehouse.tables().version == 0


def test_slower_concurrent_writer_is_rejected(spark, warehouse_with):
    warehouse = warehouse_with()
    with pytest.raises(ConcurrentPublish), warehouse.batch("slow") as slow_batch:
        slow_batch.append("numbers", spark.range(1))
        with warehouse.batch("fast") as fast_batch:
            fast_batch.append("numbers", spark.range(5, 6))
    assert ids(warehouse.read("numbers")) == [5]


def test_merges_override_earlier_rows_after_patch_compaction(
    spark, warehouse_with, monkeypatch
):
    monkeypatch.setattr(warehouse_module, "MAX_PATCHES", 2)
    warehouse = warehouse_with()
    with warehouse.batch("start") as batch:
        batch.append("values", spark.range(4).withColumn("value", lit("old")))
    for change in [
        (0, "first", False),
        (1, None, True),
        (0, "second", False),
        (9, "new", False),
        (2, None, True),
    ]:
        with warehouse.batch("change") as batch:
            change_df = spark.createDataFrame(
                [change], "id long, value string, gone boolean"
            )
            batch.merge("values", change_df, key=["id"], deleted="gone")

    assert collect_by_key(warehouse.read("values"), "id", "value") == {
        0: "second",
        3: "old",
        9: "new",
    }
    assert len(warehouse.tables().layouts["values"].patches) <= 2


def test_small_part_compaction_skips_large_parts_and_patches(
    spark, warehouse_with, monkeypatch
):
    monkeypatch.setattr(warehouse_module, "MAX_SMALL_PARTS", 3)
    monkeypatch.setattr(warehouse_module, "SMALL_PART_BYTES", 10_000)
    warehouse = warehouse_with()
    for start, end in [(0, 1), (1, 9000), (9000, 9001)]:
        with warehouse.batch("add") as batch:
            batch.append("numbers", spark.range(start, end))
            batch.merge(
                "numbers", spark.range(1).withColumn("gone", lit(True)), ["id"], "gone"
            )
    before = warehouse.tables().layouts["numbers"]
    warehouse.fold_small_parts()

    after = warehouse.tables().layouts["numbers"]
    assert (len(after.parts), after.parts[0], after.changed_in) == (
        2,
        before.parts[1],
        before.changed_in,
    )
    assert ids(warehouse.read("numbers")) == list(range(1, 9001))


def test_compaction_preserves_rows_and_id_high_water_mark(warehouse_with):
    warehouse = warehouse_with(accounts=[account(1), account(8)])
    with warehouse.batch("delete") as batch:
        batch.merge(
            ACCOUNTS,
            batch.tables.read(ACCOUNTS).withColumn("gone", col("account_id") == 8),
            deleted="gone",
        )
    upkeep.compact(warehouse, ACCOUNTS)

    tables = warehouse.tables()
    assert ids(tables.read(ACCOUNTS)) == [1]
    assert not tables.layouts[ACCOUNTS.name].patches
    assert tables.last_id(ACCOUNTS) == 8


def test_ledger_date_range_read_prunes_partitions(warehouse_with):
    warehouse = warehouse_with(
        card_transactions=[posting(day, created_at=at(days=day)) for day in range(4)]
    )
    upkeep.compact(warehouse, LEDGER)
    ledger_df = warehouse.tables().read(LEDGER, (date(2024, 6, 16), date(2024, 6, 17)))
    assert ids(ledger_df) == [1, 2]
    assert "PartitionFilters: [isnotnull(dated_on" in physical_plan(ledger_df)


def test_scratch_warehouse_extends_source_without_modifying_it(spark, warehouse_with):
    warehouse = warehouse_with()
    with warehouse.batch("real") as batch:
        batch.append("numbers", spark.range(1))
    scratch_warehouse = create_scratch_warehouse(spark, warehouse.root)
    with scratch_warehouse.batch("rehearsal") as batch:
        batch.append("numbers", spark.range(1, 2))
    assert (ids(warehouse.read("numbers")), ids(scratch_warehouse.read("numbers"))) == (
        [0],
        [0, 1],
    )


def test_initial_load_copies_all_rows_unchanged_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    loading.initial_load(warehouse, awkward_dir)
    loading.initial_load(warehouse, awkward_dir)
    for table in (*STORED_TABLES, *REGISTERS):
        assert to_multiset(collect_rows(warehouse.read(table))) == to_multiset(
            stored_rows(awkward_dir, table.name)
        )


def test_initial_load_rejects_missing_columns_and_type_mismatches(
    spark, extract, tmp_path
):
    data_dir = extract(accounts=[account(1)])
    path = Path(data_dir) / "accounts.parquet"
    valid_table = pq.read_table(path)
    invalid_table = valid_table.drop_columns(["currency", "credit_limit"])
    pq.write_table(
        invalid_table.append_column(
            "credit_limit", valid_table["credit_limit"].cast("double")
        ),
        path,
    )

    warehouse = Warehouse(spark, str(tmp_path))
    with pytest.raises(
        SchemaMismatch, match="currency is missing.*credit_limit is double"
    ):
        loading.initial_load(warehouse, data_dir)
    assert warehouse.tables().version == 0


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
