"""Read and validate extracts. An extract is a directory with one ``NAME.parquet`` file or directory per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from cardwright.errors import SchemaMismatch
from cardwright.model.schema import Table
from cardwright.model.tables import PERSON_LISTS, PERSONS

_LIST_COLUMN_BY_TABLE = {
    child_table.name: column for column, child_table in PERSON_LISTS.items()
}


def table_path(folder: str, table: Table) -> str:
    return f"{folder.rstrip('/')}/{table.name}.parquet"


def read_with_schema(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a table with its declared schema. Child tables of persons are exploded from its array columns."""
    if table.name in _LIST_COLUMN_BY_TABLE:
        return explode_person_list(
            read_with_schema(spark, folder, PERSONS), _LIST_COLUMN_BY_TABLE[table.name]
        )
    return spark.read.schema(table.schema).parquet(table_path(folder, table))


def explode_person_list(persons: DataFrame, column: str) -> DataFrame:
    """Explode an array column of ``persons`` into one row per non-null element, keeping ``person_id``."""
    elements = persons.select("person_id", explode(column).alias("element"))
    return elements.where(col("element").isNotNull()).select("person_id", "element.*")


def verify_schema(spark: SparkSession, folder: str, table: Table) -> None:
    """Raise ``SchemaMismatch`` if a declared column is missing from the files or has the wrong type.

    Without this check, a scan would read a missing column as nulls.
    """
    actual_types = dict(
        spark.read.option("mergeSchema", True).parquet(table_path(folder, table)).dtypes
    )
    mismatches = [
        f"{f.name} is {actual_types.get(f.name, 'missing')}, expected {f.dtype.simpleString()}"
        for f in table.fields
        if actual_types.get(f.name) != f.dtype.simpleString()
    ]
    if mismatches:
        raise SchemaMismatch(f"{table.name}: {'; '.join(mismatches)}")
