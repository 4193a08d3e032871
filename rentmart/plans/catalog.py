"""The base tables and the mart as named tables of Spark's catalog.

Each table's rows are written to a new folder first; the name is then pointed at
it in one step. A query that reads the table by name finds either the old or the
new rows, and a run that fails leaves the old ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentmart.operators import facts
from rentmart.sources.areas import area_dim, validate_areas
from rentmart.sources.tables import CatalogTables, Tables

BASE_TABLES = ["homes", "rents", "interest_rates", "index_close", "area_codes"]
COLUMNS = ("database_name string, table_name string, column_name string, position int, data_type string, "
           "row_count bigint, null_count bigint")


def publish(spark: SparkSession, database: str, name: str, rows: DataFrame, folder: str) -> None:
    """Write ``rows`` to ``folder`` (a new one) and let the table of that name hold them; it is made if there is none.

    A table that has other columns or types is left as it is and fails the call.
    """
    table = f"`{database}`.`{name}`"
    rows.write.parquet(folder)
    if not spark.catalog.tableExists(table):
        spark.catalog.createTable(table, path=folder, source="parquet", schema=rows.schema)
        return
    there = [(f.name, f.dataType) for f in spark.table(table).schema]
    if there != [(f.name, f.dataType) for f in rows.schema]:
        raise ValueError(f"{table} exists with other columns: {there}")
    location = folder.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
    spark.catalog.refreshTable(table)


def describe(spark: SparkSession, database: str, name: str) -> list[tuple]:
    """One row for each column of a table as read by name, in the order of COLUMNS."""
    table = spark.table(f"`{database}`.`{name}`")
    total, *filled = table.agg(F.count("*"), *(F.count(F.col(f"`{c}`")) for c in table.columns)).first()
    return [(database, name, f.name, i, f.dataType.simpleString(), total, total - n)
            for i, (f, n) in enumerate(zip(table.schema, filled), 1)]


def catalog_tables(source: Tables, folder: str, database: str = "properties", mart_database: str = "property_mart") -> DataFrame:
    """Publish the base tables of ``source`` and the mart computed from them; describe every column.

    Stored columns that are missing or don't fit their declared types fail the
    run before anything is written. ``folder`` is a new one in shared storage,
    which the tables keep using. Other tables of the two databases stay.
    """
    spark = source.spark
    base = {name: source.read(name) for name in BASE_TABLES}
    validate_areas(base["area_codes"])
    for name in (database, mart_database):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`")
    for name, rows in base.items():
        publish(spark, database, name, rows, f"{folder}/{name}")
    t = CatalogTables(spark, database)
    mart = {"area_dim": area_dim(t.area_codes), "date_dim": facts.date_dim(t.rents),
            "property_fact": facts.property_fact(t.rents, t.homes, t.area_codes),
            "current_properties": facts.current_properties(t.rents, t.homes, t.area_codes)}
    for name, rows in mart.items():
        publish(spark, mart_database, name, rows, f"{folder}/{name}")
    found = [row for db, names in ((database, base), (mart_database, mart)) for name in names for row in describe(spark, db, name)]
    return spark.createDataFrame(found, COLUMNS)
