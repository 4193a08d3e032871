"""Tables published in Spark's catalog, read back by name."""

from __future__ import annotations

import shutil

import pytest

from rentmart import jobs, schemas
from rentmart.plans.catalog import BASE_TABLES, catalog_tables, publish
from rentmart.sources.tables import CatalogTables, Tables
from tests.helpers import canon


def test_tables_by_name(spark, small_dir, tmp_path):
    t = Tables(spark, small_dir)
    first = catalog_tables(t, f"{tmp_path}/a", "base_1", "mart_1").collect()
    spark.createDataFrame([(1,)], "x int").write.option("path", f"{tmp_path}/other").saveAsTable("base_1.other")
    assert canon(first) == canon(catalog_tables(t, f"{tmp_path}/b", "base_1", "mart_1").collect())
    assert spark.table("base_1.other").count() == 1
    named = CatalogTables(spark, "base_1")
    for name in BASE_TABLES:
        assert canon(getattr(named, name).collect()) == canon(t.read(name).collect())
        assert [r.column_name for r in first if r.table_name == name] == schemas.TABLES[name].names
    assert canon(spark.table("mart_1.property_fact").collect()) == canon(jobs.property_fact(spark, small_dir).collect())
    postcode = next(r for r in first if r.table_name == "homes" and r.column_name == "postcode")
    assert (postcode.position, postcode.data_type, postcode.row_count) == (3, "string", t.homes.count())
    assert postcode.null_count == t.homes.where("postcode is null").count()
    spark.sql("DROP TABLE base_1.other")


def test_a_table_with_other_columns_stays(spark, tmp_path):
    publish(spark, "default", "made_here", spark.range(3), f"{tmp_path}/a")
    with pytest.raises(ValueError, match="other columns"):
        publish(spark, "default", "made_here", spark.range(1).withColumnRenamed("id", "x"), f"{tmp_path}/b")
    assert spark.table("made_here").count() == 3
    spark.sql("DROP TABLE made_here")
