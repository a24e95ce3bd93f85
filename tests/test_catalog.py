"""Saved tables are readable by name from other sessions."""

import pytest

from dimforge.model import TABLE_NAMES
from dimforge.plans.catalog import describe_columns, save_as_tables
from dimforge.plans.staging import stage
from dimforge.plans.storage import RunStore
from dimforge.plans.warehouse import load_run, refresh
from tests.records import make_records


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_other_sessions_read_saved_tables_by_name(spark, scratch):
    rows = [{}, {"sale_total_price": " ", "product_price": " 7.125 "}, {"customer_email": None, "pet_category": None}]
    refresh(spark, make_records(spark, rows), scratch, fingerprint="t")
    tables = load_run(RunStore(spark, scratch).published_run())
    spark.sql(f"CREATE DATABASE shop_test LOCATION '{scratch}/shop'")
    names = save_as_tables(spark, tables, "shop_test", scratch)
    first = rows_of(describe_columns(spark, names))

    other = spark.newSession()
    assert {t.name for t in other.catalog.listTables("shop_test")} == {*TABLE_NAMES, "stg_mock_data"}
    for name in TABLE_NAMES:
        saved = other.table(f"shop_test.{name}")
        assert "sale_year" not in saved.columns
        assert rows_of(saved) == rows_of(tables[name].select(*saved.columns))
    staged = stage(tables["raw_mock_data"])
    assert other.table("shop_test.stg_mock_data").dtypes == staged.dtypes
    assert rows_of(other.table("shop_test.stg_mock_data")) == rows_of(staged)

    # Saving again replaces the tables and gives the same result.
    assert rows_of(describe_columns(other, save_as_tables(other, tables, "shop_test", scratch))) == first
    filled = {(r[0], r[2]): (r[1], r[3], r[4]) for r in first}
    assert filled[("fact_sale", "sale_total_price")] == (11, "decimal(12,2)", 1)
    assert filled[("raw_mock_data", "sale_total_price")] == (28, "string", 3)  # a blank text is filled
    assert filled[("stg_mock_data", "sale_total_price")] == (26, "decimal(12,2)", 2)

    # A table that someone else keeps under such a name is left alone.
    spark.sql(f"CREATE DATABASE shop_other LOCATION '{scratch}/other'")
    spark.range(3).write.saveAsTable("shop_other.dim_pet")
    with pytest.raises(ValueError):
        save_as_tables(spark, tables, "shop_other", scratch)
    assert spark.table("shop_other.dim_pet").count() == 3
