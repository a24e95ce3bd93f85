"""Save a warehouse run as named tables that every session of a catalog can query.

The tables are copies in a folder of their own, so neither later runs nor
maintenance of the run store change what their readers see. All of them are
written first. Then the names move to the new folder one after the other,
which takes moments. The staged view is stored as SQL over the saved raw table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.model import DATE_FIELDS, DATE_PATTERN, EXPORT_FIELDS, FACT_COLUMNS, RAW_COLUMNS, TABLE_NAMES, staged_type
from dimforge.plans.layout import FACT_WRITE_OPTIONS, cluster_facts
from dimforge.plans.warehouse import in_parallel

STAGED_VIEW = "stg_mock_data"


def staging_sql(raw_table: str) -> str:
    """The staged rows of ``raw_table`` as a query: trimmed, blank as NULL, typed."""
    columns = []
    for name in EXPORT_FIELDS:
        clean = f"nullif(trim({name}), '')"
        value = f"to_date({clean}, '{DATE_PATTERN}')" if name in DATE_FIELDS else f"CAST({clean} AS {staged_type(name)})"
        columns.append(f"{value} AS {name}")
    return f"SELECT raw_id, {', '.join(columns)} FROM {raw_table}"


def _replace_table(spark: SparkSession, name: str, path: str, df: DataFrame) -> None:
    """Point the catalog name at ``path``; the files of an earlier table stay."""
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} was not saved from a warehouse: dropping it would delete its data")
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, path=path, source="parquet", schema=df.schema)


def save_as_tables(spark: SparkSession, tables: dict, database: str, root: str) -> list[str]:
    """Save the ten tables and the staged view in ``database``; return their full names.

    Files go to a new folder below ``root``. Tables saved earlier under these
    names are replaced, but their files stay for queries that still read them.
    A managed table of such a name is an error.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    folder = f"{root}/saved/{database}/{uuid.uuid4().hex}"

    def write(name: str) -> None:
        if name == "fact_sale":
            clustered = cluster_facts(tables[name].select(*FACT_COLUMNS)).select(*FACT_COLUMNS)
            clustered.write.options(**FACT_WRITE_OPTIONS).parquet(f"{folder}/{name}")
        else:
            tables[name].write.parquet(f"{folder}/{name}")

    in_parallel([lambda name=name: write(name) for name in TABLE_NAMES])
    for name in TABLE_NAMES:
        columns = {"raw_mock_data": RAW_COLUMNS, "fact_sale": FACT_COLUMNS}.get(name, tables[name].columns)
        _replace_table(spark, f"{database}.{name}", f"{folder}/{name}", tables[name].select(*columns))
    spark.sql(f"CREATE OR REPLACE VIEW {database}.{STAGED_VIEW} AS {staging_sql(f'{database}.raw_mock_data')}")
    return [f"{database}.{name}" for name in (*TABLE_NAMES, STAGED_VIEW)]


def describe_columns(spark: SparkSession, names: list[str]) -> DataFrame:
    """Position, type and number of filled rows of every column of the named tables."""
    found = []
    for name in names:
        table = spark.table(name)
        counts = table.agg(*[F.count(F.col(c)).alias(c) for c in table.columns])
        rows = [
            F.struct(F.lit(i).alias("position"), F.lit(c).alias("column_name"), F.lit(kind).alias("data_type"), F.col(c).alias("filled_rows"))
            for i, (c, kind) in enumerate(table.dtypes, start=1)
        ]
        found.append(counts.select(F.lit(name.split(".")[-1]).alias("table_name"), F.inline(F.array(*rows))))
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out
