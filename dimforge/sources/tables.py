"""Locations of the input tables inside a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

EXTRACT = "sale_extract"
DELIVERIES = "extract_files"
PENDING_CSV = "extract_csv"
REMOVALS = "removal_requests"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table of a data folder, read as Parquet."""
    return spark.read.parquet(table_path(data_dir, name))


# Bumped whenever stored tables change shape or meaning, so older runs are not reused.
RUN_FORMAT = "3"


def input_fingerprint(spark: SparkSession, paths) -> str:
    """Size and modification time of each input (and the run format), so a
    stored run can tell whether it was built from the same data."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for p in sorted(paths):
        hp = jvm.org.apache.hadoop.fs.Path(p)
        fs = hp.getFileSystem(conf)
        total, newest = 0, 0
        it = fs.listFiles(hp, True)
        while it.hasNext():
            st = it.next()
            total += st.getLen()
            newest = max(newest, st.getModificationTime())
        parts.append(f"{p}:{total}:{newest}")
    return "|".join([f"format={RUN_FORMAT}"] + parts)
