"""Landing export files straight from CSV files on shared storage.

Spark's CSV reader binds the 50 fields by position to a declared text schema
(header names are ignored). ``multiLine`` keeps quoted line breaks inside one
field, a doubled quote is one quote, an unquoted empty field is NULL and a
quoted empty field is empty text. Records with the wrong field count or an
unclosed quote land in a corrupt-record column; their whole file is rejected.
Files are appended in the caller's list order (a file listed twice lands
twice) and records keep their order inside each file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.model import EXPORT_FIELDS, LANDING_KEY
from dimforge.operators.keys import number_rows

CORRUPT = "_corrupt_record"
CSV_SCHEMA = ", ".join([f"{f} string" for f in EXPORT_FIELDS] + [f"{CORRUPT} string"])
CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    # A NUL never occurs in the exports, so only an unquoted empty field is NULL.
    "nullValue": "\u0000",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def qualify(spark: SparkSession, path: str) -> str:
    """Fully qualified form of a path, as Spark reports it in ``_metadata``."""
    jvm = spark.sparkContext._jvm
    hp = jvm.org.apache.hadoop.fs.Path(path)
    fs = hp.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hp).toString()


def read_csv_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Records of the listed files with ``list_position``, ``file_name``, ``record_no`` and a corrupt flag.

    A missing file fails the read. Each distinct file is read once; listing
    a file twice repeats its records through a join with the (small) list.
    """
    listing = spark.createDataFrame(
        [(qualify(spark, p), i) for i, p in enumerate(paths)], "__path string, list_position int"
    )
    unique = list(dict.fromkeys(paths))
    raw = spark.read.schema(CSV_SCHEMA).options(**CSV_OPTIONS).csv(unique)
    located = raw.select(
        "*",
        F.url_decode(F.col("_metadata.file_path")).alias("__path"),
        F.col("_metadata.file_name").alias("__name"),
        F.monotonically_increasing_id().alias("__pos"),
    )
    # A file is read in order by one task, so its records have consecutive positions.
    firsts = located.groupBy("__path").agg(F.min("__pos").alias("__first"))
    ordered = located.join(firsts, "__path").withColumn("record_no", F.col("__pos") - F.col("__first") + 1)
    out = ordered.join(listing, "__path")
    return out.select(
        "list_position",
        F.url_decode(F.col("__name")).alias("file_name"),
        "record_no",
        *EXPORT_FIELDS,
        F.col(CORRUPT).isNotNull().alias("corrupt"),
    )


def land_csv_files(spark: SparkSession, paths: list[str], *, start: int = 1) -> tuple[DataFrame, DataFrame]:
    """Land the listed files: (numbered raw rows of well-formed files, rejected files).

    ``raw_id`` follows list order, then record order.
    """
    records = read_csv_files(spark, paths).checkpoint(eager=True)
    bad = records.filter("corrupt").groupBy("list_position", "file_name").agg(
        F.min("record_no").alias("first_bad_record")
    )
    good = records.join(bad.select("list_position"), "list_position", "left_anti")
    numbered = number_rows(good, ["list_position", "record_no"], "raw_id", start=start)
    return numbered.select("raw_id", *LANDING_KEY, *EXPORT_FIELDS), bad
