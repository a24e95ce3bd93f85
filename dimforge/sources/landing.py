"""The landing (raw) table: every extract record as text, numbered once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimforge.model import EXPORT_FIELDS, LANDING_KEY, RAW_COLUMNS
from dimforge.operators.keys import number_rows

TEXT_SCHEMA = ", ".join(
    ["file_name string", "record_no bigint"] + [f"{f} string" for f in EXPORT_FIELDS]
)


def land_as_text(records: DataFrame, *, keep=()) -> DataFrame:
    """Bind the landing columns by name and keep every field as text, and the columns ``keep`` as they are.

    Nothing is trimmed or checked, so no value can fail the landing.
    """
    cols = [*keep, F.col("file_name").cast("string"), F.col("record_no").cast("bigint")]
    cols += [F.col(f).cast("string").alias(f) for f in EXPORT_FIELDS]
    return records.select(*cols)


def file_places(landed: DataFrame, arrival=()) -> DataFrame:
    """Per export file (``__file``), how many records lie before it, and whether its own simply count up.

    ``__counted`` files hold each record number from ``__low`` on once, as an
    export file does that landed whole and once. ``__before`` counts the
    records of all files with a smaller name, ``__others_before`` those of them
    that lie in files not counted so. The columns ``arrival`` go before the name:
    a file that arrived twice is two files then.
    """
    copies = landed.groupBy(*arrival, *LANDING_KEY).agg(F.count(F.lit(1)).alias("__n"))
    files = copies.groupBy(*arrival, "file_name").agg(
        F.sum("__n").alias("__n"), F.count("record_no").alias("__numbers"), F.min("record_no").alias("__low"), F.max("record_no").alias("__high")
    )
    whole = (F.col("__numbers") == F.col("__n")) & (F.col("__high") - F.col("__low") == F.col("__n") - 1)
    files = files.withColumn("__counted", F.coalesce(whole, F.lit(False)))
    # One row per export file: ordering the file list in one task is fine.
    before = Window.orderBy(*_arrival_order(arrival), F.col("file_name").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    others = F.when(F.col("__counted"), 0).otherwise(F.col("__n"))
    return files.select(
        F.struct(*arrival, "file_name").alias("__file"), "__counted", "__low",
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before"),
        F.coalesce(F.sum(others).over(before), F.lit(0)).alias("__others_before"),
    )


def _arrival_order(arrival) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in arrival]


def build_raw_table(records: DataFrame, *, start: int = 1, arrival=()) -> DataFrame:
    """Number landed records ``start..`` by file name (binary order), then record number.

    The columns ``arrival`` of ``records`` go before the file name, NULLs last.

    Copies of one record (same file and position) take consecutive numbers in
    any order. No row is dropped or merged. Where a file's record numbers count
    up without gaps or copies, they give the place of each record, so these wide
    records are numbered where they lie. Only records of other files are sorted
    by their keys and meet their numbers in a join.
    """
    landed = land_as_text(records, keep=arrival)
    files = file_places(landed, arrival).checkpoint(eager=True)
    # As one value, files with a NULL in them are equal too.
    placed = landed.join(F.broadcast(files), F.struct(*arrival, "file_name") == F.col("__file"))
    counted = placed.where("__counted").withColumn("raw_id", F.col("__before") + F.col("record_no") - F.col("__low") + start)
    if files.where("NOT __counted").isEmpty():
        return counted.select(*RAW_COLUMNS)
    others = placed.where("NOT __counted").withColumn("__key", F.struct(*arrival, *LANDING_KEY))
    order = [*_arrival_order(arrival), *[F.col(c).asc_nulls_first() for c in LANDING_KEY]]
    numbered = number_rows(others.select("__key", *arrival, *LANDING_KEY), order, "__place", start=0)
    firsts = numbered.groupBy("__key").agg(F.min("__place").alias("__first"))
    # Copies lie together after the join, so telling them apart moves nothing.
    copy = F.row_number().over(Window.partitionBy("__key").orderBy(F.lit(1)))
    place = F.col("__before") - F.col("__others_before") + F.col("__first") + copy - 1
    return counted.select(*RAW_COLUMNS).unionByName(others.join(firsts, "__key").withColumn("raw_id", place + start).select(*RAW_COLUMNS))
