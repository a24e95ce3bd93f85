"""Receipts: a till exports each receipt as consecutive records of one file."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARED = ("customer_email", "seller_email", "store_email", "sale_date")


def rebuild_receipts(staged: DataFrame) -> DataFrame:
    """One row per receipt, with its number of records, units and total.

    ``staged`` has file_name, record_no, the four shared fields, sale_quantity
    and sale_total_price. A receipt is a longest run of consecutive records of
    one file that agree in the shared fields, NULL being equal to NULL. Copies
    of a record count once.
    """
    records = staged.dropDuplicates(["file_name", "record_no"])
    in_file = Window.partitionBy("file_name").orderBy("record_no")
    # A missing record number, or the start of the file, also starts a receipt.
    follows = F.coalesce(F.lag("record_no").over(in_file) == F.col("record_no") - 1, F.lit(False))
    for field in SHARED:
        follows &= F.lag(field).over(in_file).eqNullSafe(F.col(field))
    starts = records.withColumn("start", F.when(~follows, F.col("record_no")))
    # Numbers rise within a file, so the latest start is the largest one so far.
    numbered = starts.withColumn("first_record_no", F.max("start").over(in_file))
    return numbered.groupBy("file_name", "first_record_no").agg(
        F.count(F.lit(1)).alias("line_count"),
        *[F.first(field).alias(field) for field in SHARED],
        F.sum("sale_quantity").cast("bigint").alias("units"),
        F.sum("sale_total_price").cast("decimal(22,2)").alias("receipt_total"),
    )
