"""Physical layout of the fact table for selective reads.

Facts are partitioned by sale year (a NULL date gets its own partition and is
kept) and, inside each file, sorted by sale date, customer and product, so
Parquet min/max statistics let a date range skip most row groups; bloom
filters on ``customer_id`` and ``product_id`` do the same for key lookups.

Where lookups by several columns matter alike, ``in_cells`` deals the rows out
over a grid instead, so that each file covers a small range of every column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.operators.keys import number_rows

FACT_PARTITION = "sale_year"

# Parquet bloom filters let an equality lookup on these keys skip row groups.
# Adaptive ones are as large as the keys of a row group need; others take 1 MB each, however few the rows.
FACT_WRITE_OPTIONS = {
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.enabled#customer_id": "true",
    "parquet.bloom.filter.enabled#product_id": "true",
}


def cluster_facts(facts: DataFrame) -> DataFrame:
    """Range-partition by (year, date, customer) into size-derived partitions, sort inside files."""
    from dimforge.session import partitions_for

    n = partitions_for(facts)
    return facts.withColumn(FACT_PARTITION, F.year("sale_date")).repartitionByRange(
        n, F.col(FACT_PARTITION), F.col("sale_date"), F.col("customer_id")
    ).sortWithinPartitions("sale_date", "customer_id", "product_id")


CELL = "cell"


def in_cells(df: DataFrame, columns: list[str], key: str, files: int) -> DataFrame:
    """Add ``cell``, from 0 to ``files - 1``, so that each cell spans a small range of each column.

    The rows are cut into equal slices by the first column, each slice by the
    second, and so on; ``key`` decides between equal values, so one frequent
    value spreads over as many cells as its rows need. All cells hold the same
    number of rows, give or take one.
    """
    spark = df.sparkSession
    # Cells that a slice still has to be cut into, where it begins, and how many rows it has.
    slices = spark.createDataFrame([(0, files, 1, df.count())], "first int, cells int, start long, n long")
    df = df.withColumn(CELL, F.lit(0))
    for left in range(len(columns), 0, -1):
        parts = F.ceil(F.pow(F.col("cells"), F.lit(1 / left)) - F.lit(1e-9)).cast("int")
        placed = number_rows(df, [CELL, columns[-left], key], "__place", split_ties=False)
        placed = placed.join(F.broadcast(slices.withColumn("parts", parts)), F.col(CELL) == F.col("first"))
        # Which of the slice's cells the row would have if this column alone counted, and that cell's part.
        own = F.expr("(__place - start) * cells div n")
        part = F.expr("__own * parts div cells")
        first = F.expr("first + CAST(ceil(__part * cells / parts) AS int)")
        placed = placed.withColumn("__own", own).withColumn("__part", part).withColumn("__first", first)
        placed = placed.withColumn("__cells", F.expr("first + CAST(ceil((__part + 1) * cells / parts) AS int) - __first"))
        df = placed.select(*[F.col(c) for c in df.columns if c != CELL], F.col("__first").alias(CELL), "__cells").checkpoint(eager=True)
        # At most ``files`` rows; they number on from slice to slice.
        sizes = sorted(map(tuple, df.groupBy(CELL, "__cells").count().collect()))
        starts = [1 + sum(n for *_, n in sizes[:i]) for i in range(len(sizes))]
        rows = [(first, cells, start, n) for (first, cells, n), start in zip(sizes, starts, strict=True)]
        slices = spark.createDataFrame(rows, "first int, cells int, start long, n long")
        df = df.drop("__cells")
    return df


def write_in_cells(df: DataFrame, columns: list[str], key: str, files: int, path: str) -> DataFrame:
    """Store ``df`` in ``files`` files of the grid and read it back; fewer if it has fewer rows."""
    celled = in_cells(df, columns, key, files).repartition(CELL).sortWithinPartitions(CELL, *columns)
    celled.write.partitionBy(CELL).options(**FACT_WRITE_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(f"{', '.join(f'{c} {t}' for c, t in df.dtypes)}, {CELL} int").parquet(path)


def read_shares(stored: DataFrame, columns: list[str]) -> DataFrame:
    """Share of the files that a lookup of one value must open, on average over each column's values.

    A file has to be read if the value lies between its smallest and largest
    one. Both are values themselves, so their places among all distinct values
    tell how many lookups open the file.
    """
    bounds = stored.groupBy(F.col("_metadata.file_path").alias("file")).agg(
        *[f(c).alias(f"{name}_{c}") for c in columns for name, f in (("low", F.min), ("high", F.max))]
    ).checkpoint(eager=True)
    files, shares = bounds.count(), []
    for c in columns:
        values = number_rows(stored.select(c).where(F.col(c).isNotNull()).distinct(), [c], "place", split_ties=False)
        low, high = (values.select(F.col(c).alias(f"{name}_{c}"), F.col("place").alias(name)) for name in ("low", "high"))
        opened = bounds.join(low, f"low_{c}").join(high, f"high_{c}").agg(F.sum(F.col("high") - F.col("low") + 1).alias("opened"))
        shares.append(values.agg(F.count(F.lit(1)).alias("lookup_values")).join(opened).select(
            F.lit(c).alias("lookup_column"), "lookup_values", F.lit(files).cast("long").alias("files"),
            F.when(F.col("lookup_values") > 0, F.col("opened") / F.col("lookup_values") / files).alias("read_share"),
        ))
    return reduce(DataFrame.unionByName, shares)
