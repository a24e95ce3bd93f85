"""Dense surrogate keys without a single-partition window.

A global ``row_number()`` moves every row into one task. Instead the rows are
range-partitioned on the ordering columns, each partition numbers its own rows,
and a tiny table of per-partition sizes (one row per partition, so its size is
bounded by the partition count) is broadcast to turn local positions into
global ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_TIE = "__tie"
_PART = "__part"
_POS = "__pos"
_OFF = "__off"


def _sort_columns(order_cols) -> list[Column]:
    cols = []
    for c in order_cols:
        cols.append(c if isinstance(c, Column) else F.col(c).asc_nulls_first())
    return cols


def number_rows(
    df: DataFrame,
    order_cols,
    name: str,
    *,
    start: int | Column = 1,
    partitions: int | None = None,
    split_ties: bool = True,
) -> DataFrame:
    """Add ``name`` numbering the rows ``start, start+1, ...`` in ``order_cols`` order.

    Strings compare by code point, NULLs sort first. Rows that tie on every
    ordering column get consecutive numbers in an arbitrary order; with
    ``split_ties`` a unique tiebreaker lets even one hot key spread over many
    partitions. The partitioned rows are checkpointed before numbering because
    range bounds are sampled and must not change between the size count and
    the numbering.
    """
    spark = df.sparkSession
    sort = _sort_columns(order_cols)
    start_col = start if isinstance(start, Column) else F.lit(start)
    from dimforge.session import partitions_for

    n = partitions or partitions_for(df)
    if split_ties:
        df = df.withColumn(_TIE, F.monotonically_increasing_id())
        sort = sort + [F.col(_TIE)]
    ranged = (
        df.repartitionByRange(n, *sort)
        .sortWithinPartitions(*sort)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(
            _POS,
            F.monotonically_increasing_id()
            - F.shiftleft(F.col(_PART).cast("long"), 33),
        )
    )
    from dimforge.session import checkpoint_root

    checkpoint_root(spark)
    ranged = ranged.checkpoint(eager=True)
    sizes = ranged.groupBy(_PART).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        _PART, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias(_OFF)
    )
    out = ranged.join(F.broadcast(offsets), _PART).withColumn(
        name, (F.col(_OFF) + F.col(_POS) + start_col.cast("long")).cast("long")
    )
    drop = [_PART, _POS, _OFF] + ([_TIE] if split_ties else [])
    return out.drop(*drop)


def max_key(df: DataFrame, key: str) -> int:
    """Largest key value, 0 for an empty table (one scalar to the driver)."""
    value = df.agg(F.max(key)).first()[0]
    return int(value or 0)


def count_before(
    df: DataFrame, value: str, name: str, *, descending: bool = False, nulls_first: bool | None = None
) -> DataFrame:
    """Add ``name`` = number of rows whose ``value`` sorts strictly before this row's.

    Ties share a count, as in ``rank() - 1``. Distinct values are counted with
    a partial aggregation, numbered in value order by :func:`number_rows`-style
    partition offsets, and joined back, so no window spans the whole table.
    NULL sorts first ascending and last descending unless ``nulls_first`` says
    otherwise (NULL first in a descending order means NULL counts as largest).
    """
    if nulls_first is None:
        nulls_first = not descending
    c = F.col(value)
    if descending:
        order = c.desc_nulls_first() if nulls_first else c.desc_nulls_last()
    else:
        order = c.asc_nulls_first() if nulls_first else c.asc_nulls_last()
    from dimforge.session import partitions_for

    weights = df.groupBy(value).agg(F.count(F.lit(1)).alias("__w"))
    spark = df.sparkSession
    n = partitions_for(weights)
    ranged = (
        weights.repartitionByRange(n, order)
        .withColumn(_PART, F.spark_partition_id())
    )
    from dimforge.session import checkpoint_root

    checkpoint_root(spark)
    ranged = ranged.checkpoint(eager=True)
    inside = Window.partitionBy(_PART).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("__local", F.coalesce(F.sum("__w").over(inside), F.lit(0)))
    totals = ranged.groupBy(_PART).agg(F.sum("__w").alias("__t"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(_PART, F.coalesce(F.sum("__t").over(before), F.lit(0)).alias(_OFF))
    ranks = local.join(F.broadcast(offsets), _PART).select(
        F.col(value).alias("__v"), (F.col(_OFF) + F.col("__local")).cast("long").alias(name)
    )
    return df.join(ranks, df[value].eqNullSafe(ranks["__v"]), "left").drop("__v")


def max_keys(tables: dict, keys: dict) -> dict:
    """Largest value of each table's key (0 when empty), all in one job."""
    frames = [
        tables[t].agg(F.max(k).cast("long").alias("m")).select(F.lit(t).alias("t"), "m") for t, k in keys.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return {r["t"]: int(r["m"] or 0) for r in out.collect()}
