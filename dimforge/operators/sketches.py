"""Small-memory summaries: a weighted heavy-hitters sketch.

The Misra-Gries summary keeps at most ``k`` counters; every estimate is an
undercount by at most ``T / (k + 1)`` of the total weight ``T``. Summaries of
separate partitions merge by adding counters and subtracting the
``(k+1)``-th largest (Agarwal et al., "Mergeable summaries", 2012), so each
partition is summarised where it lies and only ``k`` rows per partition are
shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _summarise(k: int):
    """Per-partition summariser; self-contained so tasks need no package import."""

    def run(batches):
        import heapq

        import pandas as pd

        def reduce_(counts: dict) -> dict:
            # Keep the k largest counters, lowered by the (k+1)-th largest.
            if len(counts) <= k:
                return counts
            top = heapq.nlargest(k + 1, counts.items(), key=lambda kv: kv[1])
            cut = top[-1][1]
            return {item: c - cut for item, c in top[:-1] if c - cut > 0}

        counts: dict = {}
        for pdf in batches:
            grouped = pdf.groupby("item", sort=False)["weight"].sum()
            for item, w in grouped.items():
                counts[item] = counts.get(item, 0) + float(w)
            if len(counts) > 2 * k:
                counts = reduce_(counts)
        counts = reduce_(counts)
        if counts:
            yield pd.DataFrame({
                "item": pd.Series(list(counts.keys()), dtype=object),
                "weight": pd.Series(list(counts.values()), dtype="float64"),
            })

    return run


def heavy_hitters(df: DataFrame, item: str, weight: str, *, k: int = 2000, top: int = 20) -> DataFrame:
    """Estimated heaviest ``top`` items by summed ``weight`` (rows with NULLs are skipped).

    Each estimate is within ``T / (k + 1)`` below the exact sum.
    """
    rows = df.select(F.col(item).alias("item"), F.col(weight).cast("double").alias("weight")).dropna()
    partial = rows.mapInPandas(_summarise(k), "item string, weight double")
    # Merge: add the per-partition counters, then lower by the (k+1)-th largest sum.
    merged = partial.groupBy("item").agg(F.sum("weight").alias("weight"))
    ranked = merged.orderBy(F.col("weight").desc(), F.col("item")).limit(k + 1).collect()
    cut = ranked[k]["weight"] if len(ranked) > k else 0.0
    best = [(r["item"], r["weight"] - cut) for r in ranked[:k] if r["weight"] - cut > 0][:top]
    return df.sparkSession.createDataFrame(best, "item string, estimate double")
