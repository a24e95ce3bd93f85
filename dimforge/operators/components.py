"""Connected components of a graph, in rounds that shorten every path.

Each round hangs all larger neighbours of a value on its smallest neighbour,
and then all smaller ones too. Paths shrink to a fraction of their length in a
round, so a chain needs about as many rounds as the logarithm of its length.
Minima are aggregated before they are joined back, so a value with very many
neighbours never gathers them in one task. Every round is checkpointed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def component_labels(edges: DataFrame) -> DataFrame:
    """Label every value of ``edges`` (a, b) with the smallest value it is connected to.

    Returns (id, component); values that occur in no edge between two different
    values are left out.
    """
    edges = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct().checkpoint()
    before = None
    while True:
        size = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if size == before or not size[0]:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(edges.select("v", "v")).distinct()
        before = size
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        edges = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        joined = edges.join(least, "u")
        edges = joined.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v")).union(joined.select("u", "m")).distinct().checkpoint()


def connected_components(links: DataFrame, member: str = "member", key: str = "key") -> DataFrame:
    """Label each member with the smallest member it is connected to through shared keys.

    ``links`` has one row per (member, key); a member without keys may appear
    with a NULL key and forms its own component. Returns (member, component).
    """
    links = links.select(F.col(member).alias("m"), F.col(key).alias("k")).distinct()
    first = links.where("k IS NOT NULL").groupBy("k").agg(F.min("m").alias("a"))
    labels = component_labels(links.join(first, "k").select("a", F.col("m").alias("b")))
    members = links.select("m").distinct().join(labels, F.col("m") == F.col("id"), "left")
    return members.select(F.col("m").alias(member), F.coalesce("component", "m").alias("component"))
