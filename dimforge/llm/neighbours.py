"""Nearest neighbours by largest inner product, with collision-counting hashing.

Every vector is projected on a number of perpendicular lines in random
directions, and the vectors are sorted along each line. For a query, a window
around its own projection is opened on all lines at once. The vectors that fall
into the windows of the most lines are candidates, and only they are compared
exactly. Where too few vectors collide often enough, all windows are widened,
as if the lines were cut into larger buckets.

Inner products become distances by one more component, which gives all vectors
of a block the same length; queries are scaled to it. Blocks hold vectors of
similar length, so this component stays small and directions decide.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


class CollisionIndex:
    """Sorted projections of one block of vectors."""

    def __init__(self, vectors: np.ndarray, seed: int) -> None:
        lines = vectors.shape[1] + 1
        squares = (vectors**2).sum(axis=1)
        self.longest = np.sqrt(squares.max())
        rest = np.sqrt(np.maximum(0, squares.max() - squares))
        directions = np.random.default_rng(seed).standard_normal((vectors.shape[1] + 1, lines))
        self.lines = np.linalg.qr(directions)[0]
        places = np.column_stack([vectors, rest]) @ self.lines
        self.order = np.argsort(places, axis=0).T.copy()
        self.sorted = np.take_along_axis(places.T, self.order, axis=1)
        self.spread = places.std() or 1.0

    def candidates(self, query: np.ndarray, wanted: int, width: float = 1.5, least: float = 0.5) -> np.ndarray:
        """At least ``wanted`` vectors (all, if fewer exist): those that collide with the query most often.

        Each of them collides on a share of at least ``least`` of the lines;
        ``width`` is half the first window in standard deviations.
        """
        lines, total = self.order.shape
        centre, half = query * (self.longest / np.linalg.norm(query)) @ self.lines[:-1], width * self.spread
        while wanted < total:
            # Most vectors lie in the windows, so those outside are counted.
            ends = zip(self.sorted, self.order, centre, strict=True)
            outside = [part for s, o, c in ends for part in (o[: s.searchsorted(c - half)], o[s.searchsorted(c + half, side="right") :])]
            misses = np.bincount(np.concatenate(outside), minlength=total)
            most = np.partition(misses, wanted - 1)[wanted - 1]
            if most <= (1 - least) * lines:
                return np.flatnonzero(misses <= most)
            half *= 1.5
        return np.arange(total)


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 20, *, share: float = 0.04, least_verified: int = 1000,
    block_rows: int = 32_768, query_rows: int = 512, seed: int = 7,
) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, itself excepted.

    Both tables have vec_id and embedding (array of numbers). Vectors that are
    null, all zero, or hold a null or non-finite component take no part, nor do
    those whose length differs from that of most others. Returns query_id, rank
    (from 1), vec_id and score, computed in double precision; equal scores go by
    vec_id. At least ``share`` of each block's vectors, and ``least_verified`` of
    them, are verified per query.
    Blocks of vectors meet blocks of queries; neither is ever held whole.
    """
    usable = "embedding IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    clean = lambda df: df.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(usable)
    vectors, queries = clean(vectors), clean(queries)
    norm = F.expr("sqrt(aggregate(embedding, 0D, (a, x) -> a + x * x))")
    # Lengths of one band differ by a quarter at most; vectors of length 1 lie in the middle of theirs.
    band = F.round(F.least(F.greatest(F.log(norm) / F.log(F.lit(1.25)), F.lit(-1e4)), F.lit(1e4))).cast("int")
    counts = vectors.groupBy(F.size("embedding").alias("size"), band.alias("band")).agg(F.count("*").alias("n")).collect()
    result = "query_id long, vec_id long, score double"
    if not counts:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    totals: dict[int, int] = {}
    for row in counts:
        totals[row["size"]] = totals.get(row["size"], 0) + row["n"]
    size = min(totals, key=lambda s: (-totals[s], s))
    blocks, of_band = 0, []
    for row in counts:
        if row["size"] == size:
            number = -(-row["n"] // block_rows)
            of_band += [F.lit(row["band"]), F.struct(F.lit(blocks).alias("first"), F.lit(number).alias("number"))]
            blocks += number
    groups = max(1, -(-queries.count() // query_rows))
    deal = lambda number: F.expr(f"pmod(xxhash64(vec_id), {number})")
    every = lambda number: F.explode(F.expr(f"sequence(0L, {number - 1}L)"))
    vectors, queries = (df.where(F.size("embedding") == size) for df in (vectors, queries))
    own = F.create_map(*of_band)[band]
    left = vectors.withColumn("block", own["first"] + F.pmod(F.xxhash64("vec_id"), own["number"])).withColumn("part", every(groups))
    right = queries.withColumn("part", deal(groups)).withColumn("block", every(blocks))

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        column = table.column("embedding").combine_chunks()
        return table.column("vec_id").to_numpy(), column.flatten().to_numpy().reshape(-1, size)

    def search(own: pa.Table, asked: pa.Table) -> pa.Table:
        rows: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] * 2 + [np.zeros(0)]]
        if own.num_rows and asked.num_rows:
            (ids, data), (query_ids, points) = matrix(own), matrix(asked)
            index = CollisionIndex(data, seed)
            for query_id, point in zip(query_ids, points, strict=True):
                found = index.candidates(point, max(int(share * len(ids)), least_verified) + k + 1)
                found = found[ids[found] != query_id]
                score = np.einsum("ij,j->i", data[found], point)
                best = np.lexsort((ids[found], -score))[:k]
                rows.append([np.full(len(best), query_id), ids[found][best], score[best]])
        return pa.table([np.concatenate(c) for c in zip(*rows, strict=True)], names=["query_id", "vec_id", "score"])

    found = left.groupBy("part", "block").cogroup(right.groupBy("part", "block")).applyInArrow(search, result)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
