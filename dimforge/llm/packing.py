"""Pack documents into training sequences of a fixed length by best fit.

Documents are tokenized, and those longer than a sequence are cut into pieces.
Pieces are placed longest first, each into the open sequence with the least
room that still holds it. Pieces of one length are interchangeable, and so are
sequences with equal room left. Placement therefore needs only the number of
pieces of each length, a table of at most ``capacity`` rows however large the
corpus is. It yields instructions such as "pieces 300 to 899 of length 70 go to
sequences 5000 to 5599, at offset 4026", which the executors apply to all
pieces in parallel.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimforge.llm.batches import slices, stored
from dimforge.llm.tokens import word_encoder


class RoomTree:
    """Segment tree over amounts of room, 0 to ``capacity``; finds the least one in use that is large enough."""

    def __init__(self, capacity: int) -> None:
        self.leaves = 1 << capacity.bit_length()
        self.used = [0] * (2 * self.leaves)

    def add(self, room: int, count: int) -> None:
        node = room + self.leaves
        while node:
            self.used[node] += count
            node //= 2

    def least(self, size: int) -> int | None:
        """The least room in use of at least ``size``."""
        node = size + self.leaves
        if self.used[node]:
            return size
        while node > 1 and (node % 2 or not self.used[node + 1]):
            node //= 2
        if node <= 1:
            return None
        node += 1
        while node < self.leaves:
            node = 2 * node if self.used[2 * node] else 2 * node + 1
        return node - self.leaves


def best_fit(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Place ``counts[length]`` pieces of each length, longest first.

    Returns rows (length, first piece, first sequence, offset), sorted: from
    that piece on, pieces of this length go one each to the sequences from the
    first one on, until the next row of the same length takes over.
    """
    tree, groups, opened, rows = RoomTree(capacity), {}, 0, []
    for length in sorted(counts, reverse=True):
        placed = 0
        while placed < counts[length]:
            left = counts[length] - placed
            room = tree.least(length)
            if room is None:
                room, first, size = capacity, opened, left
            else:
                first, size = groups[room].pop()
                tree.add(room, -size)
            # A sequence that took a piece is now the tightest, so it takes all it can before the next one.
            each = min(room // length, left)
            used = min(size, left // each)
            rows += [(length, placed + i * used, first, capacity - room + i * length) for i in range(each)]
            rest = [(room - each * length, first, used)]
            if first == opened:
                opened += used
            elif used < size:
                rest.append((room, first + used, size - used))
            for free, start, number in rest:
                groups.setdefault(free, []).append((start, number))
                tree.add(free, number)
            placed += each * used
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int) -> DataFrame:
    """Tokenize every text and describe its pieces of at most ``capacity`` ids.

    ``task`` and ``rank`` number the pieces of one length within a task.
    """
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, rank long"

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, task = np.zeros(capacity + 1, np.int64), TaskContext.get().partitionId()
        for batch in slices(batches, "text", 12_000_000):
            ids, ends = word_encoder(tokenizer).encode(batch.column("text"))
            sizes = np.diff(ends, prepend=0)
            cuts = -(-sizes // capacity)
            piece = np.arange(cuts.sum()) - np.repeat(np.cumsum(cuts) - cuts, cuts)
            start = piece * capacity
            length = np.minimum(np.repeat(sizes, cuts) - start, capacity)
            begin = np.repeat(ends - sizes, cuts) + start
            order = np.argsort(length, kind="stable")
            first = np.flatnonzero(np.diff(length[order], prepend=-1))
            runs = np.diff(np.append(first, len(order)))
            rank = np.empty(len(order), np.int64)
            rank[order] = np.arange(len(order)) - np.repeat(first, runs) + seen[length[order]]
            seen += np.bincount(length, minlength=capacity + 1)
            data = memoryview(ids.astype("<u4")).cast("B")
            crc = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(begin.tolist(), (begin + length).tolist(), strict=True)]
            ids_of = batch.column("doc_id").take(pa.array(np.repeat(np.arange(len(cuts)), cuts)))
            yield pa.RecordBatch.from_arrays(
                [ids_of, pa.array(piece, pa.int32()), pa.array(start), pa.array(length), pa.array(crc, pa.int64()), pa.array(np.full(len(rank), task), pa.int32()), pa.array(rank)],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "task", "rank"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, schema)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096) -> DataFrame:
    """Assign every piece of every document a sequence and an offset in it.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset. A
    null text counts as empty: one end id. Repeated rows are packed as often as
    they occur. An empty table gives an empty result.
    """
    pieces = stored(token_pieces(docs, tokenizer, capacity), "pieces")
    per_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    counts = {row["length"]: row["n"] for row in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = best_fit(counts, capacity)
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    earlier = per_task.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    numbered = pieces.join(earlier, ["length", "task"]).withColumn("rank", F.col("rank") + F.col("earlier"))
    fields = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = 1 << 50  # above any number of pieces
        keys = plan[:, 0] * span + plan[:, 1]
        for batch in batches:
            length, rank = (batch.column(name).to_numpy() for name in ("length", "rank"))
            row = plan[np.searchsorted(keys, length * span + rank, side="right") - 1]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in fields[:5]), pa.array(row[:, 2] + rank - row[:, 1]), pa.array(row[:, 3])], names=fields
            )

    return numbered.mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
