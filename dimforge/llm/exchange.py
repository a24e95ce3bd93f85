"""Compare all documents through packed messages instead of one row per position.

Documents are packed into blocks. Each block asks about the keys of its texts:
one message per bucket of keys, with each distinct key once however often it
occurs. A bucket sees the messages of all blocks and answers each of them, and
the answers return to their blocks. A key that fills a third of the corpus is
therefore one entry per block, and no task holds more than one bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.llm.batches import slices, stored

#: Messages to buckets: bucket number -> arrays.
Messages = dict[int, list[np.ndarray]]


def packed(arrays: list[np.ndarray]) -> bytes:
    """Compress arrays into one value."""
    batch = pa.RecordBatch.from_arrays([pa.array([a.tobytes()], pa.large_binary()) for a in arrays], names=[f"{i}:{a.dtype.str}" for i, a in enumerate(arrays)])
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return zstandard.compress(sink.getvalue(), 1)


def unpacked(data: bytes) -> list[np.ndarray]:
    """The arrays that ``packed`` compressed."""
    table = pa.ipc.open_stream(zstandard.decompress(data)).read_all()
    return [np.frombuffer(c[0].as_buffer(), name.partition(":")[2]) for name, c in zip(table.column_names, table.columns, strict=True)]


def in_blocks(docs: DataFrame, block_bytes: int = 8_000_000) -> DataFrame:
    """Pack doc_id and text into stored blocks of about ``block_bytes``; a null text counts as empty."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, ids, texts, size = TaskContext.get().partitionId() << 32, [], [], 0

        def row() -> pa.RecordBatch:
            text = b"".join(texts)
            data = packed([np.array(ids, np.int64), np.cumsum([len(t) for t in texts], dtype=np.int64), np.frombuffer(text, np.uint8)])
            return pa.RecordBatch.from_arrays([pa.array([number]), pa.array([data], pa.binary())], names=["block", "data"])

        for batch in slices(batches, "text", block_bytes):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist(), strict=True):
                ids.append(doc_id)
                texts.append(text or b"")
                size += len(texts[-1])
                if size >= block_bytes:
                    yield row()
                    number, ids, texts, size = number + 1, [], [], 0
        if ids:
            yield row()

    return stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, "block long, data binary"), "blocks")


def split_by(keys: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each bucket that ``keys`` fall into, the places of its keys, in order."""
    bucket = (keys % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    first = np.flatnonzero(np.diff(bucket[order], prepend=-1))
    for at, places in zip(first, np.split(order, first[1:]), strict=True):
        yield int(bucket[order[at]]), places


def _each_block(function: Callable, schema: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in schema.split(",")]
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            answers = [{a["bucket"]: unpacked(a["data"]) for a in row[name] or []} for name in batch.schema.names[2:]]
            columns = function(row["block"], unpacked(row["data"]), *answers)
            if len(columns[0]):
                yield pa.RecordBatch.from_arrays(columns, names=names)


def map_blocks(blocks: DataFrame, function: Callable, schema: str) -> DataFrame:
    """Call ``function(block, arrays, *answers)`` on each block; it returns the columns of ``schema``."""
    return blocks.mapInArrow(partial(_each_block, function, schema), schema)


def exchange(blocks: DataFrame, ask: Callable[..., Messages], answer: Callable[[list], list], name: str) -> DataFrame:
    """Send each block's messages to the buckets and add their answers to the blocks as column ``name``.

    ``answer`` gets the messages of one bucket and returns as many answers.
    """

    def questions(block: int, arrays: list, *answers: dict) -> list[pa.Array]:
        messages = ask(arrays, *answers)
        return [pa.array(list(messages), pa.int64()), pa.array([block] * len(messages), pa.int64()), pa.array([packed(m) for m in messages.values()], pa.binary())]

    def reply(table: pa.Table) -> pa.Table:
        answers = answer([unpacked(data) for data in table.column("data").to_pylist()])
        return table.set_column(2, "data", pa.array([packed(a) for a in answers], pa.binary()))

    schema = "bucket long, block long, data binary"
    replies = map_blocks(blocks, questions, schema).groupBy("bucket").applyInArrow(reply, schema)
    replies = replies.groupBy("block").agg(F.collect_list(F.struct("bucket", "data")).alias(name))
    return blocks.join(replies, "block", "left")


class Anchors:
    """Marks windows of ``length`` symbols by the least hashed run of ``part`` symbols in them.

    Equal windows are marked at the same place, so only windows whose anchors
    are equal need comparing, and neighbouring windows mostly share theirs.
    """

    def __init__(self, runs: np.ndarray, ends: np.ndarray, length: int, part: int) -> None:
        """``runs``: hash of the ``part`` symbols from each position on; ``ends``: where each document ends."""
        size = self.symbols = len(runs)
        self.docs = len(ends)
        starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
        usable = np.maximum(0, ends - starts - length + 1)
        self.doc = np.repeat(np.arange(len(ends)), usable)
        done = np.cumsum(usable) - usable
        self.window = np.arange(len(self.doc)) + np.repeat(starts - done, usable)
        low = np.uint64((1 << max(1, size.bit_length())) - 1)
        least, reach, width = (runs & ~low) | np.arange(size, dtype=np.uint64), 1, length - part + 1
        while reach < width:
            step = min(reach, width - reach)
            least = np.minimum(least[: len(least) - step], least[step:]) if len(least) > step else least[:0]
            reach += step
        place = (least[self.window] & low).astype(np.int64)
        new = np.flatnonzero((np.diff(place, prepend=-1) != 0) | (np.diff(self.doc, prepend=-1) != 0))
        #: Position, document and key of each anchor, and the anchor of each window.
        self.place, self.owner, self.keys = place[new], self.doc[new], runs[place[new]]
        self.of_window = np.repeat(np.arange(len(new)), np.diff(np.append(new, len(place))))

    @classmethod
    def joined(cls, parts: Iterable[Anchors]) -> Anchors:
        """The anchors of documents in a row, from those of successive parts, each of whole documents."""
        whole, columns, symbols, docs, anchors = cls.__new__(cls), [], 0, 0, 0
        for p in parts:
            # Columns with an entry per window take 32 bits each, as a block is far shorter than 2**31.
            long = [(a + shift).astype(np.int32) for a, shift in ((p.doc, docs), (p.window, symbols), (p.of_window, anchors))]
            columns.append((*long, p.place + symbols, p.owner + docs, p.keys))
            symbols, docs, anchors = symbols + p.symbols, docs + p.docs, anchors + len(p.keys)
        whole.doc, whole.window, whole.of_window, whole.place, whole.owner, whole.keys = (np.concatenate(c) for c in zip(*columns, strict=True))
        whole.symbols, whole.docs = symbols, docs
        return whole

    def ask(self, buckets: int) -> Messages:
        distinct = np.unique(self.keys)
        return {bucket: [distinct[places]] for bucket, places in split_by(distinct, buckets)}

    def repeated(self, answers: dict, buckets: int) -> np.ndarray:
        """Whether each anchor's key also occurs in another document."""
        distinct, inverse = np.unique(self.keys, return_inverse=True)
        found = np.zeros(len(distinct), bool)
        for bucket, places in split_by(distinct, buckets):
            found[places] = np.unpackbits(answers[bucket][0], count=len(places)).astype(bool)
        first, last = np.full(len(distinct), len(self.doc)), np.full(len(distinct), -1)
        np.minimum.at(first, inverse, self.owner)
        np.maximum.at(last, inverse, self.owner)
        return (found | (first < last))[inverse]


def answer_repeated(messages: list) -> list:
    """For each message, which of its keys other messages hold too."""
    keys = np.concatenate([m[0] for m in messages])
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    twice = np.zeros(len(keys), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    return [[np.packbits(part)] for part in np.split(twice, np.cumsum([len(m[0]) for m in messages])[:-1])]
