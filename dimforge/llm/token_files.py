"""Write a corpus as compressed token files in doc_id order, and read them back.

A file holds frames, one after the other, each with the ids of whole documents
as the range coder packs them. The index has one row per frame: where it lies,
which documents it holds and how many ids each of them has.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimforge.llm.batches import slices, stored
from dimforge.llm.range_coder import decode, encode
from dimforge.llm.tokens import word_encoder
from dimforge.session import scratch_path

INDEX = "file string, offset long, length long, n_ids long, doc_ids array<long>, sizes array<long>"


def write_token_files(docs: DataFrame, tokenizer: str, folder: str | None = None, *, frame_bytes: int = 16_000_000) -> DataFrame:
    """Encode all texts and write them in ascending doc_id order; returns the index.

    Each document ends with the end id, also a null or empty one. Files go to
    ``folder``, by default a new one among the shared ones. Rows with the same
    doc_id stay side by side.
    """
    folder = folder or scratch_path(docs.sparkSession, "tokens")
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, out, at = TaskContext.get(), None, 0
        # Every attempt has a file of its own, so the index always fits the file it names.
        file = f"{folder}/{task.partitionId():06d}-{task.taskAttemptId()}.tokens"
        for batch in slices(batches, "text", frame_bytes):
            if out is None:
                files, path = FileSystem.from_uri(file)
                files.create_dir(path.rpartition("/")[0], recursive=True)
                out = files.open_output_stream(path, compression=None)
            ids, ends = word_encoder(tokenizer).encode(batch.column("text"))
            frame = encode(ids)
            out.write(frame)
            yield pa.RecordBatch.from_pylist([{
                "file": file, "offset": at, "length": len(frame), "n_ids": len(ids),
                "doc_ids": batch.column("doc_id").to_pylist(), "sizes": np.diff(ends, prepend=0).tolist(),
            }])
            at += len(frame)
        if out is not None:
            out.close()

    return stored(ordered.mapInArrow(write, INDEX), "token-index")


def with_starts(index: DataFrame) -> DataFrame:
    """Add ``first``, the number of ids in all frames before each one.

    Only one row per file, not per frame or document, is summed in one place.
    """
    before = Window.orderBy("low", "file").rowsBetween(Window.unboundedPreceding, -1)
    files = index.groupBy("file").agg(F.min(F.col("doc_ids")[0]).alias("low"), F.sum("n_ids").alias("n"))
    files = files.select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    within = Window.partitionBy("file").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    return index.withColumn("within", F.coalesce(F.sum("n_ids").over(within), F.lit(0))).join(files, "file").withColumn("first", F.expr("earlier + within")).drop("earlier", "within")


def read_token_files(index: DataFrame, *, with_ids: bool = True) -> DataFrame:
    """Read the frames of an index that has ``first``; one row per document.

    Returns doc_id, start (ids of all documents before it), n_tokens, ids_crc32
    (of its ids as little-endian unsigned 32-bit integers) and, if wanted, ids.
    """
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                files, path = FileSystem.from_uri(row["file"])
                with files.open_input_file(path) as source:
                    ids = decode(source.read_at(row["length"], row["offset"]))
                sizes = np.array(row["sizes"], np.int64)
                starts = np.cumsum(sizes) - sizes
                data = memoryview(ids.astype("<u4")).cast("B")
                sums = [zlib.crc32(data[4 * a : 4 * (a + n)]) for a, n in zip(starts.tolist(), sizes.tolist(), strict=True)]
                columns = [pa.array(row["doc_ids"], pa.int64()), pa.array(row["first"] + starts), pa.array(sizes), pa.array(sums, pa.int64())]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(np.append(starts, len(ids)), pa.int32()), pa.array(ids.astype(np.int64))))
                yield pa.RecordBatch.from_arrays(columns, names=[f.split()[0] for f in schema.split(", ")])

    frames = index.select("file", "offset", "length", "doc_ids", "sizes", "first")
    # A frame is much work in a short row, so each gets about one task.
    return frames.repartition(max(1, frames.count()), "file", "offset").mapInArrow(read, schema)
