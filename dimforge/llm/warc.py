"""Write pages to WARC archives and read selected records back by byte range.

Writing yields an index first of all: one row per record with its archive,
offset, length, URL and digest. Readers select records there, and only the byte
ranges of those are read. Ranges that lie close together in one archive are
fetched with a single read.

Each record is a gzip member of its own. A page whose payload equals that of an
earlier page becomes a revisit record, which names the earlier one and carries
no payload.
"""

from __future__ import annotations

import gzip
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.llm.batches import stored
from dimforge.session import scratch_path

INDEX = "page_id long, url string, record_type string, digest string, archive string, offset long, length long"
RECORD = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"
RECORD_ID = "<urn:page:{}>"
#: Selected records at most this far apart are fetched together, up to a read of MAX_READ bytes.
MAX_GAP, MAX_READ = 64 << 10, 8 << 20
#: Bytes of an archive that one task reads.
SECTION = 16 << 20


def _columns(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(",")]


def record_bytes(page_id: int, url: str | None, payload: bytes, digest: str, first: int | None, date: str) -> bytes:
    """One compressed WARC record; ``first`` is the page that already holds this payload, if any."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if first is not None else http + payload
    fields = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": RECORD_ID.format(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else re.sub(r"\s", "%20", url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Refers-To": None if first is None else RECORD_ID.format(first),
        "WARC-Profile": None if first is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return gzip.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n", 1, mtime=0)


def parse_record(data: bytes) -> tuple:
    """The fields of RECORD from one compressed record; a revisit has no payload but tells its size."""
    head, _, rest = zlib.decompress(data, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(fields[name].rstrip(">").rpartition(":")[2]) if name in fields else None
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    is_response = fields["WARC-Type"] == "response"
    return (number("WARC-Record-ID"), fields.get("WARC-Target-URI"), fields["WARC-Type"], number("WARC-Refers-To"), fields["WARC-Payload-Digest"].partition(":")[2], size, payload if is_response else None)


def write_archives(pages: DataFrame, folder: str | None = None, *, least_bytes: int = 100, date: str | None = None) -> DataFrame:
    """Write one record per page below ``folder`` (a new shared one by default) and return the index.

    ``pages`` has page_id, url and html; further columns are ignored. A null
    html is an empty payload. Of equal payloads of at least ``least_bytes``
    bytes, the one with the smallest page_id is written in full.
    """
    folder = folder or scratch_path(pages.sparkSession, "warc")
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    # Page ids and digests alone are grouped, and only repeated digests are joined back.
    firsts = pages.where(F.length("payload") >= least_bytes).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    pages = pages.join(firsts.drop("n"), "digest", "left").withColumn("first", F.expr("nullif(first, page_id)"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, out, at = TaskContext.get(), None, 0
        # Every attempt has a file of its own, so the index always fits the file it names.
        archive = f"{folder}/{task.partitionId():06d}-{task.taskAttemptId()}.warc.gz"
        for batch in batches:
            if out is None:
                files, path = FileSystem.from_uri(archive)
                files.create_dir(path.rpartition("/")[0], recursive=True)
                out = files.open_output_stream(path, compression=None)
            rows = []
            for row in batch.to_pylist():
                data = record_bytes(row["page_id"], row["url"], row["payload"], row["digest"], row["first"], date)
                out.write(data)
                rows.append((row["page_id"], row["url"], "response" if row["first"] is None else "revisit", row["digest"], archive, at, len(data)))
                at += len(data)
            if rows:
                types = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=_columns(INDEX))
        if out is not None:
            out.close()

    return stored(pages.mapInArrow(write, INDEX), "warc-index")


def read_records(selected: DataFrame) -> DataFrame:
    """Read the records of the selected index rows; the columns are those of RECORD."""
    # Sections keep the work on one very large archive divisible. Index rows are short, so Spark
    # would take them for little work: the number of tasks follows from the bytes they stand for.
    total = selected.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
    places = selected.select("archive", "offset", "length", F.expr(f"offset div {SECTION}").alias("section"))
    by_place = places.repartition(1 + 2 * total // SECTION, "archive", "section").sortWithinPartitions("archive", "offset")

    def fetch(archive: str, ranges: list[tuple[int, int]]) -> list[tuple]:
        files, path = FileSystem.from_uri(archive)
        with files.open_input_file(path) as source:
            start = ranges[0][0]
            data = source.read_at(ranges[-1][0] + ranges[-1][1] - start, start)
        return [parse_record(data[offset - start : offset - start + length]) for offset, length in ranges]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
        pack = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=_columns(RECORD))
        archive, ranges = None, []
        for batch in batches:
            for row in batch.to_pylist():
                at = row["offset"]
                if ranges and (row["archive"] != archive or at > sum(ranges[-1]) + MAX_GAP or at + row["length"] > ranges[0][0] + MAX_READ):
                    yield pack(fetch(archive, ranges))
                    ranges = []
                archive = row["archive"]
                ranges.append((at, row["length"]))
        if ranges:
            yield pack(fetch(archive, ranges))

    return by_place.mapInArrow(read, RECORD)
