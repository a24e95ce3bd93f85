"""Where and how pending export files depart from the agreed format.

Each file is one row with its whole text. A small scanner follows quotes as
the landing parser does, but keeps the place of every record, so that people
can find the faulty one in the file. Spark spreads the files over the cluster.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.model import EXPORT_FIELDS

#: A field: quoted text with whatever follows its closing quote, or plain text.
FIELD = re.compile(r'"(?:[^"]|"")*"(?!")[^,\n]*|(?!")[^,\n]*')
BYTE_ORDER_MARK = "\ufeff"


def scan_records(text: str) -> Iterator[tuple[int, int, list[str] | None]]:
    """Start, end and raw fields of each record; None instead of fields if a quote stays open.

    Records end before LF or CRLF outside quotes; one with an open quote runs
    to the end of the text, less one final line end.
    """
    at = 1 if text.startswith(BYTE_ORDER_MARK) else 0
    while at < len(text):
        start, fields = at, []
        while True:
            field = FIELD.match(text, at)
            if field is None:
                yield start, len(re.sub(r"\r?\n\Z", "", text)), None
                return
            fields.append(field[0])
            at = field.end()
            if at == len(text) or text[at] == "\n":
                break
            at += 1
        end = at - 1 if at < len(text) and fields[-1].endswith("\r") else at
        if end < at:
            fields[-1] = fields[-1][:-1]
        yield start, end, fields
        at += 1


def first_bad_record(text: str, n_fields: int) -> dict | None:
    """Number, first line and exact text of the first record after the header that can't be landed."""
    for number, (start, end, fields) in enumerate(scan_records(text)):
        if fields is None or (number and len(fields) != n_fields):
            return {"record_no": number, "first_line": text.count("\n", 0, start) + 1, "raw_text": text[start:end]}
    return None


def header_names(text: str) -> list[str]:
    """Column names in the first line of ``text``, without their quotes."""
    line = text.removeprefix(BYTE_ORDER_MARK).partition("\n")[0].removesuffix("\r")
    fields = next(scan_records(line), (0, 0, [""]))[2] or line.split(",")
    return [re.sub(r'\A"((?:[^"]|"")*)"', lambda m: m[1].replace('""', '"'), f) for f in fields]


def quarantined_records(files: DataFrame, rejected: DataFrame) -> DataFrame:
    """The first faulty record of each rejected file, exactly as it stands there.

    ``rejected`` has file_name and reason. A file whose header has an open
    quote gives record number 0.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                row | found
                for row in batch.to_pylist()
                if (found := first_bad_record(row.pop("content") or "", len(EXPORT_FIELDS))) is not None
            ]
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    schema = pa.schema([("file_name", pa.string()), ("reason", pa.string()), ("record_no", pa.int64()), ("first_line", pa.int64()), ("raw_text", pa.string())])
    wanted = files.select("file_name", "content").join(rejected.select("file_name", "reason"), "file_name")
    return wanted.select("file_name", "reason", "content").mapInArrow(scan, "file_name string, reason string, record_no long, first_line long, raw_text string")


def header_mismatches(files: DataFrame) -> DataFrame:
    """Positions at which a file's header departs from the agreed field order.

    Fields load by position, so a moved column would load wrong values without
    any error. ``expected_at`` tells where the expected name stands instead:
    NULL means that it was renamed or is missing. Case and outer spaces don't matter.
    """
    names = F.udf(header_names, "array<string>", useArrow=True)
    headers = files.select("file_name", names("content").alias("names"))
    agreed = F.array(*[F.lit(f) for f in EXPORT_FIELDS])
    plain = F.transform("names", lambda n: F.lower(F.trim(n)))
    places = F.sequence(F.lit(1), F.greatest(F.size("names"), F.lit(len(EXPORT_FIELDS))))
    rows = headers.select("file_name", "names", plain.alias("plain"), F.explode(places).alias("position"))
    rows = rows.select(
        "file_name",
        "position",
        F.get(agreed, F.col("position") - 1).alias("expected_name"),
        F.get("names", F.col("position") - 1).alias("written"),
        F.get("plain", F.col("position") - 1).alias("found"),
        "plain",
    )
    found_name = F.when(F.col("found") != "", F.col("written"))
    differ = ~F.col("expected_name").eqNullSafe(F.nullif("found", F.lit("")))
    at = F.nullif(F.array_position("plain", F.col("expected_name")), F.lit(0)).cast("int")
    return rows.where(differ).select("file_name", "position", "expected_name", found_name.alias("found_name"), at.alias("expected_at"))
