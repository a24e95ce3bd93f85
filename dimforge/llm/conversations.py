"""Conversations as streams of turns, each conversation in one piece.

Rows are dealt out by conversation and sorted by turn, so a task holds one
conversation at a time, whatever the number of conversations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Role and text of a turn.
Turn = tuple[str, str]
#: Characters of text whose results are handed to Spark together.
BATCH_CHARS = 4_000_000


def map_conversations(rows: DataFrame, function: Callable[[list[int | None], list[Turn]], dict], schema: str, missing: str = "") -> DataFrame:
    """Call ``function(turn numbers, turns)`` on each conversation; it returns the columns of ``schema``.

    ``rows`` has conv_id, turn, role and text; other columns are ignored.
    Turns go by number, those without one first and equal numbers by role and
    text. A null role or text reads as ``missing``. Rows with a null conv_id
    form one conversation.
    """
    schema = f"conv_id long, {schema}"
    columns = [F.col(c).cast("long").alias(c) for c in ("conv_id", "turn")] + [F.coalesce(F.col(c), F.lit(missing)).alias(c) for c in ("role", "text")]
    ordered = rows.select(*columns).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    arrow_schema = rows.sparkSession.createDataFrame([], schema).toArrow().schema

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, chars = [], 0
        lines = (line for batch in batches for line in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for conv_id, group in groupby(lines, key=lambda line: line[0]):
            numbers, turns = [], []
            for _, number, role, text in group:
                numbers.append(number)
                turns.append((role, text))
                chars += len(text)
            found.append({"conv_id": conv_id, **function(numbers, turns)})
            if chars >= BATCH_CHARS:
                yield pa.RecordBatch.from_pylist(found, schema=arrow_schema)
                found, chars = [], 0
        if found:
            yield pa.RecordBatch.from_pylist(found, schema=arrow_schema)

    return ordered.mapInArrow(each, schema)
