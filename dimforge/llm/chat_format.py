"""Write conversations as training text and find out which characters to learn from.

The template is a black box: a function from turns to text. A conversation is
rendered turn by turn, and each output must begin with the one before, so that
the rest of it is the new turn's span. Two more renderings, in which the new
turn says ``x`` or ``y``, show where its own text lies between the template's
marks. A template that changes what it wrote for earlier turns gives no spans,
as their places would be wrong.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame

from dimforge.llm.conversations import Turn, map_conversations

Template = Callable[[list[Turn]], str]

HEAD, END = "### ", "</turn>\n"
#: Places inside a role or text where a mark of the template could arise.
CONTROL = re.compile(r"\\|(?<=#)#|(?<=<)/(?=turn>)")
#: In roles, also what ends the role.
ROLE_CONTROL = re.compile(r"\\|(?<=#)#|(?<=<)/(?=turn>)|:")
ESCAPED = re.compile(r"\\(.)", re.DOTALL)
WRITTEN_ROLE = re.compile(r"### ((?:[^\\:]|\\.)*): ", re.DOTALL)

FORMAT_SCHEMA = (
    "formatted string, rewritten_turn int, "
    "spans array<struct<role: string, start: long, end: long, text_start: long, text_end: long>>"
)


def _escape(text: str, control: re.Pattern = CONTROL) -> str:
    return control.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    """Undo the escapes of ``marked_turns``."""
    return ESCAPED.sub(r"\1", text) if "\\" in text else text


def marked_turns(turns: list[Turn]) -> str:
    """Template that opens each turn with its role and closes it with a mark.

    A backslash parts all strings inside roles and texts that look like marks,
    so no text can open or close a turn; ``read_turns`` takes it out again.
    """
    parts = []
    for role, text in turns:
        if "\\" in text or "##" in text or "</turn>" in text:
            text = _escape(text)
        parts += [HEAD, _escape(role, ROLE_CONTROL), ": ", text, END]
    return "".join(parts)


def read_turns(formatted: str) -> list[Turn]:
    """The turns that ``marked_turns`` wrote."""
    turns, at = [], 0
    while at < len(formatted):
        role = WRITTEN_ROLE.match(formatted, at)
        end = -1 if role is None else formatted.find(END, role.end())
        if end < 0:
            raise ValueError(f"no whole turn at character {at}")
        turns.append((unescape(role[1]), unescape(formatted[role.end() : end])))
        at = end + len(END)
    return turns


def locate_turns(template: Template, turns: list[Turn]) -> tuple[str, int | None, list[tuple[int, int, int, int]]]:
    """Render ``turns`` and find each turn's span and, within it, that of its text.

    Returns the whole output, the first turn that made the template change
    earlier output (counted from 0, or None), and the spans; none for such a template.
    """
    before, spans = template([]), []
    for i, (role, text) in enumerate(turns):
        output = template(turns[: i + 1])
        if not output.startswith(before):
            return template(turns), i, []
        # What the turn adds when it says x or y: they differ where its text begins.
        x, y = (template([*turns[:i], (role, probe)])[len(before) :] for probe in "xy")
        start = len(commonprefix([x, y]))
        text = (len(before) + start, len(output) - (len(x) - start - 1)) if x != y else (len(output), len(output))
        spans.append((len(before), len(output), *text))
        before = output
    return before, None, spans


def format_conversations(rows: DataFrame, template: Template = marked_turns) -> DataFrame:
    """Render every conversation and locate its turns, for a loss on chosen roles only.

    ``rows`` has conv_id, turn, role and text; other columns are ignored and a
    null role or text counts as empty. Returns per conv_id:

    * formatted: the rendered text;
    * rewritten_turn: the first turn (from 0) after which the template had changed its earlier output, else null;
    * spans: role of each turn, where its output starts and ends, and where its text does, in code points,
      ends exclusive. Empty if the template changes earlier output.

    The template is called three times for each turn, with all turns before
    it, so a conversation costs as the square of its length. An empty table
    gives no rows.
    """

    def render(numbers: list[int | None], turns: list[Turn]) -> dict:
        formatted, rewritten, found = locate_turns(template, turns)
        spans = [{"role": role, "start": a, "end": b, "text_start": c, "text_end": d} for (role, _), (a, b, c, d) in zip(turns, found)]
        return {"formatted": formatted, "rewritten_turn": rewritten, "spans": spans}

    return map_conversations(rows, render, FORMAT_SCHEMA)


def read_conversations(formatted: DataFrame, learned: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """Read back what ``format_conversations`` wrote with ``marked_turns``.

    Returns conv_id, formatted, turns (role and text as they were before
    formatting) and learned: the text under a loss mask that covers the roles
    of ``learned``, as one string.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                masked = (unescape(row["formatted"][s["text_start"] : s["text_end"]]) for s in row["spans"] if s["role"] in learned)
                turns = [{"role": role, "text": text} for role, text in read_turns(row["formatted"])]
                rows.append({"conv_id": row["conv_id"], "formatted": row["formatted"], "turns": turns, "learned": "".join(masked)})
            yield pa.RecordBatch.from_pylist(rows, schema=arrow_schema)

    schema = "conv_id long, formatted string, turns array<struct<role: string, text: string>>, learned string"
    arrow_schema = formatted.sparkSession.createDataFrame([], schema).toArrow().schema
    return formatted.select("conv_id", "formatted", "spans").mapInArrow(read, schema)
