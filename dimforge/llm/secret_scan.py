"""Find secrets in documents, also inside encoded or compressed passages.

Each text is a first layer. A worklist takes layers one by one: it searches
them for secrets, unwraps what they hold in URL or Unicode escapes, base64 and
compressed data, and adds each unwrapped text as a further layer, until no new
layer appears. UTF-16 read byte by byte leaves a NUL beside each letter; without
these it is a layer too. Every layer can say which characters of the document a
part of it came from, so all findings are spans of the document itself.
Compressed data is unpacked and searched piece by piece to its end, so its size
does not matter.
"""

from __future__ import annotations

import base64
import bz2
import io
import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: Kind of secret: pattern, the group whose length counts, and its least length.
KINDS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),
}
ORDER = {kind: i for i, kind in enumerate(KINDS)}
#: Texts without any of these hold neither a secret nor an encoded layer.
HINT = r"(?:[ -~]\x00){8}|(?:\x00[ -~]){8}|(?i:password|passwd|secret|token|api_?key)|AKIA|[0-9a-f]{16}|%[0-9A-Fa-f]{2}|\\[ux][0-9A-Fa-f]{2}|(?:[A-Za-z0-9+/_-](?:\r?\n)?){22}"
ESCAPES = re.compile(r"(?:%[0-9A-Fa-f]{2})+|(?:\\u[0-9A-Fa-f]{4})+|(?:\\x[0-9A-Fa-f]{2})+")
#: Base64 may be wrapped into lines.
BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-](?:(?:\r?\n)?[A-Za-z0-9+/_-]){21,}+={0,2}")
IN_BASE64 = re.compile(r"[A-Za-z0-9+/_\r\n-]*")
LINE = re.compile(r"[^\r\n=]+")
#: How gzip, zlib and bzip2 data start.
PACKED = re.compile(rb"\x1f\x8b\x08|x[\x01\x5e\x9c\xda]|BZh[1-9](?:1AY&SY|\x17rE8P\x90)")
WORTH = re.compile(HINT)
#: Letters in UTF-16 of either byte order.
WIDE = re.compile(r"(?:[ -~]\0){8}|(?:\0[ -~]){8}")
#: Bytes unpacked at a time, and the longest unfinished end that is kept for the next piece.
PIECE, LONGEST_END = 1 << 20, 1 << 22
IN_CODE = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-=.%\\\r\n"

Span = tuple[str, int, int]


@dataclass(frozen=True)
class Layer:
    """A text, and the steps that lead from a span of it to the document span it came from."""

    text: str
    outward: tuple[Callable[[int, int], tuple[int, int]], ...] = ()

    def origin(self, start: int, end: int) -> tuple[int, int]:
        for step in reversed(self.outward):
            start, end = step(start, end)
        return start, end


def direct_secrets(text: str) -> list[Span]:
    """Secrets that stand in ``text`` as they are: per kind, leftmost matches that don't overlap."""
    return [
        (kind, *match.span())
        for kind, (pattern, group, least) in KINDS.items()
        for match in pattern.finditer(text)
        if len(match[group]) >= least
    ]


def _unescape(code: str) -> str:
    """Text of a run of escapes; bytes that are no characters don't hide the ones around them."""
    if code[0] == "%":
        return bytes.fromhex(code.replace("%", "")).decode(errors="replace")
    if code[1] == "x":
        return bytes.fromhex(code.replace("\\x", "")).decode(errors="replace")
    return bytes.fromhex(code.replace("\\u", "")).decode("utf-16-be", "replace")


def _joined(text: str, parts: Iterator[tuple[int, int, str]], outward: tuple) -> Layer | None:
    """``text`` with each part (start, end, what stands for it) replaced; None without parts.

    Any character of a replacement came from the whole part.
    """
    pieces, inner, outer, size, at = [], [0], [0], 0, 0
    for start, end, plain in parts:
        pieces += [text[at:start], plain]
        inner += [size + start - at, size + start - at + len(plain)]
        outer += [start, end]
        size, at = inner[-1], end
    if not pieces:
        return None
    inner, outer = np.array(inner), np.array(outer)

    def step(start: int, end: int) -> tuple[int, int]:
        # Even places begin unchanged text, odd ones a replacement.
        first, last = np.searchsorted(inner, [start, end - 1], side="right") - 1
        start = outer[first] + (0 if first % 2 else start - inner[first])
        return int(start), int(outer[last + 1] if last % 2 else outer[last] + end - inner[last])

    return Layer("".join(pieces) + text[at:], (*outward, step))


def _without_escapes(layer: Layer) -> Layer | None:
    """The whole layer with its URL and Unicode escapes replaced; None if there are none."""
    return _joined(layer.text, ((*m.span(), _unescape(m[0])) for m in ESCAPES.finditer(layer.text)), layer.outward)


def _without_nuls(layer: Layer) -> Layer | None:
    """The whole layer without NULs, if it holds letters in UTF-16; else None."""
    if not WIDE.search(layer.text):
        return None
    return _joined(layer.text, ((*m.span(), "") for m in re.finditer("\0+", layer.text)), layer.outward)


def _decoded(code: str) -> bytes:
    """Bytes of base64 without line breaks; an incomplete last byte is left out."""
    code = code.replace("-", "+").replace("_", "/")
    return base64.b64decode(code + "A" * (-len(code) % 4))[: len(code) * 3 // 4]


def _pieces(data: bytes, start: int) -> Iterator[bytes]:
    return (data[at : at + PIECE] for at in range(start, len(data), PIECE))


def _unpacked(pieces: Iterator[bytes], unread: list[int] | None = None) -> Iterator[bytes]:
    """Decompress gzip, zlib or bzip2 data, member after member, up to its end or first damage.

    ``unread`` gets the number of bytes taken from ``pieces`` that belong to no member.
    """
    rest = next(pieces, b"")
    while PACKED.match(rest):
        unpack = bz2.BZ2Decompressor() if rest[:1] == b"B" else zlib.decompressobj(47)
        while not unpack.eof:
            try:
                plain = unpack.decompress(rest, PIECE)
            except (zlib.error, OSError):
                return
            rest = getattr(unpack, "unconsumed_tail", b"")
            if plain:
                yield plain
            elif not rest and not unpack.eof and not (rest := next(pieces, b"")):
                return
        rest = unpack.unused_data
        while len(rest.lstrip(b"\0")) < 10 and (more := next(pieces, b"")):
            rest = rest.lstrip(b"\0") + more
        rest = rest.lstrip(b"\0")
    if unread is not None:
        unread.append(len(rest))


def _long_code(pieces: Iterator[bytes], start: int, shift: int, skip: int) -> Iterator[bytes]:
    """Decode the base64 from character ``start`` of a text on, without its first ``shift`` characters and ``skip`` bytes."""
    code = ""
    for piece in pieces:
        text, start = piece[start:].decode("latin-1"), max(0, start - len(piece))
        own = IN_BASE64.match(text).end()
        code += text[:own].replace("\r", "").replace("\n", "")
        over = own < len(text)
        if len(code) < 8 and not over:
            continue
        code, shift = code[shift:], 0
        whole = len(code) if over else len(code) // 4 * 4
        data, code = _decoded(code[:whole]), code[whole:]
        if data[skip:]:
            yield data[skip:]
        skip = max(0, skip - len(data))
        if over:
            return
    if last := _decoded(code[shift:])[skip:]:
        yield last


def _kinds_within(unpacked: Callable[[], Iterator[bytes]], outer: frozenset[bytes] = frozenset()) -> set[str]:
    """Kinds of secret in unpacked data, which each call of ``unpacked`` reads from its start.

    Each piece is searched together with the unfinished end of the one before.
    ``outer`` holds how the surrounding data starts: data may unpack to itself.
    """
    found: set[str] = set()
    text, at = "", 0
    for number, piece in enumerate(unpacked()):
        if not number and piece not in outer and next(_unpacked(iter([piece])), b""):
            found |= _kinds_within(lambda: _unpacked(unpacked()), outer | {piece})
        text += piece.decode("latin-1")
        found |= {kind for kind, *_ in find_secrets(text)[1]}
        if len(found) == len(KINDS):
            break
        keep = len(text.rstrip(IN_CODE))
        keep = len(text[:keep].rstrip(" \"':="))
        keep = len(text[:keep].rstrip(IN_CODE))
        if len(text) - keep > LONGEST_END:
            # What is compressed in a code this long is read from the start again instead of kept.
            for run in BASE64.finditer(text, keep):
                if run.end() == len(text):
                    code = run[0].replace("\r", "").replace("\n", "")
                    for shift in range(4):
                        data = _decoded(code[shift:])
                        for start in _packed_starts(data):
                            place = (at + run.start(), shift, start)
                            found |= _kinds_within(lambda place=place: _unpacked(_long_code(unpacked(), *place)), outer)
            keep = len(text) - PIECE // 16
        text, at = text[keep:], at + keep
    return found


def _packed_starts(data: bytes) -> Iterator[int]:
    """Where compressed data starts. Two bytes don't prove zlib data, so it must also unpack to something."""
    return (m.start() for m in PACKED.finditer(data) if m[0][:1] != b"x" or next(_unpacked(iter([data[m.start() : m.start() + 4096]])), b""))


def _packed_parts(data: bytes) -> Iterator[tuple[int, int, bool, set[str]]]:
    """Compressed parts of ``data``: start, end, whether they are undamaged, and the kinds of secret within."""
    end = 0
    for start in _packed_starts(data):
        if start >= end:
            kinds = _kinds_within(lambda start=start: _unpacked(_pieces(data, start)))
            file, unread = io.BytesIO(data), []
            file.seek(start)
            for _ in _unpacked(iter(partial(file.read, PIECE), b""), unread):
                pass
            if unread:
                end = file.tell() - unread[0]
            yield start, end if unread else len(data), bool(unread), kinds


def _encoded_parts(layer: Layer) -> Iterator[tuple[Layer, list[Span]]]:
    """What the layer's base64 holds as text, and the secrets in what it holds compressed.

    Other characters may stand directly before the code, so it may start at any
    of four places. A character comes from all of the line that encodes it.
    """
    for match in BASE64.finditer(layer.text):
        a, b = match.span()
        lines = [(a + line.start(), a + line.end()) for line in LINE.finditer(match[0])]
        code = "".join(layer.text[start:end] for start, end in lines)
        line_ends = np.cumsum([end - start for start, end in lines])
        lines[-1] = lines[-1][0], b

        def in_lines(first: int, last: int, lines: list = lines, line_ends: np.ndarray = line_ends) -> tuple[int, int]:
            first, last = np.searchsorted(line_ends, [first, last], side="right")
            return lines[first][0], lines[last][1]

        readings = [_decoded(code[shift:]) for shift in range(4)]
        secrets, packed = [], []
        for shift, data in enumerate(readings):
            for start, end, whole, kinds in _packed_parts(data):
                start, end = shift + start * 4 // 3, shift + (end * 8 - 1) // 6
                secrets += [(kind, *layer.origin(*in_lines(start, end))) for kind in kinds]
                packed += [(start, end)] * whole
        for shift, data in enumerate(readings):
            text = data.decode("latin-1")
            for start, end in packed:  # compressed bytes are no text
                start, end = max(0, (start - shift) * 3 // 4), max(0, (end - shift) * 3 // 4 + 1)
                text = text[:start] + "\0" * len(text[start:end]) + text[end:]
            if WORTH.search(text):
                step = lambda start, end, shift=shift, in_lines=in_lines: in_lines(shift + start * 4 // 3, shift + (end * 8 - 1) // 6)
                yield Layer(text, (*layer.outward, step)), secrets
                secrets = []
        if secrets:
            yield Layer(""), secrets


def find_secrets(text: str) -> tuple[list[Span], list[Span]]:
    """Secrets of one text: those that stand there directly, and all with the ones found in deeper layers.

    Both are sorted by start, then kind. A deeper finding inside a direct one
    of its kind adds nothing and is left out.
    """
    key = lambda span: (span[1], ORDER[span[0]], span[2])
    direct = sorted(direct_secrets(text), key=key)
    if not (ESCAPES.search(text) or BASE64.search(text) or WIDE.search(text)):
        return direct, direct
    found: set[Span] = set()
    work = [Layer(text)]
    seen = {(text, 0)}
    while work:
        layer = work.pop()
        plain = [(inner, []) for inner in (_without_escapes(layer), _without_nuls(layer)) if inner]
        for inner, packed in chain(plain, _encoded_parts(layer)):
            found.update(packed)
            if not inner.text or (mark := (inner.text, inner.origin(0, 1)[0])) in seen:
                continue
            seen.add(mark)
            work.append(inner)
            found |= {(kind, *inner.origin(a, b)) for kind, a, b in direct_secrets(inner.text)}
    more = {s for s in found if not any(d[0] == s[0] and d[1] <= s[1] and s[2] <= d[2] for d in direct)}
    return direct, sorted([*direct, *more], key=key)


def redact(text: str, spans: list[Span], mask: str = "[secret]") -> str:
    """Replace every span by ``mask``; spans that overlap or touch share one."""
    pieces, at = [], 0
    for _, start, end in spans:
        if start > at or not pieces:
            pieces += [text[at:start], mask]
        at = max(at, end)
    return "".join(pieces) + text[at:]


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Add ``direct`` and ``spans`` (arrays of kind, start, end) and ``redacted`` to each document.

    Positions are code points, the end exclusive. A null text has no secrets
    and stays null in ``redacted``. Each row is handled by itself, so repeated
    rows and empty texts need no special care. A text takes a few times its size in
    memory, and each line of codes or escapes in it some bytes more. Existing columns
    of these names are replaced.
    """
    docs = docs.drop("direct", "spans", "redacted")
    span = "array<struct<kind: string, start: int, end: int>>"
    schema = docs.sparkSession.createDataFrame([], f"direct {span}, spans {span}, redacted string").schema
    out = type(docs.schema)([*docs.schema.fields, *schema.fields])
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            direct: list = [[]] * len(texts)
            spans, clean = list(direct), {}
            for i in np.flatnonzero(pc.fill_null(pc.match_substring_regex(texts, HINT), False).to_numpy(zero_copy_only=False)):
                text = texts[i].as_py()
                one, every = find_secrets(text)
                if every:
                    as_rows = lambda found: [dict(zip(("kind", "start", "end"), s, strict=True)) for s in found]
                    direct[i], spans[i], clean[i] = as_rows(one), as_rows(every), redact(text, every)
            if clean:
                mask = np.zeros(len(texts), bool)
                mask[list(clean)] = True
                texts = pc.replace_with_mask(texts, pa.array(mask), pa.array([clean[i] for i in sorted(clean)], texts.type))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(direct, kind), pa.array(spans, kind), texts], names=out.names)

    return docs.mapInArrow(scan, out)
