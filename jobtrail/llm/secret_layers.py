"""Finds secrets in texts and in what is encoded inside them.

A worklist starts with the text itself. Each layer is scanned for secrets. Then its URL and
Unicode escapes, base64 runs and compressed data are unwrapped into further layers,
until nothing new appears. A layer seen before at the same place is not entered again, so cycles
end, while copies of an encoded secret are all found. Every
finding is mapped back to the characters of the original text that it came from.
"""

from __future__ import annotations

import binascii
import hashlib
import re
import zlib
from array import array
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

#: Kinds of secrets, in the order in which findings with equal starts are listed.
KINDS = ("assign", "access", "hex")

#: Compressed data is unpacked in pieces of at most this many bytes, to bound memory.
PIECE = 1 << 20

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_LEAST_VALUE, _LEAST_ACCESS = 6, 20

_ESCAPE = re.compile(r"%[0-9A-Fa-f]{2}|\\u[0-9A-Fa-f]{4}|\\u\{[0-9A-Fa-f]{1,6}\}|\\x[0-9A-Fa-f]{2}")
_ESCAPE_START = re.compile(r"[%\\]")
_BRACED = re.compile(r"\\u\{([0-9A-Fa-f]{1,6})\}\Z")
_HEX_DIGITS = frozenset("0123456789abcdefABCDEF")
_LONGEST_ESCAPE = 10
_LINE_END = re.compile(r"[\x20\t]*(?:\r?\n|(?:\\r)?\\n)[\x20\t]*")
#: A long run, or runs on lines that follow one another.
_BASE64 = re.compile(
    r"(?<![A])(?:[A]{16,}+(?:END[A]++)*+|[A]++(?:END[A]++)++)(?:(?:END)?=){0,2}"
    .replace("[A]", "[A-Za-z0-9+/_-]").replace("END", _LINE_END.pattern)
)
_LEAST_BASE64 = 16
#: Stretches of decoded bytes that can hold a secret, encoded or not: no secret goes on across other bytes.
_PLAIN = re.compile(rb"[\t\n\r\x20-\x7e]{12,}")
#: All up to the last place that no secret goes on across, encoded or not.
_SETTLED = re.compile(rb"""(?s:.*)(?:[^A-Za-z0-9+/_.=:'"%\\{}\s-]|(?<!\\)[g-zG-Z]\x20(?=[A-Za-z0-9]))""")
_PACKED = re.compile(rb"\x1f\x8b\x08|\x78[\x01\x5e\x9c\xda]")

_FINDINGS = ArrayType(StructType().add("kind", "string").add("start", "integer").add("end", "integer").add("depth", "integer"))


@dataclass
class Layer:
    """Some text, and where in the original each of its characters comes from.

    Without ``starts`` and ``ends`` the text is the original itself, or all of it comes from
    ``whole``. ``levels`` counts the escapes around each character, if there are any.
    """

    text: str
    depth: int = 0
    starts: Sequence[int] | None = None
    ends: Sequence[int] | None = None
    whole: tuple[int, int] | None = None
    levels: Sequence[int] | None = None

    def source(self, start: int, end: int) -> tuple[int, int]:
        """The original characters behind a span, which must not be empty."""
        if self.starts is None:
            return self.whole or (start, end)
        return self.starts[start], self.ends[end - 1]

    def depth_of(self, start: int, end: int) -> int:
        """The number of encodings around a span."""
        return self.depth + (max(self.levels[start:end]) if self.levels else 0)


def base_findings(text: str) -> Iterator[tuple[str, int, int]]:
    """(kind, start, end) of all secrets in plain sight; those of one kind don't overlap."""
    for match in _ASSIGN.finditer(text):
        if match.end(2) - match.start(2) >= _LEAST_VALUE:
            yield "assign", match.start(), match.end()
    if "AKIA" in text:
        for match in _ACCESS.finditer(text):
            if match.end() - match.start() >= _LEAST_ACCESS:
                yield "access", match.start(), match.end()
    for match in _HEX.finditer(text):
        yield "hex", match.start(), match.end()


def _escape_end(chars: list[str]) -> tuple[int, int] | None:
    """Length and code of the escape that ends with the last character, if one does."""
    if chars[-1] in _HEX_DIGITS:
        for mark, digits in (("%", 2), ("\\x", 2), ("\\u", 4)):
            length = len(mark) + digits
            if len(chars) >= length and chars[-length] == mark[0] and chars[-digits - 1] == mark[-1]:
                code = chars[-digits:]
                if _HEX_DIGITS.issuperset(code):
                    return length, int("".join(code), 16)
    elif chars[-1] == "}" and (match := _BRACED.search("".join(chars[-_LONGEST_ESCAPE:]))):
        return len(match[0]), int(match[1], 16)
    return None


def _unescaped(layer: Layer) -> Layer | None:
    """The layer with all URL and Unicode escapes decoded, however deeply nested, if it has any.

    A decoded character at once takes part in the escapes around it, so one pass is enough and
    takes time in proportion to the text. Secrets are ASCII, so other characters need not be right.
    """
    text = layer.text
    if not _ESCAPE.search(text):
        return None
    chars: list[str] = []
    starts, ends, levels = array("q"), array("q"), array("q")
    k, opened = 0, -_LONGEST_ESCAPE
    while k < len(text):
        if len(chars) - opened >= _LONGEST_ESCAPE:  # no escape is open: copy all up to the next
            found = _ESCAPE_START.search(text, k)
            stop = found.start() if found else len(text)
            chars.extend(text[k:stop])
            starts.extend(range(k, stop))
            ends.extend(range(k + 1, stop + 1))
            levels.extend([0] * (stop - k))
            if stop == len(text):
                break
            k = stop
        char, start, end, level = text[k], k, k + 1, 0
        k += 1
        while True:
            if char in "%\\":
                opened = len(chars)
            chars.append(char)
            starts.append(start)
            ends.append(end)
            levels.append(level)
            if not (found := _escape_end(chars)):
                break
            length, code = found
            start, level = starts[-length], max(levels[-length:]) + 1
            char = chr(code) if code < 0x80 else "\ufffd"
            for part in (chars, starts, ends, levels):
                del part[-length:]
            recent = range(len(chars) - 1, max(len(chars) - _LONGEST_ESCAPE, -1), -1)
            opened = next((n for n in recent if chars[n] in "%\\"), len(chars) - _LONGEST_ESCAPE)
    if layer.starts is not None:
        starts, ends = array("q", map(layer.starts.__getitem__, starts)), array("q", (layer.ends[end - 1] for end in ends))
    return Layer("".join(chars), layer.depth, None if layer.whole else starts, None if layer.whole else ends, layer.whole, levels)


def _inflated(source: Callable[[], Iterable[bytes]]) -> Iterator[tuple[bytes, int]]:
    """What gzip or zlib data holds, in pieces, each with the number of bytes read so far.

    Members that follow one another are read as one. Damaged data ends at the damage, and other
    data holds nothing.
    """
    stream, fresh, used = zlib.decompressobj(47), True, 0
    for data in source():
        used += len(data)
        more = True
        while data or more:
            if stream.eof:
                stream, fresh = zlib.decompressobj(47), True
            if fresh and not (data := data.lstrip(b"\0")):
                break
            if fresh and len(data) > 2 and not _PACKED.match(data):
                return
            try:
                plain = stream.decompress(data, PIECE)
            except zlib.error:
                return
            fresh, more = False, len(plain) == PIECE
            data = stream.unused_data if stream.eof else stream.unconsumed_tail
            if plain or stream.eof:
                yield plain, used - len(data)


def _contents(source: Callable[[], Iterable[bytes]]) -> Iterator[Callable[[], Iterable[bytes]]]:
    """What packed data holds, what that holds if it is packed itself, and so on."""
    seen = set()
    while True:
        source = partial(lambda outer: (plain for plain, _ in _inflated(outer) if plain), source)
        first = next(iter(source()), None)
        if first is None or first in seen:  # some data unpacks to itself
            return
        seen.add(first)
        yield source


def _stretches(pieces: Iterable[bytes]) -> Iterator[str]:
    """The stretches of text in the pieces, which are joined where a secret might go on."""
    held: list[bytes] = []
    for piece in pieces:
        if settled := _SETTLED.match(piece):
            yield from (x.decode() for x in _PLAIN.findall(b"".join([*held, piece[: settled.end()]])))
            held, piece = [], piece[settled.end() :]
        held.append(piece)
    yield from (x.decode() for x in _PLAIN.findall(b"".join(held)))


def _slices(data: bytes, start: int, end: int) -> Iterator[bytes]:
    return (data[k : min(k + PIECE, end)] for k in range(start, end, PIECE))


def _unpacked(data: Callable[[], Iterable[bytes]], depth: int, origin: tuple[int, int]) -> Iterator[Layer]:
    """A layer for each stretch of text in packed data, made when it is asked for."""
    for source in _contents(data):
        for text in _stretches(source()):
            yield Layer(text, depth, whole=origin)


def _runs(text: str) -> Iterator[Sequence[int]]:
    """Where the characters of each base64 run are: on every line alone, and on adjoining lines together."""
    for match in _BASE64.finditer(text):
        if match.end() - match.start() < _LEAST_BASE64:
            continue
        cuts = [match.start()]
        for gap in _LINE_END.finditer(text, match.start(), match.end()):
            cuts += gap.span()
        lines = [range(*line) for line in zip(cuts[::2], [*cuts[1::2], match.end()])]
        yield from lines
        if len(lines) > 1:
            yield list(chain.from_iterable(lines))


def _encoded(layer: Layer) -> Iterator[Layer | Iterator[Layer]]:
    """A layer for each stretch of text in base64 runs, or its layers for compressed data.

    A run may start with other words, as in a URL path, so it is decoded from each of its first
    four characters: one of them is in step with the encoded part, wherever that starts.
    """
    for places in _runs(layer.text):
        if isinstance(places, range):
            run = layer.text[places.start : places.stop]
        else:
            run = "".join(map(layer.text.__getitem__, places))
        depth = layer.depth_of(places[0], places[-1] + 1) + 1
        run = run.rstrip("=").replace("-", "+").replace("_", "/")
        if len(run) < _LEAST_BASE64 - 2:
            continue
        for shift in range(4):
            size = len(run) - shift
            data = binascii.a2b_base64(run[shift : len(run) - (size % 4 == 1)] + "=" * (-size % 4 % 3))

            def source(begin: int, end: int) -> tuple[int, int]:
                last = min(shift - (-end // 3) * 4, len(places)) - 1
                return layer.source(places[shift + begin // 3 * 4], places[last] + 1)

            for match in _PLAIN.finditer(data):
                first = match.start() // 3
                groups = [source(3 * k, 3 * k + 3) for k in range(first, -(-match.end() // 3))]
                starts, ends = zip(*(groups[k // 3 - first] for k in range(*match.span())))
                yield Layer(match[0].decode(), depth, starts, ends)
            done = 0
            for match in _PACKED.finditer(data):
                if match.start() < done:
                    continue
                packed = partial(_slices, data, match.start(), len(data))
                if used := max((used for _, used in _inflated(packed)), default=0):
                    done = match.start() + used
                    packed = partial(_slices, data, match.start(), done)
                    yield _unpacked(packed, depth, source(match.start(), done))


def find_secrets(text: str) -> list[tuple[str, int, int, int]]:
    """(kind, start, end, depth) of all secrets, by start, kind and end.

    Offsets count characters of ``text``. ``depth`` is the number of encodings around the
    secret; a span of the same kind found at several depths is listed with the lowest.
    """
    found: dict[tuple[int, int, int], int] = {}
    seen: dict[bytes, int] = {}
    work: list[Layer | Iterator[Layer]] = [Layer(text)]
    while work:
        layer = work.pop()
        if not isinstance(layer, Layer):
            if (more := next(layer, None)) is not None:
                work += [layer, more]
            continue
        if layer.depth or layer.levels:
            place = f"{layer.source(0, len(layer.text))} {layer.text}".encode("utf-8", "surrogatepass")
            key = hashlib.blake2b(place, digest_size=16).digest()
            if seen.get(key, layer.depth + 1) <= layer.depth:
                continue
            seen[key] = layer.depth
        for kind, start, end in base_findings(layer.text):
            depth = layer.depth_of(start, end)
            if layer.levels and depth == layer.depth:
                continue  # no escape inside: the layer with escapes has it, perhaps with more around it
            start, end = layer.source(start, end)
            span = start, KINDS.index(kind), end
            found[span] = min(depth, found.get(span, depth))
        if layer.levels is None:
            work += filter(None, [_unescaped(layer)])
        work += _encoded(layer)
    return [(KINDS[kind], start, end, depth) for (start, kind, end), depth in sorted(found.items())]


def hide(text: str, findings: list[tuple[str, int, int, int]], mask: str) -> str:
    """The text with every found span, overlapping ones together, replaced by the mask."""
    parts, last, covered = [], 0, -1
    for _, start, end, _ in findings:
        if start >= covered:
            parts += [text[last:start], mask]
        covered = last = max(covered, end)
    return "".join([*parts, text[last:]])


def _scan(batches: Iterator[pa.RecordBatch], mask: str) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("depth", pa.int32())]))
    for batch in batches:
        last = batch.num_columns - 1
        lists, hidden = [], []
        for value in batch.column(last):
            text = value.as_py()
            findings = find_secrets(text or "")
            lists.append([dict(zip(("kind", "start", "end", "depth"), x)) for x in findings])
            hidden.append(hide(text, findings, mask) if findings else text)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:last], pa.array(lists, kind), pa.array(hidden, pa.string())],
            [*batch.schema.names[:last], "findings", "hidden_text"],
        )


def scan(rows: DataFrame, text: str = "text", keep: list[str] | None = None, mask: str = "<secret>") -> DataFrame:
    """The kept columns (default: all but the text), ``findings`` and ``hidden_text`` for every row.

    ``hidden_text`` is the text with each finding replaced by ``mask``. A null text has no
    findings and stays null. Columns that have the new ones' names already are replaced.
    """
    keep = [name for name in rows.columns if name != text] if keep is None else keep
    keep = [name for name in keep if name not in ("findings", "hidden_text")]
    schema = rows.select(*keep).schema.add("findings", _FINDINGS).add("hidden_text", "string")
    return rows.select(*keep, F.col(text).alias("_scanned")).mapInArrow(partial(_scan, mask=mask), schema)


def as_text(findings: Column) -> Column:
    """``kind:start:end`` of each finding, comma-joined."""
    return F.array_join(F.transform(findings, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
