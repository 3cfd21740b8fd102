"""Secrets in texts, also inside encoded parts.

A text is scanned for assigned credentials, access keys and long hexadecimal strings. Parts that look
URL-encoded, escaped, base64-encoded or (inside base64) compressed are unwrapped and put on a worklist,
where each new layer is scanned and searched for further encoded parts, until nothing new comes up.
Layers already seen are not taken again, so layers that decode to each other end too. Every find is
reported at its place in the original text; a find in a compressed or base64 part covers the
characters that carry it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate, chain

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import small_batches

#: Kinds of secrets in reporting order: name, pattern, group whose length counts, least length.
KINDS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
)
_ORDER = {kind: i for i, (kind, *_) in enumerate(KINDS)}

#: Strings one of which every find of the first kind holds, to pass over texts without them quickly.
_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")

#: A percent sign may itself be encoded, any number of times; such a chain stands for one byte.
_PERCENT = re.compile(r"(?:%(?:25)*[0-9A-Fa-f]{2})+")
_PERCENT_BYTE = re.compile(r"%(?:25)*([0-9A-Fa-f]{2})")
_ESCAPE = re.compile(r"\\u([0-9A-Fa-f]{4})|\\x([0-9A-Fa-f]{2})|&#x([0-9A-Fa-f]{1,6});|&#([0-9]{1,7});")
_SIGN = re.compile(r"[+/_-]")
#: The first bytes of gzip data in base64.
_GZIP = re.compile("H4sI")
_BREAK = re.compile(r"(?:\r\n?|\n)[ \t]*")
#: A base64 part may be wrapped; what precedes it on its first line can leave that line short.
_BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])(?:[A-Za-z0-9+/_-]{1,15}BREAK)?[A-Za-z0-9+/_-]{16,}(?:BREAK[A-Za-z0-9+/_-]+)*={0,2}"
                     .replace("BREAK", _BREAK.pattern))
#: In a reversed text, the value or encoded part, wrapped or not, that may go on behind the text's end.
_UNFINISHED = re.compile(r"[A-Za-z0-9+/_.=%\\&#;-]*+(?:[ \t]*+[\r\n]++[A-Za-z0-9+/_.=%\\&#;-]*+)*+[ \t]*+")

#: Characters a decompressed layer is scanned in at a time, and how much before an unfinished part is scanned with it.
PIECE_CHARS = 4_000_000
PIECE_OVERLAP = 4_000

#: An unfinished part of a decompressed layer is kept up to this length; what goes beyond is scanned in stretches.
UNFINISHED_CHARS = 8_000_000

#: Characters that decide whether a place within a base64 part begins compressed data.
PROBE_CHARS = 1_000

Span = tuple[str, int, int]


def base_spans(text: str) -> list[Span]:
    """Finds in the text as it stands: (kind, start, end), leftmost and non-overlapping within a kind."""
    lowered = text.lower()
    found = []
    for kind, pattern, group, least in KINDS:
        if kind == "assign" and not any(name in lowered for name in _NAMES) or kind == "access" and "AKIA" not in text:
            continue
        found += [(kind, m.start(), m.end()) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return in_order(found)


def in_order(spans: Sequence[Span]) -> list[Span]:
    """Distinct spans by start, then by kind, then by end."""
    return sorted(set(spans), key=lambda s: (s[1], _ORDER[s[0]], s[2]))


class Shared:
    """One place for all characters of a text, however long it is."""

    def __init__(self, place: int) -> None:
        self.place = place

    def __getitem__(self, at: int | slice) -> int | Shared:
        return self if isinstance(at, slice) else self.place


class Layer:
    """A decoded text; character i came from characters starts[i] to ends[i] of the original text."""

    def __init__(self, text: str, starts: Sequence[int] | Shared, ends: Sequence[int] | Shared) -> None:
        self.text, self.starts, self.ends = text, starts, ends

    def place(self, start: int, end: int) -> tuple[int, int]:
        return self.starts[start], self.ends[end - 1]


def _without_codes(layer: Layer, codes: re.Pattern, decode: Callable[[re.Match], list[tuple[str, int, int]]]) -> Layer:
    """The layer with every code replaced by its characters (character, start, end in the layer)."""
    if isinstance(layer.starts, Shared):
        text = codes.sub(lambda code: "".join(char for char, *_ in decode(code)), layer.text)
        return Layer(text, layer.starts, layer.ends)
    chars: list[str] = []
    starts: list[int] = []
    ends: list[int] = []
    done = 0
    for code in [*codes.finditer(layer.text), None]:
        until = code.start() if code else len(layer.text)
        chars.append(layer.text[done:until])
        starts.extend(layer.starts[done:until])
        ends.extend(layer.ends[done:until])
        if code:
            for char, start, end in decode(code):
                chars.append(char)
                starts.append(layer.starts[start])
                ends.append(layer.ends[end - 1])
            done = code.end()
    return Layer("".join(chars), starts, ends)


def _percent(code: re.Match) -> list[tuple[str, int, int]]:
    """A run of percent codes: UTF-8 if it is valid, else one character a byte."""
    codes = [*_PERCENT_BYTE.finditer(code[0])]
    data, out, at = bytes(int(c[1], 16) for c in codes), [], 0
    try:
        text, size = data.decode(), lambda c: len(c.encode())
    except UnicodeDecodeError:
        text, size = data.decode("latin-1"), lambda c: 1
    for char in text:
        last = at + size(char) - 1
        out.append((char, code.start() + codes[at].start(), code.start() + codes[last].end()))
        at = last + 1
    return out


def _escape(code: re.Match) -> list[tuple[str, int, int]]:
    """One escaped character; numbers that are no character decode to nothing."""
    value = int(code[4]) if code[4] else int(code[1] or code[2] or code[3], 16)
    valid = 0 < value < 0x110000 and not 0xD800 <= value < 0xE000
    return [(chr(value), code.start(), code.end())] if valid else []


def _base64_layers(layer: Layer, start: int, end: int) -> Iterator[Layer]:
    """The texts in a base64 part, whose lines are joined.

    Ordinary words on the lines before or after look like base64 too, and a list of short parts looks like
    a wrapped one, and a path or name can run into it without a gap. So the part is read in all four steps of its
    groups of four characters, and each long line is also read alone. Compressed data is looked for where a line
    begins, in the other steps, behind every sign that can part a name from it, and where gzip's first bytes are.
    """
    whole = Layer(layer.text[start:end], layer.starts[start:end], layer.ends[start:end])
    joined = _without_codes(whole, _BREAK, lambda code: [])
    lines = [0, *accumulate(map(len, _BREAK.split(whole.text)))]
    inflated = 0
    for step in range(min(4, len(joined.text))):
        yield from _plain_layer(joined, step, len(joined.text))
    likely = chain(range(1, 4), (sign.end() for sign in _SIGN.finditer(joined.text)), (gzip.start() for gzip in _GZIP.finditer(joined.text)))
    for begin in sorted({*lines[:-1], *(place for place in likely if _begins_compressed(joined.text, place))}):
        if begin >= inflated and _is_compressed(_bytes(joined.text[begin:begin + 4])):
            data = _bytes(joined.text[begin:])
            used = _compressed_length(data)
            # Byte i has its bits in the characters from 8 * i // 6 to (8 * i + 7) // 6.
            last = begin + (8 * (used or len(data)) - 1) // 6 + 1
            last = last if joined.text[last:].strip("=") else len(joined.text)
            inflated = last if used else inflated
            first, last = joined.place(begin, last)
            for text in _texts(_inflated(data)):
                yield Layer(text, Shared(first), Shared(last))
    if len(lines) > 2:
        for begin, until in zip(lines, lines[1:]):
            if until - begin >= 16:
                yield from _plain_layer(joined, begin, until)


def _begins_compressed(text: str, at: int) -> bool:
    """Whether base64 characters from a place on stand for data that can be decompressed."""
    return _is_compressed(_bytes(text[at:at + 4])) and next(_inflated(_bytes(text[at:at + PROBE_CHARS])), None) is not None


def _bytes(part: str) -> bytes:
    """What base64 characters stand for, without a last one that completes no byte."""
    part = part.rstrip("=")
    part = part[:len(part) - (len(part) % 4 == 1)].replace("-", "+").replace("_", "/")
    return base64.b64decode(part + "=" * (-len(part) % 4))


def _plain_layer(layer: Layer, start: int, end: int) -> Iterator[Layer]:
    """The text that the base64 characters from ``start`` to ``end`` stand for, one character a byte.

    Secrets and codes are ASCII, so they read the same in UTF-8, Latin-1 and between bytes that are no text.
    """
    text = _bytes(layer.text[start:end]).decode("latin-1")
    if isinstance(layer.starts, Shared):
        yield Layer(text, layer.starts, layer.ends)
    elif text:
        yield Layer(text, [layer.starts[start + 8 * i // 6] for i in range(len(text))],
                    [layer.ends[start + (8 * i + 7) // 6] for i in range(len(text))])


def _is_compressed(data: bytes) -> bool:
    """Whether the bytes begin like gzip or zlib data."""
    return data[:2] == b"\x1f\x8b" or len(data) > 2 and data[0] == 0x78 and (data[0] * 256 + data[1]) % 31 == 0


def _members(data: bytes) -> Iterator[tuple[bytes, int]]:
    """The decompressed bytes of all members piece by piece, so a small part that grows vastly needs no more memory.

    With a piece that completes a member comes the number of bytes read until then, with others 0.
    """
    left = data
    try:
        while left:
            stream = zlib.decompressobj(zlib.MAX_WBITS | 32)
            while not stream.eof:
                piece = stream.decompress(left, PIECE_CHARS)
                left = stream.unconsumed_tail
                if not piece and not stream.eof:
                    return
                yield piece, len(data) - len(stream.unused_data) if stream.eof else 0
            # Members may be padded with zeros.
            left = stream.unused_data.lstrip(b"\0")
    except zlib.error:
        return


def _compressed_length(data: bytes) -> int:
    """The bytes that the compressed members at the beginning take; 0 if the last one is damaged or not complete."""
    length = 0
    for _, length in _members(data):
        pass
    return length


def _inflated(data: bytes) -> Iterator[bytes]:
    """The decompressed bytes of all members, in pieces."""
    return (piece for piece, _ in _members(data) if piece)


def _texts(pieces: Iterator[bytes]) -> Iterator[str]:
    """The bytes as text, one character a byte, in stretches of at least ``PIECE_CHARS`` characters.

    A value or encoded part that reaches the end of a stretch may go on, so the next stretch begins
    ``PIECE_OVERLAP`` characters before its start. One longer than ``UNFINISHED_CHARS`` is scanned in stretches that
    share ``PIECE_OVERLAP`` characters, so memory stays bounded. Bytes that are compressed once more are decompressed again.
    """
    first = next(pieces, b"")
    if _is_compressed(first):
        data = b"".join([first, *pieces])
        yield from _texts(_inflated(data))
        if _compressed_length(data):
            return
        # What only begins like compressed data is text.
        first, pieces = b"", (data[i:i + PIECE_CHARS] for i in range(0, len(data), PIECE_CHARS))
    kept, fresh = [], 0
    for piece in chain([first], pieces):
        kept.append(piece.decode("latin-1"))
        fresh += len(piece)
        unfinished = _UNFINISHED.match(kept[-1][::-1]).end()
        if fresh >= PIECE_CHARS and (unfinished < len(piece) or fresh >= UNFINISHED_CHARS):
            text = "".join(kept)
            yield text
            kept, fresh = [text[-(unfinished if unfinished < len(piece) else 0) - PIECE_OVERLAP:]], 0
    if fresh:
        yield "".join(kept)


def all_spans(text: str, base: list[Span] | None = None) -> list[Span]:
    """Finds in the text and in everything encoded in it, each at its place in the text.

    ``base`` may hand in the finds of ``base_spans`` if they are known.
    """
    found = list(base_spans(text) if base is None else base)
    seen = {(0, len(text), hash(text))}
    work = [Layer(text, range(len(text)), range(1, len(text) + 1))]
    while work:
        layer = work.pop()
        for inner in _encoded_parts(layer):
            key = (inner.starts[0], inner.ends[-1], hash(inner.text)) if inner.text else None
            if key is None or key in seen:
                continue
            seen.add(key)
            found += [(kind, *inner.place(start, end)) for kind, start, end in base_spans(inner.text)]
            work.append(inner)
    return in_order(found)


def _encoded_parts(layer: Layer) -> Iterator[Layer]:
    """What one step of decoding makes of the layer."""
    text = layer.text
    if "%" in text and _PERCENT.search(text):
        yield _without_codes(layer, _PERCENT, _percent)
    if ("\\" in text or "&#" in text) and _ESCAPE.search(text):
        yield _without_codes(layer, _ESCAPE, _escape)
    for part in _BASE64.finditer(text):
        yield from _base64_layers(layer, *part.span())


def span_list(spans: Sequence[Span]) -> str:
    """Spans as ``kind:start:end``, joined by commas."""
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Secrets of every row of ``docs``: ``doc_id``, counts by kind, and the places.

    ``n_assign``, ``n_access``, ``n_hex`` and ``base_sha256`` (SHA-256 of the span list) cover finds in
    the text as it stands, ``spans`` also those in encoded parts. Places count code points, end
    exclusive. NULL texts are empty; rows are returned as often as they come.
    """
    small_batches(docs.sparkSession)
    types = pa.schema([("doc_id", pa.int64()), *((f"n_{kind}", pa.int64()) for kind, *_ in KINDS),
                       ("base_sha256", pa.string()), ("spans", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1).to_pylist():
                base = base_spans(text or "")
                kinds = [kind for kind, *_ in base]
                rows.append((*(kinds.count(kind) for kind, *_ in KINDS),
                             hashlib.sha256(span_list(base).encode()).hexdigest(), span_list(all_spans(text or "", base))))
            columns = zip(*rows) if rows else [[]] * (len(types) - 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t.type) for c, t in zip(columns, list(types)[1:]))], schema=types)

    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return source.mapInArrow(run, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def redact(docs: DataFrame, text_col: str = "text", mask: str = "[SECRET]") -> DataFrame:
    """``docs`` with every find, encoded or not, replaced by ``mask``; ``n_chars``, if there, is set anew.

    Overlapping finds are replaced together. Texts without secrets, NULL among them, stay as they are.
    """
    small_batches(docs.sparkSession)

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: mask_secrets(t, mask) if t else t)

    clean = docs.withColumn(text_col, masked(F.col(text_col)))
    return clean.withColumn("n_chars", F.length(text_col).cast(docs.schema["n_chars"].dataType)) \
        if "n_chars" in docs.columns else clean


def mask_secrets(text: str, mask: str = "[SECRET]") -> str:
    """The text with its secrets replaced."""
    parts, done = [], 0
    for _, start, end in all_spans(text):
        if start >= done:
            parts += [text[done:start], mask]
        done = max(done, end)
    return "".join([*parts, text[done:]])
