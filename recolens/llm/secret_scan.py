"""Secret scans that also look inside encoded text.

Every text is a first layer. A worklist takes one layer after another: it
looks for secrets, then decodes its percent-encodings and escapes where they
stand, so that a key word and its value are seen together, and puts the whole
text on the list as a new layer. Stretches of base64 or compressed text make
layers of their own, with one character for each byte: all that makes a secret
is ASCII, so bytes of any encoding, control characters and binary data around
it do not matter. What the same place decoded to before is not scanned
again, so texts that decode to themselves end. Each character of a layer knows which range of the document
it came from, so a secret found several layers deep is reported, and can be
masked, where it stands in the document.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recolens.llm.tables import read_table
from recolens.llm.textarrays import few_rows

#: Kind of secret, pattern, the group that must have a least length, and that length.
KINDS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 8),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 32),
)
LONG_HEX = re.compile(r"[0-9a-f]{32,}")  # as the kind "hex", whose runs cannot be cut short
# Percent signs and ampersands that were encoded many times over are decoded at once, not in a layer each.
ESCAPE = re.compile(
    r"%(?:25)*[0-9A-Fa-f]{2}|\\u\{[0-9A-Fa-f]{1,6}\}|\\u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8}|\\x[0-9A-Fa-f]{2}|\\[\"'/]"
    r"|&#[0-9]{1,7};|&#[xX][0-9A-Fa-f]{1,6};|&(?:amp;)+|&(?:quot|apos|equals|colon|lt|gt);"
)
LETTERS = re.compile(r"[A-Za-z0-9+/_-]+")
# One line or several. Less than 19 letters decode to less than the shortest secret.
BASE64 = re.compile(r"(?<![L])(?=[L]{19}|[L]++\r?\n[ \t]*[L])[L]++(?:\r?\n[ \t]*[L]++)*+".replace("L", "A-Za-z0-9+/_-"))
COMPRESSED = re.compile("\x1f\x8b|x[\x01^\x9c\xda]")
WIDE = re.compile("(?:[\x01-\x7f]\0(?:\0\0)?){13,}+[\x01-\x7f]?")  # ASCII as UTF-16 or UTF-32, of either byte order
PART_BYTES = 1 << 20
BORDERS = (b",", b"(", b")", b"[", b"]", b"<", b">", b"!", b"?", b"|", b"\0\0\0\0")  # no secret or encoded stretch holds these
BETWEEN_WORDS = re.compile(rb".*[A-Za-z] (?=[A-Za-z])", re.S)  # nor a single space with a letter on either side

FINDINGS = "doc_id bigint, findings array<struct<kind: string, start: int, end: int, layer: int>>"
FINDING = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("layer", pa.int32())])

Layer = tuple[str, np.ndarray, np.ndarray]  # a text, and where the range that each character came from starts and ends


def matches(text: str) -> Iterator[tuple[str, int, int]]:
    """Kind and range of the secrets that stand openly in a text."""
    for kind, pattern, group, least in KINDS:
        if kind == "assign" and "=" not in text and ":" not in text or kind == "access" and "AKIA" not in text:
            continue
        for m in (LONG_HEX if kind == "hex" else pattern).finditer(text):
            if m.end(group) - m.start(group) >= least:
                yield kind, m.start(), m.end()


def inflate(data: bytes) -> Iterator[bytes]:
    """What gzip or zlib streams, one after the other, hold; of damaged ones all before the damage."""
    at = 0
    while COMPRESSED.match(data[at : at + 2].decode("latin-1")):
        stream = zlib.decompressobj(47)
        while at < len(data) and not stream.eof:
            try:
                yield stream.decompress(data[at : at + 1])  # single bytes bound what comes out at once
            except zlib.error:
                return
            at += 1


def inflated(data: bytes) -> Iterator[str]:
    """Compressed data to its end, in parts between which no secret or encoded stretch is cut."""
    pieces, size, least = [], 0, PART_BYTES
    for piece in inflate(data):
        pieces.append(piece)
        size += len(piece)
        if size >= least:
            part = b"".join(pieces)
            tail = max(0, len(part) - PART_BYTES // 8)
            words = BETWEEN_WORDS.match(part, tail)
            cut = 0 if COMPRESSED.match(part[:2].decode("latin-1")) else max(words.end() if words else 0, 1 + max(map(part.rfind, BORDERS)))
            if cut:
                yield part[:cut].decode("latin-1")
            pieces, size = [part[cut:]], len(part) - cut
            least = 2 * size + PART_BYTES
    yield b"".join(pieces).decode("latin-1")


def joined_lines(widths: list[int]) -> set[tuple[int, int]]:
    """Which of successive lines may be one base64 text: first line, and the one after the last.

    Wrapped text has lines of one width and a shorter last one; its first line
    may stand behind other text. Each line may also be a text of its own.
    """
    found = {(i, i + 1) for i in range(len(widths))} | {(0, len(widths))}
    first = 0
    while first < len(widths):
        end = first + 1
        while end < len(widths) and widths[end] == widths[first]:
            end += 1
        last = end + (end < len(widths) and widths[end] < widths[first])
        found |= {(first, last), (max(0, first - 1), last)}
        first = end
    return found


def unescape(escape: str) -> str:
    """The character of one escape, a percent-encoded byte being one; surrogates and numbers beyond Unicode stay as they are."""
    if escape[0] == "%":
        return chr(int(escape[-2:], 16))
    if escape[0] == "&":
        return "&" if escape.startswith("&amp;") else html.unescape(escape)
    if escape[1] in "\"'/":
        return escape[1]
    number = int(escape.strip("\\uUx{}"), 16)
    return escape if number > 0x10FFFF or 0xD800 <= number < 0xE000 else chr(number)


def unescaped(text: str) -> Layer | None:
    """The whole text with its escapes decoded in place; None if it has none."""
    out, start, size, at = [], [], [], 0  # pieces in turn: text between escapes, and what an escape decodes to
    for m in ESCAPE.finditer(text):
        new = unescape(m[0])
        out += text[at : m.start()], new
        start += at, m.start()
        size += m.start() - at, len(new)
        at = m.end()
    if not out:
        return None
    out.append(text[at:])
    start, size = np.array([*start, at, len(text)]), np.array([*size, len(text) - at])
    escape = np.repeat(np.arange(len(size)) % 2 == 1, size)
    begin = np.repeat(start[:-1], size)
    within = np.arange(len(begin)) - np.repeat(np.cumsum(size) - size, size)
    return "".join(out), np.where(escape, begin, begin + within), np.where(escape, np.repeat(start[1:], size), begin + within + 1)


def unwrapped(text: str) -> Iterator[Layer]:
    """What a text and the encoded stretches in it decode to."""
    if new := unescaped(text):
        yield new
    if COMPRESSED.match(text):
        for new in inflated(text.encode("latin-1", "replace")):
            yield new, np.broadcast_to(0, len(new)), np.broadcast_to(len(text), len(new))
    if "\0" in text:
        for m in WIDE.finditer(text):
            start = m.start() + np.flatnonzero(np.frombuffer(m[0].encode(), np.uint8))
            yield m[0].replace("\0", ""), start, start + 1
    for m in BASE64.finditer(text):
        lines = [x.span() for x in LETTERS.finditer(text, *m.span())]
        for first, last in sorted(joined_lines([b - a for a, b in lines])):
            letters = "".join(text[a:b] for a, b in lines[first:last]).replace("-", "+").replace("_", "/")
            if len(letters) < 19:
                continue
            letters = letters[: len(letters) - (len(letters) % 4 == 1)]  # a single letter left over holds no byte
            data = base64.b64decode(letters + "=" * (-len(letters) % 4))
            place = np.concatenate([np.arange(a, b) for a, b in lines[first:last]])
            at = np.arange(len(data)) * 4 // 3  # three bytes for four letters
            yield data.decode("latin-1"), place[at], place[at + 1] + 1


def scan(text: str) -> list[tuple[str, int, int, int]]:
    """Secrets of a text and of everything encoded in it: kind, range in the text, and how many layers deep."""
    found = {(kind, start, end): 0 for kind, start, end in matches(text)}
    seen = set()
    work = [(unwrapped(text), None, None)]  # layers still to come, and the origins of the text that holds them
    while work:
        layers, outer_start, outer_end = work[-1]
        if not (layer := next(layers, None)):
            work.pop()
            continue
        new, start, end = layer
        if not new:
            continue
        if outer_start is not None:
            start, end = outer_start[start], outer_end[end - 1]
        key = hashlib.blake2b(new.encode(errors="surrogatepass"), digest_size=16).digest(), int(start[0]), int(end[-1])
        if key in seen:
            continue
        seen.add(key)
        for kind, a, b in matches(new):
            found.setdefault((kind, int(start[a:b].min()), int(end[a:b].max())), len(work))
        work.append((unwrapped(new), start, end))
    order = {kind: i for i, (kind, *_) in enumerate(KINDS)}
    return sorted(((*key, depth) for key, depth in found.items()), key=lambda x: (x[1], order[x[0]], x[2]))


def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [[dict(zip(("kind", "start", "end", "layer"), x)) for x in scan(text or "")] for text in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(FINDING))], ["doc_id", "findings"])


def secret_scan(documents: DataFrame) -> DataFrame:
    """doc_id and ``findings`` of every document: kind, start and end (code points, end exclusive) and layer.

    Layer 0 is the text itself. Null and empty texts have no findings;
    repeated rows give a row each; other columns are ignored. Compressed
    layers are read to their end, in parts.
    """
    return documents.select("doc_id", "text").mapInArrow(scan_batches, FINDINGS)


def mask(text: str, findings: list[tuple[str, int, int, int]]) -> str:
    """Text with each secret replaced by its kind in brackets; overlapping ones by the first one's."""
    out, at = [], 0
    for kind, start, end, _ in findings:
        if start >= at:
            out += text[at:start], f"[{kind}]"
        at = max(at, end)
    return "".join([*out, text[at:]])


def mask_secrets(documents: DataFrame) -> DataFrame:
    """The documents with their secrets masked in ``text``; nulls and all other columns stay as they are."""

    def masked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            texts = [text and mask(text, scan(text)) for text in batch.column("text").to_pylist()]
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return documents.mapInArrow(masked, documents.schema)


def joined(findings: F.Column) -> F.Column:
    """Findings as kind:start:end, with commas between."""
    return F.array_join(F.transform(findings, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")


def secret_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts and fingerprint of those in plain sight, and all ranges."""
    found = secret_scan(read_table(spark, folder, "documents"))
    plain = F.filter("findings", lambda x: x.layer == 0)
    count = lambda kind: F.size(F.filter(plain, lambda x: x.kind == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select(
        "doc_id", *(count(kind) for kind, *_ in KINDS),
        F.sha2(joined(plain), 256).alias("base_sha256"), joined(F.col("findings")).alias("spans"),
    )
