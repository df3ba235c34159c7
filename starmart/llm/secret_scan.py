"""Finding credentials in texts."""

from __future__ import annotations

import re
import string
from zlib import crc32

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Kinds of span, in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "github", "npm")
#: Words that begin a secret, in lower case, and the kind that each may begin.
KEYWORDS = {
    "password": "assign", "passwd": "assign", "secret": "assign", "token": "assign", "apikey": "assign",
    "api_key": "assign", "akia": "access", "ghp_": "github", "gho_": "github", "ghu_": "github", "ghs_": "github",
    "ghr_": "github", "npm_": "npm",
}
ASSIGN = re.compile(rb"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
HEX = re.compile(rb"[0-9a-f]{32,}")
CHECKED = re.compile(rb"(?:gh[pousr]|npm)_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])")
BASE_62 = string.digits + string.ascii_uppercase + string.ascii_lowercase


def checksum(body: bytes) -> bytes:
    """The six characters that end a GitHub or npm token: the CRC-32 of the rest, in base 62."""
    value, out = crc32(body), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        out = BASE_62[digit] + out
    return out.encode()


def _accept(kind: str, match: re.Match) -> bool:
    if kind == "assign":
        return len(match[1]) >= 8
    if kind == "access":
        return len(match[0]) >= 16
    return checksum(match[1]) == match[2]


def keyword_finder() -> ahocorasick.Automaton:
    """An automaton that finds all keywords in one pass over a text."""
    finder = ahocorasick.Automaton()
    for word, kind in KEYWORDS.items():
        finder.add_word(word, (kind, len(word)))
    finder.make_automaton()
    return finder


def secret_spans(text: bytes, finder: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` in code points of every secret in a UTF-8 text, by start, then kind.

    Patterns are tried only where a keyword begins, and never inside the last
    match of their kind.  Runs of hexadecimal digits have no keyword and are
    looked for directly.
    """
    spans = [("hex", *m.span()) for m in HEX.finditer(text)]
    hits = sorted((end + 1 - size, kind) for end, (kind, size) in finder.iter(text.lower().decode("latin-1")))
    passed = dict.fromkeys(KINDS, 0)
    for start, kind in hits:
        if start >= passed[kind]:
            match = {"assign": ASSIGN, "access": ACCESS}.get(kind, CHECKED).match(text, start)
            if match:
                passed[kind] = match.end()
                if _accept(kind, match):
                    spans.append((kind, *match.span()))
    if spans and not text.isascii():
        points, at, seen = {}, 0, 0
        for offset in sorted({x for s in spans for x in s[1:]}):
            seen += len(text[at:offset].decode())
            points[offset], at = seen, offset
        spans = [(kind, points[a], points[b]) for kind, a, b in spans]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans``, an array of ``(kind, start, end)``, for every row of ``docs``.

    Starts and ends count code points of the whole text; ends are exclusive.  A
    NULL or empty text has no spans; repeated rows are scanned each; other
    columns are ignored.
    """
    span = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
                         T.StructField("end", T.LongType())])
    schema = T.StructType([docs.schema["doc_id"], T.StructField("spans", T.ArrayType(span))])
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches):
        finder = keyword_finder()
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end"), s)) for s in secret_spans(t or b"", finder)]
                     for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, kind)], ["doc_id", "spans"])
    return docs.selectExpr("doc_id", "cast(text as binary) as text").mapInArrow(scan, schema)
