"""Finding secrets in text by the names to which literals are assigned.

The scan reads source code, configuration and prose alike: every ``=`` or ``:``
with a name before it and a literal after it is an assignment.  The name decides
how sensitive the literal is.  A sensitive name that is assigned another name
points to the literals which that one holds, over any number of names and
wherever in the text they are assigned.  Access keys and long hexadecimal
runs are found wherever they stand.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidemark.sources.tables import read_table

# Kinds of spans: the first three stand for fixed patterns, the others for what names reveal.
KINDS = ("assign", "access", "hex", "named", "constant")

_OPERATOR = re.compile("[:=]")
_LITERAL = re.compile(r"""\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_SECRET_NAME = re.compile(r"(?:password|passwd|secret|token|api_?key)\Z", re.IGNORECASE | re.ASCII)
_NAME = re.compile(r"[A-Za-z_][A-Za-z0-9_.-]*\Z")
_NAME_BORDER = re.compile(r"[_.\-]+|(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])")
_ACCESS_KEY = re.compile("AKIA[A-Z0-9]{14,}")
_HEX_RUN = re.compile("[0-9a-f]{16,}")

# How strongly a part of a name points to a secret.
NAME_SCORES = {
    "passphrase": 1.0, "credential": 0.9, "credentials": 0.9, "pwd": 0.9, "private": 0.6, "access": 0.4, "auth": 0.6,
    "bearer": 0.8, "signing": 0.5, "encryption": 0.5, "key": 0.4, "session": 0.3, "cookie": 0.4, "salt": 0.5,
}
_LEAST_SCORE = 0.8
_LEAST_LITERAL = 12
_LONGEST_NAME = 64


def name_score(name: str) -> float:
    """0 to 1: how likely a literal assigned to ``name`` is a secret."""
    return min(1.0, sum(NAME_SCORES.get(part.lower(), 0.0) for part in _NAME_BORDER.split(name)))


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) in characters, in order of start and then of kind.

    Assignments to names ending in one of the plain secret words are read from
    left to right without overlap and count from 12 characters of literal.
    """
    found = {("access", *m.span()) for m in _ACCESS_KEY.finditer(text)}
    found.update(("hex", *m.span()) for m in _HEX_RUN.finditer(text))
    assigned: dict[str, list[tuple[int, int, bool]]] = {}  # of each name: start and end of its values, and whether it is sensitive
    named: list[tuple[int, int, int]] = []
    waiting: list[str] = []
    read_to = 0
    for operator in _OPERATOR.finditer(text):
        at = operator.start()
        end = at
        while end and text[end - 1] == " ":
            end -= 1
        if end and text[end - 1] in "\"'":
            end -= 1
        if not end or not (text[end - 1].isalnum() or text[end - 1] in "_.-"):
            continue
        literal = _LITERAL.match(text, at + 1)
        if not literal:
            continue
        begin, stop = literal.span(1)
        secret = _SECRET_NAME.search(text, max(0, end - 8), end)
        if secret:
            if secret.start() < read_to:
                continue
            read_to = stop
            if stop - begin >= _LEAST_LITERAL:
                found.add(("assign", secret.start(), stop))
        name = _NAME.search(text, max(0, end - _LONGEST_NAME), end)
        if not name:
            continue
        sensitive = bool(secret) or name_score(name[0]) >= _LEAST_SCORE
        assigned.setdefault(name[0], []).append((begin, stop, sensitive))
        if sensitive:
            waiting.append(literal[1])
            if not secret and stop - begin >= _LEAST_LITERAL:
                named.append((name.start(), begin, stop))
    found.update(("named", start, stop) for start, begin, stop in named if text[begin:stop] not in assigned)
    followed = set()
    while waiting:
        name = waiting.pop()
        if name in followed:
            continue
        followed.add(name)
        for begin, stop, sensitive in assigned.get(name, ()):
            if text[begin:stop] in assigned:
                waiting.append(text[begin:stop])
            elif stop - begin >= _LEAST_LITERAL and not sensitive:
                found.add(("constant", begin, stop))
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0]), span[2]))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id and its spans as an array of (kind, start, end).

    Null and empty texts have no spans, repeated rows are scanned each, and other
    columns of ``docs`` are not read.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(text.as_py() or "")] for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, pa.list_(span))], names=["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, "doc_id long, spans array<struct<kind: string, start: long, end: long>>")


def span_text(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts of each plain kind, a digest of those, and all spans."""
    of_kind = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return scan_secrets(read_table(spark, tables_dir, "documents")).select(
        "doc_id", *[F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS[:3]],
        F.sha2(span_text(of_kind(*KINDS[:3])), 256).alias("base_sha256"), span_text(F.col("spans")).alias("spans"))
