"""Records of Avro container files that arrive as binary values."""

from __future__ import annotations

import io
import json
import struct
import zlib
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame

MAGIC = b"Obj\x01"


def _long(data: io.BytesIO) -> int:
    """A zigzag-encoded integer of variable length."""
    value = shift = 0
    while True:
        byte = data.read(1)[0]
        value |= (byte & 0x7F) << shift
        if byte < 0x80:
            return (value >> 1) ^ -(value & 1)
        shift += 7


def _bytes(data: io.BytesIO) -> bytes:
    size = _long(data)
    value = data.read(size)
    if len(value) != size:
        raise EOFError("file cut short")
    return value


def _value(data: io.BytesIO, kind: Any) -> Any:
    """One value of a record's field, by its schema."""
    if isinstance(kind, list):
        return _value(data, kind[_long(data)])
    if isinstance(kind, dict):
        if kind["type"] == "record":
            return {f["name"]: _value(data, f["type"]) for f in kind["fields"]}
        kind = kind["type"]
    match kind:
        case "null":
            return None
        case "boolean":
            return data.read(1) == b"\x01"
        case "int" | "long":
            return _long(data)
        case "float":
            return struct.unpack("<f", data.read(4))[0]
        case "double":
            return struct.unpack("<d", data.read(8))[0]
        case "string":
            return _bytes(data).decode()
    raise ValueError(f"unsupported Avro type {kind!r}")


def avro_records(content: bytes) -> list[dict]:
    """The records of one container file (codec null or deflate); fails when any part is missing."""
    data = io.BytesIO(content)
    if data.read(4) != MAGIC:
        raise ValueError("not an Avro container file")
    header: dict[str, bytes] = {}
    while count := _long(data):
        if count < 0:
            _long(data)
        for _ in range(abs(count)):
            name = _bytes(data).decode()
            header[name] = _bytes(data)
    schema, marker, records = json.loads(header["avro.schema"]), data.read(16), []
    while data.tell() < len(content):
        count, block = _long(data), _bytes(data)
        if header.get("avro.codec", b"null") == b"deflate":
            block = zlib.decompress(block, -15)
        rows = io.BytesIO(block)
        records += [_value(rows, schema) for _ in range(count)]
        if data.read(16) != marker:
            raise EOFError("file cut short")
    return records


def avro_to_json(pages: DataFrame, content: str = "content") -> DataFrame:
    """Every record of the files in ``content`` as one JSON object, after the other columns of its page.

    Adds ``record`` and ``error``.  A file that cannot be read in full gives one row
    with the error and no record, so that the page can be fetched again; a file
    without records gives none.
    """
    kept = [f for f in pages.schema if f.name != content]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            page, records, errors = [], [], []
            for number, value in enumerate(batch.column(0)):
                try:
                    found = [json.dumps(r, ensure_ascii=False, separators=(",", ":")) for r in avro_records(value.as_py() or b"")]
                    failure = None
                except (ValueError, LookupError, EOFError, zlib.error, struct.error) as error:
                    found, failure = [None], f"{type(error).__name__}: {error}"
                page += [number] * len(found)
                records += found
                errors += [failure] * len(found)
            rows = pa.array(page, pa.int64())
            yield pa.RecordBatch.from_arrays([*[c.take(rows) for c in batch.columns[1:]], pa.array(records, pa.string()), pa.array(errors, pa.string())],
                                             names=[*[f.name for f in kept], "record", "error"])

    schema = ", ".join([*[f"`{f.name}` {f.dataType.simpleString()}" for f in kept], "record string", "error string"])
    return pages.select(content, *[f.name for f in kept]).mapInArrow(decode, schema)
