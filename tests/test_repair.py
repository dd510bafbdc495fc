"""Repaired histories, histories of snapshots, Avro pages, computed columns and current checksums."""

import datetime as dt
import hashlib
import io
import json
import zlib

from pyspark.sql import functions as F

from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import duck
from tidemark.operators.checks import history_checks
from tidemark.operators.repair import repair_history, snapshot_history
from tidemark.operators.scd2 import scd2_current
from tidemark.plans import history as H
from tidemark.plans import landing as L
from tidemark.plans import reconcile as RC
from tidemark.sources.avro import MAGIC, avro_to_json
from tidemark.sources.tables import read_table

OPEN = dt.datetime(9999, 12, 31)


def day(n):
    return dt.datetime(2026, 1, n)


def test_repaired_history_passes_all_checks(spark, tables):
    repaired = H.repair_history_job(spark, tables)
    assert_same_rows(rows_of_spark(repaired), rows_of_duck(duck(tables), f"SELECT {', '.join(repaired.columns)} FROM ({H.REPAIR_HISTORY_SQL})"), "repair")
    assert all(found.isEmpty() for found in history_checks(repaired, ["customer_id"]).values())
    assert_same_rows(rows_of_spark(repair_history(repaired, ["customer_id"], hot_rows=2)), rows_of_spark(repaired), "again")


def test_snapshots_show_changes_returns_and_deletes(spark):
    # Made-up snapshots: 1 changes and stays, 2 goes and comes back, 3 goes for good, 4 comes last.
    rows = {1: [(1, "a"), (2, "x"), (3, None)], 2: [(1, "a"), (3, None)], 3: [(1, "b"), (2, "x")], 4: [(1, "b"), (2, "x"), (4, "z")]}
    log = spark.createDataFrame([(k, v, day(n)) for n, snapshot in rows.items() for k, v in snapshot], "k int, v string, at timestamp_ntz")
    got = sorted(tuple(r) for r in snapshot_history(log, ["k"], "at").collect())
    want = [(1, "a", False, 1, 3), (1, "b", False, 3, None), (2, "x", False, 1, 2), (2, "x", True, 2, 3), (2, "x", False, 3, None),
            (3, None, False, 1, 3), (3, None, True, 3, None), (4, "z", False, 4, None)]
    number, expected = {}, []
    for k, v, deleted, start, end in want:
        number[k] = number.get(k, 0) + 1
        expected.append((k, v, deleted, day(start), day(end) if end else OPEN, end is None, number[k]))
    assert sorted(got, key=str) == sorted(expected, key=str)


def _zigzag(n):
    n, out = (n << 1) ^ (n >> 63), b""
    while n > 0x7F:
        out, n = out + bytes([n & 0x7F | 0x80]), n >> 7
    return out + bytes([n])


def _text(value):
    return _zigzag(len(value)) + value


def _avro_file(records, codec):
    """A container file of made-up records with an optional number and an optional text."""
    schema = {"type": "record", "name": "r", "fields": [{"name": "id", "type": ["null", "long"]}, {"name": "v", "type": ["null", "string"]}]}
    rows = b"".join((b"\x00" if i is None else b"\x02" + _zigzag(i)) + (b"\x00" if v is None else b"\x02" + _text(v.encode())) for i, v in records)
    if codec == b"deflate":
        packer = zlib.compressobj(wbits=-15)
        rows = packer.compress(rows) + packer.flush()
    out = io.BytesIO()
    out.write(MAGIC + _zigzag(2) + _text(b"avro.schema") + _text(json.dumps(schema).encode()) + _text(b"avro.codec") + _text(codec) + b"\x00" + b"m" * 16)
    if records:
        out.write(_zigzag(len(records)) + _text(rows) + b"m" * 16)
    return out.getvalue()


def test_avro_pages_become_json_records(spark):
    records = [(1, "a"), (-300, None), (None, 'é "quoted"'), (2**40, "")]
    files = [_avro_file(records, b"null"), _avro_file(records, b"deflate"), _avro_file([], b"null"), _avro_file(records, b"null")[:-20], b"error", b""]
    rows = avro_to_json(spark.createDataFrame(list(enumerate(files)), "batch_id int, content binary")).collect()
    want = [{"id": i, "v": v} for i, v in records]
    assert [json.loads(r.record) for r in rows if r.batch_id == 0] == [json.loads(r.record) for r in rows if r.batch_id == 1] == want
    assert sorted(r.batch_id for r in rows if r.error) == [3, 4, 5] and all(r.record is None for r in rows if r.error)


def test_avro_pages_of_the_extract(spark, tables):
    records = L.avro_records_to_json_job(spark, tables)
    assert records.count() > 0 and records.filter("record IS NULL OR get_json_object(record, '$') IS NULL").isEmpty()


def test_computed_columns(spark, tables):
    got = RC.computed_columns_job(spark, tables)
    assert_same_rows(rows_of_spark(got), rows_of_duck(duck(tables), RC.COMPUTED_COLUMNS_SQL), "computed")
    other = RC.computed_columns_job(spark, tables, {"twice": "quantity * 2"})
    assert other.columns[-1] == "twice" and other.filter("NOT twice <=> quantity * 2").isEmpty()


def test_current_checksums(spark, tables):
    got = {r.table_name: r for r in RC.current_checksums_job(spark, tables).collect()}
    current = scd2_current(H.customer_history(spark, tables))
    assert got["current"].row_count == current.count() and got["source"].equal_to_source
    source = read_table(spark, tables, "src_customers").filter(~F.coalesce("is_deleted", F.lit(False))).select(*RC.CHECKSUM_COLUMNS).collect()
    text = lambda r: "|".join("" if v is None else str(v) for v in r)
    assert int(got["source"].checksum) == sum(int(hashlib.md5(text(r).encode()).hexdigest()[:15], 16) for r in source)
