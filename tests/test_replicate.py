"""Replication cycles on built rows: overwrite, append, marks, isolation, creation."""

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, rows_of_spark
from tidemark.operators.scd2 import FIRST_INGEST, scd2_history
from tidemark.plans import replicate as REP
from tidemark.plans.history import read_history_log, refresh_history_log
from tidemark.session import fresh_dir
from tidemark.sources.tables import read_latest_version, read_log, read_table, write_version


def _src(spark, rows):
    return spark.createDataFrame(rows, "id long, v string, updated_at timestamp_ntz")


def T(s):
    return dt.datetime.fromisoformat(s)


def test_mirror_replaces_target_and_empty_source_empties_it(spark):
    target = fresh_dir(spark, "t-mirror")
    REP.replicate_mirror(_src(spark, [(1, "a", T("2026-01-01")), (2, "b", T("2026-01-02"))]),
                         target, "things", T("2026-01-03 10:00:00.700"))
    REP.replicate_mirror(_src(spark, [(2, "B", T("2026-01-04"))]), target, "things", T("2026-01-05"))
    rows = read_latest_version(spark, target).collect()
    assert [(r.id, r.v, r.replication_mode, r.ingested_at) for r in rows] == [
        (2, "B", "gold_mirror", T("2026-01-05"))]
    REP.replicate_mirror(_src(spark, []), target, "things", T("2026-01-06"))
    assert read_latest_version(spark, target).count() == 0


def test_a_failed_mirror_cycle_leaves_the_old_rows(spark):
    target = fresh_dir(spark, "t-mirror")
    src = _src(spark, [(1, "a", T("2026-01-01")), (2, "b", T("2026-01-02"))])
    REP.replicate_mirror(src, target, "things", T("2026-01-03"))
    broken = src.withColumn("v", F.when(F.col("id") == 2, F.raise_error(F.lit("lost connection"))).otherwise(F.col("v")))
    with pytest.raises(Exception, match="lost connection"):
        REP.replicate_mirror(broken, target, "things", T("2026-01-04"))
    assert read_latest_version(spark, target).count() == 2
    REP.replicate_mirror(src.limit(1), target, "things", T("2026-01-04"))
    assert read_latest_version(spark, target).count() == 1


def test_cdc_appends_past_the_mark_and_idle_cycle_adds_nothing(spark):
    target = fresh_dir(spark, "t-cdc")
    src = _src(spark, [(1, "a", T("2026-01-01")), (2, "b", T("2026-02-01")), (3, "c", None),
                       (4, "d", T("2026-03-01"))])
    assert REP.replicate_cdc(src, target, "things", "updated_at", T("2026-01-15 00:00:00.9"),
                             until=T("2026-02-01")) == 2
    assert REP.replicate_cdc(src, target, "things", "updated_at", T("2026-03-02"),
                             until=T("2026-03-01")) == 1
    assert REP.replicate_cdc(src, target, "things", "updated_at", T("2026-03-03"),
                             until=T("2026-03-01")) == 0
    landed = {r.id: r.ingested_at for r in read_log(spark, target).collect()}
    assert landed == {1: T("2026-01-15"), 2: T("2026-01-15"), 4: T("2026-03-02")}


def test_replicate_schema_isolates_failures(spark, tables):
    out = {r.table_name: (r.status, r.rows_landed) for r in REP.replicate_schema_job(spark, tables).collect()}
    assert out["customers"] == ("ok", read_table(spark, tables, "src_customers").count())
    assert out["orders"] == ("ok", read_table(spark, tables, "src_orders").count())
    assert all(status == "failed" and n == 0 for name, (status, n) in out.items()
               if name not in REP.SOURCE_TABLES)


def test_a_repeated_cycle_replaces_only_itself(spark):
    target = fresh_dir(spark, "t-cdc")
    src = _src(spark, [(1, "a", T("2026-01-01")), (2, "b", T("2026-02-01"))])
    for at in ("2026-01-15", "2026-02-15", "2026-02-15"):
        REP.replicate_cdc(src, target, "things", "updated_at", T(at), until=T(at))
    assert sorted(r.id for r in read_log(spark, target).collect()) == [1, 2]


def test_a_table_without_any_cursor_value_lands_once(spark):
    target = fresh_dir(spark, "t-cdc")
    src = _src(spark, [(1, "a", None), (2, "b", None)])
    landed = [REP.replicate_cdc(src, target, "things", "updated_at", T(at)) for at in ("2026-01-01", "2026-01-02", "2026-01-03")]
    assert landed == [2, 0, 0] and read_log(spark, target).count() == 2


def test_snapshot_runs_report_their_own_rows(spark):
    tables = spark.createDataFrame([("a", "things"), ("b", "things")], "table_schema string, table_name string")
    root = fresh_dir(spark, "t-snapshots")
    for at in ("2026-01-01", "2026-01-02"):
        out = REP.replicate_schema(spark, tables, lambda name: _src(spark, [(1, "a", None), (2, "b", None)]), root, "snapshot", T(at))
        assert [tuple(r) for r in out.collect()] == [("things", "ok", 2)] * 2
    assert read_log(spark, f"{root}/a/things/landing").count() == 4


def _customer(spark, value, at):
    row = (1, value, "Tech", decimal.Decimal("1.00"), 1, "EU", T("2025-01-01"), T(at), False)
    return spark.createDataFrame([row], "customer_id long, company_name string, industry string, annual_revenue decimal(15,2), "
                                        "employee_count int, region string, created_at timestamp_ntz, updated_at timestamp_ntz, is_deleted boolean")


@pytest.mark.parametrize("with_state", [False, True])
def test_history_mode_keeps_every_cycle(spark, tables, with_state):
    """A made-up customer that changes before each of three cycles has three versions in the end."""
    landing = read_table(spark, tables, "landing_customers").limit(0)
    root = fresh_dir(spark, "t-cycles")
    for day, value in enumerate("abc", 1):
        paths = REP.replicate_scd2_cycle(_customer(spark, value, f"2026-01-0{day}"), landing, root, T(f"2026-02-0{day}"),
                                         as_landed=REP.customers_as_landed, state_root=f"{root}/state" if with_state else None)
    history = read_history_log(spark, paths["state"], ["customer_id"]) if with_state else spark.read.parquet(paths["history"])
    assert sorted((r.version, r.company_name, r.is_current) for r in history.collect()) == [(1, "a", False), (2, "b", False), (3, "c", True)]


def test_history_mode_cycle_folds_into_existing_state(spark, tables):
    landing, state = read_table(spark, tables, "landing_customers"), fresh_dir(spark, "t-state")
    refresh_history_log(landing, state, 1, ["customer_id"])
    paths = REP.replicate_scd2_cycle(read_table(spark, tables, "src_customers"), landing, fresh_dir(spark, "t-cycle"),
                                     REP.SCD2_CYCLE_AT, as_landed=REP.customers_as_landed, state_root=state)
    grown = landing.unionByName(spark.read.parquet(paths["landing_cycle"]))
    assert_same_rows(rows_of_spark(read_history_log(spark, state, ["customer_id"]).drop(FIRST_INGEST)),
                     rows_of_spark(scd2_history(grown, ["customer_id"])), "cycle into state")


def test_a_log_stays_readable_when_columns_change_their_type(spark):
    root = fresh_dir(spark, "t-wider")
    for version, (schema, row) in enumerate([("id int, price decimal(6,2), code int", (1, decimal.Decimal("1.50"), 7)),
                                             ("id long, price decimal(12,4), code string", (2**40, decimal.Decimal("2.1234"), "x9")),
                                             ("id int, added boolean", (3, True))], 1):
        write_version(spark.createDataFrame([row], schema), root, version)
    log = read_log(spark, root)
    assert dict(log.dtypes) == {"id": "bigint", "price": "decimal(12,4)", "code": "string", "added": "boolean"}
    assert {tuple(r) for r in log.collect()} == {(1, decimal.Decimal("1.5"), "7", None), (2**40, decimal.Decimal("2.1234"), "x9", None), (3, None, None, True)}


def test_tables_without_cursor_are_replicated_in_every_cycle(spark):
    root = fresh_dir(spark, "t-nocursor")
    names = spark.createDataFrame([("a", "things")], "table_schema string, table_name string")
    for day, value in ((1, "old"), (2, "old"), (3, "new")):
        rows = spark.createDataFrame([(1, value), (2, "same")], "id long, v string")
        (done,) = REP.replicate_schema(spark, names, lambda _: rows, root, "scd2", T(f"2026-01-0{day}")).collect()
        assert (done.status, done.rows_landed) == ("ok", 2)
    history = read_latest_version(spark, f"{root}/a/things/tables/history")
    assert sorted((r.id, r.v, r.version) for r in history.collect()) == [(1, "new", 2), (1, "old", 1), (2, "same", 1)]
