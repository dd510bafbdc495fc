"""Database polls, scheduled mirrors and delete sweeps on made-up rows, with failures and repeats."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, rows_of_spark
from tidemark.operators.reconcile import row_changes
from tidemark.plans.history import read_current_log, read_history_log, refresh_current_log, refresh_history_log, sweep_hard_deletes
from tidemark.plans.mirrors import MirrorSchedule, stored_copies
from tidemark.plans.reconcile import resync
from tidemark.session import fresh_dir
from tidemark.sources.tables import committed_versions, read_latest_version

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
SCHEMA = "id long, v string, updated_at timestamp_ntz"


def at(day, hour=0):
    return dt.datetime(2026, 1, day, hour)


def test_scheduled_mirrors_keep_the_newest_copies(spark):
    root = fresh_dir(spark, "t-schedule")
    source = lambda n: spark.createDataFrame([(i, "a", at(1)) for i in range(n)], SCHEMA)
    MirrorSchedule(spark, root).run_cycle({"things": source(9)}, at(1))  # by an earlier process
    schedule = MirrorSchedule(spark, root, keep=2)
    assert schedule.run_cycle({"things": source(1)}, at(2)) == {"things": True}
    reader = read_latest_version(spark, f"{root}/things")
    assert schedule.run_cycle({"things": source(1)}, at(3)) == {"things": False}
    assert schedule.run_cycle({"things": source(2)}, at(4)) == {"things": True}
    assert reader.count() == 1
    broken = source(3).withColumn("v", F.when(F.col("id") == 2, F.raise_error(F.lit("lost connection"))).otherwise(F.col("v")))
    assert schedule.run_cycle({"things": broken, "other": source(0)}, at(5)) == {"other": True, "things": None}
    assert read_latest_version(spark, f"{root}/things").count() == 2
    assert schedule.run_cycle({"things": source(3)}, at(6)) == {"things": True}
    copies = stored_copies(spark, root, ["things", "other"]).collect()
    assert sorted((r.table_name, r.loaded_at.day, r.row_count, int(r.key_total), r.is_newest) for r in copies) == [
        ("other", 5, 0, 0, True), ("things", 1, 9, 36, False), ("things", 4, 2, 1, False), ("things", 6, 3, 3, True)]


def test_swept_keys_stay_deleted_until_they_land_again(spark):
    root, schema = fresh_dir(spark, "t-sweep"), f"{SCHEMA}, ingested_at timestamp_ntz"
    land = lambda version, *rows: refresh_current_log(spark.read.parquet(refresh_history_log(
        spark.createDataFrame([(*r, r[2]) for r in rows], schema), root, version, ["id"], delete_flag=None)), f"{root}/current", version, ["id"])
    land(1, (1, "a", at(1)), (1, "b", at(2)), (2, "a", at(1)), (3, "future", at(20)))
    source = spark.createDataFrame([(2,)], "id long")
    sweep = lambda version: refresh_current_log(spark.read.parquet(sweep_hard_deletes(source, root, version, ["id"], at(10))), f"{root}/current", version, ["id"])
    sweep(2)
    state = lambda: rows_of_spark(read_history_log(spark, root, ["id"]))
    swept = state()
    sweep(3)
    assert_same_rows(state(), swept, "second sweep")
    chain = lambda key: [(r.v, r.is_deleted, r.effective_from, r.effective_to, r.is_current) for r in
                         read_history_log(spark, root, ["id"]).filter(F.col("id") == key).orderBy("version").collect()]
    end = dt.datetime(9999, 12, 31)
    assert chain(1) == [("a", False, at(1), at(2), False), ("b", False, at(2), at(10), False), ("b", True, at(10), end, True)]
    assert chain(3) == [("future", False, at(20), at(20), False), ("future", True, at(20), end, True)]
    current = lambda: sorted(r.id for r in read_current_log(spark, f"{root}/current", ["id"]).collect())
    assert current() == [2]
    land(4, (1, "a", at(1)), (3, "back", at(21)))  # a replay does not revive a key, a newer row does
    assert current() == [2, 3] and len(chain(1)) == 3 and chain(1)[-1][1]


def test_resync_applies_only_the_differences(spark):
    target = fresh_dir(spark, "t-resync")
    wanted = spark.createDataFrame([(1, "a", at(1)), (2, None, at(1)), (3, "c", None), (4, "new", at(1))], SCHEMA)
    replica = spark.createDataFrame([(1, "a", at(1)), (2, "b", at(2)), (3, "c", None), (5, "old", at(1))], SCHEMA)
    changes = resync(wanted, replica, target, ["id"])
    assert sorted(tuple(r) for r in changes.collect()) == [(2, "update", "v,updated_at"), (4, "insert", None), (5, "delete", None)]
    corrected = read_latest_version(spark, target)
    assert_same_rows(rows_of_spark(corrected), rows_of_spark(wanted), "replica")
    assert row_changes(wanted, corrected, ["id"]).isEmpty()
    resync(wanted, corrected, target, ["id"])
    assert committed_versions(spark, target) == [1]
    with pytest.raises(Exception, match="(?i)column"):
        row_changes(wanted.drop("v"), replica, ["id"]).collect()
