"""Refresh from stored history state: exact, repeatable, and confined to touched keys."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, rows_of_spark
from tidemark.operators.scd2 import FIRST_INGEST, refresh_from_state, scd2_current, scd2_history
from tidemark.plans.history import read_current_log, read_history_log, refresh_current_log, refresh_history_log
from tidemark.session import fresh_dir
from tidemark.sources.tables import read_table

KEY = ["customer_id"]


def _batches(land):
    ing = F.col("ingested_at")
    a = F.lit("2025-06-01 00:00:00").cast("timestamp_ntz")
    b = F.lit("2026-01-01 00:00:00").cast("timestamp_ntz")
    return [land.filter(ing < a), land.filter((ing >= a) & (ing < b)),
            land.filter((ing >= b) | ing.isNull())]


def test_state_refresh_in_any_arrival_order_equals_full_build(spark, tables):
    land = read_table(spark, tables, "landing_customers")
    full = rows_of_spark(scd2_history(land, KEY))
    state = scd2_history(land.limit(0), KEY, keep_first_ingest=True)
    for batch in reversed(_batches(land)):
        state = refresh_from_state(state, batch, KEY)
        state = spark.createDataFrame(state.collect(), state.schema)
    assert_same_rows(rows_of_spark(state.drop(FIRST_INGEST)), full, "state refresh")


def test_refreshes_write_only_touched_chains_and_can_be_repeated(spark, tables):
    land = read_table(spark, tables, "landing_customers")
    root = fresh_dir(spark, "t-state")
    first, second, third = _batches(land)
    refresh_history_log(first.unionByName(second), root, 1, KEY)
    one = third.filter(F.col("customer_id") == 100007)
    path = refresh_history_log(one, root, 2, KEY)
    assert [tuple(r) for r in spark.read.parquet(path).select(*KEY).distinct().collect()] == [(100007,)]
    for version, compact_every in ((3, 50), (3, 50), (4, 2)):
        refresh_history_log(third, root, version, KEY, compact_every=compact_every)
    assert_same_rows(rows_of_spark(read_history_log(spark, root, KEY).drop(FIRST_INGEST)), rows_of_spark(scd2_history(land, KEY)), "log")


def test_stored_versions_are_read_without_sorting_a_key_in_one_task(spark, tables, capsys):
    root = fresh_dir(spark, "t-state")
    for version, batch in enumerate(_batches(read_table(spark, tables, "landing_customers")), 1):
        refresh_history_log(batch, root, version, KEY, compact_every=2)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if there were too many keys to broadcast
    try:
        read_history_log(spark, root, KEY).explain()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    plan = capsys.readouterr().out
    assert plan.count("ShuffledHashJoin") == 2 and "SortMergeJoin" not in plan


def test_a_refresh_that_died_while_writing_is_repeated(spark, tables):
    land = read_table(spark, tables, "landing_customers")
    root = fresh_dir(spark, "t-state")
    first, second, third = _batches(land)
    refresh_history_log(first, root, 1, KEY)
    broken = second.withColumn("region", F.when(F.col("customer_id") % 50 == 0, F.raise_error(F.lit("executor lost"))).otherwise(F.col("region")))
    with pytest.raises(Exception, match="executor lost"):
        refresh_history_log(broken, root, 2, KEY)
    assert_same_rows(rows_of_spark(read_history_log(spark, root, KEY).drop(FIRST_INGEST)), rows_of_spark(scd2_history(first, KEY)), "before")
    refresh_history_log(second, root, 2, KEY)
    refresh_history_log(third, root, 3, KEY)
    assert_same_rows(rows_of_spark(read_history_log(spark, root, KEY).drop(FIRST_INGEST)), rows_of_spark(scd2_history(land, KEY)), "after")


def test_current_log_follows_the_touched_keys(spark):
    schema = "id long, v string, updated_at string, is_deleted boolean, ingested_at timestamp_ntz"
    root, at = fresh_dir(spark, "t-current"), dt.datetime(2026, 1, 1)
    batches = [[(i, "a", "2026-01-01 00:00:00", False, at) for i in range(6)],
               [(1, "b", "2026-01-02 00:00:00", False, at), (2, "a", "2026-01-02 00:00:00", True, at)],
               [(1, "late", "2025-12-01 00:00:00", False, at), (2, "back", "2026-01-03 00:00:00", False, at), (3, "a", "2026-01-05 00:00:00", True, at)]]
    landed = None
    for version, rows in enumerate(batches, 1):
        batch = spark.createDataFrame(rows, schema)
        landed = batch if landed is None else landed.unionByName(batch)
        chains = spark.read.parquet(refresh_history_log(batch, root, version, ["id"]))
        for _ in range(2):  # a repeated write changes nothing
            written = refresh_current_log(chains, f"{root}/current", version, ["id"], compact_every=2)
        assert sorted(r.id for r in spark.read.parquet(written).collect()) == sorted({r[0] for r in rows})
        assert_same_rows(rows_of_spark(read_current_log(spark, f"{root}/current", ["id"])), rows_of_spark(scd2_current(scd2_history(landed, ["id"]))), "current")
