"""Type-2 history against SQL that states it, plus its laws on small built rows."""

import datetime as dt

from pyspark.sql import functions as F

from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import duck
from tidemark.operators.scd2 import history_by_ingest_time, scd2_current, scd2_history
from tidemark.plans import history as H
from tidemark.sources.tables import read_table


def test_customer_history_matches_sql(spark, tables):
    con = duck(tables)
    assert_same_rows(rows_of_spark(H.customer_history_job(spark, tables)),
                     rows_of_duck(con, H.CUSTOMER_HISTORY_SQL), "history")


def test_customer_current_matches_sql(spark, tables):
    con = duck(tables)
    assert_same_rows(rows_of_spark(H.customer_current_job(spark, tables)),
                     rows_of_duck(con, H.CUSTOMER_CURRENT_SQL), "current")


def test_order_history_and_current_match_sql(spark, tables):
    con = duck(tables)
    assert_same_rows(rows_of_spark(H.order_history_job(spark, tables)),
                     rows_of_duck(con, H.ORDER_HISTORY_SQL), "order history")
    assert_same_rows(rows_of_spark(H.order_current_job(spark, tables)),
                     rows_of_duck(con, H.ORDER_CURRENT_SQL), "order current")


def test_hot_key_split_gives_identical_history(spark, tables):
    land = read_table(spark, tables, "landing_customers")
    whole = rows_of_spark(scd2_history(land, ["customer_id"]))
    split = rows_of_spark(scd2_history(land, ["customer_id"], hot_rows=7))
    assert_same_rows(split, whole, "split")


def test_rejects_and_history_partition_the_log(spark, tables):
    land = read_table(spark, tables, "landing_customers")
    rejects = H.customer_rejects_job(spark, tables)
    assert rejects.columns == land.columns
    bad = {r[0] for r in rejects.select("updated_at").distinct().collect()}
    assert None in bad and "" in bad and "yesterday" in bad and "2025-13-45 25:61:00" in bad


def _log(spark, rows):
    schema = ("k long, v string, updated_at string, is_deleted string, "
              "source_system string, ingested_at timestamp_ntz")
    return spark.createDataFrame(rows, schema)


def t(s):
    return dt.datetime.fromisoformat(s)


def test_edge_cases_on_built_rows(spark):
    # Change-log rows made up for the test, including unreadable cursors.
    rows = [
        # key 1: A, then B, then a late row between them, then a replay of A
        (1, "A", "2024-01-01 00:00:00", "false", "S", t("2024-02-01 00:00:00")),
        (1, "B", "1704240000000", "0", "S", t("2024-02-02 00:00:00")),          # 2024-01-03 epoch ms
        (1, "L", "2024-01-02T00:00:00", None, "S", t("2024-02-03 00:00:00")),   # late, slots between
        (1, "A", "2024-01-01 00:00:00", "FALSE ", "S", t("2024-02-04 00:00:00")),  # replay, flag spelled differently
        # key 2: delete then come back
        (2, "X", "2024-01-01 00:00:00", "f", "S", t("2024-02-01 00:00:00")),
        (2, "X", "2024-01-05 00:00:00", "true", "S", t("2024-02-02 00:00:00")),
        (2, "Y", "2024-01-09 00:00:00", "n", "S", t("2024-02-03 00:00:00")),
        # key 3: deleted last, unreadable cursors
        (3, "Z", "2024-01-01 00:00:00", "yes", "S", t("2024-02-01 00:00:00")),
        (3, "Z", "n/a", "f", "S", t("2024-02-01 00:00:00")),
        (3, "Z", None, "f", "S", t("2024-02-01 00:00:00")),
        # key 4: two rows tied on cursor
        (4, "P", "2024-01-01 00:00:00", None, "S", t("2024-02-01 00:00:00")),
        (4, "Q", "2024-01-01 00:00:00", None, "S", t("2024-02-01 00:00:00")),
    ]
    land = _log(spark, rows)
    lineage = ("source_system", "ingested_at")
    h = scd2_history(land, ["k"], lineage=lineage).orderBy("k", "version").collect()
    k1 = [r for r in h if r.k == 1]
    assert [r.v for r in k1] == ["A", "L", "B"]
    assert [r.version for r in k1] == [1, 2, 3]
    assert k1[0].effective_to == k1[1].effective_from == t("2024-01-02 00:00:00")
    assert k1[2].effective_from == t("2024-01-03 00:00:00")
    assert k1[2].effective_to == t("9999-12-31 00:00:00") and k1[2].is_current
    k2 = [r for r in h if r.k == 2]
    assert [r.is_deleted for r in k2] == [False, True, False]
    k3 = [r for r in h if r.k == 3]
    assert len(k3) == 1 and k3[0].is_deleted and k3[0].is_current
    k4 = [r for r in h if r.k == 4]
    assert len(k4) == 2 and k4[0].effective_from == k4[0].effective_to
    assert sum(r.is_current for r in k4) == 1
    cur = {r.k: r.v for r in scd2_current(scd2_history(land, ["k"], lineage=lineage)).collect()}
    assert cur == {1: "B", 2: "Y", 4: "Q"}


def test_row_order_and_repeats_do_not_matter(spark, tables):
    land = read_table(spark, tables, "landing_customers")
    base = rows_of_spark(scd2_history(land, ["customer_id"]))
    shuffled = land.union(land.filter(F.col("customer_id") % 7 == 0)).orderBy(F.rand(3))
    assert_same_rows(rows_of_spark(scd2_history(shuffled, ["customer_id"])), base, "repeats")


def test_history_by_ingest_time_keeps_returning_values(spark):
    rows = [(1, "A", None, None, "S", t("2024-01-01 00:00:00")),
            (1, "A", None, None, "S", t("2024-01-02 00:00:00")),
            (1, "B", None, None, "S", t("2024-01-03 00:00:00")),
            (1, "A", None, None, "S", t("2024-01-04 00:00:00"))]
    land = _log(spark, rows).drop("updated_at", "is_deleted")
    for hot in (None, 1):
        h = history_by_ingest_time(land, ["k"], then_by=(), lineage=("source_system", "ingested_at"),
                                   hot_rows=hot).orderBy("version").collect()
        assert [r.v for r in h] == ["A", "B", "A"]
        assert [r.effective_from for r in h] == [t("2024-01-01 00:00:00"), t("2024-01-03 00:00:00"),
                                                 t("2024-01-04 00:00:00")]
        assert [r.is_current for r in h] == [False, False, True]


def test_asof_lookup_with_split_keys_matches_unsplit(spark, tables):
    from tidemark.operators.asof import asof_lookup
    from tidemark.plans.history import customer_history, order_history
    from tidemark.operators.scd2 import latest_versions
    orders = latest_versions(order_history(spark, tables)).select("order_id", "customer_id", "order_date")
    versions = customer_history(spark, tables).select(
        "customer_id", "industry", F.col("version").alias("v"), "effective_from", "effective_to")
    whole = rows_of_spark(asof_lookup(orders, versions, ["customer_id"], "order_date", ["industry", "v"]))
    split = rows_of_spark(asof_lookup(orders, versions, ["customer_id"], "order_date", ["industry", "v"],
                                      hot_rows=5))
    assert_same_rows(split, whole, "asof split")
    assert sum(1 for r in whole if r[4] is not None) > len(whole) // 2


def test_consecutive_changes_with_split_keys(spark, tables):
    from tidemark.plans.history_checks import customer_state_changes_job
    whole = rows_of_spark(customer_state_changes_job(spark, tables))
    spark.conf.set("tidemark.skew.hotKeyRows", "5")
    try:
        split = rows_of_spark(customer_state_changes_job(spark, tables))
    finally:
        spark.conf.unset("tidemark.skew.hotKeyRows")
    assert_same_rows(split, whole, "state changes split")


def test_check_no_gaps_with_split_keys(spark, tables):
    from tidemark.operators.checks import check_no_gaps
    h = read_table(spark, tables, "tgt_customer_history")
    assert_same_rows(rows_of_spark(check_no_gaps(h, ["customer_id"], hot_rows=2)),
                     rows_of_spark(check_no_gaps(h, ["customer_id"])), "gaps split")


def test_replay_check_reports_a_changed_history(spark, tables):
    from tidemark.operators.checks import check_replay_idempotent
    h = scd2_history(read_table(spark, tables, "landing_customers"), ["customer_id"])
    assert check_replay_idempotent(h, h).count() == 0
    broken = h.withColumn("is_current", F.when(F.col("version") == 1, True).otherwise(F.col("is_current")))
    got = {r.metric for r in check_replay_idempotent(h, broken).collect()}
    assert {"current_versions", "differing_rows"} <= got and "total_versions" not in got


def test_number_versions_and_effective_ranges(spark):
    rows = [(1, t("2024-01-03 00:00:00"), "c"), (1, t("2024-01-01 00:00:00"), "a"),
            (1, t("2024-01-02 00:00:00"), "b"), (2, t("2024-01-01 00:00:00"), "x"),
            (2, t("2024-01-01 00:00:00"), "y")]
    df = spark.createDataFrame(rows, "k long, ts timestamp_ntz, v string")
    from tidemark.operators.scd2 import effective_ranges, number_versions
    for hot in (None, 1):
        n = {(r.k, r.v): (r.version, r.is_current)
             for r in number_versions(df, ["k"], "ts", ["v"], hot_rows=hot).collect()}
        assert n == {(1, "a"): (1, False), (1, "b"): (2, False), (1, "c"): (3, True),
                     (2, "x"): (1, False), (2, "y"): (2, True)}
        e = {(r.k, r.v): r.effective_to for r in effective_ranges(df, ["k"], "ts", ["v"], hot_rows=hot).collect()}
        assert e[(1, "a")] == t("2024-01-02 00:00:00") and e[(1, "c")] == t("9999-12-31 00:00:00")
        assert e[(2, "x")] == t("2024-01-01 00:00:00")
