"""A key holding a third of all rows is spread over several tasks, with identical results."""

from pyspark.sql import functions as F

from tests.compare import assert_same_rows, rows_of_spark
from tidemark.operators.scd2 import refresh_from_state, scd2_history
from tidemark.operators.sequence import find_hot_keys, split_hot_keys
from tidemark.sources.tables import read_table


def _skewed(spark, tables):
    """The landing log plus copies of other customers' changes re-keyed to one customer.

    The copies carry other customers' values, so most are distinct versions;
    one customer then holds about a third of all rows.
    """
    land = read_table(spark, tables, "landing_customers")
    n = land.count()
    extra = (land.filter(F.col("customer_id") != 100007).limit(n // 2)
             .withColumn("customer_id", F.lit(100007).cast("long")))
    return land.unionByName(extra)


def test_hot_key_rows_are_spread_over_tasks(spark, tables):
    skewed = _skewed(spark, tables)
    total = skewed.count()
    hot = skewed.filter(F.col("customer_id") == 100007).count()
    assert hot * 3 >= total
    ts = F.col("ingested_at")
    parts, hot_rows_filter = split_hot_keys(skewed.withColumn("t", ts), ["customer_id"], ["t", "updated_at", "company_name"],
                                            hot_rows=hot // 8)
    assert hot_rows_filter is not None
    # Adaptive execution would merge these small partitions into one; keep them apart here.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sizes = (parts.withColumn("p", F.spark_partition_id())
                 .filter(F.col("customer_id") == 100007).groupBy("p").count().collect())
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(sizes) >= 4
    assert max(r["count"] for r in sizes) < hot / 2


def test_history_of_a_hot_key_is_identical_when_split(spark, tables):
    skewed = _skewed(spark, tables)
    whole = rows_of_spark(scd2_history(skewed, ["customer_id"]))
    split = rows_of_spark(scd2_history(skewed, ["customer_id"], hot_rows=500))
    assert_same_rows(split, whole, "hot split")


def _largest_share(df, rows):
    """The largest number of ``rows`` (a filter) that meet in one task."""
    return df.filter(rows).groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def _log(spark, rows, start="2025-01-01 00:00:00"):
    """A made-up change log of one hot key with ``rows`` versions at one instant and one in the far future."""
    at = F.lit(start).cast("timestamp_ntz")
    log = spark.range(rows).select(F.lit(1).alias("k"), F.col("id").cast("string").alias("v"), at.alias("updated_at"), at.alias("ingested_at"))
    future = spark.createDataFrame([(1, "last")], "k int, v string").select(
        "k", "v", F.lit("9999-01-01 00:00:00").cast("timestamp_ntz").alias("updated_at"), at.alias("ingested_at"))
    return log.unionByName(future)


def test_rows_of_one_instant_and_a_far_future_row_still_spread(spark):
    log = _log(spark, 4000)
    parts, _ = split_hot_keys(log, ["k"], ["updated_at", "v"], hot_rows=500)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert _largest_share(parts, F.col("k") == 1) < 2500
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    history = scd2_history(log, ["k"], lineage=("ingested_at",), hot_rows=500)
    assert_same_rows(rows_of_spark(history), rows_of_spark(scd2_history(log, ["k"], lineage=("ingested_at",))), "one instant")


def test_a_log_without_cursor_merges_replays_across_cuts(spark):
    # Made-up rows: the value a returns after b, which is a replay when nothing orders the versions.
    rows = [(1, v, f"2025-01-0{d} 00:00:00") for d, v in enumerate("abacab", 1)]
    log = spark.createDataFrame(rows, "k int, v string, at string").select("k", "v", F.to_timestamp_ntz("at").alias("ingested_at"))
    build = lambda hot: rows_of_spark(scd2_history(log, ["k"], cursor=None, lineage=("ingested_at",), hot_rows=hot))
    assert len(build(None)) == 3
    assert_same_rows(build(1), build(None), "without cursor")


def test_thousands_of_hot_composite_keys(spark):
    log = spark.range(12_000).select(
        (F.col("id") % 4000).alias("a"), (F.col("id") % 4000).cast("string").alias("b"), F.col("id").alias("v"),
        F.timestamp_add("SECOND", "id", F.lit("2025-01-01 00:00:00").cast("timestamp_ntz")).alias("updated_at"))
    log = log.withColumn("ingested_at", F.col("updated_at"))
    build = lambda hot: scd2_history(log, ["a", "b"], lineage=("ingested_at",), hot_rows=hot)
    assert_same_rows(rows_of_spark(build(2)), rows_of_spark(build(None)), "composite keys")


def test_a_key_too_large_for_one_task_is_cut_without_settings(spark):
    log = spark.range(600_000).select(F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id")).alias("k"))
    assert [row.k for row in find_hot_keys(log, ["k"]).collect()] == [0]


def test_stored_versions_of_a_refreshed_key_are_shared_by_tasks(spark):
    log = _log(spark, 4000)
    old, new = log.filter("v < '2'"), log.filter("v >= '2'")
    build = lambda rows: scd2_history(rows, ["k"], lineage=("ingested_at",), keep_first_ingest=True)
    refreshed = refresh_from_state(build(old), new, ["k"], lineage=("ingested_at",), hot_rows=500)
    # Written between the join that finds them and the grouping, which would else run on a whole key in one task.
    assert any("stored-versions" in path for path in refreshed.inputFiles())
    assert_same_rows(rows_of_spark(refreshed), rows_of_spark(build(log)), "refreshed hot key")
