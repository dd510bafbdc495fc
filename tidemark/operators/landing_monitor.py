"""Monitoring of landing change logs: fingerprints, replays, late rows, volume and latency.

Every report is an aggregation with map-side partial aggregation, a
distributed top-n, or runs on the skew-aware key sequencing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.cursor import ntz_epoch_micros, ntz_epoch_seconds
from tidemark.functions.hashing import row_fingerprint
from tidemark.operators.scd2 import data_columns
from tidemark.operators.sequence import SUB, split_hot_keys, window_keys


def row_hash(df: DataFrame, keep: Sequence[str], cols: Sequence[str] | None = None,
             encoding: str = "plain") -> DataFrame:
    """``keep`` columns and the MD5 fingerprint of the data columns (all but lineage)."""
    cols = list(cols or data_columns(df))
    return df.select(*keep, row_fingerprint(cols, encoding).alias("row_hash"))


def plain_hash_collisions(df: DataFrame, keys: Sequence[str],
                          cols: Sequence[str] | None = None) -> DataFrame:
    """Groups of (key, plain hash) that hold rows differing in some data column.

    Such groups would be merged by deduplication on the plain hash, losing a
    version.  Distinct data rows are counted exactly (NULL differs from empty).
    """
    cols = list(cols or data_columns(df))
    distinct_rows = df.select(*cols).distinct()
    return (distinct_rows.withColumn("row_hash", row_fingerprint(cols, "plain"))
            .groupBy(*keys, "row_hash").agg(F.count(F.lit(1)).alias("variants"))
            .filter(F.col("variants") > 1))


def replayed_rows(versioned: DataFrame, keys: Sequence[str], version_cols: Sequence[str]) -> DataFrame:
    """Per key with at least one repeat: landed rows, distinct versions and replays."""
    per_version = versioned.groupBy(*keys, *[c for c in version_cols if c not in keys]).agg(
        F.count(F.lit(1)).alias("_n"))
    return (per_version.groupBy(*keys)
            .agg(F.sum("_n").cast("long").alias("landing_rows"),
                 F.count(F.lit(1)).cast("long").alias("versions"))
            .withColumn("replays", F.col("landing_rows") - F.col("versions"))
            .filter(F.col("replays") > 0))


def late_arrivals(rows: DataFrame, keys: Sequence[str], time_col: str, ingest_col: str,
                  hot_rows: int | None = None) -> DataFrame:
    """Rows ingested after a row of the same key with a later version time had landed.

    ``newest_before`` is the greatest version time among the key's rows
    ingested strictly earlier.  Runs per (key, sub-range of ingestion time);
    hot keys carry the maximum of earlier sub-ranges through a small summary.
    """
    keys = list(keys)
    base = rows.filter(F.col(time_col).isNotNull() & F.col(ingest_col).isNotNull())
    parts, hot = split_hot_keys(base.withColumn("_tm_im", ntz_epoch_micros(ingest_col)), keys,
                                ["_tm_im"], hot_rows)
    w = (Window.partitionBy(*window_keys(keys, hot)).orderBy("_tm_im")
         .rangeBetween(Window.unboundedPreceding, -1))
    local = parts.withColumn("_tm_local", F.max(time_col).over(w))
    if hot is not None:
        sw = Window.partitionBy(*keys).orderBy(SUB).rowsBetween(Window.unboundedPreceding, -1)
        carry = (parts.filter(hot).groupBy(*keys, SUB).agg(F.max(time_col).alias("_tm_m"))
                 .select(*keys, SUB, F.max("_tm_m").over(sw).alias("_tm_carry")))
        out = local.join(carry, [*keys, SUB], "left")
        newest = F.greatest(F.col("_tm_local"), F.col("_tm_carry"))
    else:
        out, newest = local, F.col("_tm_local")
    return (out.withColumn("newest_before", newest)
            .filter(F.col(time_col) < F.col("newest_before"))
            .select(*keys, F.col(time_col).alias("version_ts"), F.col(ingest_col).alias("ingested_at"),
                    "newest_before"))


def daily_change_volume(logs: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Rows and distinct keys per landed source table and ingestion day."""
    union = None
    for df, key in logs.values():
        part = df.select("source_table", F.to_date("ingested_at").alias("day"),
                         F.col(key).cast("long").alias("_tm_key"))
        union = part if union is None else union.unionByName(part)
    return (union.groupBy("source_table", "day")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("_tm_key").alias("keys")))


def busiest_keys(logs: Mapping[str, tuple[DataFrame, str]], n: int = 10) -> DataFrame:
    """Per table the ``n`` keys with most rows (ties to the smaller key), ranked."""
    out = None
    for table, (df, key) in logs.items():
        counts = (df.filter(F.col(key).isNotNull()).groupBy(key)
                  .agg(F.count(F.lit(1)).alias("rows")))
        top = counts.orderBy(F.col("rows").desc(), F.col(key).asc()).limit(n)
        # At most n rows per table reach this window.
        w = Window.partitionBy(F.lit(table)).orderBy(F.col("rows").desc(), F.col(key).asc())
        ranked = top.select(F.lit(table).alias("table_name"),
                            F.row_number().over(w).cast("int").alias("rank"),
                            F.col(key).cast("long").alias("key_value"), "rows")
        out = ranked if out is None else out.unionByName(ranked)
    return out


def ingest_lag_quantiles(logs: Mapping[str, tuple[DataFrame, str]],
                         accuracy: int = 10_000) -> DataFrame:
    """Per table: rows with both times, and approximate p50/p90/p99 lag in seconds.

    ``logs`` maps a table name to (rows, version time column); the rank error
    of each quantile is about 1/``accuracy`` of the rows.
    """
    out = None
    for table, (df, vt) in logs.items():
        lag = (ntz_epoch_seconds("ingested_at") - ntz_epoch_seconds(vt)).alias("lag")
        lags = df.filter(F.col("ingested_at").isNotNull() & F.col(vt).isNotNull()).select(lag)
        q = lags.agg(F.count(F.lit(1)).alias("rows_used"),
                     F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy).alias("_q"))
        row = q.select(F.lit(table).alias("table_name"), "rows_used",
                       F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                       F.col("_q")[2].alias("p99"))
        out = row if out is None else out.unionByName(row)
    return out


def approx_distinct_keys(logs: Mapping[str, tuple[DataFrame, str]], rsd: float = 0.01) -> DataFrame:
    """Per table and replication mode: exact rows and approximate distinct keys."""
    out = None
    for table, (df, key) in logs.items():
        agg = (df.groupBy("replication_mode")
               .agg(F.count(F.lit(1)).alias("rows"),
                    F.approx_count_distinct(key, rsd).alias("distinct_keys"))
               .select(F.lit(table).alias("table_name"), "replication_mode", "rows", "distinct_keys"))
        out = agg if out is None else out.unionByName(agg)
    return out
