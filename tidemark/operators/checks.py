"""Integrity checks.  Each ``check_*`` returns the violating rows: empty means pass.

History invariants (a stored history, one chain per key):

* exactly one current version per key,
* versions numbered exactly 1..n,
* the last version ends on the open end ``9999-12-31 00:00:00``,
* each version ends where the next one starts (no gaps, no overlaps).

All per-key checks are aggregations with map-side partial aggregation or run
on the skew-aware key sequencing, so a key with a large share of the rows
never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.cursor import open_end
from tidemark.operators.sequence import sequence_within_key, split_hot_keys


def check_one_current(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys whose number of current versions is not 1 (NULL counts as not current)."""
    return (history.groupBy(*keys)
            .agg(F.count_if(F.coalesce(F.col("is_current"), F.lit(False))).alias("current_count"))
            .filter(F.col("current_count") != 1))


def check_version_sequence(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys whose version values, sorted, are not exactly 1, 2, ..., n."""
    per_value = (history.groupBy(*keys, "version")
                 .agg(F.count(F.lit(1)).alias("_n")))
    return (per_value.groupBy(*keys)
            .agg(F.sum("_n").alias("versions"),
                 F.max("version").alias("max_version"),
                 F.min("version").alias("_min"),
                 F.count(F.lit(1)).alias("_distinct"),
                 F.count_if(F.col("version").isNull()).alias("_nulls"))
            .filter((F.col("_nulls") > 0) | (F.col("_min") != 1)
                    | (F.col("max_version") != F.col("versions"))
                    | (F.col("_distinct") != F.col("versions")))
            .select(*keys, F.col("versions").cast("long"), "max_version"))


def check_open_ended(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys whose highest version does not end open (NULL end counts as not open).

    With several rows at the highest version the key violates unless all end open.
    """
    not_open = F.col("effective_to").isNull() | (F.col("effective_to") != open_end())
    last = (history.groupBy(*keys)
            .agg(F.max(F.struct(F.col("version"), not_open.alias("bad"),
                                F.col("effective_to"))).alias("_last")))
    return (last.filter(F.col("_last.bad"))
            .select(*keys, F.col("_last.version").alias("last_version"),
                    F.col("_last.effective_to").alias("effective_to")))


def check_no_gaps(history: DataFrame, keys: Sequence[str], hot_rows: int | None = None) -> DataFrame:
    """Adjacent versions (in version order) where the end differs from the next start."""
    order = ["version", "effective_from", "effective_to"]
    parts, hot = split_hot_keys(history.select(*keys, *order), keys, order, hot_rows)
    seq = sequence_within_key(parts, keys, order, next_cols=["effective_from"], hot=hot)
    return (seq.filter(~F.col("_tm_is_last")
                       & ~F.col("effective_to").eqNullSafe(F.col("_tm_next_effective_from")))
            .select(*keys, "version", "effective_to",
                    F.col("_tm_next_effective_from").alias("next_effective_from")))


HISTORY_CHECKS = ("check_one_current", "check_version_sequence", "check_open_ended",
                  "check_no_gaps")


def history_checks(history: DataFrame, keys: Sequence[str]) -> dict[str, DataFrame]:
    """The four history invariant checks by name."""
    return {"check_one_current": check_one_current(history, keys),
            "check_version_sequence": check_version_sequence(history, keys),
            "check_open_ended": check_open_ended(history, keys),
            "check_no_gaps": check_no_gaps(history, keys)}


def validation_report(checks: dict[str, DataFrame], total_name: str | None = "total") -> DataFrame:
    """One row per check: violations and PASS/FAIL, plus an optional total row.

    Each count is a distributed aggregate; only the per-check counts meet.
    """
    counts = None
    for name, df in checks.items():
        c = df.agg(F.count(F.lit(1)).alias("violations")).select(
            F.lit(name).alias("check_name"), "violations")
        counts = c if counts is None else counts.unionByName(c)
    if total_name:
        total = counts.agg(F.sum("violations").cast("long").alias("violations")).select(
            F.lit(total_name).alias("check_name"), "violations")
        counts = counts.unionByName(total)
    return counts.select("check_name", F.col("violations").cast("long"),
                         F.when(F.col("violations") == 0, "PASS").otherwise("FAIL").alias("status"))


def sample_violations(checks: dict[str, tuple[DataFrame, Sequence[str]]], n: int = 3,
                      key: str = "customer_id") -> DataFrame:
    """The first ``n`` violations of each check in the given order, ranked 1..n.

    Each sample is a distributed top-n (``orderBy().limit()``), so only
    ``n`` rows per check ever meet.
    """
    out = None
    for name, (df, order) in checks.items():
        top = df.orderBy(*order).limit(n).withColumn("check_name", F.lit(name))
        # At most n rows per check reach this window.
        w = Window.partitionBy("check_name").orderBy(*order)
        ranked = top.select("check_name", F.row_number().over(w).cast("int").alias("rank"), F.col(key))
        out = ranked if out is None else out.unionByName(ranked)
    return out


def check_lineage(landed: dict[str, tuple[DataFrame, str]], system: str) -> DataFrame:
    """Landed rows whose ``source_system`` is not ``system`` (exact) or with no ``ingested_at``."""
    out = None
    for table, (df, key) in landed.items():
        bad = (df.filter(~F.col("source_system").eqNullSafe(F.lit(system))
                         | F.col("ingested_at").isNull())
               .select(F.lit(table).alias("table_name"), F.col(key).cast("long").alias("key_value"),
                       "source_system", "ingested_at"))
        out = bad if out is None else out.unionByName(bad)
    return out


def check_keys_current(history: DataFrame, expected: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Expected keys with no current version in ``history``."""
    current = history.filter(F.col("is_current")).select(*keys)
    return expected.select(*keys).distinct().join(current, list(keys), "left_anti")


def check_soft_deletes(history: DataFrame, deleted_keys: DataFrame,
                       keys: Sequence[str]) -> DataFrame:
    """Deleted keys whose history has fewer than two versions (lost tombstone or past)."""
    counts = history.groupBy(*keys).agg(F.count(F.lit(1)).alias("versions"))
    return (deleted_keys.select(*keys).distinct().join(counts, list(keys), "left")
            .select(*keys, F.coalesce(F.col("versions"), F.lit(0)).cast("long").alias("versions"))
            .filter(F.col("versions") < 2))


def replay_counts(history: DataFrame) -> DataFrame:
    """Headline counts of one history as (metric, value) rows."""
    s = history.agg(F.count(F.lit(1)).alias("total_versions"),
                    F.count_if(F.col("is_current")).alias("current_versions"),
                    F.count_if(F.col("is_current") & ~F.col("is_deleted")).alias("live_rows"))
    return s.select(F.inline(F.array(*[F.struct(F.lit(m).alias("metric"),
                                                F.col(m).cast("long").alias("value"))
                                       for m in ("total_versions", "current_versions",
                                                 "live_rows")])))


def check_replay_idempotent(before: DataFrame, after: DataFrame) -> DataFrame:
    """Counts that a replay changed, and the number of rows in one history but not the other.

    Only metrics that differ appear, so an idempotent replay returns no rows.
    """
    b = replay_counts(before).withColumnRenamed("value", "before_value")
    a = replay_counts(after).withColumnRenamed("value", "after_value")
    metrics = b.join(a, "metric").filter(F.col("before_value") != F.col("after_value"))
    # Each distinct row weighs +1 per copy before and -1 per copy after.
    weighed = before.withColumn("_tm_weight", F.lit(1)).unionByName(after.withColumn("_tm_weight", F.lit(-1)))
    rest = weighed.groupBy(*before.columns).agg(F.sum("_tm_weight").alias("_tm_weight")).filter("_tm_weight <> 0")
    only = lambda sign: F.coalesce(F.sum(F.greatest(F.lit(0), sign * F.col("_tm_weight"))), F.lit(0)).cast("long")
    rows = (rest.agg(only(1).alias("before_value"), only(-1).alias("after_value"))
            .select(F.lit("differing_rows").alias("metric"), "before_value", "after_value")
            .filter(F.col("before_value") + F.col("after_value") > 0))
    return metrics.unionByName(rows)
