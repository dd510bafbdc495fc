"""Reports over a type-2 history and over landing logs.

All are aggregations with map-side partial aggregation, filters, or
distributed top-n; none gathers a key's rows in one place except where the
result itself is one value per key (the ordered trail of a column).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.cursor import ntz_epoch_seconds, open_end
from tidemark.operators.scd2 import HISTORY_COLUMNS


def scd2_summary(history: DataFrame) -> DataFrame:
    """Total, current and historical version counts and the live row count."""
    return history.agg(
        F.count(F.lit(1)).alias("total_versions"),
        F.count_if(F.col("is_current")).alias("current_versions"),
        F.count_if(~F.col("is_current")).alias("historical_versions"),
        F.count_if(F.col("is_current") & ~F.col("is_deleted")).alias("live_rows"))


def version_trail(history: DataFrame, keys: Sequence[str], column: str,
                  min_versions: int = 2) -> DataFrame:
    """Per key with at least ``min_versions`` versions: the column's values in version order.

    The trail is the per-key result itself, so its array grows with the key's
    version count; everything else is a partial aggregate.
    """
    return (history.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("version_count"),
                 F.sort_array(F.collect_list(F.struct("version", column))).alias("_trail"),
                 F.min_by(column, "version").alias(f"first_{column}"),
                 F.max_by(column, "version").alias(f"latest_{column}"))
            .filter(F.col("version_count") >= min_versions)
            .select(*keys, "version_count",
                    F.col(f"_trail.{column}").alias(f"{column}_trail"),
                    f"first_{column}", f"latest_{column}"))


def key_history(history: DataFrame, keys: Sequence[str], values: Sequence | None = None) -> DataFrame:
    """Versions of the chosen key values (all keys when ``values`` is empty), in key and version order."""
    out = history
    if values:
        if len(keys) != 1:
            raise ValueError("key values can be given for a single key column only")
        out = out.filter(F.col(keys[0]).isin(list(values)))
    return out.orderBy(*keys, "version")


def one_row_per_key(df: DataFrame, keys: Sequence[str], latest_by: str) -> DataFrame:
    """For each key the row with the greatest ``latest_by`` (NULL lowest), ordered by key.

    A max over a struct led by the ordering column: partial aggregation
    reduces each key to one row per task before the shuffle.  Ties go to the
    row that is greatest in its remaining columns, so the pick is stable.
    """
    rest = [c for c in df.columns if c not in keys]
    best = F.max(F.struct(F.col(latest_by).isNotNull().alias("_tm_has"),
                          F.col(latest_by).alias("_tm_by"), *[F.col(c) for c in rest]))
    return (df.groupBy(*keys).agg(best.alias("_tm_best"))
            .select(*keys, *[F.col("_tm_best").getField(c).alias(c) for c in rest])
            .select(*df.columns)
            .orderBy(*keys))


def tombstoned_keys(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys whose current version is a delete, with its start and the key's version count.

    In a well-formed history the current version is the last one, so its
    version number is the key's version count.
    """
    return (history.filter(F.col("is_current") & F.col("is_deleted"))
            .select(*keys, F.col("effective_from").alias("deleted_since"),
                    F.col("version").cast("long").alias("versions")))


def versions_as_of(history: DataFrame, as_of: Column | str, include_deleted: bool = False) -> DataFrame:
    """The version of every key in force at ``as_of``, without the history columns."""
    t = F.lit(as_of).cast("timestamp_ntz") if isinstance(as_of, str) else as_of
    cond = (F.col("effective_from") <= t) & (t < F.col("effective_to"))
    if not include_deleted:
        cond = cond & ~F.col("is_deleted")
    return history.filter(cond).select(*[c for c in history.columns if c not in HISTORY_COLUMNS])


def range_hours(start: str = "effective_from", end: str = "effective_to") -> Column:
    return (ntz_epoch_seconds(end) - ntz_epoch_seconds(start)) / 3600.0


def status_durations(history: DataFrame, status_col: str, key: str) -> DataFrame:
    """Per status: closed versions, distinct keys, mean and max hours spent."""
    closed = history.filter(F.col("effective_to") != open_end())
    return (closed.groupBy(status_col)
            .agg(F.count(F.lit(1)).alias("closed_versions"),
                 F.count_distinct(key).alias("orders"),
                 F.avg(range_hours()).alias("avg_hours"),
                 F.max(range_hours()).alias("max_hours")))
