"""As-of lookup: attach to each row the version of another table in force at its time.

The versions of a key form half-open ranges ``[effective_from, effective_to)``.
Joining on the key with a range condition compares every row of a key with
every version of that key, which explodes on a key with many rows and many
versions.  Instead both sides are unioned, ordered per key by time (a version
sorts before rows at its own start time) and each probe row takes the last
version seen, with a window.  The ordering runs on the skew-aware key
sequencing: hot keys are cut into time sub-ranges, and the last version of the
earlier sub-ranges is carried over through a small per-(key, sub-range)
summary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.sequence import SUB, split_hot_keys, window_keys


def asof_lookup(rows: DataFrame, versions: DataFrame, keys: Sequence[str], time_col: str,
                value_cols: Sequence[str], start_col: str = "effective_from",
                end_col: str = "effective_to", prefix: str = "",
                hot_rows: int | None = None) -> DataFrame:
    """Each row of ``rows`` with ``value_cols`` of the version covering ``rows[time_col]``.

    A version covers t when ``start <= t < end``; zero-length versions never
    cover.  Rows with no covering version (or a NULL key or time) get NULLs.
    ``rows`` keeps all its columns; the value columns are added with ``prefix``.
    """
    keys = list(keys)
    row_cols = rows.columns
    ver_type = versions.select(F.struct(*value_cols, F.col(end_col).alias("_tm_end"))).schema[0].dataType
    # Rows with a NULL key or time can match no version; they bypass the ordering.
    matchable = F.col(time_col).isNotNull()
    for k in keys:
        matchable = matchable & F.col(k).isNotNull()
    unmatched = rows.filter(~matchable).select(
        *row_cols, *[F.lit(None).cast(ver_type[c].dataType).alias(f"{prefix}{c}") for c in value_cols])
    probe = rows.filter(matchable).select(
        *keys, F.col(time_col).alias("_tm_t"), F.lit(1).alias("_tm_side"),
        F.struct(*row_cols).alias("_tm_row"), F.lit(None).cast(ver_type).alias("_tm_ver"))
    build = (versions.filter(F.col(start_col) < F.col(end_col))
             .select(*keys, F.col(start_col).alias("_tm_t"), F.lit(0).alias("_tm_side"),
                     F.lit(None).cast(probe.schema["_tm_row"].dataType).alias("_tm_row"),
                     F.struct(*value_cols, F.col(end_col).alias("_tm_end")).alias("_tm_ver")))
    parts, hot = split_hot_keys(probe.unionByName(build), keys, ["_tm_t", "_tm_side"], hot_rows)
    order = [F.col("_tm_t").asc(), F.col("_tm_side").asc()]
    w = (Window.partitionBy(*window_keys(keys, hot)).orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, 0))
    local = parts.withColumn("_tm_seen", F.last("_tm_ver", ignorenulls=True).over(w))

    probes = local.filter(F.col("_tm_side") == 1)
    if hot is not None:
        # Per hot (key, sub-range): the last version inside it; each sub-range
        # then carries the last version of the sub-ranges before it.
        sw = Window.partitionBy(*keys).orderBy(SUB).rowsBetween(Window.unboundedPreceding, -1)
        carry = (parts.filter(hot).groupBy(*keys, SUB)
                 .agg(F.max_by("_tm_ver", F.when(F.col("_tm_side") == 0,
                                                 F.struct("_tm_t"))).alias("_tm_lastver"))
                 .select(*keys, SUB, F.last("_tm_lastver", ignorenulls=True).over(sw).alias("_tm_carry")))
        probes = probes.join(carry, [*keys, SUB], "left")
        seen = F.coalesce(F.col("_tm_seen"), F.col("_tm_carry"))
    else:
        seen = F.col("_tm_seen")
    ver = F.when(F.col("_tm_t") < seen.getField("_tm_end"), seen)
    matched = probes.select(*[F.col("_tm_row").getField(c).alias(c) for c in row_cols],
                            *[ver.getField(c).alias(f"{prefix}{c}") for c in value_cols])
    return matched.unionByName(unmatched)
