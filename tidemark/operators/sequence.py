"""Per-key ordering that stays balanced when one key holds many rows.

History building, change tracking and as-of lookups all need each key's rows
in order, with a running number and the neighbouring rows.  A window
partitioned by key alone sends every key to a single task, so a key that holds
a third of a table would be sorted by one task.

``split_hot_keys`` counts rows per key (a partial aggregate, so the shuffle
carries one row per key and task).  The rows of keys with more than ``hot_rows``
rows are range-partitioned on the key and the full order of its rows, which cuts
a key at quantiles of its own rows: rows that bunch up in time, or share one
instant, spread like any others.  ``sequence_within_key`` numbers the rows of each
cut with an ordinary window and stitches neighbouring cuts together with a small
summary built from the hot rows only (one row per hot key and cut): running-number
offsets and the first and last rows for lead and lag across a cut.  When no key is
hot nothing is split: rows are partitioned on the key alone and no summary is
built, so the plan is one shuffle and one window.

The hot keys are a written table that is joined like any other, so there may be
any number of them.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import materialize

SUB = "_tm_sub"
HOT = "_tm_hot"
SEQ = "_tm_seq"
IS_FIRST = "_tm_is_first"
IS_LAST = "_tm_is_last"

#: A task takes about 1 KB of memory for each row that it aggregates and sorts, so a whole key stays near 200 MB.
DEFAULT_HOT_ROWS = 200_000


def hot_key_rows(df: DataFrame) -> int:
    """Row count above which a key is split; set ``tidemark.skew.hotKeyRows`` to tune."""
    return int(df.sparkSession.conf.get("tidemark.skew.hotKeyRows", str(DEFAULT_HOT_ROWS)))


def find_hot_keys(df: DataFrame, keys: Sequence[str], hot_rows: int | None = None) -> DataFrame | None:
    """The keys with more than ``hot_rows`` rows as a written table, or None when there are none."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_tm_rows"))
    hot = counts.filter(F.col("_tm_rows") > (hot_rows or hot_key_rows(df))).select(*keys)
    return None if hot.isEmpty() else materialize(hot, "hot-keys")


def partition_by_key(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str],
                     hot: DataFrame | None) -> tuple[DataFrame, Column | None]:
    """Partition rows for per-key windows, cutting the keys in ``hot`` along ``order_cols``.

    Returns the rows and a predicate that selects those of hot keys (None when
    ``hot`` is None; then nothing is added and rows are hash-partitioned on the keys
    alone).  Otherwise the number of its cut is added to every row and rows are
    hash-partitioned on keys and cut.  The cut rows are written once, so a retried
    task finds them in the same cut.
    """
    keys = list(keys)
    if hot is None:
        return df.repartition(*keys), None
    named = hot.select(*[F.col(k).alias(f"_tm_hot_{i}") for i, k in enumerate(keys)])
    is_hot = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_tm_hot_{i}")) for i, k in enumerate(keys)])
    cold = df.join(named, is_hot, "left_anti").withColumn(SUB, F.lit(0)).withColumn(HOT, F.lit(False))
    order = [F.col(c).asc_nulls_first() for c in [*keys, *order_cols]]
    # A given number of cuts is kept; adaptive execution would merge small ones.
    cuts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cut = materialize(df.join(named, is_hot, "left_semi").repartitionByRange(cuts, *order)
                      .withColumn(SUB, F.spark_partition_id()), "hot-rows").withColumn(HOT, F.lit(True))
    return cold.unionByName(cut).repartition(*keys, SUB), F.col(HOT)


def split_hot_keys(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str],
                   hot_rows: int | None = None) -> tuple[DataFrame, Column | None]:
    """:func:`partition_by_key` with the keys of more than ``hot_rows`` rows as hot keys."""
    return partition_by_key(df, keys, order_cols, find_hot_keys(df, keys, hot_rows))


def window_keys(keys: Sequence[str], hot) -> list[str]:
    """Partitioning columns of per-key windows after :func:`split_hot_keys`."""
    return [*keys, SUB] if hot is not None else list(keys)


def sequence_within_key(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str],
                        next_cols: Sequence[str] = (), prev_cols: Sequence[str] = (),
                        hot: Column | None = None,
                        next_prefix: str = "_tm_next_",
                        prev_prefix: str = "_tm_prev_") -> DataFrame:
    """Number each key's rows 1..n in ``order_cols`` order and attach neighbours.

    ``df`` must come from :func:`split_hot_keys` (directly or through
    operations that keep its partitioning, such as a grouping that includes
    the keys and the sub-range).  ``order_cols`` are column names sorted
    ascending with NULLs first and must give a total order.  Adds ``_tm_seq``
    (1..n per key), ``_tm_is_first``, ``_tm_is_last`` and, for every column
    ``c`` in ``next_cols`` / ``prev_cols``, the next / previous row's value as
    ``<prefix><c>`` (NULL at the ends of a key).  ``hot`` is the hot-row
    predicate from :func:`split_hot_keys`; with None no key was split and no
    summary is built.
    """
    keys = list(keys)
    order = [F.col(c).asc_nulls_first() for c in order_cols]
    has_hot = hot is not None
    w = Window.partitionBy(*window_keys(keys, hot)).orderBy(*order)
    out = (df.withColumn("_tm_rn", F.row_number().over(w))
           .withColumn("_tm_has_next", F.lead(F.lit(1)).over(w).isNotNull()))
    for c in next_cols:
        out = out.withColumn(f"_tm_ln_{c}", F.lead(c).over(w))
    for c in prev_cols:
        out = out.withColumn(f"_tm_lp_{c}", F.lag(c).over(w))

    if has_hot:
        # Hot rows only: count, first and last row of every (key, sub-range),
        # as min and max of a struct led by the ordering columns.
        aggs = [F.count(F.lit(1)).alias("_tm_cnt")]
        lead_col = order_cols[0]
        if list(next_cols) == [lead_col]:
            # The first row's value of the leading order column is its minimum:
            # a hash aggregate instead of a sort over structs.
            aggs.append(F.struct(F.min(lead_col).alias(lead_col)).alias("_tm_first"))
        elif next_cols:
            aggs.append(F.min(F.struct(*[F.col(c) for c in order_cols],
                                       F.struct(*next_cols).alias("_tm_v"))).getField("_tm_v").alias("_tm_first"))
        if list(prev_cols) == [lead_col]:
            aggs.append(F.struct(F.max(lead_col).alias(lead_col)).alias("_tm_last"))
        elif prev_cols:
            aggs.append(F.max(F.struct(*[F.col(c) for c in order_cols],
                                       F.struct(*prev_cols).alias("_tm_v"))).getField("_tm_v").alias("_tm_last"))
        sw = Window.partitionBy(*keys).orderBy(SUB)
        summary = (df.filter(hot).groupBy(*keys, SUB).agg(*aggs)
                   .select(*keys, SUB,
                           F.coalesce(F.sum("_tm_cnt").over(
                               sw.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_tm_off"),
                           F.lead(SUB).over(sw).isNull().alias("_tm_last_sub"),
                           F.lag(SUB).over(sw).isNull().alias("_tm_first_sub"),
                           *([F.lead("_tm_first").over(sw).alias("_tm_nfirst")] if next_cols else []),
                           *([F.lag("_tm_last").over(sw).alias("_tm_plast")] if prev_cols else [])))
        out = out.join(summary, [*keys, SUB], "left")
        off = F.coalesce(F.col("_tm_off"), F.lit(0))
        last_sub = F.coalesce(F.col("_tm_last_sub"), F.lit(True))
        first_sub = F.coalesce(F.col("_tm_first_sub"), F.lit(True))
    else:
        off, last_sub, first_sub = F.lit(0), F.lit(True), F.lit(True)

    out = (out.withColumn(SEQ, (F.col("_tm_rn") + off).cast("long"))
           .withColumn(IS_FIRST, (F.col("_tm_rn") == 1) & first_sub)
           .withColumn(IS_LAST, ~F.col("_tm_has_next") & last_sub))
    for c in next_cols:
        across = F.col("_tm_nfirst").getField(c) if has_hot else F.lit(None)
        out = out.withColumn(f"{next_prefix}{c}",
                             F.when(F.col("_tm_has_next"), F.col(f"_tm_ln_{c}")).otherwise(across))
    for c in prev_cols:
        across = F.col("_tm_plast").getField(c) if has_hot else F.lit(None)
        out = out.withColumn(f"{prev_prefix}{c}",
                             F.when(F.col("_tm_rn") > 1, F.col(f"_tm_lp_{c}")).otherwise(across))
    helper = ["_tm_rn", "_tm_has_next", "_tm_off", "_tm_last_sub", "_tm_first_sub",
              "_tm_nfirst", "_tm_plast"]
    helper += [f"_tm_ln_{c}" for c in next_cols] + [f"_tm_lp_{c}" for c in prev_cols]
    return out.drop(*[h for h in helper if h in out.columns])
