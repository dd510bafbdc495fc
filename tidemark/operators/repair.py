"""Versions from other sources than a change log: faulty histories and full snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.cursor import open_end
from tidemark.functions.hashing import strict_row_text
from tidemark.operators.scd2 import _check_names
from tidemark.operators.sequence import IS_LAST, SEQ, sequence_within_key, split_hot_keys

REBUILT = ("effective_to", "is_current", "version")


def repair_history(history: DataFrame, keys: Sequence[str], hot_rows: int | None = None) -> DataFrame:
    """A stored history with its ranges, current flags and version numbers built anew.

    All other columns are trusted.  Rows equal in them are one version; a key's
    versions follow each other by start, then by their lowest stored number, then by
    the trusted values.
    """
    trusted = [c for c in history.columns if c not in REBUILT]
    versions = history.groupBy(*trusted).agg(F.min("version").alias("_tm_stored"))
    rest = [c for c in trusted if c not in keys and c != "effective_from"]
    order = ["effective_from", "_tm_stored", *rest]
    parts, hot = split_hot_keys(versions, keys, order, hot_rows)
    chained = sequence_within_key(parts, keys, order, next_cols=["effective_from"], hot=hot)
    rebuilt = {"effective_to": F.coalesce("_tm_next_effective_from", open_end()), "is_current": F.col(IS_LAST),
               "version": F.col(SEQ).cast("int")}
    return chained.select(*[rebuilt[c].alias(c) if c in rebuilt else F.col(c) for c in history.columns])


def snapshot_history(snapshots: DataFrame, keys: Sequence[str], taken_col: str) -> DataFrame:
    """Type-2 history, hard deletes included, of a table's full snapshots.

    ``snapshots`` holds every row of every snapshot with the time it was taken; a key
    occurs once in each.  A version starts where a key appears, returns or differs
    from the snapshot before, and where it is first missing: that version repeats the
    last values with ``is_deleted`` set.
    """
    data = [c for c in snapshots.columns if c != taken_col]
    _check_names(data)
    # One row per snapshot: which one precedes and which one follows it.
    calendar = Window.orderBy(taken_col)
    taken = snapshots.select(taken_col).distinct().select(
        taken_col, F.lag(taken_col).over(calendar).alias("_tm_before"), F.lead(taken_col).over(calendar).alias("_tm_after"))
    by_key = Window.partitionBy(*keys).orderBy(taken_col)
    rows = (snapshots.withColumn("_tm_state", strict_row_text(data)).join(F.broadcast(taken), taken_col)
            .withColumn("_tm_last", F.lag(taken_col).over(by_key)).withColumn("_tm_next", F.lead(taken_col).over(by_key))
            .withColumn("_tm_last_state", F.lag("_tm_state").over(by_key)))
    same = F.col("_tm_last").eqNullSafe(F.col("_tm_before")) & F.col("_tm_last").isNotNull() & (F.col("_tm_last_state") == F.col("_tm_state"))
    gone = F.col("_tm_after").isNotNull() & ~F.col("_tm_next").eqNullSafe(F.col("_tm_after"))
    starts = F.array_compact(F.array(F.when(~same, F.struct(F.lit(False).alias("is_deleted"), F.col(taken_col).alias("effective_from"))),
                                     F.when(gone, F.struct(F.lit(True).alias("is_deleted"), F.col("_tm_after").alias("effective_from")))))
    versions = rows.select(*data, F.inline(starts))
    chain = Window.partitionBy(*keys).orderBy("effective_from")
    after = F.lead("effective_from").over(chain)
    return versions.select("*", F.coalesce(after, open_end()).alias("effective_to"), after.isNull().alias("is_current"),
                           F.row_number().over(chain).alias("version"))
