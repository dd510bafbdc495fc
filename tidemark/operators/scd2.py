"""Type-2 slowly changing dimension history from an append-only change log.

A landing table holds one row per extracted change: the source columns (the
*data columns*, including key, cursor and delete flag) followed by lineage
columns.  The history holds one row per distinct version of each key:

* version time: the cursor read by :func:`tidemark.functions.version_time`;
  rows without one are kept apart as rejects, never guessed;
* replays: rows equal in every data column (NULL equal to NULL, the delete
  flag normalised) are one version, so landing a row twice adds nothing;
* order per key: version time, then first ingestion, then the data values, a
  total order so every rebuild numbers versions identically;
* ``effective_from`` is the version time, ``effective_to`` the next version's
  start or ``9999-12-31 00:00:00``; ranges are half-open and chain without
  gaps; ``version`` counts 1..n and ``is_current`` marks the newest, even when
  it is a delete.

The plan shuffles the change log once, on the key: deduplication and versioning
both run on that partitioning.  When a key is hot, rows are deduplicated before
hot keys are cut into ranges (see :mod:`tidemark.operators.sequence`), so the
history does not depend on where the cuts fall.  Incremental refreshes fold a batch into
a stored history state that keeps each version's first ingestion
(:func:`refresh_from_state`), which never re-reads the log.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.cursor import open_end, soft_delete_flag, version_time
from tidemark.functions.hashing import strict_row_text
from tidemark.operators.sequence import (IS_LAST, SEQ, find_hot_keys, partition_by_key,
                                         sequence_within_key, split_hot_keys)
from tidemark.session import materialize

LINEAGE_COLUMNS = ("source_system", "source_table", "source_schema", "replication_mode",
                   "ingested_at")
HISTORY_COLUMNS = ("is_deleted", "effective_from", "effective_to", "is_current", "version")

_VTS = "_tm_vts"
_ING = "_tm_first_ingest"
# Bookkeeping column of stored history state: the first ingestion of each version.
FIRST_INGEST = "first_ingested_at"


def resolve(df: DataFrame, name: str | None) -> str | None:
    """The column of ``df`` named ``name`` with case ignored, or None."""
    if name is None:
        return None
    for c in df.columns:
        if c.lower() == name.lower():
            return c
    return None


def data_columns(df: DataFrame, lineage: Sequence[str] = LINEAGE_COLUMNS) -> list[str]:
    """All columns except the lineage columns, in table order."""
    skip = {c.lower() for c in lineage}
    return [c for c in df.columns if c.lower() not in skip]


def history_data_columns(landing: DataFrame, delete_flag: str | None = "is_deleted",
                         lineage: Sequence[str] = LINEAGE_COLUMNS) -> list[str]:
    """Data columns of the history: the landing data columns with one ``is_deleted``."""
    data = data_columns(landing, lineage)
    flag = resolve(landing, delete_flag)
    if flag is None:
        return data + ["is_deleted"]
    return ["is_deleted" if c == flag else c for c in data]


def _check_names(cols: Sequence[str]) -> None:
    clash = {c.lower() for c in cols} & {"effective_from", "effective_to", "is_current", "version"}
    if clash:
        raise ValueError(f"data columns clash with history columns: {sorted(clash)}")


def with_version_time(landing: DataFrame, cursor: str | None = "updated_at",
                      ingest_col: str = "ingested_at") -> DataFrame:
    """Adds ``_tm_vts``: the cursor's version time, or ingestion time when the table has no cursor."""
    cur = resolve(landing, cursor)
    vts = version_time(landing, cur) if cur else F.col(resolve(landing, ingest_col))
    return landing.withColumn(_VTS, vts)


def split_unversioned(landing: DataFrame, cursor: str | None = "updated_at",
                      ingest_col: str = "ingested_at") -> tuple[DataFrame, DataFrame]:
    """(rows with a version time, rows without one), the latter with all columns as landed."""
    marked = with_version_time(landing, cursor, ingest_col)
    return (marked.filter(F.col(_VTS).isNotNull()),
            marked.filter(F.col(_VTS).isNull()).drop(_VTS))


def unversioned_rows(landing: DataFrame, cursor: str | None = "updated_at",
                     ingest_col: str = "ingested_at") -> DataFrame:
    """Landing rows that history cannot place: missing or unreadable cursor."""
    return split_unversioned(landing, cursor, ingest_col)[1]


def normalised_versions(landing: DataFrame, delete_flag: str | None, cursor: str | None,
                        ingest_col: str, lineage: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Versioned rows as history compares them: data columns with a normalised flag.

    Returns the rows (data columns, ``_tm_vts``, ``_tm_first_ingest``) and the
    history data column names.
    """
    data = data_columns(landing, lineage)
    flag = resolve(landing, delete_flag)
    flag_expr = soft_delete_flag(landing, flag)
    cols = [flag_expr.alias("is_deleted") if c == flag else F.col(c) for c in data]
    if flag is None:
        cols.append(flag_expr.alias("is_deleted"))
    hist_data = history_data_columns(landing, delete_flag, lineage)
    _check_names(hist_data)
    marked = with_version_time(landing, cursor, ingest_col)
    rows = marked.select(*cols, F.col(_VTS), F.col(resolve(landing, ingest_col)).alias(_ING))
    return rows.filter(F.col(_VTS).isNotNull()), hist_data


def dedup_versions(rows: DataFrame, data_cols: Sequence[str], by_cursor: bool = True) -> DataFrame:
    """One row per distinct data row, keeping its first ingestion.

    The grouping includes the key, so rows already partitioned on it are not
    shuffled again.
    """
    group = [*data_cols] + ([_VTS] if by_cursor else [])
    aggs = [F.min(_ING).alias(_ING)]
    if not by_cursor:
        aggs.append(F.min(_VTS).alias(_VTS))
    return rows.groupBy(*group).agg(*aggs)


def _finish(seq: DataFrame, hist_data: Sequence[str], keep_first_ingest: bool = False) -> DataFrame:
    return seq.select(*hist_data,
                      F.col(_VTS).alias("effective_from"),
                      F.coalesce(F.col(f"_tm_next_{_VTS}"), open_end()).alias("effective_to"),
                      F.col(IS_LAST).alias("is_current"),
                      F.col(SEQ).cast("int").alias("version"),
                      *([F.col(_ING).alias(FIRST_INGEST)] if keep_first_ingest else []))


def _history_from_rows(rows: DataFrame, hist_data: Sequence[str], keys: Sequence[str],
                       by_cursor: bool, tie_breakers: Sequence[str], hot_rows: int | None,
                       keep_first_ingest: bool) -> DataFrame:
    """History from normalised rows (data columns, ``_tm_vts``, ``_tm_first_ingest``)."""
    rest = [c for c in hist_data if c not in keys and c not in tie_breakers]
    order = [_VTS, _ING, *tie_breakers, *rest]
    identity = [*hist_data, *[k for k in keys if k not in hist_data]]
    hot_keys = find_hot_keys(rows, keys, hot_rows)
    if hot_keys is None:
        versions, hot = dedup_versions(rows.repartition(*keys), identity, by_cursor), None
    else:
        versions, hot = partition_by_key(dedup_versions(rows, identity, by_cursor), keys, order, hot_keys)
    seq = sequence_within_key(versions, keys, order, next_cols=[_VTS], hot=hot)
    return _finish(seq, hist_data, keep_first_ingest)


def scd2_history(landing: DataFrame, keys: Sequence[str] | None = None,
                 cursor: str | None = "updated_at", delete_flag: str | None = "is_deleted",
                 ingest_col: str = "ingested_at", tie_breakers: Sequence[str] = (),
                 lineage: Sequence[str] = LINEAGE_COLUMNS,
                 hot_rows: int | None = None, keep_first_ingest: bool = False) -> DataFrame:
    """Full type-2 history of a change log (see the module description).

    ``keys`` defaults to the first column.  With ``keys=[]`` the whole data row
    is the identity, so every distinct row is its own one-version chain.
    ``tie_breakers`` are ordered right after the first ingestion time.  With
    ``keep_first_ingest`` each version also carries its first ingestion time
    (``first_ingested_at``), which makes the history a complete state for
    :func:`refresh_from_state`.
    """
    rows, hist_data = normalised_versions(landing, delete_flag, cursor, ingest_col, lineage)
    if keys is None:
        keys = [hist_data[0]]
    keys = [resolve(landing, k) or k for k in keys]
    if not keys:
        rows = rows.withColumn("_tm_rowkey", F.md5(strict_row_text(hist_data)))
        keys = ["_tm_rowkey"]
    by_cursor = resolve(landing, cursor) is not None
    return _history_from_rows(rows, hist_data, keys, by_cursor, tie_breakers, hot_rows,
                              keep_first_ingest)


def scd2_current(history: DataFrame) -> DataFrame:
    """Latest live version per key, without the history columns.

    A key whose newest version is a delete has no current row; it does not
    fall back to an older version.
    """
    keep = [c for c in history.columns if c not in HISTORY_COLUMNS]
    return history.filter(F.col("is_current") & ~F.col("is_deleted")).select(*keep)


def latest_versions(history: DataFrame) -> DataFrame:
    """The newest version of every key, deletes included, without history columns."""
    keep = [c for c in history.columns if c not in HISTORY_COLUMNS]
    return history.filter(F.col("is_current")).select(*keep)


def consecutive_changes(rows: DataFrame, keys: Sequence[str], order_cols: Sequence[str],
                        compare_cols: Sequence[str], split_col: str,
                        hot_rows: int | None = None) -> DataFrame:
    """Rows whose ``compare_cols`` differ from the previous row of the same key.

    The first row of each key is kept, so A, B, A keeps all three.  Returns the
    kept rows numbered again 1..n (``_tm_seq``) with the next kept row's
    ``split_col`` as ``_tm_next_<split_col>``.  Both passes run on the same
    (key, sub-range) partitioning, so only one shuffle of the rows happens.
    """
    keys = list(keys)
    parts, hot = split_hot_keys(rows.withColumn("_tm_state", strict_row_text(compare_cols)),
                                    keys, order_cols, hot_rows)
    first = sequence_within_key(parts, keys, order_cols, prev_cols=["_tm_state"], hot=hot)
    kept = (first.filter(~F.col("_tm_prev__tm_state").eqNullSafe(F.col("_tm_state"))
                         | F.col("_tm_is_first"))
            .drop(SEQ, IS_LAST, "_tm_is_first", "_tm_prev__tm_state"))
    return sequence_within_key(kept, keys, order_cols, next_cols=[split_col],
                               hot=hot).drop("_tm_state")


def history_by_ingest_time(landing: DataFrame, keys: Sequence[str] | None = None,
                           ingest_col: str = "ingested_at", then_by: Sequence[str] = ("updated_at",),
                           lineage: Sequence[str] = LINEAGE_COLUMNS,
                           hot_rows: int | None = None) -> DataFrame:
    """History timed by ingestion when no cursor is trusted.

    Rows order by ingestion time then ``then_by``; a row is dropped only when
    its data columns equal the previous row's, so a value that returns (A, B,
    A) is kept as a new version rather than merged into the first.
    """
    data = data_columns(landing, lineage)
    _check_names(data)
    keys = list(keys or [data[0]])
    ing = resolve(landing, ingest_col)
    rows = landing.filter(F.col(ing).isNotNull()).select(*data, F.col(ing).alias(_VTS))
    rest = [c for c in data if c not in keys and c not in then_by]
    order = [_VTS, *then_by, *rest]
    seq = consecutive_changes(rows, keys, order, data, _VTS, hot_rows)
    return seq.select(*data,
                      F.col(_VTS).alias("effective_from"),
                      F.coalesce(F.col(f"_tm_next_{_VTS}"), open_end()).alias("effective_to"),
                      F.col(IS_LAST).alias("is_current"),
                      F.col(SEQ).cast("int").alias("version"))


def refresh_from_state(state: DataFrame, batch: DataFrame, keys: Sequence[str],
                       cursor: str | None = "updated_at", delete_flag: str | None = "is_deleted",
                       ingest_col: str = "ingested_at", lineage: Sequence[str] = LINEAGE_COLUMNS,
                       hot_rows: int | None = None) -> DataFrame:
    """Fold a batch into a stored history state without reading the landing log.

    ``state`` is a history kept with ``first_ingested_at``.  A version is
    determined by its data columns, version time and first ingestion, so the
    touched keys' stored versions plus the batch rows rebuild exactly the
    history a full rebuild of the grown log would give, whatever order the
    rows were ingested in.  Untouched keys keep their rows.  The result keeps
    ``first_ingested_at``.
    """
    keys = list(keys)
    # Hashing the keys of the batch, of which each is there once, spares sorting all stored versions of a key in one task.
    touched = batch.select(*keys).distinct().withColumn("_tm_touched", F.lit(True)).hint("shuffle_hash")
    flagged = state.join(touched, keys, "left")
    kept = flagged.filter(F.col("_tm_touched").isNull()).drop("_tm_touched")
    rebuilt = rebuild_chains(flagged.filter(F.col("_tm_touched")), batch, keys, cursor, delete_flag,
                             ingest_col, lineage, hot_rows)
    return kept.select(*rebuilt.columns).unionByName(rebuilt)


def rebuild_chains(stored: DataFrame, batch: DataFrame, keys: Sequence[str],
                   cursor: str | None = "updated_at", delete_flag: str | None = "is_deleted",
                   ingest_col: str = "ingested_at", lineage: Sequence[str] = LINEAGE_COLUMNS,
                   hot_rows: int | None = None) -> DataFrame:
    """History of the keys in ``batch`` from their ``stored`` versions and the new rows.

    The stored versions come from a join on the key, which leaves all rows of a key
    in one task.  They are written first, so that any number of tasks share them.
    """
    new_rows, hist_data = normalised_versions(batch, delete_flag, cursor, ingest_col, lineage)
    prior = materialize(stored.select(*hist_data, F.col("effective_from").alias(_VTS),
                                      F.col(FIRST_INGEST).alias(_ING)), "stored-versions")
    by_cursor = resolve(batch, cursor) is not None
    return _history_from_rows(prior.unionByName(new_rows), hist_data, list(keys), by_cursor, (),
                              hot_rows, keep_first_ingest=True)


def number_versions(versions: DataFrame, keys: Sequence[str], time_col: str,
                    tie_breakers: Sequence[str] = (), hot_rows: int | None = None) -> DataFrame:
    """Adds ``version`` (1..n per key in time order) and ``is_current`` (the newest)."""
    parts, hot = split_hot_keys(versions, keys, [time_col, *tie_breakers], hot_rows)
    seq = sequence_within_key(parts, keys, [time_col, *tie_breakers], hot=hot)
    return seq.select(*versions.columns, F.col(SEQ).cast("int").alias("version"),
                      F.col(IS_LAST).alias("is_current"))


def effective_ranges(versions: DataFrame, keys: Sequence[str], time_col: str,
                     tie_breakers: Sequence[str] = (), hot_rows: int | None = None) -> DataFrame:
    """Adds half-open ``effective_from``/``effective_to`` ranges chaining each key's versions.

    ``effective_to`` is the next version's start, or ``9999-12-31 00:00:00``
    for the newest; equal times give zero-length ranges.
    """
    parts, hot = split_hot_keys(versions, keys, [time_col, *tie_breakers], hot_rows)
    seq = sequence_within_key(parts, keys, [time_col, *tie_breakers], next_cols=[time_col],
                              hot=hot)
    return seq.select(*versions.columns, F.col(time_col).alias("effective_from"),
                      F.coalesce(F.col(f"_tm_next_{time_col}"), open_end()).alias("effective_to"))
