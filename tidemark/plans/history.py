"""History jobs: build, store and read the type-2 history of landing tables.

``build_history_tables`` is the job a scheduler runs per landing table: it
writes the history, the current-state table derived from the written history,
and the rejected rows that have no usable version time.  The ``*_job``
functions are the same job bound to the customer and order landing tables of
a folder of Parquet tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.repair import repair_history
from tidemark.operators.scd2 import (FIRST_INGEST, history_by_ingest_time, latest_versions,
                                     rebuild_chains, refresh_from_state, resolve, scd2_current, scd2_history,
                                     unversioned_rows)
from tidemark.plans.oracle_sql import (ORDER_DATA, customer_history_sql, order_history_sql,
                                       version_time_sql)
from tidemark.session import fresh_dir, materialize
from tidemark.sources.tables import committed_versions, publish, read_table, write_version

CUSTOMER_HISTORY_SQL = customer_history_sql()
CUSTOMER_CURRENT_SQL = (
    "SELECT customer_id, company_name, industry, annual_revenue, employee_count, region, "
    f"created_at, updated_at FROM ({CUSTOMER_HISTORY_SQL}) h WHERE is_current AND NOT is_deleted")
ORDER_HISTORY_SQL = order_history_sql()
UNVERSIONED_ROWS_SQL = (f"SELECT * FROM landing_customers WHERE ({version_time_sql('updated_at')}) IS NULL")
_ORDER_REST = ", ".join(f"{c} NULLS FIRST" for c in ORDER_DATA if c not in ("order_id", "updated_at"))
REPAIR_HISTORY_SQL = """
WITH v AS (SELECT * EXCLUDE (effective_to, is_current, version), min(version) AS stored FROM tgt_customer_history GROUP BY ALL)
SELECT * EXCLUDE (stored), coalesce(lead(effective_from) OVER w, TIMESTAMP '9999-12-31') AS effective_to,
       lead(effective_from) OVER w IS NULL AS is_current, CAST(row_number() OVER w AS INT) AS version
FROM v WINDOW w AS (PARTITION BY customer_id ORDER BY effective_from, stored, company_name NULLS FIRST, industry NULLS FIRST,
  annual_revenue NULLS FIRST, employee_count NULLS FIRST, region NULLS FIRST, created_at NULLS FIRST, updated_at NULLS FIRST,
  is_deleted NULLS FIRST)"""
HISTORY_BY_INGEST_TIME_SQL = f"""
WITH r AS (
  SELECT {", ".join(ORDER_DATA)}, ingested_at AS t,
         lag(struct_pack({", ".join(ORDER_DATA)})) OVER w AS prev, row_number() OVER w AS rn
  FROM landing_orders WHERE ingested_at IS NOT NULL
  WINDOW w AS (PARTITION BY order_id ORDER BY ingested_at, updated_at NULLS FIRST, {_ORDER_REST})),
k AS (SELECT * FROM r WHERE rn = 1 OR prev IS DISTINCT FROM struct_pack({", ".join(ORDER_DATA)})),
s AS (SELECT *, row_number() OVER v AS version, lead(t) OVER v AS nxt FROM k
      WINDOW v AS (PARTITION BY order_id ORDER BY rn))
SELECT {", ".join(ORDER_DATA)}, t AS effective_from,
       coalesce(nxt, TIMESTAMP '9999-12-31 00:00:00') AS effective_to, nxt IS NULL AS is_current,
       CAST(version AS INTEGER) AS version
FROM s"""
ORDER_CURRENT_SQL = (
    "SELECT order_id, customer_id, product_name, quantity, unit_price, total_amount, "
    f"order_status, order_date, updated_at FROM ({ORDER_HISTORY_SQL}) h WHERE is_current")


def build_history_tables(landing: DataFrame, target_dir: str, keys: Sequence[str] | None = None,
                         cursor: str | None = "updated_at", delete_flag: str | None = "is_deleted",
                         keep_deleted_current: bool = False, hot_rows: int | None = None,
                         outputs: Sequence[str] = ("history", "current", "rejects")) -> dict[str, str]:
    """Write the chosen ``outputs`` (history, current, rejects) as new versions below ``target_dir``.

    Returns the path of each version written; the previous version stays readable
    until the new one is complete.

    When the history is written, the current table is derived from the
    written history, so the change log is versioned only once; otherwise the
    current table comes straight from the history plan.  With
    ``keep_deleted_current`` the current table keeps a key's newest version
    even when it is a delete (for logs without a delete flag this makes no
    difference).
    """
    spark = landing.sparkSession
    root = target_dir.rstrip("/")
    paths = {}
    history = scd2_history(landing, keys, cursor, delete_flag, hot_rows=hot_rows)
    if "history" in outputs:
        paths["history"] = publish(history, f"{root}/history")
        history = spark.read.parquet(paths["history"])
    if "current" in outputs:
        current = latest_versions(history) if keep_deleted_current else scd2_current(history)
        paths["current"] = publish(current, f"{root}/current")
    if "rejects" in outputs:
        paths["rejects"] = publish(unversioned_rows(landing, cursor), f"{root}/rejects")
    return paths


def build_table_history(landing: DataFrame, target_dir: str, cursor: str = "updated_at",
                        delete_flag: str = "is_deleted") -> dict[str, str]:
    """History and current tables of any landed table, told by its columns alone.

    The key is the first column.  Versions are timed by the cursor column where the
    table has one and else by ingestion, and without a delete flag nothing is deleted.
    """
    flag = resolve(landing, delete_flag)
    if resolve(landing, cursor):
        return build_history_tables(landing, target_dir, None, cursor, flag, keep_deleted_current=flag is None)
    root = target_dir.rstrip("/")
    history = history_by_ingest_time(landing, then_by=())
    if not flag:
        history = history.withColumn("is_deleted", F.lit(False))
    paths = {"history": publish(history, f"{root}/history")}
    stored = landing.sparkSession.read.parquet(paths["history"])
    return paths | {"current": publish(scd2_current(stored), f"{root}/current")}


def _customer_tables(spark: SparkSession, tables_dir: str, outputs: Sequence[str]) -> dict[str, str]:
    landing = read_table(spark, tables_dir, "landing_customers")
    return build_history_tables(landing, fresh_dir(spark, "customer_history"), ["customer_id"],
                                outputs=outputs)


def _order_tables(spark: SparkSession, tables_dir: str, outputs: Sequence[str]) -> dict[str, str]:
    landing = read_table(spark, tables_dir, "landing_orders")
    return build_history_tables(landing, fresh_dir(spark, "order_history"), ["order_id"],
                                delete_flag=None, keep_deleted_current=True, outputs=outputs)


def customer_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type-2 history of every customer from the landed customer change log."""
    return spark.read.parquet(_customer_tables(spark, tables_dir, ("history", "rejects"))["history"])


def customer_current_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest live state of every customer (deleted customers vanish)."""
    return spark.read.parquet(_customer_tables(spark, tables_dir, ("current",))["current"])


def customer_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed customer rows kept out of history for lack of a readable cursor."""
    return spark.read.parquet(_customer_tables(spark, tables_dir, ("history", "rejects"))["rejects"])


def order_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type-2 history of every order from the typed order change log."""
    return spark.read.parquet(_order_tables(spark, tables_dir, ("history",))["history"])


def order_current_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest state of every order; hard-deleted orders keep their last landed state."""
    return spark.read.parquet(_order_tables(spark, tables_dir, ("current",))["current"])


def order_history_by_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order history timed by ingestion, dropping only consecutive repeats."""
    landing = read_table(spark, tables_dir, "landing_orders")
    return history_by_ingest_time(landing, ["order_id"])


def repair_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The replica's customer history with faulty ranges, flags and numbers rebuilt, as a new version."""
    repaired = repair_history(read_table(spark, tables_dir, "tgt_customer_history"), ["customer_id"])
    return spark.read.parquet(publish(repaired, fresh_dir(spark, "repaired-history")))


def customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer history as a DataFrame, without writing it (for derived reports)."""
    return scd2_history(read_table(spark, tables_dir, "landing_customers"), ["customer_id"])


def order_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order history as a DataFrame, without writing it (for derived reports)."""
    return scd2_history(read_table(spark, tables_dir, "landing_orders"), ["order_id"],
                        delete_flag=None)


def refresh_history_tables(batch: DataFrame, history_root: str, current_root: str, version: int,
                           keys: Sequence[str], cursor: str | None = "updated_at",
                           delete_flag: str | None = "is_deleted") -> str:
    """Write history version ``version`` by folding ``batch`` into the newest earlier version.

    Versions are stored with each row's first ingestion time, so the fold
    needs only the previous version and the batch (:func:`refresh_from_state`),
    not the landing log.  The previous version is the highest committed one
    below ``version`` (an empty history when there is none), so re-running a
    failed or finished refresh of the same version reads the same input and
    overwrites only its own folder.  The current table is written as the same
    version.  Returns the new history path; read it with :func:`read_history`.
    """
    spark = batch.sparkSession
    earlier = [v for v in committed_versions(spark, history_root) if v < version]
    if earlier:
        previous = spark.read.parquet(f"{history_root.rstrip('/')}/v={earlier[-1]}")
    else:
        previous = scd2_history(batch.limit(0), list(keys), cursor, delete_flag, keep_first_ingest=True)
    refreshed = refresh_from_state(previous, batch, keys, cursor, delete_flag)
    path = write_version(refreshed, history_root, version)
    write_version(scd2_current(read_history(spark, path)), current_root, version)
    return path


def write_history_state(landing: DataFrame, history_root: str, version: int, keys: Sequence[str],
                        cursor: str | None = "updated_at", delete_flag: str | None = "is_deleted") -> str:
    """Build the full history of ``landing`` as version ``version`` of a refreshable history."""
    return write_version(scd2_history(landing, list(keys), cursor, delete_flag, keep_first_ingest=True),
                         history_root, version)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """A stored history version with the history columns only."""
    return spark.read.parquet(path).drop(FIRST_INGEST)


# --- history state as a log: each refresh adds the rebuilt chains of the keys it touches ----

COMPACT_EVERY = 50
_VERSION = "_tm_state_version"


def refresh_history_log(batch: DataFrame, root: str, version: int, keys: Sequence[str],
                        cursor: str | None = "updated_at", delete_flag: str | None = "is_deleted",
                        compact_every: int = COMPACT_EVERY) -> str:
    """Fold ``batch`` into the history log under ``root`` as version ``version``.

    Only the chains of the keys in the batch are written: their stored versions and
    the new rows, numbered and chained anew.  The fold reads versions below its own,
    so a refresh that failed at any step is repeated with the same result.  After
    ``compact_every`` refreshes the log is compacted first.
    """
    spark = batch.sparkSession
    if len(_chains(spark, root, version)[1]) >= compact_every:
        compact_history_log(spark, root, keys, version)
    state = read_history_log(spark, root, keys, version)
    if state is None:
        prior = scd2_history(batch.limit(0), list(keys), cursor, delete_flag, keep_first_ingest=True)
    else:
        touched = batch.select(*keys).distinct().hint("shuffle_hash")  # sorts no stored versions
        prior = state.join(touched, list(keys), "left_semi").select(state.columns)
    return write_version(rebuild_chains(prior, batch, keys, cursor, delete_flag), f"{root.rstrip('/')}/chains", version)


def _chains(spark: SparkSession, root: str, before: int | None) -> tuple[int | None, list[int]]:
    """The compacted version to start from, and the versions of chains written after it."""
    earlier = lambda name: [v for v in committed_versions(spark, f"{root.rstrip('/')}/{name}") if before is None or v < before]
    whole = earlier("whole")
    return whole[-1] if whole else None, [v for v in earlier("chains") if not whole or v > whole[-1]]


def read_history_log(spark: SparkSession, root: str, keys: Sequence[str], before: int | None = None) -> DataFrame | None:
    """The history state of a log (or as it was before a version), None when nothing is written.

    A key's newest chain counts; keys without one since the last compaction come
    from there.  The newest versions are hashed, one row per key, so that no task
    sorts all stored versions of a key.
    """
    keys, root = list(keys), root.rstrip("/")
    whole, chains = _chains(spark, root, before)
    base = None if whole is None else spark.read.parquet(f"{root}/whole/v={whole}")
    if not chains:
        return base
    written = reduce(DataFrame.unionByName, [spark.read.parquet(f"{root}/chains/v={v}").withColumn(_VERSION, F.lit(v)) for v in chains])
    newest = written.groupBy(*keys).agg(F.max(_VERSION).alias(_VERSION)).hint("shuffle_hash")
    changed = written.join(newest, [*keys, _VERSION], "left_semi").drop(_VERSION)
    return changed if base is None else base.join(newest, keys, "left_anti").unionByName(changed)


def refresh_current_log(chains: DataFrame, root: str, version: int, keys: Sequence[str], compact_every: int = COMPACT_EVERY) -> str:
    """Note the newest version of every key in ``chains`` as version ``version`` of the current log under ``root``.

    ``chains`` is what :func:`refresh_history_log` wrote, so the rows written follow the
    keys of its batch.  A deleted key leaves its delete, which hides its earlier rows.
    """
    spark = chains.sparkSession
    if len(_chains(spark, root, version)[1]) >= compact_every:
        compact_history_log(spark, root, keys, version)
    return write_version(chains.filter("is_current").drop(FIRST_INGEST), f"{root.rstrip('/')}/chains", version)


def read_current_log(spark: SparkSession, root: str, keys: Sequence[str], before: int | None = None) -> DataFrame | None:
    """The current table of a log (or as it was before a version), None when nothing is written."""
    newest = read_history_log(spark, root, keys, before)
    return None if newest is None else scd2_current(newest)


def sweep_hard_deletes(source: DataFrame, root: str, version: int, keys: Sequence[str], at: dt.datetime) -> str:
    """Close the keys of a history log that ``source`` no longer has, as version ``version`` of the log.

    Each of them gets one more version, a delete from ``at`` on (or from the start of
    its last version, if that is later).  The delete is part of the stored state, so it
    survives later refreshes, and a key that lands again afterwards is live again.  A
    repeated sweep adds nothing.  Returns the path of the chains written.
    """
    spark, keys = source.sparkSession, list(keys)
    state = read_history_log(spark, root, keys, version)
    gone = state.filter("is_current AND NOT is_deleted").join(source.select(*keys), keys, "left_anti")
    since = F.greatest("effective_from", F.lit(at.isoformat(" ")).cast("timestamp_ntz"))
    deletes = materialize(gone.withColumns({
        "is_deleted": F.lit(True), "effective_from": since, "version": F.col("version") + 1,
        FIRST_INGEST: F.greatest(FIRST_INGEST, F.lit(at.isoformat(" ")).cast("timestamp_ntz"))}).select(state.columns), "deletes")
    earlier = state.join(deletes.select(*keys, F.col("effective_from").alias("_tm_end")), keys)
    closed = earlier.withColumns({"effective_to": F.when(F.col("is_current"), F.col("_tm_end")).otherwise(F.col("effective_to")),
                                  "is_current": F.lit(False)}).select(state.columns)
    return write_version(closed.unionByName(deletes), f"{root.rstrip('/')}/chains", version)


SWEEP_AT = dt.datetime(2026, 7, 1)


def sweep_hard_deletes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order history after closing the orders that the source has deleted; the current table is kept beside it."""
    root, keys = fresh_dir(spark, "swept-orders"), ["order_id"]
    landing = read_table(spark, tables_dir, "landing_orders")
    chains = refresh_history_log(landing, root, 1, keys, delete_flag=None)
    refresh_current_log(spark.read.parquet(chains), f"{root}/current", 1, keys)
    swept = sweep_hard_deletes(read_table(spark, tables_dir, "src_orders"), root, 2, keys, SWEEP_AT)
    refresh_current_log(spark.read.parquet(swept), f"{root}/current", 2, keys)
    return read_history_log(spark, root, keys).drop(FIRST_INGEST)


SWEEP_HARD_DELETES_SQL = f"""
WITH h AS ({ORDER_HISTORY_SQL}),
gone AS (SELECT *, greatest(effective_from, TIMESTAMP '{SWEEP_AT}') AS ends FROM h
         WHERE is_current AND NOT is_deleted AND order_id NOT IN (SELECT order_id FROM src_orders))
SELECT h.* REPLACE (CASE WHEN h.is_current AND g.ends IS NOT NULL THEN g.ends ELSE h.effective_to END AS effective_to,
                    h.is_current AND g.ends IS NULL AS is_current)
FROM h LEFT JOIN gone g ON h.order_id = g.order_id
UNION ALL
SELECT * EXCLUDE (ends) REPLACE (true AS is_deleted, ends AS effective_from, TIMESTAMP '9999-12-31' AS effective_to,
                                 CAST(version + 1 AS INT) AS version) FROM gone"""


def compact_history_log(spark: SparkSession, root: str, keys: Sequence[str], before: int | None = None) -> None:
    """Write the state of a history log as one table, from which later reads start."""
    chains = _chains(spark, root, before)[1]
    if chains:
        write_version(read_history_log(spark, root, keys, before), f"{root.rstrip('/')}/whole", chains[-1])
