"""Replication cycles: mirror, snapshots, change capture and history mode.

A cycle is one lazy plan per table (read, filter, stamp, write) with no
shuffle.  A mirror is a table whose versions replace each other, a landing log one
whose versions add up (see :mod:`tidemark.sources.tables`); the version of a cycle
is its time.  A failed cycle therefore changes nothing that readers see, and a
repeated one replaces only its own rows.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.cursor import version_time
from tidemark.operators.lineage import stamp_lineage
from tidemark.operators.scd2 import data_columns, resolve, with_version_time
from tidemark.plans.history import (CUSTOMER_HISTORY_SQL, build_history_tables, build_table_history,
                                    refresh_history_log)
from tidemark.plans.oracle_sql import version_time_sql
from tidemark.session import fresh_dir
from tidemark.sources import catalog as CAT
from tidemark.sources.codec import JSON_OPTIONS
from tidemark.sources.extract import extract_incremental
from tidemark.sources.jdbc import database_tables, read_jdbc
from tidemark.sources.tables import (committed_versions, path_exists, publish, read_latest_version, read_log,
                                     read_table, write_version)

SYSTEM = "SRC_ERP"
SCHEMA = "sales"

log = logging.getLogger(__name__)
T_ = TypeVar("T_")


def cycle_version(at: dt.datetime) -> int:
    """The version number of the cycle at ``at``, to the second."""
    return int(at.strftime("%Y%m%d%H%M%S"))


def replicate_mirror(source: DataFrame, target: str, table: str, at: dt.datetime,
                     system: str = SYSTEM, schema: str = SCHEMA, mode: str = "gold_mirror") -> str:
    """Mirror mode: the target becomes the stamped snapshot; hard deletes propagate.

    Read the mirror with :func:`tidemark.sources.tables.read_latest_version`.
    """
    return publish(stamp_lineage(source, system, schema, table, mode, at), target)


def replicate_snapshot(source: DataFrame, target: str, table: str, at: dt.datetime,
                       system: str = SYSTEM, schema: str = SCHEMA, mode: str = "snapshot") -> str:
    """Snapshot mode: append a stamped full copy, keeping earlier copies."""
    return write_version(stamp_lineage(source, system, schema, table, mode, at), target, cycle_version(at))


def high_watermark(spark: SparkSession, target: str, cursor: str, before: int | None = None) -> dt.datetime | None:
    """Highest cursor in the landing log at ``target`` (None without any readable one).

    Every cycle lands only rows past the mark of those before it, so the newest
    cycle that has a cursor holds the highest; earlier ones are not read.
    """
    for version in reversed(committed_versions(spark, target)):
        if before is None or version < before:
            landed = spark.read.parquet(f"{target.rstrip('/')}/v={version}")
            mark = landed.agg(F.max(version_time(landed, cursor))).first()[0]
            if mark is not None:
                return mark
    return None


def replicate_cdc(source: DataFrame, target: str, table: str, cursor: str, at: dt.datetime,
                  until: dt.datetime | None = None, system: str = SYSTEM, schema: str = SCHEMA,
                  mode: str = "cdc") -> int:
    """Change capture: append rows whose cursor passed the mark of earlier cycles, up to ``until``.

    The mark is read from committed cycles, so it can never run ahead of what
    landed.  The first cycle without ``until`` lands every row; afterwards rows
    without a cursor never count as new.  Returns the number of appended rows; an
    idle cycle appends none.
    """
    spark, version = source.sparkSession, cycle_version(at)
    mark = high_watermark(spark, target, cursor, version)
    batch = extract_incremental(source, cursor, mark, until)
    if mark is None and any(v < version for v in committed_versions(spark, target)):
        batch = batch.filter(F.col(cursor).isNotNull())
    path = write_version(stamp_lineage(batch, system, schema, table, mode, at), target, version)
    return spark.read.parquet(path).count()


def high_watermarks(logs: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per landing table: the highest readable cursor and the row count."""
    out = None
    for table, (df, cursor) in logs.items():
        row = df.agg(F.max(version_time(df, cursor)).alias("max_cursor"),
                     F.count(F.lit(1)).alias("row_count")).select(
            F.lit(table).alias("table_name"), "max_cursor", "row_count")
        out = row if out is None else out.unionByName(row)
    return out


def change_probe(df: DataFrame, cursor: str | None) -> DataFrame:
    """Row count and maximum cursor of a table (cursor NULL when the table has none)."""
    mx = F.max(cursor) if cursor and cursor in df.columns else F.lit(None).cast("timestamp_ntz")
    return df.agg(F.count(F.lit(1)).alias("rows"), mx.alias("max_cursor"))


def mirror_changed(sources: Mapping[str, tuple[DataFrame, str]], cursor: str, at: dt.datetime,
                   system: str = SYSTEM, schema: str = SCHEMA) -> DataFrame:
    """Reload only mirrors whose source changed (row count or maximum cursor differ).

    ``sources`` maps a table name to (source DataFrame, mirror folder).  A
    table without the cursor column always reloads.  Returns one row per
    table; the probes are two small aggregates per table.
    """
    spark = next(iter(sources.values()))[0].sparkSession
    rows = []
    for table, (src, target) in sources.items():
        has_cursor = cursor in src.columns
        s = change_probe(src, cursor if has_cursor else None).first()
        if committed_versions(spark, target):
            mirror = read_latest_version(spark, target)
            t = change_probe(mirror, cursor if cursor in mirror.columns else None).first()
            t_rows, t_max = t["rows"], t["max_cursor"]
        else:
            t_rows, t_max = None, None
        reload = (not has_cursor) or s["rows"] != t_rows or s["max_cursor"] != t_max
        if reload:
            replicate_mirror(src, target, table, at, system, schema)
        rows.append((table, s["rows"], s["max_cursor"], t_rows, t_max, reload))
    schema_ = T.StructType([T.StructField("table_name", T.StringType()),
                            T.StructField("source_rows", T.LongType()),
                            T.StructField("source_max_cursor", T.TimestampNTZType()),
                            T.StructField("target_rows", T.LongType()),
                            T.StructField("target_max_cursor", T.TimestampNTZType()),
                            T.StructField("reloaded", T.BooleanType())])
    return spark.createDataFrame(rows, schema_)


def each_table(names: Sequence[str], run: Callable[[str], T_], batch_size: int = 50) -> dict[str, T_ | None]:
    """``run`` for every table, ``batch_size`` at a time as concurrent Spark jobs.

    A table that fails gives None and its error goes to the log; the rest go on.
    """

    def isolated(name: str) -> T_ | None:
        try:
            return run(name)
        except Exception:
            log.exception("table %s failed", name)
            return None

    results = {}
    for i in range(0, len(names), batch_size):
        with ThreadPoolExecutor(max_workers=batch_size) as pool:
            results |= zip(names[i:i + batch_size], pool.map(isolated, names[i:i + batch_size]))
    return results


def replicate_schema(spark: SparkSession, tables: DataFrame, resolve_source: Callable[[str], DataFrame],
                     target_root: str, mode: str, at: dt.datetime, cursor: str = "updated_at",
                     batch_size: int = 50) -> DataFrame:
    """Run one mode over every discovered table; a failing table does not stop the rest.

    ``tables`` holds the discovered (table_schema, table_name) rows; only
    their names reach the driver.  Tables land below ``<target_root>/<schema>/<table>``;
    mode ``scd2`` also builds their history and current tables there.  A table without the
    cursor column cannot tell its changes, so it lands whole in every cycle.  Returns
    (table_name, status, rows_landed), the rows landed by this run.
    """
    names = sorted({(r.table_schema, r.table_name) for r in tables.select("table_schema", "table_name").distinct().collect()})

    def run(name: tuple[str, str]) -> int:
        schema, table = name
        root = f"{target_root.rstrip('/')}/{schema}/{table}"
        source, target = resolve_source(table), f"{root}/landing"
        if mode in ("cdc", "scd2"):
            if resolve(source, cursor):
                landed = replicate_cdc(source, target, table, cursor, at, schema=schema, mode=mode)
            else:
                landed = spark.read.parquet(replicate_snapshot(source, target, table, at, schema=schema, mode=mode)).count()
            if mode == "scd2":
                build_table_history(read_log(spark, target), f"{root}/tables", cursor)
            return landed
        if mode not in ("gold_mirror", "snapshot"):
            raise ValueError(f"unknown replication mode {mode!r}")
        cycle = replicate_mirror if mode == "gold_mirror" else replicate_snapshot
        return spark.read.parquet(cycle(source, target, table, at, schema=schema, mode=mode)).count()

    results = each_table(names, run, batch_size)
    return spark.createDataFrame([(table, "failed" if n is None else "ok", n or 0) for (_, table), n in results.items()],
                                 "table_name string, status string, rows_landed long")


def replicate_database(spark: SparkSession, url: str, schema: str, target_root: str, at: dt.datetime,
                       properties: Mapping[str, str] | None = None, cursor: str = "updated_at", ranges: int = 10) -> dict[str, str | None]:
    """Mirror every base table that the database's catalog lists for ``schema``.

    Each table is read in parallel ranges of its cursor.  Returns the landed path by
    table name in lower case, None for a table that failed.
    """
    tables = {r.table_name.lower(): f"{r.table_schema}.{r.table_name}" for r in database_tables(spark, url, schema).collect()}

    def run(name: str) -> str:
        source = read_jdbc(spark, url, tables[name], cursor, ranges, properties)
        return replicate_mirror(source, f"{target_root.rstrip('/')}/{schema.lower()}/{name}", name, at, schema=schema.lower())

    return each_table(sorted(tables), run)


def database_records(spark: SparkSession, landed: Mapping[str, str | None]) -> DataFrame:
    """Every landed row as (source_table, key_value, record, ingested_at), the source columns as JSON."""
    return reduce(DataFrame.unionByName, [landed_records(name, spark.read.parquet(path)) for name, path in landed.items() if path])


def landed_records(table: str, rows: DataFrame, *more: str) -> DataFrame:
    """Landed rows of one table as :func:`database_records` gives them, with the columns named in ``more``."""
    rows = rows.toDF(*[c.lower() for c in rows.columns])
    data = data_columns(rows)
    return rows.select(F.lit(table).alias("source_table"), F.col(data[0]).cast("long").alias("key_value"), *more,
                       F.to_json(F.struct(*data), JSON_OPTIONS).alias("record"), "ingested_at")


def build_schema_history(landed: Mapping[str, DataFrame], target_root: str, include: Sequence[str] | None = None,
                         exclude: Sequence[str] = (), batch_size: int = 50) -> dict[str, dict[str, str] | None]:
    """History and current tables of every landed table, without settings per table.

    ``include`` and ``exclude`` name tables.  Returns the paths written for each
    table, None for one that failed.
    """
    names = sorted(n for n in landed if (include is None or n in include) and n not in exclude)
    return each_table(names, lambda name: build_table_history(landed[name], f"{target_root.rstrip('/')}/{name}"), batch_size)


def create_landing_tables(spark: SparkSession, columns: DataFrame, target_root: str, batch_size: int = 50) -> DataFrame:
    """Create an empty landing folder per table from its landing columns; never replace one.

    ``columns`` is :func:`tidemark.sources.catalog.landing_columns` output; the
    table definitions are metadata and are brought to the driver to issue one
    create per table.  Returns (table_name, column_count, created).
    """
    defs: dict[tuple[str, str], list] = {}
    for r in columns.orderBy("table_schema", "table_name", "position").collect():
        defs.setdefault((r.table_schema, r.table_name), []).append((r.column_name, r.spark_type))

    def create(name: tuple[str, str]) -> bool:
        target = "/".join([target_root.rstrip("/"), *name])
        if path_exists(spark, target):
            return False
        ddl = ", ".join(f"`{c}` {t}" for c, t in defs[name])
        spark.createDataFrame([], ddl).write.mode("errorifexists").parquet(target)
        return True

    made = each_table(sorted(defs), create, batch_size)
    return spark.createDataFrame([(name[1], len(defs[name]), bool(new)) for name, new in made.items()],
                                 "table_name string, column_count int, created boolean")


def replicate_scd2_cycle(source: DataFrame, landing: DataFrame, target_dir: str, at: dt.datetime,
                         keys=("customer_id",), cursor: str = "updated_at",
                         as_landed: Callable[[DataFrame], DataFrame] | None = None,
                         system: str = SYSTEM, schema: str = SCHEMA, table: str = "customers",
                         state_root: str | None = None) -> dict:
    """History mode: a change-capture cycle into the landing log, then history and current.

    The log is ``landing`` and what earlier cycles added below ``target_dir``; its
    highest version time is the mark.  New source rows are converted to the landing
    encoding by ``as_landed``, stamped and added as this cycle's part.  With
    ``state_root`` naming a history log, only the cycle's rows are folded into it;
    otherwise history and current are built from the whole grown log.
    """
    spark, version, log_root = source.sparkSession, cycle_version(at), f"{target_dir.rstrip('/')}/landing"
    earlier = read_log(spark, log_root, version)
    landed = landing if earlier is None else landing.unionByName(earlier)
    mark = with_version_time(landed, cursor).agg(F.max("_tm_vts")).first()[0]
    batch = extract_incremental(source, cursor, mark, None) if mark else source.filter(
        F.col(cursor).isNotNull())
    if as_landed:
        batch = as_landed(batch)
    part = write_version(stamp_lineage(batch, system, schema, table, "scd2", at), log_root, version)
    cycle = spark.read.parquet(part)
    if state_root:
        refresh_history_log(cycle, state_root, version, list(keys), cursor)
        return {"landing_cycle": part, "state": state_root}
    paths = build_history_tables(landed.unionByName(cycle), f"{target_dir.rstrip('/')}/tables", list(keys), cursor)
    return paths | {"landing_cycle": part}


# Cycle times of the registered replication jobs.
MIRROR_AT = dt.datetime(2026, 7, 1)
SNAPSHOT_CYCLES = (dt.datetime(2026, 6, 30), dt.datetime(2026, 7, 1))
CDC_CYCLES = ((dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 1)),
              (dt.datetime(2026, 7, 1), dt.datetime(2026, 7, 1)),
              (dt.datetime(2026, 7, 2), dt.datetime(2026, 7, 1)))  # (cycle time, until)
SCD2_CYCLE_AT = dt.datetime(2026, 7, 1)
SOURCE_TABLES = {"customers": "src_customers", "orders": "src_orders", "products": "src_products"}


def _src(spark, tables_dir, name):
    return read_table(spark, tables_dir, name)


def replicate_snapshots_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two snapshot cycles of the products table; the target keeps both copies."""
    target = fresh_dir(spark, "products_snapshots")
    for at in SNAPSHOT_CYCLES:
        replicate_snapshot(_src(spark, tables_dir, "src_products"), target, "products", at)
    return read_log(spark, target)


def replicate_cdc_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three change-capture cycles of the orders table; the last one is idle."""
    target = fresh_dir(spark, "orders_cdc")
    for at, until in CDC_CYCLES:
        replicate_cdc(_src(spark, tables_dir, "src_orders"), target, "orders", "updated_at", at, until)
    return read_log(spark, target)


def customers_as_landed(src: DataFrame) -> DataFrame:
    """Source customer rows in the text encoding of the customer landing log."""
    return src.select(
        "customer_id", "company_name", "industry", F.col("annual_revenue").cast("string").alias("annual_revenue"),
        "employee_count", "region", "created_at",
        F.date_format("updated_at", "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("updated_at"),
        F.when(F.coalesce(F.col("is_deleted"), F.lit(False)), "true").otherwise("false").alias("is_deleted"))


def replicate_scd2_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One history-mode cycle over the customer log; per customer: versions, liveness, current start."""
    paths = replicate_scd2_cycle(read_table(spark, tables_dir, "src_customers"),
                                 read_table(spark, tables_dir, "landing_customers"),
                                 fresh_dir(spark, "customers_scd2"), SCD2_CYCLE_AT,
                                 as_landed=customers_as_landed)
    history = spark.read.parquet(paths["history"])
    return history.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.max_by(~F.col("is_deleted"), F.col("version")).alias("is_live"),
        F.max_by("effective_from", F.col("version")).alias("current_from"))


def replicate_schema_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change capture over every base table of the sales schema, failures isolated."""
    tables = CAT.discover_tables(read_table(spark, tables_dir, "catalog_tables"), SCHEMA)

    def source(name: str) -> DataFrame:
        if name not in SOURCE_TABLES:
            raise LookupError(f"no readable source for table {name!r}")
        return read_table(spark, tables_dir, SOURCE_TABLES[name])

    return replicate_schema(spark, tables, source, fresh_dir(spark, "schema_cdc"), "cdc", MIRROR_AT)


def create_landing_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Empty landing tables for every sales base table, created on first run only."""
    tables = CAT.discover_tables(read_table(spark, tables_dir, "catalog_tables"), SCHEMA)
    columns = CAT.landing_columns(tables, read_table(spark, tables_dir, "catalog_columns"))
    return create_landing_tables(spark, columns, fresh_dir(spark, "landing_tables"))


def high_watermarks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest committed cursor and row count of the customer and order landing logs."""
    return high_watermarks({"customers": (read_table(spark, tables_dir, "landing_customers"), "updated_at"),
                            "orders": (read_table(spark, tables_dir, "landing_orders"), "updated_at")})


def _lineage_sql(table: str, mode: str, at: str) -> str:
    return (f"'SRC_ERP' AS source_system, '{table}' AS source_table, 'sales' AS source_schema, "
            f"'{mode}' AS replication_mode, TIMESTAMP '{at}' AS ingested_at")


REPLICATE_SNAPSHOTS_SQL = (
    f"SELECT *, {_lineage_sql('products', 'snapshot', '2026-06-30 00:00:00')} FROM src_products "
    f"UNION ALL SELECT *, {_lineage_sql('products', 'snapshot', '2026-07-01 00:00:00')} FROM src_products")

REPLICATE_CDC_SQL = """
SELECT *, 'SRC_ERP' AS source_system, 'orders' AS source_table, 'sales' AS source_schema,
       'cdc' AS replication_mode,
       CASE WHEN updated_at <= TIMESTAMP '2026-03-01 00:00:00' THEN TIMESTAMP '2026-03-01 00:00:00'
            ELSE TIMESTAMP '2026-07-01 00:00:00' END AS ingested_at
FROM src_orders WHERE updated_at <= TIMESTAMP '2026-07-01 00:00:00'"""

REPLICATE_MIRROR_SQL = (
    f"SELECT *, {_lineage_sql('customers', 'gold_mirror', '2026-07-01 00:00:00')} FROM src_customers")


def _high_watermarks_sql() -> str:
    return f"""
SELECT 'customers' AS table_name, max({version_time_sql("updated_at")}) AS max_cursor, count(*) AS row_count
FROM landing_customers
UNION ALL SELECT 'orders', max(updated_at), count(*) FROM landing_orders"""


HIGH_WATERMARKS_SQL = _high_watermarks_sql()


def _replicate_scd2_sql() -> str:
    grown = f"""(SELECT * FROM landing_customers UNION ALL
  SELECT customer_id, company_name, industry, CAST(annual_revenue AS VARCHAR), employee_count, region,
         created_at, strftime(updated_at, '%Y-%m-%d %H:%M:%S.%f'),
         CASE WHEN coalesce(is_deleted, false) THEN 'true' ELSE 'false' END,
         {_lineage_sql('customers', 'scd2', '2026-07-01 00:00:00')}
  FROM src_customers
  WHERE updated_at > (SELECT max({version_time_sql("updated_at")}) FROM landing_customers))"""
    history = CUSTOMER_HISTORY_SQL.replace("FROM landing_customers", f"FROM {grown}")
    return f"""
SELECT customer_id, count(*) AS versions, arg_max(NOT is_deleted, version) AS is_live,
       arg_max(effective_from, version) AS current_from
FROM ({history}) GROUP BY customer_id"""


REPLICATE_SCD2_SQL = _replicate_scd2_sql()

REPLICATE_SCHEMA_SQL = """
SELECT table_name,
       CASE WHEN table_name IN ('customers', 'orders', 'products') THEN 'ok' ELSE 'failed' END AS status,
       CASE table_name WHEN 'customers' THEN (SELECT count(*) FROM src_customers)
                       WHEN 'orders' THEN (SELECT count(*) FROM src_orders)
                       WHEN 'products' THEN (SELECT count(*) FROM src_products) ELSE 0 END AS rows_landed
FROM (SELECT DISTINCT table_name FROM catalog_tables
      WHERE table_type = 'BASE TABLE' AND table_schema LIKE 'sales')"""


def _create_landing_tables_sql() -> str:
    from tidemark.plans.landing import LANDING_COLUMNS_SQL
    return (f"SELECT table_name, CAST(count(*) AS INT) AS column_count, true AS created "
            f"FROM ({LANDING_COLUMNS_SQL}) GROUP BY table_name")


CREATE_LANDING_TABLES_SQL = _create_landing_tables_sql()
