"""Jobs over landing logs, the mixed record feed, source extracts and the source catalog."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.cursor import parse_text_cursor, soft_delete_flag
from tidemark.operators import landing_monitor as M
from tidemark.operators.scd2 import LINEAGE_COLUMNS, normalised_versions, with_version_time
from tidemark.plans.oracle_sql import CUSTOMER_DATA, flag_sql, version_time_sql
from tidemark.session import fresh_dir, materialize
from tidemark.sources import catalog as CAT
from tidemark.sources import codec
from tidemark.sources.avro import avro_to_json
from tidemark.sources.conform import cast_to, conform_types
from tidemark.sources.extract import extract_incremental, extract_pages
from tidemark.sources.tables import read_table, write_table

FEED_TABLES = {"customers": "src_customers", "orders": "src_orders", "products": "src_products"}
# Cursor window of the incremental extract report.
EXTRACT_SINCE = dt.datetime(2026, 1, 1)
EXTRACT_UNTIL = dt.datetime(2026, 4, 1)
EXTRACT_LOOKBACK = dt.timedelta(hours=1)
PAGE_SIZE = 10_000
# Catalog discovery parameters.
SCHEMA_LIKE = "sales"
TABLE_LIKE = "%"
EXCLUDE = ["PRODUCTS"]


def _customers(spark, tables_dir):
    return read_table(spark, tables_dir, "landing_customers")


def _logs(spark, tables_dir, key_for_orders="order_id"):
    return {"customers": (_customers(spark, tables_dir), "customer_id"),
            "orders": (read_table(spark, tables_dir, "landing_orders"), key_for_orders)}


def version_timestamp_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Version time of every landed customer row from its text cursor."""
    land = _customers(spark, tables_dir)
    return land.select("customer_id", "updated_at", parse_text_cursor("updated_at").alias("version_ts"))


def row_hash_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain MD5 fingerprint of every landed customer row's data columns."""
    return M.row_hash(_customers(spark, tables_dir), ["customer_id", "ingested_at"])


def plain_hash_collisions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct landed customer versions that the plain fingerprint would merge."""
    return M.plain_hash_collisions(_customers(spark, tables_dir), ["customer_id"])


def replayed_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: landed rows that repeat an already landed version."""
    land = _customers(spark, tables_dir)
    rows, hist_data = normalised_versions(land, "is_deleted", "updated_at", "ingested_at",
                                          LINEAGE_COLUMNS)
    return M.replayed_rows(rows, ["customer_id"], hist_data)


def late_arrivals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed customer rows that arrived after a newer version of the customer."""
    rows = with_version_time(_customers(spark, tables_dir)).select(
        "customer_id", "_tm_vts", "ingested_at")
    return M.late_arrivals(rows, ["customer_id"], "_tm_vts", "ingested_at")


def daily_change_volume_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows and distinct keys per source table and ingestion day."""
    return M.daily_change_volume(_logs(spark, tables_dir))


def busiest_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten customers with most landed rows in each landing table."""
    return M.busiest_keys(_logs(spark, tables_dir, key_for_orders="customer_id"), 10)


def ingest_lag_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate replication latency quantiles per landing table."""
    cust = with_version_time(_customers(spark, tables_dir))
    orders = read_table(spark, tables_dir, "landing_orders")
    return M.ingest_lag_quantiles({"customers": (cust, "_tm_vts"), "orders": (orders, "updated_at")})


def approx_distinct_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct keys per landing table and replication mode."""
    return M.approx_distinct_keys(_logs(spark, tables_dir))


def conform_landing_customers(landing: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed customer landing rows and the rows whose values do not convert."""
    return conform_types(landing,
                         {"annual_revenue": cast_to("decimal(15,2)"), "updated_at": parse_text_cursor},
                         {"is_deleted": lambda c: soft_delete_flag(landing, "is_deleted")})


def conform_landing_customers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write typed customer landing rows and their rejects; return the typed rows."""
    accepted, rejected = conform_landing_customers(_customers(spark, tables_dir))
    out = fresh_dir(spark, "conformed_customers")
    write_table(rejected, f"{out}/rejects")
    return spark.read.parquet(write_table(accepted, f"{out}/accepted"))


def _schema(spark, tables_dir, name) -> T.StructType:
    return read_table(spark, tables_dir, name).schema


def _feed_schemas(spark, tables_dir):
    return {t: _schema(spark, tables_dir, src) for t, src in FEED_TABLES.items()}


def json_to_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed customer records parsed from the feed; malformed ones written to rejects."""
    feed = read_table(spark, tables_dir, "feed_records").filter(F.col("source_table") == "customers")
    good, bad = codec.json_to_records(feed, _schema(spark, tables_dir, "src_customers"),
                                      keep=("batch_id",))
    out = fresh_dir(spark, "feed_customers")
    write_table(bad, f"{out}/rejects")
    return spark.read.parquet(write_table(good, f"{out}/records"))


def route_feed(feed: DataFrame, schemas: dict[str, T.StructType], target_dir: str) -> DataFrame:
    """Route a feed into one folder per table plus ``rejects``; return the routed rows.

    One pass writes every row under ``destination=<table>``; each known table's
    folder is then read alone (partition pruning) and written with typed columns.
    """
    routed = codec.route_records(feed, schemas)
    raw = f"{target_dir}/routed"
    routed.write.mode("overwrite").partitionBy("destination").parquet(raw)
    for table, schema in schemas.items():
        part = (feed.sparkSession.read.parquet(raw)
                .filter(F.col("destination") == table))
        write_table(codec.decode_records(part, schema, keep=("batch_id",)), f"{target_dir}/tables/{table}")
    return feed.sparkSession.read.parquet(raw)


def route_by_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route every feed record to its table's landing folder or to rejects."""
    routed = route_feed(read_table(spark, tables_dir, "feed_records"), _feed_schemas(spark, tables_dir),
                        fresh_dir(spark, "routed_feed"))
    return routed.select("batch_id", "source_table", "payload", "destination")


def feed_reject_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected feed records per table and reason."""
    routed = codec.route_records(read_table(spark, tables_dir, "feed_records"),
                                 _feed_schemas(spark, tables_dir))
    return codec.reject_summary(routed)


def avro_records_to_json_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the fetched Avro pages as JSON, each page once; unreadable pages go to rejects."""
    pages = read_table(spark, tables_dir, "avro_batches").drop("fetched_at").dropDuplicates(["batch_id", "source_table", "content"])
    decoded = materialize(avro_to_json(pages), "avro-records")
    write_table(decoded.filter("error IS NOT NULL").drop("record"), fresh_dir(spark, "avro-rejects"))
    return decoded.filter("error IS NULL").drop("error")


def records_to_json_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source customers re-encoded as JSON text, written as JSON files and read back."""
    src = read_table(spark, tables_dir, "src_customers")
    out = fresh_dir(spark, "customers_json")
    codec.records_to_json(src, keep=("customer_id",)).write.mode("overwrite").parquet(out)
    src.write.mode("overwrite").options(**codec.JSON_OPTIONS).json(f"{out}-files")
    return spark.read.parquet(out)


def extract_incremental_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source orders changed within the cycle's cursor window, with a one-hour lookback."""
    return extract_incremental(read_table(spark, tables_dir, "src_orders"), "updated_at",
                               EXTRACT_SINCE, EXTRACT_UNTIL, EXTRACT_LOOKBACK)


def extract_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page number of every source order: cursor ranges of about 10,000 rows."""
    return extract_pages(read_table(spark, tables_dir, "src_orders"), "order_id", "updated_at", PAGE_SIZE)


def discover_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base tables of the sales schema, products excluded."""
    return CAT.discover_tables(read_table(spark, tables_dir, "catalog_tables"), SCHEMA_LIKE, TABLE_LIKE,
                               exclude=EXCLUDE)


def landing_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing schema of every sales base table: mapped columns then lineage."""
    tables = CAT.discover_tables(read_table(spark, tables_dir, "catalog_tables"), SCHEMA_LIKE)
    return CAT.landing_columns(tables, read_table(spark, tables_dir, "catalog_columns"))


VERSION_TIMESTAMP_SQL = f"""
SELECT customer_id, updated_at, {version_time_sql("updated_at")} AS version_ts FROM landing_customers"""

_DATA_TEXT = ", ".join(f"coalesce(CAST({c} AS VARCHAR), '')" for c in CUSTOMER_DATA)
ROW_HASH_SQL = f"""
SELECT customer_id, ingested_at, md5(concat_ws('|', {_DATA_TEXT})) AS row_hash FROM landing_customers"""

PLAIN_HASH_COLLISIONS_SQL = f"""
SELECT customer_id, md5(concat_ws('|', {_DATA_TEXT})) AS row_hash, count(*) AS variants
FROM (SELECT DISTINCT {", ".join(CUSTOMER_DATA)} FROM landing_customers)
GROUP BY ALL HAVING count(*) > 1"""

_NORM = (", ".join(c for c in CUSTOMER_DATA if c != "is_deleted")
         + f", {flag_sql('is_deleted')} AS is_deleted")
REPLAYED_ROWS_SQL = f"""
WITH v AS (SELECT {_NORM} FROM landing_customers WHERE ({version_time_sql("updated_at")}) IS NOT NULL)
SELECT customer_id, sum(n)::BIGINT AS landing_rows, count(*) AS versions, (sum(n) - count(*))::BIGINT AS replays
FROM (SELECT {", ".join(CUSTOMER_DATA)}, count(*) AS n FROM v GROUP BY ALL) GROUP BY customer_id
HAVING sum(n) > count(*)"""

LATE_ARRIVALS_SQL = f"""
WITH r AS (SELECT customer_id, {version_time_sql("updated_at")} AS vts, ingested_at FROM landing_customers),
v AS (SELECT * FROM r WHERE vts IS NOT NULL AND ingested_at IS NOT NULL),
m AS (SELECT *, max(vts) OVER (PARTITION BY customer_id ORDER BY ingested_at
                              RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS nb
      FROM v)
SELECT customer_id, vts AS version_ts, ingested_at, nb AS newest_before FROM m WHERE vts < nb"""

DAILY_CHANGE_VOLUME_SQL = """
SELECT source_table, day, count(*) AS rows, count(DISTINCT k) AS keys FROM (
  SELECT source_table, CAST(ingested_at AS DATE) AS day, customer_id AS k FROM landing_customers
  UNION ALL SELECT source_table, CAST(ingested_at AS DATE), order_id FROM landing_orders)
GROUP BY ALL"""

BUSIEST_KEYS_SQL = """
SELECT * FROM (
  SELECT table_name, CAST(row_number() OVER (PARTITION BY table_name ORDER BY rows DESC, key_value) AS INT) AS rank,
         key_value, rows
  FROM (SELECT 'customers' AS table_name, customer_id AS key_value, count(*) AS rows
        FROM landing_customers WHERE customer_id IS NOT NULL GROUP BY ALL
        UNION ALL SELECT 'orders', customer_id, count(*) FROM landing_orders
        WHERE customer_id IS NOT NULL GROUP BY ALL))
WHERE rank <= 10"""

CONFORM_LANDING_CUSTOMERS_SQL = f"""
SELECT customer_id, company_name, industry, try_cast(annual_revenue AS DECIMAL(15,2)) AS annual_revenue,
       employee_count, region, created_at, {version_time_sql("updated_at")} AS updated_at,
       {flag_sql("is_deleted")} AS is_deleted, source_system, source_table, source_schema,
       replication_mode, ingested_at
FROM landing_customers
WHERE NOT (annual_revenue IS NOT NULL AND try_cast(annual_revenue AS DECIMAL(15,2)) IS NULL)
  AND NOT (updated_at IS NOT NULL AND ({version_time_sql("updated_at")}) IS NULL)"""

EXTRACT_INCREMENTAL_SQL = """
SELECT * FROM src_orders
WHERE updated_at > TIMESTAMP '2025-12-31 23:00:00' AND updated_at <= TIMESTAMP '2026-04-01 00:00:00'"""

DISCOVER_TABLES_SQL = """
SELECT DISTINCT table_schema, table_name FROM catalog_tables
WHERE table_type = 'BASE TABLE' AND table_schema LIKE 'sales' AND table_name LIKE '%'
  AND lower(table_name) NOT IN ('products')"""

_TYPE_CASE = ("CASE lower(trim(data_type)) "
              + " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in CAT.TYPE_MAP.items())
              + " WHEN 'numeric' THEN 'DECIMAL(' || coalesce(numeric_precision, 38) || ',' "
                "|| coalesce(numeric_scale, 0) || ')' ELSE 'STRING' END")
LANDING_COLUMNS_SQL = f"""
WITH t AS (SELECT DISTINCT table_schema, table_name FROM catalog_tables
           WHERE table_type = 'BASE TABLE' AND table_schema LIKE 'sales'),
c AS (SELECT DISTINCT cc.* FROM catalog_columns cc JOIN t USING (table_schema, table_name)),
n AS (SELECT table_schema, table_name, column_name, {_TYPE_CASE} AS spark_type,
             CAST(row_number() OVER (PARTITION BY table_schema, table_name
                                     ORDER BY ordinal_position, column_name, {_TYPE_CASE}) AS INT) AS position
      FROM c),
k AS (SELECT t.table_schema, t.table_name, coalesce(max(n.position), 0) AS m
      FROM t LEFT JOIN n USING (table_schema, table_name) GROUP BY ALL),
l AS (SELECT * FROM (VALUES ('source_system', 'STRING', 1), ('source_table', 'STRING', 2),
                            ('source_schema', 'STRING', 3), ('replication_mode', 'STRING', 4),
                            ('ingested_at', 'TIMESTAMP_NTZ', 5)) v(column_name, spark_type, i))
SELECT * FROM n
UNION ALL
SELECT k.table_schema, k.table_name, l.column_name, l.spark_type, CAST(k.m + l.i AS INT) FROM k, l"""

EXTRACT_PAGES_SQL = f"""
SELECT order_id, CAST((row_number() OVER (ORDER BY updated_at, order_id) - 1) // {PAGE_SIZE} + 1 AS INT) AS page
FROM src_orders WHERE updated_at IS NOT NULL
UNION ALL
SELECT order_id, CAST(ceil((SELECT count(updated_at) FROM src_orders) / {PAGE_SIZE}) + 1 AS INT)
FROM src_orders WHERE updated_at IS NULL"""


# Feed table column types as DuckDB sees them in JSON, for the result SQL of the feed jobs.
_FEED_TYPES = {
    "customers": [("customer_id", "BIGINT"), ("company_name", "VARCHAR"), ("industry", "VARCHAR"),
                  ("annual_revenue", "DECIMAL(15,2)"), ("employee_count", "INTEGER"), ("region", "VARCHAR"),
                  ("created_at", "TS"), ("updated_at", "TS"), ("is_deleted", "BOOLEAN")],
    "orders": [("order_id", "BIGINT"), ("customer_id", "BIGINT"), ("product_name", "VARCHAR"),
               ("quantity", "INTEGER"), ("unit_price", "DECIMAL(15,2)"), ("total_amount", "DECIMAL(15,2)"),
               ("order_status", "VARCHAR"), ("order_date", "TS"), ("updated_at", "TS")],
    "products": [("product_id", "BIGINT"), ("product_name", "VARCHAR"), ("category", "VARCHAR"),
                 ("list_price", "DECIMAL(15,2)"), ("cost_price", "DECIMAL(15,2)"), ("supplier", "VARCHAR"),
                 ("in_stock", "BOOLEAN"), ("updated_at", "TS")],
}
_JSON_OK = {"BIGINT": "('UBIGINT', 'BIGINT')", "INTEGER": "('UBIGINT', 'BIGINT')", "TS": "('UBIGINT', 'BIGINT')",
            "DECIMAL(15,2)": "('UBIGINT', 'BIGINT', 'DOUBLE')", "VARCHAR": "('VARCHAR')",
            "BOOLEAN": "('BOOLEAN')"}


def _bad_value_sql(table: str) -> str:
    return " OR ".join(f"coalesce(json_type(payload::JSON, '$.{c}') NOT IN ('NULL', {_JSON_OK[t][1:-1]}), false)"
                       for c, t in _FEED_TYPES[table])


def _reason_sql() -> str:
    bad = " ".join(f"WHEN source_table = '{t}' AND ({_bad_value_sql(t)}) THEN 'bad_value'" for t in _FEED_TYPES)
    known = ", ".join(f"'{t}'" for t in _FEED_TYPES)
    return (f"CASE WHEN source_table NOT IN ({known}) THEN 'unknown_table' "
            f"WHEN NOT coalesce(json_valid(payload), false) OR json_type(payload::JSON) <> 'OBJECT' "
            f"THEN 'malformed' {bad} END")


_ROUTED = f"(SELECT *, {_reason_sql()} AS reason FROM feed_records)"
ROUTE_BY_TABLE_SQL = (f"SELECT batch_id, source_table, payload, "
                      f"CASE WHEN reason IS NULL THEN source_table ELSE 'rejects' END AS destination "
                      f"FROM {_ROUTED}")
FEED_REJECT_SUMMARY_SQL = (f"SELECT source_table, reason, count(*) AS records FROM {_ROUTED} "
                           f"WHERE reason IS NOT NULL GROUP BY ALL")


def _typed_sql(c: str, t: str) -> str:
    v = f"json_extract_string(payload::JSON, '$.{c}')"
    if t == "TS":
        return f"epoch_ms(CAST({v} AS BIGINT)) AS {c}"
    return f"CAST({v} AS {t}) AS {c}"


JSON_TO_RECORDS_SQL = (f"SELECT batch_id, {', '.join(_typed_sql(c, t) for c, t in _FEED_TYPES['customers'])} "
                       f"FROM {_ROUTED} WHERE source_table = 'customers' AND reason IS NULL")
