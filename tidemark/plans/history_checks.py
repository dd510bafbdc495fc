"""Jobs that check and report on customer and order histories.

The stored replica history (``tgt_customer_history``) is checked for the four
chain invariants; the history built from the landing log feeds the summary,
trail, point-in-time and tombstone reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.cursor import soft_delete_flag
from tidemark.operators import checks as C
from tidemark.operators import history_reports as R
from tidemark.operators.asof import asof_lookup
from tidemark.operators.scd2 import consecutive_changes, latest_versions, scd2_history, with_version_time
from tidemark.operators.sequence import SEQ
from tidemark.plans.history import CUSTOMER_HISTORY_SQL, ORDER_HISTORY_SQL, customer_history, order_history
from tidemark.plans.oracle_sql import flag_sql, version_time_sql
from tidemark.session import materialize
from tidemark.sources.tables import read_table

KEY = ["customer_id"]
EXPECTED_SYSTEM = "SRC_ERP"
# Customers inspected by the key history report.
INSPECTED_CUSTOMERS = [100007, 100000]
# Instant of the point-in-time customer report.
AS_OF = "2026-01-01 00:00:00"


def _stored_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tgt_customer_history")


def check_one_current_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored history keys without exactly one current version."""
    return C.check_one_current(_stored_history(spark, tables_dir), KEY)


def check_version_sequence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored history keys whose versions are not exactly 1..n."""
    return C.check_version_sequence(_stored_history(spark, tables_dir), KEY)


def check_open_ended_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored history keys whose last version is not open-ended."""
    return C.check_open_ended(_stored_history(spark, tables_dir), KEY)


def check_no_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adjacent stored versions that leave a gap or overlap."""
    return C.check_no_gaps(_stored_history(spark, tables_dir), KEY)


def validation_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PASS/FAIL and violation counts of the four history checks, with a total."""
    return C.validation_report(C.history_checks(_stored_history(spark, tables_dir), KEY))


def sample_violations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three smallest offending keys of each history check."""
    checks = C.history_checks(_stored_history(spark, tables_dir), KEY)
    ordered = {name: (df, ["customer_id", "version"] if name == "check_no_gaps" else ["customer_id"])
               for name, df in checks.items()}
    return C.sample_violations(ordered, 3)


def check_lineage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows with the wrong source system or no ingestion time."""
    return C.check_lineage({
        "customers": (read_table(spark, tables_dir, "landing_customers"), "customer_id"),
        "orders": (read_table(spark, tables_dir, "landing_orders"), "order_id")}, EXPECTED_SYSTEM)


def check_keys_current_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active source customers with no current version in the stored history."""
    src = read_table(spark, tables_dir, "src_customers")
    expected = src.filter(F.col("is_deleted") == F.lit(False))
    return C.check_keys_current(_stored_history(spark, tables_dir), expected, KEY)


def check_soft_deletes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deleted customers whose built history kept fewer than two versions."""
    landing = read_table(spark, tables_dir, "landing_customers")
    marked = with_version_time(landing)
    deleted = marked.filter(F.col("_tm_vts").isNotNull() & soft_delete_flag(landing, "is_deleted"))
    return C.check_soft_deletes(customer_history(spark, tables_dir), deleted, KEY)


def scd2_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline counts of the customer history."""
    return R.scd2_summary(customer_history(spark, tables_dir))


def version_trail_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Industry trail of every customer with at least two versions."""
    return R.version_trail(customer_history(spark, tables_dir), KEY, "industry")


def key_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All versions of the inspected customers, in key and version order."""
    landing = read_table(spark, tables_dir, "landing_customers").filter(F.col("customer_id").isin(INSPECTED_CUSTOMERS))
    return R.key_history(scd2_history(landing, KEY), KEY)


def one_row_per_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recently ingested landed row of every customer."""
    return R.one_row_per_key(read_table(spark, tables_dir, "landing_customers"), KEY, "ingested_at")


def tombstoned_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers whose current version is a delete."""
    return R.tombstoned_keys(customer_history(spark, tables_dir), KEY)


def customers_as_of_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every live customer as it was at the report instant."""
    return R.versions_as_of(customer_history(spark, tables_dir), AS_OF)


def orders_with_customer_as_of_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current orders with the customer's industry and region as of the order date."""
    orders = materialize(latest_versions(order_history(spark, tables_dir)).select(
        "order_id", "customer_id", "order_date"))
    versions = materialize(customer_history(spark, tables_dir).select(
        "customer_id", "industry", "region", F.col("version").alias("customer_version"),
        "effective_from", "effective_to"))
    return asof_lookup(orders, versions, KEY, "order_date",
                       ["industry", "region", "customer_version"])


def status_durations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time orders spend in each status, from closed order versions."""
    return R.status_durations(order_history(spark, tables_dir), "order_status", "order_id")


def customer_state_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Industry and region changes per customer, consecutive repeats dropped."""
    landing = with_version_time(read_table(spark, tables_dir, "landing_customers"))
    rows = landing.filter(F.col("_tm_vts").isNotNull()).select(
        "customer_id", "industry", "region", F.col("_tm_vts").alias("version_time"), "ingested_at")
    order = ["version_time", "ingested_at", "industry", "region"]
    kept = consecutive_changes(rows, KEY, order, ["industry", "region"], "version_time")
    return kept.select("customer_id", "version_time", "industry", "region",
                       F.col(SEQ).cast("int").alias("state_no"))


# Result SQL (DuckDB) of the jobs above.
_H = "tgt_customer_history"
CHECK_ONE_CURRENT_SQL = f"""
SELECT customer_id, count_if(coalesce(is_current, false)) AS current_count
FROM {_H} GROUP BY customer_id HAVING count_if(coalesce(is_current, false)) <> 1"""

CHECK_VERSION_SEQUENCE_SQL = f"""
SELECT customer_id, count(*) AS versions, max(version) AS max_version
FROM {_H} GROUP BY customer_id
HAVING count(version) <> count(*) OR min(version) <> 1 OR max(version) <> count(*)
    OR count(DISTINCT version) <> count(*)"""

CHECK_OPEN_ENDED_SQL = f"""
WITH last AS (
  SELECT customer_id, version, effective_to,
         max(version) OVER (PARTITION BY customer_id) AS mv
  FROM {_H})
SELECT customer_id, any_value(version) AS last_version,
       max(effective_to) FILTER (WHERE effective_to IS DISTINCT FROM TIMESTAMP '9999-12-31') AS effective_to
FROM last WHERE version = mv OR (mv IS NULL AND version IS NULL)
GROUP BY customer_id
HAVING bool_or(effective_to IS DISTINCT FROM TIMESTAMP '9999-12-31')"""

CHECK_NO_GAPS_SQL = f"""
SELECT customer_id, version, effective_to, nxt AS next_effective_from FROM (
  SELECT customer_id, version, effective_to,
         lead(effective_from) OVER w AS nxt, lead(1) OVER w AS has_next
  FROM {_H}
  WINDOW w AS (PARTITION BY customer_id ORDER BY version NULLS FIRST, effective_from NULLS FIRST,
                                                 effective_to NULLS FIRST))
WHERE has_next IS NOT NULL AND effective_to IS DISTINCT FROM nxt"""

VALIDATION_REPORT_SQL = f"""
WITH c AS (
  SELECT 'check_one_current' AS check_name, (SELECT count(*) FROM ({CHECK_ONE_CURRENT_SQL})) AS violations
  UNION ALL SELECT 'check_version_sequence', (SELECT count(*) FROM ({CHECK_VERSION_SEQUENCE_SQL}))
  UNION ALL SELECT 'check_open_ended', (SELECT count(*) FROM ({CHECK_OPEN_ENDED_SQL}))
  UNION ALL SELECT 'check_no_gaps', (SELECT count(*) FROM ({CHECK_NO_GAPS_SQL})))
SELECT check_name, violations, CASE WHEN violations = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM c
UNION ALL
SELECT 'total', sum(violations), CASE WHEN sum(violations) = 0 THEN 'PASS' ELSE 'FAIL' END FROM c"""

SAMPLE_VIOLATIONS_SQL = f"""
SELECT * FROM (
  SELECT 'check_one_current' AS check_name, CAST(row_number() OVER (ORDER BY customer_id) AS INT) AS rank, customer_id
  FROM ({CHECK_ONE_CURRENT_SQL})
  UNION ALL SELECT 'check_version_sequence', CAST(row_number() OVER (ORDER BY customer_id) AS INT), customer_id
  FROM ({CHECK_VERSION_SEQUENCE_SQL})
  UNION ALL SELECT 'check_open_ended', CAST(row_number() OVER (ORDER BY customer_id) AS INT), customer_id
  FROM ({CHECK_OPEN_ENDED_SQL})
  UNION ALL SELECT 'check_no_gaps', CAST(row_number() OVER (ORDER BY customer_id, version) AS INT), customer_id
  FROM ({CHECK_NO_GAPS_SQL}))
WHERE rank <= 3"""

CHECK_LINEAGE_SQL = """
SELECT 'customers' AS table_name, customer_id AS key_value, source_system, ingested_at
FROM landing_customers WHERE source_system IS DISTINCT FROM 'SRC_ERP' OR ingested_at IS NULL
UNION ALL
SELECT 'orders', order_id, source_system, ingested_at
FROM landing_orders WHERE source_system IS DISTINCT FROM 'SRC_ERP' OR ingested_at IS NULL"""

CHECK_KEYS_CURRENT_SQL = f"""
SELECT DISTINCT customer_id FROM src_customers WHERE is_deleted = false
  AND customer_id NOT IN (SELECT customer_id FROM {_H} WHERE is_current)"""

CHECK_SOFT_DELETES_SQL = f"""
WITH h AS ({CUSTOMER_HISTORY_SQL}),
deleted AS (
  SELECT DISTINCT customer_id FROM landing_customers
  WHERE ({version_time_sql("updated_at")}) IS NOT NULL AND {flag_sql("is_deleted")})
SELECT d.customer_id, count(h.customer_id) AS versions
FROM deleted d LEFT JOIN h USING (customer_id)
GROUP BY d.customer_id HAVING count(h.customer_id) < 2"""

SCD2_SUMMARY_SQL = f"""
SELECT count(*) AS total_versions, count_if(is_current) AS current_versions,
       count_if(NOT is_current) AS historical_versions,
       count_if(is_current AND NOT is_deleted) AS live_rows
FROM ({CUSTOMER_HISTORY_SQL})"""

VERSION_TRAIL_SQL = f"""
SELECT customer_id, count(*) AS version_count,
       list(industry ORDER BY version) AS industry_trail,
       (list(industry ORDER BY version))[1] AS first_industry,
       (list(industry ORDER BY version))[-1] AS latest_industry
FROM ({CUSTOMER_HISTORY_SQL}) GROUP BY customer_id HAVING count(*) >= 2"""

KEY_HISTORY_SQL = f"""
SELECT * FROM ({CUSTOMER_HISTORY_SQL}) WHERE customer_id IN (100007, 100000)"""

TOMBSTONED_KEYS_SQL = f"""
SELECT customer_id, effective_from AS deleted_since, CAST(version AS BIGINT) AS versions
FROM ({CUSTOMER_HISTORY_SQL}) WHERE is_current AND is_deleted"""

CUSTOMERS_AS_OF_SQL = f"""
SELECT customer_id, company_name, industry, annual_revenue, employee_count, region, created_at, updated_at
FROM ({CUSTOMER_HISTORY_SQL})
WHERE effective_from <= TIMESTAMP '{AS_OF}' AND TIMESTAMP '{AS_OF}' < effective_to AND NOT is_deleted"""

ORDERS_WITH_CUSTOMER_AS_OF_SQL = f"""
WITH o AS (SELECT order_id, customer_id, order_date FROM ({ORDER_HISTORY_SQL}) WHERE is_current),
h AS ({CUSTOMER_HISTORY_SQL})
SELECT o.order_id, o.customer_id, o.order_date, h.industry, h.region, h.version AS customer_version
FROM o LEFT JOIN h ON o.customer_id = h.customer_id
  AND h.effective_from <= o.order_date AND o.order_date < h.effective_to"""

STATUS_DURATIONS_SQL = f"""
SELECT order_status, count(*) AS closed_versions, count(DISTINCT order_id) AS orders,
       avg(epoch(effective_to) - epoch(effective_from)) / 3600.0 AS avg_hours,
       max(epoch(effective_to) - epoch(effective_from)) / 3600.0 AS max_hours
FROM ({ORDER_HISTORY_SQL}) WHERE effective_to <> TIMESTAMP '9999-12-31 00:00:00'
GROUP BY order_status"""

CUSTOMER_STATE_CHANGES_SQL = f"""
WITH r AS (
  SELECT customer_id, industry, region, {version_time_sql("updated_at")} AS version_time, ingested_at
  FROM landing_customers),
o AS (
  SELECT *, lag(industry) OVER w AS pi, lag(region) OVER w AS pr, row_number() OVER w AS rn
  FROM r WHERE version_time IS NOT NULL
  WINDOW w AS (PARTITION BY customer_id ORDER BY version_time, ingested_at NULLS FIRST,
                                                 industry NULLS FIRST, region NULLS FIRST))
SELECT customer_id, version_time, industry, region,
       CAST(row_number() OVER (PARTITION BY customer_id ORDER BY rn) AS INT) AS state_no
FROM o WHERE rn = 1 OR pi IS DISTINCT FROM industry OR pr IS DISTINCT FROM region"""

_LANDING_COLS = ["customer_id", "company_name", "industry", "annual_revenue", "employee_count", "region",
                 "created_at", "updated_at", "is_deleted", "source_system", "source_table",
                 "source_schema", "replication_mode"]
ONE_ROW_PER_KEY_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY ingested_at DESC NULLS LAST,
           {", ".join(f"{c} DESC NULLS LAST" for c in _LANDING_COLS[1:])}) AS rn
  FROM landing_customers) WHERE rn = 1"""


def order_status_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status transitions per order from the order log, consecutive repeats dropped."""
    landing = read_table(spark, tables_dir, "landing_orders").filter(F.col("updated_at").isNotNull())
    rows = landing.select("order_id", F.col("updated_at").alias("version_time"), "ingested_at",
                          "order_status")
    kept = consecutive_changes(rows, ["order_id"], ["version_time", "ingested_at", "order_status"],
                               ["order_status"], "version_time")
    return kept.select("order_id", "version_time", "order_status", F.col(SEQ).cast("int").alias("change_no"))


def version_count_histogram_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many customers have each number of history versions: the shape of the change stream."""
    per_key = customer_history(spark, tables_dir).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("versions"))
    return per_key.groupBy("versions").agg(F.count(F.lit(1)).alias("customers"))


ORDER_STATUS_CHANGES_SQL = """
WITH o AS (
  SELECT order_id, updated_at AS version_time, order_status,
         lag(order_status) OVER w AS prev, row_number() OVER w AS rn
  FROM landing_orders WHERE updated_at IS NOT NULL
  WINDOW w AS (PARTITION BY order_id ORDER BY updated_at, ingested_at NULLS FIRST, order_status NULLS FIRST))
SELECT order_id, version_time, order_status,
       CAST(row_number() OVER (PARTITION BY order_id ORDER BY rn) AS INT) AS change_no
FROM o WHERE rn = 1 OR prev IS DISTINCT FROM order_status"""

VERSION_COUNT_HISTOGRAM_SQL = f"""
SELECT versions, count(*) AS customers FROM (
  SELECT customer_id, count(*) AS versions FROM ({CUSTOMER_HISTORY_SQL}) GROUP BY customer_id)
GROUP BY versions"""
