"""Reconciliation jobs between the source customer and order tables and their replicas."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.enrich import ENRICHMENT_RULES
from tidemark.operators import checks as C
from tidemark.operators import reconcile as RC
from tidemark.operators.scd2 import LINEAGE_COLUMNS, dedup_versions, latest_versions, normalised_versions
from tidemark.plans.history import ORDER_HISTORY_SQL, order_history
from tidemark.session import fresh_dir, materialize
from tidemark.sources.tables import publish, read_table, write_table

KEY = ["customer_id"]
COMPARED = ["company_name", "industry", "annual_revenue", "employee_count", "region"]
# Revenue may differ by up to a cent before it counts as a mismatch.
TOLERANCE = {"annual_revenue": 0.01}
# Replica-only keys known to be expected (none here).
ALLOWED_EXTRA: list[int] = []
EXPECTED_SYSTEM = "SRC_ERP"


def _active(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RC.active_rows(read_table(spark, tables_dir, "src_customers"), KEY + COMPARED)


def _target(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tgt_customers")


def active_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-deleted source customers over the compared columns."""
    return _active(spark, tables_dir)


def missing_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active source customers the replica lacks."""
    return RC.missing_keys(_active(spark, tables_dir), _target(spark, tables_dir), KEY)


def extra_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replica-only customers, marked expected when allow-listed."""
    return RC.extra_keys(_active(spark, tables_dir), _target(spark, tables_dir), KEY, ALLOWED_EXTRA)


def value_mismatches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Differing columns of customers present on both sides."""
    return RC.value_mismatches(_active(spark, tables_dir), _target(spark, tables_dir), KEY,
                               COMPARED, TOLERANCE)


def side_by_side_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both sides' values of every common customer with a match flag."""
    return RC.side_by_side(_active(spark, tables_dir), _target(spark, tables_dir), KEY,
                           COMPARED, TOLERANCE)


def key_overlap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Common, source-only and target-only customer key counts."""
    return RC.key_overlap(_active(spark, tables_dir), _target(spark, tables_dir), KEY)


def row_count_parity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source against landing row counts per table in the default (history) mode."""
    return RC.row_count_parity({
        "customers": (read_table(spark, tables_dir, "src_customers"),
                      read_table(spark, tables_dir, "landing_customers")),
        "orders": (read_table(spark, tables_dir, "src_orders"),
                   read_table(spark, tables_dir, "landing_orders")),
        "products": (read_table(spark, tables_dir, "src_products"), None)}, mode="scd2")


def table_checksums_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order-insensitive row counts and checksums of source and replica customers."""
    cols = KEY + COMPARED
    return RC.table_checksums({"src_customers": read_table(spark, tables_dir, "src_customers"),
                               "tgt_customers": _target(spark, tables_dir)}, cols)


def customer_parity_checks(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    active, target = _active(spark, tables_dir), _target(spark, tables_dir)
    history = read_table(spark, tables_dir, "tgt_customer_history")
    checks = {
        "missing_keys": RC.missing_keys(active, target, KEY),
        "unexpected_extra_keys": RC.extra_keys(active, target, KEY, ALLOWED_EXTRA)
        .filter(~F.col("expected")),
        "value_mismatches": RC.value_mismatches(active, target, KEY, COMPARED, TOLERANCE),
    }
    checks.update(C.history_checks(history, KEY))
    checks["check_lineage"] = C.check_lineage(
        {"customers": (read_table(spark, tables_dir, "landing_customers"), "customer_id")},
        EXPECTED_SYSTEM).withColumnRenamed("key_value", "customer_id")
    return checks


def reconcile_customers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer parity report: PASS/FAIL per check, with samples written beside it."""
    checks = customer_parity_checks(spark, tables_dir)
    # Each check runs once; its violations feed both the samples and the counts.
    found = materialize(reduce(DataFrame.unionByName, [df.select(F.lit(n).alias("check_name"), F.col("customer_id").cast("long")) for n, df in checks.items()]), "violations")
    checks = {n: found.filter(F.col("check_name") == n).drop("check_name") for n in checks}
    samples = C.sample_violations({n: (df, ["customer_id"]) for n, df in checks.items()}, 3)
    write_table(samples, fresh_dir(spark, "reconcile_samples"))
    return C.validation_report(checks, total_name=None)


def hard_deleted_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders current in the incremental replica but gone from the source."""
    current = latest_versions(order_history(spark, tables_dir))
    src = read_table(spark, tables_dir, "src_orders").select("order_id")
    return (current.join(src, "order_id", "left_anti")
            .select("order_id", "customer_id", "order_status", "updated_at"))


def unreplicated_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source orders whose latest change has not landed yet."""
    landed = (read_table(spark, tables_dir, "landing_orders").groupBy("order_id")
              .agg(F.max("updated_at").alias("landed_max")))
    src = read_table(spark, tables_dir, "src_orders").select(
        "order_id", F.col("updated_at").alias("source_updated_at"))
    j = src.join(landed, "order_id", "left")
    # Without a landed cursor nothing shows that the source row has arrived.
    waiting = F.col("landed_max").isNull() | (F.col("source_updated_at") > F.col("landed_max"))
    return j.filter(waiting).select("order_id", "source_updated_at", "landed_max")


def enrich(df: DataFrame, expressions: dict[str, str]) -> DataFrame:
    """Add computed columns, each an SQL expression over the columns of ``df``, in the order given."""
    return df.select("*", *[F.expr(sql).alias(name) for name, sql in expressions.items()])


def computed_columns_job(spark: SparkSession, tables_dir: str, expressions: dict[str, str] | None = None) -> DataFrame:
    """Land the source orders with computed columns and return the landed table."""
    landed = enrich(read_table(spark, tables_dir, "src_orders"), expressions or ORDER_EXPRESSIONS)
    return spark.read.parquet(write_table(landed, fresh_dir(spark, "computed-orders")))


ORDER_EXPRESSIONS = {
    "computed_total": "quantity * unit_price",
    "total_gap": "total_amount - quantity * unit_price",
    "is_open": "order_status NOT IN ('completed', 'cancelled')",
}


def newest_versions(landing: DataFrame, key: str, values: dict[str, Column]) -> DataFrame:
    """``values`` of the newest live version of every key in a change log, by grouping alone.

    Versions of equal time follow each other by first ingestion (none first), then
    live before deleted, then by the text of their values.
    """
    rows, data = normalised_versions(landing, "is_deleted", "updated_at", "ingested_at", LINEAGE_COLUMNS)
    versions = dedup_versions(rows, data).withColumns(values)
    order = F.struct("_tm_vts", "_tm_first_ingest", "is_deleted", RC.row_text(values).alias("text"), F.struct(*values).alias("row"))
    return versions.groupBy(key).agg(F.max(order).alias("newest")).filter(~F.col("newest.is_deleted")).select("newest.row.*")


def current_checksums_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source snapshot against the current table built from the landing log, by checksums of typed values."""
    revenue = F.when(F.col("annual_revenue").rlike(r"^[+-]?[0-9]+(\.[0-9]*)?$"), F.col("annual_revenue")).try_cast("decimal(15,2)")
    landing = read_table(spark, tables_dir, "landing_customers")
    source = read_table(spark, tables_dir, "src_customers").filter(~F.coalesce("is_deleted", F.lit(False)))
    values = {c: F.col(c) for c in CHECKSUM_COLUMNS} | {"annual_revenue": revenue}
    current = newest_versions(landing, "customer_id", values)
    return RC.table_checksums({"source": source, "current": current}, CHECKSUM_COLUMNS)


CHECKSUM_COLUMNS = ["customer_id", "company_name", "industry", "annual_revenue", "employee_count", "region"]
COMPUTED_COLUMNS_SQL = """
SELECT *, quantity * unit_price AS computed_total, total_amount - quantity * unit_price AS total_gap,
       order_status NOT IN ('completed', 'cancelled') AS is_open FROM src_orders"""


def enrich_customers(customers: DataFrame) -> DataFrame:
    """The customer rows with the four derived columns of the enriched table."""
    return customers.select(
        "customer_id", "company_name", ENRICHMENT_RULES["company_name_upper"]().alias("company_name_upper"),
        "industry", "annual_revenue", "employee_count", "region",
        ENRICHMENT_RULES["region_code"]().alias("region_code"),
        ENRICHMENT_RULES["revenue_tier"]().alias("revenue_tier"),
        ENRICHMENT_RULES["revenue_per_employee"]().alias("revenue_per_employee"))


def enrich_customers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the enriched replica customer table and return it read back."""
    path = write_table(enrich_customers(_target(spark, tables_dir)), fresh_dir(spark, "enriched"))
    return spark.read.parquet(path)


def check_derived_columns(enriched: DataFrame, key: str = "customer_id", tolerance: float = 0.01,
                          rules=None, tolerant=("revenue_per_employee",)) -> DataFrame:
    """Stored derived columns that differ from their recomputed rules, one row per cell.

    ``rules`` maps a stored column to a function giving its expected value
    (default: the four enrichment rules); columns in ``tolerant`` differ only
    when the gap exceeds ``tolerance``, all others when not NULL-safe equal.
    """
    cells = []
    for name, rule in (rules or ENRICHMENT_RULES).items():
        stored, expected = F.col(name), rule()
        bad = (RC.differs(stored, expected, tolerance) if name in tolerant
               else ~stored.eqNullSafe(expected))
        cells.append(F.struct(F.lit(name).alias("column_name"),
                              stored.cast("string").alias("stored_value"),
                              expected.cast("string").alias("expected_value"), bad.alias("_d")))
    return (enriched.select(key, F.inline(F.filter(F.array(*cells), lambda x: x["_d"])))
            .drop("_d"))


_ACTIVE = """(SELECT DISTINCT customer_id, company_name, industry, annual_revenue, employee_count, region
 FROM src_customers WHERE is_deleted = false)"""
ACTIVE_ROWS_SQL = f"SELECT * FROM {_ACTIVE}"
MISSING_KEYS_SQL = f"""
SELECT DISTINCT customer_id FROM {_ACTIVE} s
WHERE NOT EXISTS (SELECT 1 FROM tgt_customers t WHERE t.customer_id = s.customer_id)"""
EXTRA_KEYS_SQL = f"""
SELECT DISTINCT customer_id, false AS expected FROM tgt_customers t
WHERE NOT EXISTS (SELECT 1 FROM {_ACTIVE} s WHERE t.customer_id = s.customer_id)"""
_DIFF = {
    "company_name": "s.company_name IS DISTINCT FROM t.company_name",
    "industry": "s.industry IS DISTINCT FROM t.industry",
    "annual_revenue": "((s.annual_revenue IS NULL) <> (t.annual_revenue IS NULL) "
                      "OR abs(s.annual_revenue - t.annual_revenue) > 0.01)",
    "employee_count": "s.employee_count IS DISTINCT FROM t.employee_count",
    "region": "s.region IS DISTINCT FROM t.region",
}
VALUE_MISMATCHES_SQL = "\nUNION ALL\n".join(
    f"SELECT s.customer_id, '{c}' AS column_name, CAST(s.{c} AS VARCHAR) AS source_value, "
    f"CAST(t.{c} AS VARCHAR) AS target_value FROM {_ACTIVE} s JOIN tgt_customers t USING (customer_id) "
    f"WHERE coalesce({d}, false)" for c, d in _DIFF.items())
SIDE_BY_SIDE_SQL = (
    "SELECT s.customer_id, "
    + ", ".join(f"s.{c} AS src_{c}, t.{c} AS tgt_{c}" for c in COMPARED)
    + ", NOT (" + " OR ".join(f"coalesce({d}, false)" for d in _DIFF.values()) + ") AS matches "
    f"FROM {_ACTIVE} s JOIN tgt_customers t USING (customer_id)")
KEY_OVERLAP_SQL = f"""
WITH s AS (SELECT DISTINCT customer_id FROM {_ACTIVE}), t AS (SELECT DISTINCT customer_id FROM tgt_customers)
SELECT 'common' AS category, (SELECT count(*) FROM s JOIN t USING (customer_id)) AS key_count
UNION ALL SELECT 'source_only', (SELECT count(*) FROM s WHERE customer_id NOT IN (SELECT customer_id FROM t))
UNION ALL SELECT 'target_only', (SELECT count(*) FROM t WHERE customer_id NOT IN (SELECT customer_id FROM s))"""
ROW_COUNT_PARITY_SQL = """
SELECT 'customers' AS table_name, (SELECT count(*) FROM src_customers) AS source_rows,
       (SELECT count(*) FROM landing_customers) AS target_rows,
       (SELECT count(*) FROM landing_customers) >= (SELECT count(*) FROM src_customers) AS passed
UNION ALL SELECT 'orders', (SELECT count(*) FROM src_orders), (SELECT count(*) FROM landing_orders),
       (SELECT count(*) FROM landing_orders) >= (SELECT count(*) FROM src_orders)
UNION ALL SELECT 'products', (SELECT count(*) FROM src_products), NULL, false"""
_ROWVAL = ("CAST(('0x' || substr(md5(concat_ws('|', coalesce(CAST(customer_id AS VARCHAR), ''), "
           "coalesce(company_name, ''), coalesce(industry, ''), coalesce(CAST(annual_revenue AS VARCHAR), ''), "
           "coalesce(CAST(employee_count AS VARCHAR), ''), coalesce(region, ''))), 1, 15)) AS UBIGINT)")
TABLE_CHECKSUMS_SQL = f"""
WITH c AS (
  SELECT 'src_customers' AS table_name, count(*) AS row_count,
         CAST(coalesce(sum({_ROWVAL}), 0) AS DECIMAL(38,0)) AS checksum FROM src_customers
  UNION ALL
  SELECT 'tgt_customers', count(*), CAST(coalesce(sum({_ROWVAL}), 0) AS DECIMAL(38,0)) FROM tgt_customers)
SELECT table_name, row_count, checksum,
       row_count = (SELECT row_count FROM c WHERE table_name = 'src_customers')
       AND checksum = (SELECT checksum FROM c WHERE table_name = 'src_customers') AS equal_to_source
FROM c"""
HARD_DELETED_KEYS_SQL = f"""
SELECT order_id, customer_id, order_status, updated_at FROM ({ORDER_HISTORY_SQL}) h
WHERE is_current AND order_id NOT IN (SELECT order_id FROM src_orders)"""
UNREPLICATED_CHANGES_SQL = """
WITH l AS (SELECT order_id, max(updated_at) AS landed_max FROM landing_orders GROUP BY order_id)
SELECT s.order_id, s.updated_at AS source_updated_at, l.landed_max
FROM src_orders s LEFT JOIN l USING (order_id)
WHERE l.landed_max IS NULL OR s.updated_at > l.landed_max"""
ENRICH_CUSTOMERS_SQL = """
SELECT customer_id, company_name, upper(nullif(company_name, '')) AS company_name_upper, industry,
       annual_revenue, employee_count, region, upper(substr(nullif(region, ''), 1, 1)) AS region_code,
       CASE WHEN coalesce(annual_revenue, 0) >= 10000000 THEN 'ENTERPRISE'
            WHEN coalesce(annual_revenue, 0) >= 5000000 THEN 'MID_MARKET'
            WHEN coalesce(annual_revenue, 0) >= 2000000 THEN 'COMMERCIAL' ELSE 'STARTUP' END AS revenue_tier,
       CASE WHEN employee_count > 0 AND annual_revenue IS NOT NULL
            THEN CAST(annual_revenue AS DOUBLE) / employee_count ELSE 0 END AS revenue_per_employee
FROM tgt_customers"""

_CHECK_SQL = {
    "missing_keys": MISSING_KEYS_SQL,
    "unexpected_extra_keys": EXTRA_KEYS_SQL,
    "value_mismatches": VALUE_MISMATCHES_SQL,
}


def _reconcile_sql() -> str:
    from tidemark.plans import history_checks as HC
    checks = dict(_CHECK_SQL)
    checks.update({"check_one_current": HC.CHECK_ONE_CURRENT_SQL,
                   "check_version_sequence": HC.CHECK_VERSION_SEQUENCE_SQL,
                   "check_open_ended": HC.CHECK_OPEN_ENDED_SQL,
                   "check_no_gaps": HC.CHECK_NO_GAPS_SQL,
                   "check_lineage": HC.CHECK_LINEAGE_SQL.split("UNION ALL")[0]})
    parts = [f"SELECT '{n}' AS check_name, (SELECT count(*) FROM ({q})) AS violations"
             for n, q in checks.items()]
    return ("SELECT check_name, violations, CASE WHEN violations = 0 THEN 'PASS' ELSE 'FAIL' END AS status "
            "FROM (" + " UNION ALL ".join(parts) + ")")


RECONCILE_CUSTOMERS_SQL = _reconcile_sql()


def current_key_overlap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key overlap of the current table built from the landing log against the active source."""
    from tidemark.operators.scd2 import scd2_current
    from tidemark.plans.history import customer_history
    return RC.key_overlap(_active(spark, tables_dir), scd2_current(customer_history(spark, tables_dir)), KEY)


def _current_key_overlap_sql() -> str:
    from tidemark.plans.history import CUSTOMER_CURRENT_SQL
    return f"""
WITH s AS (SELECT DISTINCT customer_id FROM {_ACTIVE}), t AS (SELECT DISTINCT customer_id FROM ({CUSTOMER_CURRENT_SQL}))
SELECT 'common' AS category, (SELECT count(*) FROM s JOIN t USING (customer_id)) AS key_count
UNION ALL SELECT 'source_only', (SELECT count(*) FROM s WHERE customer_id NOT IN (SELECT customer_id FROM t))
UNION ALL SELECT 'target_only', (SELECT count(*) FROM t WHERE customer_id NOT IN (SELECT customer_id FROM s))"""


CURRENT_KEY_OVERLAP_SQL = _current_key_overlap_sql()


def resync(wanted: DataFrame, replica: DataFrame, target: str, keys: Sequence[str]) -> DataFrame:
    """Write ``replica``, corrected to equal ``wanted``, as the next version of ``target``; return the changes.

    Readers see the old version until the new one is complete, so a failed run is
    simply repeated.  When nothing differs, no version is written.
    """
    changes = materialize(RC.row_changes(wanted, replica, keys), "changes")
    if not changes.isEmpty():
        publish(RC.apply_changes(wanted, replica, changes, keys), target)
    return changes


def resync_replica_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring the replica's customers in line with the source's live ones; one row per corrected customer."""
    replica = read_table(spark, tables_dir, "tgt_customers")
    wanted = read_table(spark, tables_dir, "src_customers").filter("is_deleted IS NOT TRUE").select(replica.columns)
    return resync(wanted, replica, fresh_dir(spark, "resynced-customers"), ["customer_id"])


RESYNC_REPLICA_SQL = """
WITH w AS (SELECT * FROM src_customers WHERE is_deleted IS NOT TRUE),
d AS (
  SELECT coalesce(w.customer_id, t.customer_id) AS customer_id, w.customer_id IS NULL AS gone, t.customer_id IS NULL AS lacking,
         concat_ws(',', CASE WHEN w.company_name IS DISTINCT FROM t.company_name THEN 'company_name' END,
                   CASE WHEN w.industry IS DISTINCT FROM t.industry THEN 'industry' END,
                   CASE WHEN w.annual_revenue IS DISTINCT FROM t.annual_revenue THEN 'annual_revenue' END,
                   CASE WHEN w.employee_count IS DISTINCT FROM t.employee_count THEN 'employee_count' END,
                   CASE WHEN w.region IS DISTINCT FROM t.region THEN 'region' END,
                   CASE WHEN w.created_at IS DISTINCT FROM t.created_at THEN 'created_at' END,
                   CASE WHEN w.updated_at IS DISTINCT FROM t.updated_at THEN 'updated_at' END) AS differing
  FROM w FULL JOIN tgt_customers t ON w.customer_id = t.customer_id)
SELECT customer_id, CASE WHEN lacking THEN 'insert' WHEN gone THEN 'delete' ELSE 'update' END AS action,
       CASE WHEN NOT lacking AND NOT gone THEN differing END AS changed_columns
FROM d WHERE lacking OR gone OR differing <> ''"""
