"""Shared SQL fragments for the result SQL of the jobs (DuckDB dialect).

Each job module keeps the SQL that states its result, written over the input
tables registered as views under their own names; tests run it with DuckDB
and compare row for row.
"""

# Version time of a text cursor: digits are epoch milliseconds (UTC), else the
# 'yyyy-MM-dd HH:mm:ss[.f]' layout with a space or 'T'; anything else is NULL.
def version_time_sql(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '[0-9]+') THEN "
            f"CASE WHEN try_cast({col} AS BIGINT) BETWEEN 0 AND 253402300799999 "
            f"THEN epoch_ms(try_cast({col} AS BIGINT)) END "
            f"WHEN regexp_full_match({col}, "
            f"'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]+)?') "
            f"THEN try_cast(replace({col}, 'T', ' ') AS TIMESTAMP) END")


# Delete flag of a text column: trimmed, case ignored, one of the true spellings.
def flag_sql(col: str) -> str:
    return f"coalesce(lower(trim({col})) IN ('true', 't', '1', 'yes', 'y'), false)"


CUSTOMER_DATA = ["customer_id", "company_name", "industry", "annual_revenue", "employee_count",
                 "region", "created_at", "updated_at", "is_deleted"]
ORDER_DATA = ["order_id", "customer_id", "product_name", "quantity", "unit_price", "total_amount",
              "order_status", "order_date", "updated_at"]


def customer_history_sql() -> str:
    """Per-key type-2 history of landing_customers."""
    data = ", ".join(CUSTOMER_DATA)
    tie = ", ".join(f"{c} NULLS FIRST" for c in CUSTOMER_DATA[1:])
    cols = [c for c in CUSTOMER_DATA if c != "is_deleted"]
    return f"""
WITH src AS (
  SELECT {", ".join(cols)}, {flag_sql("is_deleted")} AS is_deleted,
         {version_time_sql("updated_at")} AS vts, ingested_at
  FROM landing_customers),
dedup AS (
  SELECT {data}, vts, min(ingested_at) AS first_ing
  FROM src WHERE vts IS NOT NULL GROUP BY ALL),
seq AS (
  SELECT *, row_number() OVER w AS rn, lead(vts) OVER w AS nxt
  FROM dedup
  WINDOW w AS (PARTITION BY customer_id ORDER BY vts, first_ing NULLS FIRST, {tie}))
SELECT {data}, vts AS effective_from,
       coalesce(nxt, TIMESTAMP '9999-12-31 00:00:00') AS effective_to,
       nxt IS NULL AS is_current, CAST(rn AS INTEGER) AS version
FROM seq"""


def order_history_sql() -> str:
    """Per-key type-2 history of landing_orders (no delete flag)."""
    data = ", ".join(ORDER_DATA)
    tie = ", ".join(f"{c} NULLS FIRST" for c in ORDER_DATA[1:])
    return f"""
WITH dedup AS (
  SELECT {data}, updated_at AS vts, min(ingested_at) AS first_ing
  FROM landing_orders WHERE updated_at IS NOT NULL GROUP BY ALL),
seq AS (
  SELECT *, row_number() OVER w AS rn, lead(vts) OVER w AS nxt
  FROM dedup
  WINDOW w AS (PARTITION BY order_id ORDER BY vts, first_ing NULLS FIRST, {tie}))
SELECT {data}, false AS is_deleted, vts AS effective_from,
       coalesce(nxt, TIMESTAMP '9999-12-31 00:00:00') AS effective_to,
       nxt IS NULL AS is_current, CAST(rn AS INTEGER) AS version
FROM seq"""
