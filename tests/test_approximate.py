"""Approximate reports stay within their stated error of the exact answers."""

from tests.conftest import duck
from tidemark.plans import landing as L
from tidemark.plans.oracle_sql import version_time_sql

LAGS = {
    "customers": f"""SELECT epoch(ingested_at) - epoch({version_time_sql("updated_at")}) AS lag
                     FROM landing_customers
                     WHERE ingested_at IS NOT NULL AND ({version_time_sql("updated_at")}) IS NOT NULL""",
    "orders": """SELECT epoch(ingested_at) - epoch(updated_at) AS lag FROM landing_orders
                 WHERE ingested_at IS NOT NULL AND updated_at IS NOT NULL""",
}


def test_lag_quantiles_within_one_percent_of_rank(spark, tables):
    con = duck(tables)
    got = {r.table_name: r for r in L.ingest_lag_quantiles_job(spark, tables).collect()}
    for table, sql in LAGS.items():
        lags = sorted(x[0] for x in con.execute(sql).fetchall())
        n = len(lags)
        assert got[table].rows_used == n
        for q, value in ((0.5, got[table].p50), (0.9, got[table].p90), (0.99, got[table].p99)):
            lo = sum(1 for x in lags if x < value - 1e-6)
            hi = sum(1 for x in lags if x <= value + 1e-6)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (table, q, value)


def test_approx_distinct_within_five_percent(spark, tables):
    con = duck(tables)
    exact = {(t, m): (rows, keys) for t, m, rows, keys in con.execute("""
        SELECT 'customers', replication_mode, count(*), count(DISTINCT customer_id) FROM landing_customers GROUP BY 2
        UNION ALL SELECT 'orders', replication_mode, count(*), count(DISTINCT order_id) FROM landing_orders GROUP BY 2
    """).fetchall()}
    got = {(r.table_name, r.replication_mode): (r.rows, r.distinct_keys)
           for r in L.approx_distinct_keys_job(spark, tables).collect()}
    assert set(got) == set(exact)
    for k, (rows, keys) in exact.items():
        assert got[k][0] == rows
        assert abs(got[k][1] - keys) <= 0.05 * keys
