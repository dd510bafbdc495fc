"""Reconciliation jobs on small tables whose answers are written out."""

import datetime as dt

from tidemark.plans import reconcile


def test_unreplicated_changes(spark, tmp_path):
    day = lambda n: dt.datetime(2026, 1, n)
    schema = "order_id long, updated_at timestamp_ntz"
    source = [(1, day(2)), (2, day(2)), (3, None), (4, day(1)), (5, None), (6, None)]
    landed = [(1, day(1)), (1, None), (2, day(2)), (3, None), (4, None), (6, day(1))]
    for name, rows in (("src_orders", source), ("landing_orders", landed)):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    found = reconcile.unreplicated_changes_job(spark, str(tmp_path)).collect()
    # 2 has landed and 6 landed with a cursor; 3, 4 and 5 never landed with one.
    assert sorted(map(tuple, found)) == [(1, day(2), day(1)), (3, None, None), (4, day(1), None), (5, None, None)]
