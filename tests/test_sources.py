"""Codec, paging, routing and catalog behaviour on built rows and on the tables."""

import contextlib
import datetime as dt
import decimal
import io

from pyspark.sql import functions as F
from pyspark.sql import types as T
from tidemark.plans import landing as L
from tidemark.sources.tables import read_table


def test_route_by_table_covers_every_feed_row(spark, tables):
    routed = L.route_by_table_job(spark, tables)
    feed = read_table(spark, tables, "feed_records")
    assert routed.count() == feed.count()
    dest = {r.destination: r.n for r in routed.groupBy("destination").agg(F.count("*").alias("n")).collect()}
    assert set(dest) <= {"customers", "orders", "products", "rejects"} and dest["rejects"] > 0
    summary = L.feed_reject_summary_job(spark, tables)
    assert summary.agg(F.sum("records")).first()[0] == dest["rejects"]
    reasons = {r.reason for r in summary.collect()}
    assert {"unknown_table", "malformed", "bad_value"} <= reasons
