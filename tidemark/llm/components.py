"""Connected components of a link table, found by exchanging smallest neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tidemark.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (its smallest reachable node) for every node in ``links`` (a, b).

    Each round links the larger neighbours of every node to the smallest one, then
    does the same for the smaller neighbours, until every node points straight at
    the smallest node of its component.  A round costs a few exchanges of the link
    table; minima are formed before the exchange, so a node may have any number of
    links.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    links = materialize(links, "links")
    state = _state(links)
    while state[0]:
        both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).union(links.select("low", "high"))
        least = both.groupBy(F.col("node").alias("of")).agg(F.least(F.min("other"), F.first("node")).alias("least"))
        large = (both.where("other > node").join(least, F.col("node") == F.col("of"))
                 .select(F.col("other").alias("high"), F.col("least").alias("low")).distinct())
        lowest = large.groupBy(F.col("high").alias("of")).agg(F.min("low").alias("least"))
        small = (large.join(lowest, F.col("high") == F.col("of"))
                 .select(F.explode(F.array(F.struct("high", F.col("least").alias("low")), F.struct(F.col("low").alias("high"), F.col("least").alias("low")))).alias("link"))
                 .select("link.high", "link.low").where("high != low").distinct())
        links = materialize(small, "links")
        before, state = state, _state(links)
        if state == before:
            break
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(links.select("low", "low").distinct())


def _state(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
    return row[0], row[1]
