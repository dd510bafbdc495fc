"""Choosing documents by a table of ids, without moving the texts while the table is small."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tidemark.session import materialize

BROADCAST_IDS = 2_000_000  #: so many ids are sent to every task; beyond, both sides are exchanged by id


def small(table: DataFrame) -> DataFrame:
    """``table`` written once, with a broadcast hint if it has at most ``BROADCAST_IDS`` rows."""
    table = materialize(table, "ids")
    return F.broadcast(table) if table.count() <= BROADCAST_IDS else table


def select_documents(docs: DataFrame, ids: DataFrame, present: bool = True) -> DataFrame:
    """Rows of ``docs`` whose doc_id is in ``ids`` (or is not)."""
    return docs.join(small(ids.select("doc_id").distinct()), "doc_id", "left_semi" if present else "left_anti").select(docs.columns)


def join_documents(docs: DataFrame, lists: DataFrame, column: str) -> DataFrame:
    """``docs`` with the array ``column`` of ``lists`` for its doc_id; documents without one are left out."""
    lists = materialize(lists.select("doc_id", column), "lists")
    size = lists.agg(F.count("*") + F.coalesce(F.sum(F.size(column)), F.lit(0))).first()[0]
    return docs.join(F.broadcast(lists) if size <= BROADCAST_IDS else lists, "doc_id")
