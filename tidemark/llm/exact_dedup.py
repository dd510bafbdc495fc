"""Exact duplicate removal by merging runs of text digests in a tree.

Every input partition first reduces its texts to a run: one entry per distinct
digest with the identifier that survives so far and the number of rows.  Runs
then merge in rounds, ``FAN_IN`` neighbouring runs at a time, until one run is
left; the entries of a round are spread over all tasks by digest, and rows of
one digest are reduced before they are exchanged, so a text with any number of
copies costs each task one entry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.sources.tables import read_table

FAN_IN = 16
ROUNDS = 2

_TEXT_KEY = ["text_sha256", "text_check", "text_bytes"]


def digests(docs: DataFrame) -> DataFrame:
    """doc_id with the identity of its text (null counts as empty).

    Two texts count as equal when their SHA-256, an independent 64-bit hash and
    their length all agree.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(F.col("doc_id"), F.sha2(text, 256).alias("text_sha256"),
                       F.xxhash64(text).alias("text_check"), F.octet_length(text).alias("text_bytes"))


def surviving_ids(digested: DataFrame, keep: str = "smallest") -> DataFrame:
    """One row per distinct text: keep_id and group_size, merged over ``ROUNDS`` rounds."""
    best = {"smallest": F.min, "largest": F.max}[keep]
    runs = (digested.withColumn("run", F.spark_partition_id() % FAN_IN ** ROUNDS)
            .groupBy("run", *_TEXT_KEY).agg(best("doc_id").alias("keep_id"), F.count("*").alias("group_size")))
    for _ in range(ROUNDS):
        runs = (runs.withColumn("run", F.floor(F.col("run") / FAN_IN))
                .groupBy("run", *_TEXT_KEY).agg(best("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")))
    return runs.drop("run")


def mark_copies(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and text_sha256.

    ``keep`` says whether the smallest or the largest doc_id of equal texts
    survives.  Null and empty texts are equal to each other.  Rows that repeat
    the surviving doc_id are all marked kept; a null doc_id survives only in a
    group without any other.  An empty table gives an empty result.  Other
    columns of ``docs`` are not read.
    """
    digested = digests(docs)
    survivors = surviving_ids(digested, keep)
    return (digested.join(survivors, _TEXT_KEY)
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def exact_copies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of identical documents; of each group the newest, with the largest doc_id, stays."""
    return mark_copies(read_table(spark, tables_dir, "documents"), keep="largest")
