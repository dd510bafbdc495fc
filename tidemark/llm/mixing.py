"""Mixing document sources to target weights by repeating and sampling documents.

The sizes of the sources and their weights give each source a target.  A
document is then emitted floor(rate) times, plus once more with a probability
equal to the fraction of the rate, where rate = target / size of its source.
The extra copy depends only on a hash of the document's id, so a rerun or a
retried task emits the same documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tidemark.session import materialize
from tidemark.sources.tables import read_table

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
SEEDS = 32


def word_count(text: Column) -> Column:
    """Words separated by ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Target size of each source from its source_size.

    The sources in order of their name, null last, take the weights in turn and
    share the total size by weight.  No target passes ``max_repeats`` times its
    source's size; what is above goes to the others by weight.  The sources that
    reach that limit are those with the least room per weight.  Taking them out in
    that order raises the share per weight of the others up to the first source
    that has room for its share, so the highest share per weight is the right one.
    One row per source is handled here.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    by_room = Window.orderBy(F.col("room") / F.col("weight"), "place")
    before, everything = by_room.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy(F.lit(0))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("place") - 1) % len(weights) + 1).cast("int"))
    spread = ((F.col("total") - F.coalesce(F.sum("room").over(before), F.lit(0.0)))
              / (F.col("all_weights") - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    level = F.max("spread").over(everything)
    return (sources.withColumn("place", F.row_number().over(by_name)).withColumn("weight", weight)
            .withColumn("room", F.col("source_size") * float(max_repeats))
            .withColumn("total", F.sum("source_size").over(everything))
            .withColumn("all_weights", F.sum("weight").over(everything))
            .withColumn("spread", spread)
            .withColumn("level", level)
            .select("source", "source_size", F.least("room", F.col("level") * F.col("weight")).alias("target")))


def _copies(rate: Column, seed: int) -> Column:
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id")), 11) / F.lit(float(2**53))
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).cast("long")


def plan_mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """One row per document: doc_id, source, size in words, source_size, target, copies and taken.

    ``taken`` is the number of words the mix takes from the document, repeats
    counted.  Each source uses the one of ``SEEDS`` hash seeds whose draws come
    nearest to its target, which matters for sources of few documents.  Null and
    empty texts have size 0; a null source is a source of its own.  Repeated rows
    share their draw.  An empty table gives an empty result; other columns of
    ``docs`` are not read.
    """
    sized = materialize(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = materialize(source_targets(totals, weights, max_repeats), "targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    rated = sized.join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    rated = rated.withColumn("rate", rate)
    tried = rated.groupBy("source").agg(F.first("target").alias("aim"), *[
        F.sum(F.col("size") * _copies(F.col("rate"), seed)).alias(f"taken_{seed}") for seed in range(SEEDS)])
    nearest = F.array_min(F.array(*[
        F.struct(F.abs(F.col(f"taken_{seed}") - F.col("aim")).alias("off"), F.lit(seed).alias("seed")) for seed in range(SEEDS)]))
    seeds = tried.select(F.col("source").alias("name"), nearest["seed"].alias("seed"))
    draws = F.element_at(F.array(*[_copies(F.col("rate"), seed) for seed in range(SEEDS)]), F.col("seed") + 1)
    return (rated.join(seeds, F.col("source").eqNullSafe(F.col("name"))).withColumn("copies", draws)
            .select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken")))


def mix_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, with the columns of ``docs``.

    Documents without words are not part of a mix.  Rows that share a doc_id are
    repeated together.
    """
    plan = plan_mix(docs, weights, max_repeats).where("copies > 0 and size > 0")
    plan = plan.groupBy(F.col("doc_id").alias("id")).agg(F.max("copies").alias("times"))
    rows = docs.select(F.struct("*").alias("row"))
    return (rows.join(plan, F.col("row.doc_id").eqNullSafe(F.col("id")))
            .select("row", F.explode(F.sequence(F.lit(1), F.col("times")))).select("row.*"))


def source_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources with weights 5, 2 and 1 takes."""
    return plan_mix(read_table(spark, tables_dir, "documents")).drop("source")
