"""Near-duplicate documents by sketches of their word shingles.

A sketch has ``COORDINATES`` bins.  In each round every shingle is hashed to one
bin and the smallest hash stays there; bins filled in an earlier round keep their
value.  After as many rounds as there are bins, shingles are placed in one given
bin per round, so every bin is filled even for a single shingle.  Two sketches
agree in a bin with the probability of the sets' Jaccard similarity, and the
number of agreements is concentrated around its mean.

Bins are read in bands; documents that share a band are candidates.  Their full
shingle sets decide whether they are linked.  Documents with equal sets form one
class that is compared once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.selection import select_documents
from tidemark.llm.words import hash_words, list_array, mix, set_sums, shingle_sets, text_slices
from tidemark.session import materialize
from tidemark.sources.tables import read_table

COORDINATES = 128
BAND_ROWS = 4  #: a pair of similarity 0.8 shares none of the 32 bands with a probability of 5e-8
SIMILARITY_PERCENT = 80
SHINGLE_WORDS = 5
LEADER_ROUNDS = 3


def sketches(values: np.ndarray, sets: np.ndarray) -> np.ndarray:
    """Sketch of each set of 52-bit hashes; ``sets`` holds the values before each set and their total."""
    out = [_sketches(values[sets[a]:sets[min(a + 4096, len(sets) - 1)]], np.diff(sets[a:a + 4097])) for a in range(0, len(sets) - 1, 4096)]
    return np.concatenate(out) if out else np.zeros((0, COORDINATES), np.uint64)


def _sketches(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    sketch = np.zeros((len(sizes), COORDINATES), dtype=np.uint64)
    filled = np.zeros((len(sizes), COORDINATES), dtype=bool)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    for number in range(2 * COORDINATES):
        if not len(values):
            break
        hashes = mix(values + np.uint64((number + 1) * 0xD1342543DE82EF95 % 2**64))
        bins = (hashes >> np.uint64(57)).astype(np.int64) if number < COORDINATES else np.full(len(values), number - COORDINATES)
        free = ~filled[owner, bins]
        keys = np.sort((owner[free].astype(np.uint64) << np.uint64(52)) | (bins[free].astype(np.uint64) << np.uint64(45))
                       | (hashes[free] & np.uint64(2**45 - 1)))
        place = (keys >> np.uint64(45)).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]])) if len(keys) else np.zeros(0, int)
        rows, columns = place[first] >> 7, place[first] & (COORDINATES - 1)
        sketch[rows, columns] = (keys[first] & np.uint64(2**45 - 1)) + np.uint64(number << 45)
        filled[rows, columns] = True
        open_sets = ~filled.all(axis=1)
        if not open_sets.all():
            still = open_sets[owner]
            values, owner = values[still], owner[still]
    return sketch


def band_keys(sketch: np.ndarray) -> np.ndarray:
    """One 64-bit key for every band of each sketch."""
    keys = np.zeros((len(sketch), COORDINATES // BAND_ROWS), dtype=np.uint64)
    keys += np.arange(keys.shape[1], dtype=np.uint64)
    for row in range(BAND_ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + sketch[:, row::BAND_ROWS])
    return keys


def sketch_documents(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, n_shingles, two checksums of the shingle set, and the keys of its bands."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                words = hash_words(part.column(1))
                values, sets = shingle_sets(words.hashes, words.text_words, shingle_words)
                keys = band_keys(sketches(values, sets))
                keys[np.diff(sets) == 0] = 0
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.diff(sets)), pa.array(set_sums(mix(values), sets).view(np.int64)),
                     pa.array(set_sums(mix(values + np.uint64(1)), sets).view(np.int64)),
                     list_array(keys.reshape(-1).view(np.int64), np.arange(len(keys) + 1) * keys.shape[1])],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "bands"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>")


def _shingles_of(docs: DataFrame, ids: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id and shingle set of the documents in ``ids``."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                words = hash_words(part.column(1))
                values, sets = shingle_sets(words.hashes, words.text_words, shingle_words)
                yield pa.RecordBatch.from_arrays([part.column(0), list_array(values.view(np.int64), sets)], names=["doc_id", "shingles"])

    chosen = select_documents(docs.select(F.col("doc_id").cast("long"), "text"), ids)
    return materialize(chosen.mapInArrow(collect, "doc_id long, shingles array<long>"), "shingles")


def compare_pairs(shingles: DataFrame, pairs: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """``pairs`` (doc, leader) of doc_ids, compared by their full shingle sets.

    Adds the document's set size n, the number of shingles in both, whether the two
    are linked, and the rest: the document's shingles that its leader lacks.
    """
    pairs = (pairs.join(shingles.select(F.col("doc_id").alias("doc"), F.col("shingles").alias("own")), "doc")
             .join(shingles.select(F.col("doc_id").alias("leader"), F.col("shingles").alias("led")), "leader"))
    both = F.size("own") - F.size("rest")
    return (pairs.withColumn("rest", F.array_except("own", "led"))
            .select("doc", "leader", F.size("own").alias("n"), both.alias("both"),
                    (100 * both >= percent * (F.size("led") + F.size("rest"))).alias("linked"), "rest"))


def _leaders(buckets: DataFrame) -> DataFrame:
    """For each document the most central one that shares a band with it, possibly itself."""
    first = buckets.groupBy("band").agg(F.min("rank").alias("first"))
    return buckets.join(first, "band").groupBy("doc").agg(F.min("first").alias("first")).select("doc", F.col("first.doc").alias("leader"))


def _open_pairs(compared: DataFrame, leaders: DataFrame, buckets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs (doc, leader) of documents in different ``groups`` that may still be similar.

    Let a document not be similar to its leader.  Another document of that leader can
    then only be similar to it if it has one of the shingles that the leader lacks, or
    if it is so small that the shingles shared with the leader are enough.  Documents
    of different leaders are paired where they share a band.
    """
    group = groups.withColumnRenamed("node", "doc")
    known = materialize(compared.join(group, "doc", "left").withColumn("component", F.coalesce("component", "doc")), "compared")
    other = lambda rows, *keys: rows.select(*keys, *[F.col(c).alias(f"other_{c}") for c in ("doc", "n", "both", "component") if c in rows.columns])
    apart = F.col("component") != F.col("other_component")
    alike = F.least("n", "other_n") * 100 >= F.greatest("n", "other_n") * percent

    # A pair needs some number of these shingles in common, so it shares one of the
    # first few of either document; those without a partner come first, then the rare ones.
    rest = known.select("leader", "doc", "n", "both", "component", "linked", F.size("rest").alias("extra"), F.explode("rest").alias("shingle"))
    mixed = (rest.groupBy("leader", "shingle").agg(F.count("*").alias("members"), F.min("component").alias("low"), F.max("component").alias("high"),
                                                   F.min("linked").alias("settled"))
             .where("low < high and not settled").select("leader", "shingle", "members"))
    own = Window.partitionBy("doc")
    place = F.col("extra") - F.count("*").over(own) + F.row_number().over(own.orderBy("members", "shingle"))
    rest = materialize(rest.join(mixed, ["leader", "shingle"]).withColumn("place", place), "rest")
    needed = F.ceil((F.col("n") + F.col("other_n")) * percent / (100 + percent)) - F.least("both", "other_both")
    by_shingle = (rest.where("not linked").join(other(rest, "leader", "shingle"), ["leader", "shingle"])
                  .where(apart & alike & (F.col("place") <= F.col("extra") - needed + 1)))

    least = F.ceil(F.col("n") * percent / 100)
    most = F.floor(F.col("both") * (100 + percent) / percent - F.col("n"))
    enough = F.least("both", "other_both") * (100 + percent) >= percent * (F.col("n") + F.col("size"))
    by_size = (known.where(~F.col("linked") & (most >= least)).withColumn("size", F.explode(F.sequence(least.cast("int"), most.cast("int"))))
               .join(other(known, "leader", F.col("n").alias("size")), ["leader", "size"]).where(apart & enough))

    placed = buckets.join(leaders, "doc").join(group, "doc", "left").select("band", "doc", "n", "leader", F.coalesce("component", "doc").alias("component"))
    shared = (placed.groupBy("band").agg(F.min("leader").alias("a"), F.max("leader").alias("b"), F.min("component").alias("low"), F.max("component").alias("high"))
              .where("a < b and low < high").select("band"))
    placed = materialize(placed.join(shared, "band"), "placed")
    by_band = placed.join(other(placed, "band", F.col("leader").alias("other_leader")), "band").where((F.col("leader") < F.col("other_leader")) & apart & alike)
    pairs = [found.select("doc", F.col("other_doc").alias("leader")) for found in (by_shingle, by_size, by_band)]
    return reduce(DataFrame.union, pairs).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    ``component_id`` is the smallest doc_id that links of similar documents reach,
    and only that document is kept.  Null, empty and blank texts have no shingles
    and are linked with nothing.  Rows that share a doc_id count as one document
    and are returned each.  An empty table gives an empty result; other columns of
    ``docs`` are not read.

    A first pass compares each class only with its leader, the candidate that shares
    most bands with others; those not similar to it choose among themselves again.
    This settles most of a group of any size in as many comparisons as it has
    members.  A second pass compares what is still apart and may be similar.
    """
    sketched = materialize(sketch_documents(docs, shingle_words), "sketches")
    same_set = ["n_shingles", "set_a", "set_b"]
    classes = materialize(sketched.where("n_shingles > 0").groupBy(*same_set).agg(
        F.min("doc_id").alias("doc"), F.first("bands").alias("bands")), "classes")
    single = classes.select("doc", F.col("n_shingles").cast("int").alias("n"), F.explode("bands").alias("band"))
    crowded = single.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    buckets = materialize(single.join(crowded, "band"), "buckets")
    central = buckets.groupBy("doc").agg(F.sum("members").alias("others"))
    buckets = materialize(buckets.drop("members").join(central, "doc").withColumn(
        "rank", F.struct((-F.col("others")).alias("others"), F.xxhash64("doc").alias("hash"), "doc")).drop("others"), "buckets")

    shingles = _shingles_of(docs, buckets.select(F.col("doc").alias("doc_id")), shingle_words)
    leaders = materialize(_leaders(buckets), "leaders")
    compared = materialize(compare_pairs(shingles, leaders.where("doc != leader"), percent), "compared")
    rounds = [compared]
    for _ in range(LEADER_ROUNDS - 1):
        strays = buckets.join(rounds[-1].where("not linked").select("doc"), "doc", "left_semi")
        rounds.append(materialize(compare_pairs(shingles, _leaders(strays).where("doc != leader"), percent), "compared"))
    links = reduce(DataFrame.union, [found.where("linked").select(F.col("doc").alias("a"), F.col("leader").alias("b")) for found in rounds])
    groups = connected_components(links)

    more = materialize(_open_pairs(compared, leaders, buckets, groups, percent), "open-pairs")
    if not more.isEmpty():
        found = compare_pairs(shingles, more, percent).where("linked").select("doc", "leader")
        groups = connected_components(groups.union(found).toDF("a", "b"))
    components = (classes.select(*same_set, "doc").join(groups.withColumnRenamed("node", "doc"), "doc", "left")
                  .select(*same_set, F.coalesce("component", "doc").alias("component_id")))
    return (sketched.select("doc_id", *same_set).join(components, same_set, "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """``docs`` without the documents that are linked to one with a smaller doc_id."""
    return select_documents(docs, near_duplicates(docs, shingle_words, percent).where("not kept"), present=False)


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of two-word shingles are at least 80% similar."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=2)
