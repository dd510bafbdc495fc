"""Near-duplicate embeddings by tiled comparison along principal axes.

Vectors of one label are dealt into tiles and every pair of tiles is compared.  The
vectors are turned so that their leading dimensions hold most of their length.
Products are accumulated from there; what the remaining dimensions can still add
is at most the product of the two remaining lengths, and a pair of tiles is left
as soon as no pair of vectors can reach the threshold.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.llm.components import connected_components
from tidemark.session import materialize
from tidemark.sources.tables import read_table

COSINE = 0.93
TILE_ROWS = 512
AXES_SAMPLE = 4096  #: vectors from which the principal axes are taken; they affect speed only
BLOCK = 16


def unit_vectors(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; by their largest component first, so that no square overflows."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def principal_axes(vectors: DataFrame, sample: int = AXES_SAMPLE) -> np.ndarray:
    """Orthogonal axes in descending order of the length that unit vectors have along them."""
    rows = vectors.select("vector").orderBy(F.xxhash64("vec_id")).limit(sample).toArrow().column(0).to_pylist()
    width = max((len(r) for r in rows), default=1)
    units = unit_vectors(np.array([r for r in rows if len(r) == width], dtype=np.float64).reshape(-1, width))
    return np.linalg.eigh(units.T @ units)[1][:, ::-1]


def linked(a: np.ndarray, b: np.ndarray, axes: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the pairs of unit vectors in ``a`` and ``b`` with at least ``cosine``."""
    if len(axes) == a.shape[1]:
        turned_a, turned_b = a @ axes, b @ axes
    else:
        turned_a, turned_b = a, b
    product = np.zeros((len(a), len(b)))
    for low in range(0, a.shape[1], BLOCK):
        product += turned_a[:, low:low + BLOCK] @ turned_b[:, low:low + BLOCK].T
        rest_a, rest_b = (np.linalg.norm(x[:, low + BLOCK:], axis=1) for x in (turned_a, turned_b))
        open_pairs = product + np.outer(rest_a, rest_b) >= cosine - 1e-9
        count = np.count_nonzero(open_pairs)
        if not count:
            return np.zeros(0, int), np.zeros(0, int)
        if count <= open_pairs.size // 50:
            break
    rows, columns = np.nonzero(open_pairs)
    exact = np.concatenate([np.einsum("ij,ij->i", a[rows[k:k + 65536]], b[columns[k:k + 65536]]) for k in range(0, len(rows), 65536)])
    return rows[exact >= cosine], columns[exact >= cosine]


def _smallest_reachable(n: int, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the smallest one that the links reach."""
    root = np.arange(n)
    while True:
        new = root.copy()
        np.minimum.at(new, rows, root[columns])
        np.minimum.at(new, columns, root[rows])
        new = new[new]
        if (new == root).all():
            return root
        root = new


def near_duplicate_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """One row per vector of ``vectors`` (vec_id, embedding, label): vec_id, n_links, component_id and kept.

    Only vectors with equal, non-null labels and as many dimensions are compared.
    Vectors that are null, zero or hold null or non-finite components are linked
    with nothing.  Identical vectors are compared once and counted each.  Rows that
    repeat a vec_id are returned each; an empty table gives an empty result.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), "label", F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = F.coalesce(F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    distinct = materialize(rows.where(sound).groupBy("label", "vector").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "vectors")
    axes = principal_axes(distinct)

    shape = ["label", F.size("vector").alias("width")]
    tiles = distinct.groupBy(*shape).agg(F.ceil(F.count("*") / TILE_ROWS).alias("tiles"))
    dealt = (distinct.withColumn("width", F.size("vector")).join(tiles, ["label", "width"])
             .withColumn("tile", F.pmod(F.xxhash64("vec_id"), F.col("tiles")))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
             .select("label", "width", F.least("tile", "other").alias("i"), F.greatest("tile", "other").alias("j"), "tile", "vec_id", "copies", "vector"))

    def compare(key: tuple, group: pa.Table) -> pa.Table:
        group = group.sort_by("vec_id")
        ids, copies, tile = (group.column(c).to_numpy() for c in ("vec_id", "copies", "tile"))
        units = unit_vectors(group.column("vector").combine_chunks().flatten().to_numpy().reshape(len(ids), -1))
        first = np.flatnonzero(tile == key[2].as_py())
        second = np.flatnonzero(tile == key[3].as_py())
        a, b = linked(units[first], units[second], axes, cosine)
        a, b = first[a], second[b]
        if key[2] == key[3]:
            a, b = a[a < b], b[a < b]
        links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        root = _smallest_reachable(len(ids), a, b)
        some = links > 0
        return pa.table({"vec_id": ids[some], "links": links[some].astype(np.int64), "root": ids[root[some]]})

    found = materialize(dealt.groupBy("label", "width", "i", "j").applyInArrow(compare, "vec_id long, links long, root long"), "links")
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    classes = (distinct.join(counts, "vec_id", "left").join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
               .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "vec_id").alias("component_id")))
    return (rows.join(classes, ["label", "vector"], "left")
            .withColumn("component_id", F.coalesce("component_id", "vec_id"))
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), "component_id",
                    F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept")))


def near_duplicate_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings with equal labels and a cosine of at least 0.93."""
    return near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))
