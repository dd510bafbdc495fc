"""A Merkle manifest of documents, with an inclusion proof for every one of them.

Documents become leaves of one hash tree per group, and the roots of the groups
leaves of a last tree whose root stands for the whole dataset.  A digest is the
SHA-256 of its inputs, digests among them written as hexadecimal text.

Leaves are numbered in order and cut into aligned blocks.  Each block is hashed up to
a single node; those nodes are leaves of the same problem, a thousand times smaller.
Proofs are multiproofs first: a block works out which node coordinates its leaves lack
(their union, so at most one for each level above the block), fetches these once,
derives all nodes inside the block itself and expands the proof of every leaf from both.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F, types as T

from tidemark.session import materialize
from tidemark.sources.tables import read_table

BLOCK_LEVELS = 10  #: levels of the tree that one block of leaves spans
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_STEP = T.StructType([T.StructField("before", T.StringType()), T.StructField("after", T.StringType())])


def leaf_digest(*fields: Column) -> Column:
    """Digest of the fields: ``-`` for null, else the bytes of the value's text, ``:`` and the text."""
    texts = [f.cast("string") for f in fields]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def folded(digest: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""
    return F.aggregate(proof, digest, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """Digest of the siblings in a proof, in order."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def _numbered(rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """``rows`` with their place ``_at`` in the tree and its number of leaves ``_leaves``.

    Rows are range-partitioned by tree and order, so a tree of any size spreads over
    all tasks; only one count for each tree and part is put in order afterwards.
    """
    placed = rows.repartitionByRange(F.col(tree).asc_nulls_first(), *order).sortWithinPartitions(F.col(tree).asc_nulls_first(), *order)
    placed = materialize(placed.select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_row")), "leaves")
    parts = placed.groupBy(tree, "_part").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    of_tree = Window.partitionBy(tree)
    earlier = F.sum("_n").over(of_tree.orderBy("_part")) - F.col("_n")
    parts = parts.select(F.col(tree).alias("_tree"), F.col("_part").alias("_of"), (earlier - F.col("_first")).alias("_shift"), F.sum("_n").over(of_tree).alias("_leaves"))
    return (placed.join(parts, (F.col("_part") == F.col("_of")) & F.col(tree).eqNullSafe(F.col("_tree")))
            .select(*rows.columns, (F.col("_row") + F.col("_shift")).alias("_at"), "_leaves"))


def level_size(leaves: int, level: int) -> int:
    """Nodes at a level of a tree with this many leaves."""
    return -(-leaves >> level)


def levels_above(digests: list[str], leaves: int, span: int, base: int = 0) -> list[list[str]]:
    """All levels above an aligned run of nodes at level ``base``, up to one node for a block or the root."""
    levels = [digests]
    while len(levels) <= span and level_size(leaves, base + len(levels) - 1) > 1:
        below = levels[-1]
        levels.append([sha256("".join(below[i:i + 2]).encode()).hexdigest() for i in range(0, len(below), 2)])
    return levels


def missing_nodes(block: int, leaves: int, span: int) -> Iterator[tuple[int, int]]:
    """(level, place) of every node that the proofs of a block need and the block cannot derive."""
    level = span
    while (size := level_size(leaves, level)) > 1:
        if block ^ 1 < size:
            yield level, block ^ 1
        block, level = block >> 1, level + 1


def _nodes_above(leaves: DataFrame, tree: str, digest: str, span: int) -> DataFrame:
    """Nodes (tree, level, place, digest, leaves) of all trees from the level of block roots upwards."""
    key = leaves.schema[tree]
    schema = T.StructType([key, *T.StructType.fromDDL("level int, at long, digest string, leaves long").fields])

    def hashed(level: int):
        def run(table: pa.Table) -> pa.Table:
            table = table.sort_by("at")
            first, total = table["at"][0].as_py(), table["leaves"][0].as_py()
            levels = levels_above(table["digest"].to_pylist(), total, span, level)
            # Inner nodes below the first block roots are derived again where they are needed.
            wanted = range(len(levels) - 1 if level == 0 else 1, len(levels))
            found = [(level + n, (first >> n) + i, d) for n in wanted for i, d in enumerate(levels[n])]
            columns = [pa.array(c, t) for c, t in zip(zip(*found), (pa.int32(), pa.int64(), pa.string()))]
            tree_name = pa.array([table[tree][0].as_py()] * len(found), table[tree].type)
            return pa.table([tree_name, *columns, pa.array([total] * len(found), pa.int64())], names=schema.names)
        return run

    below = leaves.select(tree, F.col("_at").alias("at"), F.col(digest).alias("digest"), F.col("_leaves").alias("leaves"))
    largest, level, built = leaves.agg(F.max("_leaves")).first()[0] or 0, 0, []
    while not built or level_size(largest, level) > 1:
        block = F.shiftright("at", span).alias("block")
        built.append(materialize(below.groupBy(tree, block).applyInArrow(hashed(level), schema), "nodes"))
        level += span
        nodes_at = F.ceil(F.col("leaves") / F.lit(float(2 ** level)))
        below = built[-1].where((F.col("level") == level) & (nodes_at > 1)).select(tree, "at", "digest", "leaves")
    return reduce(DataFrame.unionByName, built)


def prove(rows: DataFrame, tree: str, order: list[str], digest: str = "leaf", span: int = BLOCK_LEVELS) -> DataFrame:
    """``rows`` with the ``root`` of their tree and the ``proof`` that leads from ``digest`` to it.

    Rows with one value of ``tree`` (null is a value too) are the leaves of one hash tree,
    in the order of the columns ``order``.  Two neighbours hash to one node, a last one
    without neighbour alone.  A task holds 2**``span`` leaves at a time.  A proof has a step for every level: the digest ``before`` or
    ``after`` the node, or neither.  The tree of a single row is its own root.
    """
    leaves = materialize(_numbered(rows, tree, order), "numbered")
    nodes = _nodes_above(leaves, tree, digest, span)
    roots = nodes.where(F.ceil(F.col("leaves") / F.pow(F.lit(2.0), "level")) == 1).select(tree, F.col("digest").alias("root"))

    lacking = F.udf(lambda block, total: list(missing_nodes(block, total, span)), "array<struct<level:int, at:long>>")
    block = F.shiftright("_at", span)
    blocks = leaves.groupBy(F.col(tree).alias("_tree"), block.alias("_block")).agg(F.max("_leaves").alias("_leaves"))
    wanted = blocks.select("_tree", "_block", F.explode(lacking("_block", "_leaves")).alias("node"))
    fetched = wanted.join(nodes, F.col("_tree").eqNullSafe(F.col(tree)) & (F.col("node.level") == F.col("level")) & (F.col("node.at") == F.col("at")))
    fetched = fetched.select("_tree", "_block", "level", "digest")
    schema = T.StructType([*rows.schema.fields, T.StructField("proof", T.ArrayType(_STEP))])

    carried = rows.columns

    def expand(own: pa.Table, others: pa.Table) -> pa.Table:
        own = own.sort_by("_at")
        outer = dict(zip(others["level"].to_pylist(), others["digest"].to_pylist()))
        first, total = own["_at"][0].as_py(), own["_leaves"][0].as_py()
        levels = levels_above(own[digest].to_pylist(), total, span)
        above, place, level = [], first >> span, span
        while level_size(total, level) > 1:
            sibling = outer.get(level, "")
            above.append((sibling, "") if place & 1 else ("", sibling))
            place, level = place >> 1, level + 1
        before, after = [], []
        for i in range(own.num_rows):
            for n, nodes_here in enumerate(levels[:-1]):
                at = i >> n
                before.append(nodes_here[at - 1] if at & 1 else "")
                after.append("" if at & 1 or at + 1 == len(nodes_here) else nodes_here[at + 1])
            before.extend(b for b, _ in above)
            after.extend(a for _, a in above)
        steps = len(levels) - 1 + len(above)
        proofs = pa.ListArray.from_arrays(pa.array(range(0, steps * own.num_rows + 1, steps) if steps else [0] * (own.num_rows + 1), pa.int32()),
                                          pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], ["before", "after"]))
        return pa.table([*(own[c] for c in carried), proofs], names=schema.names)

    proven = leaves.groupBy(tree, block).cogroup(fetched.groupBy("_tree", "_block")).applyInArrow(expand, schema)
    roots = roots.withColumnRenamed(tree, "_tree")
    return proven.join(roots, F.col(tree).eqNullSafe(F.col("_tree"))).drop("_tree")


def manifest(leaves: DataFrame, group: str = "lang", order: str = "doc_id", span: int = BLOCK_LEVELS) -> DataFrame:
    """``leaves`` with the ``subroot`` of their group, the ``root`` of all and the ``proof`` from leaf to root.

    ``leaves`` has a digest in the column ``leaf``.  The leaves of a group ascend by
    ``order`` (null first, equal ones by their digest), and so do the groups by their
    value, null first.  Rows that occur twice are two leaves.  An empty table gives an
    empty manifest.  Other columns are carried along.
    """
    proven = materialize(prove(leaves, group, [order, "leaf"], span=span), "proven").withColumnsRenamed({"root": "subroot", "proof": "_lower"})
    groups = proven.select(F.col(group).alias("_group"), "subroot").distinct().withColumn("_all", F.lit(0))
    top = prove(groups, "_all", ["_group"], "subroot", span).select("_group", "root", "proof")
    return (proven.join(top, F.col(group).eqNullSafe(F.col("_group")))
            .select(*leaves.columns, "subroot", "root", F.concat("_lower", "proof").alias("proof")))


def document_leaves(docs: DataFrame, claimed_chars: Column | None = None) -> DataFrame:
    """doc_id, lang and ``leaf`` of every document; ``claimed`` is the digest with other values for n_chars."""
    leaf = leaf_digest(*map(F.col, FIELDS))
    claimed = leaf
    if claimed_chars is not None:
        changed = leaf_digest(*(claimed_chars if f == "n_chars" else F.col(f) for f in FIELDS))
        claimed = F.when(claimed_chars.eqNullSafe(F.col("n_chars")), leaf).otherwise(changed)
    return docs.select("doc_id", "lang", leaf.alias("leaf"), claimed.alias("claimed"))


def verified(manifested: DataFrame) -> DataFrame:
    """Check the ``claimed`` digest of every document against the manifest's root.

    Returns doc_id, leaf, subroot, root, proof_sha256, folded_root (what the claimed
    digest and the proof lead to) and verified (whether that is the root).
    """
    return manifested.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"),
                             folded(F.col("claimed"), F.col("proof")).alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def document_manifest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest of all documents, each checked against the root."""
    return verified(manifest(document_leaves(read_table(spark, tables_dir, "documents"))))
