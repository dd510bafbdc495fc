"""Manifests against a tree built by hand."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tidemark.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, root string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, source, lang, n_chars, text, *_):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def tree(nodes):
    """Root and, for each leaf, its siblings."""
    siblings, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for found, at in zip(siblings, places):
            found.extend(nodes[at ^ 1:(at ^ 1) + 1])
        places = [at // 2 for at in places]
        nodes = [digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], siblings


def by_hand(rows):
    langs = sorted({r[2] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    groups = [sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r))) for lang in langs]
    built = [tree([leaf(*r) for r in group]) for group in groups]
    root, above = tree([subroot for subroot, _ in built])
    return sorted((r[0] or -1, leaf(*r), subroot, root, digest(*siblings, *upper))
                  for group, (subroot, lower), upper in zip(groups, built, above) for r, siblings in zip(group, lower))


@pytest.mark.parametrize("span", [1, 2, 10])
def test_manifest_equals_a_tree_built_by_hand(spark, span):
    rows = [(i, "web", "en", 3, f"text {i}", "x") for i in range(21)]
    rows += [(i, None, "é", None, None, None) for i in range(30, 35)] + [(40, "", None, 0, "", ""), (50, "s", "z", 9, "long " * 50_000, "")]
    rows += [rows[3], (None, "a", "en", 1, "no id", "")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    changed = F.when(F.col("doc_id") % 3 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    found = merkle.verified(merkle.manifest(merkle.document_leaves(docs, changed), span=span)).collect()
    assert sorted((r.doc_id or -1, r.leaf, r.subroot, r.root, r.proof_sha256) for r in found) == [(i or -1, *rest) for i, *rest in by_hand(rows)]
    has_chars = {r[0] for r in rows if r[3] is not None}
    for r in found:
        assert r.verified == (r.folded_root == r.root) == (not (r.doc_id is not None and r.doc_id % 3 == 0 and r.doc_id in has_chars))


def test_empty_table_and_single_document(spark):
    assert merkle.manifest(merkle.document_leaves(spark.createDataFrame([], SCHEMA))).count() == 0
    row = (7, "web", "en", 2, "hi", "")
    found = merkle.verified(merkle.manifest(merkle.document_leaves(spark.createDataFrame([row], SCHEMA)))).first()
    assert found.leaf == found.subroot == found.root == leaf(*row) and found.verified and found.proof_sha256 == digest()
