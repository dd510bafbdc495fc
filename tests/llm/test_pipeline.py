"""The whole pipeline on small tables; all texts, the insults among them, are made up for the test."""

import random

import corpus_pipeline
from tidemark.session import materialize

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def tables(spark, folder, docs, labels):
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_every_stage_takes_effect(spark, tmp_path):
    rng = random.Random(11)
    vocabulary = ["".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(3, 9))) for _ in range(3000)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    docs = [(i, f"{prose(60)}.\n{prose(60)}.", "en", "web" if i % 3 else "books", 1) for i in range(300)]
    for i in range(0, 120):
        docs.append((1000 + i, f"{prose(30)} you worthless grumblefink {prose(30)} grumblefink.", "en", "web", 1))
    near = prose(200).split()
    docs += [(2000 + i, " ".join([*near[:100], f"changed{i}", *near[101:]]), "en", "web", 1) for i in range(4)]
    docs += [(3000, None, None, None, None), (3001, "", "en", "web", 0), (3002, "endless " * 40_000, "de", "books", 1), docs[0]]
    folder = tables(spark, tmp_path, docs, [(d[0], 1, int(1000 <= d[0] < 2000)) for d in docs[:420]])
    left, ids = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        columns = left.columns
        left = materialize(stage(spark, left, folder), name)
        ids[name] = [r.doc_id for r in left.select("doc_id").collect()]
        assert name == "packing" or left.columns == columns
    assert not [i for i in ids["toxicity"] if 1000 <= i < 2000] and {*range(300), 3000, 3001, 3002} <= {*ids["toxicity"]}
    assert sorted(ids["line_dedup"]) == sorted(ids["toxicity"])
    assert {*range(300), 3002} <= {*ids["near_dedup"]}
    assert {*ids["packing"]} == {*ids["source_mix"]} and left.where("length > 4096").count() == 0


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, tables(spark, tmp_path, [], [])).count() == 0
