"""Language prediction: code lengths against a plain coder, held-out accuracy and odd rows."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidemark.llm import language
from tidemark.sources.tables import read_table

SCHEMA = "doc_id long, text string, lang string, score string"


def grams(texts):
    return np.concatenate([g for g, _ in language._grams(pa.array(texts))]).astype(np.uint64)


def plain_bits(sample, text):
    """Code length of ``text`` byte by byte, with the rules written out."""
    after = defaultdict(Counter)
    padding = b"\n" * language.ORDER
    for known in sample:
        data = padding + known.encode()
        for i in range(language.ORDER, len(data)):
            for order in range(language.ORDER + 1):
                after[data[i - order:i]][data[i]] += 1
    data, bits = padding + text.encode(), 0.0
    for i in range(language.ORDER, len(data)):
        ruled_out = set()
        for order in range(language.ORDER, -1, -1):
            left = {b: n for b, n in after[data[i - order:i]].items() if b not in ruled_out}
            if not left:
                continue
            size = sum(left.values()) + len(left)
            if data[i] in left:
                bits -= math.log2(left[data[i]] / size)
                break
            bits -= math.log2(len(left) / size)
            ruled_out |= left.keys()
        else:
            bits += math.log2(256 - len(ruled_out))
    return bits


def test_code_lengths_equal_a_plain_coder(monkeypatch):
    monkeypatch.setattr(language, "_PART", 7)
    rng = random.Random(3)
    make = lambda: "".join(rng.choice("aabbc dé") for _ in range(rng.randint(0, 40)))
    sample, texts = [make() for _ in range(12)], [make() for _ in range(20)] + ["", "xyz", None]
    found, counts = np.unique(grams(sample), return_counts=True)
    model = language.LanguageModel(["x"], [language.ContextTree.of(found, counts.astype(float))], np.zeros(1))
    assert np.allclose(model.code_lengths(pa.array(texts))[:, 0], [plain_bits(sample, t or "") for t in texts])


def test_held_out_accuracy(spark):
    docs = read_table(spark, data_dir("sf0.01"), "documents")
    found = language.document_languages_job(spark, data_dir("sf0.01")).join(docs.select("doc_id", "lang"), "doc_id").where("held_out")
    right, n = found.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 250 and right / n > 0.97


def test_odd_rows(spark):
    rows = [(1, "the cat and the dog", "en", ""), (2, "der Hund und die Katze", "de", ""), (3, None, "en", ""), (4, "no language", None, ""),
            (5, "", "de", ""), (6, "12 + 3!", "en", ""), (7, "und der Hund " * 300_000, "de", ""), (1, "the cat and the dog", "en", ""), (None, "the dog", None, "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = language.predict_language(docs, language.fit_languages(docs)).collect()
    assert sorted((r.doc_id or 0, r.lang_pred) for r in found if r.doc_id != 4) == [
        (0, "en"), (1, "en"), (1, "en"), (2, "de"), (3, "und"), (5, "und"), (6, "und"), (7, "de")]
    assert all(0 <= r.score <= 1 for r in found)
    empty = language.fit_languages(docs.limit(0))
    assert language.predict_language(docs.limit(0), empty).count() == 0
    assert {r.lang_pred for r in language.predict_language(docs, empty).collect()} == {"und"}
