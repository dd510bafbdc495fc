"""Secret and licence scans, toxicity and embeddings against plain definitions."""

import math
import random
import re

import numpy as np
from pyspark.sql import functions as F

from tidemark.llm import embeddings, licenses, secret_scan, toxicity
from tidemark.sources.tables import read_table

SECRET = re.compile(r"""((?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def plain_secrets(text):
    spans = [("assign", *m.span()) for m in SECRET.finditer(text) if len(m[2]) >= 12]
    spans += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    spans += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return sorted(spans, key=lambda s: (s[1], ("assign", "access", "hex").index(s[0])))


def test_plain_secrets_are_all_found():
    rng = random.Random(5)
    # Pieces of credentials made up for the test.
    parts = ["password", "Token", "api_key", "APIKEY", "secret", "=", ":", " ", '"', "'", "abcdef123456", "0123456789abcdef0", "AKIA",
             "ABCDEFGH12345678", "é", "\n", "x", "-", "ſecret", "_"]
    for text in ["".join(rng.choice(parts) for _ in range(rng.randint(0, 14))) for _ in range(20_000)]:
        assert [s for s in secret_scan.find_secrets(text) if s[0] in secret_scan.KINDS[:3]] == plain_secrets(text)


def test_names_and_constants_reveal_more():
    # Credentials made up for the test.
    text = 'db_value = "a1b2c3d4e5f6g7"\npassword: db_value\nclient_passphrase=correcthorse99x\nheight = 1234567890123'
    spans = {(kind, text[a:b]) for kind, a, b in secret_scan.find_secrets(text)}
    assert spans == {("constant", "a1b2c3d4e5f6g7"), ("named", "client_passphrase=correcthorse99x")}


def test_camel_case_names_are_sensitive():
    # Credentials made up for the test.
    for name in ["privateKey", "awsAccessKey", "AWSAccessKey", "clientPassphrase", "PRIVATE_KEY"]:
        assert secret_scan.name_score(name) >= 0.8
        text = f'"{name}": "correcthorse99x"'
        assert [(kind, text[a:b]) for kind, a, b in secret_scan.find_secrets(text)] == [("named", text[1:-1])]
    assert secret_scan.name_score("monkeyBars") == 0


def test_constants_are_followed_over_several_names():
    # Credentials made up for the test.
    constants = lambda text: [text[a:b] for kind, a, b in secret_scan.find_secrets(text) if kind == "constant"]
    assert constants('a = "a1b2c3d4e5f6g7"; b = a; password = b') == ["a1b2c3d4e5f6g7"]
    assert constants('password = b\nb = a\na = "correcthorsebattery"') == ["correcthorsebattery"]
    assert constants("a = b\nb = a\npassword = a\nb = correcthorsebattery\nother = unrelatedliteral") == ["correcthorsebattery"]


def test_secret_rows(spark):
    docs = spark.createDataFrame([(1, None, 1), (2, "", 1), (3, "\U0001f642 token=abcdefghijkl", 1)], "doc_id long, text string, spans int")
    got = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in secret_scan.scan_secrets(docs).collect()}
    assert got == {1: [], 2: [], 3: [("assign", 2, 20)]}


def test_licence_names_and_notices(spark):
    rng = random.Random(6)
    vocabulary = "gnu general public license apache cc by mit the under licensed version x software this work is".split()
    texts = [" ".join(rng.choice(vocabulary) for _ in range(rng.randint(0, 25))) for _ in range(2000)]
    texts += [None, "", "Apacheé License", "MIT-License; (MIT) license", "Released under the MIT License.",
              "x " * 5000 + "Permission is hereby granted, free of charge, to any person obtaining a copy of this fine software and associated documentation"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    names = {tuple(k.split()): v for k, v in licenses.NAMES.items()}
    got = {r["doc_id"]: r for r in licenses.scan_licenses(docs).collect()}
    for i, text in enumerate(texts):
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        want = sorted((k, v) for k in range(len(found)) for n, v in names.items() if tuple(found[k:k + len(n)]) == n)
        assert got[i]["n_words"] == len(found)
        assert sorted((p["first"], p["label"]) for p in got[i]["places"] if p["is_name"]) == want
    notices = lambda i: {(p["label"], p["first"]) for p in got[i]["places"] if not p["is_name"]}
    assert notices(len(texts) - 2) == {("mit", 0)} and ("mit", 5000) in notices(len(texts) - 1)


def test_a_notice_counts_only_with_the_name_of_its_licence(spark):
    texts = ["This work is licensed under the MIT License", "This work is licensed under the GNU General Public License, version 3",
             "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: {p["label"] for p in r["places"]} for r in licenses.scan_licenses(docs).collect()}
    assert got[0] == {"mit"} and got[1] == {"gpl"} and "gpl" not in got[2]


def test_misspelled_stems():
    lexicon = toxicity.Lexicon(["worthless", "idiot"])
    kinds = {w: lexicon[w] for w in ["worthless", "worthlessly", "worthles", "wortless", "worthlless", "wxrthless", "worth", "idiot", "idoit", "thesis"]}
    assert kinds == dict(worthless=1, worthlessly=1, worthles=2, wortless=2, worthlless=2, wxrthless=2, worth=0, idiot=1, idoit=0, thesis=0)


def test_quotation_is_told_from_abuse():
    lexicon = toxicity.Lexicon(["idiot"])
    assert toxicity.count_hits("you idiot, you", lexicon) == (1, 0, 0)
    assert toxicity.count_hits('they wrote "what an idiot" there', lexicon) == (0, 0, 1)
    assert toxicity.count_hits("the word idiot is old", lexicon) == (0, 0, 1)


def test_toxicity_on_held_out_documents(spark):
    # Documents made up for the test: half of them hold two of the insults.
    rng = random.Random(8)
    rows = []
    for i in range(400):
        text = [rng.choice("the of and to house river garden winter letter".split()) for _ in range(40)]
        if i % 2:
            for _ in range(2):
                text[rng.randrange(40)] = rng.choice(["worthless", "pathetic", "disgusting"])
        rows.append((i, " ".join(text), i % 2))
    docs = spark.createDataFrame([*rows, (1000, None, 0), (1001, "", 0)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(5000, 1), (3, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels.where(~toxicity.is_held_out()))
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, model).collect()}
    wrong = [i for i, _, y in rows if (scores[i] >= 0.3) != bool(y)]
    assert len(wrong) <= 4 and scores[1000] == scores[1001] < 0.3
    clean = toxicity.without_toxic(docs, model)
    assert clean.columns == docs.columns and {r["doc_id"] for r in clean.collect()} == {i for i, s in scores.items() if s < 0.3}
    nothing = toxicity.fit_toxicity(docs, labels.where(F.lit(False)))
    assert all(r["score"] < 0.3 for r in toxicity.score_toxicity(docs, nothing).collect())


def test_stems_of_a_small_topic_are_learned_and_those_of_copies_are_not(spark):
    # Texts made up for the test: 12 of 612 toxic ones hold a rare insult, and 20 are near copies of one text.
    rng = random.Random(10)
    text = lambda *more: " ".join([*(rng.choice("the of and to house river garden winter letter".split()) for _ in range(40)), *more])
    copied = text("haberdasher", *[f"filler{k}" for k in range(60)])
    rows = [(text("worthless"), 1) for _ in range(580)] + [(text("scoundrel"), 1) for _ in range(12)]
    rows += [(f"{copied} {k}", 1) for k in range(20)] + [(text(), 0) for _ in range(1800)]
    labelled = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, text string, toxic int")
    stems = toxicity.learn_stems(labelled)
    assert any("scoundrel".startswith(s) for s in stems) and any("worthless".startswith(s) for s in stems)
    assert not any("haberdasher".startswith(s) for s in stems)


def test_held_out_accuracy_on_the_documents(spark, tables):
    scored = toxicity.toxicity_scores_job(spark, tables).where("held_out").join(read_table(spark, tables, "labels"), "doc_id")
    assert scored.where("predicted = toxic").count() >= 0.9 * scored.count()


def test_near_duplicate_vectors(spark):
    rng = np.random.default_rng(9)
    centres = rng.normal(size=(6, 20))
    vectors = [(centres[k % 6] + rng.normal(size=20) * 0.3 * (k % 5)).tolist() for k in range(150)]
    vectors += [vectors[0], vectors[0], [0.0] * 20, None, [1.0, None], [math.nan] * 20, [math.inf] * 20, [1.0, 2.0], [2.0, 4.0], [v * 1e-200 for v in vectors[3]]]
    rows = [(7 * i, v, None if i % 40 == 7 else i % 2) for i, v in enumerate(vectors)]
    got = {r["vec_id"]: tuple(r)[1:] for r in embeddings.near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    sound = [(i, np.array(v) / max(map(abs, v)), label) for i, v, label in rows
             if v and label is not None and None not in v and all(map(math.isfinite, v)) and any(v)]
    links = {i: set() for i, *_ in rows}
    for i, a, x in sound:
        for j, b, y in sound:
            if i != j and x == y and len(a) == len(b) and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= 0.93:
                links[i].add(j)
    for i in links:
        reached, waiting = {i}, [i]
        while waiting:
            new = links[waiting.pop()] - reached
            reached |= new
            waiting += new
        assert got[i] == (len(links[i]), min(reached), i == min(reached))
