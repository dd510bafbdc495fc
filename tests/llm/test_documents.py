"""Document operators against brute force on small rows, with odd ones among them."""

import collections
import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import exact_dedup, line_dedup, minhash, mixing
from tidemark.llm.components import connected_components

SCHEMA = "doc_id long, text string, source string, size long, run string, stays int"
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def shingles(text, width):
    found = words(text)
    return {tuple(found[k:k + width]) for k in range(max(1, len(found) - width + 1))} if found else set()


def similar(a, b):
    return 100 * len(a & b) >= 80 * len(a | b)


def smallest_reachable(nodes, links):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: near copies of a few texts, shared lines, and odd texts."""
    rng = random.Random(7)
    vocabulary = [a + b for a in "tha ren ly ing es or".split() for b in "ou wh ea nt st".split()]
    sentence = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    base = ["\n".join(sentence(rng.randint(3, 40)) for _ in range(5)) for _ in range(4)]
    texts = [None, "", " \n\t ", "One", "one", "One two", "ONE TWO", "\n\nOne two\n", "x " * 3000, "é ü\n中文 字"]
    for text in base:
        for _ in range(12):
            changed = text.split(" ")
            for _ in range(rng.randint(0, 6)):
                changed[rng.randrange(len(changed))] = rng.choice(vocabulary)
            texts.append(" ".join(changed))
        texts += [text, text.upper(), text]
    rng.shuffle(texts)
    return [(i * 3, t, rng.choice(["a", "b", "é", None]), 1, "x", 2) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_components_of_chains_stars_and_random_links(spark):
    rng = random.Random(1)
    links = [(rng.randint(0, 60), rng.randint(0, 60)) for _ in range(35)]
    links += [(100 + i, 101 + i) for i in range(20)] + [(200, 201 + i) for i in range(20)] + [(5, 5)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    links = [x for x in links if x[0] != x[1]]
    assert got == smallest_reachable({n for link in links for n in link}, links)


@pytest.mark.parametrize("keep,best", [("smallest", min), ("largest", max)])
def test_exact_copies(docs, rows, keep, best):
    groups = collections.defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[text or ""].append(doc_id)
    got = {r["doc_id"]: tuple(r)[1:] for r in exact_dedup.mark_copies(docs, keep).collect()}
    assert got == {i: (best(ids), len(ids), i == best(ids), hashlib.sha256(text.encode()).hexdigest())
                   for text, ids in groups.items() for i in ids}


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates(docs, rows, width):
    sets = {i: shingles(text, width) for i, text, *_ in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b] and similar(sets[a], sets[b])]
    root = smallest_reachable(sets, links)
    got = {r["doc_id"]: tuple(r)[1:] for r in minhash.near_duplicates(docs, width).collect()}
    assert got == {i: (len(s), root[i], root[i] == i) for i, s in sets.items()}
    kept = minhash.one_of_each_group(docs, width)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i in sets if root[i] == i}


def test_second_pass_links_what_has_no_common_leader(spark):
    """With a chain of made-up texts, each similar only to its neighbours, one leader is not enough."""
    rng = random.Random(3)
    text = [f"w{i}" for i in range(60)]
    chain = []
    for i in range(12):
        chain.append((i, " ".join(text)))
        for _ in range(2):
            text[rng.randrange(60)] = f"n{i}{rng.random()}"
    sets = {i: shingles(t, 2) for i, t in chain}
    links = [(a, b) for a in sets for b in sets if a < b and similar(sets[a], sets[b])]
    root = smallest_reachable(sets, links)
    got = {r["doc_id"]: r["component_id"] for r in minhash.near_duplicates(spark.createDataFrame(chain, "doc_id long, text string"), 2).collect()}
    assert got == root


def test_a_single_shingle_fills_every_coordinate():
    values = np.array([123456789], dtype=np.uint64)
    sketch = minhash.sketches(values, np.array([0, 1, 1]))
    assert (sketch[0] > 0).all() and not sketch[1].any()


def test_sketches_agree_as_often_as_sets_are_similar():
    rng = np.random.default_rng(1)
    agree = []
    for _ in range(60):
        pool = rng.integers(0, 2**52, 500, dtype=np.uint64)
        pair = minhash.sketches(np.concatenate([np.sort(pool[:450]), np.sort(pool[50:])]), np.array([0, 450, 900]))
        agree.append((pair[0] == pair[1]).mean())
    assert abs(np.mean(agree) - 0.8) < 0.02 and np.std(agree) < 0.06


def test_repeated_lines(docs, rows):
    seen, kept = [], collections.defaultdict(list)
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        for number, line in enumerate((text or "").split("\n")):
            tokens = shingles(line, 5)
            if tokens:
                if not any(similar(tokens, other) for other in seen):
                    kept[doc_id].append(number)
                seen.append(tokens)
    got = {r["doc_id"]: r["kept_lines"] for r in line_dedup.surviving_lines(docs).collect()}
    assert got == kept
    cleaned = line_dedup.deduplicate_lines(docs)
    assert cleaned.columns == docs.columns
    assert {r["doc_id"]: r["text"] for r in cleaned.collect()} == {
        i: text and "\n".join(x for k, x in enumerate(text.split("\n")) if k in kept[i] or not words(x)) for i, text, *_ in rows}


def test_lines_that_are_similar_to_each_other_but_not_to_their_leader(spark):
    """Made-up lines around one text: each family differs from it by much and within itself by little."""
    rng = random.Random(5)
    text, lines = [f"w{i}" for i in range(90)], []
    lines.append(" ".join(text))
    for family in range(6):
        own = text[:rng.randint(30, 70)] + [f"f{family}x{i}" for i in range(rng.randint(5, 50))]
        for _ in range(8):
            changed = list(own)
            for _ in range(rng.randint(0, 3)):
                changed[rng.randrange(len(changed))] = f"n{rng.randrange(50)}"
            lines.append(" ".join(changed[rng.randint(0, 6):]))
    sets = [shingles(line, 5) for line in lines]
    first = [i for i, s in enumerate(sets) if not any(similar(s, other) for other in sets[:i])]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    assert 1 < len(first) < len(lines)
    assert sorted(r.doc_id for r in line_dedup.surviving_lines(docs).collect()) == first


def targets(sizes):
    """Targets by the definition: share by weight, cap, and share the excess again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(names)}
    total, out = sum(sizes.values()), {}
    while True:
        free = [s for s in names if s not in out]
        rest = total - sum(out.values())
        share = {s: rest * weight[s] / sum(weight[x] for x in free) for s in free}
        above = [s for s in free if share[s] > 3 * sizes[s]]
        if not above:
            return out | share
        out |= {s: 3 * sizes[s] for s in above}


def test_mix_targets_and_copies(spark, docs, rows):
    sizes = collections.Counter()
    for _, text, source, *_ in rows:
        sizes[source] += len(words(text))
    plan = mixing.plan_mix(docs).collect()
    want = targets(sizes)
    assert len(plan) == len(rows)
    for r in plan:
        assert r["source_size"] == sizes[r["source"]] and r["target"] == pytest.approx(want[r["source"]])
        rate = r["target"] / r["source_size"]
        assert int(rate) <= r["copies"] <= int(rate) + 1 and r["taken"] == r["copies"] * r["size"] <= 3 * r["size"]
    copies = {r["doc_id"]: r["copies"] for r in plan if r["size"]}
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    assert collections.Counter(r["doc_id"] for r in mixed.collect()) == collections.Counter({i: n for i, n in copies.items() if n})


def test_capped_sources_pass_their_excess_on(spark):
    sizes = {"a": 10, "b": 1000, "c": 1000, "d": 20, None: 0}
    sources = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(sources).collect()}
    assert got == pytest.approx(targets(sizes))


@pytest.mark.parametrize("job", [exact_dedup.mark_copies, minhash.near_duplicates, line_dedup.deduplicate_lines,
                                 mixing.plan_mix, mixing.mix_documents])
def test_empty_tables_give_empty_results(docs, job):
    assert job(docs.where(F.lit(False))).count() == 0


def test_pairs_with_one_rare_token_in_common_are_not_compared_in_full(spark):
    # Made-up token sets of 20 tokens; 5 of them are the prefix at 80 percent.
    sets = {1: range(20), 2: range(1, 21), 3: [0, *range(100, 119)]}
    classes = spark.createDataFrame([((doc, 0), 20, list(tokens)[:5]) for doc, tokens in sets.items()],
                                    "place struct<doc_id: long, line: int>, n int, prefix array<long>")
    pairs = spark.createDataFrame([((2, 0), (1, 0)), ((3, 0), (1, 0))],
                                  "later struct<doc_id: long, line: int>, earlier struct<doc_id: long, line: int>")
    assert [row.later.doc_id for row in line_dedup._close_pairs(pairs, classes, 80).collect()] == [2]
