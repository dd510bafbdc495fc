"""Toxicity scores from a learned lexicon that tolerates misspelling.

The lexicon holds word stems that occur in documents labelled toxic and hardly in
others.  Every distinct word is matched against all stems at once: a Levenshtein
automaton of the word runs along the trie of stems and leaves a branch as soon as
it needs more edits than allowed.  The words around a hit tell abuse from
quotation, and a logistic model turns the counts into a score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidemark.llm.words import NOT_ALPHANUMERIC, hash_words, shingle_sets, text_slices
from tidemark.sources.tables import read_table

SAMPLE_DOCUMENTS = 20_000  #: labelled documents that the model is fitted on, at most about
LEXICON_TERMS = 5_000  #: accepted stems, those with most toxic texts first
SHORTEST_STEM, LONGEST_STEM = 4, 12
LEAST_ODDS = 3.0  #: log odds of the words of a stem between toxic and other texts
LEAST_EVIDENCE = 12.0  #: log likelihood ratio of a stem's texts; chance reaches it for a few stems in a million
FUZZY_LENGTH = 6  #: stems from this length on may be misspelled by one edit
REJECT_SCORE = 0.3

_WORD = re.compile(r"[^\W\d_]+")
_QUOTE = "\"“”«»„"
_REPORT = {"said", "says", "called", "wrote", "quote", "quoted", "quotes", "word", "term", "slur"}
_WINDOW = 80


class Lexicon(dict):
    """Kind of hit of each word met so far: 0 none, 1 a stem as it is, 2 a misspelled one."""

    def __init__(self, stems: list[str]):
        self.stems = frozenset(stems)
        self.lengths = sorted({len(s) for s in stems})
        self.trie: dict = {}
        fuzzy = [s for s in stems if len(s) >= FUZZY_LENGTH]
        for stem in fuzzy:
            node = self.trie
            for letter in stem:
                node = node.setdefault(letter, {})
            node[""] = {}
        # One edit leaves the first or the second half of a stem as it is.
        self.heads = {s[:len(s) // 2] for s in fuzzy}
        self.tails = {s[len(s) // 2:] for s in fuzzy}
        self.head_lengths = sorted({len(h) for h in self.heads})
        self.tail_places = sorted({(len(s) // 2 + shift, len(s) - len(s) // 2) for s in fuzzy for shift in (-1, 0, 1)})

    def __missing__(self, word: str) -> int:
        kind = 0
        if any(word[:n] in self.stems for n in self.lengths):
            kind = 1
        elif len(word) >= FUZZY_LENGTH - 1 and (any(word[:n] in self.heads for n in self.head_lengths)
                                                or any(word[a:a + n] in self.tails for a, n in self.tail_places)):
            kind = 2 if self.misspells(word) else 0
        if len(self) >= 500_000:
            self.clear()
        self[word] = kind
        return kind

    def misspells(self, word: str, edits: int = 1) -> bool:
        """Whether some stem becomes a beginning of ``word`` with at most ``edits`` edits after its first letter.

        A state of the automaton is the row of edit distances between the trie's
        path and each beginning of the word.
        """
        first = self.trie.get(word[0])
        if first is None:
            return False
        waiting = [(first, [abs(k - 1) for k in range(len(word) + 1)])]
        while waiting:
            node, row = waiting.pop()
            if "" in node and min(row) <= edits:
                return True
            for letter, below in node.items():
                if letter:
                    step = [row[0] + 1]
                    for k, other in enumerate(word):
                        step.append(min(row[k] + (letter != other), row[k + 1] + 1, step[k] + 1))
                    if min(step) <= edits:
                        waiting.append((below, step))
        return False


def count_hits(text: str, lexicon: Lexicon) -> tuple[int, int, int]:
    """Stems, misspelled stems, and hits of either kind that are quoted or reported."""
    text = text.lower()
    if not any(map(lexicon.__getitem__, _WORD.findall(text))):
        return 0, 0, 0
    counts = [0, 0, 0]
    for word in _WORD.finditer(text):
        kind = lexicon[word[0]]
        if kind:
            before, after = text[max(0, word.start() - _WINDOW):word.start()], text[word.end():word.end() + _WINDOW]
            quoted = sum(map(before.count, _QUOTE)) % 2 == 1 and any(map(after.__contains__, _QUOTE))
            reported = not _REPORT.isdisjoint(_WORD.findall(before)[-4:])
            counts[2 if quoted or reported else kind - 1] += 1
    return tuple(counts)


@dataclass(frozen=True)
class ToxicityModel:
    """Stems and the weights of the three counts and the constant."""

    stems: tuple[str, ...]
    weights: tuple[float, ...]

    def scores(self, counts: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-_features(counts) @ np.array(self.weights)))


def _features(counts: np.ndarray) -> np.ndarray:
    return np.column_stack([np.log1p(counts), np.ones(len(counts))])


def _counted(docs: DataFrame, stems: tuple[str, ...], *carried: str) -> DataFrame:
    """doc_id (and columns in ``carried``) with the counts of hits."""
    kinds = dict(docs.select("doc_id", *carried).dtypes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = _lexicon(stems)
        for batch in batches:
            counts = np.array([count_hits(t.as_py() or "", lexicon) for t in batch.column(0)], dtype=np.int64).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *map(pa.array, counts.T)],
                                             names=[*kinds, "stems", "misspelled", "quoted"])

    schema = ", ".join(f"{k} {v}" for k, v in kinds.items()) + ", stems long, misspelled long, quoted long"
    return docs.select("text", *kinds).mapInArrow(count, schema)


_lexicons: dict[tuple[str, ...], Lexicon] = {}


def _lexicon(stems: tuple[str, ...]) -> Lexicon:
    if stems not in _lexicons:
        _lexicons.clear()
        _lexicons[stems] = Lexicon(list(stems))
    return _lexicons[stems]


def distinct_texts(labelled: DataFrame) -> DataFrame:
    """One of each group of copies and near copies in ``labelled`` (doc_id, text, toxic), a toxic one first.

    Texts count as copies when their two smallest or their two largest shingle hashes agree.
    """

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                words = hash_words(part.column("text"), NOT_ALPHANUMERIC)
                shingles, before = shingle_sets(words.hashes, words.text_words, 5)
                filled = np.flatnonzero(np.diff(before))
                first, last = before[filled], before[filled + 1] - 1
                pair = lambda a, b: pa.array((shingles[a] * np.uint64(31) + shingles[b]).astype(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [*[part.column(c).take(pa.array(filled)) for c in ("doc_id", "toxic")],
                     pair(first, np.minimum(first + 1, last)), pair(last, np.maximum(last - 1, first))],
                    names=["doc_id", "toxic", "smallest", "largest"])

    marks = labelled.select("doc_id", "text", "toxic").mapInArrow(
        mark, f"doc_id {labelled.schema['doc_id'].dataType.simpleString()}, toxic int, smallest long, largest long")
    # The marks are bounded by the sample that the model is fitted on.
    rows = marks.toPandas().sort_values(["toxic", "doc_id"], ascending=[False, True])
    ids = rows.drop_duplicates("smallest").drop_duplicates("largest")[["doc_id"]]
    chosen = labelled.sparkSession.createDataFrame([(i,) for i in ids["doc_id"].tolist()], labelled.select("doc_id").schema)
    return labelled.join(F.broadcast(chosen), "doc_id")


def _evidence(toxic: int, other: int) -> Column:
    """Log likelihood ratio of the columns toxic and other against a division as among all texts."""
    both = F.col("toxic") + F.col("other")
    part = lambda name, size: F.when(F.col(name) > 0, F.col(name) * F.log(F.col(name) / both * (toxic + other) / size)).otherwise(0.0)
    return part("toxic", toxic) + part("other", other)


def learn_stems(labelled: DataFrame) -> tuple[str, ...]:
    """Stems that mark documents with toxic = 1 among ``labelled`` (doc_id, text, toxic).

    A stem is accepted when its words are much more frequent in toxic texts and
    chance hardly explains how the texts with it divide into toxic and others.  So
    a small language or topic needs a few texts, not a share of all toxic ones.
    """
    texts = distinct_texts(labelled)
    sizes = texts.agg(F.coalesce(F.sum("toxic"), F.lit(0)).alias("t"), F.count("toxic").alias("n")).first()
    toxic, other = sizes["t"], sizes["n"] - sizes["t"]
    if not toxic or not other:
        return ()
    counts = [F.sum("toxic").alias("toxic"), F.sum("other").alias("other")]
    found = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)))
    found = texts.select("doc_id", "toxic", (1 - F.col("toxic")).alias("other"), F.explode(found).alias("word")).where(F.length("word") >= SHORTEST_STEM)
    ends = F.sequence(F.lit(SHORTEST_STEM), F.least(F.length("word"), F.lit(LONGEST_STEM)))
    words = found.groupBy("word").agg(*counts).select("*", F.explode(F.transform(ends, lambda n: F.substr("word", F.lit(1), n))).alias("stem"))
    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("other") + 0.5) / (other + 1))
    frequent = words.groupBy("stem").agg(*counts).where((odds >= LEAST_ODDS) & (_evidence(toxic, other) >= LEAST_EVIDENCE)).select("stem", F.col("toxic").alias("words"))
    # Words of one stem in one text are one case only.
    stems = (words.select("word", "stem").join(frequent, "stem").join(found, "word").select("doc_id", "stem", "words", "toxic", "other").distinct()
             .groupBy("stem", "words").agg(*counts))
    kept = stems.where(_evidence(toxic, other) >= LEAST_EVIDENCE).orderBy(F.desc("toxic"), "stem").limit(LEXICON_TERMS)
    support = {r["stem"]: r["words"] for r in kept.collect()}
    # A stem that nearly always continues the same way is replaced by the longer one.
    for stem in {s[:-1] for s in support if support.get(s[:-1], 0) * 0.9 <= support[s]} & support.keys():
        del support[stem]
    return tuple(sorted(s for s in support if not any(s[:n] in support for n in range(SHORTEST_STEM, len(s)))))


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> ToxicityModel:
    """Fit the lexicon and weights on the documents that ``labels`` (doc_id, toxic) marks 0 or 1.

    From larger tables a sample of about ``sample_documents``, chosen by a hash of
    the id, is taken.  Without toxic examples every score is near 0.
    """
    labels = labels.where(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    share = min(1.0, sample_documents / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    # The chosen labels are bounded by the sample size.
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic")
    stems = learn_stems(labelled)
    rows = _counted(labelled, stems, "toxic").groupBy("toxic", "stems", "misspelled", "quoted").count().toPandas()
    if not len(rows) or not rows["toxic"].any():
        return ToxicityModel(stems, (0.0, 0.0, 0.0, -5.0))
    x, y, n = _features(rows[["stems", "misspelled", "quoted"]].to_numpy()), rows["toxic"].to_numpy(), rows["count"].to_numpy()
    weights = np.zeros(4)
    penalty = np.diag([0.1, 0.1, 0.1, 0.01])
    for _ in range(30):  # Newton's method
        p = 1 / (1 + np.exp(-x @ weights))
        step = np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + penalty, x.T @ (n * (y - p)) - penalty @ weights)
        weights += np.clip(step, -3, 3)
    weights[:3] = np.maximum(weights[:3], 0)
    return ToxicityModel(stems, tuple(weights.tolist()))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """One row per document: doc_id, score from 0 to 1 and the counts behind it.

    Null and empty texts get the score of a text without hits; repeated rows are
    scored each; other columns of ``docs`` are not read.
    """
    line = sum((F.log1p(F.col(c)) * w for c, w in zip(("stems", "misspelled", "quoted"), model.weights)), F.lit(model.weights[3]))
    return _counted(docs, model.stems).select("doc_id", (1 / (1 + F.exp(-line))).alias("score"), "stems", "misspelled", "quoted")


def without_toxic(docs: DataFrame, model: ToxicityModel, reject_score: float = REJECT_SCORE) -> DataFrame:
    """``docs`` with its columns, but without the documents that score ``reject_score`` or more.

    A task holds a few megabytes of text at a time, or one longer text.
    """

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = _lexicon(model.stems)
        for batch in batches:
            for part in text_slices(batch):
                counts = np.array([count_hits(t.as_py() or "", lexicon) for t in part.column("text")], dtype=np.int64).reshape(-1, 3)
                yield part.filter(pa.array(model.scores(counts) < reject_score))

    return docs.mapInArrow(keep, docs.schema)


def is_held_out() -> Column:
    """Every fourth document by a checksum of its id is kept out of fitting, to measure accuracy."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def toxicity_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, by a model fitted on the labelled ones that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_toxicity(docs, read_table(spark, tables_dir, "labels").where(~is_held_out()))
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= REJECT_SCORE).cast("int").alias("predicted"),
        "stems", "misspelled", "quoted")
