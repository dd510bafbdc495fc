"""The language of texts by prediction by partial matching over their bytes.

Each language has a tree of the byte contexts that its sample texts hold, up to
``ORDER`` bytes long, with the bytes that followed each one.  A byte is coded by the
longest known context that it followed before; every longer context costs an escape,
and bytes that an escape has ruled out are left out of the next context's counts.  The
counts are frozen after fitting, so the code length of a text is exact, and the
language that codes a text in the fewest bits is the prediction.

Scoring works on arrays: the distinct grams (a byte and its context) of some megabytes
of text are coded once per language, and each position takes its gram's length.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidemark.llm.words import text_slices
from tidemark.sources.tables import read_table

ORDER = 3  #: bytes of the longest context
SAMPLE_DOCUMENTS = 20_000  #: texts that a model is fitted on, about
UNKNOWN = "und"

_PADDING = b"\n" * ORDER  # every text is coded as if it followed these
_PART = 1 << 21


class ContextTree(NamedTuple):
    """Frozen statistics of one language; index n of each list is for contexts of n bytes."""

    grams: list[np.ndarray]  #: context and next byte as one number, ascending
    counts: list[np.ndarray]
    contexts: list[np.ndarray]  #: ascending
    totals: list[np.ndarray]  #: bytes seen after each context
    kinds: list[np.ndarray]  #: different ones among them
    ruled_out: list[np.ndarray]  #: what the bytes seen after a context count in the context one byte shorter

    @classmethod
    def of(cls, grams: np.ndarray, counts: np.ndarray) -> ContextTree:
        """The tree for grams of ``ORDER`` + 1 bytes and their counts."""
        tree = cls([], [], [], [], [], [])
        for order in range(ORDER + 1):
            short, where = np.unique(grams & np.uint64(256 ** (order + 1) - 1), return_inverse=True)
            seen = np.bincount(where, counts, len(short))
            contexts, of_context = np.unique(short >> np.uint64(8), return_inverse=True)
            below = _found(tree.grams[-1], tree.counts[-1], short & np.uint64(256 ** order - 1)) if order else np.zeros(len(short))
            for values, value in zip(tree, (short, seen, contexts, np.bincount(of_context, seen), np.bincount(of_context), np.bincount(of_context, below))):
                values.append(value)
        return tree

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Code length of the last byte of each gram after the bytes before it."""
        length, open_ = np.zeros(len(grams)), np.ones(len(grams), dtype=bool)
        lost_total, lost_kinds = np.zeros(len(grams)), np.zeros(len(grams))
        for order in range(ORDER, -1, -1):
            context = (grams & np.uint64(256 ** (order + 1) - 1)) >> np.uint64(8)
            total = _found(self.contexts[order], self.totals[order], context)
            kinds = _found(self.contexts[order], self.kinds[order], context)
            count = _found(self.grams[order], self.counts[order], grams & np.uint64(256 ** (order + 1) - 1))
            new = kinds - lost_kinds
            # A context that adds no byte to those ruled out is passed without cost.
            offers = open_ & (new > 0)
            size = np.where(offers, total - lost_total + new, 1)
            hit = offers & (count > 0)
            length -= np.where(offers, np.log2(np.where(hit, count, np.where(offers, new, 1)) / size), 0)
            open_ &= ~hit
            lost_total, lost_kinds = _found(self.contexts[order], self.ruled_out[order], context), kinds
        return length + np.where(open_, np.log2(np.maximum(256 - lost_kinds, 1)), 0)


def _found(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The value of each wanted key, 0 without one; ``keys`` ascend."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0)


class LanguageModel(NamedTuple):
    """Languages with their context trees and the bits that name each one."""

    languages: list[str]
    trees: list[ContextTree]
    prior: np.ndarray

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Bits for each text (null: empty) in each language."""
        lengths = np.tile(self.prior, (len(texts), 1))
        for grams, before in _grams(texts):
            distinct, where = np.unique(grams, return_inverse=True)
            for n, tree in enumerate(self.trees):
                sums = np.concatenate([[0.0], np.cumsum(tree.bits(distinct)[where])])
                lengths[:, n] += np.diff(sums[before])
        return lengths


def _grams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every byte of the texts with the ``ORDER`` bytes before it, in parts, and the grams before each text."""
    padded = pc.binary_join_element_wise(pa.scalar(_PADDING, pa.large_binary()), pc.fill_null(texts, "").cast(pa.large_binary()), pa.scalar(b"", pa.large_binary()))
    _, offsets, data = padded.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[padded.offset:padded.offset + len(padded) + 1]
    data = np.frombuffer(data, dtype=np.uint8)[ends[0]:ends[-1]]
    ends = ends - ends[0]
    for low in range(0, len(data), _PART):
        high = min(low + _PART, len(data))
        start = max(0, low - ORDER)
        around = data[start:high].astype(np.uint32)
        grams = around.copy()
        for back in range(1, ORDER + 1):
            grams[back:] |= around[:-back] << np.uint32(8 * back)
        real = np.ones(high - low, dtype=bool)
        padding = (ends[:-1, None] + np.arange(ORDER)).ravel()
        real[padding[(padding >= low) & (padding < high)] - low] = False
        before = np.concatenate([[0], np.cumsum(real)])
        yield grams[low - start:][real], before[np.clip(ends, low, high) - low]


def fit_languages(docs: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> LanguageModel:
    """Fit a context tree for every value of ``lang`` on a sample of ``docs`` (doc_id, text, lang).

    About ``sample_documents`` documents, chosen by a hash of the id, are counted.
    Documents without text or language teach nothing.  Without any other there are no
    languages.
    """
    known = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "lang", "text")
    share = min(1.0, sample_documents / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000) + 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                for lang in part.column("lang").unique().to_pylist():
                    texts = part.filter(pc.equal(part.column("lang"), lang)).column("text")
                    found = np.concatenate([grams for grams, _ in _grams(texts)])
                    grams, counts = np.unique(found, return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams.astype(np.int64)), pa.array(counts)], names=["lang", "gram", "n"])

    # Counts and languages are bounded by the sample.
    counted = chosen.select("lang", "text").mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    sizes = {r["lang"]: r["count"] for r in chosen.groupBy("lang").count().collect()}
    groups = {lang: rows for lang, rows in sorted(counted.groupby("lang"))}
    trees = [ContextTree.of(rows["gram"].to_numpy(np.uint64), rows["n"].to_numpy(float)) for rows in groups.values()]
    shares = np.array([sizes[lang] for lang in groups], dtype=float)
    return LanguageModel(list(groups), trees, -np.log2(shares / shares.sum()) if len(shares) else shares)


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per document: doc_id, lang_pred and score, the language's probability given the whole text.

    Null and empty texts and those without a letter are ``und`` with score 0, as is every
    text when the model knows no language.  Repeated rows are predicted each; an empty
    table gives an empty result; other columns of ``docs`` are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the sample it was fitted on

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = pa.array([*model.languages, UNKNOWN], pa.string())
        for batch in batches:
            for part in text_slices(batch):
                best, score = np.full(part.num_rows, len(names) - 1), np.zeros(part.num_rows)
                if model.languages:
                    lengths = model.code_lengths(part.column("text"))
                    readable = part.column("readable").to_numpy(zero_copy_only=False).astype(bool)
                    best = np.where(readable, lengths.argmin(axis=1), best)
                    more = np.minimum(lengths - lengths.min(axis=1, keepdims=True), 1000)
                    score = np.where(readable, 1 / np.exp2(-more).sum(axis=1), 0)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), names.take(pa.array(best)), pa.array(score)], names=["doc_id", "lang_pred", "score"])

    readable = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("readable")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", readable).mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")


def is_held_out() -> Column:
    """Every third document by a checksum of its id is kept out of fitting, to measure accuracy."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def document_languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a model fitted on those that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    return predict_language(docs, fit_languages(docs.where(~is_held_out()))).select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score")
