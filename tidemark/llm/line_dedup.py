"""Removing lines that repeat an earlier line of the corpus, exactly or nearly.

Lines are compared by the Jaccard similarity of their sets of tokens, which are
shingles of five words (a shorter line is one token).  It is an exact set
similarity join: with tokens in order of rarity, two lines that are similar enough
share one of their first few, the prefix.  Lines that share a prefix token are
candidates unless their lengths, or what can still follow at the places of that
token, rule it out.  The full sets decide.

Lines with equal sets form one class, represented by the first of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tidemark.llm.selection import join_documents, small
from tidemark.llm.words import hash_words, list_array, mix, set_sums, shingle_sets, text_slices
from tidemark.session import materialize
from tidemark.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
FREQUENT_TOKENS = 65_536  #: tokens whose frequency is told apart; all others are equally rare

_BLANK = " \t\n\v\f\r"
_CLASS = ["n", "set_a", "set_b"]


class LineTokens:
    """Tokens of every line in a part of a batch, the rare ones first."""

    def __init__(self, texts: pa.Array, frequent: np.ndarray, ranks: np.ndarray):
        words = hash_words(texts)
        breaks = np.flatnonzero(words.data == 10) + 1
        starts = np.unique(np.concatenate([breaks, words.text_bytes[:-1]]))
        starts = starts[starts < len(words.data)]
        edges = np.append(np.searchsorted(words.starts, starts), len(words.starts))
        values, sets = shingle_sets(words.hashes, edges, SHINGLE_WORDS)
        # An empty text starts where the next one does and owns no line.
        self.text = np.searchsorted(words.text_bytes, starts, side="right") - 1
        self.line = np.arange(len(starts)) - np.searchsorted(starts, words.text_bytes[self.text])
        self.sizes = np.diff(sets)
        values >>= np.uint64(1)
        if len(frequent):
            place = np.minimum(np.searchsorted(frequent, values), len(frequent) - 1)
            found = frequent[place] == values
            values = np.where(found, np.uint64(1 << 51) + ranks[place], values)
            for low in range(0, len(self.sizes), 4096):
                part = slice(sets[low], sets[min(low + 4096, len(self.sizes))])
                if found[part].any():
                    owner = np.repeat(np.arange(len(self.sizes[low:low + 4096]), dtype=np.uint64), self.sizes[low:low + 4096])
                    values[part] = np.sort((owner << np.uint64(52)) | values[part]) & np.uint64(2**52 - 1)
        self.values, self.sets = values, sets

    def prefixes(self, percent: int) -> pa.Array:
        """The first n - ceil(n * percent / 100) + 1 tokens of each line of n tokens."""
        take = np.where(self.sizes > 0, self.sizes - -(-self.sizes * percent // 100) + 1, 0)
        ends = np.concatenate([[0], np.cumsum(take)])
        index = np.arange(ends[-1]) + np.repeat(self.sets[:-1] - ends[:-1], take)
        return list_array(self.values[index].view(np.int64), ends)


def frequent_tokens(docs: DataFrame, most: int = FREQUENT_TOKENS) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` frequent tokens of all lines, ascending, and the rank of each by frequency.

    Any common order of tokens gives the same matches; telling the frequent ones
    apart keeps passages that many lines share out of the prefixes.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                tokens = LineTokens(part.column(0), np.zeros(0, np.uint64), np.zeros(0, np.uint64))
                values, counts = np.unique(tokens.values, return_counts=True)
                often = counts >= 3
                yield pa.RecordBatch.from_arrays([pa.array(values[often].view(np.int64)), pa.array(counts[often])], names=["token", "count"])

    top = (docs.select("text").mapInArrow(count, "token long, count long").groupBy("token").agg(F.sum("count").alias("count"))
           .orderBy(F.desc("count"), "token").limit(most).toArrow())
    tokens = top.column("token").to_numpy().astype(np.uint64)
    order = np.argsort(tokens)
    return tokens[order], np.arange(len(tokens), dtype=np.uint64)[::-1][order]


def _lines(docs: DataFrame, frequency: tuple[np.ndarray, np.ndarray], percent: int) -> DataFrame:
    """Every line with words: doc_id, line, size n and checksums of its token set, and its prefix."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                lines = LineTokens(part.column(1), *frequency)
                rows = pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(lines.text)), pa.array(lines.line.astype(np.int32)), pa.array(lines.sizes.astype(np.int32)),
                     pa.array(set_sums(mix(lines.values), lines.sets).view(np.int64)),
                     pa.array((set_sums(mix(lines.values + np.uint64(1)), lines.sets) >> np.uint64(33)).astype(np.int32)), lines.prefixes(percent)],
                    names=["doc_id", "line", *_CLASS, "prefix"])
                yield rows.filter(pa.array(lines.sizes > 0))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        read, "doc_id long, line int, n int, set_a long, set_b int, prefix array<long>")


def _sets_of(docs: DataFrame, lines: DataFrame, frequency: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Token sets of the lines at the places (doc_id, line) that ``lines`` names, each place once."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                lines = LineTokens(part.column(1), *frequency)
                wanted = part.column(2)
                places = np.repeat(np.arange(part.num_rows), pc.list_value_length(wanted)) << 32 | wanted.flatten().to_numpy()
                chosen = np.flatnonzero(np.isin(lines.text << 32 | lines.line, places))
                sizes = lines.sizes[chosen]
                ends = np.concatenate([[0], np.cumsum(sizes)])
                index = np.arange(ends[-1]) + np.repeat(lines.sets[:-1][chosen] - ends[:-1], sizes)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(lines.text[chosen])), pa.array(lines.line[chosen].astype(np.int32)),
                     list_array(lines.values[index].view(np.int64), ends)], names=["doc_id", "line", "tokens"])

    chosen = join_documents(docs.select(F.col("doc_id").cast("long"), "text"), lines.groupBy("place.doc_id").agg(F.collect_list("place.line").alias("lines")), "lines")
    return chosen.mapInArrow(read, "doc_id long, line int, tokens array<long>").select(F.struct("doc_id", "line").alias("place"), "tokens")


def _compared(docs: DataFrame, pairs: DataFrame, frequency: tuple[np.ndarray, np.ndarray], percent: int) -> DataFrame:
    """``pairs`` (later, earlier) of places, compared by the full token sets of their lines.

    Adds the later line's set size n, the number of tokens in both, whether the two
    are similar enough, and the rest: the first of the later line's tokens that the
    earlier lacks.  Another line that is similar to the later one, but not by the tokens
    that both share with the earlier, has one of these among its own.
    """
    # Both joins read one exchange of the sets.
    sets = materialize(_sets_of(docs, _places(pairs), frequency), "line-sets").repartition("place")
    both = F.size("tokens") - F.size("rest")
    return (pairs.join(sets.withColumnRenamed("place", "later"), "later")
            .join(sets.select(F.col("place").alias("earlier"), F.col("tokens").alias("others")), "earlier")
            .withColumn("rest", F.array_except("tokens", "others"))
            .select("later", "earlier", F.size("tokens").alias("n"), both.alias("both"),
                    (100 * both >= percent * (F.size("others") + F.size("rest"))).alias("similar"),
                    F.slice("rest", F.lit(1), (F.size("tokens") - F.ceil(F.size("tokens") * percent / 100) + 1).cast("int")).alias("rest")))


def _open_pairs(shared: DataFrame, compared: DataFrame, percent: int) -> DataFrame:
    """Pairs (later, earlier) that may be similar although the later line is not similar to its leader.

    A line's leader is the earliest line it was compared with.  Another line of that
    leader can only be similar to it if it has one of the tokens that the leader
    lacks, or if it is so small that the tokens shared with the leader are enough.
    Lines of different leaders are paired where they share a prefix token.
    """
    known = compared.withColumnRenamed("earlier", "leader")
    left = known.where("not similar")
    rest = known.select("leader", F.col("later").alias("earlier"), F.col("n").alias("other_n"), F.col("both").alias("other_both"), F.posexplode("rest").alias("other_at", "token"))
    alike = F.least("n", "other_n") * 100 >= F.greatest("n", "other_n") * percent
    before = F.col("earlier") < F.col("later")
    # At the first token in both rests, what follows there and the leader's tokens must suffice.
    follow = F.least(F.col("n") - F.col("both") - F.col("at"), F.col("other_n") - F.col("other_both") - F.col("other_at"))
    enough = (follow + F.least("both", "other_both")) * (100 + percent) >= percent * (F.col("n") + F.col("other_n"))
    by_token = (left.select("leader", "later", "n", "both", F.posexplode("rest").alias("at", "token")).join(rest, ["leader", "token"])
                .where(before & alike & enough))

    least = F.ceil(F.col("n") * percent / 100)
    most = F.floor(F.col("both") * (100 + percent) / percent - F.col("n"))
    by_size = (left.where(most >= least).select("leader", "later", F.explode(F.sequence(least.cast("int"), most.cast("int"))).alias("size"))
               .join(known.select("leader", F.col("later").alias("earlier"), F.col("n").alias("size")), ["leader", "size"]).where(before))

    led = known.select(F.col("later").alias("place"), "leader", "similar")
    placed = (shared.select("token", "place", "n", "at").join(small(led), "place", "left")
              .withColumn("leader", F.coalesce("leader", "place")).withColumn("similar", F.coalesce("similar", F.lit(False))))
    mixed = placed.groupBy("token").agg(F.min("leader").alias("low"), F.max("leader").alias("high"), F.min("similar").alias("settled"))
    placed = materialize(placed.join(small(mixed.where("low < high and not settled").select("token")), "token"), "placed")
    other = placed.select("token", F.col("place").alias("earlier"), F.col("n").alias("other_n"), F.col("at").alias("other_at"), F.col("leader").alias("other_leader"))
    by_prefix = (placed.where("not similar").withColumnRenamed("place", "later").join(other, "token")
                 .where(before & (F.col("leader") != F.col("other_leader")) & (F.col("leader") != F.col("earlier"))
                        & _possible(F.col("n"), F.col("at"), F.col("other_n"), F.col("other_at"), percent)))
    return reduce(DataFrame.union, [found.select("later", "earlier") for found in (by_token, by_size, by_prefix)]).distinct()


def _places(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("later", "earlier")).alias("place")).distinct()


def _close_pairs(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """``pairs`` without those whose prefixes share too few tokens for similar lines.

    Of two similar lines with n tokens, each has at most n less the least overlap that
    the other lacks.  All their other prefix tokens are shared, and these stand in both
    prefixes, because both follow one order.
    """
    prefixes = materialize(classes.join(small(_places(pairs)), "place", "left_semi"), "prefixes").repartition("place")
    least = F.ceil(percent * (F.col("n") + F.col("other_n")) / (100 + percent))
    needed = least + F.least(F.size("prefix") - F.col("n"), F.size("other_prefix") - F.col("other_n"))
    return (pairs.join(prefixes.select(F.col("place").alias("later"), "n", "prefix"), "later")
            .join(prefixes.select(F.col("place").alias("earlier"), F.col("n").alias("other_n"), F.col("prefix").alias("other_prefix")), "earlier")
            .where(F.size(F.array_intersect("prefix", "other_prefix")) >= needed).select("later", "earlier"))


def _possible(n: Column, at: Column, other_n: Column, other_at: Column, percent: int) -> Column:
    """Length and positional filters for two lines that share a token at places ``at`` and ``other_at``."""
    return ((F.least(n, other_n) * 100 >= F.greatest(n, other_n) * percent)
            & (F.least(n - at, other_n - other_at) * (100 + percent) >= percent * (n + other_n)))


def surviving_lines(docs: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """doc_id and kept_lines, the numbers of the lines with words that repeat no earlier line.

    Earlier means a smaller doc_id or a smaller line number in the same document.  A
    line goes if any earlier line is at least ``percent`` similar, whether or not
    that one stays.

    A first pass compares each class only with the earliest line that shares a
    prefix token, which settles most repeats in one comparison.  A second pass
    compares those left with what may still be similar to them.
    """
    frequency = frequent_tokens(docs)
    classes = materialize(_lines(docs, frequency, percent).groupBy(*_CLASS).agg(
        F.min(F.struct("doc_id", "line")).alias("place"), F.first("prefix").alias("prefix")).select("n", "place", "prefix"), "line-classes")
    postings = classes.select("place", "n", F.posexplode("prefix").alias("at", "token")).repartition("token")
    # Most tokens have one line; a hash table of the others picks their postings without a sort.
    common = postings.groupBy("token").agg(F.count("*").alias("members")).where("members > 1")
    head = F.min(F.struct("place", "n", "at")).over(Window.partitionBy("token"))
    shared = materialize(postings.join(common.hint("shuffle_hash"), "token").withColumn("head", head), "shared-tokens")

    after_head = shared.where((F.col("head.place") < F.col("place")) & _possible(F.col("n"), F.col("at"), F.col("head.n"), F.col("head.at"), percent))
    first_pairs = materialize(after_head.groupBy(F.col("place").alias("later")).agg(F.min("head.place").alias("earlier")), "pairs")
    compared = materialize(_compared(docs, first_pairs, frequency, percent), "compared")
    repeats = compared.where("similar").select("later")
    open_pairs = materialize(_open_pairs(shared, compared, percent), "pairs")
    more_pairs = materialize(_close_pairs(open_pairs, classes, percent), "pairs")
    if not more_pairs.isEmpty():
        repeats = repeats.union(_compared(docs, more_pairs, frequency, percent).where("similar").select("later")).distinct()
    repeats = small(repeats)
    kept = classes.select("place").join(repeats.withColumnRenamed("later", "place"), "place", "left_anti")
    return kept.groupBy("place.doc_id").agg(F.array_sort(F.collect_list("place.line")).alias("kept_lines"))


def deduplicate_lines(docs: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """``docs`` with its columns and rows, where ``text`` lacks the lines that repeat an earlier one.

    Lines without words stay, and so do null and empty texts; a text whose lines
    all go becomes empty.  Rows that share a doc_id count as one document.  An
    empty table gives an empty result.
    """
    kept = surviving_lines(docs, percent).select(F.col("doc_id").alias("of"), "kept_lines")

    @F.pandas_udf("string")
    def without_repeats(texts: pd.Series, kept_lines: pd.Series) -> pd.Series:
        out = []
        for text, numbers in zip(texts, kept_lines):
            stay = set() if numbers is None else set(numbers.tolist())
            out.append(text and "\n".join(x for k, x in enumerate(text.split("\n")) if k in stay or not x.strip(_BLANK)))
        return pd.Series(out, dtype=object)

    text = without_repeats("row.text", "kept_lines")
    return (docs.select(F.struct("*").alias("row")).join(kept, F.col("row.doc_id") == F.col("of"), "left")
            .select(*[text.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns]))


def repeated_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document: its number of lines, how many repeat an earlier line, and which ones stay."""
    docs = read_table(spark, tables_dir, "documents")
    lines = F.split(F.coalesce("text", F.lit("")), "\n")
    with_words = F.size(F.filter(lines, lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
    counted = docs.select("doc_id", F.size(lines).alias("n_lines"), with_words.alias("with_words"))
    return (counted.join(surviving_lines(docs), "doc_id", "left")
            .withColumn("kept_lines", F.coalesce("kept_lines", F.array().cast("array<int>")))
            .select("doc_id", "n_lines", (F.col("with_words") - F.size("kept_lines")).alias("n_removed"), "kept_lines"))
