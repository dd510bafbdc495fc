"""From raw documents to packed training sequences, in five stages.

Toxic documents go first, then lines that repeat earlier ones, then all but one of
each group of near duplicates.  What is left is mixed to the sources' target
weights and packed into sequences of token ids.  Every stage takes (spark,
documents, tables_dir); all but the last return documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.llm import line_dedup, minhash, mixing, packing, toxicity
from tidemark.llm.tokens import tokenizer_path
from tidemark.session import materialize
from tidemark.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a model fitted on the labelled ones does not reject.

    Null and empty texts stay.  Without labelled toxic documents every document stays.
    """
    labels = read_table(spark, tables_dir, "labels").where(~toxicity.is_held_out())
    return toxicity.without_toxic(docs, toxicity.fit_toxicity(docs, labels))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the lines that repeat an earlier line; null texts stay null."""
    shorter = line_dedup.deduplicate_lines(docs)
    return shorter.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates; null and empty texts are in no group and stay."""
    return minhash.one_of_each_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out so that their sources come near the target weights.

    Documents without words have nothing to add to a mix and go.
    """
    return mixing.mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of documents with their token ids and their place in a training sequence."""
    return packing.pack_documents(docs, tokenizer_path(packing.WORD_TOKENIZER))


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take the documents of ``tables_dir`` through all stages, each written before the next."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name)
    return docs
