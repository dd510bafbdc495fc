"""Packing tokenized documents into sequences of a fixed number of tokens.

Pieces of documents are dealt at random into shards of some thousand pieces and
each shard is packed by best-two-fit: a sequence is filled greedily with the
largest piece that fits; then its smallest piece gives way to two waiting pieces
if these fill the room more tightly.  A shard leaves at most about one sequence
partly empty, so the number of sequences stays close to the least possible at
any input size, while no task holds more than its shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidemark.llm.tokens import encoded_texts, tokenizer_path
from tidemark.sources.tables import read_table

CAPACITY = 4096
SHARD_PIECES = 8192
WORD_TOKENIZER = "word_bpe_49k.json"
WORD_END_ID = 1

_PIECES = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())])


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = CAPACITY) -> DataFrame:
    """Tokenized documents cut at every ``capacity`` tokens: doc_id, piece, start, length and ids.

    ``ids`` holds little-endian unsigned 32-bit integers; ``end_id`` closes each
    document, so that an empty or null text has one token.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            held = 0
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoded_texts(batch.column(1), tokenizer, end_id)):
                rows += [(doc_id, k, start, len(part := ids[start:start + capacity]), part.tobytes())
                         for k, start in enumerate(range(0, len(ids), capacity))]
                held += len(ids)
                if held >= 1 << 21:
                    yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), _PIECES)], schema=_PIECES)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), _PIECES)], schema=_PIECES)

    return docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary")


def best_two_fit(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece of 1 to ``capacity`` tokens.

    Waiting pieces are held by length, and a bit mask of the lengths that still
    have pieces answers which is the largest one that fits.
    """
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    for item in range(len(lengths) - 1, -1, -1):
        waiting[lengths[item]].append(item)
    present = np.array([bool(x) for x in waiting])
    mask = sum(1 << int(n) for n in np.flatnonzero(present))

    def take(length: int) -> int:
        nonlocal mask
        item = waiting[length].pop()
        if not waiting[length]:
            mask &= ~(1 << length)
            present[length] = False
        return item

    def largest(room: int) -> int:
        return (mask & ((2 << room) - 1)).bit_length() - 1

    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    number = 0
    while mask:
        chosen, room = [], capacity
        while room and (n := largest(room)) > 0:
            chosen.append(take(n))
            room -= n
        if room and mask and len(chosen) > 1:
            smallest = int(lengths[chosen[-1]])
            pair = _closest_pair(present, waiting, room + smallest)
            if sum(pair) > smallest:
                back = chosen.pop()
                chosen += [take(n) for n in pair]
                waiting[smallest].append(back)
                present[smallest] = True
                mask |= 1 << smallest
        at = 0
        for item in chosen:
            sequence[item], offset[item] = number, at
            at += int(lengths[item])
        number += 1
    return sequence, offset


def _closest_pair(present: np.ndarray, waiting: list[list[int]], room: int) -> tuple[int, ...]:
    """The two waiting lengths whose sum comes nearest to ``room`` from below, or nothing."""
    lengths = np.flatnonzero(present[:room])
    if not len(lengths):
        return ()
    partner = np.searchsorted(lengths, room - lengths, side="right") - 1
    partner = np.minimum(partner, np.arange(len(lengths)))
    alone = partner == np.arange(len(lengths))
    if alone.any():
        single = np.array([len(waiting[n]) < 2 for n in lengths[alone]])
        partner[np.flatnonzero(alone)[single]] -= 1
    sums = np.where(partner >= 0, lengths + lengths[partner], 0)
    best = int(np.argmax(sums))
    return (int(lengths[best]), int(lengths[partner[best]])) if sums[best] else ()


def pack_pieces(pieces: DataFrame, shards: int, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (doc_id, piece, length and any others) with sequence_id and offset.

    Pieces in a shard are packed in the order of doc_id and piece, so a rerun
    packs them alike.  Columns named sequence_id or offset are replaced.
    """
    carried = pieces.drop("sequence_id", "offset")
    dealt = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shards))

    def pack(key: tuple, shard: pa.Table) -> pa.Table:
        shard = shard.drop_columns("_shard").sort_by([("doc_id", "ascending"), ("piece", "ascending")])
        sequence, offset = best_two_fit(shard.column("length").to_numpy(), capacity)
        return (shard.append_column("sequence_id", pa.array(sequence * shards + key[0].as_py()))
                .append_column("offset", pa.array(offset)))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in carried.schema) + ", sequence_id long, offset long"
    return carried.withColumn("_shard", dealt).groupBy("_shard").applyInArrow(pack, schema)


def shard_count(docs: DataFrame, pieces_in_shard: int = SHARD_PIECES) -> int:
    """Shards for the documents' pieces; one document is about one piece."""
    return max(1, docs.count() // pieces_in_shard)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = WORD_END_ID, capacity: int = CAPACITY) -> DataFrame:
    """Packed token sequences of whole documents, one row per piece with its ids.

    Only documents of more than ``capacity`` tokens are cut.  Null and empty texts
    have only the end id; repeated rows are packed each; an empty table gives an
    empty result; other columns of ``docs`` are not read.
    """
    return pack_pieces(token_pieces(docs, tokenizer, end_id, capacity), shard_count(docs), capacity)


def ids_crc32(ids: str | Column = "ids") -> Column:
    """Checksum of binary token ids."""
    return F.crc32(ids).alias("ids_crc32")


def packed_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in packed sequences of 4096 tokens."""
    docs = read_table(spark, tables_dir, "documents")
    pieces = token_pieces(docs, tokenizer_path(WORD_TOKENIZER), WORD_END_ID)
    return pack_pieces(pieces.select("doc_id", "piece", "start", "length", ids_crc32()), shard_count(docs))
