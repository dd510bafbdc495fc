"""Token ids of documents in ORC files, ordered by document id.

ORC stores the ids with run-length and bit-packed integer encoding in stripes
that are read independently.  Row indexes hold the range of document ids for
every 10,000 rows and Bloom filters their members, so a lookup of some documents
skips the other stripes and row groups.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tidemark.llm.tokens import encoded_texts, tokenizer_path
from tidemark.llm.words import list_array
from tidemark.session import fresh_dir
from tidemark.sources.tables import read_table

BYTE_TOKENIZER = "byte_bpe_50k.json"
BYTE_END_ID = 2
ORC_OPTIONS = {
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.create.index": "true",
    "orc.row.index.stride": "10000",
    "compression": "zstd",
}


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> str:
    """Write doc_id, slice, slice_start and ids of every document to ORC files at ``path``.

    File ``slice`` n holds the n-th range of ascending document ids, null first;
    ``slice_start`` counts the ids before a document in its slice.  Null and
    empty texts have only ``end_id``, and repeated rows are written each.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        for batch in batches:
            low, held, parts = 0, 0, []
            for row, ids in enumerate(encoded_texts(batch.column(2), tokenizer, end_id), 1):
                parts.append(ids)
                held += len(ids)
                if held >= 1 << 21 or row == batch.num_rows:
                    offsets = np.concatenate([[0], np.cumsum([len(x) for x in parts])])
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(low, len(parts)), batch.column(1).slice(low, len(parts)),
                         pa.array(before + offsets[:-1]), list_array(np.concatenate(parts), offsets, pa.int32())],
                        names=["doc_id", "slice", "slice_start", "ids"])
                    before += int(offsets[-1])
                    low, held, parts = row, 0, []

    ordered = (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id").select("doc_id", F.spark_partition_id().alias("slice"), "text"))
    (ordered.mapInArrow(encode, "doc_id long, slice int, slice_start long, ids array<int>")
     .write.options(**ORC_OPTIONS).orc(path))
    return path


def read_token_files(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """Documents in the files at ``path``: all, or those in ``doc_ids`` by way of the indexes."""
    rows = spark.read.schema("doc_id long, slice int, slice_start long, ids array<int>").orc(path)
    return rows if doc_ids is None else rows.where(F.col("doc_id").isin(doc_ids))


def token_digests(stored: DataFrame) -> DataFrame:
    """One row per stored document: doc_id, start among all ids, n_tokens and ids_crc32."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(3)
            values, offsets = ids.values.to_numpy().astype("<u4", copy=False), ids.offsets.to_numpy()
            sums = [zlib.crc32(values[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(np.diff(offsets).astype(np.int64)), pa.array(sums, pa.int64())],
                names=["doc_id", "slice", "slice_start", "n_tokens", "ids_crc32"])

    digests = stored.mapInArrow(digest, "doc_id long, slice int, slice_start long, n_tokens long, ids_crc32 long")
    # One row per slice is left here, however many documents there are.
    slices = stored.groupBy("slice").agg(F.max(F.col("slice_start") + F.size("ids")).alias("slice_tokens"))
    earlier = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select(F.col("slice").alias("of"), F.coalesce(F.sum("slice_tokens").over(earlier), F.lit(0)).alias("before"))
    return (digests.join(F.broadcast(slices), F.col("slice") == F.col("of"))
            .select("doc_id", (F.col("before") + F.col("slice_start")).alias("start"), "n_tokens", "ids_crc32"))


def token_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the documents' token ids to ORC files and describe every document from those files."""
    path = write_token_files(read_table(spark, tables_dir, "documents"), fresh_dir(spark, "token-files"),
                             tokenizer_path(BYTE_TOKENIZER), BYTE_END_ID)
    return token_digests(read_token_files(spark, path))
