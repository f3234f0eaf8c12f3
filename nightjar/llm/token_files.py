"""Token ids of a document collection as Parquet files that can be read selectively.

A token table is a folder of Parquet files in ascending ``doc_id`` order.  Every row holds one
document: its ids as a dictionary-encoded list column, and beside it the small delta-encoded
columns ``block``, ``start_in_block`` and ``n_tokens``.  Row groups and pages have a set size and
carry page indexes, so a reader of the sizes never touches the ids, and a reader of a few
documents fetches only their pages.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightjar.llm.arrow import in_slices, lists, texts_of
from nightjar.llm.tokens import shared_encoder
from nightjar.session import scratch_folder

TOKEN_SCHEMA = "doc_id long, block int, start_in_block long, n_tokens long, ids array<int>"


def write_token_files(documents: DataFrame, folder: str, end_id: int = 2, vocabulary: str | None = None,
                      row_group_bytes: int = 64 << 20, page_bytes: int = 256 << 10) -> None:
    """Encode ``documents`` (``doc_id``, ``text``) and write them to the new ``folder``.

    ``end_id`` ends every document, so a null or empty text has one id.  Rows without ``doc_id``
    come first; rows that repeat one are ordered by text.  Other columns are not written.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, block, start = shared_encoder(vocabulary), TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4").tobytes()
        for batch in in_slices(batches):
            parts = [np.frombuffer(encoder.encode(t) + end, "<i4") for t in texts_of(batch)]
            sizes = np.array([len(p) for p in parts], np.int64)
            starts = start + np.cumsum(sizes) - sizes
            start += int(sizes.sum())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.full(len(parts), block, np.int32)), pa.array(starts),
                 pa.array(sizes), lists(parts, sizes, pa.int32())],
                ["doc_id", "block", "start_in_block", "n_tokens", "ids"])

    ordered = (documents.select(F.col("doc_id").cast("long"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    writer = ordered.mapInArrow(encode, TOKEN_SCHEMA).write
    options = {
        "compression": "zstd", "parquet.writer.version": "PARQUET_2_0",
        "parquet.enable.dictionary": "true", "parquet.enable.dictionary#doc_id": "false",
        "parquet.enable.dictionary#start_in_block": "false", "parquet.enable.dictionary#n_tokens": "false",
        "parquet.block.size": str(row_group_bytes), "parquet.page.size": str(page_bytes),
    }
    writer.options(**options).parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a token table with ``start``, the number of ids in all documents before.

    The starts come from one sum per block; unused columns are never read.
    """
    rows = spark.read.schema(TOKEN_SCHEMA).parquet(folder)
    blocks = rows.groupBy("block").agg(F.sum("n_tokens").alias("block_tokens"))
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    bases = blocks.select("block", F.coalesce(F.sum("block_tokens").over(before), F.lit(0)).alias("base"))
    return rows.join(bases, "block").select(
        "doc_id", (F.col("base") + F.col("start_in_block")).alias("start"), "n_tokens", "ids")


def id_checksums(rows: DataFrame) -> DataFrame:
    """Replace ``ids`` by ``ids_crc32``, the checksum of the little-endian unsigned 32-bit ids."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            values = np.ascontiguousarray(ids.values.to_numpy(zero_copy_only=False), "<i4").view(np.uint8)
            cuts = (4 * ids.offsets.to_numpy().astype(np.int64)).tolist()
            sums = [zlib.crc32(values[a:b]) for a, b in zip(cuts, cuts[1:])]
            kept = [batch.column(c) for c in ("doc_id", "start", "n_tokens")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(sums, pa.int64())],
                                             ["doc_id", "start", "n_tokens", "ids_crc32"])

    return rows.select("doc_id", "start", "n_tokens", "ids").mapInArrow(
        check, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_contents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as a token table, read it back, and return place and checksum of each."""
    folder = scratch_folder(spark, "tokens")
    write_token_files(spark.read.parquet(f"{sf_dir}/documents.parquet"), folder)
    return id_checksums(read_token_files(spark, folder))
