"""Packing of documents into training sequences without padding.

Each document's ids are cut into pieces whose lengths are the powers of two in the binary form of
its length, the longest first.  A piece is a sequence of its own, so no sequence crosses documents
and none needs padding; sequences of equal length form the buckets that training batches come from.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from nightjar.llm.arrow import in_slices, lists, texts_of
from nightjar.llm.tokens import shared_encoder
from nightjar.session import scratch_folder

SEQUENCE_SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
                   "sequence_id long, offset long, ids array<int>")


def binary_lengths(n: int, longest: int) -> list[int]:
    """``n`` as a sum of powers of two up to ``longest`` (itself one), in descending order."""
    powers = (1 << k for k in range(longest.bit_length() - 2, -1, -1))
    return [longest] * (n // longest) + [p for p in powers if n % longest & p]


def pack_documents(documents: DataFrame, max_tokens: int = 2048, end_id: int = 1,
                   vocabulary: str | None = None) -> DataFrame:
    """One row per sequence of ``documents`` (``doc_id``, ``text``), with its ids.

    ``end_id`` ends every document; ``start`` counts the document's ids before the piece.
    A null or empty text has that one id.  Rows that repeat a ``doc_id`` are packed each on their
    own, a null ``doc_id`` stays null, other columns are not carried.  ``ids_crc32`` is the
    checksum of the ids as little-endian unsigned 32-bit integers.
    """
    if max_tokens < 1 or max_tokens & (max_tokens - 1):
        raise ValueError("max_tokens must be a power of two")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder = shared_encoder(vocabulary)
        end = np.array([end_id], "<u4").tobytes()
        number = TaskContext.get().partitionId() << 33  # sequence ids of a task follow each other
        for batch in in_slices(batches):
            rows, parts = [], []
            for doc, text in zip(batch.column("doc_id").to_pylist(), texts_of(batch)):
                ids = encoder.encode(text) + end
                start, total = 0, len(ids) // 4
                for length in binary_lengths(total, max_tokens):
                    rows.append((doc, start, length, zlib.crc32(ids[4 * start:4 * (start + length)]),
                                 total, number, 0))
                    start, number = start + length, number + 1
                parts.append(np.frombuffer(ids, "<i4"))
            columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
            columns.append(lists(parts, np.array([r[2] for r in rows]), pa.int32()))
            yield pa.RecordBatch.from_arrays(columns, [f.split()[0] for f in SEQUENCE_SCHEMA.split(", ")])

    return documents.select("doc_id", "text").mapInArrow(pack, SEQUENCE_SCHEMA)


def write_buckets(sequences: DataFrame, folder: str) -> None:
    """Write sequences as Parquet with one sub-folder per length, ready for batches of equal length."""
    sequences.write.partitionBy("length").parquet(folder)


def read_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """The sequences in all buckets of ``folder``; a filter on ``length`` reads only the buckets it names."""
    return spark.read.schema(SEQUENCE_SCHEMA).parquet(folder)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every piece of every document with its place and checksum, read back from buckets of equal length."""
    folder = scratch_folder(spark, "sequences")
    write_buckets(pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet")), folder)
    return read_buckets(spark, folder).drop("ids")
