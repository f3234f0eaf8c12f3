"""Removal of lines that many documents share.

The distinct lines are hashed and counted once.  Lines of two or more documents then go into an
index split into shards; each shard is a minimal perfect hash that leads to compact arrays of
fingerprints, document counts and the document that keeps the line.  Documents send only the
hashes of their lines to the shards and get back the ones to drop: no line is joined as text.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nightjar.llm.arrow import in_slices, texts_of, unused_name
from nightjar.session import materialize

BLANKS = b" \t\n\v\f\r"
NO_DOC = -(1 << 63)  # stands for a null doc_id, below every other

SHARD_SCHEMA = ("shard int, sizes array<int>, bits binary, ranks binary, fingerprints binary, "
                "counts binary, keepers binary")


def line_hash(line: bytes, min_chars: int) -> bytes | None:
    """128-bit hash of a line without outer blanks and A-Z in lower case; None if it is short."""
    key = line.strip(BLANKS).lower()
    if len(key) < min_chars or len(key.decode("utf-8", "replace")) < min_chars:
        return None
    return hashlib.blake2b(key, digest_size=16).digest()


def text_hashes(text: str, min_chars: int) -> np.ndarray:
    """The distinct line hashes of one text, one row of two 64-bit halves each."""
    found = {line_hash(line, min_chars) for line in text.encode().split(b"\n")} - {None}
    return np.frombuffer(b"".join(sorted(found)), "<i8").reshape(-1, 2)


class PerfectHash:
    """Minimal perfect hash of 64-bit keys: n keys lead to the slots 0 to n-1, all different.

    Each level is a bit array; a key that is alone on its bit ends there, the others go on to the
    next level.  The slot is the number of bits set before the key's own.
    """

    def __init__(self, sizes: list[int], bits: np.ndarray, ranks: np.ndarray):
        self.sizes, self.bits, self.ranks = sizes, bits, ranks

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (keys ^ np.uint64(0x9E3779B97F4A7C15 * (level + 1) % (1 << 64))) * np.uint64(0xBF58476D1CE4E5B9)
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
        return (mixed ^ (mixed >> np.uint64(29))) % np.uint64(size)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """``keys`` are distinct unsigned 64-bit integers."""
        sizes, levels = [], []
        while len(keys):
            size = 64 * (len(keys) // 32 + 1)
            places = cls._places(keys, len(sizes), size)
            alone = np.bincount(places.astype(np.int64), minlength=size) == 1
            levels.append(np.packbits(alone, bitorder="little").view("<u8"))
            sizes.append(size)
            keys = keys[~alone[places.astype(np.int64)]]
        bits = np.concatenate(levels) if levels else np.empty(0, "<u8")
        set_bits = np.bitwise_count(bits).astype(np.int64)
        return cls(sizes, bits, (np.cumsum(set_bits) - set_bits).astype("<u4"))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; -1, or any slot, for a key that was not built in."""
        found, left, offset = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            places = self._places(keys[left], level, size) + np.uint64(offset)
            words, shift = (places >> np.uint64(6)).astype(np.int64), places & np.uint64(63)
            word = self.bits[words]
            hit = (word >> shift) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << shift) - np.uint64(1)))
            found[left[hit]] = self.ranks[words[hit]].astype(np.int64) + below[hit]
            left, offset = left[~hit], offset + size
        return found


def build_shard(rows: pd.DataFrame) -> pd.DataFrame:
    """One shard of the index from its lines (``shard, head, tail, docs, keeper``)."""
    keys = rows["head"].to_numpy().view("<u8")
    table = PerfectHash.build(keys)
    order = np.argsort(table.slots(keys))
    stored = {name: rows[column].to_numpy()[order].astype(kind).tobytes()
              for name, column, kind in (("fingerprints", "tail", "<i8"), ("counts", "docs", "<i8"),
                                         ("keepers", "keeper", "<i8"))}
    return pd.DataFrame([{"shard": rows["shard"].iloc[0], "sizes": table.sizes,
                          "bits": table.bits.tobytes(), "ranks": table.ranks.tobytes(), **stored}])


def count_lines(documents: DataFrame, min_chars: int) -> DataFrame:
    """Each distinct long line (``head``, ``tail`` of its hash) with its documents and the largest id."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            found = [text_hashes(t, min_chars) for t in texts_of(batch)]
            lines, sizes = np.concatenate(found), [len(f) for f in found]
            docs = np.repeat(batch.column("doc_id").fill_null(NO_DOC).to_numpy(), sizes)
            yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in (*lines.T, docs)],
                                             ["head", "tail", "doc"])

    lines = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        hashes, "head long, tail long, doc long")
    return lines.groupBy("head", "tail").agg(F.count("*").alias("docs"), F.max("doc").alias("keeper"))


def lines_to_drop(documents: DataFrame, min_docs: int = 5, min_chars: int = 40,
                  lines_per_shard: int = 1_000_000) -> DataFrame:
    """Per document the hash heads of the lines it loses: ``doc`` and ``heads``.

    A line of at least ``min_chars`` code points found in ``min_docs`` documents stays only in the
    one with the largest ``doc_id``.
    """
    counts = materialize(count_lines(documents, min_chars))
    shared = counts.filter("docs > 1")
    probes = counts.agg(F.coalesce(F.sum("docs"), F.lit(0))).first()[0]
    shards = math.ceil((shared.count() or 1) / lines_per_shard)
    # Every slice of the probes meets its own copy of a shard, so that a task probes about as many
    # lines as a shard holds, however often its lines occur.
    slices = math.ceil((probes or 1) / (shards * lines_per_shard))

    index = (shared.withColumn("shard", F.pmod("tail", F.lit(shards)).cast("int"))
             .groupBy("shard").applyInPandas(build_shard, SHARD_SCHEMA)
             .withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1)))))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        for number, batch in enumerate(in_slices(batches, max_bytes=16 << 20)):
            found = [text_hashes(t, min_chars) for t in texts_of(batch)]
            lines = np.concatenate(found)
            docs = np.repeat(batch.column("doc_id").fill_null(NO_DOC).to_numpy(), [len(f) for f in found])
            shard = lines[:, 1] % shards
            rows = [(s, (part + number) % slices, docs[shard == s].tobytes(), lines[shard == s].tobytes())
                    for s in np.unique(shard).tolist()]
            if rows:
                kinds = (pa.int32(), pa.int32(), pa.binary(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                 ["shard", "slice", "docs", "lines"])

    packed = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        pack, "shard int, slice int, docs binary, lines binary")

    def probe(sent: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        if sent.empty or shard.empty:
            return pd.DataFrame({"doc": np.empty(0, np.int64), "head": np.empty(0, np.int64)})
        row = shard.iloc[0]
        read = lambda column, kind: np.frombuffer(row[column], kind)
        table = PerfectHash(list(row["sizes"]), read("bits", "<u8"), read("ranks", "<u4"))
        docs = np.frombuffer(b"".join(sent["docs"]), "<i8")
        lines = np.frombuffer(b"".join(sent["lines"]), "<i8").reshape(-1, 2)
        slots = table.slots(np.ascontiguousarray(lines[:, 0]).view("<u8"))
        drop = ((slots >= 0) & (read("fingerprints", "<i8")[slots] == lines[:, 1])
                & (read("counts", "<i8")[slots] >= min_docs) & (read("keepers", "<i8")[slots] != docs))
        return pd.DataFrame({"doc": docs[drop], "head": lines[drop, 0]})

    hits = packed.groupBy("shard", "slice").cogroup(index.groupBy("shard", "slice")).applyInPandas(
        probe, "doc long, head long")
    return hits.groupBy("doc").agg(F.collect_set("head").alias("heads"))


def drop_shared_lines(documents: DataFrame, min_docs: int = 5, min_chars: int = 40) -> DataFrame:
    """``documents`` with shared lines removed from ``text``, plus ``n_lines`` and ``n_dropped``.

    ``n_lines`` counts the lines before dropping.  A null text counts as one empty line and becomes
    an empty text.  Every row counts as a document; rows without ``doc_id`` keep a shared line only
    if no row with one holds it.  Columns of the input named like the two new ones are replaced;
    all others are carried along.
    """
    documents = documents.drop("n_lines", "n_dropped")
    doc, heads = (unused_name(documents.columns, n) for n in ("doc", "heads"))
    hits = lines_to_drop(documents, min_docs, min_chars).toDF(doc, heads)
    keyed = documents.withColumn(doc, F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_DOC)))
    joined = keyed.join(hits, doc, "left").select(*documents.columns, heads)
    place = documents.columns.index("text")

    def cut(text: str, drop: list[int] | None) -> tuple[str, int, int]:
        lines = text.split("\n")
        if not drop:
            return text, len(lines), 0
        drop = {head.to_bytes(8, "little", signed=True) for head in drop}
        kept = [line for line in lines if (line_hash(line.encode(), min_chars) or b"")[:8] not in drop]
        return "\n".join(kept), len(lines), len(lines) - len(kept)

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, max_bytes=8 << 20):
            texts, n_lines, n_dropped = zip(*map(cut, texts_of(batch), batch.column(heads).to_pylist()))
            columns = batch.columns[:-1]
            columns[place] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())],
                [*batch.schema.names[:-1], "n_lines", "n_dropped"])

    schema = T.StructType([*documents.schema, T.StructField("n_lines", T.LongType()),
                           T.StructField("n_dropped", T.LongType())])
    return joined.mapInArrow(rewrite, schema)


def texts_without_shared_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Line counts and the digest of the kept text of every document."""
    kept = drop_shared_lines(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
