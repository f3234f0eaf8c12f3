"""Scores of documents under an n-gram language model of the whole collection.

The collection is cut into blocks of documents.  Every block sends the hashes of its distinct
n-grams, packed and sorted, to the count tables, one for each order, which are partitioned by hash;
a table adds up the counts of all blocks and answers each block with the totals.  There the totals
meet the n-grams of each position again, and stupid backoff is summed per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightjar.llm.arrow import in_slices, texts_of
from nightjar.llm.words import hashed_words, ngram_hashes
from nightjar.session import materialize

BLOCK_BYTES = 12 << 20
SHARD_BYTES = 16 << 20  # of text for each shard of the count table


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of a task in blocks of about BLOCK_BYTES of text: ``block``, its number, and ``rows``.

    ``rows`` holds the documents as a compressed Arrow stream.
    """
    from pyspark import TaskContext

    def closed() -> pa.RecordBatch:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, held[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
            for piece in held:
                stream.write_batch(piece)
        return pa.RecordBatch.from_arrays(
            [pa.array([number], pa.int64()), pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["block", "rows"])

    number, held, size = TaskContext.get().partitionId() << 24, [], 0
    for piece in in_slices(batches):
        held.append(piece)
        size += piece.column("text").nbytes
        if size >= BLOCK_BYTES:
            yield closed()
            number, held, size = number + 1, [], 0
    if held:
        yield closed()


def opened(rows: bytes) -> pa.Table:
    return pa.ipc.open_stream(rows).read_all()


def words_by_text(texts: list[str], step: int = 256) -> tuple[np.ndarray, np.ndarray]:
    parts = [hashed_words(texts[k:k + step]) for k in range(0, len(texts), step)]
    return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])


def grams_of_order(words: np.ndarray, counts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all n-grams of ``n`` words, and for every word whether one ends there."""
    into = np.arange(len(words)) - np.repeat(np.cumsum(counts) - counts, counts)
    ends = into >= n - 1
    return ngram_hashes(words, n)[ends[n - 1:]], ends


def packed(values: np.ndarray) -> bytes:
    """Integers byte by byte, all highest bytes first, so that equal bytes lie together."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes()


def unpacked(data: bytes, kind: str) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def backoff_scores(totals: list[np.ndarray], factor: float) -> tuple[np.ndarray, np.ndarray]:
    """Log score of every word, and whether it still has to be divided by the words of the collection.

    ``totals`` has for each order how often the collection has the n-gram that ends at the word, 0 if
    none does.  It counts as known if that is at least twice: once is the scored text itself.
    """
    score, single = np.log(totals[0] * factor ** (len(totals) - 1)), np.ones(len(totals[0]), bool)
    for n in range(2, len(totals) + 1):
        context = np.concatenate([[1], totals[n - 2][:-1]])
        known = totals[n - 1] > 1
        found = np.log(np.maximum(totals[n - 1], 1) / np.maximum(context, 1) * factor ** (len(totals) - n))
        score, single = np.where(known, found, score), single & ~known
    return score, single


def score_documents(documents: DataFrame, order: int = 3, factor: float = 0.4) -> DataFrame:
    """``doc_id``, ``n_words``, ``log_score`` and ``mean_log_score`` of every row of ``documents``.

    A word's score is the relative frequency of the longest n-gram, up to ``order``, that ends there
    and occurs at least twice in the collection, times ``factor`` for each order given up.
    ``log_score`` is the sum of the natural logarithms.  Words are compared in lower case without
    punctuation; n-grams do not cross documents.  A text without words (null too) scores 0 with a
    null mean.  Rows that repeat a ``doc_id`` are scored each on their own.  ``documents`` is read
    twice and must give its rows in the same order both times, as a stored table does.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = text_bytes // SHARD_BYTES + 1
    collection = texts.mapInArrow(blocks, "block long, rows binary")

    def count(texts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Cuts the same blocks as ``collection``, in the same worker, so that no text passes through the JVM.
        limits = np.arange(1, shards, dtype=np.uint64) * np.uint64(((1 << 64) - 1) // shards)
        kinds = (pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.binary())
        for batch in blocks(texts):
            for block, rows in zip(batch.column("block").to_pylist(), batch.column("rows")):
                words, sizes = words_by_text(texts_of(opened(rows.as_buffer())))
                for n in range(1, order + 1):
                    hashes, counts = np.unique(grams_of_order(words, sizes, n)[0], return_counts=True)
                    cuts = np.searchsorted(hashes, limits)
                    sent = [(n, shard, block, packed(np.diff(h, prepend=np.uint64(0))), packed(c.astype("<u4")))
                            for shard, (h, c) in enumerate(zip(np.split(hashes, cuts), np.split(counts, cuts))) if len(h)]
                    if sent:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*sent), kinds)],
                                                         ["n", "shard", "block", "hashes", "counts"])

    def add_up(rows: pd.DataFrame) -> pd.DataFrame:
        parts = [np.cumsum(unpacked(h, "<u8"), dtype=np.uint64) for h in rows["hashes"]]
        counts = np.concatenate([unpacked(c, "<u4") for c in rows["counts"]])
        _, place = np.unique(np.concatenate(parts), return_inverse=True)
        totals = np.bincount(place, weights=counts).astype("<u8")[place]
        cuts = np.cumsum([len(p) for p in parts])[:-1]
        return pd.DataFrame({"block": rows["block"], "n": rows["n"], "shard": rows["shard"],
                             "totals": [packed(t) for t in np.split(totals, cuts)]})

    totals = texts.mapInArrow(count, "n int, shard int, block long, hashes binary, counts binary").groupBy(
        "n", "shard").applyInPandas(add_up, "block long, n int, shard int, totals binary")

    def score(block: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        rows = opened(block["rows"].iloc[0])
        words, counts = words_by_text(texts_of(rows))
        found = pd.DataFrame({"doc_id": rows.column("doc_id").to_pandas(), "n_words": counts, "log_score": 0.0, "n_single": 0})
        if len(words):
            answers, known = answers.sort_values("shard"), []
            for n in range(1, order + 1):
                grams, ends = grams_of_order(words, counts, n)
                _, place = np.unique(grams, return_inverse=True)
                own = [unpacked(t, "<u8") for t in answers.loc[answers["n"] == n, "totals"]]
                known.append(np.zeros(len(words), np.uint64))
                if own:
                    known[-1][ends] = np.concatenate(own)[place]
            scores, single = backoff_scores(known, factor)
            text = np.repeat(np.arange(len(counts)), counts)
            found["log_score"] = np.bincount(text, weights=scores, minlength=len(counts))
            found["n_single"] = np.bincount(text, weights=single, minlength=len(counts)).astype(np.int64)
        return found

    scored = materialize(collection.groupBy("block").cogroup(totals.groupBy("block")).applyInPandas(
        score, "doc_id long, n_words long, log_score double, n_single long"))
    size = scored.agg(F.sum("n_words")).first()[0] or 1
    log_score = F.col("log_score") - F.col("n_single") * F.log(F.lit(float(size)))
    return scored.select("doc_id", "n_words", log_score.alias("log_score"),
                         F.when(F.col("n_words") > 0, log_score / F.col("n_words")).alias("mean_log_score"))


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The score of every document under the model of all documents."""
    return score_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
