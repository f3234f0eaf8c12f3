"""The language of texts, by a string kernel and kernel ridge regression.

Two texts are alike as far as they have the same letter n-grams, of one to three bytes together:
the kernel counts the n-grams present in both, normalised to 1 for a text with itself.  The Nyström
method expresses it through a few landmark texts, in whose terms one ridge regression per language
tells that language from the rest.  Texts are scored by batched matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nightjar.llm.arrow import in_slices

ORDERS = 3
BUCKET_BITS = 15  # n-grams are hashed into this many bits, so any text has a vector of 4 KB
BATCH = 256
UNKNOWN = "und"

# ASCII letters in lower case and all bytes of longer characters stay; the rest becomes a blank.
FOLDED = np.array([ord(chr(b).lower()) if b >= 128 or chr(b).isalpha() else 32 for b in range(128)] + [*range(128, 256)], np.uint32)


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def present_ngrams(texts: list[str]) -> np.ndarray:
    """For each text, 1 in the column of every n-gram that it has and 0 in the others."""
    data = [t.encode("utf-8", "replace") for t in texts]
    chars = FOLDED[np.frombuffer(b"".join(d + b" " * ORDERS for d in data), np.uint8)]
    sizes = np.array([len(d) + ORDERS for d in data])
    row = np.repeat(np.arange(len(data)), sizes)
    ends = np.cumsum(sizes)
    for k in range(1, ORDERS + 1):
        row[ends - k] = len(data)  # what starts behind a text's end belongs to no text
    found = np.zeros((len(data) + 1, 1 << BUCKET_BITS), np.uint8)
    grams = np.zeros(len(chars), np.uint32)
    for n in range(ORDERS):
        grams = grams[:len(chars) - n] * np.uint32(257) + chars[n:] + np.uint32(1)
        found[row[:len(grams)], (grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)] = 1
    return found[:-1]


@dataclass(frozen=True)
class LanguageModel:
    """``landmarks`` holds the packed n-gram vectors, ``weights`` a row for each and a column per language."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray


def unit_rows(present: np.ndarray) -> np.ndarray:
    """n-gram vectors scaled to length 1, so that a product of two is the kernel."""
    return present / np.sqrt(np.maximum(present.sum(1, dtype=np.float32, keepdims=True), 1))


def train(present: np.ndarray, labels: list[str], landmarks: int, ridge: float) -> LanguageModel:
    """One-versus-rest ridge regression on packed n-gram vectors and their languages."""
    languages = sorted(set(labels))
    chosen = np.random.default_rng(0).permutation(len(labels))[:landmarks]
    chosen = np.union1d(chosen, [labels.index(c) for c in languages]).astype(int)
    marks = unit_rows(np.unpackbits(present[chosen], axis=1)).T
    near = np.concatenate([unit_rows(np.unpackbits(present[k:k + BATCH], axis=1)) @ marks
                           for k in range(0, len(present), BATCH)]).astype(np.float64)
    values, vectors = np.linalg.eigh(near[chosen])
    strong = values > 1e-6 * values.max()
    into = vectors[:, strong] / np.sqrt(values[strong])  # from similarities to Nyström features
    features = near @ into
    targets = np.array(labels)[:, None] == np.array(languages)
    solved = np.linalg.solve(features.T @ features + ridge * np.eye(features.shape[1]), features.T @ targets)
    return LanguageModel(languages, present[chosen], (into @ solved).astype(np.float32))


def fit_languages(labelled: DataFrame, per_language: int = 500, landmarks: int = 128, ridge: float = 0.1) -> LanguageModel:
    """Learn the languages in column ``lang`` from column ``text``.

    The model is fitted on a random sample of about ``per_language`` texts of each language, so what
    reaches Spark's driver depends on the number of languages and not on that of the texts.  Rows
    without a language or without a letter are not used; without any usable row there is no language
    to learn, and every text is left unknown.
    """
    usable = labelled.select("text", "lang").filter(r"lang is not null and text rlike '\\p{L}'")
    counts = {r["lang"]: r["count"] for r in labelled.filter("lang is not null").groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel([], np.empty((0, 1 << BUCKET_BITS >> 3), np.uint8), np.empty((0, 0), np.float32))
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, per_language / n)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            for k in range(0, batch.num_rows, BATCH):
                part = batch.slice(k, BATCH)
                bits = np.packbits(present_ngrams(part.column("text").to_pylist()), axis=1)
                yield pa.RecordBatch.from_arrays([part.column("lang"), pa.array([b.tobytes() for b in bits], pa.binary())], ["lang", "bits"])

    rows = usable.filter(F.rand(0) < share[F.col("lang")]).mapInArrow(run, "lang string, bits binary").collect()
    if not rows:
        return LanguageModel([], np.empty((0, 1 << BUCKET_BITS >> 3), np.uint8), np.empty((0, 0), np.float32))
    rows.sort(key=lambda r: (r["lang"], bytes(r["bits"])))
    present = np.frombuffer(b"".join(r["bits"] for r in rows), np.uint8).reshape(len(rows), -1)
    return train(present, [r["lang"] for r in rows], landmarks, ridge)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``documents`` with the language of ``text`` in ``lang_pred`` and the regression's ``score``, 0 to 1.

    Only the text decides.  A text without letters (null and empty ones too) is ``und`` with score 0.
    Input columns named like the two new ones are replaced, all others carried along.
    """
    documents = documents.drop("lang_pred", "score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = unit_rows(np.unpackbits(model.landmarks, axis=1)).T
        for batch in in_slices(batches):
            for k in range(0, batch.num_rows, BATCH):
                part = batch.slice(k, BATCH)
                texts = part.column("text").to_pylist()
                known = np.array([has_letter(t) for t in texts]) & bool(model.languages)
                names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
                if known.any():
                    present = present_ngrams([t for t, k in zip(texts, known) if k])
                    fitted = (unit_rows(present) @ marks) @ model.weights
                    names[known] = np.array(model.languages, object)[fitted.argmax(1)]
                    scores[known] = fitted.max(1).clip(0, 1)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                                 [*part.schema.names, "lang_pred", "score"])

    schema = T.StructType([*documents.schema, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return documents.mapInArrow(run, schema)


def held_out_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them and their labels."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit_languages(documents.filter(~held_out))
    return identify_languages(documents.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")
