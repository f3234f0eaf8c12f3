"""Quality rules for web documents: counts within the text, and lines repeated across a host.

A line that many documents of a host carry is navigation, not content, however large the host is.
Such lines are taken out, and a document that has little left without them is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightjar.llm.arrow import unused_name
from nightjar.session import materialize

BLANKS = " \t\n\u000b\f\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"
VISIBLE = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


def stripped(text: Column) -> Column:
    """``text`` without spaces, tabs and line ends at both ends."""
    return F.btrim(text, F.lit(BLANKS))


def visible_lines(text: Column) -> Column:
    """The lines of ``text`` that hold a word."""
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(VISIBLE))


def sorted_windows(words: Column, below: Column) -> Column:
    """The 3-word windows of ``words`` as sorted 64-bit numbers: a hash, and in the low bits the place.

    ``below`` has the bits set that the places need.  Equal windows come to lie side by side.
    """
    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.xxhash64(words[i], words[i + 1], words[i + 2]).bitwiseAND(F.bitwise_not(below)).bitwiseOR(
            i.cast("long")))
    return F.when(F.size(words) < 3, F.array().cast("array<bigint>")).otherwise(F.sort_array(windows))


def host_name(host: str) -> Column:
    """The host as text, empty if there is none."""
    return F.coalesce(F.col(host).cast("string"), F.lit(""))


def row_key(host: str) -> Column:
    """Tells rows apart that have no ``doc_id`` or share one; rows alike in id, host and text are judged alike.

    Keys are ordered by ``doc_id``, with rows without one last.
    """
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("doc_id"),
                    F.xxhash64(host_name(host), "text").alias("content"))


def text_features(documents: DataFrame, host: str = "source") -> DataFrame:
    """``row_key`` with word, symbol and repetition counts of every text; a null text has no words."""
    text = F.coalesce("text", F.lit(""))
    split = documents.select(
        row_key(host).alias("row_key"),
        F.when(stripped(text) == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped(text), BLANK_RUN)).alias("words"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        visible_lines(text).alias("lines"))
    below = F.expr("shiftleft(1L, length(bin(size(words)))) - 1")
    counted = split.withColumn("below", below).select(
        "row_key", "n_symbols", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        sorted_windows(F.col("words"), F.col("below")).alias("windows"), "below", "words")
    same = lambda a, b: F.coalesce(a.bitwiseOR(F.col("below")) == b.bitwiseOR(F.col("below")), F.lit(False))
    coarse = F.transform(
        F.filter("windows", lambda w, i: same(w, F.get("windows", i + 1)) | same(w, F.get("windows", i - 1))),
        lambda w: w.bitwiseAND(F.col("below")).cast("int"))
    # In long texts the places leave the hashes few bits, so what looks repeated is compared again by whole ones.
    full = F.array_sort(F.transform(coarse, lambda p: F.struct(
        F.xxhash64(F.get("words", p), F.get("words", p + 1), F.get("words", p + 2)).alias("hash"), p.alias("place"))))
    hash_at = lambda i: F.get("full", i)["hash"]
    alike = lambda w, i: F.coalesce((w["hash"] == hash_at(i + 1)) | (w["hash"] == hash_at(i - 1)), F.lit(False))
    repeated = counted.withColumn("full", full).withColumn(
        "places", F.sort_array(F.transform(F.filter("full", alike), lambda w: w["place"])))
    covered = F.aggregate(
        F.transform("places", lambda p, i: F.least(F.lit(3), F.coalesce(F.get("places", i + 1) - p, F.lit(3)))),
        F.lit(0).cast("long"), lambda total, words: total + words)
    # Stored, since a later filter on the counts would make Spark split the text for every word.
    return materialize(repeated.select("row_key", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                       covered.alias("n_repeat_words")))


def host_lines(documents: DataFrame, host: str) -> DataFrame:
    """``row_key``, ``host`` and ``lines``: hash and word count of every normalised line."""
    return documents.select(
        row_key(host).alias("row_key"), host_name(host).alias("host"),
        F.transform(visible_lines(F.coalesce("text", F.lit(""))), lambda line: F.struct(
            line_key(line).alias("line"),
            F.regexp_count(line, F.lit(VISIBLE + "+")).alias("words"))).alias("lines"))


def line_key(line: Column) -> Column:
    return F.xxhash64(F.lower(stripped(line)))


def removed_lines(documents: DataFrame, host: str = "source", min_docs: int = 10) -> DataFrame:
    """Per row the lines it loses to its host's limit: ``row_key``, ``removed``, ``removed_words``.

    A line is above the limit if at least ``min_docs`` documents of the host carry it.  The document
    with the smallest ``row_key`` keeps it.
    """
    lines = host_lines(documents, host)
    counts = lines.select("row_key", "host", F.explode(F.array_distinct("lines.line")).alias("line")).groupBy(
        "host", "line").agg(F.count("*").alias("docs"), F.min("row_key").alias("keeper"))
    above = counts.filter(F.col("docs") >= min_docs).select("host", "line", "keeper")
    found = lines.select("row_key", "host", F.posexplode("lines").alias("place", "own")).select(
        "row_key", "host", "place", "own.line", "own.words").join(above, ["host", "line"])
    # A set, since rows with the same key give the same lines again.
    lost = found.filter(F.col("row_key") != F.col("keeper")).groupBy("row_key").agg(
        F.collect_set(F.struct("place", "line", "words")).alias("lost"))
    return lost.select("row_key", F.array_distinct("lost.line").alias("removed"), F.aggregate(
        "lost.words", F.lit(0).cast("long"), lambda total, words: total + words).alias("removed_words"))


def judge_documents(documents: DataFrame, host: str = "source", **limits) -> DataFrame:
    """``doc_id`` and ``text_features`` with ``base_failed``, ``kept`` and the ``removed`` lines of each row.

    ``base_failed``: fewer than 50 words, or more than half of them in repeated 3-word windows.
    ``kept`` is false then, and for a document that is left with fewer than 50 words by the lines it
    loses (see ``removed_lines``, which takes ``limits``).  Documents without host belong to a host
    of their own kind.  Every row is judged by its own text, whatever its ``doc_id``.
    """
    removed = removed_lines(documents, host, **limits)
    judged = text_features(documents, host).join(removed, "row_key", "left")
    n_words, repeated = F.col("n_words"), F.col("n_repeat_words")
    failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n_words)
    depleted = F.coalesce(n_words - F.col("removed_words") < MIN_WORDS, F.lit(False))
    return judged.withColumns({"doc_id": F.col("row_key.doc_id"), "base_failed": failed, "kept": ~failed & ~depleted}).drop(
        "removed_words")


def apply_quality_rules(documents: DataFrame, host: str = "source", **limits) -> DataFrame:
    """The documents that pass, without the lines above their host's limit; columns stay the same."""
    key, removed = (unused_name(documents.columns, name) for name in ("row_key", "removed"))
    passed = judge_documents(documents, host, **limits).filter("kept").select(
        F.col("row_key").alias(key), F.col("removed").alias(removed)).dropDuplicates([key])
    cleaned = F.array_join(F.filter(F.split("text", "\n"), lambda line: ~F.array_contains(
        removed, line_key(line))), "\n")
    text = F.when(F.col(removed).isNull(), F.col("text")).otherwise(cleaned)
    return documents.withColumn(key, row_key(host)).join(passed, key).withColumn("text", text).select(documents.columns)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and verdict for every document, with ``source`` as its host."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return judge_documents(documents).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
