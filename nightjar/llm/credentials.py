"""Search for credentials in texts: fixed patterns, and strings that only look random.

Two Markov models of adjacent characters, one of random strings and one of ordinary identifiers,
are trained from labelled samples.  A long run of letters and digits is reported if the first
model explains it clearly better than the second.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightjar.session import materialize

ASSIGNED = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
            r"([A-Za-z0-9+/_.=-]+)")
# Runs are maximal, so the shortest length can stand in the pattern itself.
ACCESS_KEY = r"(AKIA[A-Z0-9]{16,})"
HEX = r"([0-9a-f]{24,})"
CANDIDATE = r"([A-Za-z0-9+/_-]{20,})"
MAY_HOLD_SECRET = r"(?i:passw|secret|token|api_?key)|[A-Za-z0-9+/_-]{20}"

MIN_VALUE = 6
FAR = 2**31 - 1
ALPHABET = 66  # characters of CANDIDATE
SPAN = "array<struct<start:int,rank:int,kind:string,stop:int,value:string>>"
KINDS = ("assign", "access", "hex", "random")


def running(values: Column, start: int, combine: Callable[[Column, Column], Column]) -> Column:
    """Each value combined with all before it.

    Works in blocks of about the square root of the length, since adding to an array copies it.
    """
    last = lambda found: F.element_at(found, F.lit(-1))

    def extended(found: Column, everything: Column, first: Column) -> Column:
        width = F.ceil(F.sqrt(F.size(everything))).cast("int")
        block = F.aggregate(F.slice(everything, first, width), F.slice(found, -1, 1), lambda own, value: F.concat(
            own, F.array(combine(last(own), value))))
        return F.concat(found, F.slice(block, F.lit(2), width))

    def scan(everything: Column) -> Column:
        size = F.size(everything)
        firsts = F.sequence(F.lit(1), size, F.ceil(F.sqrt(size)).cast("int"))
        found = F.aggregate(firsts, F.array(F.lit(start)), lambda found, first: extended(found, everything, first))
        return F.when(size > 0, F.slice(found, F.lit(2), size)).otherwise(F.array().cast("array<int>"))

    return once(values, scan)


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed a single time, even where ``use`` needs it for every element."""
    return F.transform(F.array(value), use)[0]


def without_overlap(candidates: Column, base: Column) -> Column:
    """The ``random`` spans of ``candidates`` that share no character with a span of ``base``."""
    is_candidate = lambda s: s["kind"] == KINDS[-1]
    stops = lambda s: F.when(is_candidate(s), 0).otherwise(s["stop"])
    starts = lambda s: F.when(is_candidate(s), FAR).otherwise(s["start"])

    def apart(both: Column) -> Column:
        reached = running(F.transform(both, stops), 0, F.greatest)
        ahead = F.reverse(running(F.reverse(F.transform(both, starts)), FAR, F.least))
        placed = F.arrays_zip(both.alias("span"), reached.alias("reached"), ahead.alias("ahead"))
        free = F.filter(placed, lambda p: is_candidate(p["span"]) & (p["reached"] <= p["span"]["start"]) & (
            p["ahead"] >= p["span"]["stop"]))
        return F.transform(free, lambda p: p["span"])

    return F.when((F.size(base) == 0) | (F.size(candidates) == 0), candidates).otherwise(
        once(F.array_sort(F.concat(base, candidates)), apart))


def spans(text: Column, pattern: str, kind: str) -> Column:
    """All matches of ``pattern``, which has one group, in code points; ``value`` is the group."""
    between = F.split(text, pattern)
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(1))
    steps = F.zip_with(F.slice(F.transform(between, F.length), F.lit(1), F.size(whole)),
                       F.transform(whole, F.length), lambda gap, length: gap + length)
    ends = running(steps, 0, lambda end, step: end + step)
    return F.transform(F.arrays_zip(ends.alias("stop"), F.transform(whole, F.length).alias("length"), values.alias("value")),
                       lambda m: F.struct((m["stop"] - m["length"]).alias("start"), F.lit(KINDS.index(kind)).alias("rank"),
                                          F.lit(kind).alias("kind"), m["stop"].alias("stop"), m["value"].alias("value")))


def labelled_samples(documents: DataFrame, max_documents: int = 2_000) -> DataFrame:
    """``value`` and ``is_random`` for training, from about ``max_documents`` documents.

    Random strings are digests of the document ids, written in base 64 and as digits and letters.
    Ordinary identifiers are the documents' words, alone and joined in the usual ways.
    """
    share = min(1.0, max_documents / max(1, documents.count()))
    chosen = documents.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    digest = F.sha2(F.col("doc_id").cast("string"), 256)
    encoded = F.regexp_replace(F.base64(F.unhex(digest)), "=", "")
    random = chosen.select(F.explode(F.array(encoded, digest, F.upper(digest))).alias("value"), F.lit(True).alias("is_random"))
    words = chosen.select(F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit("([A-Za-z]{3,})"), F.lit(1)).alias("words"))
    named = F.transform("words", lambda w, i: F.when(i % 3 == 0, F.concat(w, F.lit("_"), F.get("words", i + 1)))
                        .when(i % 3 == 1, F.concat(w, F.initcap(F.get("words", i + 1)))).otherwise(w))
    ordinary = words.select(F.explode(F.array_distinct(named)).alias("value"), F.lit(False).alias("is_random"))
    return random.unionByName(ordinary.filter("value is not null"))


def pairs(value: Column) -> Column:
    """The adjacent characters of a string, as strings of two; none for shorter strings."""
    places = F.sequence(F.lit(1), F.length(value) - 1)
    return F.when(F.length(value) < 2, F.array().cast("array<string>")).otherwise(
        F.transform(places, lambda i: F.substr(value, i, F.lit(2))))


def train_models(samples: DataFrame) -> DataFrame:
    """``pair`` and ``ratio``: how much likelier the second character follows in random strings, as a log.

    ``samples`` has ``value`` and ``is_random``.  Pairs count once more than seen, so a pair that no
    sample has is judged by its first character; it has no row if that is new too.
    """
    random = F.sum(F.col("is_random").cast("int"))
    counts = samples.select("is_random", F.explode(pairs(F.col("value"))).alias("pair")).groupBy("pair").agg(
        random.alias("random"), (F.count("*") - random).alias("ordinary"))
    first = F.substr("pair", F.lit(1), F.lit(1)).alias("first")
    totals = counts.groupBy(first).agg(F.sum("random").alias("all_random"), F.sum("ordinary").alias("all_ordinary"))
    likelihood = lambda n, total: F.log((F.col(n) + 1) / (F.col(total) + ALPHABET))
    return counts.withColumn("first", first).join(totals, "first").select(
        "pair", (likelihood("random", "all_random") - likelihood("ordinary", "all_ordinary")).alias("ratio"))


def likelihood_ratios(values: DataFrame, models: DataFrame) -> DataFrame:
    """``value`` and its mean log-likelihood ratio per character pair, over the distinct ``value`` rows."""
    distinct = values.select("value").distinct()
    return (distinct.select("value", F.explode(pairs(F.col("value"))).alias("pair")).join(models, "pair", "left")
            .groupBy("value").agg(F.avg(F.coalesce("ratio", F.lit(0.0))).alias("ratio")))


def find_secrets(documents: DataFrame, models: DataFrame, min_ratio: float = 0.5) -> DataFrame:
    """``doc_id`` and ``spans`` of every row: ``start``, ``stop`` (exclusive), ``kind`` and ``value``.

    Spans count code points and are ordered by start, then kind.  Pattern matches are always
    reported; a string of 20 characters or more is added as ``random`` if its ratio exceeds
    ``min_ratio`` and no pattern match overlaps it.  A null text has no spans.
    """
    text = F.col("text")
    none = F.array().cast(SPAN)
    suspicious = documents.select("doc_id", F.when(text.rlike(MAY_HOLD_SECRET), text).alias("text"))
    found = suspicious.select(
        "doc_id",
        F.when(text.isNull(), none).otherwise(F.concat(
            F.filter(spans(text, ASSIGNED, "assign"), lambda s: F.length(s["value"]) >= MIN_VALUE),
            spans(text, ACCESS_KEY, "access"), spans(text, HEX, "hex"))).alias("base"),
        F.when(text.isNull(), none).otherwise(spans(text, CANDIDATE, "random")).alias("candidates"))
    # Rows may lack a doc_id or share one; their numbers stay the same once they are stored.
    found = materialize(found.select(F.monotonically_increasing_id().alias("row"), "doc_id", "base", without_overlap(
        F.col("candidates"), F.col("base")).alias("candidates")))
    values = found.select(F.explode("candidates.value").alias("value"))
    random = likelihood_ratios(values, models).filter(F.col("ratio") > min_ratio).select("value")
    added = (found.select("row", F.explode("candidates").alias("span")).join(random, F.col("span.value") == random["value"])
             .groupBy("row").agg(F.collect_set("span").alias("added")))
    return found.join(added, "row", "left").select(
        "doc_id", F.array_sort(F.concat("base", F.coalesce("added", none))).alias("spans"))


def listed(found: Column) -> Column:
    """Spans as ``kind:start:stop``, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number of pattern matches of each kind and all spans, for every document."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    models = materialize(train_models(labelled_samples(documents)))
    found = F.col("spans")
    count = lambda kind: F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("long")
    base = F.filter(found, lambda s: s["kind"] != "random")
    return find_secrets(documents, models).select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(found).alias("spans"))
