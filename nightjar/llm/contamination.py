"""Search for benchmark items inside a document collection.

An item is short and a document may be long, so the question is containment: which share of the
item's word 5-grams does the document hold?  Each item is known by its smallest n-gram hashes, a
MinHash sketch of the item alone.  Items are partitioned by size, and the sketches of a partition
are long enough that a document which holds the wanted share of an item must hold a sketched
n-gram.  Documents that do are then compared with the item's full n-gram set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightjar.llm.tables import stored
from nightjar.session import materialize

# ASCII characters other than letters and digits separate words.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def with_words(rows: DataFrame) -> DataFrame:
    """Replace ``text`` by ``words``, its lower-case words."""
    words = F.split(F.lower(F.coalesce("text", F.lit(""))), SEPARATORS)
    first, last = F.get(words, F.lit(0)) == "", F.element_at(words, -1) == ""
    inner = F.slice(words, F.when(first, 2).otherwise(1),
                    F.greatest(F.size(words) - first.cast("int") - last.cast("int"), F.lit(0)))
    return rows.withColumn("words", F.when(first | last, inner).otherwise(words)).drop("text")


def shingled(words: Column, n: int, join) -> Column:
    """``join`` of each run of ``n`` words; of all words if there are fewer, nothing if there are none."""
    runs = F.transform(F.sequence(F.lit(0), F.size(words) - n),
                       lambda i: join(*(F.get(words, i + k) for k in range(n))))
    short = join(*(F.get(words, F.lit(k)) for k in range(n)))
    return (F.when(F.size(words) >= n, runs).when(F.size(words) > 0, F.array(short))
            .otherwise(F.slice(F.array(short), 1, 0)))


def joined(*words: Column) -> Column:
    return F.concat_ws(" ", *words)


def item_sketches(items: DataFrame, threshold: float) -> DataFrame:
    """The smallest hashes of each item's ``grams``: ``item_id`` and ``gram``, one row each.

    A partition holds the items of more than 2^(k-1) and up to 2^k n-grams.  A document may lack
    the share 1 - threshold of them, so a sketch has one hash more than that.
    """
    partition = F.pow(F.lit(2), F.ceil(F.log2(F.size("grams"))))
    length = F.floor(partition * (1 - threshold) + 1e-9).cast("int") + 1
    hashes = F.sort_array(F.transform("grams", lambda gram: F.xxhash64(gram)))
    return items.filter(F.size("grams") > 0).select("item_id", F.explode(F.slice(hashes, F.lit(1), length)).alias("gram"))


def contained_items(documents: DataFrame, benchmark: DataFrame, threshold: float = 0.8,
                    n: int = 5) -> DataFrame:
    """``doc_id``, ``item_id`` and ``containment`` for every item that a document contains.

    ``containment`` is the share of the item's distinct word n-grams that occur in the document, at
    least ``threshold``.  Words are compared in lower case without punctuation.  An item of fewer
    than ``n`` words is only found in a document of the same words; an item or document without
    words is never found.  Rows without ``doc_id`` or ``item_id`` are not searched.  Repeated rows
    are reported once.
    """
    items = materialize(with_words(benchmark.select("item_id", "text").filter("item_id is not null")).select(
        "item_id", F.array_distinct(shingled(F.col("words"), n, joined)).alias("grams")))
    sketches = stored(item_sketches(items, threshold), "item-sketches")
    words = with_words(documents.select("doc_id", "text").filter("doc_id is not null"))
    hashes = words.select("doc_id", F.explode(shingled(
        F.col("words"), n, lambda *run: F.xxhash64(joined(*run)))).alias("gram"))
    candidates = materialize(hashes.join(sketches, "gram").select("doc_id", "item_id").distinct())

    listed = candidates.groupBy("doc_id").agg(F.collect_set("item_id").alias("item_ids"))
    texts = with_words(documents.select("doc_id", "text").join(listed, "doc_id")).select(
        "doc_id", "item_ids", F.array_distinct(shingled(F.col("words"), n, joined)).alias("own"))
    shared = F.size(F.array_intersect("grams", "own")) / F.size("grams")
    return (texts.select("doc_id", "own", F.explode("item_ids").alias("item_id")).join(items, "item_id")
            .select("doc_id", "item_id", shared.alias("containment")).filter(F.col("containment") >= threshold)
            .groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment")))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``documents`` without those that contain an item; takes the options of ``contained_items``."""
    found = contained_items(documents, benchmark, **options).select("doc_id").distinct()
    return documents.join(found, "doc_id", "left_anti").select(documents.columns)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return contained_items(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                           spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
