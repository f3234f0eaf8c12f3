"""Documents whose sets of word n-grams are similar, by MinHash banding and exact verification.

Documents with equal n-gram sets form one group from the start.  The signature of each group is
cut into bands; groups that agree on a band may be similar, and their full sets are compared.
Groups that lead to the same one over two shared bands meet once, in its neighbourhood, whatever
the number of bands they share; any other pair meets in the first band it shares.  So chains of
chance matches never grow into one large block.  Large blocks are compared tile by tile, and only
counts and links to the smallest similar document leave a task, so the output grows with the
documents and not with the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightjar.llm.arrow import in_slices, lists, texts_of
from nightjar.llm.components import connected_components
from nightjar.llm.words import shingles
from nightjar.session import materialize

TILE_SHINGLES, TILE_DOCS = 500_000, 2_000
NEIGHBOURHOOD = -1


def choose_bands(threshold: float, recall: float = 0.999, max_hashes: int = 160) -> tuple[int, int]:
    """Number of bands and rows per band for a target recall at the threshold.

    Takes the longest bands, which let the fewest dissimilar pairs through, whose number still fits
    into ``max_hashes`` hash functions.  A low threshold may need more of them even for bands of one
    row; then it gets them.
    """
    if not 0 < threshold <= 1 or not 0 < recall < 1:
        raise ValueError("the threshold must lie above 0 and up to 1, the recall between 0 and 1")

    def bands(rows: int) -> int:
        return math.ceil(math.log(1 - recall) / math.log1p(-threshold ** rows)) if threshold < 1 else 1

    rows = 1
    while rows < max_hashes and bands(rows + 1) * (rows + 1) <= max_hashes:
        rows += 1
    return bands(rows), rows


def band_hashes(sets: list[np.ndarray], bands: int, rows: int) -> np.ndarray:
    """One hash per set (none of them empty) and band of its MinHash signature."""
    random = np.random.default_rng(bands * 1000 + rows)
    factors = random.integers(0, 1 << 63, (bands, rows), np.uint64) * np.uint64(2) + np.uint64(1)
    starts = np.cumsum([0, *map(len, sets)])[:-1]
    values, found = np.concatenate(sets), np.empty((len(sets), bands), np.uint64)
    with np.errstate(over="ignore"):
        for band, row_factors in enumerate(factors):
            key = np.full(len(sets), band, np.uint64)
            for factor in row_factors:
                key = (key ^ np.minimum.reduceat(values * factor, starts)) * np.uint64(0x9E3779B97F4A7C15)
                key ^= key >> np.uint64(32)
            found[:, band] = key
    return found.view(np.int64)


def sketch(documents: DataFrame, n: int, bands: int, rows: int) -> DataFrame:
    """``doc``, ``head`` and ``tail`` of the hash of its n-gram set, the set's ``size``, and ``bands``.

    Documents without words are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            sets = shingles(texts_of(batch), n)
            full = np.array([len(s) > 0 for s in sets])
            sets = [s for s in sets if len(s)]
            if not sets:
                continue
            with np.errstate(over="ignore"):
                heads = [int(s.sum().view(np.int64)) for s in sets]
                tails = [int((s * (s >> np.uint64(7) | np.uint64(1))).sum().view(np.int64)) for s in sets]
            sizes = np.array([len(s) for s in sets], np.int64)
            keys = band_hashes(sets, bands, rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").filter(pa.array(full)), pa.array(heads), pa.array(tails), pa.array(sizes),
                 lists(keys.ravel(), np.full(len(sets), bands), pa.int64())],
                ["doc", "head", "tail", "size", "bands"])

    return documents.select(F.col("doc_id").cast("long"), "text").filter("doc_id is not null").mapInArrow(
        run, "doc long, head long, tail long, size long, bands array<long>")


def compare(own: pd.DataFrame, other: pd.DataFrame, threshold: float) -> np.ndarray:
    """Which rows of two tiles have n-gram sets of at least the given Jaccard similarity."""
    a, b = own["grams"].tolist(), other["grams"].tolist()
    sizes_a, sizes_b = np.array([len(s) for s in a]), np.array([len(s) for s in b])
    values, column = np.unique(np.concatenate([*a, *b]), return_inverse=True)
    rows_a, rows_b = np.repeat(np.arange(len(a)), sizes_a), np.repeat(np.arange(len(b)), sizes_b)
    columns_a, columns_b = column[:sizes_a.sum()], column[sizes_a.sum():]
    shared = np.bincount(columns_a, minlength=len(values)).astype(bool) & np.bincount(
        columns_b, minlength=len(values)).astype(bool)
    number = np.cumsum(shared) - 1
    keep_a, keep_b = shared[columns_a], shared[columns_b]
    rows_a, columns_a = rows_a[keep_a], number[columns_a[keep_a]]
    rows_b, columns_b = rows_b[keep_b], number[columns_b[keep_b]]
    common = np.zeros((len(a), len(b)), np.float32)
    order_a, order_b = np.argsort(columns_a, kind="stable"), np.argsort(columns_b, kind="stable")
    width = 2048
    steps = np.arange(0, int(shared.sum()) + width, width)
    cuts_a, cuts_b = (np.searchsorted(c[o], steps) for c, o in ((columns_a, order_a), (columns_b, order_b)))
    for k in range(len(steps) - 1):
        left, right = np.zeros((len(a), width), np.float32), np.zeros((len(b), width), np.float32)
        take_a, take_b = order_a[cuts_a[k]:cuts_a[k + 1]], order_b[cuts_b[k]:cuts_b[k + 1]]
        left[rows_a[take_a], columns_a[take_a] - steps[k]] = 1
        right[rows_b[take_b], columns_b[take_b] - steps[k]] = 1
        common += left @ right.T
    union = sizes_a[:, None] + sizes_b[None, :] - common
    return common >= threshold * union - 1e-3


def first_meeting(own: pd.DataFrame, other: pd.DataFrame, band: int) -> np.ndarray:
    """Which pairs of two tiles meet in no neighbourhood and in no band before ``band``."""
    homes = own["home"].to_numpy()[:, None] != other["home"].to_numpy()[None, :]
    a, b = np.stack(own["bands"]), np.stack(other["bands"])
    for earlier in range(band):
        homes &= a[:, None, earlier] != b[None, :, earlier]
    return homes


def link_tiles(rows: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """For each document of a pair of tiles: its linked documents there, and the smallest it leads to."""
    rows = rows.drop_duplicates(["doc", "tile"])
    first, second, band = rows["low"].iloc[0], rows["high"].iloc[0], rows["band"].iloc[0]
    own = rows[rows["tile"] == first]
    other = own if first == second else rows[rows["tile"] == second]
    if band != NEIGHBOURHOOD and len(own) and len(other):
        new = first_meeting(own, other, band)
        own, other = own[new.any(axis=1)], other[new.any(axis=0)]
        new = new[new.any(axis=1)][:, new.any(axis=0)]
    if own.empty or other.empty:
        return pd.DataFrame({"doc": [], "links": [], "least": []})
    similar = compare(own, other, threshold)
    if band != NEIGHBOURHOOD:
        similar &= new
    if first == second:
        np.fill_diagonal(similar, False)
    least_a, least_b = own["doc"].to_numpy().copy(), other["doc"].to_numpy().copy()
    far = np.iinfo(np.int64).max
    while True:  # labels spread along the links until nothing changes
        a = np.minimum(least_a, np.where(similar, least_b[None, :], far).min(axis=1))
        b = np.minimum(least_b, np.where(similar, a[:, None], far).min(axis=0))
        if (a == least_a).all() and (b == least_b).all():
            break
        least_a, least_b = a, b
    found = [pd.DataFrame({"doc": own["doc"], "links": similar @ other["copies"].to_numpy(), "least": least_a})]
    if first != second:
        found.append(pd.DataFrame({"doc": other["doc"], "links": own["copies"].to_numpy() @ similar,
                                   "least": least_b}))
    return pd.concat(found)


def meetings(groups: DataFrame) -> DataFrame:
    """Where the groups have to be compared: ``rep``, its ``home``, ``band``, ``block`` and its ``tiles``.

    A group's home is the smallest one within two shared bands; all groups with that home meet
    there (band NEIGHBOURHOOD).  A band's own groups only meet if they have different homes.
    """
    keys = groups.select("rep", F.posexplode("bands").alias("band", "block"))
    buckets = keys.groupBy("band", "block").agg(F.min("rep").alias("least"), F.count("*").alias("n")).filter("n > 1")
    shared = materialize(keys.join(buckets.drop("n"), ["band", "block"]))
    nearest = shared.groupBy("rep").agg(F.min("least").alias("home"))
    further = shared.join(nearest, "rep").groupBy("band", "block").agg(F.min("home").alias("home"))
    homes = materialize(shared.join(further, ["band", "block"]).groupBy("rep").agg(F.min("home").alias("home")))
    placed = shared.select("rep", "band", "block").join(homes, "rep")
    mixed = placed.groupBy("band", "block").agg(F.min("home").alias("a"), F.max("home").alias("b")).filter("a < b")
    members = homes.select("rep", "home", F.lit(NEIGHBOURHOOD).alias("band"), F.col("home").alias("block")).unionByName(
        placed.join(mixed, ["band", "block"], "left_semi"))
    tiles = members.join(groups.select("rep", "size"), "rep").groupBy("band", "block").agg(F.greatest(
        F.ceil(F.sum("size") / TILE_SHINGLES), F.ceil(F.count("*") / TILE_DOCS)).cast("int").alias("tiles"),
        F.count("*").alias("n")).filter("n > 1")
    return members.join(tiles.drop("n"), ["band", "block"])


def similar_documents(documents: DataFrame, threshold: float = 0.8, n: int = 5,
                      recall: float = 0.999) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id`` and ``n_links``.

    ``n_links`` is the number of other documents whose sets of lower-case word n-grams have a
    Jaccard similarity of at least ``threshold``; links join documents into classes, named by the
    smallest ``doc_id``.  A pair at the threshold is found with probability ``recall``, more similar
    ones almost surely, equal sets always.  A text of fewer than ``n`` words has one n-gram of all
    its words.  Documents without any word (null and empty texts too) are linked to none.  Rows
    without ``doc_id`` are returned with a null class and no links.  ``doc_id`` should be unique:
    rows that share one share their class too.
    """
    bands, per_band = choose_bands(threshold, recall)
    sketches = materialize(sketch(documents, n, bands, per_band))
    groups = materialize(sketches.groupBy("head", "tail", "size").agg(
        F.min("doc").alias("rep"), F.count("*").alias("copies"), F.first("bands").alias("bands")))

    members = materialize(meetings(groups))
    visits = members.groupBy("rep").agg(F.first("home").alias("home"), F.collect_list(F.struct("band", "block", "tiles")).alias("visits"))
    visitors = visits.join(groups.select("rep", "copies", "bands"), "rep")

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            sets = shingles(texts_of(batch), n)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], lists([s.view(np.int64) for s in sets], np.array([len(s) for s in sets]), pa.int64())],
                [*batch.schema.names[1:], "grams"])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc"), "text")
    sets = texts.join(visitors, texts["doc"] == visitors["rep"]).select(
        "text", "doc", "copies", "home", "bands", "visits").mapInArrow(
        grams, "doc long, copies long, home long, bands array<long>, "
               "visits array<struct<band:int,block:long,tiles:int>>, grams array<long>")
    # Each tile meets every tile of its block once, itself included.
    pairs = sets.withColumn("visit", F.explode("visits")).select("*", "visit.*").drop("visit", "visits").withColumns({
        "tile": F.pmod(F.hash("doc"), "tiles"), "with": F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))}).select(
        "doc", "copies", "home", F.slice("bands", 1, F.greatest("band", F.lit(0))).alias("bands"), "band", "block", "tile",
        F.least("tile", "with").alias("low"), F.greatest("tile", "with").alias("high"), "grams")
    links = materialize(pairs.groupBy("band", "block", "low", "high").applyInPandas(
        lambda rows: link_tiles(rows, threshold), "doc long, links long, least long"))

    classes = connected_components(links.select(F.col("doc").alias("a"), F.col("least").alias("b")))
    counts = links.groupBy("doc").agg(F.sum("links").alias("links"))
    found = groups.select("head", "tail", "size", "rep", "copies").join(
        counts.withColumnRenamed("doc", "rep"), "rep", "left").join(
        classes.toDF("rep", "component"), "rep", "left")
    placed = sketches.select("doc", "head", "tail", "size").join(found, ["head", "tail", "size"]).select(
        F.col("doc").alias("doc_id"), F.coalesce("component", "rep").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    wordless = documents.select(F.col("doc_id").cast("long")).join(placed.select("doc_id"), "doc_id", "left_anti")
    return placed.unionByName(wordless.select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links")))


def keep_one_per_class(documents: DataFrame, **options) -> DataFrame:
    """``documents`` without those that are similar to an earlier one: the smallest ``doc_id`` stays.

    Rows without ``doc_id`` all stay.  Takes the options of ``similar_documents``.
    """
    found = similar_documents(documents.select("doc_id", "text"), **options)
    return documents.join(found.filter("doc_id <> class_id").select("doc_id"), "doc_id", "left_anti").select(
        documents.columns)


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Class and number of similar documents for every document."""
    return similar_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
