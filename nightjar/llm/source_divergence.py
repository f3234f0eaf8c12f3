"""How far the vocabularies of the sources of a collection lie apart, language by language.

The terms are indexed in a single pass.  Every task counts them in memory until a block of
postings is full, then hands the block on as a run sorted by term.  Each hash shard merges its runs
in term order (Spark's sorter does so through a heap, and on disk where memory is short), which
gives the frequencies of every term together.  Two sources are first compared as if they shared no
term, from the number of their terms of each frequency; the shared terms then stream by and correct
the sums of the pairs that have them.  All arithmetic is done on integers.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightjar.llm.arrow import in_slices
from nightjar.llm.tables import stored

TERM = re.compile(rb"[a-z\x80-\xff]+")  # of a text with A-Z in lower case
BETWEEN = re.compile(rb"[^a-z\x80-\xff]")
BLOCK_POSTINGS = 500_000
PAGE_POSTINGS = 50_000
PIECE_BYTES = 1 << 20

POSTINGS = "term string, lang string, source string, count long, docs long"
PAGES = "lang string, terms array<string>, sizes array<long>, sources array<string>, counts array<long>"
PARTS = "lang string, source string, part string, item string, value long"


def pieces(text: bytes, size: int = PIECE_BYTES) -> Iterator[bytes]:
    """A text in lower case, cut between terms about every ``size`` bytes."""
    text, start = text.lower(), 0
    while cut := BETWEEN.search(text, start + size):
        yield text[start:cut.start()]
        start = cut.end()
    yield text[start:]


def sorted_run(counts: dict[tuple[str, str], Counter], docs: dict[tuple[str, str], Counter]) -> pa.Table:
    """One block of postings, ordered by term, language and source."""
    terms = [pa.array(c.keys(), pa.binary(), size=len(c)).cast(pa.string()) for c in counts.values()]
    groups = np.repeat(np.arange(len(counts)), [len(t) for t in terms])
    named = [pa.array(names, pa.string()).take(pa.array(groups)) for names in zip(*counts)]
    sums = [np.fromiter(chain.from_iterable(map(by_group[key].__getitem__, terms) for key, terms in counts.items()),
                        np.int64, len(groups)) for by_group in (counts, docs)]
    table = pa.table([pa.chunked_array(terms, pa.string()), *named, *map(pa.array, sums)],
                     names=["term", "lang", "source", "count", "docs"])
    return table.sort_by([("term", "ascending"), ("lang", "ascending"), ("source", "ascending")])


def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The postings of a task's documents in runs sorted by term, one for each full block."""
    counts: defaultdict[tuple[str, str], Counter] = defaultdict(Counter)
    docs: defaultdict[tuple[str, str], Counter] = defaultdict(Counter)
    size = 0
    for batch in in_slices(batches):
        texts = batch.column("text").cast(pa.binary()).to_pylist()
        for text, *group in zip(texts, batch.column("lang").to_pylist(), batch.column("source").to_pylist()):
            group, own = tuple(group), set()
            before = len(counts[group])
            for piece in pieces(text):
                terms = TERM.findall(piece)
                counts[group].update(terms)
                own.update(terms)
            docs[group].update(own)
            size += len(counts[group]) - before
        if size >= BLOCK_POSTINGS:
            yield from sorted_run(counts, docs).to_batches(PAGE_POSTINGS)
            counts.clear()
            docs.clear()
            size = 0
    if size:
        yield from sorted_run(counts, docs).to_batches(PAGE_POSTINGS)


def changes(*columns: pa.ChunkedArray) -> np.ndarray:
    """The positions where a value differs from the one before, the first one included."""
    differ = np.zeros(len(columns[0]), bool)
    differ[:1] = True
    for column in columns:
        differ[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy()
    return np.flatnonzero(differ)


def added_up(rows: pa.Table) -> pa.Table:
    """Sorted postings with one row for each term, language and source."""
    first = changes(*(rows[c] for c in ("term", "lang", "source")))
    sums = [pa.array(np.add.reduceat(rows[c].to_numpy(), first)) for c in ("count", "docs")]
    return pa.table([*(rows[c].take(pa.array(first)) for c in ("term", "lang", "source")), *sums], names=rows.schema.names)


def page(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """One row for each language in sorted postings: its terms, and the sources and counts of each."""
    for lang in pc.unique(rows["lang"]).to_pylist():
        own = rows.filter(pc.equal(rows["lang"], lang)).combine_chunks()
        first = changes(own["term"])
        lists = [own["term"].take(pa.array(first)), pa.array(np.diff(first, append=len(own))), own["source"], own["count"]]
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang]), *(pa.array([c.to_pylist()], pa.list_(c.type)) for c in lists)],
            ["lang", "terms", "sizes", "sources", "counts"])


def merge(batches: Iterator[pa.RecordBatch], min_docs: int) -> Iterator[pa.RecordBatch]:
    """The frequencies of the terms of one hash shard that ``min_docs`` documents of a language have.

    Takes the postings of all runs in term order.  Only the last term, which may go on in the next
    batch, and an unfinished page are held.
    """
    last, held, size = None, [], 0

    def keep(rows: pa.Table) -> None:
        nonlocal size
        first = changes(rows["term"], rows["lang"])
        sizes = np.diff(first, append=len(rows))
        common = np.add.reduceat(rows["docs"].to_numpy(), first) >= min_docs
        held.append(rows.filter(pa.array(np.repeat(common, sizes))))
        size += len(held[-1])

    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = added_up(pa.concat_tables([last, rows]) if last else rows)
        split = int(changes(rows["term"])[-1])
        last = rows.slice(split)
        if split:
            keep(rows.slice(0, split))
        if size >= PAGE_POSTINGS:
            yield from page(pa.concat_tables(held))
            held, size = [], 0
    if last:
        keep(last)
    if size:
        yield from page(pa.concat_tables(held))


def share(counts: np.ndarray, total: np.ndarray | int, terms: int) -> np.ndarray:
    """``1 + floor(10**9 * (counts + 2) / (total + 2 * terms))``, divided in steps that can't overflow."""
    whole, rest = np.divmod(counts + 2, total + 2 * terms)
    for _ in range(3):
        digits, rest = np.divmod(1000 * rest, total + 2 * terms)
        whole = 1000 * whole + digits
    return whole + 1


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def parts(lang: str, part: str, sources: pa.Array, items: pa.Array, values: np.ndarray) -> pa.RecordBatch:
    same = [pa.array([text] * len(values), pa.string()) for text in (lang, part)]
    return pa.RecordBatch.from_arrays([same[0], sources.cast(pa.string()), same[1], items.cast(pa.string()), pa.array(values, pa.int64())],
                                      ["lang", "source", "part", "item", "value"])


def apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each source's part of its distances, as if no other source had any of its terms.

    A row holds a source with the number of its terms of each count, and all sources of its language.
    """
    for batch in batches:
        for row in batch.to_pylist():
            names = [s["source"] for s in row["others"]]
            totals = np.array([s["total"] for s in row["others"]], np.int64)
            value = np.zeros(len(names), np.int64)
            if row["vocabulary"]:
                none = share(np.zeros(1, np.int64), totals, row["vocabulary"])
                own = none[names.index(row["source"])]
                for count, number in zip(row["counts"] or [], row["numbers"] or []):
                    value += number * (distance(share(np.int64(count), row["total"], row["vocabulary"]), none) - distance(own, none))
            else:
                none = own = np.zeros(1, np.int64) + 1
            there = pa.array([row["source"]] * len(names), pa.string())
            yield parts(row["lang"], "pair", there, pa.array(names, pa.string()), value + row["vocabulary"] * distance(own, none))
            yield parts(row["lang"], "pair", pa.array(names, pa.string()), there, value)


def together(batches: Iterator[pa.RecordBatch], top: int) -> Iterator[pa.RecordBatch]:
    """Corrections for the terms that two sources share, and the terms that stand out in a source.

    A row holds a page of frequencies and the totals of its language.  Small pages of one language
    are taken together.
    """
    held: dict[str, list] = {}
    for batch in batches:
        for k in range(batch.num_rows):
            lang, *lists, others, vocabulary = (batch.column(c)[k] for c in batch.schema.names)
            pages, *_ = held.setdefault(lang.as_py(), [[], others.values, vocabulary.as_py()])
            pages.append([column.values for column in lists])
            if sum(len(p[-1]) for p in pages) >= PAGE_POSTINGS:
                yield from corrections(lang.as_py(), *held.pop(lang.as_py()), top)
    for lang, pages in held.items():
        yield from corrections(lang, *pages, top)


def corrections(lang: str, pages: list[list[pa.Array]], others: pa.StructArray, vocabulary: int,
                top: int) -> Iterator[pa.RecordBatch]:
    """What the terms of some pages of one language add to the distances, and the ``top`` of each source."""
    terms, sizes, sources, counts = (pa.concat_arrays(c) for c in zip(*pages))
    sizes, counts = sizes.to_numpy(), counts.to_numpy()
    names, totals = others.field("source"), others.field("total").to_numpy()
    source, term = pc.index_in(sources, names).to_numpy(), np.repeat(np.arange(len(sizes)), sizes)
    p, none = share(counts, totals[source], vocabulary), share(np.zeros(1, np.int64), totals, vocabulary)
    sums = np.zeros(len(names) ** 2) if len(names) ** 2 < len(counts) else None
    for step in range(1, int(sizes.max())):
        a = np.flatnonzero(term[step:] == term[:-step])
        b = a + step
        value = (distance(p[a], p[b]) - distance(p[a], none[source[b]]) - distance(none[source[a]], p[b])
                 + distance(none[source[a]], none[source[b]]))
        pair = source[a].astype(np.int64) * len(names) + source[b]
        if sums is None:
            pair, place = np.unique(pair, return_inverse=True)
            yield from both_ways(lang, names, pair, np.bincount(place, value))
        else:
            sums += np.bincount(pair, value, len(sums))
    if sums is not None:
        yield from both_ways(lang, names, np.flatnonzero(sums), sums[sums != 0])

    q = share(np.add.reduceat(counts, np.cumsum(sizes) - sizes), int(totals.sum()), vocabulary)[term]
    more = np.flatnonzero(p > q)
    value, rank = distance(p[more], q[more]), np.argsort(pc.sort_indices(terms).to_numpy())
    order = np.lexsort((rank[term[more]], -value, source[more]))
    more, value = more[order], value[order]
    best = np.arange(len(more)) - np.searchsorted(source[more], source[more]) < top  # the place in its source
    yield parts(lang, "term", names.take(pa.array(source[more[best]])), terms.take(pa.array(term[more[best]])), value[best])


def both_ways(lang: str, names: pa.Array, pair: np.ndarray, sums: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Rows for both sources of each pair.  ``sums`` are whole numbers far below 2**53."""
    a, b = (names.take(pa.array(n)) for n in np.divmod(pair, len(names)))
    yield parts(lang, "pair", a, b, sums.astype(np.int64))
    yield parts(lang, "pair", b, a, sums.astype(np.int64))


def compare_sources(documents: DataFrame, min_docs: int = 10, top: int = 10) -> DataFrame:
    """Distances between the sources of each language, and the terms that set a source apart.

    Terms are runs of letters, all characters beyond ASCII included, with only A-Z lower-cased.  A
    language keeps the V terms that ``min_docs`` of its documents have.  A source gives each of them
    the weight ``p = 1 + floor(1e9 * (count + 2) / (N + 2 * V))``, N being its occurrences of kept
    terms.  The distance of two weights is ``floor((p - q)**2 / (p + q))``.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.  Part ``pair`` has every
    other source of the language with the distances summed over all kept terms.  Part ``term`` has the
    ``top`` terms that the source uses more than its language as a whole.  Ranks go by falling value,
    then by item.  Null texts, languages and sources count as empty; every row counts as a document.
    """
    texts = documents.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")))
    runs = texts.mapInArrow(index, POSTINGS)
    shards = runs.repartition("lang", "term").sortWithinPartitions("term", "lang", "source")
    pages = stored(shards.mapInArrow(lambda batches: merge(batches, min_docs), PAGES), "term-frequencies")

    spectrum = pages.select("lang", F.explode(F.arrays_zip("sources", "counts")).alias("p")).groupBy(
        "lang", F.col("p.sources").alias("source"), F.col("p.counts").alias("count")).agg(F.count("*").alias("number"))
    totals = spectrum.groupBy("lang", "source").agg(
        F.sum(F.col("count") * F.col("number")).alias("total"), F.collect_list("count").alias("counts"),
        F.collect_list("number").alias("numbers"))
    zero = F.lit(0).cast("long")
    groups = stored(texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").withColumn(
        "total", F.coalesce("total", zero)), "source-totals")
    terms = pages.groupBy("lang").agg(F.sum(F.size("terms")).alias("vocabulary"))
    langs = stored(groups.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "total"))).alias("others")).join(
        terms, "lang", "left").withColumn("vocabulary", F.coalesce("vocabulary", zero)), "language-totals")

    found = groups.join(langs, "lang").mapInArrow(apart, PARTS).unionByName(
        pages.join(langs, "lang").mapInArrow(lambda batches: together(batches, top), PARTS))
    summed = found.filter("part = 'term' or source <> item").groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return summed.withColumn("rank", F.row_number().over(order)).filter(
        (F.col("part") == "pair") | (F.col("rank") <= top))


def source_distances(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far the sources of all documents lie apart in each language."""
    return compare_sources(spark.read.parquet(f"{sf_dir}/documents.parquet"))
