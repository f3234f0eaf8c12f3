"""Runs of periodically repeated words, such as looped crawler output or stuttering transcripts.

The words of a task's texts are appended to a ``SquareCatcher``.  For every power of two it keeps a
catcher over each completed block of words, which waits for a copy of its block: block and copy
make a square, and neighbouring squares of one period merge into a run.  Words may be appended one
by one or many at once; many at once is faster, because all suffixes are compared together.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nightjar.llm.arrow import in_slices
from nightjar.llm.words import BASE, mixed

APPENDED_WORDS = 1 << 18  # at once, to bound the memory of a very long text
RUN = T.StructType([T.StructField(n, T.LongType(), False) for n in ("start", "length", "period")])


class Catchers:
    """The catchers over blocks of ``2 * half`` words, for periods from ``half`` to ``2 * half - 1``.

    A block starts at every multiple of ``half``.  ``hashes`` holds one hash for each block-long
    stretch of words from position ``start`` on; older ones can't take part in a square any more.
    """

    def __init__(self, half: int):
        self.half, self.start, self.hashes, self.checked = half, 0, np.empty(0, np.uint64), 0

    @property
    def end(self) -> int:
        return self.start + len(self.hashes)

    def catch(self, last: bool) -> tuple[np.ndarray, np.ndarray]:
        """Blocks whose copy is complete: where they start, and how many words later the copy does."""
        hashes = self.hashes[self.checked - self.start:]
        if last:
            hashes = np.concatenate([hashes, np.zeros(-len(hashes) % self.half, np.uint64)])
        rows = len(hashes) // self.half
        if rows < 2:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        table = hashes[:rows * self.half].reshape(rows, self.half)
        block, shift = np.nonzero(table[1:] == table[:-1, :1])
        found = self.checked + block * self.half, self.half + shift
        self.checked += (rows - 1) * self.half
        return found

    def forget(self, before: int) -> None:
        """Drop hashes that neither a catcher nor the next level, which has come to ``before``, needs."""
        before = min(before, self.checked)
        self.hashes, self.start = self.hashes[before - self.start:], before


class SquareCatcher:
    """Finds the runs of a growing sequence of words, given as integers.

    A run is a stretch with smallest period ``q`` of at least ``repeats * q`` and ``min_words`` words
    that no neighbouring word extends.  Runs with periods above ``max_period`` are not looked for.
    Time grows with n log n for n words, memory with n.
    """

    def __init__(self, max_period: int, min_words: int = 6, repeats: int = 4):
        if repeats < 4:
            raise ValueError("a run must repeat at least 4 times to hold one of the blocks")
        self.min_words, self.repeats = min_words, repeats
        self.single, self.levels, half = Catchers(1), [], 1
        while half <= max_period:
            self.levels.append(Catchers(half))
            half *= 2
        self.words = np.empty(0, np.int64)
        self.stretches: list[list[int]] = []  # start, end and period of all that were extended
        self.cover = np.full(0, -1, np.int32)  # for each word a stretch that holds it
        self.open: list[int] = []  # stretches that reach the last word

    def append(self, words: np.ndarray, last: bool = False) -> None:
        """Take the next words; with ``last``, blocks whose copy is cut off by the end count too."""
        self.words = np.concatenate([self.words, words])
        self.cover = np.concatenate([self.cover, np.full(len(words), -1, np.int32)])
        still_open, self.open = self.open, []
        for number in still_open:
            self._advance(number)
        with np.errstate(over="ignore"):
            self.single.hashes = np.concatenate([self.single.hashes, mixed(words.astype(np.uint64) + np.uint64(1))])
            below, length = self.single, 1
            for level in self.levels:
                hashes = below.hashes[level.end - below.start:]
                if len(hashes) > length:
                    level.hashes = np.concatenate([level.hashes, mixed(hashes[:-length] * BASE + hashes[length:])])
                self._merge(level, *level.catch(last))
                if below is self.single:
                    below.checked = below.end
                below.forget(level.end)
                below, length = level, 2 * length
        if self.levels:
            below.forget(below.checked)

    def runs(self) -> list[tuple[int, int, int]]:
        """Start, length and period of every run so far, by start and period."""
        smallest: dict[tuple[int, int], int] = {}
        for start, end, period in self.stretches:
            if end - start >= max(self.min_words, self.repeats * period):
                smallest[start, end] = min(period, smallest.get((start, end), period))
        return sorted((start, end - start, period) for (start, end), period in smallest.items())

    def _merge(self, level: Catchers, blocks: np.ndarray, periods: np.ndarray) -> None:
        """Extend each caught square, unless it lies in a known stretch of its period or a divisor."""
        if self.stretches and len(blocks):
            known, new = np.array(self.stretches), np.ones(len(blocks), bool)
            ends = np.minimum(blocks + periods + 2 * level.half, len(self.words))
            for place in (blocks, ends - 1):
                number = self.cover[place]
                start, end, period = known[number].T
                new &= ~((number >= 0) & (periods % period == 0) & (start <= blocks) & (ends <= end))
            blocks, periods = blocks[new], periods[new]
        order = np.lexsort((blocks, periods))
        reached = (0, 0)
        for block, period in zip(blocks[order].tolist(), periods[order].tolist()):
            if (period, block) < reached or self.words[block] != self.words[block + period]:
                continue
            start = block - self._equal(block - 1, period, -1)
            self.stretches.append([start, block + period, period])
            self._advance(len(self.stretches) - 1)
            reached = (period, self.stretches[-1][1] - period)

    def _advance(self, number: int) -> None:
        """Compare the words after a stretch with those a period before, as far as words are known."""
        start, end, period = self.stretches[number]
        stop = end + self._equal(end - period, period, 1)
        self.stretches[number][1] = stop
        held = self.cover[start:stop]
        held[held < 0] = number
        if stop == len(self.words):
            self.open.append(number)

    def _equal(self, place: int, period: int, step: int) -> int:
        """How many words from ``place`` on, forwards or backwards, equal the one a period later."""
        found, size = 0, 16
        limit = len(self.words) - period - place if step > 0 else place + 1
        while found < limit:
            size = min(2 * size, limit - found)
            low = place + found if step > 0 else place - found - size + 1
            same = (self.words[low:low + size] == self.words[low + period:low + period + size])[::step]
            if not same.all():
                return found + int(same.argmin())
            found += size
        return found


def runs_of_texts(texts: list[list[bytes]], min_words: int = 6, repeats: int = 4) -> list[list[tuple[int, int, int]]]:
    """The runs of each text, given by its words.

    The texts follow each other in one sequence; a mark that occurs nowhere else ends each of them.
    """
    numbers: defaultdict[bytes | int, int] = defaultdict(count().__next__)
    sizes = np.array([len(t) + 1 for t in texts])
    marked = chain.from_iterable(chain(words, (mark,)) for mark, words in enumerate(texts))
    sequence = np.fromiter(map(numbers.__getitem__, marked), np.int64, sizes.sum())
    catcher = SquareCatcher(int(sizes.max()) // repeats, min_words, repeats)
    for k in range(0, len(sequence), APPENDED_WORDS):
        catcher.append(sequence[k:k + APPENDED_WORDS], last=k + APPENDED_WORDS >= len(sequence))
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    first = np.cumsum(sizes) - sizes
    runs = catcher.runs()
    for text, (start, length, period) in zip(np.searchsorted(first, [r[0] for r in runs], "right") - 1, runs):
        found[text].append((start - int(first[text]), length, period))
    return found


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by one space, each run reduced to its first period."""
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period:start + length] = False
        words = compress(words, kept.tolist())
    return b" ".join(words)


def collapse_runs(documents: DataFrame, min_words: int = 6, repeats: int = 4) -> DataFrame:
    """``documents`` with every periodic run of words in ``text`` reduced to its first period.

    Adds ``runs``, an array of ``start`` (word number), ``length`` and ``period``, ordered by start
    and period.  A run repeats its shortest period at least ``repeats`` times and has at least
    ``min_words`` words; words are what ASCII blanks separate, compared exactly.  The new text joins
    the remaining words with one space.  A null text becomes an empty one without runs.  Every row
    is treated on its own, so rows may repeat and lack any value; an input column ``runs`` is replaced.
    """
    documents = documents.drop("runs")
    place = documents.columns.index("text")

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            texts = [(t or b"").split() for t in batch.column("text").cast(pa.binary()).to_pylist()]
            runs = runs_of_texts(texts, min_words, repeats)
            flat = np.array(list(chain.from_iterable(runs)), np.int64).reshape(-1, 3)
            offsets = np.cumsum([0, *map(len, runs)]).astype(np.int32)
            structs = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in flat.T],
                                                 fields=[pa.field(n, pa.int64(), False) for n in RUN.names])
            columns = batch.columns
            columns[place] = pa.array(map(collapsed, texts, runs), pa.binary(), size=len(texts)).cast(pa.string())
            yield pa.RecordBatch.from_arrays([*columns, pa.ListArray.from_arrays(offsets, structs)],
                                             [*batch.schema.names, "runs"])

    schema = T.StructType([*documents.schema, T.StructField("runs", T.ArrayType(RUN, True))])
    return documents.mapInArrow(rewrite, schema)


def digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def run_report(documents: DataFrame) -> DataFrame:
    """Per document: its number of runs, the one that repeats most, and digests of runs and new text.

    The leading run is the one with the most repeats of its period, then the earliest.  Its columns
    are null for a document without runs.
    """
    found = collapse_runs(documents.select("doc_id", "text"))
    lead = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"] / r["period"]).alias("repeats"), r["start"], r["period"], r["length"])))
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(
        ",", r["start"], r["length"], r["period"])), "\n")
    listed = F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise("")
    return found.withColumn("lead", lead).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "lead.start", "lead.length", "lead.period",
        F.expr("1000 * lead.length div lead.period").alias("exponent_milli"),
        digest(listed).alias("runs_sha256"), digest(F.col("text")).alias("collapsed_sha256"))
