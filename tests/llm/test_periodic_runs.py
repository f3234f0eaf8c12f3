"""Periodic runs of words against a search over all periods."""

from __future__ import annotations

import hashlib
import random
from fractions import Fraction

import numpy as np
import pytest

from nightjar.llm.periodic_runs import SquareCatcher, collapse_runs, run_report, runs_of_texts


def expected_runs(words, min_words=6, repeats=4):
    found = {}
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start < len(words) - period:
            stop = start
            while stop < len(words) - period and words[stop] == words[stop + period]:
                stop += 1
            if stop + period - start >= max(min_words, repeats * period) and stop > start:
                found.setdefault((start, stop + period), period)
            start = max(stop, start + 1)
    return sorted((a, b - a, period) for (a, b), period in found.items())


def looped_words(rng, limit=300):
    """Made-up words with loops of many lengths, nested and side by side."""
    words = []
    while rng.random() < 0.85 and len(words) < limit:
        if words and rng.random() < 0.4:
            words += words[-rng.randint(1, len(words)):] * rng.randint(1, 6)
        else:
            unit = [rng.choice("abcd"[:rng.randint(1, 4)]) for _ in range(rng.randint(1, 9))]
            words += (unit * 9)[:rng.randint(1, 70)]
    return [w.encode() for w in words[:limit]]


def test_runs_equal_a_search_over_all_periods():
    rng = random.Random(5)
    for _ in range(80):
        texts = [looped_words(rng) for _ in range(rng.randint(1, 5))]
        assert runs_of_texts(texts) == [expected_runs(t) for t in texts]


@pytest.mark.parametrize("step", [1, 7, 1000])
def test_words_may_come_one_by_one_or_together(step):
    rng = random.Random(step)
    for _ in range(10):
        words = looped_words(rng)
        catcher = SquareCatcher(len(words) // 4)
        for k in range(0, len(words), step):
            catcher.append(np.array([w[0] for w in words[k:k + step]], np.int64), last=k + step >= len(words))
        assert catcher.runs() == expected_runs(words)


def test_long_periodic_text_is_one_run():
    assert runs_of_texts([[b"a", b"b"] * 200_000]) == [[(0, 400_000, 2)]]


def test_too_few_repeats_are_refused():
    with pytest.raises(ValueError):
        SquareCatcher(5, repeats=3)


# Made up for the tests: no words, one run, two runs, none, and a row without doc_id.
TEXTS = [(1, None), (2, ""), (3, "\n \t"), (4, "go\tgo go  go go go\ngo x"), (5, "a b " * 5 + "x " + "c d e " * 6),
         (6, "one two three"), (6, "one two three"), (None, "é " * 8)]


def test_runs_are_collapsed_in_every_row(spark):
    documents = spark.createDataFrame([(d, t, "old", t) for d, t in TEXTS], "doc_id long, text string, runs string, Start string")
    found = collapse_runs(documents).collect()
    assert [(r.doc_id, r.Start) for r in found] == TEXTS
    assert [r.text for r in found] == ["", "", "", "go x", "a b x c d e", "one two three", "one two three", "é"]
    assert [tuple(r) for r in found[4].runs] == [(0, 10, 2), (11, 18, 3)] and found[0].runs == []
    assert collapse_runs(documents.limit(0)).count() == 0


def test_report_names_the_run_with_most_repeats(spark):
    documents = spark.createDataFrame(TEXTS, "doc_id long, text string")
    for row, (_, text) in zip(run_report(documents).collect(), TEXTS, strict=True):
        runs = expected_runs((text or "").encode().split())
        listed = "".join(f"{a},{b},{c}\n" for a, b, c in runs)
        assert row.n_runs == len(runs) and row.runs_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        lead = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None)
        assert (row.start, row.length, row.period) == (lead or (None, None, None))
        assert row.exponent_milli == (1000 * lead[1] // lead[2] if lead else None)
        assert len(row.collapsed_sha256) == 64
