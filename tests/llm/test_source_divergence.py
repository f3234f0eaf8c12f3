"""Distances between sources against plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from nightjar.llm import source_divergence
from nightjar.llm.source_divergence import TERM, compare_sources, index, merge, pieces, share

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows, min_docs, top):
    found, docs, result = defaultdict(Counter), defaultdict(Counter), []
    for text, lang, source in rows:
        terms = [t.translate(LOWER) for t in re.findall(r"[A-Za-z\x80-\U0010ffff]+", text or "")]
        found[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    for lang in docs.keys() | {lang for lang, _ in found}:
        kept = [t for t, n in docs[lang].items() if n >= min_docs]

        def weights(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // (total + 2 * len(kept)) for t in kept}

        sources = {s: weights(c) for (l, s), c in found.items() if l == lang}
        whole = weights(sum((c for (l, _), c in found.items() if l == lang), Counter()))
        distance = lambda p, q: (p - q) ** 2 // (p + q)
        for source, own in sources.items():
            pairs = [(sum(distance(own[t], other[t]) for t in kept), s) for s, other in sources.items() if s != source]
            terms = [(distance(own[t], whole[t]), t) for t in kept if found[lang, source][t] and own[t] > whole[t]]
            for part, values, most in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(values, key=lambda v: (-v[0], v[1].encode()))[:most]
                result += [(lang, source, part, item, value, k) for k, (value, item) in enumerate(ranked, 1)]
    return sorted(result)


def made_up_rows():
    """Texts of shared and own words in four sources, a language with one source and one without common terms."""
    rng = random.Random(3)
    words = ["The", "the", "É", "é", "naïve", "x1y", "中文", "zeta", "eta", "theta", "iota"]
    rows = [(" ".join(rng.choices(words[k % 4:], k=rng.randint(0, 30))), "en", f"s{k % 4}") for k in range(60)]
    return rows + [("solo word " * 3, "fr", "only")] * 3 + [(None, None, None), ("", "en", "s9"), ("rare", "de", "a"), ("words", "de", "b")]


def test_distances_equal_plain_counting(spark):
    documents = spark.createDataFrame([(*r, 1) for r in made_up_rows()], "text string, lang string, source string, terms long")
    for min_docs in (1, 3):
        found = sorted(map(tuple, compare_sources(documents, min_docs, top=4).collect()))
        assert found == expected(made_up_rows(), min_docs, 4)
    assert compare_sources(documents.limit(0)).count() == 0


def test_small_blocks_and_pages_change_nothing(monkeypatch):
    texts = [{"text": t or "", "lang": lang or "", "source": s or ""} for t, lang, s in made_up_rows()]
    order = [(c, "ascending") for c in ("term", "lang", "source")]

    def frequencies(postings, size):
        monkeypatch.setattr(source_divergence, "BLOCK_POSTINGS", postings)
        monkeypatch.setattr(source_divergence, "PAGE_POSTINGS", size)
        runs = pa.Table.from_batches(index(pa.RecordBatch.from_pylist([t]) for t in texts)).sort_by(order)
        found = {}
        for row in (r for page in merge(runs.to_batches(3), 3) for r in page.to_pylist()):
            ends = np.cumsum(row["sizes"])
            for term, start, stop in zip(row["terms"], ends - row["sizes"], ends):
                found[row["lang"], term] = dict(zip(row["sources"][start:stop], row["counts"][start:stop]))
        return found

    assert frequencies(1, 2) == frequencies(10**6, 10**6) != {}


def test_long_texts_are_cut_between_terms():
    text = b"Some WORDS, and more of them " * 50
    assert [t for p in pieces(text, 64) for t in TERM.findall(p)] == TERM.findall(text.lower())
    assert max(map(len, pieces(text, 64))) < 80


def test_weights_are_exact_for_huge_counts():
    count, total, terms = 8_000_000_000_000, 9_000_000_000_007, 1234
    assert int(share(np.array([count]), total, terms)[0]) == 1 + 10**9 * (count + 2) // (total + 2 * terms)
