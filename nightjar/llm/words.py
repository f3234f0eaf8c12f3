"""Hashed words and word n-grams of many texts at once, with NumPy."""

from __future__ import annotations

import numpy as np

# ASCII letters and digits and every byte of a longer UTF-8 character belong to words.
IN_WORD = np.array([chr(b).isalnum() or b >= 128 for b in range(256)])
BASE = np.uint64(0x100000001B3)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all bits depend on all others."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hashed_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every lower-case word of all texts, and the number of words per text."""
    data = [t.lower().encode("utf-8", "replace") for t in texts]
    chars = np.frombuffer(b"\n".join(data) + b"\n", np.uint8)
    ends = np.cumsum([len(d) + 1 for d in data])
    inside = IN_WORD[chars]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    edges = np.concatenate([[0], edges]) if inside[0] else edges
    starts, stops = edges[0::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(texts), np.int64)
    lengths = stops - starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(first, lengths)
    with np.errstate(over="ignore"):
        powers = np.multiply.accumulate(np.full(lengths.max(), BASE))
        words = np.add.reduceat((chars[inside].astype(np.uint64) + np.uint64(1)) * powers[place], first)
        words = mixed(words + lengths.astype(np.uint64))
    return words, np.diff(np.searchsorted(starts, ends), prepend=0)


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """The hash of the ``n`` words from each position on; the last n-1 positions have none."""
    count = max(0, len(words) - n + 1)
    found = np.zeros(count, np.uint64)
    with np.errstate(over="ignore"):
        for k in range(n):
            found = mixed(found * BASE + words[k:k + count])
    return found


def shingles(texts: list[str], n: int) -> list[np.ndarray]:
    """The sorted distinct word n-grams of each text, as hashes.

    A text of fewer than ``n`` words has one shingle of all its words; one without words has none.
    """
    words, counts = hashed_words(texts)
    ends = np.cumsum(counts)
    grams = ngram_hashes(words, n)
    found = []
    for stop, count in zip(ends.tolist(), counts.tolist()):
        start = stop - count
        own = grams[start:stop - n + 1] if count >= n else ngram_hashes(words[start:stop], count)[:count]
        found.append(np.unique(own) if count else own[:0])
    return found
