"""Token ids of whole texts with a vocabulary file of the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

VOCABULARY = "byte_bpe_50k.json"

# Byte-level BPE joins a space to the word after it, so a text may be cut before any space that is
# followed by a visible character: the ids of the pieces are the ids of the text.
CUT = re.compile(r" (?=\S)")
INNER_SPACE = re.compile(r" (?:\s|\Z)")

# Pieces of Latin words, common punctuation and single line ends split the same way under the
# vocabulary's own rule; all other pieces are left to the library to split.
LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
NOT_PLAIN = re.compile(rf"[^{LETTERS}.,;:!?|*\n]|\n\n")
PLAIN_PART = re.compile(rf" ?[{LETTERS}]+| ?[.,;:!?|*]+|\n")


def byte_letters() -> dict[int, str]:
    """The visible character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes for the characters from
    code point 256 on, in order.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(256 + k) for k, b in enumerate(hidden)}


def vocabulary_path(path: str | None = None) -> str:
    """``path``, or the 50k byte-level vocabulary in the folder that TOKENIZER_DIR names.

    Called inside tasks, so every executor finds its own copy of the file.
    """
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


class PieceEncoder:
    """Encodes texts word by word and remembers the ids of words seen before.

    Natural text repeats its words, so most lookups replace a run of the merge algorithm.  Up to
    ``remembered`` pieces are kept; later ones are encoded each time.
    """

    def __init__(self, path: str | None = None, remembered: int = 1_200_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(vocabulary_path(path))
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # Texts that hold one of these strings are left to the library as a whole.
        self.added = re.compile("|".join(map(re.escape, added)) or r"(?!)")
        self.model = self.tokenizer.model
        self.letters = byte_letters()
        self.space = self.letters[ord(" ")]
        self.remembered = remembered
        self.pieces: dict[str, bytes] = {}  # by the piece without the space before it
        self.parts: dict[str, bytes] = {}  # words and marks that follow no space

    def _merged(self, shown: str) -> bytes:
        return array("I", [t.id for t in self.model.tokenize(shown)]).tobytes()

    def _part(self, part: str) -> bytes:
        ids = self._merged(part.encode().decode("latin-1").translate(self.letters))
        if len(self.parts) < self.remembered // 4:
            self.parts[part] = ids
        return ids

    def _piece(self, rest: str) -> bytes:
        if rest.isascii() and rest.isalpha():
            ids = self._merged(self.space + rest)
        elif NOT_PLAIN.search(rest):
            ids = self._text(" " + rest)
        else:
            word, *parts = PLAIN_PART.findall(" " + rest)
            if parts:
                start = self.pieces.get(word[1:]) or self._piece(word[1:])
                ids = start + b"".join([self.parts.get(p) or self._part(p) for p in parts])
            else:
                ids = self._merged(word.encode().decode("latin-1").translate(self.letters))
        if len(self.pieces) < self.remembered:
            self.pieces[rest] = ids
        return ids

    def _text(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers.

        Equals ``tokenizer.encode(text, add_special_tokens=False)``.
        """
        if self.added.search(text):
            return self._text(text)
        first, *rest = CUT.split(text) if INNER_SPACE.search(text) else text.split(" ")
        get = self.pieces.get
        return self._text(first) + b"".join([get(r) or self._piece(r) for r in rest])


@lru_cache(maxsize=1)
def shared_encoder(path: str | None = None) -> PieceEncoder:
    """The encoder of this Python process, so that the tasks of a worker share what it remembers."""
    return PieceEncoder(path)
