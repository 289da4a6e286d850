"""Token ids of texts, with every distinct word encoded once.

The vocabulary splits texts at white space, so a text's ids are those of its
words in order. Most words recur; looking them up is far cheaper than
encoding them again.
"""

from __future__ import annotations

import unicodedata
from array import array

import numpy as np
from tokenizers import Tokenizer

#: Distinct words remembered; the memory starts afresh beyond.
REMEMBERED = 600_000


def _byte_letters() -> dict[int, int]:
    """The character by which a byte-level vocabulary writes each byte: printable ones as they are, others from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: b for b in printable} | {b: 256 + k for k, b in enumerate(others)}


_LETTERS = _byte_letters()


class WordEncoder:
    """Encodes texts by a byte-level tokenizer that lowers them and splits at white space and around runs of letters.

    Make one for each task: its words take far more memory than a worker should keep for later tasks.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.ids: dict[bytes, bytes] = {}

    def _whole(self, text: bytes) -> bytes:
        ids = self.tokenizer.encode(text.decode("utf-8", "replace"), add_special_tokens=False).ids
        return np.array(ids, np.uint32).tobytes()

    def _learn(self, words: set[bytes]) -> None:
        """Runs of letters go to the vocabulary straight away, closing marks apart; other words take every step."""
        marks: dict[bytes, bytes] = {b"": b""}
        for word in words:
            stem = word.rstrip(b".,!|;")
            if stem.isalpha():
                letters = stem.decode()
            else:
                letters = unicodedata.normalize("NFC", stem.decode("utf-8", "replace")).lower()
                if not letters.isalpha() or "ς" in letters:  # Python lowers a final sigma in its own way
                    self.ids[word] = self._whole(word)
                    continue
                letters = letters.encode().decode("latin-1").translate(_LETTERS)
            closing = word[len(stem) :]
            if closing not in marks:
                marks[closing] = self._whole(closing)
            self.ids[word] = array("I", [t.id for t in self.model.tokenize(letters)]).tobytes() + marks[closing]

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; none for a null text."""
        # Texts with the mark of special tokens, whose case counts, are encoded as a whole.
        split = [(t or b"").lower().split() if b"<|" not in (t or b"") else None for t in texts]
        words = set().union(*(w for w in split if w))
        if len(self.ids) > REMEMBERED:
            self.ids = {}
        self._learn(words - self.ids.keys())
        return [
            b"".join(map(self.ids.__getitem__, w)) if w is not None else self._whole(t)
            for w, t in zip(split, texts, strict=True)
        ]
