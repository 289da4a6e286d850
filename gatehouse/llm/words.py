"""Words of texts as 64-bit hashes, computed for many texts at once.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; the letters A-Z are lowered first. Null and empty
texts have no words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np

from gatehouse.llm.memory import release_memory

#: Longest stretch of text hashed at once; longer words are hashed by themselves.
SPAN = 1 << 19
_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True
_POWERS = np.cumprod(np.full(SPAN + 1, 0x9E3779B97F4A7C15, np.uint64))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def _span_hashes(span: bytes, heads: tuple[int, ...] = ()) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each word of a span of at most SPAN bytes; with ``heads``, a column for each length too."""
    data = np.frombuffer(span, np.uint8)
    inside = np.empty(len(data) + 2, bool)
    inside[0] = inside[-1] = False
    np.logical_not(_WHITE[data], out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * _POWERS[: len(data)], out=sums[1:])
    # Scaling by the missing power makes a word's hash independent of its place.
    scale = _POWERS[SPAN - starts]
    whole = mixed((sums[ends] - sums[starts]) * scale)
    if not heads:
        return starts, whole
    cut = [mixed((sums[np.minimum(ends, starts + n)] - sums[starts]) * scale) for n in heads]
    return starts, np.stack([whole, *cut], axis=1)


def hashed_words(
    texts: list[bytes | None], heads: tuple[int, ...] = (), table: bytes | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words begin (one entry more than texts).

    With ``heads``, each word has a row: its own hash, then that of its first n
    bytes for each n. ``table`` translates the lowered bytes first.
    """
    blob = b"\n".join(t or b"" for t in texts).lower()
    if table:
        blob = blob.translate(table)
    begins = np.cumsum([0] + [len(t or b"") + 1 for t in texts])
    starts, hashes, at = [], [], 0
    while at < len(blob):
        end = min(len(blob), at + SPAN)
        if end < len(blob):
            cut = max(blob.rfind(c, at, end) for c in (b" ", b"\n", b"\t", b"\r", b"\v", b"\f"))
            if cut < 0:  # one word fills the span
                while end < len(blob) and not _WHITE[blob[end]]:
                    end += 1
                digest = hashlib.blake2b(blob[at:end], digest_size=8).digest()
                starts.append(np.array([at]))
                one = np.frombuffer(digest, np.uint64)
                hashes.append(np.tile(one, (1, 1 + len(heads))) if heads else one)
                at = end
                continue
            end = cut + 1
        s, h = _span_hashes(blob[at:end], heads)
        starts.append(s + at)
        hashes.append(h)
        at = end
    if not starts:
        return np.zeros((0, 1 + len(heads)) if heads else 0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), begins)


def text_groups(texts: list[bytes | None], limit: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about ``limit`` bytes, so that working memory stays small."""
    start = size = 0
    for i, t in enumerate(texts):
        size += len(t or b"")
        if size >= limit:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)
    release_memory()


def shingle_sets(texts: list[bytes | None], width: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``width`` words.

    A text with fewer words has one shingle, its whole sequence; one without
    words has none.
    """
    for a, b in text_groups(texts):
        words, offsets = hashed_words(texts[a:b])
        runs = np.full(max(0, len(words) - width + 1), width, np.uint64)
        for k in range(width):
            runs = mixed(runs * np.uint64(0x9E3779B97F4A7C15) + words[k : k + len(runs)])
        for i in range(b - a):
            first, last = offsets[i], offsets[i + 1]
            if last - first >= width:
                yield np.unique(runs[first : last - width + 1])
            elif last > first:
                h = np.array([last - first], np.uint64)
                for w in words[first:last]:
                    h = mixed(h * np.uint64(0x9E3779B97F4A7C15) + w)
                yield h
            else:
                yield np.zeros(0, np.uint64)
