"""Benchmark questions in training texts, also with other numbers, names or units.

Numbers, units and names within sentences become typed placeholders, so that a
re-parameterised question keeps its template. Windows of template words are
joined by hash between texts and benchmark. Where they meet, what stands in
the placeholders must correspond one to one over the whole passage. Names and
units are known by their case, so windows of the plain words are joined too:
they find a copy that is written all in capitals or in small letters. Items
shorter than a window are sought as whole sequences of plain words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.llm.frequency import frequency_levels, levels_of
from gatehouse.llm.words import hashed_words, mixed, text_groups

#: Words of a window, and how many of them must not be placeholders.
WINDOW, LITERAL = 6, 3
#: Sets hashes of plain words apart from those of templates.
PLAIN = 64
#: Words that may be put into or left out of a passage, as a share of the item's.
DRIFT = 0.5
#: Words of a benchmark item that must be found in one passage of a text, or this share of a shorter one's.
LEAST_WORDS, LEAST_SHARE = 13, 0.8
_SLOT = re.compile(
    rb"(?P<number>\d+(?:[.,]\d+)*)(?: ?(?P<unit>km|cm|mm|m|kg|g|mg|ml|l|h|s|min|hours?|minutes?|seconds?|days?|weeks?|months?|years?"
    rb"|miles?|feet|inches|pounds?|dollars?|euros?|cents?|percent|%)(?![A-Za-z0-9\x80-\xff]))?"
    rb"|(?<=[a-z0-9,;:\x80-\xff] )(?P<name>[A-Z][a-z\x80-\xff]+)(?![A-Za-z0-9\x80-\xff])"
)
_NUMBER, _UNIT, _NAME = b"\x01", b"\x02", b"\x03"
#: A text's own bytes of these values are white space.
_KEPT = bytes.maketrans(b".,%", b"\x01\x02\x03")
_UNMARKED = bytes(32 if c in (1, 2, 3) else c for c in range(256))
#: Letters, digits, placeholders and parts of characters beyond ASCII make words; all else separates them.
_WORDS = bytes(c if c in (1, 2, 3) or c >= 128 or chr(c).isalnum() else 32 for c in range(256))
_PLACEHOLDERS = hashed_words([b" ".join((_NUMBER, _UNIT, _NAME))])[0]


def template(text: bytes) -> tuple[bytes, list[bytes]]:
    """The text with placeholders for what varies, and what stood there, in order."""
    slots: list[bytes] = []

    def place(m: re.Match) -> bytes:
        if m["name"]:
            slots.append(m["name"].lower())
            return _NAME
        slots.append(m["number"])
        if m["unit"]:
            slots.append(m["unit"].lower())
            return b" " + _NUMBER + b" " + _UNIT + b" "
        return b" " + _NUMBER + b" "

    made = _SLOT.sub(place, b" ".join(text.translate(_UNMARKED).split()))
    return made if made.isascii() else made.decode("utf-8", "replace").lower().encode(), slots


def _plain(slots: list[bytes]) -> np.ndarray:
    """Hashes of what stood in placeholders, each as one word."""
    # Marks within numbers and the percent sign would separate words.
    blob = b" ".join(slots).translate(_KEPT)
    return hashed_words([blob if blob.isascii() else blob.decode("utf-8", "replace").lower().encode()], table=_WORDS)[0]


def _runs(words: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """A hash of each run of ``width`` words."""
    hashes = np.full(max(0, len(words) - width + 1), seed + width, np.uint64)
    for k in range(width):
        hashes = mixed(hashes * np.uint64(0x9E3779B97F4A7C15) + words[k : k + len(hashes)])
    return hashes


@dataclass
class Windows:
    """The windows of one text, by the word at which they begin."""

    hashes: np.ndarray  # of template words
    says: np.ndarray  # whether enough of them are no placeholders
    plain: np.ndarray  # hashes of runs of words with what stood in the placeholders
    plain_at: np.ndarray  # where each of these runs begins
    before: np.ndarray  # placeholders before each word
    slots: list[bytes]

    @property
    def all_hashes(self) -> np.ndarray:
        return np.concatenate([self.hashes[self.says], self.plain])


def template_windows(texts: list[bytes | None], short: list[int] | None = None) -> Iterator[tuple[int, Windows]]:
    """The place of each text and its windows.

    Plain runs have ``WINDOW`` words, and also each number of words in
    ``short``; without it, a text shorter than a window is one run.
    """
    for a, b in text_groups(texts):
        made = [template(t or b"") for t in texts[a:b]]
        words, offsets = hashed_words([t for t, _ in made], table=_WORDS)
        slot = np.isin(words, _PLACEHOLDERS)
        before = np.concatenate([[0], np.cumsum(slot)])
        hashes = _runs(words, WINDOW)
        says = WINDOW - (before[WINDOW : WINDOW + len(hashes)] - before[: len(hashes)]) >= LITERAL
        words[slot] = _plain([s for _, slots in made for s in slots])
        plain = {width: _runs(words, width, PLAIN) for width in (range(1, WINDOW) if short is None else short)}
        whole = _runs(words, WINDOW, PLAIN)
        for i in range(b - a):
            first, last = offsets[i], max(offsets[i], offsets[i + 1] - WINDOW + 1)
            runs, ats = [whole[first:last]], [np.arange(last - first)]
            for width, own in plain.items():
                if short is not None or width == offsets[i + 1] - first:
                    found, at = np.unique(own[first : max(first, offsets[i + 1] - width + 1)], return_index=True)
                    runs.append(found)
                    ats.append(at)
            yield a + i, Windows(
                hashes[first:last], says[first:last], np.concatenate(runs), np.concatenate(ats),
                before[first : offsets[i + 1] + 1] - before[first], made[i][1],
            )


def _windows(texts: DataFrame, known: np.ndarray | None = None, short: list[int] | None = None) -> DataFrame:
    """A row per window (id, n_words, at, hash, slots); only those whose cell in ``known`` is used, if given.

    Plain windows have null slots.
    """
    shared = texts.sparkSession.sparkContext.broadcast(known)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, ats, hashes, slots, sizes = [], [], [], [], []
            for i, own in template_windows(batch["text"].to_pylist(), short):
                says, plain = own.says, np.ones(len(own.plain), bool)
                if shared.value is not None:
                    says = says & (levels_of(own.hashes, shared.value) > 0)
                    plain = levels_of(own.plain, shared.value) > 0
                for at in np.flatnonzero(says):
                    ats.append(at)
                    hashes.append(own.hashes[at])
                    slots.append([s.decode("utf-8", "replace") for s in own.slots[own.before[at] : own.before[at + WINDOW]]])
                for k in np.flatnonzero(plain):
                    ats.append(own.plain_at[k])
                    hashes.append(own.plain[k])
                    slots.append(None)
                rows += [i] * (len(ats) - len(rows))
                sizes += [len(own.before) - 1] * (len(ats) - len(sizes))
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(rows, pa.int64())), pa.array(sizes, pa.int64()), pa.array(ats, pa.int64()),
                 pa.array(np.array(hashes, np.uint64).astype(np.int64)), pa.array(slots, pa.list_(pa.string()))],
                ["id", "n_words", "at", "hash", "slots"],
            )

    return texts.mapInArrow(cut, f"id {dict(texts.dtypes)['id']}, n_words long, at long, hash long, slots array<string>")


def contaminated_texts(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """A row for each document and benchmark item that it contains.

    Columns: both ids, ``words_found`` (words of the item found, in windows of
    ``WINDOW``), ``item_words`` and ``verbatim`` (false if numbers, names or
    units differ in a passage found by its template). A document contains an item when ``LEAST_WORDS`` of its
    words are found in one passage, or ``LEAST_SHARE`` of a shorter item's; words
    found in different places of a document don't add up. Case, punctuation
    and white space don't count. An item of fewer than ``WINDOW`` words must be
    found whole and word for word. Null and empty texts match nothing; repeated
    rows of an id count once.
    """
    items = benchmark.select(F.col(item_col).alias("id"), F.col(item_text_col).cast("binary").alias("text"))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    known = frequency_levels(
        items.select("text"), lambda batch: (own.all_hashes for _, own in template_windows(batch["text"].to_pylist()))
    )
    wanted = _windows(items).select(
        F.col("id").alias("item"), F.col("n_words").alias("item_words"), F.col("at").alias("item_at"), "hash", F.col("slots").alias("item_slots")
    )
    short = [r["item_words"] for r in wanted.filter(F.col("item_words") < WINDOW).select("item_words").distinct().collect()]
    met = _windows(texts, known, short).join(wanted, "hash")
    # Windows of one occurrence of an item lie at the same distance in both.
    pairs = F.array_distinct(F.flatten(F.collect_set(F.arrays_zip("item_slots", "slots"))))  # none of plain windows
    plain = F.col("slots").isNull().alias("plain")
    occurrence = met.groupBy("id", "item", "item_words", plain, (F.col("at") - F.col("item_at")).alias("shift")).agg(
        F.collect_set("item_at").alias("ats"), pairs.alias("pairs")
    )
    one_to_one = (F.size(F.array_distinct("pairs.item_slots")) == F.size("pairs")) & (F.size(F.array_distinct("pairs.slots")) == F.size("pairs"))
    words = lambda ats: F.size(F.array_distinct(F.flatten(F.transform(ats, lambda a: F.sequence(a, a + WINDOW - 1)))))
    # A passage with words put in or left out shifts on the way. Stretches of shifts overlap by half, so one holds it whole.
    stretch = F.floor(F.col("shift") / F.greatest(F.lit(WINDOW), F.ceil(F.col("item_words") * DRIFT)))
    near = occurrence.filter(one_to_one).withColumn("stretch", F.explode(F.array(stretch, stretch - 1)))
    passages = near.groupBy("id", "item", "item_words", "stretch").agg(
        F.least(words(F.array_distinct(F.flatten(F.collect_set("ats")))).cast("long"), "item_words").alias("words_found"),
        F.coalesce(F.max(F.when(~F.col("plain"), F.forall("pairs", lambda p: p["item_slots"] == p["slots"]))), F.lit(True)).alias("verbatim"),
    )
    found = passages.groupBy("id", "item", "item_words").agg(F.max(F.struct("words_found", "verbatim")).alias("best")).select("*", "best.*")
    enough = F.col("words_found") >= F.least(F.lit(LEAST_WORDS), F.ceil(F.col("item_words") * LEAST_SHARE))
    return found.filter(enough).select(F.col("id").alias(id_col), F.col("item").alias(item_col), "words_found", "item_words", "verbatim")
