"""Tell the language of texts with language-bitmask n-gram filters.

Every language's typical 4-grams (of UTF-8 bytes) go into one bit-sliced Bloom
filter: a slot holds one bit per language, and the slots of an n-gram, combined
with AND, name all languages that contain it.  A text belongs to the language
with most hits after subtracting those that the filter's false positives explain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratiform.llm.text import slices, unused, utf8
from stratiform.session import new_workspace_path

# Letters are kept in lower case; every other byte counts as a blank.
FOLD = np.full(256, 0x20, np.uint8)
FOLD[0x80:] = np.arange(0x80, 0x100)
FOLD[ord("a"):ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
HASHES = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)


def grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(values, row): every 4-gram with letters in its two middle bytes, every word of one byte, and the row that holds it."""
    b = FOLD[data].astype(np.uint32)
    if len(b) < 4:
        return np.zeros(0, np.uint32), np.zeros(0, np.int64)
    values = b[:-3] | b[1:-2] << 8 | b[2:-1] << 16 | b[3:] << 24
    alone = (b[:-3] == 0x20) & (b[1:-2] != 0x20) & (b[2:-1] == 0x20)
    values[alone] = values[alone] & 0xFFFFFF | 0x20 << 24
    good = alone | (b[1:-2] != 0x20) & (b[2:-1] != 0x20)
    for back in (1, 2, 3):
        ends = offsets[1:-1] - back
        good[ends[(ends >= 0) & (ends < len(good))]] = False
    places = np.flatnonzero(good)
    return values[places], np.searchsorted(offsets, places, side="right") - 1


def _padded(text: str):
    """The text in lower case between blanks, so that its first and last word are cut like all others."""
    return F.concat(F.lit(" "), F.lower(text), F.lit("  "))


def gram_shares(docs: DataFrame, text: str = "text", lang: str = "lang", least_share: float = 1e-4) -> DataFrame:
    """``lang, gram, share`` of the 4-grams that make up at least ``least_share`` of a language's text.

    All labelled rows are counted.  At most ``1 / least_share`` rows per language remain.
    Only the totals, one row per language, are broadcast, so the counts are not dealt by language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names: dict[str, int] = {}
        keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            data, offsets = utf8(batch.column(0))
            codes = np.array([names.setdefault(x, len(names)) for x in batch.column(1).to_pylist()], np.uint64)
            for i, j in slices(offsets, 8 << 20):
                found, row = grams(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
                new = np.sort(found | codes[i:j][row] << np.uint64(32))
                starts = np.flatnonzero(np.append(True, new[1:] != new[:-1])) if len(new) else np.zeros(0, np.int64)
                both = np.concatenate([keys, new[starts]])
                n = np.concatenate([counts, np.diff(np.append(starts, len(new)))])
                order = np.argsort(both, kind="stable")
                both, n = both[order], n[order]
                heads = np.flatnonzero(np.append(True, both[1:] != both[:-1])) if len(both) else np.zeros(0, np.int64)
                keys, counts = both[heads], np.add.reduceat(n, heads) if len(heads) else n
        names_of = np.array(list(names), dtype=object)
        for i in range(0, len(keys), 100_000):
            part = keys[i:i + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(names_of[(part >> np.uint64(32)).astype(np.int64)], pa.string()),
                                              pa.array((part & np.uint64(0xFFFFFFFF)).astype(np.int64)),
                                              pa.array(counts[i:i + 100_000])], ["lang", "gram", "n"])

    rows = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(_padded(text).alias("t"), F.col(lang).alias("l"))
    path = new_workspace_path(docs.sparkSession, "grams")
    rows.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).write.parquet(path)
    counts = docs.sparkSession.read.parquet(path)
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    return (counts.join(F.broadcast(totals), "lang").where(F.col("n") >= least_share * F.col("total"))
            .select("lang", "gram", (F.col("n") / F.col("total")).alias("share")))


class Filters:
    """One Bloom filter for all languages; ``slots[i]`` holds a bit per language (in 64-bit words)."""

    def __init__(self, found: dict[str, list[int]], bits: int = 18):
        self.languages, self.bits = sorted(found), bits
        words = max(1, -(-len(self.languages) // 8))
        self.slots = np.zeros((words, 1 << bits), np.uint8)
        for number, name in enumerate(self.languages):
            for places in self._places(np.array(found[name], np.uint32)):
                self.slots[number // 8][places] |= np.uint8(1 << number % 8)
        share = [float((self.slots[n // 8] >> n % 8 & 1).mean()) for n in range(len(self.languages))]
        self.false = np.array(share) ** len(HASHES)

    def _places(self, values: np.ndarray):
        return [(values * np.uint32(h)) >> np.uint32(32 - self.bits) for h in HASHES]

    def hits(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Per row and language, the share of 4-grams that the language truly contains, as far as one can tell."""
        values, row = grams(data, offsets)
        rows = len(offsets) - 1
        total = np.bincount(row, minlength=rows)
        out = np.zeros((rows, len(self.languages)))
        places = self._places(values)
        for word, slots in enumerate(self.slots):
            masks = slots[places[0]] & slots[places[1]] & slots[places[2]]
            for bit in range(min(8, len(self.languages) - 8 * word)):
                out[:, 8 * word + bit] = np.bincount(row[(masks >> bit & 1).astype(bool)], minlength=rows)
        expected = total[:, None] * self.false
        return np.clip((out - expected) / np.maximum(total[:, None] - expected, 1), 0, 1)


def learn_filters(docs: DataFrame, text: str = "text", lang: str = "lang", least_share: float = 1e-4) -> Filters:
    """Filters from every labelled row; what reaches the driver is bounded by ``1 / least_share`` per language."""
    found: dict[str, list[int]] = {}
    for name, values in gram_shares(docs, text, lang, least_share).groupBy("lang").agg(F.collect_list("gram")).collect():
        found[name] = values
    return Filters(found)


def identify(docs: DataFrame, filters: Filters, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1: the share of the text's 4-grams found in that language).

    Texts that are NULL or have no letter are ``und`` with score 0, as are all
    texts when nothing was learned.  A text with letters but no known 4-gram gets
    the first language in alphabetical order, also with score 0.
    """
    kept = [c for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    folded, spoken_in = unused(docs.columns, "_folded"), unused(docs.columns, "_letters")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*filters.languages, "und"], dtype=object)
        for batch in batches:
            data, offsets = utf8(batch.column(folded))
            best, score = np.full(batch.num_rows, len(names) - 1), np.zeros(batch.num_rows)
            if filters.languages:
                for i, j in slices(offsets, 1 << 20):
                    hits = filters.hits(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
                    best[i:j], score[i:j] = hits.argmax(axis=1), hits.max(axis=1)
            spoken = batch.column(spoken_in).to_numpy(zero_copy_only=False).astype(bool)
            best[~spoken], score[~spoken] = len(names) - 1, 0
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(names[best], pa.string()),
                                              pa.array(score)], [*kept, "lang_pred", "score"])

    letters = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    ready = docs.select(*kept, _padded(text).alias(folded), letters.alias(spoken_in))
    schema = docs.select(*kept, F.lit("").cast("string").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return ready.mapInArrow(run, schema)
