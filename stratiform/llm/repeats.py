"""Find stretches of text that stand somewhere else as well; the frame that both substring operators share.

A *window* is a fixed number of consecutive symbols (words or bytes).  Every window
has an *anchor*: the short gram inside it with the smallest hash.  Equal windows have
equal anchors, so windows that share no anchor need never meet.  Consecutive
windows with one anchor form a *passage*:

1. Anchors are counted.  Those that occur once are dropped, with nearly all text.
2. Equal passages collapse into one with a weight, before any text moves.
3. One of each is cut out of its document and dealt by anchor into shards.
   There an index decides for each window whether it occurs again.
4. The verdicts return to the places that the passages came from.

A line that stands in very many documents would gather all its surroundings under
one anchor.  So frequent grams become anchors only of windows that have no other,
and where too many different passages still share an anchor, their windows take a
longer gram as anchor, and in the end the whole window.  Both rules look at nothing
but the window's symbols, so equal windows still meet.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratiform.llm.text import gram_hashes, run_hashes, slices, utf8, word_bounds
from stratiform.session import new_workspace_path

SHARD_SYMBOLS = 1 << 20
# Different passages that one anchor may bring into a shard.
ANCHOR_PASSAGES = 2048
RUN_WINDOWS = 8
# Frequent grams are estimated from one document in SAMPLED_DOCS and there from one gram in SAMPLED_GRAMS.
SAMPLED_DOCS, SAMPLED_GRAMS = 16, 4
FREQUENT_GRAMS = 1 << 18
FLAGS = 1 << 22


@dataclass(frozen=True)
class Unit:
    """What a window counts: ``window`` words or bytes, anchored by grams of ``gram`` of them."""

    words: bool
    window: int
    gram: int

    @property
    def levels(self) -> list[Unit]:
        """The same window with longer and longer anchors, up to the whole window."""
        return [replace(self, gram=g) for g in sorted({self.gram, (self.gram + self.window) // 2, self.window})]

    def bounds(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(starts, ends, first) in bytes of every symbol, and each row's first symbol."""
        if self.words:
            return word_bounds(data, offsets)
        places = np.arange(len(data) + 1)
        return places[:-1], places[1:], offsets

    def gram_values(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if self.words:
            return gram_hashes(run_hashes(data, starts, ends), self.gram)
        return run_hashes(data, starts[:len(starts) - self.gram + 1], ends[self.gram - 1:])


def lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:len(values)] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    back = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:count], ahead[width - 1:width - 1 + count])


def passages(data: np.ndarray, offsets: np.ndarray, unit: Unit, frequent: np.ndarray | None = None,
             crowded: tuple = ()) -> tuple[np.ndarray, ...]:
    """(row, anchor, content, n, first, last): runs of windows first..last of a row that share an anchor.

    A text that repeats itself meets equal anchors in ``n`` places one after the other; they make one run too,
    of RUN_WINDOWS windows' length at most.
    ``content`` is a hash of all bytes from the first window's start to the last window's end.
    Grams flagged in ``frequent`` rank behind all others.  ``crowded`` flags the crowded anchors of
    one level after the other; then only their windows are returned, with an anchor of the next level.
    """
    starts, ends, first = unit.bounds(data, offsets)
    count, none = len(starts) - unit.window + 1, (np.zeros(0, np.int64),) * 6
    if count <= 0:
        return none
    # Windows that reach into the next row are none.
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(first))[:count]
    good = np.arange(count) + unit.window <= first[row + 1]
    for level, size in enumerate(unit.levels[:len(crowded) + 1]):
        grams = size.gram_values(data, starts, ends)
        ranked = grams >> np.uint64(1)
        if frequent is not None and not level:
            ranked |= frequent[grams & np.uint64(FLAGS - 1)].astype(np.uint64) << np.uint64(63)
        ranked = ranked & np.uint64(0xFFFFFFFF00000000) | np.arange(len(grams), dtype=np.uint64)
        anchor = (lowest(ranked, unit.window - size.gram + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        if level < len(crowded):
            good &= crowded[level][grams[anchor] & np.uint64(FLAGS - 1)]
            if not good.any():
                return none
    value, change, moved = grams[anchor], np.ones(count, bool), np.ones(count, np.int32)
    change[1:] = (value[1:] != value[:-1]) | (row[1:] != row[:-1]) | (good[1:] != good[:-1])
    moved[1:] = anchor[1:] != anchor[:-1]
    heads = np.flatnonzero(change)
    most = RUN_WINDOWS * unit.window
    if (np.diff(heads, append=count) > most).any():
        change |= (np.arange(count) - np.repeat(heads, np.diff(heads, append=count))) % most == 0
        heads = np.flatnonzero(change)
    tails, places = np.append(heads[1:], count) - 1, np.add.reduceat(moved, heads)
    heads, tails, places = heads[good[heads]], tails[good[heads]], places[good[heads]]
    content = run_hashes(data, starts[heads], ends[tails + unit.window - 1])
    row = row[heads]
    return row, value[heads].view(np.int64), content.view(np.int64), np.maximum(places, 1), heads - first[row], tails - first[row]


def frequent_grams(docs: DataFrame, unit: Unit) -> np.ndarray | None:
    """Flags, by the last bits of their hash, of grams in about ANCHOR_PASSAGES / 4 places or more; None if there are none.

    Flags only steer which anchors are chosen, so an estimate from a sample serves.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column("t"))
            for i, j in slices(offsets):
                starts, ends, _ = unit.bounds(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
                if len(starts) >= unit.gram:
                    grams = unit.gram_values(data[offsets[i]:offsets[j]], starts, ends)[i % SAMPLED_GRAMS::SAMPLED_GRAMS]
                    yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64))], ["gram"])

    least = ANCHOR_PASSAGES // (4 * SAMPLED_DOCS * SAMPLED_GRAMS)
    found = (docs.where(F.col("h") % SAMPLED_DOCS == 0).select("t").mapInArrow(run, "gram long")
             .groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)
             .orderBy(F.desc("n"), "gram").limit(FREQUENT_GRAMS).select("gram").toArrow()["gram"].to_numpy())
    if not len(found):
        return None
    flags = np.zeros(FLAGS, bool)
    flags[found & (FLAGS - 1)] = True
    return flags


def _places(docs: DataFrame, unit: Unit, columns: str, *rules) -> DataFrame:
    """Passages of every document, with the document's ``k`` and ``h``; ``columns`` says which to return.

    ``rules`` are the last arguments of :func:`passages`.
    """
    names = [c.split()[0] for c in columns.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column("t"))
            parts = []
            for i, j in slices(offsets):
                row, *rest = passages(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i], unit, *rules)
                parts.append((row + i, *rest))
            row, anchor, content, n, first, last = (np.concatenate(p) for p in zip(*parts)) if parts else [np.zeros(0, np.int64)] * 6
            found = {"anchor": pa.array(anchor, pa.int64()), "content": pa.array(content, pa.int64()), "n": pa.array(n, pa.int32()),
                     "first": pa.array(first.astype(np.int32)), "last": pa.array(last.astype(np.int32))}
            rows = pa.array(row)
            yield pa.RecordBatch.from_arrays([found[n] if n in found else batch.column(n).take(rows) for n in names], names)

    return docs.mapInArrow(run, columns)


def _cut_out(batches: Iterator[pa.RecordBatch], unit: Unit) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = utf8(batch.column("t"))
        lists = batch.column("wanted")
        rows = np.repeat(np.arange(batch.num_rows), np.diff(lists.offsets.to_numpy()))
        flat = lists.flatten()
        first, last = (flat.field(n).to_numpy(zero_copy_only=False) for n in ("first", "last"))
        texts, raw = [], data.tobytes()
        for i, j in slices(offsets):
            a, b = np.searchsorted(rows, [i, j])
            starts, ends, begin = unit.bounds(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
            base = begin[rows[a:b] - i]
            lo, hi = starts[base + first[a:b]] + offsets[i], ends[base + last[a:b] + unit.window - 1] + offsets[i]
            texts += [raw[x:y] for x, y in zip(lo.tolist(), hi.tolist())]
        yield pa.RecordBatch.from_arrays([*(flat.field(n) for n in ("anchor", "content", "weight")), pa.array(texts, pa.binary())],
                                         ["anchor", "content", "weight", "passage"])


def _judge(batches: Iterator[pa.RecordBatch], unit: Unit, index: Callable) -> Iterator[pa.RecordBatch]:
    """Fill shards with passages of whole anchors, and return each passage's repeated windows as ranges."""

    def shard(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(parts)
        lengths = pc.binary_length(table["passage"]).to_numpy()
        data = np.frombuffer(b"".join(table["passage"].to_pylist()), np.uint8)
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
        starts, ends, first = unit.bounds(data, offsets)
        symbols = run_hashes(data, starts, ends) if unit.words else data
        again = index(symbols, first, table["weight"].to_numpy(), unit.window)
        # Ranges of repeated windows, row by row.
        edge = np.diff(np.concatenate([[0], again.astype(np.int8), [0]]))
        head, tail = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        row = np.searchsorted(first, head, side="right") - 1
        ranges = np.stack([head - first[row], tail - first[row]], axis=1).ravel()
        cuts = np.searchsorted(row, np.arange(len(first))) * 2
        spans = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(ranges, pa.int32()))
        return pa.RecordBatch.from_arrays([table["anchor"].combine_chunks(), table["content"].combine_chunks(), spans],
                                          ["anchor", "content", "ranges"])

    held, size, last, seen = [], 0, None, None
    for batch in batches:
        # Rows that repeat key and text each bring the same passages.
        kinds = np.stack([batch.column(n).to_numpy() for n in ("anchor", "content")], axis=1)
        if not len(kinds):
            continue
        fresh = np.append(seen is None or (kinds[0] != seen).any(), (kinds[1:] != kinds[:-1]).any(axis=1))
        seen, batch = kinds[-1], batch.filter(pa.array(fresh))
        if not batch.num_rows:
            continue
        anchors = batch.column("anchor").to_numpy()
        reach = np.cumsum(pc.binary_length(batch.column("passage")).to_numpy())
        heads = np.flatnonzero(np.append(anchors[:1] != last, anchors[1:] != anchors[:-1]))
        at, done = 0, 0
        for head in heads.tolist():
            before = int(reach[head - 1]) if head else 0
            if size + before - done >= SHARD_SYMBOLS:
                yield shard([*held, batch.slice(at, head - at)])
                held, size, at, done = [], 0, head, before
        if at < batch.num_rows:
            held.append(batch.slice(at))
            size, last = size + int(reach[-1]) - done, anchors[-1]
    if held:
        yield shard(held)


def repeated_ranges(docs: DataFrame, unit: Unit, index: Callable, key: str, text: str) -> DataFrame:
    """``k, h, ranges``: per document with repeats, ranges [from, to) of symbols that repeated windows cover.

    ``k`` and ``h`` are the document's key (NULL: -1) and a hash of its text.
    ``index(symbols, first, weights, window)`` marks the windows of a shard that occur twice or more.
    """
    spark = docs.sparkSession
    folder = new_workspace_path(spark, "repeats")
    docs = keyed(docs, key, text)
    frequent, columns = frequent_grams(docs, unit), "k long, h long, anchor long, content long, n int, first int, last int"
    flag, found, crowded = F.col("anchor").bitwiseAND(F.lit(FLAGS - 1)), [], []
    for level in range(len(unit.levels)):
        path, rules = f"{folder}/level={level}", (frequent, tuple(crowded))
        rows = _places(docs, unit, columns, *rules)
        if level:  # few windows are left, so they are written before their anchors are counted
            rows.write.parquet(f"{path}/all")
            anchors = rows = spark.read.parquet(f"{path}/all")
        else:
            anchors = _places(docs, unit, "anchor long, n int", *rules)
        anchors.groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1").write.parquet(f"{path}/anchors")
        anchors = spark.read.parquet(f"{path}/anchors")
        rows.join(anchors, "anchor", "left_semi").drop("n").write.parquet(f"{path}/places")
        places = spark.read.parquet(f"{path}/places")
        if level + 1 < len(unit.levels):
            busy = (places.join(anchors.where(F.col("n") > ANCHOR_PASSAGES), "anchor", "left_semi").select("anchor", "content").distinct()
                    .groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > ANCHOR_PASSAGES).select(flag.alias("flag")).distinct())
            flagged = busy.toArrow()["flag"].to_numpy()  # at most FLAGS numbers
            if len(flagged):
                crowded.append(np.isin(np.arange(FLAGS), flagged))
                found.append(places.join(spark.createDataFrame(pa.table({"flag": flagged})), flag == F.col("flag"), "left_anti"))
                continue
        found.append(places)
        break
    places = reduce(DataFrame.unionByName, found)

    kinds = places.groupBy("anchor", "content").agg(
        F.count(F.lit(1)).alias("weight"), F.min(F.struct("k", "h", "first", "last")).alias("at"))
    wanted = (kinds.groupBy(F.col("at.k").alias("k"), F.col("at.h").alias("h"))
              .agg(F.collect_list(F.struct("anchor", "content", "weight", "at.first", "at.last")).alias("wanted")))
    cut = docs.join(wanted, ["k", "h"]).select("t", "wanted")
    shards = (cut.mapInArrow(lambda b: _cut_out(b, unit), "anchor long, content long, weight long, passage binary")
              .repartition("anchor").sortWithinPartitions("anchor", "content"))
    judged = shards.mapInArrow(lambda b: _judge(b, unit, index), "anchor long, content long, ranges array<int>")
    judged.where(F.size("ranges") > 0).write.parquet(f"{folder}/judged")
    return (places.join(spark.read.parquet(f"{folder}/judged"), ["anchor", "content"]).groupBy("k", "h")
            .agg(F.flatten(F.collect_set(F.transform("ranges", lambda x, i: x + F.col("first") + F.when(i % 2 == 1, unit.window - 1).otherwise(0)))).alias("ranges")))


def keyed(docs: DataFrame, key: str, text: str, *more) -> DataFrame:
    """``k, h, t``: rows with the same key and the same text share all results, so this names a document."""
    return docs.select(*(m.alias("row") for m in more), F.coalesce(F.col(key).cast("long"), F.lit(-1)).alias("k"),
                       F.xxhash64(text).alias("h"), F.col(text).alias("t"))


def without_repeats(docs: DataFrame, unit: Unit, index: Callable, key: str = "doc_id", text: str = "text",
                    keep: list[str] | None = None) -> DataFrame:
    """Per document: ``row`` (a struct of the columns ``keep``, else the key alone), ``size`` (symbols), ``removed`` (ranges [from, to) flattened) and ``kept`` (bytes).

    What any repeated window covers is removed, the first occurrence included.
    Kept words are joined by one space; kept bytes are joined as they are, so a
    multi-byte character can be cut.  NULL texts count as empty.
    """
    ranges = repeated_ranges(docs, unit, index, key, text)
    row = F.struct(*[F.col(c) for c in keep or [key]])
    joined = keyed(docs, key, text, row).join(ranges, ["k", "h"], "left").select("row", "t", "ranges")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for value, spans in zip(batch.column("t"), batch.column("ranges")):
                raw = (value.as_py() or "").encode()
                symbols = raw.split() if unit.words else raw
                spans = _merged(spans.values.to_numpy()) if spans.is_valid else []
                parts, at = [], 0
                for start, end in spans:
                    parts.append(symbols[at:start])
                    at = end
                parts.append(symbols[at:])
                sizes.append(len(symbols))
                removed.append([x for span in spans for x in span])
                kept.append(b" ".join(w for p in parts for w in p) if unit.words else b"".join(parts))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(sizes, pa.int64()), pa.array(removed, pa.list_(pa.int32())),
                                              pa.array(kept, pa.binary())], ["row", "size", "removed", "kept"])

    empty = [F.lit(0).cast("long").alias("size"), F.array(F.lit(0)).alias("removed"), F.lit(b"").alias("kept")]
    return joined.mapInArrow(run, joined.select("row", *empty).schema)


def _merged(ranges: np.ndarray) -> list[tuple[int, int]]:
    """Overlapping and touching ranges as one, in order."""
    pairs = ranges.reshape(-1, 2)
    pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
    reach = np.maximum.accumulate(pairs[:, 1])
    new = np.append(True, pairs[1:, 0] > reach[:-1])
    return list(zip(pairs[new, 0].tolist(), reach[np.append(new[1:], True)].tolist()))


def removed_count():
    """Number of symbols in the flattened ``removed`` ranges."""
    return F.aggregate(F.transform("removed", lambda x, i: F.when(i % 2 == 1, x).otherwise(-x)), F.lit(0).cast("long"), lambda a, x: a + x)


def rotation_order(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Rotations of ``symbols`` (small non-negative numbers) in the order of their first ``depth`` symbols or more."""
    n = len(symbols)
    bits = max(n, int(symbols.max()) + 1).bit_length()
    rank, length = symbols.astype(np.uint64), 1
    packed = 3 * bits <= 64
    while True:
        pair = rank << np.uint64(bits) | np.roll(rank, -length)
        if packed:
            pair = np.sort(pair << np.uint64(bits) | np.arange(n, dtype=np.uint64))
            order = (pair & np.uint64((1 << bits) - 1)).astype(np.int64)
            pair >>= np.uint64(bits)
        else:
            order = np.argsort(pair, kind="stable")
            pair = pair[order]
        length *= 2
        if length >= depth:
            return order
        rank = np.empty(n, np.uint64)
        rank[order] = np.cumsum(np.append(False, pair[1:] != pair[:-1]))
