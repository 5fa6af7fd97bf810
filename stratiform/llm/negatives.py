"""Hard negatives for contrastive training: for an anchor and each of its best matches, the strongest rows of other labels.

Anchors and candidates meet in blocks.  A pair of blocks is multiplied tile by
tile with Strassen's method in whole numbers, so scores are exact.  Every tile
leaves a short list of its best rows per anchor, and such lists merge: first
within a task, then across tasks.  The first pass finds the positives, the
second one fills the window of allowed scores below each positive.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratiform.session import new_workspace_path

# Numbers in a block of vectors, and rows of a tile's two sides.
BLOCK_NUMBERS = 1 << 18
ANCHOR_TILE, CANDIDATE_TILE = 512, 1024
LEAF = 32
LOWEST = np.iinfo(np.int64).min


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` in int64 by Strassen's recursion; sides that can't be halved are padded with zeros."""
    shape = np.array([*a.shape, b.shape[1]])
    halvings = max(0, int(np.log2(max(shape.min(), 1) / LEAF)))
    m, k, n = -(-shape // 2**halvings) * 2**halvings
    padded = [np.pad(x, [(0, rows - x.shape[0]), (0, columns - x.shape[1])]) for x, rows, columns in ((a, m, k), (b, k, n))]
    return _halved(*padded, halvings)[:shape[0], :shape[2]]


def _halved(a: np.ndarray, b: np.ndarray, halvings: int) -> np.ndarray:
    if not halvings:
        return a @ b
    (a11, a12), (a21, a22) = (np.hsplit(half, 2) for half in np.vsplit(a, 2))
    (b11, b12), (b21, b22) = (np.hsplit(half, 2) for half in np.vsplit(b, 2))
    times = lambda x, y: _halved(x, y, halvings - 1)
    both = times(a11 + a22, b11 + b22)
    low, right = times(a21 + a22, b11), times(a11, b12 - b22)
    left, high = times(a22, b21 - b11), times(a11 + a12, b22)
    return np.block([[both + left - high + times(a12 - a22, b21 + b22), right + high],
                     [low + left, both - low + right + times(a21 - a11, b11 + b12)]])


def best(owner: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of each owner's ``k`` highest scores, equal ones by smaller id, owner by owner."""
    order = np.lexsort((ids, ~scores, owner))
    owner = owner[order]
    new = np.append(True, owner[1:] != owner[:-1])[:len(owner)]
    rank = np.arange(len(owner)) - np.maximum.accumulate(np.where(new, np.arange(len(owner)), 0))
    return order[rank < k]


def _tile_best(scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """(anchor, id, score) of each anchor's ``k`` best allowed candidates in one tile; ``ids`` ascend."""
    if scores.shape[1] > k:
        least = np.partition(np.where(allowed, scores, LOWEST), -k, axis=1)[:, -k]
        allowed = allowed & (scores >= least[:, None])
    owner, place = np.nonzero(allowed)
    found = scores[owner, place]
    kept = best(owner, ids[place], found, k)
    return owner[kept], ids[place[kept]], found[kept]


def _meet(anchors: DataFrame, rows: DataFrame, choose: Callable, k: int, block_rows: int) -> DataFrame:
    """Bring every block of anchors together with every block of rows; ``row, slot, id, score`` of what is best there.

    ``choose(scores, anchors, candidates)`` yields (slot per anchor, allowed pairs) for a tile.
    """
    blocks, shards = (-(-df.count() // block_rows) or 1 for df in (anchors, rows))
    part = lambda n: F.pmod(F.xxhash64("row"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    anchors = anchors.withColumns({"width": F.size("v"), "block": part(blocks)}).withColumn("shard", every(shards))
    rows = rows.withColumns({"width": F.size("v"), "shard": part(shards)}).withColumn("block", every(blocks))

    def search(asked: pd.DataFrame, mine: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(mine):
            mine = mine.sort_values("id", ignore_index=True)
            values = np.stack(mine["v"].to_numpy())
            for i in range(0, len(asked), ANCHOR_TILE):
                tile = asked.iloc[i:i + ANCHOR_TILE]
                left, lists = np.stack(tile["v"].to_numpy()), []
                for j in range(0, len(mine), CANDIDATE_TILE):
                    scores = product(left, values[j:j + CANDIDATE_TILE].T)
                    others = mine.iloc[j:j + CANDIDATE_TILE]
                    for slot, allowed in choose(scores, tile, others):
                        owner, ids, top = _tile_best(scores, allowed, others["id"].to_numpy(), k)
                        lists.append((owner, slot[owner], ids, top))
                owner, slot, ids, top = (np.concatenate(x) for x in zip(*lists))
                kept = best(np.unique(np.stack([owner, slot]), axis=1, return_inverse=True)[1].ravel(), ids, top, k)
                found.append(pd.DataFrame({"row": tile["row"].to_numpy()[owner[kept]], "slot": slot[kept], "id": ids[kept], "score": top[kept]}))
        return pd.concat(found) if found else pd.DataFrame({c: pd.Series(dtype="int64") for c in ("row", "slot", "id", "score")})

    keys = ["width", "shard", "block"]
    lists = anchors.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInPandas(search, "row long, slot long, id long, score long")
    order = Window.partitionBy("row", "slot").orderBy(F.col("score").desc(), "id")
    return lists.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _same_label(scores, anchors, candidates):
    same = anchors["label"].to_numpy()[:, None] == candidates["label"].to_numpy()
    other = anchors["id"].to_numpy()[:, None] != candidates["id"].to_numpy()
    yield np.zeros(len(anchors), np.int64), same & other


def _below_positives(least: int):
    def choose(scores, anchors, candidates):
        differs = anchors["label"].to_numpy()[:, None] != candidates["label"].to_numpy()
        positives = anchors["positives"].to_numpy()
        for n in range(max(map(len, positives))):
            some = np.array([len(p) > n for p in positives])
            top = np.array([p[n] if len(p) > n else 0 for p in positives], np.int64)
            within = (100 * scores >= least * top[:, None]) & (scores <= top[:, None])
            yield top, differs & within & some[:, None]
    return choose


def hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, least: int = 80,
                   key: str = "vec_id", vector: str = "embedding", label: str = "label", scale: int = 256) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for every row of ``anchors``.

    Parts of vectors become ``floor(scale * x)``, and a score is the inner product
    of two such vectors; sums are 64-bit numbers and wrap beyond them.  An anchor's positives are
    the best ``positives`` other keys of its label.  A positive's negatives are the
    best ``negatives`` rows of other labels that score between ``least`` percent of
    the positive's score and that score.  Equal scores go to the smaller key.  An anchor without
    positives, or a positive without negatives, gives no row.

    Rows without a key, label or vector take no part, nor do vectors that are empty or hold NULL or
    non-finite parts; vectors meet only those of their own length.  Rows that repeat key, label and
    vector count once.
    """
    spark, folder = rows.sparkSession, new_workspace_path(rows.sparkSession, "negatives")
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))

    def whole(df: DataFrame, name: str) -> DataFrame:
        df = df.where(F.col(key).isNotNull() & F.col(label).isNotNull() & (F.size(vector) > 0) & ~F.exists(vector, bad))
        df = df.select(F.col(key).cast("long").alias("id"), F.xxhash64(label).alias("label"),
                       F.transform(vector, lambda x: F.floor(scale * x.cast("double"))).alias("v"))
        df.distinct().withColumn("row", F.xxhash64("id", "label", "v")).write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    asked, every = whole(anchors, "anchors"), whole(rows, "rows")
    width = every.agg(F.max(F.size("v"))).first()[0] or 1
    block_rows = max(CANDIDATE_TILE, BLOCK_NUMBERS // width)

    _meet(asked, every, _same_label, positives, block_rows).select("row", "id", "score").write.parquet(f"{folder}/positives")
    found = spark.read.parquet(f"{folder}/positives")
    windows = asked.join(found.groupBy("row").agg(F.collect_set("score").alias("positives")), "row")
    below = _meet(windows, every, _below_positives(least), negatives, block_rows)
    pairs = found.select("row", F.col("id").alias("positive_id"), F.col("score").alias("slot"))
    return (below.join(pairs, ["row", "slot"]).join(asked.select("row", F.col("id").alias("anchor_id")), "row")
            .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), F.col("slot").alias("positive_score"),
                    F.col("score").alias("negative_score")))
