"""Near-duplicate vectors by cross-polytope hashing.

A vector is rotated by random signs and fast Hadamard transforms.  Its hash is the
signed axis nearest to it.  Two hashes make a bucket, and a vector also looks into the
buckets that it missed most narrowly.  Vectors that meet in a bucket are compared
exactly.  Equal vectors are first collapsed into one with a weight.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratiform.llm.components import attach_links, groups, in_blocks, linked
from stratiform.session import new_workspace_path

TABLES = 10
PROBES = 4
BLOCK = 1024


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of every row; the width is a power of two."""
    step, width = 1, x.shape[1]
    while step < width:
        pairs = x.reshape(len(x), -1, 2, step)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), width)
        step *= 2
    return x / width ** 0.5


def buckets(x: np.ndarray, tables: int = TABLES, probes: int = PROBES) -> np.ndarray:
    """Bucket numbers, rows x tables x probes; the first probe is the bucket that a vector is kept in."""
    width = 1 << max(1, int(np.ceil(np.log2(max(x.shape[1], 2)))))
    x = np.pad(x, ((0, 0), (0, width - x.shape[1])))
    signs = np.where(np.random.default_rng(11).integers(0, 2, (tables, 2, 3, width)), 1.0, -1.0)
    out = np.zeros((len(x), tables, probes), np.int64)
    rows = np.arange(len(x))
    for t in range(tables):
        best = []
        for half in range(2):
            turned = x
            for flip in signs[t, half]:
                turned = hadamard(turned * flip)
            size = np.abs(turned)
            first = size.argmax(axis=1)
            top = size[rows, first]
            size[rows, first] = -1
            second = size.argmax(axis=1)
            axis = [2 * a + (turned[rows, a] > 0) for a in (first, second)]
            best.append((axis, top - size[rows, second]))
        (a, lose_a), (b, lose_b) = best
        code = lambda i, j: (t * 2 * width + a[i]) * 2 * width + b[j]
        nearer = lose_a < lose_b
        ordered = [code(0, 0), np.where(nearer, code(1, 0), code(0, 1)), np.where(nearer, code(0, 1), code(1, 0)), code(1, 1)]
        out[:, t] = np.stack(ordered[:probes], axis=1)
    return out


def _first_meeting(homes: np.ndarray, visits: np.ndarray, here: int) -> np.ndarray:
    """Pairs whose smallest common bucket is ``here``, so that a pair found in several buckets counts once."""
    n, none = len(homes), np.iinfo(np.int64).max
    first = np.full((n, n), none)
    for table in range(homes.shape[1]):
        home = homes[:, table]
        for probe in range(visits.shape[2]):
            meet = np.where(visits[:, table, probe, None] == home, home, none)
            np.minimum(first, meet, out=first)
    return np.minimum(first, first.T) == here


def near_duplicates(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", least: float = 0.95) -> DataFrame:
    """Per row ``key``, ``n_links`` (other rows with cosine >= ``least``), ``component_id`` and ``kept``.

    ``component_id`` is the smallest key that links reach, and ``kept`` marks the
    row that has it.  Cosines are computed in double precision.  Vectors that
    are NULL, zero or hold NULL or non-finite parts link with nothing, nor do
    vectors of different lengths.  Rows that repeat a key count as rows of their
    own.  A full bucket is compared in blocks, one piece of work per pair of blocks.
    """
    spark, folder = vectors.sparkSession, new_workspace_path(vectors.sparkSession, "vectors")
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    same = F.when(~F.exists(vector, bad) & F.exists(vector, lambda x: x != 0), F.col(vector))
    rows = vectors.select(F.col(key).alias("key"), same.alias("same"))
    (rows.where("same is not null").groupBy("same").agg(F.min("key").alias("id"), F.count(F.lit(1)).alias("weight"))
     .withColumn("cid", F.monotonically_increasing_id()).write.parquet(f"{folder}/classes"))
    classes = spark.read.parquet(f"{folder}/classes")

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("same")
            widths = np.diff(lists.offsets.to_numpy())
            for width in np.unique(widths):
                at = np.flatnonzero(widths == width)
                part = batch.take(pa.array(at))
                found = buckets(_unit(part.column("same")))
                for probe in range(found.shape[1] * found.shape[2]):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(at), width, np.int32)), pa.array(found.reshape(len(at), -1)[:, probe]),
                         pa.array(np.full(len(at), probe % found.shape[2] == 0)), part.column("cid")], ["width", "bucket", "home", "cid"])

    (classes.select("cid", "same").mapInArrow(spread, "width int, bucket long, home boolean, cid long")
     .write.parquet(f"{folder}/places"))
    places = spark.read.parquet(f"{folder}/places")
    shared = places.groupBy("width", "bucket").agg(F.count(F.lit(1)).alias("size"), F.count_if("home").alias("homes")).where("size > 1 and homes > 0")
    members = (places.join(shared.drop("homes"), ["width", "bucket"]).select("width", "bucket", "size", "cid")
               .join(classes.select("cid", "weight", "same"), "cid").withColumn("group", F.col("bucket") * 65536 + F.col("width")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups(batches, ["group", "one", "two"]):
            x = _unit(table["same"].combine_chunks())
            unit = x / np.linalg.norm(x, axis=1, keepdims=True)
            close = unit @ unit.T >= least
            mine = table["mine"].to_numpy()
            if table["one"][0] != table["two"][0]:
                close &= mine[:, None] != mine
            np.fill_diagonal(close, False)
            at = np.flatnonzero(close.any(axis=1))
            if len(at):
                found = buckets(x[at])
                close = close[np.ix_(at, at)] & _first_meeting(found[:, :, 0], found, table["bucket"][0].as_py())
                links = linked(close, table["cid"].to_numpy()[at], table["weight"].to_numpy()[at])
                if links:
                    yield links

    work = in_blocks(members.drop("width"), "group", "size", BLOCK)
    work.mapInArrow(compare, "cid long, other long, n long").write.parquet(f"{folder}/links")
    return attach_links(rows, classes, spark.read.parquet(f"{folder}/links")).drop("same").withColumnRenamed("key", key)


def _unit(lists: pa.Array) -> np.ndarray:
    """Vectors of one length as rows, scaled so that their squares neither vanish nor overflow."""
    x = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)
    return x / np.abs(x).max(axis=1, keepdims=True)
