"""Links between rows: comparing groups block by block, and connected components of the links found."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratiform.session import new_workspace_path


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (columns ``a``, ``b``), root being its component's smallest node.

    Alternates two rounds until nothing changes: every node's larger neighbours
    move to its smallest neighbour, then its smaller ones do.  The table never
    grows, its depth shrinks exponentially, and each round is written to the
    shared folder, so that neither lineage nor a lost executor matters.
    """
    spark = links.sparkSession
    folder, turn, before = new_workspace_path(spark, "components"), 0, None

    def stored(df: DataFrame) -> DataFrame:
        nonlocal turn
        turn += 1
        df.write.parquet(f"{folder}/{turn}")
        return spark.read.parquet(f"{folder}/{turn}")

    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = stored(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(small.union(least).distinct())
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select("b", "b").distinct())
        before = state


def in_blocks(members: DataFrame, group: str, size: str, most: int) -> DataFrame:
    """Deal every group's rows (``cid``) into pairs of blocks of about ``most`` rows, sorted for :func:`groups`.

    ``size`` is the group's number of rows.  A group of b blocks makes b(b+1)/2
    pieces of work, so a huge group spreads over many tasks.
    """
    count = F.ceil(F.col(size) / most).cast("int")
    rows = members.withColumn("mine", F.pmod(F.xxhash64("cid"), count).cast("int"))
    rows = rows.withColumn("_other", F.explode(F.sequence(F.lit(0), count - 1)))
    rows = rows.withColumn("one", F.least("mine", "_other")).withColumn("two", F.greatest("mine", "_other"))
    keys = [group, "one", "two"]
    return rows.drop("_other", size).repartition(*keys).sortWithinPartitions(*keys, "mine", "cid")


def groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Rows with equal ``keys`` as one table each, from batches that are sorted by them."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([batch.column(k).to_numpy() for k in keys])
        cuts = [0, *(np.flatnonzero((values[:, 1:] != values[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            now = tuple(values[:, start].tolist())
            if held and now != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            last = now
    if held:
        yield pa.Table.from_batches(held)


def linked(close: np.ndarray, cids: np.ndarray, weights: np.ndarray) -> pa.RecordBatch | None:
    """``cid, other, n`` from a symmetric table of links: each row's weighted links and one member it is connected to."""
    np.fill_diagonal(close, False)
    seen = np.flatnonzero(close.any(axis=1))
    if not len(seen):
        return None
    close, root = close[np.ix_(seen, seen)], np.arange(len(seen))
    while True:
        new = np.minimum(root, np.where(close, root, len(root)).min(axis=1))
        new = new[new]
        if (new == root).all():
            break
        root = new
    counts = close.astype(np.float64) @ weights[seen]
    return pa.RecordBatch.from_arrays([pa.array(cids[seen]), pa.array(cids[seen][root]), pa.array(counts.astype(np.int64))],
                                      ["cid", "other", "n"])


def attach_links(rows: DataFrame, classes: DataFrame, links: DataFrame) -> DataFrame:
    """``key, same, n_links, component_id, kept`` for every row.

    ``rows`` has ``key`` and ``same``; ``classes`` one row per distinct ``same``
    with ``cid``, smallest key ``id`` and ``weight`` (its number of rows);
    ``links`` what :func:`linked` found between classes.  Rows of one class link
    with each other too.  A row that is in no class links with nothing.  NULL
    keys are never a component's name unless it has no other.
    """
    roots = components(links.select(F.col("cid").alias("a"), F.col("other").alias("b"))).withColumnRenamed("node", "cid")
    counts = links.groupBy("cid").agg(F.sum("n").alias("_n"))
    known = classes.join(counts, "cid", "left").join(roots, "cid", "left").withColumn("root", F.coalesce("root", "cid"))
    names = known.groupBy("root").agg(F.min("id").alias("component_id"))
    known = known.join(names, "root").select(F.col("same").alias("_same"), "component_id",
                                             (F.coalesce("_n", F.lit(0)) + F.col("weight") - 1).alias("n_links"))
    out = rows.join(known, F.col("same") == F.col("_same"), "left")
    root = F.coalesce("component_id", "key")
    return out.select("key", "same", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), root.alias("component_id"),
                      F.col("key").eqNullSafe(root).alias("kept"))
