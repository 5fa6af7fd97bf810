"""Join documents whose word n-gram sets are similar (Jaccard), with MinHash banding.

Each document gets ``bands x rows`` minimum hashes of its n-grams.  Two documents that
agree on all rows of a band are compared on their full n-gram sets.  Band and row
counts follow from the wanted recall.  Only band hashes are shuffled first;
text moves for documents that share a band with another text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratiform.llm.components import attach_links, components, groups, in_blocks, linked
from stratiform.llm.text import gram_hashes, mix, run_hashes, slices, utf8, word_bounds
from stratiform.session import new_workspace_path

BLOCK = 768


def banding(similarity: float, recall: float, hashes: int = 160) -> tuple[int, int]:
    """(bands, rows): the most selective rows with which at most ``hashes`` hashes reach ``recall`` at ``similarity``."""
    best = (hashes, 1)
    for rows in range(1, hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log1p(-similarity**rows)) if similarity < 1 else 1
        if bands * rows <= hashes:
            best = (bands, rows)
    return best


def gram_sets(data: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(grams, first): n-gram hashes of every row, repeats included; a shorter text is one gram, one without words none."""
    starts, ends, first = word_bounds(data, offsets)
    words = run_hashes(data, starts, ends)
    sizes = np.diff(first)
    counts = np.where(sizes >= n, sizes - n + 1, np.minimum(sizes, 1))
    begin = np.concatenate([[0], np.cumsum(counts)])
    padded = np.concatenate([words, np.zeros(n, np.uint64)])
    grams = gram_hashes(padded, n)
    out = grams[np.repeat(first[:-1] - begin[:-1], counts) + np.arange(begin[-1])]
    for row in np.flatnonzero((sizes > 0) & (sizes < n)):
        out[begin[row]] = gram_hashes(words[first[row]:first[row + 1]], int(sizes[row]))[0] ^ np.uint64(sizes[row])
    return out, begin


def band_hashes(data: np.ndarray, offsets: np.ndarray, n: int, bands: int, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """(full, hashes): the rows that have words, and their band hashes."""
    random = np.random.default_rng(5)
    factors = random.integers(0, 2**31, bands * rows).astype(np.uint32) * np.uint32(2) + np.uint32(1)
    terms = random.integers(0, 2**32, bands * rows).astype(np.uint32)
    fulls, found = [np.zeros(0, np.int64)], [np.zeros((0, bands), np.uint64)]
    for i, j in slices(offsets):
        grams, first = gram_sets(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i], n)
        full = np.flatnonzero(np.diff(first))
        if not len(full):
            continue
        short = (grams >> np.uint64(32)).astype(np.uint32)
        heads, out = first[full], np.zeros((len(full), bands), np.uint64)
        for k, (factor, term) in enumerate(zip(factors, terms)):
            low = np.minimum.reduceat(short * factor + term, heads)
            out[:, k // rows] = mix(out[:, k // rows] ^ low) + np.uint64(k // rows)
        fulls.append(full + i)
        found.append(out)
    return np.concatenate(fulls), np.concatenate(found)


def _overlaps(grams: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(common, sizes): common distinct n-grams of every two rows, and each row's number of distinct ones."""
    rows = len(first) - 1
    row = np.repeat(np.arange(rows), np.diff(first))
    order = np.lexsort((row, grams))
    grams, row = grams[order], row[order]
    new = np.append(True, (grams[1:] != grams[:-1]) | (row[1:] != row[:-1]))
    grams, row = grams[new], row[new]
    sizes = np.bincount(row, minlength=rows)
    number = np.cumsum(np.append(True, grams[1:] != grams[:-1])) - 1
    many = np.bincount(number)[number] > 1
    row, number = row[many], number[many]
    number = np.cumsum(np.append(True, number[1:] != number[:-1])) - 1 if len(number) else number
    common = np.zeros((rows, rows), np.float32)
    step = max(1, (1 << 22) // rows)
    for low in range(0, int(number[-1]) + 1 if len(number) else 0, step):
        a, b = np.searchsorted(number, [low, low + step])
        table = np.zeros((rows, step), np.float32)
        table[row[a:b], number[a:b] - low] = 1
        common += table @ table.T
    return common, sizes


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", n: int = 5, least: float = 0.8,
                      recall: float = 0.999) -> DataFrame:
    """Per row ``key``, ``n_links`` (other rows with Jaccard similarity >= ``least``), ``component_id`` and ``kept``.

    ``component_id`` is the smallest key that links reach, and ``kept`` marks the
    row that has it; ``digest`` is the text's MD5.  Words are cut at ASCII blanks.  A text shorter than ``n``
    words is one n-gram.  NULL texts and texts without words link with nothing.
    """
    spark, folder = docs.sparkSession, new_workspace_path(docs.sparkSession, "ngrams")
    bands, rows = banding(least, recall)
    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            full, found = band_hashes(*utf8(batch.column("text")), n, bands, rows)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(full) + 1) * bands, pa.int32()), pa.array(found.ravel().view(np.int64)))
            part = batch.take(pa.array(full))
            yield pa.RecordBatch.from_arrays([part.column("key"), part.column("same"), lists], ["key", "same", "bands"])

    same = F.unhex(F.md5("text"))
    kind = source.schema["key"].dataType.simpleString()
    (source.withColumn("same", same).mapInArrow(sign, f"key {kind}, same binary, bands array<long>").write.parquet(f"{folder}/signed"))
    signed = spark.read.parquet(f"{folder}/signed")
    (signed.groupBy("same").agg(F.min("key").alias("id"), F.count(F.lit(1)).alias("weight"), F.first("bands").alias("bands"))
     .withColumn("cid", F.monotonically_increasing_id()).write.parquet(f"{folder}/classes"))
    classes = spark.read.parquet(f"{folder}/classes")

    # Texts that share a band, directly or through others, form a cluster to compare.
    banded = classes.select("cid", F.explode("bands").alias("band"))
    lead = banded.groupBy("band").agg(F.min("cid").alias("lead"), F.count(F.lit(1)).alias("n")).where("n > 1")
    near = banded.join(lead, "band").select(F.col("cid").alias("a"), F.col("lead").alias("b")).distinct()
    clusters = components(near).withColumnRenamed("node", "cid")
    sizes = clusters.groupBy("root").agg(F.count(F.lit(1)).alias("size"))
    members = classes.select("cid", "same", "id", "weight").join(clusters.join(sizes, "root"), "cid")
    texts = source.withColumn("same", same).join(members, "same").where(F.col("key").eqNullSafe(F.col("id")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups(batches, ["root", "one", "two"]):
            cids = table["cid"].to_numpy()
            once = np.flatnonzero(np.append(True, cids[1:] != cids[:-1]))  # rows can repeat exactly
            table, cids = table.take(pa.array(once)), cids[once]
            data, offsets = utf8(table["text"])
            common, sizes = _overlaps(*gram_sets(data, offsets, n))
            close = common >= least * (sizes[:, None] + sizes - common) - 1e-3
            mine = table["mine"].to_numpy()
            if table["one"][0] != table["two"][0]:
                close &= mine[:, None] != mine
            links = linked(close, cids, table["weight"].to_numpy())
            if links:
                yield links

    work = in_blocks(texts.select("root", "size", "cid", "weight", "text"), "root", "size", BLOCK)
    work.mapInArrow(compare, "cid long, other long, n long").write.parquet(f"{folder}/links")
    rows_ = source.select("key", same.alias("same"))
    found = attach_links(rows_, classes, spark.read.parquet(f"{folder}/links"))
    return found.withColumnRenamed("same", "digest").withColumnRenamed("key", key)


def without_similar(docs: DataFrame, key: str = "doc_id", text: str = "text", **rules) -> DataFrame:
    """``docs`` with one document of each group of similar ones: that with the smallest key (``rules`` as above)."""
    stay = similar_documents(docs, key, text, **rules).where("kept").select(F.col(key).alias("_k"), F.col("digest").alias("_d")).distinct()
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(key).alias("_key"), F.coalesce(F.unhex(F.md5(text)), F.lit(b"")).alias("_digest"))
    stay = stay.withColumn("_d", F.coalesce("_d", F.lit(b"")))
    left = rows.join(stay, F.col("_key").eqNullSafe(F.col("_k")) & (F.col("_digest") == F.col("_d")), "left_semi")
    first = Window.partitionBy("_key", "_digest").orderBy("_key")  # one of rows that repeat exactly
    return left.withColumn("_n", F.row_number().over(first)).where("_n = 1").select("row.*")
