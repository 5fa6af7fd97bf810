"""Mix the sources of a corpus to target weights.

Every source gets a budget of words.  It is filled with complete passes over
the source first.  The rest is a weighted sample without replacement
(Efraimidis and Spirakis): each document draws an exponential key, divided by
its quality weight, and documents join in key order until their summed sizes
reach the budget.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratiform.operators.windows import dense_key
from stratiform.session import new_workspace_path

BLANKS = " \t\n\x0b\f\r"
BUCKETS = 4096
LEAST_WEIGHT = 0.01
PLAN_BYTES = 32 << 20  # a larger plan isn't broadcast


def word_count(text: str):
    """Number of runs of characters other than ASCII blanks (NULL: 0)."""
    trimmed = F.btrim(F.col(text), F.lit(BLANKS))
    return F.when(F.length(trimmed) > 0, F.size(F.split(trimmed, f"[{BLANKS}]+"))).otherwise(0).cast("long")


def measure(docs: DataFrame, key: str = "doc_id", text: str = "text", weight: str | None = None, seed: int = 7) -> list:
    """The columns that mixing adds to documents: size in words, and the sampling key (smaller joins earlier).

    ``weight`` names a column with quality weights: a document of twice the weight
    tends to join twice as early.  Weights count to three digits, so that a score computed
    again gives the same key, and are at least ``LEAST_WEIGHT``; NULL and NaN weigh 1, as does every document without such a column.
    """
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key), F.col(text)), 11)
    known = F.lit(1.0) if weight is None else F.coalesce(F.nanvl(F.col(weight).cast("double"), F.lit(1.0)), F.lit(1.0))
    return [word_count(text).alias("size"),
            (-F.log((draw + 0.5) / 2.0**53) / F.greatest(F.round(known, 3), F.lit(LEAST_WEIGHT))).alias("order")]


def source_targets(sizes: DataFrame, weights: tuple = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Add ``target`` to one row per source (``source``, ``source_size``).

    Sources in code-point order, NULL last, weigh ``weights`` in turn and divide
    ``share`` times all words.  No target exceeds ``most`` times its source;
    what that leaves over is divided again by weight among the others.  Only
    sums reach the driver.
    """
    placed = dense_key(sizes, [F.col("source").asc_nulls_last()], name="_place")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("_place") % len(weights) + 1).cast("int"))
    placed = placed.withColumn("_weight", weight).withColumn("_most", most * F.col("source_size"))
    budget = share * (placed.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, -1
    while True:
        over = F.col("_most") <= F.lit(level) * F.col("_weight")
        row = placed.agg(F.count_if(over), F.sum(F.when(over, F.col("_most"))), F.sum(F.when(~over, F.col("_weight")))).first()
        if row[0] == full or not row[2]:
            break
        full, level = row[0], (budget - (row[1] or 0.0)) / row[2]
    return placed.withColumn("target", F.least("_most", F.lit(level) * F.col("_weight"))).drop("_place", "_weight", "_most")


def mix_sources(measured: DataFrame, rows: DataFrame | None = None, **rules) -> DataFrame:
    """Add ``source_size``, ``target``, ``taken`` and ``passes`` to rows with ``source``, ``size`` and ``order``.

    The plan comes from ``measured`` and is applied to ``rows``, which are the
    same documents with more columns, or else ``measured`` itself.

    ``taken`` counts the words that the mix takes of a document: its size times
    the passes that include it.  The sampled rest of a source ends with the
    document that brings it nearest to its target.  Rows with the same key (exact
    repeats) are taken together.  Sampling keys are first summed in
    buckets, so that only the bucket in which a source's budget ends is sorted.
    ``rules`` are those of :func:`source_targets`.
    """
    bucket = ((1 - F.exp(-F.col("order"))) * BUCKETS).cast("int")
    rows = (measured if rows is None else rows).withColumn("_bucket", bucket)
    measured = measured.withColumn("_bucket", bucket)
    sums = measured.groupBy("source", "_bucket").agg(F.sum("size").alias("_sum"))
    plan = source_targets(sums.groupBy("source").agg(F.sum("_sum").alias("source_size")), **rules)
    plan = plan.withColumn("_passes", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
    plan = plan.withColumn("_rest", F.col("target") - F.col("_passes") * F.col("source_size"))

    before = Window.partitionBy("source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = sums.withColumn("_end", F.sum("_sum").over(before))
    ends = (filled.join(plan.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s")))
            .where("_end - _sum < _rest and _rest <= _end").select("source", "_bucket", (F.col("_end") - F.col("_sum")).alias("_start"), "_rest"))
    last = (measured.alias("m").join(ends.alias("e"), F.expr("m.source <=> e.source and m._bucket = e._bucket"))
            .groupBy("m.source", "m._bucket", "order", "_start", "_rest").agg(F.sum("size").alias("_size")))
    upto = Window.partitionBy("source").orderBy("order").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = last.withColumn("_to", F.col("_start") + F.sum("_size").over(upto))
    joins = (F.col("_to") <= F.col("_rest")) | (F.col("_to") - F.col("_rest") < F.col("_rest") - (F.col("_to") - F.col("_size")))
    cut = last.groupBy("source").agg(F.min("_bucket").alias("_cut"), F.max(F.when(joins, F.col("order"))).alias("_key"))
    plan = plan.alias("p").join(cut.alias("c"), F.expr("p.source <=> c.source"), "left").select("p.*", "_cut", "_key")
    extra = (F.col("_bucket") < F.col("_cut")) | ((F.col("_bucket") == F.col("_cut")) & (F.col("order") <= F.col("_key")))
    passes = F.col("_passes") + F.when(extra, 1).otherwise(0)
    path = new_workspace_path(rows.sparkSession, "mix-plan")
    plan.write.parquet(path)
    plan = rows.sparkSession.read.parquet(path)
    plan_bytes = plan.agg(F.sum(F.coalesce(F.octet_length("source"), F.lit(0)) + 128)).first()[0] or 0
    plan = F.broadcast(plan) if plan_bytes <= PLAN_BYTES else plan
    joined = rows.alias("m").join(plan.alias("p"), F.expr("m.source <=> p.source"))
    return joined.select(*[f"m.{c}" for c in rows.columns if c != "_bucket"], "source_size", "target",
                         (F.col("size") * passes).cast("long").alias("taken"), passes.cast("int").alias("passes"))


def measured_table(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text",
                   weight: str | None = None) -> DataFrame:
    """``key``, ``source``, size and sampling key of every document, written once to the shared folder."""
    path = new_workspace_path(docs.sparkSession, "measured")
    docs.select(F.col(key).alias("doc_id"), F.col(source).alias("source"), *measure(docs, key, text, weight)).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def mixed_documents(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text",
                    weight: str | None = None, **rules) -> DataFrame:
    """The mix itself: every document as often as the mix takes it, with the columns of ``docs``.

    Documents with a NULL source form a source of their own.  Those without words (NULL, empty or blank)
    have size 0 and come and go with their neighbours in the sampling order.  Rows that repeat key and text are taken together.
    """
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(source).alias("source"), *measure(docs, key, text, weight))
    mixed = mix_sources(measured_table(docs, key, source, text, weight), rows, **rules).where("passes > 0")
    return mixed.select("row", F.explode(F.sequence(F.lit(1), "passes"))).select("row.*")
