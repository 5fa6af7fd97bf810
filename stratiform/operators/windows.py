"""Ranking and numbering operators.

None of them sends a whole group, let alone the whole table, to one task:
exact repeats are collapsed before any window, per-group minima use partial
aggregation, and global numbering uses range partitioning plus per-partition
offsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratiform.session import new_workspace_path


def _ordered(cols) -> list:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in cols]


def _pinned(ranged: DataFrame) -> DataFrame:
    """Write range-partitioned rows once, so that every later use sees the same partition numbers."""
    path = new_workspace_path(ranged.sparkSession, "pieces")
    ranged.write.parquet(path)
    return ranged.sparkSession.read.parquet(path)


def weight_before(df: DataFrame, keys: list[str], order_by: list, weight: str, name: str = "_before") -> DataFrame:
    """Add ``name`` = sum of ``weight`` over the rows of the same key that come earlier in ``order_by``.

    ``order_by`` must order a key's rows totally.  Rows are range partitioned
    on (keys, order), so a key with very many rows spans several partitions
    instead of one task.  Each (partition, key) piece is summed on its own,
    and a piece's offset is the weight of the same key in earlier partitions,
    taken from a table with one row per piece.  NULL keys group together.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = _ordered(order_by)
    # The key travels as one struct: struct equality treats NULL fields as equal,
    # so NULL keys group and join together with plain equi-joins.
    ranged = (df.repartitionByRange(n, *_ordered(keys), *order)
              .withColumn("_pid", F.spark_partition_id()).withColumn("_k", F.struct(*keys)))
    ranged = _pinned(ranged)
    piece = Window.partitionBy("_pid", "_k").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.coalesce(F.sum(weight).over(piece), F.lit(0)))
    # One total per piece and key.
    totals = local.groupBy("_pid", "_k").agg(F.sum(weight).alias("_t"))
    earlier = Window.partitionBy("_k").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", "_k", F.coalesce(F.sum("_t").over(earlier), F.lit(0)).alias("_offset"))
    joined = local.join(offsets, ["_pid", "_k"], "inner")
    return joined.select(*df.columns, (F.col("_offset") + F.col("_local")).alias(name))


def ordered_context(df: DataFrame, keys: list[str], order_by: list, previous: list[str] = (),
                    following: list[str] = (), position: str | None = None) -> DataFrame:
    """Per row, values of the previous and next row of the same key in ``order_by`` and its position.

    Adds ``prev_<c>`` for ``c`` in ``previous``, ``next_<c>`` for ``c`` in
    ``following`` and, with ``position``, the 1-based position within the key.
    ``order_by`` must order a key's rows totally.  Like :func:`weight_before`
    it never puts one key in one task: rows are range partitioned on (keys,
    order); neighbours inside a partition come from a window over the
    (partition, key) piece, and a piece's first and last rows take their
    outside neighbour from a table of piece edges (one row per piece).
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = _ordered(order_by)
    ranged = (df.repartitionByRange(n, *_ordered(keys), *order)
              .withColumn("_pid", F.spark_partition_id()).withColumn("_k", F.struct(*keys)))
    ranged = _pinned(ranged)
    piece = Window.partitionBy("_pid", "_k").orderBy(*order)
    whole = Window.partitionBy("_pid", "_k")
    local = ranged.select("*", F.row_number().over(piece).alias("_rn"), F.count(F.lit(1)).over(whole).alias("_cnt"),
                          *[F.lag(c).over(piece).alias(f"_lp_{c}") for c in previous],
                          *[F.lead(c).over(piece).alias(f"_ln_{c}") for c in following])
    # One row per piece: its size and its first and last rows' values.
    aggs = [F.first("_cnt").alias("_size")]
    if previous:
        last_row = F.when(F.col("_rn") == F.col("_cnt"), F.struct(*previous))
        aggs.append(F.first(last_row, ignorenulls=True).alias("_last"))
    if following:
        first_row = F.when(F.col("_rn") == 1, F.struct(*following))
        aggs.append(F.first(first_row, ignorenulls=True).alias("_first"))
    edges = local.groupBy("_pid", "_k").agg(*aggs)
    around = Window.partitionBy("_k").orderBy("_pid")
    edge_cols = [F.coalesce(F.sum("_size").over(around.rowsBetween(Window.unboundedPreceding, -1)),
                            F.lit(0)).alias("_earlier")]
    if previous:
        edge_cols.append(F.lag("_last").over(around).alias("_prev_piece"))
    if following:
        edge_cols.append(F.lead("_first").over(around).alias("_next_piece"))
    context = edges.select("_pid", "_k", *edge_cols)
    joined = local.join(context, ["_pid", "_k"], "inner")
    out = [*df.columns]
    out += [F.when(F.col("_rn") == 1, F.col(f"_prev_piece.{c}")).otherwise(F.col(f"_lp_{c}")).alias(f"prev_{c}")
            for c in previous]
    out += [F.when(F.col("_rn") == F.col("_cnt"), F.col(f"_next_piece.{c}")).otherwise(F.col(f"_ln_{c}"))
            .alias(f"next_{c}") for c in following]
    if position:
        out.append((F.col("_earlier") + F.col("_rn")).alias(position))
    return joined.select(*out)


def duplicate_rows(df: DataFrame, keys: list[str], order_by: list[str], name: str = "dup") -> DataFrame:
    """The surplus rows of each key: every row in position 2 or later, with ``name`` = its position.

    Rows are ordered within their key by ``order_by`` (then the remaining
    columns, ascending, NULL first), so the result is the same on every run.
    Exact repeats are counted first (partial aggregation), so copies never
    reach a window; positions come from :func:`weight_before`, which never
    puts one key in one task, and are expanded back to one output row per
    surplus row.  Nothing is removed.
    """
    cols = df.columns
    rest = [c for c in cols if c not in keys and c not in order_by]
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_m"))
    placed = weight_before(counted.select(*cols, "_m"), keys, order_by + rest, "_m")
    surplus = placed.where(F.col("_before") + F.col("_m") >= 2)
    pos = F.explode(F.sequence(F.greatest(F.col("_before") + 1, F.lit(2)), F.col("_before") + F.col("_m")))
    return surplus.select(*cols, pos.alias("_pos")).select(*cols, F.col("_pos").cast(T.IntegerType()).alias(name))


# Most groups whose minima are sent to every task instead of shuffling the rows to them.
MINIMA_BROADCAST_ROWS = 200_000


def has_at_most(df: DataFrame, max_rows: int = MINIMA_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (the count stops after ``max_rows + 1``)."""
    return df.limit(max_rows + 1).count() <= max_rows


def lowest_per_group(df: DataFrame, group: str, value: str, floor, cols: list[str], rank_name: str = "Rank",
                     order_desc: bool = True, group_domain: DataFrame | None = None) -> DataFrame:
    """Per ``group``, every row whose ``value`` is the group's smallest value above ``floor``.

    Equivalent to ranking by ``value`` ascending and keeping rank 1 (ties and
    repeats all kept), but computed as a partially aggregated minimum joined
    back on (group, value), so a crowded group is never one task.  The minima
    hold one row per group; when a capped count proves them small they are
    broadcast and the rows are never shuffled, otherwise both sides are
    shuffled on (group, value).  ``group_domain``, a cheaper DataFrame with at
    least as many rows as there are groups (for example the distinct groups of
    a raw table that ``df`` was aggregated from), can carry that proof instead
    of the minima themselves.
    """
    kept = df.where(F.col(value) > F.lit(floor))
    lows = kept.groupBy(group).agg(F.min(value).alias("_low")).withColumnRenamed(group, "_grp")
    if has_at_most(lows if group_domain is None else group_domain):
        lows = F.broadcast(lows)
    joined = kept.join(lows, (kept[group] == lows["_grp"]) & (kept[value] == lows["_low"]), "inner")
    out = joined.select(*[kept[c] for c in cols], F.lit(1).cast(T.IntegerType()).alias(rank_name))
    return out.orderBy(F.col(value).desc()) if order_desc else out


def dense_key(df: DataFrame, order_by: list, start: int = 0, name: str = "row_key") -> DataFrame:
    """Number rows ``start, start+1, ...`` without gaps in the order ``order_by`` (which must be total).

    The table is range partitioned and sorted (a parallel global sort) and each
    row gets its position inside its partition.  That result is written once
    to the shared checkpoint folder, which pins every row's place and cuts the
    lineage.  Per-partition row counts, one number per partition, then give
    each partition its offset, applied as a literal lookup with no further
    shuffle.  The result does not depend on how the input was split.
    """
    spark = df.sparkSession
    path = new_workspace_path(spark, "numbered")
    mid = F.monotonically_increasing_id()
    pid = F.shiftright(mid, 33)
    (df.orderBy(*_ordered(order_by))
     .select(*df.columns, pid.alias("_pid"), (mid - F.shiftleft(pid, 33)).alias("_local"))
     .write.parquet(path))
    placed = spark.read.parquet(path)
    sizes = dict(placed.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, total = [], 0
    for p in range(max(sizes, default=-1) + 1):
        offsets.append(total)
        total += sizes.get(p, 0)
    table = F.array(*[F.lit(o) for o in offsets]) if offsets else F.array(F.lit(0))
    key = F.lit(int(start)) + F.element_at(table, (F.col("_pid") + 1).cast(T.IntegerType())) + F.col("_local")
    return placed.select(*df.columns, key.cast(T.LongType()).alias(name))
