"""Aggregations: marks, counts, per-group statistics and duplicate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def max_key(df: DataFrame, key: str, default=None):
    """The largest ``key`` of ``df``, or ``default`` for an empty table (one value to the driver)."""
    value = df.agg(F.max(key).alias("hi")).first()["hi"]
    return default if value is None else value


def row_count(df: DataFrame, name: str | None = None) -> DataFrame:
    """One row with the table's row count (and its name when given)."""
    out = df.agg(F.count(F.lit(1)).alias("rows"))
    return out.select(F.lit(name).alias("table_name"), "rows") if name else out


def group_avg(df: DataFrame, keys: list[str], value: str, alias: str = "average", as_float: bool = False) -> DataFrame:
    agg = F.avg(value)
    return df.groupBy(*keys).agg((agg.cast(T.FloatType()) if as_float else agg).alias(alias))


def group_max(df: DataFrame, keys: list[str], value: str, alias: str = "highest") -> DataFrame:
    return df.groupBy(*keys).agg(F.max(value).alias(alias))


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values held by more than one row, with ``count`` = their number of rows."""
    return df.groupBy(*keys).count().where(F.col("count") > 1)


def approx_distinct_keys(df: DataFrame, keys: list[str], rsd: float = 0.01) -> DataFrame:
    """Exact row count and HyperLogLog estimate of distinct key values.

    Each key value is reduced to one 64-bit hash of its parts and their NULL
    flags, so a value with a NULL part is a value of its own and NULL equals
    NULL.  Sketches merge map-side, so no key is shuffled.
    """
    key_hash = F.xxhash64(*keys, *[F.col(k).isNull() for k in keys])
    return df.agg(F.count(F.lit(1)).alias("rows"),
                  F.approx_count_distinct(key_hash, rsd).cast(T.DoubleType()).alias("distinct_keys"))


def approx_percentiles(df: DataFrame, keys: list[str], value: str, quantiles: dict[str, float],
                       accuracy: int = 20000) -> DataFrame:
    """Approximate percentiles of ``value`` per group (mergeable quantile sketches)."""
    names = list(quantiles)
    pct = F.percentile_approx(value, [quantiles[n] for n in names], accuracy)
    return df.groupBy(*keys).agg(pct.alias("_p")).select(
        *keys, *[F.col("_p")[i].cast(T.DoubleType()).alias(n) for i, n in enumerate(names)])
