"""Predicates and SQL over a named DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def filter_range(df: DataFrame, col: str, lo, hi) -> DataFrame:
    """Half-open range ``lo <= col < hi``."""
    return df.where((F.col(col) >= F.lit(lo)) & (F.col(col) < F.lit(hi)))


def filter_in(df: DataFrame, col: str, values) -> DataFrame:
    """Rows whose ``col`` equals one of ``values``; NULL matches nothing."""
    wanted = [v for v in values if v is not None]
    return df.where(F.col(col).isin(wanted)) if wanted else df.limit(0)


def sql_transform(spark: SparkSession, df: DataFrame, view: str, query: str | None, args: dict | None = None) -> DataFrame:
    """Run ``query`` with ``df`` visible as temp view ``view``; ``None`` returns ``df`` unchanged."""
    if not query:
        return df
    df.createOrReplaceTempView(view)
    return spark.sql(query, args or {})
