"""Global ordering and slices in a total order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sort(df: DataFrame, cols) -> DataFrame:
    """Global sort (range partitioned, so it stays parallel)."""
    return df.orderBy(*cols)


def row_slice(df: DataFrame, order_by, offset: int, n: int) -> DataFrame:
    """Skip ``offset`` rows of a total order and take ``n``.

    Rows are numbered by the distributed gap-free numbering and filtered on
    their position, so a large slice is never gathered into one partition.
    """
    from stratiform.operators.windows import dense_key

    numbered = dense_key(df, list(order_by), 0, "_pos")
    return numbered.where((F.col("_pos") >= F.lit(offset)) & (F.col("_pos") < F.lit(offset + n))).drop("_pos")


def asc_nulls_first(cols) -> list:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in cols]
