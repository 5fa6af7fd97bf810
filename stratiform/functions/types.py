"""Conforming columns to a target table's declared types."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def conform_types(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns by name, cast to its types (double to float, 16 to 64 bits, ...)."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def widen_shorts(df: DataFrame) -> DataFrame:
    """Widen every 16-bit integer column to 64 bits, as a warehouse INT64 column stores it."""
    return df.select([F.col(f.name).cast(T.LongType()).alias(f.name) if isinstance(f.dataType, T.ShortType)
                      else F.col(f.name) for f in df.schema.fields])
