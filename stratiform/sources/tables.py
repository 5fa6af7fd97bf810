"""Reading tables by name from a folder of Parquet files, a catalog or a connector."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def source_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def source_tables(spark: SparkSession, source_dir: str, names: Iterable[str]) -> dict[str, DataFrame]:
    return {n: source_table(spark, source_dir, n) for n in names}


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """Read a table registered in the session catalog (local or federated)."""
    return spark.read.table(name)


def warehouse_scan(spark: SparkSession, fmt: str, options: dict) -> DataFrame:
    """Read a warehouse table through whatever connector ``fmt`` names."""
    return spark.read.format(fmt).options(**options).load()


def inline_rows(spark: SparkSession, rows: list, schema: T.StructType) -> DataFrame:
    """Typed literal rows, used to seed state tables."""
    return spark.createDataFrame(rows, schema)


def csv_scan(spark: SparkSession, path: str, schema: T.StructType, null_value: str = "NA") -> DataFrame:
    """Read headerless CSV under the given column names and types; ``null_value`` reads as NULL.

    An empty text field stays an empty text, quoted or not; an empty number or
    date is NULL.  Malformed lines and values fail the read instead of turning
    into NULLs.
    """
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    lines = spark.read.schema(text).option("header", "false").option("mode", "FAILFAST").csv(path)

    def typed(f: T.StructField) -> Column:
        value = F.coalesce(F.col(f.name), F.lit(""))
        if isinstance(f.dataType, T.StringType):
            return F.when(value != null_value, value)
        wrong = F.raise_error(F.concat(F.lit(f"column {f.name} holds a malformed value: "), value))
        return F.when(~value.isin("", null_value), F.coalesce(value.try_cast(f.dataType), wrong.cast(f.dataType)))
    return lines.select(*[typed(f).alias(f.name) for f in schema.fields])
