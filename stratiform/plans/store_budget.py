"""Store budget facts landed as files: latest versions, de-duplication, daily lows, lineage,
surrogate keys and fixed-size chunking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratiform import schemas
from stratiform.operators.windows import dense_key as number_rows
from stratiform.operators.windows import ordered_context
from stratiform.operators.windows import lowest_per_group as lowest_rows
from stratiform.session import new_workspace_path
from stratiform.sinks.chunks import write_chunks
from stratiform.sources.tables import source_table

LINE = schemas.STORE_BUDGET_LINE
FACT = ["StoreId", "BusinessDate", "BudgetLine", "Sales", "sysDateModified"]
# Total order of store_budget rows used for numbering and chunking.
TOTAL_ORDER = ["StoreId", "BusinessDate", "BudgetLine", "sysDateModified", "landed_file", "Sales"]
SALES_FLOOR = 1000


def latest_version_key() -> F.Column:
    """Orders versions of a line: latest modification time, then the larger Sales, NULL lowest."""
    return F.struct(F.col("sysDateModified"), F.col("Sales").isNotNull(), F.col("Sales"))


def latest_lines(df: DataFrame, with_versions: bool = True) -> DataFrame:
    """One row per line (StoreId, BusinessDate, BudgetLine) holding its latest version.

    A ``max`` over a struct sort key is an ordinary aggregate, so it combines
    map-side: a store with many rows per line never sends them all to one task.
    """
    aggs = [F.max(F.struct(latest_version_key().alias("k"), F.col("Sales"), F.col("sysDateModified"))).alias("_v")]
    if with_versions:
        aggs.append(F.count(F.lit(1)).alias("versions"))
    out = df.groupBy(*LINE).agg(*aggs).select(*LINE, F.col("_v.Sales").alias("Sales"),
                                              F.col("_v.sysDateModified").alias("sysDateModified"),
                                              *(["versions"] if with_versions else []))
    return out


def latest_store_budget(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest version of each store-budget line, with its number of rows."""
    return latest_lines(source_table(spark, source_dir, "store_budget"))


def dedupe_facts(df: DataFrame) -> DataFrame:
    """One row per distinct fact (NULL Sales equal), with the smallest file name and the copy count."""
    return df.groupBy(*FACT).agg(F.min("landed_file").alias("landed_file"), F.count(F.lit(1)).alias("copies"))


def store_budget_dedupe(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove exact repeats and re-delivered copies, keeping one row per distinct fact."""
    return dedupe_facts(source_table(spark, source_dir, "store_budget"))


def lowest_per_group(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per business day the rows with the lowest Sales above 1000 (ties kept), Sales descending."""
    sb = source_table(spark, source_dir, "store_budget")
    return lowest_rows(sb, "BusinessDate", "Sales", SALES_FLOOR, ["StoreId", "BusinessDate", "Sales"])


def lowest_per_group_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily lowest Sales above 1000 among the latest version of each line only."""
    raw = source_table(spark, source_dir, "store_budget")
    latest = latest_lines(raw, with_versions=False)
    days = raw.select("BusinessDate").distinct()
    return lowest_rows(latest, "BusinessDate", "Sales", SALES_FLOOR, LINE + ["Sales"], order_desc=False,
                       group_domain=days)


def restatements(df: DataFrame) -> DataFrame:
    """Every later version of a budget line beside the version it replaced.

    Copies (same five values) count once.  Versions of a line are ordered by
    modification time, then Sales with NULL lowest; each version after the
    first is one row with the previous and new Sales and times and the hours
    between them.  Neighbours come from range pieces, so even a line with
    very many versions is never one task.
    """
    facts = df.select(*FACT).distinct()
    versioned = ordered_context(facts, LINE, ["sysDateModified", "Sales"], previous=["Sales", "sysDateModified"],
                                position="version")
    hours = (F.unix_micros(F.col("sysDateModified")) - F.unix_micros(F.col("prev_sysDateModified"))) / F.lit(3.6e9)
    return versioned.where(F.col("version") > 1).select(
        *LINE, F.col("version").cast(T.IntegerType()).alias("version"), F.col("prev_Sales").alias("previous_sales"),
        F.col("Sales").alias("sales"), F.col("prev_sysDateModified").alias("previous_modified"),
        F.col("sysDateModified").alias("modified"), hours.cast(T.DoubleType()).alias("hours_after_previous"))


def store_budget_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Restated budget lines: each correction with the value and time it replaced."""
    return restatements(source_table(spark, source_dir, "store_budget"))


def file_lineage(df: DataFrame) -> DataFrame:
    """Per landed file: rows, stores, business-day and modification-time range, NULL Sales."""
    return df.groupBy("landed_file").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("StoreId").alias("stores"),
        F.min("BusinessDate").alias("first_day"), F.max("BusinessDate").alias("last_day"),
        F.min("sysDateModified").alias("first_modified"), F.max("sysDateModified").alias("last_modified"),
        F.sum(F.when(F.col("Sales").isNull(), 1).otherwise(0)).cast(T.LongType()).alias("null_sales"))


def file_lineage_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each landed file brought."""
    return file_lineage(source_table(spark, source_dir, "store_budget"))


def dense_key(spark: SparkSession, source_dir: str, start: int = 0) -> DataFrame:
    """Every store_budget row with a gap-free surrogate key from ``start`` in the total order."""
    return number_rows(source_table(spark, source_dir, "store_budget"), TOTAL_ORDER, start, "row_key")


def split_chunks(df: DataFrame, order_by: list, path: str, rows_per_chunk: int = 1000,
                 max_chunks: int | None = None) -> DataFrame:
    """Write consecutive chunks of ``rows_per_chunk`` rows in a total order, one Snappy file per chunk.

    Each chunk is labelled by the position of its first row and written as
    ``chunk=<offset>/<offset>.snappy.parquet``.  Chunks past ``max_chunks`` are not written.
    Returns the written rows read back with their ``chunk``.
    """
    numbered = number_rows(df, order_by, 0, "_pos")
    chunk_no = F.floor(F.col("_pos") / F.lit(rows_per_chunk))
    kept = numbered if max_chunks is None else numbered.where(chunk_no < F.lit(max_chunks))
    staged = kept.select(*df.columns, (chunk_no * F.lit(rows_per_chunk)).cast(T.LongType()).alias("chunk"))
    write_chunks(staged, "chunk", path)
    schema = T.StructType(df.schema.fields + [T.StructField("chunk", T.LongType())])
    return df.sparkSession.read.schema(schema).parquet(path)


def parquet_split(spark: SparkSession, source_dir: str, root: str | None = None, rows_per_chunk: int = 1000,
                  max_chunks: int | None = None) -> DataFrame:
    """store_budget split into fixed-size Snappy Parquet chunks in the total order."""
    path = f"{root or new_workspace_path(spark, 'split')}/store_budget_chunks"
    return split_chunks(source_table(spark, source_dir, "store_budget"), TOTAL_ORDER, path, rows_per_chunk,
                        max_chunks)


# Reference SQL over the source tables for the daily lows (all rows, ties kept).
LOWEST_PER_GROUP_SQL = """
SELECT StoreId, BusinessDate, Sales, CAST(1 AS INTEGER) AS Rank
FROM (SELECT StoreId, BusinessDate, Sales,
             rank() OVER (PARTITION BY BusinessDate ORDER BY Sales) AS r
      FROM store_budget WHERE Sales > 1000) AS ranked
WHERE r = 1
ORDER BY Sales DESC
"""

# Reference SQL for the latest version of each line and its row count.
LATEST_STORE_BUDGET_SQL = """
SELECT StoreId, BusinessDate, BudgetLine, Sales, sysDateModified, versions
FROM (SELECT StoreId, BusinessDate, BudgetLine, Sales, sysDateModified,
             count(*) OVER (PARTITION BY StoreId, BusinessDate, BudgetLine) AS versions,
             row_number() OVER (PARTITION BY StoreId, BusinessDate, BudgetLine
                                ORDER BY sysDateModified DESC, Sales DESC NULLS LAST) AS rn
      FROM store_budget) AS v
WHERE rn = 1
"""

# Reference SQL for one row per distinct fact.
STORE_BUDGET_DEDUPE_SQL = """
SELECT StoreId, BusinessDate, BudgetLine, Sales, sysDateModified, min(landed_file) AS landed_file,
       count(*) AS copies
FROM store_budget
GROUP BY StoreId, BusinessDate, BudgetLine, Sales, sysDateModified
"""

# Reference SQL for the daily lows among latest line versions.
LOWEST_PER_GROUP_LATEST_SQL = """
WITH latest AS (
  SELECT StoreId, BusinessDate, BudgetLine, Sales
  FROM (SELECT *, row_number() OVER (PARTITION BY StoreId, BusinessDate, BudgetLine
                                      ORDER BY sysDateModified DESC, Sales DESC NULLS LAST) AS rn
        FROM store_budget) AS v
  WHERE rn = 1)
SELECT StoreId, BusinessDate, BudgetLine, Sales, CAST(1 AS INTEGER) AS Rank
FROM (SELECT *, rank() OVER (PARTITION BY BusinessDate ORDER BY Sales) AS r
      FROM latest WHERE Sales > 1000) AS ranked
WHERE r = 1
"""

# Reference SQL for what each landed file carried.
FILE_LINEAGE_SQL = """
SELECT landed_file, count(*) AS rows, count(DISTINCT StoreId) AS stores,
       min(BusinessDate) AS first_day, max(BusinessDate) AS last_day,
       min(sysDateModified) AS first_modified, max(sysDateModified) AS last_modified,
       CAST(sum(CASE WHEN Sales IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_sales
FROM store_budget
GROUP BY landed_file
"""

# Reference SQL for the gap-free surrogate key from 0.
DENSE_KEY_SQL = """
SELECT StoreId, BusinessDate, BudgetLine, Sales, sysDateModified, landed_file,
       row_number() OVER (ORDER BY StoreId, BusinessDate, BudgetLine, sysDateModified, landed_file,
                          Sales NULLS FIRST) - 1 AS row_key
FROM store_budget
"""

# Reference SQL for the chunk labels of 1000-row chunks in the total order.
PARQUET_SPLIT_SQL = """
SELECT StoreId, BusinessDate, BudgetLine, Sales, sysDateModified, landed_file,
       CAST(floor((row_number() OVER (ORDER BY StoreId, BusinessDate, BudgetLine, sysDateModified, landed_file,
                                      Sales NULLS FIRST) - 1) / 1000) * 1000 AS BIGINT) AS chunk
FROM store_budget
"""

# Reference SQL for restated lines: each later distinct version beside the one before it.
STORE_BUDGET_RESTATEMENTS_SQL = """
WITH facts AS (SELECT DISTINCT StoreId, BusinessDate, BudgetLine, Sales, sysDateModified FROM store_budget),
versioned AS (
  SELECT *, row_number() OVER w AS version, lag(Sales) OVER w AS previous_sales,
         lag(sysDateModified) OVER w AS previous_modified
  FROM facts
  WINDOW w AS (PARTITION BY StoreId, BusinessDate, BudgetLine ORDER BY sysDateModified, Sales NULLS FIRST))
SELECT StoreId, BusinessDate, BudgetLine, CAST(version AS INTEGER) AS version, previous_sales, Sales AS sales,
       previous_modified, sysDateModified AS modified,
       (epoch_us(sysDateModified) - epoch_us(previous_modified)) / 3.6e9 AS hours_after_previous
FROM versioned WHERE version > 1
"""
