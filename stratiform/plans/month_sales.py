"""Monthly sales per store, kept current while store budget files land."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratiform import schemas
from stratiform.operators.filters import sql_transform
from stratiform.sinks import fs
from stratiform.sinks.workspace import LOADS, SNAPSHOT, Workspace
from stratiform.streaming.file_streams import LATEST, latest_rows, month_bucket, upsert_buckets

WAREHOUSE, LINES, TOTALS = "warehouse_sales", "sales_lines", "store_month_sales"
WITH_MONTH = "SELECT *, CAST(trunc(BusinessDate, 'MM') AS DATE) AS month FROM sales"


def month_totals(lines: DataFrame) -> DataFrame:
    """Per store and month: lines, lines without Sales, and the sum of the other lines' Sales (NULL if there are none)."""
    return lines.groupBy("StoreId", F.trunc("BusinessDate", "MM").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("Sales").isNull()).alias("lines_without_sales"), F.sum("Sales").alias("sales"))


def take_landed_sales(spark: SparkSession, landing: str, ws: Workspace, archive: str, transform_sql: str = WITH_MONTH) -> DataFrame:
    """Load every landed file into the warehouse table, bring the totals in line, archive the files; returns the totals.

    ``transform_sql`` sees the landed rows, with ``landed_file``, as table ``sales``; its result is
    appended to the warehouse table and must keep the columns of a budget line.

    A new version of a line replaces the old one in its month's total.  So that sums of doubles can't drift, the totals of the months that
    a run touches are summed anew from the latest lines of these months; other months are neither read nor written.
    The load, the lines, the totals and the list of files taken change in one commit.  After a
    stop between that commit and the archiving, the next run archives those files without loading them again.

    The landing folder is read as a whole, however many files it holds.
    """
    files = fs.file_ids(spark, landing)
    taken = set(json.loads(ws.table(WAREHOUSE).progress or "[]")) if ws.has(WAREHOUSE) else set()
    fresh = {name for name, known in files.items() if known not in taken}
    ws.ensure(LINES, LATEST)
    ws.ensure(TOTALS, schemas.STORE_MONTH_SALES, SNAPSHOT)
    if fresh:
        landed = spark.read.schema(schemas.STORE_BUDGET_DATA).parquet(landing).withColumn("landed_file", F.col("_metadata.file_name"))
        others = (fs.input_names(landed) | files.keys()) - fresh  # taken before a stop, or landed a moment ago
        if others:
            names = spark.createDataFrame([(name,) for name in others], "landed_file string")
            landed = landed.join(F.broadcast(names), "landed_file", "left_anti").select(*landed.columns)
        shaped = sql_transform(spark, landed, "sales", transform_sql)
        ws.ensure(WAREHOUSE, shaped.schema, LOADS)
        load = ws.stage_append(WAREHOUSE, shaped)
        rows = ws.read_staged(load).select(*LATEST.names)
        lines = upsert_buckets(ws, LINES, rows, latest_rows)
        months = [r[0] for r in rows.select(month_bucket()).distinct().collect()]
        totals = month_totals(ws.read_staged(lines)).withColumn("_bucket", month_bucket("month"))
        ws.commit([load, lines, ws.stage_buckets(TOTALS, totals, "_bucket", months)], progress={WAREHOUSE: json.dumps([files[n] for n in sorted(fresh)])})
    fs.archive_all(spark, landing, sorted(files), archive)
    return ws.read(TOTALS)


# Reference SQL over all landed rows.
STORE_MONTH_SALES_SQL = """
SELECT StoreId, CAST(date_trunc('month', BusinessDate) AS DATE) AS month, count(*) AS lines,
       count(*) FILTER (WHERE Sales IS NULL) AS lines_without_sales, sum(Sales) AS sales
FROM (SELECT *, row_number() OVER (PARTITION BY StoreId, BusinessDate, BudgetLine
                                   ORDER BY sysDateModified DESC, Sales DESC NULLS LAST) AS rn FROM store_budget) AS v
WHERE rn = 1 GROUP BY 1, 2
"""
