"""How each month's sales total moved while late and restated rows came in, to know when a month can be closed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratiform import schemas
from stratiform.plans.store_budget import latest_version_key
from stratiform.sources.tables import source_table

DAY_MICROS = 86_400_000_000


def month_known(modified: str) -> Column:
    """First day of the UTC month of a timestamp, whatever the session's time zone."""
    day = F.floor(F.unix_micros(F.col(modified)) / F.lit(DAY_MICROS)).cast("int")
    return F.trunc(F.date_from_unix_date(day), "month")


def revision_triangle(budget: DataFrame) -> DataFrame:
    """Per business month and month in which rows of it came in: the total as it was known then, and what changed.

    Rows first shrink to the last version of a line in each month.  What a line
    adds to or takes from its month's total is then summed over the months, so
    no line is repeated for the months in which it stays as it is.
    """
    states = (budget.groupBy(*schemas.STORE_BUDGET_LINE, month_known("sysDateModified").alias("known_month"))
              .agg(F.max(latest_version_key())["Sales"].alias("now")))
    line = Window.partitionBy(*schemas.STORE_BUDGET_LINE).orderBy("known_month")
    moves = states.withColumn("before", F.lag("now").over(line)).withColumn("new", F.row_number().over(line) == 1)
    total = lambda c: F.sum(F.coalesce(c, F.lit(0.0)))
    monthly = moves.groupBy(F.trunc("BusinessDate", "month").alias("month"), "known_month").agg(
        F.count_if("new").alias("new_lines"), F.count_if(~F.col("new") & ~F.col("now").eqNullSafe(F.col("before"))).alias("changed_lines"),
        (total("now") - total("before")).alias("moved"), (F.count("now") - F.count("before")).alias("set"))
    upto = Window.partitionBy("month").orderBy("known_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select("month", "known_month", F.sum("new_lines").over(upto).alias("lines"),
                          F.when(F.sum("set").over(upto) > 0, F.sum("moved").over(upto)).alias("sales"), "new_lines", "changed_lines")


def sales_revision_triangle(spark: SparkSession, source_dir: str) -> DataFrame:
    """The revisions of every month's store budget total."""
    return revision_triangle(source_table(spark, source_dir, "store_budget"))


# Reference SQL: every month of arrival joined to all versions known by its end.
SALES_REVISION_TRIANGLE_SQL = """
WITH rows AS (
  SELECT *, CAST(date_trunc('month', BusinessDate) AS DATE) AS month, CAST(date_trunc('month', sysDateModified) AS DATE) AS arrived
  FROM store_budget),
points AS (SELECT DISTINCT month, arrived AS known_month FROM rows),
latest AS (
  SELECT * FROM (
    SELECT p.known_month, r.*, min(r.arrived) OVER (PARTITION BY p.known_month, r.StoreId, r.BusinessDate, r.BudgetLine) AS first_known,
           row_number() OVER (PARTITION BY p.known_month, r.StoreId, r.BusinessDate, r.BudgetLine
                              ORDER BY r.sysDateModified DESC, r.Sales DESC NULLS LAST) AS n
    FROM points p JOIN rows r ON r.month = p.month AND r.arrived <= p.known_month) AS ranked WHERE n = 1),
earlier AS (
  SELECT * FROM (
    SELECT p.known_month, r.StoreId, r.BusinessDate, r.BudgetLine, r.Sales,
           row_number() OVER (PARTITION BY p.known_month, r.StoreId, r.BusinessDate, r.BudgetLine
                              ORDER BY r.sysDateModified DESC, r.Sales DESC NULLS LAST) AS n
    FROM points p JOIN rows r ON r.month = p.month AND r.arrived < p.known_month) AS ranked WHERE n = 1)
SELECT l.month, l.known_month, count(*) AS lines, sum(l.Sales) AS sales,
       count(*) FILTER (l.first_known = l.known_month) AS new_lines,
       count(*) FILTER (e.n = 1 AND e.Sales IS DISTINCT FROM l.Sales) AS changed_lines
FROM latest l LEFT JOIN earlier e USING (known_month, StoreId, BusinessDate, BudgetLine)
GROUP BY l.month, l.known_month
"""
