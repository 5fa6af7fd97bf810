"""Whole-table audits: row counts, approximate duplicate screens and repeated aircraft."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratiform.operators.aggregates import approx_distinct_keys, row_count
from stratiform.sources.tables import source_table

# The ten source tables of the ETL workload.
SOURCE_TABLES = ["employees", "departments", "dept_emp", "dept_manager", "titles", "salaries", "planes",
                 "store_budget", "customer_batches", "sync_config"]

# Tables screened for duplicates, with the key each should hold once.
DUPLICATE_SCREEN_KEYS = [
    ("employees", ["emp_no"]),
    ("dept_emp", ["emp_no", "dept_no"]),
    ("titles", ["emp_no", "title", "from_date"]),
    ("salaries", ["emp_no", "from_date"]),
    ("planes", ["tailnum"]),
    ("store_budget", ["StoreId", "BusinessDate", "BudgetLine"]),
    ("customer_batches", ["customer_id", "batch_no"]),
]


def row_counts(spark: SparkSession, source_dir: str, tables=SOURCE_TABLES) -> DataFrame:
    """Rows of every source table, repeats and NULL rows included."""
    return reduce(DataFrame.unionByName, [row_count(source_table(spark, source_dir, t), t) for t in tables])


def approx_duplicate_audit(spark: SparkSession, source_dir: str, rsd: float = 0.015) -> DataFrame:
    """Exact rows and estimated distinct keys per table: a one-pass duplicate screen without a shuffle.

    A relative standard error of 1.5% keeps a 5% error more than three standard errors away.
    """
    parts = [approx_distinct_keys(source_table(spark, source_dir, t), keys, rsd)
             .select(F.lit(t).alias("table_name"), "rows", "distinct_keys") for t, keys in DUPLICATE_SCREEN_KEYS]
    return reduce(DataFrame.unionByName, parts)


def repeated_values(df: DataFrame, col: str, key: str) -> DataFrame:
    """Values of ``col`` held by several rows: copies and the smallest and largest ``key``."""
    return (df.where(F.col(col).isNotNull()).groupBy(col)
            .agg(F.count(F.lit(1)).alias("copies"), F.min(key).alias("first_key"), F.max(key).alias("last_key"))
            .where(F.col("copies") > 1))


def duplicate_tailnums(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aircraft loaded more than once under different generated keys."""
    return repeated_values(source_table(spark, source_dir, "planes"), "tailnum", "pri_key")


# Reference SQL for repeated tail numbers.
DUPLICATE_TAILNUMS_SQL = """
SELECT tailnum, count(*) AS copies, min(pri_key) AS first_key, max(pri_key) AS last_key
FROM planes WHERE tailnum IS NOT NULL
GROUP BY tailnum HAVING count(*) > 1
"""

# Reference SQL for the row count of every source table.
ROW_COUNT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows FROM {t}" for t in SOURCE_TABLES)
