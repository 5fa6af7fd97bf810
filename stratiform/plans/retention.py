"""Remove persons from all layers and from their history once they have been gone long enough."""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratiform import schemas
from stratiform.plans import hr
from stratiform.session import new_workspace_path
from stratiform.sinks.workspace import Workspace

CUTOFF = "2015-01-01"


def persons_gone(salaries: DataFrame, cutoff: str) -> DataFrame:
    """``emp_no`` of persons whose every pay row ended before ``cutoff``; persons without pay rows are not among them."""
    return salaries.groupBy(hr.KEY).agg(F.max("to_date").alias("_last")).where(F.col("_last") < F.lit(cutoff).cast("date")).select(hr.KEY)


def purge_persons(ws: Workspace, gone: DataFrame) -> DataFrame:
    """Take the persons in ``gone`` (``emp_no``) out of bronze, its reject tables and silver, in every version that can be read.

    Gold gets a new version, averaged from the silver that is left; earlier versions of gold hold no
    persons and stay.  Everything changes in one commit, so a stop before it leaves all layers as they
    were.  Marks stay too, and no load brings a purged person back.  Only folders that hold such persons are rewritten.

    Returns ``table_name, rows_removed, rows_left`` per table.  Files that are no longer read stay in the
    workspace until its owner deletes them; ``ws.replaced_folders()`` lists them.
    """
    spark = ws.spark
    shown = {t: hr.bronze(t) for t in schemas.KEYED_HR_TABLES} | {"silver": hr.SILVER}
    count = lambda: {t: ws.read(name).count() for t, name in shown.items()}
    before, old_gold = count(), ws.read(hr.GOLD)
    gone = gone.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        moved = {}
        for name in (*shown.values(), hr.SILVER_ASIDE, *(hr.rejects(t) for t in schemas.KEYED_HR_TABLES)):
            moved |= ws.rewrite_without(name, gone, hr.KEY)
        silver = ws.read(hr.SILVER).join(gone, hr.KEY, "left_anti")
        gold = ws.stage_snapshot(hr.GOLD, hr.gold_source(silver).select(*schemas.GOLD.names))
        ws.commit([gold], moved=moved)
    finally:
        gone.unpersist()
    after, new_gold = count(), ws.read(hr.GOLD)
    rows = [(t, before[t] - after[t], after[t]) for t in shown]
    rows.append(("gold", old_gold.join(new_gold, "dept_name", "left_anti").count(), new_gold.count()))
    return spark.createDataFrame(rows, "table_name string, rows_removed long, rows_left long")


def retention_purge(spark: SparkSession, source_dir: str, root: str | None = None, cutoff: str = CUTOFF) -> DataFrame:
    """Run all layers over the HR tables in ``source_dir``, then purge the persons who left before ``cutoff``."""
    ws = Workspace(spark, root or new_workspace_path(spark, "retention"))
    hr.medallion_run(spark, source_dir, ws.root)
    return purge_persons(ws, persons_gone(ws.read(hr.bronze("salaries")), cutoff))


# Reference SQL for a purge after a first run with the default cutoff.
RETENTION_PURGE_SQL = """
WITH e AS (SELECT * FROM employees WHERE emp_no IS NOT NULL AND coalesce(length(rtrim(gender, ' ')) <= 1, true)
             AND coalesce(length(rtrim(first_name, ' ')) <= 255, true) AND coalesce(length(rtrim(last_name, ' ')) <= 255, true)),
de AS (SELECT * FROM dept_emp WHERE emp_no IS NOT NULL AND dept_no IS NOT NULL AND from_date IS NOT NULL AND to_date IS NOT NULL
         AND length(rtrim(dept_no, ' ')) <= 4),
dm AS (SELECT * FROM dept_manager WHERE emp_no IS NOT NULL AND dept_no IS NOT NULL AND from_date IS NOT NULL AND to_date IS NOT NULL
         AND length(rtrim(dept_no, ' ')) <= 4),
t AS (SELECT * FROM titles WHERE emp_no IS NOT NULL AND title IS NOT NULL AND from_date IS NOT NULL AND length(rtrim(title, ' ')) <= 50),
s AS (SELECT * FROM salaries WHERE emp_no IS NOT NULL AND salary IS NOT NULL AND from_date IS NOT NULL AND to_date IS NOT NULL),
silver AS (SELECT e.emp_no, d.dept_name FROM e JOIN de ON e.emp_no = de.emp_no JOIN departments d ON de.dept_no = d.dept_no
             JOIN s ON e.emp_no = s.emp_no WHERE e.first_name IS NOT NULL AND e.last_name IS NOT NULL AND d.dept_name IS NOT NULL),
gone AS (SELECT emp_no FROM s GROUP BY emp_no HAVING max(to_date) < DATE '2015-01-01'),
every AS (SELECT 'employees' AS table_name, emp_no FROM e UNION ALL SELECT 'dept_emp', emp_no FROM de UNION ALL SELECT 'dept_manager', emp_no FROM dm
          UNION ALL SELECT 'titles', emp_no FROM t UNION ALL SELECT 'salaries', emp_no FROM s UNION ALL SELECT 'silver', emp_no FROM silver),
names AS (SELECT * FROM (VALUES ('employees'), ('dept_emp'), ('dept_manager'), ('titles'), ('salaries'), ('silver')) AS n(table_name)),
averages AS (SELECT dept_name, count(*) FILTER (WHERE emp_no NOT IN (SELECT emp_no FROM gone)) AS stay FROM silver GROUP BY dept_name)
SELECT n.table_name, count(g.emp_no) AS rows_removed, count(x.emp_no) - count(g.emp_no) AS rows_left
FROM names n LEFT JOIN every x ON n.table_name = x.table_name LEFT JOIN gone g ON x.emp_no = g.emp_no GROUP BY n.table_name
UNION ALL SELECT 'gold', count(*) FILTER (WHERE stay = 0), count(*) FILTER (WHERE stay > 0) FROM averages
"""
