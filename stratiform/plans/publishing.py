"""Give reporting tools the HR layers as SQL tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratiform import schemas
from stratiform.plans import hr
from stratiform.session import new_workspace_path
from stratiform.sinks.catalog import publish_table
from stratiform.sinks.workspace import Workspace
from stratiform.sources.tables import inline_rows, table_scan

CONFIGURATIONS = "configurations"
# Workspace table -> (database, table) that SQL sees.
PUBLISHED = {hr.bronze(t): ("bronze", t) for t in schemas.HR_TABLES} | {
    CONFIGURATIONS: ("bronze", "configurations"), hr.SILVER: ("silver", "joined_data"), hr.GOLD: ("gold", "average_salaries")}


def publish(ws: Workspace) -> DataFrame:
    """Publish all layers of a workspace; ``layer, table_name, rows`` as SQL then counts them.

    ``bronze.configurations`` holds each keyed table's mark: the largest ``emp_no`` in bronze, NULL while that is empty.
    """
    ws.ensure(CONFIGURATIONS, schemas.CONFIGURATIONS)
    marks = [(t, ws.table(hr.bronze(t)).max_key) for t in schemas.KEYED_HR_TABLES]
    if sorted(map(tuple, ws.read(CONFIGURATIONS).collect())) != sorted(marks):
        ws.commit([ws.stage_snapshot(CONFIGURATIONS, inline_rows(ws.spark, marks, schemas.CONFIGURATIONS).coalesce(1))])
    counts = []
    for source, (layer, table) in PUBLISHED.items():
        rows = table_scan(ws.spark, publish_table(ws, source, layer, table)).agg(F.count(F.lit(1)).alias("rows"))
        counts.append(rows.select(F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), "rows"))
    return reduce(DataFrame.unionByName, counts)


def publish_layers(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Run all layers over the HR tables in ``source_dir`` and publish them."""
    ws = Workspace(spark, root or new_workspace_path(spark, "published"))
    hr.medallion_run(spark, source_dir, ws.root)
    return publish(ws)


# Reference SQL for the counts after a first run.
PUBLISH_LAYERS_SQL = hr.GOLD_AVERAGE_SQL.partition("SELECT dept_name, CAST")[0].rstrip() + """,
dm AS (SELECT * FROM dept_manager WHERE emp_no IS NOT NULL AND dept_no IS NOT NULL AND from_date IS NOT NULL AND to_date IS NOT NULL
         AND length(rtrim(dept_no, ' ')) <= 4),
t AS (SELECT * FROM titles WHERE emp_no IS NOT NULL AND title IS NOT NULL AND from_date IS NOT NULL AND length(rtrim(title, ' ')) <= 50),
silver AS (SELECT * FROM j WHERE first_name IS NOT NULL AND last_name IS NOT NULL AND dept_name IS NOT NULL)
SELECT 'bronze' AS layer, 'employees' AS table_name, count(*) AS rows FROM e
UNION ALL SELECT 'bronze', 'departments', count(*) FROM departments
UNION ALL SELECT 'bronze', 'dept_emp', count(*) FROM de
UNION ALL SELECT 'bronze', 'dept_manager', count(*) FROM dm
UNION ALL SELECT 'bronze', 'titles', count(*) FROM t
UNION ALL SELECT 'bronze', 'salaries', count(*) FROM s
UNION ALL SELECT 'bronze', 'configurations', 5
UNION ALL SELECT 'silver', 'joined_data', count(*) FROM silver
UNION ALL SELECT 'gold', 'average_salaries', count(DISTINCT dept_name) FROM silver
"""
