"""One master row per aircraft out of a table that holds some of them several times, loaded into the warehouse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratiform import schemas
from stratiform.session import new_workspace_path
from stratiform.sinks.destinations import warehouse_write
from stratiform.sinks.workspace import Workspace
from stratiform.sources.tables import source_table, warehouse_scan

FLEET_KEYS = "fleet_keys"


def _cleaned(column: str) -> Column:
    """Text without outer blanks; empty text and NA count as missing."""
    text = F.btrim(F.col(column), F.lit(" \t\r\n"))
    return F.when(~text.isin("", "NA"), text)


def master_rows(planes: DataFrame) -> DataFrame:
    """One row per tail number: smallest key, number of rows and, column by column, the latest value that isn't missing.

    The row with the largest ``pri_key`` is the latest.  Everything is an
    aggregate that combines before the shuffle, so an aircraft with very many rows is no burden.
    """
    speed = _cleaned("speed")
    values = {"year": F.col("year").cast("long"), "type": _cleaned("type"), "manufacturer": F.upper(_cleaned("manufacturer")),
              "model": _cleaned("model"), "engines": F.col("engines").cast("long"), "seats": F.col("seats").cast("long"),
              "speed": F.when(speed.rlike("^[0-9]{1,9}$"), speed.cast("long")), "engine": _cleaned("engine")}
    latest = [F.max(F.when(v.isNotNull(), F.struct("pri_key", v.alias("value"))))["value"].alias(name) for name, v in values.items()]
    return planes.groupBy("tailnum").agg(F.min("pri_key").alias("pri_key"), *latest, F.count(F.lit(1)).alias("copies"))


def fleet_master(spark: SparkSession, source_dir: str, root: str | None = None, connector: str = "parquet",
                 options: dict | None = None) -> DataFrame:
    """Write the master rows to a new warehouse table and, in a workspace, the master key of every ``pri_key``.

    ``connector`` and ``options`` name the warehouse table, which must not exist
    yet; without options it is a folder of its own.  Returns the master rows as the warehouse holds them.
    """
    options = options or {"path": new_workspace_path(spark, "fleet-master")}
    planes = source_table(spark, source_dir, "planes")
    warehouse_write(master_rows(planes), connector, options, mode="error")
    masters = warehouse_scan(spark, connector, options)
    ws = Workspace(spark, root or new_workspace_path(spark, "fleet"))
    ws.ensure(FLEET_KEYS, schemas.FLEET_KEYS)
    keys = planes.select("tailnum", "pri_key").join(masters.select("tailnum", F.col("pri_key").alias("master_key")), "tailnum")
    ws.commit([ws.stage_snapshot(FLEET_KEYS, keys.select("pri_key", "master_key"))])
    return masters


# Reference SQL for the master rows.
FLEET_MASTER_SQL = r"""
WITH trimmed AS (
  SELECT pri_key, tailnum, year, engines, seats, trim(type, E' \t\r\n') AS type, trim(manufacturer, E' \t\r\n') AS manufacturer,
         trim(model, E' \t\r\n') AS model, trim(speed, E' \t\r\n') AS speed, trim(engine, E' \t\r\n') AS engine
  FROM planes),
clean AS (
  SELECT pri_key, tailnum, year, engines, seats, CASE WHEN type NOT IN ('', 'NA') THEN type END AS type,
         CASE WHEN manufacturer NOT IN ('', 'NA') THEN upper(manufacturer) END AS manufacturer,
         CASE WHEN model NOT IN ('', 'NA') THEN model END AS model,
         CASE WHEN regexp_full_match(speed, '[0-9]{1,9}') THEN CAST(speed AS BIGINT) END AS speed,
         CASE WHEN engine NOT IN ('', 'NA') THEN engine END AS engine
  FROM trimmed)
SELECT tailnum, min(pri_key) AS pri_key,
       CAST(arg_max(year, pri_key) FILTER (year IS NOT NULL) AS BIGINT) AS year,
       arg_max(type, pri_key) FILTER (type IS NOT NULL) AS type,
       arg_max(manufacturer, pri_key) FILTER (manufacturer IS NOT NULL) AS manufacturer,
       arg_max(model, pri_key) FILTER (model IS NOT NULL) AS model,
       CAST(arg_max(engines, pri_key) FILTER (engines IS NOT NULL) AS BIGINT) AS engines,
       CAST(arg_max(seats, pri_key) FILTER (seats IS NOT NULL) AS BIGINT) AS seats,
       arg_max(speed, pri_key) FILTER (speed IS NOT NULL) AS speed,
       arg_max(engine, pri_key) FILTER (engine IS NOT NULL) AS engine, count(*) AS copies
FROM clean GROUP BY tailnum
"""
