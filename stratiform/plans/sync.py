"""Database to warehouse: key-mark sync driven by a state table with JSON settings,
settings decoding, state updates and CSV slices loaded into a database table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratiform import schemas
from stratiform.functions.json import json_fields
from stratiform.functions.types import conform_types, widen_shorts
from stratiform.operators.merge import update_where
from stratiform.session import new_workspace_path
from stratiform.sinks.destinations import WorkspaceDestination
from stratiform.sinks.workspace import LOADS, SNAPSHOT, Workspace
from stratiform.sources.jdbc import FileTable, jdbc_scan, mysql_table
from stratiform.sources.tables import csv_scan, source_table

STATE = "sync_config"
PLANES_JOB = "planes_to_warehouse"


def decode_settings(state: DataFrame) -> DataFrame:
    """Each state row with its JSON settings as typed columns; the password is not returned."""
    return json_fields(state, "config_data", schemas.SYNC_SETTINGS, drop=("password",))


def json_settings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sync_config table with its settings text expanded into typed columns."""
    return decode_settings(source_table(spark, source_dir, "sync_config"))


def set_mark(state: DataFrame, job_name: str, value) -> DataFrame:
    """The state table with ``check_mark = value`` on the rows of ``job_name`` (exact match)."""
    return update_where(state, F.col("job_name") == F.lit(job_name), {"check_mark": F.lit(value)})


def seed_state(ws: Workspace, state: DataFrame) -> None:
    ws.ensure(STATE, schemas.SYNC_CONFIG, SNAPSHOT)
    ws.commit([ws.stage_snapshot(STATE, state.select(*schemas.SYNC_CONFIG.names))])


def update_state_mark(spark: SparkSession, source_dir: str, root: str | None = None, job_name: str = PLANES_JOB,
                      value: int = 1000) -> DataFrame:
    """Set one job's stored mark, keep every other row, and write the state as a new version."""
    ws = Workspace(spark, root or new_workspace_path(spark, "state"))
    seed_state(ws, source_table(spark, source_dir, "sync_config"))
    ws.commit([ws.stage_snapshot(STATE, set_mark(ws.read(STATE), job_name, value))])
    return ws.read(STATE)


def read_partitions(mark, hi, keys_per_partition: int = 1_000_000) -> int:
    """Parallel database reads for the key range (mark, hi]: one per ``keys_per_partition`` keys."""
    lo = 0 if mark is None else mark
    return int(max(1, (hi - lo) // keys_per_partition + 1))


def incremental_sync(spark: SparkSession, ws: Workspace, job_name: str, resolve_source=mysql_table, key: str = "pri_key",
                     target: str = "warehouse_planes", num_partitions: int | None = None) -> DataFrame:
    """Copy the source rows above the job's mark to the warehouse table, then store the new mark.

    Steps: read the job's state row and decode its settings (malformed
    settings fail the run); read the upper key ``hi`` first; append rows with
    ``mark < key <= hi`` (all up to ``hi`` when the mark is NULL), 16-bit
    columns widened to 64 bits; rewrite the state row with ``check_mark = hi``
    and unchanged settings.  The append and the new state commit together, so
    a rerun after a stop never appends a row twice, and rows committed while
    the job runs wait for the next run instead of being skipped.  An empty
    batch leaves the mark alone.  ``resolve_source(settings)`` turns the decoded
    settings into a source with ``read`` and ``max_key``.  ``num_partitions``
    bounds the database connections held at once.  Returns the appended rows.
    """
    state = ws.read(STATE)
    mine = json_fields(state.where(F.col("job_name") == F.lit(job_name)), "config_data", schemas.SYNC_SETTINGS).collect()
    if len(mine) != 1:
        raise KeyError(f"state table has {len(mine)} rows for job {job_name!r}")
    settings = mine[0].asDict()
    mark = settings["check_mark"]
    source = resolve_source(settings)
    hi = source.max_key(spark, key)
    if not ws.has(target):
        ws.create(target, schemas.PLANES_WAREHOUSE, LOADS)
    if hi is None or (mark is not None and hi <= mark):
        return spark.createDataFrame([], schemas.PLANES_WAREHOUSE)
    if num_partitions is None:
        num_partitions = read_partitions(mark, hi)
    rows = jdbc_scan(spark, source, key, above=mark, up_to=hi, num_partitions=num_partitions)
    appended = ws.stage_append(target, conform_types(widen_shorts(rows), schemas.PLANES_WAREHOUSE), key=key)
    new_state = ws.stage_snapshot(STATE, set_mark(state, job_name, hi))
    ws.commit([appended, new_state])
    return ws.read_load(target, appended.state.version)


def jdbc_incremental_sync(spark: SparkSession, source_dir: str, root: str | None = None,
                          job_name: str = PLANES_JOB) -> DataFrame:
    """The planes sync over tables in ``source_dir``: the settings' ``table_`` names the source table."""
    ws = Workspace(spark, root or new_workspace_path(spark, "sync"))
    seed_state(ws, source_table(spark, source_dir, "sync_config"))
    return incremental_sync(spark, ws, job_name,
                            lambda s: FileTable(f"{source_dir.rstrip('/')}/{s['table_']}.parquet"))


SYNC_KEYS = {"planes": "pri_key"} | dict.fromkeys(schemas.KEYED_HR_TABLES, "emp_no")


def sync_jobs(spark: SparkSession, ws: Workspace, resolve_source=mysql_table) -> DataFrame:
    """Run every job of the state table: append the rows above its mark to its own target, then advance the mark.

    All appends and the new marks become visible in one commit, so a run that
    stops before it is simply run again.  A job without new rows keeps its mark.
    Malformed settings or a table without a known key fail the run.  Returns one
    row per job; passwords stay in the state table.
    """
    state = ws.read(STATE)
    staged, report, marks = [], [], {}
    for row in json_fields(state, "config_data", schemas.SYNC_SETTINGS).collect():
        job = row.asDict()
        name, table, mark = job["job_name"], job["table_"], job["check_mark"]
        if table not in SYNC_KEYS:
            raise KeyError(f"job {name!r} names the unknown table {table!r}")
        key, source, rows = SYNC_KEYS[table], resolve_source(job), 0
        hi = source.max_key(spark, key)
        if hi is not None and (mark is None or hi > mark):
            new = widen_shorts(jdbc_scan(spark, source, key, above=mark, up_to=hi, num_partitions=read_partitions(mark, hi)))
            target = f"sync_{name}"
            if not ws.has(target):
                ws.create(target, new.schema, LOADS)
            staged.append(ws.stage_append(target, new, key=key))
            rows, mark = staged[-1].rows, hi
            marks[name] = hi
        report.append((name, table, mysql_table(job).url, rows, mark))
    if staged:
        changed = spark.createDataFrame(list(marks.items()), "job_name string, _mark bigint")
        renewed = state.join(F.broadcast(changed), "job_name", "left").withColumn("check_mark", F.coalesce("_mark", "check_mark"))
        ws.commit([*staged, ws.stage_snapshot(STATE, renewed.select(*schemas.SYNC_CONFIG.names))])
    return spark.createDataFrame(report, "job_name string, source_table string, url string, rows_loaded bigint, check_mark bigint")


def sync_all_jobs(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Every configured sync over tables in ``source_dir``, where the settings' ``table_`` names the source table."""
    ws = Workspace(spark, root or new_workspace_path(spark, "sync-all"))
    if not ws.has(STATE):
        seed_state(ws, source_table(spark, source_dir, "sync_config"))
    return sync_jobs(spark, ws, lambda s: FileTable(f"{source_dir.rstrip('/')}/{s['table_']}.parquet"))


def database_sync(spark: SparkSession, source_dir: str, root: str, job_name: str = PLANES_JOB) -> DataFrame:
    """The planes sync from the MySQL database that the job's settings name.

    The workspace ``root`` keeps the state between runs; a first run takes it
    from the ``sync_config`` table in ``source_dir``.
    """
    ws = Workspace(spark, root)
    if not ws.has(STATE):
        seed_state(ws, source_table(spark, source_dir, "sync_config"))
    return incremental_sync(spark, ws, job_name)


def csv_to_workspace(spark: SparkSession, csv_path: str, root: str | None = None) -> DataFrame:
    """The first 500 rows of a planes CSV file, appended to ``planes`` in a workspace."""
    ws = Workspace(spark, root or new_workspace_path(spark, "csv"))
    return csv_slice_to_table(spark, csv_path, WorkspaceDestination(ws))[0]


def csv_rows(spark: SparkSession, path: str, schema, offset: int, n: int) -> DataFrame:
    """Rows ``offset .. offset+n-1`` of headerless CSV in file order ("NA" is NULL), with their position ``_pos`` from 0.

    File order is (file, place in the file).  Every task reads a piece of a
    file.  A first read counts the rows of each piece; a second keeps the rows of the
    pieces that hold the slice, numbered from where their piece begins.  No rows are sorted or moved.
    """
    rows = (csv_scan(spark, path, schema)
            .select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"))
            .withColumn("_row", F.monotonically_increasing_id()))
    pieces = rows.groupBy("_file", "_block").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("_rows").over(before), F.lit(0))
    held = pieces.withColumn("_start", start).where((F.col("_start") < offset + n) & (F.col("_start") + F.col("_rows") > offset))
    # One row per piece of a file, and at most n of them.
    found = rows.join(F.broadcast(held), ["_file", "_block"]).withColumn("_pos", F.col("_start") + F.col("_row") - F.col("_first"))
    return found.where((F.col("_pos") >= offset) & (F.col("_pos") < offset + n)).select("_pos", *schema.names)


def csv_slice_to_table(spark: SparkSession, csv_path: str, destination, table: str = "planes",
                       offset: int = 0, n: int = 500) -> tuple[DataFrame, int]:
    """Load file rows ``offset .. offset+n-1`` with keys ``pri_key = offset, offset+1, ...``.

    Returns the appended rows and how many were written.
    """
    part = csv_rows(spark, csv_path, schemas.PLANES_CSV, offset, n)
    rows = part.select(F.col("_pos").cast("bigint").alias("pri_key"), *schemas.PLANES_CSV.names)
    written = destination.append(table, rows)
    return written, written.count()


# Reference SQL (DuckDB over the source tables) for the jobs above, default parameters.
UPDATE_WHERE_SQL = """
SELECT job_name,
       CASE WHEN job_name = 'planes_to_warehouse' THEN CAST(1000 AS BIGINT) ELSE check_mark END AS check_mark,
       config_data
FROM sync_config
"""

JSON_FIELDS_SQL = """
SELECT job_name, check_mark,
       json_extract_string(config_data, '$.jdbc_hostname') AS jdbc_hostname,
       CAST(json_extract(config_data, '$.jdbc_port') AS INTEGER) AS jdbc_port,
       json_extract_string(config_data, '$.database') AS database,
       json_extract_string(config_data, '$.username') AS username,
       json_extract_string(config_data, '$.table_') AS table_,
       json_extract_string(config_data, '$.bucket') AS bucket
FROM sync_config
"""

JDBC_INCREMENTAL_SYNC_SQL = """
WITH job AS (SELECT check_mark FROM sync_config WHERE job_name = 'planes_to_warehouse')
SELECT pri_key, tailnum, CAST(year AS BIGINT) AS year, type, manufacturer, model,
       CAST(engines AS BIGINT) AS engines, CAST(seats AS BIGINT) AS seats, speed, engine
FROM planes
WHERE (SELECT check_mark FROM job) IS NULL OR pri_key > (SELECT check_mark FROM job)
"""

# Reference SQL for the report of a first run of all sync jobs.
SYNC_ALL_JOBS_SQL = """
WITH keys AS (
  SELECT 'planes' AS t, pri_key AS k FROM planes UNION ALL SELECT 'employees', emp_no FROM employees
  UNION ALL SELECT 'salaries', emp_no FROM salaries UNION ALL SELECT 'titles', emp_no FROM titles),
jobs AS (
  SELECT job_name, check_mark, json_extract_string(config_data, '$.table_') AS t,
         'jdbc:mysql://' || trim(json_extract_string(config_data, '$.jdbc_hostname'))
         || coalesce(':' || json_extract_string(config_data, '$.jdbc_port'), '')
         || '/' || json_extract_string(config_data, '$.database') AS url
  FROM sync_config)
SELECT job_name, t AS source_table, url, count(k) FILTER (WHERE check_mark IS NULL OR k > check_mark) AS rows_loaded,
       CASE WHEN check_mark IS NULL OR max(k) > check_mark THEN max(k) ELSE check_mark END AS check_mark
FROM jobs LEFT JOIN keys USING (t)
GROUP BY job_name, t, url, check_mark
"""
