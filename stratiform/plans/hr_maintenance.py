"""Maintenance jobs on the HR layers: single-table incremental loads, backfills, copies,
truncation, partitioned layout, cascading deletes, range replication and a gated load."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratiform import schemas
from stratiform.functions.text import too_long
from stratiform.operators.filters import filter_in, filter_range
from stratiform.operators.merge import cascade_delete as cascade_frames
from stratiform.operators.quality import failed_rules
from stratiform.plans import hr
from stratiform.session import new_workspace_path
from stratiform.sinks.destinations import WorkspaceDestination
from stratiform.sinks.workspace import LOADS, SNAPSHOT, Workspace
from stratiform.sources.tables import inline_rows, source_table, source_tables


def _ws(spark, root, label):
    return Workspace(spark, root or new_workspace_path(spark, label))


def incremental_load(spark: SparkSession, source_dir: str, root: str | None = None, table: str = "salaries",
                     mark: int | None = None) -> DataFrame:
    """Append the rows of ``table`` above the stored (or given) emp_no mark to bronze; return bronze.

    Rows breaking bronze's rules (for salaries: any NULL) go to the reject
    table.  The new mark, the largest emp_no in bronze, is committed together
    with the append, so a stop between the two cannot repeat rows.
    """
    ws = _ws(spark, root, "incremental")
    marks = {table: mark} if mark is not None else None
    hr.bronze_load(spark, {table: source_table(spark, source_dir, table)}, ws, marks=marks, tables=(table,),
                   copy_departments=False)
    return ws.read(hr.bronze(table))


def load_lag(sources: dict[str, DataFrame], ws: Workspace) -> DataFrame:
    """Per keyed table, the source rows at or below the stored mark that bronze still lacks, and their persons.

    Later loads skip these rows; a backfill of the persons brings them in.  Rows
    that bronze's rules reject are not missing.
    """
    marks, reports = hr.stored_marks(ws), []
    for t in schemas.KEYED_HR_TABLES:
        mark, names = F.lit(marks.get(t)).cast("bigint"), schemas.HR_TABLES[t].names
        due = hr.tag_by_rules(sources[t], t).where(F.col("_ok") & (F.col(hr.KEY) <= mark)).alias("due")
        same = [F.col(f"due.{c}").eqNullSafe(F.col(f"bronze.{c}")) for c in names]
        missing = due.join(ws.read(hr.bronze(t)).alias("bronze"), same, "left_anti")
        reports.append(missing.agg(F.count(F.lit(1)).alias("missing_rows"), F.countDistinct(hr.KEY).alias("missing_persons"))
                       .select(F.lit(t).alias("table_name"), mark.alias("checkmark"), "missing_rows", "missing_persons"))
    return reduce(DataFrame.unionByName, reports)


def replay_loads(spark: SparkSession, snapshots: list[DataFrame], ws: Workspace, table: str = "salaries") -> DataFrame:
    """Run the mark-based load once per snapshot of a growing source and report each run.

    ``missed`` counts the snapshot's rows (without NULLs) that bronze still
    lacks after the run, as multisets: rows that arrived for persons at or
    below the mark, which a key mark never takes.
    """
    out = []
    rules = hr.bronze_rules(table)
    for i, snap in enumerate(snapshots, start=1):
        report = hr.bronze_load(spark, {table: snap}, ws, tables=(table,), copy_departments=False).first()
        clean = snap.where(F.size(failed_rules(rules)) == 0) if rules else snap
        missed = clean.exceptAll(ws.read(hr.bronze(table))).count()
        out.append((i, int(report["rows_loaded"]), report["checkmark"], int(missed)))
    return spark.createDataFrame(out, "run int, rows_loaded bigint, checkmark bigint, missed bigint")


def backfill_keys(spark: SparkSession, source_dir: str, root: str | None = None, table: str = "salaries",
                  keys: list | None = None) -> DataFrame:
    """Append every source row of the chosen persons to bronze, ignoring and keeping the mark.

    Default persons: the three smallest emp_no of the source.  Returns the appended rows.
    """
    src = source_table(spark, source_dir, table)
    if keys is None:
        keys = [r[0] for r in src.select("emp_no").where(F.col("emp_no").isNotNull()).distinct()
                .orderBy("emp_no").limit(3).collect()]
    ws = _ws(spark, root, "backfill")
    hr.create_layers(ws)
    staged = ws.stage_append(hr.bronze(table), filter_in(src, "emp_no", keys), key="emp_no")
    ws.commit([staged])
    return ws.read_load(hr.bronze(table), staged.state.version)


def insert_by_position(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Rename and cast ``df``'s columns to ``schema`` by position, as INSERT ... SELECT does."""
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"{len(df.columns)} columns cannot fill {len(schema.fields)}")
    return df.select([F.col(c).cast(f.dataType).alias(f.name) for c, f in zip(df.columns, schema.fields)])


def departments_copy(spark: SparkSession, source_dir: str, root: str | None = None, runs: int = 1) -> DataFrame:
    """Append departments whole to bronze by position ``runs`` times; each run is a readable version."""
    ws = _ws(spark, root, "departments")
    name = hr.bronze("departments")
    hr.create_layers(ws)
    src = source_table(spark, source_dir, "departments")
    for _ in range(runs):
        ws.commit([ws.stage_append(name, insert_by_position(src, schemas.DEPARTMENTS))])
    return ws.read(name)


def table_truncate(spark: SparkSession, source_dir: str, root: str | None = None, table: str = "salaries") -> DataFrame:
    """Copy ``table`` to bronze, then truncate bronze: the new version is empty, the old one stays readable."""
    ws = _ws(spark, root, "truncate")
    name = hr.bronze(table)
    hr.create_layers(ws)
    ws.commit([ws.stage_append(name, source_table(spark, source_dir, table))])
    ws.commit([ws.stage_truncate(name)])
    return ws.read(name)


def partitioned_write(spark: SparkSession, source_dir: str, root: str | None = None,
                      by: str = "hire_date", files_per_task_split: int | None = None) -> DataFrame:
    """Write employees laid out by ``by`` and report the rows of each partition.

    Rows are range partitioned on (``by``, emp_no) before writing, so each
    date lands in few files while a crowded date still spreads over several
    tasks.  NULL dates form their own partition.  A later filter on ``by``
    prunes partitions at planning time.
    """
    path = f"{root or new_workspace_path(spark, 'partitioned')}/bronze_employees"
    src = source_table(spark, source_dir, "employees")
    n = files_per_task_split or int(spark.conf.get("spark.sql.shuffle.partitions"))
    src.repartitionByRange(n, by, "emp_no").write.partitionBy(by).parquet(path)
    written = read_partitioned(spark, path)
    return written.groupBy(by).agg(F.count(F.lit(1)).alias("rows"))


def read_partitioned(spark: SparkSession, path: str) -> DataFrame:
    """Read the employees table written by :func:`partitioned_write` with its declared types."""
    return spark.read.schema(schemas.EMPLOYEES).parquet(path)


def seed_tables(ws: Workspace, frames: dict[str, DataFrame]) -> None:
    """Register tables in a workspace as snapshot tables (version 1 = ``frames``), in one commit."""
    staged = []
    for name, df in frames.items():
        ws.ensure(name, df.schema, SNAPSHOT)
        staged.append(ws.stage_snapshot(name, df))
    ws.commit(staged)


def _smallest(df: DataFrame, col: str, n: int) -> list:
    return [r[0] for r in df.select(col).where(F.col(col).isNotNull()).distinct().orderBy(col).limit(n).collect()]


def cascade_delete(spark: SparkSession, source_dir: str, root: str | None = None, emp_nos=None,
                   dept_nos=()) -> DataFrame:
    """Delete persons and departments and every HR row referring to them, as one atomic change.

    Default persons: the ten smallest emp_no of employees.  ``emp_nos`` and
    ``dept_nos`` may be lists or one-column DataFrames (large key sets are
    anti-joined instead of inlined).  All six new versions are committed
    together.  Returns rows_before, rows_deleted, rows_after per table.
    """
    ws = _ws(spark, root, "cascade")
    seed_tables(ws, source_tables(spark, source_dir, hr.HR_SOURCE_TABLES))
    before = {t: ws.read(t) for t in hr.HR_SOURCE_TABLES}
    if emp_nos is None:
        emp_nos = _smallest(before["employees"], "emp_no", 10)
    refs = [(c, col, p) for c, col, p, _ in schemas.HR_REFERENCES]
    after = cascade_frames(before, {"employees": ("emp_no", emp_nos), "departments": ("dept_no", dept_nos)},
                           refs)
    staged = [ws.stage_snapshot(t, after[t]) for t in hr.HR_SOURCE_TABLES]
    counts_before = {t: before[t].count() for t in hr.HR_SOURCE_TABLES}
    ws.commit(staged)
    rows = []
    for t in hr.HR_SOURCE_TABLES:
        n_after = ws.read(t).count()
        rows.append((t, counts_before[t], counts_before[t] - n_after, n_after))
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_deleted bigint, rows_after bigint")


REPLICATED_TABLES = ["employees", "dept_emp", "dept_manager", "titles", "salaries"]


def replicate_range(tables: dict[str, DataFrame], destination, lo, hi, key: str = "emp_no") -> DataFrame:
    """Append rows with ``lo <= key < hi`` of each table to ``destination``, parent table first.

    Returns rows_copied per (table_name, key) from what was written.
    """
    reports = []
    for name in REPLICATED_TABLES:
        written = destination.append(name, filter_range(tables[name], key, lo, hi))
        reports.append(written.groupBy(key).agg(F.count(F.lit(1)).alias("rows_copied"))
                       .select(F.lit(name).alias("table_name"), key, "rows_copied"))
    return reduce(DataFrame.unionByName, reports)


def range_replicate(spark: SparkSession, source_dir: str, root: str | None = None, lo=None, hi=None) -> DataFrame:
    """Copy one half-open emp_no range of five HR tables to a destination (default lo: smallest emp_no, hi: lo + 450)."""
    tables = source_tables(spark, source_dir, REPLICATED_TABLES)
    if lo is None:
        lo = tables["employees"].agg(F.min("emp_no")).first()[0]
    hi = lo + 450 if hi is None else hi
    dest = WorkspaceDestination(_ws(spark, root, "replica"))
    return replicate_range(tables, dest, lo, hi)


def employee_rules() -> list:
    """Source rules for employees, in report order."""
    not_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in schemas.EMPLOYEES.names])
    domain = F.col("gender").isNotNull() & ~F.col("gender").isin(schemas.GENDERS)
    length = too_long("first_name", 14) | too_long("last_name", 16) | too_long("gender", 1)
    return [("not_null", not_null), ("unique", F.col("_keyed_rows") > 1), ("domain", domain), ("length", length)]


LOAD_REPORT = schemas.struct(("table_name", schemas.S), ("version", schemas.L), ("accepted", schemas.L),
                             ("quarantined", schemas.L))


def validated_bronze_load(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Load employees into bronze only if they pass the source rules; quarantine the rest with reasons.

    Exact repeats collapse first.  ``unique`` fails a row when another
    distinct row has the same emp_no (counted per key with partial
    aggregation, then joined back).  The checked rows are written once, split
    into bronze and quarantine, and committed together with a row of accepted
    and quarantined counts in ``validated_load_report``.  Returns the
    quarantined rows.
    """
    rows = source_table(spark, source_dir, "employees").distinct()
    per_key = (rows.where(F.col("emp_no").isNotNull()).groupBy("emp_no")
               .agg(F.count(F.lit(1)).alias("_keyed_rows")))
    keyed = rows.join(per_key, "emp_no", "left").select(*schemas.EMPLOYEES.names, "_keyed_rows")
    tagged = keyed.withColumn("reasons", failed_rules(employee_rules()))
    ws = _ws(spark, root, "validated")
    hr.create_layers(ws)
    ws.ensure("validated_load_report", LOAD_REPORT, LOADS)
    ws.ensure("quarantine_employees", T.StructType(schemas.EMPLOYEES.fields + [
        T.StructField("reasons", T.ArrayType(T.StringType()))]), LOADS)
    ok, bad = ws.stage_split("bronze_employees", "quarantine_employees",
                             tagged.withColumn("_ok", F.size("reasons") == 0), "_ok")
    counts = inline_rows(spark, [("employees", ok.state.version, ok.rows, bad.rows)], LOAD_REPORT)
    ws.commit([ok, bad, ws.stage_append("validated_load_report", counts.coalesce(1))])
    return ws.read("quarantine_employees")


# Reference SQL (DuckDB or Spark SQL over the source tables) for the jobs above, default parameters.
DEPARTMENTS_COPY_SQL = "SELECT dept_no, dept_name FROM departments"

BACKFILL_KEYS_SQL = """
SELECT * FROM salaries
WHERE emp_no IN (SELECT DISTINCT emp_no FROM salaries WHERE emp_no IS NOT NULL ORDER BY emp_no LIMIT 3)
"""

TABLE_TRUNCATE_SQL = "SELECT * FROM salaries WHERE false"

PARTITIONED_WRITE_SQL = "SELECT hire_date, count(*) AS rows FROM employees GROUP BY hire_date"

CASCADE_DELETE_SQL = """
WITH gone AS (SELECT DISTINCT emp_no FROM employees WHERE emp_no IS NOT NULL ORDER BY emp_no LIMIT 10),
counted AS (
  SELECT 'employees' AS table_name, count(*) AS rows_before,
         count(*) FILTER (WHERE emp_no IN (SELECT emp_no FROM gone)) AS rows_deleted FROM employees
  UNION ALL SELECT 'departments', count(*), CAST(0 AS BIGINT) FROM departments
  UNION ALL SELECT 'dept_emp', count(*), count(*) FILTER (WHERE emp_no IN (SELECT emp_no FROM gone)) FROM dept_emp
  UNION ALL SELECT 'dept_manager', count(*), count(*) FILTER (WHERE emp_no IN (SELECT emp_no FROM gone))
            FROM dept_manager
  UNION ALL SELECT 'titles', count(*), count(*) FILTER (WHERE emp_no IN (SELECT emp_no FROM gone)) FROM titles
  UNION ALL SELECT 'salaries', count(*), count(*) FILTER (WHERE emp_no IN (SELECT emp_no FROM gone)) FROM salaries)
SELECT table_name, rows_before, rows_deleted, rows_before - rows_deleted AS rows_after FROM counted
"""

RANGE_REPLICATE_SQL = """
WITH bounds AS (SELECT min(emp_no) AS lo FROM employees),
keyed AS (
  SELECT 'employees' AS table_name, emp_no FROM employees
  UNION ALL SELECT 'dept_emp', emp_no FROM dept_emp
  UNION ALL SELECT 'dept_manager', emp_no FROM dept_manager
  UNION ALL SELECT 'titles', emp_no FROM titles
  UNION ALL SELECT 'salaries', emp_no FROM salaries)
SELECT table_name, emp_no, count(*) AS rows_copied
FROM keyed JOIN bounds ON keyed.emp_no >= bounds.lo AND keyed.emp_no < bounds.lo + 450
GROUP BY table_name, emp_no
"""

VALIDATED_BRONZE_LOAD_SQL = """
WITH rows AS (SELECT DISTINCT * FROM employees),
keyed AS (SELECT emp_no, count(*) AS n FROM rows WHERE emp_no IS NOT NULL GROUP BY emp_no),
tagged AS (
  SELECT r.*, list_filter([
      CASE WHEN r.emp_no IS NULL OR birth_date IS NULL OR first_name IS NULL OR last_name IS NULL
                OR gender IS NULL OR hire_date IS NULL THEN 'not_null' END,
      CASE WHEN k.n > 1 THEN 'unique' END,
      CASE WHEN gender IS NOT NULL AND gender NOT IN ('M', 'F') THEN 'domain' END,
      CASE WHEN length(rtrim(first_name, ' ')) > 14 OR length(rtrim(last_name, ' ')) > 16
                OR length(rtrim(gender, ' ')) > 1 THEN 'length' END], lambda x: x IS NOT NULL) AS reasons
  FROM rows r LEFT JOIN keyed k ON r.emp_no = k.emp_no)
SELECT emp_no, birth_date, first_name, last_name, gender, hire_date, reasons FROM tagged WHERE len(reasons) > 0
"""
