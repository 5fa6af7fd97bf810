"""The layered HR job: source tables to bronze (by key mark), silver (join + merge), gold (average + merge).

Bronze keeps raw rows, appended per run above the ``emp_no`` mark that the
state table ``load_state`` holds per table; rows breaking bronze's rules go to a reject table with their reasons.
Silver is the denormalized person x department x pay join, merged on
(emp_no, from_date, salary, dept_name).  Gold is the average silver salary per
department as single precision, merged on dept_name.  Every layer lives in one
:class:`~stratiform.sinks.workspace.Workspace`, so each run commits atomically
and earlier versions stay readable.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratiform import schemas
from stratiform.functions.text import too_long
from stratiform.operators.aggregates import group_avg
from stratiform.operators.joins import denormalize
from stratiform.operators.merge import ambiguity_as_error, merge_all, merge_upsert
from stratiform.operators.quality import failed_rules
from stratiform.plans import sync
from stratiform.session import new_workspace_path
from stratiform.sinks.workspace import LOADS, SNAPSHOT, Workspace
from stratiform.sources.tables import inline_rows, source_tables

KEY = "emp_no"
SILVER = "silver"
SILVER_ASIDE = "silver_set_aside"
GOLD = "gold"
LOAD_STATE = "load_state"


def bronze(name: str) -> str:
    return f"bronze_{name}"


def rejects(name: str) -> str:
    """The reject table of one bronze table: its rows that broke bronze's rules, with the reasons."""
    return f"bronze_{name}_rejects"


def rejects_schema(table: str) -> T.StructType:
    return T.StructType(schemas.HR_TABLES[table].fields + [T.StructField("reasons", T.ArrayType(T.StringType()))])


def _any_null(cols) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def bronze_rules(table: str) -> list[tuple[str, Column]]:
    """Bronze's rules for one HR table as (reason, violated condition)."""
    w = schemas.BRONZE_NAME_WIDTH
    if table == "employees":
        return [("emp_no_null", F.col(KEY).isNull()), ("gender_length", too_long("gender", 1)),
                ("first_name_length", too_long("first_name", w)), ("last_name_length", too_long("last_name", w))]
    if table in ("dept_emp", "dept_manager"):
        return [("null", _any_null(schemas.HR_TABLES[table].names)), ("dept_no_length", too_long("dept_no", 4))]
    if table == "salaries":
        return [("null", _any_null(schemas.SALARIES.names))]
    if table == "titles":
        return [("null", _any_null([KEY, "title", "from_date"])), ("title_length", too_long("title", 50))]
    return []


def create_layers(ws: Workspace) -> None:
    """Declare the bronze, reject, silver, gold and state tables (empty version 0) in one commit."""
    staged = []
    for t in schemas.KEYED_HR_TABLES:
        if not ws.has(bronze(t)):
            staged.append(ws.create(bronze(t), schemas.HR_TABLES[t], LOADS, commit=False, key=KEY))
        if not ws.has(rejects(t)):
            staged.append(ws.create(rejects(t), rejects_schema(t), LOADS, commit=False))
    for name, schema, layout in ((bronze("departments"), schemas.DEPARTMENTS, LOADS), (LOAD_STATE, schemas.LOAD_STATE, SNAPSHOT),
                                 (SILVER, schemas.SILVER, LOADS),
                                 (SILVER_ASIDE, schemas.SILVER, SNAPSHOT), (GOLD, schemas.GOLD, SNAPSHOT)):
        if not ws.has(name):
            staged.append(ws.create(name, schema, layout, commit=False))
    if staged:
        ws.commit(staged)


def stored_marks(ws: Workspace) -> dict[str, int | None]:
    """The mark of every table loaded so far, from the state table (one row per table)."""
    return {r.table_name: r.check_mark for r in ws.read(LOAD_STATE).collect()}


def tag_by_rules(df: DataFrame, table: str) -> DataFrame:
    """``df`` with ``reasons`` (the bronze rules a row breaks, in order) and ``_ok`` (it breaks none)."""
    rules = bronze_rules(table)
    reasons = failed_rules(rules) if rules else F.array().cast(T.ArrayType(T.StringType()))
    return df.withColumn("reasons", reasons).withColumn("_ok", F.size("reasons") == 0)


def bronze_load(spark: SparkSession, sources: dict[str, DataFrame], ws: Workspace,
                marks: dict[str, int | None] | None = None, tables=schemas.KEYED_HR_TABLES,
                copy_departments: bool = True) -> DataFrame:
    """Load keyed tables above their marks, replace departments, then commit everything at once.

    A keyed table takes rows with ``emp_no`` strictly above its mark (all rows
    when the mark is unset, the stored state's mark unless ``marks`` overrides
    it).  Each batch is read once and written once: rows passing bronze's
    rules become the next bronze load and the others the next load of the
    table's reject table, with their reasons.  The new mark is the largest
    ``emp_no`` in the bronze table afterwards, kept current by every job that
    adds rows instead of rescanning bronze.  The loads, the departments copy and
    the state table with the new marks become visible in a single commit, so a run that stops
    midway and is rerun neither repeats nor loses a row.  Independent tables
    are written as concurrent Spark jobs.

    Returns one row per table: rows_loaded, rows_rejected, checkmark.
    """
    create_layers(ws)
    stored = stored_marks(ws)
    batches = {}
    for t in tables:
        mark = (marks or {}).get(t, stored.get(t))
        batch = sources[t] if mark is None else sources[t].where(F.col(KEY) > F.lit(mark))
        batches[t] = (mark, tag_by_rules(batch, t))

    def stage(t):
        return ws.stage_split(bronze(t), rejects(t), batches[t][1], "_ok", key=KEY)

    def stage_departments():
        return ws.stage_snapshot(bronze("departments"), sources["departments"]) if copy_departments else None

    with ThreadPoolExecutor(max_workers=len(tables) + 1) as pool:
        futures = {t: pool.submit(stage, t) for t in tables}
        departments_f = pool.submit(stage_departments)
        split = {t: f.result() for t, f in futures.items()}
        departments = departments_f.result()
    staged = [st for pair in split.values() for st in pair] + ([departments] if departments else [])
    new_marks = {t: ok.state.max_key if ok.state.max_key is not None else batches[t][0] for t, (ok, _) in split.items()}
    state = inline_rows(spark, sorted((stored | new_marks).items()), schemas.LOAD_STATE)
    ws.commit(staged + [ws.stage_snapshot(LOAD_STATE, state.coalesce(1))])
    rows = [(t, int(ok.rows), int(bad.rows), new_marks[t]) for t, (ok, bad) in split.items()]
    if copy_departments:
        rows.append(("departments", int(ws.read(bronze("departments")).count()), 0, None))
    schema = "table_name string, rows_loaded bigint, rows_rejected bigint, checkmark bigint"
    return spark.createDataFrame(rows, schema)


def bronze_frames(ws: Workspace, version: int | None = None) -> dict[str, DataFrame]:
    """The bronze HR tables (latest, or all as of one version)."""
    names = list(schemas.KEYED_HR_TABLES) + ["departments"]
    return {t: ws.read(bronze(t), version) for t in names}


def silver_source(tables: dict[str, DataFrame], joined: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(joined rows without NULLs, joined rows with a NULL set aside)."""
    if joined is None:
        joined = denormalize(tables["employees"], tables["dept_emp"], tables["departments"], tables["salaries"])
    has_null = _any_null(schemas.SILVER.names)
    return joined.where(~has_null), joined.where(has_null)


def write_silver(ws: Workspace, tables: dict[str, DataFrame], built_from: dict[str, int] | None = None) -> None:
    """Merge the join of ``tables`` into silver and replace the set-aside rows, in one commit.

    A first run has nothing to merge with and writes both tables in one pass.
    Later the join feeds two writes, so it is persisted (memory, spilling to
    disk) and computed once; lost blocks are recomputed from the lineage.
    ``built_from`` (the bronze versions joined) is noted with the commit.
    """
    joined = denormalize(tables["employees"], tables["dept_emp"], tables["departments"], tables["salaries"])
    note = {SILVER: json.dumps(built_from) if built_from else None}
    if not ws.table(SILVER).data:
        complete = joined.withColumn("_complete", ~_any_null(schemas.SILVER.names))
        ws.commit(list(ws.stage_split(SILVER, SILVER_ASIDE, complete, "_complete")), progress=note)
        return
    joined = joined.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        source, aside = silver_source(tables, joined)
        with ambiguity_as_error():
            merged = ws.stage_snapshot(SILVER, merge_into(ws.read(SILVER), source))
        ws.commit([merged, ws.stage_snapshot(SILVER_ASIDE, aside.select(*schemas.SILVER.names))], progress=note)
    finally:
        joined.unpersist()


def silver_refresh(spark: SparkSession, ws: Workspace) -> DataFrame:
    """Merge the bronze join into silver on (emp_no, from_date, salary, dept_name).

    A matched silver row takes the source names; unmatched source rows are
    inserted with their multiplicity; silver rows without a match stay;
    nothing is deleted.  Two source rows matching one silver row fail the run
    before anything is written.
    """
    create_layers(ws)
    write_silver(ws, bronze_frames(ws), {t: ws.table(bronze(t)).version for t in JOINED_TABLES})
    return ws.read(SILVER)


def refresh_changed_persons(spark: SparkSession, ws: Workspace) -> None:
    """Merge into silver only the persons that got bronze rows since silver was built.

    The other persons' rows would merge into themselves.  Only silver folders that hold a changed person are written
    anew, so new persons cost what they bring.  If departments changed, if bronze lost rows, or without an earlier
    refresh, silver is refreshed whole.
    """
    silver = ws.table(SILVER)
    built = json.loads(silver.progress) if silver.progress and silver.data and silver.layout == LOADS else None
    fresh = [ws.added_since(bronze(t), built[t]) for t in JOINED_TABLES if t != "departments"] if built else [None]
    if any(rows is None for rows in fresh) or not _same_departments(ws, built):
        silver_refresh(spark, ws)
        return
    changed = reduce(DataFrame.union, [rows.select(KEY) for rows in fresh]).distinct().persist(StorageLevel.MEMORY_AND_DISK)
    some = {t: df if t == "departments" else df.join(changed, KEY, "left_semi") for t, df in bronze_frames(ws).items()}
    joined = denormalize(some["employees"], some["dept_emp"], some["departments"], some["salaries"]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        source, aside = silver_source(some, joined)
        with ambiguity_as_error():
            merged = ws.stage_replace(SILVER, changed, KEY, lambda rows: merge_into(rows, source))
        set_aside = ws.read(SILVER_ASIDE).join(changed, KEY, "left_anti").unionByName(aside.select(*schemas.SILVER.names))
        now = {t: ws.table(bronze(t)).version for t in JOINED_TABLES}
        ws.commit([merged, ws.stage_snapshot(SILVER_ASIDE, set_aside.select(*schemas.SILVER.names))], progress={SILVER: json.dumps(now)})
    finally:
        joined.unpersist()
        changed.unpersist()


def _same_departments(ws: Workspace, built: dict[str, int]) -> bool:
    """Departments are copied whole on every load, so their rows are compared."""
    now, then = ws.read(bronze("departments")), ws.read(bronze("departments"), built["departments"])
    return now.exceptAll(then).isEmpty() and then.exceptAll(now).isEmpty()


def silver_is_current(ws: Workspace) -> bool:
    """True when silver was built from the rows that bronze holds now.

    Keyed tables only ever gain files.
    """
    note = ws.table(SILVER).progress
    if not note:
        return False
    built = json.loads(note)
    return all(ws.same_data(bronze(t), built[t]) for t in JOINED_TABLES if t != "departments") and _same_departments(ws, built)


def gold_source(silver: DataFrame) -> DataFrame:
    """Average silver salary per department, narrowed to single precision."""
    return group_avg(silver, ["dept_name"], "salary", alias="salary", as_float=True)


def gold_refresh(spark: SparkSession, ws: Workspace) -> DataFrame:
    """Merge the per-department averages into gold on dept_name; gold rows without a source row stay."""
    create_layers(ws)
    source = gold_source(ws.read(SILVER))
    target = ws.read(GOLD)
    merged = source if target.isEmpty() else merge_all(target, source, ["dept_name"], check=False)
    ws.commit([ws.stage_snapshot(GOLD, merged.select(F.col("dept_name"), F.col("salary").cast(T.FloatType())))])
    return ws.read(GOLD)


HR_SOURCE_TABLES = list(schemas.HR_TABLES)
JOINED_TABLES = ("employees", "dept_emp", "departments", "salaries")


def medallion_run(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Run bronze, silver and gold in order over the HR tables in ``source_dir``; return gold.

    A run that follows a stopped one, or that finds no new rows, merges silver
    only if bronze changed since silver was built, and then only the persons that changed.
    """
    ws = Workspace(spark, root or new_workspace_path(spark, "medallion"))
    bronze_load(spark, source_tables(spark, source_dir, HR_SOURCE_TABLES), ws)
    if not silver_is_current(ws):
        refresh_changed_persons(spark, ws)
    return gold_refresh(spark, ws)


def bronze_load_report(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """One bronze load from unset marks over the HR tables in ``source_dir``; the per-table report."""
    ws = Workspace(spark, root or new_workspace_path(spark, "bronze"))
    return bronze_load(spark, source_tables(spark, source_dir, HR_SOURCE_TABLES), ws)


def silver_first_run(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Silver merged from empty, with the source tables standing in for bronze."""
    ws = Workspace(spark, root or new_workspace_path(spark, "silver"))
    create_layers(ws)
    write_silver(ws, source_tables(spark, source_dir, HR_SOURCE_TABLES))
    return ws.read(SILVER)


def merge_into(target: DataFrame, source: DataFrame) -> DataFrame:
    """The silver merge of ``source`` into ``target`` (an empty target takes every source row)."""
    if target.isEmpty():
        return source.select(*schemas.SILVER.names)
    return merge_upsert(target, source, schemas.SILVER_KEY, {"first_name": "first_name", "last_name": "last_name"},
                        {c: c for c in schemas.SILVER.names}).select(*schemas.SILVER.names)


def gold_first_run(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Gold merged from empty over silver built from the source tables."""
    ws = Workspace(spark, root or new_workspace_path(spark, "gold"))
    silver_first_run(spark, source_dir, ws.root)
    return gold_refresh(spark, ws)


def silver_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver as a first run builds it, computed without writing (for read-only reports)."""
    return silver_source(source_tables(spark, source_dir, HR_SOURCE_TABLES))[0]


# Reference SQL (DuckDB or Spark SQL over the source tables) for a first medallion
# run: bronze's rules, the silver join without NULLs, the gold average as FLOAT.
GOLD_AVERAGE_SQL = """
WITH e AS (
  SELECT * FROM employees
  WHERE emp_no IS NOT NULL
    AND coalesce(length(rtrim(gender, ' ')) <= 1, true)
    AND coalesce(length(rtrim(first_name, ' ')) <= 255, true)
    AND coalesce(length(rtrim(last_name, ' ')) <= 255, true)),
de AS (
  SELECT * FROM dept_emp
  WHERE emp_no IS NOT NULL AND dept_no IS NOT NULL AND from_date IS NOT NULL AND to_date IS NOT NULL
    AND length(rtrim(dept_no, ' ')) <= 4),
s AS (
  SELECT * FROM salaries
  WHERE emp_no IS NOT NULL AND salary IS NOT NULL AND from_date IS NOT NULL AND to_date IS NOT NULL),
j AS (
  SELECT e.first_name, e.last_name, e.emp_no, d.dept_name, s.from_date, s.salary
  FROM e JOIN de ON e.emp_no = de.emp_no
         JOIN departments d ON de.dept_no = d.dept_no
         JOIN s ON e.emp_no = s.emp_no)
SELECT dept_name, CAST(avg(salary) AS FLOAT) AS salary
FROM j
WHERE first_name IS NOT NULL AND last_name IS NOT NULL AND dept_name IS NOT NULL
GROUP BY dept_name
"""


def gold_as_of(ws: Workspace, version: int) -> DataFrame:
    """Gold as a first silver and gold run would build it from bronze as of ``version``."""
    tables = {t: ws.read(bronze(t), version) for t in JOINED_TABLES}
    silver, _ = silver_source(tables)
    return gold_source(silver)


def create_tables(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Create the bronze, silver, gold, reject and state tables (empty, typed) in a new workspace.

    The report lists each table with its layer, layout, declared columns and,
    for bronze tables, how many rows of the same-named source table it would
    accept under bronze's rules, as a pre-flight check of the source.
    """
    ws = Workspace(spark, root or new_workspace_path(spark, "layers"))
    create_layers(ws)
    ws.ensure(sync.STATE, schemas.SYNC_CONFIG)
    sources = source_tables(spark, source_dir, HR_SOURCE_TABLES)
    checks = []
    for t in HR_SOURCE_TABLES:
        rules = bronze_rules(t)
        fits = F.size(failed_rules(rules)) == 0 if rules else F.lit(True)
        checks.append(sources[t].agg(F.count(F.lit(1)).alias("source_rows"),
                                     F.sum(F.when(fits, 1).otherwise(0)).cast(T.LongType()).alias("conforming_rows"))
                      .select(F.lit(bronze(t)).alias("table_name"), "source_rows", "conforming_rows"))
    conformance = reduce(DataFrame.unionByName, checks)

    def layer(name: str) -> str:
        if name in (LOAD_STATE, sync.STATE):
            return "state"
        return name.split("_", 1)[0] if "_" in name else name
    listing = spark.createDataFrame(
        [(n, layer(n), st.layout, st.version, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in st.schema))
         for n, st in sorted(ws.state().items())],
        "table_name string, layer string, layout string, version bigint, columns string")
    return listing.join(conformance, "table_name", "left")


# Reference SQL for a first bronze load's report (unset marks, bronze's rules).
BRONZE_LOAD_SQL = """
WITH checked AS (
  SELECT 'employees' AS table_name, emp_no,
         emp_no IS NOT NULL
         AND coalesce(length(rtrim(gender, ' ')) <= 1, true)
         AND coalesce(length(rtrim(first_name, ' ')) <= 255, true)
         AND coalesce(length(rtrim(last_name, ' ')) <= 255, true) AS ok
  FROM employees
  UNION ALL
  SELECT 'dept_emp', emp_no, emp_no IS NOT NULL AND dept_no IS NOT NULL AND from_date IS NOT NULL
         AND to_date IS NOT NULL AND length(rtrim(dept_no, ' ')) <= 4
  FROM dept_emp
  UNION ALL
  SELECT 'dept_manager', emp_no, emp_no IS NOT NULL AND dept_no IS NOT NULL AND from_date IS NOT NULL
         AND to_date IS NOT NULL AND length(rtrim(dept_no, ' ')) <= 4
  FROM dept_manager
  UNION ALL
  SELECT 'titles', emp_no, emp_no IS NOT NULL AND title IS NOT NULL AND from_date IS NOT NULL
         AND length(rtrim(title, ' ')) <= 50
  FROM titles
  UNION ALL
  SELECT 'salaries', emp_no, emp_no IS NOT NULL AND salary IS NOT NULL AND from_date IS NOT NULL
         AND to_date IS NOT NULL
  FROM salaries)
SELECT table_name,
       CAST(sum(CASE WHEN ok THEN 1 ELSE 0 END) AS BIGINT) AS rows_loaded,
       CAST(sum(CASE WHEN ok THEN 0 ELSE 1 END) AS BIGINT) AS rows_rejected,
       max(CASE WHEN ok THEN emp_no END) AS checkmark
FROM checked GROUP BY table_name
UNION ALL
SELECT 'departments', count(*), CAST(0 AS BIGINT), CAST(NULL AS BIGINT) FROM departments
"""

# Reference SQL for bronze salaries after a first incremental load (rows with a NULL are rejected).
INCREMENTAL_LOAD_SQL = """
SELECT * FROM salaries
WHERE emp_no IS NOT NULL AND salary IS NOT NULL AND from_date IS NOT NULL AND to_date IS NOT NULL
"""


def gated_bronze_load(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Run the source constraint audit first and load bronze only when it finds nothing.

    Raises :class:`~stratiform.operators.quality.ConstraintViolation` (and
    writes nothing) when any NOT NULL, key, reference, allowed-value or width
    rule is broken; otherwise returns the bronze load report.
    """
    from stratiform.operators.quality import constraint_report, require_clean

    sources = source_tables(spark, source_dir, HR_SOURCE_TABLES)
    require_clean(constraint_report(sources, schemas.HR_NOT_NULL, schemas.HR_KEYS, schemas.HR_REFERENCES,
                                    [("employees", "gender", schemas.GENDERS)], schemas.HR_WIDTHS))
    return bronze_load(spark, sources, Workspace(spark, root or new_workspace_path(spark, "gated")))
