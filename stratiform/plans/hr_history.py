"""HR tables with time in them: dated silver rows, monthly payroll and the history of employee records.

A dated row holds from ``from_date`` up to, but not including, ``to_date``.  An
open ``to_date`` is 9999-01-01.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratiform import schemas
from stratiform.session import new_workspace_path
from stratiform.sinks.workspace import LOADS, Workspace
from stratiform.sources.tables import source_table, source_tables

OPEN_END = dt.date(9999, 1, 1)
DATED_SILVER = "silver_dated"
PAYROLL = "gold_payroll_by_month"
EMPLOYEE_LOADS = "bronze_employee_loads"
EMPLOYEE_HISTORY = "silver_employee_history"


def _held(df: DataFrame, name: str, *columns: str) -> DataFrame:
    """Rows that hold on some day, with their period as ``<name>_from`` and ``<name>_to``."""
    end = F.coalesce("to_date", F.lit(OPEN_END))
    return df.where(F.col("from_date") < end).select(
        "emp_no", *columns, F.col("from_date").alias(f"{name}_from"), end.alias(f"{name}_to"))


def dated_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Every stint, title and pay row of a person that hold together, with the period they share.

    Rows with a NULL are left out and equal rows appear once.
    """
    pay, titles = _held(tables["salaries"], "pay", "salary"), _held(tables["titles"], "title", "title")
    stints = _held(tables["dept_emp"], "stint", "dept_no").join(tables["departments"], "dept_no")
    start, end = F.greatest("pay_from", "title_from"), F.least("pay_to", "title_to")
    both = pay.join(tables["employees"].select("emp_no", "first_name", "last_name"), "emp_no").join(titles, "emp_no")
    both = both.where(start < end).withColumn("start", start).withColumn("end", end)
    start, end = F.greatest("start", "stint_from"), F.least("end", "stint_to")
    return (both.join(stints, "emp_no").where(start < end)
            .select(*schemas.DATED_SILVER.names[:6], start.alias("valid_from"), end.alias("valid_to"))
            .dropna().distinct())


def dated_silver(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Write and return each person's department, title and salary with the period in which all three held."""
    ws = Workspace(spark, root or new_workspace_path(spark, "dated"))
    ws.ensure(DATED_SILVER, schemas.DATED_SILVER)
    tables = source_tables(spark, source_dir, ["employees", "departments", "dept_emp", "titles", "salaries"])
    ws.commit([ws.stage_snapshot(DATED_SILVER, dated_rows(tables))])
    return ws.read(DATED_SILVER)


def _by_month(df: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Rows of ``df`` that hold on the first day of a month from ``first`` to ``last``, with these months as ``start`` up to, not including, ``end``."""
    start = F.greatest(F.trunc(F.date_sub(F.add_months("from_date", 1), 1), "month"), F.lit(first))
    end = F.least(F.trunc(F.date_sub("to_date", 1), "month"), F.lit(last))
    held = df.where(F.col("from_date") < F.col("to_date")).withColumn("start", start).withColumn("end", end)
    return held.where("start <= end").withColumn("end", F.add_months("end", 1))


def payroll_by_month(tables: dict[str, DataFrame]) -> DataFrame:
    """Persons, paid persons and payroll per department on the first day of every month.

    The months run from the first to the last start of any pay row.  Of several pay
    rows that hold, the latest counts, then the highest.

    A person's months are cut where one of their rows starts or ends, and only what changes at a cut
    goes into the sums, so the work follows the number of rows, not of months.  Rows with the same months are
    merged first, which bounds what a single person can bring by the calendar.
    """
    lo, hi = tables["salaries"].agg(F.min("from_date"), F.max("from_date")).first()
    lo, hi = (d.replace(day=1) if d else OPEN_END for d in (lo, hi))
    members = (tables["dept_emp"].join(tables["employees"], "emp_no", "left_semi")
               .join(tables["departments"], "dept_no").select("dept_name", "emp_no", "from_date", "to_date"))
    members = (_by_month(members, lo, hi).select("dept_name", "emp_no", "start", "end").distinct()
               .groupBy("emp_no", "dept_name").agg(F.collect_list(F.struct("start", "end")).alias("stints")))
    pay = (_by_month(tables["salaries"].where("salary IS NOT NULL"), lo, hi).groupBy("emp_no", "start", "end")
           .agg(F.max(F.struct("from_date", "salary")).alias("pay"))
           .groupBy("emp_no").agg(F.collect_list(F.struct("start", "end", "pay")).alias("pays")))
    both = members.join(pay, "emp_no", "left").withColumn("pays", F.expr("coalesce(pays, filter(array(pays[0]), p -> false))"))
    cuts = both.withColumn("cuts", F.expr("array_sort(array_distinct(concat(stints.start, stints.end, pays.start, pays.end)))"))
    # What a person adds to the department from each cut on; the last cut ends every row.
    state = cuts.withColumn("states", F.expr("""transform(cuts, c -> if(exists(stints, s -> s.start <= c and c < s.end),
        named_struct('month', c, 'persons', 1L, 'pay', cast(array_max(transform(filter(pays, p -> p.start <= c and c < p.end), p -> p.pay)).salary as bigint)),
        named_struct('month', c, 'persons', 0L, 'pay', cast(null as bigint))))"""))
    changes = state.select("dept_name", F.posexplode("states").alias("n", "now"), F.expr("if(n > 0, states[n - 1], null)").alias("past"))
    paid = lambda side: F.when(F.col(f"{side}.pay").isNotNull(), 1).otherwise(0)
    none = F.lit(0)
    sums = changes.groupBy("dept_name", F.col("now.month").alias("month")).agg(
        F.sum(F.col("now.persons") - F.coalesce("past.persons", none)).alias("persons"), F.sum(paid("now") - paid("past")).alias("paid_persons"),
        F.sum(F.coalesce("now.pay", none) - F.coalesce("past.pay", none)).alias("payroll"))
    # From here on there is at most one row per department and month.
    order = Window.partitionBy("dept_name").orderBy("month")
    totals = sums.select("dept_name", "month", *[F.sum(c).over(order).alias(c) for c in ("persons", "paid_persons", "payroll")],
                         F.lead("month").over(order).alias("next"))
    months = F.explode(F.sequence("month", F.add_months("next", -1), F.expr("INTERVAL 1 MONTH")))
    return totals.where("persons > 0").select("dept_name", months.alias("month"), "persons", "paid_persons", "payroll")


def department_payroll_by_month(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Write and return headcount and payroll of every department month by month."""
    ws = Workspace(spark, root or new_workspace_path(spark, "payroll"))
    ws.ensure(PAYROLL, schemas.PAYROLL_BY_MONTH)
    tables = source_tables(spark, source_dir, ["employees", "departments", "dept_emp", "salaries"])
    ws.commit([ws.stage_snapshot(PAYROLL, payroll_by_month(tables))])
    return ws.read(PAYROLL)


def record_versions(loads: DataFrame) -> DataFrame:
    """The versions of every employee record over its loads, each with the period in which it was current.

    If a load holds several rows for a person, the latest ``hire_date`` counts,
    then the largest ``last_name`` and ``first_name``, NULL lowest.  They are
    reduced before the window, which sees at most one row per person and load.
    """
    state = F.struct("hire_date", "last_name", "first_name")
    states = loads.groupBy("emp_no", "load_date").agg(F.max(state).alias("state"))
    order = Window.partitionBy("emp_no").orderBy("load_date")
    changed: Column = ~F.lag("state").over(order).eqNullSafe(F.col("state"))
    versions = states.withColumn("_changed", changed).where("_changed")
    return versions.select("emp_no", "state.first_name", "state.last_name", "state.hire_date",
                           F.col("load_date").alias("valid_from"),
                           F.coalesce(F.lead("load_date").over(order), F.lit(OPEN_END)).alias("valid_to"))


def add_employee_loads(ws: Workspace, loads: DataFrame) -> DataFrame:
    """Append the loads that bronze lacks and renew the history of the persons in them, in one commit.

    A load is known by its ``load_date``; one that bronze has changes nothing.
    Returns the history.
    """
    if not ws.has(EMPLOYEE_LOADS):
        ws.create(EMPLOYEE_LOADS, schemas.EMPLOYEE_LOADS, LOADS)
    ws.ensure(EMPLOYEE_HISTORY, schemas.EMPLOYEE_HISTORY)
    taken = ws.read(EMPLOYEE_LOADS)
    new = loads.join(taken.select("load_date").distinct(), "load_date", "left_anti")
    appended = ws.stage_append(EMPLOYEE_LOADS, new)
    if appended.rows:
        persons = new.select("emp_no").distinct()
        touched = taken.join(persons, "emp_no", "left_semi").unionByName(new)
        others = ws.read(EMPLOYEE_HISTORY).join(persons, "emp_no", "left_anti")
        ws.commit([appended, ws.stage_snapshot(EMPLOYEE_HISTORY, others.unionByName(record_versions(touched)))])
    return ws.read(EMPLOYEE_HISTORY)


def employee_change_history(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The dated history of employee names and hire dates after all loads not taken before."""
    ws = Workspace(spark, root or new_workspace_path(spark, "history"))
    return add_employee_loads(ws, source_table(spark, source_dir, "employee_loads"))


# Reference SQL for the dated silver rows.
DATED_SILVER_SQL = """
WITH t AS (SELECT emp_no, title, from_date, coalesce(to_date, DATE '9999-01-01') AS to_date FROM titles)
SELECT DISTINCT e.first_name, e.last_name, e.emp_no, d.dept_name, t.title, s.salary,
       greatest(de.from_date, t.from_date, s.from_date) AS valid_from, least(de.to_date, t.to_date, s.to_date) AS valid_to
FROM employees e JOIN dept_emp de ON de.emp_no = e.emp_no JOIN departments d ON d.dept_no = de.dept_no
     JOIN t ON t.emp_no = e.emp_no JOIN salaries s ON s.emp_no = e.emp_no
WHERE greatest(de.from_date, t.from_date, s.from_date) < least(de.to_date, t.to_date, s.to_date)
  AND e.first_name IS NOT NULL AND e.last_name IS NOT NULL AND d.dept_name IS NOT NULL AND t.title IS NOT NULL
  AND s.salary IS NOT NULL
"""

# Reference SQL for the monthly payroll: every month joined to the rows that hold on its first day.
PAYROLL_BY_MONTH_SQL = """
WITH months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(from_date)), date_trunc('month', max(from_date)),
                                     INTERVAL 1 MONTH)) AS DATE) AS month FROM salaries),
members AS (
  SELECT DISTINCT d.dept_name, de.emp_no, m.month
  FROM dept_emp de JOIN departments d ON d.dept_no = de.dept_no
       JOIN months m ON de.from_date <= m.month AND m.month < de.to_date
  WHERE de.emp_no IN (SELECT emp_no FROM employees)),
pay AS (
  SELECT emp_no, month, salary
  FROM (SELECT s.emp_no, m.month, s.salary,
               row_number() OVER (PARTITION BY s.emp_no, m.month ORDER BY s.from_date DESC, s.salary DESC) AS n
        FROM salaries s JOIN months m ON s.from_date <= m.month AND m.month < s.to_date
        WHERE s.salary IS NOT NULL) AS ranked
  WHERE n = 1)
SELECT dept_name, month, count(*) AS persons, count(salary) AS paid_persons,
       CAST(coalesce(sum(salary), 0) AS BIGINT) AS payroll
FROM members LEFT JOIN pay USING (emp_no, month)
GROUP BY dept_name, month
"""

# Reference SQL for the versions of employee records.
EMPLOYEE_HISTORY_SQL = """
WITH states AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY emp_no, load_date ORDER BY hire_date DESC NULLS LAST,
                                              last_name DESC NULLS LAST, first_name DESC NULLS LAST) AS n
                 FROM employee_loads) AS ranked WHERE n = 1),
compared AS (
  SELECT *, lag(load_date) OVER w IS NULL OR lag(first_name) OVER w IS DISTINCT FROM first_name
            OR lag(last_name) OVER w IS DISTINCT FROM last_name
            OR lag(hire_date) OVER w IS DISTINCT FROM hire_date AS changed
  FROM states WINDOW w AS (PARTITION BY emp_no ORDER BY load_date))
SELECT emp_no, first_name, last_name, hire_date, load_date AS valid_from,
       coalesce(lead(load_date) OVER (PARTITION BY emp_no ORDER BY load_date), DATE '9999-01-01') AS valid_to
FROM compared WHERE changed
"""
