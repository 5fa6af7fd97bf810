"""Median pay of women and men in the same department and with the same title."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratiform import schemas
from stratiform.session import new_workspace_path
from stratiform.sinks.workspace import Workspace
from stratiform.sources.tables import source_tables

PAY_GAP = "gold_pay_gap"


def pay_gaps(tables: dict[str, DataFrame], day: str) -> DataFrame:
    """Women, men, their median pay and its gap per department and title on ``day``.

    A row holds from ``from_date`` up to, but not including, ``to_date`` (NULL: open).
    Of several pay rows that hold, the latest counts, then the highest.  Persons recorded
    with both genders or with none of F and M are left out, as are those
    without pay.  Medians are exact; they are computed from counts per amount, which combine before the shuffle.
    """
    on = F.lit(day).cast("date")
    held = lambda name: tables[name].where((F.col("from_date") <= on) & (F.col("to_date").isNull() | (F.col("to_date") > on)))
    gender = (tables["employees"].groupBy("emp_no").agg(F.max(F.coalesce(F.col("gender") == "F", F.lit(False))).alias("woman"),
                                                        F.max(F.coalesce(F.col("gender") == "M", F.lit(False))).alias("man"))
              .where(F.col("woman") != F.col("man")))
    pay = (held("salaries").where("salary IS NOT NULL").groupBy("emp_no")
           .agg(F.max(F.struct("from_date", "salary"))["salary"].alias("pay")))
    title = F.lower(F.btrim("title", F.lit(" \t\r\n")))
    titles = held("titles").select("emp_no", title.alias("title")).distinct()
    stints = held("dept_emp").join(tables["departments"], "dept_no").select("emp_no", "dept_name").distinct()
    persons = pay.join(gender, "emp_no").join(stints, "emp_no").join(titles, "emp_no")
    of = lambda who: F.when(F.col(who), F.col("pay"))
    found = persons.groupBy("dept_name", "title").agg(
        F.count_if("woman").alias("women"), F.count_if("man").alias("men"),
        F.median(of("woman")).alias("median_women"), F.median(of("man")).alias("median_men"))
    gap = F.when(F.col("median_men") != 0, (F.col("median_men") - F.col("median_women")) / F.col("median_men"))
    return found.withColumn("gap", gap)


def pay_gap_report(spark: SparkSession, source_dir: str, root: str | None = None, day: str = "2024-01-01") -> DataFrame:
    """Write and return the pay gap of every department and title on ``day``."""
    ws = Workspace(spark, root or new_workspace_path(spark, "pay-gap"))
    ws.ensure(PAY_GAP, schemas.PAY_GAP)
    tables = source_tables(spark, source_dir, ["employees", "departments", "dept_emp", "titles", "salaries"])
    ws.commit([ws.stage_snapshot(PAY_GAP, pay_gaps(tables, day))])
    return ws.read(PAY_GAP)


# Reference SQL for the default day.
PAY_GAP_SQL = r"""
WITH gender AS (
  SELECT emp_no, bool_or(coalesce(gender = 'F', false)) AS woman FROM employees GROUP BY emp_no
  HAVING bool_or(coalesce(gender = 'F', false)) <> bool_or(coalesce(gender = 'M', false))),
pay AS (
  SELECT emp_no, salary FROM (
    SELECT *, row_number() OVER (PARTITION BY emp_no ORDER BY from_date DESC, salary DESC) AS n FROM salaries
    WHERE salary IS NOT NULL AND from_date <= DATE '2024-01-01' AND to_date > DATE '2024-01-01') AS ranked WHERE n = 1),
persons AS (
  SELECT DISTINCT d.dept_name, lower(trim(t.title, E' \t\r\n')) AS title, emp_no, woman, salary
  FROM gender JOIN pay USING (emp_no) JOIN dept_emp de USING (emp_no) JOIN departments d ON d.dept_no = de.dept_no
       JOIN titles t USING (emp_no)
  WHERE de.from_date <= DATE '2024-01-01' AND de.to_date > DATE '2024-01-01'
    AND t.from_date <= DATE '2024-01-01' AND coalesce(t.to_date, DATE '9999-01-01') > DATE '2024-01-01'),
medians AS (
  SELECT dept_name, title, count(*) FILTER (woman) AS women, count(*) FILTER (NOT woman) AS men,
         CAST(median(salary) FILTER (woman) AS DOUBLE) AS median_women, CAST(median(salary) FILTER (NOT woman) AS DOUBLE) AS median_men
  FROM persons GROUP BY dept_name, title)
SELECT *, CASE WHEN median_men <> 0 THEN (median_men - median_women) / median_men END AS gap FROM medians
"""
