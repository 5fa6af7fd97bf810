"""Who joined, left or changed department, per department and year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratiform import schemas
from stratiform.plans.hr_history import OPEN_END
from stratiform.session import new_workspace_path
from stratiform.sinks.workspace import Workspace
from stratiform.sources.tables import source_tables

TURNOVER = "gold_department_turnover"


def covered_periods(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The longest periods (``start``, ``end``) in which at least one row of a key holds.

    A row holds from ``from_date`` up to, but not including, ``to_date`` (NULL: open).  Starts and ends are summed per day before
    the window, so a key has at most one row per calendar day there, however many rows it has.
    """
    end = F.least(F.coalesce("to_date", F.lit(OPEN_END)), F.lit(OPEN_END))
    edges = F.explode(F.array(F.struct(F.col("from_date").alias("day"), F.lit(1).alias("step")), F.struct(end.alias("day"), F.lit(-1).alias("step"))))
    steps = (rows.where(F.col("from_date") < end).select(*keys, edges.alias("edge"))
             .groupBy(*keys, "edge.day").agg(F.sum("edge.step").alias("step")).where("step <> 0"))
    order = Window.partitionBy(*keys).orderBy("day")
    depth = steps.withColumn("depth", F.sum("step").over(order))
    turns = depth.where((F.col("depth") == 0) | (F.col("depth") == F.col("step")))  # a period ends or begins here
    return turns.withColumn("end", F.lead("day").over(order)).where("depth > 0").select(*keys, F.col("day").alias("start"), "end")


def department_movements(tables: dict[str, DataFrame]) -> DataFrame:
    """Joiners, leavers, transfers and persons at the end of every department and year with a movement.

    A person of ``employees`` belongs to a department while both a stint there and any pay row hold.  Overlapping,
    touching and repeated rows make one stay.  Whoever comes from or goes to another department without a
    day between is a transfer.
    """
    stints = covered_periods(tables["dept_emp"].join(tables["employees"], "emp_no", "left_semi"), ["emp_no", "dept_no"])
    pay = covered_periods(tables["salaries"], ["emp_no"]).select("emp_no", F.col("start").alias("paid_from"), F.col("end").alias("paid_to"))
    names = tables["departments"].select("dept_no", "dept_name")
    start, end = F.greatest("start", "paid_from"), F.least("end", "paid_to")
    stays = stints.join(names, "dept_no").join(pay, "emp_no").where(start < end)
    moves = F.explode(F.array(F.struct(start.alias("day"), F.lit(1).alias("step")), F.struct(end.alias("day"), F.lit(-1).alias("step"))))
    moves = stays.select("emp_no", "dept_no", "dept_name", moves.alias("move")).select("emp_no", "dept_no", "dept_name", "move.*")
    until_today = Window.partitionBy("emp_no").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    after = F.sum("step").over(until_today)
    before = after - F.sum("step").over(Window.partitionBy("emp_no", "day"))
    moves = moves.select("*", after.alias("after"), before.alias("before")).where(F.col("day") < F.lit(OPEN_END))
    years = moves.groupBy("dept_no", "dept_name", F.year("day").alias("year")).agg(
        F.count_if(F.expr("step > 0 AND before = 0")).alias("joiners"), F.count_if(F.expr("step > 0 AND before > 0")).alias("transfers_in"),
        F.count_if(F.expr("step < 0 AND after = 0")).alias("leavers"), F.count_if(F.expr("step < 0 AND after > 0")).alias("transfers_out"),
        F.sum("step").alias("change"))
    return years.withColumn("persons_at_end", F.sum("change").over(Window.partitionBy("dept_no").orderBy("year"))).select(*schemas.TURNOVER.names)


def department_turnover(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Write and return the staff movements of every department and year."""
    ws = Workspace(spark, root or new_workspace_path(spark, "turnover"))
    ws.ensure(TURNOVER, schemas.TURNOVER)
    tables = source_tables(spark, source_dir, ["employees", "departments", "dept_emp", "salaries"])
    ws.commit([ws.stage_snapshot(TURNOVER, department_movements(tables))])
    return ws.read(TURNOVER)


# Reference SQL: on every day on which a row begins or ends, who belongs where, compared with the day before.
DEPARTMENT_TURNOVER_SQL = """
WITH held AS (
  SELECT DISTINCT d.emp_no, d.dept_no, greatest(d.from_date, s.from_date) AS a,
         least(d.to_date, s.to_date, DATE '9999-01-01') AS b
  FROM dept_emp d JOIN salaries s ON s.emp_no = d.emp_no JOIN departments USING (dept_no)
  WHERE d.emp_no IN (SELECT emp_no FROM employees) AND d.from_date < d.to_date AND s.from_date < s.to_date
    AND greatest(d.from_date, s.from_date) < least(d.to_date, s.to_date, DATE '9999-01-01')),
days AS (SELECT emp_no, dept_no, a AS day FROM held UNION SELECT emp_no, dept_no, b FROM held WHERE b < DATE '9999-01-01'),
seen AS (
  SELECT y.emp_no, y.dept_no, y.day,
         bool_or(h.dept_no = y.dept_no AND h.a <= y.day AND y.day < h.b) AS here,
         bool_or(h.dept_no = y.dept_no AND h.a < y.day AND y.day <= h.b) AS here_before,
         bool_or(h.dept_no <> y.dept_no AND h.a <= y.day AND y.day < h.b) AS elsewhere,
         bool_or(h.dept_no <> y.dept_no AND h.a < y.day AND y.day <= h.b) AS elsewhere_before
  FROM days y JOIN held h USING (emp_no) GROUP BY ALL),
years AS (
  SELECT dept_no, CAST(year(day) AS INTEGER) AS year,
         count(*) FILTER (here AND NOT here_before AND NOT elsewhere_before) AS joiners,
         count(*) FILTER (here AND NOT here_before AND elsewhere_before) AS transfers_in,
         count(*) FILTER (here_before AND NOT here AND NOT elsewhere) AS leavers,
         count(*) FILTER (here_before AND NOT here AND elsewhere) AS transfers_out
  FROM seen WHERE here <> here_before GROUP BY ALL)
SELECT dept_name, y.year, joiners, transfers_in, leavers, transfers_out,
       (SELECT count(DISTINCT emp_no) FROM held h
        WHERE h.dept_no = y.dept_no AND h.a <= make_date(y.year, 12, 31) AND h.b > make_date(y.year, 12, 31)) AS persons_at_end
FROM years y JOIN departments USING (dept_no)
"""
