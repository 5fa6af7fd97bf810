"""Read-only reports over the HR tables: duplicate audits, constraint checks, dates and salary statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratiform import schemas
from stratiform.operators import aggregates, joins, quality, windows
from stratiform.operators.merge import union_all
from stratiform.plans.hr import HR_SOURCE_TABLES, silver_view
from stratiform.sources.tables import source_table, source_tables


def duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Surplus silver rows per (emp_no, from_date, salary): the join's fan-out, nothing removed."""
    silver = silver_view(spark, source_dir)
    return windows.duplicate_rows(silver, ["emp_no", "from_date", "salary"], ["dept_name", "first_name", "last_name"])


def join_duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Surplus rows of the silver join per merge key, before NULL rows are set aside."""
    t = source_tables(spark, source_dir, HR_SOURCE_TABLES)
    joined = joins.denormalize(t["employees"], t["dept_emp"], t["departments"], t["salaries"])
    return windows.duplicate_rows(joined, schemas.SILVER_KEY, ["first_name", "last_name"])


def duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver merge keys that occur more than once, with their counts."""
    silver = silver_view(spark, source_dir)
    return aggregates.duplicate_keys(silver, ["emp_no", "dept_name", "salary", "from_date"])


def join_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated (emp_no, pay date, salary, dept_no) keys of the join, returned without dept_no."""
    t = source_tables(spark, source_dir, HR_SOURCE_TABLES)
    joined = joins.denormalize(t["employees"], t["dept_emp"], t["departments"], t["salaries"], keep_dept_no=True)
    return (aggregates.duplicate_keys(joined, ["emp_no", "from_date", "salary", "dept_no"])
            .select("emp_no", "from_date", "salary", "count").orderBy("emp_no", "salary"))


def gold_highest_salary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Highest silver salary per department."""
    return aggregates.group_max(silver_view(spark, source_dir), ["dept_name"], "salary", "highest_salary")


def approx_salary_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of silver salary per department."""
    return aggregates.approx_percentiles(silver_view(spark, source_dir), ["dept_name"], "salary",
                                         {"median_salary": 0.5, "p90_salary": 0.9})


def latest_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per person the latest stint start and, separately, the latest stint end."""
    return joins.latest_dates(source_table(spark, source_dir, "dept_emp"))


def current_assignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stints matching both of their person's latest dates."""
    return joins.current_assignment(source_table(spark, source_dir, "dept_emp"))


def union_stints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staff and manager stints concatenated by position, duplicates kept."""
    return union_all([source_table(spark, source_dir, "dept_emp"), source_table(spark, source_dir, "dept_manager")])


def _hr(spark, source_dir):
    return source_tables(spark, source_dir, HR_SOURCE_TABLES)


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL counts of every column the HR source declares NOT NULL."""
    return quality.check_not_null(_hr(spark, source_dir), schemas.HR_NOT_NULL)


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated primary and unique keys of the HR tables."""
    return quality.check_unique(_hr(spark, source_dir), schemas.HR_KEYS)


def check_foreign_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orphan child rows per HR reference."""
    return quality.check_foreign_key(_hr(spark, source_dir), schemas.HR_REFERENCES)


def check_domain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employees rows whose gender is set but neither M nor F."""
    return quality.check_domain(source_table(spark, source_dir, "employees"), "gender", schemas.GENDERS)


def check_length(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values longer than their declared width."""
    return quality.check_length(_hr(spark, source_dir), schemas.HR_WIDTHS)


def data_quality_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every HR constraint violation count in one report; pass it to ``quality.require_clean`` to gate a load."""
    return quality.constraint_report(_hr(spark, source_dir), schemas.HR_NOT_NULL, schemas.HR_KEYS,
                                     schemas.HR_REFERENCES, [("employees", "gender", schemas.GENDERS)],
                                     schemas.HR_WIDTHS)


def pay_history_breaks(salaries: DataFrame) -> DataFrame:
    """Consecutive pay rows of a person that leave a gap or overlap between them.

    Exact repeats count once.  A person's rows are ordered by from_date (then
    to_date and salary); each row is compared with the next: ``gap`` when the
    next starts after this one ends, ``overlap`` when it starts before.
    Neighbours come from range pieces, so a person with a very long history
    is never one task.
    """
    rows = salaries.select("emp_no", "from_date", "to_date", "salary").where(
        F.col("emp_no").isNotNull() & F.col("from_date").isNotNull() & F.col("to_date").isNotNull()).distinct()
    paired = windows.ordered_context(rows, ["emp_no"], ["from_date", "to_date", "salary"], following=["from_date"])
    days = F.datediff(F.col("next_from_date"), F.col("to_date"))
    return (paired.where(F.col("next_from_date").isNotNull() & (days != 0))
            .select("emp_no", "from_date", "to_date", "next_from_date",
                    F.when(days > 0, F.lit("gap")).otherwise(F.lit("overlap")).alias("kind"),
                    F.abs(days).alias("days")))


def salary_history_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gaps and overlaps in each person's pay history."""
    return pay_history_breaks(source_table(spark, source_dir, "salaries"))


def sorted_listing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employees in ascending emp_no order."""
    return source_table(spark, source_dir, "employees").orderBy("emp_no")


def missed_late_rows(spark: SparkSession, source_dir: str, cut: str = "2015-01-01") -> DataFrame:
    """Salary rows from ``cut`` on whose person is at or below the mark reached by rows before ``cut``.

    Those rows arrived after a mark-based load had passed their person, so it
    never takes them; they are what a backfill has to repair.
    """
    salaries = source_table(spark, source_dir, "salaries")
    mark = aggregates.max_key(salaries.where(F.col("from_date") < F.lit(cut).cast(T.DateType())), "emp_no")
    if mark is None:
        return salaries.limit(0)
    return salaries.where((F.col("from_date") >= F.lit(cut).cast(T.DateType())) & (F.col("emp_no") <= F.lit(mark)))


# Reference SQL (DuckDB or Spark SQL over the source tables) for the reports above.
# The silver rows a first silver run holds: the inner join without date
# condition, rows with a NULL among the six silver columns set aside.
SILVER_CTE = """
WITH joined AS (
  SELECT e.first_name, e.last_name, e.emp_no, d.dept_name, s.from_date, s.salary, de.dept_no
  FROM employees e
  JOIN dept_emp de ON e.emp_no = de.emp_no
  JOIN departments d ON de.dept_no = d.dept_no
  JOIN salaries s ON e.emp_no = s.emp_no),
silver AS (
  SELECT first_name, last_name, emp_no, dept_name, from_date, salary FROM joined
  WHERE first_name IS NOT NULL AND last_name IS NOT NULL AND emp_no IS NOT NULL
    AND dept_name IS NOT NULL AND from_date IS NOT NULL AND salary IS NOT NULL)
"""

SILVER_SQL = SILVER_CTE + "SELECT * FROM silver"

GOLD_FIRST_RUN_SQL = SILVER_CTE + """
SELECT dept_name, CAST(avg(salary) AS FLOAT) AS salary FROM silver GROUP BY dept_name
"""

DUPLICATE_ROWS_SQL = SILVER_CTE + """
SELECT first_name, last_name, emp_no, dept_name, from_date, salary, CAST(dup AS INTEGER) AS dup
FROM (SELECT *, row_number() OVER (PARTITION BY emp_no, from_date, salary
                                   ORDER BY dept_name, first_name, last_name) AS dup
      FROM silver) AS ranked
WHERE dup > 1
"""

JOIN_DUPLICATE_ROWS_SQL = SILVER_CTE + """
SELECT first_name, last_name, emp_no, dept_name, from_date, salary, CAST(dup AS INTEGER) AS dup
FROM (SELECT *, row_number() OVER (PARTITION BY emp_no, from_date, salary, dept_name
                                   ORDER BY first_name NULLS FIRST, last_name NULLS FIRST) AS dup
      FROM joined) AS ranked
WHERE dup > 1
"""

DUPLICATE_KEYS_SQL = SILVER_CTE + """
SELECT emp_no, dept_name, salary, from_date, count(*) AS count
FROM silver GROUP BY emp_no, dept_name, salary, from_date HAVING count(*) > 1
"""

JOIN_DUPLICATE_KEYS_SQL = SILVER_CTE + """
SELECT emp_no, from_date, salary, count(*) AS count
FROM joined GROUP BY emp_no, from_date, salary, dept_no HAVING count(*) > 1
ORDER BY emp_no, salary
"""

GOLD_HIGHEST_SALARY_SQL = SILVER_CTE + """
SELECT dept_name, max(salary) AS highest_salary FROM silver GROUP BY dept_name
"""

LATEST_DATES_SQL = """
SELECT emp_no, max(from_date) AS from_date, max(to_date) AS to_date FROM dept_emp GROUP BY emp_no
"""

CURRENT_ASSIGNMENT_SQL = """
SELECT de.emp_no, de.dept_no, de.from_date, de.to_date
FROM dept_emp de
JOIN (SELECT emp_no, max(from_date) AS from_date, max(to_date) AS to_date FROM dept_emp GROUP BY emp_no) AS l
  ON de.emp_no = l.emp_no AND de.from_date = l.from_date AND de.to_date = l.to_date
"""

UNION_ALL_SQL = "SELECT * FROM dept_emp UNION ALL SELECT * FROM dept_manager"

CHECK_DOMAIN_SQL = "SELECT * FROM employees WHERE gender IS NOT NULL AND gender NOT IN ('M', 'F')"

SORTED_LISTING_SQL = "SELECT * FROM employees ORDER BY emp_no"

MISSED_LATE_ROWS_SQL = """
SELECT * FROM salaries
WHERE from_date >= DATE '2015-01-01'
  AND emp_no <= (SELECT max(emp_no) FROM salaries WHERE from_date < DATE '2015-01-01')
"""

CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS violations FROM {t}"
    for t, cols in schemas.HR_NOT_NULL.items() for c in cols)

CHECK_LENGTH_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({w} AS INTEGER) AS width, "
    f"CAST(count(*) FILTER (WHERE length(rtrim({c}, ' ')) > {w}) AS BIGINT) AS violations FROM {t}"
    for t, c, w in schemas.HR_WIDTHS)

CHECK_UNIQUE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{','.join(ks)}' AS key_columns, count(*) AS repeated_keys, "
    f"CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS surplus_rows "
    f"FROM (SELECT count(*) AS n FROM {t} WHERE {' AND '.join(k + ' IS NOT NULL' for k in ks)} "
    f"GROUP BY {', '.join(ks)} HAVING count(*) > 1) AS r"
    for t, ks in schemas.HR_KEYS)

CHECK_FOREIGN_KEY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS child_table, '{col}' AS child_column, '{p}' AS parent_table, "
    f"count(*) AS orphan_rows, count(DISTINCT {col}) AS orphan_keys "
    f"FROM {c} WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)"
    for c, col, p, pc in schemas.HR_REFERENCES)

SALARY_HISTORY_GAPS_SQL = """
WITH rows AS (
  SELECT DISTINCT emp_no, from_date, to_date, salary FROM salaries
  WHERE emp_no IS NOT NULL AND from_date IS NOT NULL AND to_date IS NOT NULL),
paired AS (
  SELECT *, lead(from_date) OVER (PARTITION BY emp_no ORDER BY from_date, to_date, salary NULLS FIRST)
            AS next_from_date
  FROM rows)
SELECT emp_no, from_date, to_date, next_from_date,
       CASE WHEN datediff('day', to_date, next_from_date) > 0 THEN 'gap' ELSE 'overlap' END AS kind,
       CAST(abs(datediff('day', to_date, next_from_date)) AS INTEGER) AS days
FROM paired
WHERE next_from_date IS NOT NULL AND datediff('day', to_date, next_from_date) <> 0
"""

DATA_QUALITY_AUDIT_SQL = f"""
SELECT table_name, 'not_null' AS rule, column_name, violations FROM ({CHECK_NOT_NULL_SQL}) AS n
UNION ALL
SELECT table_name, 'unique', key_columns, surplus_rows FROM ({CHECK_UNIQUE_SQL}) AS u
UNION ALL
SELECT child_table, 'foreign_key', child_column, orphan_rows FROM ({CHECK_FOREIGN_KEY_SQL}) AS f
UNION ALL
SELECT 'employees', 'domain', 'gender', count(*) FROM ({CHECK_DOMAIN_SQL}) AS d
UNION ALL
SELECT table_name, 'length', column_name, violations FROM ({CHECK_LENGTH_SQL}) AS l
"""
