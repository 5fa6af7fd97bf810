"""Joins of the HR model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def denormalize(employees: DataFrame, dept_emp: DataFrame, departments: DataFrame, salaries: DataFrame,
                keep_dept_no: bool = False) -> DataFrame:
    """The silver join: each person's names, every department stint and every pay row.

    Inner equi-joins on ``emp_no`` (employees, dept_emp, salaries) and exact
    ``dept_no`` (departments), with no date condition, so a person with ``d``
    stints and ``s`` pay rows yields ``d * s`` rows and repeats multiply.  Spark
    broadcasts departments while its measured size allows.  Pay is joined to the
    people first: both sides of that join come straight from a shuffle, so
    adaptive execution can split a person with a very long pay history.
    """
    stints = (dept_emp.select("emp_no", "dept_no")
              .join(departments.select("dept_no", "dept_name"), "dept_no", "inner"))
    people = employees.select("emp_no", "first_name", "last_name")
    pay = salaries.select("emp_no", "from_date", "salary")
    joined = people.join(pay, "emp_no", "inner").join(stints, "emp_no", "inner")
    cols = ["first_name", "last_name", "emp_no", "dept_name", "from_date", "salary"]
    return joined.select(*cols, *(["dept_no"] if keep_dept_no else []))


def latest_dates(dept_emp: DataFrame) -> DataFrame:
    """Per person the largest ``from_date`` and, separately, the largest ``to_date``."""
    return dept_emp.groupBy("emp_no").agg(F.max("from_date").alias("from_date"), F.max("to_date").alias("to_date"))


def current_assignment(dept_emp: DataFrame) -> DataFrame:
    """Stints whose dates equal both of their person's latest dates.

    The maxima are aggregated (map-side partial aggregation keeps a busy person
    cheap) and joined back on person and dates, which spreads a person with
    very many stints over many tasks.  A person whose maxima come from
    different rows has no current row; tied rows all appear.
    """
    return (dept_emp.join(latest_dates(dept_emp), ["emp_no", "from_date", "to_date"], "inner")
            .select("emp_no", "dept_no", "from_date", "to_date"))
