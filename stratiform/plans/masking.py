"""A copy of the HR tables for testing, in which nobody can be recognised and all tables still join."""

from __future__ import annotations

import hashlib
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratiform.session import new_workspace_path
from stratiform.sinks.destinations import WorkspaceDestination
from stratiform.sinks.workspace import Workspace
from stratiform.sources.tables import source_tables

MASKED_TABLES = ["employees", "dept_emp", "dept_manager", "titles", "salaries"]  # parents first
ROUNDS = 6


def masked_keys(keys: np.ndarray, secret: bytes) -> np.ndarray:
    """Another 64-bit key for every key: a Feistel network with keyed hashes, so no two keys ever become the same one."""
    plain, places = np.unique(keys.astype(np.int64), return_inverse=True)
    left, right = plain.view(np.uint64) >> np.uint64(32), plain.view(np.uint64) & np.uint64(0xFFFFFFFF)
    for turn in range(ROUNDS):
        salt = turn.to_bytes(16, "little")
        noise = [int.from_bytes(hashlib.blake2b(int(half).to_bytes(4, "little"), digest_size=4, key=secret, salt=salt).digest(), "little")
                 for half in right]
        left, right = right, left ^ np.array(noise, np.uint64)
    return (left << np.uint64(32) | right).view(np.int64)[places]


def key_mask(secret: str):
    """A column function that masks keys; NULL stays NULL.  The secret travels inside the function, so no plan, log or error shows it."""
    digest = hashlib.sha256(secret.encode()).digest()

    @F.pandas_udf("long")
    def masked_key(keys: pd.Series) -> pd.Series:
        return pd.Series(masked_keys(keys.to_numpy(), digest))

    return lambda key: F.when(F.col(key).isNotNull(), masked_key(F.coalesce(F.col(key).cast("long"), F.lit(0).cast("long"))))


def invented_name(name: str, key: str, start: int) -> Column:
    """Eight consonants spelled from the masked key: no real name, and the same for a person in every row."""
    digits = F.substring(F.lpad(F.hex(key), 16, "0"), start, 8)
    return F.when(F.col(name).isNotNull(), F.initcap(F.translate(digits, "0123456789ABCDEF", "bcdfghjklmnpqrst")))


def copy_masked(tables: dict[str, DataFrame], destination, secret: str) -> DataFrame:
    """Append every table to ``destination`` with masked persons, ``employees`` first.

    Persons get another ``emp_no``, invented names and the first of January of their birth year;
    everything else, repeated rows included, stays.  The same ``secret`` gives the same keys in every run.
    Returns, from the copy alone, each person's rows per table and the sum of their pay.
    """
    if not secret:
        raise ValueError("masking needs a secret")
    mask, counts = key_mask(secret), []
    for name in MASKED_TABLES:
        rows = tables[name].withColumn("emp_no", mask("emp_no"))
        if name == "employees":
            rows = rows.withColumns({"first_name": invented_name("first_name", "emp_no", 1), "last_name": invented_name("last_name", "emp_no", 9),
                                     "birth_date": F.trunc("birth_date", "year")})
        written = destination.append(name, rows)
        pay = F.sum("salary") if name == "salaries" else F.lit(None)
        counts.append(written.groupBy("emp_no").agg(F.count(F.lit(1)).alias("n"), pay.cast("long").alias("pay")).withColumn("table", F.lit(name)))
    of = lambda name: F.coalesce(F.sum(F.when(F.col("table") == name, F.col("n"))), F.lit(0)).alias(f"{name}_rows")
    return reduce(DataFrame.unionByName, counts).groupBy("emp_no").agg(
        *[of(name) for name in MASKED_TABLES], F.coalesce(F.sum("pay"), F.lit(0)).alias("pay_total"))


def masked_copy(spark: SparkSession, source_dir: str, secret: str, root: str | None = None) -> DataFrame:
    """Copy five HR tables, masked with ``secret``, into a workspace; returns what each person has there."""
    ws = Workspace(spark, root or new_workspace_path(spark, "masked"))
    return copy_masked(source_tables(spark, source_dir, MASKED_TABLES), WorkspaceDestination(ws), secret)


# Reference SQL for all columns but the masked key.
MASKED_ROWS_SQL = """
WITH found AS (
  SELECT emp_no, 'e' AS t, NULL AS salary FROM employees UNION ALL SELECT emp_no, 'd', NULL FROM dept_emp
  UNION ALL SELECT emp_no, 'm', NULL FROM dept_manager UNION ALL SELECT emp_no, 't', NULL FROM titles
  UNION ALL SELECT emp_no, 's', salary FROM salaries)
SELECT count(*) FILTER (t = 'e') AS employees_rows, count(*) FILTER (t = 'd') AS dept_emp_rows,
       count(*) FILTER (t = 'm') AS dept_manager_rows, count(*) FILTER (t = 't') AS titles_rows,
       count(*) FILTER (t = 's') AS salaries_rows, CAST(coalesce(sum(salary), 0) AS BIGINT) AS pay_total
FROM found GROUP BY emp_no
"""
