"""Staff movements, masked copies and files by month, on the given tables and on small ones made up for the tests."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratiform import schemas
from stratiform.plans import compaction, hr, masking, store_budget, turnover
from stratiform.sinks.workspace import LOADS, Workspace
from tests.conftest import bag, d, duck_rows, plan_text, write_tables
from tests.hand_tables import OPEN, hr_tables


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_turnover_matches_reference_sql(spark, request, folder):
    source = request.getfixturevalue(folder)
    got = bag(turnover.department_turnover(spark, source).collect())
    assert got == bag(duck_rows(source, turnover.DEPARTMENT_TURNOVER_SQL, hr.HR_SOURCE_TABLES)) and got


def test_touching_stays_are_one_and_a_day_between_is_no_transfer(spark, tmp_path):
    stints = [(1, "d001", d(2000), d(2001)), (1, "d001", d(2001), d(2002)), (1, "d002", d(2002), OPEN),
              (2, "d001", d(2000), d(2001)), (2, "d002", d(2001, 1, 2), d(2003)), (2, "d002", d(2001, 1, 2), d(2003)), (9, "d001", d(2000), OPEN)]
    pay = [(n, None, d(2000), OPEN) for n in (1, 2, 9)]
    source = write_tables(spark, tmp_path / "in", hr_tables() | {"dept_emp": (stints, schemas.DEPT_EMP), "salaries": (pay, schemas.SALARIES)})
    got = bag(turnover.department_turnover(spark, source).collect())
    assert got == [("Lab", 2001, 1, 0, 0, 0, 1), ("Lab", 2002, 0, 1, 0, 0, 2), ("Lab", 2003, 0, 0, 1, 0, 1),
                   ("Ops", 2000, 2, 0, 0, 0, 2), ("Ops", 2001, 0, 0, 1, 0, 1), ("Ops", 2002, 0, 0, 0, 1, 0)]


def test_masked_keys_are_unique_and_follow_the_secret():
    keys = np.array([0, 1, 2, -1, 2**63 - 1, -2**63, *range(10_000, 30_000), 1])
    one, two = masking.masked_keys(keys, b"a"), masking.masked_keys(keys, b"b")
    assert len(np.unique(one)) == len(np.unique(keys)) and one[1] == one[-1]
    assert (one == masking.masked_keys(keys, b"a")).all() and not (one == two).any() and not (one == keys).any()


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_masked_copy_keeps_rows_and_hides_persons(spark, request, tmp_path, folder):
    source, secret = request.getfixturevalue(folder), "made up for the test"
    found = masking.masked_copy(spark, source, secret, str(tmp_path / "ws"))
    rows = found.collect()
    assert bag(r[1:] for r in rows) == bag(duck_rows(source, masking.MASKED_ROWS_SQL, masking.MASKED_TABLES))
    ws, real = Workspace(spark, str(tmp_path / "ws")), spark.read.parquet(f"{source}/employees.parquet")
    copy = ws.read("employees")
    names = {r[0] for c in ("first_name", "last_name") for r in real.select(c).collect()} - {None}
    assert not names & {r[0] for c in ("first_name", "last_name") for r in copy.select(c).collect()}
    kept = [F.col("first_name").isNull(), F.col("last_name").isNull(), F.trunc("birth_date", "year"), "gender", "hire_date"]
    assert bag(copy.select(*kept).collect()) == bag(real.select(*kept).collect())
    assert copy.where("birth_date <> trunc(birth_date, 'year')").isEmpty()
    masked = real.select(masking.key_mask(secret)("emp_no"))
    assert secret not in plan_text(spark, masked) and bag(masked.collect()) == bag(copy.select("emp_no").collect())


def test_compaction_keeps_rows_and_touches_only_months_with_new_ones(spark, sf, tmp_path):
    ws = Workspace(spark, str(tmp_path / "ws"))
    ws.ensure("sales", schemas.STORE_BUDGET, LOADS)
    rows = spark.read.parquet(f"{sf}/store_budget.parquet")
    for part in range(3):
        ws.commit([ws.stage_append("sales", rows.where(F.pmod(F.hash("landed_file"), F.lit(3)) == part))])
    before = bag(ws.read("sales").collect())
    report = compaction.compact_by_month(ws, "sales", 40).collect()
    assert bag(ws.read("sales").collect()) == before == bag(ws.read("sales", 3).collect())
    assert report and all(r.files_after == -(-r.rows // 40) for r in report) and sum(r.rows for r in report) == len(before)
    spans = ws.read("sales").groupBy("_metadata.file_path").agg(
        F.min(F.struct("StoreId", "BusinessDate")).alias("low"), F.max(F.struct("StoreId", "BusinessDate")).alias("high"),
        F.countDistinct(F.trunc("BusinessDate", "month")).alias("months"), F.min(F.trunc("BusinessDate", "month")).alias("month")).collect()
    assert all(s.months == 1 for s in spans)
    spans.sort(key=lambda s: (s.month, s.low, s.high))
    assert all(a.month != b.month or a.high <= b.low for a, b in zip(spans, spans[1:]))

    version = ws.table("sales").version
    again = compaction.compact_by_month(ws, "sales", 40).collect()
    assert ws.table("sales").version == version and all(r.files_before == r.files_after for r in again)

    old, month = set(ws.table("sales").data), report[0].month
    late = [(1, month, 1, 5.0, dt.datetime(2024, 1, 1), "late")]
    ws.commit([ws.stage_append("sales", spark.createDataFrame(late, schemas.STORE_BUDGET))])
    compaction.compact_by_month(ws, "sales", 40)
    gone = old - set(ws.table("sales").data)
    assert gone and all(f"={month:%Y-%m}_" in e for e in gone) and ws.read("sales").count() == len(before) + 1


def test_empty_tables(spark, tmp_path):
    source = write_tables(spark, tmp_path / "in", {t: ([], schema) for t, (_, schema) in hr_tables().items()})
    assert turnover.department_turnover(spark, source).isEmpty()
    assert masking.masked_copy(spark, source, "made up for the test").isEmpty()
    ws, sales = Workspace(spark, str(tmp_path / "ws")), spark.createDataFrame([], schemas.STORE_BUDGET)
    ws.ensure("sales", schemas.STORE_BUDGET, LOADS)
    assert compaction.compact_by_month(ws, "sales").isEmpty() and not ws.table("sales").version
    assert store_budget.split_chunks(sales, store_budget.TOTAL_ORDER, str(tmp_path / "chunks")).isEmpty()
