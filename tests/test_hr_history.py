"""Dated HR jobs and the run over all sync jobs, compared with reference SQL and run a second time."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stratiform.plans import hr, hr_history, sync
from stratiform.sinks.workspace import Workspace
from stratiform.sources.tables import source_table
from tests.conftest import bag, duck_rows
from tests.hand_tables import hr_tables

CASES = [
    (hr_history.dated_silver, hr_history.DATED_SILVER_SQL, hr.HR_SOURCE_TABLES),
    (hr_history.department_payroll_by_month, hr_history.PAYROLL_BY_MONTH_SQL, hr.HR_SOURCE_TABLES),
    (hr_history.employee_change_history, hr_history.EMPLOYEE_HISTORY_SQL, ["employee_loads"]),
    (sync.sync_all_jobs, sync.SYNC_ALL_JOBS_SQL, ["sync_config", "planes", "employees", "salaries", "titles"]),
]


@pytest.mark.parametrize("folder", ["sf", "odd"])
@pytest.mark.parametrize("job,sql,tables", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, folder, job, sql, tables):
    source = request.getfixturevalue(folder)
    assert bag(job(spark, source).collect()) == bag(duck_rows(source, sql, tables))


def test_loads_in_any_portions_give_the_same_history(spark, sf, tmp_path):
    loads = source_table(spark, sf, "employee_loads")
    ws = Workspace(spark, str(tmp_path / "parts"))
    for part in ("load_date < '2021-06-01'", "load_date < '2023-01-01'", "load_date < '2023-01-01'", "true"):
        history = hr_history.add_employee_loads(ws, loads.where(F.expr(part)))
    assert bag(history.collect()) == bag(duck_rows(sf, hr_history.EMPLOYEE_HISTORY_SQL, ["employee_loads"]))
    assert ws.read(hr_history.EMPLOYEE_LOADS).count() == loads.count()


def test_second_sync_of_all_jobs_loads_nothing_and_keeps_marks(spark, sf, tmp_path):
    first = sync.sync_all_jobs(spark, sf, str(tmp_path / "ws")).collect()
    second = sync.sync_all_jobs(spark, sf, str(tmp_path / "ws")).collect()
    assert sum(r.rows_loaded for r in first) > 0 and not any(r.rows_loaded for r in second)
    assert {r.job_name: r.check_mark for r in first} == {r.job_name: r.check_mark for r in second}


def test_monthly_payroll_makes_rows_per_month_only_after_its_sums(spark):
    """A person's rows are joined as they are, not once for every month in which they hold."""
    tables = {t: spark.createDataFrame(*v) for t, v in hr_tables().items()}
    plan = hr_history.payroll_by_month(tables)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("explode(sequence") == 1 and plan.index("explode(sequence") < plan.index("Join")
