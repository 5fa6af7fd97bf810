"""The hand-sized HR and sales tables used by the semantic tests (made up for the tests)."""

from __future__ import annotations

from stratiform import schemas
from tests.conftest import d

OPEN = d(9999)

EMPLOYEES = [(n, d(1970), f"First{n}", f"Last{n}", "M", d(2000)) for n in (1, 2, 3, 4)]
DEPARTMENTS = [("d001", "Ops"), ("d002", "Lab"), ("d003", "Empty")]
DEPT_EMP = [(1, "d001", d(2000), d(2001)), (1, "d002", d(2001), OPEN), (2, "d001", d(2000), OPEN),
            (3, "d001", d(2000), OPEN), (3, "d002", d(2001), d(2002))]
SALARIES = [(1, 100, d(2000), d(2001)), (1, 200, d(2001), OPEN), (2, 400, d(2000), OPEN), (4, 900, d(2000), OPEN)]
TITLES = [(1, "Engineer", d(2000), None)]


def hr_tables() -> dict:
    return {
        "employees": (EMPLOYEES, schemas.EMPLOYEES), "departments": (DEPARTMENTS, schemas.DEPARTMENTS),
        "dept_emp": (DEPT_EMP, schemas.DEPT_EMP), "dept_manager": ([], schemas.DEPT_MANAGER),
        "titles": (TITLES, schemas.TITLES), "salaries": (SALARIES, schemas.SALARIES),
    }


def _ts(day):
    import datetime as dt
    return dt.datetime(2021, 1, day, 12, 0, 0)


SALES = [(1, d(2021, 1, 1), 1, 1000.0), (2, d(2021, 1, 1), 1, 1200.0), (3, d(2021, 1, 1), 1, 1200.0),
         (4, d(2021, 1, 1), 1, 5000.0), (1, d(2021, 1, 2), 1, 3000.0), (2, d(2021, 1, 2), 1, None),
         (1, d(2021, 1, 3), 1, 900.0)]


def store_budget() -> tuple:
    rows = [(s, day, line, sales, _ts(day.day + 1), "data_sample0.snappy.parquet") for s, day, line, sales in SALES]
    return rows, schemas.STORE_BUDGET
