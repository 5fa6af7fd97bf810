"""Declared schemas of the source, layer and state tables.

Widths and NOT NULL rules are the ones the HR source database declares; the
bronze, silver and gold layers keep the same column names with wider text.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D, SH, DB, TS = (T.StringType(), T.LongType(), T.IntegerType(), T.DateType(),
                          T.ShortType(), T.DoubleType(), T.TimestampType())


def struct(*cols: tuple) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


EMPLOYEES = struct(("emp_no", L), ("birth_date", D), ("first_name", S), ("last_name", S), ("gender", S),
                   ("hire_date", D))
DEPARTMENTS = struct(("dept_no", S), ("dept_name", S))
DEPT_EMP = struct(("emp_no", L), ("dept_no", S), ("from_date", D), ("to_date", D))
DEPT_MANAGER = DEPT_EMP
TITLES = struct(("emp_no", L), ("title", S), ("from_date", D), ("to_date", D))
SALARIES = struct(("emp_no", L), ("salary", I), ("from_date", D), ("to_date", D))

HR_TABLES = {
    "employees": EMPLOYEES, "departments": DEPARTMENTS, "dept_emp": DEPT_EMP,
    "dept_manager": DEPT_MANAGER, "titles": TITLES, "salaries": SALARIES,
}
# The five HR tables loaded incrementally by person key; departments is copied whole.
KEYED_HR_TABLES = ("employees", "dept_emp", "dept_manager", "titles", "salaries")

# Columns the HR source declares NOT NULL (titles.to_date may be NULL).
HR_NOT_NULL = {
    "employees": ["emp_no", "birth_date", "first_name", "last_name", "gender", "hire_date"],
    "departments": ["dept_no", "dept_name"],
    "dept_emp": ["emp_no", "dept_no", "from_date", "to_date"],
    "dept_manager": ["emp_no", "dept_no", "from_date", "to_date"],
    "titles": ["emp_no", "title", "from_date"],
    "salaries": ["emp_no", "salary", "from_date", "to_date"],
}
# Primary and unique keys of the HR source.
HR_KEYS = [
    ("employees", ["emp_no"]),
    ("departments", ["dept_no"]),
    ("departments", ["dept_name"]),
    ("dept_emp", ["emp_no", "dept_no"]),
    ("dept_manager", ["emp_no", "dept_no"]),
    ("titles", ["emp_no", "title", "from_date"]),
    ("salaries", ["emp_no", "from_date"]),
]
# Foreign keys: (child table, child column, parent table, parent column).
HR_REFERENCES = [
    ("dept_emp", "emp_no", "employees", "emp_no"),
    ("dept_manager", "emp_no", "employees", "emp_no"),
    ("titles", "emp_no", "employees", "emp_no"),
    ("salaries", "emp_no", "employees", "emp_no"),
    ("dept_emp", "dept_no", "departments", "dept_no"),
    ("dept_manager", "dept_no", "departments", "dept_no"),
]
# Declared text widths of the HR source: (table, column, width).
HR_WIDTHS = [
    ("employees", "first_name", 14),
    ("employees", "last_name", 16),
    ("employees", "gender", 1),
    ("departments", "dept_no", 4),
    ("departments", "dept_name", 40),
    ("dept_emp", "dept_no", 4),
    ("dept_manager", "dept_no", 4),
    ("titles", "title", 50),
]
# The only values the source allows for employees.gender.
GENDERS = ["M", "F"]

# Bronze keeps the source columns; names widen to 255 characters.
BRONZE_NAME_WIDTH = 255

SILVER = struct(("first_name", S), ("last_name", S), ("emp_no", L), ("dept_name", S), ("from_date", D),
                ("salary", I))
SILVER_KEY = ["emp_no", "from_date", "salary", "dept_name"]
GOLD = struct(("dept_name", S), ("salary", T.FloatType()))
SILVER_CHANGES = struct(*[(f.name, f.dataType) for f in SILVER.fields], ("rows_before", L), ("rows_after", L))
FINGERPRINTS = struct(("emp_no", L), ("rows", L), ("print", T.DecimalType(30, 0)))
GOLD_SUMS = struct(("dept_name", S), ("total", L), ("rows", L))
DATED_SILVER = struct(("first_name", S), ("last_name", S), ("emp_no", L), ("dept_name", S), ("title", S), ("salary", I),
                      ("valid_from", D), ("valid_to", D))
PAY_GAP = struct(("dept_name", S), ("title", S), ("women", L), ("men", L), ("median_women", DB), ("median_men", DB), ("gap", DB))
TURNOVER = struct(("dept_name", S), ("year", I), ("joiners", L), ("transfers_in", L), ("leavers", L), ("transfers_out", L),
                  ("persons_at_end", L))
PAYROLL_BY_MONTH = struct(("dept_name", S), ("month", D), ("persons", L), ("paid_persons", L), ("payroll", L))
EMPLOYEE_LOADS = struct(*[(f.name, f.dataType) for f in EMPLOYEES.fields], ("load_date", D))
EMPLOYEE_HISTORY = struct(("emp_no", L), ("first_name", S), ("last_name", S), ("hire_date", D), ("valid_from", D),
                          ("valid_to", D))

PLANES = struct(("pri_key", L), ("tailnum", S), ("year", SH), ("type", S), ("manufacturer", S), ("model", S),
                ("engines", SH), ("seats", SH), ("speed", S), ("engine", S))
FLEET_KEYS = struct(("pri_key", L), ("master_key", L))
PLANES_CSV = struct(*[(f.name, f.dataType) for f in PLANES.fields if f.name != "pri_key"])
PLANES_WAREHOUSE = struct(*[(f.name, L if isinstance(f.dataType, T.ShortType) else f.dataType)
                            for f in PLANES.fields])

STORE_BUDGET_DATA = struct(("StoreId", L), ("BusinessDate", D), ("BudgetLine", SH), ("Sales", DB),
                           ("sysDateModified", TS))
STORE_BUDGET = struct(*[(f.name, f.dataType) for f in STORE_BUDGET_DATA.fields], ("landed_file", S))
STORE_MONTH_SALES = struct(("StoreId", L), ("month", D), ("lines", L), ("lines_without_sales", L), ("sales", DB))
STORE_BUDGET_LINE = ["StoreId", "BusinessDate", "BudgetLine"]

CUSTOMERS = struct(("customer_id", L), ("name", S), ("state", S))
CUSTOMER_BATCHES = struct(("customer_id", L), ("name", S), ("state", S), ("batch_no", I))

# The largest key loaded so far, per bronze table.
LOAD_STATE = struct(("table_name", S), ("check_mark", L))

# The same marks as reporting tools see them.
CONFIGURATIONS = struct(("table_name", S), ("checkmark", L))

SYNC_CONFIG = struct(("job_name", S), ("check_mark", L), ("config_data", S))
# Settings held as JSON text in sync_config.config_data.
SYNC_SETTINGS = struct(("jdbc_hostname", S), ("jdbc_port", I), ("database", S), ("username", S),
                       ("password", S), ("table_", S), ("bucket", S))
