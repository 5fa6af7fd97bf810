"""Each read-only query compared with its reference SQL run by DuckDB over the same tables,
on the smallest scale and on the odd-rows copy (NULLs, repeats, repeated keys)."""

from __future__ import annotations

import pytest

from stratiform.plans import audits, customers, hr, hr_reports, store_budget
from tests.conftest import bag, duck_rows

HR = hr.HR_SOURCE_TABLES
SB = ["store_budget"]

CASES = [
    ("medallion_run", hr.medallion_run, hr.GOLD_AVERAGE_SQL, HR),
    ("silver_refresh", hr.silver_first_run, hr_reports.SILVER_SQL, HR),
    ("gold_refresh", hr.gold_first_run, hr_reports.GOLD_FIRST_RUN_SQL, HR),
    ("duplicate_rows", hr_reports.duplicate_rows, hr_reports.DUPLICATE_ROWS_SQL, HR),
    ("join_duplicate_rows", hr_reports.join_duplicate_rows, hr_reports.JOIN_DUPLICATE_ROWS_SQL, HR),
    ("duplicate_keys", hr_reports.duplicate_keys, hr_reports.DUPLICATE_KEYS_SQL, HR),
    ("join_duplicate_keys", hr_reports.join_duplicate_keys, hr_reports.JOIN_DUPLICATE_KEYS_SQL, HR),
    ("gold_highest_salary", hr_reports.gold_highest_salary, hr_reports.GOLD_HIGHEST_SALARY_SQL, HR),
    ("latest_dates", hr_reports.latest_dates, hr_reports.LATEST_DATES_SQL, HR),
    ("current_assignment", hr_reports.current_assignment, hr_reports.CURRENT_ASSIGNMENT_SQL, HR),
    ("union_all", hr_reports.union_stints, hr_reports.UNION_ALL_SQL, HR),
    ("check_domain", hr_reports.check_domain, hr_reports.CHECK_DOMAIN_SQL, HR),
    ("sorted_listing", hr_reports.sorted_listing, hr_reports.SORTED_LISTING_SQL, HR),
    ("missed_late_rows", hr_reports.missed_late_rows, hr_reports.MISSED_LATE_ROWS_SQL, HR),
    ("salary_history_gaps", hr_reports.salary_history_gaps, hr_reports.SALARY_HISTORY_GAPS_SQL, HR),
    ("check_not_null", hr_reports.check_not_null, hr_reports.CHECK_NOT_NULL_SQL, HR),
    ("check_length", hr_reports.check_length, hr_reports.CHECK_LENGTH_SQL, HR),
    ("check_unique", hr_reports.check_unique, hr_reports.CHECK_UNIQUE_SQL, HR),
    ("check_foreign_key", hr_reports.check_foreign_key, hr_reports.CHECK_FOREIGN_KEY_SQL, HR),
    ("data_quality_audit", hr_reports.data_quality_audit, hr_reports.DATA_QUALITY_AUDIT_SQL, HR),
    ("lowest_per_group", store_budget.lowest_per_group, store_budget.LOWEST_PER_GROUP_SQL, SB),
    ("latest_store_budget", store_budget.latest_store_budget, store_budget.LATEST_STORE_BUDGET_SQL, SB),
    ("store_budget_dedupe", store_budget.store_budget_dedupe, store_budget.STORE_BUDGET_DEDUPE_SQL, SB),
    ("lowest_per_group_latest", store_budget.lowest_per_group_latest, store_budget.LOWEST_PER_GROUP_LATEST_SQL, SB),
    ("file_lineage_report", store_budget.file_lineage_report, store_budget.FILE_LINEAGE_SQL, SB),
    ("dense_key", store_budget.dense_key, store_budget.DENSE_KEY_SQL, SB),
    ("store_budget_restatements", store_budget.store_budget_restatements,
     store_budget.STORE_BUDGET_RESTATEMENTS_SQL, SB),
    ("duplicate_tailnums", audits.duplicate_tailnums, audits.DUPLICATE_TAILNUMS_SQL, ["planes"]),
    ("row_count", audits.row_counts, audits.ROW_COUNT_SQL, audits.SOURCE_TABLES),
]


@pytest.mark.parametrize("folder", ["sf", "odd"])
@pytest.mark.parametrize("name,query,sql,tables", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, request, folder, name, query, sql, tables):
    source = request.getfixturevalue(folder)
    df = query(spark, source)
    got = bag(df.collect())
    expected = bag(duck_rows(source, sql, tables))
    assert len(got) == len(expected)
    assert got == expected


def test_sorted_listing_is_ordered(spark, sf):
    keys = [r.emp_no for r in hr_reports.sorted_listing(spark, sf).collect()]
    assert keys == sorted(keys)


def test_lowest_per_group_is_ordered_by_sales_descending(spark, sf):
    sales = [r.Sales for r in store_budget.lowest_per_group(spark, sf).collect()]
    assert sales == sorted(sales, reverse=True)


def test_upsert_batches_matches_reference_sql(spark, sf, tmp_path):
    got = bag(customers.upsert_batches(spark, sf, str(tmp_path / "c")).collect())
    assert got == bag(duck_rows(sf, customers.UPSERT_BATCHES_SQL, ["customer_batches"]))
