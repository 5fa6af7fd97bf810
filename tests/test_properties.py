"""Properties checked against brute-force versions: sequential upserts, mark replays, approximations,
dense keys under any partitioning, and plan shapes."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from stratiform import schemas
from stratiform.operators.aggregates import approx_distinct_keys
from stratiform.operators.merge import AmbiguousMergeError
from stratiform.operators.windows import dense_key
from stratiform.plans import audits, customers, hr, hr_maintenance, hr_reports, store_budget
from stratiform.sinks.workspace import Workspace
from stratiform.sources.tables import source_table
from tests.conftest import bag, plan_text


def upsert_by_hand(rows):
    """Apply customer batches in order with plain Python lists (the brute-force version).

    Returns the table after the last batch that applied and the batch that
    failed as ambiguous (None if all applied).
    """
    table = [r for r in rows if r[3] == 0]
    for b in sorted({r[3] for r in rows if r[3] != 0}):
        src = [r for r in rows if r[3] == b]
        by_key = {}
        for r in src:
            by_key.setdefault(r[0], []).append(r)
        target_keys = {r[0] for r in table if r[0] is not None}
        out = []
        for r in table:
            hits = by_key.get(r[0], []) if r[0] is not None else []
            if len(hits) > 1:
                return table, b
            out.append(hits[0] if hits else r)
        out.extend(r for r in src if r[0] is None or r[0] not in target_keys)
        table = out
    return table, None


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_upsert_batches_equals_sequential_python(spark, request, folder, tmp_path):
    source = request.getfixturevalue(folder)
    rows = [tuple(r) for r in source_table(spark, source, "customer_batches").collect()]
    expected, failed = upsert_by_hand(rows)
    root = str(tmp_path / "c")
    if failed is None:
        got = customers.upsert_batches(spark, source, root)
    else:
        with pytest.raises(AmbiguousMergeError):
            customers.upsert_batches(spark, source, root)
        ws = Workspace(spark, root)
        assert int(ws.table("customers").progress) < failed
        got = ws.read("customers")
    assert bag(got.collect()) == bag(expected)


def test_upsert_batches_restart_skips_applied_batches(spark, sf, tmp_path):
    rows = customers.batches(spark, sf)
    ws = Workspace(spark, str(tmp_path / "c"))
    assert customers.apply_batches(ws, rows, upto=5) == 5
    first = ws.table("customers").version
    resumed = Workspace(spark, ws.root)
    last = customers.apply_batches(resumed, rows)
    assert last == max(r[0] for r in rows.select("batch_no").distinct().collect())
    assert resumed.table("customers").version == first + (last - 5)
    assert bag(resumed.read("customers").collect()) == bag(customers.upsert_batches(spark, sf).collect())


def test_incremental_replay_against_python(spark, sf, tmp_path):
    salaries = [tuple(r) for r in source_table(spark, sf, "salaries").collect()]
    cuts = ["1995-01-01", "2005-01-01", "2015-01-01", None]
    snaps_df = [source_table(spark, sf, "salaries").where(F.col("from_date") < F.lit(c).cast("date"))
                if c else source_table(spark, sf, "salaries") for c in cuts]
    got = [tuple(r) for r in hr_maintenance.replay_loads(spark, snaps_df, Workspace(spark, str(tmp_path / "r")))
           .orderBy("run").collect()]
    import datetime as dt
    bronze, mark, expected = [], None, []
    for i, c in enumerate(cuts, start=1):
        snap = [r for r in salaries if c is None or (r[2] is not None and r[2] < dt.date.fromisoformat(c))]
        take = [r for r in snap if None not in r and (mark is None or r[0] > mark)]
        bronze.extend(take)
        mark = max([r[0] for r in bronze], default=mark)
        clean = [r for r in snap if None not in r]
        from collections import Counter
        missed = sum((Counter(clean) - Counter(bronze)).values())
        expected.append((i, len(take), mark, missed))
    assert got == expected


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_approx_distinct_within_five_percent(spark, request, folder):
    source = request.getfixturevalue(folder)
    report = {r.table_name: r for r in audits.approx_duplicate_audit(spark, source).collect()}
    for table, keys in audits.DUPLICATE_SCREEN_KEYS:
        df = source_table(spark, source, table)
        exact = df.select(*keys).distinct().count()
        assert report[table].rows == df.count()
        assert abs(report[table].distinct_keys - exact) <= 0.05 * exact


def test_approx_distinct_counts_null_parts_as_values(spark):
    df = spark.createDataFrame([(None, 1), (1, None), (None, None), (None, None), (1, 1)], "a long, b long")
    assert approx_distinct_keys(df, ["a", "b"]).first().distinct_keys == 4


def test_approx_percentiles_within_two_percent(spark, sf):
    silver = hr.silver_view(spark, sf)
    exact = {}
    for dept, values in silver.groupBy("dept_name").agg(F.collect_list("salary").alias("v")).collect():
        v = sorted(values)
        exact[dept] = (v[math.ceil(0.5 * len(v)) - 1], v[math.ceil(0.9 * len(v)) - 1])
    for r in hr_reports.approx_salary_percentiles(spark, sf).collect():
        med, p90 = exact[r.dept_name]
        assert abs(r.median_salary - med) <= 0.02 * abs(med)
        assert abs(r.p90_salary - p90) <= 0.02 * abs(p90)


def test_dense_key_does_not_depend_on_partitioning(spark, sf):
    sb = source_table(spark, sf, "store_budget")
    one = bag(dense_key(sb.coalesce(1), store_budget.TOTAL_ORDER).collect())
    many = bag(dense_key(sb.repartition(7), store_budget.TOTAL_ORDER).collect())
    assert one == many
    keys = sorted(r[-1] for r in one)
    assert keys == list(range(len(keys)))


def test_partitioned_write_prunes_partitions(spark, sf, tmp_path):
    report = hr_maintenance.partitioned_write(spark, sf, str(tmp_path / "p"))
    assert sum(r.rows for r in report.collect()) == source_table(spark, sf, "employees").count()
    table = hr_maintenance.read_partitioned(spark, str(tmp_path / "p" / "bronze_employees"))
    plan = plan_text(spark, table.where("hire_date >= date'1990-01-01' AND hire_date < date'1991-01-01'"))
    assert "PartitionFilters: [isnotnull(hire_date" in plan


def test_silver_join_broadcasts_departments(spark, sf):
    plan = plan_text(spark, hr.silver_view(spark, sf))
    assert "BroadcastHashJoin" in plan


def test_load_batch_filter_reaches_the_scan(spark, sf):
    batch = source_table(spark, sf, "salaries").where(F.col("emp_no") > 10500)
    plan = plan_text(spark, batch)
    assert "PushedFilters: [IsNotNull(emp_no), GreaterThan(emp_no,10500)]" in plan


def test_medallion_rerun_changes_nothing_on_clean_tables(spark, tmp_path):
    from tests import hand_tables
    from tests.conftest import write_tables
    folder = write_tables(spark, tmp_path / "src", hand_tables.hr_tables())
    root = str(tmp_path / "m")
    first = bag(hr.medallion_run(spark, folder, root).collect())
    assert bag(hr.medallion_run(spark, folder, root).collect()) == first
    assert Workspace(spark, root).read("silver").count() == 5


def test_bronze_rerun_adds_nothing(spark, sf, tmp_path):
    root = str(tmp_path / "b")
    hr.bronze_load_report(spark, sf, root)
    ws = Workspace(spark, root)
    sizes = {t: ws.read(hr.bronze(t)).count() for t in schemas.KEYED_HR_TABLES}
    again = {r.table_name: r.rows_loaded for r in hr.bronze_load_report(spark, sf, root).collect()}
    assert all(again[t] == 0 for t in schemas.KEYED_HR_TABLES)
    ws = Workspace(spark, root)
    assert {t: ws.read(hr.bronze(t)).count() for t in schemas.KEYED_HR_TABLES} == sizes


def test_silver_rerun_on_repeated_keys_fails_and_keeps_silver(spark, sf, tmp_path):
    root = str(tmp_path / "s")
    hr.bronze_load_report(spark, sf, root)
    ws = Workspace(spark, root)
    first = hr.silver_refresh(spark, ws).count()
    with pytest.raises(AmbiguousMergeError):
        hr.silver_refresh(spark, ws)
    assert Workspace(spark, root).read("silver").count() == first


def test_dense_key_plan_has_no_global_window(spark, sf):
    plan = plan_text(spark, store_budget.dense_key(spark, sf))
    assert "Window" not in plan
    assert "BroadcastExchange" not in plan


def test_duplicate_positions_for_a_crowded_key_match_python(spark):
    from stratiform.operators.windows import duplicate_rows
    # One key holds most rows, with many distinct rows and repeats (made up for the test).
    rows = [(1, f"n{i % 37:02d}", i % 5) for i in range(400)] + [(k, "x", 0) for k in range(2, 40)]
    rows += [(None, "z", 1), (None, "z", 1), (None, "a", 2)]
    df = spark.createDataFrame(rows, "k long, name string, v long").repartition(6)
    got = bag(duplicate_rows(df, ["k"], ["name", "v"]).collect())
    expected = []
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    for key_rows in by_key.values():
        ordered = sorted(key_rows, key=lambda r: (r[1], r[2]))
        expected.extend(r + (i,) for i, r in enumerate(ordered, start=1) if i >= 2)
    assert got == bag(expected)


def test_ordered_context_for_a_crowded_key_matches_python(spark):
    from stratiform.operators.windows import ordered_context
    # One key holds most rows so it spans several range pieces (made up for the test).
    rows = [(1, i, i * 10) for i in range(300)] + [(k, 0, k) for k in range(2, 30)] + [(None, 1, 5), (None, 2, 6)]
    df = spark.createDataFrame(rows, "k long, o long, v long").repartition(5)
    got = bag(ordered_context(df, ["k"], ["o"], previous=["v"], following=["o"], position="pos").collect())
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    expected = []
    for key_rows in by_key.values():
        ordered = sorted(key_rows, key=lambda r: r[1])
        for i, r in enumerate(ordered):
            expected.append(r + (ordered[i - 1][2] if i > 0 else None,
                                 ordered[i + 1][1] if i + 1 < len(ordered) else None, i + 1))
    assert got == bag(expected)


def test_row_slice_matches_python(spark):
    from stratiform.operators.sorting import row_slice
    df = spark.range(50).select((F.col("id") * 7 % 50).alias("k")).repartition(4)
    assert [r.k for r in row_slice(df, ["k"], 10, 5).orderBy("k").collect()] == [10, 11, 12, 13, 14]


def test_old_version_reads_only_its_folders(spark, tmp_path):
    from stratiform.sinks.workspace import LOADS
    ws = Workspace(spark, str(tmp_path / "w"))
    ws.create("t", schemas.SALARIES, LOADS)
    import datetime as dt
    for k in range(3):
        ws.commit([ws.stage_append("t", spark.createDataFrame([(k, 1, dt.date(2000, 1, 1), dt.date(9999, 1, 1))],
                                                                 schemas.SALARIES))])
    plan = plan_text(spark, ws.read("t", 1))
    assert "load_id=1" in plan and "load_id=2" not in plan and "load_id=3" not in plan
