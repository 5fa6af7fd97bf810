"""Layers that change after they were built: purges, publishing, monthly totals and a source with corrections."""

from __future__ import annotations

import datetime as dt
import random
from functools import reduce

import pytest
from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql import functions as F

from stratiform import schemas
from stratiform.plans import hr, month_sales, publishing, retention, silver_changes
from stratiform.sinks import fs
from stratiform.sinks.workspace import Workspace
from stratiform.sources.tables import source_tables
from tests.conftest import bag, d, duck_rows, write_tables
from tests.hand_tables import OPEN, hr_tables


def test_purged_persons_leave_every_version(spark, sf, tmp_path):
    tables, ws = source_tables(spark, sf, hr.HR_SOURCE_TABLES), Workspace(spark, str(tmp_path / "ws"))
    middle = tables["employees"].agg(F.expr("cast(median(emp_no) as long)")).first()[0]
    for part in (F.col("emp_no") <= middle, F.lit(True)):
        hr.bronze_load(spark, {t: df if t == "departments" else df.where(part) for t, df in tables.items()}, ws)
    hr.silver_refresh(spark, ws)
    hr.gold_refresh(spark, ws)
    marks, versions = hr.stored_marks(ws), {n: list(ws.versions(n)) for n in ws.state()}
    gone = retention.persons_gone(ws.read("bronze_salaries"), retention.CUTOFF)
    ids = {r[0] for r in gone.collect()}
    held = {n: bag(ws.read(n).where(~F.col("emp_no").isin(ids)).collect()) for n, t in ws.state().items() if "emp_no" in t.schema.names}
    first = {r.table_name: (r.rows_removed, r.rows_left) for r in retention.purge_persons(ws, gone).collect()}
    assert ids and first["salaries"][0] > 0 and first["silver"][0] > 0

    fresh = Workspace(spark, ws.root)
    for name in held:
        assert bag(fresh.read(name).collect()) == held[name]
        for version in versions[name]:
            assert fresh.read(name, version).where(F.col("emp_no").isin(ids)).isEmpty()
    assert hr.stored_marks(fresh) == marks and fresh.replaced_folders()
    assert bag(fresh.read(hr.GOLD).collect()) == bag(hr.gold_source(fresh.read(hr.SILVER)).collect())
    again = {r.table_name: (r.rows_removed, r.rows_left) for r in retention.purge_persons(fresh, retention.persons_gone(fresh.read("bronze_salaries"), retention.CUTOFF)).collect()}
    assert again == {t: (0, left) for t, (_, left) in first.items()}
    later = retention.purge_persons(fresh, retention.persons_gone(fresh.read("bronze_salaries"), "9999-12-31"))
    assert {r.rows_left for r in later.where("table_name in ('salaries', 'silver', 'gold')").collect()} == {0}


def test_a_stopped_purge_changes_nothing(spark, sf, tmp_path, monkeypatch):
    ws = Workspace(spark, str(tmp_path / "ws"))
    hr.medallion_run(spark, sf, ws.root)
    before = {n: bag(ws.read(n).collect()) for n in (hr.SILVER, hr.GOLD, "bronze_salaries")}

    def stop(*_, **__):
        raise RuntimeError("stopped (made up for the test)")
    monkeypatch.setattr(Workspace, "commit", stop)
    with pytest.raises(RuntimeError):
        retention.purge_persons(ws, retention.persons_gone(ws.read("bronze_salaries"), retention.CUTOFF))
    assert {n: bag(Workspace(spark, ws.root).read(n).collect()) for n in before} == before


def test_published_tables_follow_the_layers(spark, sf, tmp_path):
    report = publishing.publish_layers(spark, sf, str(tmp_path / "ws"))
    counts, ws = bag(report.collect()), Workspace(spark, str(tmp_path / "ws"))
    assert len(counts) == 9 and bag(publishing.publish(ws).collect()) == counts
    assert spark.table("bronze.employees").columns == [*schemas.EMPLOYEES.names, "load_id"]
    assert bag(spark.sql("SELECT * FROM gold.average_salaries").collect()) == bag(ws.read(hr.GOLD).collect())
    assert dict(spark.sql("SELECT * FROM bronze.configurations").collect()) == hr.stored_marks(ws)

    ws.commit([ws.stage_append("bronze_titles", ws.read("bronze_titles").limit(3))])
    retention.purge_persons(ws, retention.persons_gone(ws.read("bronze_salaries"), retention.CUTOFF))
    for source, (layer, table) in publishing.PUBLISHED.items():
        publishing.publish(ws)
        assert spark.table(f"{layer}.{table}").count() == ws.read(source).count()
    # Another workspace takes the names over.
    empty = Workspace(spark, str(tmp_path / "empty"))
    hr.create_layers(empty)
    assert {r.table_name: r.rows for r in publishing.publish(empty).collect() if r.rows} == {"configurations": 5}


@pytest.mark.parametrize("seed", [1, 2])
def test_month_totals_equal_a_recount_in_any_file_order(spark, tmp_path, monkeypatch, seed):
    draw, rows = random.Random(seed), []
    for _ in range(300):  # few lines, so most are restated
        rows.append((draw.randint(1, 3), d(2021, draw.randint(1, 4), draw.randint(1, 3)), draw.randint(1, 3), draw.choice([None, 0.0, -5.5, 100.25, 7.0]),
                     dt.datetime(2021, 5, draw.randint(1, 28)), f"f{draw.randint(0, 5)}"))
    spark.createDataFrame(rows, schemas.STORE_BUDGET).coalesce(1).write.parquet(str(tmp_path / "all" / "store_budget.parquet"))
    want = bag(duck_rows(str(tmp_path / "all"), month_sales.STORE_MONTH_SALES_SQL.replace("store_budget)", "read_parquet('%s/store_budget.parquet/*.parquet'))" % (tmp_path / "all")), []))
    landing, archive, ws = tmp_path / "in", tmp_path / "done", Workspace(spark, str(tmp_path / "ws"))
    landing.mkdir()

    def land(name):
        made = tmp_path / f"made-{name}"
        spark.createDataFrame([r[:5] for r in rows if r[5] == name], schemas.STORE_BUDGET_DATA).coalesce(1).write.parquet(str(made))
        next(made.glob("part-*")).rename(landing / name)
    names = [f"f{i}" for i in draw.sample(range(6), 6)]
    take = lambda: month_sales.take_landed_sales(spark, str(landing), ws, str(archive))
    land(names[0])
    take()
    land(names[1])
    with monkeypatch.context() as patched, pytest.raises(RuntimeError):  # stops after the load, before archiving

        def stop(*_):
            raise RuntimeError("stopped (made up for the test)")
        patched.setattr(fs, "archive_all", stop)
        take()
    for name in names[2:]:
        land(name)
    assert bag(take().collect()) == want == bag(take().collect())
    assert ws.read(month_sales.WAREHOUSE).count() == len(rows) and "month" in ws.read(month_sales.WAREHOUSE).columns
    assert sorted(p.name for p in archive.iterdir() if p.name[0] != ".") == sorted(names)


def test_silver_and_gold_follow_a_changing_source(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(silver_changes, "RANGE", 2)
    tables = {t: spark.createDataFrame(*v) for t, v in hr_tables().items()}
    ws = Workspace(spark, str(tmp_path / "ws"))

    def check(now, before):
        changes = silver_changes.follow_source(ws, now)
        fresh = hr.silver_source(now)[0].select(*schemas.SILVER.names)
        assert bag(ws.read(hr.SILVER).collect()) == bag(fresh.collect())
        assert bag(ws.read(hr.GOLD).collect()) == bag(hr.gold_source(fresh).collect())
        count = lambda df, a, b: df.select("*", F.lit(a).alias("a"), F.lit(b).alias("b"))
        want = reduce(DataFrame.union, [count(before, 1, 0), count(fresh, 0, 1)]).groupBy(*schemas.SILVER.names).agg(F.sum("a"), F.sum("b")).where("sum(a) <> sum(b)")
        assert bag(changes.collect()) == bag(want.collect())
        assert silver_changes.follow_source(ws, now).isEmpty()
        return spark.createDataFrame(fresh.collect(), schemas.SILVER)

    silver = check(tables, spark.createDataFrame([], schemas.SILVER))
    untouched = {e for e in ws.table(hr.SILVER).data if e.endswith("=1")}
    corrected = tables | {"employees": tables["employees"].withColumn("last_name", F.when(F.col("emp_no") == 1, "New").otherwise(F.col("last_name"))),
                          "salaries": tables["salaries"].unionByName(tables["salaries"].where("emp_no = 1"))}
    silver = check(corrected, silver)
    assert untouched and untouched <= set(ws.table(hr.SILVER).data)  # persons 2 and 3 did not change
    silver = check(tables | {"departments": tables["departments"].where("dept_no <> 'd001'")}, silver)
    check({t: df.limit(0) for t, df in tables.items()}, silver)
    assert ws.read(hr.GOLD).isEmpty()


def test_later_runs_merge_only_changed_persons_into_silver(spark, tmp_path):
    ws, tables = Workspace(spark, str(tmp_path / "ws")), hr_tables()
    source = write_tables(spark, tmp_path / "first", tables)
    hr.medallion_run(spark, source, ws.root)
    first = Workspace(spark, ws.root).table(hr.SILVER).data
    new = {"employees": (9, d(1970), "First9", "Last9", "F", d(2001)), "dept_emp": (9, "d001", d(2001), OPEN), "salaries": (9, 50, d(2001), OPEN)}
    grown = {t: (rows + [new[t]] if t in new else rows, schema) for t, (rows, schema) in tables.items()}
    source = write_tables(spark, tmp_path / "second", grown)
    hr.medallion_run(spark, source, ws.root)
    again = Workspace(spark, ws.root)
    whole = bag(hr.silver_first_run(spark, source).collect())
    assert bag(again.read(hr.SILVER).collect()) == whole and set(first) < set(again.table(hr.SILVER).data)

    late = spark.createDataFrame([(2, 450, d(2002), OPEN)], schemas.SALARIES)  # a known person's row, as a backfill brings it
    again.commit([again.stage_append(hr.bronze("salaries"), late)])
    hr.refresh_changed_persons(spark, again)
    assert bag(again.read(hr.SILVER).collect()) == bag(whole + [("First2", "Last2", 2, "Ops", d(2002), 450)])
    assert not set(first) & set(again.table(hr.SILVER).data) and hr.silver_is_current(again)


def test_landed_sales_are_read_as_one_folder(spark, tmp_path, monkeypatch):
    landing, paths = tmp_path / "in", []
    row = (1, d(2021), 1, 5.0, dt.datetime(2021, 5, 1))
    spark.createDataFrame([row] * 3, schemas.STORE_BUDGET_DATA).repartition(3).write.parquet(str(landing))
    read = DataFrameReader.parquet
    monkeypatch.setattr(DataFrameReader, "parquet", lambda self, *found, **more: paths.extend(found) or read(self, *found, **more))
    totals = month_sales.take_landed_sales(spark, str(landing), Workspace(spark, str(tmp_path / "ws")), str(landing / "processed"))
    assert [tuple(r) for r in totals.collect()] == [(1, d(2021), 1, 0, 5.0)]
    assert [p for p in paths if p.startswith(str(landing))] == [str(landing)]
    assert not fs.names(spark, str(landing)) and len(fs.names(spark, str(landing / "processed"))) == 3


def test_rows_of_one_folder_are_rewritten_by_several_tasks(spark, tmp_path):
    ws = Workspace(spark, str(tmp_path / "ws"))
    rows = spark.range(400).selectExpr("id AS emp_no")
    ws.create("persons", rows.schema, "loads")
    ws.commit([ws.stage_append("persons", rows.repartition(4))])
    gone = spark.range(10).selectExpr("id AS emp_no").persist()
    gone.count()
    ws.commit(moved=ws.rewrite_without("persons", gone, "emp_no"))
    gone.unpersist()
    assert ws.read("persons").count() == 390 and len(ws.read("persons").inputFiles()) > 1
