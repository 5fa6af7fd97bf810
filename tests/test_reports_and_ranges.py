"""Fleet, pay-gap and revision reports against reference SQL, references checked in one pass, CSV slices and even database ranges."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from stratiform import schemas
from stratiform.operators.quality import check_foreign_key
from stratiform.plans import fleet, hr, pay_gap, sales_revisions, sync
from stratiform.sinks.workspace import Workspace
from stratiform.sources.jdbc import even_cuts, range_predicates
from tests.conftest import bag, duck_rows, plan_text, write_tables
from tests.hand_tables import hr_tables

CASES = [
    (fleet.fleet_master, fleet.FLEET_MASTER_SQL, ["planes"]),
    (pay_gap.pay_gap_report, pay_gap.PAY_GAP_SQL, hr.HR_SOURCE_TABLES),
    (sales_revisions.sales_revision_triangle, sales_revisions.SALES_REVISION_TRIANGLE_SQL, ["store_budget"]),
]


def rounded(rows) -> list:
    """Sums of doubles depend on their order, so they are compared to 10 digits."""
    return bag([tuple(float(f"{v:.10g}") if isinstance(v, float) else v for v in r) for r in rows])


@pytest.mark.parametrize("folder", ["sf", "odd"])
@pytest.mark.parametrize("job,sql,tables", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, folder, job, sql, tables):
    source = request.getfixturevalue(folder)
    got = rounded(job(spark, source).collect())
    assert got == rounded(duck_rows(source, sql, tables)) and got


def test_every_plane_has_a_master_key_and_a_warehouse_table_is_not_written_twice(spark, tmp_path):
    rows = [(1, "N1", 1990, " jet ", "boeing", "NA", 2, None, "90", ""), (2, "N1", None, "NA", None, "b", 2, 5, "fast", "x"),
            (3, "N2", 1, None, None, None, None, None, None, None)]
    source, target = write_tables(spark, tmp_path / "in", {"planes": (rows, schemas.PLANES)}), {"path": str(tmp_path / "warehouse")}
    got = fleet.fleet_master(spark, source, str(tmp_path / "ws"), "json", target).where("tailnum = 'N1'").first()
    assert (got.pri_key, got.type, got.manufacturer, got.model, got.seats, got.speed, got.engine, got.copies) == (1, "jet", "BOEING", "b", 5, 90, "x", 2)
    assert bag(Workspace(spark, str(tmp_path / "ws")).read(fleet.FLEET_KEYS).collect()) == [(1, 1), (2, 1), (3, 3)]
    with pytest.raises(Exception, match="(?i)already exists"):
        fleet.fleet_master(spark, source, str(tmp_path / "ws"), "json", target)


def test_references_are_checked_with_one_read_per_table(spark, tmp_path):
    folder = write_tables(spark, tmp_path, hr_tables())
    tables = {t: spark.read.parquet(f"{folder}/{t}.parquet") for t in hr.HR_SOURCE_TABLES}
    tables["salaries"] = tables["salaries"].unionByName(tables["salaries"].withColumn("emp_no", F.lit(77).cast("long")))
    report = check_foreign_key({**tables, "salaries": tables["salaries"]}, schemas.HR_REFERENCES)
    found = {(r.child_table, r.child_column): (r.orphan_rows, r.orphan_keys) for r in report.collect()}
    assert found.pop(("salaries", "emp_no")) == (4, 1) and len(found) == 5 and set(found.values()) == {(0, 0)}
    plan = plan_text(spark, report)
    assert sum("Location" in line and "employees.parquet" in line for line in plan.splitlines()) == 1


@pytest.fixture
def small_pieces(spark):
    """Files are read in pieces of about 300 bytes."""
    conf = {"spark.sql.files.maxPartitionBytes": "300", "spark.sql.files.openCostInBytes": "0"}
    before = {k: spark.conf.get(k) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_csv_slices_follow_file_order_without_a_sort(spark, tmp_path, small_pieces):
    lines = [f"N{i},{1900 + i % 100},T,M,{'m' * (i % 40)},2,10,NA,jet" for i in range(700)]
    for name, part in (("a", lines[:450]), ("b", []), ("c", lines[450:])):
        (tmp_path / f"{name}.csv").write_text("".join(f"{x}\n" for x in part))
    for offset, n in ((0, 5), (440, 30), (690, 500), (900, 5), (0, 700)):
        got = sync.csv_rows(spark, str(tmp_path), schemas.PLANES_CSV, offset, n)
        assert sorted((r["_pos"], r.tailnum) for r in got.collect()) == [(i, f"N{i}") for i in range(700)[offset:offset + n]]
    assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 10
    assert "rangepartitioning" not in plan_text(spark, got)


def test_database_ranges_hold_every_row_once_in_similar_numbers(spark):
    draw = random.Random(3)
    keys = [int(draw.paretovariate(0.3)) % 10**15 for _ in range(20_000)] + [5_000_000_000] * 3000

    def count(lower, upper, width):
        pieces: dict = {}
        for k in keys:
            if lower < k <= upper:
                pieces[(k - lower - 1) // width] = pieces.get((k - lower - 1) // width, 0) + 1
        return list(pieces.items())

    predicates = range_predicates("k", even_cuts(count, 0, max(keys), 8))
    table = spark.createDataFrame([(k,) for k in [*keys, None, -4]], "k long")
    sizes = table.agg(*[F.count_if(F.expr(p)) for p in predicates]).first()
    assert sum(sizes) == len(keys) + 2 and len(sizes) >= 6
    assert max(sizes) <= 1.6 * len(keys) / 8 + 3000
    assert range_predicates("k", even_cuts(count, max(keys), max(keys) + 5, 8)) == ["1 = 1"]
