"""The silver join, gold averages, duplicate audits, current assignment and daily lows on hand-sized tables."""

from __future__ import annotations

import pytest

from stratiform.plans import hr, hr_reports, store_budget
from tests import hand_tables as H
from tests.conftest import bag, write_tables


@pytest.fixture(scope="module")
def hand(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("hand")
    tables = H.hr_tables()
    tables["store_budget"] = H.store_budget()
    return write_tables(spark, folder, tables)


def test_silver_fan_out(spark, hand):
    rows = bag(hr.silver_view(spark, hand).collect())
    assert len(rows) == 5
    assert sorted(r[2] for r in rows) == [1, 1, 1, 1, 2]


def test_gold_average_and_maximum(spark, hand):
    gold = dict(bag(hr.gold_first_run(spark, hand).collect()))
    assert gold == {"Lab": 150.0, "Ops": pytest.approx(233.3333282470703, abs=0)}
    assert gold["Ops"] == 233.3333282470703
    highest = dict(bag(hr_reports.gold_highest_salary(spark, hand).collect()))
    assert highest == {"Lab": 200, "Ops": 400}


def test_duplicate_audits(spark, hand):
    surplus = bag(hr_reports.duplicate_rows(spark, hand).collect())
    assert len(surplus) == 2 and all(r[-1] == 2 for r in surplus)
    # Ordered by dept_name within the key, so the surplus row is the Ops stint.
    assert {r[3] for r in surplus} == {"Ops"}
    assert hr_reports.duplicate_keys(spark, hand).count() == 0


def test_current_assignment(spark, hand):
    rows = bag(hr_reports.current_assignment(spark, hand).collect())
    assert [(r[0], r[1]) for r in rows] == [(1, "d002"), (2, "d001")]


def test_lowest_per_day(spark, hand):
    rows = store_budget.lowest_per_group(spark, hand).collect()
    assert [(r.StoreId, r.BusinessDate.day, r.Sales, r.Rank) for r in rows][0] == (1, 2, 3000.0, 1)
    assert bag((r.StoreId, r.BusinessDate.day) for r in rows) == [(1, 2), (2, 1), (3, 1)]


def test_medallion_matches_first_runs(spark, hand):
    assert bag(hr.medallion_run(spark, hand).collect()) == bag(hr.gold_first_run(spark, hand).collect())


def test_gated_load_refuses_dirty_tables_and_loads_clean_ones(spark, hand, sf, tmp_path):
    from stratiform.operators.quality import ConstraintViolation
    from stratiform.sinks import fs
    with pytest.raises(ConstraintViolation):
        hr.gated_bronze_load(spark, sf, str(tmp_path / "dirty"))
    assert not fs.exists(spark, str(tmp_path / "dirty"))
    report = {r.table_name: r.rows_loaded for r in hr.gated_bronze_load(spark, hand, str(tmp_path / "clean")).collect()}
    assert report["employees"] == 4 and report["salaries"] == 4
