"""Stream jobs: results equal the batch computation, and a stop inside a batch neither loses nor repeats rows."""

from __future__ import annotations

import uuid

import datetime as dt

import pytest

from stratiform import schemas
from stratiform.plans import store_budget
from stratiform.sinks.workspace import Workspace
from stratiform.streaming import file_streams
from tests.conftest import bag, d


def _ts(day, hour=0):
    return dt.datetime(2021, 1, day, hour)


# Made-up landed store-budget rows: a repeat, a re-delivery, a restatement and a late row.
FILES = {
    "data_sample0.snappy.parquet": [(1, d(2021, 1, 1), 1, 1500.0, _ts(2)), (2, d(2021, 1, 1), 1, 1200.0, _ts(2)),
                                    (2, d(2021, 1, 1), 1, 1200.0, _ts(2))],
    "data_sample1000.snappy.parquet": [(1, d(2021, 1, 1), 1, 1100.0, _ts(5)), (3, d(2021, 1, 2), 1, None, _ts(3))],
    "data_sample0_retry.snappy.parquet": [(2, d(2021, 1, 1), 1, 1200.0, _ts(2))],
    "data_sample2000.snappy.parquet": [(1, d(2021, 1, 1), 1, 900.0, _ts(1)), (4, d(2021, 1, 2), 2, 1000.0, _ts(3)),
                                       (5, d(2021, 1, 2), 1, 1300.0, _ts(4))],
}


def land(spark, tmp_path, landing, files):
    landing.mkdir(exist_ok=True)
    for name, rows in files.items():
        staging = tmp_path / f"staging-{name}-{uuid.uuid4().hex}"
        spark.createDataFrame(rows, schemas.STORE_BUDGET_DATA).coalesce(1).write.parquet(
            str(staging))
        next(p for p in staging.iterdir() if p.name.startswith("part-")).rename(landing / name)


def all_rows(spark, files):
    rows = [r + (name,) for name, rs in files.items() for r in rs]
    return spark.createDataFrame(rows, schemas.STORE_BUDGET)


def failing_once(monkeypatch, at_call):
    """Make the ``at_call``-th catalog commit fail once, as a stop inside a micro-batch would."""
    original = Workspace.commit
    calls = {"n": 0}

    def commit(self, staged=(), progress=None):
        calls["n"] += 1
        if calls["n"] == at_call:
            raise RuntimeError("stopped inside a batch (made up for the test)")
        return original(self, staged, progress)
    monkeypatch.setattr(Workspace, "commit", commit)


@pytest.fixture()
def landed(spark, tmp_path):
    landing = tmp_path / "landing"
    land(spark, tmp_path, landing, FILES)
    return landing


def test_ingest_stream_survives_a_stop_inside_a_batch(spark, tmp_path, landed, monkeypatch):
    ws = Workspace(spark, str(tmp_path / "ws"))
    ckpt = str(tmp_path / "ckpt")
    failing_once(monkeypatch, 3)
    with pytest.raises(Exception):
        file_streams.ingest_stream(spark, str(landed), ws, ckpt, max_files=1)
    monkeypatch.undo()
    out = file_streams.ingest_stream(spark, str(landed), Workspace(spark, ws.root), ckpt, max_files=1)
    assert bag(out.collect()) == bag(all_rows(spark, FILES).collect())


def test_ingest_stream_takes_new_files_and_ignores_replaced_ones(spark, tmp_path, landed):
    ws = Workspace(spark, str(tmp_path / "ws"))
    ckpt = str(tmp_path / "ckpt")
    file_streams.ingest_stream(spark, str(landed), ws, ckpt, max_files=2)
    extra = {"data_sample3000.snappy.parquet": [(9, d(2021, 1, 3), 1, 2000.0, _ts(4))]}
    (landed / "data_sample0.snappy.parquet").unlink()
    land(spark, tmp_path, landed, {"data_sample0.snappy.parquet": [(7, d(2021, 1, 9), 1, 1.0, _ts(9))], **extra})
    out = file_streams.ingest_stream(spark, str(landed), Workspace(spark, ws.root), ckpt, max_files=2)
    assert bag(out.collect()) == bag(all_rows(spark, {**FILES, **extra}).collect())


def test_dedupe_stream_keeps_one_row_per_fact(spark, tmp_path, landed, monkeypatch):
    ckpt = str(tmp_path / "ckpt")
    ws = Workspace(spark, str(tmp_path / "ws"))
    failing_once(monkeypatch, 3)
    with pytest.raises(Exception):
        file_streams.dedupe_stream(spark, str(landed), ws, ckpt, max_files=1)
    monkeypatch.undo()
    out = file_streams.dedupe_stream(spark, str(landed), Workspace(spark, ws.root), ckpt, max_files=1)
    expected = all_rows(spark, FILES).select(*store_budget.FACT).distinct()
    assert bag(out.collect()) == bag(expected.collect())


@pytest.mark.parametrize("files_per_batch", [1, 3])
def test_latest_stream_equals_batch_latest(spark, tmp_path, landed, files_per_batch):
    out = file_streams.latest_stream(spark, str(landed), Workspace(spark, str(tmp_path / "ws")),
                                     str(tmp_path / "ckpt"), max_files=files_per_batch)
    expected = store_budget.latest_lines(all_rows(spark, FILES), with_versions=False)
    assert bag(out.collect()) == bag(expected.collect())


def test_lowest_stream_survives_a_stop_and_equals_batch_lows(spark, tmp_path, landed, monkeypatch):
    ckpt = str(tmp_path / "ckpt")
    ws = Workspace(spark, str(tmp_path / "ws"))
    failing_once(monkeypatch, 4)
    with pytest.raises(Exception):
        file_streams.lowest_stream(spark, str(landed), ws, ckpt, max_files=1)
    monkeypatch.undo()
    out = file_streams.lowest_stream(spark, str(landed), Workspace(spark, ws.root), ckpt, max_files=1)
    from stratiform.operators.windows import lowest_per_group
    expected = lowest_per_group(all_rows(spark, FILES), "BusinessDate", "Sales", 1000,
                                ["StoreId", "BusinessDate", "Sales"], order_desc=False)
    assert bag(out.collect()) == bag(expected.collect())
    assert bag((r.StoreId, r.BusinessDate.day) for r in out.collect()) == [(1, 1), (5, 2)]


def test_bronze_append_stream_rejects_nulls_exactly_once(spark, tmp_path, monkeypatch):
    landing = tmp_path / "landing"
    rows = [(i % 5 + 1, 100 * i, d(2000 + i), d(9999)) for i in range(12)] + [(3, None, d(2001), d(9999))]
    spark.createDataFrame(rows, schemas.SALARIES).repartition(4).write.parquet(str(landing))
    ws = Workspace(spark, str(tmp_path / "ws"))
    ckpt = str(tmp_path / "ckpt")
    failing_once(monkeypatch, 2)
    with pytest.raises(Exception):
        file_streams.bronze_append_stream(spark, str(landing), ws, ckpt, max_files=1)
    monkeypatch.undo()
    out = file_streams.bronze_append_stream(spark, str(landing), Workspace(spark, ws.root), ckpt, max_files=1)
    assert bag(out.collect()) == bag(r for r in rows if None not in r)
    assert Workspace(spark, ws.root).read("bronze_salaries_rejects").count() == 1


def test_latest_stream_rewrites_its_table_less_often_than_batches_come(spark, tmp_path, monkeypatch):
    files = {f"f{i}.parquet": [(i, d(2021, 1, 1), 1, 1.0, _ts(2)), (0, d(2021, 1, 1), 1, float(i), _ts(i + 1))] for i in range(1, 9)}
    land(spark, tmp_path, tmp_path / "landing", files)
    ws, ckpt = Workspace(spark, str(tmp_path / "ws")), str(tmp_path / "ckpt")
    take = lambda: file_streams.latest_stream(spark, str(tmp_path / "landing"), ws, ckpt, max_files=1)
    failing_once(monkeypatch, 9)
    with pytest.raises(Exception):
        take()
    monkeypatch.undo()
    seen = file_streams.latest_now(ws).count()
    assert 2 < seen < 9 and ws.read("latest_store_budget").count() < seen
    assert bag(take().collect()) == bag(store_budget.latest_lines(all_rows(spark, files), with_versions=False).collect())
    assert ws.table("latest_store_budget").version < len(files)


def test_seen_facts_are_kept_on_disk_whatever_the_session_says(spark, tmp_path, landed):
    key = "spark.sql.streaming.stateStore.providerClass"
    heap = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    with file_streams.held_settings(spark, {key: heap}):
        file_streams.dedupe_stream(spark, str(landed), Workspace(spark, str(tmp_path / "ws")), str(tmp_path / "ckpt"))
        assert spark.conf.get(key) == heap
    assert "RocksDBStateStoreProvider" in (tmp_path / "ckpt" / "offsets" / "0").read_text()
    assert list((tmp_path / "ckpt" / "state").rglob("*.changelog"))


def test_files_of_a_batch_are_looked_up_by_one_task_per_core(spark, tmp_path, landed):
    key, found = "spark.sql.sources.parallelPartitionDiscovery.parallelism", []
    stream = file_streams.read_landing(spark, str(landed), schemas.STORE_BUDGET_DATA)
    before = spark.conf.get(key)
    file_streams.run_to_end(stream, lambda batch, _: found.append(spark.conf.get(key)), str(tmp_path / "ckpt"))
    assert found == [str(spark.sparkContext.defaultParallelism)] and spark.conf.get(key) == before


def test_lowest_stream_writes_one_file_per_month(spark, tmp_path):
    files = {f"f{i}.parquet": [(i, d(2021, 1, 1), 1, 1200.0, _ts(2)), (i, d(2021, 2, 1), 1, 1300.0, _ts(3))] for i in range(3)}
    land(spark, tmp_path, tmp_path / "landing", files)
    out = file_streams.lowest_stream(spark, str(tmp_path / "landing"), Workspace(spark, str(tmp_path / "ws")), str(tmp_path / "ckpt"))
    assert out.count() == 6 and len(out.inputFiles()) == 2
