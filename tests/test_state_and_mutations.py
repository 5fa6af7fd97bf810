"""Marks, retries, merges, schema evolution, versions, cascades, chunking, file order and CSV slices."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from stratiform import schemas
from stratiform.operators.merge import AmbiguousMergeError, ambiguity_as_error, merge_all, merge_upsert
from stratiform.plans import customers, hr, hr_maintenance, store_budget, sync
from stratiform.plans.files import file_ingest
from stratiform.sinks.fs import file_id
from stratiform.sinks.workspace import LOADS, SNAPSHOT, Workspace
from tests import hand_tables as H
from tests.conftest import bag, d, write_tables

OPEN = d(9999)


def _salaries(spark, keys):
    return spark.createDataFrame([(k, 100 + k, d(2000), OPEN) for k in keys], schemas.SALARIES)


def _ws(tmp_path, spark, name="ws"):
    return Workspace(spark, str(tmp_path / name))


def _load(spark, ws, df, mark=None):
    marks = {"salaries": mark} if mark is not None else None
    return hr.bronze_load(spark, {"salaries": df}, ws, marks=marks, tables=("salaries",),
                          copy_departments=False).first()


def test_first_load_unset_mark_and_zero_mark(spark, tmp_path):
    src = _salaries(spark, [0, 1, 2])
    ws = _ws(tmp_path, spark, "a")
    r = _load(spark, ws, src)
    assert (r.rows_loaded, r.checkmark) == (3, 2)
    ws0 = _ws(tmp_path, spark, "b")
    r0 = _load(spark, ws0, src, mark=0)
    assert (r0.rows_loaded, r0.checkmark) == (2, 2)
    again = _load(spark, ws, src)
    assert (again.rows_loaded, again.checkmark) == (0, 2)
    assert ws.read("bronze_salaries").count() == 3


def test_late_child_row_is_missed(spark, tmp_path):
    ws = _ws(tmp_path, spark)
    _load(spark, ws, _salaries(spark, [0, 1, 2]))
    late = spark.createDataFrame([(1, 500, d(2005), OPEN), (3, 700, d(2005), OPEN)], schemas.SALARIES)
    r = _load(spark, ws, _salaries(spark, [0, 1, 2]).unionByName(late))
    assert r.rows_loaded == 1 and r.checkmark == 3
    assert bag(ws.read("bronze_salaries").where("from_date = date'2005-01-01'").select("emp_no").collect()) == [(3,)]


def test_stop_between_append_and_mark_then_retry(spark, tmp_path):
    ws = _ws(tmp_path, spark)
    hr.create_layers(ws)
    src = _salaries(spark, [5, 6, 7])
    ws.stage_append("bronze_salaries", src, key="emp_no")  # written, never committed: the run stopped here
    assert ws.read("bronze_salaries").count() == 0
    r = _load(spark, Workspace(spark, ws.root), src)
    assert r.rows_loaded == 3
    assert Workspace(spark, ws.root).read("bronze_salaries").count() == 3


def test_batches_in_key_order_equal_one_load(spark, tmp_path):
    keys = list(range(20))
    one = _ws(tmp_path, spark, "one")
    _load(spark, one, _salaries(spark, keys))
    many = _ws(tmp_path, spark, "many")
    for lo in range(0, 20, 7):
        _load(spark, many, _salaries(spark, keys[: lo + 7]))
    assert bag(one.read("bronze_salaries").collect()) == bag(many.read("bronze_salaries").collect())


def _cust(spark, rows):
    return spark.createDataFrame(rows, schemas.CUSTOMERS)


def test_upsert_updates_inserts_and_overwrites_with_null(spark):
    out = merge_upsert(_cust(spark, [(1, "a", "X"), (2, "b", "Y")]), _cust(spark, [(2, None, "Z"), (3, "c", "W")]),
                       ["customer_id"], {"name": "name", "state": "state"},
                       {"customer_id": "customer_id", "name": "name", "state": "state"})
    assert bag(out.collect()) == bag([(1, "a", "X"), (2, None, "Z"), (3, "c", "W")])


def test_ambiguous_match_fails_and_keeps_target(spark, tmp_path):
    ws = _ws(tmp_path, spark)
    ws.ensure("c", schemas.CUSTOMERS, SNAPSHOT)
    ws.commit([ws.stage_snapshot("c", _cust(spark, [(2, "b", "Y")]))])
    with pytest.raises(AmbiguousMergeError):
        with ambiguity_as_error():
            ws.stage_snapshot("c", merge_all(ws.read("c"), _cust(spark, [(2, "x", "A"), (2, "y", "B")]),
                                             ["customer_id"]))
    assert bag(Workspace(spark, ws.root).read("c").collect()) == [(2, "b", "Y")]


def test_repeated_new_key_and_null_keys(spark):
    out = merge_all(_cust(spark, [(None, "t", "T"), (1, "a", "A")]),
                    _cust(spark, [(9, "n", "N"), (9, "n", "N"), (None, "s", "S")]), ["customer_id"])
    assert bag(out.collect()) == bag([(1, "a", "A"), (9, "n", "N"), (9, "n", "N"), (None, "t", "T"),
                                      (None, "s", "S")])


def test_repeated_target_rows_are_each_updated(spark):
    out = merge_all(_cust(spark, [(4, "a", "A"), (4, "a", "A")]), _cust(spark, [(4, "b", "B")]), ["customer_id"])
    assert bag(out.collect()) == [(4, "b", "B"), (4, "b", "B")]


def test_merging_twice_equals_once(spark):
    target = _cust(spark, [(1, "a", "A"), (2, "b", "B")])
    source = _cust(spark, [(2, "x", "X"), (3, "c", "C")])
    once = merge_all(target, source, ["customer_id"])
    twice = merge_all(spark.createDataFrame(once.collect(), schemas.CUSTOMERS), source, ["customer_id"])
    assert bag(once.collect()) == bag(twice.collect())


def test_corrected_salary_adds_a_silver_row(spark, tmp_path):
    folder = write_tables(spark, tmp_path / "src", H.hr_tables())
    ws = _ws(tmp_path, spark)
    sources = {t: spark.read.parquet(f"{folder}/{t}.parquet") for t in hr.HR_SOURCE_TABLES}
    hr.bronze_load(spark, sources, ws)
    hr.silver_refresh(spark, ws)
    corrected = spark.createDataFrame([(2, 450, d(2000), OPEN)], schemas.SALARIES)
    ws.commit([ws.stage_append("bronze_salaries", corrected, key="emp_no")])
    silver = hr.silver_refresh(spark, ws)
    assert bag(silver.where("emp_no = 2").select("salary").collect()) == [(400,), (450,)]


def test_schema_merging_overwrite(spark, tmp_path):
    ws = _ws(tmp_path, spark)
    ws.ensure("t", schemas.struct(("id", schemas.L), ("name", schemas.S)), SNAPSHOT)
    ws.commit([ws.stage_snapshot("t", spark.createDataFrame([(1, "x")], "id bigint, name string"))])
    out = customers.overwrite_with_evolution(ws, "t", spark.createDataFrame([(2, "CA")], "id bigint, state string"))
    assert out.columns == ["id", "name", "state"]
    assert bag(out.collect()) == [(2, None, "CA")]
    with pytest.raises(TypeError):
        customers.overwrite_with_evolution(ws, "t", spark.createDataFrame([("z",)], "id string"))


def test_versions_stay_readable(spark, tmp_path):
    ws = _ws(tmp_path, spark)
    ws.create("b", schemas.SALARIES, LOADS)
    rows = _salaries(spark, [1, 2, 3])
    ws.commit([ws.stage_append("b", rows)])
    ws.commit([ws.stage_append("b", rows)])
    assert [ws.read("b", v).count() for v in range(3)] == [0, 3, 6]
    ws.commit([ws.stage_truncate("b")])
    assert ws.read("b").count() == 0 and ws.read("b", 2).count() == 6
    ws.commit([ws.stage_append("b", rows)])
    assert ws.read("b").count() == 3


def test_cascade_delete(spark, tmp_path):
    folder = write_tables(spark, tmp_path / "src", H.hr_tables())
    report = {r.table_name: r for r in hr_maintenance.cascade_delete(spark, folder, str(tmp_path / "w"),
                                                                     emp_nos=[1]).collect()}
    assert report["employees"].rows_after == 3
    assert report["dept_emp"].rows_after == 3
    assert report["salaries"].rows_after == 2


def test_split_into_chunks(spark, tmp_path):
    df = spark.range(25).select(F.col("id").alias("k"))
    out = store_budget.split_chunks(df, ["k"], str(tmp_path / "chunks"), rows_per_chunk=10)
    assert bag(out.groupBy("chunk").count().collect()) == [(0, 10), (10, 10), (20, 5)]
    assert bag(out.where("chunk = 10").select("k").collect()) == [(k,) for k in range(10, 20)]
    assert sorted(p.name for p in (tmp_path / "chunks").glob("chunk=*/*.parquet")) == [
        "0.snappy.parquet", "10.snappy.parquet", "20.snappy.parquet"]
    capped = store_budget.split_chunks(df, ["k"], str(tmp_path / "capped"), rows_per_chunk=10, max_chunks=2)
    assert capped.count() == 20


def _land(spark, tmp_path, landing, name, rows):
    """Write one landed Parquet file named ``name`` (made-up rows for the test)."""
    staging = tmp_path / f"staging-{name}-{uuid.uuid4().hex}"
    spark.createDataFrame(rows, schemas.STORE_BUDGET_DATA).coalesce(1).write.parquet(str(staging))
    part = next(p for p in staging.iterdir() if p.name.startswith("part-"))
    part.rename(landing / name)


def test_file_order_and_archive(spark, tmp_path):
    landing, processed = tmp_path / "landing", tmp_path / "processed"
    landing.mkdir()
    for i, name in enumerate(["part0", "part20", "part100"]):
        _land(spark, tmp_path, landing, name, [(i, d(2021), 1, 1.0 * i, None)])
    (landing / "other").write_text("not a landed file")
    ws = _ws(tmp_path, spark)
    loaded = []
    from stratiform.plans.files import file_ingest_run
    for _ in range(4):
        loaded.append(file_ingest_run(spark, str(landing), "part", ws, "wh", str(processed),
                                      schemas.STORE_BUDGET_DATA))
    assert loaded == ["part0", "part100", "part20", None]
    assert sorted(p.name for p in processed.iterdir() if not p.name.startswith(".")) == ["part0", "part100", "part20"]
    assert (landing / "other").exists()
    assert bag(ws.read("wh").select("landed_file").collect()) == [("part0",), ("part100",), ("part20",)]


def test_stop_between_commit_and_move(spark, tmp_path):
    landing, processed = tmp_path / "landing", tmp_path / "processed"
    landing.mkdir()
    for name in ["f1", "f2"]:
        _land(spark, tmp_path, landing, name, [(1, d(2021), 1, 1.0, None)])
    ws = _ws(tmp_path, spark)
    ws.create("wh", schemas.STORE_BUDGET, LOADS)
    rows = spark.read.schema(schemas.STORE_BUDGET_DATA).parquet(str(landing / "f1")).withColumn(
        "landed_file", F.lit("f1"))
    ws.commit([ws.stage_append("wh", rows)], progress={"wh": file_id(spark, str(landing / "f1"))})  # committed, then stopped before the move
    out = file_ingest(spark, str(landing), "f", Workspace(spark, ws.root), "wh", str(processed),
                      schemas.STORE_BUDGET_DATA, runs=3)
    assert bag(out.select("landed_file").collect()) == [("f1",), ("f2",)]


def test_csv_slice(spark, tmp_path):
    path = tmp_path / "planes.csv"
    lines = [f"N{i},{1990 + i},T,M,model{i},2,10,NA,jet" for i in range(5)]
    path.write_text("\n".join(lines) + "\n")

    class Sink:
        def append(self, name, df):
            return spark.createDataFrame(df.collect(), df.schema)
    written, n = sync.csv_slice_to_table(spark, str(path), Sink(), offset=2, n=2)
    assert n == 2
    assert bag((r.pri_key, r.tailnum, r.speed) for r in written.collect()) == [(2, "N2", None), (3, "N3", None)]


def test_settings_decode_and_malformed_settings_fail(spark):
    good = spark.createDataFrame([("j", 1, ' {"jdbc_hostname": " h ", "jdbc_port": 5, "extra": 1,\n "bucket": ""} ')],
                                 schemas.SYNC_CONFIG)
    row = sync.decode_settings(good).first()
    assert (row.jdbc_hostname, row.jdbc_port, row.bucket, row.database) == (" h ", 5, "", None)
    assert "password" not in sync.decode_settings(good).columns
    for bad in ['[{"jdbc_port": 1}]', '{"jdbc_port": "x"}', "not json"]:
        df = spark.createDataFrame([("j", 1, bad)], schemas.SYNC_CONFIG)
        with pytest.raises(Exception):
            sync.decode_settings(df).collect()


def test_drop_tables_keeps_other_tables_and_old_manifests(spark, tmp_path):
    ws = _ws(tmp_path, spark)
    ws.create("a", schemas.SALARIES, LOADS)
    ws.create("b", schemas.SALARIES, LOADS)
    ws.commit([ws.stage_append("a", _salaries(spark, [1]))])
    ws.drop(["a"])
    fresh = Workspace(spark, ws.root)
    assert not fresh.has("a") and fresh.has("b")


def test_quality_gate_raises_on_violations(spark, sf):
    from stratiform.operators.quality import ConstraintViolation, require_clean
    from stratiform.plans import hr_reports
    with pytest.raises(ConstraintViolation):
        require_clean(hr_reports.data_quality_audit(spark, sf))
    clean = spark.createDataFrame([("t", "not_null", "c", 0)], "table_name string, rule string, column_name string, "
                                  "violations bigint")
    require_clean(clean)


def test_read_partitions_grow_with_the_key_range():
    assert sync.read_partitions(None, 10) == 1
    assert sync.read_partitions(0, 5_000_000) == 6
    assert sync.read_partitions(0, 10**12) == 1_000_001


def test_settings_errors_never_quote_the_text(spark):
    # Made-up settings with a fake secret, for the test.
    df = spark.createDataFrame([("j", 1, '{"jdbc_port": "x", "password": "fake-secret-123"}')], schemas.SYNC_CONFIG)
    with pytest.raises(Exception) as err:
        sync.decode_settings(df).collect()
    assert "fake-secret-123" not in str(err.value)


def test_bucketed_versions_rewrite_only_touched_buckets(spark, tmp_path):
    ws = _ws(tmp_path, spark)
    schema = schemas.struct(("k", schemas.S), ("v", schemas.L))
    ws.create("t", schema, SNAPSHOT)
    first = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], schema).withColumn("_b", F.col("k"))
    ws.commit([ws.stage_buckets("t", first, "_b", ["a", "b"])])
    kept_a = [d for d in ws.table("t").data if d.endswith("_b=a")]
    second = spark.createDataFrame([("b", 4)], schema).withColumn("_b", F.col("k"))
    ws.commit([ws.stage_buckets("t", second, "_b", ["b"])])
    assert [d for d in ws.table("t").data if d.endswith("_b=a")] == kept_a
    assert bag(ws.read("t").collect()) == [("a", 1), ("a", 2), ("b", 4)]
    assert bag(ws.read("t", 1).collect()) == [("a", 1), ("a", 2), ("b", 3)]
    assert bag(ws.read_buckets("t", ["b"]).collect()) == [("b", 4)]


def test_compaction_keeps_rows_versions_and_marks(spark, tmp_path):
    ws = _ws(tmp_path, spark)
    hr.create_layers(ws)
    for keys in ([1, 2], [3], [4, 5]):
        _load(spark, ws, _salaries(spark, keys))
    before = bag(ws.read("bronze_salaries").collect())
    marks = hr.stored_marks(ws)
    ws.commit([ws.stage_compact("bronze_salaries", files=1)])
    fresh = Workspace(spark, ws.root)
    assert len(fresh.table("bronze_salaries").data) == 1
    assert bag(fresh.read("bronze_salaries").collect()) == before
    assert fresh.read("bronze_salaries", 2).count() == 3
    assert hr.stored_marks(fresh) == marks
    r = _load(spark, fresh, _salaries(spark, [1, 2, 3, 4, 5, 6]))
    assert (r.rows_loaded, r.checkmark) == (1, 6)


def test_sync_reads_the_upper_key_first_and_catches_late_rows_next_run(spark, tmp_path):
    planes = [(k, f"N{k}", 1990, "T", "M", "m", 1, 2, None, "jet") for k in range(5)]
    rows = spark.createDataFrame(planes, schemas.PLANES)

    class GrowingSource:
        """Key 4 is committed after the upper key was read (made up for the test)."""
        def __init__(self, hi, visible):
            self.hi, self.visible = hi, visible

        def max_key(self, spark, key):
            return self.hi

        def read(self, spark, key=None, lower=None, upper=None, num_partitions=1):
            return rows.where(F.col("pri_key") < self.visible)

    # Made-up job settings (with a placeholder password) for the test.
    state = spark.createDataFrame([("planes_to_warehouse", None, '{"table_": "planes", "password": "x"}')],
                                  schemas.SYNC_CONFIG)
    ws = _ws(tmp_path, spark)
    sync.seed_state(ws, state)
    first = sync.incremental_sync(spark, ws, "planes_to_warehouse", lambda s: GrowingSource(3, 5))
    assert sorted(r.pri_key for r in first.collect()) == [0, 1, 2, 3]
    assert ws.read("sync_config").first().check_mark == 3
    second = sync.incremental_sync(spark, ws, "planes_to_warehouse", lambda s: GrowingSource(4, 5))
    assert [r.pri_key for r in second.collect()] == [4]
    third = sync.incremental_sync(spark, ws, "planes_to_warehouse", lambda s: GrowingSource(4, 5))
    assert third.count() == 0 and ws.read("warehouse_planes").count() == 5
    assert ws.read("sync_config").first().config_data == state.first().config_data


def test_sync_rerun_after_a_stop_appends_no_row_twice(spark, sf, tmp_path, monkeypatch):
    ws = _ws(tmp_path, spark)
    sync.seed_state(ws, spark.read.parquet(f"{sf}/sync_config.parquet"))
    ws.create("warehouse_planes", schemas.PLANES_WAREHOUSE, LOADS)
    original = Workspace.commit

    def stop(self, staged=(), progress=None):
        raise RuntimeError("stopped before the state write (made up for the test)")
    monkeypatch.setattr(Workspace, "commit", stop)

    def source(settings):
        return sync.FileTable(f"{sf}/planes.parquet")
    with pytest.raises(RuntimeError):
        sync.incremental_sync(spark, ws, "planes_to_warehouse", source)
    monkeypatch.setattr(Workspace, "commit", original)
    assert Workspace(spark, ws.root).read("warehouse_planes").count() == 0
    out = sync.incremental_sync(spark, Workspace(spark, ws.root), "planes_to_warehouse", source)
    total = Workspace(spark, ws.root).read("warehouse_planes")
    assert total.count() == out.count() == total.select("pri_key").distinct().count()
