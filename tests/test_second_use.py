"""What must hold when a job runs again, beside another, or under other Spark settings."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratiform import schemas
from stratiform.functions.json import parse_json_object
from stratiform.operators.joins import denormalize
from stratiform.operators.windows import weight_before
from stratiform.plans import hr, hr_maintenance
from stratiform.plans.files import file_ingest
from stratiform.sinks.workspace import Workspace
from stratiform.sources.jdbc import JdbcTable, mysql_table
from stratiform.sources.tables import csv_scan
from stratiform.streaming.file_streams import bronze_append_stream, ingest_stream
from tests.conftest import bag, d


def test_two_streams_with_own_checkpoints_fill_one_table(spark, tmp_path):
    ws = Workspace(spark, str(tmp_path / "ws"))
    schema = T.StructType([T.StructField("a", T.LongType())])
    for i in (1, 2):
        spark.createDataFrame([(i,)], schema).coalesce(1).write.parquet(str(tmp_path / f"in{i}"))
        for _ in range(2):  # the second run finds nothing new
            out = ingest_stream(spark, str(tmp_path / f"in{i}"), ws, str(tmp_path / f"check{i}"), schema=schema)
    assert sorted(r.a for r in out.collect()) == [1, 2]


def test_positions_do_not_depend_on_exchange_reuse(spark):
    rows = spark.range(20_000).select((F.col("id") % 7).alias("k"), F.xxhash64("id").alias("o"), F.lit(1).alias("w"), F.col("id").alias("extra"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = weight_before(rows, ["k"], ["o"], "w")
        want = rows.withColumn("_want", F.row_number().over(Window.partitionBy("k").orderBy("o")) - 1)
        joined = got.join(want, ["k", "o", "extra"])
        assert joined.count() == 20_000 and joined.where("_before <> _want").count() == 0
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


@pytest.mark.parametrize("text", ['{"port": 1} {"port": 2}', '{"port": 1} x}', '{"host": 5}', '{"host": {}}', "[1]", '{"port": 1}, {"port": 2}'])
def test_settings_must_be_one_object_of_the_right_types(spark, text):
    schema = T.StructType([T.StructField("host", T.StringType()), T.StructField("port", T.LongType())])
    read = lambda t: spark.createDataFrame([(t,)], "t string").select(parse_json_object("t", schema).alias("v")).first().v
    assert tuple(read(' {"host": "h", "port": null, "more": [1]}\n')) == ("h", None)
    with pytest.raises(Exception, match="not one JSON object"):
        read(text)


def test_database_passwords_stay_out_of_messages():
    # The password is made up for this test.
    assert "s3cret" not in repr(JdbcTable("jdbc:mysql://db.invalid/x", "t", {"password": "s3cret"}))


def _salaries(spark, keys):
    return spark.createDataFrame([(k, 100, d(2020), d(2021)) for k in keys], schemas.SALARIES)


def test_marks_follow_every_way_into_bronze(spark, tmp_path):
    ws = Workspace(spark, str(tmp_path / "ws"))

    def load(keys):
        return hr.bronze_load(spark, {"salaries": _salaries(spark, keys)}, ws, tables=("salaries",), copy_departments=False).first()
    assert load([1, 2]).checkmark == 2
    _salaries(spark, [50]).write.parquet(str(tmp_path / "landing"))
    bronze_append_stream(spark, str(tmp_path / "landing"), ws, str(tmp_path / "check"))
    assert (load([1, 2, 3]).checkmark, hr.stored_marks(ws)) == (50, {"salaries": 50})
    assert load([3, 50]).rows_loaded == 0


def test_a_stopped_layered_run_resumes(spark, sf, tmp_path, monkeypatch):
    want = bag(hr.medallion_run(spark, sf, str(tmp_path / "clean")).collect())

    def stop(*_):
        raise RuntimeError("stopped (made up for the test)")
    for step in ("silver_refresh", "gold_refresh"):
        root = str(tmp_path / step)
        with monkeypatch.context() as patched, pytest.raises(RuntimeError):
            patched.setattr(hr, step, stop)
            hr.medallion_run(spark, sf, root)
        for _ in range(2):  # the second rerun finds nothing new
            assert bag(hr.medallion_run(spark, sf, root).collect()) == want


def test_a_file_name_that_lands_again(spark, tmp_path):
    schema = T.StructType([T.StructField("a", T.LongType())])
    landing, archive, ws = tmp_path / "in", tmp_path / "archive", Workspace(spark, str(tmp_path / "ws"))

    def land(value, name="f"):
        made = tmp_path / f"made{value}"
        spark.createDataFrame([(value,)], schema).coalesce(1).write.parquet(str(made))
        landing.mkdir(exist_ok=True)
        next(made.glob("part-*")).rename(landing / name)
    for value in (1, 2):
        land(value)
        out = file_ingest(spark, str(landing), "f", ws, "one", str(archive), schema, transform_sql="SELECT a * 10 AS a FROM landed")
    assert bag(out.collect()) == [(10, "f"), (20, "f")]
    for value in (3, 4):
        land(value)
        land(value + 10, f"g{value}")
        out = ingest_stream(spark, str(landing), ws, str(tmp_path / "check"), schema=schema, archive_dir=str(tmp_path / "taken"))
    assert bag(out.collect()) == [(3, "f"), (13, "g3"), (14, "g4")]  # a stream takes a name once
    assert sorted(p.name for p in (tmp_path / "taken").iterdir() if p.name[0] != ".") == ["f", "f.2", "g3", "g4"]
    assert not [p for p in landing.iterdir() if p.name[0] != "."]


def test_departments_copy_and_validated_load_join_an_existing_workspace(spark, sf, tmp_path):
    root, n = str(tmp_path / "ws"), spark.read.parquet(f"{sf}/departments.parquet").count()
    hr.bronze_load_report(spark, sf, root)
    assert hr_maintenance.departments_copy(spark, sf, root).count() == 2 * n
    refused = hr_maintenance.validated_bronze_load(spark, sf, root).count()
    assert Workspace(spark, root).read("validated_load_report").first().quarantined == refused


def test_cascade_delete_takes_keys_as_a_table(spark, sf):
    gone = spark.read.parquet(f"{sf}/departments.parquet").select("dept_no").orderBy("dept_no").limit(1)
    report = {r.table_name: r.rows_deleted for r in hr_maintenance.cascade_delete(spark, sf, emp_nos=[], dept_nos=gone).collect()}
    assert report["departments"] == 1 and report["dept_emp"] > 0 and report["employees"] == 0


def test_empty_csv_text_stays_empty(spark, tmp_path):
    (tmp_path / "x.csv").write_text('a,1\n,\n"",NA\nNA,2\n')
    schema = T.StructType([T.StructField("t", T.StringType()), T.StructField("n", T.IntegerType())])
    assert [tuple(r) for r in csv_scan(spark, str(tmp_path / "x.csv"), schema).collect()] == [("a", 1), ("", None), ("", None), (None, 2)]
    (tmp_path / "bad.csv").write_text("a,one\n")
    with pytest.raises(Exception, match="malformed value"):
        csv_scan(spark, str(tmp_path / "bad.csv"), schema).collect()


def test_settings_name_a_database_table():
    # The settings are made up for this test.
    table = mysql_table({"jdbc_hostname": "db.invalid", "jdbc_port": 3306, "database": "shop", "username": "u", "password": "s3cret", "table_": "planes"})
    assert (table.url, table.table) == ("jdbc:mysql://db.invalid:3306/shop", "planes")
    assert table.properties["user"] == "u" and "s3cret" not in repr(table)


def test_a_person_with_most_pay_rows_is_split(spark):
    tuned = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
             "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20KB", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20KB"}
    for key, value in tuned.items():
        spark.conf.set(key, value)
    try:
        ids = spark.range(0, 400_000, 1, 16).withColumn("emp_no", F.when(F.col("id") % 5 > 0, 7).otherwise(F.col("id") % 1000))
        pay = ids.select("emp_no", F.lit(d(2020)).alias("from_date"), F.xxhash64("id").alias("salary"))
        people = spark.range(1000).select(F.col("id").alias("emp_no"), F.lit("a").alias("first_name"), F.lit("b").alias("last_name"))
        stints = people.select("emp_no", F.lit("d1").alias("dept_no"))
        joined = denormalize(people, stints, spark.createDataFrame([("d1", "Sales")], "dept_no string, dept_name string"), pay)
        assert len(joined.collect()) == 400_000
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for key in tuned:
            spark.conf.unset(key)
