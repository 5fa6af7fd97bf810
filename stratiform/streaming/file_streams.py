"""Streams of landed files into workspace tables, exactly once across restarts.

Every job reads its folder with a fixed schema through Spark's file source,
whose checkpoint remembers which files were taken.  Each micro-batch is
written by ``foreachBatch`` as staged table versions plus one catalog commit
that records the batch id.  A batch replayed after a stop (same id, same
files, from the checkpoint's offset log) finds its id already committed and
is skipped, or, if it never committed, overwrites its own partial output.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratiform import schemas
from stratiform.operators.windows import lowest_per_group as lowest_rows
from stratiform.plans.hr import bronze, create_layers, rejects, tag_by_rules
from stratiform.plans.store_budget import FACT, SALES_FLOOR, latest_lines
from stratiform.sinks import fs
from stratiform.sinks.workspace import LOADS, SNAPSHOT, Staged, Workspace


def read_landing(spark: SparkSession, landing: str, schema: T.StructType, max_files: int | None = None,
                 with_file_name: bool = True) -> DataFrame:
    """A stream of the Parquet files landing in ``landing``, read with a fixed schema.

    ``landed_file`` is the name of the file each row came from.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    stream = reader.parquet(landing)
    return stream.withColumn("landed_file", F.col("_metadata.file_name")) if with_file_name else stream


def committed_batches(ws: Workspace, table: str) -> dict[str, int]:
    """The last batch that each stream committed to ``table``, by the stream's own id."""
    note = ws.table(table).progress if ws.has(table) else None
    return json.loads(note) if note and note.startswith("{") else {}


def exactly_once(ws: Workspace, progress_table: str, checkpoint: str,
                 stage: Callable[[DataFrame, int], list[Staged]]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that stages a batch's writes and commits them with its id.

    Batch numbers belong to a checkpoint, which names its stream in its
    ``metadata`` file.  Several streams can therefore fill one table, and a new
    checkpoint starts afresh.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        stream = json.loads(fs.read_text(batch.sparkSession, f"{checkpoint}/metadata"))["id"]
        done = committed_batches(ws, progress_table)
        if batch_id <= done.get(stream, -1):
            return
        staged = stage(batch, batch_id)
        ws.commit(staged, progress={progress_table: json.dumps(done | {stream: batch_id})})
    return run


@contextmanager
def held_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Give the session other settings for a while."""
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def state_settings(spark: SparkSession) -> dict[str, str]:
    """Keep what a stream has seen in stores on disk that save only their changes, so a batch costs what it carries.

    There are a few stores per core, as each costs every batch some time.
    """
    store, cores = "spark.sql.streaming.stateStore", spark.sparkContext.defaultParallelism
    return {f"{store}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
            f"{store}.rocksdb.changelogCheckpointing.enabled": "true",
            "spark.sql.shuffle.partitions": str(min(int(spark.conf.get("spark.sql.shuffle.partitions")), 3 * cores))}


def run_to_end(stream: DataFrame, handler, checkpoint: str, name: str | None = None) -> None:
    """Process everything available now, in as many batches as the source allows, then stop.

    The files of a batch are looked up by one task per core, not by one task per file.
    """
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    spark = stream.sparkSession
    with held_settings(spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(spark.sparkContext.defaultParallelism)}):
        with held_settings(spark, state_settings(spark)):  # a stream keeps these from its start
            query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def landed_files(spark: SparkSession, landing: str) -> list[str]:
    """Names of the files that a stream over ``landing`` reads (hidden ones are skipped)."""
    return sorted(fs.names(spark, landing))


def ingest_stream(spark: SparkSession, landing: str, ws: Workspace, checkpoint: str, target: str = "warehouse",
                  schema: T.StructType = schemas.STORE_BUDGET_DATA, max_files: int | None = 1,
                  archive_dir: str | None = None) -> DataFrame:
    """Append every landed file's rows, with ``landed_file``, to the warehouse table; return it.

    With ``archive_dir``, files are moved there once the run has taken them.  A
    run takes every file that was there when it started, so files left behind
    by a stopped run move after the next one.  A name is taken only once: a file that
    lands under a name already taken is archived unread, as ``name.N``.
    """
    table_schema = T.StructType(schema.fields + [T.StructField("landed_file", T.StringType())])
    ws.ensure(target, table_schema, LOADS)

    def stage(batch, _):
        return [ws.stage_append(target, batch)]
    present = landed_files(spark, landing) if archive_dir else []
    run_to_end(read_landing(spark, landing, schema, max_files), exactly_once(ws, target, checkpoint, stage), checkpoint)
    fs.archive_all(spark, landing, present, archive_dir)
    return ws.read(target)


def dedupe_stream(spark: SparkSession, landing: str, ws: Workspace, checkpoint: str, target: str = "bronze_store_budget",
                  max_files: int | None = 1) -> DataFrame:
    """Append only facts not seen before (from earlier files or earlier in the same file).

    The seen facts live in the stream's state store, partitioned by the fact's
    hash across the cluster and kept with the checkpoint, so they survive
    restarts without rereading bronze.
    """
    ws.ensure(target, schemas.STORE_BUDGET_DATA, LOADS)
    stream = read_landing(spark, landing, schemas.STORE_BUDGET_DATA, max_files, with_file_name=False)

    def stage(batch, _):
        return [ws.stage_append(target, batch.select(*FACT))]
    run_to_end(stream.dropDuplicates(FACT), exactly_once(ws, target, checkpoint, stage), checkpoint)
    return ws.read(target)


LATEST = T.StructType([f for f in schemas.STORE_BUDGET_DATA.fields])


def month_bucket(col: str = "BusinessDate") -> F.Column:
    """The month a business day falls in, as the bucket its rows are stored under."""
    return F.coalesce(F.date_format(F.col(col), "yyyy-MM"), F.lit("none"))


def upsert_buckets(ws: Workspace, target: str, fresh: DataFrame, reduce_rows) -> Staged:
    """Combine ``fresh`` rows with the target's rows of the same months and rewrite only those months.

    ``fresh`` is read twice, so it should be stored or persisted.
    """
    touched = [r[0] for r in fresh.select(month_bucket()).distinct().collect()]
    combined = reduce_rows(ws.read_buckets(target, touched).select(*fresh.columns).unionByName(fresh))
    return ws.stage_buckets(target, combined.withColumn("_bucket", month_bucket()), "_bucket", touched)


def latest_rows(rows: DataFrame) -> DataFrame:
    return latest_lines(rows, with_versions=False).select(*LATEST.names)


def latest_now(ws: Workspace, target: str = "latest_store_budget") -> DataFrame:
    """The latest version of each line as of the last committed batch, also while :func:`latest_stream` runs."""
    return latest_rows(ws.read(target).unionByName(ws.read(f"{target}_changes")))


def latest_stream(spark: SparkSession, landing: str, ws: Workspace, checkpoint: str,
                  target: str = "latest_store_budget", max_files: int | None = 1) -> DataFrame:
    """Keep one row per budget line holding its latest version, upserting each batch.

    The batch is reduced to its own latest versions and committed to the table
    ``<target>_changes``.  Changes are combined with the target's rows of the
    same months by the same ``max`` rule, so a late row never replaces a newer
    one and repeats change nothing; the outcome does not depend on file order.
    That happens when the changes have grown as large as the target, and at
    the end of every run.  Each row is thus rewritten a few times, however many
    batches come.  :func:`latest_now` gives the lines as of the last batch at any time.
    """
    changes = f"{target}_changes"
    ws.ensure(target, LATEST, SNAPSHOT)
    ws.ensure(changes, LATEST, LOADS)
    rows = {t: ws.read(t).count() for t in (target, changes)}
    stream = read_landing(spark, landing, schemas.STORE_BUDGET_DATA, max_files, with_file_name=False)

    def fold():
        ws.commit([upsert_buckets(ws, target, ws.read(changes), latest_rows), ws.stage_truncate(changes)])
        rows.update({target: ws.read(target).count(), changes: 0})

    def stage(batch, _):
        if rows[changes] > rows[target]:
            fold()
        staged = ws.stage_append(changes, latest_rows(batch))
        rows[changes] += staged.rows
        return [staged]
    run_to_end(stream, exactly_once(ws, target, checkpoint, stage), checkpoint)
    if rows[changes]:
        fold()
    return ws.read(target)


LOWEST = T.StructType([T.StructField("StoreId", T.LongType()), T.StructField("BusinessDate", T.DateType()),
                       T.StructField("Sales", T.DoubleType()), T.StructField("Rank", T.IntegerType())])


def lowest_stream(spark: SparkSession, landing: str, ws: Workspace, checkpoint: str,
                  target: str = "daily_lowest_sales", max_files: int | None = 1) -> DataFrame:
    """Maintain each business day's lowest Sales above 1000 (ties and repeats kept) as files stream in.

    The result table is also the state: a batch's own daily lows are combined
    with the table's rows of the same months and reduced again, which keeps
    only rows at each day's minimum; untouched months are not rewritten.
    """
    ws.ensure(target, LOWEST, SNAPSHOT)
    stream = read_landing(spark, landing, schemas.STORE_BUDGET_DATA, max_files, with_file_name=False)
    cols = ["StoreId", "BusinessDate", "Sales"]

    def lows(rows):
        return lowest_rows(rows, "BusinessDate", "Sales", SALES_FLOOR, cols, order_desc=False)

    def stage(batch, _):
        above = batch.select(*cols).where(F.col("Sales") > SALES_FLOOR).persist()
        fresh = lows(above).drop("Rank").persist()
        try:
            return [upsert_buckets(ws, target, fresh, lambda rows: lows(rows).repartition(month_bucket()))]
        finally:
            fresh.unpersist()
            above.unpersist()
    run_to_end(stream, exactly_once(ws, target, checkpoint, stage), checkpoint)
    return ws.read(target)


def bronze_append_stream(spark: SparkSession, landing: str, ws: Workspace, checkpoint: str, table: str = "salaries",
                         max_files: int | None = 1) -> DataFrame:
    """Append streamed rows of an HR table to bronze; rows breaking bronze's rules go to its reject table.

    Each micro-batch is written once, split by the rules into the two tables.
    """
    schema = schemas.HR_TABLES[table]
    target, rejected = bronze(table), rejects(table)
    create_layers(ws)
    stream = read_landing(spark, landing, schema, max_files, with_file_name=False)

    def stage(batch, _):
        return list(ws.stage_split(target, rejected, tag_by_rules(batch, table), "_ok"))
    run_to_end(stream, exactly_once(ws, target, checkpoint, stage), checkpoint)
    return ws.read(target)
