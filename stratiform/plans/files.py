"""Landed files to a warehouse table, one file per run in name order, archived after loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratiform.operators.filters import sql_transform
from stratiform.sinks import fs
from stratiform.sinks.workspace import LOADS, Workspace


def pending_files(spark: SparkSession, landing: str, prefix: str) -> list[str]:
    """Names of landed files starting with ``prefix``, in byte-wise name order.

    Only the file listing reaches the driver (names, not rows); an empty list
    means there is nothing to do.
    """
    names = [n for n, is_dir in fs.list_dir(spark, landing) if not is_dir and n.startswith(prefix)]
    return sorted(names, key=lambda n: n.encode("utf-8"))


def file_ingest_run(spark: SparkSession, landing: str, prefix: str, ws: Workspace, target: str, processed: str,
                    schema: T.StructType, transform_sql: str | None = None, view: str = "landed") -> str | None:
    """One run: load the first pending file into ``target``, then move it to ``processed``.

    The load and a progress note identifying the file commit together; the file
    is moved afterwards.  If a run stops between the commit and the move, the
    next run sees the note, finishes the move and loads nothing twice.  A name
    that lands again with other content is loaded again and archived beside
    the first.
    Errors are raised, never swallowed.  Returns the loaded file name, or
    None when no file was pending.
    """
    if not ws.has(target):
        ws.create(target, T.StructType(schema.fields + [T.StructField("landed_file", T.StringType())]), LOADS)
    for _ in range(2):
        files = pending_files(spark, landing, prefix)
        if not files:
            return None
        name = files[0]
        landed = fs.file_id(spark, f"{landing}/{name}")
        if ws.table(target).progress == landed:
            fs.archive(spark, f"{landing}/{name}", processed)
            continue
        rows = spark.read.schema(schema).parquet(f"{landing}/{name}")
        shaped = sql_transform(spark, rows, view, transform_sql).withColumn("landed_file", F.lit(name))
        ws.commit([ws.stage_append(target, shaped)], progress={target: landed})
        fs.archive(spark, f"{landing}/{name}", processed)
        return name
    return None


def file_ingest(spark: SparkSession, landing: str, prefix: str, ws: Workspace, target: str, processed: str,
                schema: T.StructType, runs: int = 1, transform_sql: str | None = None) -> DataFrame:
    """``runs`` consecutive runs of :func:`file_ingest_run`; returns the target table."""
    for _ in range(runs):
        if file_ingest_run(spark, landing, prefix, ws, target, processed, schema, transform_sql) is None:
            break
    return ws.read(target)
