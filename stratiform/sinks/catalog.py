"""Workspace tables under fixed names in the session catalog, so that SQL can query them."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from stratiform.sinks.workspace import LOADS, Workspace

LOAD = "load_id"


def _quoted(*names: str) -> str:
    return ".".join(f"`{n.replace('`', '``')}`" for n in names)


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _declare(spark: SparkSession, database: str, table: str, schema: T.StructType, home: str, by_load: bool) -> str:
    name, columns = _quoted(database, table), ", ".join(f"{_quoted(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quoted(database)} LOCATION {_text(f'{home}/{database}')}")
    parts = f", {LOAD} string) USING parquet PARTITIONED BY ({LOAD})" if by_load else ") USING parquet"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}{parts} LOCATION {_text(f'{home}/{database}/{table}')}")
    return name


def publish_table(ws: Workspace, source: str, database: str, table: str) -> str:
    """Let ``database.table`` show the latest version of the workspace table ``source``; returns its quoted name.

    No rows are copied.  A table that grows by loads gets one partition per load, named by ``load_id``:
    publishing appends the loads it lacks, whose columns are matched by name, and takes away those that the workspace has
    replaced.  Any other table is pointed at its newest version in one step.  Publishing again
    changes nothing.  Published tables are for reading: write through the workspace.
    """
    spark, state, home = ws.spark, ws.table(source), f"{ws.root}/published"
    folders = ws.folders(state.data)
    name = _declare(spark, database, table, state.schema, home, state.layout == LOADS)
    if state.layout == LOADS:
        wanted = {path.removeprefix(f"{ws.root}/tables/").replace("/", "."): path for path in folders.values()}
        spec = lambda load: f"PARTITION ({LOAD} = {_text(load)})"
        there = {r[0].split("=", 1)[1] for r in spark.sql(f"SHOW PARTITIONS {name}").collect()}
        there = {load.replace("%3D", "=") for load in there}
        if gone := sorted(there - wanted.keys()):
            spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {', '.join(map(spec, gone))}")
        if new := sorted(wanted.keys() - there):
            spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(f'{spec(n)} LOCATION {_text(wanted[n])}' for n in new)}")
    else:
        if len(folders) > 1:
            raise ValueError(f"table {source!r} is kept in buckets and can't be published as one folder")
        spark.sql(f"ALTER TABLE {name} SET LOCATION {_text(next(iter(folders.values()), f'{home}/{database}/{table}'))}")
    spark.catalog.refreshTable(name)
    return name
