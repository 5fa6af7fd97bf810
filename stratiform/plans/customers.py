"""Customer upserts: one batch at a time, all batches in order with restart, version diffs and
schema-merging overwrites, each written as a new table version."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratiform import schemas
from stratiform.operators.merge import (AmbiguousMergeError, ambiguity_as_error, merge_all, merge_upsert,
                                        overwrite_evolve)
from stratiform.session import new_workspace_path
from stratiform.sinks.workspace import SNAPSHOT, Workspace
from stratiform.sources.tables import source_table

KEY = ["customer_id"]
TABLE = "customers"


def batches(spark: SparkSession, source_dir: str) -> DataFrame:
    return source_table(spark, source_dir, "customer_batches")


def batch(df: DataFrame, b: int, with_batch_no: bool = True) -> DataFrame:
    rows = df.where(F.col("batch_no") == F.lit(b))
    return rows if with_batch_no else rows.drop("batch_no")


def _ws(spark, root, label):
    return Workspace(spark, root or new_workspace_path(spark, label))


def upsert_one(ws: Workspace, name: str, source: DataFrame, mapped: dict | None = None) -> DataFrame:
    """Merge ``source`` into table ``name`` and commit the result as its next version.

    With ``mapped`` (target column -> source column) only those columns are
    updated and inserted; otherwise every column is mapped by name.  An
    ambiguous match raises before anything is written, leaving the table as it was.
    """
    target = ws.read(name)
    merged = (merge_upsert(target, source, KEY, mapped, mapped) if mapped is not None
              else merge_all(target, source, KEY))
    with ambiguity_as_error():
        staged = ws.stage_snapshot(name, merged)
    ws.commit([staged])
    return ws.read(name)


def merge_batch(spark: SparkSession, source_dir: str, root: str | None = None, b: int = 1) -> DataFrame:
    """Upsert batch ``b`` into the batch-0 customer table through explicit column maps."""
    rows = batches(spark, source_dir)
    ws = _ws(spark, root, "customers")
    ws.ensure(TABLE, schemas.CUSTOMERS, SNAPSHOT)
    ws.commit([ws.stage_snapshot(TABLE, batch(rows, 0, False))])
    return upsert_one(ws, TABLE, batch(rows, b, False),
                      {"customer_id": "customer_id", "name": "name", "state": "state"})


def merge_batch_all(spark: SparkSession, source_dir: str, root: str | None = None, b: int = 1) -> DataFrame:
    """Upsert batch ``b`` with every column (batch_no included) mapped by name."""
    rows = batches(spark, source_dir)
    ws = _ws(spark, root, "customers")
    ws.ensure(TABLE, schemas.CUSTOMER_BATCHES, SNAPSHOT)
    ws.commit([ws.stage_snapshot(TABLE, batch(rows, 0))])
    return upsert_one(ws, TABLE, batch(rows, b))


def by_batch(ws: Workspace, rows: DataFrame) -> DataFrame:
    """The batch table laid out once by ``batch_no`` in the workspace.

    Each batch is then read from its own partition (pruned at planning
    time), so applying many batches reads the batch table once instead of
    once per batch.
    """
    path = f"{ws.root}/staging/customer_batches-{uuid.uuid4().hex}"
    rows.select(*schemas.CUSTOMER_BATCHES.names).write.partitionBy("batch_no").parquet(path)
    return ws.spark.read.schema(schemas.CUSTOMER_BATCHES).parquet(path)


def apply_batches(ws: Workspace, rows: DataFrame, upto: int | None = None) -> int:
    """Apply customer batches in ``batch_no`` order; returns the last applied batch.

    Batch 0 is the initial table.  Each applied batch is one committed version
    whose progress note records the batch, so a restart resumes after the last
    applied batch.  If a batch is ambiguous the job fails there with
    :class:`AmbiguousMergeError` and the table keeps the result of the
    earlier batches.  Each version is read back from
    storage, so the plan never grows with the number of batches.
    """
    ws.ensure(TABLE, schemas.CUSTOMER_BATCHES, SNAPSHOT)
    rows = by_batch(ws, rows)
    numbers = [r[0] for r in rows.select("batch_no").distinct().orderBy("batch_no").collect()]
    if upto is not None:
        numbers = [n for n in numbers if n <= upto]
    done = ws.table(TABLE).progress
    last = int(done) if done is not None else None
    for n in numbers:
        if last is not None and n <= last:
            continue
        if last is None:
            staged = ws.stage_snapshot(TABLE, batch(rows, n))
        else:
            with ambiguity_as_error():
                staged = ws.stage_snapshot(TABLE, merge_all(ws.read(TABLE), batch(rows, n), KEY))
        ws.commit([staged], progress={TABLE: str(n)})
        last = n
    return last


def upsert_batches(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """All customer batches applied in order onto the initial table; the final table."""
    ws = _ws(spark, root, "customers")
    apply_batches(ws, batches(spark, source_dir))
    return ws.read(TABLE)


def multiset_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows added and removed between two tables compared as multisets (NULL equal to NULL)."""
    added = new.exceptAll(old).withColumn("change", F.lit("added"))
    removed = old.exceptAll(new).withColumn("change", F.lit("removed"))
    return added.unionByName(removed)


def version_diff(spark: SparkSession, source_dir: str, root: str | None = None, v1: int = 0, v2: int = 1) -> DataFrame:
    """Changes between table versions ``v1`` and ``v2`` of the batch-built customer table.

    Version 0 holds batch 0 and version i the table after batch i.
    """
    if not v1 < v2:
        raise ValueError("v1 must be below v2")
    rows = batches(spark, source_dir)
    ws = _ws(spark, root, "customers")
    last = apply_batches(ws, rows, upto=v2)
    if last is None or last < v2:
        raise AmbiguousMergeError(f"batches up to {v2} could not all be applied (last applied: {last})")
    numbers = [r[0] for r in rows.select("batch_no").distinct().collect()]

    def table_version(i: int) -> int:
        # One committed version per applied batch, after the empty version 0.
        return len([n for n in numbers if n <= i])

    return multiset_diff(ws.read(TABLE, table_version(v1)), ws.read(TABLE, table_version(v2)))


def overwrite_with_evolution(ws: Workspace, name: str, new_rows: DataFrame) -> DataFrame:
    """Replace all rows of ``name`` by ``new_rows`` in the old-plus-new schema, as a new version."""
    laid_out = overwrite_evolve(ws.table(name).schema, new_rows)
    ws.commit([ws.stage_snapshot(name, laid_out)])
    return ws.read(name)


# Reference SQL (DuckDB) for one batch merged into the batch-0 table, default batch 1.
MERGE_UPSERT_SQL = """
WITH t AS (SELECT customer_id, name, state FROM customer_batches WHERE batch_no = 0),
s AS (SELECT customer_id, name, state FROM customer_batches WHERE batch_no = 1),
one AS (SELECT customer_id, count(*) AS n, first(name) AS name, first(state) AS state FROM s GROUP BY customer_id)
SELECT t.customer_id,
       CASE WHEN one.n IS NULL THEN t.name ELSE one.name END AS name,
       CASE WHEN one.n IS NULL THEN t.state ELSE one.state END AS state
FROM t LEFT JOIN one ON t.customer_id = one.customer_id
UNION ALL
SELECT customer_id, name, state FROM s
WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM t WHERE customer_id IS NOT NULL)
"""

MERGE_ALL_SQL = """
WITH t AS (SELECT * FROM customer_batches WHERE batch_no = 0),
s AS (SELECT * FROM customer_batches WHERE batch_no = 1),
one AS (SELECT customer_id, count(*) AS n, first(name) AS name, first(state) AS state, first(batch_no) AS batch_no
        FROM s GROUP BY customer_id)
SELECT t.customer_id,
       CASE WHEN one.n IS NULL THEN t.name ELSE one.name END AS name,
       CASE WHEN one.n IS NULL THEN t.state ELSE one.state END AS state,
       CASE WHEN one.n IS NULL THEN t.batch_no ELSE one.batch_no END AS batch_no
FROM t LEFT JOIN one ON t.customer_id = one.customer_id
UNION ALL
SELECT * FROM s
WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM t WHERE customer_id IS NOT NULL)
"""

VERSION_DIFF_SQL = """
WITH v0 AS (SELECT * FROM customer_batches WHERE batch_no = 0),
v1 AS (""" + MERGE_ALL_SQL + """)
SELECT *, 'added' AS change FROM (SELECT * FROM v1 EXCEPT ALL SELECT * FROM v0) AS a
UNION ALL
SELECT *, 'removed' AS change FROM (SELECT * FROM v0 EXCEPT ALL SELECT * FROM v1) AS r
"""

# Reference SQL for all batches applied in order, valid when no batch is ambiguous: a key keeps the
# rows of the batch that first brought it, unless a later batch holds it once, in which case every
# copy becomes the row of the last such batch; NULL keys never match and all stay.
UPSERT_BATCHES_SQL = """
WITH counted AS (
  SELECT customer_id, batch_no, count(*) AS n FROM customer_batches
  WHERE customer_id IS NOT NULL GROUP BY customer_id, batch_no),
first_batch AS (SELECT customer_id, min(batch_no) AS b0 FROM counted GROUP BY customer_id),
last_update AS (
  SELECT c.customer_id, max(c.batch_no) AS bl FROM counted c JOIN first_batch f ON c.customer_id = f.customer_id
  WHERE c.batch_no > f.b0 AND c.n = 1 GROUP BY c.customer_id)
SELECT cb.customer_id, cb.name, cb.state, cb.batch_no
FROM customer_batches cb
JOIN first_batch f ON cb.customer_id = f.customer_id AND cb.batch_no = f.b0
LEFT JOIN last_update l ON cb.customer_id = l.customer_id
WHERE l.bl IS NULL
UNION ALL
SELECT customer_id, name, state, batch_no
FROM (SELECT cb.customer_id, cb.name, cb.state, cb.batch_no, unnest(range(c.n)) AS copy
      FROM customer_batches cb
      JOIN last_update l ON cb.customer_id = l.customer_id AND cb.batch_no = l.bl
      JOIN first_batch f ON cb.customer_id = f.customer_id
      JOIN counted c ON c.customer_id = f.customer_id AND c.batch_no = f.b0) AS copies
UNION ALL
SELECT customer_id, name, state, batch_no FROM customer_batches WHERE customer_id IS NULL
"""
