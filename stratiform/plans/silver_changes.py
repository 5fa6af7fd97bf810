"""Keep silver and gold in line with a source whose rows are added, corrected and removed, and hand on what changed.

A fingerprint per person tells who changed since the last run.  Only these persons are
joined, and silver, stored by ranges of ``emp_no``, is rewritten only in the ranges they fall in.
Gold follows from the changed rows through a sum and a count per department.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratiform import schemas
from stratiform.plans import hr
from stratiform.sinks.workspace import LOADS, Workspace

PRINTS, SUMS, CHANGES = "silver_fingerprints", "gold_sums", "silver_changes"
# Persons whose silver rows share a folder.
RANGE = 10_000


def fingerprints(tables: dict[str, DataFrame]) -> DataFrame:
    """``emp_no, rows, print``: equal for persons whose rows would join to the same silver rows."""
    stints = tables["dept_emp"].join(tables["departments"], "dept_no")
    parts = []
    for df, columns in ((tables["employees"], ["first_name", "last_name"]), (stints, ["dept_name"]), (tables["salaries"], ["from_date", "salary"])):
        # A hash skips NULLs, so what is NULL is hashed as well.
        value = F.xxhash64(F.lit(columns[0]), *columns, *[F.col(c).isNull() for c in columns])
        parts.append(df.select(hr.KEY, value.cast("decimal(20,0)").alias("value")))
    return (reduce(DataFrame.unionByName, parts).where(F.col(hr.KEY).isNotNull()).groupBy(hr.KEY)
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("value").alias("print")))


def _bucket() -> Column:
    return F.floor(F.col(hr.KEY) / RANGE).cast("string")


def follow_source(ws: Workspace, tables: dict[str, DataFrame]) -> DataFrame:
    """Bring silver and gold in line with ``tables`` (employees, dept_emp, departments, salaries); returns the silver rows that changed.

    Each distinct silver row whose number of occurrences differs comes once, with ``rows_before`` and
    ``rows_after``.  The first run builds both layers from nothing.  A joined row with a NULL is not part of silver.
    All tables change in one commit: a run that stops before it has done nothing, and a run over the same source changes nothing.
    The workspace must not also be filled by merges, which never remove rows.
    """
    for name, schema in ((hr.SILVER, schemas.SILVER), (hr.GOLD, schemas.GOLD), (PRINTS, schemas.FINGERPRINTS), (SUMS, schemas.GOLD_SUMS)):
        ws.ensure(name, schema)
    ws.ensure(CHANGES, schemas.SILVER_CHANGES, LOADS)
    if ws.table(hr.SILVER).data and not ws.table(PRINTS).version:
        raise ValueError("silver in this workspace is filled by merges")

    prints = ws.stage_snapshot(PRINTS, fingerprints(tables))
    old, new = ws.read(PRINTS).alias("old"), ws.read_staged(prints).alias("new")
    same = F.expr("old.rows <=> new.rows AND old.print <=> new.print")
    changed = (old.join(new, F.expr("old.emp_no = new.emp_no"), "full_outer").where(~same)
               .select(F.coalesce("old.emp_no", "new.emp_no").alias(hr.KEY)).persist(StorageLevel.MEMORY_AND_DISK))
    try:
        ranges = [r[0] for r in changed.select(_bucket()).distinct().collect()]
        some = {t: df.join(changed, hr.KEY, "left_semi") if hr.KEY in df.columns else df for t, df in tables.items()}
        stored = ws.read_buckets(hr.SILVER, ranges)
        rows = stored.join(changed, hr.KEY, "left_anti").unionByName(hr.silver_source(some)[0].select(*schemas.SILVER.names))
        silver = ws.stage_buckets(hr.SILVER, rows.withColumn("_bucket", _bucket()), "_bucket", ranges)

        sides = [df.join(changed, hr.KEY, "left_semi").select(*schemas.SILVER.names, F.lit(a).alias("a"), F.lit(b).alias("b"))
                 for df, a, b in ((stored, 1, 0), (ws.read_staged(silver), 0, 1))]
        counted = sides[0].unionByName(sides[1]).groupBy(*schemas.SILVER.names).agg(F.sum("a").alias("rows_before"), F.sum("b").alias("rows_after"))
        changes = ws.stage_append(CHANGES, counted.where("rows_before <> rows_after"))
    finally:
        changed.unpersist()

    more = F.col("rows_after") - F.col("rows_before")
    moved = ws.read_staged(changes).select("dept_name", (F.col("salary") * more).alias("total"), more.alias("rows"))
    sums = ws.stage_snapshot(SUMS, ws.read(SUMS).unionByName(moved).groupBy("dept_name").agg(
        F.sum("total").alias("total"), F.sum("rows").alias("rows")).where("rows > 0"))
    gold = ws.read_staged(sums).select("dept_name", (F.col("total").cast("double") / F.col("rows")).cast("float").alias("salary"))
    ws.commit([prints, silver, changes, sums, ws.stage_snapshot(hr.GOLD, gold)])
    return ws.read_load(CHANGES, changes.state.version)
