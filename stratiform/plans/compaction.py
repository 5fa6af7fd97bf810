"""Few large files by month in place of the many small ones that file-by-file loading leaves."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratiform.operators.windows import weight_before
from stratiform.sinks.workspace import Staged, Workspace

FILE = "_month_file"


def month_files(rows: DataFrame) -> DataFrame:
    """Per month of ``BusinessDate``: its rows, the files that hold some of them, and the most rows that one file has of it."""
    month = F.trunc("BusinessDate", "month").alias("month")
    files = rows.groupBy(month, F.col("_metadata.file_path").alias("file")).agg(F.count(F.lit(1)).alias("n"))
    return files.groupBy("month").agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("files"), F.max("n").alias("most"))


def by_month(rows: DataFrame, rows_per_file: int) -> DataFrame:
    """Add ``FILE``, the month and number of the file that a row belongs to, and lay the rows out by it.

    Rows are numbered per month in the order of store and day, from range pieces, so a large month isn't sorted in one task.
    """
    month = F.coalesce(F.date_format("BusinessDate", "yyyy-MM"), F.lit("none"))
    placed = rows.select(*rows.columns, F.col("_metadata.row_index").alias("_row"), month.alias("_month"), F.lit(1).alias("_one"))
    numbered = weight_before(placed, ["_month"], ["StoreId", "BusinessDate", "_row"], "_one")
    file = F.concat_ws("_", "_month", F.floor(F.col("_before") / rows_per_file))
    return numbered.select(*rows.columns, file.alias(FILE)).repartition(FILE).sortWithinPartitions(FILE, "StoreId", "BusinessDate")


def compact_by_month(ws: Workspace, name: str, rows_per_file: int = 50_000) -> DataFrame:
    """Rewrite a table so that each file holds one month and at most ``rows_per_file`` rows, in as few files as that allows.

    Within a month, files hold consecutive ranges of ``StoreId`` and ``BusinessDate``; rows without a date make a month of their own.
    Months that an earlier run laid out this way and that got no rows since are left alone.  One
    commit swaps the files: readers see all old ones or all new ones, and a stop before it changes nothing.
    Returns ``month``, ``rows``, ``files_before`` and ``files_after``; nothing for an empty table.
    """
    if not ws.folders(ws.table(name).data):
        return ws.spark.createDataFrame([], "month date, rows long, files_before long, files_after long")
    before = month_files(ws.read(name)).collect()  # one row per month
    label = lambda entry: entry.partition(f"/{FILE}=")[2].partition("_")[0]
    state = ws.table(name)
    laid = Counter(label(e) for e in state.data)
    settled = set()
    for m in before:
        month = f"{m.month:%Y-%m}" if m.month else "none"
        if m.files == laid[month] == -(-m.rows // rows_per_file) and m.most <= rows_per_file:
            settled.add(month)
    old = {e for e in state.data if label(e) not in settled}
    if old:
        rows = ws.spark.read.schema(state.schema).parquet(*ws.folders(sorted(old)).values())
        staged = ws.stage_buckets(name, by_month(rows, rows_per_file), FILE, [])
        ws.commit([Staged(replace(staged.state, data=tuple(e for e in staged.state.data if e not in old)))])
    past = ws.spark.createDataFrame([(m.month, m.files) for m in before], "past date, files_before long")
    now = month_files(ws.read(name)).join(F.broadcast(past), F.col("month").eqNullSafe(F.col("past")))
    return now.select("month", "rows", "files_before", F.col("files").alias("files_after"))


# Reference SQL for a table that was loaded with one file per landed file, with the default file size.
WAREHOUSE_COMPACTION_SQL = """
SELECT CAST(date_trunc('month', BusinessDate) AS DATE) AS month, count(*) AS rows, count(DISTINCT landed_file) AS files_before,
       (count(*) + 49999) // 50000 AS files_after
FROM store_budget GROUP BY 1
"""
