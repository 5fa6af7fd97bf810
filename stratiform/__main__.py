"""Run one job from the command line.

    python -m stratiform medallion_run /data/hr --root hdfs:///warehouse/hr --master "local[8]"

On a cluster, ship the package with ``spark-submit --py-files`` and submit a
one-line script that calls :func:`main` with the same arguments.

The job reads its source tables from the given folder (``<table>.parquet``),
writes into the workspace ``--root`` when it writes, and prints its result.
Jobs on landed files (``file_ingest`` and the ``stream_`` jobs) take the landing
folder instead, and ``csv_to_database`` takes a CSV file.  A report with a
``violations`` column above zero makes the command exit with status 1.
"""

from __future__ import annotations

import argparse
import inspect
import os

from stratiform import schemas
from stratiform.plans import (audits, customers, files, fleet, hr, hr_history, hr_maintenance, hr_reports, masking, month_sales, pay_gap,
                              publishing, retention, sales_revisions, store_budget, sync, turnover)
from stratiform.session import new_workspace_path
from stratiform.sinks.workspace import Workspace
from stratiform.streaming import file_streams


def stream_job(stream, **options):
    """A stream over a landing folder that keeps its tables and its checkpoint under ``root``."""
    def run(spark, landing, root=None):
        root = root or new_workspace_path(spark, "stream")
        return stream(spark, landing, Workspace(spark, root), f"{root}/checkpoints/{stream.__name__}", **options)
    return run


def file_ingest(spark, landing, root=None):
    """Load the first landed store budget file and move it to ``<landing>/processed``."""
    ws = Workspace(spark, root or new_workspace_path(spark, "files"))
    return files.file_ingest(spark, landing, "", ws, "warehouse", f"{landing}/processed", schemas.STORE_BUDGET_DATA)


def store_month_sales(spark, landing, root=None):
    """Load all landed store budget files, move them to ``<landing>/processed`` and return each store's monthly totals."""
    ws = Workspace(spark, root or new_workspace_path(spark, "sales"))
    return month_sales.take_landed_sales(spark, landing, ws, f"{landing}/processed")


def masked_copy(spark, source_dir, root=None):
    """Copy the HR tables with masked persons; the secret comes from the environment variable MASKING_SECRET."""
    return masking.masked_copy(spark, source_dir, os.environ["MASKING_SECRET"], root)


# Jobs that run from a folder of source tables, by name.
JOBS = {
    "medallion_run": hr.medallion_run,
    "bronze_load": hr.bronze_load_report,
    "gated_bronze_load": hr.gated_bronze_load,
    "silver_refresh": hr.silver_first_run,
    "gold_refresh": hr.gold_first_run,
    "create_tables": hr.create_tables,
    "publish_layers": publishing.publish_layers,
    "retention_purge": retention.retention_purge,
    "incremental_load": hr_maintenance.incremental_load,
    "backfill_keys": hr_maintenance.backfill_keys,
    "departments_copy": hr_maintenance.departments_copy,
    "table_truncate": hr_maintenance.table_truncate,
    "partitioned_write": hr_maintenance.partitioned_write,
    "cascade_delete": hr_maintenance.cascade_delete,
    "range_replicate": hr_maintenance.range_replicate,
    "validated_bronze_load": hr_maintenance.validated_bronze_load,
    "data_quality_audit": hr_reports.data_quality_audit,
    "check_not_null": hr_reports.check_not_null,
    "check_unique": hr_reports.check_unique,
    "check_foreign_key": hr_reports.check_foreign_key,
    "check_domain": hr_reports.check_domain,
    "check_length": hr_reports.check_length,
    "duplicate_rows": hr_reports.duplicate_rows,
    "join_duplicate_rows": hr_reports.join_duplicate_rows,
    "duplicate_keys": hr_reports.duplicate_keys,
    "join_duplicate_keys": hr_reports.join_duplicate_keys,
    "gold_highest_salary": hr_reports.gold_highest_salary,
    "approx_salary_percentiles": hr_reports.approx_salary_percentiles,
    "latest_dates": hr_reports.latest_dates,
    "current_assignment": hr_reports.current_assignment,
    "union_all": hr_reports.union_stints,
    "sorted_listing": hr_reports.sorted_listing,
    "missed_late_rows": hr_reports.missed_late_rows,
    "salary_history_gaps": hr_reports.salary_history_gaps,
    "dated_silver": hr_history.dated_silver,
    "department_payroll_by_month": hr_history.department_payroll_by_month,
    "employee_change_history": hr_history.employee_change_history,
    "pay_gap_report": pay_gap.pay_gap_report,
    "department_turnover": turnover.department_turnover,
    "masked_copy": masked_copy,
    "merge_upsert": customers.merge_batch,
    "merge_all": customers.merge_batch_all,
    "upsert_batches": customers.upsert_batches,
    "version_diff": customers.version_diff,
    "update_where": sync.update_state_mark,
    "json_fields": sync.json_settings,
    "jdbc_incremental_sync": sync.jdbc_incremental_sync,
    "sync_all_jobs": sync.sync_all_jobs,
    "database_sync": sync.database_sync,
    "csv_to_database": sync.csv_to_workspace,
    "file_ingest": file_ingest,
    "store_month_sales": store_month_sales,
    "stream_ingest": stream_job(file_streams.ingest_stream),
    "stream_bronze_dedupe": stream_job(file_streams.dedupe_stream),
    "stream_latest_store_budget": stream_job(file_streams.latest_stream),
    "stream_lowest_per_group": stream_job(file_streams.lowest_stream),
    "stream_bronze_append": stream_job(file_streams.bronze_append_stream),
    "lowest_per_group": store_budget.lowest_per_group,
    "latest_store_budget": store_budget.latest_store_budget,
    "store_budget_dedupe": store_budget.store_budget_dedupe,
    "lowest_per_group_latest": store_budget.lowest_per_group_latest,
    "store_budget_restatements": store_budget.store_budget_restatements,
    "file_lineage_report": store_budget.file_lineage_report,
    "dense_key": store_budget.dense_key,
    "parquet_split": store_budget.parquet_split,
    "row_count": audits.row_counts,
    "approx_duplicate_audit": audits.approx_duplicate_audit,
    "duplicate_tailnums": audits.duplicate_tailnums,
    "fleet_master": fleet.fleet_master,
    "sales_revision_triangle": sales_revisions.sales_revision_triangle,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="stratiform", description="Run one stratiform job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("source_dir", help="folder holding <table>.parquet source tables")
    parser.add_argument("--root", help="workspace folder for jobs that write tables")
    parser.add_argument("--master", default=None, help="Spark master when not launched by spark-submit")
    parser.add_argument("--show", type=int, default=20, help="rows of the result to print")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    from stratiform.session import RECOMMENDED_CONF

    builder = SparkSession.builder.appName(f"stratiform-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    job = JOBS[args.job]
    kwargs = {"root": args.root} if args.root and "root" in inspect.signature(job).parameters else {}
    result = job(spark, args.source_dir, **kwargs)
    result.show(args.show, truncate=False)
    if "violations" in result.columns and not result.where("violations > 0").isEmpty():
        raise SystemExit(1)


if __name__ == "__main__":
    main()
