"""Streaming jobs over a folder of ledger tables.

The table files are read as file streams. Tables and checkpoints live in a
folder derived from the job and its input under the session's checkpoint
folder, so calling a job again resumes it: only files not yet processed are
read, and the returned table is the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.plans import DEFAULT_AS_OF
from ledgerline.sources.tables import Tables
from ledgerline.streaming import jobs
from ledgerline.streaming.common import job_paths, read_stream, table_schema, table_stream_path


def _stream(spark: SparkSession, data_dir: str, table: str, max_files: int | None) -> DataFrame:
    return read_stream(spark, table_stream_path(data_dir, table), table_schema(table), max_files)


def run_stream_statement_lines(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    tables, checkpoint = job_paths(spark, "stream_statement_lines", table_stream_path(data_dir, "bank_lines"))
    return jobs.statement_lines(_stream(spark, data_dir, "bank_lines", max_files_per_trigger), tables, checkpoint)


def run_stream_unpaid_invoices(
    spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, max_files_per_trigger: int | None = None
) -> DataFrame:
    t = Tables(spark, data_dir)
    tables, checkpoint = job_paths(spark, f"stream_unpaid_invoices-{as_of}", table_stream_path(data_dir, "bank_lines"))
    lines = _stream(spark, data_dir, "bank_lines", max_files_per_trigger)
    return jobs.unpaid_invoices(lines, t.invoices, t.paid_marks, as_of, tables, checkpoint)


def run_stream_time_fees(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    tables, checkpoint = job_paths(spark, "stream_time_fees", table_stream_path(data_dir, "time_logs"))
    return jobs.time_fees(_stream(spark, data_dir, "time_logs", max_files_per_trigger), tables, checkpoint)


def run_stream_daily_fees(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    tables, checkpoint = job_paths(spark, "stream_daily_fees", table_stream_path(data_dir, "time_logs"))
    return jobs.daily_fees(_stream(spark, data_dir, "time_logs", max_files_per_trigger), tables, checkpoint)


def run_stream_monthly_revenue(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    tables, checkpoint = job_paths(spark, "stream_monthly_revenue", table_stream_path(data_dir, "invoices"))
    return jobs.monthly_revenue(_stream(spark, data_dir, "invoices", max_files_per_trigger), tables, checkpoint)


def run_stream_duplicate_numbers(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    tables, checkpoint = job_paths(spark, "stream_duplicate_numbers", table_stream_path(data_dir, "invoices"))
    return jobs.duplicate_numbers(_stream(spark, data_dir, "invoices", max_files_per_trigger), tables, checkpoint)


def run_stream_late_statement_files(
    spark: SparkSession, data_dir: str, lag_days: int = 31, max_files_per_trigger: int | None = None
) -> DataFrame:
    tables, checkpoint = job_paths(spark, "stream_late_statement_files", table_stream_path(data_dir, "bank_lines"))
    lines = _stream(spark, data_dir, "bank_lines", max_files_per_trigger)
    return jobs.late_statement_files(lines, tables, checkpoint, lag_days)
