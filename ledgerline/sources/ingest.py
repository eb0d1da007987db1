"""Loading the hand-kept sources into typed tables.

``ingest_ledger`` replaces the three ledger tables as a whole; the paid list is
split into valid numbers and quarantined elements; statements are appended
incrementally with a record of loaded files; time-tracker exports are merged
so each entry keeps its newest version.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.billing import TIME_LOG_COLUMNS, latest_versions
from ledgerline.operators.receivables import invalid_paid_marks, paid_numbers
from ledgerline.sources.merge import read_or_none, read_table, replace_all, upsert

LOAD_BATCH = "load_batch"


def ingest_ledger(invoices: DataFrame, clients: DataFrame, starts: DataFrame | None, target: str) -> DataFrame:
    """Write the ledger, the register and the starts as tables under ``target``.

    Every row is kept as recorded. Each table is whole before it replaces the
    previous one, so a rerun over the same sources gives the same tables.
    Returns the written ledger table.
    """
    base = target.rstrip("/")
    replace_all(invoices, f"{base}/invoices")
    replace_all(clients, f"{base}/billing_clients")
    if starts is not None:
        replace_all(starts, f"{base}/coop_starts")
    return read_table(invoices.sparkSession, f"{base}/invoices")


def ingest_paid_marks(marks: DataFrame, target: str) -> DataFrame:
    """Write the set of paid numbers and quarantine elements that are not numbers."""
    base = target.rstrip("/")
    replace_all(paid_numbers(marks), f"{base}/paid_numbers")
    replace_all(invalid_paid_marks(marks), f"{base}/paid_marks_quarantine")
    return read_table(marks.sparkSession, f"{base}/paid_numbers")


def append_statement_batch(lines: DataFrame, target: str, batch_id: int) -> None:
    """Append one batch of statement lines and record its files.

    Lines go to partition ``load_batch=batch_id`` (rewritten if the batch is
    replayed), then the batch's files are recorded. Readers only see batches
    whose files are recorded, so a stop between the two writes loses nothing
    and doubles nothing.
    """
    base = target.rstrip("/")
    rows = lines.select("file_name", "line_no", "line").withColumn(LOAD_BATCH, F.lit(batch_id).cast("bigint"))
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(LOAD_BATCH).parquet(f"{base}/lines"))
    files = rows.groupBy("file_name", LOAD_BATCH).agg(F.count(F.lit(1)).alias("lines"))
    (files.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(LOAD_BATCH).parquet(f"{base}/files"))


def loaded_files(spark, target: str) -> DataFrame | None:
    return read_or_none(spark, f"{target.rstrip('/')}/files")


def statement_table(spark, target: str) -> DataFrame:
    """Committed statement lines: ``file_name, line_no, line``."""
    base = target.rstrip("/")
    lines = read_or_none(spark, f"{base}/lines")
    files = loaded_files(spark, target)
    if lines is None or files is None:
        return spark.createDataFrame([], "file_name string, line_no bigint, line string")
    committed = files.select("file_name", LOAD_BATCH).distinct()
    return lines.join(committed, ["file_name", LOAD_BATCH], "left_semi").select("file_name", "line_no", "line")


def ingest_statement_folder(spark, folder: str, target: str) -> DataFrame:
    """Load the files of a statement folder that are not loaded yet; returns the whole line table."""
    from ledgerline.sources.files import list_statement_files, read_statement_files

    listing = list_statement_files(spark, folder)
    done = loaded_files(spark, target)
    if done is not None:
        listing = listing.join(done.select("file_name").distinct(), "file_name", "left_anti")
    if listing.limit(1).count() > 0:
        append_statement_batch(read_statement_files(listing), target, int(time.time() * 1000))
    return statement_table(spark, target)


def ingest_time_logs(time_logs: DataFrame, target: str) -> DataFrame:
    """Merge an export into the time entry table, the newest ``received_at`` winning per entry."""
    path = f"{target.rstrip('/')}/time_entries"
    upsert(latest_versions(time_logs), path, ["entry_id"], order=["received_at"])
    return read_table(time_logs.sparkSession, path).select(*TIME_LOG_COLUMNS)
