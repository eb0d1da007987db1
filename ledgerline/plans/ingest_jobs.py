"""Loading jobs: the ledger tables of a folder written into managed tables.

Targets default to a folder derived from the job and its input under the
session's checkpoint folder; pass ``target`` to load elsewhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.session import ensure_checkpoint_dir, job_folder
from ledgerline.sources import files, ingest
from ledgerline.sources.merge import replace_all
from ledgerline.sources.tables import Tables
from ledgerline.streaming.common import job_paths, read_stream, run_to_end, table_schema, table_stream_path


def _target(spark: SparkSession, job: str, data_dir: str, target: str | None) -> str:
    ensure_checkpoint_dir(spark)
    return target or job_folder(spark, job, data_dir)


def run_ingest_ledger(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    out = _target(spark, "ingest_ledger", data_dir, target)
    return ingest.ingest_ledger(t.invoices, t.billing_clients, t.coop_starts, out)


def run_ingest_folder(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Load the hand-kept files of a folder into typed tables: ledger, register, starts, paid list and supplier."""
    base = folder.rstrip("/")
    out = _target(spark, "ingest_folder", folder, target)
    invoices, clients, starts = files.read_ledger_folder(spark, base)
    if starts is None:
        starts = spark.createDataFrame([], schemas.COOP_STARTS)
    ingest.ingest_paid_marks(files.read_paid_list(spark, f"{base}/{files.PAID_FILE}"), out)
    replace_all(files.read_supplier(spark, f"{base}/{files.CONFIGURATION_FILE}"), f"{out}/issuer_profile")
    return ingest.ingest_ledger(invoices, clients, starts, out)


def run_ingest_paid_marks(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    out = _target(spark, "ingest_paid_marks", data_dir, target)
    return ingest.ingest_paid_marks(Tables(spark, data_dir).paid_marks, out)


def run_ingest_time_logs(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    out = _target(spark, "ingest_time_logs", data_dir, target)
    return ingest.ingest_time_logs(Tables(spark, data_dir).time_logs, out)


def run_ingest_statements(
    spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Load statement lines as they land, one micro-batch at a time, into the line table.

    Each micro-batch is appended under its batch id together with the list of
    its files; the stream's checkpoint records what was read, so a restart
    neither skips nor repeats a landing file.
    """
    source = table_stream_path(data_dir, "bank_lines")
    tables, checkpoint = job_paths(spark, "ingest_statements", source)
    lines = read_stream(spark, source, table_schema("bank_lines"), max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        ingest.append_statement_batch(batch, tables, batch_id)

    run_to_end(lines.writeStream.foreachBatch(write), checkpoint)
    return ingest.statement_table(spark, tables).select("file_name", "line_no", "line")


def run_ingest_statement_folder(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Load new files of a folder of raw statement files (any text layout, hidden names too)."""
    out = _target(spark, "ingest_statement_folder", folder, target)
    return ingest.ingest_statement_folder(spark, folder, out).select(
        "file_name", "line_no", F.col("line")
    )
