"""Streams over landing folders of several files, stopped and restarted, against batch results."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from compare import diff, spark_rows
from ledgerline import schemas
from ledgerline.operators import receivables, revenue
from ledgerline.sources.tables import Tables
from ledgerline.streaming import jobs
from ledgerline.streaming.common import read_stream


def _land(df, folder, parts, column):
    """Write ``df`` into ``folder`` as one Parquet file per quantile range of ``column``."""
    edges = df.approxQuantile(column, [i / parts for i in range(1, parts)], 0.0)
    bounds = [None, *edges, None]
    for i in range(parts):
        cond = F.lit(True)
        if bounds[i] is not None:
            cond &= F.col(column) > bounds[i]
        if bounds[i + 1] is not None:
            cond &= F.col(column) <= bounds[i + 1]
        if i == 0:
            cond = F.col(column).isNull() | cond
        df.where(cond).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part={i:03d}")


def _files(folder, parts):
    return [f"{folder}/part={i:03d}" for i in range(parts)]


def _run_in_two_stops(spark, df, column, schema, run, parts=4):
    """Land half the files, run, land the rest, run again (a restart), return the second result."""
    scratch = tempfile.mkdtemp(prefix="stream-test-")
    staging, landing = f"{scratch}/staging", f"{scratch}/landing"
    _land(df.withColumn("_order", F.col(column).cast("double")), staging, parts, "_order")
    tables, checkpoint = f"{scratch}/tables", f"{scratch}/checkpoint"
    result = None
    for batch in (range(parts // 2), range(parts // 2, parts)):
        for i in batch:
            spark.read.parquet(_files(staging, parts)[i]).drop("_order").write.parquet(f"{landing}/f{i:03d}")
        stream = read_stream(spark, f"{landing}/*", schema, max_files_per_trigger=1)
        result = run(stream, tables, checkpoint)
    return result


def test_older_version_arriving_late_never_wins(spark):
    new = (1, "a", dt.datetime(2024, 1, 1), "02:00:00", 100, None, dt.datetime(2024, 3, 1))
    old = (1, "a", dt.datetime(2024, 1, 1), "01:00:00", 100, None, dt.datetime(2024, 1, 2))
    scratch = tempfile.mkdtemp(prefix="stream-test-")
    spark.createDataFrame([new], schemas.TIME_LOGS).write.parquet(f"{scratch}/landing/f1")
    spark.createDataFrame([old], schemas.TIME_LOGS).write.parquet(f"{scratch}/landing/f2")
    stream = read_stream(spark, f"{scratch}/landing/*", schemas.TIME_LOGS, max_files_per_trigger=1)
    got = jobs.time_fees(stream, f"{scratch}/tables", f"{scratch}/checkpoint").collect()
    assert [(r.entry_id, r.fee) for r in got] == [(1, 200)]


def test_monthly_revenue_stream_out_of_order(spark, data_root):
    inv = Tables(spark, f"{data_root}/odd").invoices
    got = _run_in_two_stops(spark, inv, "invoice_no", schemas.INVOICES, jobs.monthly_revenue)
    assert not diff(spark_rows(got), spark_rows(revenue.monthly_revenue(inv)))


def test_duplicate_number_stream(spark, data_root):
    inv = Tables(spark, f"{data_root}/odd").invoices
    got = _run_in_two_stops(spark, inv, "amount", schemas.INVOICES, jobs.duplicate_numbers)
    want = inv.where(F.col("invoice_no").isNotNull()).groupBy("invoice_no").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("client_key").alias("distinct_clients")
    ).where("rows >= 2")
    assert not diff(spark_rows(got), spark_rows(want))


def test_unpaid_stream_equals_batch(spark, data_root):
    t = Tables(spark, f"{data_root}/odd")
    as_of = "2026-03-31"

    def run(stream, tables, checkpoint):
        return jobs.unpaid_invoices(stream, t.invoices, t.paid_marks, as_of, tables, checkpoint)

    got = _run_in_two_stops(spark, t.bank_lines, "received_at", schemas.BANK_LINES, run)
    want = receivables.unpaid_invoices(t.invoices, t.paid_marks, t.bank_lines, as_of)
    assert not diff(spark_rows(got), spark_rows(want))


def test_statement_line_stream_counts_each_file_once(spark, data_root):
    lines = Tables(spark, f"{data_root}/odd").bank_lines
    got = _run_in_two_stops(spark, lines, "received_at", schemas.BANK_LINES, jobs.statement_lines)
    want = lines.select("file_name", "line_no", "line", F.col("received_at").alias("arrived_at"))
    assert not diff(spark_rows(got), spark_rows(want))


def _replay_last_batch(spark, df, column, schema, run, parts=3):
    """Run to the end, drop the commit of the last micro-batch (as a crash before the commit would), run again."""
    import glob
    import os

    scratch = tempfile.mkdtemp(prefix="stream-replay-")
    _land(df.withColumn("_order", F.col(column).cast("double")), f"{scratch}/staging", parts, "_order")
    for i in range(parts):
        spark.read.parquet(_files(f"{scratch}/staging", parts)[i]).drop("_order").write.parquet(f"{scratch}/landing/f{i}")
    tables, checkpoint = f"{scratch}/tables", f"{scratch}/checkpoint"
    first = spark_rows(run(read_stream(spark, f"{scratch}/landing/*", schema, 1), tables, checkpoint))
    commits = sorted(glob.glob(f"{checkpoint}/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    second = spark_rows(run(read_stream(spark, f"{scratch}/landing/*", schema, 1), tables, checkpoint))
    return first, second


def test_replayed_batch_counts_once(spark, data_root):
    logs = Tables(spark, f"{data_root}/odd").time_logs
    for job in (jobs.daily_fees, jobs.time_fees):
        first, second = _replay_last_batch(spark, logs, "received_at", schemas.TIME_LOGS, job)
        assert not diff(first, second), job.__name__
    t = Tables(spark, f"{data_root}/odd")

    def unpaid(stream, tables, checkpoint):
        return jobs.unpaid_invoices(stream, t.invoices, t.paid_marks, "2026-03-31", tables, checkpoint)

    first, second = _replay_last_batch(spark, t.bank_lines, "received_at", schemas.BANK_LINES, unpaid)
    assert not diff(first, second)


def test_late_statement_files(spark):
    scratch = tempfile.mkdtemp(prefix="stream-late-")
    # made-up statement lines: a file on time, one re-sent months later, one without a month in its name
    rows = [
        ("statement-2025-01-00.csv", 1, "2025-01-10;100.00;CZK;2025000000001", dt.datetime(2025, 2, 3, 8)),
        ("statement-2025-01-00 (1).csv", 1, "2025-01-10;100.00;CZK;2025000000001", dt.datetime(2025, 6, 1, 8)),
        ("export.txt", 1, "15/02/2025  VS:2025000000002", dt.datetime(2025, 3, 2)),
        ("export.txt", 2, "", dt.datetime(2025, 3, 2)),
    ]
    spark.createDataFrame(rows, schemas.BANK_LINES).write.parquet(f"{scratch}/landing/f0")
    stream = read_stream(spark, f"{scratch}/landing/*", schemas.BANK_LINES)
    got = {r.file_name: (r.covered_month, r.lines, r.days_after_month, r.is_late)
           for r in jobs.late_statement_files(stream, f"{scratch}/tables", f"{scratch}/checkpoint").collect()}
    assert got == {
        "statement-2025-01-00.csv": (dt.date(2025, 1, 1), 1, 3, False),
        "statement-2025-01-00 (1).csv": (dt.date(2025, 1, 1), 1, 121, True),
        "export.txt": (dt.date(2025, 2, 1), 2, 2, False),
    }
