"""Streaming jobs over the ledger tables.

Each function takes a streaming DataFrame, the folder for its tables and a
checkpoint folder, runs the stream over everything available, and returns
the maintained table as a batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import timing
from ledgerline.functions.statements import booking_date, covered_month_from_name
from ledgerline.functions.text import utc_date
from ledgerline.operators import billing
from ledgerline.operators.receivables import numbers_in_statements, overdue_not_marked_paid
from ledgerline.operators.revenue import _gap_filled
from ledgerline.sources.merge import read_or_none, read_table, replace_all, rows_for_keys, upsert
from ledgerline.streaming.common import run_to_end

UNPAID_COLUMNS = ["issued_on", "client_key", "amount", "invoice_no"]


def statement_lines(lines: DataFrame, tables: str, checkpoint: str) -> DataFrame:
    """Append arriving statement lines to the line table (an exactly-once file sink)."""
    out = tables + "/statement_lines"
    writer = lines.select(
        "file_name", "line_no", "line", F.col("received_at").alias("arrived_at")
    ).writeStream.format("parquet").option("path", out).outputMode("append")
    run_to_end(writer, checkpoint)
    return lines.sparkSession.read.parquet(out)


def monthly_revenue(invoices: DataFrame, tables: str, checkpoint: str) -> DataFrame:
    """Monthly sums kept as streaming state (one row per month), gap-filled when read.

    Rows entered out of date order simply update their month's state.
    """
    out = tables + "/monthly_sums"
    sums = (
        invoices.where(F.col("issued_on").isNotNull())
        .groupBy(F.trunc("issued_on", "month").alias("period_start"))
        .agg(F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("invoice_rows"))
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        replace_all(batch, out)

    run_to_end(sums.writeStream.outputMode("complete").foreachBatch(write), checkpoint)
    spark = invoices.sparkSession
    state = read_table(spark, out)
    if state is None:
        state = spark.createDataFrame([], "period_start date, revenue decimal(28,2), invoice_rows bigint")
    series = _gap_filled(state.select("period_start", F.col("revenue").cast("decimal(28,2)"), "invoice_rows"), 1)
    return series.select(F.last_day("period_start").alias("period_end"), "revenue")


def duplicate_numbers(invoices: DataFrame, tables: str, checkpoint: str) -> DataFrame:
    """Rows and distinct clients per invoice number; numbers held by two or more rows are reported."""
    out = tables + "/number_counts"
    counts = (
        invoices.where(F.col("invoice_no").isNotNull())
        .groupBy("invoice_no")
        .agg(F.count(F.lit(1)).alias("rows"), F.collect_set("client_key").alias("clients"))
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        upsert(batch, out, ["invoice_no"])

    run_to_end(counts.writeStream.outputMode("update").foreachBatch(write), checkpoint)
    state = read_table(invoices.sparkSession, out)
    if state is None:
        return invoices.sparkSession.createDataFrame([], "invoice_no bigint, rows bigint, distinct_clients bigint")
    return state.where(F.col("rows") >= 2).select(
        "invoice_no", "rows", F.size("clients").cast("bigint").alias("distinct_clients")
    )


def time_fees(time_logs: DataFrame, tables: str, checkpoint: str) -> DataFrame:
    """Latest version of every time entry, upserted per micro-batch and priced when read."""
    out = tables + "/time_entries"

    def write(batch: DataFrame, batch_id: int) -> None:
        upsert(billing.latest_versions(batch), out, ["entry_id"], order=["received_at"])

    run_to_end(time_logs.writeStream.foreachBatch(write), checkpoint)
    entries = read_table(time_logs.sparkSession, out)
    if entries is None:
        entries = time_logs.sparkSession.createDataFrame([], time_logs.schema)
    return timing.price(entries).select("entry_id", "duration", "rate", "seconds", "hours", "hours_text", "fee")


def daily_fees(time_logs: DataFrame, tables: str, checkpoint: str) -> DataFrame:
    """Fees per client and UTC day of logging, from the latest version of each entry.

    Each entry is stored with its current version and the version it
    replaced, plus the batch that replaced it. A micro-batch picks the
    versions that win over what is stored, writes their effect on the
    (client, day) groups as deltas under its batch id (+1 entry and its fee
    for the new version, -1 and the old fee for the replaced one), and then
    upserts the entries. What is written follows the batch. A replayed batch finds its own earlier changes by batch id,
    compares against the versions they replaced and writes the same deltas
    again, so nothing is counted twice. The daily table is the sum of the deltas.
    """
    entries_path, deltas_path = tables + "/time_entries", tables + "/daily_deltas"
    snapshots_path = tables + "/daily_snapshots"
    spark = time_logs.sparkSession
    version = ["client_key", "day", "fee", "received_at"]

    def current(upto_batch: int | None = None) -> DataFrame | None:
        """Daily sums: the latest snapshot plus the deltas written after it."""
        return _daily_from(spark, snapshots_path, deltas_path, upto_batch)

    def write(batch: DataFrame, batch_id: int) -> None:
        new = timing.price(billing.latest_versions(batch)).select(
            "entry_id", "client_key", utc_date(F.col("logged_at")).alias("day"),
            F.coalesce("fee", F.lit(0)).cast("bigint").alias("fee"), "received_at",
        )
        stored = rows_for_keys(spark, entries_path, new)
        if stored is None:
            before = new.select("entry_id").where(F.lit(False)).withColumn(
                "before", F.struct(*[F.lit(None).cast(new.schema[c].dataType).alias(c) for c in version])
            )
        else:
            replayed = F.col("changed_by") == F.lit(batch_id)
            before = stored.select(
                "entry_id",
                F.when(replayed, F.col("prev")).otherwise(F.struct(*[F.col(c) for c in version])).alias("before"),
            )
        cand = new.join(before, "entry_id", "left")
        wins = cand.where(F.col("before.received_at").isNull() | (F.col("received_at") > F.col("before.received_at")))
        wins = wins.checkpoint()
        plus = wins.select("client_key", "day", F.lit(1).alias("entries"), "fee")
        minus = wins.where(F.col("before.received_at").isNotNull()).select(
            F.col("before.client_key").alias("client_key"), F.col("before.day").alias("day"),
            F.lit(-1).alias("entries"), (-F.col("before.fee")).alias("fee"),
        )
        deltas = plus.unionByName(minus).groupBy("client_key", "day").agg(
            F.sum("entries").alias("entries"), F.sum("fee").alias("fee")
        ).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        (deltas.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(deltas_path))
        rows = wins.select(
            "entry_id", *version,
            F.when(F.col("before.received_at").isNotNull(), F.col("before")).alias("prev"),
            F.lit(batch_id).cast("bigint").alias("changed_by"),
        )
        upsert(rows, entries_path, ["entry_id"])
        if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
            # fold the log into a snapshot up to this batch; later reads skip older deltas
            folded = current(batch_id).withColumn("upto", F.lit(batch_id).cast("bigint"))
            (folded.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("upto").parquet(snapshots_path))

    run_to_end(time_logs.writeStream.foreachBatch(write), checkpoint)
    return current().where(F.col("entries") > 0).select("client_key", "day", "entries", "fee")


# Micro-batches between two snapshots of the daily fee deltas.
COMPACT_EVERY = 10


def _daily_from(spark, snapshots_path: str, deltas_path: str, upto_batch: int | None) -> DataFrame:
    """Daily sums from the newest snapshot at or before ``upto_batch`` and the deltas after it."""
    empty = spark.createDataFrame([], "client_key string, day date, entries bigint, fee bigint")
    deltas = read_or_none(spark, deltas_path)
    if deltas is None:
        return empty
    if upto_batch is not None:
        deltas = deltas.where(F.col("batch_id") <= upto_batch)
    parts = [deltas.select("client_key", "day", "entries", "fee", "batch_id")]
    snapshots = read_or_none(spark, snapshots_path)
    if snapshots is not None:
        if upto_batch is not None:
            snapshots = snapshots.where(F.col("upto") < upto_batch)
        last = snapshots.select(F.max("upto")).scalar()
        base = snapshots.where(F.col("upto") == last)
        parts = [
            base.select("client_key", "day", "entries", "fee", F.col("upto").alias("batch_id")),
            deltas.where(F.col("batch_id") > F.coalesce(last, F.lit(-1))).select(
                "client_key", "day", "entries", "fee", "batch_id"),
        ]
    combined = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return combined.groupBy("client_key", "day").agg(
        F.sum("entries").cast("bigint").alias("entries"), F.sum("fee").cast("bigint").alias("fee")
    )


def unpaid_invoices(
    lines: DataFrame, invoices: DataFrame, marks: DataFrame, as_of, tables: str, checkpoint: str
) -> DataFrame:
    """The unpaid list for ``as_of``, shrinking as statement lines arrive.

    The starting list (overdue rows not marked paid) is written once. Each
    micro-batch appends only the invoice numbers its lines mention, under
    its batch id (a replayed batch rewrites its own partition), so the work
    per batch follows the batch, not the size of the list. The current list
    is the starting list without every number found so far; a number once
    found never returns.
    """
    base_path, found_path = tables + "/unpaid_base", tables + "/found_numbers"
    spark = lines.sparkSession

    def base() -> DataFrame:
        return overdue_not_marked_paid(invoices, marks, as_of).select(*UNPAID_COLUMNS)

    def write(batch: DataFrame, batch_id: int) -> None:
        if read_table(spark, base_path) is None:
            replace_all(base(), base_path)
        found = numbers_in_statements(batch, invoices).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        (found.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(found_path))

    run_to_end(lines.writeStream.foreachBatch(write), checkpoint)
    start = read_table(spark, base_path)
    start = base() if start is None else start.select(*UNPAID_COLUMNS)
    found = read_or_none(spark, found_path)
    if found is None:
        return start
    return start.join(found.select("invoice_no").distinct(), "invoice_no", "left_anti").select(*UNPAID_COLUMNS)


def late_statement_files(lines: DataFrame, tables: str, checkpoint: str, lag_days: int = 31) -> DataFrame:
    """Statement files that arrived more than ``lag_days`` after the end of the month they cover.

    The covered month comes from the file name, else from the latest booking
    date in the file. Per-file figures are streaming state, upserted by file.
    """
    out = tables + "/statement_files"
    per_file = lines.groupBy("file_name").agg(
        F.min("received_at").alias("arrived_at"),
        F.count(F.lit(1)).alias("lines"),
        F.max(booking_date(F.col("line"))).alias("last_booking"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        upsert(batch, out, ["file_name"])

    run_to_end(per_file.writeStream.outputMode("update").foreachBatch(write), checkpoint)
    spark = lines.sparkSession
    files = read_table(spark, out)
    if files is None:
        return spark.createDataFrame(
            [], "file_name string, covered_month date, arrived_at timestamp, lines bigint, "
                "days_after_month int, is_late boolean")
    month = F.coalesce(covered_month_from_name(F.col("file_name")), F.trunc("last_booking", "month"))
    days = F.datediff(utc_date(F.col("arrived_at")), F.last_day(month))
    return files.select(
        "file_name", month.alias("covered_month"), "arrived_at", "lines",
        days.alias("days_after_month"), F.coalesce(days > lag_days, F.lit(False)).alias("is_late"),
    )
