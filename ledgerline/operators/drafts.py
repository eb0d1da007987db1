"""Draft invoices for all time that was not invoiced yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import timing
from ledgerline.functions.text import utc_date
from ledgerline.operators.billing import latest_versions
from ledgerline.operators.ledger import SEQUENCE_DIGITS

DRAFT_COLUMNS = ["invoice_no", "item_no", "client_key", "issued_on", "due_on", "work_month", "rate", "seconds", "amount"]


def unbilled_entries(time_logs: DataFrame, invoices: DataFrame, clients: DataFrame, as_of) -> DataFrame:
    """The latest version of every entry of a registered client, logged after its last invoice and by ``as_of``."""
    logged = latest_versions(time_logs).withColumn("logged_on", utc_date(F.col("logged_at"))).where(F.col("logged_on") <= F.lit(as_of).cast("date"))
    known = logged.join(clients.select("client_key").distinct(), "client_key", "left_semi")
    last = invoices.groupBy("client_key").agg(F.max("issued_on").alias("_last"))
    after = known.join(last, "client_key", "left").where("_last is null or logged_on > _last").drop("_last")
    return after.withColumn("seconds", timing.duration_seconds(F.col("duration")))


def numbered(keys: DataFrame, column: str) -> DataFrame:
    """``keys``, whose ``column`` is unique, with ``place``: 0, 1, 2 and so on in the order of ``column``.

    The keys are divided into ranges that many tasks number at once. Only how many there are in each range is brought together.
    """
    # Where the ranges end is estimated anew at each run, so they are written down first.
    ranged = keys.repartitionByRange(column).withColumn("_range", F.spark_partition_id()).checkpoint()
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n")).select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    inside = F.row_number().over(Window.partitionBy("_range").orderBy(column)) - 1
    return ranged.withColumn("_inside", inside).join(F.broadcast(starts), "_range").select(  # as many rows as there are ranges
        *keys.columns, (F.col("_start") + F.col("_inside")).alias("place"))


def draft_invoices(entries: DataFrame, invoices: DataFrame, as_of, terms: int = 14) -> DataFrame:
    """One invoice per client for ``entries``, with an item for each month of work and hourly rate.

    Entries without a duration or rate are left out, and so are clients that would owe nothing. The numbers follow the
    highest one of the year without gaps, in the order of the client codes.
    """
    day = F.lit(as_of).cast("date")
    priced = entries.where("seconds is not null and rate is not null")
    items = priced.groupBy("client_key", F.trunc("logged_on", "month").alias("work_month"), "rate").agg(F.sum("seconds").alias("seconds"))
    exact = F.col("seconds").cast("decimal(19,0)") * F.col("rate").cast("decimal(19,0)")
    items = items.withColumn("amount", F.call_function("div", exact, F.lit(3600)).cast("decimal(18,2)"))
    owed = items.groupBy("client_key").agg(F.sum("amount").alias("total")).where("total > 0").select("client_key")
    first = F.year(day).cast("bigint") * 10**SEQUENCE_DIGITS
    in_year = invoices.where(F.col("invoice_no").between(first, first + 10**SEQUENCE_DIGITS - 1))
    highest = in_year.agg(F.max("invoice_no")).scalar()
    numbers = numbered(owed, "client_key").select("client_key", (F.coalesce(highest, first) + F.col("place") + 1).alias("invoice_no"))
    item_no = F.row_number().over(Window.partitionBy("client_key").orderBy("work_month", "rate"))
    return items.join(numbers, "client_key").withColumns({"item_no": item_no, "issued_on": day, "due_on": F.date_add(day, terms)}).select(*DRAFT_COLUMNS)
