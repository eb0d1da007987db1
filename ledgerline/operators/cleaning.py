"""A ledger fit for reports: client codes mended, repeated rows dropped, doubtful rows marked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import strip
from ledgerline.operators.ledger import INVOICE_COLUMNS


def mend_client_codes(invoices: DataFrame, clients: DataFrame) -> DataFrame:
    """Invoice rows with ``registered``, and codes that are registered in another spelling replaced by that one.

    Spellings are equal if they only differ in case and outer white space. A code with several such registered ones stays.
    """
    plain = lambda c: F.lower(strip(F.col(c)))
    codes = clients.where("client_key is not null").select("client_key").distinct()
    spellings = codes.groupBy(plain("client_key").alias("_plain")).agg(F.collect_set("client_key").alias("_codes"))
    rows = invoices.select(*INVOICE_COLUMNS).withColumn("_plain", plain("client_key")).join(spellings, "_plain", "left")
    exact = F.coalesce(F.array_contains("_codes", F.col("client_key")), F.lit(False))
    mended = F.when(~exact & (F.size("_codes") == 1), F.get("_codes", 0))
    return rows.select(*[c for c in INVOICE_COLUMNS if c != "client_key"], F.coalesce(mended, "client_key").alias("client_key"),
                       (exact | mended.isNotNull()).alias("registered"))


def clean_ledger(invoices: DataFrame, clients: DataFrame) -> DataFrame:
    """Every different ledger row after mending, with the first ``problem`` that keeps it out of the clean ledger.

    ``missing_field``: no number, issue date, client or amount. ``unknown_client``: the client is not registered.
    ``number_conflict``: another row without these problems has the same number. Rows without a problem have numbers of their own.
    """
    rows = mend_client_codes(invoices, clients).distinct()
    missing = F.greatest(*[F.col(c).isNull() for c in ("invoice_no", "issued_on", "client_key", "amount")])
    rows = rows.withColumn("problem", F.when(missing, "missing_field").when(~F.col("registered"), "unknown_client"))
    shared = rows.where("problem is null").groupBy("invoice_no").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(
        "invoice_no", F.lit("number_conflict").alias("_conflict"))
    return rows.join(shared, "invoice_no", "left").select(*INVOICE_COLUMNS, F.coalesce("problem", "_conflict").alias("problem"))
