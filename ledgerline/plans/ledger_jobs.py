"""Jobs over the ledger: joins with the register, lookups, validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import ledger as L
from ledgerline.plans import DEFAULT_AS_OF
from ledgerline.sources.tables import Tables


def run_ledger_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return L.build_ledger(t.invoices, t.billing_clients)


def run_ledger_with_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return L.attach_cooperation_start(L.build_ledger(t.invoices, t.billing_clients), t.coop_starts)


def run_orphan_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return L.orphan_invoices(t.invoices, t.billing_clients)


def run_idle_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return L.idle_clients(t.invoices, t.billing_clients)


def run_repeated_client_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return L.repeated_client_keys(t.invoices, t.billing_clients)


def run_duplicate_number_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return L.duplicate_invoice_numbers(L.build_ledger(t.invoices, t.billing_clients))


def run_invoice_by_number(spark: SparkSession, data_dir: str, numbers=None) -> DataFrame:
    """Look up ``numbers`` (a list or a DataFrame); by default every number of the ledger."""
    t = Tables(spark, data_dir)
    return L.invoice_by_number(L.build_ledger(t.invoices, t.billing_clients), numbers)


def run_recent_invoices(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    return L.recent_invoices(Tables(spark, data_dir).invoices, as_of, days)


def run_future_dated_invoices(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return L.future_dated_invoices(Tables(spark, data_dir).invoices, as_of)


def run_invoice_row_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.invoice_row_checks(Tables(spark, data_dir).invoices)


def run_cooperation_start_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return L.cooperation_start_by_client(t.invoices, t.coop_starts)


def run_late_cooperation_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return L.late_cooperation_starts(t.coop_starts, t.invoices)


def run_invoice_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.invoice_number_gaps(Tables(spark, data_dir).invoices)
