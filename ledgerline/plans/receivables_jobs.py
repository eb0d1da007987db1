"""Jobs over reconciliation: overdue invoices, the paid list, statement matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import receivables as P
from ledgerline.plans import DEFAULT_AS_OF
from ledgerline.sources.tables import Tables


def run_overdue_invoices(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return P.overdue_invoices(Tables(spark, data_dir).invoices, as_of)


def run_overdue_not_marked_paid(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, data_dir)
    return P.overdue_not_marked_paid(t.invoices, t.paid_marks, as_of)


def run_unpaid_report(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, data_dir)
    return P.unpaid_invoices(t.invoices, t.paid_marks, t.bank_lines, as_of, "substring")


def run_unpaid_invoices_token(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, data_dir)
    return P.unpaid_invoices(t.invoices, t.paid_marks, t.bank_lines, as_of, "token")


def run_unpaid_by_client(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, data_dir)
    return P.unpaid_by_client(t.invoices, t.paid_marks, t.bank_lines, t.billing_clients, as_of)


def run_overdue_aging(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, data_dir)
    return P.overdue_aging(t.invoices, t.paid_marks, t.bank_lines, as_of)


def run_invoice_payment_status(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, data_dir)
    return P.invoice_payment_status(t.invoices, t.paid_marks, t.bank_lines, as_of)


def run_statement_matched_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return P.statement_matched_invoices(t.invoices, t.bank_lines)


def run_decoy_only_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return P.decoy_only_matches(t.invoices, t.bank_lines)


def run_marks_without_invoice(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return P.marks_without_invoice(t.paid_marks, t.invoices)
