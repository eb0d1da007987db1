"""Declared schemas of the input tables.

Columns are always selected by name and cast to these types, so a source whose
column order differs, or whose integer columns were written narrower, still
loads the same way.
"""

from pyspark.sql import types as T

INVOICES = T.StructType([
    T.StructField("invoice_no", T.LongType()),
    T.StructField("issued_on", T.DateType()),
    T.StructField("due_on", T.DateType()),
    T.StructField("client_key", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("amount", T.DecimalType(18, 2)),
])

BILLING_CLIENTS = T.StructType([
    T.StructField("client_key", T.StringType()),
    T.StructField("client_name", T.StringType()),
    T.StructField("company_id", T.StringType()),
    T.StructField("tax_id", T.StringType()),
    T.StructField("address", T.StringType()),
])

COOP_STARTS = T.StructType([
    T.StructField("client_key", T.StringType()),
    T.StructField("started_on", T.DateType()),
])

PAID_MARKS = T.StructType([
    T.StructField("position", T.LongType()),
    T.StructField("invoice_ref", T.StringType()),
])

BANK_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

TIME_LOGS = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("client_key", T.StringType()),
    T.StructField("logged_at", T.TimestampType()),
    T.StructField("duration", T.StringType()),
    T.StructField("rate", T.LongType()),
    T.StructField("note", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

ISSUER_PROFILE = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("company_id", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("account", T.StringType()),
    T.StructField("bank", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("retirement_on", T.DateType()),
])

TABLES = {
    "invoices": INVOICES,
    "billing_clients": BILLING_CLIENTS,
    "coop_starts": COOP_STARTS,
    "paid_marks": PAID_MARKS,
    "bank_lines": BANK_LINES,
    "time_logs": TIME_LOGS,
    "issuer_profile": ISSUER_PROFILE,
}
