"""Invoice analytics on Spark.

Revenue series, reconciliation of overdue invoices against bank statements,
time billing and bulk invoice documents for a small supplier's ledger, written
as DataFrame functions so the same code runs on a laptop or a large cluster.
"""

__version__ = "0.1.0"
