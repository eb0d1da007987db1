"""Jobs over a folder of ledger tables: each reads the tables it needs and runs one report.

Every job takes ``(spark, data_dir)`` plus keyword parameters with defaults,
reads whole tables and returns a lazy DataFrame.
"""

# Report date used when a job is run without one: the close of the ledger's
# first quarter of 2026, after which only a few future-dated invoices exist.
DEFAULT_AS_OF = "2026-03-31"
