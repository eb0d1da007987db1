"""Cash book, client accounts and missing references on small books worked out by hand. All rows are made up."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.operators.running import running_totals
from ledgerline.session import ensure_checkpoint_dir

D = dt.date.fromisoformat


def _payments(spark, *rows):
    made = [("a.csv", i, D(day), Decimal(amount), reference, party, None) for i, (day, amount, reference, party) in enumerate(rows, 1)]
    return spark.createDataFrame(made, "file_name string, line_no long, booked_on date, amount decimal(18,2), reference string, party string, message string")


def _invoices(spark, *rows):
    return spark.createDataFrame([(n, D(day), None, client, None, Decimal(amount)) for n, day, client, amount in rows], schemas.INVOICES)


def test_totals_run_on_through_groups_in_many_ranges(spark):
    ensure_checkpoint_dir(spark)
    rows = spark.range(3000).select(F.when(F.col("id") >= 100, F.lit("hot")).alias("g"), "id")  # the others have no group
    got = {r.id: (r.n, r.total) for r in running_totals(rows, "g", ["id"], {"n": F.lit(1), "total": F.col("id")}).collect()}
    assert got == {i: (i + 1, i * (i + 1) // 2) if i < 100 else (i - 99, sum(range(100, i + 1))) for i in range(3000)}
