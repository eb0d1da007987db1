"""Properties: statement matching equals the brute-force rule; results do not depend on partitioning."""

import random

import pytest
from pyspark.sql import functions as F

from compare import diff, spark_rows
from ledgerline import schemas
from ledgerline.operators import receivables, revenue
from ledgerline.plans import receivables_jobs, revenue_jobs
from ledgerline.sources.tables import Tables


def _random_case(seed):
    rng = random.Random(seed)
    numbers = [rng.choice([rng.randint(0, 99), rng.randint(100, 99999), rng.randint(10**12, 10**13 - 1)])
               for _ in range(40)]
    numbers += [0, 7, 70, 700, 2025001]
    pieces = [str(n) for n in numbers] + ["0", "00", "007", "１２３", "9" * 25, "-5", " ", "/", "VS", "ab"]
    lines = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 5))) for _ in range(60)]
    lines += ["account 99202500199", "0123", "2025001", ""]
    return numbers, lines


@pytest.mark.parametrize("seed", range(4))
def test_substring_matching_equals_brute_force(spark, seed):
    numbers, lines = _random_case(seed)
    inv = spark.createDataFrame([(n,) for n in numbers] + [(None,)], "invoice_no bigint")
    bank = spark.createDataFrame([("f", i, ln) for i, ln in enumerate(lines)], "file_name string, line_no bigint, line string")
    got = {r.invoice_no for r in receivables.numbers_in_statements(bank, inv).join(inv, "invoice_no", "left_semi").collect()}
    want = {n for n in numbers if any(str(n) in ln for ln in lines)}
    assert got == want
    runs = {r.invoice_no for r in receivables.numbers_as_runs(bank).join(inv, "invoice_no", "left_semi").collect()}
    import re
    want_runs = {n for n in numbers if any(str(n) in re.findall(r"[0-9]+", ln) for ln in lines)}
    assert runs == want_runs


def test_monthly_totals_add_up_and_have_no_gaps(spark, data_root):
    inv = Tables(spark, f"{data_root}/odd").invoices
    m = revenue.monthly_revenue(inv)
    total = m.agg(F.sum("revenue")).first()[0]
    dated = inv.where(F.col("issued_on").isNotNull()).agg(F.sum("amount")).first()[0]
    assert total == dated
    months = [r.period_end for r in m.orderBy("period_end").collect()]
    for a, b in zip(months, months[1:]):
        assert (b.year * 12 + b.month) - (a.year * 12 + a.month) == 1


@pytest.mark.parametrize("job", [receivables_jobs.run_unpaid_report, revenue_jobs.run_revenue_by_client_year,
                                 receivables_jobs.run_statement_matched_invoices])
def test_results_do_not_depend_on_partitioning(spark, data_root, job):
    data_dir = f"{data_root}/sf0.001"
    base = spark_rows(job(spark, data_dir))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        other = spark_rows(job(spark, data_dir))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert not diff(base, other)


def test_token_report_contains_substring_report(spark, data_root):
    t = Tables(spark, f"{data_root}/odd")
    sub = receivables.unpaid_invoices(t.invoices, t.paid_marks, t.bank_lines, "2026-03-31", "substring")
    tok = receivables.unpaid_invoices(t.invoices, t.paid_marks, t.bank_lines, "2026-03-31", "token")
    assert sub.exceptAll(tok).count() == 0


def test_schemas_cover_every_table():
    assert set(schemas.TABLES) == {"invoices", "billing_clients", "coop_starts", "paid_marks", "bank_lines",
                                   "time_logs", "issuer_profile"}
