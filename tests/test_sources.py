"""Reading the hand-kept files, loading them, and exporting documents."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from ledgerline.plans import ingest_jobs
from ledgerline.sources import files, ingest
from ledgerline.sources.merge import read_table

D = dt.date.fromisoformat


def _write(folder, name, text):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(text)


@pytest.fixture()
def ledger_folder():
    folder = tempfile.mkdtemp(prefix="ledger-files-")
    # made-up ledger rows in the hand-kept layout; columns deliberately in another order
    _write(folder, files.INVOICES_FILE,
           "splatnost,číslo,vystavení,odběratel,popis,částka\n"
           "2025-01-24,2025001,2025-01-10,alfa,\"Analysis, report /// Review\",2000\n"
           ",2025002,2025-02-05,beta,Training,1000.90\n"
           "2025-02-20,2025003,,ghost,,-300\n")
    _write(folder, files.CLIENTS_FILE,
           "odběratel,název,ič,dič,sídlo\n"
           "alfa,Alfa s.r.o.,00012345,CZ00012345,\"Main 1, Brno\"\n"
           "beta,\"Beta \"\"B\"\" a.s.\",00999999,,\"Side 2, Praha\"\n")
    _write(folder, files.STARTS_FILE, "odběratel,začátek\nalfa,2020-05-01\nbeta,\n")
    return folder


def test_csv_ledger_read_by_header_name(spark, ledger_folder):
    inv, clients, starts = files.read_ledger_folder(spark, ledger_folder)
    rows = {r.invoice_no: r for r in inv.collect()}
    assert rows[2025001].description == "Analysis, report /// Review"
    assert rows[2025001].due_on == D("2025-01-24") and rows[2025001].amount == Decimal("2000.00")
    assert rows[2025002].due_on is None and rows[2025002].amount == Decimal("1000.90")
    assert rows[2025003].issued_on is None and rows[2025003].description is None
    c = {r.client_key: r for r in clients.collect()}
    assert c["alfa"].company_id == "00012345" and c["alfa"].address == "Main 1, Brno"
    assert c["beta"].client_name == 'Beta "B" a.s.' and c["beta"].tax_id is None
    assert sorted((r.client_key, r.started_on) for r in starts.collect()) == [("alfa", D("2020-05-01")), ("beta", None)]


def test_malformed_date_stops_the_job(spark, ledger_folder):
    _write(ledger_folder, files.INVOICES_FILE, "číslo,vystavení,splatnost,odběratel,popis,částka\n1,5.3.2025,,a,b,1\n")
    with pytest.raises(PySparkException):
        files.read_invoices_csv(spark, os.path.join(ledger_folder, files.INVOICES_FILE)).collect()


def test_ingest_ledger_replaces_tables_on_rerun(spark, ledger_folder):
    inv, clients, starts = files.read_ledger_folder(spark, ledger_folder)
    target = tempfile.mkdtemp(prefix="ledger-tables-")
    for _ in range(2):
        out = ingest.ingest_ledger(inv, clients, starts, target)
        assert out.count() == 3
    assert read_table(spark, f"{target}/billing_clients").count() == 2
    assert read_table(spark, f"{target}/coop_starts").count() == 2


def test_paid_list_json(spark):
    folder = tempfile.mkdtemp(prefix="paid-")
    # made-up paid list mixing numbers, numeric strings and junk
    _write(folder, files.PAID_FILE, '[2025001, "2025002", " 7 ", "n/a", null, "2025-001"]')
    marks = files.read_paid_list(spark, os.path.join(folder, files.PAID_FILE))
    assert [(r.position, r.invoice_ref) for r in marks.orderBy("position").collect()] == [
        (1, "2025001"), (2, "2025002"), (3, " 7 "), (4, "n/a"), (5, None), (6, "2025-001")]
    out = ingest.ingest_paid_marks(marks, tempfile.mkdtemp(prefix="paid-tables-"))
    assert sorted(r.invoice_no for r in out.collect()) == [7, 2025001, 2025002]
    assert files.read_paid_list(spark, os.path.join(folder, "missing.json")).count() == 0
    _write(folder, "bad.json", "{not json")
    with pytest.raises(PySparkException):
        files.read_paid_list(spark, os.path.join(folder, "bad.json")).collect()


def test_statement_folder_hidden_names_and_resume(spark):
    folder = tempfile.mkdtemp(prefix="statements-")
    # made-up statement files in three layouts, two with names Spark's file sources would skip
    _write(folder, ".s1.csv", "Datum;VS\n2025-01-11;2025001\n")
    _write(folder, "_s2.txt", "VÝPIS\n\n01/02/2025  VS:2025002\n")
    _write(folder, "s3.html", "<tr><td>VS&nbsp;2025003</td></tr>")
    target = tempfile.mkdtemp(prefix="statement-table-")
    first = ingest_jobs.run_ingest_statement_folder(spark, folder, target)
    got = sorted((r.file_name, r.line_no, r.line) for r in first.collect())
    assert got == [(".s1.csv", 1, "Datum;VS"), (".s1.csv", 2, "2025-01-11;2025001"),
                   ("_s2.txt", 1, "VÝPIS"), ("_s2.txt", 2, ""), ("_s2.txt", 3, "01/02/2025  VS:2025002"),
                   ("s3.html", 1, "<tr><td>VS&nbsp;2025003</td></tr>")]
    assert ingest_jobs.run_ingest_statement_folder(spark, folder, target).count() == 6
    _write(folder, "s4 (1).txt", "late file\n")
    assert ingest_jobs.run_ingest_statement_folder(spark, folder, target).count() == 7


def test_time_log_merge_is_order_independent(spark, data_root):
    logs = spark.read.parquet(f"{data_root}/odd/time_logs.parquet")
    early, late = logs.where("received_at < '2022-01-01'"), logs.where("received_at >= '2022-01-01'")
    a, b = tempfile.mkdtemp(prefix="tl-a-"), tempfile.mkdtemp(prefix="tl-b-")
    ingest.ingest_time_logs(early, a)
    ra = ingest.ingest_time_logs(late, a)
    ingest.ingest_time_logs(late, b)
    rb = ingest.ingest_time_logs(early, b)
    assert sorted((r.entry_id, r.received_at) for r in ra.collect()) == sorted(
        (r.entry_id, r.received_at) for r in rb.collect())
    assert ra.count() == logs.select("entry_id").distinct().count()


def _write_csv(df, headers, path):
    renamed = df.select(*[df[name].cast("string").alias(h) for h, name in headers.items()])
    (renamed.coalesce(1).write.option("header", True).option("quote", '"').option("escape", '"')
     .option("emptyValue", '""').option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).mode("overwrite").csv(path))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_csv_round_trip_of_the_tables(spark, data_root, folder):
    from compare import diff, spark_rows
    from ledgerline.sources.tables import Tables

    t = Tables(spark, f"{data_root}/{folder}")
    out = tempfile.mkdtemp(prefix="ledger-csv-")
    _write_csv(t.invoices, files.INVOICE_HEADERS, f"{out}/{files.INVOICES_FILE}")
    _write_csv(t.billing_clients, files.CLIENT_HEADERS, f"{out}/{files.CLIENTS_FILE}")
    _write_csv(t.coop_starts, files.START_HEADERS, f"{out}/{files.STARTS_FILE}")
    inv, clients, starts = files.read_ledger_folder(spark, out)
    for got, want in ((inv, t.invoices), (clients, t.billing_clients), (starts, t.coop_starts)):
        texts = {name: F.nullif(name, F.lit("")) for name, kind in want.dtypes if kind == "string"}  # an empty cell is null
        problem = diff(spark_rows(got), spark_rows(want.withColumns(texts)))
        assert not problem, problem
