"""Payments, receivables by month, drafts and cleaning on small books worked out by hand. All rows are made up."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.operators import cleaning, drafts
from ledgerline.session import ensure_checkpoint_dir
from ledgerline.sources import files

D = dt.date.fromisoformat


def _invoices(spark, *rows):
    return spark.createDataFrame([(n, i and D(i), d and D(d), c, t, None if a is None else Decimal(a)) for n, i, d, c, t, a in rows], schemas.INVOICES)


def _lines(spark, files_):
    at = dt.datetime(2025, 3, 1)
    return spark.createDataFrame([(name, i, line, at + dt.timedelta(days=k)) for k, (name, lines) in enumerate(files_) for i, line in enumerate(lines, 1)],
                                 schemas.BANK_LINES)


def test_drafts_are_numbered_without_gaps_by_many_tasks(spark, monkeypatch):
    ensure_checkpoint_dir(spark)
    at = lambda day: dt.datetime.fromisoformat(f"{day}T12:00:00+00:00")
    clients = [f"c{i:03d}" for i in range(300)]
    rows = [(i, c, at("2025-02-03"), "01:00:00", 100, None, at("2025-02-04")) for i, c in enumerate(clients)]
    rows += [(900, "c000", at("2025-01-05"), "00:30:00", 100, None, at("2025-02-04")), (901, "c000", at("2025-02-05"), "10:01", 100, None, at("2025-02-04")),
             (902, "c000", at("2025-02-05"), "bad", 100, None, at("2025-02-04")), (903, "ghost", at("2025-02-05"), "01:00:00", 100, None, at("2025-02-04")),
             (904, "c000", at("2025-04-05"), "01:00:00", 100, None, at("2025-02-04")), (1, "c001", at("2025-02-03"), "00:00:01", 100, None, at("2025-02-05"))]
    logs = spark.createDataFrame(rows, schemas.TIME_LOGS)
    register = spark.createDataFrame([(c, c, None, None, None) for c in clients], schemas.BILLING_CLIENTS)
    ledger = _invoices(spark, (2025000000007, "2025-01-10", None, "x", None, "1"), (2024000000099, "2025-02-03", None, "c002", None, "1"), (7, None, None, "c003", None, "1"))
    entries = drafts.unbilled_entries(logs, ledger, register, "2025-03-01")
    got = drafts.draft_invoices(entries, ledger, "2025-03-01").orderBy("invoice_no", "item_no").collect()
    billed = [c for c in clients if c not in ("c001", "c002")]  # one owes nothing after truncation, one was billed that day
    assert [(r.invoice_no - 2025000000008, r.client_key) for r in got if r.item_no == 1] == list(enumerate(billed))
    assert [(r.item_no, r.work_month, r.seconds, r.amount, r.due_on) for r in got if r.client_key == "c000"] == [
        (1, D("2025-01-01"), 1800, Decimal("50.00"), D("2025-03-15")), (2, D("2025-02-01"), 4201, Decimal("116.00"), D("2025-03-15"))]
    assert drafts.numbered(register.select("client_key").repartition(7), "client_key").where("client_key != concat('c', lpad(place, 3, '0'))").count() == 0


def test_clean_ledger_does_not_depend_on_order_or_repeats(spark):
    register = spark.createDataFrame([(c, None, None, None, None) for c in ("alfa", "Beta", "BETA", "gama", "gama", None)], schemas.BILLING_CLIENTS)
    day = "2025-01-01"
    ledger = _invoices(
        spark, (1, day, None, " ALFA ", "x", "1"), (1, day, None, "alfa", "x", "1"), (2, day, None, "beta", None, "1"), (3, day, None, "BETA", None, "1"),
        (4, day, None, "gama", None, "1"), (4, day, None, "gama", None, "2"), (4, None, None, "gama", None, "2"), (5, day, None, "gama", None, "1"),
        (5, day, None, "who", None, "1"), (None, day, None, None, None, None))
    rows = {tuple(r) for r in cleaning.clean_ledger(ledger, register).collect()}
    assert {(r[0], r[3], r[6]) for r in rows} == {
        (1, "alfa", None), (2, "beta", "unknown_client"), (3, "BETA", None), (4, "gama", "number_conflict"), (4, "gama", "missing_field"),
        (5, "gama", None), (5, "who", "unknown_client"), (None, None, "missing_field")}
    again = cleaning.clean_ledger(ledger.union(ledger).orderBy(F.desc("amount")), register).collect()
    assert len(again) == len(rows) and {tuple(r) for r in again} == rows


@pytest.fixture()
def folder(tmp_path):
    put = lambda name, text: (tmp_path / name).write_text(text, encoding="utf-8")
    put(files.INVOICES_FILE, 'částka,číslo,vystavení,splatnost,odběratel,popis\n2000,2025001,2025-01-10,2025-01-24,alfa,"Work, ""all"" of\nit"\n5,2025002,2025-01-11,,alfa,""\n7,2025003,2025-01-11,,ghost,x\n')
    put(files.CLIENTS_FILE, 'odběratel,název,ič,dič,sídlo\nalfa, Alfa ,00012345,"","Main 1, Brno"\n')
    put(files.STARTS_FILE, "odběratel,začátek\nalfa,2020-05-01\n")
    put(files.CONFIGURATION_FILE, json.dumps({"podnikatel": {"jméno": "Jan", "ič": "007", "sídlo": "Brno", "účet": "1/0100", "banka": "B", "výchozí_měna": "Kč",
                                                             "důchod": "2049-01-31"}, "tisk": {"qr": "False"}}))
    return tmp_path
