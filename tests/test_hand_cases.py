"""Worked examples of the ledger rules on a handful of rows built here."""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerline import schemas
from ledgerline.functions import timing
from ledgerline.functions.text import with_description_text
from ledgerline.operators import  ledger, receivables, revenue
from ledgerline.sources import files

AS_OF = "2025-04-15"
D = dt.date.fromisoformat


@pytest.fixture(scope="module")
def book(spark):
    # made-up ledger, register, paid list, statement and supplier for the worked examples
    invoices = spark.createDataFrame([
        (2024009, D("2024-12-20"), D("2025-01-03"), "alfa", "Audit", Decimal("1000.90")),
        (2025001, D("2025-01-10"), D("2025-01-24"), "alfa", "Analysis /// Report", Decimal("2000")),
        (2025002, D("2025-02-05"), D("2025-02-19"), "beta", "Training", Decimal("3000")),
        (2025003, D("2025-02-06"), D("2025-02-20"), "ghost", "Review", Decimal("400")),
        (2025004, D("2025-04-08"), D("2025-04-15"), "beta", "Support", Decimal("500.50")),
        (2025004, D("2025-04-09"), D("2025-04-23"), "alfa", "Support", Decimal("600")),
    ], schemas.INVOICES)
    clients = spark.createDataFrame([
        ("alfa", "Alfa s.r.o.", "00012345", "CZ00012345", "Main 1, Brno"),
        ("beta", "Beta /// Branch", "11111111", None, "Side 2, Praha"),
        ("idle1", "Idle One", "22222222", None, "Road 3"),
        ("idle2", "Idle Two", "33333333", None, "Road 4"),
    ], schemas.BILLING_CLIENTS)
    marks = spark.createDataFrame([(1, "2024009")], schemas.PAID_MARKS)
    lines = spark.createDataFrame([
        ("s.txt", 1, "VS 2025001", dt.datetime(2025, 4, 1)),
        ("s.txt", 2, "account 99202500299", dt.datetime(2025, 4, 1)),
    ], schemas.BANK_LINES)
    issuer = spark.createDataFrame([
        ("Example Studio", "00112233", "Main Street 1, Brno", "1234567899/0100", "Example Bank", "Kč",
         D("2049-01-31")),
    ], schemas.ISSUER_PROFILE)
    return dict(invoices=invoices, clients=clients, marks=marks, lines=lines, issuer=issuer)


def test_ledger_keeps_orphans_and_idle_clients(book):
    assert ledger.build_ledger(book["invoices"], book["clients"]).count() == 8


def test_duplicates_are_both_rows_and_never_idle_clients(book):
    dup = ledger.duplicate_invoice_numbers(ledger.build_ledger(book["invoices"], book["clients"]))
    assert sorted(r.invoice_no for r in dup.collect()) == [2025004, 2025004]


def test_monthly_series_fills_the_empty_march(book):
    rows = revenue.monthly_revenue(book["invoices"]).orderBy("period_end").collect()
    assert [r.revenue for r in rows] == [Decimal(x) for x in ["1000.90", "2000.00", "3400.00", "0.00", "1100.50"]]
    assert rows[3].period_end == D("2025-03-31")


def test_quarters_are_truncated(book):
    rows = revenue.quarterly_revenue(book["invoices"]).orderBy("period_end").collect()
    assert [r.revenue for r in rows] == [1000, 5400, 1100]
    assert [r.period_end for r in rows] == [D("2024-12-31"), D("2025-03-31"), D("2025-06-30")]


def test_statistics_report(book):
    r = revenue.statistics_report(book["invoices"], AS_OF).collect()[0]
    assert (r.previous_year, r.previous_year_revenue, r.current_year, r.current_year_revenue) == (2024, 1000, 2025, 6500)
    assert (r.last_month_revenue, r.trailing_sum, r.trailing_avg) == (1100, 4500, 1500)


def test_unpaid_substring_and_token(book):
    sub = receivables.unpaid_invoices(book["invoices"], book["marks"], book["lines"], AS_OF, "substring")
    tok = receivables.unpaid_invoices(book["invoices"], book["marks"], book["lines"], AS_OF, "token")
    assert [r.invoice_no for r in sub.collect()] == [2025003]
    assert [r.invoice_no for r in tok.collect()] == [2025002, 2025003]


def test_recent_batch_is_strictly_after_the_window_start(book):
    rows = ledger.recent_invoices(book["invoices"], AS_OF, 7).collect()
    assert [r.issued_on for r in rows] == [D("2025-04-09")]


@pytest.mark.parametrize("duration,rate,hours_text,fee", [
    ("01:30:00", 500, "1,5", 750),
    ("12:30", 500, "0,208", 104),
    ("26:00:00", 100, "26,0", 2600),
    ("11:00", 300, "0,183", 55),
    ("00:00:09", 400, "0,003", 1),
    ("45", 500, None, None),
    ("100:00", 500, None, None),
    ("1:2:3", 500, None, None),
    ("１:２０:００", 500, None, None),  # full-width digits are not ASCII digits
    (" 01:00:00", 500, None, None),
    (None, 500, None, None),
    ("01:00:00", None, "1,0", None),
])
def test_time_billing(spark, duration, rate, hours_text, fee):
    df = spark.createDataFrame([(1, duration, rate)], "entry_id bigint, duration string, rate bigint")
    r = timing.price(df).collect()[0]
    assert (r.hours_text, r.fee) == (hours_text, fee)


LONG_COLON = "Data services: cleaning and checking of the yearly records: 2-HIGH"
LONG_WORDS = "Preparation of the yearly overview of all the delivered goods 2-HIGH"


@pytest.mark.parametrize("text,expected", [
    ("Analysis /// Report", "Analysis\nReport"),
    ("x" * 30 + " " + "y" * 29, "x" * 30 + " " + "y" * 29),
    (LONG_COLON, "Data services:\ncleaning and checking of the yearly records: 2-HIGH"),
    (LONG_WORDS, "Preparation of the yearly overview\nof all the delivered goods 2-HIGH"),
    ("w" * 61, "\n" + "w" * 61),
    (None, ""),
    ("  a /// b 　", "a\nb"),
])
def test_description_layout(spark, text, expected):
    df = spark.createDataFrame([(text,)], "description string")
    assert with_description_text(df).collect()[0].description_text == expected


@pytest.mark.parametrize("duration,rate,hours,fee", [
    ("1000000000000000:00:00", 1, None, 10**15),
    ("999999999999999:00:00", 1, Decimal("999999999999999.000"), 999999999999999),
    ("1000000000000:00:00", 9_000_000, Decimal("1000000000000.000"), 9 * 10**18),
    ("1000000000000:00:00", 10_000_000, Decimal("1000000000000.000"), None),
    ("99999999999999999999:00:00", 1, None, None),
    ("00:00:01", 2**63 - 1, Decimal("0.000"), (2**63 - 1) // 3600),
    ("00:00:01", -1, Decimal("0.000"), -1),
    ("01:30:00", -101, Decimal("1.500"), -152),
])
def test_time_billing_at_the_limits(spark, duration, rate, hours, fee):
    r = timing.price(spark.createDataFrame([(duration, rate)], "duration string, rate bigint")).first()
    assert (r.hours, r.fee) == (hours, fee)


@pytest.mark.parametrize("text,lines", [
    ("/// a", "\na"), ("a ///", "a\n"), ("a /// /// b", "a\n\nb"), ("///", "\n"), (" a ///b ", "a\nb")])
def test_every_marker_is_a_line_break(spark, text, lines):
    got = with_description_text(spark.createDataFrame([(text,)], "description string")).first()
    assert got.description_text == lines


def test_number_gaps_survive_a_mistyped_number(spark):
    numbers = spark.createDataFrame([(2025000000001,), (2025000000004,), (9223372036854775807,), (2025001,), (2025005,)], "invoice_no bigint")
    assert [tuple(r) for r in ledger.invoice_number_gaps(numbers).collect()] == [(2025, 2025000000002, 2025000000003, 2)]


def test_a_quoted_line_break_stays_in_its_cell(spark, tmp_path):
    path = tmp_path / "clients.csv"
    names = list(files.CLIENT_HEADERS)
    path.write_text(",".join(names) + "\n" + ",".join(['"a\nb"'] * len(names)) + "\n", encoding="utf-8")
    assert [r.client_key for r in files.read_clients_csv(spark, str(path)).collect()] == ["a\nb"]
