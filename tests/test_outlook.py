"""Forecast and payment-delay model: exact recovery and held-out accuracy on rows built here."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.operators import forecast


def _month(i):
    return dt.date(2020 + i // 12, i % 12 + 1, 15)


def test_forecast_recovers_trend_and_season(spark):
    season = [5, -3, 8, 0, 2, -7, 4, 1, -2, 6, -5, 3]
    rows = [(i + 1, _month(i), _month(i), "a", "x", Decimal(1000 + 10 * i + season[i % 12])) for i in range(36)]
    inv = spark.createDataFrame(rows, schemas.INVOICES)
    got = forecast.revenue_forecast(inv, "2022-12-31", 14).collect()
    assert len(got) == 14
    for h, r in enumerate(got, start=1):
        t = 35 + h
        assert r.forecast == Decimal(1000 + 10 * t + season[t % 12]), (h, r)
        assert r.method == "seasonal_drift"


def test_forecast_with_short_history_is_the_mean_month(spark):
    rows = [(1, dt.date(2024, 1, 5), None, "a", "x", Decimal(100)), (2, dt.date(2024, 3, 5), None, "a", "x", Decimal(200))]
    got = forecast.revenue_forecast(spark.createDataFrame(rows, schemas.INVOICES), "2024-03-31", 2).collect()
    assert [(r.period_end, r.forecast, r.method) for r in got] == [
        (dt.date(2024, 4, 30), Decimal(100), "mean_month"), (dt.date(2024, 5, 31), Decimal(100), "mean_month")]


def test_forecast_leaves_incomplete_months_out(spark):
    rows = [(i + 1, _month(i), _month(i), "a", "x", Decimal(1000)) for i in range(37)]
    inv = spark.createDataFrame(rows, schemas.INVOICES)
    got = forecast.revenue_forecast(inv, "2022-12-30", 2).collect()
    assert [(r.period_end, r.forecast) for r in got] == [(dt.date(2022, 12, 31), 1000), (dt.date(2023, 1, 31), 1000)]


def test_delay_model_beats_the_overall_mean_on_later_payments(spark):
    rng = random.Random(7)
    habits = {"slow": 30, "prompt": 0, "middle": 10}
    invoices, lines = [], []
    number = 2023000000000
    for day in range(0, 700, 3):
        issued = dt.date(2023, 1, 1) + dt.timedelta(days=day)
        for client, delay in habits.items():
            number += 1
            due = issued + dt.timedelta(days=14)
            paid = due + dt.timedelta(days=delay + rng.randint(-2, 2))
            invoices.append((number, issued, due, client, "work", Decimal(100)))
            # made-up statement line in the plain-text layout
            lines.append(("s.txt", len(lines) + 1, f"{paid:%d/%m/%Y}  PŘÍCHOZÍ  VS:{number}  100,00 CZK",
                          dt.datetime(2025, 1, 1)))
    inv = spark.createDataFrame(invoices, schemas.INVOICES)
    bank = spark.createDataFrame(lines, schemas.BANK_LINES)
    cut = "2024-01-31"
    predicted = forecast.payment_delay_model(inv, bank, cut)
    actual = forecast.payment_delays(inv, bank).where(F.col("paid_on") > F.lit(cut).cast("date"))
    held_out = predicted.join(actual.select("invoice_no", "delay_days"), "invoice_no")
    overall = forecast.payment_delays(inv, bank).where(F.col("paid_on") <= F.lit(cut).cast("date")).agg(
        F.avg("delay_days")).first()[0]
    r = held_out.agg(
        F.avg(F.abs(F.col("predicted_delay_days") - F.col("delay_days"))).alias("model"),
        F.avg(F.abs(F.lit(overall) - F.col("delay_days"))).alias("baseline"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    assert r.n > 100
    assert r.model < 3 < r.baseline
    late = "2024-12-31"  # all were paid, but the statements of the last months are missing
    missing = forecast.payment_delay_model(inv, bank.where("line_no <= 600"), late)
    assert missing.count() > 50
    assert missing.where(F.col("predicted_paid_on") <= late).count() == 0


def test_payment_delays_ignore_numbers_inside_account_numbers(spark):
    inv = spark.createDataFrame([(2025001, dt.date(2025, 1, 1), dt.date(2025, 1, 15), "a", "x", Decimal(1))],
                                schemas.INVOICES)
    bank = spark.createDataFrame([
        ("s.csv", 1, "2025-01-10;fee;account 99202500199", dt.datetime(2025, 2, 1)),
        ("s.csv", 2, "2025-01-20;100.00;CZK;2025001", dt.datetime(2025, 2, 1)),
    ], schemas.BANK_LINES)
    got = forecast.payment_delays(inv, bank).collect()
    assert [(r.invoice_no, r.paid_on, r.delay_days) for r in got] == [(2025001, dt.date(2025, 1, 20), 5)]
