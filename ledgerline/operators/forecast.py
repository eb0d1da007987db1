"""Payment behaviour and revenue outlook, learned from the ledger and the statements.

Payments are found where a statement line holds an invoice number as a whole
digit run (the variable symbol) next to a booking date; a number found only
inside a longer run, such as an account number, is not taken as a payment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.statements import booking_date
from ledgerline.operators.ledger import first_row_per_number
from ledgerline.operators.receivables import run_numbers
from ledgerline.operators.revenue import MONEY_SUM, monthly_series

# Weight, in invoices, of the overall mean when estimating a client's delay:
# a client with few paid invoices is pulled towards the mean of all clients.
PRIOR_WEIGHT = 5.0


def _as_date(as_of) -> Column:
    return as_of if isinstance(as_of, Column) else F.lit(as_of).cast("date")


def first_payments(lines: DataFrame) -> DataFrame:
    """``invoice_no, paid_on``: the earliest booking date of a line naming each number.

    Lines without a date do not count.
    """
    dated = lines.select("line", booking_date(F.col("line")).alias("booked_on"))
    tokens = run_numbers(dated, keep=("booked_on",))
    return (
        tokens.groupBy(F.col("value").alias("invoice_no"))
        .agg(F.min("booked_on").alias("paid_on"))
        .where(F.col("paid_on").isNotNull())
    )


def _invoice_terms(invoices: DataFrame) -> DataFrame:
    order = ["client_key", "issued_on", "due_on", "description", "amount"]
    return first_row_per_number(invoices, order, ["invoice_no", *order]).select(
        "invoice_no", "client_key", "issued_on", "due_on", "amount"
    )


def payment_delays(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Paid invoices with ``delay_days`` = booking date minus due date (negative when early)."""
    paid = _invoice_terms(invoices).join(first_payments(lines), "invoice_no")
    return paid.where(F.col("due_on").isNotNull()).withColumn(
        "delay_days", F.datediff("paid_on", "due_on")
    )


def payment_delay_by_client(invoices: DataFrame, lines: DataFrame, clients: DataFrame) -> DataFrame:
    """Per client: paid invoices, mean, median and 90th percentile delay, share paid late."""
    d = payment_delays(invoices, lines)
    per = d.groupBy("client_key").agg(
        F.count(F.lit(1)).alias("paid_invoices"),
        F.avg("delay_days").alias("avg_delay_days"),
        F.percentile_approx("delay_days", [0.5, 0.9], 1000).alias("q"),
        F.avg(F.when(F.col("delay_days") > 0, 1.0).otherwise(0.0)).alias("late_share"),
        F.max("delay_days").alias("max_delay_days"),
    )
    names = clients.where(F.col("client_key").isNotNull()).groupBy("client_key").agg(
        F.min("client_name").alias("client_name")
    )
    return per.join(names, "client_key", "left").select(
        "client_key", "client_name", "paid_invoices", "avg_delay_days",
        F.get("q", 0).alias("median_delay_days"), F.get("q", 1).alias("p90_delay_days"),
        "late_share", "max_delay_days",
    )


def fit_delay_model(delays: DataFrame) -> DataFrame:
    """Per-client expected delay, shrunk towards the overall mean: ``client_key, paid_invoices, expected_delay``."""
    overall = delays.select(F.avg("delay_days")).scalar()
    per = delays.groupBy("client_key").agg(
        F.count(F.lit(1)).alias("paid_invoices"), F.sum("delay_days").alias("total_delay")
    )
    return per.select(
        "client_key", "paid_invoices",
        ((F.col("total_delay") + F.lit(PRIOR_WEIGHT) * overall) / (F.col("paid_invoices") + F.lit(PRIOR_WEIGHT)))
        .alias("expected_delay"),
    )


def later_payments(delays: DataFrame, model: DataFrame) -> DataFrame:
    """``days_over, mean_over``: how late, against their client's expected delay, payments were that came more than
    ``days_over`` days after it. One row for every day from the earliest payment to the one before the latest.
    """
    over = F.col("delay_days") - F.round("expected_delay").cast("int")
    per_day = delays.join(model, "client_key").groupBy(over.alias("over")).agg(F.count(F.lit(1)).alias("n"))
    # one row for each number of days, however many payments there are
    longer = Window.orderBy(F.col("over").desc())
    sums = per_day.select(
        "over", F.lead("over").over(longer).alias("shorter"),
        (F.sum(F.col("n") * F.col("over")).over(longer) / F.sum("n").over(longer)).alias("mean_over"),
    ).where(F.col("shorter").isNotNull())
    return sums.select(F.explode(F.sequence("shorter", F.col("over") - 1)).alias("days_over"), "mean_over")


def predict_delays(model: DataFrame, open_invoices: DataFrame, overall: Column, later: DataFrame, as_of: Column) -> DataFrame:
    """Expected payment date of open invoices; clients without history get the overall mean.

    An invoice open for longer than expected is paid like others that were still open then (``later``), and
    one open for longer than any before on the next day: no prediction lies on or before ``as_of``.
    """
    expected = F.round(F.coalesce(F.col("expected_delay"), overall, F.lit(0.0))).cast("int")
    joined = open_invoices.join(model, "client_key", "left").withColumn("_expected", expected).withColumn(
        "days_over", F.datediff(as_of, "due_on") - F.col("_expected")).join(later, "days_over", "left")
    still_open = F.coalesce(F.ceil("mean_over").cast("int"), F.col("days_over") + 1)
    days = F.col("_expected") + F.when(F.col("days_over") < 0, 0).otherwise(still_open)
    return joined.select(
        "invoice_no", "client_key", "due_on",
        days.alias("predicted_delay_days"),
        F.date_add("due_on", days).alias("predicted_paid_on"),
        F.when(F.col("expected_delay").isNotNull(), F.lit("client")).otherwise(F.lit("overall")).alias("basis"),
        F.coalesce(F.col("paid_invoices"), F.lit(0)).alias("client_history"),
    )


def payment_delay_model(invoices: DataFrame, lines: DataFrame, as_of) -> DataFrame:
    """Learn delays from invoices paid by ``as_of`` and predict when each open invoice will be paid.

    Open invoices are those with a due date and no payment found in the
    statements booked by ``as_of``.
    """
    d = _as_date(as_of)
    delays = payment_delays(invoices, lines).where(F.col("paid_on") <= d)
    model = fit_delay_model(delays)
    overall = delays.select(F.avg("delay_days")).scalar()
    terms = _invoice_terms(invoices).where(F.col("due_on").isNotNull())
    open_invoices = terms.join(delays.select("invoice_no"), "invoice_no", "left_anti")
    return predict_delays(model, open_invoices, overall, later_payments(delays, model), d)


def revenue_forecast(invoices: DataFrame, as_of, horizon: int = 6) -> DataFrame:
    """Forecast ``horizon`` months of revenue, from the first month that is not complete on ``as_of``.

    Only complete months are learned from; those without invoices count as zero.

    Seasonal naive with drift: a month is forecast as the same month a year
    earlier plus the change between the mean of the last twelve months and
    the mean of the twelve before (k years ahead adds k times that change).
    A series that is a trend plus a yearly pattern is forecast exactly. With
    fewer than 24 months the forecast is the mean month.
    """
    open_month = F.trunc(F.date_add(_as_date(as_of), 1), "month")
    complete = invoices.where(F.col("issued_on") < open_month)
    s = monthly_series(complete).select(F.col("period_start").alias("m"), "revenue")
    last = F.add_months(open_month, -1)
    age = F.months_between(last, F.col("m")).cast("int")
    stats = s.agg(
        F.sum(F.when(age < 12, F.col("revenue"))).alias("last12"),
        F.sum(F.when((age >= 12) & (age < 24), F.col("revenue"))).alias("prior12"),
        (F.max(age) + 1).alias("months"),
        (F.sum("revenue") / (F.max(age) + 1)).alias("mean_month"),
    ).where(F.col("months").isNotNull()).withColumn("last_m", last)
    steps = stats.select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h")
    ).select(
        "*",
        F.add_months("last_m", F.col("h")).alias("target"),
        F.ceil(F.col("h") / 12).cast("int").alias("years"),
    ).withColumn("base_m", F.add_months("target", -12 * F.col("years")))
    joined = steps.join(s.withColumnRenamed("m", "base_m"), "base_m", "left")
    drift = (F.coalesce("last12", F.lit(0)) - F.coalesce("prior12", F.lit(0))) / F.lit(12)
    seasonal = F.coalesce("revenue", F.lit(0)) + F.col("years") * drift
    enough = F.col("months") >= 24
    return joined.select(
        F.last_day("target").alias("period_end"),
        F.when(enough, seasonal).otherwise(F.col("mean_month")).cast(MONEY_SUM).alias("forecast"),
        F.when(enough, F.lit("seasonal_drift")).otherwise(F.lit("mean_month")).alias("method"),
    ).orderBy("period_end")
