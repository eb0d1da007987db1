"""Revenue series and statistics over the invoice rows.

Sums are partial aggregates by period, so the shuffle carries one row per
period and map task whatever the ledger size. The gap-free calendar spine is
generated from the aggregated periods (not from another scan of the ledger).
Money stays DECIMAL throughout; totals that are reported as whole units are
truncated toward zero.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MONEY_SUM = "decimal(28,2)"


def _as_date(as_of) -> Column:
    return as_of if isinstance(as_of, Column) else F.lit(as_of).cast("date")


def _period_sums(invoices: DataFrame, unit: str) -> DataFrame:
    dated = invoices.where(F.col("issued_on").isNotNull())
    return dated.groupBy(F.trunc("issued_on", unit).alias("period_start")).agg(
        F.sum("amount").cast(MONEY_SUM).alias("revenue"),
        F.count(F.lit(1)).alias("invoice_rows"),
    )


def _gap_filled(sums: DataFrame, step_months: int) -> DataFrame:
    bounds = sums.agg(F.min("period_start").alias("lo"), F.max("period_start").alias("hi"))
    spine = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(
            F.sequence("lo", "hi", F.expr(f"make_ym_interval(0, {step_months})"))
        ).alias("period_start")
    )
    return spine.join(sums, "period_start", "left").select(
        "period_start",
        F.coalesce("revenue", F.lit(0).cast(MONEY_SUM)).cast(MONEY_SUM).alias("revenue"),
        F.coalesce("invoice_rows", F.lit(0)).cast("bigint").alias("invoice_rows"),
    )


def monthly_series(invoices: DataFrame) -> DataFrame:
    """``period_start, revenue, invoice_rows`` for every month from first to last."""
    return _gap_filled(_period_sums(invoices, "month"), 1)


def monthly_revenue(invoices: DataFrame) -> DataFrame:
    """Revenue per calendar month of issue, labelled by month end, empty months 0.00."""
    return monthly_series(invoices).select(
        F.last_day("period_start").alias("period_end"), "revenue"
    )


def quarterly_revenue(invoices: DataFrame) -> DataFrame:
    """Revenue per calendar quarter, labelled by quarter end, truncated to whole units."""
    series = _gap_filled(_period_sums(invoices, "quarter"), 3)
    return series.select(
        F.last_day(F.add_months("period_start", 2)).alias("period_end"),
        F.col("revenue").cast("bigint").alias("revenue"),
    )


def yearly_revenue(invoices: DataFrame) -> DataFrame:
    """Revenue (truncated) and dated invoice rows per calendar year, empty years included."""
    series = _gap_filled(_period_sums(invoices, "year"), 12)
    return series.select(
        F.year("period_start").alias("year"),
        F.col("revenue").cast("bigint").alias("revenue"),
        "invoice_rows",
    )


def previous_year_revenue(invoices: DataFrame, as_of) -> DataFrame:
    """Total issued in the calendar year before ``as_of``'s year, truncated; 0 if none.

    The year test is a date range, so it reaches the Parquet scan as a filter.
    """
    d = _as_date(as_of)
    y = F.year(d) - 1
    rows = invoices.where(
        (F.col("issued_on") >= F.make_date(y, F.lit(1), F.lit(1)))
        & (F.col("issued_on") <= F.make_date(y, F.lit(12), F.lit(31)))
    )
    return rows.agg(F.sum("amount").alias("s")).select(
        y.cast("int").alias("year"), F.coalesce(F.col("s").cast("bigint"), F.lit(0).cast("bigint")).alias("revenue")
    )


def current_year_revenue(invoices: DataFrame, as_of) -> DataFrame:
    """Total issued from 1 January of ``as_of``'s year on, with no upper bound."""
    d = _as_date(as_of)
    y = F.year(d)
    rows = invoices.where(F.col("issued_on") >= F.make_date(y, F.lit(1), F.lit(1)))
    return rows.agg(F.sum("amount").alias("s")).select(
        y.cast("int").alias("year"), F.coalesce(F.col("s").cast("bigint"), F.lit(0).cast("bigint")).alias("revenue")
    )


def _trunc_avg(total: Column, months: Column) -> Column:
    return (total / months).cast("bigint")


def trailing_month_stats(monthly: DataFrame, n: int = 3) -> DataFrame:
    """Latest month of a gap-free monthly series and the sum and mean of its last ``n`` months.

    ``monthly`` has ``period_end, revenue``. The latest month is the latest in
    the data, not relative to today. Values are truncated toward zero; all
    are null for an empty series.
    """
    s = monthly.select(F.trunc("period_end", "month").alias("m"), "revenue")
    last = s.select(F.max("m")).scalar()
    tail = s.where(F.col("m") > F.add_months(last, -n))
    agg = tail.agg(
        F.max("m").alias("last_m"),
        F.max_by("revenue", "m").alias("last_rev"),
        F.sum("revenue").alias("total"),
        F.count(F.lit(1)).alias("months"),
    )
    return agg.select(
        F.last_day("last_m").alias("last_period_end"),
        F.col("last_rev").cast("bigint").alias("last_month"),
        F.col("total").cast("bigint").alias("trailing_sum"),
        _trunc_avg(F.col("total"), F.col("months")).alias("trailing_avg"),
    )


def statistics_report(invoices: DataFrame, as_of, n: int = 3) -> DataFrame:
    """Last year's and this year's revenue plus the trailing-month figures, in one row.

    Every figure is read off one monthly aggregate of the dated rows with an
    amount, so the ledger is scanned once.
    """
    d = _as_date(as_of)
    rows = invoices.where(F.col("issued_on").isNotNull() & F.col("amount").isNotNull())
    s = monthly_series(rows).select(F.col("period_start").alias("m"), "revenue")
    last = s.select(F.max("m")).scalar()
    y = F.year(d)
    in_tail = F.col("m") > F.add_months(last, -n)
    agg = s.agg(
        F.sum(F.when(F.year("m") == y - 1, F.col("revenue"))).alias("prev"),
        F.sum(F.when(F.col("m") >= F.make_date(y, F.lit(1), F.lit(1)), F.col("revenue"))).alias("cur"),
        F.max_by("revenue", "m").alias("last_rev"),
        F.sum(F.when(in_tail, F.col("revenue"))).alias("tail_sum"),
        F.count(F.when(in_tail, F.lit(1))).alias("tail_months"),
    )
    zero = F.lit(0).cast("bigint")
    return agg.select(
        (y - 1).cast("int").alias("previous_year"),
        F.coalesce(F.col("prev").cast("bigint"), zero).alias("previous_year_revenue"),
        y.cast("int").alias("current_year"),
        F.coalesce(F.col("cur").cast("bigint"), zero).alias("current_year_revenue"),
        F.col("last_rev").cast("bigint").alias("last_month_revenue"),
        F.col("tail_sum").cast("bigint").alias("trailing_sum"),
        _trunc_avg(F.col("tail_sum"), F.col("tail_months")).alias("trailing_avg"),
    )


def revenue_summary(invoices: DataFrame, as_of, n: int = 3) -> DataFrame:
    """The statistics report under its operator name; see ``statistics_report``."""
    return statistics_report(invoices, as_of, n)


# Turnover limit for a Czech sole trader who is not a VAT payer, in CZK per
# twelve months; a parameter, since the limit is set by law and changes.
TURNOVER_LIMIT = 2_000_000


def rolling_turnover(invoices: DataFrame, months: int = 12, limit: int = TURNOVER_LIMIT) -> DataFrame:
    """Revenue of the last ``months`` calendar months at each month end, against a limit.

    Each month's sum is sent to the ``months`` month ends it counts towards and
    summed there, so the rolling total is an aggregation rather than a window
    over all months; empty months count as zero.
    """
    s = monthly_series(invoices).select("period_start", "revenue")
    spread_to = s.select(
        F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("k"), "period_start", "revenue"
    ).select(F.add_months("period_start", F.col("k")).alias("target"), "revenue")
    rolling = spread_to.groupBy("target").agg(F.sum("revenue").cast(MONEY_SUM).alias("rolling_revenue"))
    out = s.join(rolling.withColumnRenamed("target", "period_start"), "period_start")
    return out.select(
        F.last_day("period_start").alias("period_end"), "revenue", "rolling_revenue",
        (F.col("rolling_revenue") > F.lit(limit)).alias("over_limit"),
    )


def last_periods(series: DataFrame, n: int) -> DataFrame:
    """The last ``n`` rows of a period series, oldest first (a top-k, not a full sort)."""
    return series.orderBy(F.col("period_end").desc()).limit(n).orderBy("period_end")


def last_months(invoices: DataFrame, n: int = 12) -> DataFrame:
    """The last ``n`` months of the gap-filled monthly series, exact sums."""
    return last_periods(monthly_revenue(invoices), n)


def last_quarters(invoices: DataFrame, n: int = 4) -> DataFrame:
    """The last ``n`` quarters of the gap-filled, truncated quarterly series."""
    return last_periods(quarterly_revenue(invoices), n)


def year_to_date_revenue(invoices: DataFrame, as_of) -> DataFrame:
    """Revenue from 1 January to ``as_of``'s day, this year and the same span last year.

    One pass with two conditional sums; 29 February maps to 28 February in a
    year without it.
    """
    d = _as_date(as_of)
    y = F.year(d)

    def span_end(year: Column) -> Column:
        first = F.make_date(year, F.month(d), F.lit(1))
        return F.least(F.last_day(first), F.date_add(first, F.dayofmonth(d) - 1))

    cur_lo, cur_hi = F.make_date(y, F.lit(1), F.lit(1)), span_end(y)
    prev_lo, prev_hi = F.make_date(y - 1, F.lit(1), F.lit(1)), span_end(y - 1)
    rows = invoices.where((F.col("issued_on") >= prev_lo) & (F.col("issued_on") <= cur_hi))
    in_cur = (F.col("issued_on") >= cur_lo) & (F.col("issued_on") <= cur_hi)
    in_prev = (F.col("issued_on") >= prev_lo) & (F.col("issued_on") <= prev_hi)
    zero = F.lit(0).cast(MONEY_SUM)
    agg = rows.agg(
        F.coalesce(F.sum(F.when(in_cur, F.col("amount"))).cast(MONEY_SUM), zero).alias("cur"),
        F.count(F.when(in_cur, F.lit(1))).alias("cur_rows"),
        F.coalesce(F.sum(F.when(in_prev, F.col("amount"))).cast(MONEY_SUM), zero).alias("prev"),
        F.count(F.when(in_prev, F.lit(1))).alias("prev_rows"),
    )
    change = (F.col("cur") - F.col("prev")).cast("decimal(29,2)")
    both = agg.select(
        F.explode(F.array(
            F.struct(y.cast("int").alias("year"), cur_hi.alias("period_end"), F.col("cur").alias("revenue"),
                     F.col("cur_rows").alias("invoice_rows"), change.alias("change")),
            F.struct((y - 1).cast("int").alias("year"), prev_hi.alias("period_end"), F.col("prev").alias("revenue"),
                     F.col("prev_rows").alias("invoice_rows"), change.alias("change")),
        )).alias("r")
    )
    return both.select("r.*")


def revenue_by_client_year(invoices: DataFrame) -> DataFrame:
    """Revenue and rows per client and calendar year, with the client's share of the year."""
    per = (
        invoices.where(F.col("issued_on").isNotNull())
        .groupBy("client_key", F.year("issued_on").alias("year"))
        .agg(
            F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY_SUM).alias("revenue"),
            F.count(F.lit(1)).alias("invoice_rows"),
        )
    )
    # one row per year: small, so the join below is a broadcast chosen at run time
    totals = per.groupBy("year").agg(F.sum("revenue").alias("year_total"))
    year_total = F.col("year_total")
    return per.join(totals, "year").select(
        "client_key", F.col("year").cast("int").alias("year"), "revenue", "invoice_rows",
        F.when(year_total != 0, (F.col("revenue").cast("double") / year_total.cast("double"))).alias("share"),
    )


def top_clients(invoices: DataFrame, clients: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` clients with the highest total revenue, ties by client code."""
    totals = (
        invoices.where(F.col("client_key").isNotNull())
        .groupBy("client_key")
        .agg(F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY_SUM).alias("revenue"))
    )
    top = totals.orderBy(F.col("revenue").desc(), F.col("client_key").asc()).limit(k)
    names = (
        clients.where(F.col("client_key").isNotNull())
        .groupBy("client_key")
        .agg(F.min("client_name").alias("client_name"))
    )
    ranked = top.join(names, "client_key", "left")
    order = Window.orderBy(F.col("revenue").desc(), F.col("client_key").asc())
    return ranked.select(
        F.row_number().over(order).cast("int").alias("rank"), "client_key", "client_name", "revenue"
    )


def invoice_amount_quantiles(invoices: DataFrame, eps: float = 0.01) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of amounts per client.

    ``percentile_approx`` keeps a mergeable quantile sketch per client, so a
    client holding a large share of the rows is summarised map-side. Its
    relative rank error is 1/accuracy; the accuracy is set ten times finer
    than ``eps``.
    """
    accuracy = max(100, int(math.ceil(10.0 / eps)))
    rows = invoices.where(F.col("amount").isNotNull())
    agg = rows.groupBy("client_key").agg(
        F.count("amount").alias("rows"),
        F.min("amount").alias("min_amount"),
        F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy).alias("q"),
        F.max("amount").alias("max_amount"),
    )
    return agg.select(
        "client_key", "rows",
        F.col("min_amount").cast("decimal(18,2)").alias("min_amount"),
        F.get("q", 0).cast("decimal(18,2)").alias("p50"),
        F.get("q", 1).cast("decimal(18,2)").alias("p90"),
        F.get("q", 2).cast("decimal(18,2)").alias("p99"),
        F.col("max_amount").cast("decimal(18,2)").alias("max_amount"),
    )
