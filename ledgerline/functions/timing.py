"""Pricing of logged time: duration text times an hourly rate.

A duration is ``hh:mm:ss``, or ``mm:ss`` when it has at most five characters.
Fields have no range check, so hours may exceed a day. Anything that is not
three fields of ASCII digits after that padding cannot be priced. Arithmetic
is exact integer arithmetic: the fee is floored, hours are rounded half up.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_THREE_FIELDS = r"\A[0-9]+:[0-9]+:[0-9]+\z"


def padded_duration(d: Column) -> Column:
    return F.when(F.char_length(d) <= 5, F.concat(F.lit("00:"), d)).otherwise(d)


def duration_is_valid(d: Column) -> Column:
    return F.coalesce(padded_duration(d).rlike(_THREE_FIELDS), F.lit(False))


def duration_seconds(d: Column) -> Column:
    parts = F.split(padded_duration(d), ":")
    h = F.get(parts, 0).try_cast("bigint")
    m = F.get(parts, 1).try_cast("bigint")
    s = F.get(parts, 2).try_cast("bigint")
    total = F.try_add(F.try_add(F.try_multiply(h, F.lit(3600)), F.try_multiply(m, F.lit(60))), s)
    return F.when(duration_is_valid(d), total).otherwise(F.lit(None).cast("bigint"))


def _div(x: Column, by: int) -> Column:
    """The whole part of a quotient of BIGINTs."""
    return F.call_function("div", x, F.lit(by).cast("bigint"))


def fee(seconds: Column, rate: Column) -> Column:
    """floor(seconds * rate / 3600), exactly, also for negative rates."""
    # Full hours and the rest are multiplied apart, so only a fee beyond BIGINT overflows, and becomes null.
    rest, rate_rest = seconds % F.lit(3600), F.pmod(rate, F.lit(3600))
    rate_whole = _div(F.try_subtract(rate, rate_rest), 3600)
    return F.try_add(F.try_multiply(_div(seconds, 3600), rate), rest * rate_whole + _div(rest * rate_rest, 3600))


def hours(seconds: Column) -> Column:
    """seconds / 3600 rounded to three places, halves up, as DECIMAL(18,3); null when it does not fit."""
    milli = _div(seconds, 3600) * F.lit(1000) + _div(seconds % F.lit(3600) * F.lit(1000) + F.lit(1800), 3600)
    # thousandths below 2**50 divide by 1000 into a double that rounds back exactly to 3 places
    exact = milli.cast("decimal(19,0)") * F.lit(Decimal("0.001"))
    return F.when(milli < F.lit(2**50), (milli / F.lit(1000.0)).cast("decimal(18,3)")).otherwise(exact.try_cast("decimal(18,3)"))


def hours_text(h: Column) -> Column:
    """``1,5``, ``2,0``, ``0,208``: trailing zeros dropped, one decimal kept, decimal comma."""
    return F.regexp_replace(F.regexp_replace(h.cast("string"), "0{1,2}$", ""), r"\.", ",")


def price(df: DataFrame, duration: str = "duration", rate: str = "rate") -> DataFrame:
    """Add ``seconds``, ``hours``, ``hours_text`` and ``fee`` to a frame of time entries."""
    out = df.withColumn("seconds", duration_seconds(F.col(duration)))
    out = out.withColumn("hours", hours(F.col("seconds")))
    out = out.withColumn("hours_text", hours_text(F.col("hours")))
    return out.withColumn("fee", fee(F.col("seconds"), F.col(rate)))
