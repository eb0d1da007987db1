"""Recognising invoice numbers in hand-typed lists and statement text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One or more ASCII digits and nothing else.
ASCII_DIGITS = r"\A[0-9]+\z"
# A maximal run of ASCII digits inside a text.
DIGIT_RUN = r"[0-9]+"


def is_ascii_digits(c: Column) -> Column:
    return F.coalesce(c.rlike(ASCII_DIGITS), F.lit(False))


def digit_runs(line: Column) -> Column:
    """All maximal runs of ASCII digits of a line, in order."""
    return F.regexp_extract_all(line, F.lit(DIGIT_RUN), 0)
