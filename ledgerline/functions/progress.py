"""The cooperation footer printed at the end of an invoice.

It thanks the client, says how long the cooperation has lasted and how long
the supplier has left until retirement, and draws one block per year: dark
for years together, light for years until retirement.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Average month length in days used to turn days left into months.
DAYS_PER_MONTH_MILLI = 30416  # 30.416 days

# Footer wording, Czech: thanks line, then the sentence joining both phrases.
THANKS = "Děkuji a těším se na další spolupráci."
SENTENCE_START = "Začali jsme s ní "
SENTENCE_MIDDLE = ", do důchodu mi zbývá "
# Tenure phrases: this year, last year, the year before last, "N years ago".
THIS_YEAR, LAST_YEAR, YEAR_BEFORE_LAST = "letos", "loni", "předloni"
YEARS_AGO_PREFIX, YEARS_AGO_SUFFIX = "před ", " lety"
# Time left: "N let", then " a 1 měsíc", " a N měsíce" (2-4), " a N měsíců" (5+).
YEARS_WORD = " let"
MONTH_ONE, MONTH_FEW, MONTH_MANY = " měsíc", " měsíce", " měsíců"
# Bar blocks: years together, years left.
DARK_BLOCK, LIGHT_BLOCK = "▓", "▒"


def months_left(issued_on: Column, retirement_on: Column) -> Column:
    """floor(days to retirement / 30.416), never below 0, computed exactly.

    The numerator is first made a multiple of the divisor (``pmod`` is the
    non-negative remainder), so the division that follows is exact.
    """
    milli = F.datediff(retirement_on, issued_on).cast("bigint") * F.lit(1000)
    whole = milli - F.pmod(milli, F.lit(DAYS_PER_MONTH_MILLI))
    return F.greatest((whole / F.lit(DAYS_PER_MONTH_MILLI)).cast("int"), F.lit(0))


def tenure_phrase(t: Column) -> Column:
    return (
        F.when(t == 0, F.lit(THIS_YEAR))
        .when(t == 1, F.lit(LAST_YEAR))
        .when(t == 2, F.lit(YEAR_BEFORE_LAST))
        .otherwise(F.concat(F.lit(YEARS_AGO_PREFIX), t.cast("string"), F.lit(YEARS_AGO_SUFFIX)))
    )


def time_left_phrase(years: Column, months: Column) -> Column:
    month_part = (
        F.when(months == 0, F.lit(""))
        .when(months == 1, F.concat(F.lit(" a 1"), F.lit(MONTH_ONE)))
        .when(months <= 4, F.concat(F.lit(" a "), months.cast("string"), F.lit(MONTH_FEW)))
        .otherwise(F.concat(F.lit(" a "), months.cast("string"), F.lit(MONTH_MANY)))
    )
    return F.concat(years.cast("string"), F.lit(YEARS_WORD), month_part)


def year_bar(start_year: Column, issue_year: Column, retirement_year: Column) -> Column:
    dark = F.repeat(F.lit(DARK_BLOCK), issue_year - start_year + 1)
    light = F.repeat(F.lit(LIGHT_BLOCK), F.greatest(retirement_year - issue_year, F.lit(0)))
    return F.concat(start_year.cast("string"), F.lit(" "), dark, light, F.lit(" "), retirement_year.cast("string"))


def footer(tenure: Column, left: Column, bar: Column) -> Column:
    return F.concat(
        F.lit(THANKS), F.lit("\n"), F.lit(SENTENCE_START), tenure, F.lit(SENTENCE_MIDDLE), left, F.lit(":"),
        F.lit("\n"), bar,
    )
