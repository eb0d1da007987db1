"""Text layout of invoice fields for printing.

Every helper returns a Column built from Spark's own string, array and date
functions, so the layout is computed inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters, as one regular-expression class usable
# by both Java and RE2: tab to carriage return, space, next line, no-break
# space, ogham space mark, en quad to hair space, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic space.
WHITE_SPACE_CLASS = (
    r"[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)
_EDGE_SPACE = rf"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$"

# Longest description printed on one line before it is broken in two.
WRAP_WIDTH = 60


def strip(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (not only ASCII spaces)."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


_MARKER = rf"{WHITE_SPACE_CLASS}*///{WHITE_SPACE_CLASS}*"


def _split_on_marker(c: Column) -> Column:
    """``a /// b`` becomes ``a⏎b``: split at every ``///``, strip each part.

    Written as a strip of both ends, then one replacement of each marker and the
    white space around it, so a marker at either end leaves its line break.
    """
    return F.regexp_replace(strip(c), _MARKER, "\n")


def name_text(name: Column) -> Column:
    """Client name laid out for printing; ``///`` marks line breaks."""
    return (
        F.when(name.isNull(), F.lit(""))
        .when(name.contains("///"), _split_on_marker(name))
        .otherwise(name)
    )


def description_text(d: Column) -> Column:
    """Invoice description laid out for printing.

    Explicit ``///`` breaks win; otherwise a description longer than the wrap
    width breaks after its first colon, or, without a colon, between the two
    halves of its words split at single spaces (empty words count). The
    halves are cut at the k-th space with ``substring_index`` instead of
    building an array of words, so very long descriptions cost one pass.
    """
    long_text = F.char_length(d) > WRAP_WIDTH
    colon_at = F.instr(d, ":")
    before_colon = strip(F.substring(d, F.lit(1), colon_at - 1))
    after_colon = strip(F.expr("substr(description_value, instr(description_value, ':') + 1)"))
    half = "CAST(floor((char_length(description_value) - char_length(replace(description_value, ' ', '')) + 1) / 2) AS INT)"
    first_half = F.expr(f"substring_index(description_value, ' ', {half})")
    second_half = F.expr(
        f"CASE WHEN {half} = 0 THEN description_value "
        f"ELSE substr(description_value, char_length(substring_index(description_value, ' ', {half})) + 2) END"
    )
    return (
        F.when(d.isNull(), F.lit(""))
        .when(d.contains("///"), _split_on_marker(d))
        .when(long_text & d.contains(":"), F.concat(before_colon, F.lit(":\n"), after_colon))
        .when(long_text, F.concat(first_half, F.lit("\n"), second_half))
        .otherwise(d)
    )


def with_description_text(df, source: str = "description", target: str = "description_text"):
    """Add the printed description; the helper needs the text under a fixed name."""
    tmp = df.withColumn("description_value", F.col(source))
    return tmp.withColumn(target, description_text(F.col("description_value"))).drop(
        "description_value"
    )


def czech_date(d: Column) -> Column:
    """``05. 03. 2025``; a missing date prints as empty text."""
    return F.coalesce(F.date_format(d, "dd. MM. yyyy"), F.lit(""))


def amount_text(a: Column) -> Column:
    """Whole amounts without decimals (``1000``), others with two (``1000.90``)."""
    whole = a == F.floor(a)
    return (
        F.when(a.isNull(), F.lit(""))
        .when(whole, a.cast("decimal(18,0)").cast("string"))
        .otherwise(a.cast("decimal(18,2)").cast("string"))
    )


def export_file_name(invoice_no: Column, client_key: Column) -> Column:
    """``<number>_<client key>.txt``, the name a printed invoice is exported under."""
    return F.concat(invoice_no.cast("string"), F.lit("_"), F.coalesce(client_key, F.lit("")), F.lit(".txt"))


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))
