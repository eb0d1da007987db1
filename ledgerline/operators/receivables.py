"""Reconciliation of overdue invoices against the paid list and bank statements.

An invoice counts as paid by a statement when its number, written as plain
digits, occurs in a statement line. Comparing every invoice with every line
would be a nested loop over both tables. Instead each line's maximal digit
runs are cut into their substrings of the lengths that invoice numbers
actually have (a set of at most 19 values, read once as a scalar subquery),
and matching becomes an equi-join on the number. The work grows with the
statement text, not with invoices times lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.digits import digit_runs, is_ascii_digits
from ledgerline.functions.text import strip

# Age bands of overdue money, in days since the due date.
AGE_BANDS = [("1-30", 1, 30), ("31-60", 31, 60), ("61-90", 61, 90), ("91-365", 91, 365), ("over_365", 366, None)]


def _as_date(as_of) -> Column:
    return as_of if isinstance(as_of, Column) else F.lit(as_of).cast("date")


# ---------------------------------------------------------------- paid list

def parse_paid_marks(marks: DataFrame) -> DataFrame:
    """Classify each paid-list element: ``position, invoice_ref, digits, invoice_no``.

    ``digits`` is true when the element, stripped of white space, is one or
    more ASCII digits; ``invoice_no`` is its value when that fits a BIGINT.
    """
    s = marks.select("position", "invoice_ref", strip(F.col("invoice_ref")).alias("_t"))
    digits = is_ascii_digits(F.col("_t"))
    return s.select(
        "position", "invoice_ref", digits.alias("digits"),
        F.when(digits, F.col("_t").try_cast("bigint")).alias("invoice_no"),
    )


def paid_set(marks: DataFrame) -> DataFrame:
    """Distinct invoice numbers on the paid list; elements that are not numbers are ignored."""
    return parse_paid_marks(marks).where(F.col("invoice_no").isNotNull()).select("invoice_no").distinct()


def paid_numbers(marks: DataFrame) -> DataFrame:
    """One row per listed number: the first position holding it and how often it is listed."""
    return (
        parse_paid_marks(marks)
        .where(F.col("invoice_no").isNotNull())
        .groupBy("invoice_no")
        .agg(F.min("position").alias("first_position"), F.count(F.lit(1)).alias("times_listed"))
    )


def invalid_paid_marks(marks: DataFrame) -> DataFrame:
    """Elements that are not an invoice number, for correction by hand."""
    return parse_paid_marks(marks).where(F.col("invoice_no").isNull()).select("position", "invoice_ref")


def marks_without_invoice(marks: DataFrame, invoices: DataFrame) -> DataFrame:
    """Paid-list elements that are malformed or name no ledger invoice."""
    parsed = parse_paid_marks(marks)
    known = invoices.where(F.col("invoice_no").isNotNull()).select("invoice_no").distinct()
    malformed = parsed.where(~F.col("digits")).select("position", "invoice_ref", F.lit("malformed").alias("reason"))
    numeric = parsed.where(F.col("digits"))
    unknown = numeric.join(known, "invoice_no", "left_anti").select(
        "position", "invoice_ref", F.lit("unknown_number").alias("reason")
    )
    return malformed.unionByName(unknown)


# ---------------------------------------------------------------- statements

def number_lengths(invoices: DataFrame) -> Column:
    """Scalar subquery: the sorted distinct digit counts of the invoice numbers."""
    return invoices.where(F.col("invoice_no") >= 0).select(
        F.array_sort(F.collect_set(F.length(F.col("invoice_no").cast("string"))))
    ).scalar()


def line_digit_runs(lines: DataFrame) -> DataFrame:
    """``file_name, line_no, run``: every maximal run of ASCII digits of every line."""
    return lines.select(
        "file_name", "line_no", F.explode(digit_runs(F.col("line"))).alias("run")
    )


def run_numbers(lines: DataFrame, keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """``keep`` columns and ``value``: numbers written as a whole digit run of a line.

    A run with a leading zero is not the plain text of any number except 0.
    """
    runs = lines.select(*keep, F.explode(digit_runs(F.col("line"))).alias("run"))
    plain = (F.substring("run", 1, 1) != "0") | (F.col("run") == "0")
    return runs.where(plain).select(*keep, F.col("run").try_cast("bigint").alias("value")).where(
        F.col("value").isNotNull()
    )


def substring_numbers(lines: DataFrame, lengths: Column) -> DataFrame:
    """``file_name, line_no, value, whole`` for every number a line contains as a substring.

    Only substrings whose length is in ``lengths`` and that do not start with
    a zero are emitted (a number's plain text has no leading zero), so each is
    the text of exactly one number. ``whole`` marks a substring that is a
    complete digit run. Plain ``explode`` over the lengths and the start
    positions keeps the work in generated code.
    """
    runs = line_digit_runs(lines).select(
        "file_name", "line_no", "run", F.length("run").alias("run_len"), F.explode(lengths).alias("n")
    ).where(F.col("n") <= F.col("run_len"))
    starts = runs.select(
        "file_name", "line_no", "run", "run_len", "n",
        F.explode(F.sequence(F.lit(1), F.col("run_len") - F.col("n") + 1)).alias("i"),
    )
    pieces = starts.select(
        "file_name", "line_no", F.substring(F.col("run"), F.col("i"), F.col("n")).alias("text"),
        (F.col("n") == F.col("run_len")).alias("whole"),
    )
    plain = (F.substring("text", 1, 1) != "0") | (F.col("text") == "0")
    return pieces.where(plain).select(
        "file_name", "line_no", F.col("text").try_cast("bigint").alias("value"), "whole"
    ).where(F.col("value").isNotNull())


def numbers_in_statements(lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """Distinct numbers that occur as a substring of some statement line."""
    return substring_numbers(lines, number_lengths(invoices)).select(
        F.col("value").alias("invoice_no")
    ).distinct()


def numbers_as_runs(lines: DataFrame) -> DataFrame:
    """Distinct numbers that some statement line holds as a whole digit run."""
    return run_numbers(lines).select(F.col("value").alias("invoice_no")).distinct()


# ---------------------------------------------------------------- reports

def overdue_invoices(invoices: DataFrame, as_of) -> DataFrame:
    """Rows due strictly before ``as_of``; a null due date is never overdue."""
    d = _as_date(as_of)
    return invoices.where(F.col("due_on") < d).select(
        "invoice_no", "issued_on", "due_on", "client_key", "amount",
        F.datediff(d, F.col("due_on")).alias("days_overdue"),
    )


def overdue_not_marked_paid(invoices: DataFrame, marks: DataFrame, as_of) -> DataFrame:
    """Overdue rows whose number is not on the paid list; null numbers stay."""
    d = _as_date(as_of)
    overdue = invoices.where(F.col("due_on") < d).select("invoice_no", "issued_on", "due_on", "client_key", "amount")
    return exclude_marked_paid(overdue, marks)


def exclude_marked_paid(invoices: DataFrame, marks: DataFrame) -> DataFrame:
    """Invoice rows whose number is not on the paid list (an anti join); null numbers stay."""
    return invoices.join(paid_set(marks), "invoice_no", "left_anti")


def exclude_statement_matches(
    invoices: DataFrame, lines: DataFrame, match: str = "substring", numbers_from: DataFrame | None = None
) -> DataFrame:
    """Invoice rows whose number no statement line mentions (an anti join on the number).

    ``match='substring'`` counts a number anywhere in a line; ``'token'``
    needs it to be a whole digit run. ``numbers_from`` is the table whose
    number lengths bound the substrings (by default ``invoices``).
    """
    if match == "substring":
        found = numbers_in_statements(lines, numbers_from if numbers_from is not None else invoices)
    elif match == "token":
        found = numbers_as_runs(lines)
    else:
        raise ValueError(f"match must be 'substring' or 'token', not {match!r}")
    return invoices.join(found, "invoice_no", "left_anti")


def _unpaid_rows(invoices: DataFrame, marks: DataFrame, lines: DataFrame, as_of, match: str) -> DataFrame:
    candidates = overdue_not_marked_paid(invoices, marks, as_of)
    return exclude_statement_matches(candidates, lines, match, numbers_from=invoices)


def unpaid_invoices(invoices: DataFrame, marks: DataFrame, lines: DataFrame, as_of, match: str = "substring") -> DataFrame:
    """The reconciliation report: overdue rows neither marked paid nor found in a statement.

    ``match='substring'`` counts a number anywhere in a line, even inside a
    longer digit run such as an account number; ``match='token'`` needs the
    number to be a whole digit run. Sorted by issue date (nulls last), then number.
    """
    rows = _unpaid_rows(invoices, marks, lines, as_of, match)
    return rows.select("issued_on", "client_key", "amount", "invoice_no").orderBy(
        F.col("issued_on").asc_nulls_last(), F.col("invoice_no").asc_nulls_last()
    )


def unpaid_by_client(invoices: DataFrame, marks: DataFrame, lines: DataFrame, clients: DataFrame, as_of) -> DataFrame:
    """Per client: overdue unpaid rows, their money and the oldest due date."""
    rows = _unpaid_rows(invoices, marks, lines, as_of, "substring")
    per = rows.groupBy("client_key").agg(
        F.count(F.lit(1)).alias("unpaid_rows"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("unpaid_amount"),
        F.min("due_on").alias("oldest_due_on"),
    )
    names = (
        clients.where(F.col("client_key").isNotNull())
        .groupBy("client_key")
        .agg(F.min("client_name").alias("client_name"))
    )
    return per.join(names, "client_key", "left").select(
        "client_key", "client_name", "unpaid_rows", "unpaid_amount", "oldest_due_on"
    )


def overdue_aging(invoices: DataFrame, marks: DataFrame, lines: DataFrame, as_of) -> DataFrame:
    """Unpaid overdue money by age band since the due date; every band is present."""
    d = _as_date(as_of)
    rows = _unpaid_rows(invoices, marks, lines, as_of, "substring")
    age = F.datediff(d, F.col("due_on"))
    band = None
    for name, lo, hi in AGE_BANDS:
        cond = age >= lo if hi is None else age.between(lo, hi)
        band = F.when(cond, F.lit(name)) if band is None else band.when(cond, F.lit(name))
    per = rows.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("amount").alias("amount")
    )
    spark = invoices.sparkSession
    bands = spark.createDataFrame([(name, i) for i, (name, _, _) in enumerate(AGE_BANDS)], "band string, ord int")
    return (
        bands.join(per, "band", "left")
        .select(
            "band", "ord",
            F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
            F.coalesce("amount", F.lit(0)).cast("decimal(28,2)").alias("amount"),
        )
        .orderBy("ord")
        .drop("ord")
    )


def invoice_payment_status(invoices: DataFrame, marks: DataFrame, lines: DataFrame, as_of) -> DataFrame:
    """A status per invoice number: marked paid, found in a statement, not due, or overdue and unpaid."""
    d = _as_date(as_of)
    per = (
        invoices.where(F.col("invoice_no").isNotNull())
        .groupBy("invoice_no")
        .agg(F.count(F.lit(1)).alias("ledger_rows"), F.max("due_on").alias("due_on"))
    )
    paid = paid_set(marks).withColumn("_paid", F.lit(True))
    found = numbers_in_statements(lines, invoices).withColumn("_found", F.lit(True))
    joined = per.join(paid, "invoice_no", "left").join(found, "invoice_no", "left")
    status = (
        F.when(F.col("_paid"), F.lit("marked_paid"))
        .when(F.col("_found"), F.lit("found_in_statement"))
        .when(F.col("due_on").isNull() | (F.col("due_on") >= d), F.lit("not_due"))
        .otherwise(F.lit("overdue_unpaid"))
    )
    return joined.select("invoice_no", "ledger_rows", "due_on", status.alias("status"))


def statement_matched_invoices(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Ledger numbers found in statement lines, with how many lines and files mention them.

    Substrings that are no ledger number are dropped first. The counts are built in three partial aggregations (line, file, number),
    so a number mentioned in a huge share of the lines is still spread over
    many tasks until it is a handful of rows.
    """
    known = invoices.where(F.col("invoice_no").isNotNull()).select(F.col("invoice_no").alias("value")).distinct()
    hits = substring_numbers(lines, number_lengths(invoices)).join(known, "value", "left_semi")
    per_line = hits.groupBy("value", "file_name", "line_no").agg(F.max("whole").alias("whole"))
    per_file = per_line.groupBy("value", "file_name").agg(
        F.count(F.lit(1)).alias("lines"), F.max("whole").alias("whole")
    )
    return per_file.groupBy(F.col("value").alias("invoice_no")).agg(
        F.sum("lines").cast("bigint").alias("matching_lines"),
        F.count(F.lit(1)).alias("matching_files"),
        F.max("whole").alias("whole_run"),
    )


def decoy_only_matches(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Ledger numbers found only inside longer digit runs, with the first such line.

    Substrings that are no ledger number are dropped first; one aggregation of the rest then tells
    both whether a number is ever a whole run and where it stands first.
    """
    hits = substring_numbers(lines, number_lengths(invoices))
    known = invoices.where(F.col("invoice_no").isNotNull()).select(F.col("invoice_no").alias("value")).distinct()
    first = (
        hits.join(known, "value", "left_semi")
        .groupBy("value")
        .agg(F.max("whole").alias("whole"), F.min(F.struct("file_name", "line_no")).alias("first"))
        .where(~F.col("whole"))
    )
    return first.select(
        F.col("value").alias("invoice_no"), F.col("first.file_name").alias("example_file"),
        F.col("first.line_no").alias("example_line_no"),
    )
