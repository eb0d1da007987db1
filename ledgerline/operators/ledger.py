"""The ledger: invoices joined with the client register and cooperation starts.

The ledger is a full outer join on the client code. It is written as a left
join plus the register rows no invoice refers to, because Spark's full outer
join can neither broadcast the small register nor split a hot client code
(one client may hold a large share of all invoices). The left join can do both:
adaptive execution broadcasts the register when its measured size is under the
broadcast threshold and splits skewed partitions otherwise.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.picking import first_per_key

INVOICE_COLUMNS = ["invoice_no", "issued_on", "due_on", "client_key", "description", "amount"]
CLIENT_DETAIL_COLUMNS = ["client_name", "company_id", "tax_id", "address"]
LEDGER_COLUMNS = [
    "client_key", "invoice_no", "issued_on", "due_on", "description", "amount",
    *CLIENT_DETAIL_COLUMNS,
]
# Order that picks "the first row" of an invoice number that occurs more than once.
FIRST_ROW_ORDER = ["client_key", "issued_on", "due_on", "description", "amount", *CLIENT_DETAIL_COLUMNS]


def _distinct_keys(df: DataFrame) -> DataFrame:
    return df.select("client_key").where(F.col("client_key").isNotNull()).distinct()


def build_ledger(invoices: DataFrame, clients: DataFrame) -> DataFrame:
    """Full outer join of invoice rows and register rows on the exact client code.

    Null codes never match. Repeated register codes multiply that client's
    invoice rows, as a join does; unmatched rows of either side appear once.
    """
    inv = invoices.select(*INVOICE_COLUMNS)
    reg = clients.select("client_key", *CLIENT_DETAIL_COLUMNS)
    matched = inv.join(reg, "client_key", "left")
    idle = reg.join(_distinct_keys(inv), "client_key", "left_anti")
    idle_rows = idle.select(
        "client_key",
        *[F.lit(None).cast(t).alias(c) for c, t in [
            ("invoice_no", "bigint"), ("issued_on", "date"), ("due_on", "date"),
            ("description", "string"), ("amount", "decimal(18,2)")]],
        *CLIENT_DETAIL_COLUMNS,
    )
    return matched.select(*LEDGER_COLUMNS).unionByName(idle_rows.select(*LEDGER_COLUMNS))


def attach_cooperation_start(ledger: DataFrame, starts: DataFrame) -> DataFrame:
    """Second full outer join, with the cooperation starts, on the exact client code.

    ``has_start`` tells whether the row's client code occurs in the start
    table, even with a null date: that decides whether an invoice gets the
    cooperation footer.
    """
    st = starts.select("client_key", "started_on")
    matched = (
        ledger.join(st.withColumn("_start_row", F.lit(True)), "client_key", "left")
        .withColumn("has_start", F.coalesce(F.col("_start_row"), F.lit(False)))
        .drop("_start_row")
    )
    only_starts = st.join(_distinct_keys(ledger), "client_key", "left_anti")
    empty = {c: F.lit(None).cast(ledger.schema[c].dataType) for c in LEDGER_COLUMNS if c != "client_key"}
    start_rows = only_starts.select(
        "client_key", *[v.alias(k) for k, v in empty.items()], "started_on",
        F.col("client_key").isNotNull().alias("has_start"),
    )
    cols = [*LEDGER_COLUMNS, "started_on", "has_start"]
    return matched.select(*cols).unionByName(start_rows.select(*cols))


def orphan_invoices(invoices: DataFrame, clients: DataFrame) -> DataFrame:
    """Invoice rows whose client code is null or equals no register code exactly."""
    return invoices.select(*INVOICE_COLUMNS).join(_distinct_keys(clients), "client_key", "left_anti").select(
        *INVOICE_COLUMNS
    )


def idle_clients(invoices: DataFrame, clients: DataFrame) -> DataFrame:
    """Register codes that no invoice refers to, with how many register rows hold each."""
    reg = clients.where(F.col("client_key").isNotNull()).groupBy("client_key").agg(
        F.count(F.lit(1)).alias("register_rows")
    )
    return reg.join(_distinct_keys(invoices), "client_key", "left_anti")


def repeated_client_keys(invoices: DataFrame, clients: DataFrame) -> DataFrame:
    """Register codes listed more than once, and how many invoice rows each multiplies."""
    details = F.struct(*[F.col(c) for c in CLIENT_DETAIL_COLUMNS])
    reg = (
        clients.where(F.col("client_key").isNotNull())
        .groupBy("client_key")
        .agg(
            F.count(F.lit(1)).alias("register_rows"),
            # a struct is never null, so tuples whose fields are null still count
            F.count_distinct(details).alias("distinct_details"),
        )
        .where(F.col("register_rows") >= 2)
    )
    inv = invoices.where(F.col("client_key").isNotNull()).groupBy("client_key").agg(
        F.count(F.lit(1)).alias("invoice_rows")
    )
    return reg.join(inv, "client_key", "left").select(
        "client_key", "register_rows", "distinct_details",
        F.coalesce(F.col("invoice_rows"), F.lit(0)).cast("bigint").alias("invoice_rows"),
    )


def duplicate_invoice_numbers(ledger: DataFrame) -> DataFrame:
    """Every ledger row whose non-null number occurs on more than one ledger row.

    Counting per number is a partial aggregation, so a number repeated on a
    huge number of rows is collapsed before the shuffle; the rows are then
    picked by a semi join against the set of repeated numbers.
    """
    repeated = (
        ledger.where(F.col("invoice_no").isNotNull())
        .groupBy("invoice_no")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
        .select("invoice_no")
    )
    return ledger.join(repeated, "invoice_no", "left_semi").select(
        "invoice_no", "issued_on", "client_name", "amount"
    )


def first_row_per_number(rows: DataFrame, order: list[str], keep: list[str]) -> DataFrame:
    """One row per non-null ``invoice_no``: the least by ``order``, ascending, nulls first.

    Rows alike in ``order`` are told apart by the other columns of ``keep``.
    """
    rest = [c for c in keep if c not in order and c != "invoice_no"]
    return first_per_key(rows, "invoice_no", order + rest, ["invoice_no", *[c for c in keep if c != "invoice_no"]])


def invoice_by_number(ledger: DataFrame, numbers: DataFrame | Iterable[int] | None = None) -> DataFrame:
    """Look up invoice numbers in the ledger, one row per number found.

    ``numbers`` is a DataFrame with an ``invoice_no`` column or a list of
    numbers; ``None`` looks up every number of the ledger. A repeated number
    returns its first row by client code, dates, description, amount and
    client details.
    """
    candidates = ledger
    if numbers is not None:
        if isinstance(numbers, DataFrame):
            wanted = numbers.select(F.col("invoice_no").cast("bigint").alias("invoice_no"))
            candidates = ledger.join(wanted.distinct(), "invoice_no", "left_semi")
        else:
            candidates = ledger.where(F.col("invoice_no").isin([int(n) for n in numbers]))
    keep = ["invoice_no", *FIRST_ROW_ORDER]
    return first_row_per_number(candidates, FIRST_ROW_ORDER, keep).select(
        "invoice_no", "client_key", "issued_on", "due_on", "description", "amount", *CLIENT_DETAIL_COLUMNS
    )


def _as_date(as_of) -> Column:
    return as_of if isinstance(as_of, Column) else F.lit(as_of).cast("date")


def recent_invoices(invoices: DataFrame, as_of, days: int = 7) -> DataFrame:
    """The print batch: rows issued strictly after ``as_of - days``, with no upper bound."""
    return invoices.where(F.col("issued_on") > F.date_sub(_as_date(as_of), days)).select(*INVOICE_COLUMNS)


def future_dated_invoices(invoices: DataFrame, as_of) -> DataFrame:
    """Rows issued after ``as_of``; they count in this year's revenue and the print batch."""
    d = _as_date(as_of)
    return invoices.where(F.col("issued_on") > d).select(
        "invoice_no", "issued_on", "client_key", "amount",
        F.datediff(F.col("issued_on"), d).alias("days_ahead"),
    )


def invoice_row_checks(invoices: DataFrame) -> DataFrame:
    """Rows that miss a field or break a date or amount rule, with the failed checks in order."""
    checks = [
        ("no_number", F.col("invoice_no").isNull()),
        ("no_issue_date", F.col("issued_on").isNull()),
        ("no_due_date", F.col("due_on").isNull()),
        ("no_client", F.col("client_key").isNull()
         | (F.regexp_replace(F.col("client_key"), r"(?U)\s", "") == "")),
        ("no_amount", F.col("amount").isNull()),
        ("due_before_issue", F.coalesce(F.col("due_on") < F.col("issued_on"), F.lit(False))),
        ("not_positive", F.coalesce(F.col("amount") <= 0, F.lit(False))),
    ]
    problems = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))
    return (
        invoices.select("invoice_no", "issued_on", "due_on", "client_key", "amount", problems.alias("problems"))
        .where(F.size("problems") > 0)
    )


def earliest_starts(starts: DataFrame) -> DataFrame:
    """The earliest non-null recorded start of each client code."""
    return (
        starts.where(F.col("client_key").isNotNull() & F.col("started_on").isNotNull())
        .groupBy("client_key")
        .agg(F.min("started_on").alias("started_on"))
    )


def cooperation_start_by_client(invoices: DataFrame, starts: DataFrame) -> DataFrame:
    """One start per client: the recorded one, else the first invoice date."""
    first_invoice = (
        invoices.where(F.col("client_key").isNotNull())
        .groupBy("client_key")
        .agg(F.min("issued_on").alias("first_issued_on"))
    )
    recorded = (
        starts.where(F.col("client_key").isNotNull())
        .groupBy("client_key")
        .agg(F.min("started_on").alias("recorded_on"))
    )
    both = first_invoice.join(recorded, "client_key", "full")
    return both.select(
        "client_key",
        F.coalesce("recorded_on", "first_issued_on").alias("started_on"),
        F.when(F.col("recorded_on").isNotNull(), F.lit("recorded"))
        .when(F.col("first_issued_on").isNotNull(), F.lit("first_invoice"))
        .otherwise(F.lit("none"))
        .alias("source"),
        "first_issued_on",
    )


def late_cooperation_starts(starts: DataFrame, invoices: DataFrame) -> DataFrame:
    """Clients whose recorded start lies after some of their invoices.

    Invoices are first counted per client and issue date (a partial
    aggregate), so the join with the per-client start sees one row per day
    instead of one per invoice.
    """
    s = earliest_starts(starts)
    per_day = (
        invoices.where(F.col("client_key").isNotNull() & F.col("issued_on").isNotNull())
        .groupBy("client_key", "issued_on")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    joined = per_day.join(s, "client_key")
    out = joined.groupBy("client_key", "started_on").agg(
        F.min("issued_on").alias("first_issued_on"),
        F.sum(F.when(F.col("issued_on") < F.col("started_on"), F.col("rows")).otherwise(0)).alias("rows_before_start"),
        F.sum(
            F.when(F.year("issued_on") < F.year("started_on"), F.col("rows")).otherwise(0)
        ).alias("footerless_rows"),
    )
    return out.where(F.col("rows_before_start") > 0).select(
        "client_key", "started_on", "first_issued_on",
        F.col("rows_before_start").cast("bigint").alias("rows_before_start"),
        F.col("footerless_rows").cast("bigint").alias("footerless_rows"),
    )


# Invoice numbers are the year of issue followed by a sequence of this many digits.
SEQUENCE_DIGITS = 9


def invoice_number_gaps(invoices: DataFrame, sequence_digits: int = SEQUENCE_DIGITS) -> DataFrame:
    """Missing numbers in each year's invoice series: ``year, first_missing, last_missing, missing``.

    Invoices are numbered year by year without gaps, so a missing number
    within a year's range is worth checking. Numbers whose successor is
    absent and numbers whose predecessor is absent are found with anti joins
    on the number (no sort of a whole year in one task); only those few
    boundaries are then paired, in order, within each year. Numbers too long or short to
    begin with a year of four digits are mistyped and belong to no series.
    """
    base = 10 ** sequence_digits
    nums = (
        invoices.where((F.col("invoice_no") >= 1_000 * base) & (F.col("invoice_no") < 10_000 * base))
        .select("invoice_no").distinct()
        .select("invoice_no", (F.col("invoice_no") / F.lit(base)).cast("bigint").alias("year"))
    )
    nxt = nums.select((F.col("invoice_no") - 1).alias("invoice_no"))
    prv = nums.select((F.col("invoice_no") + 1).alias("invoice_no"))
    gap_starts = nums.join(nxt, "invoice_no", "left_anti").select("year", (F.col("invoice_no") + 1).alias("first_missing"))
    gap_ends = nums.join(prv, "invoice_no", "left_anti").select("year", (F.col("invoice_no") - 1).alias("last_missing"))
    order_start = Window.partitionBy("year").orderBy("first_missing")
    order_end = Window.partitionBy("year").orderBy("last_missing")
    # within a year the k-th gap start belongs to the (k+1)-th run start; the
    # last start of a year (after its highest number) has no end and drops out
    starts = gap_starts.withColumn("k", F.row_number().over(order_start))
    ends = gap_ends.withColumn("k", F.row_number().over(order_end) - 1)
    gaps = starts.join(ends, ["year", "k"])
    return gaps.select(
        F.col("year").cast("int").alias("year"), "first_missing", "last_missing",
        (F.col("last_missing") - F.col("first_missing") + 1).alias("missing"),
    )
