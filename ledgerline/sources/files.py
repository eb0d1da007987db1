"""Readers of the ledger as it is kept by hand: CSV files, a JSON list and statement files.

The CSV files are UTF-8 with a header row, commas and double quotes; columns
are found by header name, never by position, and every value is read as text
before it is typed. Dates must be ``YYYY-MM-DD``: a blank date is null and
any other text stops the job.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# File names and Czech column headers of the hand-kept ledger, with the English
# column each header is read into.
INVOICES_FILE = "faktury.csv"
INVOICE_HEADERS = {
    "číslo": "invoice_no", "vystavení": "issued_on", "splatnost": "due_on",
    "odběratel": "client_key", "popis": "description", "částka": "amount",
}
CLIENTS_FILE = "klienti.csv"
CLIENT_HEADERS = {
    "odběratel": "client_key", "název": "client_name", "ič": "company_id", "dič": "tax_id", "sídlo": "address",
}
STARTS_FILE = "klienti_zacatek_spoluprace.csv"
START_HEADERS = {"odběratel": "client_key", "začátek": "started_on"}
PAID_FILE = "zaplaceno.json"
STATEMENTS_FOLDER = "vypisy"
# The supplier's own details: an object in the configuration file, and the profile column each name is read into.
CONFIGURATION_FILE = "konfigurace.json"
SUPPLIER = "podnikatel"
SUPPLIER_NAMES = {
    "jméno": "name", "ič": "company_id", "sídlo": "address", "účet": "account", "banka": "bank",
    "výchozí_měna": "currency", "důchod": "retirement_on",
}

_ISO_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def strict_date(c: Column, what: str) -> Column:
    """``YYYY-MM-DD`` as a date; blank is null; anything else raises an error."""
    blank = c.isNull() | (F.trim(c) == "")
    return (
        F.when(blank, F.lit(None).cast("date"))
        .when(c.rlike(_ISO_DATE), F.to_date(c, "yyyy-MM-dd"))
        .otherwise(F.raise_error(F.concat(F.lit(f"malformed date in {what}: "), c)).cast("date"))
    )


def _read_csv(spark: SparkSession, path: str, headers: dict[str, str]) -> DataFrame:
    raw = (
        spark.read.option("header", True).option("quote", '"').option("escape", '"')
        .option("encoding", "UTF-8").option("inferSchema", False)
        # a quoted cell may hold line breaks
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        # an empty cell is null, quoted or not
        .option("nullValue", "").option("emptyValue", "")
        .csv(path)
    )
    missing = [h for h in headers if h not in raw.columns]
    if missing:
        raise ValueError(f"{path} lacks the columns {missing}")
    return raw.select(*[F.col(f"`{h}`").alias(name) for h, name in headers.items()])


def read_invoices_csv(spark: SparkSession, path: str) -> DataFrame:
    raw = _read_csv(spark, path, INVOICE_HEADERS)
    return raw.select(
        F.col("invoice_no").cast("bigint").alias("invoice_no"),
        strict_date(F.col("issued_on"), "issued_on").alias("issued_on"),
        strict_date(F.col("due_on"), "due_on").alias("due_on"),
        "client_key", "description",
        F.col("amount").cast("decimal(18,2)").alias("amount"),
    )


def read_clients_csv(spark: SparkSession, path: str) -> DataFrame:
    """Client register; company ids stay text so leading zeros survive."""
    return _read_csv(spark, path, CLIENT_HEADERS)


def read_starts_csv(spark: SparkSession, path: str) -> DataFrame:
    raw = _read_csv(spark, path, START_HEADERS)
    return raw.select("client_key", strict_date(F.col("started_on"), "started_on").alias("started_on"))


def read_paid_list(spark: SparkSession, path: str) -> DataFrame:
    """The JSON array of paid invoice numbers as ``position, invoice_ref`` rows.

    Elements may be numbers or strings. A missing file is an empty list;
    content that is not a JSON array stops the job.
    """
    try:
        raw = spark.read.text(path, wholetext=True)
    except AnalysisException:
        return spark.createDataFrame([], "position bigint, invoice_ref string")
    parsed = raw.select(F.from_json("value", "array<string>").alias("items"), "value")
    checked = parsed.select(
        F.when(F.col("items").isNull(), F.raise_error(F.lit(f"{path} is not a JSON array")))
        .otherwise(F.col("items")).alias("items")
    )
    return checked.select(F.posexplode("items").alias("pos", "invoice_ref")).select(
        (F.col("pos") + 1).cast("bigint").alias("position"), "invoice_ref"
    )


def read_supplier(spark: SparkSession, path: str) -> DataFrame:
    """The supplier's profile, one row, from the JSON configuration file; other settings in it are left alone."""
    schema = f"`{SUPPLIER}` struct<{', '.join(f'`{name}`: string' for name in SUPPLIER_NAMES)}>"
    parsed = spark.read.text(path, wholetext=True).select(F.from_json("value", schema).getField(SUPPLIER).alias("s"))
    known = F.when(F.col("s").isNull(), F.raise_error(F.lit(f"{path} is no JSON object with {SUPPLIER}"))).otherwise(F.col("s"))
    rows = parsed.select(known.alias("s")).select(*[F.col(f"s.`{name}`").alias(column) for name, column in SUPPLIER_NAMES.items()])
    return rows.withColumn("retirement_on", strict_date(F.col("retirement_on"), "retirement_on"))


def read_ledger_folder(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame | None]:
    """Invoices, clients and (when the file exists) cooperation starts of a ledger folder."""
    base = folder.rstrip("/")
    invoices = read_invoices_csv(spark, f"{base}/{INVOICES_FILE}")
    clients = read_clients_csv(spark, f"{base}/{CLIENTS_FILE}")
    try:
        starts = read_starts_csv(spark, f"{base}/{STARTS_FILE}")
    except AnalysisException:
        starts = None
    return invoices, clients, starts


# ---------------------------------------------------------------- statement files

def list_statement_files(spark: SparkSession, folder: str) -> DataFrame:
    """``file_name, path`` of every file directly in ``folder``, names starting with ``_`` or ``.`` included.

    Spark's file sources skip such names, so the folder is listed through the
    Hadoop file system API of the session (metadata only; contents are read
    by the executors).
    """
    jvm = spark.sparkContext._jvm
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(hadoop_conf)
    rows = [(s.getPath().getName(), s.getPath().toUri().toString()) for s in fs.listStatus(root) if s.isFile()]
    return spark.createDataFrame(rows, "file_name string, path string")


def _local_uri(path: str) -> str:
    if path.startswith("file:/") and not path.startswith("file:///"):
        return "file:///" + path[len("file:/"):].lstrip("/")
    return path


def _read_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    from pyarrow import fs as pafs

    for batch in batches:
        out = []
        for name, path in zip(batch["file_name"], batch["path"]):
            filesystem, inner = pafs.FileSystem.from_uri(_local_uri(path))
            with filesystem.open_input_stream(inner) as stream:
                content = stream.read().decode("utf-8")
            lines = content.split("\n")
            if lines and lines[-1] == "":
                lines.pop()
            out.append(pd.DataFrame({
                "file_name": name,
                "line_no": range(1, len(lines) + 1),
                "line": [ln[:-1] if ln.endswith("\r") else ln for ln in lines],
            }))
        if out:
            yield pd.concat(out, ignore_index=True)


def read_statement_files(files: DataFrame) -> DataFrame:
    """``file_name, line_no, line`` of the listed files, one task reading each file whole.

    Files are spread over tasks by name, so a folder of many statements is
    read in parallel; a file is never split, so it is loaded whole or not at all.
    """
    n = max(1, files.sparkSession.sparkContext.defaultParallelism)
    return files.repartition(n, "file_name").mapInPandas(
        _read_files, "file_name string, line_no bigint, line string"
    )
