"""Tables that are replaced or merged by key, and can be read at any moment.

The rows lie in folders that are written once. A numbered record names the folders that make up the
table now, and their schema. Every change writes a new folder first and then a new record, so a write that
stops at any point leaves the table as it was.

Merging rows by key adds a folder with the changed rows alone; readers pick the newest row of each key.
After ``FOLDERS`` changes the rows are folded into one folder. Folders that this application wrote and no longer
needs are removed; the version before the current one stays, as readers may still be at it.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.sources.records import add_record, file_system, last_record

CHANGE, GONE = "_change", "_gone"
FOLDERS = 16

# Folders written by this application, by table.
_WRITTEN: dict[str, set[str]] = {}


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """A plain Parquet folder, or None when there is none."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _write(rows: DataFrame, path: str, partition_by: Sequence[str]) -> str:
    name = f"{path}/rows/{uuid.uuid4().hex}"
    _WRITTEN.setdefault(path, set()).add(name)
    rows.write.partitionBy(*partition_by).parquet(name)
    return name


def _commit(spark: SparkSession, path: str, number: int, before: dict | None, record: dict) -> None:
    add_record(spark, f"{path}/versions", number + 1, record)
    kept = {*record["folders"], *(before or {"folders": []})["folders"]}
    for folder in _WRITTEN[path] - kept:
        fs, where = file_system(spark, folder)
        fs.delete(where, True)
    _WRITTEN[path] &= kept


def _rows(spark: SparkSession, record: dict, keys: DataFrame | None = None) -> DataFrame:
    """The newest row of each key, with the columns that tell when it changed; only for ``keys`` if given."""
    schema = T.StructType.fromJson(record["schema"])
    parts = [spark.read.schema(schema).parquet(folder) for folder in record["folders"]]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    if keys is not None:
        rows = rows.join(keys.select(*record["key"]).distinct(), record["key"], "left_semi").select(*schema.names)
    if len(parts) > 1:
        order = [F.col(c).desc_nulls_last() for c in [*record["order"], CHANGE]]
        place = F.row_number().over(Window.partitionBy(*record["key"]).orderBy(*order))
        rows = rows.withColumn("_place", place).where("_place = 1").drop("_place")
    return rows


def read_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The table as it stands now, or None when it was never written."""
    record = last_record(spark, f"{path}/versions")[1]
    if record is None:
        return None
    rows = _rows(spark, record)
    return rows.where(f"not {GONE}").drop(CHANGE, GONE) if record["key"] else rows


def rows_for_keys(spark: SparkSession, path: str, keys: DataFrame) -> DataFrame | None:
    """The rows of a merged table for the given keys."""
    record = last_record(spark, f"{path}/versions")[1]
    return None if record is None else _rows(spark, record, keys).where(f"not {GONE}").drop(CHANGE, GONE)


def replace_all(rows: DataFrame, path: str) -> None:
    """Replace a whole table with ``rows``, which may be read from the table itself."""
    spark = rows.sparkSession
    number, before = last_record(spark, f"{path}/versions")
    folder = _write(rows, path, [])
    _commit(spark, path, number, before, {"folders": [folder], "schema": rows.schema.jsonValue(), "key": [], "order": []})


def upsert(updates: DataFrame, path: str, key: Sequence[str], order: Sequence[str] = (),
           gone: DataFrame | None = None, partition_by: Sequence[str] = ()) -> None:
    """Merge ``updates``, one row per key, into the table at ``path``.

    A new row replaces the stored one; with ``order`` the row with the greatest values of these columns wins, old or new, so a
    late copy of an older version never does. Keys in ``gone`` that ``updates`` lacks are removed (without ``order`` only). The same call again gives
    the same table, which is what a replayed micro-batch needs.
    """
    spark = updates.sparkSession
    number, before = last_record(spark, f"{path}/versions")
    rows = updates.withColumns({CHANGE: F.lit(number).cast("long"), GONE: F.lit(False)})
    if gone is not None:
        missing = gone.select(*key).distinct().join(updates.select(*key), list(key), "left_anti")
        rows = rows.unionByName(missing.withColumns({CHANGE: F.lit(number).cast("long"), GONE: F.lit(True)}), allowMissingColumns=True)
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in rows.schema]).jsonValue()
    record = {"folders": [*(before["folders"] if before else []), _write(rows, path, partition_by)], "schema": schema, "key": list(key), "order": list(order)}
    _commit(spark, path, number, before, record)
    if len(record["folders"]) > FOLDERS:
        folded = _write(_rows(spark, record).where(f"not {GONE}"), path, partition_by)
        _commit(spark, path, number + 1, record, {**record, "folders": [folded]})
