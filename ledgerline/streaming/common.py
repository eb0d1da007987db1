"""Reading tables as streams and running a stream to the end of its input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from ledgerline import schemas
from ledgerline.session import ensure_checkpoint_dir, job_folder
from ledgerline.sources.records import add_record, file_versions, last_record
from ledgerline.sources.tables import conform


def read_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet folder (or file glob) read as a stream, new files as they appear.

    The schema is declared, as streaming file sources require; integer and
    timestamp columns are conformed to it by name.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return conform(reader.parquet(path), schema)


def table_stream_path(data_dir: str, name: str) -> str:
    """Glob that a file stream accepts for a table stored as one Parquet file or folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet*"


def table_schema(name: str) -> T.StructType:
    return schemas.TABLES[name]


def run_to_end(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, then stop; progress is kept in ``checkpoint``."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def job_paths(spark: SparkSession, job: str, source: str) -> tuple[str, str]:
    """``(folder for tables, checkpoint folder)`` of a streaming job over ``source``.

    A stream reads every file once and never looks at it again. So the job keeps a record of the files there were, and starts
    afresh in new folders if one of them has been replaced or removed since.
    """
    ensure_checkpoint_dir(spark)
    root = job_folder(spark, job, source)
    files = file_versions(spark, source)
    number, before = last_record(spark, f"{root}/sources")
    unchanged = before is not None and all(files.get(path) == version for path, version in before["files"].items())
    start = before["start"] if unchanged else number + 1
    if not unchanged or files != before["files"]:
        add_record(spark, f"{root}/sources", number + 1, {"start": start, "files": files})
    root = f"{root}/start-{start}"
    return root + "/tables", root + "/checkpoint"

