"""Small numbered records in a shared folder: the newest one tells how things stand.

A record is written under another name and then renamed, so readers see a whole record or the
one before it. Each folder of records has one writer at a time.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path as it wants it."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def last_record(spark: SparkSession, folder: str) -> tuple[int, dict | None]:
    """Number and content of the newest record, or 0 and None."""
    fs, where = file_system(spark, folder)
    if not fs.exists(where):
        return 0, None
    numbers = [int(s.getPath().getName()) for s in fs.listStatus(where) if s.getPath().getName().isdigit()]
    if not numbers:
        return 0, None
    stream = fs.open(file_system(spark, f"{folder}/{max(numbers):010d}")[1])
    try:
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return max(numbers), json.loads(text)


def add_record(spark: SparkSession, folder: str, number: int, content: dict) -> None:
    """Write record ``number``, which must not exist yet."""
    fs, draft = file_system(spark, f"{folder}/.{uuid.uuid4().hex}")
    final = file_system(spark, f"{folder}/{number:010d}")[1]
    if fs.exists(final):
        raise RuntimeError(f"{folder} was changed by another writer")
    stream = fs.create(draft)
    try:
        stream.write(json.dumps(content).encode("utf-8"))
    finally:
        stream.close()
    if not fs.rename(draft, final):
        raise RuntimeError(f"cannot write {final.toString()}")


def file_versions(spark: SparkSession, pattern: str) -> dict[str, list[int]]:
    """Length and time of change of every file that a path or glob names, files in folders included."""
    fs, where = file_system(spark, pattern)
    found: dict[str, list[int]] = {}
    waiting = list(fs.globStatus(where) or [])
    while waiting:
        status = waiting.pop()
        if status.isDirectory():
            waiting += list(fs.listStatus(status.getPath()))
        else:
            found[status.getPath().toString()] = [status.getLen(), status.getModificationTime()]
    return found
