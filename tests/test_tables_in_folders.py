"""Tables that are replaced or merged, also when a write stops half-way, and streams over replaced files."""

import glob
import shutil

import pytest
from pyspark.sql import functions as F

from compare import diff
from ledgerline.sources import merge
from ledgerline.sources.merge import read_table, replace_all, rows_for_keys, upsert


def _rows(spark, *rows):
    return spark.createDataFrame(rows, "k string, at int, v string")


def _all(table):
    return sorted((tuple(r) for r in table.collect()), key=str)


def test_a_write_that_fails_leaves_the_old_table(spark, tmp_path):
    path = str(tmp_path / "t")
    assert read_table(spark, path) is None
    replace_all(_rows(spark, ("a", 1, "x")), path)
    broken = _rows(spark, ("b", 1, "y")).withColumn("v", F.raise_error(F.lit("stopped")).cast("string"))
    for write in (lambda: replace_all(broken, path), lambda: upsert(broken, path, ["k"])):
        with pytest.raises(Exception, match="stopped"):
            write()
        assert _all(read_table(spark, path)) == [("a", 1, "x")]
    replace_all(read_table(spark, path).withColumn("v", F.lit("z")), path)  # a table can be replaced from itself
    assert _all(read_table(spark, path)) == [("a", 1, "z")]
    replace_all(_rows(spark), path)
    assert _all(read_table(spark, path)) == []


def test_merging_writes_changed_rows_only_and_folds_them(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(merge, "FOLDERS", 3)
    path = str(tmp_path / "t")
    upsert(_rows(spark, ("a", 1, "x"), ("b", 5, "x"), (None, 1, "x")), path, ["k"], order=["at"])
    upsert(_rows(spark, ("a", 2, "y"), ("b", 4, "late")), path, ["k"], order=["at"])
    assert _all(read_table(spark, path)) == [("a", 2, "y"), ("b", 5, "x"), (None, 1, "x")]
    assert len(merge.last_record(spark, f"{path}/versions")[1]["folders"]) == 2
    assert _all(rows_for_keys(spark, path, _rows(spark, ("b", 0, "")))) == [("b", 5, "x")]
    for at in (6, 7, 8):
        upsert(_rows(spark, ("b", at, "z")), path, ["k"], order=["at"])
        assert _all(read_table(spark, path)) == [("a", 2, "y"), ("b", at, "z"), (None, 1, "x")]
    folders = merge.last_record(spark, f"{path}/versions")[1]["folders"]
    assert len(folders) <= 3
    assert len(glob.glob(f"{path}/rows/*")) <= 5  # folders no longer needed are removed


def test_removed_keys(spark, tmp_path):
    path = str(tmp_path / "t")
    upsert(_rows(spark, ("a", 1, "x"), ("b", 1, "x")), path, ["k"])
    upsert(_rows(spark, ("a", 2, "y")), path, ["k"], gone=_rows(spark, ("a", 0, ""), ("b", 0, ""), ("c", 0, "")))
    assert _all(read_table(spark, path)) == [("a", 2, "y")]
    upsert(_rows(spark, ("b", 3, "z")), path, ["k"])
    assert _all(read_table(spark, path)) == [("a", 2, "y"), ("b", 3, "z")]
