"""Upserts survive a stop at any moment and leave no files behind.  All rows are made up for the tests."""

from __future__ import annotations

import os
import shutil

import pytest

from roadflow.session import discard, shared_dir
from roadflow.sinks import tables

SCHEMA = "day string, key string, n int"


def upsert(spark, path, rows, **options):
    tables.upsert_partitions(spark.createDataFrame(rows, SCHEMA), path, ["key"], "day", **options)


def content(spark, path):
    return sorted((r.day, r.key, r.n) for r in spark.read.parquet(path).collect())


def test_a_stop_between_removing_and_replacing_loses_nothing(spark, tmp_path, monkeypatch):
    path = f"{tmp_path}/table"
    upsert(spark, path, [("d1", "a", 1), ("d1", "b", 1), ("d2", "c", 1)])

    def stopped(_spark, _pending, table, _column):
        shutil.rmtree(f"{table}/day=d1")  # what an overwrite does first
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(tables, "_replace_partitions", stopped)
        with pytest.raises(RuntimeError):
            upsert(spark, path, [("d1", "b", 2)])
    upsert(spark, path, [("d1", "b", 2)])
    assert content(spark, path) == [("d1", "a", 1), ("d1", "b", 2), ("d2", "c", 1)]
    upsert(spark, path, [("d1", "b", 3)])  # the finished upsert is not applied again
    assert content(spark, path) == [("d1", "a", 1), ("d1", "b", 3), ("d2", "c", 1)]


def test_a_partition_that_loses_its_last_row_is_empty(spark, tmp_path):
    path = f"{tmp_path}/table"
    upsert(spark, path, [("d1", "a", 1), ("d2", "b", 1)])
    upsert(spark, path, [("d1", "a", 0)], keep="n > 0")
    assert content(spark, path) == [("d2", "b", 1)]
    upsert(spark, path, [("d1", "a", 2)], keep="n > 0")
    assert content(spark, path) == [("d1", "a", 2), ("d2", "b", 1)]


def test_files_do_not_grow_with_the_number_of_upserts(spark, tmp_path):
    def count():
        return sum(len(files) for top in (shared_dir(spark), str(tmp_path)) for _, _, files in os.walk(top))

    counts = []
    for n in range(4):
        upsert(spark, f"{tmp_path}/table", [("d1", "a", n)])
        counts.append(count())
    assert len(set(counts)) == 1
    with pytest.raises(ValueError, match="not made by this run"):
        discard(spark, str(tmp_path))
