"""Stored tables: row changes, empty inputs, and recovery from runs that stopped."""

import os

import pytest
from pyspark.sql import functions as F

from paddock.sinks import tables

ROWS = "k int, p bigint, v string"


@pytest.fixture()
def place(scratch):
    return f"{scratch}/t", f"{scratch}/_staging"


def _rows(spark, path):
    return sorted(((r.k, r.p, r.v) for r in tables.read(spark, path).collect()), key=str)


def _upsert(spark, place, rows):
    return tables.upsert_table(spark, spark.createDataFrame(rows, ROWS), place[0], ["k"], "p",
                               place[1])


def test_upsert_rewrites_only_touched_partitions(spark, place):
    _upsert(spark, place, [(1, 0, "a"), (2, 1, "b")])
    untouched = sorted(os.listdir(f"{place[0]}/p=1"))
    assert _upsert(spark, place, [(1, 0, "A"), (3, 0, "c")]) == [0]
    assert _rows(spark, place[0]) == [(1, 0, "A"), (2, 1, "b"), (3, 0, "c")]
    assert sorted(os.listdir(f"{place[0]}/p=1")) == untouched
    assert tables.read(spark, place[0]).schema["p"].dataType.simpleString() == "bigint"


def test_first_and_later_deliveries_may_be_empty(spark, place):
    _upsert(spark, place, [])
    assert _rows(spark, place[0]) == []
    _upsert(spark, place, [(1, None, "a")])
    _upsert(spark, place, [])
    assert _rows(spark, place[0]) == [(1, None, "a")]


def test_an_interrupted_first_load_counts_as_missing(spark, place):
    os.makedirs(f"{place[0]}/_temporary/0")
    assert not tables.exists(spark, place[0])
    _upsert(spark, place, [(1, 0, "a")])
    assert _rows(spark, place[0]) == [(1, 0, "a")]


def test_a_stop_while_partitions_are_replaced_loses_nothing(spark, place, monkeypatch):
    _upsert(spark, place, [(1, 0, "a"), (2, 1, "b"), (3, 2, "c")])
    replace = tables._replace

    def stop(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(tables, "_replace", stop)
    with pytest.raises(KeyboardInterrupt):
        _upsert(spark, place, [(1, 0, "A"), (4, 1, "d")])
    # As if the old files of one partition were gone and the new ones not yet there.
    spark.createDataFrame([], "k int, v string").write.mode("overwrite").parquet(f"{place[0]}/p=0")
    monkeypatch.setattr(tables, "_replace", replace)
    assert _rows(spark, place[0]) == [(1, 0, "A"), (2, 1, "b"), (3, 2, "c"), (4, 1, "d")]


def test_deletes_leave_untouched_partitions_alone(spark, place):
    _upsert(spark, place, [(1, 0, "a"), (2, 0, "b"), (20, 1, "c"), (3, 1, "d"), (21, 2, "e"),
                           (4, None, "f")])
    untouched = sorted(os.listdir(f"{place[0]}/p=2"))
    assert tables.delete_from_table(spark, place[0], F.col("k") <= 10, place[1]) == 4
    assert _rows(spark, place[0]) == [(20, 1, "c"), (21, 2, "e")]
    assert sorted(os.listdir(f"{place[0]}/p=2")) == untouched
    assert tables.delete_from_table(spark, place[0], F.col("k") > 100, place[1]) == 0
    assert tables.delete_from_table(spark, place[0], F.lit(True), place[1]) == 2
    assert _rows(spark, place[0]) == []


def test_updates_with_and_without_a_match(spark, place):
    _upsert(spark, place, [(1, 0, "a"), (12, 0, "b"), (13, None, "c")])
    tables.update_table(spark, place[0], F.col("k") > 12, {"v": F.lit("x")}, place[1])
    tables.update_table(spark, place[0], F.col("k") > 99, {"v": F.lit("y")}, place[1])
    assert _rows(spark, place[0]) == [(1, 0, "a"), (12, 0, "b"), (13, None, "x")]


def test_a_partition_gets_few_files(spark, place):
    many = spark.range(4000).repartition(16).select(
        F.col("id").cast("int").alias("k"), (F.col("id") % 8).alias("p"), F.lit("v").alias("v"))
    tables.overwrite(many, place[0], "p")
    assert all(len([f for f in os.listdir(f"{place[0]}/p={p}") if f.endswith(".parquet")]) == 1
               for p in range(8))


def test_few_tasks_list_many_partitions(spark, place):
    tables.overwrite(spark.range(100).select(F.col("id").alias("k"), F.col("id").alias("p")), place[0], "p")
    spark.sparkContext.setJobGroup("listing", "")
    assert len(tables.read(spark, place[0]).columns) == 2
    spark.sparkContext.setJobGroup("", "")
    status = spark.sparkContext.statusTracker()
    stages = [s for job in status.getJobIdsForGroup("listing") for s in status.getJobInfo(job).stageIds]
    assert stages and max(status.getStageInfo(s).numTasks for s in stages) <= 64


def test_stored_files_are_compressed_well(spark, place):
    _upsert(spark, place, [(1, 1, "a")])
    _upsert(spark, place, [(1, 1, "b"), (2, 2, "c")])
    names = [f for _, _, found in os.walk(place[0]) for f in found if f.startswith("part-")]
    assert names and all(f.endswith(".zstd.parquet") for f in names)
