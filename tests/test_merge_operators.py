"""Keyed merges, updates and deletes on small tables built here."""

import pytest
from pyspark.sql import functions as F

from paddock.operators import merge as M


def rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=str)


def test_upsert_replaces_matches_and_keeps_null_keys(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], "k int, v string")
    source = spark.createDataFrame([(2, "B"), (3, "C"), (None, "m")], "k int, v string")
    out = M.upsert(target, source, ["k"])
    assert rows(out, "k", "v") == sorted([(1, "a"), (2, "B"), (3, "C"), (None, "n"),
                                          (None, "m")], key=str)


def test_duplicate_source_key_is_rejected(spark):
    source = spark.createDataFrame([(1, "a"), (1, "b"), (None, "x"), (None, "y")],
                                   "k int, v string")
    with pytest.raises(M.DuplicateKeyError):
        M.check_unique_keys(source, ["k"])
    M.check_unique_keys(source.where("k is null"), ["k"])


def test_merge_columns_updates_listed_columns_only(spark):
    target = spark.createDataFrame([(1, "a", 10, None)], "k int, v string, c int, u int")
    source = spark.createDataFrame([(1, "A", 99), (2, "B", 98)], "k int, v string, c int")
    out = M.merge_columns(target, source, ["k"],
                          update={"v": F.col("src.v"), "u": F.lit(7)},
                          insert={"k": F.col("src.k"), "v": F.col("src.v"),
                                  "c": F.col("src.c")})
    assert rows(out, "k", "v", "c", "u") == sorted([(1, "A", 10, 7), (2, "B", 98, None)], key=str)


def test_insert_missing_leaves_matches(spark):
    target = spark.createDataFrame([(1, "a")], "k int, v string")
    source = spark.createDataFrame([(1, "X"), (2, "b")], "k int, v string")
    assert rows(M.insert_missing(target, source, ["k"]), "k", "v") == sorted([(1, "a"), (2, "b")], key=str)


def test_update_sees_old_values_and_null_predicate_keeps_row(spark):
    df = spark.createDataFrame([(1, 5.0), (11, 0.0), (None, 3.0)], "position int, points double")
    out = M.update_where(df, F.col("position") <= 10,
                         {"points": F.lit(11) - F.col("position"), "position": F.lit(0)})
    assert rows(out, "position", "points") == sorted([(0, 10.0), (11, 0.0), (None, 3.0)],
                                                     key=str)


def test_delete_keeps_rows_where_predicate_is_null(spark):
    df = spark.createDataFrame([(1,), (11,), (None,)], "position int")
    out = M.delete_where(df, F.col("position") <= 10)
    assert rows(out, "position") == sorted([(11,), (None,)], key=str)


def test_keep_first_groups_nulls_and_prefers_real_ids(spark):
    df = spark.createDataFrame([(None, None, None), (5, 1, 1), (3, 1, 1), (None, 1, 1)],
                               "rid int, race int, drv int")
    out = M.keep_first(df, ["race", "drv"], [F.col("rid").asc_nulls_last()])
    assert rows(out, "rid", "race", "drv") == sorted([(3, 1, 1), (None, None, None)], key=str)


def test_upsert_within_partitions(spark):
    target = spark.createDataFrame(
        [(0, 1, "a"), (0, 1, "b"), (0, 2, "c"), (1, 9, "d"), (-1, None, "e")], "p int, k int, v string")
    source = spark.createDataFrame([(0, 1, "A"), (1, 8, "D"), (-1, None, "E"), (-1, None, "F")],
                                   "p int, k int, v string")

    def values(**options):
        return sorted(r.v for r in M.upsert_within(target, source, ["k"], "p", **options).collect())

    assert values() == sorted(r.v for r in M.upsert(target, source, ["k"]).collect())
    assert values() == ["A", "D", "E", "F", "c", "d", "e"]
    assert values(match_nulls=True) == ["A", "D", "E", "F", "c", "d"]
