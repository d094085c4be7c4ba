"""Keyed change tables: the three-day driver merge and reads of its history."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from paddock.operators.history import HistoryError, KeyedChanges
from paddock.operators.merge import DuplicateKeyError
from paddock.plans.driver_history import daily_extract, merge_day, run_merge_days

DAYS = (date(2021, 3, 21), date(2021, 3, 22), date(2021, 3, 23))


@pytest.fixture(scope="module")
def lines(spark):
    # Twenty made-up drivers, as the feed's nested-name layout.
    return spark.createDataFrame(
        [(i, date(1980, 1, i % 28 + 1), (f"first{i}", f"last{i}")) for i in range(1, 21)],
        "driverId long, dob date, name struct<forename:string, surname:string>")


@pytest.fixture()
def merged(spark, scratch, lines):
    return run_merge_days(spark, f"{scratch}/drivers", lines, DAYS)


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_three_day_merge(merged):
    cur = {r.driverId: r for r in merged.as_of(3).collect()}
    assert len(cur) == 20
    assert all(r.forename == r.forename.upper() for r in cur.values())
    assert sorted(i for i, r in cur.items() if r.updatedDate is not None) == list(range(1, 11))
    assert cur[1].createdDate == DAYS[0] and cur[1].updatedDate == DAYS[2]
    assert cur[16].createdDate == DAYS[2]


def test_history_counts_changed_keys(merged):
    merged.delete(4, F.col("driverId") > 18)
    rows = sorted(merged.history().collect())
    assert [tuple(r)[:5] for r in rows] == [
        (0, "CREATE", 0, 0, 0), (1, "MERGE", 10, 0, 0), (2, "MERGE", 5, 5, 0),
        (3, "MERGE", 5, 5, 0), (4, "DELETE", 0, 0, 2)]
    times = [r.changed_at for r in rows]
    assert times == sorted(set(times))


def test_as_of_version_and_time(merged):
    v2 = merged.as_of(2)
    assert v2.count() == 15
    assert v2.where("driverId = 1").first().forename == "first1"
    written = merged.history().where("version = 2").first().changed_at
    assert _rows(merged.as_of_time(written)) == _rows(v2)
    with pytest.raises(HistoryError):
        merged.as_of(9)
    with pytest.raises(HistoryError):
        merged.as_of_time(written - timedelta(days=1))


def test_repeating_a_version_replaces_it(merged, lines):
    before = _rows(merged.as_of(3))
    merge_day(merged, 3, daily_extract(lines, ((1, 5), (16, 20)), True), DAYS[2])
    assert _rows(merged.as_of(3)) == before


def test_restore_brings_back_only_missing_rows(merged):
    before = _rows(merged.as_of(3))
    merged.delete(4, F.col("driverId") == 1)
    assert merged.as_of(4).count() == 19
    merged.restore_missing(5, earlier=2)
    restored = {r.driverId: r for r in merged.as_of(5).collect()}
    assert restored[1].forename == "first1" and restored[2].forename == "FIRST2"
    merged.delete(6, F.col("driverId") == 1)
    merged.restore_missing(7, earlier=3)
    assert _rows(merged.as_of(7)) == before


def test_expired_states_are_gone_and_later_ones_stay(spark, merged):
    merged.delete(4, F.col("driverId") == 20)
    kept = {v: _rows(merged.as_of(v)) for v in (3, 4)}
    cutoff = merged.history().where("version = 3").first().changed_at
    for _ in range(2):  # repeating it changes nothing
        merged.expire(cutoff)
        assert {v: _rows(merged.as_of(v)) for v in (3, 4)} == kept
        assert sorted(r.version for r in merged.history().collect()) == [3, 4]
    for version in (0, 1, 2):
        with pytest.raises(HistoryError):
            merged.as_of(version)
    with pytest.raises(HistoryError):
        merged.as_of_time(cutoff - timedelta(microseconds=1))
    # The older values are no longer stored anywhere.
    assert spark.read.parquet(merged.path).where("forename = 'first1'").count() == 0
    merged.expire(datetime.now())
    assert _rows(merged.as_of(4)) == kept[4]


def test_keys_must_be_present_and_unique(spark, scratch):
    for ids in ([1, 1], [1, None]):
        rows = spark.createDataFrame([(i,) for i in ids], "id long")
        with pytest.raises(DuplicateKeyError):
            KeyedChanges(spark, f"{scratch}/t", rows.schema, ["id"]).start(rows)
