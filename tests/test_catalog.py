"""What SQL users find in the catalog: views, external tables, and how reports are ordered."""

import statistics
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from frames import spark_rows
from paddock import jobs
from paddock.functions.racing import truncate_to_int
from paddock.plans.explore import column_profile
from paddock.plans.ingest import Batch, processed_rows
from paddock.sinks import tables
from paddock.sources.deliveries import LineTables


def test_three_views_of_one_season(spark, raw):
    results = jobs.race_results(spark, raw)
    year = results.agg(F.max("race_year")).first()[0]
    expected = spark_rows(results.where(F.col("race_year") == year))
    stored = jobs.season_results_views(spark, raw, year)
    assert expected and spark_rows(stored) == expected
    assert spark_rows(spark.table("season_race_results")) == expected
    other = spark.newSession()
    assert spark_rows(other.table("global_temp.season_race_results")) == expected
    assert not other.catalog.tableExists("season_race_results")


def test_files_outlive_an_external_table(spark, raw, scratch):
    got = jobs.external_race_results(spark, raw, f"{scratch}/results")
    assert spark_rows(got) == spark_rows(jobs.race_results(spark, raw))
    spark.sql("DROP TABLE race_results_external")
    assert spark.read.parquet(f"{scratch}/results").count() == jobs.race_results(spark, raw).count()


def test_a_declared_table_takes_only_missing_rows(spark, scratch):
    table = "known_ids"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.catalog.createTable(table, path=f"{scratch}/t", source="parquet",
                              schema=spark.createDataFrame([], "id long, name string").schema)
    for rows in ([("a", 1), ("b", 2)], [("x", 2), ("c", 3)], [("x", 2), ("c", 3)]):
        # The columns come in another order than the table's.
        tables.insert_missing_rows(table, spark.createDataFrame(rows, "name string, id long"), ["id"])
    assert sorted(map(tuple, spark.table(table).collect())) == [(1, "a"), (2, "b"), (3, "c")]
    spark.sql(f"DROP TABLE {table}")


@pytest.mark.parametrize("job, column, falling", [
    (jobs.dominant_drivers, "avg_points", True), (jobs.dominant_teams, "avg_points", True),
    (jobs.driver_ranking, "driver_rank", False), (jobs.team_ranking, "rank_team", False)])
def test_rankings_come_in_order(spark, raw, job, column, falling):
    kwargs = {"min_races": 1} if job in (jobs.dominant_drivers, jobs.dominant_teams) else {}
    values = [r[column] for r in job(spark, raw, **kwargs).collect()]
    assert values == sorted(values, reverse=falling)


def test_column_profile(spark):
    values = [3, None, 5, 10]
    got = column_profile(spark.createDataFrame([(v, None) for v in values], "a int, b double"),
                         ("a", "b")).collect()
    known = [v for v in values if v is not None]
    a, b = got
    assert (a.column, a.non_null, a.mean, a.min, a.max) == ("a", 3, 6.0, 3.0, 10.0)
    assert a.stddev == pytest.approx(statistics.stdev(known))
    assert tuple(b) == ("b", 0, None, None, None, None)


def test_points_are_cut_toward_zero(spark):
    rows = spark.createDataFrame([(12.5,), (-12.5,), (None,), (0.0,)], "points float")
    assert [r[0] for r in rows.select(truncate_to_int(F.col("points"))).collect()] == [12, -12, None, 0]


def test_rows_carry_the_time_of_their_load(spark, raw):
    at = datetime(2021, 5, 1, 12, 30)
    lines = LineTables(spark, raw).read("drivers", "2021-03-21")
    rows = processed_rows(lines, "drivers", Batch("2021-03-21", now=at))
    assert [r[0] for r in rows.select("ingestion_date").distinct().collect()] == [at]
