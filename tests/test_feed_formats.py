"""Feed files read back to the lines they were written from, and faulty files are found out."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from frames import spark_rows
from paddock import jobs
from paddock.lakehouse import PROCESSED, Lakehouse
from paddock.plans.explore import value_profile
from paddock.plans.feed_check import feed_issues, tallies
from paddock.schemas import DATASETS, SOURCE_SCHEMAS
from paddock.sinks.feeds import write_feed
from paddock.sources.deliveries import FeedFolders, LineTables, register_raw_tables

DATE = "2021-03-28"
TEXTS = ["\\N", "", None, " a ", 'say "hi"', '"', '""', "a,b", "x\ny", "x\r\ny", "\r", "\\", '\\"',
         "#5", "'", "é\t", "null", " ", "  "]


def _odd_lines(spark, dataset):
    """Lines whose texts are hard to keep in a file; made up for the test."""
    schema = SOURCE_SCHEMAS[dataset]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "i int, t string")
    columns = []
    for k, f in enumerate(schema.fields):
        kind = f.dataType.simpleString()
        if kind == "string":
            columns.append(F.col("t") if k % 2 else F.reverse("t"))
        elif kind.startswith("struct"):
            columns.append(F.struct(F.col("t").alias("forename"), F.reverse("t").alias("surname")))
        elif kind == "date":
            columns.append(F.date_add(F.lit("1950-01-01"), F.col("i")))
        else:
            columns.append(F.when(F.col("i") != 3, F.col("i") + 0.5 * (kind in ("float", "double")))
                           .cast(kind))
    return rows.select(*[c.cast(f.dataType).alias(f.name)
                         for c, f in zip(columns, schema.fields, strict=True)])


@pytest.mark.parametrize("dataset", DATASETS)
def test_odd_texts_survive(spark, scratch, dataset):
    feed, lines = FeedFolders(spark, scratch), _odd_lines(spark, dataset)
    write_feed(lines, feed, dataset, DATE, rows_per_document=7)
    assert feed.deliveries() == [DATE]
    back = feed.read(dataset, DATE).drop("file_date")
    assert back.schema.simpleString() == lines.schema.simpleString()
    assert sorted(map(repr, back.collect())) == sorted(map(repr, lines.collect()))


@pytest.mark.parametrize("dataset", ["circuits", "results", "lap_times", "qualifying"])
def test_compressed_files_hold_the_same_lines(spark, scratch, dataset):
    feed, lines = FeedFolders(spark, scratch), _odd_lines(spark, dataset)
    write_feed(lines, feed, dataset, DATE, rows_per_document=7, compression="gzip")
    written = list(Path(feed.path(dataset, DATE)).glob("part-*"))
    assert written and all(p.suffix == ".gz" for p in written)
    back = feed.read(dataset, DATE).drop("file_date")
    assert sorted(map(repr, back.collect())) == sorted(map(repr, lines.collect()))


@pytest.fixture(scope="module")
def feed(spark, raw, tmp_path_factory):
    feed, source = FeedFolders(spark, str(tmp_path_factory.mktemp("feed"))), LineTables(spark, raw)
    for date in source.deliveries():
        for dataset in DATASETS:
            write_feed(source.read(dataset, date).drop("file_date"), feed, dataset, date,
                       null_fields=True)
    return feed


def test_files_load_as_line_tables_do(spark, raw, feed, scratch):
    lake = Lakehouse(spark, scratch, catalog=False)
    found = jobs.load_feed_files(spark, feed.root, lake=lake)
    stored = jobs.loaded_lakehouse(spark, raw)
    expected = [r for d in DATASETS
                for r in spark_rows(value_profile(stored.read(PROCESSED, d), d, ("ingestion_date",)))]
    assert spark_rows(found) == sorted(expected, key=lambda r: tuple((x is None, str(x)) for x in r))
    results, other = lake.read(PROCESSED, "results"), stored.read(PROCESSED, "results")
    assert spark_rows(results.drop("ingestion_date")) == spark_rows(other.drop("ingestion_date"))


def test_raw_tables_over_files(spark, raw, feed):
    counts = register_raw_tables(spark, feed, DATE, "raw_files")
    lines = LineTables(spark, raw)
    assert {r.dataset: r.row_count for r in counts.collect()} == {
        d: lines.read(d, DATE).count() for d in DATASETS}


def test_value_profile(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "A"), (None, "a "), (2, None)], "n int, t string")
    assert sorted(map(tuple, value_profile(rows, "x").collect())) == [
        ("x", "n", 4, 3, 2), ("x", "t", 4, 3, 3)]


def test_faulty_files_are_found(spark, raw, feed, scratch):
    assert feed_issues(feed, [DATE]).count() == 0
    bad, lines = FeedFolders(spark, scratch), LineTables(spark, raw)

    def write(dataset, rows):
        write_feed(rows, bad, dataset, DATE, null_fields=True)

    races, stops = lines.read("races", DATE).drop("file_date"), lines.read("pit_stops", DATE)
    laps = lines.read("lap_times", DATE).drop("file_date").limit(20)
    write("races", races.select("raceId", F.col("round").alias("YEAR"), F.col("year").alias("round"),
                                F.lit("x").alias("circuitId"), "name", "date", "url"))
    write("pit_stops", stops.drop("file_date", "duration").withColumn("Stop", F.lit("2"))
          .withColumn("weather", F.lit(None).cast("string")))
    write("lap_times", laps.withColumn("position", F.lit("1st")).withColumn("more", F.lit(1)))
    write("drivers", lines.read("drivers", DATE).drop("file_date").withColumn("dob", F.lit("1.2.1990")))
    found = {tuple(r)[1:] for r in feed_issues(
        bad, [DATE], ["races", "pit_stops", "lap_times", "drivers"]).collect()}
    n, m, d = races.count(), stops.count(), lines.read("drivers", DATE).count()
    assert found == {
        ("races", "time", "missing", n), ("races", "circuitId", "unreadable", n),
        ("pit_stops", "duration", "missing", m), ("pit_stops", "weather", "extra", m),
        ("pit_stops", "stop", "unreadable", m), ("lap_times", "position", "unreadable", 20),
        ("lap_times", "_c6", "extra", 20), ("drivers", "dob", "unreadable", d)}


def test_lines_are_counted_before_their_columns_become_rows(spark):
    lines = spark.createDataFrame([(["a", "b"], []), (["a", "b"], ["b"]), (["a"], []), (["a"], [])],
                                  "present array<string>, unreadable array<string>")
    found = tallies(lines)
    assert {tuple(r) for r in found.collect()} == {
        ("line", "", 4), ("present", "a", 4), ("present", "b", 2), ("unreadable", "b", 1)}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate") == 2 and plan.index("Generate") < plan.rindex("Aggregate")
