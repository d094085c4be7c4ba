"""Presentation tables derived from the processed layer.

* ``race_results``: each delivery's results joined to their race, circuit,
  driver and team, upserted on (race_id, driver_name).
* ``driver_standings`` / ``constructor_standings``: season totals, wins and
  rank, recomputed only for the seasons a delivery touched.
* ``calculated_race_results``: era-neutral scores (11 - position for top-ten
  finishes), built whole.
* ``calculated_race_results_merge``: the same scores merged per delivery,
  keeping creation and update times.

The table-building functions are pure DataFrame functions; the ``refresh_*``
functions persist them incrementally.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.racing import position_points, truncate_to_int
from paddock.lakehouse import PRESENTATION, PROCESSED, RACE_BUCKET, Lakehouse
from paddock.plans.ingest import Batch, race_bucket
from paddock.session import at_once
from paddock.sinks import files, tables

RACE_RESULTS_COLUMNS = (
    "race_id", "race_year", "race_name", "race_date", "circuit_location", "driver_name",
    "driver_number", "driver_nationality", "team", "grid", "fastest_lap", "race_time", "points",
    "position", "file_date")


# -- race results ---------------------------------------------------------
def race_results(results: DataFrame, races: DataFrame, circuits: DataFrame,
                 drivers: DataFrame, constructors: DataFrame) -> DataFrame:
    """Results joined to their race, circuit, driver and team; orphans drop out.

    The join starts from the fact table; adaptive execution broadcasts the
    dimensions at run time when their measured size allows it.
    """
    r = results.alias("res")
    ra = races.alias("ra")
    c = circuits.alias("c")
    d = drivers.alias("d")
    k = constructors.alias("k")
    return (r.join(ra, F.col("res.race_id") == F.col("ra.race_id"))
            .join(c, F.col("ra.circuit_id") == F.col("c.circuit_id"))
            .join(d, F.col("res.driver_id") == F.col("d.driver_id"))
            .join(k, F.col("res.constructor_id") == F.col("k.constructor_id"))
            .select(F.col("res.race_id").alias("race_id"), F.col("ra.race_year").alias("race_year"),
                    F.col("ra.name").alias("race_name"),
                    F.col("ra.race_timestamp").alias("race_date"),
                    F.col("c.location").alias("circuit_location"),
                    F.col("d.name").alias("driver_name"),
                    F.col("d.number").alias("driver_number"),
                    F.col("d.nationality").alias("driver_nationality"),
                    F.col("k.name").alias("team"), F.col("res.grid").alias("grid"),
                    F.col("res.fastest_lap").alias("fastest_lap"),
                    F.col("res.time").alias("race_time"), F.col("res.points").alias("points"),
                    F.col("res.position").alias("position"),
                    F.col("res.file_date").alias("file_date")))


def delivered_results(lake: Lakehouse, batch: Batch, buckets: Sequence | None) -> DataFrame:
    """One delivery's processed results, one row per race and driver.

    ``buckets`` are the partitions that the delivery touched, if known.  A
    repeated load adds rows without a result id once more, so they are
    reduced to one here.
    """
    results = lake.read(PROCESSED, "results", buckets)
    return (results.where(F.col("file_date") == batch.file_date)
            .dropDuplicates(["race_id", "driver_id"]))


def refresh_race_results(lake: Lakehouse, batch: Batch, buckets: Sequence | None = None) -> DataFrame:
    """Upserts one delivery's race results; rows of earlier deliveries stay as they are.

    Returns the seasons the delivery touched (staged, one row per season):
    those of its new rows and those of the stored rows they replace, since a
    corrected race can move a result to another season.
    """
    rows = race_results(delivered_results(lake, batch, buckets), lake.read(PROCESSED, "races"),
                        lake.read(PROCESSED, "circuits"), lake.read(PROCESSED, "drivers"),
                        lake.read(PROCESSED, "constructors"))
    rows = (rows.withColumn("created_date", batch.load_time())
            .withColumn(RACE_BUCKET, race_bucket(lake, F.col("race_id"))))
    rows, rows_path = tables.stage(lake.spark, rows, lake.staging)
    path = lake.path(PRESENTATION, "race_results")
    seasons = rows.select("race_year")
    if tables.exists(lake.spark, path):
        stored = tables.in_partitions(tables.read(lake.spark, path), RACE_BUCKET,
                                      tables.partition_values(rows, RACE_BUCKET))
        replaced = stored.join(rows.select("race_id", "driver_name"),
                               ["race_id", "driver_name"], "left_semi")
        seasons = seasons.unionByName(replaced.select("race_year"))
    seasons, _ = tables.stage(lake.spark, seasons.distinct(), lake.staging)
    # Partitioned by a range of race ids, a function of the merge key: a race
    # whose season is corrected later still finds its stored rows.
    tables.upsert_table(lake.spark, rows, path, ["race_id", "driver_name"], RACE_BUCKET,
                        lake.staging, check_unique=False, stored=True)
    files.remove_own(lake.spark, rows_path)
    return seasons


def read_race_results(lake: Lakehouse) -> DataFrame:
    df = lake.read(PRESENTATION, "race_results")
    return df.select(*RACE_RESULTS_COLUMNS, "created_date")


def affected_seasons(race_results_df: DataFrame, file_date: str) -> DataFrame:
    """Every race result of each season the delivery touched, earlier rows included.

    A NULL season matches nothing.
    """
    years = (race_results_df.where(F.col("file_date") == file_date)
             .select(F.col("race_year").alias("__year")).distinct())
    return race_results_df.join(years, race_results_df["race_year"] == years["__year"],
                                "left_semi")


# -- standings ------------------------------------------------------------
def standings(race_results_df: DataFrame, group: list[str]) -> DataFrame:
    """Season totals per group: points, wins and a rank with skipped places on ties."""
    w = Window.partitionBy("race_year").orderBy(F.desc("total_points"), F.desc("wins"))
    return (race_results_df.groupBy("race_year", *group)
            .agg(F.sum("points").cast("double").alias("total_points"),
                 F.count_if(F.col("position") == 1).alias("wins"))
            .withColumn("rank", F.rank().over(w)))


DRIVER_GROUP = ["driver_name", "driver_nationality"]
TEAM_GROUP = ["team"]


def driver_standings(race_results_df: DataFrame) -> DataFrame:
    return standings(race_results_df, DRIVER_GROUP)


def constructor_standings(race_results_df: DataFrame) -> DataFrame:
    return standings(race_results_df, TEAM_GROUP)


def of_seasons(race_results_df: DataFrame, years: Collection[int | None]) -> DataFrame:
    """Race results of these seasons; None stands for results without one."""
    season = F.col("race_year")
    wanted = season.isin([y for y in years if y is not None])
    return race_results_df.where(wanted | season.isNull() if None in years else wanted)


def refresh_standings(lake: Lakehouse, seasons: DataFrame) -> None:
    """Recomputes the touched seasons of both standings tables and replaces them whole.

    Replacing a season's partition is an upsert on (season, name) that also
    drops names no longer present, so the table always equals a full
    recomputation.  A NULL season is a season of its own.
    """
    # Calendar years are few.  As literals they reach the scan, which skips what lies outside.
    years = {r["race_year"] for r in seasons.select("race_year").distinct().collect()}
    staged, stage_path = tables.stage(lake.spark, of_seasons(read_race_results(lake), years),
                                      lake.staging)
    # Seasons whose results all moved away.
    gone = sorted(years - {r["race_year"] for r in staged.select("race_year").distinct().collect()},
                  key=str)

    def refresh(table: str, group: list[str]) -> None:
        rows = standings(staged, group)
        path = lake.path(PRESENTATION, table)
        if tables.exists(lake.spark, path):
            tables.replace_partitions(lake.spark, rows, path, lake.staging, emptied=gone)
        else:
            tables.overwrite(rows, path, "race_year")

    at_once(lake.spark, partial(refresh, "driver_standings", DRIVER_GROUP),
            partial(refresh, "constructor_standings", TEAM_GROUP))
    files.remove_own(lake.spark, stage_path)


# -- era-neutral scores ---------------------------------------------------
def top_ten(results: DataFrame, drivers: DataFrame, constructors: DataFrame,
            races: DataFrame) -> DataFrame:
    """Top-ten finishes joined to driver, team and season; orphans drop out."""
    r = results.where(F.col("position") <= 10).alias("res")
    return (r.join(drivers.alias("d"), F.col("res.driver_id") == F.col("d.driver_id"))
            .join(constructors.alias("k"), F.col("res.constructor_id") == F.col("k.constructor_id"))
            .join(races.alias("ra"), F.col("res.race_id") == F.col("ra.race_id")))


def calculated_race_results(results: DataFrame, drivers: DataFrame, constructors: DataFrame,
                            races: DataFrame) -> DataFrame:
    """Full build: every top-ten finish scores 11 - position."""
    return top_ten(results, drivers, constructors, races).select(
        F.col("ra.race_year").alias("race_year"), F.col("k.name").alias("team_name"),
        F.col("d.name").alias("driver_name"), F.col("res.position").alias("position"),
        F.col("res.points").alias("points"),
        position_points(F.col("res.position")).cast("int").alias("calculated_points"))


def build_calculated_race_results(lake: Lakehouse) -> None:
    rows = calculated_race_results(lake.read(PROCESSED, "results"), lake.read(PROCESSED, "drivers"),
                                   lake.read(PROCESSED, "constructors"),
                                   lake.read(PROCESSED, "races"))
    tables.overwrite(rows, lake.path(PRESENTATION, "calculated_race_results"), "race_year")
    lake.register(PRESENTATION, "calculated_race_results")


CALC_MERGE_COLUMNS = ("race_year", "team_name", "driver_id", "driver_name", "race_id", "position",
                      "points", "calculated_points", "created_date", "updated_date")


def calculated_merge_source(results: DataFrame, drivers: DataFrame, constructors: DataFrame,
                            races: DataFrame) -> DataFrame:
    """One delivery's scored top-ten finishes, keyed by (driver_id, race_id)."""
    return top_ten(results, drivers, constructors, races).select(
        F.col("ra.race_year").alias("race_year"), F.col("k.name").alias("team_name"),
        F.col("res.driver_id").alias("driver_id"), F.col("d.name").alias("driver_name"),
        F.col("res.race_id").alias("race_id"), F.col("res.position").alias("position"),
        truncate_to_int(F.col("res.points")).alias("points"),
        position_points(F.col("res.position")).cast("int").alias("calculated_points"))


def _empty_calculated(lake: Lakehouse) -> DataFrame:
    schema = ("race_year int, team_name string, driver_id bigint, driver_name string, "
              "race_id bigint, position int, points int, calculated_points int, "
              f"created_date timestamp, updated_date timestamp, {RACE_BUCKET} bigint")
    return lake.spark.createDataFrame([], schema)


def refresh_calculated_merge(lake: Lakehouse, batch: Batch, buckets: Sequence | None = None) -> None:
    """Merges one delivery's scores: a match sets only the measures and update time.

    The source has one row per (driver, race): a delivery's results keep one
    line per race and driver, and the join to drivers drops NULL drivers.
    """
    src = calculated_merge_source(delivered_results(lake, batch, buckets), lake.read(PROCESSED, "drivers"),
                                  lake.read(PROCESSED, "constructors"),
                                  lake.read(PROCESSED, "races"))
    src = src.withColumn("load_time", batch.load_time()) \
        .withColumn(RACE_BUCKET, race_bucket(lake, F.col("race_id")))
    def s(c: str) -> Column:
        return F.col(f"src.{c}")

    update: dict[str, Column] = {c: s(c) for c in ("position", "points", "calculated_points")}
    update["updated_date"] = s("load_time")
    insert: dict[str, Column] = {c: s(c) for c in CALC_MERGE_COLUMNS[:8]}
    insert["created_date"] = s("load_time")
    insert[RACE_BUCKET] = s(RACE_BUCKET)
    tables.merge_table(lake.spark, src, lake.path(PRESENTATION, "calculated_race_results_merge"),
                       ["driver_id", "race_id"], update, insert, RACE_BUCKET, lake.staging,
                       lambda: _empty_calculated(lake), check_unique=False)
