"""Validation reports: they find suspicious rows and set them aside, never
changing the processed tables they read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.racing import LAP_TIME_PATTERN, lap_time_ms
from paddock.operators.merge import duplicate_keys


def results_lap_count_check(results: DataFrame, lap_times: DataFrame) -> DataFrame:
    """Results whose lap count differs from the distinct laps recorded for them.

    Only races with at least one recorded lap are checked; a driver with no
    recorded lap in such a race counts 0 laps.
    """
    # Laps are bits of a word, so that one row is shuffled for up to 64 of them.
    words = (lap_times.groupBy("race_id", "driver_id", F.floor(F.col("lap") / 64).alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, pmod(lap, 64)))").alias("laps")))
    driven = words.groupBy("race_id", "driver_id").agg(F.sum(F.bit_count("laps")).alias("lap_rows"))
    known = results.where(F.col("driver_id").isNotNull() & F.col("laps").isNotNull())
    checked = (known.join(driven.select("race_id").distinct(), "race_id", "left_semi")
               .join(driven, ["race_id", "driver_id"], "left")
               .withColumn("lap_rows", F.coalesce("lap_rows", F.lit(0))))
    return (checked.where(F.col("laps") != F.col("lap_rows"))
            .select("result_id", "race_id", "driver_id", "laps", "lap_rows"))


def orphan_results(results: DataFrame, races: DataFrame, drivers: DataFrame,
                   constructors: DataFrame) -> DataFrame:
    """Results pointing to no known race, driver or team, with the first failing check."""
    flagged = (results
               .join(races.select("race_id").distinct().withColumn("has_race", F.lit(True)),
                     "race_id", "left")
               .join(drivers.select("driver_id").distinct()
                     .withColumn("has_driver", F.lit(True)), "driver_id", "left")
               .join(constructors.select("constructor_id").distinct()
                     .withColumn("has_team", F.lit(True)), "constructor_id", "left"))
    reason = (F.when(F.col("has_race").isNull(), "race")
              .when(F.col("has_driver").isNull(), "driver")
              .when(F.col("has_team").isNull(), "constructor"))
    return (flagged.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("result_id", "race_id", "driver_id", "constructor_id", "reason"))


def lap_times_quarantine(lap_times: DataFrame) -> DataFrame:
    """Lap rows whose milliseconds are missing, whose text is malformed, or that disagree."""
    parsed = lap_time_ms(F.col("time"))
    reason = (F.when(F.col("milliseconds").isNull(), "missing")
              .when(~F.coalesce(F.col("time").rlike(LAP_TIME_PATTERN), F.lit(False)), "format")
              .when(~F.coalesce(parsed == F.col("milliseconds"), F.lit(False)), "mismatch"))
    return (lap_times.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("race_id", "driver_id", "lap", "time", "milliseconds", "reason"))


def race_results_duplicate_keys(race_results: DataFrame) -> DataFrame:
    """(race_id, driver_name) pairs held by more than one race result."""
    return duplicate_keys(race_results.select("race_id", "driver_name"),
                          ["race_id", "driver_name"])


def standings_identity_check(race_results: DataFrame, results: DataFrame,
                             drivers: DataFrame) -> DataFrame:
    """Standings rows that add up different drivers or hold only a part of one.

    Standings know a driver by name and nationality.  ``results`` and ``drivers`` hold every
    delivery's rows, which tell the driver that each race result was last built from.
    """
    known = drivers.select("file_date", "driver_id", F.col("name").alias("driver_name"),
                           F.col("nationality").alias("driver_nationality")).distinct()
    raced = results.select("file_date", "race_id", "driver_id").distinct()
    rr, d = race_results.alias("rr"), known.alias("d")
    same = F.col("rr.file_date") == F.col("d.file_date")
    for column in ("driver_name", "driver_nationality"):
        same &= F.col(f"rr.{column}").eqNullSafe(F.col(f"d.{column}"))
    rows = (rr.join(d, same).select("rr.*", "d.driver_id")
            .join(raced, ["file_date", "race_id", "driver_id"], "left_semi"))
    name = ["driver_name", "driver_nationality"]

    def several(*columns: str) -> Column:
        return F.count(F.lit(1)).over(Window.partitionBy("race_year", *columns)) > 1

    return (rows.groupBy("race_year", "driver_id", *name)
            .agg(F.count(F.lit(1)).alias("races"), F.sum("points").cast("double").alias("points"))
            .select("race_year", "driver_id", *name, several(*name).alias("shared"),
                    several("driver_id").alias("split"), "races", "points")
            .where(F.col("shared") | F.col("split")))
