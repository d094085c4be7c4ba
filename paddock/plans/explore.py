"""Everyday questions over the processed and presentation tables: filters,
joins of races and circuits, per-season points, table profiles and checks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROFILED_RESULT_COLUMNS = ("grid", "position", "position_order", "points", "laps",
                           "milliseconds", "fastest_lap_speed")


def races_in_rounds(races: DataFrame, year: int, last_round: int) -> DataFrame:
    """Races of one season up to a round; a NULL year or round fails the test."""
    return (races.where((F.col("race_year") == year) & (F.col("round") <= last_round))
            .select("race_id", "race_year", "round", "circuit_id", "name", "race_timestamp"))


def circuit_races(races: DataFrame, circuits: DataFrame, year: int) -> DataFrame:
    """Each race of a season with its circuit; races at unknown circuits drop out."""
    season = races.where(F.col("race_year") == year)
    return (circuits.alias("c").join(season.alias("r"),
                                     F.col("c.circuit_id") == F.col("r.circuit_id"))
            .select(F.col("c.name").alias("circuit_name"), F.col("c.location"),
                    F.col("c.country"), F.col("r.race_id"), F.col("r.name").alias("race_name"),
                    F.col("r.round")))


def circuits_with_races(races: DataFrame, circuits: DataFrame, year: int) -> DataFrame:
    """Every circuit, once per race of the season held there, or once with NULLs."""
    season = races.where(F.col("race_year") == year)
    return (circuits.alias("c").join(season.alias("r"),
                                     F.col("c.circuit_id") == F.col("r.circuit_id"), "left")
            .select(F.col("c.circuit_id"), F.col("c.name").alias("circuit_name"),
                    F.col("c.location"), F.col("c.country"), F.col("r.race_id"),
                    F.col("r.name").alias("race_name"), F.col("r.round")))


def circuits_having_races(races: DataFrame, circuits: DataFrame, year: int) -> DataFrame:
    """Circuits that held at least one race in the season (a semi join)."""
    season = races.where(F.col("race_year") == year).select("circuit_id")
    return (circuits.join(season, "circuit_id", "left_semi")
            .select("circuit_id", "circuit_ref", "name", "location", "country", "latitude",
                    "longitude", "altitude"))


def race_results_summary(race_results: DataFrame) -> DataFrame:
    """Total points, distinct race names, rows and distinct drivers of the table."""
    return race_results.agg(F.sum("points").cast("double").alias("total_points"),
                            F.count_distinct("race_name").alias("distinct_races"),
                            F.count(F.lit(1)).alias("rows"),
                            F.count_distinct("driver_name").alias("drivers"))


def driver_points_by_year(race_results: DataFrame) -> DataFrame:
    """Points and distinct race names per season and driver name."""
    return (race_results.groupBy("race_year", "driver_name")
            .agg(F.sum("points").cast("double").alias("total_points"),
                 F.count_distinct("race_name").alias("number_of_races")))


def driver_rank_by_year(race_results: DataFrame) -> DataFrame:
    """Drivers ranked by points within each season; ties share a rank."""
    w = Window.partitionBy("race_year").orderBy(F.desc("total_points"))
    return driver_points_by_year(race_results).withColumn("driver_rank", F.rank().over(w))


def rows_per_value(df: DataFrame, column: str, alias: str | None = None) -> DataFrame:
    """Row count per value of a column, NULL as its own group."""
    return (df.groupBy(F.col(column).alias(alias or column))
            .agg(F.count(F.lit(1)).alias("row_count")))


def column_profile(df: DataFrame, columns=PROFILED_RESULT_COLUMNS) -> DataFrame:
    """Count, mean, sample deviation, min and max of numeric columns, as doubles.

    One pass computes every statistic; the wide row is then unpivoted to one
    row per column.
    """
    stats = []
    for c in columns:
        v = F.col(c).cast("double")
        stats += [F.count(v).alias(f"{c}__n"), F.avg(v).alias(f"{c}__mean"),
                  F.stddev_samp(v).alias(f"{c}__sd"), F.min(v).alias(f"{c}__min"),
                  F.max(v).alias(f"{c}__max")]
    wide = df.agg(*stats)
    rows = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"{c}__n").alias("non_null"),
                              F.col(f"{c}__mean").alias("mean"),
                              F.col(f"{c}__sd").alias("stddev"),
                              F.col(f"{c}__min").alias("min"),
                              F.col(f"{c}__max").alias("max")) for c in columns])
    return wide.select(F.inline(rows))


def value_profile(df: DataFrame, table_name: str, leave_out: Sequence[str] = ()) -> DataFrame:
    """Per column: the table's rows, those with a value, and how many different values there are.

    Distinct values are exact.  They are reduced where they lie before they are counted, so a
    value that most rows share is no burden.
    """
    columns = [c for c in df.columns if c not in leave_out]
    wide = df.agg(F.count(F.lit(1)).alias("rows"),
                  *[F.count(c).alias(f"{c}__n") for c in columns],
                  *[F.count_distinct(c).alias(f"{c}__distinct") for c in columns])
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"),
                 F.col("rows").alias("row_count"), F.col(f"{c}__n").alias("non_null"),
                 F.col(f"{c}__distinct").alias("distinct_values")) for c in columns])))


SEASON_LOOKUP_SQL = """
SELECT :request AS request, race_id, race_name, team, grid, position, points
FROM {race_results}
WHERE race_year = :race_year AND driver_name <=> CAST(:driver_name AS STRING)"""


def season_lookup(race_results: DataFrame, request: int, race_year: int | None,
                  driver_name: str | None) -> DataFrame:
    """One driver's results of a season; a missing name finds the results without one.

    What the caller sends is bound to markers as values, so quotes in it have no meaning.
    """
    return race_results.sparkSession.sql(
        SEASON_LOOKUP_SQL, args={"request": request, "race_year": race_year,
                                 "driver_name": driver_name}, race_results=race_results)
