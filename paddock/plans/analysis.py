"""Cross-era rankings over the era-neutral scores.

Every report aggregates ``calculated_race_results`` per driver or per team:
``total_races`` is the number of top-ten finishes, ``total_points`` the sum
of ``calculated_points`` and ``avg_points`` their mean.  A season range, when
given, is applied before the minimum-size threshold.  Drivers and teams share
the same functions through the ``by`` argument.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.operators.ordered import with_rank

DRIVER = "driver_name"
TEAM = "team_name"


def _measures():
    return (F.count(F.lit(1)).alias("total_races"),
            F.sum("calculated_points").cast("long").alias("total_points"),
            F.avg("calculated_points").alias("avg_points"))


def in_seasons(calc: DataFrame, first: int | None = None, last: int | None = None) -> DataFrame:
    """Rows of the inclusive season range; an open end is unbounded."""
    if first is not None:
        calc = calc.where(F.col("race_year") >= first)
    if last is not None:
        calc = calc.where(F.col("race_year") <= last)
    return calc


def dominant(calc: DataFrame, by: str, min_races: int, first: int | None = None,
             last: int | None = None) -> DataFrame:
    """Groups with at least ``min_races`` scored finishes, best mean first."""
    return (in_seasons(calc, first, last).groupBy(by).agg(*_measures())
            .where(F.col("total_races") >= min_races)
            .orderBy(F.desc("avg_points")))


def dominant_drivers(calc: DataFrame, min_races: int = 50, first: int | None = None,
                     last: int | None = None) -> DataFrame:
    return dominant(calc, DRIVER, min_races, first, last)


def dominant_teams(calc: DataFrame, min_races: int = 100, first: int | None = None,
                   last: int | None = None) -> DataFrame:
    return dominant(calc, TEAM, min_races, first, last)


def ranking(calc: DataFrame, by: str, min_races: int, rank_name: str) -> DataFrame:
    """The dominant groups ranked by their unrounded mean; ties share a rank."""
    agg = calc.groupBy(by).agg(*_measures()).where(F.col("total_races") >= min_races)
    return with_rank(agg, "avg_points", rank_name, width=0.01)


def driver_ranking(calc: DataFrame, min_races: int = 50) -> DataFrame:
    return ranking(calc, DRIVER, min_races, "driver_rank").orderBy("driver_rank")


def team_ranking(calc: DataFrame, min_races: int = 100) -> DataFrame:
    return ranking(calc, TEAM, min_races, "rank_team").orderBy("rank_team")


def top_by_year(calc: DataFrame, by: str, min_races: int, k: int, rank_name: str) -> DataFrame:
    """Per-season figures of the groups ranked at most ``k`` (ties can admit more)."""
    best = (ranking(calc, by, min_races, rank_name)
            .where((F.col(rank_name) <= k) & F.col(by).isNotNull()).select(by))
    return (calc.join(best, by, "left_semi")
            .groupBy("race_year", by).agg(*_measures())
            .orderBy("race_year", F.desc("avg_points")))


def top_drivers_by_year(calc: DataFrame, k: int = 10, min_races: int = 50) -> DataFrame:
    return top_by_year(calc, DRIVER, min_races, k, "driver_rank")


def top_teams_by_year(calc: DataFrame, k: int = 5, min_races: int = 100) -> DataFrame:
    return top_by_year(calc, TEAM, min_races, k, "rank_team")
