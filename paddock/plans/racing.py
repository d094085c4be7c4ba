"""Racing reports over the processed layer.

All of them are aggregations, joins and windows over processed facts; the
largest input is ``lap_times``.  Group keys always include the race (or a
season and driver), so a prolific driver never lands in one task: partial
aggregation combines map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.racing import lap_time_ms
from paddock.operators.ordered import blocks_around, blocks_within, with_running_sum

#: Rounds of a season that are summed in one go.
ROUNDS_PER_BLOCK = 1000


def pit_stop_summary(pit_stops: DataFrame) -> DataFrame:
    """Number, total and longest stop time per driver and race."""
    return (pit_stops.groupBy("race_id", "driver_id")
            .agg(F.count(F.lit(1)).alias("stops"),
                 F.sum("milliseconds").cast("long").alias("total_ms"),
                 F.max("milliseconds").alias("longest_ms")))


def fastest_lap_per_race(lap_times: DataFrame) -> DataFrame:
    """Every lap that equals its race's fastest time (ties all kept)."""
    best = (lap_times.where(F.col("milliseconds").isNotNull())
            .groupBy("race_id").agg(F.min("milliseconds").alias("best")))
    return (lap_times.join(best, "race_id")
            .where(F.col("milliseconds") == F.col("best"))
            .select("race_id", "driver_id", "lap", "milliseconds", "time"))


def laps_led_by_season(lap_times: DataFrame, races: DataFrame) -> DataFrame:
    """Laps led (running order 1 at the end of a lap) per season and driver."""
    led = lap_times.where(F.col("position") == 1).select("race_id", "driver_id")
    return (led.join(races.select("race_id", "race_year"), "race_id")
            .groupBy("race_year", "driver_id")
            .agg(F.count(F.lit(1)).alias("laps_led"),
                 F.count_distinct("race_id").alias("races_led")))


def positions_gained(results: DataFrame) -> DataFrame:
    """Grid minus finish for classified results that started from the grid."""
    return (results.where(F.col("position").isNotNull() & (F.col("grid") > 0))
            .select("result_id", "race_id", "driver_id", "grid", "position",
                    (F.col("grid") - F.col("position")).alias("gained")))


def teammate_head_to_head(results: DataFrame) -> DataFrame:
    """Per team and pair of team-mates: races both finished and who was ahead.

    Rows are first collapsed to (race, team, driver, position) with a
    multiplicity, so a driver's shared-car entries join once; the self join
    is on (race, team), whose groups are a team's cars in one race.
    """
    cars = (results.where(F.col("race_id").isNotNull() & F.col("driver_id").isNotNull()
                          & F.col("constructor_id").isNotNull() & F.col("position").isNotNull())
            .groupBy("race_id", "constructor_id", "driver_id", "position")
            .agg(F.count(F.lit(1)).alias("n")))
    a = cars.alias("a")
    b = cars.alias("b")
    pairs = a.join(b, (F.col("a.race_id") == F.col("b.race_id"))
                   & (F.col("a.constructor_id") == F.col("b.constructor_id"))
                   & (F.col("a.driver_id") < F.col("b.driver_id")))
    weight = F.col("a.n") * F.col("b.n")
    return (pairs.groupBy(F.col("a.constructor_id").alias("constructor_id"),
                          F.col("a.driver_id").alias("driver_a"),
                          F.col("b.driver_id").alias("driver_b"))
            .agg(F.sum(weight).cast("long").alias("races"),
                 F.sum(F.when(F.col("a.position") < F.col("b.position"), weight)
                       .otherwise(0)).cast("long").alias("a_ahead"),
                 F.sum(F.when(F.col("b.position") < F.col("a.position"), weight)
                       .otherwise(0)).cast("long").alias("b_ahead")))


def championship_progression(results: DataFrame, races: DataFrame) -> DataFrame:
    """Each driver's running points total through a season, race by race."""
    per_race = (results.where(F.col("driver_id").isNotNull())
                .join(races.select("race_id", "race_year", "round"), "race_id")
                .groupBy("race_id", "driver_id", "race_year", "round")
                .agg(F.sum("points").cast("double").alias("race_points")))
    # Races without a round come first.
    block = F.coalesce(F.floor(F.col("round") / ROUNDS_PER_BLOCK), F.lit(-1))
    return with_running_sum(per_race, ["driver_id", "race_year"], block, ["round", "race_id"],
                            "race_points", "cumulative_points")


def title_decided(results: DataFrame, races: DataFrame) -> DataFrame:
    """The race of each season after which its leader could no longer be caught.

    That is the first race whose lead is greater than the most points that anyone took from the
    later races, summed.  Seasons that stay open to the end have a row without a race.
    """
    scored = (championship_progression(results, races).where(F.col("race_year").isNotNull())
              .select("race_year", "race_id", "round", "driver_id",
                      F.coalesce("race_points", F.lit(0.0)).alias("points"),
                      F.coalesce("cumulative_points", F.lit(0.0)).alias("total")))
    in_order = Window.partitionBy("race_year").orderBy("round", "race_id")
    later = in_order.rowsBetween(1, Window.unboundedFollowing)
    held = (scored.groupBy("race_year", "race_id", "round").agg(F.max("points").alias("stake"))
            .select("race_year", "race_id", "round", F.row_number().over(in_order).alias("number"),
                    F.count("race_id").over(later).alias("races_left"),
                    F.coalesce(F.sum("stake").over(later), F.lit(0.0)).alias("open_points")))
    # A total stands until the driver's next race; before the first race it is 0.  Neither is
    # repeated for each race in between, which would make a row of every driver and race.
    of_driver = Window.partitionBy("race_year", "driver_id").orderBy("number")
    last = F.col("number") + F.col("races_left")
    stands = (scored.select("race_id", "driver_id", "total")
              .join(held.select("race_year", "race_id", "number", "races_left"), "race_id")
              .select("race_year", "driver_id", "total", "number",
                      F.coalesce(F.lead("number").over(of_driver) - 1, last).alias("until"),
                      F.lag("number").over(of_driver).isNull().alias("first")))
    early = stands.where(F.col("first") & (F.col("number") > 1)).select(
        "race_year", "driver_id", F.lit(0.0).alias("total"), F.lit(1).alias("number"),
        (F.col("number") - 1).alias("until"))
    highest = [F.desc("total"), "driver_id"]
    best_of_block = Window.partitionBy("race_year", "block").orderBy(*highest)
    in_blocks = (stands.drop("first").unionByName(early)
                 .select("race_year", "driver_id", "total",
                         F.explode(blocks_within(F.col("number"), F.col("until"))).alias("block"))
                 .withColumn("place", F.row_number().over(best_of_block))
                 .where(F.col("place") <= 2).drop("place"))
    after_race = held.select(
        "race_year", "number", F.explode(blocks_around(F.col("number"), last)).alias("block")
    ).join(in_blocks, ["race_year", "block"])
    best = Window.partitionBy("race_year", "number").orderBy(*highest)
    leads = (after_race.withColumn("place", F.row_number().over(best)).where(F.col("place") <= 2)
             .groupBy("race_year", "number")
             .agg(F.min_by("driver_id", "place").alias("driver_id"),
                  (F.max("total") - F.coalesce(F.max(F.when(F.col("place") == 2, F.col("total"))),
                                               F.lit(0.0))).alias("lead")))
    decided = (leads.join(held, ["race_year", "number"])
               .where(F.col("lead") > F.col("open_points"))
               .groupBy("race_year")
               .agg(F.min_by(F.struct("race_id", "round", "driver_id", "lead", "races_left"),
                             "number").alias("race")))
    return held.select("race_year").distinct().join(decided, "race_year", "left").select(
        "race_year", "race.*")


def race_overtakes(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """How often each driver passed others and was passed, with passes during stops apart.

    A driver passes another at a lap when both have it and the lap before, and their order turns
    round.  Only such pairs leave the join, never all pairs of a lap.
    """
    stops = pit_stops.select("race_id", "driver_id", "lap", F.lit(True).alias("stopped")).distinct()
    laps = Window.partitionBy("race_id", "driver_id").orderBy("lap")
    moves = (lap_times.select("race_id", "driver_id", "lap", F.col("position").alias("now"),
                              F.when(F.lag("lap").over(laps) == F.col("lap") - 1,
                                     F.lag("position").over(laps)).alias("before"))
             .where(F.col("now").isNotNull() & F.col("before").isNotNull()))
    a, b = moves.alias("a"), moves.join(stops, ["race_id", "driver_id", "lap"], "left").alias("b")
    turned = a.join(b, (F.col("a.race_id") == F.col("b.race_id")) & (F.col("a.lap") == F.col("b.lap"))
                    & (F.col("a.before") > F.col("b.before")) & (F.col("a.now") < F.col("b.now")))
    kinds = ("passes", "passes_by_stop", "passed", "passed_by_stop")
    stopped = F.col("b.stopped").isNotNull()

    def side(driver: str, kind: str) -> Column:
        return F.struct(F.col(driver).alias("driver_id"),
                        F.when(stopped, f"{kind}_by_stop").otherwise(kind).alias("kind"))

    counted = turned.select(F.col("a.race_id").alias("race_id"), F.inline(F.array(
        side("a.driver_id", "passes"), side("b.driver_id", "passed"))))
    drivers = lap_times.select("race_id", "driver_id", F.lit(None).cast("string").alias("kind"))
    return drivers.unionByName(counted).groupBy("race_id", "driver_id").agg(
        *[F.count_if(F.col("kind") == kind).alias(kind) for kind in kinds])


def circuit_winners(results: DataFrame, races: DataFrame) -> DataFrame:
    """Wins per driver at each circuit, with the first and last winning season."""
    wins = results.where((F.col("position") == 1) & F.col("driver_id").isNotNull())
    return (wins.join(races.select("race_id", "circuit_id", "race_year"), "race_id")
            .groupBy("circuit_id", "driver_id")
            .agg(F.count(F.lit(1)).alias("wins"), F.min("race_year").alias("first_year"),
                 F.max("race_year").alias("last_year")))


def driver_career_summary(results: DataFrame, races: DataFrame, drivers: DataFrame) -> DataFrame:
    """Career totals per driver: seasons, starts, wins, podiums and points."""
    per_driver = (results.join(races.select("race_id", "race_year"), "race_id")
                  .groupBy("driver_id")
                  .agg(F.min("race_year").alias("first_season"),
                       F.max("race_year").alias("last_season"),
                       F.count(F.lit(1)).alias("starts"),
                       F.count_if(F.col("position") == 1).alias("wins"),
                       F.count_if(F.col("position") <= 3).alias("podiums"),
                       F.sum("points").cast("double").alias("points")))
    # Joining after the aggregation keeps the hot driver's many rows out of
    # the join: each side has one row per driver here.
    return (per_driver.join(drivers.select("driver_id", "name"), "driver_id")
            .select("driver_id", "name", "first_season", "last_season", "starts", "wins",
                    "podiums", "points"))


def race_gap_to_leader(lap_times: DataFrame) -> DataFrame:
    """Each driver's elapsed time and gap to the fastest at the end of every lap.

    Elapsed time is unknown from the first lap on whose time is missing.
    """
    so_far = (Window.partitionBy("race_id", "driver_id").orderBy("lap")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    timed = lap_times.where(F.col("lap") >= 1).select(
        "race_id", "driver_id", "lap",
        F.when(F.count("milliseconds").over(so_far) == F.col("lap"),
               F.sum("milliseconds").over(so_far)).alias("elapsed_ms"))
    fastest = F.min("elapsed_ms").over(Window.partitionBy("race_id", "lap"))
    return timed.withColumn("gap_ms", F.col("elapsed_ms") - fastest)


def _session_ms(session: str) -> Column:
    """Milliseconds of a time like 1:23.456; NULL for anything else and for zero."""
    total = lap_time_ms(F.col(session))
    return F.when(total > 0, total)


def qualifying_pace_by_season(qualifying: DataFrame, races: DataFrame) -> DataFrame:
    """How far each driver's best qualifying times were from the fastest, on average."""
    best = (qualifying.where(F.col("driver_id").isNotNull())
            .groupBy("race_id", "driver_id")
            .agg(F.min(F.least(*map(_session_ms, ("q1", "q2", "q3")))).alias("best"))
            .where(F.col("best").isNotNull()))
    fastest = best.groupBy("race_id").agg(F.min("best").alias("fastest"))
    gap = 100 * (F.col("best") - F.col("fastest")) / F.col("fastest")
    return (best.join(fastest, "race_id").join(races.select("race_id", "race_year"), "race_id")
            .groupBy("race_year", "driver_id")
            .agg(F.count(F.lit(1)).alias("races"),
                 F.count_if(F.col("best") == F.col("fastest")).alias("fastest_count"),
                 F.avg(gap).alias("mean_gap_pct")))


def lap_record_history(lap_times: DataFrame, races: DataFrame) -> DataFrame:
    """Races in which a circuit's lap record fell, with the drivers who set the new one."""
    timed = (lap_times.where("milliseconds is not null")
             .join(races.where("circuit_id is not null and race_year is not null")
                   .select("race_id", "circuit_id", "race_year", "round"), "race_id"))
    race = ["circuit_id", "race_id", "race_year", "round"]
    best = timed.groupBy(*race).agg(F.min("milliseconds").alias("milliseconds"))
    # One row per race is left here, so a circuit's history is short.
    earlier = (Window.partitionBy("circuit_id").orderBy("race_year", "round", "race_id")
               .rowsBetween(Window.unboundedPreceding, -1))
    records = (best.withColumn("previous_ms", F.min("milliseconds").over(earlier))
               .where("previous_ms is null or milliseconds < previous_ms"))
    return (timed.select("race_id", "milliseconds", "driver_id")
            .join(records, ["race_id", "milliseconds"]).distinct()
            .select("circuit_id", "race_id", "race_year", "driver_id", "milliseconds", "previous_ms"))


def race_entry_facts(results: DataFrame, races: DataFrame, circuits: DataFrame, drivers: DataFrame,
                     constructors: DataFrame, qualifying: DataFrame, lap_times: DataFrame,
                     pit_stops: DataFrame) -> DataFrame:
    """Each processed result with its race, people and car, qualifying, laps and stops.

    Laps, stops and sessions are summed up per race and driver first, so the joins have at most one
    match for a result.  What isn't known is null, and 0 where it is counted.
    """
    entry = ["race_id", "driver_id"]
    sessions = qualifying.groupBy(*entry).agg(F.min("position").alias("qualifying_position"))
    laps = lap_times.groupBy(*entry).agg(
        F.count(F.lit(1)).alias("timed_laps"), F.count_if(F.col("position") == 1).alias("laps_led"),
        F.min("milliseconds").alias("best_lap_ms"))
    stops = pit_stops.groupBy(*entry).agg(F.count(F.lit(1)).alias("stops"),
                                          F.sum("milliseconds").alias("stop_ms"))
    held = (races.select("race_id", "race_year", F.col("name").alias("race_name"), "circuit_id")
            .join(circuits.select("circuit_id", F.col("name").alias("circuit_name")), "circuit_id",
                  "left").drop("circuit_id"))
    counted = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("timed_laps", "laps_led", "stops")]
    return (results.join(held, "race_id", "left")
            .join(drivers.select("driver_id", F.col("name").alias("driver_name")), "driver_id", "left")
            .join(constructors.select("constructor_id", F.col("name").alias("team")), "constructor_id",
                  "left")
            .join(sessions, entry, "left").join(laps, entry, "left").join(stops, entry, "left")
            .select("result_id", *entry, "file_date", "race_year", "race_name", "circuit_name",
                    "driver_name", "team", "qualifying_position", "grid", "position", "points",
                    *counted[:2], "best_lap_ms", counted[2], "stop_ms"))
