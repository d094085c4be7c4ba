"""Form of drivers: pace by stint, what the car contributes, and ratings carried over seasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions.racing import position_points
from paddock.sinks import files, tables


# -- pace by stint -----------------------------------------------------------
def stint_pace(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Laps, mean time and drift per lap of each stint, in races with recorded stops.

    Laps and stops of a driver's race are merged in one order; the stops before a lap number
    its stint.  Laps on which a stop was made, and those right after, don't count for the pace.
    """
    stops = pit_stops.where(F.col("lap").isNotNull()).select(
        "race_id", "driver_id", "lap", F.lit(None).cast("int").alias("milliseconds"),
        F.lit(1).alias("stop")).distinct()
    laps = (lap_times.join(pit_stops.select("race_id").distinct(), "race_id", "left_semi")
            .select("race_id", "driver_id", "lap", "milliseconds", F.lit(0).alias("stop")))
    by_lap = Window.partitionBy("race_id", "driver_id").orderBy("lap")
    before = F.sum("stop").over(by_lap.rangeBetween(Window.unboundedPreceding, -1))
    near = F.sum("stop").over(by_lap.rangeBetween(-1, 0))
    timed = (laps.unionByName(stops)
             .withColumn("stint", (F.coalesce(before, F.lit(0)) + 1).cast("int"))
             .withColumn("clean_ms", F.when(near == 0, F.col("milliseconds"))).where("stop = 0"))
    return timed.groupBy("race_id", "driver_id", "stint").agg(
        F.min("lap").alias("first_lap"), F.max("lap").alias("last_lap"),
        F.count(F.lit(1)).alias("laps"), F.count("clean_ms").alias("clean_laps"),
        F.avg("clean_ms").alias("mean_ms"),
        F.when(F.count("clean_ms") > 1, F.regr_slope("clean_ms", "lap")).alias("ms_per_lap"))


# -- drivers and cars -----------------------------------------------------------
#: Weight of the squared effects against the squared errors.
PENALTY = 10.0
#: The solver stops once what is left to fit is this small against the start.
PRECISION = 1e-6
BASE = "base"


def _scored_entries(results: DataFrame, races: DataFrame) -> DataFrame:
    """Era-neutral scores summed by driver and car; a car is a team in one season."""
    position = F.col("position")
    score = F.when(position <= 10, position_points(position)).otherwise(0).cast("double")
    return (results.join(races.select("race_id", "race_year"), "race_id")
            .where("driver_id is not null and constructor_id is not null and race_year is not null")
            .groupBy("driver_id", F.concat_ws(":", F.lit("car"), "constructor_id", "race_year")
                     .alias("car"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum(score).alias("total"))
            .withColumn("driver", F.concat_ws(":", F.lit("driver"), "driver_id")))


def _by_effect(entries: DataFrame, **sums: str) -> DataFrame:
    """Sums of the entries' columns for every driver, every car and the base."""
    effects = F.explode(F.array("driver", "car", F.lit(BASE)))
    return (entries.select(effects.alias("effect"), *sums.values()).groupBy("effect")
            .agg(*[F.sum(c).alias(name) for name, c in sums.items()]))


def driver_car_effects(spark: SparkSession, results: DataFrame, races: DataFrame,
                       work_root: str) -> DataFrame:
    """Each driver's entries, mean score, and the score to expect in an average car.

    A score is a base plus an effect of the driver and one of the car.  The best ones minimise
    the squared errors plus ``PENALTY`` times the squared effects, and solve a linear system that
    is never built: conjugate gradients only need its product with a vector, which is a join and
    a sum over the scores by driver and car.  The vectors are columns of one table with a row
    per effect.  Each step writes it, and only sums reach this process.
    """
    cells, _ = tables.stage(spark, _scored_entries(results, races), work_root)
    is_base = F.col("effect") == BASE
    penalty = F.when(is_base, 0.0).otherwise(PENALTY)
    # x: the effects so far; r: what they leave to fit; p: the direction of the next step.
    start = _by_effect(cells, n="n", r="total").select(
        "effect", (F.col("n") + penalty).alias("scale"), F.lit(0.0).alias("x"), "r",
        (F.col("r") / (F.col("n") + penalty)).alias("p"))
    state, path = tables.stage(spark, start, work_root)
    left, base = state.agg(F.sum(F.col("r") * F.col("p")), F.max(F.when(is_base, F.col("p")))).first()
    enough = (left or 0.0) * PRECISION ** 2
    while left and left > enough:
        moved = cells
        for side in ("driver", "car"):
            moved = moved.join(state.select(F.col("effect").alias(side), F.col("p").alias(f"p_{side}")),
                               side)
        moved = moved.withColumn("fit", F.col("n") * (F.col("p_driver") + F.col("p_car") + base))
        product = _by_effect(moved, fit="fit")
        stepped, new_path = tables.stage(spark, state.join(product, "effect").select(
            *state.columns, (F.col("fit") + penalty * F.col("p")).alias("ap")), work_root)
        files.remove_own(spark, path)
        path = new_path
        sums = stepped.agg(
            F.sum(F.col("p") * F.col("ap")), F.sum(F.col("r") * F.col("ap") / F.col("scale")),
            F.sum(F.col("ap") * F.col("ap") / F.col("scale")),
            F.max(F.when(is_base, F.struct("r", "p", "ap", "scale")))).first()
        step = left / sums[0]
        after = max(left - 2 * step * sums[1] + step * step * sums[2], 0.0)
        turn, b = after / left, sums[3]
        base = (b.r - step * b.ap) / b.scale + turn * b.p
        rest = F.col("r") - step * F.col("ap")
        state = stepped.select("effect", "scale", (F.col("x") + step * F.col("p")).alias("x"),
                               rest.alias("r"), (rest / F.col("scale") + turn * F.col("p")).alias("p"))
        left = after
    x = state.select("effect", "x")
    value = x.where(is_base).first()
    return (cells.groupBy("driver_id", "driver")
            .agg(F.sum("n").alias("entries"), (F.sum("total") / F.sum("n")).alias("mean_score"))
            .join(x, F.col("driver") == F.col("effect"))
            .select("driver_id", "entries", "mean_score",
                    (F.col("x") + (value.x if value else 0.0)).alias("driver_score")))


# -- ratings ---------------------------------------------------------------------
FIRST_RATING, GAIN = 1500.0, 200.0
#: Drivers of one race that are compared with another driver at once.
FIELD = 500


def _season_ratings(places: DataFrame, ratings: DataFrame) -> DataFrame:
    """``driver_id, meetings, rating`` after one season, from ratings before it.

    Every driver of a race is compared with its field, which is an array in one row, so that
    no pair of drivers ever becomes a row.
    """
    rated = places.join(ratings, "driver_id", "left").withColumn(
        "rating", F.coalesce("rating", F.lit(FIRST_RATING)))
    fields = rated.groupBy("race_id", "part").agg(
        F.collect_list(F.struct("driver_id", "place", "rating")).alias("field"))

    def gain(opponent):
        won = F.when(F.col("place") < opponent["place"], 1.0).when(
            F.col("place") == opponent["place"], 0.5).otherwise(0.0)
        expected = 1 / (1 + F.pow(F.lit(10.0), (opponent["rating"] - F.col("rating")) / 400))
        return F.when(opponent["driver_id"] == F.col("driver_id"), 0.0).otherwise(won - expected)

    met = F.size(F.filter("field", lambda o: o["driver_id"] != F.col("driver_id")))
    gained = F.aggregate("field", F.lit(0.0), lambda total, o: total + gain(o))
    return (rated.drop("part").join(fields, "race_id")
            .select("driver_id", "rating", met.cast("long").alias("met"), gained.alias("gained"))
            .groupBy("driver_id", "rating")
            .agg(F.sum("met").alias("meetings"), F.sum("gained").alias("gained"))
            .where("meetings > 0")
            .select("driver_id", "meetings",
                    (F.col("rating") + GAIN * F.col("gained") / F.col("meetings")).alias("rating")))


def elo_ratings_by_season(spark: SparkSession, results: DataFrame, races: DataFrame,
                          work_root: str) -> DataFrame:
    """Ratings from who finished ahead of whom, updated once per season.

    Seasons follow one another, as each starts from the ratings of the one before; all races of a
    season are rated at once.
    """
    places = (results.where("driver_id is not null and position is not null")
              .join(races.where("race_year is not null").select("race_id", "race_year"), "race_id")
              .groupBy("race_year", "race_id", "driver_id").agg(F.min("position").alias("place")))
    number = F.row_number().over(Window.partitionBy("race_id").orderBy("driver_id"))
    places, _ = tables.stage(spark, places.withColumn("part", F.floor((number - 1) / FIELD)), work_root,
                             "race_year")
    out = files.unique_child(work_root, "ratings")
    schema = "driver_id long, meetings long, rating double, race_year int"
    found = spark.createDataFrame([], schema)
    # Calendar years, so a short list.
    for (year,) in sorted(places.select("race_year").distinct().collect()):
        latest = found.groupBy("driver_id").agg(F.max_by("rating", "race_year").alias("rating"))
        season = places.where(F.col("race_year") == year).drop("race_year")
        _season_ratings(season, latest).coalesce(8).write.parquet(f"{out}/race_year={year}")
        found = spark.read.schema(schema).parquet(out)
    return found.select("race_year", "driver_id", "meetings", "rating")
