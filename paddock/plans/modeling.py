"""Estimates and a predictive model over the processed layer.

* Approximate distinct drivers per season (HyperLogLog++ sketch, merged
  map-side, so no season's driver set is ever gathered in one place).
* Approximate lap-time percentiles per circuit (Greenwald-Khanna summaries).
* Team-mate components: drivers linked by chains of team-mate pairings.
* A logistic regression that predicts a top-ten finish from what is known
  before the race.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.graph import connected_components, star_edges


def approx_distinct_drivers_per_season(results: DataFrame, races: DataFrame,
                                       rsd: float = 0.01) -> DataFrame:
    """Estimated number of different drivers per season (relative error ``rsd``)."""
    return (results.where(F.col("driver_id").isNotNull())
            .join(races.select("race_id", "race_year"), "race_id")
            .groupBy("race_year")
            .agg(F.approx_count_distinct("driver_id", rsd).cast("double")
                 .alias("distinct_drivers")))


def approx_lap_time_quantiles(lap_times: DataFrame, races: DataFrame,
                              accuracy: int = 10_000) -> DataFrame:
    """Exact lap count and approximate median and 90th percentile per circuit.

    ``accuracy`` bounds the rank error of each percentile by laps / accuracy.
    """
    q = F.percentile_approx("milliseconds", F.array(F.lit(0.5), F.lit(0.9)), accuracy)
    return (lap_times.where(F.col("milliseconds").isNotNull())
            .join(races.select("race_id", "circuit_id"), "race_id")
            .groupBy("circuit_id")
            .agg(F.count(F.lit(1)).alias("laps"), q.alias("q"))
            .select("circuit_id", "laps", F.col("q")[0].cast("double").alias("p50_ms"),
                    F.col("q")[1].cast("double").alias("p90_ms")))


def teammate_components(spark: SparkSession, results: DataFrame, work_root: str) -> DataFrame:
    """Each driver's team-mate component: its smallest driver id and its size."""
    rows = (results.where(F.col("race_id").isNotNull() & F.col("driver_id").isNotNull()
                          & F.col("constructor_id").isNotNull())
            .select("race_id", "constructor_id", "driver_id").distinct())
    edges = star_edges(rows, ["race_id", "constructor_id"], "driver_id")
    vertices = rows.select(F.col("driver_id").alias("id")).distinct()
    comp = connected_components(spark, vertices, edges, work_root)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return (comp.join(sizes, "component")
            .select(F.col("id").alias("driver_id"), "component", "component_size"))


# -- top-ten prediction ---------------------------------------------------
FEATURES = ("grid_pos", "pit_lane_start", "grid_missing", "quali_pos", "quali_missing",
            "team_prev_rate", "team_prev_missing", "driver_prev_rate", "driver_prev_missing")


def _season_rates(rows: DataFrame, key: str, name: str) -> DataFrame:
    """Each key's top-ten rate in a season, offered to the following season."""
    return (rows.where(F.col(key).isNotNull()).groupBy(key, "race_year")
            .agg(F.avg("label").alias(name))
            .select(key, (F.col("race_year") + 1).alias("race_year"), name))


def points_finish_features(results: DataFrame, qualifying: DataFrame,
                           races: DataFrame) -> DataFrame:
    """One row per result with pre-race features and its top-ten label.

    Only the grid, the qualifying position and the previous season's record of
    the team and the driver are used; nothing from the race being scored.
    """
    rows = (results.join(races.select("race_id", "race_year"), "race_id")
            .withColumn("label", F.when(F.col("position") <= 10, 1.0).otherwise(0.0)))
    quali = (qualifying.where(F.col("driver_id").isNotNull())
             .groupBy("race_id", "driver_id").agg(F.min("position").alias("quali_position")))
    team = _season_rates(rows, "constructor_id", "team_prev")
    driver = _season_rates(rows, "driver_id", "driver_prev")
    df = (rows.join(quali, ["race_id", "driver_id"], "left")
          .join(team, ["constructor_id", "race_year"], "left")
          .join(driver, ["driver_id", "race_year"], "left"))
    grid_known = F.col("grid").isNotNull() & (F.col("grid") > 0)
    return df.select(
        "result_id", "race_id", "race_year", "label",
        F.when(grid_known, F.col("grid")).otherwise(F.lit(30)).cast("double").alias("grid_pos"),
        (F.col("grid") == 0).cast("double").alias("pit_lane_start"),
        F.col("grid").isNull().cast("double").alias("grid_missing"),
        F.coalesce(F.col("quali_position"), F.lit(30)).cast("double").alias("quali_pos"),
        F.col("quali_position").isNull().cast("double").alias("quali_missing"),
        F.coalesce(F.col("team_prev"), F.lit(0.5)).alias("team_prev_rate"),
        F.col("team_prev").isNull().cast("double").alias("team_prev_missing"),
        F.coalesce(F.col("driver_prev"), F.lit(0.5)).alias("driver_prev_rate"),
        F.col("driver_prev").isNull().cast("double").alias("driver_prev_missing"),
    ).fillna(0.0, subset=["pit_lane_start"])


def predict_points_finish(results: DataFrame, qualifying: DataFrame, races: DataFrame,
                          train_until: int = 2020, score_year: int = 2021) -> DataFrame:
    """Probability that each result of ``score_year`` finishes in the top ten.

    A logistic regression is fitted on seasons up to ``train_until`` only.
    """
    feats = points_finish_features(results, qualifying, races)
    train = feats.where(F.col("race_year") <= train_until)
    score = feats.where((F.col("race_year") == score_year) & F.col("result_id").isNotNull())
    model = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001),
    ]).fit(train)
    return (model.transform(score)
            .select("result_id", "race_id",
                    vector_to_array("probability")[1].cast("double").alias("probability")))
