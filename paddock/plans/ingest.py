"""Ingestion: one dated delivery of one dataset into the processed layer.

Each dataset is described once, as data: its projection to snake_case
columns, its merge key and how it is loaded.  Dimensions (circuits, races,
constructors, drivers) are re-sent whole in every delivery and replace the
processed table.  Facts (results, pit stops, lap times, qualifying) are
upserted by key into tables partitioned by a range of race ids, so a
delivery rewrites only the partitions of the races it carries.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.functions.racing import full_name, race_timestamp
from paddock.lakehouse import PROCESSED, RACE_BUCKET, Lakehouse
from paddock.operators.merge import keep_first
from paddock.sinks import tables


@dataclass(frozen=True)
class Batch:
    """One delivery: its date, the name of its data source and the load time."""

    file_date: str
    data_source: str = "feed"
    now: datetime | None = None

    def load_time(self) -> Column:
        return F.lit(self.now).cast("timestamp") if self.now else F.current_timestamp()


def _lineage(batch: Batch) -> list[Column]:
    return [batch.load_time().alias("ingestion_date"),
            F.lit(batch.data_source).alias("data_source"),
            F.col("file_date")]


def _stored_by(df: DataFrame) -> list[str]:
    """The storage partition, of lines that were dealt out by it (see :func:`fact_rows`)."""
    return [c for c in df.columns if c == RACE_BUCKET]


@dataclass(frozen=True)
class Dataset:
    name: str
    project: Callable[[DataFrame, Batch], DataFrame]
    keys: tuple[str, ...] = ()
    fact: bool = False
    prepare: Callable[[DataFrame], DataFrame] = field(default=lambda df: df)


def _circuits(df: DataFrame, b: Batch) -> DataFrame:
    return df.select(
        F.col("circuitId").alias("circuit_id"), F.col("circuitRef").alias("circuit_ref"),
        "name", "location", "country",
        F.col("lat").alias("latitude"), F.col("lng").alias("longitude"),
        F.col("alt").alias("altitude"),
        F.lit(b.data_source).alias("data_source"), F.lit(b.file_date).alias("file_date"),
        b.load_time().alias("ingestion_date"), F.lit("Production").alias("env"),
        F.lit(b.data_source).alias("datasource"))


def _races(df: DataFrame, b: Batch) -> DataFrame:
    return df.select(
        F.col("raceId").alias("race_id"), F.col("year").alias("race_year"), "round",
        F.col("circuitId").alias("circuit_id"), "name",
        race_timestamp(F.col("date"), F.col("time")).alias("race_timestamp"),
        b.load_time().alias("ingestion_date"))


def _constructors(df: DataFrame, b: Batch) -> DataFrame:
    return df.select(
        F.col("constructorId").alias("constructor_id"),
        F.col("constructorRef").alias("constructor_ref"), "name", "nationality",
        *_lineage(b))


def _drivers(df: DataFrame, b: Batch) -> DataFrame:
    return df.select(
        F.col("driverId").alias("driver_id"), F.col("driverRef").alias("driver_ref"),
        "number", "code", full_name(F.col("name.forename"), F.col("name.surname")).alias("name"),
        "dob", "nationality", *_lineage(b))


def _results(df: DataFrame, b: Batch) -> DataFrame:
    return df.select(
        F.col("resultId").alias("result_id"), F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"), F.col("constructorId").alias("constructor_id"),
        "number", "grid", "position", F.col("positionText").alias("position_text"),
        F.col("positionOrder").alias("position_order"), "points", "laps", "time",
        "milliseconds", F.col("fastestLap").alias("fastest_lap"), "rank",
        F.col("fastestLapTime").alias("fastest_lap_time"),
        F.col("fastestLapSpeed").alias("fastest_lap_speed"), *_lineage(b), *_stored_by(df))


def dedupe_results(df: DataFrame) -> DataFrame:
    """One line per (raceId, driverId) of a delivery, the lowest resultId.

    NULL ids group together; a NULL resultId never beats a real one.
    """
    return keep_first(df, [*_stored_by(df), "raceId", "driverId"], [F.col("resultId").asc_nulls_last()])


def _pit_stops(df: DataFrame, b: Batch) -> DataFrame:
    return df.select(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "stop", "lap",
        "time", "duration", "milliseconds", *_lineage(b), *_stored_by(df))


def _lap_times(df: DataFrame, b: Batch) -> DataFrame:
    return df.select(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "lap",
        "position", "time", "milliseconds", *_lineage(b), *_stored_by(df))


def _qualifying(df: DataFrame, b: Batch) -> DataFrame:
    return df.select(
        F.col("qualifyId").alias("qualify_id"), F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"), F.col("constructorId").alias("constructor_id"),
        "number", "position", "q1", "q2", "q3", *_lineage(b), *_stored_by(df))


def _distinct_lines(keys: tuple[str, ...]) -> Callable[[DataFrame], DataFrame]:
    # Lines of one delivery that agree on the key are exact copies, so keeping
    # one per key is the same as dropping repeated lines.
    return lambda df: df.dropDuplicates([*_stored_by(df), *keys])


DATASET_SPECS: dict[str, Dataset] = {
    "circuits": Dataset("circuits", _circuits, ("circuit_id",)),
    "races": Dataset("races", _races, ("race_id",)),
    "constructors": Dataset("constructors", _constructors, ("constructor_id",)),
    "drivers": Dataset("drivers", _drivers, ("driver_id",)),
    "results": Dataset("results", _results, ("result_id", "race_id"), fact=True,
                       prepare=dedupe_results),
    "pit_stops": Dataset("pit_stops", _pit_stops, ("race_id", "driver_id", "stop"), fact=True,
                         prepare=_distinct_lines(("raceId", "driverId", "stop"))),
    "lap_times": Dataset("lap_times", _lap_times, ("race_id", "driver_id", "lap"), fact=True,
                         prepare=_distinct_lines(("raceId", "driverId", "lap"))),
    "qualifying": Dataset("qualifying", _qualifying, ("qualify_id", "race_id"), fact=True,
                          prepare=_distinct_lines(("qualifyId", "raceId"))),
}


def race_bucket(lake: Lakehouse, race_id: Column, dataset: str = "results") -> Column:
    """Partition of a fact row: its range of race ids; -1 for a NULL race id."""
    width = lake.lap_bucket_width if dataset == "lap_times" else lake.race_bucket_width
    return F.coalesce(F.floor(race_id / F.lit(width)), F.lit(-1)).cast("long")


def processed_rows(lines: DataFrame, dataset: str, batch: Batch) -> DataFrame:
    """The processed rows of one delivery's lines, before they are stored."""
    spec = DATASET_SPECS[dataset]
    return spec.project(spec.prepare(lines), batch)


def fact_rows(lake: Lakehouse, lines: DataFrame, dataset: str, batch: Batch) -> DataFrame:
    """The processed rows of a fact table's lines, with the partition that stores them.

    Lines are dealt out once, by that partition.  Repeated lines have the same one, so they are
    dropped where they are, and the rows are ready to be written.
    """
    bucket = race_bucket(lake, F.col("raceId"), dataset)
    return processed_rows(lines.withColumn(RACE_BUCKET, bucket).repartition(RACE_BUCKET), dataset, batch)


def ingest(lake: Lakehouse, source, dataset: str, batch: Batch) -> list | None:
    """Loads one delivery of ``dataset`` from ``source`` into the processed layer.

    Returns the partitions of a fact table that it touched.
    """
    spec = DATASET_SPECS[dataset]
    lines, path = source.read(dataset, batch.file_date), lake.path(PROCESSED, dataset)
    if spec.fact:
        return tables.upsert_table(lake.spark, fact_rows(lake, lines, dataset, batch), path, spec.keys,
                                   RACE_BUCKET, lake.staging, check_unique=False, dealt=True)
    tables.overwrite(processed_rows(lines, dataset, batch), path)
    return None
