"""Daily driver extracts merged into a table that keeps its changes.

Three daily extracts of the drivers feed are merged by ``driverId`` into a
table that records when each row was created and last updated.  Every merge
is a new version, so the table can be read as of a version or a time,
deleted rows can be brought back, and old history can be expired.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.operators.history import KeyedChanges

MERGE_DAYS_SCHEMA = T.StructType([
    T.StructField("driverId", T.LongType()), T.StructField("dob", T.DateType()),
    T.StructField("forename", T.StringType()), T.StructField("surname", T.StringType()),
    T.StructField("createdDate", T.DateType()), T.StructField("updatedDate", T.DateType()),
])

# The three extracts: inclusive driverId ranges, and whether names arrive upper-cased.
MERGE_DAYS = (
    (((1, 10),), False),
    (((6, 15),), True),
    (((1, 5), (16, 20)), True),
)


def daily_extract(drivers_lines: DataFrame, ranges, upper: bool) -> DataFrame:
    """(driverId, dob, forename, surname) of the drivers in the id ranges."""
    cond = None
    for lo, hi in ranges:
        c = F.col("driverId").between(lo, hi)
        cond = c if cond is None else cond | c
    df = drivers_lines.where(cond).select(
        "driverId", "dob", F.col("name.forename").alias("forename"),
        F.col("name.surname").alias("surname"))
    if upper:
        df = df.withColumn("forename", F.upper("forename")).withColumn("surname", F.upper("surname"))
    return df


def merge_day(table: KeyedChanges, version: int, extract: DataFrame, load_date: date) -> None:
    """Merges one extract: matches refresh values and updatedDate, others are inserted."""
    src = extract.withColumn("load_date", F.lit(load_date).cast("date"))
    s = {c: F.col(f"src.{c}") for c in src.columns}
    update = {"dob": s["dob"], "forename": s["forename"], "surname": s["surname"],
              "updatedDate": s["load_date"]}
    insert = {"driverId": s["driverId"], "dob": s["dob"], "forename": s["forename"],
              "surname": s["surname"], "createdDate": s["load_date"]}
    table.merge(version, src, update, insert)


def run_merge_days(spark: SparkSession, path: str, drivers_lines: DataFrame,
                   load_dates: tuple[date, date, date] | None = None) -> KeyedChanges:
    """Creates the empty table (version 0) and merges the three extracts (1-3)."""
    table = KeyedChanges(spark, path, MERGE_DAYS_SCHEMA, ["driverId"])
    table.create()
    today = date.today()
    for i, (ranges, upper) in enumerate(MERGE_DAYS):
        merge_day(table, i + 1, daily_extract(drivers_lines, ranges, upper),
                  load_dates[i] if load_dates else today)
    return table
