"""Periods of validity from snapshots that are sent whole, again and again."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def validity_periods(snapshots: DataFrame, keys: Sequence[str], sent: str,
                     state: Sequence[str]) -> DataFrame:
    """Each key's states with the time they held: ``keys, state, valid_from, valid_to``.

    ``sent`` tells a row's snapshot; snapshots are its distinct values, in order.  A period is an
    unbroken run of snapshots that hold the key with the same state, nulls being equal.
    ``valid_to`` is the first snapshot after it and null while the state still holds.  A key may
    miss in a snapshot, and a state may return: both begin a new period.
    """
    # A window without partitions is right here: it has one row per snapshot.
    numbered = (snapshots.select(F.col(sent).alias("__sent")).distinct()
                .select("__sent", F.row_number().over(Window.orderBy("__sent")).alias("__number"),
                        F.lead("__sent").over(Window.orderBy("__sent")).alias("__next")))
    of_key = Window.partitionBy(*keys).orderBy("__number")
    now = F.struct(*state)
    same = now.eqNullSafe(F.lag(now).over(of_key)) & (
        F.lag("__number").over(of_key) == F.col("__number") - 1)
    rows = (snapshots.select(*keys, F.col(sent).alias("__sent"), *state)
            .dropDuplicates([*keys, "__sent"]).join(numbered, "__sent")
            .withColumn("__begins", F.when(F.coalesce(same, F.lit(False)), 0).otherwise(1))
            .withColumn("__period", F.sum("__begins").over(of_key)))
    return (rows.groupBy(*keys, "__period", *state)
            .agg(F.min("__sent").alias("valid_from"), F.max_by("__next", "__number").alias("valid_to"))
            .drop("__period"))
