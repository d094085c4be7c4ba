"""Ranks, running totals and values that hold for a while, over very long orders, in blocks.

A plain window keeps a whole group in one task.  Here the order is cut into blocks:
each block is worked on by itself, and what lies before it is a sum over the
blocks' totals, of which there are few.

A value that holds for a stretch of numbers isn't repeated for each of them.  It is kept for the
few blocks that make up the stretch, and a number finds it by the blocks that it lies in.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_rank(df: DataFrame, by: str, name: str, width: float) -> DataFrame:
    """Ranks all rows by a number, highest first and nulls last; equal values share a rank.

    Values within ``width`` of each other form a block, so their range divided by ``width``
    bounds the number of blocks.
    """
    blocks = df.withColumn("__block", F.coalesce(F.floor(F.col(by) / width),
                                                 F.lit(-(1 << 63)).cast("long")))
    higher = Window.orderBy(F.desc("__block")).rowsBetween(Window.unboundedPreceding, -1)
    starts = (blocks.groupBy("__block").agg(F.count(F.lit(1)).alias("__n"))
              .select("__block", F.coalesce(F.sum("__n").over(higher), F.lit(0)).alias("__higher")))
    within = F.rank().over(Window.partitionBy("__block").orderBy(F.desc(by)))
    return (blocks.withColumn("__within", within).join(starts, "__block")
            .select(*df.columns, (F.col("__higher") + F.col("__within")).cast("int").alias(name)))


def with_running_sum(df: DataFrame, group: list[str], block: Column, order: list[str],
                     value: str, name: str) -> DataFrame:
    """Each group's sum of ``value`` up to and including a row, in ``order``.

    ``block`` must not be null, nor fall as the order goes on.  Null values count as nothing;
    the sum is null until the first value.
    """
    blocks = df.withColumn("__block", block)
    keys = [*group, "__block"]
    earlier = Window.partitionBy(*group).orderBy("__block").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = (blocks.groupBy(*keys).agg(F.sum(value).alias("__total"))
              .select(*[F.col(k).alias(f"{k}__key") for k in keys],
                      F.sum("__total").over(earlier).alias("__start")))
    so_far = Window.partitionBy(*keys).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"{k}__key")) for k in keys])
    start, within = F.col("__start"), F.col("__within")
    return (blocks.withColumn("__within", F.sum(value).over(so_far)).join(starts, same)
            .select(*df.columns, F.coalesce(start + within, start, within).alias(name)))


def _block(level: Column, index: Column) -> Column:
    """The numbers from ``index * 2**level`` up to the next block of this level."""
    return F.struct(level.cast("int").alias("level"), index.cast("long").alias("index"))


def blocks_within(first: Column, last: Column) -> Column:
    """The blocks that together hold each number from ``first`` to ``last`` once.

    There are at most two of a size, so the array grows with the logarithm of the stretch.
    """
    def of_level(level: Column) -> Column:
        size = F.pow(F.lit(2.0), level)
        start, end = F.ceil(first / size), F.floor((last + 1) / size)
        # What is left between an odd start and an odd end is made up of larger blocks.
        return F.array(F.when((start < end) & (start % 2 == 1), _block(level, start)),
                       F.when((start < end) & (end % 2 == 1), _block(level, end - 1)))

    levels = F.sequence(F.lit(0), F.floor(F.log2(last - first + 1)).cast("int"))
    return F.array_compact(F.flatten(F.transform(levels, of_level)))


def blocks_around(number: Column, highest: Column) -> Column:
    """Every block that holds ``number``, for stretches of numbers from 1 to ``highest``."""
    levels = F.sequence(F.lit(0), F.floor(F.log2(highest)).cast("int"))
    return F.transform(levels, lambda level: _block(level, F.floor(number / F.pow(F.lit(2.0), level))))
