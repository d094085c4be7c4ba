"""What each delivery added, changed and removed in the processed tables.

A delivery replaces a dimension whole and upserts a fact table, so the rows that it met are known
from the deliveries before it.  Each key's rows are compared in date order, in one shuffle per
table; nothing is loaded again.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.plans.ingest import DATASET_SPECS, Batch, processed_rows

#: Columns that tell about the load, not about the data.
LOAD_COLUMNS = ("ingestion_date", "data_source", "datasource", "env", "file_date")
NUMBER = "__delivery"


def _counts(rows: DataFrame, keys: Sequence[str], whole: bool) -> DataFrame:
    """Per delivery number: keys sent, new and changed ones, and those the next one lacks."""
    values = [c for c in rows.columns if c not in (*keys, *LOAD_COLUMNS, NUMBER)]
    of_key = Window.partitionBy(*keys).orderBy(NUMBER)
    compared = rows.where(~_any(F.col(k).isNull() for k in keys)).select(
        NUMBER, *values, F.lag(F.struct(NUMBER, *values)).over(of_key).alias("__before"),
        F.lead(NUMBER).over(of_key).alias("__next"))
    known = F.col("__before").isNotNull()
    if whole:
        known &= F.col("__before")[NUMBER] == F.col(NUMBER) - 1
    known = F.coalesce(known, F.lit(False))
    differs = {c: known & ~F.col(c).eqNullSafe(F.col("__before")[c]) for c in values}
    names = F.array(*[F.when(F.bool_or(differs[c]), F.lit(c)) for c in sorted(values)])
    return compared.groupBy(NUMBER).agg(
        F.count(F.lit(1)).alias("sent"), F.count_if(~known).alias("added"),
        F.count_if(_any(differs.values())).alias("changed"),
        F.count_if(~F.col("__next").eqNullSafe(F.col(NUMBER) + 1)).alias("dropped"),
        F.array_compact(names).alias("changed_columns"))


def _any(conditions) -> Column:
    return reduce(Column.__or__, conditions)


def delivery_changes(spark: SparkSession, source) -> DataFrame:
    """One row per delivery of ``source`` and processed table, also if nothing changed.

    Rows are matched by the table's key, and those with a null in it ignored.  Values are compared
    exactly, nulls being equal.
    """
    dates = source.deliveries()
    tables = []
    for name, spec in DATASET_SPECS.items():
        rows = reduce(DataFrame.unionByName, [
            processed_rows(source.read(name, d), name, Batch(d)).withColumn(NUMBER, F.lit(n))
            for n, d in enumerate(dates)])
        numbers = spark.createDataFrame(list(enumerate(dates)), f"{NUMBER} int, file_date string")
        tables.append(numbers.join(_counts(rows, spec.keys, not spec.fact), NUMBER, "left").select(
            "*", F.lit(name).alias("table_name"), F.lit(not spec.fact).alias("whole")))
    # One row per delivery and table from here on.
    in_order = Window.partitionBy("table_name").orderBy(NUMBER)
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)

    def number(column: Column) -> Column:
        return F.coalesce(column, F.lit(0)).cast("long")

    before = number(F.when(F.col("whole"), F.lag("sent").over(in_order))
                    .otherwise(F.sum("added").over(earlier)))
    removed = number(F.when(F.col("whole"), F.lag("dropped").over(in_order)))
    return reduce(DataFrame.unionByName, tables).select(
        "file_date", "table_name", number(F.col("added")).alias("added"), removed.alias("removed"),
        number(F.col("changed")).alias("changed"),
        (before - removed - number(F.col("changed"))).alias("unchanged"),
        F.coalesce("changed_columns", F.array().cast("array<string>")).alias("changed_columns"))
