"""Versions of a table whose rows have no key, kept as signed row counts in one plain table.

A version adds rows with a count above zero and takes others away with one below.  The table as
of a version is every row whose counts up to there sum to more than zero, as often as that sum
says, so repeated rows stay repeated.  Each version is one partition that is written whole:
repeating an interrupted change replaces what it left behind.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.operators import merge as M

VERSION, OPERATION, COUNT = "__version", "__operation", "__count"


class VersionedRows:
    """A table at ``path`` with columns ``schema``; one writer at a time."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema

    def changes(self) -> DataFrame:
        """Every version's counted rows; a row without values and a count of 0 marks a version."""
        extra = [T.StructField(OPERATION, T.StringType()), T.StructField(COUNT, T.LongType()),
                 T.StructField(VERSION, T.LongType())]
        return self.spark.read.schema(T.StructType(self.schema.fields + extra)).parquet(self.path)

    def _counted(self, version: int) -> DataFrame:
        names = self.schema.fieldNames()
        return (self.changes().where(F.col(VERSION) <= version).groupBy(*names)
                .agg(F.sum(COUNT).alias(COUNT)).where(F.col(COUNT) > 0))

    def as_of(self, version: int) -> DataFrame:
        """The rows right after ``version`` was written."""
        copies = F.explode(F.sequence(F.lit(1).cast("long"), F.col(COUNT)))
        return self._counted(version).withColumn("__copy", copies).select(*self.schema.fieldNames())

    def _write(self, version: int, operation: str, *counted: DataFrame) -> None:
        names = self.schema.fieldNames()
        mark = self.spark.range(1).select(
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in self.schema],
            F.lit(0).cast("long").alias(COUNT))
        rows = reduce(DataFrame.unionByName, [c.select(*names, COUNT) for c in counted], mark)
        (rows.withColumn(OPERATION, F.lit(operation))
         .write.mode("overwrite").parquet(f"{self.path}/{VERSION}={version}"))

    def write(self, rows: DataFrame) -> None:
        """Version 0: the table's first rows."""
        names = self.schema.fieldNames()
        self._write(0, "WRITE", rows.groupBy(*names).agg(F.count(F.lit(1)).alias(COUNT)))

    def update(self, version: int, predicate: Column, assignments: Mapping[str, Column]) -> None:
        """Sets columns where ``predicate`` holds, as ``version``."""
        old = self._counted(version - 1).where(predicate)
        self._write(version, "UPDATE", old.withColumn(COUNT, -F.col(COUNT)),
                    M.update_where(old, predicate, assignments))

    def delete(self, version: int, predicate: Column) -> None:
        """Deletes the rows where ``predicate`` holds, as ``version``."""
        self._write(version, "DELETE",
                    self._counted(version - 1).where(predicate).withColumn(COUNT, -F.col(COUNT)))

    def restore(self, version: int, earlier: int) -> None:
        """Gives the table the rows of an ``earlier`` version again, as ``version``."""
        undone = self.changes().where(F.col(VERSION).between(earlier + 1, version - 1))
        self._write(version, "RESTORE", undone.groupBy(*self.schema.fieldNames())
                    .agg((-F.sum(COUNT)).alias(COUNT)).where(F.col(COUNT) != 0))

    def history(self) -> DataFrame:
        """``version, operation, changed_rows``: what each version did to how many rows."""
        added, removed = (F.sum(F.greatest(F.col(COUNT) * sign, F.lit(0))) for sign in (1, -1))
        return (self.changes().groupBy(F.col(VERSION).alias("version"), F.col(OPERATION).alias("operation"))
                .agg(F.greatest(added, removed).alias("changed_rows")))
