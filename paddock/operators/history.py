"""What happened to each key of a table, kept as one plain table of changes.

A version holds the changed keys with their new values, and for each whether it was inserted,
updated or deleted.  The table as of a version is each key's latest change up to there, unless
that is a delete.  Each version is one partition that is written whole: repeating an interrupted
change replaces what it left behind.
"""

from __future__ import annotations

import time
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.operators import merge as M

VERSION, OPERATION, CHANGED_AT, CHANGE = "__version", "__operation", "__changed_at", "__change"
EXPIRED = "EXPIRED"


class HistoryError(ValueError):
    """A version or time outside the retained history was requested."""


class KeyedChanges:
    """A table at ``path`` with columns ``schema`` and unique ``keys`` without nulls.

    One writer at a time; versions count up from 0.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str]):
        self.spark, self.path, self.schema, self.keys = spark, path.rstrip("/"), schema, list(keys)

    # -- reading ------------------------------------------------------------
    def changes(self) -> DataFrame:
        """Every retained change; each version also has one row without values or a change."""
        extra = [T.StructField(CHANGE, T.StringType()), T.StructField(OPERATION, T.StringType()),
                 T.StructField(CHANGED_AT, T.TimestampType()), T.StructField(VERSION, T.LongType())]
        return self.spark.read.schema(T.StructType(self.schema.fields + extra)).parquet(self.path)

    def history(self) -> DataFrame:
        """One row per retained version: what it did to how many keys, and when."""
        counts = [F.count_if(F.col(CHANGE) == change).alias(f"rows_{change}{end}")
                  for change, end in (("insert", "ed"), ("update", "d"), ("delete", "d"))]
        return (self.changes().where(F.col(OPERATION) != EXPIRED)
                .groupBy(F.col(VERSION).alias("version"), F.col(OPERATION).alias("operation"),
                         F.col(CHANGED_AT).alias("changed_at"))
                .agg(*counts)
                .select("version", "operation", "rows_inserted", "rows_updated", "rows_deleted",
                        "changed_at"))

    def _written_at(self, version: int) -> int:
        """When a retained version was written, in microseconds."""
        at = (self.changes().where((F.col(VERSION) == version) & (F.col(OPERATION) != EXPIRED))
              .agg(F.max(F.unix_micros(CHANGED_AT))).first()[0])
        if at is None:
            raise HistoryError(f"{self.path} has no version {version}")
        return at

    def _state(self, version: int) -> DataFrame:
        latest = (self.changes().where((F.col(VERSION) <= version) & F.col(CHANGE).isNotNull())
                  .groupBy(*[F.col(k).alias(f"__key_{k}") for k in self.keys])
                  .agg(F.max_by(F.struct(*self.schema.fieldNames(), CHANGE), VERSION).alias("row")))
        return latest.where(F.col(f"row.{CHANGE}") != "delete").select(
            *[F.col("row")[name].alias(name) for name in self.schema.fieldNames()])

    def as_of(self, version: int) -> DataFrame:
        """The rows right after ``version`` was written."""
        self._written_at(version)
        return self._state(version)

    def as_of_time(self, moment: datetime) -> DataFrame:
        """The rows of the latest version written at or before ``moment``."""
        expired = F.col(OPERATION) == EXPIRED
        told = F.col(CHANGED_AT) <= F.lit(moment)
        version, forgotten = self.changes().agg(
            F.max(F.when(told & ~expired, F.col(VERSION))), F.bool_or(expired & ~told)).first()
        if version is None or forgotten:
            raise HistoryError(f"{moment} is before the retained history of {self.path}")
        return self._state(version)

    # -- writing ------------------------------------------------------------
    def _write(self, version: int, operation: str, rows: DataFrame | None = None) -> None:
        # Times rise with the version even if a clock is set back.
        at = time.time_ns() // 1000
        if version:
            at = max(at, self._written_at(version - 1) + 1)
        names = [*self.schema.fieldNames(), CHANGE]
        mark = self.spark.range(1).select(
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in self.schema],
            F.lit(None).cast("string").alias(CHANGE))
        (mark if rows is None else mark.unionByName(rows.select(*names))).select(
            *names, F.lit(operation).alias(OPERATION),
            F.timestamp_micros(F.lit(at)).alias(CHANGED_AT)
        ).write.mode("overwrite").parquet(f"{self.path}/{VERSION}={version}")

    def create(self) -> None:
        """Version 0: no rows."""
        self._write(0, "CREATE")

    def start(self, rows: DataFrame) -> None:
        """Version 0: the rows of a plain table."""
        _check_key(rows, self.keys)
        self._write(0, "CONVERT", rows.withColumn(CHANGE, F.lit("insert")))

    def merge(self, version: int, source: DataFrame, update: Mapping[str, Column],
              insert: Mapping[str, Column]) -> None:
        """A keyed merge as ``version`` (see :func:`paddock.operators.merge.merge_columns`)."""
        _check_key(source, self.keys)
        touched = self._state(version - 1).join(source.select(*self.keys), self.keys, "left_semi")
        rows = M.merge_columns(touched.withColumn(CHANGE, F.lit("")), source, self.keys,
                               {**update, CHANGE: F.lit("update")},
                               {**insert, CHANGE: F.lit("insert")})
        self._write(version, "MERGE", rows)

    def delete(self, version: int, predicate: Column) -> None:
        """Deletes the rows where ``predicate`` holds, as ``version``."""
        self._write(version, "DELETE", self._state(version - 1).where(predicate)
                    .withColumn(CHANGE, F.lit("delete")))

    def restore_missing(self, version: int, earlier: int) -> None:
        """Inserts rows of an ``earlier`` version whose key is missing, as ``version``."""
        missing = M.missing_rows(self._state(version - 1), self.as_of(earlier), self.keys)
        self._write(version, "RESTORE", missing.withColumn(CHANGE, F.lit("insert")))

    def expire(self, cutoff: datetime) -> None:
        """Forgets every state that had been replaced by ``cutoff``; later ones stay readable.

        The state of the latest version written by then is stored with that version before older
        versions give up their rows, so a run that stops in between can be repeated.
        """
        written = (self.history().where(F.col("changed_at") <= F.lit(cutoff))
                   .select("version", "operation", "changed_at").orderBy("version").collect())
        if len(written) < 2:
            return
        *older, base = written
        (self._state(base["version"]).select(
            "*", F.lit("keep").alias(CHANGE), F.lit(base["operation"]).alias(OPERATION),
            F.lit(base["changed_at"]).alias(CHANGED_AT))
         .write.mode("append").parquet(f"{self.path}/{VERSION}={base['version']}"))
        emptied = self.spark.createDataFrame([(r["version"],) for r in older], f"{VERSION} long")
        (emptied.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in self.schema],
                        F.lit(None).cast("string").alias(CHANGE), F.lit(EXPIRED).alias(OPERATION),
                        F.lit(cutoff).alias(CHANGED_AT), VERSION)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(VERSION).parquet(self.path))


def _check_key(rows: DataFrame, keys: Sequence[str]) -> None:
    missing = F.greatest(*[F.col(k).isNull() for k in keys], F.lit(False))
    if rows.where(missing).limit(1).count():
        raise M.DuplicateKeyError(f"key {list(keys)} has NULL values")
    M.check_unique_keys(rows, keys)
