"""Row changes as pure DataFrame functions: upsert, column merge, insert-only,
update and delete.

Each function takes the current rows and returns the new rows; persisting the
result (and touching only the partitions that changed) is the job of
:mod:`paddock.sinks.tables`.  Keys compare with plain ``=``, so a NULL key never
matches anything: such source rows are always inserted and such target rows
are never replaced.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class DuplicateKeyError(ValueError):
    """A merge source holds one non-NULL key more than once."""


def _on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k] == right[k]
        cond = c if cond is None else cond & c
    return cond


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys that occur more than once, with their row counts (NULLs group together)."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col("row_count") > 1))


def check_unique_keys(source: DataFrame, keys: Sequence[str]) -> None:
    """Raises :class:`DuplicateKeyError` if a non-NULL key repeats in ``source``."""
    filled = source
    for k in keys:
        filled = filled.where(F.col(k).isNotNull())
    dup = duplicate_keys(filled.select(*keys), keys).limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"merge source repeats key {dup[0].asDict()}")


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Source rows replace target rows with the same key; other rows of both stay.

    An anti join drops the replaced target rows, then the source is appended.
    The source must not repeat a non-NULL key (see :func:`check_unique_keys`).
    """
    kept = target.join(source.select(*keys), list(keys), "left_anti")
    return kept.unionByName(source.select(*target.columns))


def upsert_within(target: DataFrame, source: DataFrame, keys: Sequence[str], within: str,
                  match_nulls: bool = False) -> DataFrame:
    """:func:`upsert` for rows that are stored by ``within``, a column that the keys determine.

    Rows are dealt out once, by that column, and can be written by it where they are.  A key may
    repeat in the source: all its rows replace all those of the target.  With ``match_nulls``, a
    NULL key is one like any other.
    """
    rows = (target.withColumn("__new", F.lit(0))
            .unionByName(source.select(*target.columns).withColumn("__new", F.lit(1)))
            .repartition(within))
    newest = F.max("__new").over(Window.partitionBy(within, *keys))
    kept = F.col("__new") == F.col("__newest")
    if not match_nulls:
        for k in keys:
            kept = kept | F.col(k).isNull()
    return rows.withColumn("__newest", newest).where(kept).select(*target.columns)


def missing_rows(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Source rows whose key the target lacks."""
    return source.join(target.select(*keys), list(keys), "left_anti").select(*target.columns)


def insert_missing(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Adds only source rows whose key the target lacks; matched rows are untouched."""
    return target.unionByName(missing_rows(target, source, keys))


def merge_columns(target: DataFrame, source: DataFrame, keys: Sequence[str],
                  update: Mapping[str, Column], insert: Mapping[str, Column]) -> DataFrame:
    """A keyed merge that sets chosen columns.

    ``update`` maps target columns to expressions over ``src.*`` applied when a
    key matches; other columns keep their values.  ``insert`` maps target
    columns to expressions over ``src.*`` for unmatched source rows; columns it
    leaves out are NULL.  Expressions refer to the source as ``src``.
    """
    tgt = target.withColumn("__in_target", F.lit(True)).alias("tgt")
    src = source.withColumn("__in_source", F.lit(True)).alias("src")
    cond = None
    for k in keys:
        c = F.col(f"tgt.{k}") == F.col(f"src.{k}")
        cond = c if cond is None else cond & c
    joined = tgt.join(src, cond, "full_outer")
    in_t = F.col("tgt.__in_target").isNotNull()
    in_s = F.col("src.__in_source").isNotNull()
    cols = []
    for field in target.schema.fields:
        name = field.name
        old = F.col(f"tgt.{name}")
        matched = update.get(name, old)
        inserted = insert.get(name, F.lit(None))
        value = (F.when(in_t & in_s, matched.cast(field.dataType))
                 .when(in_t, old)
                 .otherwise(inserted.cast(field.dataType)))
        cols.append(value.alias(name))
    return joined.select(*cols)


def update_where(df: DataFrame, predicate: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Sets columns where ``predicate`` is true; all assignments see the old values.

    Rows where the predicate is false or NULL keep every value.
    """
    hit = F.coalesce(predicate, F.lit(False))
    cols = []
    for field in df.schema.fields:
        if field.name in assignments:
            new = assignments[field.name].cast(field.dataType)
            cols.append(F.when(hit, new).otherwise(F.col(field.name)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Removes rows where ``predicate`` is true; rows where it is NULL stay."""
    return df.where(~F.coalesce(predicate, F.lit(False)))


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key (NULL keys group together), the first in ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("__rn", F.row_number().over(w))
            .where(F.col("__rn") == 1).drop("__rn"))
