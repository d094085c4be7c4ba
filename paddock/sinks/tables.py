"""Persisted tables: whole replacement, partition replacement and keyed merges.

Fact tables are partitioned by a coarse function of their key (a range of
race ids), so an incremental delivery rewrites only the few partitions it
touches and every other partition keeps its files.

Beside each table lies a small state file with its schema, which is written
when the first load is complete.  A folder without one is an interrupted
first load and counts as missing.  Reading with the stored schema keeps the
types of partition columns and works for tables without any file.

A merge reads the table it rewrites, so the new contents of the touched
partitions are first written to a staging folder.  The state file names that
folder until every partition is replaced: if a run stops in between, the next
read or write of the table repeats the replacement from the staged copy.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.operators import merge as M
from paddock.sinks import files

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


# -- state -------------------------------------------------------------------
def _state_path(path: str) -> str:
    return f"{path}.state"


def _state(spark: SparkSession, path: str) -> dict | None:
    text = files.read_text(spark, _state_path(path))
    return json.loads(text) if text else None


def _save_state(spark: SparkSession, path: str, schema: T.StructType,
                partition_by: str | None, replacing: dict | None = None) -> None:
    files.write_text(spark, _state_path(path), json.dumps(
        {"schema": schema.jsonValue(), "partition_by": partition_by, "replacing": replacing}))


def exists(spark: SparkSession, path: str) -> bool:
    """True once the table's first load is complete."""
    return _state(spark, path) is not None


def layout(spark: SparkSession, path: str) -> tuple[T.StructType, str | None]:
    """The table's schema and partition column."""
    state = _state(spark, path)
    return T.StructType.fromJson(state["schema"]), state["partition_by"]


# -- whole tables --------------------------------------------------------------
def _gathered(df: DataFrame, partition_by: str | None, dealt: bool) -> DataFrame:
    # Rows of a partition meet in few tasks, so it gets few files; large ones are split.
    return df.hint("rebalance", partition_by) if partition_by and not dealt else df


def overwrite(df: DataFrame, path: str, partition_by: str | None = None,
              dealt: bool = False) -> None:
    """Replaces a table (all partitions) with ``df``.

    Rows that were ``dealt`` out by the partition column already aren't shuffled again.
    """
    writer = _gathered(df, partition_by, dealt).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by).option("partitionOverwriteMode", "static")
    writer.parquet(path)
    _save_state(df.sparkSession, path, df.schema, partition_by)


def read(spark: SparkSession, path: str, hide: Sequence[str] = ()) -> DataFrame:
    """Current rows of a table; ``hide`` drops storage-only partition columns."""
    state = _state(spark, path)
    if state is None:
        raise FileNotFoundError(f"{path} holds no complete table")
    if state["replacing"]:
        _replace(spark, path, state)
    schema = T.StructType.fromJson(state["schema"])
    return spark.read.schema(schema).parquet(path).select(
        *(c for c in schema.fieldNames() if c not in hide))


def stage(spark: SparkSession, df: DataFrame, staging_root: str,
          partition_by: str | None = None, dealt: bool = False) -> tuple[DataFrame, str]:
    """Writes ``df`` to a fresh staging folder and returns it re-read (lineage cut)."""
    path = files.unique_child(staging_root, "stage")
    writer = _gathered(df, partition_by, dealt).write
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns), path


# -- partitions ----------------------------------------------------------------
def _replace(spark: SparkSession, path: str, state: dict) -> None:
    """Puts staged partitions in place; repeating it after a stop gives the same table."""
    schema, by = T.StructType.fromJson(state["schema"]), state["partition_by"]
    rows = spark.read.schema(schema).parquet(state["replacing"]["staged"])
    # Staged by partition, so copying the files leaves about as many.
    (rows.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(by).parquet(path))
    # A dynamic overwrite leaves partitions alone that get no rows.
    nothing = spark.createDataFrame([], T.StructType([f for f in schema.fields if f.name != by]))
    for value in state["replacing"]["emptied"]:
        name = NULL_PARTITION if value is None else value
        nothing.write.mode("overwrite").parquet(f"{path}/{by}={name}")
    _save_state(spark, path, schema, by)


def replace_partitions(spark: SparkSession, df: DataFrame, path: str, staging_root: str,
                       emptied: Sequence = (), dealt: bool = False) -> None:
    """Replaces the partitions that ``df`` has rows for and empties those listed."""
    schema, by = layout(spark, path)
    _, staged = stage(spark, df.select(*schema.fieldNames()), staging_root, by, dealt)
    replacing = {"staged": staged, "emptied": list(emptied)}
    _save_state(spark, path, schema, by, replacing)
    _replace(spark, path, _state(spark, path))
    files.remove_own(spark, staged)


def partition_values(rows: DataFrame, partition_by: str) -> list:
    """The partitions these rows belong to: metadata, one value per partition."""
    return [r[0] for r in rows.select(partition_by).distinct().collect()]


def in_partitions(rows: DataFrame, partition_by: str, values: Sequence) -> DataFrame:
    """Only these partitions' rows; the literal filter prunes the Parquet scan."""
    keep = F.col(partition_by).isin([v for v in values if v is not None])
    return rows.where(keep | F.col(partition_by).isNull() if None in values else keep)


# -- row changes -----------------------------------------------------------------
def upsert_table(spark: SparkSession, source: DataFrame, path: str, keys: Sequence[str],
                 partition_by: str, staging_root: str, check_unique: bool = True,
                 stored: bool = False, dealt: bool = False, match_nulls: bool = False) -> list:
    """Keyed upsert into a partitioned table; the first load creates the table.

    ``source`` must already carry the partition column, which must be a
    function of the keys, so that a key never moves between partitions.  Only
    partitions that receive source rows are read and rewritten; returns them.
    The source is computed once: its rows are staged unless they come from a
    ``stored`` table.  ``dealt``: see :func:`overwrite`; ``match_nulls``: see
    :func:`paddock.operators.merge.upsert_within`.
    """
    if not exists(spark, path):
        if check_unique:
            M.check_unique_keys(source, keys)
        overwrite(source, path, partition_by, dealt)
        return partition_values(read(spark, path), partition_by)
    staged = None
    if not stored:
        source, staged = stage(spark, source, staging_root)
    if check_unique:
        M.check_unique_keys(source, keys)
    touched = partition_values(source, partition_by)
    if touched:
        target = read(spark, path)
        merged = M.upsert_within(in_partitions(target, partition_by, touched), source, keys,
                                 partition_by, match_nulls)
        replace_partitions(spark, merged, path, staging_root, dealt=True)
    if staged:
        files.remove_own(spark, staged)
    return touched


def insert_missing_rows(table: str, rows: DataFrame, keys: Sequence[str]) -> None:
    """Appends the rows whose key a declared table lacks; those that it has stay as they are.

    ``rows`` need the table's columns, in any order.  Repeating it adds nothing.
    """
    M.check_unique_keys(rows, keys)
    M.missing_rows(rows.sparkSession.table(table), rows, keys).write.insertInto(table)


def merge_table(spark: SparkSession, source: DataFrame, path: str, keys: Sequence[str],
                update: dict[str, Column], insert: dict[str, Column], partition_by: str,
                staging_root: str, empty_target: Callable[[], DataFrame],
                check_unique: bool = True) -> None:
    """Column-wise keyed merge (see :func:`paddock.operators.merge.merge_columns`)."""
    source, staged = stage(spark, source, staging_root)
    if check_unique:
        M.check_unique_keys(source, keys)
    if not exists(spark, path):
        overwrite(empty_target(), path, partition_by)
    touched = partition_values(source, partition_by)
    if touched:
        current = in_partitions(read(spark, path), partition_by, touched)
        replace_partitions(spark, M.merge_columns(current, source, keys, update, insert), path,
                           staging_root)
    files.remove_own(spark, staged)


def delete_from_table(spark: SparkSession, path: str, predicate: Column,
                      staging_root: str) -> int:
    """Deletes rows matching ``predicate``; only partitions with such a row are rewritten.

    Returns the number of deleted rows.
    """
    target, (_, by) = read(spark, path), layout(spark, path)
    hit = F.coalesce(predicate, F.lit(False))
    stats = (target.groupBy(by).agg(F.count_if(hit).alias("deleted"), F.count(F.lit(1)).alias("n"))
             .where(F.col("deleted") > 0).collect())
    if stats:
        kept = M.delete_where(in_partitions(target, by, [r[by] for r in stats]), predicate)
        replace_partitions(spark, kept, path, staging_root,
                           emptied=[r[by] for r in stats if r["deleted"] == r["n"]])
    return sum(r["deleted"] for r in stats)


def update_table(spark: SparkSession, path: str, predicate: Column,
                 assignments: dict[str, Column], staging_root: str) -> None:
    """Sets columns where ``predicate`` holds, rewriting only partitions with a hit."""
    target, (_, by) = read(spark, path), layout(spark, path)
    touched = partition_values(target.where(F.coalesce(predicate, F.lit(False))), by)
    if touched:
        changed = M.update_where(in_partitions(target, by, touched), predicate, assignments)
        replace_partitions(spark, changed, path, staging_root)
