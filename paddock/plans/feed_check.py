"""Compares delivered feed files with the columns and types that loading expects.

A permissive reader turns a value of the wrong type into a null and binds CSV columns by place,
so a faulty file loads without an error and silently loses data.  These checks read the files as
plain text beside the expected types and report where that would happen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.schemas import DATASETS, SOURCE_SCHEMAS
from paddock.sources.deliveries import FEED_FILES, FeedFolders

ISSUES_SCHEMA = ("file_date string, table_name string, column_name string, issue string, "
                 "affected_lines bigint")


def _unreadable(schema: T.StructType, plain: dict[str, Column], typed: Column) -> Column:
    """Names of the columns whose text is there but gives no value of the expected type."""
    return F.array_compact(F.array(*[
        F.when(text.isNotNull() & typed[name].isNull(), F.lit(name))
        for name, text in plain.items() if name in schema.fieldNames()]))


def _json_lines(feed: FeedFolders, dataset: str, file_date: str) -> DataFrame:
    schema, spec = SOURCE_SCHEMAS[dataset], FEED_FILES[dataset]
    path = feed.path(dataset, file_date)
    text = feed.spark.read.text(path, wholetext=spec.multi_line)
    if spec.multi_line:  # one document, an array of objects
        text = text.select(F.explode(F.from_json("value", "array<variant>")).alias("value")).select(
            F.to_json("value").alias("value"))
    known = {name.lower(): name for name in schema.fieldNames()}
    # Names are matched without regard to case, as Spark's reader is told to as well.
    fields = F.transform_keys(F.from_json("value", "map<string,string>"), lambda k, _: F.coalesce(
        F.create_map(*[F.lit(x) for pair in known.items() for x in pair])[F.lower(k)], k))
    lines = text.select(fields.alias("fields"), F.from_json("value", schema).alias("typed"))
    plain = {name: F.col("fields")[name] for name in schema.fieldNames()}
    return lines.select(F.coalesce(F.map_keys("fields"), F.array()).alias("present"),
                        _unreadable(schema, plain, F.col("typed")).alias("unreadable"))


def _csv_lines(feed: FeedFolders, dataset: str, file_date: str) -> tuple[DataFrame, list[str]]:
    """The lines, and the file's columns in order."""
    schema, spec = SOURCE_SCHEMAS[dataset], FEED_FILES[dataset]
    lines = feed.spark.read.options(**spec.options).csv(feed.path(dataset, file_date))
    names = schema.fieldNames()
    if not spec.header:  # columns without a name are known by their place
        found = [names[i] if i < len(names) else c for i, c in enumerate(lines.columns)]
    else:
        known = {name.lower(): name for name in names}
        found = [known.get(c.lower(), c) for c in lines.columns]
    lines = lines.toDF(*found)
    own = T.StructType([schema[c] for c in found if c in names])
    again = F.to_csv(F.struct(*own.fieldNames()), spec.writing | {"header": "false"})
    typed = F.from_csv(again, F.lit(own.toDDL()), spec.options | {"header": "false"})
    lines = lines.withColumn("typed", typed)
    plain = {c: F.col(c) for c in own.fieldNames()}
    return lines.select(F.array(*map(F.lit, found)).alias("present"),
                        _unreadable(schema, plain, F.col("typed")).alias("unreadable")), found


def tallies(lines: DataFrame) -> DataFrame:
    """``kind, column, count``: in how many lines a column is present or unreadable, and all lines.

    Most lines are alike, so they are counted before their columns become rows.
    """
    def marked(kind: str) -> Column:
        return F.transform(kind, lambda c: F.struct(F.lit(kind).alias("kind"), c.alias("column")))

    line = F.array(F.struct(F.lit("line").alias("kind"), F.lit("").alias("column")))
    marks = F.concat(line, marked("present"), marked("unreadable"))
    return (lines.groupBy("present", "unreadable").count().select("count", F.inline(marks))
            .groupBy("kind", "column").agg(F.sum("count").alias("count")))


def file_issues(feed: FeedFolders, dataset: str, file_date: str) -> list[tuple[str, str, int]]:
    """(column, issue, affected lines) of one dataset in one delivery.

    ``missing`` and ``extra`` columns and, in a CSV file with a header, columns ``moved`` to
    another place among those that are expected, affect every line; ``unreadable`` values only
    the lines that hold one.
    """
    expected, order = SOURCE_SCHEMAS[dataset].fieldNames(), None
    if FEED_FILES[dataset].fmt == "json":
        lines = _json_lines(feed, dataset, file_date)
    else:
        lines, order = _csv_lines(feed, dataset, file_date)
    # One row per column name found in the files.
    counts = {(r.kind, r.column): r["count"] for r in tallies(lines).collect()}
    total = counts.pop(("line", ""), 0)
    if not total:
        return []
    present = [c for kind, c in counts if kind == "present"]
    found = [(c, "missing", total) for c in expected if c not in present]
    found += [(c, "extra", total) for c in present if c not in expected]
    found += [(c, "unreadable", n) for (kind, c), n in counts.items() if kind == "unreadable"]
    if order and FEED_FILES[dataset].header:
        usual = [c for c in expected if c in order]
        found += [(c, "moved", total)
                  for c, other in zip((c for c in order if c in expected), usual, strict=True)
                  if c != other]
    return found


def feed_issues(feed: FeedFolders, file_dates: Sequence[str] | None = None,
                datasets: Sequence[str] = DATASETS) -> DataFrame:
    """One row per delivery, table, column and issue found; none for files as expected."""
    found = [(date, dataset, *issue) for date in file_dates or feed.deliveries()
             for dataset in datasets for issue in file_issues(feed, dataset, date)]
    return feed.spark.createDataFrame(found, ISSUES_SCHEMA)
