"""Where dated deliveries come from.

A *delivery* is everything the feed sent on one ``file_date``.  Two layouts are
supported, both read with the fixed schemas of :mod:`paddock.schemas` and both
returning the source columns followed by ``file_date``:

* :class:`LineTables` - one Parquet table of lines per dataset, every line
  stamped with its ``file_date``.  The date filter is pushed into the scan.
* :class:`FeedFolders` - the feed's own files, ``<root>/<file_date>/...``:
  CSV with a header (circuits, races), JSON lines (constructors, drivers,
  results), one multi-line JSON document (pit stops), a folder of headerless
  CSV parts (lap times) and a folder of multi-line JSON documents (qualifying).
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.schemas import DATASETS, SOURCE_SCHEMAS, line_schema
from paddock.sinks import files


@dataclass(frozen=True)
class FeedFile:
    """How one dataset is laid out inside a delivery folder."""

    relative_path: str
    fmt: str  # csv or json
    header: bool = False
    multi_line: bool = False

    @property
    def writing(self) -> dict[str, str]:
        """Options with which Spark writes such a file so that every value survives.

        CSV doubles quotes inside values, keeps outer spaces and line breaks, and tells an
        empty text (``""``) from a null (nothing).
        """
        if self.fmt == "json":
            return {"multiLine": str(self.multi_line).lower()}
        return {"header": str(self.header).lower(), "multiLine": "true", "lineSep": "\n",
                "escape": '"', "ignoreLeadingWhiteSpace": "false",
                "ignoreTrailingWhiteSpace": "false"}

    @property
    def options(self) -> dict[str, str]:
        """Options with which Spark reads it back."""
        # What the reader takes for a null must differ from an empty text; no text is this one.
        return self.writing | ({"nullValue": "\uffff"} if self.fmt == "csv" else {})


# The feed's file names and formats per dataset.
FEED_FILES: dict[str, FeedFile] = {
    "circuits": FeedFile("circuits.csv", "csv", header=True),
    "races": FeedFile("races.csv", "csv", header=True),
    "constructors": FeedFile("constructors.json", "json"),
    "drivers": FeedFile("drivers.json", "json"),
    "results": FeedFile("results.json", "json"),
    "pit_stops": FeedFile("pit_stops.json", "json", multi_line=True),
    "lap_times": FeedFile("lap_times", "csv"),
    "qualifying": FeedFile("qualifying", "json", multi_line=True),
}


class LineTables:
    """Deliveries kept as Parquet tables of lines, ``<root>/<dataset>.parquet``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, dataset: str) -> str:
        return f"{self.root}/{dataset}.parquet"

    def lines(self, dataset: str) -> DataFrame:
        """Every line of every delivery of one dataset."""
        return self.spark.read.schema(line_schema(dataset)).parquet(self.path(dataset))

    def deliveries(self) -> list[str]:
        """The date of every delivery that any dataset has lines of, in order."""
        dates = reduce(DataFrame.unionByName,
                       [self.lines(d).select("file_date").distinct() for d in DATASETS])
        return sorted(r[0] for r in dates.distinct().collect() if r[0] is not None)

    def read(self, dataset: str, file_date: str) -> DataFrame:
        """The lines of one delivery; the date predicate reaches the Parquet scan."""
        # As a constant, the date need not travel with each line.
        return (self.lines(dataset).where(F.col("file_date") == F.lit(file_date))
                .withColumn("file_date", F.lit(file_date)))


class FeedFolders:
    """Deliveries in the feed's own file formats under ``<root>/<file_date>/``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, dataset: str, file_date: str) -> str:
        return f"{self.root}/{file_date}/{FEED_FILES[dataset].relative_path}"

    def deliveries(self) -> list[str]:
        """The date of every delivery folder, in order."""
        return sorted(name for name in files.list_dirs(self.spark, self.root)
                      if re.fullmatch(r"\d{4}-\d{2}-\d{2}", name))

    def reader(self, dataset: str):
        spec = FEED_FILES[dataset]
        return (self.spark.read.schema(SOURCE_SCHEMAS[dataset]).format(spec.fmt)
                .options(**spec.options))

    def read(self, dataset: str, file_date: str) -> DataFrame:
        df = self.reader(dataset).load(self.path(dataset, file_date))
        return df.withColumn("file_date", F.lit(file_date))


def register_raw_tables(spark: SparkSession, source: LineTables | FeedFolders, file_date: str,
                        database: str = "raw") -> DataFrame:
    """Exposes one delivery of all eight datasets to SQL as ``<database>.<dataset>``.

    Nothing is copied: feed files become external tables over the delivery's
    folder, Parquet line tables become views that filter to the delivery.
    Registering a later delivery replaces the earlier registration.  Returns
    one row per dataset with the delivery's line count.
    """
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", file_date):
        raise ValueError(f"not a delivery date: {file_date!r}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    existing = {t.name: t.tableType for t in spark.catalog.listTables(database)}
    counts = []
    for dataset in DATASETS:
        name = f"{database}.{dataset}"
        if dataset in existing:
            kind = "VIEW" if existing[dataset] == "VIEW" else "TABLE"
            spark.sql(f"DROP {kind} IF EXISTS {name}")
        if isinstance(source, FeedFolders):
            spec = FEED_FILES[dataset]
            spark.catalog.createTable(
                name, path=source.path(dataset, file_date), source=spec.fmt,
                schema=SOURCE_SCHEMAS[dataset], **spec.options)
            table = spark.table(name).withColumn("file_date", F.lit(file_date))
        else:
            cols = ", ".join(f"`{f.name}`" for f in line_schema(dataset).fields)
            spark.sql(
                f"CREATE OR REPLACE VIEW {name} AS SELECT {cols} "
                f"FROM parquet.`{source.path(dataset)}` WHERE file_date = '{file_date}'")
            table = spark.table(name)
        counts.append(table.groupBy().count()
                      .select(F.lit(dataset).alias("dataset"),
                              F.col("count").alias("row_count")))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
