"""End-to-end loads: one delivery, all deliveries in date order, full reload.

A delivery runs the eight ingestion jobs and then refreshes the
presentation tables.  Deliveries must be loaded in date order, because the
last load wins.  A run that stops part-way is recovered by running the
interrupted delivery again from its first step: every step is an overwrite or
a keyed upsert, so repeating it leaves the same keyed rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.lakehouse import PRESENTATION, PROCESSED, Lakehouse
from paddock.plans import presentation as P
from paddock.plans.ingest import Batch, ingest
from paddock.schemas import DATASETS
from paddock.session import at_once
from paddock.sinks import files

PRESENTATION_TABLES = ("race_results", "driver_standings", "constructor_standings",
                       "calculated_race_results_merge")
#: What the presentation tables are made of.
PRESENTED_DATASETS = ("circuits", "races", "constructors", "drivers", "results")


def run_delivery(lake: Lakehouse, source, file_date: str, data_source: str = "feed",
                 now: datetime | None = None, ingest_only: bool = False,
                 register: bool = True, datasets: Sequence[str] = DATASETS) -> None:
    """Loads one delivery end to end: ingestion, then the presentation refresh.

    ``datasets`` other than :data:`PRESENTED_DATASETS` may be left out.
    """
    batch = Batch(file_date, data_source, now)
    steps = [partial(ingest, lake, source, dataset, batch) for dataset in datasets]
    touched = dict(zip(datasets, at_once(lake.spark, *steps), strict=True))
    if not ingest_only:
        refresh_presentation(lake, batch, touched["results"])
    if register:
        register_tables(lake)


def register_tables(lake: Lakehouse) -> None:
    """Points the catalog at every table the lakehouse has written."""
    lake.register_all({PROCESSED: DATASETS,
                       PRESENTATION: PRESENTATION_TABLES + ("calculated_race_results",)})


def refresh_presentation(lake: Lakehouse, batch: Batch, buckets: Sequence | None = None) -> None:
    """``buckets``: the partitions of results that hold the delivery, if known."""
    def results_and_standings() -> None:
        P.refresh_standings(lake, P.refresh_race_results(lake, batch, buckets))

    at_once(lake.spark, results_and_standings,
            partial(P.refresh_calculated_merge, lake, batch, buckets))


def load_deliveries(lake: Lakehouse, source, file_dates: Sequence[str],
                    data_source: str = "feed", reset: bool = False,
                    datasets: Sequence[str] = DATASETS) -> None:
    """Loads deliveries strictly in date order; ``reset`` starts from empty layers."""
    lake.create_layers(reset=reset)
    for d in sorted(file_dates):
        run_delivery(lake, source, d, data_source, register=False, datasets=datasets)
    register_tables(lake)


def table_sizes(lake: Lakehouse) -> DataFrame:
    """One row per written table with its row count."""
    parts = []
    for layer, names in ((PROCESSED, DATASETS), (PRESENTATION, PRESENTATION_TABLES)):
        for name in names:
            parts.append(lake.read(layer, name).groupBy().count()
                         .select(F.lit(name).alias("table_name"),
                                 F.col("count").alias("row_count")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


LOAD_LOG_SCHEMA = "run int, file_date string, table_name string, row_count bigint"


def load_log(lake: Lakehouse) -> DataFrame:
    """Which run loaded which delivery, and every table's rows right after it."""
    path = f"{lake.root}/load_log"
    if not files.exists(lake.spark, path):
        return lake.spark.createDataFrame([], LOAD_LOG_SCHEMA)
    return lake.spark.read.schema(LOAD_LOG_SCHEMA).parquet(path)


def load_new_deliveries(lake: Lakehouse, source, file_dates: Sequence[str],
                        data_source: str = "feed") -> list[str]:
    """Loads the deliveries among ``file_dates`` that no earlier run has logged, in date order.

    A delivery is logged when it is complete, so one that was interrupted is
    loaded again.  Returns what was loaded.
    """
    log = load_log(lake)
    done = {r[0] for r in log.select("file_date").distinct().collect()}
    new = sorted(set(file_dates) - done)
    if not new:
        return []
    run = (log.agg(F.max("run")).first()[0] or 0) + 1
    lake.create_layers()
    for file_date in new:
        run_delivery(lake, source, file_date, data_source, register=False)
        (table_sizes(lake).select(F.lit(run).alias("run"), F.lit(file_date).alias("file_date"),
                                  "table_name", "row_count")
         .coalesce(1).write.mode("append").parquet(f"{lake.root}/load_log"))
    register_tables(lake)
    return new
