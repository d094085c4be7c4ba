"""Layout of the processed and presentation layers.

Each layer is a Spark database whose tables live in one folder of the
lakehouse root.  Tables are written by path and registered in the catalog so
SQL users can query them as ``processed.results`` or
``presentation.driver_standings``.

A layer can be reset (dropped with all its tables and recreated empty).  A
reset never deletes files: it starts a new *generation* folder for the layer
and records it in the layer's ``_CURRENT`` file, so a half-written earlier
load is simply no longer part of the layer.  Old generations are left for the
storage's own retention rules.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from paddock.sinks import files, tables

PROCESSED = "processed"
PRESENTATION = "presentation"
LAYERS = (PROCESSED, PRESENTATION)

# Partition column that groups fact rows by a range of race ids.  It is a
# storage detail: readers of processed tables never see it.
RACE_BUCKET = "race_bucket"


@dataclass
class Lakehouse:
    """A lakehouse rooted at a shared URI.

    ``race_bucket_width`` is the number of consecutive race ids per partition
    of the fact tables; size it so one partition holds a few hundred MB.  Lap
    times have many more rows per race, hence their own ``lap_bucket_width``.
    Lakehouses with the same ``database_prefix`` share their catalog names; one
    without a ``catalog`` has none and leaves those of others alone.
    """

    spark: SparkSession
    root: str
    race_bucket_width: int = 4096
    database_prefix: str = ""
    catalog: bool = True
    lap_bucket_width: int = 256

    def __post_init__(self):
        self.root = self.root.rstrip("/")
        self._generations: dict[str, str] = {}
        self._first_use = threading.Lock()

    # -- locations -------------------------------------------------------
    @property
    def staging(self) -> str:
        return f"{self.root}/_staging"

    def database(self, layer: str) -> str:
        return f"{self.database_prefix}{layer}"

    def generation(self, layer: str) -> str:
        # Tables load side by side; all of them must land in one generation.
        with self._first_use:
            if layer not in self._generations:
                current = files.read_text(self.spark, f"{self.root}/{layer}/_CURRENT")
                self._generations[layer] = (current or "").strip() or self._new_generation(layer)
            return self._generations[layer]

    def _new_generation(self, layer: str) -> str:
        gen = f"gen-{uuid.uuid4().hex[:12]}"
        files.write_text(self.spark, f"{self.root}/{layer}/_CURRENT", gen)
        self._generations[layer] = gen
        return gen

    def layer_path(self, layer: str) -> str:
        return f"{self.root}/{layer}/{self.generation(layer)}"

    def path(self, layer: str, table: str) -> str:
        return f"{self.layer_path(layer)}/{table}"

    # -- catalog ---------------------------------------------------------
    def create_layers(self, reset: bool = False) -> None:
        """Creates both layer databases; ``reset`` drops them and starts empty."""
        for layer in LAYERS:
            db = self.database(layer)
            if reset:
                self._new_generation(layer)
            if not self.catalog:
                continue
            if reset:
                self._drop_tables(db)
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{self.layer_path(layer)}'")
            self.spark.sql(f"ALTER DATABASE {db} SET LOCATION '{self.layer_path(layer)}'")

    def _drop_tables(self, db: str) -> None:
        # Tables are external (registered over their folders), so dropping them
        # removes only catalog entries.  The database itself is kept: dropping
        # it would delete its location folder.
        if not self.spark.catalog.databaseExists(db):
            return
        for t in self.spark.catalog.listTables(db):
            kind = "VIEW" if t.tableType == "VIEW" else "TABLE"
            self.spark.sql(f"DROP {kind} IF EXISTS {db}.{t.name}")

    def exists(self, layer: str, table: str) -> bool:
        return tables.exists(self.spark, self.path(layer, table))

    def register(self, layer: str, table: str) -> None:
        """Points the catalog entry ``<layer>.<table>`` at the table's folder."""
        if not self.catalog:
            return
        name = f"{self.database(layer)}.{table}"
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database(layer)} "
                       f"LOCATION '{self.layer_path(layer)}'")
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        if not self.exists(layer, table):
            return
        schema, partition_by = tables.layout(self.spark, self.path(layer, table))
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        parts = f"PARTITIONED BY (`{partition_by}`)" if partition_by else ""
        self.spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet {parts} "
                       f"LOCATION '{self.path(layer, table)}'")
        if partition_by:
            self.spark.catalog.recoverPartitions(name)

    def register_all(self, names_by_layer: dict[str, tuple[str, ...]]) -> None:
        """Registers every written table of each layer in the catalog."""
        for layer, names in names_by_layer.items():
            for name in names:
                self.register(layer, name)

    def read(self, layer: str, table: str, buckets: Sequence | None = None) -> DataFrame:
        """Current rows of a table, without storage-only partition columns.

        ``buckets`` narrows a fact table to these ranges of race ids.
        """
        df = tables.read(self.spark, self.path(layer, table))
        if buckets is not None:
            df = tables.in_partitions(df, RACE_BUCKET, buckets)
        return df.drop(RACE_BUCKET)
