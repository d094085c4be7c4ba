"""Ready-to-run jobs over a folder of raw delivery line tables.

Every job takes a ``SparkSession`` and the folder holding the raw Parquet line
tables (``circuits.parquet``, ``results.parquet``, ...) and returns a
DataFrame.  Jobs that report on the processed or presentation layers first
make sure that the tables they read hold every delivery.  Only those are
loaded, once per input (identified by the input files' paths, sizes and
modification times), under the session's shared checkpoint folder, and reused
afterwards, the way reports read tables an earlier load wrote.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.lakehouse import PRESENTATION, PROCESSED, RACE_BUCKET, Lakehouse
from paddock.plans import analysis as A
from paddock.plans import presentation as P
from paddock.plans.pipeline import PRESENTATION_TABLES, PRESENTED_DATASETS, load_deliveries
from paddock.schemas import DATASETS
from paddock.sinks import files, tables
from paddock.sources.deliveries import FeedFolders, LineTables


# Changes whenever the stored layout changes, so older lakehouses are not reused.
LAYOUT_VERSION = "7"

PRESENTED = (*PRESENTATION_TABLES, "calculated_race_results")


def _fingerprint(spark: SparkSession, raw_dir: str) -> str:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = [LAYOUT_VERSION, raw_dir.rstrip("/")]
    for name in DATASETS:
        p = jvm.org.apache.hadoop.fs.Path(f"{raw_dir.rstrip('/')}/{name}.parquet")
        # A table is one file or a folder of them; either way its files are listed.
        parts += sorted(f"{name}/{st.getPath().getName()}:{st.getLen()}:{st.getModificationTime()}"
                        for st in p.getFileSystem(conf).listStatus(p))
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


def _lakehouse(spark: SparkSession, raw_dir: str, name: str = "lake", root: str | None = None,
               catalog: bool = True) -> Lakehouse:
    """Where tables made from this input are kept; they need not be loaded yet."""
    base = root or f"{files.shared_root(spark)}/paddock"
    return Lakehouse(spark, f"{base}/{name}-{_fingerprint(spark, raw_dir)}", catalog=catalog)


def _is_loaded(lake: Lakehouse, datasets: Sequence[str] = DATASETS,
               presented: Sequence[str] = PRESENTED) -> bool:
    return files.read_text(lake.spark, f"{lake.root}/_LOADED") is not None and all(
        lake.exists(layer, t) for layer, names in ((PROCESSED, datasets), (PRESENTATION, presented))
        for t in names)


def loaded_lakehouse(spark: SparkSession, raw_dir: str, root: str | None = None,
                     datasets: Sequence[str] = DATASETS) -> Lakehouse:
    """A lakehouse with every delivery of these datasets loaded, built if missing.

    They must include those that the presentation tables are made of.
    """
    lake = _lakehouse(spark, raw_dir, root=root)
    if set(datasets) != set(DATASETS) and not _is_loaded(lake):
        lake = _lakehouse(spark, raw_dir, "presented", root)
    if not _is_loaded(lake, datasets):
        source = LineTables(spark, raw_dir)
        load_deliveries(lake, source, source.deliveries(), reset=True, datasets=datasets)
        P.build_calculated_race_results(lake)
        files.write_text(spark, f"{lake.root}/_LOADED", "loaded")
    else:
        for layer in (PROCESSED, PRESENTATION):
            lake.spark.sql(f"CREATE DATABASE IF NOT EXISTS {lake.database(layer)} "
                           f"LOCATION '{lake.layer_path(layer)}'")
    return lake


def presented_lakehouse(spark: SparkSession, raw_dir: str) -> Lakehouse:
    """A lakehouse with the presentation tables and what they are made of."""
    return loaded_lakehouse(spark, raw_dir, datasets=PRESENTED_DATASETS)


def processed(spark: SparkSession, raw_dir: str, table: str) -> DataFrame:
    """One processed table with every delivery loaded; no other table is loaded for it."""
    whole = _lakehouse(spark, raw_dir)
    if _is_loaded(whole):
        return whole.read(PROCESSED, table)
    lake = _lakehouse(spark, raw_dir, table, catalog=False)
    if not _is_loaded(lake, [table], []):
        lake.create_layers(reset=True)
        ingest_dataset(spark, LineTables(spark, raw_dir), table, lake=lake)
        files.write_text(spark, f"{lake.root}/_LOADED", "loaded")
    return lake.read(PROCESSED, table)


def presentation(spark: SparkSession, raw_dir: str, table: str) -> DataFrame:
    return presented_lakehouse(spark, raw_dir).read(PRESENTATION, table)


def _calc(spark: SparkSession, raw_dir: str) -> DataFrame:
    return presentation(spark, raw_dir, "calculated_race_results")


# -- presentation tables ----------------------------------------------------
def race_results(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The race results table after every delivery was upserted into it."""
    return P.read_race_results(presented_lakehouse(spark, raw_dir))


DRIVER_STANDINGS_COLUMNS = ("race_year", "driver_name", "driver_nationality", "total_points",
                            "wins", "rank")
CONSTRUCTOR_STANDINGS_COLUMNS = ("race_year", "team", "total_points", "wins", "rank")
CALCULATED_COLUMNS = ("race_year", "team_name", "driver_name", "position", "points",
                      "calculated_points")


def driver_standings(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Drivers' season standings, maintained per delivery for touched seasons."""
    return presentation(spark, raw_dir, "driver_standings").select(*DRIVER_STANDINGS_COLUMNS)


def constructor_standings(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Teams' season standings, maintained per delivery for touched seasons."""
    return presentation(spark, raw_dir, "constructor_standings").select(
        *CONSTRUCTOR_STANDINGS_COLUMNS)


def calculated_race_results(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Era-neutral scores of every top-ten finish, built whole."""
    return _calc(spark, raw_dir).select(*CALCULATED_COLUMNS)


def calculated_race_results_merge(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Era-neutral scores merged delivery by delivery, with creation and update times."""
    return presentation(spark, raw_dir, "calculated_race_results_merge").select(
        *P.CALC_MERGE_COLUMNS)


def affected_seasons(spark: SparkSession, raw_dir: str, file_date: str = "2021-04-04") -> DataFrame:
    """Every race result of the seasons a delivery touched."""
    rr = race_results(spark, raw_dir)
    return P.affected_seasons(rr, file_date).drop("created_date")


# -- cross-era analyses -------------------------------------------------------
def dominant_drivers(spark: SparkSession, raw_dir: str, min_races: int = 50) -> DataFrame:
    return A.dominant_drivers(_calc(spark, raw_dir), min_races)


def dominant_drivers_2011_2020(spark: SparkSession, raw_dir: str) -> DataFrame:
    return A.dominant_drivers(_calc(spark, raw_dir), 50, 2011, 2020)


def dominant_drivers_2001_2010(spark: SparkSession, raw_dir: str) -> DataFrame:
    return A.dominant_drivers(_calc(spark, raw_dir), 50, 2001, 2010)


def dominant_teams(spark: SparkSession, raw_dir: str, min_races: int = 100) -> DataFrame:
    return A.dominant_teams(_calc(spark, raw_dir), min_races)


def dominant_teams_2011_2020(spark: SparkSession, raw_dir: str) -> DataFrame:
    return A.dominant_teams(_calc(spark, raw_dir), 100, 2011, 2020)


def dominant_teams_2001_2020(spark: SparkSession, raw_dir: str) -> DataFrame:
    return A.dominant_teams(_calc(spark, raw_dir), 100, 2001, 2020)


def dominant_teams_to_2015(spark: SparkSession, raw_dir: str) -> DataFrame:
    return A.dominant_teams(_calc(spark, raw_dir), 100, None, 2015)


def driver_ranking(spark: SparkSession, raw_dir: str) -> DataFrame:
    return A.driver_ranking(_calc(spark, raw_dir))


def team_ranking(spark: SparkSession, raw_dir: str) -> DataFrame:
    return A.team_ranking(_calc(spark, raw_dir))


def top_drivers_by_year(spark: SparkSession, raw_dir: str, k: int = 10) -> DataFrame:
    return A.top_drivers_by_year(_calc(spark, raw_dir), k)


def top_teams_by_year(spark: SparkSession, raw_dir: str, k: int = 5) -> DataFrame:
    return A.top_teams_by_year(_calc(spark, raw_dir), k)


def season_champions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The drivers' champion of every season; level champions are all kept."""
    return (driver_standings(spark, raw_dir).where(F.col("rank") == 1)
            .select("race_year", "driver_name", "driver_nationality", "total_points", "wins"))


# -- loads ---------------------------------------------------------------------
def _fresh_lake(spark: SparkSession, name: str) -> Lakehouse:
    return Lakehouse(spark, files.unique_child(f"{files.shared_root(spark)}/paddock", name),
                     catalog=False)


def ingest_dataset(spark: SparkSession, source, dataset: str, file_dates=None,
                   data_source: str = "feed", lake: Lakehouse | None = None) -> DataFrame:
    """Loads deliveries of one dataset, by default all, in date order into a processed table."""
    from paddock.plans.ingest import DATASET_SPECS, Batch, ingest
    lake = lake or _fresh_lake(spark, f"ingest-{dataset}")
    lake.create_layers()
    dates = sorted(file_dates or source.deliveries())
    if not DATASET_SPECS[dataset].fact:
        dates = dates[-1:]  # each delivery replaces the whole table
    for d in dates:
        ingest(lake, source, dataset, Batch(d, data_source))
    return lake.read(PROCESSED, dataset)


def _ingest_lines(dataset: str):
    def job(spark: SparkSession, raw_dir: str, file_date: str | None = None,
            data_source: str = "feed") -> DataFrame:
        return ingest_dataset(spark, LineTables(spark, raw_dir), dataset,
                              [file_date] if file_date else None, data_source)
    job.__name__ = f"ingest_{dataset}"
    job.__doc__ = f"Loads one delivery of {dataset}, or all in date order, into the processed layer."
    return job


ingest_circuits = _ingest_lines("circuits")
ingest_races = _ingest_lines("races")
ingest_constructors = _ingest_lines("constructors")
ingest_drivers = _ingest_lines("drivers")
ingest_results = _ingest_lines("results")
ingest_pit_stops = _ingest_lines("pit_stops")
ingest_lap_times = _ingest_lines("lap_times")
ingest_qualifying = _ingest_lines("qualifying")


def load_feed_files(spark: SparkSession, feed_root: str, data_source: str = "feed",
                    lake: Lakehouse | None = None) -> DataFrame:
    """Loads all deliveries from the feed's own files; a profile of every column that arrived."""
    from paddock.plans.explore import value_profile
    lake, feed = lake or _fresh_lake(spark, "feed"), FeedFolders(spark, feed_root)
    profiles = [value_profile(ingest_dataset(spark, feed, dataset, None, data_source, lake), dataset,
                              leave_out=("ingestion_date",)) for dataset in DATASETS]
    return reduce(DataFrame.unionByName, profiles)


def feed_schema_check(spark: SparkSession, feed_root: str) -> DataFrame:
    """Where the columns and values of delivered feed files differ from what loading expects."""
    from paddock.plans.feed_check import feed_issues
    return feed_issues(FeedFolders(spark, feed_root))


def load_all_deliveries(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Runs every delivery end to end into empty layers; final table sizes."""
    from paddock.plans.pipeline import table_sizes
    lake = _fresh_lake(spark, "load-all")
    source = LineTables(spark, raw_dir)
    load_deliveries(lake, source, source.deliveries(), reset=True)
    return table_sizes(lake)


def load_new_deliveries(spark: SparkSession, raw_dir: str, seen_first: str = "2021-03-28",
                        lake: Lakehouse | None = None) -> DataFrame:
    """Brings a lakehouse up to date three times and returns its load log.

    The first run sees deliveries up to ``seen_first``, the second all of them,
    and the third, which has nothing left to do, the same again.
    """
    from paddock.plans import pipeline
    lake = lake or _fresh_lake(spark, "update")
    source = LineTables(spark, raw_dir)
    dates = source.deliveries()
    for known in ([d for d in dates if d <= seen_first], dates, dates):
        pipeline.load_new_deliveries(lake, source, known)
    return pipeline.load_log(lake)


def full_reload(spark: SparkSession, raw_dir: str, lake_root: str | None = None) -> DataFrame:
    """Drops both layers (even half-written ones), recreates them empty and reloads all."""
    from paddock.plans.pipeline import table_sizes
    lake = Lakehouse(spark, lake_root) if lake_root else _fresh_lake(spark, "reload")
    source = LineTables(spark, raw_dir)
    load_deliveries(lake, source, source.deliveries(), reset=True)
    return table_sizes(lake)


def replay_latest_delivery(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Loads every delivery, runs the latest one a second time, returns the standings."""
    from paddock.plans.pipeline import run_delivery
    lake = _fresh_lake(spark, "replay")
    source = LineTables(spark, raw_dir)
    dates = source.deliveries()
    load_deliveries(lake, source, dates, reset=True)
    run_delivery(lake, source, dates[-1])
    return lake.read(PRESENTATION, "driver_standings").select(*DRIVER_STANDINGS_COLUMNS)


# -- racing reports ------------------------------------------------------------
def _current_races(spark: SparkSession, raw_dir: str) -> DataFrame:
    return processed(spark, raw_dir, "races")


def pit_stop_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    from paddock.plans.racing import pit_stop_summary as f
    return f(processed(spark, raw_dir, "pit_stops"))


def fastest_lap_per_race(spark: SparkSession, raw_dir: str) -> DataFrame:
    from paddock.plans.racing import fastest_lap_per_race as f
    return f(processed(spark, raw_dir, "lap_times"))


def race_gap_to_leader(spark: SparkSession, raw_dir: str) -> DataFrame:
    from paddock.plans.racing import race_gap_to_leader as f
    return f(processed(spark, raw_dir, "lap_times"))


def qualifying_pace_by_season(spark: SparkSession, raw_dir: str) -> DataFrame:
    from paddock.plans.racing import qualifying_pace_by_season as f
    return f(processed(spark, raw_dir, "qualifying"), _current_races(spark, raw_dir))


def lap_record_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    from paddock.plans.racing import lap_record_history as f
    return f(processed(spark, raw_dir, "lap_times"), _current_races(spark, raw_dir))


def stint_pace(spark: SparkSession, raw_dir: str) -> DataFrame:
    from paddock.plans.form import stint_pace as f
    return f(processed(spark, raw_dir, "lap_times"), processed(spark, raw_dir, "pit_stops"))


def driver_car_effects(spark: SparkSession, raw_dir: str) -> DataFrame:
    from paddock.plans.form import driver_car_effects as f
    return f(spark, processed(spark, raw_dir, "results"), _current_races(spark, raw_dir),
             _lakehouse(spark, raw_dir).staging)


def driver_elo_ratings_by_season(spark: SparkSession, raw_dir: str) -> DataFrame:
    from paddock.plans.form import elo_ratings_by_season as f
    return f(spark, processed(spark, raw_dir, "results"), _current_races(spark, raw_dir),
             _lakehouse(spark, raw_dir).staging)


def race_entry_facts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """All that is known of each race entry, stored as a presentation table."""
    from paddock.plans.racing import race_entry_facts as f
    lake = presented_lakehouse(spark, raw_dir)
    rows = f(*[processed(spark, raw_dir, t) for t in (
        "results", "races", "circuits", "drivers", "constructors", "qualifying", "lap_times",
        "pit_stops")])
    tables.overwrite(rows, lake.path(PRESENTATION, "race_entry_facts"))
    lake.register(PRESENTATION, "race_entry_facts")
    return lake.read(PRESENTATION, "race_entry_facts")


def laps_led_by_season(spark: SparkSession, raw_dir: str) -> DataFrame:
    from paddock.plans.racing import laps_led_by_season as f
    return f(processed(spark, raw_dir, "lap_times"), _current_races(spark, raw_dir))


def positions_gained(spark: SparkSession, raw_dir: str) -> DataFrame:
    from paddock.plans.racing import positions_gained as f
    return f(processed(spark, raw_dir, "results"))


def teammate_head_to_head(spark: SparkSession, raw_dir: str) -> DataFrame:
    from paddock.plans.racing import teammate_head_to_head as f
    return f(processed(spark, raw_dir, "results"))


def championship_progression(spark: SparkSession, raw_dir: str) -> DataFrame:
    from paddock.plans.racing import championship_progression as f
    return f(processed(spark, raw_dir, "results"), _current_races(spark, raw_dir))


def title_decided(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The race after which each season's drivers' title could no longer be lost."""
    from paddock.plans.racing import title_decided as f
    return f(processed(spark, raw_dir, "results"), _current_races(spark, raw_dir))


def race_overtakes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Passes by and of each driver in each race, on track and by pit stops."""
    from paddock.plans.racing import race_overtakes as f
    return f(processed(spark, raw_dir, "lap_times"), processed(spark, raw_dir, "pit_stops"))


def delivery_changes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """What each delivery added, changed and removed in every processed table."""
    from paddock.plans.audit import delivery_changes as f
    return f(spark, LineTables(spark, raw_dir))


def circuit_winners(spark: SparkSession, raw_dir: str) -> DataFrame:
    from paddock.plans.racing import circuit_winners as f
    return f(processed(spark, raw_dir, "results"), _current_races(spark, raw_dir))


def driver_career_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    from paddock.plans.racing import driver_career_summary as f
    return f(processed(spark, raw_dir, "results"), _current_races(spark, raw_dir),
             processed(spark, raw_dir, "drivers"))


# -- validation ----------------------------------------------------------------
QUALITY = "quality"


def _quarantine(spark: SparkSession, raw_dir: str, name: str, rows: DataFrame) -> DataFrame:
    """Writes flagged rows to the lakehouse's quality layer and returns the stored table."""
    path = f"{_lakehouse(spark, raw_dir).root}/{QUALITY}/{name}"
    rows.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def results_lap_count_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    from paddock.plans.quality import results_lap_count_check as f
    return f(processed(spark, raw_dir, "results"), processed(spark, raw_dir, "lap_times"))


def orphan_results_quarantine(spark: SparkSession, raw_dir: str) -> DataFrame:
    from paddock.plans.quality import orphan_results
    rows = orphan_results(processed(spark, raw_dir, "results"), _current_races(spark, raw_dir),
                          processed(spark, raw_dir, "drivers"),
                          processed(spark, raw_dir, "constructors"))
    return _quarantine(spark, raw_dir, "orphan_results", rows)


def standings_identity_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Season standings that add up different drivers or divide one driver."""
    from paddock.plans.ingest import Batch, processed_rows
    from paddock.plans.quality import standings_identity_check as f
    source = LineTables(spark, raw_dir)
    raced = source.lines("results").select("file_date", F.col("raceId").alias("race_id"),
                                           F.col("driverId").alias("driver_id"))
    return f(race_results(spark, raw_dir), raced,
             processed_rows(source.lines("drivers"), "drivers", Batch("")))


def lap_times_quarantine(spark: SparkSession, raw_dir: str) -> DataFrame:
    from paddock.plans.quality import lap_times_quarantine as f
    return _quarantine(spark, raw_dir, "lap_times", f(processed(spark, raw_dir, "lap_times")))


def race_results_duplicate_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    from paddock.plans.quality import race_results_duplicate_keys as f
    return f(race_results(spark, raw_dir))


# -- exploration -----------------------------------------------------------------
def races_2019_early_rounds(spark: SparkSession, raw_dir: str) -> DataFrame:
    from paddock.plans.explore import races_in_rounds
    return races_in_rounds(_current_races(spark, raw_dir), 2019, 5)


def circuit_races_2019(spark: SparkSession, raw_dir: str) -> DataFrame:
    from paddock.plans.explore import circuit_races
    return circuit_races(_current_races(spark, raw_dir), processed(spark, raw_dir, "circuits"), 2019)


def circuits_with_2019_races(spark: SparkSession, raw_dir: str) -> DataFrame:
    from paddock.plans.explore import circuits_with_races
    return circuits_with_races(_current_races(spark, raw_dir),
                               processed(spark, raw_dir, "circuits"), 2019)


def circuits_having_races_2019(spark: SparkSession, raw_dir: str) -> DataFrame:
    from paddock.plans.explore import circuits_having_races
    return circuits_having_races(_current_races(spark, raw_dir),
                                 processed(spark, raw_dir, "circuits"), 2019)


def race_results_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    from paddock.plans.explore import race_results_summary as f
    return f(race_results(spark, raw_dir))


def driver_points_by_year(spark: SparkSession, raw_dir: str) -> DataFrame:
    from paddock.plans.explore import driver_points_by_year as f
    return f(race_results(spark, raw_dir))


def driver_rank_by_year(spark: SparkSession, raw_dir: str) -> DataFrame:
    from paddock.plans.explore import driver_rank_by_year as f
    return f(race_results(spark, raw_dir))


def results_rows_per_race(spark: SparkSession, raw_dir: str) -> DataFrame:
    from paddock.plans.explore import rows_per_value
    return rows_per_value(processed(spark, raw_dir, "results"), "race_id")


def results_column_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    from paddock.plans.explore import column_profile
    return column_profile(processed(spark, raw_dir, "results"))


def register_raw_tables(spark: SparkSession, raw_dir: str, file_date: str = "2021-03-21",
                        database: str = "raw") -> DataFrame:
    """Exposes one delivery's eight raw datasets to SQL and counts their lines."""
    from paddock.sources.deliveries import register_raw_tables as f
    return f(spark, LineTables(spark, raw_dir), file_date, database)


# -- table history ---------------------------------------------------------------
def _merged_drivers(spark: SparkSession, raw_dir: str, file_date: str = "2021-03-28"):
    from paddock.plans.driver_history import run_merge_days
    return run_merge_days(
        spark, files.unique_child(f"{files.shared_root(spark)}/paddock", "driver-merge"),
        LineTables(spark, raw_dir).read("drivers", file_date))


def driver_merge_days(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Three daily driver extracts merged by id, with created and updated dates."""
    return _merged_drivers(spark, raw_dir).as_of(3)


def change_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The versions of the merged drivers table with operation and row counts."""
    return _merged_drivers(spark, raw_dir).history()


def drivers_as_of_version(spark: SparkSession, raw_dir: str, version: int = 2) -> DataFrame:
    """The merged drivers table right after a version was written."""
    return _merged_drivers(spark, raw_dir).as_of(version)


def drivers_as_of_timestamp(spark: SparkSession, raw_dir: str, ts=None) -> DataFrame:
    """The merged drivers table as of a time (by default, when version 2 was written)."""
    table = _merged_drivers(spark, raw_dir)
    if ts is None:
        ts = table.history().where(F.col("version") == 2).first()["changed_at"]
    return table.as_of_time(ts)


def restore_deleted_drivers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Deletes the lowest driverId (a version), then restores version 3's missing rows."""
    table = _merged_drivers(spark, raw_dir)
    lowest = table.as_of(3).agg(F.min("driverId")).first()[0]
    table.delete(4, F.col("driverId") == F.lit(lowest))
    table.restore_missing(5, earlier=3)
    return table.as_of(5)


def expire_history(spark: SparkSession, raw_dir: str, retention_hours: float = 0) -> DataFrame:
    """Expires history older than the retention; the current rows stay readable."""
    table = _merged_drivers(spark, raw_dir)
    table.expire(datetime.now() - timedelta(hours=retention_hours))
    return table.as_of(3)


def start_history(spark: SparkSession, raw_dir: str, file_date: str = "2021-04-04") -> DataFrame:
    """Begins to keep changes of the processed drivers table; its rows as version 0."""
    from paddock.operators.history import CHANGE, VERSION, KeyedChanges
    from paddock.plans.ingest import Batch, processed_rows
    plain = processed_rows(LineTables(spark, raw_dir).read("drivers", file_date), "drivers",
                           Batch(file_date)).drop("ingestion_date")
    table = KeyedChanges(spark, files.unique_child(f"{files.shared_root(spark)}/paddock",
                                                   "drivers-history"), plain.schema, ["driver_id"])
    table.start(plain)
    return (table.changes().where((F.col(VERSION) == 0) & F.col(CHANGE).isNotNull())
            .select(*plain.columns, F.col(VERSION).alias("version"),
                    F.col(CHANGE).alias("change")))


def first_driver_records(spark: SparkSession, raw_dir: str, folder: str | None = None,
                         table: str = "first_driver_records") -> DataFrame:
    """Every driver as first delivered, in a declared table that only takes drivers it lacks."""
    from paddock.plans.ingest import Batch, processed_rows
    source = LineTables(spark, raw_dir)
    folder = folder or files.unique_child(f"{files.shared_root(spark)}/paddock", "first-records")
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.catalog.createTable(table, path=folder, source="parquet", schema=FIRST_RECORD)
    for d in source.deliveries():
        rows = processed_rows(source.read("drivers", d), "drivers", Batch(d))
        tables.insert_missing_rows(table, rows, ["driver_id"])
    return spark.table(table)


FIRST_RECORD = T.StructType([
    T.StructField("driver_id", T.LongType()), T.StructField("name", T.StringType()),
    T.StructField("dob", T.DateType()), T.StructField("nationality", T.StringType()),
    T.StructField("file_date", T.StringType())])


def driver_attribute_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every state of a driver's master data, with the deliveries between which it held."""
    from paddock.operators.periods import validity_periods
    from paddock.plans.ingest import Batch, processed_rows
    lines = LineTables(spark, raw_dir).lines("drivers")
    state = ["driver_ref", "number", "code", "name", "dob", "nationality"]
    return validity_periods(processed_rows(lines, "drivers", Batch("")), ["driver_id"], "file_date",
                            state)


# -- row changes on a results delivery ---------------------------------------------
def _results_table(spark: SparkSession, raw_dir: str, file_date: str, name: str):
    """The delivery's results lines, repeats included, stored as a table by race."""
    lines = LineTables(spark, raw_dir).read("results", file_date)
    path = files.unique_child(f"{files.shared_root(spark)}/paddock", name)
    tables.overwrite(lines, path, "raceId")
    return path


def _source_order(df: DataFrame) -> DataFrame:
    from paddock.schemas import SOURCE_SCHEMAS
    return df.select(*SOURCE_SCHEMAS["results"].fieldNames())


def results_points_update(spark: SparkSession, raw_dir: str,
                          file_date: str = "2021-03-28") -> DataFrame:
    """Rewrites points of top-ten results to 11 - position, in place."""
    from paddock.functions.racing import position_points
    path = _results_table(spark, raw_dir, file_date, "results-update")
    tables.update_table(spark, path, F.col("position") <= 10,
                        {"points": position_points(F.col("position"))}, f"{path}_staging")
    return _source_order(tables.read(spark, path))


def results_top10_delete(spark: SparkSession, raw_dir: str,
                         file_date: str = "2021-03-28") -> DataFrame:
    """Deletes top-ten results; rows with an unknown position stay."""
    path = _results_table(spark, raw_dir, file_date, "results-delete")
    tables.delete_from_table(spark, path, F.col("position") <= 10, f"{path}_staging")
    return _source_order(tables.read(spark, path))


def results_table_versions(spark: SparkSession, raw_dir: str,
                           file_date: str = "2021-03-28") -> DataFrame:
    """Updates, deletes from and restores a results table without a key; every version's size."""
    from paddock.functions.racing import position_points
    from paddock.operators.versions import VersionedRows
    lines = LineTables(spark, raw_dir).read("results", file_date)
    table = VersionedRows(spark, files.unique_child(f"{files.shared_root(spark)}/paddock",
                                                    "results-versions"), lines.schema)
    top_ten = F.col("position") <= 10
    table.write(lines)
    table.update(1, top_ten, {"points": position_points(F.col("position"))})
    table.delete(2, top_ten)
    table.restore(3, earlier=1)
    sizes = [table.as_of(v).agg(F.count(F.lit(1)).alias("row_count"),
                                F.sum("points").cast("double").alias("total_points"))
             .withColumn("version", F.lit(v).cast("long")) for v in range(4)]
    return (table.history().join(reduce(DataFrame.unionByName, sizes), "version")
            .select("version", "operation", "changed_rows", "row_count", "total_points"))


def results_by_constructor_partitions(spark: SparkSession, raw_dir: str,
                                      file_date: str = "2021-03-28") -> DataFrame:
    """Writes a results delivery partitioned by team and lists the partitions' sizes."""
    from paddock.plans.explore import rows_per_value
    lines = LineTables(spark, raw_dir).read("results", file_date)
    path = files.unique_child(f"{files.shared_root(spark)}/paddock", "results-by-team")
    tables.overwrite(lines, path, "constructorId")
    return rows_per_value(tables.read(spark, path), "constructorId", "constructor_id")


def results_overwrite_races(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Loads results by replacing the rows of whole races instead of merging.

    The table is partitioned by ranges of race ids, since a folder for each race would be too
    many.  Results without a race are replaced together.
    """
    from paddock.plans.ingest import Batch, fact_rows
    source, lake = LineTables(spark, raw_dir), _fresh_lake(spark, "results-by-race")
    path = f"{lake.root}/results"
    for d in source.deliveries():
        rows = fact_rows(lake, source.read("results", d), "results", Batch(d))
        tables.upsert_table(spark, rows, path, ["race_id"], RACE_BUCKET, lake.staging,
                            check_unique=False, dealt=True, match_nulls=True)
    return tables.read(spark, path).select(*RESULTS_COLUMNS)


RESULTS_COLUMNS = ("result_id", "race_id", "driver_id", "constructor_id", "number", "grid", "position",
            "position_text", "position_order", "points", "laps", "time", "milliseconds",
            "fastest_lap", "rank", "fastest_lap_time", "fastest_lap_speed", "ingestion_date",
            "data_source", "file_date")


# -- views and external tables -------------------------------------------------------
def season_results_views(spark: SparkSession, raw_dir: str, race_year: int = 2020) -> DataFrame:
    """Session, application-wide and catalog views of one season's race results."""
    lake = presented_lakehouse(spark, raw_dir)
    lake.register(PRESENTATION, "race_results")
    season = P.read_race_results(lake).where(F.col("race_year") == race_year)
    season.createOrReplaceTempView("season_race_results")
    season.createOrReplaceGlobalTempView("season_race_results")
    cols = ", ".join(P.RACE_RESULTS_COLUMNS + ("created_date",))
    spark.sql(f"CREATE OR REPLACE VIEW {lake.database(PRESENTATION)}.season_race_results AS "
              f"SELECT {cols} FROM {lake.database(PRESENTATION)}.race_results "
              f"WHERE race_year = {int(race_year)}")
    return spark.table(f"{lake.database(PRESENTATION)}.season_race_results")


def season_lookups(spark: SparkSession, raw_dir: str,
                   requests: Sequence[tuple[int | None, str | None]]) -> DataFrame:
    """A driver's race results in a season, for each (season, name) that a caller asks for."""
    from paddock.plans.explore import season_lookup
    found = race_results(spark, raw_dir)
    return reduce(DataFrame.unionByName, [
        season_lookup(found, number, year, name)
        for number, (year, name) in enumerate(requests, start=1)])


def external_race_results(spark: SparkSession, raw_dir: str, folder: str | None = None,
                          table: str = "race_results_external") -> DataFrame:
    """Race results kept as an external table whose files outlive dropping it."""
    rr = race_results(spark, raw_dir)
    folder = folder or files.unique_child(f"{files.shared_root(spark)}/paddock", "external")
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    rr.write.option("path", folder).format("parquet").saveAsTable(table)
    spark.sql(f"DROP TABLE {table}")
    if not files.exists(spark, folder):
        raise RuntimeError(f"dropping external table {table} removed {folder}")
    spark.catalog.createTable(table, path=folder, source="parquet")
    return spark.table(table)


# -- estimates, graph and model --------------------------------------------------------
def approx_distinct_drivers_per_season(spark: SparkSession, raw_dir: str) -> DataFrame:
    from paddock.plans.modeling import approx_distinct_drivers_per_season as f
    return f(processed(spark, raw_dir, "results"), _current_races(spark, raw_dir))


def approx_lap_time_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    from paddock.plans.modeling import approx_lap_time_quantiles as f
    return f(processed(spark, raw_dir, "lap_times"), _current_races(spark, raw_dir))


def teammate_components(spark: SparkSession, raw_dir: str) -> DataFrame:
    from paddock.plans.modeling import teammate_components as f
    return f(spark, processed(spark, raw_dir, "results"),
             files.unique_child(_lakehouse(spark, raw_dir).staging, "components"))


def predict_points_finish(spark: SparkSession, raw_dir: str) -> DataFrame:
    from paddock.plans.modeling import predict_points_finish as f
    return f(processed(spark, raw_dir, "results"), processed(spark, raw_dir, "qualifying"),
             _current_races(spark, raw_dir))
