"""Whole loads: repeats, new deliveries and streams end with the same tables."""

import shutil
import time

import pytest
from pyspark.sql import functions as F

from paddock import jobs
from paddock.lakehouse import PRESENTATION, PROCESSED, Lakehouse
from paddock.plans import racing
from paddock.plans.audit import LOAD_COLUMNS, delivery_changes
from paddock.plans.ingest import DATASET_SPECS, Batch, fact_rows, ingest, processed_rows
from paddock.plans.pipeline import load_deliveries, run_delivery
from paddock.schemas import DATASETS, line_schema
from paddock.session import at_once
from paddock.sinks import files
from paddock.sources.deliveries import LineTables


@pytest.fixture(scope="module")
def few_races(spark, raw, tmp_path_factory):
    """Line tables of a few races in all three deliveries; one result id is made NULL."""
    root = str(tmp_path_factory.mktemp("raw"))
    source = LineTables(spark, raw)
    dated = source.lines("results").where("raceId is not null").groupBy("file_date").agg(
        F.collect_set("raceId").alias("ids")).collect()
    races = sorted({i for r in dated for i in sorted(r["ids"])[-2:]})
    for name in DATASETS:
        lines = source.lines(name)
        if "raceId" in lines.columns and name != "races":
            lines = lines.where(F.col("raceId").isin(races))
        if name == "results":
            last = lines.where("file_date = '2021-04-04' and position <= 3").agg(F.min("resultId"))
            lines = lines.withColumn("resultId", F.when(
                (F.col("resultId") != last.first()[0]) | (F.col("file_date") != "2021-04-04"),
                F.col("resultId")))
        lines.select(*line_schema(name).fieldNames()).coalesce(1).write.parquet(
            f"{root}/{name}.parquet")
    return root


def _standings(lake):
    rows = lake.read(PRESENTATION, "driver_standings").where("driver_name is not null").collect()
    return sorted(map(tuple, rows), key=str)


@pytest.fixture(scope="module")
def loaded(spark, few_races, tmp_path_factory):
    lake = Lakehouse(spark, str(tmp_path_factory.mktemp("lake")), catalog=False)
    source = LineTables(spark, few_races)
    load_deliveries(lake, source, source.deliveries(), reset=True)
    return lake


def test_a_repeated_delivery_changes_no_standings(spark, few_races, loaded, scratch):
    # A copy, since the repeat sets update times that other tests look at.
    loaded = Lakehouse(spark, shutil.copytree(loaded.root, f"{scratch}/lake"), catalog=False)

    def merged():
        return sorted(tuple(r) for r in loaded.read(PRESENTATION, "calculated_race_results_merge")
                      .select("driver_id", "race_id", "points").collect())

    before, scores = _standings(loaded), merged()
    run_delivery(loaded, LineTables(spark, few_races), "2021-04-04", register=False)
    assert before and _standings(loaded) == before
    assert scores and merged() == scores


def test_tables_loaded_side_by_side_share_a_generation(spark, scratch, monkeypatch):
    lake, read = Lakehouse(spark, scratch, catalog=False), files.read_text

    def slow(*args):
        found = read(*args)
        time.sleep(0.2)
        return found

    monkeypatch.setattr(files, "read_text", slow)
    lake.create_layers()
    paths = at_once(spark, *[lambda: lake.layer_path(PROCESSED)] * 8)
    assert len(set(paths)) == 1


def test_only_new_deliveries_are_loaded(spark, few_races, loaded, scratch):
    lake = Lakehouse(spark, scratch, catalog=False)
    log = jobs.load_new_deliveries(spark, few_races, lake=lake).collect()
    assert {(r.run, r.file_date) for r in log} == {
        (1, "2021-03-21"), (1, "2021-03-28"), (2, "2021-04-04")}
    assert len(log) == len({(r.file_date, r.table_name) for r in log})
    assert _standings(lake) == _standings(loaded)


def test_whole_races_are_replaced_in_few_folders(spark, few_races):
    source, stored = LineTables(spark, few_races), {}
    for date in source.deliveries():
        rows = processed_rows(source.read("results", date), "results", Batch(date)).collect()
        races = {}
        for r in rows:
            races.setdefault(r.race_id, []).append((r.result_id, r.driver_id, r.position, date))
        stored |= races
    found = jobs.results_overwrite_races(spark, few_races)
    got = {}
    for r in found.collect():
        got.setdefault(r.race_id, []).append((r.result_id, r.driver_id, r.position, r.file_date))
    assert {k: sorted(v, key=str) for k, v in got.items()} == {
        k: sorted(v, key=str) for k, v in stored.items()}
    # Neighbouring races share a folder, so many races don't make many folders.
    folders = {f.rsplit("/", 1)[0] for f in found.inputFiles()}
    assert len(got) > 3 and len(folders) == len({r // 256 for r in got})


def test_reports_load_only_the_tables_they_read(spark, few_races, scratch, monkeypatch):
    read, loaded = LineTables.read, []

    def noted(source, dataset, date):
        loaded.append(dataset)
        return read(source, dataset, date)

    monkeypatch.setattr(LineTables, "read", noted)
    # A folder of its own, for which nothing is loaded yet.
    folder = shutil.copytree(few_races, f"{scratch}/raw")
    for job, datasets in ((jobs.races_2019_early_rounds, {"races"}),
                          (jobs.teammate_head_to_head, {"results"}),
                          (jobs.race_results, {"circuits", "races", "constructors", "drivers", "results"}),
                          (jobs.title_decided, set())):
        loaded.clear()
        job(spark, folder).collect()
        assert set(loaded) == datasets


def test_facts_are_shuffled_once_before_they_are_stored(spark, few_races, scratch):
    lake = Lakehouse(spark, scratch, catalog=False)
    for name in ("results", "pit_stops", "lap_times", "qualifying"):
        rows = fact_rows(lake, LineTables(spark, few_races).read(name, "2021-03-21"), name,
                         Batch("2021-03-21"))
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange") == 1, name


def test_gaps_to_the_leader(spark):
    laps = spark.createDataFrame(
        [(1, 1, 1, 100), (1, 1, 2, 100), (1, 2, 1, 90), (1, 2, 2, 130), (1, 3, 2, 50),
         (1, 4, 1, None), (1, 4, 2, 10), (1, 1, 0, 5)],
        "race_id long, driver_id long, lap int, milliseconds int")
    got = {(r.driver_id, r.lap): (r.elapsed_ms, r.gap_ms)
           for r in racing.race_gap_to_leader(laps).collect()}
    assert got == {(1, 1): (100, 10), (1, 2): (200, 0), (2, 1): (90, 0), (2, 2): (220, 20),
                   (3, 2): (None, None), (4, 1): (None, None), (4, 2): (None, None)}


def test_qualifying_pace(spark):
    sessions = spark.createDataFrame(
        [(1, 1, "1:40.000", "\\N", None), (1, 2, "1:41.000", "1:40.000", ""),
         (1, 3, "1:42.000", None, "1:60.000"), (1, 4, "0:00.000", "x", None),
         (2, 1, None, "1:00.600", None), (2, 3, "1:00.000", None, None), (1, None, "1:00.000", "", "")],
        "race_id long, driver_id long, q1 string, q2 string, q3 string")
    races = spark.createDataFrame([(1, 2020), (2, 2020)], "race_id long, race_year int")
    got = {r.driver_id: (r.races, r.fastest_count, round(r.mean_gap_pct, 6))
           for r in racing.qualifying_pace_by_season(sessions, races).collect()}
    assert got == {1: (2, 1, 0.5), 2: (1, 1, 0.0), 3: (2, 1, 1.0)}


def test_changes_of_each_delivery(spark, few_races, scratch):
    lake = Lakehouse(spark, scratch, catalog=False)
    lake.create_layers()
    source, expected = LineTables(spark, few_races), {}
    for name in ("drivers", "races", "results", "pit_stops"):
        keys, before = DATASET_SPECS[name].keys, {}
        for date in source.deliveries():
            ingest(lake, source, name, Batch(date))
            rows = [r.asDict() for r in lake.read(PROCESSED, name).drop(*LOAD_COLUMNS).collect()]
            after = {tuple(r[k] for k in keys): r for r in rows if None not in [r[k] for k in keys]}
            both = before.keys() & after.keys()
            differing = {k: {c for c, v in after[k].items() if v != before[k][c]} for k in both}
            changed = sum(map(bool, differing.values()))
            expected[date, name] = (
                len(after.keys() - both), len(before.keys() - both), changed, len(both) - changed,
                sorted(set().union(*differing.values())))
            before = after
    got = {(r.file_date, r.table_name): tuple(r)[2:] for r in
           delivery_changes(spark, source).collect()}
    assert len(got) == 8 * 3
    assert {k: got[k] for k in expected} == expected
    assert any(v[2] for v in expected.values()) and any(v[3] for v in expected.values())


def test_scores_merge_delivery_by_delivery(spark, few_races, loaded):
    source, merged = LineTables(spark, few_races), {}
    for date in source.deliveries():
        def rows(name, key, date=date):
            return {r[key]: r for r in source.read(name, date).collect()}

        races, drivers, teams = (rows("races", "raceId"), rows("drivers", "driverId"),
                                 rows("constructors", "constructorId"))
        first = {}
        for r in source.read("results", date).collect():
            order = (r.resultId is None, r.resultId or 0)
            if order < first.get((r.raceId, r.driverId), ((True, 1), None))[0]:
                first[r.raceId, r.driverId] = (order, r)
        for (race, driver), (_, r) in first.items():
            if (r.position or 99) > 10 or race not in races or driver not in drivers \
                    or r.constructorId not in teams:
                continue
            measures = (r.position, None if r.points is None else int(r.points), 11 - r.position)
            team, year = (merged.get((driver, race)) or
                          (teams[r.constructorId].name, races[race].year))[:2]
            merged[driver, race] = (team, year, *measures, (driver, race) in merged)
    got = {(r.driver_id, r.race_id): (r.team_name, r.race_year, r.position, r.points,
                                      r.calculated_points, r.updated_date is not None)
           for r in loaded.read(PRESENTATION, "calculated_race_results_merge").collect()}
    assert got and got == merged


def test_laps_are_stored_by_fewer_races_than_results(spark, scratch):
    lake = Lakehouse(spark, scratch, catalog=False)

    def partitions(dataset):
        lines = spark.createDataFrame([(1,), (1000,)], "raceId long")
        for f in line_schema(dataset):
            if f.name != "raceId":
                lines = lines.withColumn(f.name, F.lit(None).cast(f.dataType))
        rows = fact_rows(lake, lines, dataset, Batch("2021-03-21"))
        return rows.select("race_bucket").distinct().count()

    assert [partitions(d) for d in ("results", "pit_stops", "qualifying", "lap_times")] == [1, 1, 1, 2]
