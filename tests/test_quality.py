from paddock.plans.quality import lap_times_quarantine, results_lap_count_check
from paddock.plans.racing import qualifying_pace_by_season


def test_lap_counts_of_timed_races_only(spark):
    results = spark.createDataFrame(
        [(1, 1, 10, 2), (2, 1, 11, 3), (3, 1, 12, 5), (4, 2, 10, 9), (5, 1, None, 1),
         (6, 3, 10, 4), (7, None, 10, 4), (8, 1, 13, 0)],
        "result_id long, race_id long, driver_id long, laps int")
    laps = spark.createDataFrame(
        [(1, 10, 1), (1, 10, 2), (1, 10, 2), (1, 11, 1), (1, None, 1), (3, None, 1), (None, 10, 1)],
        "race_id long, driver_id long, lap int")
    found = results_lap_count_check(results, laps)
    # Race 2 has no recorded lap; race 3 has one, of an unknown driver.
    assert sorted(tuple(r) for r in found.collect()) == [
        (2, 1, 11, 3, 1), (3, 1, 12, 5, 0), (6, 3, 10, 4, 0)]
    assert found.dtypes[-1] == ("lap_rows", "bigint")
    assert results_lap_count_check(results, laps.limit(0)).isEmpty()


def test_laps_are_counted_before_they_are_shuffled(spark):
    driven = [0, 1, 1, 63, 64, 65, 127, 128, 1000, -1, None]
    laps = spark.createDataFrame([(1, 10, lap) for lap in driven] + [(1, 11, None)],
                                 "race_id long, driver_id long, lap int")
    results = spark.createDataFrame([(1, 1, 10, 5), (2, 1, 11, 5)],
                                    "result_id long, race_id long, driver_id long, laps int")
    found = results_lap_count_check(results, laps)
    assert sorted(r.lap_rows for r in found.collect()) == [0, len(set(driven)) - 1]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" in plan and "lap#" not in "".join(
        line for line in plan.splitlines() if "Exchange" in line)


def test_odd_time_texts(spark):
    laps = spark.createDataFrame(
        [(1, "1:23.456", 83456), (2, "1:23.456\n", 83456), (3, "9" * 20 + ":00.000", 1),
         (4, "9" * 18 + ":00.000", 1), (5, "1:23.456", 1), (6, None, 5), (7, "1:23.456", None)],
        "lap int, time string, milliseconds int").selectExpr("1L as race_id", "1L as driver_id", "*")
    assert {r.lap: r.reason for r in lap_times_quarantine(laps).collect()} == {
        2: "format", 3: "mismatch", 4: "mismatch", 5: "mismatch", 6: "format", 7: "missing"}
    sessions = laps.selectExpr("1L as race_id", "cast(lap as long) as driver_id", "time as q1",
                               "cast(null as string) as q2", "'' as q3")
    races = spark.createDataFrame([(1, 2020)], "race_id long, race_year int")
    assert {r.driver_id for r in qualifying_pace_by_season(sessions, races).collect()} == {1, 5, 7}
