"""Ratings, effects and stints against plain loops and a dense solution."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from paddock.plans import form
from paddock.plans.explore import season_lookup


@pytest.fixture(scope="module")
def season(spark):
    """Random results of made-up races, with nulls, shared cars and drivers who come and go."""
    rng = random.Random(11)
    races = [(i, None if i == 5 else 2000 + i // 8) for i in range(48)] + [(99, 2003)]
    results = []
    for race, _ in races[:-1]:
        for driver in rng.sample(range(1, 25), rng.randint(0, 9)) + [1]:
            results.append((race, driver if rng.random() > 0.05 else None,
                            driver % 5 if rng.random() > 0.1 else None,
                            rng.choice([None, *range(1, 14)])))
    results.append((0, 1, 2, 3))
    return (results, races,
            spark.createDataFrame(results, "race_id long, driver_id long, constructor_id long, position int"),
            spark.createDataFrame(races, "race_id long, race_year int"))


@pytest.mark.parametrize("field", [form.FIELD, 3])
def test_ratings_equal_a_plain_loop(spark, season, scratch, monkeypatch, field):
    monkeypatch.setattr(form, "FIELD", field)
    results, races, results_df, races_df = season
    ratings, expected = defaultdict(lambda: 1500.0), {}
    for year in sorted({y for _, y in races if y is not None}):
        met, gained = defaultdict(int), defaultdict(float)
        for race in (r for r, y in races if y == year):
            places = {}
            for r, driver, _, position in results:
                if r == race and driver is not None and position is not None:
                    places[driver] = min(places.get(driver, 99), position)
            for a in places:
                for b in places.keys() - {a}:
                    score = 1.0 if places[a] < places[b] else 0.5 if places[a] == places[b] else 0.0
                    met[a] += 1
                    gained[a] += score - 1 / (1 + 10 ** ((ratings[b] - ratings[a]) / 400))
        for a in met:
            expected[year, a] = (met[a], ratings[a] + 200 * gained[a] / met[a])
        for a in met:
            ratings[a] = expected[year, a][1]
    found = {(r.race_year, r.driver_id): (r.meetings, r.rating) for r in
             form.elo_ratings_by_season(spark, results_df, races_df, scratch).collect()}
    assert found.keys() == expected.keys()
    for key, (meetings, rating) in expected.items():
        assert found[key] == (meetings, pytest.approx(rating, abs=1e-6))


def test_effects_equal_a_dense_solution(spark, season, scratch):
    results, races, results_df, races_df = season
    year = dict(races)
    rows = [(d, (c, year[r]), 11 - p if p and p <= 10 else 0) for r, d, c, p in results
            if d is not None and c is not None and year[r] is not None]
    effects = [0, *sorted({d for d, _, _ in rows}), *sorted({c for _, c, _ in rows})]
    a, y = np.zeros((len(rows), len(effects))), np.array([s for *_, s in rows], float)
    a[:, 0] = 1
    for i, (d, c, _) in enumerate(rows):
        a[i, effects.index(d, 1)] = a[i, effects.index(c)] = 1
    penalty = form.PENALTY * np.eye(len(effects))
    penalty[0, 0] = 0
    x = np.linalg.solve(a.T @ a + penalty, a.T @ y)
    found = form.driver_car_effects(spark, results_df, races_df, scratch).collect()
    assert {r.driver_id for r in found} == {d for d, _, _ in rows}
    for r in found:
        own = [s for d, _, s in rows if d == r.driver_id]
        assert (r.entries, r.mean_score) == (len(own), pytest.approx(sum(own) / len(own)))
        assert r.driver_score == pytest.approx(x[0] + x[effects.index(r.driver_id, 1)], rel=1e-4)


def test_no_results(spark, season, scratch):
    _, _, results, races = season
    assert form.driver_car_effects(spark, results.limit(0), races, scratch).count() == 0
    assert form.elo_ratings_by_season(spark, results.limit(0), races, scratch).count() == 0


def test_stints_equal_a_plain_loop(spark):
    rng = random.Random(2)
    laps = [(r, d, n, rng.choice([None, *range(80000, 90000, 7)])) for r in (1, 2, 3) for d in (1, 2)
            for n in range(1, 31) if rng.random() < 0.9]
    stops = [(1, 1, 1, 7), (1, 1, 2, 8), (1, 1, 3, 20), (1, 1, 4, 20), (1, 2, 1, 30), (2, 1, 1, None),
             (2, 1, 2, 0), (2, 9, 1, 4)]
    expected = {}
    for r, d, n, ms in laps:
        own = {lap for race, driver, _, lap in stops if (race, driver) == (r, d) and lap is not None}
        if r in (1, 2):
            stint = expected.setdefault((r, d, 1 + sum(lap < n for lap in own)), ([], []))
            stint[0].append(n)
            if ms is not None and n not in own and n - 1 not in own:
                stint[1].append((n, ms))
    found = form.stint_pace(
        spark.createDataFrame(laps, "race_id long, driver_id long, lap int, milliseconds int"),
        spark.createDataFrame(stops, "race_id long, driver_id long, stop int, lap int")).collect()
    assert len(found) == len(expected)
    for row in found:
        numbers, clean = expected[row.race_id, row.driver_id, row.stint]
        assert tuple(row)[3:7] == (min(numbers), max(numbers), len(numbers), len(clean))
        assert row.mean_ms == (pytest.approx(np.mean([m for _, m in clean])) if clean else None)
        slope = np.polyfit(*zip(*clean), 1)[0] if len(clean) > 1 else None
        assert row.ms_per_lap == (pytest.approx(slope, abs=1e-3) if clean[1:] else None)


def test_callers_values_stay_values(spark):
    names = ["Ann O'Hara", "x' OR '1'='1", None, "ann o'hara", "Ann O'Hara"]
    results = spark.createDataFrame(
        [(i, 2020, f"race {i}", n) for i, n in enumerate(names)] + [(9, 2019, "old", names[0])],
        "race_id int, race_year int, race_name string, driver_name string").select(
        "*", F.lit("team").alias("team"), *[F.lit(1).alias(c) for c in ("grid", "position", "points")])
    def found(*asked):
        return sorted(r.race_id for r in season_lookup(results, 1, *asked).collect())
    assert found(2020, names[0]) == [0, 4]
    assert found(2020, names[1]) == [1]
    assert found(2020, None) == [2]
    assert found(2020, "' OR driver_name IS NOT NULL --") == found(None, names[0]) == []
