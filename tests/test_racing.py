from __future__ import annotations

import random
from collections import defaultdict

from paddock.plans.racing import title_decided


def _decided(entries):
    """The same from a table of every driver's total after every race."""
    races = sorted({race for race, _ in entries})
    stakes = {r: max(p for (race, _), p in entries.items() if race == r) for r in races}
    totals = defaultdict(float)
    drivers = sorted({driver for _, driver in entries})
    for i, race in enumerate(races):
        for driver in drivers:
            totals[driver] += entries.get((race, driver), 0.0)
        first, second = sorted(drivers, key=lambda d: (-totals[d], d))[:2]
        lead = totals[first] - totals[second]
        if lead > sum(stakes[r] for r in races[i + 1:]):
            return race, first, lead, len(races) - i - 1
    return None, None, None, None


def test_title_is_decided_among_drivers_who_miss_many_races(spark):
    rng, seasons = random.Random(5), {}
    for year in range(2000, 2012):
        races = range(year * 100, year * 100 + rng.randint(5, 60))
        # The first driver mostly wins; points can be taken away too.
        entries = {(race, 1): rng.choice([0.0, 20.0, 25.0]) for race in races if rng.random() < 0.9}
        entries |= {(race, rng.randint(2, 9)): float(rng.randint(-3, 9)) for race in races}
        seasons[year] = entries
    results = spark.createDataFrame([(*key, p) for e in seasons.values() for key, p in e.items()],
                                    "race_id long, driver_id long, points float")
    raced = sorted({race for e in seasons.values() for race, _ in e})
    table = spark.createDataFrame([(r, r // 100, r % 100) for r in raced],
                                  "race_id long, race_year int, round int")
    got = {r.race_year: (r.race_id, r.driver_id, r.lead, r.races_left)
           for r in title_decided(results, table).collect()}
    assert got == {year: _decided(e) for year, e in seasons.items()}
    assert any(race for race, *_ in got.values())
