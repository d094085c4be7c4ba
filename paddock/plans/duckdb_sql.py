"""The reports restated as plain SQL over the raw line tables, for DuckDB.

They describe *what* each report returns without the incremental machinery:
the final processed results are "the latest delivery's row per key, plus
every NULL-key row", the final race results likewise per (race, driver
name), and so on.  Tests run them on DuckDB over the same Parquet tables and
compare with the Spark jobs.  Each query expects the raw tables as views
named after the datasets (circuits, races, results, ...).
"""

from __future__ import annotations

# Processed results after every delivery: one line per (delivery, race,
# driver) with the lowest resultId, then the latest delivery wins per
# (resultId, raceId); lines with a NULL key are kept from every delivery.
PROCESSED_RESULTS = """
deduped AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY file_date, raceId, driverId
                                 ORDER BY resultId NULLS LAST) AS rn
    FROM results) WHERE rn = 1),
processed_results AS (
  SELECT * FROM deduped WHERE resultId IS NULL OR raceId IS NULL
  UNION ALL
  SELECT * EXCLUDE (latest) FROM (
    SELECT *, max(file_date) OVER (PARTITION BY resultId, raceId) AS latest
    FROM deduped WHERE resultId IS NOT NULL AND raceId IS NOT NULL)
  WHERE file_date = latest),
last_delivery AS (SELECT max(file_date) AS d FROM circuits),
cur_races AS (SELECT r.* FROM races r, last_delivery l WHERE r.file_date = l.d),
cur_drivers AS (SELECT r.* FROM drivers r, last_delivery l WHERE r.file_date = l.d),
cur_constructors AS (SELECT r.* FROM constructors r, last_delivery l WHERE r.file_date = l.d),
cur_circuits AS (SELECT r.* FROM circuits r, last_delivery l WHERE r.file_date = l.d)
"""

RACE_TIMESTAMP = """CASE WHEN regexp_matches(ra.time, '^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$')
  THEN strptime(CAST(ra.date AS VARCHAR) || ' ' || ra.time, '%Y-%m-%d %H:%M:%S') END"""

# Race results after every delivery: each delivery's deduplicated results
# joined to that delivery's dimensions; the latest delivery wins per
# (race_id, driver_name), and NULL names are kept from every delivery.
RACE_RESULTS = PROCESSED_RESULTS + f""",
delivery_race_results AS (
  SELECT res.raceId AS race_id, ra.year AS race_year, ra.name AS race_name,
         {RACE_TIMESTAMP} AS race_date,
         c.location AS circuit_location,
         d.name.forename || ' ' || d.name.surname AS driver_name,
         d.number AS driver_number, d.nationality AS driver_nationality, k.name AS team,
         res.grid, res.fastestLap AS fastest_lap, res.time AS race_time, res.points,
         res.position, res.file_date
  FROM deduped res
  JOIN races ra ON ra.raceId = res.raceId AND ra.file_date = res.file_date
  JOIN circuits c ON c.circuitId = ra.circuitId AND c.file_date = res.file_date
  JOIN drivers d ON d.driverId = res.driverId AND d.file_date = res.file_date
  JOIN constructors k ON k.constructorId = res.constructorId AND k.file_date = res.file_date),
race_results AS (
  SELECT * FROM delivery_race_results WHERE driver_name IS NULL
  UNION ALL
  SELECT * EXCLUDE (latest) FROM (
    SELECT *, max(file_date) OVER (PARTITION BY race_id, driver_name) AS latest
    FROM delivery_race_results WHERE driver_name IS NOT NULL)
  WHERE file_date = latest)
"""

CALCULATED = PROCESSED_RESULTS + """,
calculated AS (
  SELECT ra.year AS race_year, k.name AS team_name, d.name.forename || ' ' || d.name.surname
         AS driver_name, res.position, res.points, CAST(11 - res.position AS INTEGER)
         AS calculated_points
  FROM processed_results res
  JOIN cur_drivers d ON d.driverId = res.driverId
  JOIN cur_constructors k ON k.constructorId = res.constructorId
  JOIN cur_races ra ON ra.raceId = res.raceId
  WHERE res.position <= 10)
"""

RACE_RESULTS_TABLE_SQL = "WITH " + RACE_RESULTS + "SELECT * FROM race_results"

DRIVER_STANDINGS_SQL = "WITH " + RACE_RESULTS + """,
agg AS (
  SELECT race_year, driver_name, driver_nationality,
         CAST(sum(points) AS DOUBLE) AS total_points,
         CAST(count(*) FILTER (WHERE position = 1) AS BIGINT) AS wins
  FROM race_results GROUP BY ALL)
SELECT *, CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC, wins DESC)
               AS INTEGER) AS rank
FROM agg"""

CONSTRUCTOR_STANDINGS_SQL = "WITH " + RACE_RESULTS + """,
agg AS (
  SELECT race_year, team, CAST(sum(points) AS DOUBLE) AS total_points,
         CAST(count(*) FILTER (WHERE position = 1) AS BIGINT) AS wins
  FROM race_results GROUP BY ALL)
SELECT *, CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC, wins DESC)
               AS INTEGER) AS rank
FROM agg"""

SEASON_CHAMPIONS_SQL = ("SELECT race_year, driver_name, driver_nationality, total_points, wins "
                        "FROM (" + DRIVER_STANDINGS_SQL + ") WHERE rank = 1")

CALCULATED_RACE_RESULTS_SQL = "WITH " + CALCULATED + "SELECT * FROM calculated"


def _dominant(by: str, min_races: int, where: str = "TRUE") -> str:
    return "WITH " + CALCULATED + f"""
SELECT {by}, CAST(count(*) AS BIGINT) AS total_races,
       CAST(sum(calculated_points) AS BIGINT) AS total_points,
       avg(calculated_points) AS avg_points
FROM calculated WHERE {where} GROUP BY {by} HAVING count(*) >= {min_races}"""


DOMINANT_DRIVERS_SQL = _dominant("driver_name", 50)
DOMINANT_DRIVERS_2011_2020_SQL = _dominant("driver_name", 50, "race_year BETWEEN 2011 AND 2020")
DOMINANT_DRIVERS_2001_2010_SQL = _dominant("driver_name", 50, "race_year BETWEEN 2001 AND 2010")
DOMINANT_TEAMS_SQL = _dominant("team_name", 100)
DOMINANT_TEAMS_2011_2020_SQL = _dominant("team_name", 100, "race_year BETWEEN 2011 AND 2020")
DOMINANT_TEAMS_2001_2020_SQL = _dominant("team_name", 100, "race_year BETWEEN 2001 AND 2020")
DOMINANT_TEAMS_TO_2015_SQL = _dominant("team_name", 100, "race_year <= 2015")


def _ranking(by: str, min_races: int, rank_name: str) -> str:
    return (f"SELECT *, CAST(rank() OVER (ORDER BY avg_points DESC) AS INTEGER) AS {rank_name} "
            f"FROM ({_dominant(by, min_races)})")


DRIVER_RANKING_SQL = _ranking("driver_name", 50, "driver_rank")
TEAM_RANKING_SQL = _ranking("team_name", 100, "rank_team")


def _top_by_year(by: str, min_races: int, rank_name: str, k: int) -> str:
    return "WITH " + CALCULATED + f""",
ranked AS ({_ranking(by, min_races, rank_name)})
SELECT race_year, {by}, CAST(count(*) AS BIGINT) AS total_races,
       CAST(sum(calculated_points) AS BIGINT) AS total_points,
       avg(calculated_points) AS avg_points
FROM calculated
WHERE {by} IN (SELECT {by} FROM ranked WHERE {rank_name} <= {k} AND {by} IS NOT NULL)
GROUP BY race_year, {by}"""


TOP_DRIVERS_BY_YEAR_SQL = _top_by_year("driver_name", 50, "driver_rank", 10)
TOP_TEAMS_BY_YEAR_SQL = _top_by_year("team_name", 100, "rank_team", 5)


def _latest_per_key(table: str, keys: str) -> str:
    """Processed rows of a fact table: per key, the row of the latest delivery."""
    return f"""(SELECT * EXCLUDE (latest) FROM (
  SELECT *, max(file_date) OVER (PARTITION BY {keys}) AS latest
  FROM (SELECT DISTINCT * FROM {table})) WHERE file_date = latest)"""


PIT_STOPS = _latest_per_key("pit_stops", "raceId, driverId, stop")
LAP_TIMES = _latest_per_key("lap_times", "raceId, driverId, lap")
QUALIFYING = _latest_per_key("qualifying", "qualifyId, raceId")

PIT_STOP_SUMMARY_SQL = f"""
SELECT raceId AS race_id, driverId AS driver_id, count(*) AS stops,
       CAST(sum(milliseconds) AS BIGINT) AS total_ms, max(milliseconds) AS longest_ms
FROM {PIT_STOPS} GROUP BY ALL"""

FASTEST_LAP_PER_RACE_SQL = f"""
WITH l AS {LAP_TIMES}
SELECT raceId AS race_id, driverId AS driver_id, lap, milliseconds, time
FROM l WHERE milliseconds = (SELECT min(milliseconds) FROM l l2 WHERE l2.raceId = l.raceId)"""

LAPS_LED_BY_SEASON_SQL = "WITH " + PROCESSED_RESULTS + f""",
l AS {LAP_TIMES}
SELECT r.year AS race_year, l.driverId AS driver_id, count(*) AS laps_led,
       count(DISTINCT l.raceId) AS races_led
FROM l JOIN cur_races r ON r.raceId = l.raceId WHERE l.position = 1 GROUP BY ALL"""

POSITIONS_GAINED_SQL = "WITH " + PROCESSED_RESULTS + """
SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, grid, position,
       grid - position AS gained
FROM processed_results WHERE position IS NOT NULL AND grid > 0"""

TEAMMATE_HEAD_TO_HEAD_SQL = "WITH " + PROCESSED_RESULTS + """,
c AS (SELECT raceId, constructorId, driverId, position FROM processed_results
      WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND constructorId IS NOT NULL
        AND position IS NOT NULL)
SELECT a.constructorId AS constructor_id, a.driverId AS driver_a, b.driverId AS driver_b,
       count(*) AS races, CAST(count(*) FILTER (WHERE a.position < b.position) AS BIGINT)
       AS a_ahead, CAST(count(*) FILTER (WHERE b.position < a.position) AS BIGINT) AS b_ahead
FROM c a JOIN c b ON a.raceId = b.raceId AND a.constructorId = b.constructorId
 AND a.driverId < b.driverId
GROUP BY ALL"""

CHAMPIONSHIP_PROGRESSION_SQL = "WITH " + PROCESSED_RESULTS + """,
p AS (SELECT res.raceId AS race_id, res.driverId AS driver_id, r.year AS race_year, r.round,
             CAST(sum(res.points) AS DOUBLE) AS race_points
      FROM processed_results res JOIN cur_races r ON r.raceId = res.raceId
      WHERE res.driverId IS NOT NULL GROUP BY ALL)
SELECT *, sum(race_points) OVER (PARTITION BY driver_id, race_year ORDER BY round NULLS FIRST, race_id
          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_points FROM p"""

TITLE_DECIDED_SQL = "WITH " + PROCESSED_RESULTS + """,
p AS (SELECT r.year AS race_year, res.raceId AS race_id, r.round, res.driverId AS driver_id,
             coalesce(CAST(sum(res.points) AS DOUBLE), 0) AS points
      FROM processed_results res JOIN cur_races r ON r.raceId = res.raceId
      WHERE res.driverId IS NOT NULL AND r.year IS NOT NULL GROUP BY ALL),
held AS (SELECT *, row_number() OVER (PARTITION BY race_year ORDER BY round NULLS FIRST, race_id) AS n
         FROM (SELECT race_year, race_id, round, max(points) AS stake FROM p GROUP BY ALL)),
later AS (SELECT h.race_year, h.n, count(o.n) AS races_left, coalesce(sum(o.stake), 0) AS open_points
          FROM held h LEFT JOIN held o ON o.race_year = h.race_year AND o.n > h.n GROUP BY ALL),
drivers_of AS (SELECT DISTINCT race_year, driver_id FROM p),
totals AS (SELECT h.race_year, h.n, d.driver_id, coalesce(sum(p.points), 0) AS total
           FROM held h JOIN drivers_of d USING (race_year)
           LEFT JOIN (p JOIN held e USING (race_year, race_id))
             ON p.race_year = h.race_year AND p.driver_id = d.driver_id AND e.n <= h.n GROUP BY ALL),
best AS (SELECT race_year, n, list(total ORDER BY total DESC, driver_id) AS t,
                first(driver_id ORDER BY total DESC, driver_id) AS driver_id FROM totals GROUP BY ALL),
decided AS (SELECT race_year, min(n) AS n FROM best JOIN later USING (race_year, n)
            WHERE t[1] - coalesce(t[2], 0) > open_points GROUP BY ALL)
SELECT s.race_year, h.race_id, h.round, b.driver_id, b.t[1] - coalesce(b.t[2], 0) AS lead, l.races_left
FROM (SELECT DISTINCT race_year FROM p) s LEFT JOIN decided USING (race_year)
LEFT JOIN held h USING (race_year, n) LEFT JOIN best b USING (race_year, n)
LEFT JOIN later l USING (race_year, n)"""

CIRCUIT_WINNERS_SQL = "WITH " + PROCESSED_RESULTS + """
SELECT r.circuitId AS circuit_id, res.driverId AS driver_id, count(*) AS wins,
       min(r.year) AS first_year, max(r.year) AS last_year
FROM processed_results res JOIN cur_races r ON r.raceId = res.raceId
WHERE res.position = 1 AND res.driverId IS NOT NULL GROUP BY ALL"""

DRIVER_CAREER_SUMMARY_SQL = "WITH " + PROCESSED_RESULTS + """
SELECT d.driverId AS driver_id, d.name.forename || ' ' || d.name.surname AS name,
       min(r.year) AS first_season, max(r.year) AS last_season, count(*) AS starts,
       CAST(count(*) FILTER (WHERE res.position = 1) AS BIGINT) AS wins,
       CAST(count(*) FILTER (WHERE res.position <= 3) AS BIGINT) AS podiums,
       CAST(sum(res.points) AS DOUBLE) AS points
FROM processed_results res JOIN cur_races r ON r.raceId = res.raceId
JOIN cur_drivers d ON d.driverId = res.driverId GROUP BY ALL"""

RESULTS_LAP_COUNT_CHECK_SQL = "WITH " + PROCESSED_RESULTS + f""",
l AS {LAP_TIMES},
n AS (SELECT raceId, driverId, count(DISTINCT lap) AS lap_rows FROM l GROUP BY ALL)
SELECT res.resultId AS result_id, res.raceId AS race_id, res.driverId AS driver_id, res.laps,
       CAST(coalesce(n.lap_rows, 0) AS BIGINT) AS lap_rows
FROM processed_results res LEFT JOIN n ON n.raceId = res.raceId AND n.driverId = res.driverId
WHERE res.raceId IS NOT NULL AND res.driverId IS NOT NULL AND res.laps IS NOT NULL
  AND res.raceId IN (SELECT raceId FROM l) AND res.laps <> coalesce(n.lap_rows, 0)"""

ORPHAN_RESULTS_QUARANTINE_SQL = "WITH " + PROCESSED_RESULTS + """
SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id,
       constructorId AS constructor_id,
       CASE WHEN raceId IS NULL OR raceId NOT IN (SELECT raceId FROM cur_races) THEN 'race'
            WHEN driverId IS NULL OR driverId NOT IN (SELECT driverId FROM cur_drivers)
              THEN 'driver'
            ELSE 'constructor' END AS reason
FROM processed_results
WHERE raceId IS NULL OR raceId NOT IN (SELECT raceId FROM cur_races)
   OR driverId IS NULL OR driverId NOT IN (SELECT driverId FROM cur_drivers)
   OR constructorId IS NULL OR constructorId NOT IN (SELECT constructorId FROM cur_constructors)"""

LAP_TIMES_QUARANTINE_SQL = f"""
WITH l AS {LAP_TIMES},
p AS (SELECT *, regexp_matches(coalesce(time, ''), '^[0-9]+:[0-5][0-9][.][0-9]{{3}}$') AS ok
      FROM l)
SELECT raceId AS race_id, driverId AS driver_id, lap, time, milliseconds,
       CASE WHEN milliseconds IS NULL THEN 'missing' WHEN NOT ok THEN 'format'
            ELSE 'mismatch' END AS reason
FROM p
WHERE milliseconds IS NULL OR NOT ok
   OR CAST(split_part(time, ':', 1) AS BIGINT) * 60000
      + CAST(replace(split_part(time, ':', 2), '.', '') AS BIGINT) <> milliseconds"""

RACE_RESULTS_DUPLICATE_KEYS_SQL = "WITH " + RACE_RESULTS + """
SELECT race_id, driver_name, count(*) AS row_count FROM race_results GROUP BY ALL
HAVING count(*) > 1"""

RACES_2019_EARLY_ROUNDS_SQL = "WITH " + PROCESSED_RESULTS + f"""
SELECT raceId AS race_id, year AS race_year, round, circuitId AS circuit_id, name,
       {RACE_TIMESTAMP.replace('ra.', '')} AS race_timestamp
FROM cur_races WHERE year = 2019 AND round <= 5"""

CIRCUIT_RACES_2019_SQL = "WITH " + PROCESSED_RESULTS + """
SELECT c.name AS circuit_name, c.location, c.country, r.raceId AS race_id,
       r.name AS race_name, r.round
FROM cur_circuits c JOIN cur_races r ON r.circuitId = c.circuitId WHERE r.year = 2019"""

CIRCUITS_WITH_2019_RACES_SQL = "WITH " + PROCESSED_RESULTS + """
SELECT c.circuitId AS circuit_id, c.name AS circuit_name, c.location, c.country,
       r.raceId AS race_id, r.name AS race_name, r.round
FROM cur_circuits c LEFT JOIN (SELECT * FROM cur_races WHERE year = 2019) r
  ON r.circuitId = c.circuitId"""

CIRCUITS_HAVING_RACES_2019_SQL = "WITH " + PROCESSED_RESULTS + """
SELECT circuitId AS circuit_id, circuitRef AS circuit_ref, name, location, country,
       lat AS latitude, lng AS longitude, alt AS altitude
FROM cur_circuits WHERE circuitId IN (SELECT circuitId FROM cur_races WHERE year = 2019)"""

RACE_RESULTS_SUMMARY_SQL = "WITH " + RACE_RESULTS + """
SELECT CAST(sum(points) AS DOUBLE) AS total_points, count(DISTINCT race_name) AS distinct_races,
       count(*) AS rows, count(DISTINCT driver_name) AS drivers FROM race_results"""

DRIVER_POINTS_BY_YEAR_SQL = "WITH " + RACE_RESULTS + """
SELECT race_year, driver_name, CAST(sum(points) AS DOUBLE) AS total_points,
       count(DISTINCT race_name) AS number_of_races FROM race_results GROUP BY ALL"""

DRIVER_RANK_BY_YEAR_SQL = f"""
SELECT *, CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC) AS INTEGER)
       AS driver_rank FROM ({DRIVER_POINTS_BY_YEAR_SQL})"""

RESULTS_ROWS_PER_RACE_SQL = "WITH " + PROCESSED_RESULTS + """
SELECT raceId AS race_id, count(*) AS row_count FROM processed_results GROUP BY ALL"""

AFFECTED_SEASONS_SQL = "WITH " + RACE_RESULTS + """
SELECT * FROM race_results WHERE race_year IN
  (SELECT race_year FROM race_results WHERE file_date = '2021-04-04')"""

REGISTER_RAW_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS dataset, count(*) AS row_count FROM {t} WHERE file_date = '2021-03-21'"
    for t in ("circuits", "races", "constructors", "drivers", "results", "pit_stops",
              "lap_times", "qualifying"))

RESULTS_BY_CONSTRUCTOR_PARTITIONS_SQL = """
SELECT constructorId AS constructor_id, count(*) AS row_count FROM results
WHERE file_date = '2021-03-28' GROUP BY ALL"""

RESULTS_TOP10_DELETE_SQL = """
SELECT * EXCLUDE (file_date) FROM results
WHERE file_date = '2021-03-28' AND NOT coalesce(position <= 10, false)"""

RESULTS_POINTS_UPDATE_SQL = """
SELECT * EXCLUDE (file_date, points),
       CASE WHEN position <= 10 THEN CAST(11 - position AS FLOAT) ELSE points END AS points
FROM results WHERE file_date = '2021-03-28'"""


# A driver's state in every delivery; a run of equal states in neighbouring deliveries is a period.
DRIVER_ATTRIBUTE_HISTORY_SQL = """
WITH sent AS (
  SELECT DISTINCT driverId AS driver_id, driverRef AS driver_ref, number, code,
         name.forename || ' ' || name.surname AS name, dob, nationality, file_date FROM drivers),
deliveries AS (
  SELECT file_date, row_number() OVER (ORDER BY file_date) AS n,
         lead(file_date) OVER (ORDER BY file_date) AS following
  FROM (SELECT DISTINCT file_date FROM drivers)),
numbered AS (
  SELECT *, n - row_number() OVER (
    PARTITION BY driver_id, driver_ref, number, code, name, dob, nationality ORDER BY n) AS run
  FROM sent JOIN deliveries USING (file_date))
SELECT driver_id, driver_ref, number, code, name, dob, nationality,
       min(file_date) AS valid_from, CASE WHEN max(n) < (SELECT max(n) FROM deliveries) THEN max(following) END AS valid_to
FROM numbered GROUP BY driver_id, driver_ref, number, code, name, dob, nationality, run"""

RACE_OVERTAKES_SQL = f"""
WITH laps AS ({LAP_TIMES}), all_stops AS ({PIT_STOPS}),
moves AS (
  SELECT n.raceId, n.driverId, n.lap, p.position AS before, n.position AS now,
         EXISTS (SELECT 1 FROM all_stops s WHERE s.raceId = n.raceId AND s.driverId = n.driverId
                 AND s.lap = n.lap) AS stopped
  FROM laps n JOIN laps p ON p.raceId = n.raceId AND p.driverId = n.driverId AND p.lap = n.lap - 1),
passes AS (
  SELECT a.raceId, a.driverId AS a, b.driverId AS b, b.stopped
  FROM moves a JOIN moves b ON a.raceId = b.raceId AND a.lap = b.lap
   AND a.before > b.before AND a.now < b.now),
sides AS (
  SELECT DISTINCT raceId, driverId, 0 AS p, 0 AS ps, 0 AS d, 0 AS ds FROM laps
  UNION ALL SELECT raceId, a, (NOT stopped)::INT, stopped::INT, 0, 0 FROM passes
  UNION ALL SELECT raceId, b, 0, 0, (NOT stopped)::INT, stopped::INT FROM passes)
SELECT raceId AS race_id, driverId AS driver_id, sum(p)::BIGINT AS passes,
       sum(ps)::BIGINT AS passes_by_stop, sum(d)::BIGINT AS passed, sum(ds)::BIGINT AS passed_by_stop
FROM sides GROUP BY ALL"""

STINT_PACE_SQL = f"""
WITH laps AS ({LAP_TIMES}), all_stops AS ({PIT_STOPS}),
stops AS (SELECT DISTINCT raceId, driverId, lap FROM all_stops WHERE lap IS NOT NULL),
placed AS (
  SELECT l.raceId, l.driverId, l.lap, l.milliseconds,
         1 + count(s.lap) FILTER (s.lap < l.lap) AS stint,
         count(s.lap) FILTER (s.lap IN (l.lap, l.lap - 1)) AS near
  FROM laps l LEFT JOIN stops s ON s.raceId = l.raceId AND s.driverId = l.driverId
  WHERE l.raceId IN (SELECT raceId FROM all_stops)
  GROUP BY l.raceId, l.driverId, l.lap, l.milliseconds),
marked AS (SELECT *, CASE WHEN near = 0 THEN milliseconds END AS clean FROM placed)
SELECT raceId AS race_id, driverId AS driver_id, stint, min(lap) AS first_lap, max(lap) AS last_lap,
       count(*) AS laps, count(clean) AS clean_laps, avg(clean) AS mean_ms,
       CASE WHEN count(clean) > 1 THEN regr_slope(clean, lap) END AS ms_per_lap
FROM marked GROUP BY raceId, driverId, stint"""

LAP_RECORD_HISTORY_SQL = "WITH " + PROCESSED_RESULTS + f""",
timed AS (
  SELECT l.raceId, l.driverId, l.milliseconds, r.circuitId, r.year, r.round
  FROM ({LAP_TIMES}) l JOIN cur_races r USING (raceId)
  WHERE l.milliseconds IS NOT NULL AND r.circuitId IS NOT NULL AND r.year IS NOT NULL),
best AS (
  SELECT circuitId, raceId, year, min(milliseconds) AS best, min(min(milliseconds)) OVER (
    PARTITION BY circuitId ORDER BY year, round NULLS FIRST, raceId
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous
  FROM timed GROUP BY circuitId, raceId, year, round)
SELECT DISTINCT b.circuitId AS circuit_id, b.raceId AS race_id, b.year AS race_year,
       t.driverId AS driver_id, b.best AS milliseconds, b.previous AS previous_ms
FROM best b JOIN timed t ON t.raceId = b.raceId AND t.milliseconds = b.best
WHERE b.previous IS NULL OR b.best < b.previous"""

RACE_ENTRY_FACTS_SQL = "WITH " + PROCESSED_RESULTS + f""",
laps AS ({LAP_TIMES}), stops AS ({PIT_STOPS}), sessions AS ({QUALIFYING})
SELECT e.resultId AS result_id, e.raceId AS race_id, e.driverId AS driver_id, e.file_date,
       r.year AS race_year, r.name AS race_name, c.name AS circuit_name,
       d.name.forename || ' ' || d.name.surname AS driver_name, k.name AS team,
       (SELECT min(position) FROM sessions q WHERE q.raceId = e.raceId AND q.driverId = e.driverId)
         AS qualifying_position, e.grid, e.position, e.points,
       (SELECT count(*) FROM laps l WHERE l.raceId = e.raceId AND l.driverId = e.driverId) AS timed_laps,
       (SELECT count(*) FROM laps l WHERE l.raceId = e.raceId AND l.driverId = e.driverId
          AND l.position = 1) AS laps_led,
       (SELECT min(milliseconds) FROM laps l WHERE l.raceId = e.raceId AND l.driverId = e.driverId)
         AS best_lap_ms,
       (SELECT count(*) FROM stops s WHERE s.raceId = e.raceId AND s.driverId = e.driverId) AS stops,
       (SELECT CAST(sum(milliseconds) AS BIGINT) FROM stops s
        WHERE s.raceId = e.raceId AND s.driverId = e.driverId) AS stop_ms
FROM processed_results e LEFT JOIN cur_races r ON r.raceId = e.raceId
LEFT JOIN cur_circuits c ON c.circuitId = r.circuitId
LEFT JOIN cur_drivers d ON d.driverId = e.driverId
LEFT JOIN cur_constructors k ON k.constructorId = e.constructorId"""

# Version 1 rescores the top ten, version 2 deletes it, version 3 is version 1 again.
RESULTS_TABLE_VERSIONS_SQL = """
WITH lines AS (SELECT position, points, position <= 10 AS top FROM results
               WHERE file_date = '2021-03-28'),
sums AS (
  SELECT count(*) AS n, count(*) FILTER (top) AS top_n, CAST(sum(points) AS DOUBLE) AS points,
         CAST(sum(CASE WHEN top THEN 11 - position ELSE points END) AS DOUBLE) AS rescored,
         CAST(sum(points) FILTER (top IS NOT TRUE) AS DOUBLE) AS others FROM lines)
SELECT 0 AS version, 'WRITE' AS operation, n AS changed_rows, n AS row_count, points AS total_points
FROM sums
UNION ALL SELECT 1, 'UPDATE', top_n, n, rescored FROM sums
UNION ALL SELECT 2, 'DELETE', top_n, n - top_n, others FROM sums
UNION ALL SELECT 3, 'RESTORE', top_n, n, rescored FROM sums"""

FIRST_DRIVER_RECORDS_SQL = """
SELECT driverId AS driver_id, name.forename || ' ' || name.surname AS name, dob, nationality, file_date
FROM drivers QUALIFY row_number() OVER (PARTITION BY driverId ORDER BY file_date) = 1"""

STANDINGS_IDENTITY_CHECK_SQL = "WITH " + RACE_RESULTS.replace(
    "SELECT res.raceId AS race_id,", "SELECT res.driverId AS driver_id, res.raceId AS race_id,") + """,
known AS (
  SELECT race_year, driver_id, driver_name, driver_nationality, count(*) AS races,
         CAST(sum(points) AS DOUBLE) AS points
  FROM race_results GROUP BY ALL)
SELECT race_year, driver_id, driver_name, driver_nationality,
       count(*) OVER (PARTITION BY race_year, driver_name, driver_nationality) > 1 AS shared,
       count(*) OVER (PARTITION BY race_year, driver_id) > 1 AS split, races, points
FROM known QUALIFY shared OR split"""

PROCESSED_QUALIFYING_SQL = f"""
SELECT qualifyId AS qualify_id, raceId AS race_id, driverId AS driver_id,
       constructorId AS constructor_id, number, position, q1, q2, q3, file_date
FROM {QUALIFYING}"""
