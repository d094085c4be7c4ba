"""Every report with a plain-SQL statement of its result is compared with DuckDB.

The Spark side runs the full incremental pipeline (three deliveries, keyed
upserts, season refreshes); the SQL side states the final result directly
over the raw line tables.
"""

import pytest

from frames import assert_same, duck
from paddock import jobs
from paddock.plans import duckdb_sql as Q

CASES = {
    "race_results": Q.RACE_RESULTS_TABLE_SQL,
    "affected_seasons": Q.AFFECTED_SEASONS_SQL,
    "driver_standings": Q.DRIVER_STANDINGS_SQL,
    "constructor_standings": Q.CONSTRUCTOR_STANDINGS_SQL,
    "season_champions": Q.SEASON_CHAMPIONS_SQL,
    "calculated_race_results": Q.CALCULATED_RACE_RESULTS_SQL,
    "dominant_drivers": Q.DOMINANT_DRIVERS_SQL,
    "dominant_drivers_2011_2020": Q.DOMINANT_DRIVERS_2011_2020_SQL,
    "dominant_drivers_2001_2010": Q.DOMINANT_DRIVERS_2001_2010_SQL,
    "dominant_teams_2011_2020": Q.DOMINANT_TEAMS_2011_2020_SQL,
    "dominant_teams_2001_2020": Q.DOMINANT_TEAMS_2001_2020_SQL,
    "dominant_teams": Q.DOMINANT_TEAMS_SQL,
    "dominant_teams_to_2015": Q.DOMINANT_TEAMS_TO_2015_SQL,
    "driver_ranking": Q.DRIVER_RANKING_SQL,
    "team_ranking": Q.TEAM_RANKING_SQL,
    "top_drivers_by_year": Q.TOP_DRIVERS_BY_YEAR_SQL,
    "top_teams_by_year": Q.TOP_TEAMS_BY_YEAR_SQL,
    "pit_stop_summary": Q.PIT_STOP_SUMMARY_SQL,
    "fastest_lap_per_race": Q.FASTEST_LAP_PER_RACE_SQL,
    "laps_led_by_season": Q.LAPS_LED_BY_SEASON_SQL,
    "positions_gained": Q.POSITIONS_GAINED_SQL,
    "teammate_head_to_head": Q.TEAMMATE_HEAD_TO_HEAD_SQL,
    "championship_progression": Q.CHAMPIONSHIP_PROGRESSION_SQL,
    "title_decided": Q.TITLE_DECIDED_SQL,
    "race_overtakes": Q.RACE_OVERTAKES_SQL,
    "circuit_winners": Q.CIRCUIT_WINNERS_SQL,
    "driver_career_summary": Q.DRIVER_CAREER_SUMMARY_SQL,
    "results_lap_count_check": Q.RESULTS_LAP_COUNT_CHECK_SQL,
    "orphan_results_quarantine": Q.ORPHAN_RESULTS_QUARANTINE_SQL,
    "lap_times_quarantine": Q.LAP_TIMES_QUARANTINE_SQL,
    "race_results_duplicate_keys": Q.RACE_RESULTS_DUPLICATE_KEYS_SQL,
    "races_2019_early_rounds": Q.RACES_2019_EARLY_ROUNDS_SQL,
    "circuit_races_2019": Q.CIRCUIT_RACES_2019_SQL,
    "circuits_with_2019_races": Q.CIRCUITS_WITH_2019_RACES_SQL,
    "circuits_having_races_2019": Q.CIRCUITS_HAVING_RACES_2019_SQL,
    "race_results_summary": Q.RACE_RESULTS_SUMMARY_SQL,
    "driver_points_by_year": Q.DRIVER_POINTS_BY_YEAR_SQL,
    "driver_rank_by_year": Q.DRIVER_RANK_BY_YEAR_SQL,
    "results_rows_per_race": Q.RESULTS_ROWS_PER_RACE_SQL,
    "register_raw_tables": Q.REGISTER_RAW_TABLES_SQL,
    "results_by_constructor_partitions": Q.RESULTS_BY_CONSTRUCTOR_PARTITIONS_SQL,
    "results_top10_delete": Q.RESULTS_TOP10_DELETE_SQL,
    "results_points_update": Q.RESULTS_POINTS_UPDATE_SQL,
    "driver_attribute_history": Q.DRIVER_ATTRIBUTE_HISTORY_SQL,
    "stint_pace": Q.STINT_PACE_SQL,
    "lap_record_history": Q.LAP_RECORD_HISTORY_SQL,
    "race_entry_facts": Q.RACE_ENTRY_FACTS_SQL,
    "results_table_versions": Q.RESULTS_TABLE_VERSIONS_SQL,
    "first_driver_records": Q.FIRST_DRIVER_RECORDS_SQL,
    "standings_identity_check": Q.STANDINGS_IDENTITY_CHECK_SQL,
    "ingest_qualifying": Q.PROCESSED_QUALIFYING_SQL,
}

SCALES = ("sf0.001", "odd")


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, data_dir, scale, name):
    raw = f"{data_dir}/{scale}"
    df = getattr(jobs, name)(spark, raw)
    cols = [c for c in df.columns if c not in ("created_date", "ingestion_date", "data_source")]
    assert_same(df, duck(raw), CASES[name], cols)
