"""Each report equals its plain-SQL statement, on the regular and on the odd tables."""

from __future__ import annotations

import pytest

from pitwall import reports
from pitwall.plans import changes_sql, features_sql, gold_sql, ingest_sql, pace_sql, podium_sql, profile_sql, quality_sql
from pitwall.plans import results_sql, silver_sql, standings_sql, strategy_sql, traffic_sql, views_sql
from tests.conftest import assert_same_rows

CASES = {
    "silver_sessions": silver_sql.SILVER_SESSIONS_SQL,
    "driver_roster": silver_sql.DRIVER_ROSTER_SQL,
    "silver_laps": silver_sql.SILVER_LAPS_SQL,
    "lap_audit": silver_sql.LAP_AUDIT_SQL,
    "race_laps": silver_sql.RACE_LAPS_SQL,
    "gold_driver_stats": gold_sql.GOLD_DRIVER_STATS_SQL,
    "session_weather": gold_sql.SESSION_WEATHER_SQL,
    "gold_circuit_stats": gold_sql.GOLD_CIRCUIT_STATS_SQL,
    "pit_stops_with_team": gold_sql.PIT_STOPS_WITH_TEAM_SQL,
    "team_pit_stats": gold_sql.TEAM_PIT_STATS_SQL,
    "team_lap_stats": gold_sql.TEAM_LAP_STATS_SQL,
    "gold_constructor_performance": gold_sql.GOLD_CONSTRUCTOR_PERFORMANCE_SQL,
    "season_top_drivers": views_sql.SEASON_TOP_DRIVERS_SQL,
    "season_constructors": views_sql.SEASON_CONSTRUCTORS_SQL,
    "session_type_counts": views_sql.SESSION_TYPE_COUNTS_SQL,
    "race_session_keys": views_sql.RACE_SESSION_KEYS_SQL,
    "driver_directory": views_sql.DRIVER_DIRECTORY_SQL,
    "fetch_plan": views_sql.FETCH_PLAN_SQL,
    "bronze_write_audit": views_sql.BRONZE_WRITE_AUDIT_SQL,
    "ingest_meetings": ingest_sql.INGEST_MEETINGS_SQL,
    "ingest_sessions": ingest_sql.INGEST_SESSIONS_SQL,
    "ingest_drivers": ingest_sql.INGEST_DRIVERS_SQL,
    "ingest_laps": ingest_sql.INGEST_LAPS_SQL,
    "ingest_pit_stops": ingest_sql.INGEST_PIT_STOPS_SQL,
    "ingest_weather": ingest_sql.INGEST_WEATHER_SQL,
    "response_validation": ingest_sql.RESPONSE_VALIDATION_SQL,
    "pending_requests": ingest_sql.PENDING_REQUESTS_SQL,
    "bronze_laps_merge": ingest_sql.BRONZE_LAPS_MERGE_SQL,
    "ingest_all_fields": ingest_sql.INGEST_ALL_FIELDS_SQL,
    "roster_conflicts": quality_sql.ROSTER_CONFLICTS_SQL,
    "team_changes": quality_sql.TEAM_CHANGES_SQL,
    "orphan_laps": quality_sql.ORPHAN_LAPS_SQL,
    "orphan_pit_stops": quality_sql.ORPHAN_PIT_STOPS_SQL,
    "sessions_without_meeting": quality_sql.SESSIONS_WITHOUT_MEETING_SQL,
    "duplicate_laps": quality_sql.DUPLICATE_LAPS_SQL,
    "dedupe_laps": quality_sql.DEDUPE_LAPS_SQL,
    "lap_rejection_reasons": quality_sql.LAP_REJECTION_REASONS_SQL,
    "weather_coverage": quality_sql.WEATHER_COVERAGE_SQL,
    "pit_lap_alignment": quality_sql.PIT_LAP_ALIGNMENT_SQL,
    "session_driver_pace": pace_sql.SESSION_DRIVER_PACE_SQL,
    "theoretical_best_lap": pace_sql.THEORETICAL_BEST_LAP_SQL,
    "fastest_lap_per_session": pace_sql.FASTEST_LAP_PER_SESSION_SQL,
    "session_pace_ranking": pace_sql.SESSION_PACE_RANKING_SQL,
    "teammate_head_to_head": pace_sql.TEAMMATE_HEAD_TO_HEAD_SQL,
    "lap_time_percentiles": pace_sql.LAP_TIME_PERCENTILES_SQL,
    "lap_deltas": pace_sql.LAP_DELTAS_SQL,
    "stint_summary": pace_sql.STINT_SUMMARY_SQL,
    "circuit_year_stats": pace_sql.CIRCUIT_YEAR_STATS_SQL,
    "driver_year_stats": pace_sql.DRIVER_YEAR_STATS_SQL,
    "season_summary": pace_sql.SEASON_SUMMARY_SQL,
    "meeting_schedule": pace_sql.MEETING_SCHEDULE_SQL,
    "circuit_records": pace_sql.CIRCUIT_RECORDS_SQL,
    "pit_stop_leaderboard": pace_sql.PIT_STOP_LEADERBOARD_SQL,
    "team_season_pivot": pace_sql.TEAM_SEASON_PIVOT_SQL,
    "team_driver_rollup": pace_sql.TEAM_DRIVER_ROLLUP_SQL,
    "rain_pace_comparison": pace_sql.RAIN_PACE_COMPARISON_SQL,
    "speed_trap_stats": pace_sql.SPEED_TRAP_STATS_SQL,
    "mini_sector_status_counts": pace_sql.MINI_SECTOR_STATUS_COUNTS_SQL,
    "lap_time_histogram": pace_sql.LAP_TIME_HISTOGRAM_SQL,
    "lap_weather_asof": pace_sql.LAP_WEATHER_ASOF_SQL,
    "sector_leaders": pace_sql.SECTOR_LEADERS_SQL,
    "race_gap_chart": pace_sql.RACE_GAP_CHART_SQL,
    "pit_stop_time_loss": pace_sql.PIT_STOP_TIME_LOSS_SQL,
    "tyre_degradation": pace_sql.TYRE_DEGRADATION_SQL,
    "race_results": podium_sql.RACE_RESULTS_SQL,
    "qualifying_grid": podium_sql.QUALIFYING_GRID_SQL,
    "position_changes": pace_sql.POSITION_CHANGES_SQL,
    "neutralised_laps": pace_sql.NEUTRALISED_LAPS_SQL,
    "grid_to_finish": podium_sql.GRID_TO_FINISH_SQL,
    "championship_standings": standings_sql.DRIVER_STANDINGS_SQL,
    "constructor_standings": standings_sql.CONSTRUCTOR_STANDINGS_SQL,
    "clean_air_pace": traffic_sql.CLEAN_AIR_PACE_SQL,
    "lap_time_forecast": traffic_sql.LAP_TIME_FORECAST_SQL,
    "standings_by_series": results_sql.STANDINGS_BY_SERIES_SQL,
    "results_reconciliation": results_sql.RESULTS_RECONCILIATION_SQL,
    "raw_table_profile": profile_sql.RAW_TABLE_PROFILE_SQL,
    "team_name_variants": profile_sql.TEAM_NAME_VARIANTS_SQL,
    "title_race": results_sql.TITLE_RACE_SQL,
    "podium_features": features_sql.PODIUM_FEATURES_SQL,
    "undercut_attempts": strategy_sql.UNDERCUT_ATTEMPTS_SQL,
    "report_changes": changes_sql.REPORT_CHANGES_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_report_matches_sql(spark, request, name, tables):
    folder = request.getfixturevalue(tables)
    assert_same_rows(getattr(reports, name)(spark, folder), folder, CASES[name])


@pytest.mark.parametrize("name", ["lap_deltas", "stint_summary", "tyre_degradation", "race_gap_chart",
                                  "position_changes"])
def test_blocked_running_reports_match_sql_with_small_blocks(spark, sf001, name):
    """Blocks of a few lap numbers force every car's laps across many blocks."""
    from pitwall.plans import pace
    race = reports.Layers.of(spark, sf001).race_laps
    assert_same_rows(getattr(pace, name)(race, block=4), sf001, CASES[name])


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("kind", ["driver_name", "team_name"])
def test_standings_with_fastest_lap_bonus_match_sql(spark, request, tables, kind):
    from pitwall.plans import standings
    folder = request.getfixturevalue(tables)
    layers = reports.Layers.of(spark, folder)
    if kind == "driver_name":
        df = standings.driver_standings(layers.silver_laps, layers.silver_sessions, fastest_lap_points=1)
        sql = standings_sql.standings_sql("driver_name", fastest_lap_points=1)
    else:
        df = standings.constructor_standings(layers.silver_laps, layers.silver_sessions, fastest_lap_points=1)
        sql = standings_sql.standings_sql("team_name", standings_sql.SCORING_DRIVERS, fastest_lap_points=1)
    assert_same_rows(df, folder, sql)
    plain = standings.driver_standings(layers.silver_laps, layers.silver_sessions)
    bonus = standings.driver_standings(layers.silver_laps, layers.silver_sessions, fastest_lap_points=1)
    assert bonus.agg({"points": "sum"}).first()[0] > plain.agg({"points": "sum"}).first()[0]
