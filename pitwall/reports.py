"""Every named report as a function of ``(spark, folder)``.

``folder`` holds the raw tables as ``<table>.parquet`` datasets (see
:mod:`pitwall.sources.raw`).  Each function composes the plans lazily and returns a
DataFrame; nothing runs until the caller acts on it.  Reports that take parameters
(season, k) expose them as keyword arguments with the documented defaults.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pitwall.plans import gold, silver, views
from pitwall.sources.raw import RawTables, read_table

LAP_PREVIEW_COLUMNS = ("session_key", "driver_number", "lap_number", "duration_sector_1",
                       "duration_sector_2", "duration_sector_3", "lap_duration", "is_pit_out_lap")


class Layers:
    """The cleaned layers of one folder of raw tables, built lazily and shared."""

    def __init__(self, raw: RawTables):
        self.raw = raw
        self.silver_sessions = silver.silver_sessions(raw.sessions, raw.meetings)
        self.roster = silver.driver_roster(raw.drivers)
        self.enriched_laps = silver.enriched_laps(raw.laps, self.roster, self.silver_sessions)
        self.silver_laps = self.enriched_laps.filter(silver.is_valid_lap())
        self.race_laps = silver.race_laps(self.silver_laps)

    @classmethod
    def of(cls, spark: SparkSession, folder: str) -> "Layers":
        return cls(RawTables.from_folder(spark, folder))


# Cleaned tables -------------------------------------------------------------------

def silver_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return Layers.of(spark, folder).silver_sessions


def driver_roster(spark: SparkSession, folder: str) -> DataFrame:
    return Layers.of(spark, folder).roster


def silver_laps(spark: SparkSession, folder: str) -> DataFrame:
    return Layers.of(spark, folder).silver_laps


def lap_audit(spark: SparkSession, folder: str) -> DataFrame:
    return silver.lap_audit(Layers.of(spark, folder).enriched_laps)


def race_laps(spark: SparkSession, folder: str) -> DataFrame:
    return Layers.of(spark, folder).race_laps


# Reporting tables -----------------------------------------------------------------

def gold_driver_stats(spark: SparkSession, folder: str) -> DataFrame:
    return gold.driver_stats(Layers.of(spark, folder).race_laps)


def session_weather(spark: SparkSession, folder: str) -> DataFrame:
    return gold.session_weather(RawTables.from_folder(spark, folder).weather)


def gold_circuit_stats(spark: SparkSession, folder: str) -> DataFrame:
    layers = Layers.of(spark, folder)
    return gold.circuit_stats(layers.race_laps, gold.session_weather(layers.raw.weather))


def pit_stops_with_team(spark: SparkSession, folder: str) -> DataFrame:
    layers = Layers.of(spark, folder)
    return gold.pit_stops_with_team(layers.raw.pit_stops, layers.roster, layers.silver_sessions)


def team_pit_stats(spark: SparkSession, folder: str) -> DataFrame:
    return gold.team_pit_stats(pit_stops_with_team(spark, folder))


def team_lap_stats(spark: SparkSession, folder: str) -> DataFrame:
    return gold.team_lap_stats(Layers.of(spark, folder).race_laps)


def gold_constructor_performance(spark: SparkSession, folder: str) -> DataFrame:
    layers = Layers.of(spark, folder)
    stops = gold.pit_stops_with_team(layers.raw.pit_stops, layers.roster, layers.silver_sessions)
    return gold.constructor_performance(gold.team_pit_stats(stops), gold.team_lap_stats(layers.race_laps))


# Views ----------------------------------------------------------------------------

def season_top_drivers(spark: SparkSession, folder: str, year: int = 2024, k: int = 10) -> DataFrame:
    return views.season_top_drivers(gold_driver_stats(spark, folder), year, k)


def season_circuits(spark: SparkSession, folder: str, year: int = 2024, n: int = 10) -> DataFrame:
    return views.season_circuits(gold_circuit_stats(spark, folder), year, n)


def season_constructors(spark: SparkSession, folder: str, year: int = 2024) -> DataFrame:
    return views.season_constructors(gold_constructor_performance(spark, folder), year)


def session_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    return views.session_type_counts(RawTables.from_folder(spark, folder).sessions)


def race_session_keys(spark: SparkSession, folder: str) -> DataFrame:
    return views.race_session_keys(RawTables.from_folder(spark, folder).sessions)


def driver_directory(spark: SparkSession, folder: str) -> DataFrame:
    return views.driver_directory(RawTables.from_folder(spark, folder).drivers)


def table_preview(spark: SparkSession, folder: str, table: str = "bronze_laps",
                  columns: tuple[str, ...] = LAP_PREVIEW_COLUMNS, n: int = 10) -> DataFrame:
    from pitwall.sources.raw import read_table
    return views.table_preview(read_table(spark, folder, table), columns, n)


def fetch_plan(spark: SparkSession, folder: str) -> DataFrame:
    return views.fetch_plan(RawTables.from_folder(spark, folder).sessions)


def bronze_write_audit(spark: SparkSession, folder: str) -> DataFrame:
    from pitwall.schemas import RAW_TABLES
    from pitwall.sources.raw import read_table
    return views.bronze_write_audit({name: read_table(spark, folder, name) for name in RAW_TABLES})


# Ingestion ------------------------------------------------------------------------

def _responses(spark: SparkSession, folder: str) -> DataFrame:
    from pitwall.sources.raw import read_responses
    return read_responses(spark, folder)


def ingest_meetings(spark: SparkSession, folder: str) -> DataFrame:
    from pitwall.sources.responses import decode_records
    return decode_records(_responses(spark, folder), "meetings")


def ingest_sessions(spark: SparkSession, folder: str) -> DataFrame:
    from pitwall.sources.responses import decode_records
    return decode_records(_responses(spark, folder), "sessions")


def ingest_drivers(spark: SparkSession, folder: str) -> DataFrame:
    from pitwall.sources.responses import decode_records
    return decode_records(_responses(spark, folder), "drivers")


def ingest_laps(spark: SparkSession, folder: str) -> DataFrame:
    from pitwall.sources.responses import decode_records
    return decode_records(_responses(spark, folder), "laps")


def ingest_pit_stops(spark: SparkSession, folder: str) -> DataFrame:
    from pitwall.sources.responses import decode_records
    return decode_records(_responses(spark, folder), "pit")


def ingest_weather(spark: SparkSession, folder: str) -> DataFrame:
    from pitwall.sources.responses import decode_records
    return decode_records(_responses(spark, folder), "weather")


def response_validation(spark: SparkSession, folder: str) -> DataFrame:
    from pitwall.sources.responses import response_validation as validate
    return validate(_responses(spark, folder))


def pending_requests(spark: SparkSession, folder: str) -> DataFrame:
    from pitwall.sources.responses import pending_requests as pending
    sessions = RawTables.from_folder(spark, folder).sessions
    return pending(_responses(spark, folder), views.race_session_keys(sessions).distinct())


def bronze_laps_merge(spark: SparkSession, folder: str) -> DataFrame:
    from pitwall.plans.ingest import MERGED_LAP_COLUMNS, merged_laps
    return merged_laps(RawTables.from_folder(spark, folder).laps, _responses(spark, folder)).select(*MERGED_LAP_COLUMNS)


def ingest_all_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw tables with every field received into a fresh namespace; one row per field."""
    from pitwall.plans import ingest
    from pitwall.sinks.tables import new_namespace
    return ingest.ingest_all_fields(spark, _responses(spark, folder), new_namespace(spark, "ingest"))


def season_ingest(spark: SparkSession, folder: str, seasons: Sequence[int] = (2023,)) -> DataFrame:
    """Load the raw tables of ``seasons`` into a fresh namespace; one row per table."""
    from pitwall.plans.ingest import ingest_seasons
    from pitwall.sinks.tables import new_namespace
    return ingest_seasons(spark, _responses(spark, folder), seasons, new_namespace(spark, "ingest"))


def refresh_after_refetch(spark: SparkSession, folder: str) -> DataFrame:
    """Season pace per driver after re-fetched laps were merged and the seasons they touch redone."""
    from pitwall.plans import refetch
    return refetch.refresh_after_refetch(spark, RawTables.from_folder(spark, folder), _responses(spark, folder))


# Data quality ---------------------------------------------------------------------

def roster_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    from pitwall.plans import quality
    return quality.roster_conflicts(RawTables.from_folder(spark, folder).drivers)


def team_changes(spark: SparkSession, folder: str) -> DataFrame:
    from pitwall.plans import quality
    layers = Layers.of(spark, folder)
    return quality.team_changes(layers.roster, layers.raw.sessions)


def orphan_laps(spark: SparkSession, folder: str) -> DataFrame:
    from pitwall.plans import quality
    raw = RawTables.from_folder(spark, folder)
    return quality.orphan_laps(raw.laps, raw.sessions, raw.drivers)


def orphan_pit_stops(spark: SparkSession, folder: str) -> DataFrame:
    from pitwall.plans import quality
    raw = RawTables.from_folder(spark, folder)
    return quality.orphan_pit_stops(raw.pit_stops, raw.sessions, raw.drivers)


def sessions_without_meeting(spark: SparkSession, folder: str) -> DataFrame:
    from pitwall.plans import quality
    raw = RawTables.from_folder(spark, folder)
    return quality.sessions_without_meeting(raw.sessions, raw.meetings)


def duplicate_laps(spark: SparkSession, folder: str) -> DataFrame:
    from pitwall.plans import quality
    return quality.duplicate_laps(RawTables.from_folder(spark, folder).laps)


def dedupe_laps(spark: SparkSession, folder: str) -> DataFrame:
    from pitwall.plans import quality
    return quality.dedupe_laps(RawTables.from_folder(spark, folder).laps)


def lap_rejection_reasons(spark: SparkSession, folder: str) -> DataFrame:
    from pitwall.plans import quality
    return quality.lap_rejection_reasons(Layers.of(spark, folder).enriched_laps)


def weather_coverage(spark: SparkSession, folder: str) -> DataFrame:
    from pitwall.plans import quality
    raw = RawTables.from_folder(spark, folder)
    return quality.weather_coverage(raw.sessions, raw.weather)


def approx_unique_laps(spark: SparkSession, folder: str) -> DataFrame:
    from pitwall.plans import quality
    return quality.approx_unique_laps(RawTables.from_folder(spark, folder).laps)


def pit_lap_alignment(spark: SparkSession, folder: str) -> DataFrame:
    from pitwall.plans import quality
    raw = RawTables.from_folder(spark, folder)
    return quality.pit_lap_alignment(raw.pit_stops, raw.laps)


def late_laps(spark: SparkSession, folder: str) -> DataFrame:
    from pitwall.plans import quality
    return quality.late_laps(RawTables.from_folder(spark, folder).laps)


# Pace analytics -------------------------------------------------------------------

def session_driver_pace(spark: SparkSession, folder: str) -> DataFrame:
    from pitwall.plans import pace
    return pace.session_driver_pace(Layers.of(spark, folder).race_laps)


def theoretical_best_lap(spark: SparkSession, folder: str) -> DataFrame:
    from pitwall.plans import pace
    return pace.theoretical_best_lap(Layers.of(spark, folder).silver_laps)


def fastest_lap_per_session(spark: SparkSession, folder: str) -> DataFrame:
    from pitwall.plans import pace
    return pace.fastest_lap_per_session(Layers.of(spark, folder).race_laps)


def session_pace_ranking(spark: SparkSession, folder: str) -> DataFrame:
    from pitwall.plans import pace
    return pace.session_pace_ranking(Layers.of(spark, folder).race_laps)


def teammate_head_to_head(spark: SparkSession, folder: str) -> DataFrame:
    from pitwall.plans import pace
    return pace.teammate_head_to_head(Layers.of(spark, folder).race_laps)


def lap_time_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    from pitwall.plans import pace
    return pace.lap_time_percentiles(Layers.of(spark, folder).race_laps)


def approx_lap_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    from pitwall.plans import pace
    return pace.approx_lap_time_quantiles(Layers.of(spark, folder).race_laps)


def lap_deltas(spark: SparkSession, folder: str) -> DataFrame:
    from pitwall.plans import pace
    return pace.lap_deltas(Layers.of(spark, folder).race_laps)


def stint_summary(spark: SparkSession, folder: str) -> DataFrame:
    from pitwall.plans import pace
    return pace.stint_summary(Layers.of(spark, folder).race_laps)


def circuit_year_stats(spark: SparkSession, folder: str) -> DataFrame:
    from pitwall.plans import pace
    layers = Layers.of(spark, folder)
    return pace.circuit_year_stats(layers.race_laps, layers.raw.weather)


def driver_year_stats(spark: SparkSession, folder: str) -> DataFrame:
    from pitwall.plans import pace
    return pace.driver_year_stats(Layers.of(spark, folder).race_laps)


def season_summary(spark: SparkSession, folder: str) -> DataFrame:
    from pitwall.plans import pace
    return pace.season_summary(Layers.of(spark, folder).race_laps)


def meeting_schedule(spark: SparkSession, folder: str) -> DataFrame:
    from pitwall.plans import pace
    raw = RawTables.from_folder(spark, folder)
    return pace.meeting_schedule(raw.sessions, raw.meetings)


def circuit_records(spark: SparkSession, folder: str) -> DataFrame:
    from pitwall.plans import pace
    return pace.circuit_records(Layers.of(spark, folder).race_laps)


def pit_stop_leaderboard(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    from pitwall.plans import pace
    return pace.pit_stop_leaderboard(pit_stops_with_team(spark, folder), k)


def team_season_pivot(spark: SparkSession, folder: str) -> DataFrame:
    from pitwall.plans import pace
    return pace.team_season_pivot(Layers.of(spark, folder).race_laps)


def team_driver_rollup(spark: SparkSession, folder: str) -> DataFrame:
    from pitwall.plans import pace
    return pace.team_driver_rollup(Layers.of(spark, folder).race_laps)


def rain_pace_comparison(spark: SparkSession, folder: str) -> DataFrame:
    from pitwall.plans import pace
    layers = Layers.of(spark, folder)
    return pace.rain_pace_comparison(layers.race_laps, gold.session_weather(layers.raw.weather))


def speed_trap_stats(spark: SparkSession, folder: str) -> DataFrame:
    from pitwall.plans import pace
    return pace.speed_trap_stats(Layers.of(spark, folder).silver_laps)


def mini_sector_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    from pitwall.plans import pace
    return pace.mini_sector_status_counts(RawTables.from_folder(spark, folder).laps)


def lap_time_histogram(spark: SparkSession, folder: str) -> DataFrame:
    from pitwall.plans import pace
    return pace.lap_time_histogram(Layers.of(spark, folder).race_laps)


def lap_weather_asof(spark: SparkSession, folder: str) -> DataFrame:
    from pyspark.sql import functions as F

    from pitwall.plans import pace
    layers = Layers.of(spark, folder)
    race = layers.silver_laps.filter(F.col("session_type") == silver.RACE)
    return pace.lap_weather_asof(race, layers.raw.weather)


# Models ---------------------------------------------------------------------------

def driver_circuit_pace_model(spark: SparkSession, folder: str) -> DataFrame:
    from pitwall.plans import model
    return model.driver_circuit_pace_model(Layers.of(spark, folder).race_laps)


def podium_prediction(spark: SparkSession, folder: str, test_year: int = 2025) -> DataFrame:
    from pitwall.plans import podium
    layers = Layers.of(spark, folder)
    return podium.podium_prediction(layers.silver_laps, layers.silver_sessions, test_year)


def race_results(spark: SparkSession, folder: str) -> DataFrame:
    from pyspark.sql import functions as F

    from pitwall.plans import podium
    layers = Layers.of(spark, folder)
    results = podium.race_results(layers.silver_laps, layers.silver_sessions)
    return results.select("session_key", "meeting_key", "year", "driver_number", "driver_name", "team_name",
                          F.col("position").cast("int").alias("position"), "laps_completed", "race_time",
                          F.col("field_size").cast("int").alias("field_size"))


def qualifying_grid(spark: SparkSession, folder: str) -> DataFrame:
    from pitwall.plans import podium
    layers = Layers.of(spark, folder)
    return podium.qualifying_grid(layers.silver_laps, layers.silver_sessions)


def sector_leaders(spark: SparkSession, folder: str) -> DataFrame:
    from pitwall.plans import pace
    return pace.sector_leaders(Layers.of(spark, folder).race_laps)


def race_gap_chart(spark: SparkSession, folder: str) -> DataFrame:
    from pitwall.plans import pace
    return pace.race_gap_chart(Layers.of(spark, folder).race_laps)


def pit_stop_time_loss(spark: SparkSession, folder: str) -> DataFrame:
    from pitwall.plans import pace
    layers = Layers.of(spark, folder)
    return pace.pit_stop_time_loss(layers.raw.pit_stops, layers.race_laps)


def tyre_degradation(spark: SparkSession, folder: str) -> DataFrame:
    from pitwall.plans import pace
    return pace.tyre_degradation(Layers.of(spark, folder).race_laps)


def position_changes(spark: SparkSession, folder: str) -> DataFrame:
    from pitwall.plans import pace
    return pace.position_changes(Layers.of(spark, folder).race_laps)


def championship_standings(spark: SparkSession, folder: str) -> DataFrame:
    from pitwall.plans import standings
    layers = Layers.of(spark, folder)
    return standings.driver_standings(layers.silver_laps, layers.silver_sessions)


def constructor_standings(spark: SparkSession, folder: str) -> DataFrame:
    from pitwall.plans import standings
    layers = Layers.of(spark, folder)
    return standings.constructor_standings(layers.silver_laps, layers.silver_sessions)


def neutralised_laps(spark: SparkSession, folder: str) -> DataFrame:
    from pitwall.plans import pace
    return pace.neutralised_laps(Layers.of(spark, folder).race_laps)


def grid_to_finish(spark: SparkSession, folder: str) -> DataFrame:
    from pitwall.plans import podium
    layers = Layers.of(spark, folder)
    return podium.grid_to_finish(layers.silver_laps, layers.silver_sessions)


# Traffic, forecasts and classifications ------------------------------------------------

def clean_air_pace(spark: SparkSession, folder: str) -> DataFrame:
    from pitwall.plans import traffic
    return traffic.clean_air_pace(Layers.of(spark, folder).silver_laps)


def lap_time_forecast(spark: SparkSession, folder: str) -> DataFrame:
    from pitwall.plans import traffic
    return traffic.lap_time_forecast(Layers.of(spark, folder).race_laps)


def driver_strength_ratings(spark: SparkSession, folder: str) -> DataFrame:
    from pitwall.plans import strengths
    return strengths.driver_strength_ratings(read_table(spark, folder, "bronze_session_results"), driver_roster(spark, folder))


def standings_by_series(spark: SparkSession, folder: str) -> DataFrame:
    from pitwall.plans import results
    return results.standings_by_series(read_table(spark, folder, "bronze_series_calendar"),
                                       read_table(spark, folder, "bronze_session_results"), driver_roster(spark, folder))


def results_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    from pitwall.plans import results
    return results.results_reconciliation(read_table(spark, folder, "bronze_session_results"), RawTables.from_folder(spark, folder).laps)


def raw_table_profile(spark: SparkSession, folder: str) -> DataFrame:
    from pitwall.plans import profile
    return profile.raw_table_profile({name: read_table(spark, folder, name) for name in profile.PROFILED_TABLES})


def team_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    from pitwall.plans import profile
    return profile.team_name_variants(RawTables.from_folder(spark, folder).drivers)


def title_race(spark: SparkSession, folder: str) -> DataFrame:
    from pitwall.plans import results
    return results.title_race(read_table(spark, folder, "bronze_series_calendar"),
                              read_table(spark, folder, "bronze_session_results"), driver_roster(spark, folder))


def podium_features(spark: SparkSession, folder: str) -> DataFrame:
    """Write the training table of podium models into a fresh namespace and return it."""
    from pitwall.plans import features
    from pitwall.sinks.tables import new_namespace, replace_table
    layers = Layers.of(spark, folder)
    table = f"{new_namespace(spark, 'features')}.podium_features"
    replace_table(features.podium_features(read_table(spark, folder, "bronze_session_results"), layers.raw.sessions, layers.roster,
                                           layers.silver_laps), table)
    return spark.table(table)


# Strategy, conditions and changes -------------------------------------------------------

def undercut_attempts(spark: SparkSession, folder: str) -> DataFrame:
    from pitwall.plans import strategy
    raw = RawTables.from_folder(spark, folder)
    return strategy.undercut_attempts(raw.laps, raw.pit_stops, raw.sessions)


def weather_impact(spark: SparkSession, folder: str) -> DataFrame:
    from pitwall.plans import conditions
    layers = Layers.of(spark, folder)
    return conditions.weather_impact(layers.silver_laps, layers.raw.weather)


def report_changes(spark: SparkSession, folder: str) -> DataFrame:
    from pitwall.plans import changes
    return changes.report_changes(RawTables.from_folder(spark, folder), _responses(spark, folder))
