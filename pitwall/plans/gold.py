"""Reporting (gold) tables: season pace per driver, pace and weather per race session,
and pit-stop against pace metrics per team.

Each table aggregates before it joins: the weather and pit-stop sides are reduced to
one row per session or team first, so a join never multiplies raw rows.  All
aggregates are algebraic (sums, counts, min, variance), so Spark computes them partially
on every map task and shuffles one row per group and task, whatever the skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions import any_flag, half_up_mean, rounded_min, rounded_stddev

T = "lap_time_seconds"


def driver_stats(race_laps: DataFrame) -> DataFrame:
    """Season race pace per (driver_name, driver_code, team_name, year).

    NULL is a group value, so laps without a roster entry pool into one NULL driver per
    year and a team change gives two rows.
    """
    return race_laps.groupBy("driver_name", "driver_code", "team_name", "year").agg(
        F.count_distinct("session_key").alias("races"),
        F.count("lap_number").alias("total_laps"),
        half_up_mean(T).alias("avg_lap_time_sec"),
        rounded_min(T).alias("best_lap_time_sec"),
        rounded_stddev(T).alias("lap_time_stddev"),
        half_up_mean("duration_sector_1").alias("avg_sector_1"),
        half_up_mean("duration_sector_2").alias("avg_sector_2"),
        half_up_mean("duration_sector_3").alias("avg_sector_3"),
        F.sum("is_pit_lap").cast("bigint").alias("total_pit_laps"),
    )


def session_weather(weather: DataFrame) -> DataFrame:
    """Mean conditions (1 decimal) and a rain flag per session with readings.

    Only ``rainfall = 1`` is rain; NULL and other codes are not.
    """
    return weather.groupBy("session_key").agg(
        half_up_mean("air_temperature", 1).alias("avg_air_temp"),
        half_up_mean("track_temperature", 1).alias("avg_track_temp"),
        half_up_mean("humidity", 1).alias("avg_humidity"),
        half_up_mean("wind_speed", 1).alias("avg_wind_speed"),
        any_flag(F.col("rainfall") == 1).alias("had_rain"),
    )


WEATHER_COLUMNS = ("avg_air_temp", "avg_track_temp", "avg_humidity", "avg_wind_speed", "had_rain")


def circuit_stats(race_laps: DataFrame, session_weather_df: DataFrame) -> DataFrame:
    """Pace and weather per race session, labelled by circuit, meeting, country, year.

    One row per (circuit, meeting_name, country_name, year, session_key); the key is then
    dropped, so two races of one meeting give two rows with equal labels.
    """
    pace = race_laps.groupBy("circuit", "meeting_name", "country_name", "year", "session_key").agg(
        half_up_mean(T).alias("avg_lap_time_sec"),
        rounded_min(T).alias("fastest_lap_sec"),
        rounded_stddev(T).alias("lap_time_spread"),
        F.count_distinct("driver_number").alias("drivers_count"),
        F.count(F.lit(1)).alias("total_laps"),
    )
    return pace.join(session_weather_df, on="session_key", how="left").drop("session_key")


def pit_stops_with_team(pit_stops: DataFrame, roster: DataFrame, silver_sessions_df: DataFrame) -> DataFrame:
    """Every raw pit stop with the team of its car and the season of its session."""
    return (
        pit_stops.join(roster.select("session_key", "driver_number", "team_name"),
                       on=["session_key", "driver_number"], how="left")
        .join(silver_sessions_df.select("session_key", "year"), on="session_key", how="left")
    )


def team_pit_stats(stops_with_team: DataFrame) -> DataFrame:
    """Pit-stop count, speed and consistency per (team_name, year)."""
    d = "pit_duration"
    return stops_with_team.groupBy("team_name", "year").agg(
        F.count(F.lit(1)).alias("total_pit_stops"),
        half_up_mean(d).alias("avg_pit_duration_sec"),
        rounded_min(d).alias("fastest_pit_stop_sec"),
        rounded_stddev(d).alias("pit_stop_consistency"),
        F.count_distinct("driver_number").alias("drivers_fielded"),
    )


def team_lap_stats(race_laps: DataFrame) -> DataFrame:
    """Race pace and lap-time consistency per (team_name, year), all circuits pooled."""
    return race_laps.groupBy("team_name", "year").agg(
        F.count(F.lit(1)).alias("team_total_laps"),
        half_up_mean(T).alias("team_avg_lap_time"),
        rounded_stddev(T).alias("team_lap_consistency"),
    )


def constructor_performance(team_pit: DataFrame, team_laps: DataFrame) -> DataFrame:
    """Pit metrics beside pace metrics, one row per team_pit_stats row.

    Plain equality on (team_name, year): a NULL team or year never gets pace metrics,
    and a team with laps but no stops is absent.
    """
    p, l = team_pit.alias("p"), team_laps.alias("l")
    joined = p.join(l, (F.col("p.team_name") == F.col("l.team_name")) & (F.col("p.year") == F.col("l.year")), "left")
    return joined.select(
        "p.*", "l.team_total_laps", "l.team_avg_lap_time", "l.team_lap_consistency",
    )
