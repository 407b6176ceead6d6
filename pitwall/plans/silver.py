"""Cleaned tables: sessions with their meeting, the roster, and enriched valid laps.

Join strategy: laps are the only large input.  The roster (one row per session and car)
and the sessions grow with the data too, so no broadcast is forced; Spark broadcasts
them while its size estimate is under ``spark.sql.autoBroadcastJoinThreshold`` and
shuffles otherwise, and adaptive execution splits a skewed lap partition (one endurance
race can hold a large share of all laps) when the join is a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.functions import finite, instant
from pitwall.operators.pick import pick_first

RACE = "Race"

# Roster attributes compared, in this order, to pick one entry per session and car.
ROSTER_FIELDS = ("full_name", "name_acronym", "team_name", "team_colour", "country_code")

# Roster columns as they appear on laps and pit stops.
ROSTER_COLUMNS = ("driver_name", "driver_code", "team_name", "team_colour", "driver_country_code")

# Session context columns added to laps.
SESSION_CONTEXT = ("session_type", "meeting_name", "meeting_location", "country_name", "year", "circuit")

# Columns of race_laps, in order.
RACE_LAP_COLUMNS = (
    "session_key", "driver_number", "lap_number", "lap_time_seconds", "is_pit_lap",
    "driver_name", "driver_code", "team_name", "year", "circuit", "meeting_name",
    "country_name", "duration_sector_1", "duration_sector_2", "duration_sector_3",
    "session_type",
)


def silver_sessions(sessions: DataFrame, meetings: DataFrame) -> DataFrame:
    """Every session row with its meeting's name and both times parsed to instants.

    A left equi-join on ``meeting_key``: a NULL key never matches, and repeated meeting
    rows repeat the session.  ``meeting_key`` comes first, then the other session
    columns in table order, then ``meeting_name``.
    """
    joined = sessions.join(meetings.select("meeting_key", "meeting_name"), on="meeting_key", how="left")
    return joined.withColumns({
        "date_start": instant("date_start"),
        "date_end": instant("date_end"),
    })


def driver_roster(drivers: DataFrame) -> DataFrame:
    """One entry per (session_key, driver_number).

    Of conflicting rows the one smallest on (full_name, name_acronym, team_name,
    team_colour, country_code) wins, binary string order, NULL after any value.  Text is
    kept exactly as delivered.
    """
    picked = pick_first(drivers, ["session_key", "driver_number"], list(ROSTER_FIELDS))
    return picked.select(
        "session_key", "driver_number",
        F.col("full_name").alias("driver_name"),
        F.col("name_acronym").alias("driver_code"),
        "team_name", "team_colour",
        F.col("country_code").alias("driver_country_code"),
    )


def session_context(silver_sessions_df: DataFrame) -> DataFrame:
    """The session columns laps are labelled with, keyed by session_key."""
    return silver_sessions_df.select(
        "session_key", "session_type", "meeting_name",
        F.col("location").alias("meeting_location"),
        "country_name", "year",
        F.col("circuit_short_name").alias("circuit"),
    )


def car_context(laps: DataFrame, roster: DataFrame, silver_sessions_df: DataFrame) -> DataFrame:
    """Roster and session context for every (session_key, driver_number) that has laps.

    Built from the distinct cars of the laps (a map-side combined aggregation), so its
    size is the number of cars per session, not the number of laps; a session listed k
    times gives each of its cars k rows.
    """
    cars = laps.select("session_key", "driver_number").distinct()
    return (cars.join(roster, on=["session_key", "driver_number"], how="left")
            .join(session_context(silver_sessions_df), on="session_key", how="left"))


def enriched_laps(laps: DataFrame, roster: DataFrame, silver_sessions_df: DataFrame) -> DataFrame:
    """Every raw lap with roster and session context, typed, with derived lap time.

    ``lap_time_seconds`` is ``lap_duration`` or, when that is NULL, the sum of the three
    sectors (NULL if any is NULL); NaN and infinities count as NULL.  ``is_pit_lap`` is
    the pit-out flag as 1/0/NULL.  No row is removed: a session listed k times yields
    each of its laps k times.

    Batch laps are joined once, on (session_key, driver_number), to
    :func:`car_context`: the laps are shuffled at most once, and a session holding a
    large share of the laps is spread over its cars instead of landing on one key.  A
    stream joins the static roster and sessions directly.
    """
    if laps.isStreaming:
        joined = (laps.join(roster, on=["session_key", "driver_number"], how="left")
                  .join(session_context(silver_sessions_df), on="session_key", how="left"))
    else:
        joined = laps.join(car_context(laps, roster, silver_sessions_df),
                           on=["session_key", "driver_number"], how="left")
    typed = joined.withColumns({
        "duration_sector_1": finite("duration_sector_1"),
        "duration_sector_2": finite("duration_sector_2"),
        "duration_sector_3": finite("duration_sector_3"),
        "lap_duration": finite("lap_duration"),
        "lap_number": F.col("lap_number").cast("int"),
    })
    return typed.withColumns({
        "lap_time_seconds": lap_time(),
        "is_pit_lap": F.col("is_pit_out_lap").cast("int"),
    })


def lap_time() -> Column:
    """A raw lap's time in seconds: its duration or, when that is NULL, the sum of the three
    sectors (NULL if any is NULL); NaN and infinities count as NULL."""
    return F.coalesce(finite("lap_duration"),
                      finite("duration_sector_1") + finite("duration_sector_2") + finite("duration_sector_3"))


def is_valid_lap() -> Column:
    """The cleaning filter: a lap time exists and is above zero.  Slow laps stay."""
    return F.col("lap_time_seconds").isNotNull() & (F.col("lap_time_seconds") > 0)


def silver_laps(laps: DataFrame, roster: DataFrame, silver_sessions_df: DataFrame) -> DataFrame:
    """Valid enriched laps: :func:`enriched_laps` filtered by :func:`is_valid_lap`."""
    return enriched_laps(laps, roster, silver_sessions_df).filter(is_valid_lap())


def lap_audit(enriched: DataFrame) -> DataFrame:
    """One row: enriched laps before the validity filter, kept, and dropped, in one pass."""
    return (
        enriched.agg(
            F.count(F.lit(1)).alias("raw_laps"),
            F.count_if(is_valid_lap()).alias("kept_laps"),
        )
        .withColumn("dropped_laps", F.col("raw_laps") - F.col("kept_laps"))
    )


def race_laps(silver_laps_df: DataFrame) -> DataFrame:
    """Silver laps of sessions whose type is exactly 'Race' (sprints included)."""
    return silver_laps_df.filter(F.col("session_type") == RACE).select(*RACE_LAP_COLUMNS)
