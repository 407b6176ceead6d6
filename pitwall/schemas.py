"""Declared schemas of the raw (bronze) tables and of the landed API responses.

The feed sends JSON, so a decoder declares the fields it knows; numbers may arrive as
JSON strings and are converted by an explicit cast.  Fields that are not declared are kept
too when the raw tables are written, with types found from their values.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The six raw tables, in load order.
RAW_TABLES = (
    "bronze_meetings",
    "bronze_sessions",
    "bronze_drivers",
    "bronze_laps",
    "bronze_pit_stops",
    "bronze_weather",
)

RESPONSES_TABLE = "api_responses"

# Landed HTTP responses, one row per fetch attempt.
RESPONSES_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("request_params", T.StringType()),
    T.StructField("request_year", T.LongType()),
    T.StructField("request_session_key", T.LongType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

# Record fields decoded from each endpoint's JSON, with their target types, in output order.
ENDPOINT_FIELDS: dict[str, list[tuple[str, T.DataType]]] = {
    "meetings": [
        ("meeting_key", T.LongType()),
        ("meeting_name", T.StringType()),
        ("year", T.LongType()),
        ("circuit_short_name", T.StringType()),
        ("country_name", T.StringType()),
        ("location", T.StringType()),
    ],
    "sessions": [
        ("session_key", T.LongType()),
        ("meeting_key", T.LongType()),
        ("session_type", T.StringType()),
        ("session_name", T.StringType()),
        ("location", T.StringType()),
        ("country_name", T.StringType()),
        ("circuit_short_name", T.StringType()),
        ("year", T.LongType()),
        ("date_start", T.StringType()),
        ("date_end", T.StringType()),
    ],
    "drivers": [
        ("session_key", T.LongType()),
        ("driver_number", T.LongType()),
        ("full_name", T.StringType()),
        ("name_acronym", T.StringType()),
        ("team_name", T.StringType()),
        ("team_colour", T.StringType()),
        ("country_code", T.StringType()),
    ],
    "laps": [
        ("session_key", T.LongType()),
        ("driver_number", T.LongType()),
        ("lap_number", T.LongType()),
        ("duration_sector_1", T.DoubleType()),
        ("duration_sector_2", T.DoubleType()),
        ("duration_sector_3", T.DoubleType()),
        ("lap_duration", T.DoubleType()),
        ("is_pit_out_lap", T.BooleanType()),
    ],
    "pit": [
        ("session_key", T.LongType()),
        ("driver_number", T.LongType()),
        ("pit_duration", T.DoubleType()),
        ("lap_number", T.LongType()),
    ],
    "weather": [
        ("session_key", T.LongType()),
        ("air_temperature", T.DoubleType()),
        ("track_temperature", T.DoubleType()),
        ("humidity", T.DoubleType()),
        ("wind_speed", T.DoubleType()),
        ("rainfall", T.LongType()),
        ("date", T.StringType()),
    ],
}

# Optional record fields carried when present (NULL otherwise), after the declared ones.
ENDPOINT_EXTRA_FIELDS: dict[str, list[tuple[str, T.DataType]]] = {
    "laps": [("meeting_key", T.LongType()), ("date_start", T.StringType())],
    "pit": [("meeting_key", T.LongType()), ("date", T.StringType())],
    "weather": [("meeting_key", T.LongType())],
}

# Raw table each endpoint lands in.
ENDPOINT_TABLES = {
    "meetings": "bronze_meetings",
    "sessions": "bronze_sessions",
    "drivers": "bronze_drivers",
    "laps": "bronze_laps",
    "pit": "bronze_pit_stops",
    "weather": "bronze_weather",
}

# Endpoints requested once per race session.
PER_RACE_ENDPOINTS = ("drivers", "laps", "pit", "weather")

# Endpoints requested once per season.
PER_SEASON_ENDPOINTS = ("meetings", "sessions")

# Schema of bronze_laps as the feed delivers it, used to read the laps as a stream.
LAPS_SCHEMA = T.StructType([
    T.StructField("session_key", T.LongType()),
    T.StructField("driver_number", T.LongType()),
    T.StructField("lap_number", T.LongType()),
    T.StructField("duration_sector_1", T.DoubleType()),
    T.StructField("duration_sector_2", T.DoubleType()),
    T.StructField("duration_sector_3", T.DoubleType()),
    T.StructField("lap_duration", T.DoubleType()),
    T.StructField("is_pit_out_lap", T.BooleanType()),
    T.StructField("meeting_key", T.LongType()),
    T.StructField("date_start", T.StringType()),
    T.StructField("i1_speed", T.LongType()),
    T.StructField("i2_speed", T.LongType()),
    T.StructField("st_speed", T.LongType()),
    T.StructField("segments_sector_1", T.ArrayType(T.LongType())),
    T.StructField("segments_sector_2", T.ArrayType(T.LongType())),
    T.StructField("segments_sector_3", T.ArrayType(T.LongType())),
])

# Schema of bronze_weather, used to read readings as a stream.
WEATHER_SCHEMA = T.StructType([
    T.StructField("session_key", T.LongType()),
    T.StructField("air_temperature", T.DoubleType()),
    T.StructField("track_temperature", T.DoubleType()),
    T.StructField("humidity", T.DoubleType()),
    T.StructField("wind_speed", T.DoubleType()),
    T.StructField("rainfall", T.LongType()),
    T.StructField("meeting_key", T.LongType()),
    T.StructField("date", T.StringType()),
    T.StructField("pressure", T.DoubleType()),
    T.StructField("wind_direction", T.LongType()),
])

# Types of the feed's documented fields beyond the declared ones, used when responses carry them.
FEED_FIELD_TYPES: dict[str, T.DataType] = {
    **{field.name: field.dataType for field in [*LAPS_SCHEMA, *WEATHER_SCHEMA]},
    "circuit_key": T.LongType(),
    "country_key": T.LongType(),
}
