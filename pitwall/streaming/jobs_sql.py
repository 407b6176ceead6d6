"""DuckDB statements of the streaming jobs' final results (see :mod:`pitwall.plans.oracle`).

Once a stream has delivered every row, each job's table equals a batch statement."""

from pitwall.plans import ingest_sql
from pitwall.plans import oracle as o

STREAMING_SILVER_LAPS_SQL = o.with_ctes("""
SELECT session_key, driver_number, lap_number, lap_duration, lap_time_seconds, is_pit_lap, driver_name, team_name,
       session_type, year, circuit
FROM silver_laps""", "silver_laps")

STREAMING_SESSION_LEADERBOARD_SQL = o.with_ctes("""
SELECT session_key, driver_number, count(*) AS laps, min(lap_time_seconds) AS best_lap_sec,
       max(lap_number) AS last_lap_number
FROM silver_laps GROUP BY session_key, driver_number""", "silver_laps")

STREAMING_WEATHER_WINDOWS_SQL = f"""
SELECT session_key, time_bucket(INTERVAL '10 minutes', t) AS window_start, count(*) AS readings,
       {o.mean('air_temperature', 1)} AS avg_air_temp, {o.mean('track_temperature', 1)} AS avg_track_temp,
       CAST(max(CASE WHEN rainfall = 1 THEN 1 ELSE 0 END) AS INTEGER) AS rain
FROM (SELECT *, timezone('UTC', TRY_CAST(date AS TIMESTAMPTZ)) AS t FROM bronze_weather)
WHERE t IS NOT NULL
GROUP BY session_key, time_bucket(INTERVAL '10 minutes', t)"""

STREAMING_INGEST_RESPONSES_SQL = ingest_sql.INGEST_LAPS_SQL
