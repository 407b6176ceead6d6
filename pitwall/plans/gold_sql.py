"""DuckDB statements of the reporting tables (see :mod:`pitwall.plans.oracle`)."""

from pitwall.plans import oracle as o

T = "lap_time_seconds"


o.cte("session_weather", f"""
SELECT session_key,
       {o.mean('air_temperature', 1)} AS avg_air_temp, {o.mean('track_temperature', 1)} AS avg_track_temp,
       {o.mean('humidity', 1)} AS avg_humidity, {o.mean('wind_speed', 1)} AS avg_wind_speed,
       CAST(max(CASE WHEN rainfall = 1 THEN 1 ELSE 0 END) AS INTEGER) AS had_rain
FROM bronze_weather GROUP BY session_key""")

SESSION_WEATHER_SQL = o.with_ctes("SELECT * FROM session_weather", "session_weather")

GOLD_CIRCUIT_STATS_SQL = o.with_ctes(f"""
SELECT p.circuit, p.meeting_name, p.country_name, p.year, p.avg_lap_time_sec, p.fastest_lap_sec,
       p.lap_time_spread, p.drivers_count, p.total_laps, w.avg_air_temp, w.avg_track_temp,
       w.avg_humidity, w.avg_wind_speed, w.had_rain
FROM (SELECT circuit, meeting_name, country_name, year, session_key,
             {o.mean(T)} AS avg_lap_time_sec, {o.rnd(f'min({T})')} AS fastest_lap_sec,
             {o.rnd(f'stddev_samp({T})')} AS lap_time_spread,
             count(DISTINCT driver_number) AS drivers_count, count(*) AS total_laps
      FROM race_laps GROUP BY circuit, meeting_name, country_name, year, session_key) p
LEFT JOIN session_weather w ON p.session_key = w.session_key""", "race_laps", "session_weather")

o.cte("pit_stops_with_team", """
SELECT p.session_key, p.driver_number, p.pit_duration, p.lap_number, p.meeting_key, p.date,
       r.team_name, ss.year
FROM bronze_pit_stops p
LEFT JOIN roster r ON p.session_key = r.session_key AND p.driver_number = r.driver_number
LEFT JOIN (SELECT session_key, year FROM silver_sessions) ss ON p.session_key = ss.session_key""",
      ("roster", "silver_sessions"))

PIT_STOPS_WITH_TEAM_SQL = o.with_ctes("SELECT * FROM pit_stops_with_team", "pit_stops_with_team")

o.cte("team_pit_stats", f"""
SELECT team_name, year, count(*) AS total_pit_stops, {o.mean('pit_duration')} AS avg_pit_duration_sec,
       {o.rnd('min(pit_duration)')} AS fastest_pit_stop_sec,
       {o.rnd('stddev_samp(pit_duration)')} AS pit_stop_consistency,
       count(DISTINCT driver_number) AS drivers_fielded
FROM pit_stops_with_team GROUP BY team_name, year""", ("pit_stops_with_team",))

TEAM_PIT_STATS_SQL = o.with_ctes("SELECT * FROM team_pit_stats", "team_pit_stats")

o.cte("team_lap_stats", f"""
SELECT team_name, year, count(*) AS team_total_laps, {o.mean(T)} AS team_avg_lap_time,
       {o.rnd(f'stddev_samp({T})')} AS team_lap_consistency
FROM race_laps GROUP BY team_name, year""", ("race_laps",))

TEAM_LAP_STATS_SQL = o.with_ctes("SELECT * FROM team_lap_stats", "team_lap_stats")

o.cte("gold_constructor_performance", """
SELECT p.*, l.team_total_laps, l.team_avg_lap_time, l.team_lap_consistency
FROM team_pit_stats p LEFT JOIN team_lap_stats l ON p.team_name = l.team_name AND p.year = l.year""",
      ("team_pit_stats", "team_lap_stats"))

GOLD_CONSTRUCTOR_PERFORMANCE_SQL = o.with_ctes("SELECT * FROM gold_constructor_performance",
                                               "gold_constructor_performance")

o.cte("gold_driver_stats", f"""
SELECT driver_name, driver_code, team_name, year,
       count(DISTINCT session_key) AS races, count(lap_number) AS total_laps,
       {o.mean(T)} AS avg_lap_time_sec, {o.rnd(f'min({T})')} AS best_lap_time_sec,
       {o.rnd(f'stddev_samp({T})')} AS lap_time_stddev,
       {o.mean('duration_sector_1')} AS avg_sector_1, {o.mean('duration_sector_2')} AS avg_sector_2,
       {o.mean('duration_sector_3')} AS avg_sector_3, CAST(sum(is_pit_lap) AS BIGINT) AS total_pit_laps
FROM race_laps GROUP BY driver_name, driver_code, team_name, year""", ("race_laps",))

GOLD_DRIVER_STATS_SQL = o.with_ctes("SELECT * FROM gold_driver_stats", "gold_driver_stats")
