"""DuckDB statements of the data-quality reports (see :mod:`pitwall.plans.oracle`)."""

from pitwall.plans import oracle as o

LAP_COLUMNS = ("session_key, driver_number, lap_number, duration_sector_1, duration_sector_2, duration_sector_3, "
               "lap_duration, is_pit_out_lap, meeting_key, date_start, i1_speed, i2_speed, st_speed, "
               "segments_sector_1, segments_sector_2, segments_sector_3")

ROSTER_CONFLICTS_SQL = """
SELECT session_key, driver_number, count(*) AS roster_rows,
       count(DISTINCT (full_name, name_acronym, team_name, team_colour, country_code)) AS variants,
       list_sort(list_distinct(list(team_name))) AS team_names
FROM bronze_drivers GROUP BY session_key, driver_number
HAVING count(DISTINCT (full_name, name_acronym, team_name, team_colour, country_code)) > 1"""

TEAM_CHANGES_SQL = o.with_ctes("""
SELECT r.driver_name, s.year, count(DISTINCT r.team_name) AS teams,
       list_sort(list_distinct(list(r.team_name))) AS team_names, count(DISTINCT r.session_key) AS sessions
FROM roster r JOIN (SELECT DISTINCT session_key, year FROM bronze_sessions) s ON r.session_key = s.session_key
WHERE r.driver_name IS NOT NULL AND s.year IS NOT NULL
GROUP BY r.driver_name, s.year HAVING count(DISTINCT r.team_name) > 1""", "roster")


def _orphans(table: str, count_name: str) -> str:
    return f"""
SELECT t.session_key, t.driver_number,
       CASE WHEN s.session_key IS NULL THEN 'no_session' ELSE 'no_roster' END AS reason, count(*) AS {count_name}
FROM {table} t
LEFT JOIN (SELECT DISTINCT session_key FROM bronze_sessions) s ON t.session_key = s.session_key
LEFT JOIN (SELECT DISTINCT session_key, driver_number FROM bronze_drivers) d
       ON t.session_key = d.session_key AND t.driver_number = d.driver_number
WHERE s.session_key IS NULL OR d.session_key IS NULL
GROUP BY t.session_key, t.driver_number, s.session_key"""


ORPHAN_LAPS_SQL = _orphans("bronze_laps", "laps")
ORPHAN_PIT_STOPS_SQL = _orphans("bronze_pit_stops", "stops")

SESSIONS_WITHOUT_MEETING_SQL = """
SELECT o.session_key, o.meeting_key, o.session_type, c.copies
FROM (SELECT *, row_number() OVER (PARTITION BY session_key ORDER BY meeting_key NULLS LAST, session_type NULLS LAST) AS rn
      FROM bronze_sessions
      WHERE meeting_key IS NULL OR meeting_key NOT IN (SELECT meeting_key FROM bronze_meetings)) o
JOIN (SELECT session_key, count(*) AS copies FROM bronze_sessions GROUP BY session_key) c
  ON o.session_key = c.session_key
WHERE o.rn = 1"""

DUPLICATE_LAPS_SQL = f"""
SELECT session_key, driver_number, lap_number, count(*) AS copies
FROM bronze_laps GROUP BY {LAP_COLUMNS} HAVING count(*) > 1"""

DEDUPE_LAPS_SQL = f"SELECT DISTINCT {LAP_COLUMNS} FROM bronze_laps"

LAP_REJECTION_REASONS_SQL = o.with_ctes("""
SELECT CASE WHEN lap_time_seconds IS NULL THEN 'no_time' WHEN lap_time_seconds <= 0 THEN 'non_positive'
            ELSE 'kept' END AS reason, count(*) AS laps
FROM enriched GROUP BY 1""", "enriched")

WEATHER_COVERAGE_SQL = f"""
SELECT k.session_key, coalesce(w.readings, 0) AS readings, w.first_reading, w.last_reading,
       coalesce(w.rain_readings, 0) AS rain_readings
FROM (SELECT DISTINCT session_key FROM bronze_sessions WHERE session_type = 'Race') k
LEFT JOIN (SELECT session_key, count(*) AS readings, min({o.utc('date')}) AS first_reading,
                  max({o.utc('date')}) AS last_reading, count(*) FILTER (WHERE rainfall = 1) AS rain_readings
           FROM bronze_weather GROUP BY session_key) w ON k.session_key = w.session_key"""

PIT_LAP_ALIGNMENT_SQL = """
WITH cars AS (SELECT session_key, driver_number FROM bronze_pit_stops
              UNION SELECT session_key, driver_number FROM bronze_laps WHERE is_pit_out_lap),
outs AS (SELECT DISTINCT session_key, driver_number, lap_number FROM bronze_laps
         WHERE is_pit_out_lap AND lap_number IS NOT NULL),
stops AS (SELECT * FROM bronze_pit_stops WHERE lap_number IS NOT NULL)
SELECT c.session_key, c.driver_number,
  (SELECT count(*) FROM stops s WHERE s.session_key = c.session_key AND s.driver_number = c.driver_number) AS stops,
  (SELECT count(*) FROM stops s WHERE s.session_key = c.session_key AND s.driver_number = c.driver_number
     AND EXISTS (SELECT 1 FROM outs x WHERE x.session_key = s.session_key AND x.driver_number = s.driver_number
                 AND x.lap_number = s.lap_number + 1)) AS matched_stops,
  (SELECT count(*) FROM outs x WHERE x.session_key = c.session_key AND x.driver_number = c.driver_number
     AND x.lap_number > 1) AS out_laps,
  (SELECT count(*) FROM outs x WHERE x.session_key = c.session_key AND x.driver_number = c.driver_number
     AND x.lap_number > 1
     AND NOT EXISTS (SELECT 1 FROM stops s WHERE s.session_key = x.session_key AND s.driver_number = x.driver_number
                     AND s.lap_number = x.lap_number - 1)) AS unmatched_out_laps
FROM cars c"""
