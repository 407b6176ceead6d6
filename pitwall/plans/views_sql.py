"""DuckDB statements of the inspection views (see :mod:`pitwall.plans.oracle`)."""

from pitwall.plans import gold_sql  # registers the reporting CTEs
from pitwall.plans import oracle as o

assert gold_sql.GOLD_DRIVER_STATS_SQL

SEASON_TOP_DRIVERS_SQL = o.with_ctes("""
SELECT CAST(row_number() OVER (ORDER BY avg_lap_time_sec NULLS LAST, driver_name NULLS LAST,
                               driver_code NULLS LAST, team_name NULLS LAST) AS INTEGER) AS position, *
FROM gold_driver_stats WHERE year = 2024
ORDER BY position LIMIT 10""", "gold_driver_stats")

SEASON_CONSTRUCTORS_SQL = o.with_ctes("""
SELECT CAST(row_number() OVER (ORDER BY avg_pit_duration_sec NULLS FIRST, team_name NULLS FIRST) AS INTEGER)
       AS position, *
FROM gold_constructor_performance WHERE year = 2024""", "gold_constructor_performance")

SESSION_TYPE_COUNTS_SQL = "SELECT session_type, count(*) AS count FROM bronze_sessions GROUP BY session_type"

RACE_SESSION_KEYS_SQL = "SELECT session_key FROM bronze_sessions WHERE session_type = 'Race'"

DRIVER_DIRECTORY_SQL = """
SELECT full_name, team_name, driver_number, country_code
FROM (SELECT *, row_number() OVER (PARTITION BY full_name
        ORDER BY team_name NULLS LAST, driver_number NULLS LAST, country_code NULLS LAST) AS rn
      FROM bronze_drivers)
WHERE rn = 1"""

FETCH_PLAN_SQL = """
SELECT e.endpoint, 'session_key=' || CAST(k.session_key AS VARCHAR) AS request_params,
       k.session_key AS request_session_key
FROM (SELECT DISTINCT session_key FROM bronze_sessions WHERE session_type = 'Race') k,
     (VALUES ('drivers'), ('laps'), ('pit'), ('weather')) e(endpoint)"""

BRONZE_WRITE_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, "
    f"CAST((SELECT count(*) FROM (DESCRIBE {t})) AS INTEGER) AS column_count FROM {t}"
    for t in ("bronze_meetings", "bronze_sessions", "bronze_drivers", "bronze_laps",
              "bronze_pit_stops", "bronze_weather"))
