"""DuckDB statements of the cleaned tables (see :mod:`pitwall.plans.oracle`)."""

from pitwall.plans import oracle as o

SILVER_SESSIONS_SQL = o.with_ctes("SELECT * FROM silver_sessions", "silver_sessions")

DRIVER_ROSTER_SQL = o.with_ctes("SELECT * FROM roster", "roster")

SILVER_LAPS_SQL = o.with_ctes("SELECT * FROM silver_laps", "silver_laps")

LAP_AUDIT_SQL = o.with_ctes("""
SELECT count(*) AS raw_laps, count(*) FILTER (WHERE lap_time_seconds > 0) AS kept_laps,
       count(*) - count(*) FILTER (WHERE lap_time_seconds > 0) AS dropped_laps
FROM enriched""", "enriched")

RACE_LAPS_SQL = o.with_ctes("SELECT * FROM race_laps", "race_laps")
