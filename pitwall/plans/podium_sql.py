"""DuckDB statements of the race results and the qualifying grid (see :mod:`pitwall.plans.oracle`)."""

from pitwall.plans import oracle as o

RACE_RESULTS_BODY = """
WITH per_lap AS (SELECT session_key, driver_number, lap_number, min(lap_time_seconds) AS t,
                        min(driver_name) AS driver_name, min(team_name) AS team_name
                 FROM silver_laps WHERE session_type = 'Race' AND lap_number IS NOT NULL
                 GROUP BY session_key, driver_number, lap_number),
per_car AS (SELECT session_key, driver_number, count(*) AS laps_completed, CAST(sum(CAST(t AS DECIMAL(18,6))) AS DOUBLE) AS race_time,
                   min(driver_name) AS driver_name, min(team_name) AS team_name
            FROM per_lap GROUP BY session_key, driver_number),
starts AS (SELECT session_key, min(meeting_key) AS meeting_key, min(year) AS year FROM silver_sessions
           GROUP BY session_key)
SELECT c.session_key, s.meeting_key, s.year, c.driver_number, c.driver_name, c.team_name,
       CAST(row_number() OVER (PARTITION BY c.session_key ORDER BY c.laps_completed DESC, c.race_time,
                               c.driver_number) AS INTEGER) AS position,
       c.laps_completed, c.race_time,
       CAST(count(*) OVER (PARTITION BY c.session_key) AS INTEGER) AS field_size
FROM per_car c JOIN starts s ON c.session_key = s.session_key"""

RACE_RESULTS_SQL = o.with_ctes(RACE_RESULTS_BODY, "silver_laps", "silver_sessions")


def qualifying_grid_body(session_name: str) -> str:
    """Rank of each car's best lap in the sessions of that name at a meeting."""
    return f"""
SELECT meeting_key, driver_number, driver_name, team_name, best_lap_sec,
       CAST(row_number() OVER (PARTITION BY meeting_key ORDER BY best_lap_sec, driver_number) AS INTEGER)
         AS grid_position
FROM (SELECT s.meeting_key, l.driver_number, min(l.lap_time_seconds) AS best_lap_sec,
             min(l.driver_name) AS driver_name, min(l.team_name) AS team_name
      FROM silver_laps l JOIN (SELECT session_key, min(meeting_key) AS meeting_key FROM silver_sessions
                               WHERE session_name = '{session_name}' AND meeting_key IS NOT NULL
                               GROUP BY session_key) s ON l.session_key = s.session_key
      GROUP BY s.meeting_key, l.driver_number)"""


QUALIFYING_GRID_SQL = o.with_ctes(qualifying_grid_body("Qualifying"), "silver_laps", "silver_sessions")

GRID_TO_FINISH_SQL = o.with_ctes(f"""
SELECT r.session_key, r.meeting_key, r.year, r.driver_number, r.driver_name, r.team_name, g.grid_position,
       r.position AS finish_position, CAST(g.grid_position - r.position AS INTEGER) AS places_gained
FROM ({RACE_RESULTS_BODY}) r
JOIN (SELECT session_key, coalesce(bool_or(session_name = 'Sprint'), false) AS sprint
      FROM silver_sessions GROUP BY session_key) k ON r.session_key = k.session_key
LEFT JOIN (SELECT *, false AS sprint FROM ({qualifying_grid_body("Qualifying")})
           UNION ALL SELECT *, true FROM ({qualifying_grid_body("Sprint Qualifying")})) g
  ON r.meeting_key = g.meeting_key AND r.driver_number = g.driver_number AND k.sprint = g.sprint""",
                                 "silver_laps", "silver_sessions")
