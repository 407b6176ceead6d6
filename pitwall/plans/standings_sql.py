"""DuckDB statements of the championship standings (see :mod:`pitwall.plans.oracle`)."""

from pitwall.plans import oracle as o
from pitwall.plans import pace_sql, podium_sql

o.cte("race_results", podium_sql.RACE_RESULTS_BODY, ("silver_laps", "silver_sessions"))

def _scored(fastest_lap_points: int = 0, fastest_lap_within: int = 10) -> str:
    """Race results with points; the fastest-lap bonus only when it is awarded."""
    bonus = "0"
    fastest = ""
    join = ""
    if fastest_lap_points:
        fastest = f"""fastest AS (
  SELECT session_key, driver_number AS fastest_car FROM (
    SELECT session_key, driver_number, row_number() OVER (PARTITION BY session_key
             ORDER BY {pace_sql.T}, driver_number, lap_number NULLS LAST) AS rn FROM race_laps) WHERE rn = 1),
"""
        join = "LEFT JOIN fastest f ON r.session_key = f.session_key"
        bonus = (f"CASE WHEN s.is_sprint = 0 AND r.driver_number = f.fastest_car AND r.position <= "
                 f"{fastest_lap_within} THEN {fastest_lap_points} ELSE 0 END")
    return f"""
WITH sprint AS (SELECT session_key, max(CASE WHEN session_name = 'Sprint' THEN 1 ELSE 0 END) AS is_sprint
                FROM silver_sessions GROUP BY session_key),
{fastest}scored AS (
  SELECT r.*, s.is_sprint,
         CAST(CASE WHEN s.is_sprint = 1
                   THEN coalesce(list_extract([8, 7, 6, 5, 4, 3, 2, 1], r.position), 0)
                   ELSE coalesce(list_extract([25, 18, 15, 12, 10, 8, 6, 4, 2, 1], r.position), 0) END
              + {bonus} AS BIGINT) AS points
  FROM race_results r JOIN sprint s ON r.session_key = s.session_key {join}),
"""


def standings_sql(name: str, extra: str = "", fastest_lap_points: int = 0, fastest_lap_within: int = 10) -> str:
    """The standings per season of ``name`` (driver_name or team_name)."""
    return o.with_ctes(_scored(fastest_lap_points, fastest_lap_within) + f"""
tallies AS (
  SELECT year, {name}, sum(points) AS points,
         count(DISTINCT CASE WHEN is_sprint = 0 THEN session_key END) AS races,
         count(DISTINCT CASE WHEN is_sprint = 1 THEN session_key END) AS sprints,
         count(CASE WHEN is_sprint = 0 AND position = 1 THEN 1 END) AS wins,
         count(CASE WHEN is_sprint = 0 AND position <= 3 THEN 1 END) AS podiums,
         count(CASE WHEN is_sprint = 0 AND position = 2 THEN 1 END) AS seconds,
         count(CASE WHEN is_sprint = 0 AND position = 3 THEN 1 END) AS thirds,
         min(CASE WHEN is_sprint = 0 THEN position END) AS best_finish{extra}
  FROM scored GROUP BY year, {name})
SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY points DESC, wins DESC, seconds DESC, thirds DESC,
                                     {name} NULLS LAST) AS INTEGER) AS position,
       {name}, points, races, sprints, wins, podiums, best_finish{', scoring_drivers' if extra else ''}
FROM tallies""", "race_results", "silver_sessions", "race_laps")


SCORING_DRIVERS = ",\n         count(DISTINCT CASE WHEN points > 0 THEN driver_name END) AS scoring_drivers"
DRIVER_STANDINGS_SQL = standings_sql("driver_name")
CONSTRUCTOR_STANDINGS_SQL = standings_sql("team_name", SCORING_DRIVERS)
