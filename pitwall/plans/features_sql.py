"""DuckDB statement of the podium models' training table (see :mod:`pitwall.plans.oracle`)."""

from pitwall.plans import oracle as o
from pitwall.plans import results_sql

assert results_sql.STANDINGS_BY_SERIES_SQL  # registers latest_results

o.cte("started_sessions", """
SELECT session_key, min(TRY_CAST(date_start AS TIMESTAMPTZ)) AS t FROM bronze_sessions GROUP BY session_key HAVING t IS NOT NULL""")
o.cte("race_entries", """
SELECT e.*, driver_name, team_name, coalesce(position <= 3, false) AS podium
FROM (SELECT session_key, driver_number, t, min(position) AS position FROM latest_results JOIN started_sessions USING (session_key)
      WHERE session_key IN (SELECT session_key FROM bronze_sessions WHERE session_type = 'Race') GROUP BY ALL) e
LEFT JOIN roster USING (session_key, driver_number)""", ("latest_results", "started_sessions", "roster"))
o.cte("last_qualifying", """
SELECT r.session_key, arg_min(q.session_key, (-epoch_us(qs.t), q.session_key)) AS qualifying_key
FROM bronze_sessions r JOIN started_sessions rs ON rs.session_key = r.session_key
JOIN bronze_sessions q ON q.meeting_key = r.meeting_key AND q.session_type = 'Qualifying'
JOIN started_sessions qs ON qs.session_key = q.session_key AND qs.t < rs.t
WHERE r.session_type = 'Race' GROUP BY r.session_key""", ("started_sessions",))
o.cte("best_laps", """
SELECT session_key, driver_number, min(lap_time_seconds) AS best FROM silver_laps GROUP BY session_key, driver_number""", ("silver_laps",))


def _before(name: str, value: str) -> str:
    return (f"(SELECT {value} FROM race_entries b WHERE b.{name} = e.{name} AND b.t < e.t "
            "AND epoch_us(e.t) - epoch_us(b.t) <= 31536000000000)")


PODIUM_FEATURES_SQL = o.with_ctes(f"""
SELECT e.session_key, e.driver_number, e.driver_name, e.team_name,
       CAST(CASE WHEN own.best IS NOT NULL THEN 1 + (SELECT count(*) FROM best_laps o WHERE o.session_key = q.qualifying_key AND o.best < own.best)
            END AS INTEGER) AS qualifying_rank,
       {_before('driver_name', 'count(*)')} AS driver_races, {_before('driver_name', 'count(*) FILTER (b.podium)')} AS driver_podiums,
       {_before('driver_name', 'avg(b.position)')} AS driver_avg_position,
       {_before('team_name', 'count(*)')} AS team_races, {_before('team_name', 'count(*) FILTER (b.podium)')} AS team_podiums, e.podium
FROM race_entries e LEFT JOIN last_qualifying q ON q.session_key = e.session_key
LEFT JOIN best_laps own ON own.session_key = q.qualifying_key AND own.driver_number = e.driver_number""",
                                  "race_entries", "last_qualifying", "best_laps")
