"""DuckDB statement of the report on pit strategy (see :mod:`pitwall.plans.oracle`)."""

from pitwall.plans import oracle as o

o.cte("race_keys", "SELECT DISTINCT session_key FROM bronze_sessions WHERE session_type = 'Race'")
o.cte("race_stops", """
SELECT DISTINCT session_key, driver_number, lap_number FROM bronze_pit_stops
WHERE lap_number IS NOT NULL AND session_key IN (SELECT session_key FROM race_keys)""", ("race_keys",))
o.cte("lap_starts", """
SELECT session_key, driver_number, lap_number, epoch_us(min(TRY_CAST(date_start AS TIMESTAMPTZ))) AS t FROM bronze_laps
WHERE lap_number IS NOT NULL AND session_key IN (SELECT session_key FROM race_keys)
GROUP BY session_key, driver_number, lap_number HAVING t IS NOT NULL""", ("race_keys",))

UNDERCUT_ATTEMPTS_SQL = o.with_ctes("""
SELECT session_key, driver_number, rival_number, stop_lap, rival_stop_lap, before / 1e6 AS gap_before_sec, after / 1e6 AS gap_after_sec,
       before / 1e6 - after / 1e6 AS gained_sec, after < 0 AS succeeded
FROM (SELECT a.session_key, a.driver_number, b.driver_number AS rival_number, a.lap_number AS stop_lap, b.lap_number AS rival_stop_lap,
             a1.t - b1.t AS before, a2.t - b2.t AS after
      FROM race_stops a
      JOIN race_stops b ON b.session_key = a.session_key AND b.driver_number <> a.driver_number
                       AND b.lap_number BETWEEN a.lap_number + 1 AND a.lap_number + 5
      JOIN lap_starts a1 ON a1.session_key = a.session_key AND a1.driver_number = a.driver_number AND a1.lap_number = a.lap_number
      JOIN lap_starts b1 ON b1.session_key = a.session_key AND b1.driver_number = b.driver_number AND b1.lap_number = a.lap_number
      JOIN lap_starts a2 ON a2.session_key = a.session_key AND a2.driver_number = a.driver_number AND a2.lap_number = b.lap_number + 2
      JOIN lap_starts b2 ON b2.session_key = a.session_key AND b2.driver_number = b.driver_number AND b2.lap_number = b.lap_number + 2
      WHERE NOT EXISTS (SELECT 1 FROM race_stops s
                        WHERE s.session_key = a.session_key AND s.lap_number BETWEEN a.lap_number AND b.lap_number + 1
                          AND ((s.driver_number = a.driver_number AND s.lap_number <> a.lap_number)
                               OR (s.driver_number = b.driver_number AND s.lap_number <> b.lap_number))))
WHERE before > 0 AND before <= 3000000""", "race_stops", "lap_starts")
