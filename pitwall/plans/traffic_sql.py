"""DuckDB statements of the traffic and forecast reports (see :mod:`pitwall.plans.oracle`)."""

from pitwall.plans import oracle as o

o.cte("timed_race_laps", """
SELECT session_key, driver_number, lap_time_seconds, is_pit_lap, TRY_CAST(date_start AS TIMESTAMPTZ) AS t
FROM silver_laps WHERE session_type = 'Race' AND TRY_CAST(date_start AS TIMESTAMPTZ) IS NOT NULL""", ("silver_laps",))

CLEAN_AIR_PACE_SQL = o.with_ctes("""
SELECT session_key, driver_number, count(*) FILTER (NOT traffic) AS clean_laps, count(*) FILTER (traffic) AS traffic_laps,
       median(lap_time_seconds) FILTER (NOT traffic) AS clean_median_sec,
       median(lap_time_seconds) FILTER (traffic) AS traffic_median_sec,
       median(lap_time_seconds) FILTER (traffic) - median(lap_time_seconds) FILTER (NOT traffic) AS traffic_cost_sec
FROM (SELECT *, EXISTS (SELECT 1 FROM timed_race_laps b
                        WHERE b.session_key = a.session_key AND b.driver_number <> a.driver_number
                          AND b.t BETWEEN a.t - INTERVAL 2 SECONDS AND a.t) AS traffic
      FROM timed_race_laps a WHERE is_pit_lap IS DISTINCT FROM 1)
GROUP BY session_key, driver_number""", "timed_race_laps")

LAP_TIME_FORECAST_SQL = o.with_ctes("""
SELECT session_key, driver_number, lap_number, actual_sec, coalesce(recent, previous) AS forecast_sec
FROM (SELECT *, lag(actual_sec) OVER car AS previous,
             median(actual_sec) OVER (PARTITION BY session_key, driver_number ORDER BY lap_number
                                      RANGE BETWEEN 8 PRECEDING AND 1 PRECEDING) AS recent
      FROM (SELECT session_key, driver_number, lap_number, min(lap_time_seconds) AS actual_sec FROM race_laps
            WHERE lap_number IS NOT NULL GROUP BY session_key, driver_number, lap_number)
      WINDOW car AS (PARTITION BY session_key, driver_number ORDER BY lap_number))
WHERE previous IS NOT NULL""", "race_laps")
