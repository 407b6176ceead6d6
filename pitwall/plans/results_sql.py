"""DuckDB statements of the reports on classifications (see :mod:`pitwall.plans.oracle`)."""

from pitwall.plans import oracle as o

o.cte("latest_results", """
SELECT * FROM bronze_session_results r
WHERE revision = (SELECT max(revision) FROM bronze_session_results m WHERE m.session_key = r.session_key)""")
o.cte("classified_drivers", """
SELECT session_key, driver_name, min(position) AS position
FROM latest_results JOIN roster USING (session_key, driver_number)
WHERE driver_name IS NOT NULL GROUP BY session_key, driver_name""", ("latest_results", "roster"))

STANDINGS_BY_SERIES_SQL = o.with_ctes("""
SELECT series_key, season, driver_name,
       CAST(rank() OVER (PARTITION BY series_key, season
                         ORDER BY points DESC, wins DESC, seconds DESC, thirds DESC) AS INTEGER) AS championship_position,
       points, wins, seconds, thirds
FROM (SELECT series_key, season, driver_name,
             CAST(sum(coalesce(CASE scoring WHEN 'full' THEN [25, 18, 15, 12, 10, 8, 6, 4, 2, 1][position]
                                            WHEN 'sprint' THEN [8, 7, 6, 5, 4, 3, 2, 1][position] END, 0)) AS BIGINT) AS points,
             count(*) FILTER (scoring = 'full' AND position = 1) AS wins,
             count(*) FILTER (scoring = 'full' AND position = 2) AS seconds,
             count(*) FILTER (scoring = 'full' AND position = 3) AS thirds
      FROM (SELECT DISTINCT session_key, series_key, season, scoring FROM bronze_series_calendar)
      JOIN classified_drivers USING (session_key)
      GROUP BY series_key, season, driver_name)""", "classified_drivers")

o.cte("official_results", """
SELECT session_key, driver_number, position, laps_completed
FROM (SELECT *, row_number() OVER (PARTITION BY session_key, driver_number
                                   ORDER BY position NULLS LAST, laps_completed DESC NULLS LAST) AS rn FROM latest_results)
WHERE rn = 1""", ("latest_results",))
o.cte("feed_results", f"""
SELECT session_key, driver_number, count(*) AS feed_laps,
       CAST(round(sum(CAST(time AS DECIMAL(18,6))), 3) AS DOUBLE) AS feed_time_sec
FROM (SELECT session_key, driver_number, lap_number,
             min(coalesce({o.finite('lap_duration')}, {o.finite('duration_sector_1')} + {o.finite('duration_sector_2')}
                          + {o.finite('duration_sector_3')})) AS time
      FROM bronze_laps
      WHERE lap_number > 0 AND coalesce({o.finite('lap_duration')}, {o.finite('duration_sector_1')}
            + {o.finite('duration_sector_2')} + {o.finite('duration_sector_3')}) > 0
      GROUP BY session_key, driver_number, lap_number)
GROUP BY session_key, driver_number""")
o.cte("both_results", """
SELECT r.*, coalesce(f.feed_laps, 0) AS feed_laps, f.feed_time_sec
FROM official_results r LEFT JOIN feed_results f USING (session_key, driver_number)""", ("official_results", "feed_results"))

RESULTS_RECONCILIATION_SQL = o.with_ctes("""
SELECT session_key, driver_number, position, laps_completed, feed_laps, laps_completed - feed_laps AS missing_laps,
       feed_time_sec, feed_position, position = feed_position AS agrees
FROM (SELECT *, CASE WHEN position IS NOT NULL AND feed_laps > 0 THEN CAST(1 + (
                 SELECT count(*) FROM both_results o
                 WHERE o.session_key = b.session_key AND o.position IS NOT NULL AND o.feed_laps > 0
                   AND (o.feed_laps > b.feed_laps OR (o.feed_laps = b.feed_laps AND o.feed_time_sec < b.feed_time_sec))) AS INTEGER)
             END AS feed_position
      FROM both_results b)""", "both_results")

o.cte("session_rounds", """
SELECT session_key, series_key, season, min(round_number) AS round_number FROM bronze_series_calendar
GROUP BY session_key, series_key, season HAVING min(round_number) IS NOT NULL""")
o.cte("round_scorings", """
SELECT * FROM (SELECT DISTINCT session_key, series_key, season, scoring FROM bronze_series_calendar)
JOIN session_rounds USING (session_key, series_key, season)""", ("session_rounds",))
o.cte("title_totals", """
SELECT r.series_key, r.season, r.round_number, s.driver_name,
       CAST(coalesce(sum(s.points) FILTER (s.round_number <= r.round_number), 0) AS BIGINT) AS points,
       count(*) FILTER (s.round_number <= r.round_number AND s.scoring = 'full' AND s.position = 1) AS wins,
       count(*) FILTER (s.round_number <= r.round_number AND s.scoring = 'full' AND s.position = 2) AS seconds,
       count(*) FILTER (s.round_number <= r.round_number AND s.scoring = 'full' AND s.position = 3) AS thirds
FROM (SELECT DISTINCT series_key, season, round_number FROM session_rounds) r
JOIN (SELECT *, coalesce(CASE scoring WHEN 'full' THEN [25, 18, 15, 12, 10, 8, 6, 4, 2, 1][position]
                                      WHEN 'sprint' THEN [8, 7, 6, 5, 4, 3, 2, 1][position] END, 0) AS points
      FROM round_scorings JOIN classified_drivers USING (session_key)) s
  ON s.series_key = r.series_key AND s.season = r.season
GROUP BY r.series_key, r.season, r.round_number, s.driver_name""", ("round_scorings", "classified_drivers"))
o.cte("title_chances", """
SELECT *, points + coalesce((SELECT CAST(sum(CASE scoring WHEN 'full' THEN 25 WHEN 'sprint' THEN 8 ELSE 0 END) AS BIGINT)
                             FROM round_scorings c WHERE c.series_key = t.series_key AND c.season = t.season
                               AND c.round_number > t.round_number), 0) AS max_points
FROM title_totals t""", ("title_totals",))

TITLE_RACE_SQL = o.with_ctes("""
SELECT *, count(*) FILTER (in_contention) OVER (PARTITION BY series_key, season, round_number) = 1 AS title_decided
FROM (SELECT series_key, season, round_number, driver_name, points,
             CAST(rank() OVER (PARTITION BY series_key, season, round_number
                               ORDER BY points DESC, wins DESC, seconds DESC, thirds DESC) AS INTEGER) AS championship_position,
             max_points, max_points >= max(points) OVER (PARTITION BY series_key, season, round_number) AS in_contention
      FROM title_chances)""", "title_chances")
