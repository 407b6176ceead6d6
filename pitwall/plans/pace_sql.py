"""DuckDB statements of the pace analytics (see :mod:`pitwall.plans.oracle`)."""

from pitwall.plans import gold_sql  # registers the reporting CTEs
from pitwall.plans import oracle as o

assert gold_sql.SESSION_WEATHER_SQL

T = "lap_time_seconds"
S = f"sum({o.micro(T)})"
N = f"count({o.finite(T)})"

SESSION_DRIVER_PACE_SQL = o.with_ctes(f"""
SELECT session_key, driver_number, min(driver_name) AS driver_name, min(team_name) AS team_name, count(*) AS laps,
       {o.mean(T)} AS avg_lap_time_sec, {o.rnd(f'min({T})')} AS best_lap_time_sec,
       {o.rnd(f'stddev_samp({T})')} AS lap_time_stddev, CAST(sum(is_pit_lap) AS BIGINT) AS pit_out_laps
FROM race_laps GROUP BY session_key, driver_number""", "race_laps")

_THEO = "(min(duration_sector_1) + min(duration_sector_2) + min(duration_sector_3))"
THEORETICAL_BEST_LAP_SQL = o.with_ctes(f"""
SELECT session_key, driver_number, {o.rnd('min(duration_sector_1)')} AS best_sector_1,
       {o.rnd('min(duration_sector_2)')} AS best_sector_2, {o.rnd('min(duration_sector_3)')} AS best_sector_3,
       {o.rnd(_THEO)} AS theoretical_best_sec, {o.rnd(f'min({T})')} AS best_lap_sec,
       {o.rnd(f'(min({T}) - {_THEO})')} AS potential_gain_sec
FROM silver_laps GROUP BY session_key, driver_number""", "silver_laps")

FASTEST_LAP_PER_SESSION_SQL = o.with_ctes(f"""
SELECT session_key, driver_number, driver_name, team_name, lap_number, {T}, circuit, year
FROM (SELECT *, row_number() OVER (PARTITION BY session_key ORDER BY {T}, driver_number, lap_number NULLS LAST,
        driver_name NULLS LAST, team_name NULLS LAST, circuit NULLS LAST, year NULLS LAST) AS rn FROM race_laps)
WHERE rn = 1""", "race_laps")

o.cte("car_sums", f"""
SELECT session_key, driver_number, count(*) AS laps, {S} AS s, {N} AS n FROM race_laps
GROUP BY session_key, driver_number""", ("race_laps",))

SESSION_PACE_RANKING_SQL = o.with_ctes(f"""
SELECT c.session_key, c.driver_number,
       CAST(rank() OVER (PARTITION BY c.session_key ORDER BY CAST(c.s AS DOUBLE) / c.n) AS INTEGER) AS pace_rank,
       {o.ratio('c.s', 'c.n')} AS avg_lap_time_sec,
       {o.ratio('(c.s * l.n - l.s * c.n)', '(c.n * l.n)')} AS gap_to_leader_sec
FROM car_sums c
JOIN (SELECT session_key, s, n FROM (SELECT *, row_number() OVER (PARTITION BY session_key
        ORDER BY CAST(s AS DOUBLE) / n) AS rn FROM car_sums) WHERE rn = 1) l ON c.session_key = l.session_key""",
                                       "car_sums")

TEAMMATE_HEAD_TO_HEAD_SQL = o.with_ctes(f"""
WITH cars AS (SELECT session_key, team_name, driver_number, count(*) AS laps, {S} AS s, {N} AS n
              FROM race_laps WHERE team_name IS NOT NULL GROUP BY session_key, team_name, driver_number)
SELECT a.session_key, a.team_name, a.driver_number AS driver_a, b.driver_number AS driver_b,
       a.laps AS laps_a, b.laps AS laps_b, {o.ratio('(a.s * b.n - b.s * a.n)', '(a.n * b.n)')} AS delta_sec
FROM cars a JOIN cars b ON a.session_key = b.session_key AND a.team_name = b.team_name
 AND a.driver_number < b.driver_number""", "race_laps")

LAP_TIME_PERCENTILES_SQL = o.with_ctes(f"""
SELECT session_key, count({T}) AS laps, q[1] AS p10, q[2] AS p50, q[3] AS p90
FROM (SELECT session_key, {T}, quantile_cont({T}, [0.1, 0.5, 0.9]) OVER (PARTITION BY session_key) AS q
      FROM race_laps)
GROUP BY session_key, q""", "race_laps")

LAP_DELTAS_SQL = o.with_ctes(f"""
WITH l AS (SELECT * FROM race_laps WHERE lap_number IS NOT NULL),
p AS (SELECT session_key, driver_number, lap_number, min({T}) AS mt FROM l GROUP BY session_key, driver_number, lap_number),
q AS (SELECT *, lag(lap_number) OVER w AS prev_lap_number, lag(mt) OVER w AS prev_lap_time
      FROM p WINDOW w AS (PARTITION BY session_key, driver_number ORDER BY lap_number))
SELECT l.session_key, l.driver_number, l.lap_number, l.{T}, q.prev_lap_number, q.prev_lap_time,
       l.{T} - q.prev_lap_time AS delta_sec
FROM l JOIN q ON l.session_key = q.session_key AND l.driver_number = q.driver_number AND l.lap_number = q.lap_number""",
                             "race_laps")

STINT_SUMMARY_SQL = o.with_ctes(f"""
WITH l AS (SELECT * FROM race_laps WHERE lap_number IS NOT NULL),
outs AS (SELECT DISTINCT session_key, driver_number, lap_number FROM l WHERE is_pit_lap = 1 AND lap_number > 1),
st AS (SELECT l.*, CAST(1 + (SELECT count(*) FROM outs x WHERE x.session_key = l.session_key
        AND x.driver_number = l.driver_number AND x.lap_number <= l.lap_number) AS INTEGER) AS stint FROM l)
SELECT session_key, driver_number, stint, min(lap_number) AS first_lap, max(lap_number) AS last_lap,
       count(DISTINCT lap_number) AS laps, {o.mean(T)} AS avg_lap_time_sec
FROM st GROUP BY session_key, driver_number, stint""", "race_laps")

CIRCUIT_YEAR_STATS_SQL = o.with_ctes(f"""
WITH l AS (SELECT * FROM race_laps WHERE circuit IS NOT NULL),
p AS (SELECT circuit, year, count(DISTINCT session_key) AS races, count(*) AS total_laps, {o.mean(T)} AS avg_lap_time_sec,
             {o.rnd(f'min({T})')} AS fastest_lap_sec, {o.rnd(f'stddev_samp({T})')} AS lap_time_spread,
             count(DISTINCT driver_name) AS drivers_count
      FROM l GROUP BY circuit, year),
s AS (SELECT DISTINCT circuit, year, session_key FROM l),
w AS (SELECT s.circuit, s.year, {o.mean('bw.air_temperature', 1)} AS avg_air_temp,
             {o.mean('bw.track_temperature', 1)} AS avg_track_temp,
             CAST(max(CASE WHEN bw.rainfall = 1 THEN 1 ELSE 0 END) AS INTEGER) AS had_rain
      FROM s JOIN bronze_weather bw ON s.session_key = bw.session_key GROUP BY s.circuit, s.year)
SELECT p.*, w.avg_air_temp, w.avg_track_temp, w.had_rain
FROM p LEFT JOIN w ON p.circuit = w.circuit AND p.year IS NOT DISTINCT FROM w.year""", "race_laps")

DRIVER_YEAR_STATS_SQL = o.with_ctes(f"""
SELECT driver_name, year, count(DISTINCT team_name) AS teams, count(DISTINCT session_key) AS races,
       count(lap_number) AS total_laps, {o.mean(T)} AS avg_lap_time_sec, {o.rnd(f'min({T})')} AS best_lap_time_sec,
       {o.rnd(f'stddev_samp({T})')} AS lap_time_stddev
FROM race_laps GROUP BY driver_name, year""", "race_laps")

SEASON_SUMMARY_SQL = o.with_ctes(f"""
SELECT year, count(DISTINCT session_key) AS races, count(DISTINCT driver_name) AS drivers,
       count(DISTINCT team_name) AS teams, count(*) AS laps, {o.mean(T)} AS avg_lap_time_sec
FROM race_laps GROUP BY year""", "race_laps")

MEETING_SCHEDULE_SQL = f"""
SELECT s.meeting_key, m.meeting_name, s.first_start, s.last_end, s.sessions, s.races
FROM (SELECT meeting_key, min({o.utc('date_start')}) AS first_start, max({o.utc('date_end')}) AS last_end,
             count(DISTINCT session_key) AS sessions,
             count(DISTINCT session_key) FILTER (WHERE session_type = 'Race') AS races
      FROM bronze_sessions GROUP BY meeting_key) s
LEFT JOIN (SELECT meeting_key, min(meeting_name) AS meeting_name FROM bronze_meetings GROUP BY meeting_key) m
  ON s.meeting_key = m.meeting_key"""

CIRCUIT_RECORDS_SQL = o.with_ctes(f"""
WITH l AS (SELECT * FROM race_laps WHERE circuit IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY circuit ORDER BY {T}, year NULLS LAST, session_key, driver_number,
        lap_number NULLS LAST, driver_name NULLS LAST, team_name NULLS LAST) AS rn FROM l)
SELECT r.circuit, r.{T} AS record_lap_sec, r.driver_name, r.team_name, r.year, r.session_key, r.lap_number,
       (SELECT count(DISTINCT (l2.session_key, l2.driver_number)) FROM l l2
        WHERE l2.circuit = r.circuit AND l2.{T} = r.{T}) AS holders
FROM r WHERE rn = 1""", "race_laps")

PIT_STOP_LEADERBOARD_SQL = o.with_ctes("""
SELECT year, position, pit_duration, team_name, session_key, driver_number, lap_number
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY pit_duration, session_key, driver_number,
        lap_number NULLS LAST, date NULLS LAST, team_name NULLS LAST) AS INTEGER) AS position
      FROM pit_stops_with_team WHERE pit_duration IS NOT NULL AND year IS NOT NULL)
WHERE position <= 10""", "pit_stops_with_team")

TEAM_SEASON_PIVOT_SQL = o.with_ctes(f"""
SELECT team_name, {o.mean(f'CASE WHEN year = 2023 THEN {T} END')} AS pace_2023,
       {o.mean(f'CASE WHEN year = 2024 THEN {T} END')} AS pace_2024,
       {o.mean(f'CASE WHEN year = 2025 THEN {T} END')} AS pace_2025
FROM race_laps WHERE year IN (2023, 2024, 2025) GROUP BY team_name""", "race_laps")

TEAM_DRIVER_ROLLUP_SQL = o.with_ctes(f"""
SELECT CASE grouping(team_name, driver_name) WHEN 0 THEN 'driver' WHEN 1 THEN 'team' ELSE 'all' END AS level,
       team_name, driver_name, count(*) AS laps, {o.mean(T)} AS avg_lap_time_sec
FROM race_laps GROUP BY ROLLUP (team_name, driver_name)""", "race_laps")

_WET = f"CASE WHEN had_rain = 1 THEN {T} END"
_DRY = f"CASE WHEN had_rain <> 1 THEN {T} END"
RAIN_PACE_COMPARISON_SQL = o.with_ctes(f"""
WITH l AS (SELECT r.*, w.had_rain FROM race_laps r JOIN session_weather w ON r.session_key = w.session_key
           WHERE r.circuit IS NOT NULL),
a AS (SELECT circuit, count(DISTINCT session_key) FILTER (WHERE had_rain <> 1) AS dry_sessions,
             count(DISTINCT session_key) FILTER (WHERE had_rain = 1) AS wet_sessions,
             {o.mean(_DRY)} AS dry_avg_lap_sec, {o.mean(_WET)} AS wet_avg_lap_sec,
             sum({o.micro(_WET)}) AS ws, count({_WET}) AS wn, sum({o.micro(_DRY)}) AS ds, count({_DRY}) AS dn
      FROM l GROUP BY circuit)
SELECT circuit, dry_sessions, wet_sessions, dry_avg_lap_sec, wet_avg_lap_sec,
       {o.ratio('(ws * dn - ds * wn)', '(wn * dn)')} AS wet_minus_dry
FROM a""", "race_laps", "session_weather")

SPEED_TRAP_STATS_SQL = o.with_ctes(f"""
SELECT session_key, driver_number, max(i1_speed) AS max_i1_speed, max(i2_speed) AS max_i2_speed,
       max(st_speed) AS max_st_speed, {o.mean('st_speed', 1)} AS avg_st_speed, count(st_speed) AS laps_with_trap
FROM silver_laps GROUP BY session_key, driver_number""", "silver_laps")

MINI_SECTOR_STATUS_COUNTS_SQL = "\n".join([
    "SELECT session_key, driver_number, sector, status, count(*) AS segments FROM (",
    "\nUNION ALL\n".join(
        f"SELECT session_key, driver_number, {i} AS sector, unnest(segments_sector_{i}) AS status FROM bronze_laps"
        for i in (1, 2, 3)),
    ") GROUP BY session_key, driver_number, sector, status"])

LAP_TIME_HISTOGRAM_SQL = o.with_ctes(f"""
SELECT circuit, CAST(floor({T}) AS BIGINT) AS bin_start, count(*) AS laps
FROM race_laps WHERE circuit IS NOT NULL GROUP BY circuit, CAST(floor({T}) AS BIGINT)""", "race_laps")

LAP_WEATHER_ASOF_SQL = o.with_ctes(f"""
WITH l AS (SELECT session_key, driver_number, lap_number, {o.utc('date_start')} AS lap_start, {T}
           FROM silver_laps WHERE session_type = 'Race' AND date_start IS NOT NULL),
w AS (SELECT session_key, reading_time, air_temperature, track_temperature, rainfall
      FROM (SELECT session_key, {o.utc('date')} AS reading_time, air_temperature, track_temperature, rainfall,
                   row_number() OVER (PARTITION BY session_key, {o.utc('date')} ORDER BY air_temperature NULLS LAST,
                     track_temperature NULLS LAST, rainfall NULLS LAST) AS rn
            FROM bronze_weather WHERE date IS NOT NULL) WHERE rn = 1)
SELECT l.session_key, l.driver_number, l.lap_number, l.lap_start, l.{T}, w.reading_time, w.air_temperature,
       w.track_temperature, w.rainfall
FROM l ASOF LEFT JOIN w ON l.session_key = w.session_key AND l.lap_start >= w.reading_time""", "silver_laps")

SECTOR_LEADERS_SQL = o.with_ctes("""
WITH per_car AS (
  SELECT session_key, sector, driver_number, min(t) AS best_sector_sec, min(driver_name) AS driver_name FROM (
    SELECT session_key, driver_number, driver_name, 1 AS sector, duration_sector_1 AS t FROM race_laps
    UNION ALL SELECT session_key, driver_number, driver_name, 2, duration_sector_2 FROM race_laps
    UNION ALL SELECT session_key, driver_number, driver_name, 3, duration_sector_3 FROM race_laps)
  WHERE t IS NOT NULL GROUP BY session_key, sector, driver_number),
ranked AS (SELECT *, row_number() OVER (PARTITION BY session_key, sector ORDER BY best_sector_sec, driver_number) AS rk
           FROM per_car)
SELECT a.session_key, CAST(a.sector AS INTEGER) AS sector, a.driver_number, a.driver_name, a.best_sector_sec,
       b.best_sector_sec - a.best_sector_sec AS margin_sec
FROM ranked a LEFT JOIN ranked b ON a.session_key = b.session_key AND a.sector = b.sector AND b.rk = 2
WHERE a.rk = 1""", "race_laps")

RACE_GAP_CHART_BODY = f"""
WITH per_lap AS (SELECT session_key, driver_number, lap_number, min({T}) AS t FROM race_laps
                 WHERE lap_number IS NOT NULL GROUP BY session_key, driver_number, lap_number),
cum AS (SELECT a.session_key, a.lap_number, a.driver_number,
               (SELECT sum(CAST(b.t AS DECIMAL(18,6))) FROM per_lap b WHERE b.session_key = a.session_key
                  AND b.driver_number = a.driver_number AND b.lap_number <= a.lap_number) AS cum
        FROM per_lap a)
SELECT session_key, lap_number, driver_number, CAST(cum AS DOUBLE) AS cumulative_sec,
       CAST(cum - min(cum) OVER (PARTITION BY session_key, lap_number) AS DOUBLE) AS gap_to_leader_sec,
       CAST(row_number() OVER (PARTITION BY session_key, lap_number ORDER BY cum, driver_number)
            AS INTEGER) AS position
FROM cum"""

RACE_GAP_CHART_SQL = o.with_ctes(RACE_GAP_CHART_BODY, "race_laps")
o.cte("race_gap_chart", RACE_GAP_CHART_BODY, ("race_laps",))

POSITION_CHANGES_SQL = o.with_ctes("""
SELECT session_key, lap_number, driver_number, prev_lap_number, prev_position, position,
       prev_position - position AS places_gained
FROM (SELECT session_key, lap_number, driver_number, position,
             lag(lap_number) OVER w AS prev_lap_number, lag(position) OVER w AS prev_position
      FROM race_gap_chart WINDOW w AS (PARTITION BY session_key, driver_number ORDER BY lap_number))
WHERE prev_position IS NOT NULL AND prev_position <> position""", "race_gap_chart")

PIT_STOP_TIME_LOSS_SQL = o.with_ctes(f"""
WITH l AS (SELECT * FROM race_laps WHERE lap_number IS NOT NULL),
per_lap AS (SELECT session_key, driver_number, lap_number, min({T}) AS t FROM l
            GROUP BY session_key, driver_number, lap_number),
med AS (SELECT session_key, driver_number, quantile_cont({T}, 0.5) AS car_median_lap_sec FROM l
        GROUP BY session_key, driver_number)
SELECT p.session_key, p.driver_number, CAST(p.lap_number AS INTEGER) AS lap_number, p.pit_duration,
       i.t AS in_lap_sec, x.t AS out_lap_sec, m.car_median_lap_sec,
       i.t + x.t - 2 * m.car_median_lap_sec AS time_loss_sec
FROM bronze_pit_stops p
JOIN med m ON p.session_key = m.session_key AND p.driver_number = m.driver_number
LEFT JOIN per_lap i ON i.session_key = p.session_key AND i.driver_number = p.driver_number
  AND i.lap_number = p.lap_number
LEFT JOIN per_lap x ON x.session_key = p.session_key AND x.driver_number = p.driver_number
  AND x.lap_number = p.lap_number + 1
WHERE p.lap_number IS NOT NULL""", "race_laps")

TYRE_DEGRADATION_SQL = o.with_ctes(f"""
WITH l AS (SELECT * FROM race_laps WHERE lap_number IS NOT NULL),
outs AS (SELECT DISTINCT session_key, driver_number, lap_number FROM l WHERE is_pit_lap = 1 AND lap_number > 1),
st AS (SELECT l.*, CAST(1 + (SELECT count(*) FROM outs x WHERE x.session_key = l.session_key
        AND x.driver_number = l.driver_number AND x.lap_number <= l.lap_number) AS INTEGER) AS stint FROM l)
SELECT session_key, driver_number, stint, count(DISTINCT lap_number) AS laps,
       CASE WHEN count(DISTINCT lap_number) > 1 THEN regr_slope({T}, lap_number) END AS degradation_sec_per_lap
FROM st GROUP BY session_key, driver_number, stint""", "race_laps")

NEUTRALISED_LAPS_SQL = o.with_ctes(f"""
WITH l AS (SELECT * FROM race_laps WHERE lap_number IS NOT NULL),
per_lap AS (SELECT session_key, lap_number, count(DISTINCT driver_number) AS cars,
                   quantile_cont({T}, 0.5) AS field_median_sec
            FROM l GROUP BY session_key, lap_number),
per_session AS (SELECT session_key, quantile_cont({T}, 0.5) AS session_median_sec FROM l GROUP BY session_key)
SELECT p.session_key, p.lap_number, p.cars, p.field_median_sec, s.session_median_sec,
       p.field_median_sec / s.session_median_sec AS pace_ratio,
       (p.lap_number > 1 AND p.field_median_sec / s.session_median_sec >= 1.1) AS neutralised
FROM per_lap p JOIN per_session s ON p.session_key = s.session_key
WHERE p.field_median_sec IS NOT NULL""", "race_laps")
