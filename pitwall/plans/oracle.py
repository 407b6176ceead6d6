"""Building blocks of the DuckDB statements that state what the reports return.

The statements (in the ``*_sql`` modules beside each plan) are independent
re-statements of the reports in plain SQL over the raw tables registered as views
under their own names.  They are used to test the Spark plans.

DuckDB rounds doubles on their binary value and averages decimals as doubles, so
rounding is spelled out: a mean is computed exactly in integer micro-units and rounded
half up (away from zero); a minimum or deviation is rounded on its shortest decimal
text, which is what Spark's ``round`` does.
"""

from __future__ import annotations


def finite(x: str) -> str:
    return f"(CASE WHEN isfinite({x}) THEN {x} END)"


def mean(x: str, places: int = 3) -> str:
    """Exact mean of ``x`` rounded half up to ``places`` decimals, as DOUBLE."""
    v = finite(x)
    s = f"sum(CAST(CAST({v} AS DECIMAL(18,6)) * 1000000 AS BIGINT))"
    n = f"count({v})"
    u = 10 ** (6 - places)
    return (f"(CASE WHEN {n} > 0 THEN CAST(sign({s}) * ((2 * abs({s}) + {n} * {u}) // (2 * {n} * {u})) AS DOUBLE)"
            f" / {10 ** places}.0 END)")


def ratio(total_micro: str, n: str, places: int = 3) -> str:
    """``total_micro / n / 1e6`` rounded half up, for sums already in micro-units."""
    u = 10 ** (6 - places)
    return (f"(CASE WHEN {n} > 0 THEN CAST(sign({total_micro}) * ((2 * abs({total_micro}) + {n} * {u}) "
            f"// (2 * {n} * {u})) AS DOUBLE) / {10 ** places}.0 END)")


def micro(x: str) -> str:
    """``x`` in integer micro-units (NULL for NULL, NaN and infinities)."""
    return f"CAST(CAST({finite(x)} AS DECIMAL(18,6)) * 1000000 AS BIGINT)"


def rnd(x: str, places: int = 3) -> str:
    """Round a double half up on its shortest decimal text."""
    return f"CAST(round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,18)), {places}) AS DOUBLE)"


def utc(x: str) -> str:
    """ISO-8601 text with offset as a UTC timestamp."""
    return f"timezone('UTC', CAST({x} AS TIMESTAMPTZ))"


CTES: dict[str, tuple[tuple[str, ...], str]] = {}


def cte(name: str, body: str, deps: tuple[str, ...] = ()) -> None:
    CTES[name] = (deps, body)


def with_ctes(sql: str, *names: str) -> str:
    """Prefix ``sql`` with the named common table expressions and their dependencies."""
    order: list[str] = []

    def visit(n: str) -> None:
        if n in order:
            return
        for d in CTES[n][0]:
            visit(d)
        order.append(n)

    for n in names:
        visit(n)
    if not order:
        return sql
    head = "WITH " + ",\n".join(f"{n} AS ({CTES[n][1]})" for n in order)
    body = sql.lstrip()
    if body[:5].upper() == "WITH ":
        return head + ",\n" + body[5:]
    return head + "\n" + sql


cte("roster", """
SELECT session_key, driver_number, full_name AS driver_name, name_acronym AS driver_code,
       team_name, team_colour, country_code AS driver_country_code
FROM (SELECT *, row_number() OVER (PARTITION BY session_key, driver_number
        ORDER BY full_name NULLS LAST, name_acronym NULLS LAST, team_name NULLS LAST,
                 team_colour NULLS LAST, country_code NULLS LAST) AS rn
      FROM bronze_drivers)
WHERE rn = 1""")

cte("silver_sessions", f"""
SELECT s.meeting_key, s.session_key, s.session_type, s.location, s.country_name, s.circuit_short_name,
       s.year, {utc('s.date_start')} AS date_start, {utc('s.date_end')} AS date_end, s.session_name,
       s.circuit_key, s.country_code, s.country_key, s.gmt_offset, m.meeting_name
FROM bronze_sessions s LEFT JOIN (SELECT meeting_key, meeting_name FROM bronze_meetings) m
  ON s.meeting_key = m.meeting_key""")

cte("enriched", f"""
SELECT *, coalesce(lap_duration, duration_sector_1 + duration_sector_2 + duration_sector_3) AS lap_time_seconds,
       CAST(is_pit_out_lap AS INTEGER) AS is_pit_lap
FROM (
  SELECT l.session_key, l.driver_number, CAST(l.lap_number AS INTEGER) AS lap_number,
         {finite('l.duration_sector_1')} AS duration_sector_1, {finite('l.duration_sector_2')} AS duration_sector_2,
         {finite('l.duration_sector_3')} AS duration_sector_3, {finite('l.lap_duration')} AS lap_duration,
         l.is_pit_out_lap, l.meeting_key, l.date_start, l.i1_speed, l.i2_speed, l.st_speed,
         l.segments_sector_1, l.segments_sector_2, l.segments_sector_3,
         r.driver_name, r.driver_code, r.team_name, r.team_colour, r.driver_country_code,
         ss.session_type, ss.meeting_name, ss.location AS meeting_location, ss.country_name, ss.year,
         ss.circuit_short_name AS circuit
  FROM bronze_laps l
  LEFT JOIN roster r ON l.session_key = r.session_key AND l.driver_number = r.driver_number
  LEFT JOIN silver_sessions ss ON l.session_key = ss.session_key)""", ("roster", "silver_sessions"))

cte("silver_laps", "SELECT * FROM enriched WHERE lap_time_seconds > 0", ("enriched",))

cte("race_laps", """
SELECT session_key, driver_number, lap_number, lap_time_seconds, is_pit_lap, driver_name, driver_code,
       team_name, year, circuit, meeting_name, country_name, duration_sector_1, duration_sector_2,
       duration_sector_3, session_type
FROM silver_laps WHERE session_type = 'Race'""", ("silver_laps",))
