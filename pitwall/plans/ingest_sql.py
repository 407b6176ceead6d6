"""DuckDB statements of the ingestion queries (see :mod:`pitwall.plans.oracle`)."""

from pitwall.plans import oracle as o
from pitwall.schemas import ENDPOINT_EXTRA_FIELDS, ENDPOINT_FIELDS

_SQL_TYPES = {"LongType()": "BIGINT", "DoubleType()": "DOUBLE", "StringType()": "VARCHAR",
              "BooleanType()": "BOOLEAN"}

o.cte("final_attempts", """
SELECT *, CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END AS body_ok
FROM (SELECT *, row_number() OVER (PARTITION BY endpoint, request_params ORDER BY attempt DESC, response_id) AS rn,
             count(DISTINCT attempt) OVER (PARTITION BY endpoint, request_params) AS attempts
      FROM api_responses)
WHERE rn = 1""")


def decode_sql(endpoint: str, extra: bool = False, keep_request: bool = False) -> str:
    fields = list(ENDPOINT_FIELDS[endpoint]) + (list(ENDPOINT_EXTRA_FIELDS.get(endpoint, [])) if extra else [])
    shape = "[{" + ",".join(f'"{n}":"VARCHAR"' for n, _ in fields) + "}]"
    cols = []
    for name, dtype in fields:
        sql_type = _SQL_TYPES[repr(dtype)]
        value = "request_year" if (endpoint == "meetings" and name == "year") else f"r.{name}"
        cast = "CAST" if sql_type == "VARCHAR" or value == "request_year" else "TRY_CAST"
        cols.append(f"{cast}({value} AS {sql_type}) AS {name}")
    if keep_request:
        cols.insert(0, "request_session_key")
    return o.with_ctes(f"""
SELECT {', '.join(cols)}
FROM (SELECT request_year, request_session_key, unnest(json_transform(body, '{shape}')) AS r
      FROM final_attempts WHERE endpoint = '{endpoint}' AND status = 200 AND body_ok)""", "final_attempts")


o.cte("fresh_keys", """
SELECT DISTINCT request_session_key FROM final_attempts
WHERE endpoint = 'laps' AND status = 200 AND body_ok AND json_array_length(body) > 0""", ("final_attempts",))

INGEST_MEETINGS_SQL = decode_sql("meetings")
INGEST_SESSIONS_SQL = decode_sql("sessions")
INGEST_DRIVERS_SQL = decode_sql("drivers")
INGEST_LAPS_SQL = decode_sql("laps")
INGEST_PIT_STOPS_SQL = decode_sql("pit")
INGEST_WEATHER_SQL = decode_sql("weather")

RESPONSE_VALIDATION_SQL = o.with_ctes("""
SELECT endpoint, request_params, attempts, status AS final_status,
       CASE WHEN status NOT IN (200, 404) THEN 'http_status' ELSE 'malformed_body' END AS reason,
       fetched_at AS last_fetched_at
FROM final_attempts
WHERE NOT (status = 404 OR (status = 200 AND body_ok))""", "final_attempts")

PENDING_REQUESTS_SQL = o.with_ctes("""
SELECT p.endpoint, p.request_params, coalesce(f.attempts, 0) AS attempts, f.status AS last_status
FROM (SELECT endpoint, request_params FROM api_responses
      UNION
      SELECT e.endpoint, 'session_key=' || CAST(k.session_key AS VARCHAR)
      FROM (SELECT DISTINCT session_key FROM bronze_sessions WHERE session_type = 'Race') k,
           (VALUES ('drivers'), ('laps'), ('pit'), ('weather')) e(endpoint)) p
LEFT JOIN final_attempts f ON p.endpoint = f.endpoint AND p.request_params = f.request_params
WHERE f.endpoint IS NULL OR NOT (f.status = 404 OR (f.status = 200 AND f.body_ok))""", "final_attempts")

_LAP_COLUMNS = ("session_key, driver_number, lap_number, duration_sector_1, duration_sector_2, "
                "duration_sector_3, lap_duration, is_pit_out_lap, meeting_key, date_start")

BRONZE_LAPS_MERGE_SQL = o.with_ctes(f"""
SELECT {_LAP_COLUMNS} FROM bronze_laps
WHERE session_key NOT IN (SELECT request_session_key FROM fresh_keys WHERE request_session_key IS NOT NULL)
UNION ALL
SELECT {_LAP_COLUMNS} FROM ({decode_sql('laps', extra=True, keep_request=True).replace(chr(10), ' ')}) d
WHERE request_session_key IN (SELECT request_session_key FROM fresh_keys)""", "fresh_keys")

o.cte("records", """
SELECT endpoint, unnest(json_extract(body, '$[*]')) AS record
FROM final_attempts WHERE status = 200 AND body_ok""", ("final_attempts",))
o.cte("record_fields", """
SELECT endpoint, record, unnest(list_distinct(json_keys(record))) AS field FROM records""", ("records",))

INGEST_ALL_FIELDS_SQL = o.with_ctes("""
SELECT endpoint, field, any_value(records) AS records, count(*) AS present, count(kind) AS non_null,
       coalesce(list_sort(list(DISTINCT kind) FILTER (kind IS NOT NULL)), []) AS value_types
FROM (SELECT endpoint, field, CASE json_type(record, '$."' || field || '"')
                 WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
                 WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS kind
      FROM record_fields)
JOIN (SELECT endpoint, count(*) AS records FROM records GROUP BY endpoint) USING (endpoint)
GROUP BY endpoint, field""", "record_fields")
