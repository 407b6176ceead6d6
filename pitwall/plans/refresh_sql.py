"""DuckDB statements of the refresh jobs' reports (see :mod:`pitwall.plans.oracle`)."""

from pitwall.plans import gold_sql, ingest_sql  # register the CTEs used here
from pitwall.plans import oracle as o

assert gold_sql.GOLD_DRIVER_STATS_SQL

o.cte("gold_circuit_rows", """
SELECT circuit, meeting_name, country_name, year, session_key FROM race_laps
GROUP BY circuit, meeting_name, country_name, year, session_key""", ("race_laps",))

FULL_REFRESH_SQL = o.with_ctes("""
SELECT 'silver_sessions' AS table_name, count(*) AS row_count FROM silver_sessions
UNION ALL SELECT 'silver_laps', count(*) FROM silver_laps
UNION ALL SELECT 'gold_driver_stats', count(*) FROM gold_driver_stats
UNION ALL SELECT 'gold_circuit_stats', count(*) FROM gold_circuit_rows
UNION ALL SELECT 'gold_constructor_performance', count(*) FROM gold_constructor_performance""",
                               "silver_sessions", "silver_laps", "gold_driver_stats", "gold_circuit_rows",
                               "gold_constructor_performance")

# Season pace over the laps as a merge of re-fetched ones leaves them.
o.cte("fresh_laps", ingest_sql.decode_sql("laps", extra=True, keep_request=True))
o.cte("merged_laps", """
SELECT * FROM bronze_laps WHERE session_key NOT IN (SELECT request_session_key FROM fresh_keys WHERE request_session_key IS NOT NULL)
UNION ALL BY NAME
SELECT * EXCLUDE (request_session_key) FROM fresh_laps WHERE request_session_key IN (SELECT request_session_key FROM fresh_keys)""",
      ("fresh_keys", "fresh_laps"))
o.cte("touched_seasons", """
SELECT DISTINCT year FROM bronze_sessions WHERE session_key IN (
    SELECT session_key FROM bronze_laps WHERE session_key IN (SELECT request_session_key FROM fresh_keys)
    UNION SELECT session_key FROM fresh_laps)""", ("fresh_keys", "fresh_laps"))

REFRESH_AFTER_REFETCH_SQL = o.with_ctes(f"""
SELECT g.*, EXISTS (SELECT 1 FROM touched_seasons t WHERE t.year IS NOT DISTINCT FROM g.year) AS refreshed
FROM ({gold_sql.GOLD_DRIVER_STATS_SQL.replace('FROM bronze_laps l', 'FROM merged_laps l')}) g""", "merged_laps", "touched_seasons")
