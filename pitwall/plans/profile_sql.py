"""DuckDB statements of the raw tables' profile and of team name spellings."""

from pitwall.plans.profile import PROFILED_TABLES

_NUMBER = ("CASE WHEN typeof(COLUMNS('(.*)')) IN ('BIGINT', 'INTEGER', 'DOUBLE') "
           "THEN nullif(TRY_CAST(CAST(COLUMNS('(.*)') AS VARCHAR) AS DOUBLE), 'nan'::DOUBLE) END")


def _per_column(table: str, value: str, name: str) -> str:
    return f"(SELECT {value} AS '\\1' FROM {table}) UNPIVOT INCLUDE NULLS ({name} FOR column_name IN (COLUMNS(*))) AS {name}_each"


RAW_TABLE_PROFILE_SQL = "\nUNION ALL\n".join(f"""
SELECT '{table}' AS table_name, column_name, (SELECT count(*) FROM {table}) AS row_count,
       (SELECT count(*) FROM {table}) - filled AS nulls, distinct_values, min_value, max_value
FROM {_per_column(table, "count(COLUMNS('(.*)'))", "filled")}
JOIN {_per_column(table, "count(DISTINCT COLUMNS('(.*)'))", "distinct_values")} USING (column_name)
JOIN {_per_column(table, f"min({_NUMBER})", "min_value")} USING (column_name)
JOIN {_per_column(table, f"max({_NUMBER})", "max_value")} USING (column_name)""" for table in PROFILED_TABLES)

TEAM_NAME_VARIANTS_SQL = """
WITH counted AS (
    SELECT team_name, count(*) AS roster_rows, lower(regexp_replace(trim(team_name, ' '), ' +', ' ', 'g')) AS team
    FROM bronze_drivers WHERE team_name IS NOT NULL GROUP BY team_name)
SELECT team_name, first_value(team_name) OVER (PARTITION BY team ORDER BY roster_rows DESC, team_name) AS canonical_name,
       roster_rows, count(*) OVER (PARTITION BY team) AS spellings
FROM counted"""
