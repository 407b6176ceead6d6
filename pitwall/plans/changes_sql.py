"""DuckDB statement of the changes that re-fetched laps make (see :mod:`pitwall.plans.oracle`)."""

from pitwall.plans import gold_sql, refresh_sql
from pitwall.plans import oracle as o

assert refresh_sql.REFRESH_AFTER_REFETCH_SQL  # registers merged_laps

REPORTS = {"gold_driver_stats": (gold_sql.GOLD_DRIVER_STATS_SQL, "driver_name, driver_code, team_name, year"),
           "gold_constructor_performance": (gold_sql.GOLD_CONSTRUCTOR_PERFORMANCE_SQL, "team_name, year")}


def _figures(sql: str, keys: str) -> str:
    """One row per key and figure of a report, NULL figures included."""
    missing = "" if "driver_name" in keys else "CAST(NULL AS VARCHAR) AS driver_name, CAST(NULL AS VARCHAR) AS driver_code, "
    return (f"SELECT {missing}{keys}, metric, value FROM (SELECT {keys}, CAST(COLUMNS(* EXCLUDE ({keys})) AS DOUBLE) FROM ({sql})) "
            f"UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE ({keys}))))")


def _changes(name: str) -> str:
    sql, keys = REPORTS[name]
    columns = ("driver_name", "driver_code", "team_name", "year", "metric")
    same = " AND ".join(f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in columns)
    return f"""
SELECT '{name}' AS table_name, {', '.join(f'CASE WHEN b.metric IS NULL THEN a.{c} ELSE b.{c} END AS {c}' for c in columns)},
       a.value AS old_value, b.value AS new_value,
       CASE WHEN a.metric IS NULL THEN 'added' WHEN b.metric IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM ({_figures(sql, keys)}) a
FULL JOIN ({_figures(sql.replace('FROM bronze_laps l', 'FROM merged_laps l'), keys)}) b ON {same}
WHERE a.value IS DISTINCT FROM b.value"""


REPORT_CHANGES_SQL = o.with_ctes(" UNION ALL ".join(_changes(name) for name in REPORTS), "merged_laps")
