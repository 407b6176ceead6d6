"""Inspection views: counts and lists checked after a load, and season extracts of the
reporting tables.  Limits here are the feature (a top-k or a preview), and each view
that numbers rows uses a total order so the numbering is repeatable."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.pick import pick_first
from pitwall.operators.ranking import global_row_number
from pitwall.plans.silver import RACE
from pitwall.schemas import PER_RACE_ENDPOINTS




def session_type_counts(sessions: DataFrame) -> DataFrame:
    """Rows per distinct session_type, exactly as stored (NULL one group), largest first."""
    return sessions.groupBy("session_type").agg(F.count(F.lit(1)).alias("count")).orderBy(F.desc("count"))


def race_session_keys(sessions: DataFrame) -> DataFrame:
    """session_key of every session row whose type is exactly 'Race'; repeats kept."""
    return sessions.filter(F.col("session_type") == RACE).select("session_key")


def driver_directory(drivers: DataFrame) -> DataFrame:
    """One line per distinct full_name with the team, car and country of its smallest
    (team_name, driver_number, country_code) row, NULL after any value; ordered by team."""
    picked = pick_first(drivers, ["full_name"], ["team_name", "driver_number", "country_code"])
    return picked.select("full_name", "team_name", "driver_number", "country_code").orderBy(
        F.col("team_name").asc_nulls_first())


def table_preview(table: DataFrame, columns: Sequence[str], n: int = 10) -> DataFrame:
    """Up to ``n`` rows of ``table`` projected on ``columns``; which rows is open."""
    return table.select(*columns).limit(n)


def season_top_drivers(driver_stats: DataFrame, year: int = 2024, k: int = 10) -> DataFrame:
    """The ``k`` drivers of ``year`` with the lowest mean lap time, numbered 1..k."""
    order = [F.col("avg_lap_time_sec").asc_nulls_last(), F.col("driver_name").asc_nulls_last(),
             F.col("driver_code").asc_nulls_last(), F.col("team_name").asc_nulls_last()]
    top = driver_stats.filter(F.col("year") == year).orderBy(*order).limit(k)
    # At most k rows remain, so numbering them in one partition is bounded by k.
    numbered = top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.select("position", *driver_stats.columns)


def season_circuits(circuit_stats: DataFrame, year: int = 2024, n: int = 10) -> DataFrame:
    """Up to ``n`` circuit rows of ``year`` for inspection; which rows is open."""
    return circuit_stats.filter(F.col("year") == year).limit(n)


def season_constructors(constructor_performance: DataFrame, year: int = 2024) -> DataFrame:
    """Every team of ``year``, numbered by mean pit duration, then team name (NULL first)."""
    order = [F.col("avg_pit_duration_sec").asc_nulls_first(), F.col("team_name").asc_nulls_first(),
             F.col("total_pit_stops"), F.col("drivers_fielded")]
    season = constructor_performance.filter(F.col("year") == year)
    numbered = global_row_number(season, order)
    return numbered.select("position", *constructor_performance.columns).orderBy("position")


def fetch_plan(sessions: DataFrame) -> DataFrame:
    """One request per distinct race session and per-race endpoint.

    A session listed twice is requested once: a repeated request would fetch the same
    data twice.
    """
    keys = race_session_keys(sessions).distinct()
    endpoints = F.explode(F.array(*[F.lit(e) for e in PER_RACE_ENDPOINTS]))
    return keys.select(
        endpoints.alias("endpoint"),
        F.concat(F.lit("session_key="), F.col("session_key").cast("string")).alias("request_params"),
        F.col("session_key").alias("request_session_key"),
    )


def bronze_write_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and top-level columns of each named table, one aggregate per table."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).cast("int").alias("column_count"))
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
