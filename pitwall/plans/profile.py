"""First looks at the raw tables: a profile of every column, and spellings of team names."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PROFILED_TABLES = ("bronze_meetings", "bronze_sessions", "bronze_drivers", "bronze_laps", "bronze_pit_stops", "bronze_weather",
                   "bronze_series_calendar", "bronze_session_results")


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: rows, NULLs, exact number of distinct values, smallest and largest number.

    All columns are counted in one pass.  NaN is a value, equal to itself, but neither the
    smallest nor the largest; 0.0 equals -0.0.
    """
    each = []
    for field in df.schema:
        value = F.col(f"`{field.name}`")
        least, most = F.lit(None).cast("double"), F.lit(None).cast("double")
        if isinstance(field.dataType, T.NumericType):
            number = F.when(~F.isnan(value.cast("double")), value)
            least, most = F.min(number).cast("double"), F.max(number).cast("double")
        each.append(F.struct(F.lit(field.name).alias("column_name"), F.count_if(value.isNull()).alias("nulls"),
                             F.count_distinct(value).alias("distinct_values"), least.alias("min_value"), most.alias("max_value")))
    totals = df.agg(F.count(F.lit(1)).alias("row_count"), F.array(*each).alias("columns"))
    return totals.select(F.lit(table_name).alias("table_name"), "row_count", F.inline("columns")).select(
        "table_name", "column_name", "row_count", "nulls", "distinct_values", "min_value", "max_value")


def raw_table_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """:func:`column_profile` of several tables, by name."""
    return reduce(DataFrame.unionByName, (column_profile(df, name) for name, df in tables.items()))


def team_name_variants(drivers: DataFrame) -> DataFrame:
    """Every spelling of a team's name, and the commonest spelling of that team.

    Spellings are one team's if they differ only in case and in the number of spaces around
    and between words.  Of equally common ones the smallest by binary value is chosen.
    """
    team = F.lower(F.regexp_replace(F.btrim("team_name", F.lit(" ")), " +", " "))
    spellings = (drivers.filter("team_name is not null").groupBy("team_name").agg(F.count(F.lit(1)).alias("roster_rows"))
                 .withColumn("team", team))
    chosen = spellings.groupBy("team").agg(
        F.min(F.struct(-F.col("roster_rows"), "team_name")).getField("team_name").alias("canonical_name"),
        F.count(F.lit(1)).alias("spellings"))
    return spellings.join(chosen, "team").select("team_name", "canonical_name", "roster_rows", "spellings")
