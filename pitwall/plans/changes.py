"""What re-fetched laps change in the driver and team reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.plans import gold, silver
from pitwall.plans.ingest import merged_laps
from pitwall.plans.refetch import changed_seasons, in_seasons
from pitwall.sources.raw import RawTables

REPORT_KEYS = {"gold_driver_stats": ["driver_name", "driver_code", "team_name", "year"],
               "gold_constructor_performance": ["team_name", "year"]}
ALL_KEYS = REPORT_KEYS["gold_driver_stats"]


def changed_figures(before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, metric, old_value, new_value, change) of every figure in which two versions of a report differ.

    Both have one row per key, where NULL is a key like any other.  Rows are paired by grouping,
    so that each report is shuffled once and NULL keys meet.
    """
    figures = [name for name in before.columns if name not in keys]
    both = before.withColumn("_new", F.lit(False)).unionByName(after.withColumn("_new", F.lit(True)))
    value = lambda name, new: F.max(F.when(F.col("_new") == F.lit(new), F.col(name).cast("double")))
    paired = both.groupBy(*keys).agg(
        F.bool_and("_new").alias("added"), (~F.bool_or("_new")).alias("removed"),
        F.array(*(F.struct(F.lit(name).alias("metric"), value(name, False).alias("old_value"), value(name, True).alias("new_value"))
                  for name in figures)).alias("figures"))
    change = F.when(F.col("added"), "added").when(F.col("removed"), "removed").otherwise("changed")
    return (paired.select(*keys, change.alias("change"), F.inline("figures")).filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
            .select(*keys, "metric", "old_value", "new_value", "change"))


def report_changes(raw: RawTables, responses: DataFrame) -> DataFrame:
    """Every figure of the driver and team reports that merging re-fetched laps changes.

    Only seasons with re-fetched sessions are computed, before and after the merge.
    """
    seasons, _ = changed_seasons(raw.laps, responses, raw.sessions)
    sessions, roster = silver.silver_sessions(raw.sessions, raw.meetings), silver.driver_roster(raw.drivers)
    stops = gold.pit_stops_with_team(raw.pit_stops, roster, sessions).filter(in_seasons(seasons))

    def reports(laps: DataFrame) -> dict[str, DataFrame]:
        race = silver.race_laps(silver.silver_laps(laps, roster, sessions)).filter(in_seasons(seasons))
        return {"gold_driver_stats": gold.driver_stats(race),
                "gold_constructor_performance": gold.constructor_performance(gold.team_pit_stats(stops), gold.team_lap_stats(race))}

    before, after = reports(raw.laps), reports(merged_laps(raw.laps, responses))
    found = None
    for name, keys in REPORT_KEYS.items():
        figures = changed_figures(before[name], after[name], keys).select(
            F.lit(name).alias("table_name"), *(F.col(key) if key in keys else F.lit(None).cast("string").alias(key) for key in ALL_KEYS),
            "metric", "old_value", "new_value", "change")
        found = figures if found is None else found.unionByName(figures)
    return found
