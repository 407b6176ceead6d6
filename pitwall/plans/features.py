"""The training table of podium models: what was known of each race entry before the start."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.timing import try_instant
from pitwall.operators.stretches import in_stretches
from pitwall.plans.results import latest_revision
from pitwall.plans.silver import RACE

CAR = ["session_key", "driver_number"]
DAY = 24 * 3600 * 1_000_000


def _qualifying_ranks(sessions: DataFrame, started: DataFrame, silver_laps: DataFrame) -> DataFrame:
    """(session_key, driver_number, qualifying_rank) from the last qualifying of the meeting before each race."""
    of_kind = lambda kind: sessions.filter(F.col("session_type") == kind).select("session_key", "meeting_key").distinct().join(started, "session_key")
    before = of_kind("Qualifying").select("meeting_key", F.struct(F.col("start").alias("at"), (-F.col("session_key")).alias("key")).alias("q"))
    last = (of_kind(RACE).join(before, "meeting_key").filter("q.at < start").groupBy("session_key")
            .agg(F.max("q").alias("q")).select("session_key", (-F.col("q.key")).alias("qualifying_key")))
    best = (silver_laps.withColumnRenamed("session_key", "qualifying_key").join(last, "qualifying_key", "left_semi")
            .groupBy("qualifying_key", "driver_number").agg(F.min("lap_time_seconds").alias("best")))
    rank = F.rank().over(Window.partitionBy("qualifying_key").orderBy("best"))
    return last.join(best.withColumn("qualifying_rank", rank), "qualifying_key").select(*CAR, "qualifying_rank")


def podium_features(results: DataFrame, sessions: DataFrame, roster: DataFrame, silver_laps: DataFrame, days_back: int = 365) -> DataFrame:
    """Every car in the latest classification of a race, with its podium and its record before the start.

    Records cover the driver's and the team's entries in races that started earlier, by at most
    ``days_back`` times 24 hours.  Entries without a name have none.  Races without a valid
    start time are left out, as nothing can be said to come before them.
    """
    started = sessions.groupBy("session_key").agg(F.min(F.unix_micros(try_instant("date_start"))).alias("start")).filter("start is not null")
    races = sessions.filter(F.col("session_type") == RACE).select("session_key").distinct().join(started, "session_key")
    entries = (latest_revision(results).join(races, "session_key").groupBy(*CAR, "start").agg(F.min("position").alias("position"))
               .join(roster.select(*CAR, "driver_name", "team_name"), CAR, "left")
               .withColumn("podium", F.coalesce(F.col("position") <= 3, F.lit(False))))

    def record(name: str):
        # Entries without a name are spread by race: nothing in a race comes before its start.
        unnamed = F.when(F.col(name).isNull(), F.col("session_key"))
        return Window.partitionBy(name, unnamed, "_stretch").orderBy("start").rangeBetween(-days_back * DAY, -1)

    driver, team = record("driver_name"), record("team_name")
    known = in_stretches(entries, "start", days_back * DAY, days_back * DAY).withColumns({
        "driver_races": F.count(F.lit(1)).over(driver), "driver_podiums": F.count_if("podium").over(driver),
        "driver_avg_position": F.avg("position").over(driver),
        "team_races": F.count(F.lit(1)).over(team), "team_podiums": F.count_if("podium").over(team)}).filter("_own")
    return known.join(_qualifying_ranks(sessions, started, silver_laps), CAR, "left").select(
        *CAR, "driver_name", "team_name", "qualifying_rank", "driver_races", "driver_podiums", "driver_avg_position",
        "team_races", "team_podiums", "podium")
