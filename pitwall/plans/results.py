"""Reports from the official classifications of races.

Stewards may publish a session's classification again; only its latest revision counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.metrics import MEASURE_TYPE
from pitwall.operators.pick import order_struct
from pitwall.plans.silver import lap_time
from pitwall.plans.standings import RACE_POINTS, SPRINT_POINTS, points_for_position

CAR = ["session_key", "driver_number"]
SERIES = ["series_key", "season"]
#: What places are decided by, in this order.
SCORE = ["points", "wins", "seconds", "thirds"]


def latest_revision(results: DataFrame) -> DataFrame:
    """The rows of each session's largest revision."""
    latest = results.groupBy("session_key").agg(F.max("revision").alias("revision"))
    return results.join(latest, ["session_key", "revision"], "left_semi")


def classified_drivers(results: DataFrame, roster: DataFrame) -> DataFrame:
    """(session_key, driver_name, position) of every named driver in a session's latest revision.

    A driver listed twice has the smaller position; one without any has NULL.  Cars without
    a named driver are left out, and nobody moves up.
    """
    named = roster.filter("driver_name is not null").select(*CAR, "driver_name")
    return latest_revision(results).join(named, CAR).groupBy("session_key", "driver_name").agg(F.min("position").alias("position"))


def season_score() -> list[Column]:
    """Points, wins, seconds and thirds of a group of classified drivers with their session's ``scoring``."""
    full = F.col("scoring") == "full"
    points = (F.when(full, points_for_position(RACE_POINTS))
              .when(F.col("scoring") == "sprint", points_for_position(SPRINT_POINTS)).otherwise(0))
    finished = lambda place: F.count_if(full & (F.col("position") == place))
    return [F.sum(points).cast("bigint").alias("points"), finished(1).alias("wins"), finished(2).alias("seconds"),
            finished(3).alias("thirds")]


def standings_by_series(calendar: DataFrame, results: DataFrame, roster: DataFrame) -> DataFrame:
    """Standings of every series and season: points, then wins, seconds and thirds in full races.

    A session that counts towards several series scores in each.  Drivers equal in all four
    share a position.
    """
    entries = calendar.select("session_key", *SERIES, "scoring").distinct()
    totals = (entries.join(classified_drivers(results, roster), "session_key")
              .groupBy(*SERIES, "driver_name").agg(*season_score()))
    ahead = Window.partitionBy(*SERIES).orderBy(*map(F.desc, SCORE))
    return totals.select(*SERIES, "driver_name", F.rank().over(ahead).alias("championship_position"), *SCORE)


def title_race(calendar: DataFrame, results: DataFrame, roster: DataFrame) -> DataFrame:
    """The standings of every series and season after each of its rounds, and who can still win.

    A session belongs to its smallest round number; sessions without one are left out.  Every
    driver of the season has a row for each round, also before the first race.  A driver is in
    contention if winning all that is left gives at least the leader's points, and the title is
    decided once only one is.  Rounds without published results count as raced without points.
    """
    rounds = calendar.groupBy("session_key", *SERIES).agg(F.min("round_number").alias("round_number")).filter("round_number is not null")
    entries = calendar.select("session_key", *SERIES, "scoring").distinct().join(rounds, ["session_key", *SERIES])
    scores = (entries.join(classified_drivers(results, roster), "session_key")
              .groupBy(*SERIES, "round_number", "driver_name").agg(*season_score()))
    win = F.when(F.col("scoring") == "full", RACE_POINTS[0]).when(F.col("scoring") == "sprint", SPRINT_POINTS[0]).otherwise(0)
    later = Window.partitionBy(*SERIES).orderBy(F.desc("round_number")).rowsBetween(Window.unboundedPreceding, -1)
    left = (entries.groupBy(*SERIES, "round_number").agg(F.sum(win).alias("win"))
            .select(*SERIES, "round_number", F.coalesce(F.sum("win").over(later), F.lit(0)).alias("left")))
    so_far = Window.partitionBy(*SERIES, "driver_name").orderBy("round_number")
    totals = (left.join(scores.select(*SERIES, "driver_name").distinct(), SERIES)
              .join(scores, [*SERIES, "round_number", "driver_name"], "left")
              .withColumns({name: F.coalesce(F.sum(name).over(so_far), F.lit(0)) for name in SCORE}))
    field = Window.partitionBy(*SERIES, "round_number")
    most = F.col("points") + F.col("left")
    return (totals.withColumn("in_contention", most >= F.max("points").over(field))
            .select(*SERIES, "round_number", "driver_name", "points",
                    F.rank().over(field.orderBy(*map(F.desc, SCORE))).alias("championship_position"), most.alias("max_points"),
                    "in_contention", (F.count_if("in_contention").over(field) == 1).alias("title_decided")))


def results_reconciliation(results: DataFrame, laps: DataFrame) -> DataFrame:
    """The official classification beside the one that the lap feed gives.

    From the feed, a car is ranked by its lap numbers with a valid time and, if as many, by the
    sum of each lap number's shortest time.  Cars without a position or laps are not ranked.
    """
    best = F.min(order_struct(["position", -F.col("laps_completed")], carry=["position", "laps_completed"]))
    official = latest_revision(results).groupBy(*CAR).agg(best.alias("r")).select(*CAR, "r.position", "r.laps_completed")
    timed = laps.filter(F.col("lap_number") > 0).withColumn("time", lap_time()).filter(F.col("time") > 0)
    total = F.sum(F.col("time").cast(MEASURE_TYPE))
    feed = (timed.groupBy(*CAR, "lap_number").agg(F.min("time").alias("time")).groupBy(*CAR)
            .agg(F.count(F.lit(1)).alias("feed_laps"), F.round(total, 3).cast("double").alias("feed_time_sec")))
    both = official.join(feed, CAR, "left").withColumn("feed_laps", F.coalesce("feed_laps", F.lit(0)))
    ranked = F.col("position").isNotNull() & (F.col("feed_laps") > 0)
    order = Window.partitionBy("session_key", ranked).orderBy(F.desc("feed_laps"), "feed_time_sec")
    placed = both.withColumn("feed_position", F.when(ranked, F.rank().over(order)))
    return placed.select(*CAR, "position", "laps_completed", "feed_laps", (F.col("laps_completed") - F.col("feed_laps")).alias("missing_laps"),
                         "feed_time_sec", "feed_position", (F.col("position") == F.col("feed_position")).alias("agrees"))
