"""Championship standings: points per driver and per team in each season.

Points come from the finishing positions of :func:`pitwall.plans.podium.race_results`
(laps completed, then total race time) through a points scale, one for Grands Prix and
one for sprints (race sessions named ``Sprint``).  The default scales are the current
championship's: 25-18-15-12-10-8-6-4-2-1 for the first ten of a Grand Prix and
8-7-6-5-4-3-2-1 for the first eight of a sprint.  A bonus for the fastest lap of a Grand
Prix (to its driver, if classified within a given place) is a parameter, off by default,
since the rules awarding it changed between seasons.

Every series of a season is pooled, as the sessions carry no series column.  Cars
without a roster entry pool under a NULL driver (and team) name, as in the other season
tables.  Standings are numbered inside each season by a distributed row number, since
a season's field grows with the number of series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.operators.ranking import row_number_within
from pitwall.plans.pace import fastest_lap_per_session
from pitwall.plans.podium import race_results
from pitwall.plans.silver import race_laps

# Points for finishing positions 1, 2, 3, ... of a Grand Prix and of a sprint.
RACE_POINTS = (25, 18, 15, 12, 10, 8, 6, 4, 2, 1)
SPRINT_POINTS = (8, 7, 6, 5, 4, 3, 2, 1)


def points_for_position(points: Sequence[int]) -> Column:
    """Points for ``position`` on a scale (0 beyond its end)."""
    return F.coalesce(F.try_element_at(F.array(*[F.lit(int(p)) for p in points]), F.col("position").cast("int")), F.lit(0))


def scored_results(silver_laps: DataFrame, silver_sessions: DataFrame,
                   race_points: Sequence[int] = RACE_POINTS,
                   sprint_points: Sequence[int] = SPRINT_POINTS,
                   fastest_lap_points: int = 0, fastest_lap_within: int = 10) -> DataFrame:
    """Race results with the points each car scored.  With ``fastest_lap_points``, the
    car that set the fastest lap of a Grand Prix (see
    :func:`pitwall.plans.pace.fastest_lap_per_session`) scores them on top when it
    finished within the first ``fastest_lap_within`` places."""
    results = race_results(silver_laps, silver_sessions)
    points = F.when(F.col("is_sprint") == 1, points_for_position(sprint_points)).otherwise(points_for_position(race_points))
    if fastest_lap_points:
        fastest = fastest_lap_per_session(race_laps(silver_laps)).select(
            "session_key", F.col("driver_number").alias("_fastest_car"))
        results = results.join(fastest, on="session_key", how="left")
        bonus = ((F.col("is_sprint") == 0) & (F.col("driver_number") == F.col("_fastest_car"))
                 & (F.col("position") <= fastest_lap_within))
        points = points + F.when(bonus, F.lit(int(fastest_lap_points))).otherwise(F.lit(0))
    return results.withColumn("points", points.cast("bigint")).drop("_fastest_car")


def _tallies(results: DataFrame, keys: list[str], *extra: Column) -> DataFrame:
    grand_prix = F.col("is_sprint") == 0
    return results.groupBy("year", *keys).agg(
        F.sum("points").alias("points"),
        F.count_distinct(F.when(grand_prix, F.col("session_key"))).alias("races"),
        F.count_distinct(F.when(~grand_prix, F.col("session_key"))).alias("sprints"),
        F.count(F.when(grand_prix & (F.col("position") == 1), True)).alias("wins"),
        F.count(F.when(grand_prix & (F.col("position") <= 3), True)).alias("podiums"),
        F.min(F.when(grand_prix, F.col("position"))).alias("best_finish"),
        F.count(F.when(grand_prix & (F.col("position") == 2), True)).alias("_seconds"),
        F.count(F.when(grand_prix & (F.col("position") == 3), True)).alias("_thirds"),
        *extra,
    )


def _standing(tallies: DataFrame, name: str) -> DataFrame:
    order = [F.desc("points"), F.desc("wins"), F.desc("_seconds"), F.desc("_thirds"), F.col(name).asc_nulls_last()]
    return row_number_within(tallies, ["year"], order, "position")


def driver_standings(silver_laps: DataFrame, silver_sessions: DataFrame,
                     race_points: Sequence[int] = RACE_POINTS,
                     sprint_points: Sequence[int] = SPRINT_POINTS,
                     fastest_lap_points: int = 0, fastest_lap_within: int = 10) -> DataFrame:
    """Per season and driver: points, Grands Prix and sprints started, Grand Prix wins,
    podiums and best finish, and the championship position (points, then wins,
    second places and third places, then name)."""
    results = scored_results(silver_laps, silver_sessions, race_points, sprint_points,
                             fastest_lap_points, fastest_lap_within)
    standing = _standing(_tallies(results, ["driver_name"]), "driver_name")
    return standing.select("year", "position", "driver_name", "points", "races", "sprints", "wins", "podiums",
                           "best_finish")


def constructor_standings(silver_laps: DataFrame, silver_sessions: DataFrame,
                          race_points: Sequence[int] = RACE_POINTS,
                          sprint_points: Sequence[int] = SPRINT_POINTS,
                          fastest_lap_points: int = 0, fastest_lap_within: int = 10) -> DataFrame:
    """Per season and team: the points of all its cars, Grands Prix and sprints entered,
    wins, podiums, best finish, the drivers who scored for it, and the position."""
    results = scored_results(silver_laps, silver_sessions, race_points, sprint_points,
                             fastest_lap_points, fastest_lap_within)
    scorers = F.count_distinct(F.when(F.col("points") > 0, F.col("driver_name"))).alias("scoring_drivers")
    standing = _standing(_tallies(results, ["team_name"], scorers), "team_name")
    return standing.select("year", "position", "team_name", "points", "races", "sprints", "wins", "podiums",
                           "best_finish", "scoring_drivers")
