"""Drivers' strengths on one scale, from who finished ahead of whom.

Each race is read from the front: the winner came first among all, the next among the rest,
and so on, each time with probability exp(s) of the driver over the sum of exp(s) of everyone
still in the race.  The strengths s maximise the probability of all races together, less
half the sum of their squares, which keeps them finite and makes the solution unique.

The fit is limited-memory BFGS without vectors on Spark's driver: every rated driver is a row that
holds its strength, gradient and last steps.  A round is one pass over the race entries (a
join, sums within each race, an aggregation per rated driver) and one aggregation of the
dot products from which the next step is combined.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.plans.results import classified_drivers
from pitwall.session import Rounds

#: Steps remembered, and how much the rating gains for a tenfold chance against another driver.
REMEMBERED, TENFOLD = 3, 400


def _gradients(entries: DataFrame, strengths: DataFrame) -> DataFrame:
    """(driver_name, slope, curvature) of the races' log-probability at ``strengths`` (driver_name, s)."""
    race = Window.partitionBy("session_key").orderBy("position", "driver_name")
    behind, ahead = (race.rowsBetween(0, Window.unboundedFollowing), race.rowsBetween(Window.unboundedPreceding, 0))
    chance = entries.join(strengths.select("driver_name", F.exp("s").alias("e")), "driver_name").withColumn(
        "left_in", F.sum("e").over(behind)).select(
        "driver_name", (F.col("e") * F.sum(1 / F.col("left_in")).over(ahead)).alias("one"),
        (F.col("e") ** 2 * F.sum(1 / F.col("left_in") ** 2).over(ahead)).alias("two"))
    return chance.groupBy("driver_name").agg(F.sum(1 - F.col("one")).alias("slope"), F.sum(F.col("one") - F.col("two")).alias("curvature"))


def _dots(steps: int) -> dict[tuple, Column]:
    """Dot products over all drivers of the last moves of s, the changes of the gradient g, and g itself.

    Those between changes and gradients are weighted by 1 / curvature.
    """
    move, change = (lambda i: F.col("moves")[i]), (lambda i: F.col("changes")[i])
    found = {("g", "g"): F.col("g") ** 2}
    for i in range(steps):
        found["m", i, "g"] = move(i) * F.col("g")
        found["c", i, "g"] = change(i) * F.col("g") / F.col("h")
        for j in range(steps):
            found["m", i, j] = move(i) * change(j)
            found["c", i, j] = change(i) * change(j) / F.col("h")
    return found


def _step(dots: dict[tuple, float], steps: int) -> Column:
    """The next move of s, combined from the last ``steps`` moves and changes (the latest first)."""
    back: dict[int, float] = {}
    for i in range(steps):
        back[i] = (dots["m", i, "g"] - sum(back[k] * dots["m", i, k] for k in range(i))) / dots["m", i, i]
    forth: dict[int, float] = {}
    for i in reversed(range(steps)):
        along = dots["c", i, "g"] - sum(back[k] * dots["c", i, k] for k in range(steps))
        along += sum(forth[k] * dots["m", k, i] for k in range(i + 1, steps))
        forth[i] = back[i] - along / dots["m", i, i]
    step = F.col("g")
    for i in range(steps):
        step = step - F.lit(back[i]) * F.col("changes")[i]
    step = step / F.col("h")
    for i in range(steps):
        step = step + F.lit(forth[i]) * F.col("moves")[i]
    return step


def driver_strength_ratings(results: DataFrame, roster: DataFrame, within: float = 0.1, max_rounds: int = 1000) -> DataFrame:
    """A rating of every driver with a position in a race, and the number of those races.

    Ratings are 1500 + 400 * s / ln(10) and at most ``within`` from the exact ones: the
    squares in the objective bound the distance by the length of the gradient, which is what
    ends the fit.  An error is raised if ``max_rounds`` rounds are not enough.
    """
    rounds, start = Rounds(results.sparkSession, every=1), Rounds(results.sparkSession, every=1)
    entries = start.keep(classified_drivers(results, roster).filter("position is not null"))
    none = F.array().cast("array<double>")
    drivers = entries.groupBy("driver_name").agg(F.count(F.lit(1)).alias("sessions")).select(
        "driver_name", "sessions", F.lit(0.0).alias("s"), F.lit(0.0).alias("g"), F.lit(1.0).alias("h"), none.alias("moves"), none.alias("changes"))
    target = within * math.log(10) / TENFOLD
    for done in range(max_rounds):
        slope = F.col("slope") - F.col("s")
        latest = lambda first, rest: F.slice(F.concat(F.array(first), F.col(rest)), 1, REMEMBERED)
        moved = drivers.join(_gradients(entries, drivers), "driver_name")
        if done:
            moved = moved.withColumn("moves", latest(F.col("step"), "moves")).withColumn("changes", latest(F.col("g") - slope, "changes"))
        drivers = rounds.keep(moved.select("driver_name", "sessions", "s", slope.alias("g"), (1 + F.col("curvature")).alias("h"), "moves", "changes"))
        steps = min(done, REMEMBERED)
        wanted = _dots(steps)
        dots = dict(zip(wanted, drivers.agg(*(F.sum(dot).alias(f"d{i}") for i, dot in enumerate(wanted.values()))).first()))
        if math.sqrt(dots["g", "g"] or 0.0) <= target:
            return drivers.select("driver_name", (1500 + TENFOLD / math.log(10) * F.col("s")).alias("rating"), "sessions")
        drivers = drivers.withColumn("step", _step(dots, steps)).withColumn("s", F.col("s") + F.col("step"))
    raise RuntimeError(f"no ratings within {within} after {max_rounds} rounds")
