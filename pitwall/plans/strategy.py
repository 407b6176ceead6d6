"""What pit stops win and lose on track."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.timing import try_instant
from pitwall.operators.running import previous_row
from pitwall.plans.silver import RACE

CAR = ["session_key", "driver_number"]
MICROS = 1_000_000


def undercut_attempts(laps: DataFrame, pit_stops: DataFrame, sessions: DataFrame, within_sec: float = 3.0,
                      laps_between: int = 5) -> DataFrame:
    """Races in which a car close behind a rival stopped first, and what that gained.

    The car starts the lap of its stop at most ``within_sec`` after the rival, who stops one to
    ``laps_between`` laps later.  Neither stops otherwise until the lap after the rival's stop.
    Gaps are taken at the start of the first stop's lap and two laps after the second stop;
    attempts where either is unknown are left out.
    """
    races = sessions.filter(F.col("session_type") == RACE).select("session_key").distinct()
    starts = (laps.join(races, "session_key", "left_semi").filter("lap_number is not null").groupBy(*CAR, "lap_number")
              .agg(F.min(F.unix_micros(try_instant("date_start"))).alias("start")).filter("start is not null"))
    stops = (pit_stops.join(races, "session_key", "left_semi").filter("lap_number is not null")
             .select(*CAR, "lap_number", (-F.col("lap_number")).alias("back")).distinct())
    stops = previous_row(previous_row(stops, CAR, "lap_number", []), CAR, "back", ["lap_number"], prefix="next_")
    next_stop = F.col("next_lap_number")

    # Cars meet only if they start the same lap in the same or in neighbouring slots of time.
    reach = round(within_sec * MICROS)
    slot = F.floor(F.col("start") / F.lit(reach))
    first = stops.join(starts, [*CAR, "lap_number"]).select(
        *CAR, F.col("lap_number").alias("stop_lap"), next_stop.alias("next_stop"), "start", slot.alias("slot"))
    second = (stops.filter(next_stop.isNull() | (next_stop > F.col("lap_number") + 1))
              .select("session_key", "driver_number", F.col("lap_number").alias("rival_stop_lap"), "prev_lap_number",
                      F.explode(F.sequence(F.col("lap_number") - laps_between, F.col("lap_number") - 1)).alias("lap_number"))
              .filter("prev_lap_number is null or prev_lap_number < lap_number")
              .join(starts, [*CAR, "lap_number"])
              .select("session_key", F.col("driver_number").alias("rival_number"), "rival_stop_lap", F.col("lap_number").alias("stop_lap"),
                      F.col("start").alias("rival_start"), F.explode(F.array(slot, slot + 1)).alias("slot")))
    gap = F.col("start") - F.col("rival_start")
    attempts = (first.join(second, ["session_key", "stop_lap", "slot"])
                .filter((gap > 0) & (gap <= reach) & (F.col("next_stop").isNull() | (F.col("next_stop") > F.col("rival_stop_lap") + 1)))
                .select(*CAR, "rival_number", "stop_lap", "rival_stop_lap", (gap / MICROS).alias("gap_before_sec"),
                        (F.col("rival_stop_lap") + 2).alias("lap_number")))
    after = (attempts.join(starts, [*CAR, "lap_number"])
             .join(starts.select("session_key", F.col("driver_number").alias("rival_number"), "lap_number", F.col("start").alias("rival_start")),
                   ["session_key", "rival_number", "lap_number"]))
    return after.withColumn("gap_after_sec", gap / MICROS).select(
        *CAR, "rival_number", "stop_lap", "rival_stop_lap", "gap_before_sec", "gap_after_sec",
        (F.col("gap_before_sec") - F.col("gap_after_sec")).alias("gained_sec"), (F.col("gap_after_sec") < 0).alias("succeeded"))
